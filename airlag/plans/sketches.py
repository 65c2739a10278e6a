"""Approximate delay quantiles and distinct aircraft counts over the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.functions.status import is_completed
from airlag.operators.sketches import approx_distinct, approx_quantiles
from airlag.sources.readers import read_flight_legs

EXACT_DEP_DELAY_VALUES_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER, DEP_DELAY AS v FROM flight_legs WHERE DEP_DELAY IS NOT NULL
"""


def approx_dep_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per month and carrier,
    cancelled flights included, within 1 % rank error."""
    return approx_quantiles(read_flight_legs(spark, sf_dir), ["MONTH", "OP_UNIQUE_CARRIER"], "DEP_DELAY",
                            [0.5, 0.9, 0.99], ["dep_delay_p50", "dep_delay_p90", "dep_delay_p99"])


EXACT_ARR_DELAY_VALUES_SQL = """
SELECT OP_UNIQUE_CARRIER, ARR_DELAY AS v FROM flight_legs
WHERE ARR_DELAY IS NOT NULL AND CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
"""


def approx_arr_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay of completed flights per
    carrier, within 1 % rank error."""
    completed = read_flight_legs(spark, sf_dir).where(is_completed())
    return approx_quantiles(completed, ["OP_UNIQUE_CARRIER"], "ARR_DELAY", [0.5, 0.95],
                            ["arr_delay_p50", "arr_delay_p95"])


EXACT_DISTINCT_TAILS_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER, count(*) AS n_rows, count(DISTINCT TAIL_NUM) AS n_tails
FROM flight_legs GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def approx_distinct_tails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate number of distinct aircraft per carrier and month, within 5 %."""
    return approx_distinct(read_flight_legs(spark, sf_dir), ["MONTH", "OP_UNIQUE_CARRIER"], "TAIL_NUM", "n_tails")
