"""Report rows shaped for charts and quick looks.

Charts read long tables: one row per (series, point). The shaping runs on Spark over the
already small report rows, so nothing is collected to one machine before drawing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.operators.reports import ranked_within
from airlag.schema import ARRIVAL_METRICS, CAUSE_MEANS, DEPARTURE_METRICS

SERIES_METRICS = ["dep_delay_mean", "cancellation_rate"]


def monthly_metric_series(departure_report: DataFrame) -> DataFrame:
    """Two rows per report row, one per charted metric; NULL values stay as rows.

    Columns: OP_UNIQUE_CARRIER, MONTH, metric, value. A chart reads each (carrier, metric)
    series by ascending MONTH.
    """
    return departure_report.unpivot(
        ["OP_UNIQUE_CARRIER", "MONTH"], SERIES_METRICS, "metric", "value"
    ).select("OP_UNIQUE_CARRIER", "MONTH", "metric", "value")


def arrival_delay_ranking(arrival_report: DataFrame) -> DataFrame:
    """The report rows numbered 1, 2, ... by mean arrival delay, worst first."""
    ranked = ranked_within(arrival_report, [], None)
    return ranked.select(F.col("position").cast("int"), "OP_UNIQUE_CARRIER", "arr_delay_mean")


def delay_cause_breakdown(arrival_report: DataFrame) -> DataFrame:
    """Five rows per report row, one per cause mean, in stacking order 1..5; NULLs kept."""
    stacked = arrival_report.unpivot(["OP_UNIQUE_CARRIER"], CAUSE_MEANS, "cause", "mean_delay")
    order = F.array_position(F.array(*[F.lit(c) for c in CAUSE_MEANS]), F.col("cause"))
    return stacked.select(
        "OP_UNIQUE_CARRIER", order.cast("int").alias("stack_order"), "cause", "mean_delay"
    )


def preview_rows(report: DataFrame, n: int = 5, keys: tuple[str, ...] = ("MONTH", "OP_UNIQUE_CARRIER")) -> DataFrame:
    """The first n rows ordered by the keys ascending, NULLs first; a top-n, not a full sort."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def report_long_table(departure_report: DataFrame, arrival_report: DataFrame) -> DataFrame:
    """Both reports stacked as (report, key, metric, value), NULL values kept.

    The departure report is 'query1' keyed by 'MONTH,carrier' (an empty month for NULL), the
    arrival report 'query2' keyed by carrier.
    """
    month_text = F.coalesce(F.col("MONTH").cast("string"), F.lit(""))
    q1 = departure_report.select(
        F.lit("query1").alias("report"),
        F.concat(month_text, F.lit(","), F.coalesce(F.col("OP_UNIQUE_CARRIER"), F.lit(""))).alias("key"),
        *DEPARTURE_METRICS,
    ).unpivot(["report", "key"], DEPARTURE_METRICS, "metric", "value")
    q2 = arrival_report.select(
        F.lit("query2").alias("report"),
        F.col("OP_UNIQUE_CARRIER").alias("key"),
        *ARRIVAL_METRICS,
    ).unpivot(["report", "key"], ARRIVAL_METRICS, "metric", "value")
    return q1.unionByName(q2).select("report", "key", "metric", F.col("value").cast("double"))
