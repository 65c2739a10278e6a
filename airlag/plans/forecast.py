"""Forecast jobs over the flight records of `flight_legs.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.forecast import MODEL_SCHEMA, forecast_arrivals, known_at_departure, learn_time_made_up
from airlag.operators.layout import tasks_for
from airlag.operators.versions import latest_per_key
from airlag.plans.versions import CURRENT_FLIGHT_LEGS_SQL
from airlag.schema import FLIGHT_KEY
from airlag.session import run_dir
from airlag.sources.readers import read_flight_legs, scan_parquet
from airlag.sources.sinks import sink_parquet

DEFAULT_SPLIT = "2029-06-01"


def read_forecast_model(spark: SparkSession, path: str) -> DataFrame:
    """A saved forecast model, to score later flights without training again."""
    return scan_parquet(spark, path, MODEL_SCHEMA)


def arrival_delay_forecast(spark: SparkSession, sf_dir: str, out_dir: str | None = None, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Learn from flights before the date `split`, and forecast the later ones.

    The model is saved to `<out>/model` and the forecasts to `<out>/forecast`.
    """
    out = out_dir or run_dir(spark, "arrival_delay_forecast", sf_dir)
    flights, later = latest_per_key(read_flight_legs(spark, sf_dir)), F.col("FL_DATE") >= F.lit(split).cast("date")
    sink_parquet(learn_time_made_up(flights.where(~later)).coalesce(1), f"{out}/model")
    forecast = forecast_arrivals(flights.where(later), read_forecast_model(spark, f"{out}/model")).select(
        *FLIGHT_KEY, "DEP_DELAY", "ARR_DELAY", "predicted_arr_delay")
    sink_parquet(forecast, f"{out}/forecast")
    return scan_parquet(spark, f"{out}/forecast", forecast.schema)


_RECORD = "OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN"

FLIGHT_RECORD_AT_DEPARTURE_SQL = f"""
WITH c AS ({CURRENT_FLIGHT_LEGS_SQL}), k AS (
  SELECT c.FL_DATE AS flight, {_RECORD}, r.FL_DATE, r.CANCELLED, r.ARR_DELAY
  FROM c JOIN flight_legs r USING ({_RECORD}) WHERE r.RECEIVED_AT < c.SCHED_DEP
  QUALIFY row_number() OVER (PARTITION BY c.FL_DATE, {_RECORD}, r.FL_DATE ORDER BY r.RECEIVED_AT DESC) = 1)
SELECT c.FL_DATE, {", ".join(f"c.{x}" for x in FLIGHT_KEY[1:])}, any_value(c.SCHED_DEP) AS SCHED_DEP, count(k.FL_DATE) AS n_known,
       count(*) FILTER (WHERE k.CANCELLED = 1) AS n_known_cancelled, avg(k.ARR_DELAY) AS known_arr_delay_mean,
       max(k.FL_DATE) AS last_known_date, arg_max_null(k.ARR_DELAY, k.FL_DATE) AS last_known_arr_delay
FROM c LEFT JOIN k ON k.flight = c.FL_DATE AND {" AND ".join(f"k.{x} = c.{x}" for x in FLIGHT_KEY[1:])}
GROUP BY ALL
"""


def flight_record_at_departure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each flight with the delay record of its flight number as it was known before departure."""
    flights = read_flight_legs(spark, sf_dir)
    return known_at_departure(flights, tasks_for(flights))
