"""Jobs over repeated and revised flight records.

Every job reads `flight_legs.parquet` from the given folder. The tables they write go under
the shared output folder and are returned read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.status import is_cancelled
from airlag.operators.layout import tasks_for
from airlag.operators.reports import departure_stats, top_delayed_carriers as top_delayed
from airlag.operators.versions import dedupe_rows, late_receipts, latest_per_key, revision_audit as audit
from airlag.plans.current_table import merge_into_current, read_current
from airlag.schema import DEFAULT_CARRIERS, DEFAULT_TOP_K, FLIGHT_LEG_COLUMNS, FLIGHT_LEG_SCHEMA, REPORTED
from airlag.session import run_dir
from airlag.sources.readers import read_flight_legs, scan_parquet
from airlag.sources.sinks import sink_parquet

_ALL = ", ".join(FLIGHT_LEG_COLUMNS)
_KEY = "FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN"

DEDUPE_FLIGHT_LEGS_SQL = f"SELECT DISTINCT {_ALL} FROM flight_legs"


def dedupe_flight_legs(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct flight record once; revisions stay. Written as Parquet, replacing an earlier
    table."""
    out = out_dir or run_dir(spark, "dedupe_flight_legs", sf_dir)
    sink_parquet(dedupe_rows(read_flight_legs(spark, sf_dir)), out)
    return scan_parquet(spark, out, FLIGHT_LEG_SCHEMA)


CURRENT_FLIGHT_LEGS_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY RECEIVED_AT DESC) AS rn FROM flight_legs)
WHERE rn = 1
"""


def current_flight_legs(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current version of every flight: the latest received record per flight key. Written
    as Parquet with one row per key."""
    out = out_dir or run_dir(spark, "current_flight_legs", sf_dir)
    sink_parquet(latest_per_key(read_flight_legs(spark, sf_dir)), out)
    return scan_parquet(spark, out, FLIGHT_LEG_SCHEMA)


DEFAULT_CUTOFF = datetime(2029, 7, 20, tzinfo=timezone.utc)

MERGE_FLIGHT_REVISIONS_SQL = CURRENT_FLIGHT_LEGS_SQL


def merge_flight_revisions(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                           cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load the records received before `cutoff` into a fresh current table, then merge the later
    records into it; returns the table after the merge.

    Without `out_dir` each call starts a new table in a fresh run folder, so the initial load is
    never mixed with an earlier run's table; with `out_dir` the merges continue the table
    found there.
    """
    root = out_dir or run_dir(spark, "merge_flight_revisions", sf_dir)
    flights = read_flight_legs(spark, sf_dir)
    cut = F.lit(cutoff).cast("timestamp")
    merge_into_current(spark, root, flights.where(F.col("RECEIVED_AT") < cut), batch_id="initial")
    merge_into_current(spark, root, flights.where(F.col("RECEIVED_AT") >= cut), batch_id="later")
    return read_current(spark, root)


MONTHLY_DEPARTURE_STATS_CURRENT_SQL = f"""
SELECT MONTH, OP_UNIQUE_CARRIER,
       avg(DEP_DELAY) AS dep_delay_mean, min(DEP_DELAY) AS dep_delay_min, max(DEP_DELAY) AS dep_delay_max,
       sum(CANCELLED) / count(*) * 100 AS cancellation_rate
FROM ({CURRENT_FLIGHT_LEGS_SQL}) WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL')
GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def monthly_departure_stats_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published monthly departure report for AA and DL over the current version of each
    flight instead of every delivered record."""
    return departure_stats(latest_per_key(read_flight_legs(spark, sf_dir)), DEFAULT_CARRIERS, REPORTED)


TOP_DELAYED_CARRIERS_CURRENT_SQL = f"""
SELECT OP_UNIQUE_CARRIER,
       CAST(count(*) - sum(CANCELLED) - sum(DIVERTED) AS DOUBLE) AS n_flights,
       sum(ARR_DELAY) / nullif(count(*) - sum(CANCELLED) - sum(DIVERTED), 0) AS arr_delay_mean,
       sum(CARRIER_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS carrier_delay_mean,
       sum(WEATHER_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS weather_delay_mean,
       sum(NAS_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS nas_delay_mean,
       sum(SECURITY_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS security_delay_mean,
       sum(LATE_AIRCRAFT_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS late_aircraft_delay_mean
FROM ({CURRENT_FLIGHT_LEGS_SQL}) GROUP BY OP_UNIQUE_CARRIER
ORDER BY arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER LIMIT 10
"""


def top_delayed_carriers_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published top-ten arrival-delay report over the current version of each flight."""
    return top_delayed(latest_per_key(read_flight_legs(spark, sf_dir)), DEFAULT_TOP_K, REPORTED)


LATE_RECEIPT_SUMMARY_SQL = """
SELECT CAST(month(FL_DATE) AS INTEGER) AS flight_month, OP_UNIQUE_CARRIER, count(*) AS n_rows,
       count(*) FILTER (WHERE RECEIVED_AT >= CAST(date_trunc('month', FL_DATE) + INTERVAL 1 MONTH
                                              + INTERVAL 30 DAY AS TIMESTAMPTZ)) AS n_late,
       count(*) FILTER (WHERE RECEIVED_AT >= CAST(date_trunc('month', FL_DATE) + INTERVAL 1 MONTH
                                              + INTERVAL 30 DAY AS TIMESTAMPTZ)) / count(*) AS late_share
FROM flight_legs GROUP BY 1, 2
"""


def late_receipt_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many records arrive late, per flight month and carrier."""
    return late_receipts(read_flight_legs(spark, sf_dir))


REVISION_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT {_ALL} FROM flight_legs)
SELECT {_KEY}, count(*) AS n_versions, min(RECEIVED_AT) AS first_received_at,
       max(RECEIVED_AT) AS last_received_at,
       arg_min_null(ARR_DELAY, RECEIVED_AT) AS first_arr_delay, arg_max_null(ARR_DELAY, RECEIVED_AT) AS last_arr_delay,
       arg_min_null(CANCELLED, RECEIVED_AT) AS first_cancelled, arg_max_null(CANCELLED, RECEIVED_AT) AS last_cancelled,
       arg_max_null(ARR_DELAY, RECEIVED_AT) - arg_min_null(ARR_DELAY, RECEIVED_AT) AS arr_delay_change
FROM d GROUP BY {_KEY} HAVING count(*) >= 2
"""


def revision_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every flight revised after its first delivery, with first and latest arrival delay and
    cancelled flag."""
    flights = read_flight_legs(spark, sf_dir)
    return audit(flights, tasks=tasks_for(flights))


TAIL_DAILY_LEGS_SQL = f"""
SELECT TAIL_NUM, FL_DATE, count(*) AS n_legs,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1) AS n_flown,
       coalesce(sum(LATE_AIRCRAFT_DELAY), 0) AS late_aircraft_minutes,
       coalesce(sum(coalesce(CARRIER_DELAY, 0) + coalesce(WEATHER_DELAY, 0) + coalesce(NAS_DELAY, 0)
                    + coalesce(SECURITY_DELAY, 0) + coalesce(LATE_AIRCRAFT_DELAY, 0)), 0) AS cause_minutes,
       coalesce(sum(LATE_AIRCRAFT_DELAY), 0)
         / nullif(coalesce(sum(coalesce(CARRIER_DELAY, 0) + coalesce(WEATHER_DELAY, 0) + coalesce(NAS_DELAY, 0)
                               + coalesce(SECURITY_DELAY, 0) + coalesce(LATE_AIRCRAFT_DELAY, 0)), 0), 0)
         AS late_aircraft_share
FROM ({CURRENT_FLIGHT_LEGS_SQL}) WHERE TAIL_NUM IS NOT NULL
GROUP BY TAIL_NUM, FL_DATE
"""


def tail_daily(flights: DataFrame) -> DataFrame:
    """Per aircraft and flight date: legs scheduled, legs flown (not cancelled), late-aircraft
    delay minutes, all cause minutes, and the late-aircraft share of the cause minutes (NULL
    when there are none). Legs without a registration are left out.

    Delay caused by a late inbound aircraft propagates along that aircraft's day; the share
    shows how much of a day's delay was carried over. Aggregated partially on each task, so a
    busy aircraft's many legs never meet in one place before the shuffle.
    """
    causes = [F.coalesce(F.col(c), F.lit(0.0)) for c in
              ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]]
    per_day = flights.where(F.col("TAIL_NUM").isNotNull()).groupBy("TAIL_NUM", "FL_DATE").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.count_if(~is_cancelled()).alias("n_flown"),
        F.coalesce(F.sum("LATE_AIRCRAFT_DELAY"), F.lit(0.0)).alias("late_aircraft_minutes"),
        F.coalesce(F.sum(sum(causes[1:], causes[0])), F.lit(0.0)).alias("cause_minutes"),
    )
    return per_day.withColumn("late_aircraft_share",
                              F.try_divide(F.col("late_aircraft_minutes"), F.col("cause_minutes")))


def tail_daily_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs and carried-over delay per aircraft and day, over the current version of each
    flight."""
    return tail_daily(latest_per_key(read_flight_legs(spark, sf_dir)))


ON_TIME_PERFORMANCE_SQL = f"""
SELECT *, n_on_time / n_flights AS on_time_share,
       CAST(row_number() OVER (PARTITION BY MONTH ORDER BY n_on_time / n_flights DESC, OP_UNIQUE_CARRIER) AS INTEGER)
         AS position
FROM (SELECT MONTH, OP_UNIQUE_CARRIER, count(*) AS n_flights,
             count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1 AND ARR_DELAY < 15)
               AS n_on_time
      FROM ({CURRENT_FLIGHT_LEGS_SQL}) GROUP BY MONTH, OP_UNIQUE_CARRIER)
"""

ON_TIME_MINUTES = 15


def punctuality(flights: DataFrame) -> DataFrame:
    """Per month and carrier: flights, those that arrived less than 15 minutes late, their share, and
    the carrier's position in the month by that share (ties by carrier code).

    Cancelled and diverted flights, and those without an arrival delay, are not on time.
    """
    flown = ~F.col("CANCELLED").eqNullSafe(1) & ~F.col("DIVERTED").eqNullSafe(1)
    shares = flights.groupBy("MONTH", "OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(flown & (F.col("ARR_DELAY") < ON_TIME_MINUTES)).alias("n_on_time"),
    ).withColumn("on_time_share", F.col("n_on_time") / F.col("n_flights"))
    best_first = Window.partitionBy("MONTH").orderBy(F.col("on_time_share").desc(), "OP_UNIQUE_CARRIER")
    return shares.withColumn("position", F.row_number().over(best_first))


def on_time_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of flights that arrive less than 15 minutes late, per month and carrier, over the
    current version of each flight."""
    return punctuality(latest_per_key(read_flight_legs(spark, sf_dir)))
