"""The monthly departure report of all carriers, kept current delivery by delivery.

Two tables are stored under the report's folder: the current version of each flight, with only the
columns that the report needs and partitioned by flight month, and the report's rows after each
delivery. A new delivery is compared with the stored flights of the months it touches; earlier
deliveries are never read again. It may hold the records of one day or of many: each day is a batch
of its own, and the figures after every batch come from one pass.

The report's rows are written before the flights are merged, and merging the same records twice
changes nothing. So a delivery whose run stopped is simply applied again, before the next one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.operators.versions import latest_per_key
from airlag.plans.current_table import complete_tables, merge_into_current, read_current, touched_months, with_partition
from airlag.schema import FLIGHT_KEY, FLIGHT_LEG_SCHEMA
from airlag.session import run_dir
from airlag.sources.readers import read_flight_legs, scan_parquet
from airlag.sources.sinks import sink_parquet

GROUP = ["flight_month", "OP_UNIQUE_CARRIER"]
STORED_SCHEMA = T.StructType([FLIGHT_LEG_SCHEMA[c] for c in [*FLIGHT_KEY, "DEP_DELAY", "CANCELLED", "RECEIVED_AT"]])
REPORT_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("flight_month", T.DateType()),
    T.StructField("OP_UNIQUE_CARRIER", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("n_flights", "n_added", "n_revised")],
    *[T.StructField(c, T.DoubleType()) for c in ("dep_delay_mean", "dep_delay_min", "dep_delay_max", "cancellation_rate")]])


def received_on(c: str = "RECEIVED_AT") -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))


def figures_after_batches(records: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The report's rows after each batch (UTC date of receipt) of `records`, which follow on the `stored` flights."""
    new = records.withColumn("batch_date", received_on())
    versions = latest_per_key(new, [*FLIGHT_KEY, "batch_date"])
    if stored is not None:
        before = touched_months(with_partition(stored), records)
        versions = versions.unionByName(before.withColumn("batch_date", F.lit(None).cast("date")))
    in_turn = Window.partitionBy(*FLIGHT_KEY).orderBy("RECEIVED_AT")
    older = F.lag(F.struct("DEP_DELAY", "CANCELLED", F.lit(True).alias("any"))).over(in_turn)
    versions = versions.select(F.trunc("FL_DATE", "month").alias("flight_month"), "OP_UNIQUE_CARRIER", "batch_date",
                               "DEP_DELAY", "CANCELLED", older.alias("older"), F.lead("batch_date").over(in_turn).alias("until"))

    def change(c: str) -> tuple[Column, Column]:
        """What a version adds to the sum and the count of a column, less what it replaces."""
        now, then = F.col(c), F.col(f"older.{c}")
        return (F.sum(F.coalesce(now, F.lit(0.0)) - F.coalesce(then, F.lit(0.0))),
                F.sum(now.isNotNull().cast("int") - F.coalesce(then.isNotNull(), F.lit(False)).cast("int")))

    added = F.count_if(F.col("older.any").isNull())
    sums = {"n_flights": added, **dict(zip(("delay", "delays"), change("DEP_DELAY"))), **dict(zip(("cancelled", "flags"), change("CANCELLED")))}
    steps = versions.groupBy(*GROUP, "batch_date").agg(
        *[total.alias(name) for name, total in sums.items()], added.alias("n_added"), F.count("older.any").alias("n_revised"))
    so_far = Window.partitionBy(*GROUP).orderBy(F.col("batch_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select(*GROUP, "batch_date", "n_added", "n_revised", *[F.sum(c).over(so_far).alias(c) for c in sums])
    # A least or greatest value can be taken back by a revision, so it is looked up among the values valid on that
    # day. These are first reduced to one least and one greatest value for each span of validity.
    spans = versions.where("DEP_DELAY is not null").groupBy(*GROUP, F.col("batch_date").alias("since"), "until").agg(
        F.min("DEP_DELAY").alias("low"), F.max("DEP_DELAY").alias("high"))
    days = steps.where("batch_date is not null")
    valid = ((F.col("since").isNull() | (F.col("since") <= F.col("batch_date")))
             & (F.col("until").isNull() | (F.col("batch_date") < F.col("until"))))
    extremes = (days.select(*GROUP, "batch_date").join(spans, GROUP).where(valid).groupBy(*GROUP, "batch_date")
                .agg(F.min("low").alias("dep_delay_min"), F.max("high").alias("dep_delay_max")))
    return days.join(extremes, [*GROUP, "batch_date"], "left").select(
        "batch_date", *GROUP, "n_flights", "n_added", "n_revised",
        F.try_divide("delay", "delays").alias("dep_delay_mean"), "dep_delay_min", "dep_delay_max",
        F.when(F.col("flags") > 0, F.col("cancelled") / F.col("n_flights") * 100).alias("cancellation_rate"))


def apply_delivery(spark: SparkSession, root: str, records: DataFrame) -> None:
    """Bring the report stored at `root` up to date with newly received `records`.

    Batches up to the last one already in the report add no rows to it.
    """
    records = records.select(*STORED_SCHEMA.fieldNames())
    applied = max((path.rsplit("=", 1)[1] for path in complete_tables(spark, f"{root}/report/until=*")), default=None)
    new = records if applied is None else records.where(received_on() > F.lit(applied).cast("date"))
    last: date | None = new.agg(F.max(received_on())).first()[0]
    if last is not None:
        figures = figures_after_batches(new, read_current(spark, root, STORED_SCHEMA))
        sink_parquet(figures.coalesce(1), f"{root}/report/until={last.isoformat()}")
    merge_into_current(spark, root, records)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The report's figures after every batch applied so far."""
    return scan_parquet(spark, f"{root}/report", REPORT_SCHEMA).select(*REPORT_SCHEMA.fieldNames())


_AFTER = ("(SELECT *, row_number() OVER (PARTITION BY b.batch_date, FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN "
          "ORDER BY RECEIVED_AT DESC) AS newest FROM b JOIN flight_legs f ON date_trunc('day', f.RECEIVED_AT) <= b.batch_date)")

REFRESH_MONTHLY_REPORT_SQL = f"""
WITH b AS (SELECT DISTINCT CAST(date_trunc('day', RECEIVED_AT) AS DATE) AS batch_date FROM flight_legs),
first AS (SELECT {", ".join(FLIGHT_KEY)}, min(CAST(date_trunc('day', RECEIVED_AT) AS DATE)) AS first_date FROM flight_legs GROUP BY ALL),
found AS (
  SELECT CAST(date_trunc('day', RECEIVED_AT) AS DATE) AS batch_date, CAST(date_trunc('month', FL_DATE) AS DATE) AS flight_month,
         OP_UNIQUE_CARRIER, count(DISTINCT ({", ".join(FLIGHT_KEY)})) FILTER (WHERE first_date = CAST(date_trunc('day', RECEIVED_AT) AS DATE)) AS n_added,
         count(DISTINCT ({", ".join(FLIGHT_KEY)})) FILTER (WHERE first_date < CAST(date_trunc('day', RECEIVED_AT) AS DATE)) AS n_revised
  FROM flight_legs JOIN first USING ({", ".join(FLIGHT_KEY)}) GROUP BY 1, 2, 3),
total AS (
  SELECT batch_date, CAST(date_trunc('month', FL_DATE) AS DATE) AS flight_month, OP_UNIQUE_CARRIER, count(*) AS n_flights,
         avg(DEP_DELAY) AS dep_delay_mean, min(DEP_DELAY) AS dep_delay_min, max(DEP_DELAY) AS dep_delay_max,
         sum(CANCELLED) / count(*) * 100 AS cancellation_rate
  FROM {_AFTER} WHERE newest = 1 GROUP BY 1, 2, 3)
SELECT batch_date, flight_month, OP_UNIQUE_CARRIER, n_flights, n_added, n_revised, dep_delay_mean, dep_delay_min, dep_delay_max,
       cancellation_rate
FROM found JOIN total USING (batch_date, flight_month, OP_UNIQUE_CARRIER)
"""


def refresh_monthly_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report after every batch of `flight_legs`: all but the last day's records are applied as a first
    delivery, the last day's as a second one that only reads what is stored."""
    root = out_dir or run_dir(spark, "refresh_monthly_report", sf_dir)
    flights = read_flight_legs(spark, sf_dir)
    last = F.lit(flights.agg(F.max(received_on())).first()[0]).cast("date")
    apply_delivery(spark, root, flights.where(received_on() < last))
    apply_delivery(spark, root, flights.where(received_on() == last))
    return read_report(spark, root)
