"""Alerts for flights that have left but not arrived in time, from a stream of messages.

Messages have a time and come at most an hour late. A departure message says when the flight is
expected; if no arrival message follows by then plus some minutes of grace, an alert is due. Alerts are
the unmatched side of a join between departures and arrivals: Spark keeps a departure in the query's
state until the time of the messages has passed its deadline by more than the allowed lateness, and
then passes it on once. The checkpoint holds that state, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airlag.schema import FLIGHT_KEY, FLIGHT_LEG_SCHEMA
from airlag.sources.readers import scan_parquet
from airlag.streaming.jobs import start_and_wait

DEPARTURE, ARRIVAL, CLOCK = "departure", "arrival", "clock"
GRACE_MINUTES = 15
LATENESS = "60 minutes 1 millisecond"  # a message exactly an hour late still counts
#: An arrival message is remembered this long for a departure message that comes after it.
ARRIVALS_KEPT = "7 days"

#: `expected_at` is set on departures only. A clock message has no flight: it only says how late it is.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("sent_at", T.TimestampType()),
    *[FLIGHT_LEG_SCHEMA[c] for c in [*FLIGHT_KEY, "DEST"]], T.StructField("expected_at", T.TimestampType())])
ALERT_SCHEMA = T.StructType([*[FLIGHT_LEG_SCHEMA[c] for c in [*FLIGHT_KEY, "DEST"]],
                             T.StructField("expected_at", T.TimestampType()), T.StructField("alert_at", T.TimestampType())])


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet files landing in `folder`."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def overdue_flights(messages: DataFrame, grace: int = GRACE_MINUTES) -> DataFrame:
    """The departures of a message stream without an arrival message by `alert_at`, each as soon as that is certain."""
    alert_at = F.col("expected_at") + F.make_interval(mins=F.lit(grace))

    def timed(kind: str, time: str) -> Column:
        """Keeps one kind, but only after the watermark has seen all messages.

        Spark moves conditions in front of the watermark unless they are about its time, as this one formally is.
        """
        return (F.col("kind") == kind) | (F.col(time) < F.lit("0001-01-01").cast("timestamp"))

    # A departure's own time is its deadline, which lies ahead of all messages so far. So the arrivals' side, on
    # which every message counts with the time it was sent, decides how far time has come.
    departures = (messages.withColumn("alert_at", F.when(F.col("kind") == DEPARTURE, alert_at).otherwise(F.col("sent_at")))
                  .withWatermark("alert_at", LATENESS).where(timed(DEPARTURE, "alert_at"))
                  .select(*ALERT_SCHEMA.fieldNames()))
    arrivals = (messages.withWatermark("sent_at", LATENESS).where(timed(ARRIVAL, "sent_at"))
                .select(*[F.col(c).alias(f"_{c}") for c in FLIGHT_KEY], "sent_at"))
    # Null-safe, or Spark would drop messages without a flight, again in front of the watermark.
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FLIGHT_KEY]
    in_time = ((F.col("sent_at") <= F.col("alert_at"))
               & (F.col("sent_at") >= F.col("alert_at") - F.expr(f"INTERVAL {ARRIVALS_KEPT}")))
    return departures.join(arrivals, [*same, in_time], "left_outer").where("sent_at is null").select(*ALERT_SCHEMA.fieldNames())


def run_overdue_alerts(stream: DataFrame, out_dir: str, trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append an alert for every overdue flight to the Parquet table `<out>/alerts`."""
    writer = (overdue_flights(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/alerts"))
    return start_and_wait(writer, trigger, wait)


def alerts_with_arrivals(alerts: DataFrame, messages: DataFrame) -> DataFrame:
    """The alerts raised so far, with `arrived_at`, the arrival message of those that came in after all."""
    arrivals = messages.where(F.col("kind") == ARRIVAL).groupBy(*FLIGHT_KEY).agg(F.min("sent_at").alias("arrived_at"))
    return alerts.join(arrivals, FLIGHT_KEY, "left").select(*ALERT_SCHEMA.fieldNames(), "arrived_at")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts raised so far."""
    return scan_parquet(spark, f"{out_dir}/alerts", ALERT_SCHEMA)
