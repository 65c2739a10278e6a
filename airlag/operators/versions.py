"""Repeated deliveries and revisions of flight records.

Carriers send some records twice (identical copies) and revise others later (same flight,
later RECEIVED_AT). A flight is identified by FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM
and ORIGIN; the record with the latest RECEIVED_AT is its current version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.operators.layout import gather_rows
from airlag.schema import FLIGHT_KEY


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows equal in every column (NULL equal to NULL) collapse.

    A hash aggregation on all columns: copies are dropped on the map side before the shuffle.
    """
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: Sequence[str] = FLIGHT_KEY, order: str = "RECEIVED_AT") -> DataFrame:
    """One row per key: the row with the greatest `order`, copied whole (NULLs included).

    Planned as a row_number() = 1 window: before the shuffle each task keeps only the newest
    row of every key it holds (a partial window group limit), so a flight's many copies or
    revisions never travel together; after the shuffle the newest of those survivors wins.
    Rows of one key with equal `order` must be copies: only the key, `order` and the columns used
    later are then read and shuffled.
    """
    newest_first = Window.partitionBy(*key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def merge_latest(current: DataFrame, updates: DataFrame, key: Sequence[str] = FLIGHT_KEY,
                 order: str = "RECEIVED_AT", broadcast_keys: bool = False, one_per_key: bool = False) -> DataFrame:
    """Merge updates into a table that holds one row per key: a stored row is replaced only by
    a row with a greater `order`, unknown keys are inserted.

    With `broadcast_keys` (for update batches whose key count the caller has checked), the
    updates' keys and times are broadcast, and no stored row is shuffled: each is kept or dropped
    where it is read. Stored rows are read whole once; a second read of their keys and times alone
    finds the updates that are older than what is stored. Without it, stored rows and updates are
    shuffled together by key. `one_per_key` says that the updates already hold only the newest row
    of each key.
    """
    newest = updates if one_per_key else latest_per_key(updates, key, order)
    if not broadcast_keys:
        return latest_per_key(current.unionByName(newest), key, order)
    sent = F.broadcast(newest.select(*[F.col(k).alias(f"_key_{k}") for k in key], F.col(order).alias("_sent"), F.lit(True).alias("_hit")))
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key])
    wins = F.coalesce(F.col(order) >= F.col("_sent"), F.col("_sent").isNull())  # a missing time is the oldest
    kept = current.join(sent, on, "left").where(F.col("_hit").isNull() | wins).select(*current.columns)
    stays = current.select(*key, order).join(sent, on).where(wins).select(*[F.col(k).alias(f"_key_{k}") for k in key])
    return kept.unionByName(newest.join(F.broadcast(stays), on, "left_anti"))


def revision_audit(flights: DataFrame, key: Sequence[str] = FLIGHT_KEY, tasks: int | None = None) -> DataFrame:
    """Flights with two or more distinct records: version count, first and latest receipt time,
    and the arrival delay and cancelled flag of the first and latest record.

    Records of one flight with the same receipt time are identical copies, so a flight's
    versions are its distinct (receipt time, arrival delay, cancelled flag) rows. Only those
    columns and the key are deduplicated and shuffled; each task drops its copies before the
    shuffle, so a flight delivered very many times never lands whole on one task. The versions
    are then brought together by flight, shared among `tasks`, and summarised as they are read. Hardly
    any flight has two, so summaries made before that shuffle would only be larger than the versions.
    """
    versions = flights.select(*key, "RECEIVED_AT", "ARR_DELAY", "CANCELLED").dropDuplicates()
    audit = gather_rows(versions, *key, tasks=tasks).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("RECEIVED_AT").alias("first_received_at"),
        F.max("RECEIVED_AT").alias("last_received_at"),
        F.min_by("ARR_DELAY", "RECEIVED_AT").alias("first_arr_delay"),
        F.max_by("ARR_DELAY", "RECEIVED_AT").alias("last_arr_delay"),
        F.min_by("CANCELLED", "RECEIVED_AT").alias("first_cancelled"),
        F.max_by("CANCELLED", "RECEIVED_AT").alias("last_cancelled"),
    ).where(F.col("n_versions") >= 2)
    return audit.withColumn("arr_delay_change", F.col("last_arr_delay") - F.col("first_arr_delay"))


def received_late(days_after_month: int = 30) -> Column:
    """Whether a flight record came too late for the report of its month.

    A record is late when RECEIVED_AT is at or after midnight UTC `days_after_month` days after
    the first day of the month following the flight's month. Times compare as microseconds
    since the epoch, so the session time zone does not matter.
    """
    next_month = F.add_months(F.trunc("FL_DATE", "month"), 1)
    deadline_days = F.unix_date(F.date_add(next_month, days_after_month))
    return F.unix_micros("RECEIVED_AT") >= deadline_days.cast("long") * F.lit(86_400_000_000)


def late_receipts(flights: DataFrame, days_after_month: int = 30) -> DataFrame:
    """Per flight month (from FL_DATE) and carrier: rows, rows received late, and their share."""
    return flights.groupBy(F.month("FL_DATE").alias("flight_month"), "OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(received_late(days_after_month)).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows"))
