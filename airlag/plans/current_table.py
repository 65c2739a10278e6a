"""A current-flight table kept up to date by merges.

The table is partitioned by flight month (the month of FL_DATE), so a merge rewrites only the
months its records touch. A merge runs in two steps, each one Spark job:

1. Stage: the stored rows of the touched months (found by a broadcast semi-join on the month,
   which lets Spark prune the other partitions at run time) are merged with the new records,
   and the result is written to a staging table for this batch in the table's folder.
2. Commit: the touched month partitions of the table are replaced from the staging table
   (dynamic partition overwrite); the other months stay as they are and readable.

Each call stages to a new folder and removes it once its commit has succeeded. What a stopped call
of the same `batch_id` has staged is read as further updates by the next one: rows of a partition
lost while being replaced come back, and since the latest record of a flight always wins, an old
copy never replaces newer rows. The first load into an empty table needs no staging and writes its
months directly. In a stream the batch id is the micro-batch number, which stays stable across
restarts from the same checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.operators.joins import fits_broadcast
from airlag.operators.versions import latest_per_key, merge_latest
from airlag.schema import FLIGHT_KEY, FLIGHT_LEG_SCHEMA
from airlag.sources.readers import scan_parquet
from airlag.sources.sinks import sink_parquet

PARTITION = "flight_month"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def table_path(root: str) -> str:
    return f"{root.rstrip('/')}/table"


def staging_path(root: str, batch_id: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/_staging/batch={batch_id}/{attempt}"


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match `pattern` and hold a completely written table."""
    marks, fs = _fs(spark, f"{pattern}/_SUCCESS")
    return [file.getPath().getParent().toString() for file in fs.globStatus(marks) or ()]


def left_over(spark: SparkSession, root: str, batch_id: str) -> list[str]:
    """What stopped merges of this batch had staged completely."""
    return complete_tables(spark, staging_path(root, batch_id, "*"))


def with_partition(df: DataFrame) -> DataFrame:
    """Add the flight month partition column, 'YYYY-MM' of FL_DATE."""
    return df.withColumn(PARTITION, F.date_format("FL_DATE", "yyyy-MM"))


def _partitioned_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(PARTITION, T.StringType())])


def _read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    if not _exists(spark, table_path(root)):
        return None
    return scan_parquet(spark, table_path(root), _partitioned_schema(schema))


def read_current(spark: SparkSession, root: str, schema: T.StructType = FLIGHT_LEG_SCHEMA) -> DataFrame | None:
    """The current table, or None before the first merge."""
    table = _read_table(spark, root, schema)
    return None if table is None else table.drop(PARTITION)


def touched_months(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored rows of the flight months the updates touch, without the month column.

    A broadcast semi-join on the partition column: Spark prunes the other months' files at run
    time (dynamic partition pruning), so only the touched months are read.
    """
    months = F.broadcast(with_partition(updates).select(PARTITION).distinct())
    return stored.join(months, PARTITION, "left_semi").drop(PARTITION)


def stage_merge(spark: SparkSession, root: str, updates: DataFrame, path: str,
                key: Sequence[str] = FLIGHT_KEY, order: str = "RECEIVED_AT") -> None:
    """Write the merged rows of every month the updates touch to the staging table at `path`."""
    stored = _read_table(spark, root, updates.schema)
    if stored is None:
        sink_parquet(with_partition(latest_per_key(updates, key, order)), path)
        return
    touched = touched_months(stored, updates)
    # The newest update per key is used twice (to measure its keys, then to merge), so it is
    # kept. Keys within the broadcast limits let the touched months' other flights skip the
    # shuffle.
    newest = latest_per_key(updates, key, order).persist()
    try:
        small = fits_broadcast(newest.select(*key))
        merged = merge_latest(touched, newest, key, order, broadcast_keys=small, one_per_key=True)
        sink_parquet(with_partition(merged), path)
    finally:
        newest.unpersist()


def write_months(rows: DataFrame, root: str) -> None:
    """Replace the table's partitions of the months in `rows`.

    Rows are first gathered by month, in parts of even size, so a month gets few files.
    """
    sink_parquet(rows.hint("rebalance", F.col(PARTITION)), table_path(root), partition_by=[PARTITION],
                 replace_partitions_only=True)


def commit_merge(spark: SparkSession, root: str, path: str, schema: T.StructType = FLIGHT_LEG_SCHEMA) -> None:
    """Replace the table's partitions of the staged months from the staging table at `path`."""
    write_months(scan_parquet(spark, path, _partitioned_schema(schema)), root)


def merge_into_current(spark: SparkSession, root: str, updates: DataFrame, batch_id: str | None = None,
                       key: Sequence[str] = FLIGHT_KEY, order: str = "RECEIVED_AT") -> str:
    """Merge `updates` into the current table at `root`; returns the batch id used.

    A stored flight is replaced only by a record with a greater RECEIVED_AT; unknown flights are
    inserted; there is never more than one row per flight. Merging the same records again gives
    the same rows, and batches merged in any order give the same table. Pass a stable
    `batch_id` (such as a stream's batch number) to make a rerun of a stopped batch resume it.
    """
    batch_id = batch_id or uuid.uuid4().hex
    stopped = left_over(spark, root, batch_id)
    for path in stopped:
        updates = updates.unionByName(scan_parquet(spark, path, _partitioned_schema(updates.schema)).drop(PARTITION))
    if not stopped and not _exists(spark, table_path(root)):
        # First load: nothing stored can be lost, and a rerun recomputes the same rows from the
        # same records, so the months are written straight into the table.
        write_months(with_partition(latest_per_key(updates, key, order)), root)
        return batch_id
    path = staging_path(root, batch_id, uuid.uuid4().hex)
    stage_merge(spark, root, updates, path, key, order)
    commit_merge(spark, root, path, updates.schema)
    staged, fs = _fs(spark, path)
    fs.delete(staged, True)  # made by this call and no longer needed
    return batch_id
