"""Partition layout of a staged table, and of work that holds its rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts or groups in memory.
ROWS_A_TASK = 250_000


def spread_rows(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over `partitions` partitions with no key (round-robin).

    Spark sorts each input partition before a round-robin shuffle, so a retried task sends
    every row to the same partition as the first attempt.
    """
    return df.repartition(partitions)


def tasks_for(df: DataFrame) -> int:
    """How many tasks should share the rows of `df`: one per `ROWS_A_TASK`, and at least one per core.

    Spark sizes shuffled partitions by their compressed bytes, and narrow flight records compress so
    well that a usual partition holds millions of them. Counts the rows, which for a Parquet table reads its
    footers only.
    """
    return max(-(-df.count() // ROWS_A_TASK), df.sparkSession.sparkContext.defaultParallelism)


def gather_rows(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Bring rows with equal `keys` together, in `tasks` partitions or as many as Spark chooses."""
    return df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)


def partition_count(df: DataFrame) -> int:
    """Partitions that the rows of `df` are planned to lie in, empty ones included; no job runs."""
    return df._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition, as (partition_id, n_rows); computed on the executors."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n_rows"))


def layout_summary(df: DataFrame) -> DataFrame:
    """One row: total rows and the number of non-empty partitions."""
    return partition_sizes(df).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_partitions"))
