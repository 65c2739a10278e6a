"""Contiguous shards of nearly equal size, from global prefix sums over an ordered table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.llm.tables import written


def with_running_totals(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add, in the order of the columns `order`: `_index`, the rows before this one, and `_before`, their total size.

    The table is split by ranges of the order; each part is summed on its own, and the totals of
    the parts (one row each) give what lies before each part. Rows equal in `order` come in any
    order among themselves; include a unique column to fix it. `size` must not be null.
    """
    parts = written(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "parts")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_part").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size_before"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")))
    inside = Window.partitionBy("_part").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.withColumn("_index", F.row_number().over(inside).cast("long") - 1)
            .withColumn("_before", F.sum(size).over(running) - F.col(size))
            .join(F.broadcast(offsets), "_part")
            .withColumn("_index", F.col("_index") + F.col("_rows_before"))
            .withColumn("_before", F.col("_before") + F.col("_size_before"))
            .drop("_part", "_rows_before", "_size_before"))


def balanced_shards(rows: DataFrame, shards: int = 16, order: str = "doc_id", size: str = "size") -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot`, the place in the shard, counted from 0.

    In the order of `order`, the total size is cut into equal stretches; a row belongs to the
    stretch that holds its middle. So shards are contiguous and differ from an equal share by at
    most the size of one row. Columns named `shard` or `slot` are replaced. A shard stays empty if
    a row is larger than its share; an empty table gives no rows. Sizes must be whole and positive.
    """
    # Packed into one column, the rows' own columns can have any names.
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(order).alias("order"), F.col(size).alias("size"))
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("total"))
    middle = 2 * F.col("_before") + F.col("size")
    placed = written(with_running_totals(packed, ["order"], "size").join(F.broadcast(total)).select(
        "row", "_index", F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard")), "placed")
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))  # one row for each shard
    return (placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_index") - F.col("_first"))
            .select("row.*", "shard", "slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, `shard=N`, with its rows in the order of their slots."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def text_size(text: Column | str = "text") -> Column:
    """UTF-8 bytes of a text (0 for null) and one for the line end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, in the order of doc_id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return balanced_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
