"""Tables that a multi-step operator writes between its steps, and samples of known size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.session import run_dir

#: Size of the bitmap that tells which rows are wanted: 8 MB, whatever their number.
FILTER_BITS = 1 << 26


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder under the shared folder, and read back.

    Later steps start from the files, so a lost executor never recomputes earlier steps.
    """
    spark = df.sparkSession
    path = run_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, limit: int, per: str | None = None) -> DataFrame:
    """About `limit` rows chosen by a hash of `key`, or about `limit` of each value of `per`.

    All rows where there are fewer. The choice depends on the keys alone, not on their order.
    """
    groups = [per] if per else []
    counts = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    joined = rows.join(F.broadcast(counts), per) if per else rows.crossJoin(F.broadcast(counts))
    return joined.where(place * F.col("_rows") < F.lit(float(limit))).drop("_rows")


def rows_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose `id` is in `ids`, and a few others, found without moving any row.

    Each task looks its ids up in a bitmap of fixed size. The more ids there are, the more other
    rows pass as well; joins on the id leave them out.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = (ids.select(bucket.alias("bucket"), bit.alias("bit")).distinct().repartition("bucket")
               .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", bucket).join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def crossed_blocks(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """`rows` (with id and component) in blocks, so that any two of a group in different components meet in one.

    Adds `block`, `side` and `crossed`, which tells that only rows of different sides need comparing
    there. The members of a group's largest component never meet each other, so a few outsiders in
    a large group cost little. A side has about `limit` rows, and a block at most two sides. Groups
    of one component are left out.
    """
    counts = rows.groupBy(group, "component").agg(F.count(F.lit(1)).alias("_n"))
    counts = (counts.groupBy(group).agg(F.max_by("component", "_n").alias("_main"), F.max("_n").alias("_in_main"),
                                        F.sum("_n").alias("_all")).where("_all > _in_main")
              .select(group, "_main", F.ceil(F.col("_in_main") / limit).alias("_main_sides"),
                      F.ceil((F.col("_all") - F.col("_in_main")) / limit).alias("_other_sides")))
    inside, place = F.col("component") == F.col("_main"), F.xxhash64("id", F.lit("side"))
    side = F.when(inside, F.col("_other_sides") + F.pmod(place, "_main_sides")).otherwise(F.pmod(place, "_other_sides"))
    last = F.col("_other_sides") + F.when(inside, 0).otherwise(F.col("_main_sides")) - 1
    return (rows.join(counts, group).withColumn("side", side.cast("int"))
            .withColumn("_with", F.explode(F.sequence(F.lit(0), last.cast("int"))))
            .withColumn("crossed", F.col("side") != F.col("_with"))
            .withColumn("block", F.xxhash64(group, F.least("side", "_with"), F.greatest("side", "_with")))
            .select(*rows.columns, "block", "side", "crossed"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches whose rows are sorted by the first column so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if held and (cut or held[-1].column(0)[0].as_py() != key[0]):
            same = int(np.searchsorted(key, held[-1].column(0)[0].as_py(), side="right"))
            yield pa.Table.from_batches([*held, batch.slice(0, same)])
            batch, cut, held = batch.slice(same), cut - same, []
        if cut > 0:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
