"""Joins against a side whose size is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast to every task only within both limits; a larger one is shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = 8  # bytes counted for every value that is not text or binary


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """Rows and an upper estimate of the data bytes of `df`, from one aggregation.

    Text and binary values count their length, every other value eight bytes.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    fixed = len(df.schema.fields) - len(text)
    lengths = [F.coalesce(F.length(F.col(c)), F.lit(0)).cast("long") for c in text]
    per_row = sum(lengths, F.lit(fixed * _FIXED_WIDTH).cast("long"))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(per_row), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when `df` is within both broadcast limits, measured by running it."""
    rows, size = estimated_size(df)
    return rows <= max_rows and size <= max_bytes


def join_small_side(big: DataFrame, small: DataFrame, on: Column | str | list[str], how: str = "inner",
                    max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only after measuring it.

    The measurement runs over the small side alone (a filtered, column-pruned scan). Within the
    limits the join is a map-side broadcast hash join and `big` is never shuffled; beyond them
    Spark plans a shuffle join, where adaptive execution splits skewed keys.
    """
    if fits_broadcast(small, max_rows, max_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)
