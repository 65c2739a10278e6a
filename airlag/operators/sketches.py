"""Approximate per-group statistics with stated error bounds.

Quantiles use Spark's percentile_approx (a Greenwald-Khanna summary per group and task,
merged after the shuffle); distinct counts use HyperLogLog++. Both keep a bounded summary per
group instead of the group's values, so a group holding a third of all rows costs no more
memory than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx returns a value within rank error 1/accuracy * n; 10 000 gives 0.01 %.
DEFAULT_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 1 % makes a 5 % bound a five-sigma event.
DEFAULT_RSD = 0.01


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group with at least one non-NULL value: the exact value count `n_values` and the
    requested quantiles, each an actual value of the group within rank error n/accuracy."""
    values = df.where(F.col(column).isNotNull())
    q = F.percentile_approx(column, list(quantiles), accuracy).alias("_q")
    out = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values"), q)
    return out.select(*keys, "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str,
                    rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per group: the exact row count `n_rows` and an estimate of the distinct non-NULL values
    of `column` (0 when there are none)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(column, rsd).alias(name),
    )
