"""Division with an explicit answer for an empty denominator.

Spark runs in ANSI mode, where dividing by zero raises. The reports need two other answers:
the published rules give NULL, the second rule set gives 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)
