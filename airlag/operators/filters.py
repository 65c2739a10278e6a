"""Row filters used by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_carriers(flights: DataFrame, carriers: Iterable[str] | None) -> DataFrame:
    """Keep flights of the listed carriers, matched exactly (case and spaces matter).

    The predicate is a plain IN list, so Parquet scans receive it as a pushed filter.
    `None` keeps every carrier.
    """
    if carriers is None:
        return flights
    return flights.where(F.col("OP_UNIQUE_CARRIER").isin(list(carriers)))


def having_min_flights(report: DataFrame, min_flights: int | None, column: str = "n_flights") -> DataFrame:
    """Keep groups with strictly more than `min_flights` flights; `None` keeps all."""
    if min_flights is None:
        return report
    return report.where(F.col(column) > F.lit(min_flights))
