"""Per-group totals behind every report.

Each report is a two-step computation: per-group totals (sums, counts, minima, maxima), then
ratios of those totals. Totals are plain Spark aggregates, so they run with a partial
aggregation before the shuffle and a final one after it; a group that holds a third of all
rows costs no more than any other. Because every total is decomposable, totals computed at a
fine grain (month and carrier) can be merged to a coarse one (carrier) without re-reading the
flights, which is how both reports share one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.functions.status import is_cancelled, is_completed, is_diverted
from airlag.schema import CAUSE_COLUMNS, OPERATED, REPORTED


@dataclass(frozen=True)
class Total:
    """A named aggregate over flight rows and the aggregate that merges partial results."""

    name: str
    build: Callable[[], Column]
    merge: Callable[[Column], Column]


def _sum_of(name: str) -> Callable[[], Column]:
    return lambda: F.sum(name)


def _count_if(cond: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(cond())


def _sum_when(cond: Callable[[], Column], name: str) -> Callable[[], Column]:
    return lambda: F.sum(F.when(cond(), F.col(name)))


def _with_weather() -> Column:
    return is_completed() & F.col("WEATHER_DELAY").isNotNull()


def cause_total_name(cause: str) -> str:
    return f"sum_{cause.lower()}"


_TOTALS: dict[str, Total] = {
    t.name: t
    for t in [
        Total("n_rows", lambda: F.count(F.lit(1)), F.sum),
        # Published rules: flags and delays summed as given, NULL adding nothing.
        Total("sum_cancelled", _sum_of("CANCELLED"), F.sum),
        Total("sum_diverted", _sum_of("DIVERTED"), F.sum),
        Total("dep_sum", _sum_of("DEP_DELAY"), F.sum),
        Total("dep_n", lambda: F.count("DEP_DELAY"), F.sum),
        Total("dep_min", lambda: F.min("DEP_DELAY"), F.min),
        Total("dep_max", lambda: F.max("DEP_DELAY"), F.max),
        Total("sum_arr_delay", _sum_of("ARR_DELAY"), F.sum),
        *[Total(cause_total_name(c), _sum_of(c), F.sum) for c in CAUSE_COLUMNS],
        Total("n_with_causes", lambda: F.count("LATE_AIRCRAFT_DELAY"), F.sum),
        # Second rule set: every flight has one status; delays count by status.
        Total("n_cancelled", _count_if(is_cancelled), F.sum),
        Total("n_diverted", _count_if(is_diverted), F.sum),
        Total("n_completed", _count_if(is_completed), F.sum),
        Total("op_dep_sum", _sum_when(lambda: ~is_cancelled(), "DEP_DELAY"), F.sum),
        Total("op_dep_n", lambda: F.count(F.when(~is_cancelled(), F.col("DEP_DELAY"))), F.sum),
        Total("op_dep_min", lambda: F.min(F.when(~is_cancelled(), F.col("DEP_DELAY"))), F.min),
        Total("op_dep_max", lambda: F.max(F.when(~is_cancelled(), F.col("DEP_DELAY"))), F.max),
        Total("op_sum_arr_delay", _sum_when(is_completed, "ARR_DELAY"), F.sum),
        Total("op_n_with_causes", _count_if(_with_weather), F.sum),
        *[Total("op_" + cause_total_name(c), _sum_when(_with_weather, c), F.sum) for c in CAUSE_COLUMNS],
    ]
}

DEPARTURE_TOTALS = {
    REPORTED: ["n_rows", "sum_cancelled", "dep_sum", "dep_n", "dep_min", "dep_max"],
    OPERATED: ["n_rows", "n_cancelled", "op_dep_sum", "op_dep_n", "op_dep_min", "op_dep_max"],
}
ARRIVAL_TOTALS = {
    REPORTED: ["n_rows", "sum_cancelled", "sum_diverted", "sum_arr_delay",
               *[cause_total_name(c) for c in CAUSE_COLUMNS], "n_with_causes"],
    OPERATED: ["n_completed", "op_sum_arr_delay", "op_n_with_causes",
               *["op_" + cause_total_name(c) for c in CAUSE_COLUMNS]],
}
STATUS_TOTALS = ["n_rows", "n_completed", "n_cancelled", "n_diverted"]


def _unique(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))


def flight_totals(flights: DataFrame, keys: Sequence[str], totals: Iterable[str]) -> DataFrame:
    """One row per group of `keys` with the named totals; NULL keys form their own group."""
    names = _unique(totals)
    return flights.groupBy(*keys).agg(*[_TOTALS[n].build().alias(n) for n in names])


def merge_totals(totals: DataFrame, keys: Sequence[str], names: Iterable[str]) -> DataFrame:
    """Merge totals of finer groups into groups of `keys`, without touching the flights again."""
    names = _unique(names)
    return totals.groupBy(*keys).agg(*[_TOTALS[n].merge(F.col(n)).alias(n) for n in names])


def count_rows(df: DataFrame) -> DataFrame:
    """The row count as a one-row DataFrame; Parquet answers it from file metadata."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
