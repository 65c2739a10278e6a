"""The departure and arrival-delay reports, under either counting rule set.

`reported` follows the published reports: every delivered row counts, flags and delays are
summed as given, and an empty denominator gives NULL. `operated` counts by flight status: a
flight is cancelled, diverted or completed; delays count only for the statuses that have
them, and empty groups get fixed fallbacks (0.0, +inf, -inf).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.ratios import safe_ratio
from airlag.operators.aggregates import (
    ARRIVAL_TOTALS,
    DEPARTURE_TOTALS,
    cause_total_name,
    flight_totals,
    merge_totals,
)
from airlag.operators.filters import filter_carriers, having_min_flights
from airlag.schema import (
    CAUSE_COLUMNS,
    CAUSE_MEANS,
    DEFAULT_CARRIERS,
    DEFAULT_MIN_FLIGHTS,
    DEFAULT_TOP_K,
    DEPARTURE_METRICS,
    OPERATED,
    PROFILES,
    REPORTED,
)

MONTH_CARRIER = ("MONTH", "OP_UNIQUE_CARRIER")
CARRIER = ("OP_UNIQUE_CARRIER",)


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def departure_metrics(profile: str) -> list[Column]:
    """Departure delay statistics and cancellation rate from departure totals."""
    _check(profile)
    if profile == REPORTED:
        return [
            safe_ratio(F.col("dep_sum"), F.col("dep_n")).alias("dep_delay_mean"),
            F.col("dep_min").alias("dep_delay_min"),
            F.col("dep_max").alias("dep_delay_max"),
            (F.col("sum_cancelled") / F.col("n_rows") * 100).alias("cancellation_rate"),
        ]
    return [
        F.coalesce(safe_ratio(F.col("op_dep_sum"), F.col("op_dep_n")), F.lit(0.0)).alias("dep_delay_mean"),
        F.coalesce(F.col("op_dep_min"), F.lit(float("inf"))).alias("dep_delay_min"),
        F.coalesce(F.col("op_dep_max"), F.lit(float("-inf"))).alias("dep_delay_max"),
        (F.col("n_cancelled") / F.col("n_rows") * 100).alias("cancellation_rate"),
    ]


def arrival_metrics(profile: str) -> list[Column]:
    """Completed-flight count, mean arrival delay and the five cause means from arrival totals.

    The five cause means share one denominator, the flights with a cause breakdown, so they
    do not add up to the arrival mean.
    """
    _check(profile)
    if profile == REPORTED:
        n_flights = F.col("n_rows") - F.col("sum_cancelled") - F.col("sum_diverted")
        return [
            n_flights.cast("double").alias("n_flights"),
            safe_ratio(F.col("sum_arr_delay"), n_flights).alias("arr_delay_mean"),
            *[
                safe_ratio(F.col(cause_total_name(c)), F.col("n_with_causes")).alias(m)
                for c, m in zip(CAUSE_COLUMNS, CAUSE_MEANS)
            ],
        ]
    d = F.col("op_n_with_causes")

    def mean(total: Column, denominator: Column) -> Column:
        return F.when(d > 0, F.coalesce(total, F.lit(0.0)) / denominator).otherwise(F.lit(0.0))

    return [
        F.col("n_completed").cast("double").alias("n_flights"),
        mean(F.col("op_sum_arr_delay"), F.col("n_completed")).alias("arr_delay_mean"),
        *[mean(F.col("op_" + cause_total_name(c)), d).alias(m) for c, m in zip(CAUSE_COLUMNS, CAUSE_MEANS)],
    ]


def departure_from_totals(totals: DataFrame, keys: Sequence[str], profile: str) -> DataFrame:
    return totals.select(*keys, *departure_metrics(profile))


def arrival_from_totals(totals: DataFrame, keys: Sequence[str], profile: str) -> DataFrame:
    return totals.select(*keys, *arrival_metrics(profile))


def departure_stats(
    flights: DataFrame,
    carriers: Iterable[str] | None = DEFAULT_CARRIERS,
    profile: str = REPORTED,
    keys: Sequence[str] = MONTH_CARRIER,
) -> DataFrame:
    """Mean, least and greatest departure delay and cancellation rate per group.

    One shuffle on the group keys, after a partial aggregation; the carrier list reaches the
    Parquet scan as a pushed filter.
    """
    _check(profile)
    totals = flight_totals(filter_carriers(flights, carriers), keys, DEPARTURE_TOTALS[profile])
    return departure_from_totals(totals, keys, profile)


def arrival_means(
    flights: DataFrame,
    profile: str = REPORTED,
    keys: Sequence[str] = CARRIER,
) -> DataFrame:
    """Completed flights, mean arrival delay and mean delay per cause per group, no cut."""
    _check(profile)
    totals = flight_totals(flights, keys, ARRIVAL_TOTALS[profile])
    return arrival_from_totals(totals, keys, profile)


def top_k(report: DataFrame, k: int = DEFAULT_TOP_K, metric: str = "arr_delay_mean",
          tie: str = "OP_UNIQUE_CARRIER") -> DataFrame:
    """The k rows with the highest metric, NULLs last, ties by `tie` ascending.

    orderBy next to limit plans as TakeOrderedAndProject: each task keeps its own k best
    rows and only those reach the final merge, so there is no global sort.
    """
    return report.orderBy(F.col(metric).desc_nulls_last(), F.col(tie).asc_nulls_last()).limit(k)


def top_delayed_carriers(
    flights: DataFrame,
    k: int = DEFAULT_TOP_K,
    profile: str = REPORTED,
    min_flights: int | None = None,
) -> DataFrame:
    """The k carriers with the worst mean arrival delay, with their cause means.

    The published rules apply no size cut; the second rule set keeps carriers with more than
    `min_flights` completed flights (default 500 for that profile).
    """
    _check(profile)
    if min_flights is None and profile == OPERATED:
        min_flights = DEFAULT_MIN_FLIGHTS
    means = having_min_flights(arrival_means(flights, profile), min_flights)
    return top_k(means, k)


def ranked_within(report: DataFrame, partition: Sequence[str], k: int | None,
                  metric: str = "arr_delay_mean", tie: str = "OP_UNIQUE_CARRIER") -> DataFrame:
    """Number the rows of each partition 1, 2, ... by metric descending, NULLs last, ties by
    `tie`, keeping the first k. Runs on an already aggregated report, so a partition is small."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc_nulls_last(), F.col(tie).asc_nulls_last())
    ranked = report.withColumn("position", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("position") <= k)


def shared_report_totals(flights: DataFrame, profile: str = REPORTED) -> DataFrame:
    """Totals per (month, carrier) for both reports of a profile, from one scan of the flights."""
    _check(profile)
    return flight_totals(flights, MONTH_CARRIER, DEPARTURE_TOTALS[profile] + ARRIVAL_TOTALS[profile])


def reports_from_totals(
    totals: DataFrame,
    profile: str = REPORTED,
    carriers: Iterable[str] | None = DEFAULT_CARRIERS,
    k: int = DEFAULT_TOP_K,
    min_flights: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The departure report and the top-k arrival report from shared (month, carrier) totals."""
    departure = departure_from_totals(filter_carriers(totals, carriers), MONTH_CARRIER, profile)
    per_carrier = merge_totals(totals, CARRIER, ARRIVAL_TOTALS[profile])
    if min_flights is None and profile == OPERATED:
        min_flights = DEFAULT_MIN_FLIGHTS
    arrival = top_k(having_min_flights(arrival_from_totals(per_carrier, CARRIER, profile), min_flights), k)
    return departure, arrival


__all__ = [
    "DEPARTURE_METRICS", "MONTH_CARRIER", "CARRIER", "departure_metrics", "arrival_metrics",
    "departure_stats", "arrival_means", "top_k", "top_delayed_carriers", "ranked_within",
    "shared_report_totals", "reports_from_totals", "departure_from_totals", "arrival_from_totals",
]
