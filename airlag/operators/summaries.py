"""Figures for dashboards: subtotals over every mix of keys, and how sure a ranking is."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.functions.status import is_completed
from airlag.operators.layout import gather_rows
from airlag.schema import DEFAULT_TOP_K

SUBTOTAL_KEYS = {"MONTH": "all_months", "OP_UNIQUE_CARRIER": "all_carriers", "ORIGIN": "all_airports"}
REDRAWS = 4000


def subtotals(flights: DataFrame, tasks: int | None = None) -> DataFrame:
    """Delay and cancellation figures for every combination of month, carrier and airport, and all their subtotals.

    A column that a subtotal runs over is NULL and its flag (`all_months`, ...) true, so that flights
    without a month stay a group of their own. Each aircraft's flights are brought together first, shared
    among `tasks`. There they are summed per combination, and the sums per grouping, so only
    figures without aircraft are shuffled again.
    """
    arrived = F.when(is_completed(), F.col("ARR_DELAY"))
    measures = {"n_flights": F.count(F.lit(1)), "delay": F.sum("DEP_DELAY"), "delays": F.count("DEP_DELAY"),
                "arrival": F.sum(arrived), "arrivals": F.count(arrived), "cancelled": F.sum("CANCELLED")}
    keys = list(SUBTOTAL_KEYS)
    used = flights.select(*keys, "TAIL_NUM", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED")
    sums = gather_rows(used, "TAIL_NUM", tasks=tasks).groupBy(*keys, "TAIL_NUM").agg(*[m.alias(name) for name, m in measures.items()])
    groupings = F.array(*[
        F.struct(*[F.lit(over).alias(flag) for over, flag in zip(outside, SUBTOTAL_KEYS.values())],
                 *[F.when(F.lit(not over), F.col(key)).alias(key) for over, key in zip(outside, keys)])
        for outside in product((False, True), repeat=len(keys))])
    per_aircraft = sums.select("TAIL_NUM", *measures, F.inline(groupings)).groupBy(*SUBTOTAL_KEYS.values(), *keys, "TAIL_NUM").agg(
        *[F.sum(name).alias(name) for name in measures])
    totals = per_aircraft.groupBy(*SUBTOTAL_KEYS.values(), *keys).agg(
        F.count("TAIL_NUM").alias("n_aircraft"), *[F.sum(name).alias(name) for name in measures])
    return totals.select(
        *SUBTOTAL_KEYS.values(), *keys, "n_flights", "n_aircraft", F.try_divide("delay", "delays").alias("dep_delay_mean"),
        F.try_divide("arrival", "arrivals").alias("arr_delay_mean"),
        (F.col("cancelled") / F.col("n_flights") * 100).alias("cancellation_rate"))


def _mean_delays(totals: np.ndarray) -> np.ndarray:
    """The ranking's mean arrival delay from sums (last axis): NaN where a part is unknown or nothing was completed."""
    rows, delay, delays, cancelled, cancelled_known, diverted, diverted_known = np.moveaxis(totals, -1, 0)
    completed = rows - cancelled - diverted
    known = (delays > 0) & (cancelled_known > 0) & (diverted_known > 0) & (completed != 0)
    return np.where(known, delay / np.where(known, completed, 1), np.nan)


def ranking_certainty(flights: DataFrame, k: int = DEFAULT_TOP_K, redraws: int = REDRAWS, seed: int = 7) -> DataFrame:
    """Per carrier: its mean arrival delay, how likely it is among the `k` worst, and between which values the mean lies.

    Had the period held other days of the same kind, the ranking would differ. So as many days as
    there are get drawn anew with replacement, `redraws` times, and ranked each time. A redraw only
    needs the sums of each carrier and day. This table, a row for each day and carrier however many flights there
    are, goes to every task, and the tasks share the redraws.
    """
    flags = [F.coalesce(F.sum("CANCELLED"), F.lit(0.0)), F.count("CANCELLED"), F.coalesce(F.sum("DIVERTED"), F.lit(0.0)), F.count("DIVERTED")]
    sums = [F.count(F.lit(1)), F.coalesce(F.sum("ARR_DELAY"), F.lit(0.0)), F.count("ARR_DELAY"), *flags]
    days = flights.groupBy("FL_DATE", "OP_UNIQUE_CARRIER").agg(F.array(*[s.cast("double") for s in sums]).alias("sums")).toArrow()
    carriers, carrier = np.unique(days["OP_UNIQUE_CARRIER"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    dates, date = np.unique(days["FL_DATE"].to_numpy(), return_inverse=True)
    totals = np.zeros((len(dates), len(carriers), len(sums)))
    if len(days):
        totals[date, carrier] = days["sums"].combine_chunks().flatten().to_numpy().reshape(len(days), -1)
    spark = flights.sparkSession
    shared = spark.sparkContext.broadcast(totals)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = shared.value
        for batch in batches:
            days = len(totals)
            times = np.array([np.random.default_rng([seed, i]).multinomial(days, np.full(days, 1 / days))
                              for i in batch.column(0).to_pylist()])
            drawn = np.tensordot(times, totals, 1)
            means = _mean_delays(drawn)
            # Highest mean first, unknown ones last, ties by carrier; carriers without a flight are not ranked.
            order = np.argsort(np.where(drawn[:, :, 0] > 0, np.where(np.isnan(means), 1e300, -means), np.inf), axis=1, kind="stable")
            place = np.argsort(order, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(means.shape[1]), len(means))), pa.array(means.ravel(), from_pandas=True),
                 pa.array(((place < k) & (drawn[:, :, 0] > 0)).ravel())], names=["carrier", "mean", "listed"])

    found = _mean_delays(totals.sum(axis=0)) if len(carriers) else []
    names = spark.createDataFrame([(i, c, None if np.isnan(m) else float(m)) for i, (c, m) in enumerate(zip(carriers.tolist(), found))],
                                  "carrier long, OP_UNIQUE_CARRIER string, arr_delay_mean double")
    if not len(carriers):
        draws = spark.createDataFrame([], "carrier long, mean double, listed boolean")
    else:
        draws = spark.range(redraws).mapInArrow(draw, "carrier long, mean double, listed boolean")
    shares = draws.groupBy("carrier").agg(
        F.avg(F.col("listed").cast("double")).alias("top_ten_share"), F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    usual = F.col("arr_delay_mean").isNotNull()
    return names.join(shares, "carrier").select(
        "OP_UNIQUE_CARRIER", "arr_delay_mean", "top_ten_share", *[F.when(usual, F.col("ends")[i]).alias(c) for i, c in
                                                                 enumerate(("mean_low", "mean_high"))])
