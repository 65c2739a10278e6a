"""Disruptions, spreading delay, level shifts, subtotals and ranking certainty: SQL, direct solutions and hand-made cases."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.operators import network, summaries
from airlag.operators.reports import top_delayed_carriers
from airlag.schema import FLIGHT_LEG_SCHEMA
from tests.oracle import assert_same_rows


def flights(spark, rows):
    """Made-up flights from dictionaries; other columns are NULL."""
    names = FLIGHT_LEG_SCHEMA.fieldNames()
    base = {"FL_DATE": dt.date(2029, 1, 1), "OP_UNIQUE_CARRIER": "AA", "ORIGIN": "JFK", "DEST": "LAX", "CANCELLED": 0.0, "DIVERTED": 0.0}
    return spark.createDataFrame([tuple((base | r).get(c) for c in names) for r in rows], FLIGHT_LEG_SCHEMA)


def test_disruptions_by_hand(spark):
    def hour(day, h, hit, well, carrier="AA"):
        at = dt.datetime(2029, 1, day, h, 20, tzinfo=dt.timezone.utc)
        return [{"SCHED_DEP": at, "DEP_DELAY": 31.0, "OP_UNIQUE_CARRIER": carrier}] * hit + [{"SCHED_DEP": at, "DEP_DELAY": 30.0}] * well

    rows = hour(1, 23, 2, 1) + hour(2, 0, 3, 0, "DL") + hour(2, 1, 2, 2) + hour(2, 2, 2, 0) + hour(2, 3, 3, 0)
    found = sorted(tuple(r) for r in network.disrupted_hours(flights(spark, rows)).withColumn(
        "started_at", F.unix_seconds("started_at") / 3600 % 24).withColumn("ended_at", F.unix_seconds("ended_at") / 3600 % 24).collect())
    assert found == [("JFK", 3, 4, 3, 3, 0, 1), ("JFK", 23, 1, 6, 5, 0, 2)]  # the first run crosses midnight


def test_spread_scores_of_a_large_network_are_the_same(spark):
    late = [("A", "B", 30.0), ("B", "C", 10.0), ("A", "C", 5.0), ("C", "C", 1.0), ("D", "B", 7.0)]
    rows = flights(spark, [{"ORIGIN": a, "DEST": b, "ARR_DELAY": m} for a, b, m in late])
    found = {r["airport"]: r for r in network.spread_scores(rows).collect()}
    airports = spark.createDataFrame([(a, r["late_minutes_in"]) for a, r in found.items()], "airport string, late_minutes_in double")
    rounds = {r["airport"]: r["spread_score"] for r in network._scores_of_many(network.late_routes(rows), airports, tolerance=0.5).collect()}
    assert all(abs(rounds[a] - r["spread_score"]) < 0.02 for a, r in found.items()) and set(rounds) == set(found)
    assert network.spread_scores(rows.limit(0)).count() == 0


def cost(values, begins):
    parts = [values[a:b] for a, b in zip(begins, [*begins[1:], len(values)])]
    return (sum(((p - p.mean()) ** 2).sum() for p in parts)
            + 3 * len(parts) * np.square(np.diff(values)).mean() / 2 * np.log(len(values)))


def test_certainty_with_one_rare_carrier(spark):
    rows = [{"FL_DATE": dt.date(2029, 1, 1 + day), "OP_UNIQUE_CARRIER": c, "ARR_DELAY": float(day)} for day in range(4) for c in ("AA", "DL")]
    rows += [{"FL_DATE": dt.date(2029, 1, 1), "OP_UNIQUE_CARRIER": "ZW", "ARR_DELAY": 90.0},
             {"FL_DATE": dt.date(2029, 1, 1), "OP_UNIQUE_CARRIER": "QM", "CANCELLED": 1.0}]
    found = {r["OP_UNIQUE_CARRIER"]: r for r in summaries.ranking_certainty(flights(spark, rows), k=2).collect()}
    drawn = 1 - 0.75 ** 4  # how often four draws from four days hold the first one
    assert found["ZW"]["top_ten_share"] == pytest.approx(drawn, abs=0.03) and found["AA"]["top_ten_share"] == 1
    assert found["ZW"]["mean_low"] == found["ZW"]["mean_high"] == 90 and found["QM"]["arr_delay_mean"] is None
    assert found["DL"]["top_ten_share"] == pytest.approx(1 - drawn, abs=0.03) and found["QM"]["top_ten_share"] == 0
    assert summaries.ranking_certainty(flights(spark, []).limit(0)).count() == 0
