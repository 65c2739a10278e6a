"""The report kept current delivery by delivery: specification SQL, any split into deliveries, and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airlag.operators.versions import latest_per_key
from airlag.plans import refresh as R
from airlag.sources.readers import read_flight_legs
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_after_every_batch_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(R.refresh_monthly_report(spark, path), path, R.REFRESH_MONTHLY_REPORT_SQL) > 100


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_deliveries_of_any_size_give_the_same_report_and_repeats_change_nothing(spark, odd, scratch):
    flights = read_flight_legs(spark, odd)
    whole = _rows(R.refresh_monthly_report(spark, odd, out_dir=f"{scratch}/whole"))
    days = [r[0] for r in flights.select(R.received_on().alias("d")).distinct().orderBy("d").collect()]
    cuts = [days[0], days[len(days) // 3], days[len(days) // 2], days[-1]]
    for since, until in zip([None, *cuts], cuts):
        part = flights.where(R.received_on() <= F.lit(until))
        part = part if since is None else part.where(R.received_on() > F.lit(since))
        R.apply_delivery(spark, f"{scratch}/parts", part)
    assert _rows(R.read_report(spark, f"{scratch}/parts")) == whole
    R.apply_delivery(spark, f"{scratch}/parts", part)  # the last delivery once more
    R.apply_delivery(spark, f"{scratch}/parts", part.limit(0))
    assert _rows(R.read_report(spark, f"{scratch}/parts")) == whole


def test_last_figures_equal_those_of_the_current_flights(spark, odd):
    found = R.refresh_monthly_report(spark, odd)
    last = found.groupBy(*R.GROUP).agg(*[F.max_by(c, "batch_date").alias(c) for c in
                                        ("n_flights", "dep_delay_mean", "dep_delay_min", "dep_delay_max")])
    now = latest_per_key(read_flight_legs(spark, odd)).groupBy(F.trunc("FL_DATE", "month").alias("flight_month"), "OP_UNIQUE_CARRIER")
    assert _rows(last) == _rows(now.agg(F.count(F.lit(1)), F.avg("DEP_DELAY"), F.min("DEP_DELAY"), F.max("DEP_DELAY")))
