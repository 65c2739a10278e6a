"""Repeated and revised flight records: jobs against their specification SQL, and merge laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlag.operators.versions import latest_per_key, merge_latest
from airlag.plans import versions as V
from airlag.plans.current_table import merge_into_current, read_current
from airlag.sources.readers import read_flight_legs
from tests.oracle import assert_same_rows

CASES = [
    ("dedupe_flight_legs", V.DEDUPE_FLIGHT_LEGS_SQL),
    ("current_flight_legs", V.CURRENT_FLIGHT_LEGS_SQL),
    ("merge_flight_revisions", V.MERGE_FLIGHT_REVISIONS_SQL),
    ("monthly_departure_stats_current", V.MONTHLY_DEPARTURE_STATS_CURRENT_SQL),
    ("top_delayed_carriers_current", V.TOP_DELAYED_CARRIERS_CURRENT_SQL),
    ("late_receipt_summary", V.LATE_RECEIPT_SUMMARY_SQL),
    ("revision_audit", V.REVISION_AUDIT_SQL),
    ("tail_daily_legs", V.TAIL_DAILY_LEGS_SQL),
    ("on_time_performance", V.ON_TIME_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_version_job_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(V, name)(spark, path), path, sql) > 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dedupe_is_idempotent(spark, odd, scratch):
    once = V.dedupe_flight_legs(spark, odd, out_dir=f"{scratch}/a")
    once.write.parquet(f"{scratch}/again/flight_legs.parquet")
    twice = V.dedupe_flight_legs(spark, f"{scratch}/again", out_dir=f"{scratch}/b")
    assert _rows(once) == _rows(twice)


def test_merge_batches_in_any_order_give_the_same_table(spark, odd, scratch):
    flights = read_flight_legs(spark, odd)
    cut = F.lit(dt.datetime(2029, 7, 20, tzinfo=dt.timezone.utc)).cast("timestamp")
    early, late = flights.where(F.col("RECEIVED_AT") < cut), flights.where(F.col("RECEIVED_AT") >= cut)
    parts = late.randomSplit([1.0, 1.0, 1.0], seed=7)
    expected = _rows(latest_per_key(flights))
    for name, order in [("fwd", parts), ("rev", parts[::-1])]:
        root = f"{scratch}/{name}"
        merge_into_current(spark, root, early)
        for p in order:
            merge_into_current(spark, root, p)
        assert _rows(read_current(spark, root)) == expected
    # merging the same rows again changes nothing
    merge_into_current(spark, f"{scratch}/fwd", late)
    assert _rows(read_current(spark, f"{scratch}/fwd")) == expected


def test_merge_never_lets_an_older_record_win(spark):
    # made-up records for the test: one flight delivered at 10:00, revised at 12:00
    schema = "FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, ARR_DELAY double, RECEIVED_AT timestamp"
    d = dt.date(2029, 1, 5)
    stored = spark.createDataFrame([(d, "AA", 1, "XYZ", 30.0, dt.datetime(2029, 2, 1, 12))], schema)
    older = spark.createDataFrame([(d, "AA", 1, "XYZ", 10.0, dt.datetime(2029, 2, 1, 10)),
                                   (d, "AA", 2, "XYZ", None, dt.datetime(2029, 2, 1, 9))], schema)
    for broadcast in (False, True):
        merged = _rows(merge_latest(stored, older, broadcast_keys=broadcast).select("OP_CARRIER_FL_NUM", "ARR_DELAY"))
        assert merged == [(1, 30.0), (2, None)]


def test_merge_stopped_while_replacing_partitions_resumes_from_staging(spark, odd, scratch):
    import os
    import shutil

    from airlag.plans.current_table import stage_merge, staging_path, table_path

    flights = read_flight_legs(spark, odd)
    cut = F.lit(dt.datetime(2029, 7, 20, tzinfo=dt.timezone.utc)).cast("timestamp")
    early, late = flights.where(F.col("RECEIVED_AT") < cut), flights.where(F.col("RECEIVED_AT") >= cut)
    root = f"{scratch}/current"
    merge_into_current(spark, root, early, batch_id="initial")
    # the later batch was staged, then the job stopped while replacing partitions and one
    # touched month was lost
    stage_merge(spark, root, late, staging_path(root, "later", "stopped"))
    month = late.select(F.date_format("FL_DATE", "yyyy-MM")).first()[0]
    shutil.rmtree(os.path.join(table_path(root), f"flight_month={month}"))
    merge_into_current(spark, root, late, batch_id="later")
    assert _rows(read_current(spark, root)) == _rows(latest_per_key(flights))
    # what the stopped job left is still there when more deliveries come with the same batch id
    newer = flights.limit(5).withColumn("RECEIVED_AT", F.col("RECEIVED_AT") + F.expr("interval 1 year"))
    merge_into_current(spark, root, newer, batch_id="later")
    assert _rows(read_current(spark, root)) == _rows(latest_per_key(flights.unionByName(newer)))
    months = sorted(d for d in os.listdir(table_path(root)) if d.startswith("flight_month="))
    assert len(months) >= 6


def test_merge_rewrites_only_touched_months(spark, odd, scratch):
    import os

    from airlag.plans.current_table import table_path

    flights = read_flight_legs(spark, odd)
    root = f"{scratch}/current"
    merge_into_current(spark, root, flights)
    before = {d: sorted(os.listdir(os.path.join(table_path(root), d)))
              for d in os.listdir(table_path(root)) if d.startswith("flight_month=")}
    march = flights.where(F.month("FL_DATE") == 3).limit(3)
    merge_into_current(spark, root, march)
    after = {d: sorted(os.listdir(os.path.join(table_path(root), d)))
             for d in os.listdir(table_path(root)) if d.startswith("flight_month=")}
    changed = {d for d in before if before[d] != after[d]}
    assert changed == {"flight_month=2029-03"}
    assert _rows(read_current(spark, root)) == _rows(latest_per_key(flights))


def test_merge_of_a_table_with_its_own_rows(spark, odd):
    current = latest_per_key(read_flight_legs(spark, odd))
    for broadcast in (False, True):
        assert _rows(merge_latest(current, current.limit(50), broadcast_keys=broadcast)) == _rows(current)
