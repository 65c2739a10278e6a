"""Properties of the reports over generated flights, and the command-line jobs end to end."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airlag import cli
from airlag.operators.reports import departure_stats, top_delayed_carriers
from airlag.plans.pipeline import PARQUET, run_reports
from airlag.schema import STAGED_SCHEMA
from airlag.sources.sinks import sink_staged_csv
from tests.oracle import _norm

# Generated flights with whole-minute delays (made up for the tests). A clean flight is
# consistent: a cancelled one has no delays, a diverted one no arrival delay, and causes are
# all set (summing to the arrival delay) or all empty.
CARRIERS = ["AA", "DL", "UA", "B6"]


@st.composite
def clean_flight(draw):
    month = draw(st.integers(1, 4))
    carrier = draw(st.sampled_from(CARRIERS))
    status = draw(st.sampled_from(["completed"] * 6 + ["cancelled", "diverted"]))
    dep = float(draw(st.integers(-30, 300)))
    if status == "cancelled":
        return (month, carrier, None, None, 1.0, 0.0, None, None, None, None, None)
    if status == "diverted":
        return (month, carrier, dep, None, 0.0, 1.0, None, None, None, None, None)
    arr = float(draw(st.integers(-40, 300)))
    if arr >= 15:
        c1 = float(draw(st.integers(0, int(arr))))
        rest = arr - c1
        return (month, carrier, dep, arr, 0.0, 0.0, c1, 0.0, rest, 0.0, 0.0)
    return (month, carrier, dep, arr, 0.0, 0.0, None, None, None, None, None)


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(clean_flight(), min_size=1, max_size=60))
def test_rule_sets_agree_on_clean_flights(spark, rows):
    flights = spark.createDataFrame(rows, STAGED_SCHEMA)
    reported = {(r[0], r[1]): r for r in departure_stats(flights, CARRIERS).collect()}
    operated = {(r[0], r[1]): r for r in departure_stats(flights, CARRIERS, profile="operated").collect()}
    assert reported.keys() == operated.keys()
    for key, rep in reported.items():
        op = operated[key]
        assert rep.cancellation_rate == pytest.approx(op.cancellation_rate)
        if rep.dep_delay_mean is not None:
            assert (rep.dep_delay_mean, rep.dep_delay_min, rep.dep_delay_max) == pytest.approx(
                (op.dep_delay_mean, op.dep_delay_min, op.dep_delay_max))
        assert 0.0 <= rep.cancellation_rate <= 100.0
    rep_top = {r[0]: r for r in top_delayed_carriers(flights).collect()}
    op_top = {r[0]: r for r in top_delayed_carriers(flights, profile="operated", min_flights=0).collect()}
    for carrier, op in op_top.items():
        rep = rep_top[carrier]
        assert rep.n_flights == op.n_flights
        if op.arr_delay_mean != 0.0 or rep.carrier_delay_mean is not None:
            assert rep.arr_delay_mean == pytest.approx(op.arr_delay_mean)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(clean_flight(), min_size=1, max_size=80), st.integers(1, 7))
def test_reports_do_not_depend_on_partitioning(spark, rows, parts):
    flights = spark.createDataFrame(rows, STAGED_SCHEMA)
    for profile in ("reported", "operated"):
        assert _rows(departure_stats(flights, None, profile)) == _rows(
            departure_stats(flights.repartition(parts), None, profile))
        assert _rows(top_delayed_carriers(flights, profile=profile, min_flights=0)) == _rows(
            top_delayed_carriers(flights.repartition(parts), profile=profile, min_flights=0))


def test_cli_stage_then_report(spark, scratch):
    from tests.test_staging import _row, _write_csv
    from airlag.schema import REPORT_COLUMNS

    raw = f"{scratch}/raw"
    _write_csv(raw, "ontime_2029_01_000.csv", REPORT_COLUMNS, [_row("1", "AA", "5.00"), _row("1", "DL", "-2.00")])
    _write_csv(raw, "ontime_2029_02_000.csv", REPORT_COLUMNS, [_row("2", "AA", "n/a")])
    assert cli.main(["stage", "--input", raw, "--output", f"{scratch}/staged", "--partitions", "2"]) == 0
    assert cli.main(["report", "--staged", f"{scratch}/staged", "--output", f"{scratch}/reports"]) == 0
    assert sorted(os.listdir(f"{scratch}/reports")) == ["query1", "query2", "totals"]
    again = run_reports(spark, f"{scratch}/staged", PARQUET, f"{scratch}/reports")
    q1 = {r.key: r.value for r in again.where("report = 'query1' AND metric = 'dep_delay_mean'").collect()}
    assert q1 == {"1,AA": 5.0, "1,DL": -2.0, "2,AA": None}
    assert cli.main(["stage", "--input", raw, "--output", f"{scratch}/staged_text", "--layout", "position",
                     "--partitions", "2"]) == 0
    assert cli.main(["report", "--staged", f"{scratch}/staged_text", "--format", "text", "--profile", "operated",
                     "--output", f"{scratch}/reports_op", "--min-flights", "0"]) == 0
    files = [f for f in os.listdir(f"{scratch}/reports_op/query2") if f.startswith("part-")]
    assert len(files) == 1


def test_staged_text_sink_can_refuse_an_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, "AA") + (None,) * 9], STAGED_SCHEMA)
    sink_staged_csv(df, f"{scratch}/t", partitions=1)
    sink_staged_csv(df, f"{scratch}/t", partitions=1)  # replaced by default
    with pytest.raises(Exception):
        sink_staged_csv(df, f"{scratch}/t", mode="errorifexists", partitions=1)


def test_cli_runs_any_job_and_streams_a_landing_folder(spark, odd, scratch):
    import pyarrow.parquet as pq

    assert cli.main(["run", "flight_status_counts", "--input", odd, "--output", f"{scratch}/counts"]) == 0
    assert cli.main(["run", "dedupe_flight_legs", "--input", odd, "--output", f"{scratch}/dedupe"]) == 0
    counts = spark.read.parquet(f"{scratch}/counts")
    assert counts.agg({"n_rows": "sum"}).first()[0] == spark.read.parquet(f"{odd}/flight_legs.parquet").count()
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    pq.write_table(pq.read_table(f"{odd}/flight_legs.parquet"), f"{landing}/part-0.parquet")
    assert cli.main(["stream", "status", "--landing", landing, "--output", f"{scratch}/stream"]) == 0
    streamed = spark.read.parquet(f"{scratch}/stream/report")
    assert _rows(streamed.select(*counts.columns)) == _rows(counts)
