"""Streaming jobs: files arrive in scrambled order over two runs (a stop and a restart from the
checkpoint); the final tables must equal the batch results over the whole input."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest

from airlag.operators.reports import departure_stats, top_delayed_carriers
from airlag.operators.staging import stage_report_lines, stage_report_rows
from airlag.operators.versions import dedupe_rows, latest_per_key
from airlag.plans.reports import status_counts
from airlag.schema import REPORT_COLUMNS, STAGED_SCHEMA
from airlag.sources.readers import (
    read_flight_legs,
    read_raw_lines,
    read_raw_reports,
    scan_parquet,
    scan_staged_csv,
)
from airlag.streaming import jobs as J
from airlag.streaming.sources import flight_leg_stream, line_stream, report_row_stream
from tests.oracle import _norm


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def _land_flights(odd, landing, parts, first):
    """Split the flight table into `parts` files by a scrambled row order; land `first` now."""
    table = pq.read_table(os.path.join(odd, "flight_legs.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % 1009)
    chunks = [order[p::parts] for p in range(parts)]
    os.makedirs(landing, exist_ok=True)

    def land(ids):
        for p in ids:
            pq.write_table(table.take(chunks[p]), os.path.join(landing, f"batch-{p:03d}.parquet"))

    land(range(first))
    return lambda: land(range(first, parts))


@pytest.fixture()
def flights_landing(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    land_rest = _land_flights(odd, landing, parts=5, first=2)
    return landing, land_rest


def _two_runs(spark, landing, land_rest, run, out):
    run(flight_leg_stream(spark, landing, max_files_per_trigger=1), out)
    land_rest()
    run(flight_leg_stream(spark, landing, max_files_per_trigger=2), out)


def test_stream_reports_equal_batch_reports(spark, odd, flights_landing, scratch):
    landing, land_rest = flights_landing
    def run_all(stream, out):
        J.run_monthly_departure_stats(stream, f"{out}/m")
        J.run_top_delayed_carriers(stream, f"{out}/t")
        J.run_flight_status_counts(stream, f"{out}/s")

    out = f"{scratch}/out"
    _two_runs(spark, landing, land_rest, run_all, out)
    flights = read_flight_legs(spark, odd)
    assert _rows(scan_parquet(spark, f"{out}/m/report")) == _rows(departure_stats(flights))
    assert _rows(scan_parquet(spark, f"{out}/t/report")) == _rows(top_delayed_carriers(flights))
    assert _rows(scan_parquet(spark, f"{out}/s/report")) == _rows(status_counts(flights))


def test_stream_upsert_and_dedupe_equal_batch(spark, odd, flights_landing, scratch):
    landing, land_rest = flights_landing
    out = f"{scratch}/out"
    def run_both(stream, o):
        J.run_current_flight_legs(stream, f"{o}/c")
        J.run_dedupe_flight_legs(stream, f"{o}/d")

    _two_runs(spark, landing, land_rest, run_both, out)
    flights = read_flight_legs(spark, odd)
    from airlag.plans.current_table import read_current

    current = read_current(spark, f"{out}/c/current")
    assert _rows(current) == _rows(latest_per_key(flights))
    assert _rows(scan_parquet(spark, f"{out}/d/table")) == _rows(dedupe_rows(flights))
    # a restart with nothing new changes nothing
    J.run_dedupe_flight_legs(flight_leg_stream(spark, landing), f"{out}/d")
    assert _rows(scan_parquet(spark, f"{out}/d/table")) == _rows(dedupe_rows(flights))


def _land_report_files(spark, odd, landing, suffix):
    """Write the raw report rows (or lines) back out as one file per source_file."""
    os.makedirs(landing, exist_ok=True)
    if suffix == "rows":
        raw = read_raw_reports(spark, odd).collect()
        files = {}
        for r in raw:
            files.setdefault(r.source_file, []).append([r[c] for c in REPORT_COLUMNS])
        for name, rows in files.items():
            with open(os.path.join(landing, name), "w", newline="") as f:
                w = csv.writer(f, lineterminator="\n")
                w.writerow(REPORT_COLUMNS)
                w.writerows([["" if v is None else v for v in row] for row in rows])
        return sorted(files)
    lines = read_raw_lines(spark, odd).orderBy("source_file", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.source_file, []).append(r.value)
    for name, values in files.items():
        with open(os.path.join(landing, name), "w", newline="") as f:
            f.write("\n".join(values) + "\n")
    return sorted(files)


def test_stream_stage_report_files_equal_batch_staging(spark, odd, scratch):
    landing = f"{scratch}/landing"
    _land_report_files(spark, odd, landing, "rows")
    out = f"{scratch}/out"
    J.run_stage_reports(report_row_stream(spark, landing, max_files_per_trigger=2), out)
    expected = stage_report_rows(read_raw_reports(spark, odd))
    assert _rows(scan_parquet(spark, f"{out}/table", STAGED_SCHEMA)) == _rows(expected)


def test_stream_stage_line_files_equal_batch_staging(spark, odd, scratch):
    landing = f"{scratch}/landing"
    _land_report_files(spark, odd, landing, "lines")
    out = f"{scratch}/out"
    J.run_stage_lines(line_stream(spark, landing, max_files_per_trigger=3), out)
    expected = stage_report_lines(read_raw_lines(spark, odd))
    assert _rows(scan_staged_csv(spark, f"{out}/table")) == _rows(expected)


def test_table_streams_equal_batch_staging(spark, odd, scratch):
    from airlag.plans import staging

    by_position = staging.stage_flights_by_position(spark, odd, out_dir=f"{scratch}/pos")
    streamed_lines = J.stream_stage_lines(spark, odd, out_dir=f"{scratch}/lines")
    assert _rows(streamed_lines) == _rows(by_position)
    by_name = staging.stage_flights_by_name(spark, odd, out_dir=f"{scratch}/name")
    streamed_rows = J.stream_stage_reports(spark, odd, out_dir=f"{scratch}/rows")
    assert _rows(streamed_rows) == _rows(by_name)
