"""Command-line jobs, for spark-submit or a scheduler.

    airlag stage  --input RAW --output STAGED [--layout name|position] [--partitions N]
    airlag report --staged STAGED --output OUT [--format parquet|text] [--profile reported|operated]
                  [--carriers AA,DL] [--k 10] [--min-flights 500]
    airlag run    JOB --input TABLES --output OUT [--set partitions=64] [--set 'carriers=["AA","DL"]']
    airlag stream KIND --landing DIR --output OUT [--every "1 minute"] [--max-files N]

`stage` reads monthly CSV files (by name, header checked per file) or their lines (by
position) and writes the staged table: Parquet for `name`, headerless text for `position`.
`report` reads the staged table once and writes `OUT/query1` and `OUT/query2`. `run` runs one
job over a folder of input tables (flight_legs.parquet, ontime_reports.parquet,
ontime_lines.parquet); jobs that write put their outputs under OUT, the others save their
result to OUT as Parquet; `--set` gives a parameter of the job, as JSON or plain text. `stream` processes files landing in a folder: once (default) or on
a processing-time trigger until stopped. Every command replaces its earlier outputs, so a
retried step gives the same files. Session settings (cores, memory, checkpoint folder) come
from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from airlag.plans import (
    connections, forecast, insights, pipeline, quality, refresh, reports, schedules, sketches, staging, versions,
)
from airlag.plans.pipeline import PARQUET, TEXT, run_reports
from airlag.plans.staging import stage_csv_files, stage_text_files
from airlag.schema import DEFAULT_STAGING_PARTITIONS, DEFAULT_TOP_K, PROFILES, REPORTED
from airlag.sources.sinks import sink_parquet
from airlag.streaming import alerts, sources
from airlag.streaming import jobs as streaming

# Batch jobs by name; each takes (spark, folder, ...) and returns its result.
JOBS = {
    name: getattr(module, name)
    for module, names in [
        (reports, ["monthly_departure_stats", "top_delayed_carriers", "monthly_departure_stats_operated",
                   "top_delayed_carriers_operated", "monthly_departure_stats_all_carriers",
                   "monthly_carrier_delay_means", "top_delayed_carriers_by_month", "flight_status_counts",
                   "cause_marker_coverage", "carrier_delay_totals", "carrier_status_totals",
                   "profile_gap_monthly_stats", "profile_gap_carrier_ranking", "monthly_metric_series",
                   "arrival_delay_ranking", "delay_cause_breakdown", "preview_report_rows",
                   "report_csv_roundtrip", "report_long_table", "cancellation_code_breakdown",
                   "route_delay_ranking", "airport_departure_delay", "carrier_month_over_month"]),
        (sketches, ["approx_dep_delay_quantiles", "approx_arr_delay_quantiles", "approx_distinct_tails"]),
        (versions, ["dedupe_flight_legs", "current_flight_legs", "merge_flight_revisions",
                    "monthly_departure_stats_current", "top_delayed_carriers_current", "late_receipt_summary",
                    "revision_audit", "tail_daily_legs", "on_time_performance"]),
        (schedules, ["report_restatement", "carrier_delay_against_peers", "chronically_delayed_flights",
                     "airport_directory"]),
        (connections, ["missed_connections", "knock_on_delay"]),
        (forecast, ["arrival_delay_forecast", "flight_record_at_departure"]),
        (refresh, ["refresh_monthly_report"]),
        (insights, ["airport_disruptions", "delay_spreading_airports", "carrier_level_shifts", "delay_subtotals",
                    "top_ten_certainty"]),
        (staging, ["stage_flights_by_name", "stage_flights_by_position", "stage_flights_by_report_month",
                   "staging_partition_report"]),
        (quality, ["raw_field_profile", "header_lines_by_file", "malformed_line_quarantine",
                   "validate_flight_records", "count_flight_rows"]),
        (pipeline, ["reports_from_raw_reports", "reports_from_raw_lines"]),
    ]
    for name in names
}

# Streaming jobs by kind: how to read the landing folder and which query to run on it.
STREAMS = {
    "stage-reports": (lambda s, d, n: sources.report_row_stream(s, d, max_files_per_trigger=n),
                      streaming.run_stage_reports),
    "stage-lines": (lambda s, d, n: sources.line_stream(s, d, max_files_per_trigger=n), streaming.run_stage_lines),
    "departure": (lambda s, d, n: sources.flight_leg_stream(s, d, max_files_per_trigger=n),
                  streaming.run_monthly_departure_stats),
    "arrival": (lambda s, d, n: sources.flight_leg_stream(s, d, max_files_per_trigger=n),
                streaming.run_top_delayed_carriers),
    "status": (lambda s, d, n: sources.flight_leg_stream(s, d, max_files_per_trigger=n),
               streaming.run_flight_status_counts),
    "current": (lambda s, d, n: sources.flight_leg_stream(s, d, max_files_per_trigger=n),
                streaming.run_current_flight_legs),
    "dedupe": (lambda s, d, n: sources.flight_leg_stream(s, d, max_files_per_trigger=n),
               streaming.run_dedupe_flight_legs),
    "overdue": (alerts.message_stream, alerts.run_overdue_alerts),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="airlag")
    sub = p.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("stage", help="raw monthly files to the staged flight table")
    stage.add_argument("--input", required=True)
    stage.add_argument("--output", required=True)
    stage.add_argument("--layout", choices=["name", "position"], default="name")
    stage.add_argument("--partitions", type=int, default=DEFAULT_STAGING_PARTITIONS)
    report = sub.add_parser("report", help="staged flights to both reports")
    report.add_argument("--staged", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--format", choices=[PARQUET, TEXT], default=PARQUET)
    report.add_argument("--profile", choices=list(PROFILES), default=REPORTED)
    report.add_argument("--carriers", default="AA,DL")
    report.add_argument("--k", type=int, default=DEFAULT_TOP_K)
    report.add_argument("--min-flights", type=int, default=None)
    run = sub.add_parser("run", help="one job over a folder of input tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters")
    stream = sub.add_parser("stream", help="process files landing in a folder")
    stream.add_argument("kind", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--every", default=None, help="processing-time trigger such as '1 minute'; "
                                                      "without it, process what has landed and stop")
    stream.add_argument("--max-files", type=int, default=None)
    return p


def _job_parameters(name: str, given: list[str]) -> dict:
    """Parameters of a job from NAME=VALUE texts; a time is given in ISO form."""
    known, values = inspect.signature(JOBS[name]).parameters, {}
    for key, _, text in (g.partition("=") for g in given):
        if key not in known or key in ("spark", "sf_dir", "out_dir"):
            raise SystemExit(f"{name} has no parameter '{key}'")
        try:
            values[key] = datetime.fromisoformat(text) if isinstance(known[key].default, datetime) else json.loads(text)
        except json.JSONDecodeError:
            values[key] = text
    return values


def run_job(spark: SparkSession, name: str, folder: str, output: str, parameters: list[str] = ()) -> None:
    """Run one batch job; a job that writes keeps its own layout under `output`, another job's
    result is saved to `output` as Parquet."""
    job, given = JOBS[name], _job_parameters(name, parameters)
    if "out_dir" in inspect.signature(job).parameters:
        job(spark, folder, out_dir=output, **given)
    else:
        sink_parquet(job(spark, folder, **given), output)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"airlag-{args.command}").getOrCreate()
    if args.command == "stage":
        partitions = args.partitions if args.partitions > 0 else DEFAULT_STAGING_PARTITIONS
        if args.layout == "name":
            stage_csv_files(spark, args.input, args.output, partitions)
        else:
            stage_text_files(spark, args.input, args.output, partitions)
    elif args.command == "report":
        carriers = [c for c in args.carriers.split(",") if c]
        run_reports(spark, args.staged, args.format, args.output, args.profile, carriers, args.k,
                    args.min_flights).count()
    elif args.command == "run":
        run_job(spark, args.job, args.input, args.output, args.parameters)
    else:
        read, start = STREAMS[args.kind]
        trigger = {"processingTime": args.every} if args.every else None
        start(read(spark, args.landing, args.max_files), args.output, trigger=trigger, wait=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
