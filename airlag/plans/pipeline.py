"""The whole job: stage raw report data, then compute and write both reports.

Two steps, each runnable as its own command-line job (see `airlag.cli`): staging writes the
staged flight table; the report step reads it once, derives both reports from one aggregation
and writes them. Every output is replaced on rerun, so retrying a failed step gives the same
files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airlag.operators.charts import report_long_table
from airlag.plans.reports import shared_reports, write_arrival_report, write_departure_report
from airlag.plans.staging import write_staged_by_name, write_staged_by_position
from airlag.schema import DEFAULT_CARRIERS, DEFAULT_STAGING_PARTITIONS, DEFAULT_TOP_K, OPERATED, REPORTED, STAGED_SCHEMA
from airlag.session import run_dir
from airlag.sources.readers import read_raw_lines, read_raw_reports, scan_parquet, scan_staged_csv

PARQUET = "parquet"
TEXT = "text"


def read_staged(spark: SparkSession, path: str, staged_format: str) -> DataFrame:
    """The staged flight table saved as Parquet or as headerless text."""
    if staged_format == PARQUET:
        return scan_parquet(spark, path, STAGED_SCHEMA)
    if staged_format == TEXT:
        return scan_staged_csv(spark, path)
    raise ValueError(f"staged_format must be {PARQUET!r} or {TEXT!r}, got {staged_format!r}")


def run_reports(spark: SparkSession, staged_path: str, staged_format: str, out_dir: str,
                profile: str = REPORTED, carriers: Iterable[str] = DEFAULT_CARRIERS,
                k: int = DEFAULT_TOP_K, min_flights: int | None = None) -> DataFrame:
    """The report step: read the staged table once, write the departure report to
    `<out>/query1` and the arrival report to `<out>/query2`, and return both as one long table.

    Published rules write CSV with a header; the second rule set writes each report as one
    headerless text file.
    """
    staged = read_staged(spark, staged_path, staged_format)
    departure, arrival = shared_reports(staged, f"{out_dir}/totals", profile, carriers, k, min_flights)
    written_departure = write_departure_report(departure, f"{out_dir}/query1", profile)
    written_arrival = write_arrival_report(arrival, f"{out_dir}/query2", profile)
    return report_long_table(written_departure, written_arrival)


def reports_from_raw_reports(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                             partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> DataFrame:
    """Stage `ontime_reports` by column name into Parquet, then write both published reports
    from the staged table; returns them as one long table."""
    out = out_dir or run_dir(spark, "reports_from_raw_reports", sf_dir)
    write_staged_by_name(read_raw_reports(spark, sf_dir), f"{out}/staged", partitions)
    return run_reports(spark, f"{out}/staged", PARQUET, f"{out}/reports", REPORTED)


def reports_from_raw_lines(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                           partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> DataFrame:
    """Stage `ontime_lines` by field position into headerless text, then write both reports
    under the second rule set; returns them as one long table."""
    out = out_dir or run_dir(spark, "reports_from_raw_lines", sf_dir)
    write_staged_by_position(read_raw_lines(spark, sf_dir), f"{out}/staged", partitions)
    return run_reports(spark, f"{out}/staged", TEXT, f"{out}/reports", OPERATED)


def _over_staged(sql: str, staged_sql: str) -> str:
    return sql.replace("FROM flight_legs", f"FROM ({staged_sql}) AS staged")


def _reports_from_raw_reports_sql() -> str:
    from airlag.plans.reports import REPORT_LONG_TABLE_SQL
    from airlag.plans.staging import STAGE_FLIGHTS_BY_NAME_SQL

    return _over_staged(REPORT_LONG_TABLE_SQL, STAGE_FLIGHTS_BY_NAME_SQL)


REPORTS_FROM_RAW_REPORTS_SQL = _reports_from_raw_reports_sql()
