"""Staging jobs: raw monthly report data to the typed 11-column flight table.

Three layouts: by column name from CSV rows, saved as Parquet; by field position from raw
text lines, saved as headerless comma-separated text; and by name, partitioned by the report
month of the file a row came from, so one month's files can be restaged alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.operators.layout import layout_summary, partition_count, spread_rows
from airlag.operators.staging import drop_header_lines, report_month_of, stage_report_lines, stage_report_rows
from airlag.schema import DEFAULT_STAGING_PARTITIONS, STAGED_COLUMNS, STAGED_SCHEMA
from airlag.session import run_dir
from airlag.sources.readers import (
    first_lines,
    read_raw_lines,
    read_raw_reports,
    scan_csv_dir,
    scan_parquet,
    scan_staged_csv,
    scan_text_glob,
)
from airlag.sources.sinks import sink_parquet, sink_staged_csv

REPORT_MONTH_SCHEMA = T.StructType(STAGED_SCHEMA.fields + [T.StructField("report_month", T.IntegerType())])


def write_staged_by_name(raw: DataFrame, path: str, partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> None:
    """Stage raw report rows by column name and save them as Parquet, replacing an earlier table."""
    sink_parquet(stage_report_rows(raw), path, partitions=partitions)


def write_staged_by_position(lines: DataFrame, path: str, partitions: int | None = DEFAULT_STAGING_PARTITIONS,
                             header: str | None = None) -> None:
    """Stage raw report lines by field position and save them as headerless text."""
    sink_staged_csv(stage_report_lines(lines, header=header), path, partitions=partitions)


def stage_csv_files(spark: SparkSession, input_path: str, staged_path: str,
                    partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> DataFrame:
    """Read every monthly CSV file under `input_path` (header checked per file), stage by name,
    save as Parquet, and return the staged table."""
    write_staged_by_name(scan_csv_dir(spark, input_path), staged_path, partitions)
    return scan_parquet(spark, staged_path, STAGED_SCHEMA)


def stage_text_files(spark: SparkSession, input_path: str, staged_path: str,
                     partitions: int | None = DEFAULT_STAGING_PARTITIONS,
                     header: str | None = None) -> DataFrame:
    """Read the lines of every *.csv file under `input_path`, stage them by position, save as
    headerless text, and return the staged table.

    Lines equal to a header are dropped wherever they occur. The header is `header` when
    given, otherwise the first line of each file.
    """
    lines = scan_text_glob(spark, input_path)
    if header is None:
        kept = drop_header_lines(lines, headers=first_lines(lines).select("_header").distinct())
        sink_staged_csv(stage_report_lines(kept, header=None, headers_dropped=True), staged_path,
                        partitions=partitions)
    else:
        write_staged_by_position(lines, staged_path, partitions, header=header)
    return scan_staged_csv(spark, staged_path)


STAGE_FLIGHTS_BY_NAME_SQL = """
SELECT CASE WHEN regexp_full_match(trim(MONTH, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(MONTH, ' ') AS INTEGER) END
         AS MONTH,
       OP_UNIQUE_CARRIER,
""" + ",\n".join(
    f"       CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
    f"THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END AS {c}"
    for c in STAGED_COLUMNS[2:]
) + """
FROM ontime_reports WHERE OP_UNIQUE_CARRIER IS DISTINCT FROM 'OP_UNIQUE_CARRIER'
"""


def stage_flights_by_name(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                          partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> DataFrame:
    """Stage the raw report rows of `ontime_reports` by column name into Parquet."""
    out = out_dir or run_dir(spark, "stage_flights_by_name", sf_dir)
    write_staged_by_name(read_raw_reports(spark, sf_dir), out, partitions)
    return scan_parquet(spark, out, STAGED_SCHEMA)


def staging_partition_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                             num_partitions: int = 0) -> DataFrame:
    """Stage `ontime_reports` by name over `num_partitions` partitions (16 for zero or less), and
    report rows and partitions as read and as staged."""
    out = out_dir or run_dir(spark, "staging_partition_report", sf_dir)
    raw = read_raw_reports(spark, sf_dir)
    spread = spread_rows(stage_report_rows(raw), num_partitions if num_partitions > 0 else DEFAULT_STAGING_PARTITIONS)
    sink_parquet(spread, out)
    read = layout_summary(raw).select(F.coalesce("n_rows", F.lit(0)).alias("n_rows_read"),
                                      F.greatest("n_partitions", F.lit(1)).cast("int").alias("n_partitions_read"))
    staged = scan_parquet(spark, out, STAGED_SCHEMA).agg(F.count(F.lit(1)).alias("n_rows_staged"))
    return read.crossJoin(staged).withColumn("n_partitions_staged", F.lit(partition_count(spread)))  # one row each


def stage_flights_by_position(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                              partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> DataFrame:
    """Stage the raw text lines of `ontime_lines` by field position into headerless text; the
    header is line 1 of the files."""
    out = out_dir or run_dir(spark, "stage_flights_by_position", sf_dir)
    write_staged_by_position(read_raw_lines(spark, sf_dir), out, partitions)
    return scan_staged_csv(spark, out)


def write_staged_by_report_month(raw: DataFrame, path: str, months: Iterable[int] | None = None,
                                 partitions: int | None = None) -> None:
    """Stage raw report rows into a table partitioned by report month.

    With `months`, only those report months are staged and only their partitions replaced
    (dynamic partition overwrite); the others stay readable and unchanged while the job runs.
    Without it the whole table is replaced, so months that have left the input go.
    """
    rows = raw.withColumn("report_month", report_month_of())
    if months is not None:
        rows = rows.where(F.col("report_month").isin(list(months)))
    staged = stage_report_rows(rows, extra=("report_month",))
    sink_parquet(staged, path, partitions=partitions, partition_by=["report_month"],
                 replace_partitions_only=months is not None)


STAGE_FLIGHTS_BY_REPORT_MONTH_SQL = STAGE_FLIGHTS_BY_NAME_SQL.replace(
    "\nFROM ontime_reports",
    ",\n       CAST(regexp_extract(source_file, '_([0-9]{2})_[0-9]+[.]csv$', 1) AS INTEGER) AS report_month"
    "\nFROM ontime_reports")


def stage_flights_by_report_month(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                                  months: Iterable[int] | None = None, partitions: int | None = None) -> DataFrame:
    """Stage `ontime_reports` into a staged table partitioned by report month."""
    out = out_dir or run_dir(spark, "stage_flights_by_report_month", sf_dir)
    write_staged_by_report_month(read_raw_reports(spark, sf_dir), out, months, partitions)
    return scan_parquet(spark, out, REPORT_MONTH_SCHEMA)
