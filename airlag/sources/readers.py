"""Readers for raw report files, staged flights, reports and the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.schema import FLIGHT_LEG_COLUMNS, RAW_LINE_SCHEMA, RAW_REPORT_SCHEMA, STAGED_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def read_flight_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flight records as received, in their documented column order."""
    return read_table(spark, folder, "flight_legs").select(*FLIGHT_LEG_COLUMNS)


def read_raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report rows already read from the monthly files: text fields plus source_file."""
    return read_table(spark, folder, "ontime_reports").select(*RAW_REPORT_SCHEMA.fieldNames())


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report text lines with file name and 1-based line number."""
    return read_table(spark, folder, "ontime_lines").select(*RAW_LINE_SCHEMA.fieldNames())


def scan_csv_dir(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read every monthly CSV file under `path` with its header, all fields as text.

    Each file's header is checked against the column order of the first one
    (enforceSchema=false), so a file with reordered columns fails the read instead of being
    misread. Only the first line of a file is taken as its header; a header repeated inside a
    file stays as a data row. An empty field is NULL. `source_file` names the file of the row.
    """
    return (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("columnPruning", "false")  # else only the columns in use are compared with the header
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", glob)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def scan_text_glob(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read the lines of every file under `path` that matches `glob`, as (source_file, value,
    block_start), where block_start is the byte offset of the split the line was read from."""
    return (
        spark.read.option("pathGlobFilter", glob)
        .text(path)
        .select(F.col("_metadata.file_name").alias("source_file"), "value",
                F.col("_metadata.file_block_start").alias("block_start"))
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each file read by `scan_text_glob`, as (source_file, _header).

    A file's first line is the first row read from its split that starts at byte 0; rows of a
    split are numbered in read order, and the smallest number per file is kept. Each task
    reduces its rows to one per file before the shuffle.
    """
    numbered = lines.where(F.col("block_start") == 0).withColumn("_pos", F.monotonically_increasing_id())
    return numbered.groupBy("source_file").agg(F.min_by("value", "_pos").alias("_header"))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def scan_staged_csv(spark: SparkSession, path: str, schema: T.StructType = STAGED_SCHEMA) -> DataFrame:
    """Read staged flights saved as headerless comma-separated text, typed by `schema`."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_report_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a written report back with its known types."""
    return spark.read.schema(schema).option("header", str(header).lower()).option("escape", '"').csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back using its header for names and inferring column types from the text."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .csv(path)
    )
