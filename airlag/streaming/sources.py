"""Streaming file sources.

Files are picked up as they land in a folder. A checkpoint records which files each
micro-batch read, so a restarted query resumes where it stopped and no file is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.schema import FLIGHT_LEG_SCHEMA, RAW_LINE_SCHEMA, RAW_REPORT_SCHEMA, REPORT_COLUMNS

PARQUET = "parquet"
CSV = "csv"
TEXT = "text"


def table_files(folder: str, name: str) -> str:
    """The table `<folder>/<name>.parquet` as a file stream can read it, be it one file or a folder of them.

    A stream refuses the path of a single file, but takes a pattern that matches only that path.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _reader(spark: SparkSession, glob: str, max_files_per_trigger: int | None):
    r = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def flight_leg_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed flight records from Parquet files landing in `folder`."""
    return _reader(spark, glob, max_files_per_trigger).schema(FLIGHT_LEG_SCHEMA).parquet(folder)


def report_row_stream(spark: SparkSession, folder: str, glob: str = "*.csv", fmt: str = CSV,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw report rows from files landing in `folder`.

    CSV files are read with the fixed 27-column text schema (their first line skipped as the
    header; a file whose header differs stops the stream), and `source_file` is the file name. Parquet files hold rows already read from the
    report files, with their `source_file`.
    """
    reader = _reader(spark, glob, max_files_per_trigger)
    if fmt == PARQUET:
        return reader.schema(RAW_REPORT_SCHEMA).parquet(folder)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])
    rows = (reader.schema(text_schema).option("header", "true").option("escape", '"')
            .option("enforceSchema", "false").option("columnPruning", "false")
            .option("mode", "PERMISSIVE").csv(folder))
    return rows.withColumn("source_file", F.col("_metadata.file_name"))


def line_stream(spark: SparkSession, folder: str, glob: str = "*.csv", fmt: str = TEXT,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw report lines from files landing in `folder`: text files line by line, or Parquet
    files of lines already read."""
    reader = _reader(spark, glob, max_files_per_trigger)
    if fmt == PARQUET:
        return reader.schema(RAW_LINE_SCHEMA).parquet(folder)
    return reader.text(folder).withColumn("source_file", F.col("_metadata.file_name"))
