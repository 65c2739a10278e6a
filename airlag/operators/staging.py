"""Turning raw report rows and raw report lines into the typed 11-column staged flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.functions.lines import is_blank, quote_count, split_fields
from airlag.functions.parse import parse_measure, parse_month
from airlag.operators.joins import join_small_side
from airlag.schema import MEASURE_COLUMNS, REPORT_COLUMNS, STAGED_COLUMNS, STAGED_POSITIONS

HEADER_MARK = "OP_UNIQUE_CARRIER"


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Drop header rows read as data (a header repeated inside a file): rows whose carrier
    field is exactly the column name."""
    return raw.where(~F.col("OP_UNIQUE_CARRIER").eqNullSafe(F.lit(HEADER_MARK)))


def project_by_name(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the 11 staged columns by name, whatever their positions, and the `extra` ones."""
    return raw.select(*STAGED_COLUMNS, *extra)


def type_staged(fields: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Type the 11 staged text fields: MONTH to int, the nine measures to double, the carrier
    copied unchanged. Malformed text becomes NULL, never an error."""
    return fields.select(
        parse_month("MONTH").alias("MONTH"),
        F.col("OP_UNIQUE_CARRIER"),
        *[parse_measure(c).alias(c) for c in MEASURE_COLUMNS],
        *extra,
    )


def stage_report_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw report rows to typed staged flights: header rows dropped, repeats kept; `extra`
    columns are carried along unchanged after the 11 staged ones.

    Every step is a per-row expression, so staging runs as one map-only stage whatever the
    input size, and gives the same rows for any number of input partitions or files.
    """
    return type_staged(project_by_name(drop_header_rows(raw), extra), extra)


def report_month_of(source_file_col: str = "source_file"):
    """The report month MM of a file named like 'ontime_YYYY_MM_NNN.csv', as int."""
    return F.regexp_extract(F.col(source_file_col), r"_([0-9]{2})_[0-9]+\.csv$", 1).try_cast("int")


def header_values(lines: DataFrame) -> DataFrame:
    """The distinct header lines: line 1 of each file."""
    return lines.where(F.col("line_no") == 1).select(F.col("value").alias("_header")).distinct()


def drop_header_lines(lines: DataFrame, headers: DataFrame | None = None, header: str | None = None) -> DataFrame:
    """Drop every line equal to a header, in any file or position.

    With a fixed `header` this is a plain filter. Otherwise the header values (line 1 of each
    file) are counted and anti-joined, broadcast when few.
    """
    if header is not None:
        return lines.where(~F.col("value").eqNullSafe(F.lit(header)))
    headers = header_values(lines) if headers is None else headers
    return join_small_side(lines, headers, F.col("value") == F.col("_header"), "left_anti")


def drop_unsplittable_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and lines with an odd number of double quotes (an open quoted field)."""
    return lines.where(~is_blank("value") & (quote_count("value") % 2 == 0))


def fields_by_position(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Split lines into report fields and keep the 11 staged fields by position, as text."""
    parsed = lines.select(split_fields("value", REPORT_COLUMNS).alias("_f"), *extra)
    picked = [F.col(f"_f.{REPORT_COLUMNS[p]}").alias(name) for p, name in zip(STAGED_POSITIONS, STAGED_COLUMNS)]
    return parsed.select(*picked, *extra)


def stage_report_lines(lines: DataFrame, header: str | None = None, headers_dropped: bool = False) -> DataFrame:
    """Raw report lines to typed staged flights by field position: header, blank and
    open-quote lines dropped, repeated lines kept, bad text giving NULL.

    The header is `header` when given, else line 1 of each file (`line_no` = 1); pass
    `headers_dropped` when the caller already removed header lines.
    """
    without_headers = lines if headers_dropped else drop_header_lines(lines, header=header)
    return type_staged(fields_by_position(drop_unsplittable_lines(without_headers)))
