"""Checks on raw report rows, raw report lines and typed flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.functions.lines import count_fields, is_blank, quote_count
from airlag.functions.parse import is_number_text, is_valid_carrier, is_valid_month
from airlag.operators.joins import join_small_side
from airlag.schema import CAUSE_COLUMNS, REPORT_COLUMNS, STAGED_COLUMNS


def _validity(column: str) -> Column:
    if column == "MONTH":
        return is_valid_month(column)
    if column == "OP_UNIQUE_CARRIER":
        return is_valid_carrier(column)
    return is_number_text(column)


def raw_field_profile(raw: DataFrame, columns: list[str] = STAGED_COLUMNS) -> DataFrame:
    """Per column: rows, NULL values, malformed values and usable values.

    One aggregation computes every count for every column (a single scan and a partial
    aggregation per task); the one-row result is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~_validity(c)).alias(f"b{i}"))
    wide = raw.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"), F.col(f"b{i}").alias("n_invalid"))
        for i, c in enumerate(columns)
    ])).alias("p")
    return wide.select("n_rows", per_column).select(
        "p.column_name", "n_rows", "p.n_null", "p.n_invalid",
        (F.col("n_rows") - F.col("p.n_null") - F.col("p.n_invalid")).alias("n_valid"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file: (source_file, _header)."""
    return lines.where(F.col("line_no") == 1).select(
        F.col("source_file").alias("_file"), F.col("value").alias("_header"))


def with_file_header(lines: DataFrame) -> DataFrame:
    """Each line with its file's header; one row per file on the small side, broadcast when few."""
    headers = file_headers(lines)
    return join_small_side(lines, headers, F.col("source_file") == F.col("_file"), "left").drop("_file")


def header_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, header lines (equal to its line 1), blank lines, data lines, and the
    first header line after line 1."""
    tagged = with_file_header(lines).select(
        "source_file", "line_no",
        F.coalesce(F.col("value") == F.col("_header"), F.lit(False)).alias("is_header"),
        is_blank("value").alias("is_blank"),
    )
    counts = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_header").alias("n_header"),
        F.count_if("is_blank").alias("n_blank"),
        F.min(F.when(F.col("is_header") & (F.col("line_no") > 1), F.col("line_no"))).alias("first_extra_header_line"),
    )
    return counts.select(
        "source_file", "n_lines", "n_header", "n_blank",
        (F.col("n_lines") - F.col("n_header") - F.col("n_blank")).alias("n_data"),
        F.col("first_extra_header_line").cast("int"),
    )


def classify_lines(lines: DataFrame, n_fields: int = len(REPORT_COLUMNS)) -> DataFrame:
    """Each line with `kind` ('header', 'blank', 'malformed' or 'data'), `reason`
    ('open_quote' or 'field_count' for malformed lines) and `n_fields` (fields found, for a
    field-count failure). A header is a line equal to line 1 of its file; headers and blank
    lines are never malformed."""
    tagged = with_file_header(lines)
    is_header = F.coalesce(F.col("value") == F.col("_header"), F.lit(False))
    open_quote = quote_count("value") % 2 == 1
    found = count_fields("value")
    reason = (
        F.when(is_header | is_blank("value"), F.lit(None).cast("string"))
        .when(open_quote, F.lit("open_quote"))
        .when(found != n_fields, F.lit("field_count"))
    )
    kind = (
        F.when(is_header, F.lit("header"))
        .when(is_blank("value"), F.lit("blank"))
        .when(reason.isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("data"))
    )
    return tagged.select(
        "*", kind.alias("kind"), reason.alias("reason"),
        F.when(reason == "field_count", found).cast("int").alias("n_fields"),
    ).drop("_header")


# Record rules for typed flights, in the order they are reported.
RULES = ["month", "flags", "cancelled_and_diverted", "partial_causes", "cancelled_arrival"]


def _not_flag(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(0.0, 1.0)


def rule_failures() -> Column:
    """The names of the record rules a typed flight breaks, as an array (empty if none)."""
    n_null_causes = sum((F.col(c).isNull().cast("int") for c in CAUSE_COLUMNS), F.lit(0))
    checks = [
        ("month", F.col("MONTH").isNull() | (F.col("MONTH") != F.month("FL_DATE"))),
        ("flags", _not_flag("CANCELLED") | _not_flag("DIVERTED")),
        ("cancelled_and_diverted", (F.col("CANCELLED") == 1.0) & (F.col("DIVERTED") == 1.0)),
        ("partial_causes", n_null_causes.between(1, len(CAUSE_COLUMNS) - 1)),
        ("cancelled_arrival", (F.col("CANCELLED") == 1.0) & F.col("ARR_DELAY").isNotNull()),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )


def check_records(flights: DataFrame) -> DataFrame:
    """Every flight with `rule`: one row per broken rule, or one row with `rule` NULL when the
    record passes every rule, and `outcome` 'accepted' or 'quarantined'."""
    checked = flights.withColumn("rule", F.explode_outer(rule_failures()))
    return checked.withColumn(
        "outcome", F.when(F.col("rule").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")))


__all__ = [
    "RULES", "raw_field_profile", "header_lines_by_file", "classify_lines",
    "rule_failures", "check_records", "with_file_header", "file_headers"
]
