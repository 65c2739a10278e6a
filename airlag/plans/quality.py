"""Data checks: raw field profiles, header and malformed lines, record rules, row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.functions.lines import CSV_LINE_OPTIONS, format_csv_line
from airlag.operators import quality as Q
from airlag.operators.aggregates import count_rows
from airlag.operators.staging import type_staged, fields_by_position
from airlag.schema import FLIGHT_LEG_COLUMNS, FLIGHT_LEG_SCHEMA, STAGED_COLUMNS
from airlag.session import run_dir
from airlag.sources.readers import read_flight_legs, read_raw_lines, read_raw_reports, read_table, scan_parquet
from airlag.sources.sinks import sink_parquet, sink_text

_MEASURE_OK = "regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?')"
_VALID = {
    "MONTH": "regexp_full_match(trim(MONTH, ' '), '[0-9]+') AND TRY_CAST(trim(MONTH, ' ') AS INTEGER) BETWEEN 1 AND 12",
    "OP_UNIQUE_CARRIER": "regexp_full_match(OP_UNIQUE_CARRIER, '[A-Z0-9]{{2}}')",
}
RAW_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({_VALID.get(c, _MEASURE_OK).format(c=c)})) AS n_invalid, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_VALID.get(c, _MEASURE_OK).format(c=c)})) AS n_valid "
    f"FROM ontime_reports"
    for c in STAGED_COLUMNS
)


def raw_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing, malformed and usable values of the 11 staged columns in the raw report rows."""
    return Q.raw_field_profile(read_raw_reports(spark, sf_dir))


HEADER_LINES_BY_FILE_SQL = """
WITH h AS (SELECT source_file AS f, value AS header FROM ontime_lines WHERE line_no = 1),
t AS (SELECT l.source_file, l.line_no, coalesce(l.value = h.header, false) AS is_header,
             trim(l.value, ' ') = '' AS is_blank
      FROM ontime_lines l LEFT JOIN h ON l.source_file = h.f)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE is_header) AS n_header,
       count(*) FILTER (WHERE is_blank) AS n_blank,
       count(*) - count(*) FILTER (WHERE is_header) - count(*) FILTER (WHERE is_blank) AS n_data,
       CAST(min(line_no) FILTER (WHERE is_header AND line_no > 1) AS INTEGER) AS first_extra_header_line
FROM t GROUP BY source_file
"""


def header_lines_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw file: header, blank and data lines, and the first header repeated inside it."""
    return Q.header_lines_by_file(read_raw_lines(spark, sf_dir))


QUARANTINE_SCHEMA = "line_id bigint, source_file string, line_no int, reason string, n_fields int"
QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "reason", "n_fields")

MALFORMED_LINE_QUARANTINE_SQL = """
WITH h AS (SELECT source_file AS f, value AS header FROM ontime_lines WHERE line_no = 1),
t AS (SELECT l.*, coalesce(l.value = h.header, false) OR trim(l.value, ' ') = '' AS exempt,
             length(l.value) - length(replace(l.value, '"', '')) AS q,
             length(regexp_replace(l.value, '"[^"]*"', '', 'g'))
               - length(replace(regexp_replace(l.value, '"[^"]*"', '', 'g'), ',', '')) + 1 AS nf
      FROM ontime_lines l LEFT JOIN h ON l.source_file = h.f)
SELECT line_id, source_file, line_no,
       CASE WHEN q % 2 = 1 THEN 'open_quote' ELSE 'field_count' END AS reason,
       CAST(CASE WHEN q % 2 = 1 THEN NULL ELSE nf END AS INTEGER) AS n_fields
FROM t WHERE NOT exempt AND (q % 2 = 1 OR nf <> 27)
"""


def malformed_line_quarantine(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside raw lines that cannot be split into the 27 report fields, with the reason,
    and stage the well-formed data lines by position.

    The lines are read and classified once, and written in one pass as headerless text, by kind:
    `<out>/lines/kind=data` holds the staged flights, `<out>/lines/kind=malformed` the quarantine.
    Returns the quarantine read back.
    """
    out = out_dir or run_dir(spark, "malformed_line_quarantine", sf_dir)
    classified = Q.classify_lines(read_raw_lines(spark, sf_dir)).where(F.col("kind").isin("data", "malformed"))
    staged = type_staged(fields_by_position(classified, QUARANTINE_COLUMNS + ("kind",)), QUARANTINE_COLUMNS + ("kind",))
    text = F.when(F.col("kind") == "data", format_csv_line(STAGED_COLUMNS)).otherwise(format_csv_line(QUARANTINE_COLUMNS))
    sink_text(staged.select("kind", text.alias("value")), f"{out}/lines", partition_by=["kind"])
    lines = spark.read.schema("value string, kind string").text(f"{out}/lines").where("kind = 'malformed'")
    return lines.select(F.from_csv("value", QUARANTINE_SCHEMA, CSV_LINE_OPTIONS).alias("line")).select("line.*")


VALIDATE_FLIGHT_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT {', '.join(FLIGHT_LEG_COLUMNS)}, '{name}' AS rule FROM flight_legs WHERE coalesce({cond}, false)"
    for name, cond in [
        ("month", "MONTH IS NULL OR MONTH <> month(FL_DATE)"),
        ("flags", "CANCELLED IS NULL OR CANCELLED NOT IN (0, 1) OR DIVERTED IS NULL OR DIVERTED NOT IN (0, 1)"),
        ("cancelled_and_diverted", "CANCELLED = 1 AND DIVERTED = 1"),
        ("partial_causes", "(CAST(CARRIER_DELAY IS NULL AS INT) + CAST(WEATHER_DELAY IS NULL AS INT) "
                           "+ CAST(NAS_DELAY IS NULL AS INT) + CAST(SECURITY_DELAY IS NULL AS INT) "
                           "+ CAST(LATE_AIRCRAFT_DELAY IS NULL AS INT)) BETWEEN 1 AND 4"),
        ("cancelled_arrival", "CANCELLED = 1 AND ARR_DELAY IS NOT NULL"),
    ]
)


def validate_flight_records(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check typed flight records against the record rules.

    One scan and one write: every record is tagged with the rules it breaks and written
    partitioned by outcome, so `<out>/checked/outcome=accepted` holds the records passing every
    rule and `<out>/checked/outcome=quarantined` one row per record and broken rule. Returns the
    quarantined rows with their rule.
    """
    out = out_dir or run_dir(spark, "validate_flight_records", sf_dir)
    sink_parquet(Q.check_records(read_flight_legs(spark, sf_dir)), f"{out}/checked", partition_by=["outcome"])
    schema = T.StructType(FLIGHT_LEG_SCHEMA.fields + [T.StructField("rule", T.StringType())])
    return _with_outcome(spark, out, "quarantined", schema)


def _with_outcome(spark: SparkSession, validated_dir: str, outcome: str, schema: T.StructType) -> DataFrame:
    """The checked rows of one outcome; none where every record had the other."""
    checked = scan_parquet(spark, f"{validated_dir}/checked", schema.add("outcome", T.StringType()))
    return checked.where(F.col("outcome") == outcome).drop("outcome")


def accepted_flight_records(spark: SparkSession, validated_dir: str) -> DataFrame:
    """The records of a validation run that passed every rule."""
    schema = T.StructType(list(FLIGHT_LEG_SCHEMA.fields))
    return _with_outcome(spark, validated_dir, "accepted", schema).select(*FLIGHT_LEG_COLUMNS)


COUNT_FLIGHT_ROWS_SQL = """
SELECT 'flight_legs' AS table_name, count(*) AS n_rows FROM flight_legs
UNION ALL SELECT 'ontime_reports', count(*) FROM ontime_reports
UNION ALL SELECT 'ontime_lines', count(*) FROM ontime_lines
"""

INPUT_TABLES = ("flight_legs", "ontime_reports", "ontime_lines")


def count_flight_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of each input table, as the load check before the reports run. Parquet answers
    the counts from file footers."""
    counts = [count_rows(read_table(spark, sf_dir, t)).select(F.lit(t).alias("table_name"), "n_rows")
              for t in INPUT_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
