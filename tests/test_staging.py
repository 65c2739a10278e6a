"""Staging and raw-data checks: jobs against their specification SQL or a line-by-line Python parse."""

from __future__ import annotations

import csv
import io
import os

import pytest

from airlag.plans import pipeline as P
from airlag.plans import quality as Q
from airlag.plans import staging as S
from airlag.schema import REPORT_COLUMNS, REPORT_HEADER, STAGED_COLUMNS, STAGED_POSITIONS
from airlag.sources.readers import read_raw_lines, scan_csv_dir, scan_staged_csv
from tests.oracle import _norm, assert_same_rows, duck

SQL_CASES = [
    ("stage_flights_by_name", S.STAGE_FLIGHTS_BY_NAME_SQL),
    ("stage_flights_by_report_month", S.STAGE_FLIGHTS_BY_REPORT_MONTH_SQL),
    ("raw_field_profile", Q.RAW_FIELD_PROFILE_SQL),
    ("header_lines_by_file", Q.HEADER_LINES_BY_FILE_SQL),
    ("malformed_line_quarantine", Q.MALFORMED_LINE_QUARANTINE_SQL),
    ("validate_flight_records", Q.VALIDATE_FLIGHT_RECORDS_SQL),
    ("count_flight_rows", Q.COUNT_FLIGHT_ROWS_SQL),
    ("reports_from_raw_reports", P.REPORTS_FROM_RAW_REPORTS_SQL),
]
MODULES = {"stage_flights_by_name": S, "stage_flights_by_report_month": S, "reports_from_raw_reports": P}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_job_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    job = getattr(MODULES.get(name, Q), name)
    assert assert_same_rows(job(spark, path), path, sql) > 0


def _number(text, integer=False):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if integer:
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def _row_key(row):
    return tuple(_norm(v) for v in row)


def python_stage_by_position(folder):
    """Brute-force staging of the raw lines with Python's csv module, one line at a time."""
    _, lines = duck(folder, "SELECT source_file, line_no, value FROM ontime_lines")
    headers = {v for f, n, v in lines if n == 1}
    out = []
    for _, _, value in lines:
        if value in headers or value.strip(" ") == "" or value.count('"') % 2 == 1:
            continue
        fields = next(csv.reader(io.StringIO(value)))
        fields = [f if f != "" else None for f in fields] + [None] * 27
        picked = [fields[p] for p in STAGED_POSITIONS]
        out.append(tuple([_number(picked[0], True), picked[1]] + [_number(x) for x in picked[2:]]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stage_by_position_matches_python_parse(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    got = S.stage_flights_by_position(spark, path, out_dir=f"{scratch}/pos")
    assert got.columns == STAGED_COLUMNS
    assert sorted(map(_row_key, got.collect())) == sorted(map(_row_key, python_stage_by_position(path)))
    assert len(os.listdir(f"{scratch}/pos")) >= 16  # 16 part files plus commit markers


def test_reports_from_raw_lines_equal_operated_reports_of_the_python_parse(spark, odd, scratch):
    from airlag.operators.charts import report_long_table
    from airlag.operators.reports import departure_stats, top_delayed_carriers
    from airlag.schema import OPERATED, STAGED_SCHEMA

    got = P.reports_from_raw_lines(spark, odd, out_dir=f"{scratch}/run")
    staged = spark.createDataFrame(python_stage_by_position(odd), STAGED_SCHEMA)
    expected = report_long_table(departure_stats(staged, profile=OPERATED),
                                 top_delayed_carriers(staged, profile=OPERATED, min_flights=500))
    first = sorted(map(_row_key, got.collect()))
    assert first == sorted(map(_row_key, expected.collect()))
    # rerunning the whole job replaces its outputs and gives the same table
    again = P.reports_from_raw_lines(spark, odd, out_dir=f"{scratch}/run")
    assert sorted(map(_row_key, again.collect())) == first


def test_report_month_restage_replaces_only_that_month(spark, odd, scratch):
    from airlag.sources.readers import read_raw_reports

    out = f"{scratch}/by_month"
    raw = read_raw_reports(spark, odd)
    S.write_staged_by_report_month(raw, out)
    before = {r[0]: r[1] for r in spark.read.parquet(out).groupBy("report_month").count().collect()}
    S.write_staged_by_report_month(raw, out, months=[2])
    after = {r[0]: r[1] for r in spark.read.parquet(out).groupBy("report_month").count().collect()}
    assert before == after and len(after) >= 2
    # staging the months in reverse order gives the same table
    out2 = f"{scratch}/by_month_rev"
    for m in sorted(after, reverse=True):
        S.write_staged_by_report_month(raw, out2, months=[m])
    a = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    b = sorted(map(tuple, spark.read.parquet(out2).collect()), key=str)
    assert a == b


# Made-up report files for the CSV reader: two months, one with a header repeated inside it.
def _write_csv(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(r + "\n")


def _row(month, carrier, dep, city='"Dallas, TX"'):
    fields = [""] * 27
    fields[0], fields[1], fields[3], fields[8], fields[13] = "2029", month, carrier, city, dep
    fields[16], fields[17], fields[19] = "1.00", "0.00", "0.00"
    return ",".join(fields)


def test_csv_files_stage_by_name_with_quoted_commas_and_inner_headers(spark, scratch):
    raw = f"{scratch}/raw"
    _write_csv(raw, "ontime_2029_01_000.csv", REPORT_COLUMNS, [_row("1", "AA", "-3.00"), REPORT_HEADER,
                                                               _row(" 3", " DL", "n/a")])
    _write_csv(raw, "ontime_2029_02_000.csv", REPORT_COLUMNS, [_row("2", "AA", "7")])
    staged = S.stage_csv_files(spark, raw, f"{scratch}/staged", partitions=2)
    got = sorted((r.MONTH, r.OP_UNIQUE_CARRIER, r.DEP_DELAY, r.ARR_DELAY) for r in staged.collect())
    assert got == [(1, "AA", -3.0, 1.0), (2, "AA", 7.0, 1.0), (3, " DL", None, 1.0)]
    by_position = S.stage_text_files(spark, raw, f"{scratch}/staged_text", partitions=2)
    got = sorted((r.MONTH, r.OP_UNIQUE_CARRIER, r.DEP_DELAY) for r in by_position.collect())
    assert got == [(1, "AA", -3.0), (2, "AA", 7.0), (3, " DL", None)]


def test_csv_file_with_reordered_header_fails(spark, scratch):
    raw = f"{scratch}/raw"
    _write_csv(raw, "ontime_2029_01_000.csv", REPORT_COLUMNS, [_row("1", "AA", "1.00")])
    swapped = list(REPORT_COLUMNS)
    swapped[13], swapped[16] = swapped[16], swapped[13]
    _write_csv(raw, "ontime_2029_02_000.csv", swapped, [_row("2", "AA", "1.00")])
    with pytest.raises(Exception):
        scan_csv_dir(spark, raw).collect()


def test_header_only_input_gives_empty_reports(spark, scratch):
    raw = f"{scratch}/raw"
    _write_csv(raw, "ontime_2029_01_000.csv", REPORT_COLUMNS, [])
    S.stage_csv_files(spark, raw, f"{scratch}/staged", partitions=2)
    long = P.run_reports(spark, f"{scratch}/staged", P.PARQUET, f"{scratch}/out")
    assert long.count() == 0


def test_staging_does_not_depend_on_partitioning(spark, odd, scratch):
    lines = read_raw_lines(spark, odd)
    S.write_staged_by_position(lines.repartition(3), f"{scratch}/a", partitions=5)
    S.write_staged_by_position(lines.repartition(11), f"{scratch}/b", partitions=16)
    ra = sorted(map(str, spark.read.csv(f"{scratch}/a").collect()))
    rb = sorted(map(str, spark.read.csv(f"{scratch}/b").collect()))
    assert ra == rb


def test_text_files_use_each_files_first_line_as_header(spark, scratch):
    # made-up files whose header differs from the standard names; the files are split into
    # several read blocks so the first line must be found in the block that starts the file
    raw = f"{scratch}/raw"
    header = [c.lower() for c in REPORT_COLUMNS]
    rows = [_row(str(1 + i % 3), "AA", f"{i}.00") for i in range(200)]
    _write_csv(raw, "ontime_2029_01_000.csv", header, rows[:100] + [",".join(header)] + rows[100:])
    _write_csv(raw, "ontime_2029_02_000.csv", header, rows[:50])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        staged = S.stage_text_files(spark, raw, f"{scratch}/staged", partitions=3)
        got = sorted(r.DEP_DELAY for r in staged.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted([float(i) for i in range(200)] + [float(i) for i in range(50)])


def test_staging_writes_sixteen_files_unless_told_otherwise(spark, sf0001, scratch):
    S.stage_flights_by_name(spark, sf0001, out_dir=f"{scratch}/default")
    S.stage_flights_by_name(spark, sf0001, out_dir=f"{scratch}/four", partitions=4)

    def parts(path):
        return [f for f in os.listdir(path) if f.startswith("part-")]

    assert len(parts(f"{scratch}/default")) == 16 and len(parts(f"{scratch}/four")) == 4


def test_lines_are_written_once_by_kind(spark, odd, scratch):
    from airlag.operators.quality import classify_lines
    from airlag.operators.staging import fields_by_position, type_staged
    from airlag.plans.quality import malformed_line_quarantine

    bad = malformed_line_quarantine(spark, odd, out_dir=scratch)
    kinds = {r["kind"]: r["count"] for r in classify_lines(read_raw_lines(spark, odd)).groupBy("kind").count().collect()}
    assert bad.count() == kinds["malformed"] > 0
    good = type_staged(fields_by_position(classify_lines(read_raw_lines(spark, odd)).where("kind = 'data'")))
    staged = scan_staged_csv(spark, f"{scratch}/lines/kind=data")
    assert sorted(map(str, staged.collect())) == sorted(map(str, good.collect())) and staged.count() == kinds["data"]
