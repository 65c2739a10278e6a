"""Tables of several files, restaged and rerun jobs, and files whose header differs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airlag.functions.parse import is_valid_month, parse_measure
from airlag.plans import quality, reports, staging
from airlag.plans.current_table import merge_into_current, table_path
from airlag.schema import RAW_REPORT_SCHEMA, REPORT_COLUMNS
from airlag.sources.readers import read_flight_legs, read_raw_reports
from airlag.streaming import jobs
from airlag.streaming.sources import report_row_stream


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """The tables of sf0001, each as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in ("flight_legs", "ontime_reports", "ontime_lines"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", [n for n in jobs.__all__ if n.startswith("stream_")])
def test_streams_read_tables_of_one_or_many_files(spark, sf0001, in_parts, name):
    one, many = getattr(jobs, name)(spark, sf0001), getattr(jobs, name)(spark, in_parts)
    assert one.count() > 0
    if "stats" in name or "carriers" in name:  # means differ in the last bit with the order of rows
        assert one.count() == many.count()
    else:
        assert _rows(one) == _rows(many)


def test_a_second_run_leaves_the_first_result_readable(spark, sf0001):
    first = reports.monthly_departure_stats(spark, sf0001)
    expected = _rows(first)
    reports.monthly_departure_stats(spark, sf0001).count()
    assert _rows(first) == expected


def test_restaging_drops_months_that_left_the_input(spark, sf0001, scratch):
    raw, out = read_raw_reports(spark, sf0001), f"{scratch}/staged"
    march = F.col("source_file").contains("_03_")
    staging.write_staged_by_report_month(raw, out)
    staging.write_staged_by_report_month(raw.where(march), out)
    assert [r[0] for r in spark.read.parquet(out).select("report_month").distinct().collect()] == [3]
    staging.write_staged_by_report_month(raw, out, months=[1])
    assert {r[0] for r in spark.read.parquet(out).select("report_month").distinct().collect()} == {1, 3}


def test_validation_of_tables_all_clean_or_all_broken(spark, sf0001, scratch):
    legs = read_flight_legs(spark, sf0001)
    clean = legs.where("MONTH = month(FL_DATE) AND CANCELLED = 0 AND DIVERTED = 0 AND CARRIER_DELAY IS NULL "
                       "AND WEATHER_DELAY IS NULL AND NAS_DELAY IS NULL AND LATE_AIRCRAFT_DELAY IS NULL")
    for name, table, broken in (("clean", clean, 0), ("broken", clean.withColumn("MONTH", F.lit(None).cast("int")), 1)):
        table.write.parquet(f"{scratch}/{name}/flight_legs.parquet")
        out = f"{scratch}/{name}-out"
        assert quality.validate_flight_records(spark, f"{scratch}/{name}", out).count() == broken * table.count()
        assert quality.accepted_flight_records(spark, out).count() == (1 - broken) * table.count()


def test_files_with_columns_in_another_order_are_refused(spark, scratch):
    # made-up report files: the second has two columns swapped that staging does not even use
    names = list(REPORT_COLUMNS)
    swapped = names.copy()
    i, j = names.index("ORIGIN"), names.index("DEST")
    swapped[i], swapped[j] = names[j], names[i]
    for file, header in (("a.csv", names), ("b.csv", swapped)):
        with open(os.path.join(scratch, file), "w") as out:
            out.write(",".join(header) + "\n" + ",".join(["1"] * len(names)) + "\n")
    with pytest.raises(Exception, match="header"):
        staging.stage_csv_files(spark, scratch, f"{scratch}/staged").count()
    with pytest.raises(Exception, match="header|STREAM_FAILED"):
        jobs.run_stage_reports(report_row_stream(spark, scratch), f"{scratch}/stream")
    assert set(names) < set(RAW_REPORT_SCHEMA.fieldNames())


def test_line_ends_and_long_digits_are_not_numbers(spark):
    row = spark.createDataFrame([("7\n", "99999999999", "7")], "a string, b string, c string")
    assert tuple(row.select(parse_measure("a"), is_valid_month("a"), is_valid_month("b"), is_valid_month("c")).first()) == (
        None, False, False, True)


def test_a_month_without_flights_breaks_the_comparison(spark, sf0001, scratch):
    read_flight_legs(spark, sf0001).where("MONTH <> 2").write.parquet(f"{scratch}/flight_legs.parquet")
    rows = reports.carrier_month_over_month(spark, scratch).collect()
    assert all(r["change"] is None for r in rows if r["MONTH"] in (1, 3))
    assert any(r["change"] is not None for r in rows if r["MONTH"] == 4)


def test_a_month_of_the_current_table_has_few_files(spark, sf0001, scratch):
    merge_into_current(spark, scratch, read_flight_legs(spark, sf0001).repartition(40))
    for month in os.scandir(table_path(scratch)):
        if month.is_dir():
            assert len([f for f in os.listdir(month.path) if f.endswith(".parquet")]) <= 2
