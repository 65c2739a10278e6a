"""Schedule jobs against their specification SQL, on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

from datetime import date

import pytest

from airlag.cli import run_job
from airlag.operators.layout import partition_count, spread_rows
from airlag.plans import schedules as S
from airlag.plans.staging import staging_partition_report
from airlag.sources.readers import read_raw_reports
from tests.oracle import assert_same_rows

CASES = [
    ("report_restatement", S.REPORT_RESTATEMENT_SQL),
    ("carrier_delay_against_peers", S.CARRIER_DELAY_AGAINST_PEERS_SQL),
    ("chronically_delayed_flights", S.CHRONICALLY_DELAYED_FLIGHTS_SQL),
    ("airport_directory", S.AIRPORT_DIRECTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_schedule_job_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(S, name)(spark, path), path, sql) > 0


def test_months_in_a_row_cross_the_year_and_end_at_a_gap(spark):
    late = [(date(y, m, d), "AA", 7, "JFK", "LAX", None, 45.0) for y, m in ((2028, 11), (2028, 12), (2029, 1), (2029, 3))
            for d in range(1, 11)]
    flights = spark.createDataFrame(late, "FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
                                          "DEST string, CANCELLED double, ARR_DELAY double")
    found = {r["flight_month"]: r["months_in_a_row"] for r in S.chronic_delays(flights).collect()}
    assert found == {date(2028, 11, 1): 1, date(2028, 12, 1): 2, date(2029, 1, 1): 3, date(2029, 3, 1): 1}


def test_partition_count_is_that_of_the_written_table(spark, sf001, tmp_path):
    report = staging_partition_report(spark, sf001, out_dir=f"{tmp_path}/staged", num_partitions=5).first()
    assert report["n_partitions_staged"] == len(list((tmp_path / "staged").glob("*.parquet"))) == 5
    few = read_raw_reports(spark, sf001).limit(2)
    assert partition_count(spread_rows(few, 9)) == 9  # empty partitions count


def test_partition_count_changes_only_the_layout(spark, sf001):
    three, usual = (staging_partition_report(spark, sf001, num_partitions=n).first() for n in (3, 0))
    assert (three["n_partitions_staged"], usual["n_partitions_staged"]) == (3, 16)
    assert three["n_rows_staged"] == usual["n_rows_staged"] < three["n_rows_read"] == usual["n_rows_read"]


def test_command_line_passes_job_parameters(spark, sf001, tmp_path):
    run_job(spark, "stage_flights_by_name", sf001, f"{tmp_path}/staged", ["partitions=3"])
    assert len(list((tmp_path / "staged").glob("*.parquet"))) == 3
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        run_job(spark, "stage_flights_by_name", sf001, f"{tmp_path}/other", ["size=3"])
