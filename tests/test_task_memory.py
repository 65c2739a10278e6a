"""Jobs that hold flights in memory share them among tasks by their number, not by their compressed size."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from airlag.operators import layout
from airlag.plans import forecast, versions
from airlag.schema import FLIGHT_LEG_SCHEMA
from tests.oracle import TABLES, assert_same_rows
from tests.test_plans import plan


@pytest.fixture()
def folder(spark, scratch):
    """1,200 made-up records: ten days of 100 flight numbers, with a correction on the first two days."""
    def record(number, day, received):
        at = dt.datetime(2029, 1, day, 9, tzinfo=dt.timezone.utc)
        row = dict.fromkeys(FLIGHT_LEG_SCHEMA.fieldNames()) | {
            "FL_DATE": at.date(), "OP_UNIQUE_CARRIER": "AA", "OP_CARRIER_FL_NUM": number, "ORIGIN": f"A{number % 7}", "DEST": "LAX",
            "TAIL_NUM": f"N{number % 30}" if number % 9 else None, "MONTH": 1 if number % 11 else None, "SCHED_DEP": at,
            "DEP_DELAY": float(day), "ARR_DELAY": float(number % 13 + received), "CANCELLED": float(number % 17 == 0),
            "DIVERTED": 0.0, "DISTANCE": 100.0, "RECEIVED_AT": at + dt.timedelta(days=received)}
        return tuple(row.values())

    rows = [record(n, day, late) for n in range(100) for day in range(1, 11) for late in ((1, 3) if day < 3 else (1,))]
    flights = spark.createDataFrame(rows, FLIGHT_LEG_SCHEMA).toArrow()
    for table in TABLES:  # the SQL side opens all of them and reads the first
        pq.write_table(flights, f"{scratch}/{table}.parquet")
    return scratch


@pytest.mark.parametrize("job,sql", [
    (forecast.flight_record_at_departure, forecast.FLIGHT_RECORD_AT_DEPARTURE_SQL),
    (versions.revision_audit, versions.REVISION_AUDIT_SQL),
])
def test_more_flights_get_more_tasks(spark, folder, monkeypatch, job, sql):
    monkeypatch.setattr(layout, "ROWS_A_TASK", 20)
    found = job(spark, folder)
    assert ", 60), REPARTITION_BY_NUM" in plan(found)
    assert assert_same_rows(found, folder, sql) > 0
