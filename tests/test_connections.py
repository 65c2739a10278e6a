"""Missed connections and carried delay: against SQL, a plain loop per aircraft, and hand-made flights."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from airlag.operators.timetable import broken_connections, scheduled_flights
from airlag.plans import connections as C
from airlag.schema import REPORT_COLUMNS
from airlag.sources.readers import read_raw_reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missed_connections_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(C.missed_connections(spark, path), path, C.MISSED_CONNECTIONS_SQL) > 0


def reports(spark, rows):
    """Report rows of made-up flights: carrier, origin, destination, due out and in, delays, and other fields by name."""
    filled = []
    for carrier, origin, dest, out, in_, dep, arr, more in rows:
        row = {"YEAR": "2029", "MONTH": "1", "DAY_OF_MONTH": "2", "OP_UNIQUE_CARRIER": carrier, "ORIGIN": origin, "DEST": dest,
               "CRS_DEP_TIME": out, "CRS_ARR_TIME": in_, "DEP_DELAY": dep, "ARR_DELAY": arr, "TAIL_NUM": "N1", **more}
        filled.append(tuple(row.get(c) for c in REPORT_COLUMNS))
    return spark.createDataFrame(filled, ", ".join(f"{c} string" for c in REPORT_COLUMNS))


def test_connections_by_hand(spark):
    hub = [("AA", "XXX", "HUB", "2200", "0100", "0.00", "40.00", {}),  # due at 01:00 the next day, in at 01:40
           ("AA", "XXX", "HUB", "2200", "0100", "0.00", "40.00", {}),  # the same row again
           ("AA", "YYY", "HUB", "2200", "0100", "0.00", None, {})]  # no arrival
    tomorrow = {"DAY_OF_MONTH": "3"}
    out = [("AA", "HUB", dest, due, "0900", dep, None, tomorrow | more) for dest, due, dep, more in [
        ("AAA", "0129", "0", {}), ("BBB", "0130", "9.00", {}), ("CCC", "0130", "10.00", {}), ("DDD", "0500", "0", {}),
        ("EEE", "0501", "0", {}), ("XXX", "0200", "0", {}), ("FFF", "0200", None, {}), ("GGG", "0200", "0", {"CANCELLED": "1.00"}),
        ("HHH", "0260", "0", {}), ("III", "0200", "0", {"DAY_OF_MONTH": "32"})]]
    out.append(("DL", "HUB", "AAA", "0200", "0900", "0", None, tomorrow))
    found = broken_connections(scheduled_flights(reports(spark, hub + out))).collect()
    assert [tuple(r) for r in found] == [("HUB", "AA", 3, 1, 1 / 3)]  # to BBB (missed), CCC and DDD


def test_a_hub_is_spread_over_stretches_of_time(spark):
    day = [("AA", "A", "HUB", f"{h:02}00", f"{h:02}30", "0", "0", {"DAY_OF_MONTH": str(d)}) for h in range(24) for d in range(1, 29)]
    flights = scheduled_flights(reports(spark, day)).withColumn("stretch", F.floor(F.col("due_in") / 211))
    assert flights.groupBy("stretch").count().agg(F.max("count")).first()[0] <= 4


def carried_by_loop(rows: list[dict], turnaround: int) -> dict[tuple, tuple]:
    """What each leg adds and carries, leg after leg."""
    def number(text):
        text = (text or "").strip(" ")
        return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None

    days: dict[tuple, list[tuple]] = {}
    for r in {tuple(r[c] for c in REPORT_COLUMNS) for r in rows}:
        row = dict(zip(REPORT_COLUMNS, r))
        clocks = [row[c] or "" for c in ("CRS_DEP_TIME", "CRS_ARR_TIME")]
        if (not all(re.fullmatch("([01][0-9]|2[0-3])[0-5][0-9]", c) for c in clocks) or number(row["CANCELLED"]) == 1
                or None in (row["ORIGIN"], row["DEST"], row["TAIL_NUM"])):
            continue
        try:
            date = dt.date(*(int(row[c]) for c in ("YEAR", "MONTH", "DAY_OF_MONTH")))
        except (TypeError, ValueError):
            continue
        out, in_ = (int(c[:2]) * 60 + int(c[2:]) for c in clocks)
        order = [(v is not None, (v or "").encode()) for v in r]
        days.setdefault((date, row["TAIL_NUM"]), []).append((out, order, in_ + 1440 * (in_ < out), row))
    found = {}
    for day, legs in days.items():
        carried, before = 0.0, None
        for i, (out, _, in_, row) in enumerate(sorted(legs, key=lambda leg: leg[:2]), 1):
            if before:
                carried = max(0.0, carried + before[1] - max(0, out - before[0] - turnaround))
            new = sum(number(row[f"{c}_DELAY"]) or 0 for c in ("CARRIER", "WEATHER", "NAS", "SECURITY"))
            found[*day, i] = (row["OP_UNIQUE_CARRIER"], row["OP_CARRIER_FL_NUM"], row["ORIGIN"], row["DEST"], new, carried,
                              number(row["LATE_AIRCRAFT_DELAY"]))
            before = in_, new
    return found


@pytest.mark.parametrize("folder,turnaround", [("sf001", 30), ("odd", 30), ("sf001", 240)])
def test_carried_delay_matches_a_loop_per_aircraft(spark, request, folder, turnaround):
    path = request.getfixturevalue(folder)
    rows = [r.asDict() for r in read_raw_reports(spark, path).collect()]
    found = {tuple(r[:3]): tuple(r[3:]) for r in C.knock_on_delay(spark, path, turnaround).collect()}
    expected = carried_by_loop(rows, turnaround)
    assert found == expected and any(v[5] > 0 for v in found.values())
