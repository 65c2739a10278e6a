"""Overdue alerts over made-up message streams: batch sizes, lateness, restarts, and when alerts are raised."""

from __future__ import annotations

import datetime as dt
import random

from airlag.streaming import alerts as A

START = dt.datetime(2029, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def message(kind, sent, number=None, expected=None):
    flight = (None,) * 5 if number is None else (START.date(), "AA", number, "JFK", "LAX")
    return (kind, at(sent), *flight, None if expected is None else at(expected))


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, A.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def numbers(df):
    return sorted(r["OP_CARRIER_FL_NUM"] for r in df.collect())


def test_alerts_do_not_depend_on_order_batches_or_restarts(spark, scratch):
    pick, rows, overdue = random.Random(3), [], {}
    for number in range(150):
        left, flight = pick.randrange(0, 1500), pick.randrange(30, 300)
        rows.append(message(A.DEPARTURE, left, number, left + flight))
        arrived = pick.choice([None, left + flight, left + flight + 15, left + flight + 16, left + flight + 400, left + 5])
        if arrived is not None:
            rows.append(message(A.ARRIVAL, arrived, number))
        if arrived is None or arrived > left + flight + 15:
            overdue[number] = None if arrived is None else at(arrived)
    for way, (files, per_batch) in enumerate([(1, None), (12, 1), (12, 5)]):
        rows.sort(key=lambda m: m[1] + dt.timedelta(minutes=pick.randrange(60) if way else 0))
        landing, out = f"{scratch}/landing{way}", f"{scratch}/out{way}"
        size = -(-len(rows) // files)
        for i in range(files):
            land(spark, rows[i * size: (i + 1) * size], landing, f"part={i:02}")
            if i == files // 2:  # the query stops here and starts again from its checkpoint
                A.run_overdue_alerts(A.message_stream(spark, f"{landing}/*", per_batch), out)
        land(spark, [message(A.CLOCK, 10_000)], landing, "part=99")
        A.run_overdue_alerts(A.message_stream(spark, f"{landing}/*", per_batch), out)
        A.run_overdue_alerts(A.message_stream(spark, f"{landing}/*", per_batch), out)  # nothing new
        found = A.alerts_with_arrivals(A.read_alerts(spark, out), spark.read.schema(A.MESSAGE_SCHEMA).parquet(f"{landing}/*"))
        got = {r["OP_CARRIER_FL_NUM"]: r["arrived_at"] and r["arrived_at"].astimezone(dt.timezone.utc) for r in found.collect()}
        assert found.count() == len(overdue) and got == overdue


def test_an_alert_is_raised_once_an_hour_has_passed_and_not_before(spark, scratch):
    landing, out, raised = f"{scratch}/landing", f"{scratch}/out", []
    for i, rows in enumerate([[message(A.DEPARTURE, 0, 1, 45)],  # the alert is due at minute 60
                              [message(A.CLOCK, 120)], [message(A.CLOCK, 121)], [message(A.ARRIVAL, 122, 1)], [message(A.CLOCK, 999)]]):
        land(spark, rows, landing, f"part={i}")
        A.run_overdue_alerts(A.message_stream(spark, f"{landing}/*"), out)
        raised.append(numbers(A.read_alerts(spark, out)))
    assert raised == [[], [], [1], [1], [1]]
