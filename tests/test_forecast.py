"""Arrival forecasts and records known at departure: error limits, laws and specification SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlag.operators.forecast import forecast_arrivals, known_at_departure, learn_time_made_up
from airlag.plans import forecast as P
from airlag.schema import FLIGHT_LEG_SCHEMA
from airlag.sources.readers import read_flight_legs
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_records_known_at_departure_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(P.flight_record_at_departure(spark, path), path, P.FLIGHT_RECORD_AT_DEPARTURE_SQL) > 0


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2029, 1, day, hour, tzinfo=dt.timezone.utc)


def test_records_known_at_departure_by_hand(spark):
    rows = [(1, 5, 10.0, 0.0), (1, 8, 40.0, 0.0), (1, 8, 40.0, 0.0), (2, 9, None, 1.0), (3, 10, 7.0, 0.0), (10, 20, 1.0, None)]
    flights = [(dt.date(2029, 1, day), "AA", 7, "JFK", _at(day, 9), delay, cancelled, _at(received, 9)) for day, received, delay, cancelled in rows]
    table = spark.createDataFrame(flights, "FL_DATE date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, "
                                           "SCHED_DEP timestamp, ARR_DELAY double, CANCELLED double, RECEIVED_AT timestamp")
    found = {r["FL_DATE"].day: tuple(r[5:]) for r in known_at_departure(table).collect()}
    # On the 10th at 9:00 the revision of the 8th is known, and the record that arrives at 9:00 is not.
    assert found == {1: (0, 0, None, None, None), 2: (0, 0, None, None, None), 3: (0, 0, None, None, None),
                     10: (2, 1, 40.0, dt.date(2029, 1, 2), None)}


def test_forecast_error_and_that_later_delays_change_nothing(spark, sf001, scratch):
    found = P.arrival_delay_forecast(spark, sf001, out_dir=f"{scratch}/a")
    arrived = found.where("ARR_DELAY is not null").agg(F.avg(F.abs(F.col("predicted_arr_delay") - F.col("ARR_DELAY"))),
                                                      F.avg(F.abs(F.col("DEP_DELAY") - F.col("ARR_DELAY")))).first()
    assert arrived[0] <= 0.9 * arrived[1]
    late = F.col("FL_DATE") >= F.lit(P.DEFAULT_SPLIT).cast("date")
    changed = read_flight_legs(spark, sf001)
    for c in ("ARR_DELAY", "CARRIER_DELAY", "LATE_AIRCRAFT_DELAY"):
        changed = changed.withColumn(c, F.when(late, F.lit(999.0)).otherwise(F.col(c)))
    changed.write.parquet(f"{scratch}/later/flight_legs.parquet")
    again = P.arrival_delay_forecast(spark, f"{scratch}/later", out_dir=f"{scratch}/b")
    keep = lambda df: sorted(tuple(r) for r in df.drop("ARR_DELAY").collect())
    assert keep(found) == keep(again) and len(keep(found)) > 1000
    # A saved model scores flights again without training.
    model = P.read_forecast_model(spark, f"{scratch}/a/model")
    june = read_flight_legs(spark, sf001).where(late).limit(50)
    assert forecast_arrivals(june, model).where("predicted_arr_delay is null").count() == 0


def test_levels_are_drawn_towards_those_above(spark):
    def flight(carrier, dest, number, dep, arr, tail="N1"):
        row = dict.fromkeys(FLIGHT_LEG_SCHEMA.fieldNames()) | {
            "FL_DATE": dt.date(2029, 1, 1), "OP_UNIQUE_CARRIER": carrier, "OP_CARRIER_FL_NUM": number, "ORIGIN": "JFK",
            "DEST": dest, "DEP_DELAY": dep, "ARR_DELAY": arr, "TAIL_NUM": tail}
        return tuple(row.values())

    past = [flight("AA", "LAX", 1, 10.0, 0.0)] * 2 + [flight("AA", "SFO", 2, 10.0, 4.0)] * 2
    model = learn_time_made_up(spark.createDataFrame(past, FLIGHT_LEG_SCHEMA), steady=2)
    made_up = {(r["level"], r["DEST"]): r["made_up"] for r in model.collect()}
    assert made_up == {(0, None): 8.0, (1, None): 8.0, (2, "LAX"): 9.0, (2, "SFO"): 7.0, (3, "LAX"): 9.5, (3, "SFO"): 6.5}
    new = [flight("AA", "LAX", 1, 5.0, None), flight("AA", "LAX", 9, 5.0, None, None), flight("AA", "XXX", 9, 5.0, None),
           flight("ZZ", "LAX", 1, 5.0, None), flight("ZZ", "LAX", 2, None, None)]
    later = spark.createDataFrame(new, FLIGHT_LEG_SCHEMA)
    assert sorted(r["predicted_arr_delay"] for r in forecast_arrivals(later, model).collect()) == [-4.5, -4.0, -3.0, -3.0]
    nothing = learn_time_made_up(later.limit(0))
    assert {r["predicted_arr_delay"] for r in forecast_arrivals(later, nothing).collect()} == {5.0}
