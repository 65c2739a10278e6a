"""Column functions and small operators on hand-made rows, odd rows included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from airlag.functions import count_fields, format_csv_line, parse_measure, parse_month, quote_count, split_fields
from airlag.functions.ratios import safe_ratio
from airlag.operators.charts import preview_rows
from airlag.operators.layout import layout_summary, spread_rows
from airlag.operators.reports import departure_stats, top_delayed_carriers
from airlag.schema import STAGED_SCHEMA
from airlag.sources.readers import scan_csv_inferred, scan_report_csv
from airlag.sources.sinks import sink_single_file


def test_number_text_conversion(spark):
    texts = ["-3.00", "7", " 12.00", "n/a", "NA", "-", "1,5", "", "03", " 3", "13", "+5", "1.", "1e5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", parse_measure("v").alias("m"), parse_month("v").alias("mo")).collect()
    got = {r.v: (r.m, r.mo) for r in rows}
    assert got["-3.00"] == (-3.0, None) and got["7"] == (7.0, 7) and got[" 12.00"] == (12.0, None)
    assert all(got[t] == (None, None) for t in ["n/a", "NA", "-", "1,5", "", "1.", "1e5", None])
    assert got["03"] == (3.0, 3) and got[" 3"] == (3.0, 3) and got["13"] == (13.0, 13) and got["+5"] == (5.0, 5)


def test_line_split_keeps_quoted_commas_and_doubled_quotes(spark):
    rows = [('a,"b, c",,d',), ('x,"q""z",y',), ("1,2",), ("1,2,3,",)]
    got = spark.createDataFrame(rows, "value string").select(
        split_fields("value", ["f0", "f1", "f2", "f3"]).alias("s"), count_fields("value").alias("n"),
        quote_count("value").alias("q")).collect()
    assert tuple(got[0].s) == ("a", "b, c", None, "d") and got[0].n == 4 and got[0].q == 2
    assert tuple(got[1].s) == ("x", 'q"z', "y", None) and got[1].n == 3
    assert tuple(got[2].s) == ("1", "2", None, None) and got[2].n == 2
    assert got[3].n == 4


def test_csv_line_format_keeps_null_positions(spark):
    df = spark.createDataFrame([(1, None, 2.5, "Dallas, TX")], "a int, b string, c double, d string")
    assert df.select(format_csv_line(["a", "b", "c", "d"]).alias("l")).first().l == '1,,2.5,"Dallas, TX"'


def test_ratios(spark):
    r = spark.range(1).select(safe_ratio(F.lit(1.0), F.lit(0)).alias("a"), safe_ratio(F.lit(3.0), F.lit(2)).alias("b")).first()
    assert r.a is None and r.b == 1.5


# Hand-checkable staged flights (made-up values): both rule sets on every edge case at once.
EDGE_ROWS = [
    (1, "AA", -1.0, -20.0, 0.0, 0.0, None, None, None, None, None),
    (1, "AA", 100.0, 90.0, 0.0, 0.0, 40.0, 0.0, 20.0, 0.0, 30.0),
    (1, "AA", 9.0, 20.0, 0.0, 0.0, 0.0, 0.0, 20.0, 0.0, 0.0),
    (1, "AA", 200.0, None, 1.0, 0.0, None, None, None, None, None),
    (1, "AA", -28.0, None, 0.0, 1.0, None, None, None, None, None),
    (1, "DL", None, None, 1.0, 0.0, None, None, None, None, None),
    (2, "DL", 3.0, 8.0, 0.0, 0.0, None, None, None, None, None),
    (2, "UA", 30.0, 40.0, 0.0, 0.0, 10.0, 5.0, 5.0, 0.0, 20.0),
    (2, "B6", 30.0, 40.0, 0.0, 0.0, 40.0, 0.0, 0.0, 0.0, 0.0),
    (2, "HA", None, None, 1.0, 0.0, None, None, None, None, None),
    (2, "ZZ", None, None, 1.0, 1.0, None, None, None, None, None),
    (3, "OO", 20.0, 20.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 20.0),
    (3, "OO", 30.0, 30.0, 0.0, 0.0, 30.0, None, 0.0, 0.0, 0.0),
    (3, "MQ", 15.0, 16.0, 0.0, 0.0, 16.0, 0.0, 0.0, 0.0, 0.0),
    (3, "MQ", 50.0, 60.0, 0.0, 1.0, 60.0, 0.0, 0.0, 0.0, 0.0),
]


def _edge(spark):
    return spark.createDataFrame(EDGE_ROWS, STAGED_SCHEMA)


def test_departure_rules_on_edge_rows(spark):
    flights = _edge(spark)
    rep = {(r.MONTH, r.OP_UNIQUE_CARRIER): tuple(r)[2:] for r in departure_stats(flights).collect()}
    assert rep[(1, "AA")] == (56.0, -28.0, 200.0, 20.0)
    assert rep[(1, "DL")] == (None, None, None, 100.0)
    assert rep[(2, "DL")] == (3.0, 3.0, 3.0, 0.0)
    op = {(r.MONTH, r.OP_UNIQUE_CARRIER): tuple(r)[2:] for r in departure_stats(flights, profile="operated").collect()}
    assert op[(1, "AA")] == (20.0, -28.0, 100.0, 20.0)
    assert op[(1, "DL")] == (0.0, math.inf, -math.inf, 100.0)


def test_arrival_rules_on_edge_rows(spark):
    flights = _edge(spark)
    rep = [tuple(r) for r in top_delayed_carriers(flights).collect()]
    assert [r[0] for r in rep] == ["MQ", "B6", "UA", "AA", "OO", "DL", "HA", "ZZ"]
    assert rep[0] == ("MQ", 1.0, 76.0, 38.0, 0.0, 0.0, 0.0, 0.0)
    assert rep[3] == ("AA", 3.0, 30.0, 20.0, 0.0, 20.0, 0.0, 15.0)
    assert rep[5][2] == 8.0 and rep[5][3:] == (None,) * 5
    assert rep[6][1:3] == (0.0, None) and rep[7][1:3] == (-1.0, None)
    op = [tuple(r) for r in top_delayed_carriers(flights, profile="operated", min_flights=0).collect()]
    assert [r[0] for r in op] == ["B6", "UA", "AA", "OO", "MQ", "DL"]
    assert op[3] == ("OO", 2.0, 25.0, 0.0, 0.0, 0.0, 0.0, 20.0)
    assert op[5] == ("DL", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_size_cut_is_strict(spark):
    rows = [(1, "AA", 1.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0)] * 500 + \
           [(1, "DL", 1.0, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 5.0)] * 501
    flights = spark.createDataFrame(rows, STAGED_SCHEMA)
    assert [r[0] for r in top_delayed_carriers(flights, profile="operated").collect()] == ["DL"]
    assert [r[0] for r in top_delayed_carriers(flights).collect()] == ["AA", "DL"]


def test_single_file_report_keeps_rank_order_and_reads_back(spark, scratch):
    report = top_delayed_carriers(_edge(spark))
    path = f"{scratch}/q2"
    sink_single_file(report, path, order=[F.col("arr_delay_mean").desc_nulls_last(), F.col("OP_UNIQUE_CARRIER")])
    import os

    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = scan_report_csv(spark, path, report.schema, header=False)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    # a rerun replaces the report instead of failing; with a header it reads back by name
    sink_single_file(report, path, header=True)
    inferred = scan_csv_inferred(spark, path)
    assert inferred.columns == report.columns and inferred.count() == report.count()


def test_preview_and_layout(spark):
    flights = _edge(spark)
    first = preview_rows(departure_stats(flights), 2).collect()
    assert [(r.MONTH, r.OP_UNIQUE_CARRIER) for r in first] == [(1, "AA"), (1, "DL")]
    summary = layout_summary(spread_rows(flights, 4)).first()
    assert summary.n_rows == len(EDGE_ROWS) and summary.n_partitions == 4


def test_written_reports_read_back_exactly_with_infinities(spark, scratch):
    from airlag.plans.reports import write_arrival_report, write_departure_report

    flights = _edge(spark)
    for profile in ("reported", "operated"):
        report = departure_stats(flights, None, profile)
        back = write_departure_report(report, f"{scratch}/q1-{profile}", profile)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
        top = top_delayed_carriers(flights, profile=profile, min_flights=0)
        back = write_arrival_report(top, f"{scratch}/q2-{profile}", profile)
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in top.collect()]
    inf_row = [r for r in write_departure_report(departure_stats(flights, None, "operated"),
                                                 f"{scratch}/again", "operated").collect()
               if r.OP_UNIQUE_CARRIER == "DL" and r.MONTH == 1][0]
    assert inf_row.dep_delay_min == math.inf and inf_row.dep_delay_max == -math.inf


def test_broadcast_measurement_bounds_rows_and_bytes(spark):
    from airlag.operators.joins import estimated_size, fits_broadcast

    df = spark.createDataFrame([("abc", 1), (None, 2), ("x" * 100, None)], "s string, n int")
    assert estimated_size(df) == (3, 3 + 0 + 100 + 3 * 8)
    assert fits_broadcast(df) and not fits_broadcast(df, max_bytes=100) and not fits_broadcast(df, max_rows=2)


def test_outputs_go_under_the_configured_shared_folder(spark):
    from airlag.session import job_dir, run_dir, shared_root

    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert configured is None or root == configured.rstrip("/")
    assert job_dir(spark, "x", "/data/a") == job_dir(spark, "x", "/data/a") != job_dir(spark, "x", "/data/b")
    assert job_dir(spark, "x", "/data/a").startswith(root + "/")
    assert run_dir(spark, "x", "/data/a") != run_dir(spark, "x", "/data/a")


def test_csv_round_trip_keeps_digit_carrier_codes(spark, scratch, monkeypatch):
    from airlag.plans import reports as R

    # made-up flights of carriers whose codes are digits only
    rows = [(1, "09", 1.0, 30.0, 0.0, 0.0, 10.0, 0.0, 0.0, 0.0, 20.0), (1, "10", 1.0, 5.0, 0.0, 0.0, None, None, None, None, None)]
    flights = spark.createDataFrame(rows, STAGED_SCHEMA)
    monkeypatch.setattr(R, "read_flight_legs", lambda spark, folder: flights)
    back = R.report_csv_roundtrip(spark, "unused", out_dir=f"{scratch}/q2")
    got = {r.OP_UNIQUE_CARRIER: r for r in back.collect()}
    assert set(got) == {"09", "10"} and got["09"].arr_delay_mean == 30.0 and got["10"].carrier_delay_mean is None
    assert dict(back.dtypes)["n_flights"] == "double"
