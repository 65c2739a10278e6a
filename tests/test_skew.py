"""A flight key holding a third of all rows: results stay exact and whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airlag.operators.reports import departure_stats, top_delayed_carriers
from airlag.operators.versions import dedupe_rows, latest_per_key, revision_audit
from airlag.sources.readers import read_flight_legs


def _hot_table(spark, odd):
    """The odd-rows flights plus, for one flight, half as many extra records as the table has:
    repeated copies of three made-up revisions of that flight."""
    flights = read_flight_legs(spark, odd)
    n = flights.count()
    picked = flights.where(F.col("CANCELLED") == 0).orderBy(*flights.columns).first()
    one = spark.createDataFrame([picked], flights.schema)
    base = dt.datetime(2030, 3, 1, tzinfo=dt.timezone.utc)
    revisions = [one.withColumn("RECEIVED_AT", F.lit(base + dt.timedelta(days=d)).cast("timestamp"))
                 .withColumn("ARR_DELAY", F.lit(float(10 * d))) for d in (1, 2, 3)]
    extra = revisions[0].unionByName(revisions[1]).unionByName(revisions[2])
    copies = spark.range(n // 6).crossJoin(F.broadcast(extra)).drop("id")
    return flights.unionByName(copies).repartition(8), n + 3 * (n // 6), picked


def test_hot_flight_key(spark, odd):
    hot, total, picked = _hot_table(spark, odd)
    assert hot.count() == total
    distinct = dedupe_rows(hot)
    assert distinct.count() == dedupe_rows(read_flight_legs(spark, odd)).count() + 3
    latest = latest_per_key(hot)
    assert latest.groupBy("FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN").count() \
        .where("count > 1").count() == 0
    key = (F.col("FL_DATE") == picked.FL_DATE) & (F.col("OP_UNIQUE_CARRIER") == picked.OP_UNIQUE_CARRIER) & (
        F.col("OP_CARRIER_FL_NUM") == picked.OP_CARRIER_FL_NUM) & (F.col("ORIGIN") == picked.ORIGIN)
    newest = latest.where(key).collect()
    assert len(newest) == 1 and newest[0].ARR_DELAY == 30.0
    audit = revision_audit(hot).where(key).collect()
    assert len(audit) == 1 and audit[0].n_versions >= 4 and audit[0].last_arr_delay == 30.0
    # every delivered row still counts in the published reports
    flown = hot.agg(F.count(F.lit(1)) - F.sum("CANCELLED") - F.sum("DIVERTED")).first()[0]
    carriers = hot.groupBy("OP_UNIQUE_CARRIER").agg(F.count(F.lit(1)).alias("n"), F.sum("CANCELLED").alias("cancelled"))
    assert top_delayed_carriers(hot, k=100).agg(F.sum("n_flights")).first()[0] == flown
    rates = {(r["MONTH"], r["OP_UNIQUE_CARRIER"]): r["cancellation_rate"] for r in departure_stats(hot, None).collect()}
    sizes = hot.groupBy("MONTH", "OP_UNIQUE_CARRIER").count().collect()
    cancelled = sum(r["count"] * (rates[r["MONTH"], r["OP_UNIQUE_CARRIER"]] or 0) / 100 for r in sizes)
    assert round(cancelled) == carriers.agg(F.sum("cancelled")).first()[0]
