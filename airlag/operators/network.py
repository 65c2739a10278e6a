"""Trouble at airports: hours in which one broke down, and how far delay spreads from each."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.status import is_cancelled, is_completed
from airlag.operators.joins import fits_broadcast
from airlag.session import run_dir
from airlag.sources.readers import scan_parquet
from airlag.sources.sinks import sink_parquet

HIT_MINUTES = 30
LEAST_FLIGHTS = 3
#: Share of an airport's score that it hands to the airports its late flights came from.
HANDED_ON = 0.85
#: Greatest error of a score, relative to the least score there can be.
TOLERANCE = 1e-8


def disrupted_hours(flights: DataFrame) -> DataFrame:
    """Runs of hours in which more than half of an airport's departures (of at least three) were cancelled
    or over 30 minutes late.

    Flights are first summed per airport and clock hour, so a hub never meets in one task; only the
    disrupted hours are put in order. An hour keeps the carriers hit, of which there are few.
    """
    cancelled = is_cancelled()
    hit = cancelled | F.coalesce(F.col("DEP_DELAY") > HIT_MINUTES, F.lit(False))
    hours = flights.groupBy("ORIGIN", F.floor(F.unix_seconds("SCHED_DEP") / 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hit"), F.count_if(cancelled).alias("cancelled"),
        F.collect_set(F.when(hit, F.col("OP_UNIQUE_CARRIER"))).alias("carriers"),
    ).where((F.col("n") >= LEAST_FLIGHTS) & (2 * F.col("hit") > F.col("n")))
    # Hours on end are as far apart as their row numbers, so the difference names the run.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("ORIGIN").orderBy("hour"))
    return hours.withColumn("run", run).groupBy("ORIGIN", "run").agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("started_at"), F.timestamp_seconds((F.max("hour") + 1) * 3600).alias("ended_at"),
        F.sum("n").alias("n_flights"), F.sum("hit").alias("n_hit"), F.sum("cancelled").alias("n_cancelled"),
        F.size(F.array_distinct(F.flatten(F.collect_list("carriers")))).cast("long").alias("n_carriers"),
    ).drop("run").withColumnRenamed("ORIGIN", "airport")


def late_routes(flights: DataFrame) -> DataFrame:
    """(origin, dest, minutes): the late minutes with which completed flights arrived, per route."""
    return flights.where(is_completed() & (F.col("ARR_DELAY") > 0)).groupBy(
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest")).agg(F.sum("ARR_DELAY").alias("minutes"))


def _scores_of_few(routes: DataFrame) -> DataFrame:
    """(airport, spread_score), computed in memory: the routes are within the broadcast limits."""
    table = routes.toArrow()
    ends = [table[c].to_numpy(zero_copy_only=False).astype(str) for c in ("origin", "dest")]
    airports, place = np.unique(np.concatenate(ends), return_inverse=True)
    n, origin, dest = len(airports), place[: len(table)], place[len(table):]
    minutes = table["minutes"].to_numpy()
    into = np.bincount(dest, minutes, n)
    share, silent = minutes / into[dest], into == 0
    scores, change = np.full(n, 1 / max(1, n)), 1.0
    while n and change * HANDED_ON / (1 - HANDED_ON) > TOLERANCE * (1 - HANDED_ON) / n:
        handed = np.bincount(origin, scores[dest] * share, n) + scores[silent].sum() / n
        new = (1 - HANDED_ON) / n + HANDED_ON * handed
        scores, change = new, np.abs(new - scores).sum()
    return routes.sparkSession.createDataFrame(list(zip(airports.tolist(), scores.tolist())), "airport string, spread_score double")


def _scores_of_many(routes: DataFrame, airports: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The same for a larger network: every round is a join, written so that the next starts from files."""
    spark, n = routes.sparkSession, airports.count()
    shares = routes.join(airports.select(F.col("airport").alias("dest"), "late_minutes_in"), "dest").select(
        "origin", "dest", (F.col("minutes") / F.col("late_minutes_in")).alias("share"))
    scores = airports.select("airport", (F.col("late_minutes_in") == 0).alias("silent"), F.lit(1 / max(1, n)).alias("spread_score"))
    change = 1.0
    while n and change * HANDED_ON / (1 - HANDED_ON) > tolerance * (1 - HANDED_ON) / n:
        silent = scores.where("silent").agg(F.coalesce(F.sum("spread_score"), F.lit(0.0))).first()[0]
        handed = (shares.join(scores.select(F.col("airport").alias("dest"), "spread_score"), "dest").groupBy(F.col("origin").alias("airport"))
                  .agg(F.sum(F.col("share") * F.col("spread_score")).alias("handed")))
        score = (1 - HANDED_ON) / n + HANDED_ON * (F.coalesce("handed", F.lit(0.0)) + silent / n)
        path = run_dir(spark, "spread_scores", "rounds")
        sink_parquet(scores.withColumnRenamed("spread_score", "before").join(handed, "airport", "left").select(
            "airport", "silent", "before", score.alias("spread_score")), path)
        new = scan_parquet(spark, path)
        change = new.agg(F.sum(F.abs(F.col("spread_score") - F.col("before")))).first()[0]
        scores = new.drop("before")
    return scores.select("airport", "spread_score")


def spread_scores(flights: DataFrame) -> DataFrame:
    """Per airport: late minutes of the flights it sent and received, and how far delay spreads from it.

    An airport hands most of its score to the airports from which its late minutes came, in
    proportion to them; the rest, and the score of airports that received none, goes to all alike. So
    late flights to airports that send late flights on count for more. The scores add up to 1. The
    work on flights is one sum per route; the network of those sums is solved in memory if it is
    small enough, else round by round on the cluster.
    """
    routes = late_routes(flights).persist()
    try:
        ends = F.inline(F.array(F.struct(F.col("origin").alias("airport"), F.col("minutes").alias("out"), F.lit(0.0).alias("into")),
                                F.struct(F.col("dest").alias("airport"), F.lit(0.0).alias("out"), F.col("minutes").alias("into"))))
        airports = routes.select(ends).groupBy("airport").agg(F.sum("out").alias("late_minutes_out"), F.sum("into").alias("late_minutes_in"))
        scores = _scores_of_few(routes) if fits_broadcast(routes) else _scores_of_many(routes, airports)
        return airports.join(scores, "airport")
    finally:
        routes.unpersist()
