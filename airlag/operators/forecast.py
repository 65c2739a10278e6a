"""Arrival delay forecast at departure, and what was known of a flight number by then.

How late a flight arrives is how late it leaves, less what it makes up on the way. The time made up is
learned as means at four levels, from all flights down to one flight number on its route. Each mean
is drawn towards the one above it, the more so the fewer flights it rests on, so a rare flight number
is forecast like its route, and an unknown one like its carrier or like all flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.functions.status import is_cancelled, is_completed
from airlag.operators.layout import gather_rows
from airlag.schema import FLIGHT_KEY

#: Keys of each level below all flights, each with those of the level above.
LEVELS = (["OP_UNIQUE_CARRIER"], ["OP_UNIQUE_CARRIER", "ORIGIN", "DEST"],
          ["OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "OP_CARRIER_FL_NUM"])
#: A mean over this many flights weighs as much as the mean above it.
STEADY_FLIGHTS = 200

MODEL_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("OP_UNIQUE_CARRIER", T.StringType()),
    T.StructField("ORIGIN", T.StringType()), T.StructField("DEST", T.StringType()),
    T.StructField("OP_CARRIER_FL_NUM", T.IntegerType()), T.StructField("made_up", T.DoubleType())])


def learn_time_made_up(flights: DataFrame, steady: float = STEADY_FLIGHTS) -> DataFrame:
    """The model: minutes made up on the way for every carrier, route and flight number, and for all flights.

    One pass sums the completed flights per flight number; the levels above come from those sums.
    Without flights, nothing is expected to be made up.
    """
    known = flights.where(is_completed() & F.col("DEP_DELAY").isNotNull() & F.col("ARR_DELAY").isNotNull())
    sums = known.groupBy(*LEVELS[-1]).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("DEP_DELAY") - F.col("ARR_DELAY")).alias("total"))
    above = sums.agg(F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.0)).alias("made_up")).withColumn("level", F.lit(0))
    levels, shared = [above], []
    for level, keys in enumerate(LEVELS, 1):
        here = sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        above = above.select(*shared, F.col("made_up").alias("above"))
        here = here.join(above, shared) if shared else here.crossJoin(F.broadcast(above))  # one row
        above = here.select(F.lit(level).alias("level"), *keys,
                            ((F.col("total") + steady * F.col("above")) / (F.col("n") + steady)).alias("made_up"))
        levels, shared = [*levels, above], keys
    model = levels[0]
    for other in levels[1:]:
        model = model.unionByName(other, allowMissingColumns=True)
    return model.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA])


def forecast_arrivals(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Every flight that has left, with `predicted_arr_delay` in minutes, which is never NULL.

    Uses the departure delay and the most detailed level of the model that knows the flight.
    """
    left = flights.where(~is_cancelled() & F.col("DEP_DELAY").isNotNull())
    made_up = []
    for level, keys in reversed(list(enumerate(LEVELS, 1))):
        left = left.join(model.where(F.col("level") == level).select(*keys, F.col("made_up").alias(f"_{level}")), keys, "left")
        made_up.append(F.col(f"_{level}"))
    overall = model.where("level = 0").agg(F.coalesce(F.max("made_up"), F.lit(0.0)).alias("_0"))
    left = left.crossJoin(F.broadcast(overall))  # one row
    return left.select(*flights.columns, (F.col("DEP_DELAY") - F.coalesce(*made_up, "_0")).alias("predicted_arr_delay"))


def known_at_departure(flights: DataFrame, tasks: int | None = None) -> DataFrame:
    """For the current version of each flight: its flight number's record as received before it was due to leave.

    Of each earlier flight from the same airport the latest record received by then counts, whatever
    corrected it later. Every record is a change to running totals of its flight number (a revision
    takes the older values out again), and every departure reads the totals of its time, so both are put in one order and
    summed in one window: no flight is paired with the flights before it. `tasks` share the flight numbers.
    """
    number = [c for c in FLIGHT_KEY if c != "FL_DATE"]
    records = flights.select(*FLIGHT_KEY, "SCHED_DEP", "CANCELLED", "ARR_DELAY", "RECEIVED_AT").dropDuplicates([*FLIGHT_KEY, "RECEIVED_AT"])
    records = gather_rows(records, *number, tasks=tasks)
    versions = Window.partitionBy(*FLIGHT_KEY).orderBy("RECEIVED_AT")
    older = F.lag(F.struct(F.lit(1).alias("n"), "CANCELLED", "ARR_DELAY")).over(versions)
    records = records.withColumn("older", older).withColumn("current", F.lead("RECEIVED_AT").over(versions).isNull())

    def change(now, before):
        return F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))

    cancelled, delay = F.col("CANCELLED") == 1, F.col("ARR_DELAY")
    received = F.struct(
        F.col("RECEIVED_AT").alias("at"), F.lit(True).alias("received"),
        F.when(F.col("older").isNull(), 1).otherwise(0).alias("flights"),
        change(cancelled.cast("int"), (F.col("older.CANCELLED") == 1).cast("int")).alias("cancelled"),
        change(delay, F.col("older.ARR_DELAY")).alias("minutes"),
        (delay.isNotNull().cast("int") - F.coalesce(F.col("older.ARR_DELAY").isNotNull().cast("int"), F.lit(0))).alias("delays"),
        F.struct("FL_DATE", "RECEIVED_AT", "ARR_DELAY").alias("last"))
    due = F.struct(F.col("SCHED_DEP").alias("at"), F.lit(False).alias("received"), F.lit(0).alias("flights"),
                   F.lit(0).alias("cancelled"), F.lit(0.0).alias("minutes"), F.lit(0).alias("delays"),
                   F.lit(None).cast("struct<FL_DATE:date,RECEIVED_AT:timestamp,ARR_DELAY:double>").alias("last"))
    steps = records.select(*FLIGHT_KEY, "SCHED_DEP", F.inline(F.when(F.col("current"), F.array(received, due)).otherwise(F.array(received))))
    # At equal times the departure comes first: it does not know what arrives just then.
    so_far = Window.partitionBy(*number).orderBy("at", "received").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in ("flights", "cancelled", "minutes", "delays")}
    known = steps.select(*FLIGHT_KEY, "SCHED_DEP", "received", F.max("last").over(so_far).alias("last"),
                         *[total.alias(c) for c, total in totals.items()]).where("not received")
    return known.select(
        *FLIGHT_KEY, "SCHED_DEP", F.col("flights").alias("n_known"), F.col("cancelled").alias("n_known_cancelled"),
        F.when(F.col("delays") > 0, F.col("minutes") / F.col("delays")).alias("known_arr_delay_mean"),
        F.col("last.FL_DATE").alias("last_known_date"), F.col("last.ARR_DELAY").alias("last_known_arr_delay"))
