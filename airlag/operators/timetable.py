"""How delay passes from flight to flight: connections that break, and delay along an aircraft's day.

Both start from raw report rows, whose clock times are local. A flight's arrival and the next
departure are at the same airport, so minutes since 1970 on that airport's clock compare directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.parse import parse_clock, parse_date, parse_measure
from airlag.functions.status import is_cancelled, is_completed
from airlag.operators.staging import drop_header_rows
from airlag.schema import MEASURE_COLUMNS, REPORT_COLUMNS

CONNECTION_MINUTES = (30, 240)  # between a due arrival and the due departures it connects to
TURNAROUND_MINUTES = 30


def scheduled_flights(reports: DataFrame) -> DataFrame:
    """Each distinct report row with a date, both airports and both scheduled times, its measures typed.

    Adds `flight_date`, and `due_out` and `due_in`, the scheduled departure and arrival in minutes
    since 1970. An arrival earlier than the departure is on the next day. Repeated rows are dropped
    on each task before they are shuffled; the raw text stays in `raw`, to order rows by.
    """
    day = F.unix_date("flight_date").cast("long") * 24 * 60
    known = (drop_header_rows(reports).where("ORIGIN is not null and DEST is not null")
             .withColumn("flight_date", parse_date("YEAR", "MONTH", "DAY_OF_MONTH"))
             .withColumn("_out", parse_clock("CRS_DEP_TIME")).withColumn("_in", parse_clock("CRS_ARR_TIME"))
             .where("flight_date is not null and _out is not null and _in is not null")
             .dropDuplicates(REPORT_COLUMNS))
    return known.select(
        "flight_date", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "TAIL_NUM", "ORIGIN", "DEST",
        (day + F.col("_out")).alias("due_out"),
        (day + F.col("_in") + F.when(F.col("_in") < F.col("_out"), 24 * 60).otherwise(0)).alias("due_in"),
        *[parse_measure(c).alias(c) for c in MEASURE_COLUMNS], F.struct(*REPORT_COLUMNS).alias("raw"))


def broken_connections(flights: DataFrame, least: int = CONNECTION_MINUTES[0], most: int = CONNECTION_MINUTES[1]) -> DataFrame:
    """Per airport and carrier: connections between its flights there, and those broken by delay.

    A flight connects to the carrier's flights that are due to leave its destination `least` to
    `most` minutes after it is due in, but not back to where it came from. The connection is missed
    if the flight came in after the other had left.

    Flights meet by carrier, airport and stretch of time, so a busy hub is spread over many tasks,
    and pairs are counted where they are found, never moved. A stretch is as long as the time in
    which connections leave, so a flight looks at two stretches at most.
    """
    width = most - least + 1
    stretches = F.sequence(F.floor((F.col("due_in") + least) / width), F.floor((F.col("due_in") + most) / width))
    place = ["OP_UNIQUE_CARRIER", "airport", "stretch"]
    arriving = flights.where(is_completed() & F.col("ARR_DELAY").isNotNull()).select(
        "OP_UNIQUE_CARRIER", F.col("DEST").alias("airport"), F.explode(stretches).alias("stretch"), "due_in",
        (F.col("due_in") + F.col("ARR_DELAY")).alias("arrived"), F.col("ORIGIN").alias("came_from"))
    leaving = flights.where(~is_cancelled() & F.col("DEP_DELAY").isNotNull()).select(
        "OP_UNIQUE_CARRIER", F.col("ORIGIN").alias("airport"), F.floor(F.col("due_out") / width).alias("stretch"), "due_out",
        (F.col("due_out") + F.col("DEP_DELAY")).alias("left"), F.col("DEST").alias("goes_to"))
    wait = F.col("due_out") - F.col("due_in")
    pairs = arriving.join(leaving, place).where(wait.between(least, most) & (F.col("goes_to") != F.col("came_from")))
    return pairs.groupBy("airport", "OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_connections"), F.count_if(F.col("arrived") > F.col("left")).alias("n_missed"),
    ).withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))


def carried_delays(flights: DataFrame, turnaround: int = TURNAROUND_MINUTES) -> DataFrame:
    """Every flown leg of an aircraft's day with the delay it starts with (`carried_delay`) and adds (`new_delay`).

    A leg hands on what it carried and added, less the spare time before the next leg beyond the
    `turnaround` minutes an aircraft needs, and never less than nothing. Such a running total that
    stops at zero is the running sum minus the least running sum so far, which Spark's windows
    compute without a loop. Legs without a registration are left out.
    """
    added = sum((F.coalesce(c, F.lit(0.0)) for c in ("WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY")),
                F.coalesce("CARRIER_DELAY", F.lit(0.0)))
    day = Window.partitionBy("flight_date", "TAIL_NUM").orderBy(
        "due_out", *[F.col(f"raw.{c}").asc_nulls_first() for c in REPORT_COLUMNS])
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(c: Column | str) -> Column:
        return F.lag(c).over(day)

    spare = F.greatest(F.col("due_out") - before("due_in") - turnaround, F.lit(0))
    legs = flights.where(~is_cancelled() & F.col("TAIL_NUM").isNotNull()).withColumn("new_delay", added)
    change = F.coalesce(before("new_delay") - spare, F.lit(0.0))
    legs = legs.withColumn("leg_no", F.row_number().over(day)).withColumn("_change", change)
    legs = legs.withColumn("_sum", F.sum("_change").over(so_far))
    return legs.withColumn("carried_delay", F.col("_sum") - F.min("_sum").over(so_far)).select(
        "flight_date", "TAIL_NUM", "leg_no", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "new_delay",
        "carried_delay", "LATE_AIRCRAFT_DELAY")
