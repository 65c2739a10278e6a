"""Jobs on how well carriers, airports and flight numbers keep to the schedule over time.

All but the airport table work on the current version of each flight in `flight_legs.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.operators.staging import drop_header_rows
from airlag.operators.versions import latest_per_key, received_late
from airlag.plans.versions import CURRENT_FLIGHT_LEGS_SQL
from airlag.schema import FLIGHT_KEY
from airlag.sources.readers import read_flight_legs, read_raw_reports

LATE_MINUTES = 30
LEAST_FLIGHTS = 10

REPORT_RESTATEMENT_SQL = f"""
WITH in_time AS (
  SELECT * FROM flight_legs WHERE RECEIVED_AT < CAST(date_trunc('month', FL_DATE) + INTERVAL 1 MONTH
                                                     + INTERVAL 30 DAY AS TIMESTAMPTZ)),
c AS ({CURRENT_FLIGHT_LEGS_SQL}), p AS ({CURRENT_FLIGHT_LEGS_SQL.replace("flight_legs", "in_time")})
SELECT CAST(date_trunc('month', c.FL_DATE) AS DATE) AS flight_month, c.OP_UNIQUE_CARRIER,
       count(p.FL_DATE) AS published_n_flights, count(*) AS current_n_flights,
       avg(p.DEP_DELAY) AS published_dep_delay_mean, avg(c.DEP_DELAY) AS current_dep_delay_mean,
       sum(p.CANCELLED) / nullif(count(p.FL_DATE), 0) * 100 AS published_cancellation_rate,
       sum(c.CANCELLED) / count(*) * 100 AS current_cancellation_rate,
       count(*) FILTER (WHERE p.FL_DATE IS NOT NULL AND (p.DEP_DELAY IS DISTINCT FROM c.DEP_DELAY
                                                         OR p.CANCELLED IS DISTINCT FROM c.CANCELLED)) AS n_revised
FROM c LEFT JOIN p USING (FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN) GROUP BY 1, 2
"""


def restatement(flights: DataFrame) -> DataFrame:
    """Per flight month and carrier: departure figures over the records received in time for
    publication, the same over all records, and how many flights changed in between.

    Each flight's published and current values come from one aggregation, which keeps only the
    newest value per task before the shuffle.
    """
    published = F.when(~received_late(), F.col("RECEIVED_AT"))
    versions = flights.groupBy(*FLIGHT_KEY).agg(
        F.max(published).isNotNull().alias("published"),
        *[F.max_by(c, published).alias(f"published_{c}") for c in ("DEP_DELAY", "CANCELLED")],
        *[F.max_by(c, "RECEIVED_AT").alias(f"current_{c}") for c in ("DEP_DELAY", "CANCELLED")],
    )
    revised = ~(F.col("published_DEP_DELAY").eqNullSafe(F.col("current_DEP_DELAY"))
                & F.col("published_CANCELLED").eqNullSafe(F.col("current_CANCELLED")))
    n_published = F.count_if("published")

    return versions.groupBy(F.trunc("FL_DATE", "month").alias("flight_month"), "OP_UNIQUE_CARRIER").agg(
        n_published.alias("published_n_flights"),
        F.count(F.lit(1)).alias("current_n_flights"),
        F.avg("published_DEP_DELAY").alias("published_dep_delay_mean"),
        F.avg("current_DEP_DELAY").alias("current_dep_delay_mean"),
        (F.try_divide(F.sum("published_CANCELLED"), n_published) * 100).alias("published_cancellation_rate"),
        (F.sum("current_CANCELLED") / F.count(F.lit(1)) * 100).alias("current_cancellation_rate"),
        F.count_if(F.col("published") & revised).alias("n_revised"),
    )


def report_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the monthly departure figures changed after publication."""
    return restatement(read_flight_legs(spark, sf_dir))


CARRIER_DELAY_AGAINST_PEERS_SQL = f"""
WITH f AS (SELECT *, date_trunc('month', FL_DATE) AS m FROM ({CURRENT_FLIGHT_LEGS_SQL})
           WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1 AND ARR_DELAY IS NOT NULL),
g AS (SELECT ORIGIN, m, OP_UNIQUE_CARRIER, count(*) AS n, sum(ARR_DELAY) AS delay FROM f GROUP BY ALL),
e AS (SELECT g.ORIGIN, g.m, g.OP_UNIQUE_CARRIER, any_value(g.n) AS n, any_value(g.delay) AS delay,
             sum(o.delay) / sum(o.n) AS expected
      FROM g LEFT JOIN g o ON o.ORIGIN = g.ORIGIN AND o.m = g.m AND o.OP_UNIQUE_CARRIER <> g.OP_UNIQUE_CARRIER
      GROUP BY 1, 2, 3),
c AS (SELECT OP_UNIQUE_CARRIER, CAST(sum(n) AS BIGINT) AS n_flights,
             CAST(coalesce(sum(n) FILTER (WHERE expected IS NOT NULL), 0) AS BIGINT) AS n_compared,
             sum(delay) FILTER (WHERE expected IS NOT NULL) / sum(n) FILTER (WHERE expected IS NOT NULL) AS arr_delay_mean,
             sum(n * expected) / sum(n) FILTER (WHERE expected IS NOT NULL) AS expected_delay_mean
      FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY round(arr_delay_mean - expected_delay_mean, 6) DESC NULLS LAST,
                               OP_UNIQUE_CARRIER) AS INTEGER) AS position,
       *, round(arr_delay_mean - expected_delay_mean, 6) AS delay_gap FROM c
"""


def delay_against_peers(flights: DataFrame) -> DataFrame:
    """Per carrier: its mean arrival delay, and the mean delay of other carriers' flights from the
    same airports in the same months, weighted by its own flights; ranked by the difference.

    Flights are first summed per airport, month and carrier, so the comparison works on a few
    rows per airport and month however many flights there are.
    """
    flown = ~F.col("CANCELLED").eqNullSafe(1) & ~F.col("DIVERTED").eqNullSafe(1) & F.col("ARR_DELAY").isNotNull()
    own = flights.where(flown).groupBy("ORIGIN", F.trunc("FL_DATE", "month").alias("month"), "OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ARR_DELAY").alias("delay"))
    there = Window.partitionBy("ORIGIN", "month")
    expected = F.try_divide(F.sum("delay").over(there) - F.col("delay"), F.sum("n").over(there) - F.col("n"))
    compared = F.when(F.col("expected").isNotNull(), F.col("n"))
    carriers = own.withColumn("expected", expected).groupBy("OP_UNIQUE_CARRIER").agg(
        F.sum("n").alias("n_flights"),
        F.coalesce(F.sum(compared), F.lit(0)).alias("n_compared"),
        (F.sum(F.when(F.col("expected").isNotNull(), F.col("delay"))) / F.sum(compared)).alias("arr_delay_mean"),
        (F.sum(F.col("n") * F.col("expected")) / F.sum(compared)).alias("expected_delay_mean"),
    ).withColumn("delay_gap", F.round(F.col("arr_delay_mean") - F.col("expected_delay_mean"), 6))
    worst_first = Window.orderBy(F.col("delay_gap").desc_nulls_last(), "OP_UNIQUE_CARRIER")  # one row per carrier
    return carriers.select(F.row_number().over(worst_first).alias("position"), *carriers.columns)


def carrier_delay_against_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Carriers ranked by arrival delay against others leaving the same airports in the same months."""
    return delay_against_peers(latest_per_key(read_flight_legs(spark, sf_dir)))


_FLIGHT_NUMBER = ["OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST"]

CHRONICALLY_DELAYED_FLIGHTS_SQL = f"""
WITH RECURSIVE m AS (
  SELECT CAST(date_trunc('month', FL_DATE) AS DATE) AS flight_month, {", ".join(_FLIGHT_NUMBER)}, count(*) AS n_flights,
         count(*) FILTER (WHERE CANCELLED = 1 OR ARR_DELAY > {LATE_MINUTES}) AS n_late
  FROM ({CURRENT_FLIGHT_LEGS_SQL}) GROUP BY ALL),
s AS (SELECT *, n_late / n_flights AS late_share, n_flights >= {LEAST_FLIGHTS} AND n_late / n_flights > 0.5 AS chronic
      FROM m),
r AS (SELECT s.*, 1 AS run FROM s WHERE chronic
      UNION ALL
      SELECT s.*, run + 1 FROM r JOIN s USING ({", ".join(_FLIGHT_NUMBER)})
      WHERE s.chronic AND s.flight_month = r.flight_month + INTERVAL 1 MONTH)
SELECT s.*, coalesce((SELECT max(run) FROM r WHERE r.flight_month = s.flight_month
                      AND {" AND ".join(f"r.{c} = s.{c}" for c in _FLIGHT_NUMBER)}), 0) AS months_in_a_row
FROM s
"""


def chronic_delays(flights: DataFrame) -> DataFrame:
    """Per month and flight number on its route: flights, those cancelled or over 30 minutes late,
    whether that was most of at least ten, and for how many months on end it has been so."""
    late = F.coalesce(F.col("CANCELLED") == 1, F.lit(False)) | F.coalesce(F.col("ARR_DELAY") > LATE_MINUTES, F.lit(False))
    months = flights.groupBy(F.trunc("FL_DATE", "month").alias("flight_month"), *_FLIGHT_NUMBER).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(late).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_flights"))
    months = months.withColumn("chronic", (F.col("n_flights") >= LEAST_FLIGHTS) & (F.col("late_share") > 0.5))
    # Months on end are as far apart as their row numbers, so the difference names the run.
    by_month = Window.partitionBy(*_FLIGHT_NUMBER, "chronic").orderBy("flight_month")
    number = F.year("flight_month") * 12 + F.month("flight_month")
    runs = months.withColumn("_run", number - F.row_number().over(by_month))
    in_run = Window.partitionBy(*_FLIGHT_NUMBER, "chronic", "_run").orderBy("flight_month")
    return runs.withColumn("months_in_a_row", F.when(F.col("chronic"), F.row_number().over(in_run)).otherwise(0)).drop("_run")


def chronically_delayed_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flight numbers by month, with those that run late or are cancelled most of the time marked."""
    return chronic_delays(latest_per_key(read_flight_legs(spark, sf_dir)))


AIRPORT_DIRECTORY_SQL = """
WITH r AS (SELECT * FROM ontime_reports WHERE OP_UNIQUE_CARRIER IS DISTINCT FROM 'OP_UNIQUE_CARRIER'),
u AS (SELECT ORIGIN AS airport, ORIGIN_AIRPORT_ID AS id, ORIGIN_CITY_NAME AS city, 1 AS report, 0 AS leg FROM r
      UNION ALL SELECT DEST, DEST_AIRPORT_ID, DEST_CITY_NAME, 1, 0 FROM r
      UNION ALL SELECT ORIGIN, NULL, NULL, 0, 1 FROM flight_legs UNION ALL SELECT DEST, NULL, NULL, 0, 1 FROM flight_legs),
i AS (SELECT airport, id, row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, id) AS place
      FROM u WHERE id IS NOT NULL GROUP BY airport, id),
c AS (SELECT airport, city, row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, city) AS place
      FROM u WHERE city IS NOT NULL GROUP BY airport, city)
SELECT u.airport, any_value(i.id) AS airport_id, any_value(c.city) AS city_name, count(DISTINCT u.city) AS n_names,
       CAST(sum(report) AS BIGINT) AS n_report_uses, CAST(sum(leg) AS BIGINT) AS n_leg_uses
FROM u LEFT JOIN i ON i.airport = u.airport AND i.place = 1 LEFT JOIN c ON c.airport = u.airport AND c.place = 1
WHERE u.airport IS NOT NULL GROUP BY u.airport
"""


def airports(reports: DataFrame, flights: DataFrame) -> DataFrame:
    """Per airport code in either table: its most frequent id and city name in the raw reports (ties:
    the smallest), the number of different names, and how often each table uses the code."""

    def both_ends(rows: DataFrame, airport_id: str | None, city: str | None) -> DataFrame:
        def end(side: str) -> Column:
            text = [F.col(f"{side}_{c}") if c else F.lit(None).cast("string") for c in (airport_id, city)]
            return F.struct(F.col(side).alias("airport"), text[0].alias("id"), text[1].alias("city"))

        return (rows.select(F.inline(F.array(end("ORIGIN"), end("DEST")))).where("airport is not null")
                .groupBy("airport", "id", "city").agg(F.count(F.lit(1)).alias("n")))

    named = both_ends(drop_header_rows(reports), "AIRPORT_ID", "CITY_NAME").withColumn("legs", F.lit(0))
    used = both_ends(flights, None, None).withColumn("legs", F.col("n")).withColumn("n", F.lit(0))
    fields = F.explode(F.create_map(F.lit("id"), F.col("id"), F.lit("city"), F.col("city"))).alias("field", "value")
    values = (named.unionByName(used).select("airport", "n", "legs", fields)
              .groupBy("airport", "field", "value").agg(F.sum("n").alias("n"), F.sum("legs").alias("legs")))

    def has(field: str) -> Column:
        return (F.col("field") == field) & F.col("value").isNotNull()

    def most_frequent(field: str) -> Column:
        return F.min_by("value", F.when(has(field), F.struct(-F.col("n"), F.col("value"))))

    return values.groupBy("airport").agg(
        most_frequent("id").alias("airport_id"), most_frequent("city").alias("city_name"),
        F.count_if(has("city")).alias("n_names"),
        F.sum(F.when(F.col("field") == "id", F.col("n"))).alias("n_report_uses"),
        F.sum(F.when(F.col("field") == "id", F.col("legs"))).alias("n_leg_uses"))


def airport_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The airports of both tables with their names."""
    return airports(read_raw_reports(spark, sf_dir), read_flight_legs(spark, sf_dir))
