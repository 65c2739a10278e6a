"""Report jobs over the typed flight table.

Each job reads `flight_legs.parquet` from the given folder. Jobs whose report is published
write it (CSV with a header, or one headerless text file for the second rule set) under the
shared output folder, replacing an earlier one, and return the written report read back, so the
caller gets exactly what was saved and collecting it does not recompute the aggregation.

The `*_SQL` constants state each result over the same tables for an independent check with
DuckDB; they are specification, not an execution path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.functions.status import is_cancelled, is_completed
from airlag.operators.aggregates import ARRIVAL_TOTALS, STATUS_TOTALS, cause_total_name, flight_totals
from airlag.operators.charts import (
    arrival_delay_ranking as chart_ranking,
    delay_cause_breakdown as chart_causes,
    monthly_metric_series as chart_series,
    preview_rows,
    report_long_table as long_table,
)
from airlag.operators.reports import (
    CARRIER,
    MONTH_CARRIER,
    arrival_means,
    arrival_metrics,
    departure_stats,
    ranked_within,
    reports_from_totals,
    shared_report_totals,
    top_delayed_carriers as top_delayed,
)
from airlag.schema import (
    ARRIVAL_REPORT_SCHEMA,
    CAUSE_COLUMNS,
    DEFAULT_CARRIERS,
    DEFAULT_MIN_FLIGHTS,
    DEFAULT_TOP_K,
    DEPARTURE_REPORT_SCHEMA,
    OPERATED,
    REPORTED,
)
from airlag.session import run_dir
from airlag.sources.readers import read_flight_legs, scan_csv_inferred, scan_parquet, scan_report_csv
from airlag.sources.sinks import sink_parquet, sink_report_csv, sink_single_file

# ---------------------------------------------------------------------------------------------
# Published reports


def write_departure_report(report: DataFrame, path: str, profile: str = REPORTED) -> DataFrame:
    """Save a departure report and return it read back.

    Published rules: CSV with a header. Second rule set: one headerless text file, carrier
    before month, rows ordered by carrier then month.
    """
    if profile == REPORTED:
        sink_report_csv(report, path)
        return scan_report_csv(report.sparkSession, path, DEPARTURE_REPORT_SCHEMA)
    carrier_first = report.select("OP_UNIQUE_CARRIER", "MONTH", *DEPARTURE_REPORT_SCHEMA.fieldNames()[2:])
    sink_single_file(carrier_first, path, order=[F.col("OP_UNIQUE_CARRIER").asc_nulls_first(),
                                                 F.col("MONTH").asc_nulls_first()])
    schema = carrier_first.schema
    back = scan_report_csv(report.sparkSession, path, schema, header=False)
    return back.select(*DEPARTURE_REPORT_SCHEMA.fieldNames())


def write_arrival_report(report: DataFrame, path: str, profile: str = REPORTED) -> DataFrame:
    """Save a top-k arrival report, worst carrier first, and return it read back."""
    if profile == REPORTED:
        sink_report_csv(report.coalesce(1), path)
        return scan_report_csv(report.sparkSession, path, ARRIVAL_REPORT_SCHEMA)
    sink_single_file(report, path, order=[F.col("arr_delay_mean").desc_nulls_last(),
                                          F.col("OP_UNIQUE_CARRIER").asc_nulls_last()])
    return scan_report_csv(report.sparkSession, path, ARRIVAL_REPORT_SCHEMA, header=False)


MONTHLY_DEPARTURE_STATS_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER,
       avg(DEP_DELAY) AS dep_delay_mean, min(DEP_DELAY) AS dep_delay_min, max(DEP_DELAY) AS dep_delay_max,
       sum(CANCELLED) / count(*) * 100 AS cancellation_rate
FROM flight_legs WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL')
GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def monthly_departure_stats(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                            carriers: Iterable[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Departure delay mean, min, max and cancellation rate per month for the listed carriers,
    published rules; saved as CSV with a header."""
    out = out_dir or run_dir(spark, "monthly_departure_stats", sf_dir)
    report = departure_stats(read_flight_legs(spark, sf_dir), carriers, REPORTED)
    return write_departure_report(report, out, REPORTED)


TOP_DELAYED_CARRIERS_SQL = """
SELECT OP_UNIQUE_CARRIER,
       CAST(count(*) - sum(CANCELLED) - sum(DIVERTED) AS DOUBLE) AS n_flights,
       sum(ARR_DELAY) / nullif(count(*) - sum(CANCELLED) - sum(DIVERTED), 0) AS arr_delay_mean,
       sum(CARRIER_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS carrier_delay_mean,
       sum(WEATHER_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS weather_delay_mean,
       sum(NAS_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS nas_delay_mean,
       sum(SECURITY_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS security_delay_mean,
       sum(LATE_AIRCRAFT_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS late_aircraft_delay_mean
FROM flight_legs GROUP BY OP_UNIQUE_CARRIER
ORDER BY arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER LIMIT 10
"""


def top_delayed_carriers(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                         k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k carriers with the worst mean arrival delay and their cause means, published rules;
    saved as CSV with a header, worst first."""
    out = out_dir or run_dir(spark, "top_delayed_carriers", sf_dir)
    report = top_delayed(read_flight_legs(spark, sf_dir), k, REPORTED)
    return write_arrival_report(report, out, REPORTED)


MONTHLY_DEPARTURE_STATS_OPERATED_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER,
       coalesce(avg(d), 0) AS dep_delay_mean,
       coalesce(min(d), CAST('inf' AS DOUBLE)) AS dep_delay_min,
       coalesce(max(d), CAST('-inf' AS DOUBLE)) AS dep_delay_max,
       count(*) FILTER (WHERE CANCELLED = 1) / count(*) * 100 AS cancellation_rate
FROM (SELECT *, CASE WHEN CANCELLED IS DISTINCT FROM 1 THEN DEP_DELAY END AS d FROM flight_legs) AS f
WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL')
GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def monthly_departure_stats_operated(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                                     carriers: Iterable[str] = DEFAULT_CARRIERS) -> DataFrame:
    """Monthly departure statistics under the second rule set: cancelled flights' delays left
    out, fixed fallbacks for empty groups; saved as one headerless text file."""
    out = out_dir or run_dir(spark, "monthly_departure_stats_operated", sf_dir)
    report = departure_stats(read_flight_legs(spark, sf_dir), carriers, OPERATED)
    return write_departure_report(report, out, OPERATED)


_OPERATED_CARRIER_TOTALS_SQL = """
SELECT OP_UNIQUE_CARRIER, count(*) AS n, count(WEATHER_DELAY) AS d, coalesce(sum(ARR_DELAY), 0) AS arr,
       coalesce(sum(CARRIER_DELAY) FILTER (WHERE WEATHER_DELAY IS NOT NULL), 0) AS c1,
       coalesce(sum(WEATHER_DELAY), 0) AS c2,
       coalesce(sum(NAS_DELAY) FILTER (WHERE WEATHER_DELAY IS NOT NULL), 0) AS c3,
       coalesce(sum(SECURITY_DELAY) FILTER (WHERE WEATHER_DELAY IS NOT NULL), 0) AS c4,
       coalesce(sum(LATE_AIRCRAFT_DELAY) FILTER (WHERE WEATHER_DELAY IS NOT NULL), 0) AS c5
FROM flight_legs WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
GROUP BY OP_UNIQUE_CARRIER
"""

TOP_DELAYED_CARRIERS_OPERATED_SQL = f"""
SELECT OP_UNIQUE_CARRIER, CAST(n AS DOUBLE) AS n_flights,
       CASE WHEN d > 0 THEN arr / n ELSE 0 END AS arr_delay_mean,
       CASE WHEN d > 0 THEN c1 / d ELSE 0 END AS carrier_delay_mean,
       CASE WHEN d > 0 THEN c2 / d ELSE 0 END AS weather_delay_mean,
       CASE WHEN d > 0 THEN c3 / d ELSE 0 END AS nas_delay_mean,
       CASE WHEN d > 0 THEN c4 / d ELSE 0 END AS security_delay_mean,
       CASE WHEN d > 0 THEN c5 / d ELSE 0 END AS late_aircraft_delay_mean
FROM ({_OPERATED_CARRIER_TOTALS_SQL}) AS g
WHERE n > 500
ORDER BY arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER LIMIT 10
"""


def top_delayed_carriers_operated(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                                  k: int = DEFAULT_TOP_K,
                                  min_flights: int = DEFAULT_MIN_FLIGHTS) -> DataFrame:
    """The k worst carriers by mean arrival delay over completed flights, second rule set, among
    carriers with more than `min_flights` completed flights; saved as one headerless text file."""
    out = out_dir or run_dir(spark, "top_delayed_carriers_operated", sf_dir)
    report = top_delayed(read_flight_legs(spark, sf_dir), k, OPERATED, min_flights)
    return write_arrival_report(report, out, OPERATED)


# ---------------------------------------------------------------------------------------------
# Wider cuts of the same reports

MONTHLY_DEPARTURE_STATS_ALL_CARRIERS_SQL = MONTHLY_DEPARTURE_STATS_SQL.replace(
    "WHERE OP_UNIQUE_CARRIER IN ('AA', 'DL')", "")


def monthly_departure_stats_all_carriers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published departure report for every carrier, with no carrier filter."""
    return departure_stats(read_flight_legs(spark, sf_dir), None, REPORTED)


MONTHLY_CARRIER_DELAY_MEANS_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER,
       CAST(count(*) - sum(CANCELLED) - sum(DIVERTED) AS DOUBLE) AS n_flights,
       sum(ARR_DELAY) / nullif(count(*) - sum(CANCELLED) - sum(DIVERTED), 0) AS arr_delay_mean,
       sum(CARRIER_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS carrier_delay_mean,
       sum(WEATHER_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS weather_delay_mean,
       sum(NAS_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS nas_delay_mean,
       sum(SECURITY_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS security_delay_mean,
       sum(LATE_AIRCRAFT_DELAY) / nullif(count(LATE_AIRCRAFT_DELAY), 0) AS late_aircraft_delay_mean
FROM flight_legs GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def monthly_carrier_delay_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean arrival delay and cause means for every (month, carrier), published rules, no cut."""
    return arrival_means(read_flight_legs(spark, sf_dir), REPORTED, MONTH_CARRIER)


TOP_DELAYED_CARRIERS_BY_MONTH_SQL = """
SELECT MONTH, CAST(position AS INTEGER) AS position, OP_UNIQUE_CARRIER, n_flights, arr_delay_mean FROM (
  SELECT *, row_number() OVER (PARTITION BY MONTH
                               ORDER BY arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER) AS position
  FROM (SELECT MONTH, OP_UNIQUE_CARRIER,
               CAST(count(*) - sum(CANCELLED) - sum(DIVERTED) AS DOUBLE) AS n_flights,
               sum(ARR_DELAY) / nullif(count(*) - sum(CANCELLED) - sum(DIVERTED), 0) AS arr_delay_mean
        FROM flight_legs WHERE MONTH IS NOT NULL GROUP BY MONTH, OP_UNIQUE_CARRIER))
WHERE position <= 3
"""


def top_delayed_carriers_by_month(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The k carriers with the worst mean arrival delay in each month, published rules."""
    flights = read_flight_legs(spark, sf_dir).where(F.col("MONTH").isNotNull())
    means = arrival_means(flights, REPORTED, MONTH_CARRIER)
    ranked = ranked_within(means, ["MONTH"], k)
    return ranked.select("MONTH", F.col("position").cast("int"), "OP_UNIQUE_CARRIER", "n_flights",
                         "arr_delay_mean")


FLIGHT_STATUS_COUNTS_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER, count(*) AS n_rows,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1) AS n_completed,
       count(*) FILTER (WHERE CANCELLED = 1) AS n_cancelled,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED = 1) AS n_diverted
FROM flight_legs GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def status_counts(flights: DataFrame) -> DataFrame:
    """Rows per (month, carrier) by status: completed, cancelled, diverted."""
    return flight_totals(flights, MONTH_CARRIER, STATUS_TOTALS).select(*MONTH_CARRIER, *STATUS_TOTALS)


def flight_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completed, cancelled and diverted flights per month and carrier."""
    return status_counts(read_flight_legs(spark, sf_dir))


CAUSE_MARKER_COVERAGE_SQL = """
SELECT OP_UNIQUE_CARRIER,
       count(*) FILTER (WHERE c) AS n_completed,
       count(*) FILTER (WHERE c AND LATE_AIRCRAFT_DELAY IS NOT NULL) AS n_with_late_aircraft,
       count(*) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL) AS n_with_weather,
       count(*) FILTER (WHERE c AND CARRIER_DELAY IS NOT NULL AND WEATHER_DELAY IS NOT NULL
                        AND NAS_DELAY IS NOT NULL AND SECURITY_DELAY IS NOT NULL
                        AND LATE_AIRCRAFT_DELAY IS NOT NULL) AS n_with_all_causes,
       count(*) FILTER (WHERE c AND (CARRIER_DELAY IS NOT NULL OR WEATHER_DELAY IS NOT NULL
                        OR NAS_DELAY IS NOT NULL OR SECURITY_DELAY IS NOT NULL
                        OR LATE_AIRCRAFT_DELAY IS NOT NULL)) AS n_with_any_cause
FROM (SELECT *, CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1 AS c FROM flight_legs)
GROUP BY OP_UNIQUE_CARRIER
"""


def cause_marker_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per carrier, completed flights with a cause breakdown under each marker."""
    flights = read_flight_legs(spark, sf_dir)
    completed = is_completed()
    present = [F.col(c).isNotNull() for c in CAUSE_COLUMNS]
    all_set = present[0]
    any_set = present[0]
    for p in present[1:]:
        all_set = all_set & p
        any_set = any_set | p
    return flights.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count_if(completed).alias("n_completed"),
        F.count_if(completed & F.col("LATE_AIRCRAFT_DELAY").isNotNull()).alias("n_with_late_aircraft"),
        F.count_if(completed & F.col("WEATHER_DELAY").isNotNull()).alias("n_with_weather"),
        F.count_if(completed & all_set).alias("n_with_all_causes"),
        F.count_if(completed & any_set).alias("n_with_any_cause"),
    )


CARRIER_DELAY_TOTALS_SQL = """
SELECT OP_UNIQUE_CARRIER, count(*) AS n_rows, sum(CANCELLED) AS sum_cancelled, sum(DIVERTED) AS sum_diverted,
       CAST(count(*) - sum(CANCELLED) - sum(DIVERTED) AS DOUBLE) AS n_flights,
       sum(ARR_DELAY) AS sum_arr_delay, sum(CARRIER_DELAY) AS sum_carrier_delay,
       sum(WEATHER_DELAY) AS sum_weather_delay, sum(NAS_DELAY) AS sum_nas_delay,
       sum(SECURITY_DELAY) AS sum_security_delay, sum(LATE_AIRCRAFT_DELAY) AS sum_late_aircraft_delay,
       count(LATE_AIRCRAFT_DELAY) AS n_with_causes
FROM flight_legs GROUP BY OP_UNIQUE_CARRIER
"""


def carrier_delay_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-carrier totals behind the published arrival-delay report."""
    totals = flight_totals(read_flight_legs(spark, sf_dir), CARRIER, ARRIVAL_TOTALS[REPORTED])
    n_flights = (F.col("n_rows") - F.col("sum_cancelled") - F.col("sum_diverted")).cast("double")
    return totals.select(
        "OP_UNIQUE_CARRIER", "n_rows", "sum_cancelled", "sum_diverted", n_flights.alias("n_flights"),
        "sum_arr_delay", *[cause_total_name(c) for c in CAUSE_COLUMNS], "n_with_causes",
    )


CARRIER_STATUS_TOTALS_SQL = """
SELECT OP_UNIQUE_CARRIER, count(*) AS n_rows,
       count(*) FILTER (WHERE CANCELLED = 1) AS n_cancelled,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED = 1) AS n_diverted,
       count(*) FILTER (WHERE c) AS n_completed,
       coalesce(sum(ARR_DELAY) FILTER (WHERE c), 0) AS sum_arr_delay,
       count(*) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL) AS n_with_causes,
       coalesce(sum(CARRIER_DELAY) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL), 0) AS sum_carrier_delay,
       coalesce(sum(WEATHER_DELAY) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL), 0) AS sum_weather_delay,
       coalesce(sum(NAS_DELAY) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL), 0) AS sum_nas_delay,
       coalesce(sum(SECURITY_DELAY) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL), 0) AS sum_security_delay,
       coalesce(sum(LATE_AIRCRAFT_DELAY) FILTER (WHERE c AND WEATHER_DELAY IS NOT NULL), 0)
         AS sum_late_aircraft_delay
FROM (SELECT *, CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1 AS c FROM flight_legs)
GROUP BY OP_UNIQUE_CARRIER
"""


def carrier_status_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-carrier totals behind the second rule set's arrival-delay report."""
    names = ["n_rows", "n_cancelled", "n_diverted", *ARRIVAL_TOTALS[OPERATED]]
    totals = flight_totals(read_flight_legs(spark, sf_dir), CARRIER, names)
    zero = F.lit(0.0)
    return totals.select(
        "OP_UNIQUE_CARRIER", "n_rows", "n_cancelled", "n_diverted", "n_completed",
        F.coalesce(F.col("op_sum_arr_delay"), zero).alias("sum_arr_delay"),
        F.col("op_n_with_causes").alias("n_with_causes"),
        *[F.coalesce(F.col("op_" + cause_total_name(c)), zero).alias(cause_total_name(c)) for c in CAUSE_COLUMNS],
    )


PROFILE_GAP_MONTHLY_STATS_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER, reported_mean, operated_mean, reported_mean - operated_mean AS mean_gap,
       n_cancelled_with_delay
FROM (SELECT MONTH, OP_UNIQUE_CARRIER, avg(DEP_DELAY) AS reported_mean,
             coalesce(avg(DEP_DELAY) FILTER (WHERE CANCELLED IS DISTINCT FROM 1), 0) AS operated_mean,
             count(*) FILTER (WHERE CANCELLED = 1 AND DEP_DELAY IS NOT NULL) AS n_cancelled_with_delay
      FROM flight_legs GROUP BY MONTH, OP_UNIQUE_CARRIER)
"""


def profile_gap_monthly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean departure delay per (month, carrier) under both rule sets, their gap, and the
    cancelled flights with a delay that cause it; one pass over the flights."""
    flights = read_flight_legs(spark, sf_dir)
    totals = flights.groupBy(*MONTH_CARRIER).agg(
        F.sum("DEP_DELAY").alias("dep_sum"), F.count("DEP_DELAY").alias("dep_n"),
        F.sum(F.when(~is_cancelled(), F.col("DEP_DELAY"))).alias("op_dep_sum"),
        F.count(F.when(~is_cancelled(), F.col("DEP_DELAY"))).alias("op_dep_n"),
        F.count_if(is_cancelled() & F.col("DEP_DELAY").isNotNull()).alias("n_cancelled_with_delay"),
    )
    reported = F.try_divide(F.col("dep_sum"), F.col("dep_n"))
    operated = F.coalesce(F.try_divide(F.col("op_dep_sum"), F.col("op_dep_n")), F.lit(0.0))
    return totals.select(
        *MONTH_CARRIER, reported.alias("reported_mean"), operated.alias("operated_mean"),
        (reported - operated).alias("mean_gap"), "n_cancelled_with_delay",
    )


PROFILE_GAP_CARRIER_RANKING_SQL = """
WITH rep AS (
  SELECT OP_UNIQUE_CARRIER,
         sum(ARR_DELAY) / nullif(count(*) - sum(CANCELLED) - sum(DIVERTED), 0) AS reported_arr_delay_mean
  FROM flight_legs GROUP BY OP_UNIQUE_CARRIER
), op AS (
  SELECT OP_UNIQUE_CARRIER, count(*) AS n, count(WEATHER_DELAY) AS d, coalesce(sum(ARR_DELAY), 0) AS arr
  FROM flight_legs WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
  GROUP BY OP_UNIQUE_CARRIER
), both_ AS (
  SELECT rep.OP_UNIQUE_CARRIER, reported_arr_delay_mean,
         CASE WHEN coalesce(d, 0) > 0 THEN arr / n ELSE 0 END AS operated_arr_delay_mean,
         CAST(coalesce(n, 0) AS DOUBLE) AS operated_n_flights
  FROM rep LEFT JOIN op ON rep.OP_UNIQUE_CARRIER = op.OP_UNIQUE_CARRIER
)
SELECT OP_UNIQUE_CARRIER, reported_arr_delay_mean, operated_arr_delay_mean, operated_n_flights,
       CAST(row_number() OVER (ORDER BY reported_arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER) AS INTEGER)
         AS reported_position,
       CAST(CASE WHEN operated_n_flights > 500 THEN row_number() OVER (
              PARTITION BY operated_n_flights > 500
              ORDER BY operated_arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER) END AS INTEGER)
         AS operated_position
FROM both_
"""


def profile_gap_carrier_ranking(spark: SparkSession, sf_dir: str,
                                min_flights: int = DEFAULT_MIN_FLIGHTS) -> DataFrame:
    """Every carrier ranked by mean arrival delay under both rule sets, side by side.

    One aggregation computes both rule sets' totals per carrier; the rankings then run over one
    row per carrier.
    """
    totals = flight_totals(read_flight_legs(spark, sf_dir), CARRIER,
                           ARRIVAL_TOTALS[REPORTED] + ARRIVAL_TOTALS[OPERATED])
    reported = arrival_metrics(REPORTED)[1]
    operated_n, operated_mean = arrival_metrics(OPERATED)[:2]
    side = totals.select(
        "OP_UNIQUE_CARRIER",
        reported.alias("reported_arr_delay_mean"),
        operated_mean.alias("operated_arr_delay_mean"),
        operated_n.alias("operated_n_flights"),
    )
    eligible = F.col("operated_n_flights") > F.lit(min_flights)
    by_reported = Window.orderBy(F.col("reported_arr_delay_mean").desc_nulls_last(),
                                 F.col("OP_UNIQUE_CARRIER").asc_nulls_last())
    by_operated = Window.partitionBy(eligible).orderBy(F.col("operated_arr_delay_mean").desc_nulls_last(),
                                                       F.col("OP_UNIQUE_CARRIER").asc_nulls_last())
    return side.select(
        "*",
        F.row_number().over(by_reported).cast("int").alias("reported_position"),
        F.when(eligible, F.row_number().over(by_operated)).cast("int").alias("operated_position"),
    )


# ---------------------------------------------------------------------------------------------
# Chart data and report round trips

MONTHLY_METRIC_SERIES_SQL = f"""
SELECT OP_UNIQUE_CARRIER, MONTH, 'dep_delay_mean' AS metric, dep_delay_mean AS value
FROM ({MONTHLY_DEPARTURE_STATS_SQL})
UNION ALL
SELECT OP_UNIQUE_CARRIER, MONTH, 'cancellation_rate' AS metric, cancellation_rate AS value
FROM ({MONTHLY_DEPARTURE_STATS_SQL})
"""


def monthly_metric_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line-chart data: per carrier, the monthly series of mean departure delay and of
    cancellation rate, in long form."""
    return chart_series(departure_stats(read_flight_legs(spark, sf_dir), DEFAULT_CARRIERS, REPORTED))


ARRIVAL_DELAY_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY arr_delay_mean DESC NULLS LAST, OP_UNIQUE_CARRIER) AS INTEGER)
         AS position, OP_UNIQUE_CARRIER, arr_delay_mean
FROM ({TOP_DELAYED_CARRIERS_SQL})
"""


def arrival_delay_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bar-chart data: the ten worst carriers by mean arrival delay, numbered by rank."""
    return chart_ranking(top_delayed(read_flight_legs(spark, sf_dir), DEFAULT_TOP_K, REPORTED))


DELAY_CAUSE_BREAKDOWN_SQL = " UNION ALL ".join(
    f"SELECT OP_UNIQUE_CARRIER, {i} AS stack_order, '{m}' AS cause, {m} AS mean_delay "
    f"FROM ({TOP_DELAYED_CARRIERS_SQL})"
    for i, m in enumerate(["carrier_delay_mean", "weather_delay_mean", "nas_delay_mean",
                           "security_delay_mean", "late_aircraft_delay_mean"], start=1)
)


def delay_cause_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stacked-chart data: the five cause means of each of the ten worst carriers."""
    return chart_causes(top_delayed(read_flight_legs(spark, sf_dir), DEFAULT_TOP_K, REPORTED))


PREVIEW_REPORT_ROWS_SQL = f"""
SELECT * FROM ({MONTHLY_DEPARTURE_STATS_SQL})
ORDER BY MONTH ASC NULLS FIRST, OP_UNIQUE_CARRIER ASC LIMIT 5
"""


def preview_report_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of the monthly departure report, by month (NULL first) then carrier."""
    return preview_rows(departure_stats(read_flight_legs(spark, sf_dir), DEFAULT_CARRIERS, REPORTED), n)


REPORT_CSV_ROUNDTRIP_SQL = TOP_DELAYED_CARRIERS_SQL


def report_csv_roundtrip(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the arrival-delay report as CSV with a header and read it back inferring types, as a
    notebook does before charting. The measures come back as doubles, NULL as NULL."""
    out = out_dir or run_dir(spark, "report_csv_roundtrip", sf_dir)
    report = top_delayed(read_flight_legs(spark, sf_dir), DEFAULT_TOP_K, REPORTED)
    sink_report_csv(report.coalesce(1), out)
    inferred = scan_csv_inferred(spark, out).schema
    # Carrier codes stay text even if every code in a report were digits ('09' stays '09').
    schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "OP_UNIQUE_CARRIER" else f.dataType) for f in inferred
    ])
    back = scan_report_csv(spark, out, schema)
    # A column that is empty in every row infers as text; the report's types are fixed.
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARRIVAL_REPORT_SCHEMA])


REPORT_LONG_TABLE_SQL = f"""
SELECT 'query1' AS report, coalesce(CAST(MONTH AS VARCHAR), '') || ',' || OP_UNIQUE_CARRIER AS key,
       metric, value
FROM ({MONTHLY_DEPARTURE_STATS_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (dep_delay_mean, dep_delay_min, dep_delay_max, cancellation_rate))
UNION ALL
SELECT 'query2' AS report, OP_UNIQUE_CARRIER AS key, metric, value
FROM ({TOP_DELAYED_CARRIERS_SQL})
UNPIVOT INCLUDE NULLS (value FOR metric IN (n_flights, arr_delay_mean, carrier_delay_mean, weather_delay_mean,
                                           nas_delay_mean, security_delay_mean, late_aircraft_delay_mean))
"""


def shared_reports(flights: DataFrame, totals_path: str, profile: str = REPORTED,
                   carriers: Iterable[str] = DEFAULT_CARRIERS, k: int = DEFAULT_TOP_K,
                   min_flights: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both reports of a profile from one scan of the flights.

    The scan feeds one aggregation into per-(month, carrier) totals, a table of a few rows per
    carrier and month that is written to the shared folder; both reports are then derived from
    that written table, so the flights are read once and lineage stops at the totals.
    """
    sink_parquet(shared_report_totals(flights, profile), totals_path)
    totals = scan_parquet(flights.sparkSession, totals_path)
    return reports_from_totals(totals, profile, carriers, k, min_flights)


def report_long_table(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both published reports from one read of the flight table, stacked as one long table."""
    out = out_dir or run_dir(spark, "report_long_table", sf_dir)
    departure, arrival = shared_reports(read_flight_legs(spark, sf_dir), f"{out}/totals")
    return long_table(departure, arrival)


# ---------------------------------------------------------------------------------------------
# Further breakdowns

# Cancellation codes: A carrier, B weather, C air system, D security.
CANCELLATION_CODES = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}

CANCELLATION_CODE_BREAKDOWN_SQL = """
SELECT MONTH, OP_UNIQUE_CARRIER, count(*) AS n_rows,
       count(*) FILTER (WHERE CANCELLED = 1) AS n_cancelled,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'A') AS n_carrier,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'B') AS n_weather,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'C') AS n_nas,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'D') AS n_security,
       count(*) FILTER (WHERE CANCELLED = 1 AND (CANCELLATION_CODE IS NULL
                        OR CANCELLATION_CODE NOT IN ('A', 'B', 'C', 'D'))) AS n_unknown,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'A') / count(*) * 100 AS carrier_rate,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'B') / count(*) * 100 AS weather_rate,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'C') / count(*) * 100 AS nas_rate,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'D') / count(*) * 100 AS security_rate
FROM flight_legs GROUP BY MONTH, OP_UNIQUE_CARRIER
"""


def cancellation_codes(flights: DataFrame) -> DataFrame:
    """Per (month, carrier): rows, cancelled flights, cancelled flights by cause code, and each
    cause's cancellations as a percentage of all the group's flights."""
    cancelled = is_cancelled()
    code = F.col("CANCELLATION_CODE")
    counts = [F.count_if(cancelled & (code == c)).alias(f"n_{name}") for c, name in CANCELLATION_CODES.items()]
    unknown = F.count_if(cancelled & (code.isNull() | ~code.isin(list(CANCELLATION_CODES)))).alias("n_unknown")
    totals = flights.groupBy(*MONTH_CARRIER).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(cancelled).alias("n_cancelled"), *counts, unknown)
    rates = [(F.col(f"n_{name}") / F.col("n_rows") * 100).alias(f"{name}_rate") for name in CANCELLATION_CODES.values()]
    return totals.select("*", *rates)


def cancellation_code_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cancelled flights per month and carrier split by cancellation cause, to explain the
    cancellation rate of the monthly departure report."""
    return cancellation_codes(read_flight_legs(spark, sf_dir))


ROUTE_DELAY_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arr_delay_mean DESC NULLS LAST, ORIGIN, DEST) AS INTEGER) AS position,
       ORIGIN, DEST, n_completed, arr_delay_mean
FROM (SELECT ORIGIN, DEST, count(*) AS n_completed, avg(ARR_DELAY) AS arr_delay_mean
      FROM flight_legs WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
      GROUP BY ORIGIN, DEST HAVING count(*) > 100)
ORDER BY arr_delay_mean DESC NULLS LAST, ORIGIN, DEST LIMIT 10
"""


def route_delays(flights: DataFrame, k: int = DEFAULT_TOP_K, min_flights: int = 100) -> DataFrame:
    """The k routes (origin, destination) with the worst mean arrival delay over completed
    flights, among routes with more than `min_flights` completed flights, numbered by rank.

    A hub airport's many routes are aggregated partially on each task before the shuffle; the
    ranking then runs over one row per route in a top-k.
    """
    completed = flights.where(is_completed())
    per_route = completed.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("n_completed"), F.avg("ARR_DELAY").alias("arr_delay_mean"))
    kept = per_route.where(F.col("n_completed") > min_flights)
    order = [F.col("arr_delay_mean").desc_nulls_last(), F.col("ORIGIN").asc_nulls_last(), F.col("DEST").asc_nulls_last()]
    top = kept.orderBy(*order).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "ORIGIN", "DEST", "n_completed", "arr_delay_mean")


def route_delay_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten routes with the worst mean arrival delay over completed flights."""
    return route_delays(read_flight_legs(spark, sf_dir))


AIRPORT_DEPARTURE_DELAY_SQL = """
SELECT ORIGIN, MONTH, n_departures, dep_delay_mean, cancellation_rate,
       n_departures / sum(n_departures) OVER (PARTITION BY MONTH) AS departure_share
FROM (SELECT ORIGIN, MONTH, count(*) AS n_departures, avg(DEP_DELAY) AS dep_delay_mean,
             sum(CANCELLED) / count(*) * 100 AS cancellation_rate
      FROM flight_legs GROUP BY ORIGIN, MONTH)
"""


def airport_departures(flights: DataFrame) -> DataFrame:
    """Per origin airport and month: departures, mean departure delay, cancellation rate
    (published rules) and the airport's share of the month's departures.

    A hub with a tenth of all departures is aggregated partially on each task; the share is a
    window over the per-airport rows of each month, a few hundred rows.
    """
    per_airport = flights.groupBy("ORIGIN", "MONTH").agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.avg("DEP_DELAY").alias("dep_delay_mean"),
        (F.sum("CANCELLED") / F.count(F.lit(1)) * 100).alias("cancellation_rate"),
    )
    month = Window.partitionBy("MONTH")
    return per_airport.withColumn("departure_share", F.col("n_departures") / F.sum("n_departures").over(month))


def airport_departure_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departure delay and cancellation rate per origin airport and month, with each airport's
    share of the month's departures."""
    return airport_departures(read_flight_legs(spark, sf_dir))


CARRIER_MONTH_OVER_MONTH_SQL = f"""
SELECT MONTH, OP_UNIQUE_CARRIER, arr_delay_mean,
       previous_arr_delay_mean, arr_delay_mean - previous_arr_delay_mean AS change
FROM (SELECT *, CASE WHEN lag(MONTH) OVER w = MONTH - 1 THEN lag(arr_delay_mean) OVER w END AS previous_arr_delay_mean
      FROM ({MONTHLY_CARRIER_DELAY_MEANS_SQL}) WHERE MONTH IS NOT NULL
      WINDOW w AS (PARTITION BY OP_UNIQUE_CARRIER ORDER BY MONTH))
"""


def carrier_month_over_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each carrier's mean arrival delay per month (published rules) and its change from the
    month before, for a trend chart; NULL where the carrier has no flights in that month. Rows with
    no month are left out."""
    flights = read_flight_legs(spark, sf_dir).where(F.col("MONTH").isNotNull())
    means = arrival_means(flights, REPORTED, MONTH_CARRIER)
    months = Window.partitionBy("OP_UNIQUE_CARRIER").orderBy("MONTH")
    previous = F.when(F.lag("MONTH").over(months) == F.col("MONTH") - 1, F.lag("arr_delay_mean").over(months))
    return means.select(
        "MONTH", "OP_UNIQUE_CARRIER", "arr_delay_mean",
        previous.alias("previous_arr_delay_mean"),
        (F.col("arr_delay_mean") - previous).alias("change"),
    )
