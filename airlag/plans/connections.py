"""Jobs on how delay passes from one flight to the next, over the raw report rows of `ontime_reports.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlag.operators.timetable import TURNAROUND_MINUTES, broken_connections, carried_delays, scheduled_flights
from airlag.schema import REPORT_COLUMNS
from airlag.sources.readers import read_raw_reports


def _number(column: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(trim({column}, ' ') AS DOUBLE) END")


_CLOCK = "regexp_full_match({}, '([01][0-9]|2[0-3])[0-5][0-9]')"
_MINUTES = "CAST(left({0}, 2) AS INTEGER) * 60 + CAST(right({0}, 2) AS INTEGER)"

SCHEDULED_FLIGHTS_SQL = f"""
SELECT *, d + {_MINUTES.format("CRS_DEP_TIME")} AS due_out,
       d + {_MINUTES.format("CRS_ARR_TIME")} + CASE WHEN CRS_ARR_TIME < CRS_DEP_TIME THEN 1440 ELSE 0 END AS due_in
FROM (SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS d
      FROM (SELECT DISTINCT {", ".join(REPORT_COLUMNS)},
                   TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', TRY_CAST(trim(YEAR, ' ') AS INTEGER),
                                   TRY_CAST(trim(MONTH, ' ') AS INTEGER), TRY_CAST(trim(DAY_OF_MONTH, ' ') AS INTEGER))
                            AS DATE) AS flight_date
            FROM ontime_reports WHERE OP_UNIQUE_CARRIER <> 'OP_UNIQUE_CARRIER')
      WHERE flight_date IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
        AND {_CLOCK.format("CRS_DEP_TIME")} AND {_CLOCK.format("CRS_ARR_TIME")})
"""

MISSED_CONNECTIONS_SQL = f"""
WITH f AS (SELECT OP_UNIQUE_CARRIER, ORIGIN, DEST, due_out, due_in, {_number("DEP_DELAY")} AS out_delay,
                  {_number("ARR_DELAY")} AS in_delay, {_number("CANCELLED")} IS NOT DISTINCT FROM 1 AS cancelled,
                  {_number("DIVERTED")} IS NOT DISTINCT FROM 1 AS diverted
           FROM ({SCHEDULED_FLIGHTS_SQL}))
SELECT i.DEST AS airport, i.OP_UNIQUE_CARRIER, count(*) AS n_connections,
       count(*) FILTER (WHERE i.due_in + i.in_delay > o.due_out + o.out_delay) AS n_missed,
       count(*) FILTER (WHERE i.due_in + i.in_delay > o.due_out + o.out_delay) / count(*) AS missed_share
FROM f i JOIN f o ON i.OP_UNIQUE_CARRIER = o.OP_UNIQUE_CARRIER AND i.DEST = o.ORIGIN AND i.ORIGIN <> o.DEST
                 AND o.due_out - i.due_in BETWEEN 30 AND 240
WHERE NOT i.cancelled AND NOT i.diverted AND i.in_delay IS NOT NULL AND NOT o.cancelled AND o.out_delay IS NOT NULL
GROUP BY 1, 2
"""


def missed_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connections between two flights of a carrier that late arrivals break, per airport."""
    return broken_connections(scheduled_flights(read_raw_reports(spark, sf_dir)))


def knock_on_delay(spark: SparkSession, sf_dir: str, turnaround: int = TURNAROUND_MINUTES) -> DataFrame:
    """Delay followed along each aircraft's day, beside the late-aircraft delay that the carrier reported."""
    return carried_delays(scheduled_flights(read_raw_reports(spark, sf_dir)), turnaround)
