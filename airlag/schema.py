"""Column names, types and positions shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of a monthly on-time report file, in file order.
REPORT_COLUMNS = [
    "YEAR", "MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER", "TAIL_NUM", "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN", "ORIGIN_CITY_NAME", "DEST_AIRPORT_ID", "DEST", "DEST_CITY_NAME",
    "CRS_DEP_TIME", "DEP_DELAY", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED",
    "CANCELLATION_CODE", "DIVERTED", "CRS_ELAPSED_TIME", "DISTANCE", "CARRIER_DELAY",
    "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

# The header line of a report file: the 27 column names joined by commas.
REPORT_HEADER = ",".join(REPORT_COLUMNS)

# The five delay causes, in the order a stacked chart draws them.
CAUSE_COLUMNS = [
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]

# The staged flight record: 11 columns, with their 0-based field positions in a report file.
STAGED_COLUMNS = [
    "MONTH", "OP_UNIQUE_CARRIER", "DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED",
    *CAUSE_COLUMNS,
]
STAGED_POSITIONS = [1, 3, 13, 16, 17, 19, 22, 23, 24, 25, 26]

MEASURE_COLUMNS = STAGED_COLUMNS[2:]

STAGED_SCHEMA = T.StructType(
    [T.StructField("MONTH", T.IntegerType()), T.StructField("OP_UNIQUE_CARRIER", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURE_COLUMNS]
)

# Raw report rows as the CSV reader returns them: every field text, plus the file they came from.
RAW_REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# A typed flight leg as delivered, with the time the record was received.
FLIGHT_LEG_SCHEMA = T.StructType([
    T.StructField("FL_DATE", T.DateType()),
    T.StructField("OP_UNIQUE_CARRIER", T.StringType()),
    T.StructField("OP_CARRIER_FL_NUM", T.IntegerType()),
    T.StructField("ORIGIN", T.StringType()),
    T.StructField("DEST", T.StringType()),
    T.StructField("TAIL_NUM", T.StringType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("SCHED_DEP", T.TimestampType()),
    T.StructField("DEP_DELAY", T.DoubleType()),
    T.StructField("ARR_DELAY", T.DoubleType()),
    T.StructField("CANCELLED", T.DoubleType()),
    T.StructField("CANCELLATION_CODE", T.StringType()),
    T.StructField("DIVERTED", T.DoubleType()),
    T.StructField("CARRIER_DELAY", T.DoubleType()),
    T.StructField("WEATHER_DELAY", T.DoubleType()),
    T.StructField("NAS_DELAY", T.DoubleType()),
    T.StructField("SECURITY_DELAY", T.DoubleType()),
    T.StructField("LATE_AIRCRAFT_DELAY", T.DoubleType()),
    T.StructField("DISTANCE", T.DoubleType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
])
FLIGHT_LEG_COLUMNS = FLIGHT_LEG_SCHEMA.fieldNames()

# A flight is identified by its date, carrier, flight number and origin; a later receipt revises it.
FLIGHT_KEY = ["FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN"]

# Report layouts.
DEPARTURE_REPORT_SCHEMA = T.StructType([
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("OP_UNIQUE_CARRIER", T.StringType()),
    T.StructField("dep_delay_mean", T.DoubleType()),
    T.StructField("dep_delay_min", T.DoubleType()),
    T.StructField("dep_delay_max", T.DoubleType()),
    T.StructField("cancellation_rate", T.DoubleType()),
])
DEPARTURE_METRICS = ["dep_delay_mean", "dep_delay_min", "dep_delay_max", "cancellation_rate"]

CAUSE_MEANS = [
    "carrier_delay_mean", "weather_delay_mean", "nas_delay_mean", "security_delay_mean",
    "late_aircraft_delay_mean",
]
ARRIVAL_METRICS = ["n_flights", "arr_delay_mean", *CAUSE_MEANS]
ARRIVAL_REPORT_SCHEMA = T.StructType(
    [T.StructField("OP_UNIQUE_CARRIER", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ARRIVAL_METRICS]
)

LONG_TABLE_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

# The two counting rule sets: "reported" follows the published reports, "operated" separates
# flights by status (cancelled, diverted, completed) before it counts them.
REPORTED = "reported"
OPERATED = "operated"
PROFILES = (REPORTED, OPERATED)

DEFAULT_CARRIERS = ("AA", "DL")
DEFAULT_TOP_K = 10
DEFAULT_MIN_FLIGHTS = 500
DEFAULT_STAGING_PARTITIONS = 16
