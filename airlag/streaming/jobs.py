"""Streaming jobs over flight records and raw report files.

Every job runs a Structured Streaming query with a checkpoint under its output folder, so a
stopped job restarts where it left off: each file is processed in exactly one committed
micro-batch. Staging appends through Spark's file sink, whose commit log makes the appended
files visible exactly once. Reports keep their running totals in the query's state store
(complete output mode over a handful of groups) and rewrite the small report after every
batch. Current-flight upserts merge each batch into the month-partitioned current table; the
merge is idempotent, so a batch replayed after a failure changes nothing.

The `run_*` functions take any streaming DataFrame (see `airlag.streaming.sources`), an output
folder and a trigger (default: process what is available, then stop); run again on the same
folder, they resume from its checkpoint. The `(spark, sf_dir)` functions stream the whole of a
table in `sf_dir` through them and return the final result; without `out_dir` each call uses a
fresh run folder, so it never resumes from a checkpoint another run or version left behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airlag.operators.aggregates import ARRIVAL_TOTALS, DEPARTURE_TOTALS, STATUS_TOTALS, flight_totals
from airlag.operators.filters import filter_carriers
from airlag.operators.reports import CARRIER, MONTH_CARRIER, arrival_from_totals, departure_from_totals, top_k
from airlag.operators.staging import stage_report_lines, stage_report_rows
from airlag.plans.current_table import merge_into_current, read_current
from airlag.schema import (
    ARRIVAL_REPORT_SCHEMA,
    DEFAULT_CARRIERS,
    DEFAULT_TOP_K,
    DEPARTURE_REPORT_SCHEMA,
    FLIGHT_KEY,
    FLIGHT_LEG_SCHEMA,
    REPORT_HEADER,
    REPORTED,
    STAGED_SCHEMA,
)
from airlag.session import run_dir
from airlag.sources.readers import scan_parquet, scan_staged_csv
from airlag.sources.sinks import sink_parquet
from airlag.streaming.sources import (
    PARQUET,
    flight_leg_stream,
    line_stream,
    report_row_stream,
    table_files,
)

AVAILABLE_NOW = {"availableNow": True}

#: Keeps a query's state on disk, and saves changes instead of whole snapshots.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = AVAILABLE_NOW if trigger is None else trigger
    return writer.trigger(**trigger).start()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started meanwhile: a query keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_and_wait(writer, trigger: dict | None, wait: bool) -> StreamingQuery:
    """Start a stream, and wait for its end if asked to; its failure is raised here."""
    return _finish(_start(writer, trigger), wait)


# ---------------------------------------------------------------------------------------------
# Staging files as they arrive


def run_stage_reports(stream: DataFrame, out_dir: str, trigger: dict | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Append each arriving file's staged rows to the Parquet table `<out>/table`."""
    writer = (stage_report_rows(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/table"))
    return _finish(_start(writer, trigger), wait)


def run_stage_lines(stream: DataFrame, out_dir: str, header: str = REPORT_HEADER,
                    trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append each arriving file's lines, staged by position, to headerless text `<out>/table`."""
    writer = (stage_report_lines(stream, header=header).writeStream.format("csv").outputMode("append")
              .option("header", "false").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").option("escape", '"')
              .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/table"))
    return _finish(_start(writer, trigger), wait)


def stream_stage_reports(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw report rows of `ontime_reports` into the staged Parquet table."""
    out = out_dir or run_dir(spark, "stream_stage_reports", sf_dir)
    run_stage_reports(report_row_stream(spark, table_files(sf_dir, "ontime_reports"), "*.parquet", PARQUET), out)
    return scan_parquet(spark, f"{out}/table", STAGED_SCHEMA)


def stream_stage_lines(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw lines of `ontime_lines` into the staged headerless text table."""
    out = out_dir or run_dir(spark, "stream_stage_lines", sf_dir)
    run_stage_lines(line_stream(spark, table_files(sf_dir, "ontime_lines"), "*.parquet", PARQUET), out)
    return scan_staged_csv(spark, f"{out}/table")


# ---------------------------------------------------------------------------------------------
# Reports kept up to date


def run_totals_report(stream: DataFrame, keys: tuple[str, ...], totals: list[str],
                      finish: Callable[[DataFrame], DataFrame], out_dir: str,
                      trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep per-group totals in the query state and rewrite `<out>/report` after each batch.

    The totals are decomposable aggregates, so every arriving row updates its group's state
    once; `finish` turns the full totals table (complete output mode) into the report.
    """
    running = flight_totals(stream, keys, totals)
    report_path = f"{out_dir}/report"

    def write(batch: DataFrame, batch_id: int) -> None:
        sink_parquet(finish(batch).repartition(1), report_path)

    writer = (running.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _finish(_start(writer, trigger), wait)


def run_monthly_departure_stats(stream: DataFrame, out_dir: str, carriers: Iterable[str] = DEFAULT_CARRIERS,
                                trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    return run_totals_report(
        filter_carriers(stream, carriers), MONTH_CARRIER, DEPARTURE_TOTALS[REPORTED],
        lambda t: departure_from_totals(t, MONTH_CARRIER, REPORTED), out_dir, trigger, wait)


def run_top_delayed_carriers(stream: DataFrame, out_dir: str, k: int = DEFAULT_TOP_K,
                             trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    return run_totals_report(
        stream, CARRIER, ARRIVAL_TOTALS[REPORTED],
        lambda t: top_k(arrival_from_totals(t, CARRIER, REPORTED), k), out_dir, trigger, wait)


def run_flight_status_counts(stream: DataFrame, out_dir: str, trigger: dict | None = None,
                             wait: bool = True) -> StreamingQuery:
    return run_totals_report(
        stream, MONTH_CARRIER, STATUS_TOTALS,
        lambda t: t.select(*MONTH_CARRIER, *STATUS_TOTALS), out_dir, trigger, wait)


def _flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flight_leg_stream(spark, table_files(sf_dir, "flight_legs"))


def stream_monthly_departure_stats(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published monthly departure report for AA and DL, kept up to date over a stream."""
    out = out_dir or run_dir(spark, "stream_monthly_departure_stats", sf_dir)
    run_monthly_departure_stats(_flights(spark, sf_dir), out)
    return scan_parquet(spark, f"{out}/report", DEPARTURE_REPORT_SCHEMA)


def stream_top_delayed_carriers(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published top-ten arrival-delay report, kept up to date over a stream."""
    out = out_dir or run_dir(spark, "stream_top_delayed_carriers", sf_dir)
    run_top_delayed_carriers(_flights(spark, sf_dir), out)
    report = scan_parquet(spark, f"{out}/report", ARRIVAL_REPORT_SCHEMA)
    return top_k(report, DEFAULT_TOP_K)


def stream_flight_status_counts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completed, cancelled and diverted counts per month and carrier, kept up to date."""
    out = out_dir or run_dir(spark, "stream_flight_status_counts", sf_dir)
    run_flight_status_counts(_flights(spark, sf_dir), out)
    return scan_parquet(spark, f"{out}/report").select(*MONTH_CARRIER, *STATUS_TOTALS)


# ---------------------------------------------------------------------------------------------
# Upserts and duplicate removal


def run_current_flight_legs(stream: DataFrame, out_dir: str, trigger: dict | None = None,
                            wait: bool = True) -> StreamingQuery:
    """Merge each batch into the current-flight table at `<out>/current`: a newer
    record replaces the stored one, an older one is ignored, a new flight is inserted."""
    root = f"{out_dir}/current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a merge looks at its updates several times
        try:
            merge_into_current(batch.sparkSession, root, batch, batch_id=f"stream-{batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _finish(_start(writer, trigger), wait)


def stream_current_flight_legs(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the streamed flight records into the current-flight table."""
    out = out_dir or run_dir(spark, "stream_current_flight_legs", sf_dir)
    run_current_flight_legs(_flights(spark, sf_dir), out)
    current = read_current(spark, f"{out}/current")
    if current is None:
        return spark.createDataFrame([], FLIGHT_LEG_SCHEMA)
    return current


# A record is identified by its flight key and receipt time: records equal in these are copies.
RECORD_IDENTITY = [*FLIGHT_KEY, "RECEIVED_AT"]


def run_dedupe_flight_legs(stream: DataFrame, out_dir: str, identity: list[str] | None = RECORD_IDENTITY,
                           trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Pass each distinct record on once, appending to the Parquet table `<out>/table`.

    The query state remembers the identity of every record passed, whatever the distance
    between repeats; `identity=None` compares whole rows instead. As this state grows with the
    table, it lies on the executors' disks, and each batch saves only what it changed.
    """
    distinct = stream.dropDuplicates(identity) if identity else stream.dropDuplicates()
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/table"))
    with _settings(stream.sparkSession, DISK_STATE):
        query = _start(writer, trigger)
    return _finish(query, wait)


def stream_dedupe_flight_legs(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop flight records delivered twice from the stream of flight records."""
    out = out_dir or run_dir(spark, "stream_dedupe_flight_legs", sf_dir)
    run_dedupe_flight_legs(_flights(spark, sf_dir), out)
    return scan_parquet(spark, f"{out}/table", FLIGHT_LEG_SCHEMA)


__all__ = [
    "run_stage_reports", "run_stage_lines", "run_totals_report", "run_monthly_departure_stats",
    "run_top_delayed_carriers", "run_flight_status_counts", "run_current_flight_legs",
    "run_dedupe_flight_legs", "stream_stage_reports", "stream_stage_lines",
    "stream_monthly_departure_stats", "stream_top_delayed_carriers", "stream_flight_status_counts",
    "stream_current_flight_legs", "stream_dedupe_flight_legs",
]
