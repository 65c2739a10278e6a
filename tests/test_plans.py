"""Physical plans: pushed filters, pruned scans, one shuffle per report, no Python in plans."""

from __future__ import annotations

import contextlib
import io
import re

from airlag.operators.reports import departure_stats, top_delayed_carriers
from airlag.operators.versions import dedupe_rows, latest_per_key
from airlag.plans import reports as R
from airlag.plans import sketches as K
from airlag.sources.readers import read_flight_legs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_departure_report_pushes_carrier_filter_and_prunes_columns(spark, sf001):
    text = plan(departure_stats(read_flight_legs(spark, sf001)))
    assert "PushedFilters: [In(OP_UNIQUE_CARRIER, [AA,DL])]" in text
    read = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["CANCELLED", "DEP_DELAY", "MONTH", "OP_UNIQUE_CARRIER"]
    assert text.count("Exchange (") == 1 and "partial_" in text


def test_top_k_uses_take_ordered_and_one_shuffle(spark, sf001):
    text = plan(top_delayed_carriers(read_flight_legs(spark, sf001)))
    assert "TakeOrderedAndProject" in text
    assert text.count("Exchange (") == 1
    assert "TAIL_NUM" not in re.search(r"ReadSchema: (.*)", text).group(1)


def test_versions_reduce_on_each_task_before_one_shuffle(spark, sf001):
    flights = read_flight_legs(spark, sf001)
    dedupe = plan(dedupe_rows(flights))
    assert dedupe.count("Exchange (") == 1 and dedupe.count("HashAggregate (") == 2
    latest = plan(latest_per_key(flights))
    assert latest.count("Exchange (") == 1
    limits = re.findall(r"WindowGroupLimit \(\d+\)", latest)
    assert len(limits) == 2  # a partial limit on each map task, a final one after the shuffle


def test_no_python_evaluation_in_any_report_plan(spark, sf001):
    jobs = [R.monthly_departure_stats_all_carriers, R.monthly_carrier_delay_means, R.flight_status_counts,
            R.cause_marker_coverage, R.carrier_status_totals, R.profile_gap_carrier_ranking,
            R.delay_cause_breakdown, K.approx_dep_delay_quantiles, K.approx_distinct_tails]
    for job in jobs:
        df = job(spark, sf001)
        df.collect()  # the adaptive plan is final once the query has run
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text
        assert "+- * " in text  # "*" marks operators compiled by whole-stage codegen


def test_merge_reads_only_touched_months(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from airlag.plans import current_table as C

    flights = read_flight_legs(spark, sf001)
    C.merge_into_current(spark, scratch, flights)
    stored = C._read_table(spark, scratch, flights.schema)
    touched = C.touched_months(stored, flights.where(F.month("FL_DATE") == 3).limit(3))
    touched.collect()
    assert "dynamicpruningexpression(flight_month" in plan(touched)
