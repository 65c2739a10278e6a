"""Report jobs against their specification SQL, on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from airlag.plans import reports as R
from tests.oracle import assert_same_rows

CASES = [
    ("monthly_departure_stats", R.MONTHLY_DEPARTURE_STATS_SQL, False),
    ("top_delayed_carriers", R.TOP_DELAYED_CARRIERS_SQL, True),
    ("monthly_departure_stats_operated", R.MONTHLY_DEPARTURE_STATS_OPERATED_SQL, False),
    ("top_delayed_carriers_operated", R.TOP_DELAYED_CARRIERS_OPERATED_SQL, True),
    ("monthly_departure_stats_all_carriers", R.MONTHLY_DEPARTURE_STATS_ALL_CARRIERS_SQL, False),
    ("monthly_carrier_delay_means", R.MONTHLY_CARRIER_DELAY_MEANS_SQL, False),
    ("top_delayed_carriers_by_month", R.TOP_DELAYED_CARRIERS_BY_MONTH_SQL, False),
    ("flight_status_counts", R.FLIGHT_STATUS_COUNTS_SQL, False),
    ("cause_marker_coverage", R.CAUSE_MARKER_COVERAGE_SQL, False),
    ("carrier_delay_totals", R.CARRIER_DELAY_TOTALS_SQL, False),
    ("carrier_status_totals", R.CARRIER_STATUS_TOTALS_SQL, False),
    ("profile_gap_monthly_stats", R.PROFILE_GAP_MONTHLY_STATS_SQL, False),
    ("profile_gap_carrier_ranking", R.PROFILE_GAP_CARRIER_RANKING_SQL, False),
    ("monthly_metric_series", R.MONTHLY_METRIC_SERIES_SQL, False),
    ("arrival_delay_ranking", R.ARRIVAL_DELAY_RANKING_SQL, True),
    ("delay_cause_breakdown", R.DELAY_CAUSE_BREAKDOWN_SQL, False),
    ("preview_report_rows", R.PREVIEW_REPORT_ROWS_SQL, True),
    ("report_csv_roundtrip", R.REPORT_CSV_ROUNDTRIP_SQL, True),
    ("report_long_table", R.REPORT_LONG_TABLE_SQL, False),
    ("cancellation_code_breakdown", R.CANCELLATION_CODE_BREAKDOWN_SQL, False),
    ("route_delay_ranking", R.ROUTE_DELAY_RANKING_SQL, True),
    ("airport_departure_delay", R.AIRPORT_DEPARTURE_DELAY_SQL, False),
    ("carrier_month_over_month", R.CARRIER_MONTH_OVER_MONTH_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, folder, name, sql, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(R, name)(spark, path)
    n = assert_same_rows(df, path, sql, ordered=ordered)
    assert n > 0
