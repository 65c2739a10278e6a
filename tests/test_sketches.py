"""Approximate statistics checked against exact values from DuckDB with their stated bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from airlag.plans import sketches as K
from tests.oracle import duck


def _rank_ok(values, q, v, eps=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + eps) * n and at_or_below >= (q - eps) * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dep_delay_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duck(path, K.EXACT_DEP_DELAY_VALUES_SQL)
    groups = defaultdict(list)
    for m, c, v in rows:
        groups[(m, c)].append(v)
    got = K.approx_dep_delay_quantiles(spark, path).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.MONTH, r.OP_UNIQUE_CARRIER)]
        assert r.n_values == len(vals)
        for q, v in [(0.5, r.dep_delay_p50), (0.9, r.dep_delay_p90), (0.99, r.dep_delay_p99)]:
            assert _rank_ok(vals, q, v), (r, q)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_arr_delay_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duck(path, K.EXACT_ARR_DELAY_VALUES_SQL)
    groups = defaultdict(list)
    for c, v in rows:
        groups[c].append(v)
    got = K.approx_arr_delay_quantiles(spark, path).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.OP_UNIQUE_CARRIER]
        assert r.n_values == len(vals)
        assert _rank_ok(vals, 0.5, r.arr_delay_p50) and _rank_ok(vals, 0.95, r.arr_delay_p95)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_tails_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duck(path, K.EXACT_DISTINCT_TAILS_SQL)
    exact = {(m, c): (n, t) for m, c, n, t in rows}
    got = K.approx_distinct_tails(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        n, t = exact[(r.MONTH, r.OP_UNIQUE_CARRIER)]
        assert r.n_rows == n
        assert abs(r.n_tails - t) <= 0.05 * t
