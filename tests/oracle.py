"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ("flight_legs", "ontime_reports", "ontime_lines")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    try:
        return ("n", float(v))  # Decimal, HUGEINT
    except (TypeError, ValueError):
        return ("s", str(v))


def _key(row):
    return tuple((k[0], k[1] if len(k) > 1 else 0) if k[0] != "n" else ("n", round(k[1], 6)) for k in row)


def _close(a, b, rel=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame holds the same rows as the SQL result, column by column in order.

    Numbers compare with a relative tolerance of 1e-9; row order matters only if `ordered`.
    Returns the row count.
    """
    names, expected = duck(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"row {g} != {e}"
    return len(got)
