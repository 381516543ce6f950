"""Compare a Spark result with rows from DuckDB, order-free, doubles within a tolerance."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "impressions", "csv_lines", "libsvm_lines", "trainer_weights",
    "trainer_user_factors", "trainer_item_factors", "rec_requests", "guest_ratings",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _rounded(v, digits: int):
    if isinstance(v, float):
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, tuple):
        return tuple(_rounded(x, digits) for x in v)
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_rows, columns: list[str], expected: list[tuple], tol: float = 1e-9) -> None:
    got = [_plain([r[c] for c in columns]) for r in spark_rows]
    want = [_plain(r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: _sort_key(_rounded(r, 6)))
    w = sorted(want, key=lambda r: _sort_key(_rounded(r, 6)))
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, tol)]
    if bad:
        # Fall back to multiset matching on rounded values (ties in the sort key).
        cg = Counter(_rounded(r, 6) for r in got)
        cw = Counter(_rounded(r, 6) for r in want)
        diff = (cg - cw) + (cw - cg)
        assert not diff, f"{len(bad)} rows differ, e.g. {bad[:2]}"
