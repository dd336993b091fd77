"""Comparison of results with expected rows and with SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["users", "movies", "genres", "hasagenre", "ratings", "taginfo", "tags", "rating_lines",
          "trips", "zones", "businesses"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x if x is not None else 0)
                 for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False):
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, duck_rows(sql, data_dir), ordered=ordered)


def filters_that_parse(df) -> list[str]:
    """Filters of the optimised plan that parse text, which they would do again for each use of a parsed value."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line and "translate(" in line]
