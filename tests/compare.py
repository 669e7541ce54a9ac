"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

from transitlake.sources.tables import TABLE_NAMES


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, folder: str, sql: str, tol: float = 0.011):
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    exp_n, got_n = normalize(expected), normalize(got)
    assert len(exp_n) == len(got_n), f"row count {len(got_n)} != {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol, f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {e}"
