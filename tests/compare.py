"""Compare a Spark result with a DuckDB reference statement, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tokenflow.plans.reference_sql import RAW_TABLES


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", int(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    return ("o", v)


def _key(row):
    return tuple((x[0], float(f"{x[1]:.9g}") if x[0] == "f" else x[1]) if len(x) > 1 else x
                 for x in row)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "f" and b[0] == "d" or a[0] == "d" and b[0] == "f":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Assert Spark and DuckDB return the same rows (column order by name)."""
    cols, expected = duck_rows(data_dir, sql)
    assert sorted(cols) == sorted(spark_df.columns), (cols, spark_df.columns)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"

    def null_safe(row):
        return tuple(("z",) if v is None else _norm(v) for v in row)

    g = sorted((null_safe(r) for r in got), key=lambda r: repr(_key(r)))
    e = sorted((null_safe(r) for r in expected), key=lambda r: repr(_key(r)))
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    return len(got)
