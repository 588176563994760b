"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from mercantile.sources.raw import RAW_TABLES

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{raw_dir}/{table}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, Decimal):
            key.append((1, f"{float(v):.6f}"))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) and isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(spark_df, raw_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a multiset (or a list when ``ordered``)."""
    columns, expected = duckdb_rows(raw_dir, sql)
    missing = [c for c in columns if c not in spark_df.columns]
    assert not missing, f"Spark result lacks {missing}"
    got = [tuple(_norm(v) for v in row) for row in spark_df.select(*columns).collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b), f"row {i} column {c}: spark={a!r} duckdb={b!r}\nspark row={g}\nduckdb row={w}"
