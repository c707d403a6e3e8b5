"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("txn_counts", "auth_code_counts", "checkout", "transactions_db", "eval_requests", "ack_requests")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    """Plain Python values: floats for numbers, naive UTC datetimes, sorted maps and structs."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 3))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return (type(v).__name__, v)


def _key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_duck(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, tol=1e-6, max_show=5):
    got = rows_spark(df)
    want = rows_duck(con, sql)
    if len(got) == len(want) and all(_close(a, b, tol) for a, b in zip(got, want)):
        return
    # Order may differ where coarse keys tie: match the leftovers one by one.
    left = [r for r, w in zip(got, want) if not _close(r, w, tol)] + got[len(want):]
    right = [w for r, w in zip(got, want) if not _close(r, w, tol)] + want[len(got):]
    unmatched = []
    for r in left:
        for i, w in enumerate(right):
            if _close(r, w, tol):
                right.pop(i)
                break
        else:
            unmatched.append(r)
    if unmatched or right:
        raise AssertionError(f"rows differ: spark {len(got)} vs sql {len(want)}\n"
                             f"only in spark: {unmatched[:max_show]}\nonly in sql: {right[:max_show]}")
