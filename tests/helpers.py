"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from speedwatch.plans import reference_sql

TABLES = ["camera", "vehicle", "camera_event", "event_message", "violation_history", "violation_feed",
          "rush_message", "limit_change"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def close(a, b, tol: float = 1e-9) -> bool:
    """Equal, with floats compared to a relative tolerance (summation order differs)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=1e-6)
    return a == b


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x, digits) for x in r) for r in cur.fetchall()]


def assert_same(df, name: str, tables_dir: str, digits: int = 6, ordered: bool = False) -> int:
    """The DataFrame equals the reference statement ``name`` as a multiset (or list) of rows."""
    con = duck(tables_dir)
    cols, expected = duck_rows(con, reference_sql(name), digits)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df, digits)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        if missing and len(missing) == len(extra):
            left = sorted(missing.elements(), key=repr)
            right = sorted(extra.elements(), key=repr)
            if all(close(a, b) for a, b in zip(left, right)):
                missing, extra = Counter(), Counter()
        assert not missing and not extra, (
            f"{name}: {len(got)} rows vs {len(expected)}; "
            f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
        )
    return len(got)
