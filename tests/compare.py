"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_views(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of_spark(df, places: int = 6):
    return [tuple(_norm(v, places) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6):
    return [tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, places: int = 6):
    got = rows_of_spark(spark_df, places)
    want = rows_of_duck(con, sql, places)
    cols_spark = spark_df.columns
    cols_duck = [d[0] for d in con.execute(sql).description]
    assert cols_spark == cols_duck, (cols_spark, cols_duck)
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    got_sorted, want_sorted = sorted(got, key=key), sorted(want, key=key)
    if got_sorted != want_sorted:
        missing = [r for r in want_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in want_sorted][:5]
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; missing {missing}; unexpected {extra}"
        )
