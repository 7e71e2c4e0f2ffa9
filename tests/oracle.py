"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_loads", "provider_bars", "price_history", "symbol_universe", "wide_frames"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) if digits is not None else v
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def normalise(rows, digits=None):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, folder, sql, digits=None):
    """Spark rows and DuckDB rows are equal as multisets (floats optionally rounded)."""
    names, expected = duckdb_rows(folder, sql)
    assert [n.lower() for n in names] == [c.lower() for c in spark_df.columns], (names, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
    return len(got)
