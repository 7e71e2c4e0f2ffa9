"""Fetching only what the target lacks, and archiving loads that supply nothing."""

from collections import Counter
from datetime import date, datetime

import pytest
from oracle import assert_same_rows, scale_dir

from barforge.operators.curate import curate_prices
from barforge.operators.delta import delta_bars, last_held_bars
from barforge.plans.delta import DELTA_EXTRACT_SQL, delta_extract
from barforge.schemas import CURATED_SCHEMA, PROVIDER_SCHEMA
from barforge.sources.tables import read_raw, read_raw_table

NOW = datetime(2026, 10, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delta_against_sql(spark, scale, tmp_path):
    raw = str(tmp_path / "raw")
    bars = delta_extract(spark, scale_dir(scale), raw, load_ts=NOW)
    assert assert_same_rows(bars, scale_dir(scale), DELTA_EXTRACT_SQL)
    landed = read_raw(spark, raw)
    per_symbol = {r["ticker"]: r["count"] for r in bars.groupBy("ticker").count().collect()}
    assert landed.count() == len(per_symbol)
    curated = curate_prices(landed).groupBy("Symbol").count().collect()
    assert all(r["count"] <= per_symbol[r["Symbol"]] for r in curated)


def test_modes(spark):
    """NEW has nothing held, SAME agrees (null and NaN alike), MOVED was restated, AHEAD has no later bar."""

    def offered(ticker, day, close, adjusted=1.0, at=1, volume=5):
        return (at, ticker, date(2026, 3, day), 1.0, 1.0, 1.0, close, adjusted, volume, datetime(2026, 3, 9, at))

    def held(symbol, day, close, adjusted=1.0, load=1):
        return (symbol, date(2026, 3, day), 1.0, 1.0, 1.0, close, adjusted, 5, symbol, datetime(2026, 3, day, load), NOW)

    provider = spark.createDataFrame(
        [
            offered("NEW", 2, 1.0), offered("NEW", 3, 1.0),
            offered("SAME", 2, 1.0), offered("SAME", 3, 2.0, float("nan")), offered("SAME", 4, 9.0), offered("SAME", 4, 3.0, at=2),
            offered("MOVED", 2, 1.0), offered("MOVED", 3, 1.0), offered("AHEAD", 2, 1.0), offered("UNLISTED", 2, 1.0),
            offered("GONE", 2, 1.0), offered("GONE", 4, 1.0),
        ],
        PROVIDER_SCHEMA,
    )
    target = spark.createDataFrame(
        [
            held("SAME", 2, 7.0), held("SAME", 3, 8.0), held("SAME", 3, 2.0, None, load=2),
            held("MOVED", 3, 2.0), held("AHEAD", 2, 1.0), held("GONE", 3, 1.0), (None, *held("X", 4, 1.0)[1:]),
        ],
        CURATED_SCHEMA,
    )
    symbols = spark.createDataFrame([(s,) for s in ("NEW", "SAME", "MOVED", "AHEAD", "GONE")], "symbol string")
    rows = delta_bars(provider, symbols, last_held_bars(target, "2026-03-10"), "2026-03-10").collect()
    assert {(r["ticker"], r["mode"], r["Date"].day, r["Close"]) for r in rows} == {
        ("NEW", "full", 2, 1.0), ("NEW", "full", 3, 1.0), ("SAME", "delta", 4, 3.0),
        ("MOVED", "full", 2, 1.0), ("MOVED", "full", 3, 1.0), ("GONE", "full", 2, 1.0), ("GONE", "full", 4, 1.0),
    }


def everything(df):
    return Counter(map(tuple, df.collect()))
