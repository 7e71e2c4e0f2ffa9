"""Fetching through a provider function, with an offline stand-in provider.

The symbols, prices and error text below are made up for the test.
"""

import json
import os
from datetime import datetime, timezone

import pandas as pd
import pytest

from barforge.sources.provider import fetch_from, land_fetched


def offline_provider(symbol, period, interval):
    if symbol == "FAIL":
        raise RuntimeError("HTTP Error 429: Too Many Requests")
    if symbol == "NONE":
        return pd.DataFrame()
    return pd.DataFrame(
        {
            "Date": ["2024-01-03", "2024-01-02"],
            "Open": [1.0, 2.0], "High": [1.5, 2.5], "Low": [0.5, 1.5],
            "Close": [1.2, float("nan")], "Adj_Close": [1.1, None], "Volume": [10, 20],
        }
    )


def test_one_failing_symbol_leaves_the_others(spark):
    # The provider function must be importable where the tasks run.
    spark.sparkContext.addPyFile(os.path.abspath(__file__))
    symbols = spark.createDataFrame([("AAA",), ("FAIL",), ("NONE",)], "symbol string")
    fetched = fetch_from(symbols, offline_provider, "10y", tasks=2)
    landed = {r["ticker"]: r for r in land_fetched(symbols, fetched, "10y", datetime(2025, 1, 1, tzinfo=timezone.utc)).collect()}
    assert json.loads(landed["FAIL"]["data"]) == {"error": "HTTP Error 429: Too Many Requests"}
    assert json.loads(landed["NONE"]["data"]) == {"error": "No data returned for NONE"}
    bars = json.loads(landed["AAA"]["data"].replace('"NaN"', "null"))
    assert [b["Date"] for b in bars] == ["2024-01-02", "2024-01-03"]


def test_only_daily_interval(spark):
    symbols = spark.createDataFrame([("AAA",)], "symbol string")
    with pytest.raises(ValueError):
        fetch_from(symbols, offline_provider, "10y", interval="1h")


def recent_provider(symbol, period, interval):
    """Made-up provider answering every symbol with two recent bars; BAD raises."""
    if symbol == "BAD":
        raise ValueError("made-up failure")
    return pd.DataFrame(
        {
            "Date": ["2026-09-28", "2026-09-29"], "Open": [1.0, 2.0], "High": [1.5, 2.5],
            "Low": [0.5, 1.5], "Close": [1.2, 2.2], "Adj_Close": [1.1, 2.1], "Volume": [10, 20],
        }
    )


def test_daily_run_from_provider_lands_and_appends(spark, tmp_path):
    from datetime import date

    from barforge.plans import loads
    from barforge.schemas import CURATED_SCHEMA

    spark.sparkContext.addPyFile(os.path.abspath(__file__))
    universe = spark.createDataFrame(
        [("AAA", True), ("BAD", True), ("OFF", False)], "symbol string, is_active boolean"
    )
    raw_dir, target = str(tmp_path / "raw"), str(tmp_path / "target")
    spark.createDataFrame([], CURATED_SCHEMA).write.parquet(target)
    out = loads.daily_run_from_provider(spark, universe, recent_provider, raw_dir, target, date(2026, 9, 30), "AAA")
    assert sorted((r["Symbol"], r["Date"].isoformat()) for r in out.collect()) == [
        ("AAA", "2026-09-28"), ("AAA", "2026-09-29")
    ]
    landed = {r["ticker"]: r["data"] for r in spark.read.parquet(raw_dir).collect()}
    assert set(landed) == {"AAA", "BAD"} and json.loads(landed["BAD"]) == {"error": "made-up failure"}
    gated = loads.daily_run_from_provider(spark, universe, recent_provider, raw_dir, target, date(2026, 12, 1), "AAA")
    assert gated.count() == 0
