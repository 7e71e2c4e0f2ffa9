"""Whole daily runs that a scheduler starts with nothing but paths and names."""

from __future__ import annotations

import importlib
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barforge.plans import loads
from barforge.sources.tables import read_table


def _today() -> date:
    return datetime.now(timezone.utc).date()


def scheduled_run(
    spark: SparkSession, root: str, raw_path: str, target_path: str, probe_symbol: str = "", as_of: date | None = None
) -> DataFrame:
    """One daily run on the symbol list and provider table in `root`, for today (UTC) unless told otherwise.

    Probes the source for `probe_symbol`, lands every listed symbol's history,
    curates all raw rows and appends the result. Returns the appended rows.
    """
    if not probe_symbol:
        raise ValueError("name a probe_symbol that shows whether the source is up")
    universe, provider = (read_table(spark, root, name) for name in ("symbol_universe", "provider_bars"))
    return loads.daily_elt_run(spark, universe, provider, raw_path, target_path, as_of or _today(), probe_symbol)


def scheduled_provider_run(
    spark: SparkSession,
    universe_path: str,
    raw_path: str,
    target_path: str,
    fetch: str = "",
    probe_symbol: str = "",
    as_of: date | None = None,
) -> DataFrame:
    """The same run against a live provider, whose function is named as `module:function`."""
    module, _, function = fetch.partition(":")
    if not (function and probe_symbol):
        raise ValueError("name the provider as fetch=module:function, and a probe_symbol")
    provider = getattr(importlib.import_module(module), function)
    universe = spark.read.parquet(universe_path)
    return loads.daily_run_from_provider(
        spark, universe, provider, raw_path, target_path, as_of or _today(), probe_symbol
    )
