"""Reports that compare prices across splits, on today's share basis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import analytics as A
from barforge.operators import history as H
from barforge.operators.curate import clean_bars, keep_latest
from barforge.operators.extract import active_symbols
from barforge.plans.curation import raw_loads
from barforge.plans.defaults import RUN_DAY
from barforge.sources import store
from barforge.sources.tables import read_table


def split_adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole curated history with prices and volumes on today's share basis."""
    # Payloads are parsed once; both the splits and the bars read the copy.
    clean = store.materialize(clean_bars(raw_loads(spark, root)), "clean")
    return H.split_adjusted(keep_latest(clean), H.split_events(clean))


def symbol_dashboard(
    spark: SparkSession, root: str, as_of: date = RUN_DAY, path: str | None = None
) -> DataFrame:
    """Write the dashboard's table to `path` (a new scratch folder when None): one row per active symbol."""
    symbols = active_symbols(read_table(spark, root, "symbol_universe"))
    rows = A.symbol_dashboard(symbols, split_adjusted_history(spark, root), as_of)
    return store.write_new(rows, path, "dashboard")


def momentum_backtest(spark: SparkSession, root: str, parts: int = 10) -> DataFrame:
    """Monthly returns of the past year's strongest symbols and of all."""
    return A.momentum_backtest(split_adjusted_history(spark, root), parts)
