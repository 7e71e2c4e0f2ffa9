"""Calling a live market-data provider from executor tasks.

`fetch_from` spreads the symbol list over tasks and calls a provider
function once per symbol inside each task, so downloads run in parallel and
never pass through the driver. The function must be importable on the
executors. Each symbol's outcome is kept: its bars, an empty answer, or the
error it raised; one failing symbol does not stop the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.dates import run_time
from barforge.operators.extract import no_data_error
from barforge.functions.payload import bar_struct, encode_bars, error_envelope, sorted_bars
from barforge.schemas import BAR_COLUMNS, DAILY_INTERVAL

# fetch(symbol, period, interval) -> frame with Date, Open, High, Low, Close, Adj_Close, Volume
Fetch = Callable[[str, str, str], pd.DataFrame]

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj_Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _typed(symbol: str, bars: pd.DataFrame | None) -> pd.DataFrame | None:
    """A provider's answer as rows of the fetched schema; raises if it doesn't fit."""
    if bars is None or len(bars) == 0:
        return None
    missing = [c for c in BAR_COLUMNS[1:] if c not in bars.columns]
    if missing:
        raise ValueError(f"the answer for {symbol} lacks {', '.join(missing)}")
    out = bars[BAR_COLUMNS[1:]].copy()
    out.insert(0, "ticker", symbol)
    out["Date"] = pd.to_datetime(out["Date"]).dt.date
    prices = [c for c in BAR_COLUMNS[1:] if c not in ("Date", "Volume")]
    out[prices] = out[prices].astype("float64")
    out["Volume"] = out["Volume"].astype("Int64")
    out["error"] = None
    return out


def _caller(fetch: Fetch, period: str, interval: str):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol in batch["symbol"]:
                try:
                    out = _typed(symbol, fetch(symbol, period, interval))
                except Exception as exc:
                    # A failing symbol becomes an error row; the task goes on.
                    row = {c: pd.Series([None], dtype=object) for c in FETCHED_SCHEMA.fieldNames()}
                    row["ticker"] = pd.Series([symbol])
                    row["error"] = pd.Series([str(exc)])
                    yield pd.DataFrame(row)
                    continue
                if out is not None:
                    yield out

    return call


def fetch_from(
    symbols: DataFrame,
    fetch: Fetch,
    period: str,
    interval: str = DAILY_INTERVAL,
    tasks: int | None = None,
) -> DataFrame:
    """Bars of every symbol from `fetch`, called in parallel tasks.

    A symbol whose call raised gives one row with `error` set and null bar
    fields; a symbol with no bars gives no row.
    """
    if interval != DAILY_INTERVAL:
        raise ValueError(f"only daily bars are supported, not interval {interval!r}")
    n = tasks or symbols.sparkSession.sparkContext.defaultParallelism
    return symbols.select("symbol").repartition(n).mapInPandas(_caller(fetch, period, interval), FETCHED_SCHEMA)


def land_fetched(symbols: DataFrame, fetched: DataFrame, period: str, load_ts) -> DataFrame:
    """One raw row per symbol: bars as JSON, the raised error, or the no-data envelope."""
    ok = fetched.where(F.col("error").isNull())
    packed = ok.groupBy(F.col("ticker").alias("symbol")).agg(
        encode_bars(sorted_bars(F.collect_list(bar_struct(F.col("Date"))))).alias("bars")
    )
    failed = fetched.where(F.col("error").isNotNull()).groupBy(F.col("ticker").alias("symbol")).agg(
        F.min("error").alias("error")
    )
    joined = symbols.join(packed, "symbol", "left").join(failed, "symbol", "left")
    data = (
        F.when(F.col("error").isNotNull(), error_envelope(F.col("error")))
        .when(F.col("bars").isNotNull(), F.col("bars"))
        .otherwise(error_envelope(no_data_error(F.col("symbol"))))
    )
    return joined.select(
        data.alias("data"),
        F.col("symbol").alias("ticker"),
        F.lit(period).alias("request_period"),
        F.lit(DAILY_INTERVAL).alias("request_interval"),
        run_time(load_ts).alias("load_timestamp"),
    )
