"""From landed JSON payloads to one clean typed bar per symbol and date.

The steps, each usable on its own:

1. `explode_payloads` - one typed row per bar element of every raw row;
2. `clean_bars` - keep daily loads, real dates and complete bars;
3. `keep_latest` - one bar per (Symbol, Date), the latest load winning;
4. `curate_prices` - all of it, stamped with the insert time.

Parsing happens once per raw row, in one generator expression, and the only
shuffle is the one-per-key step, which first cuts each key down to one row
on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import run_time
from barforge.functions.payload import parse_bars
from barforge.schemas import (
    CURATED_COLUMNS,
    CURATED_KEY,
    DAILY_INTERVAL,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)

EXPLODED_COLUMNS = [
    "ticker", "request_interval", "load_timestamp", "position", "date_text",
    "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume",
]


def explode_payloads(raw: DataFrame, keep: Sequence[str] = (), outer: bool = False) -> DataFrame:
    """One row per bar element of every raw row, typed but not cleaned.

    A null element of the array gives a row of null fields; a payload without
    bars gives no row, or with `outer` one whose `position` is null. `position` is the 0-based element index,
    `date_text` the Date field as landed and `Date` it parsed as a real
    `yyyy-MM-dd` date (null otherwise). Columns in `keep` are carried along.
    """
    extra = [c for c in keep if c not in ("ticker", "request_interval", "load_timestamp")]
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = raw.select(
        "ticker", "request_interval", "load_timestamp", *extra,
        explode(parse_bars("data")).alias("position", "bar"),
    )
    return exploded.select(
        "ticker", "request_interval", "load_timestamp",
        F.col("position").cast("int").alias("position"),
        F.col("bar.Date").alias("date_text"),
        F.try_to_date(F.col("bar.Date"), "yyyy-MM-dd").alias("Date"),
        F.col("bar.Open").alias("Open"),
        F.col("bar.High").alias("High"),
        F.col("bar.Low").alias("Low"),
        F.col("bar.Close").alias("Close"),
        F.col("bar.`Adj Close`").alias("Adj_Close"),
        F.col("bar.Volume").alias("Volume"),
        *extra,
    )


def is_daily(interval: Column) -> Column:
    return F.coalesce(interval == F.lit(DAILY_INTERVAL), F.lit(False))


def is_complete(prefix: str = "") -> Column:
    """No null in Date, the four prices or Volume, and no NaN price."""
    cond = F.col(prefix + "Date").isNotNull() & F.col(prefix + "Volume").isNotNull()
    for c in PRICE_COLUMNS:
        cond = cond & F.col(prefix + c).isNotNull() & ~F.isnan(F.col(prefix + c))
    return cond


def rejection_reason() -> Column:
    """Why an exploded bar is not clean, or null when it is.

    The first that applies: `interval` (not a daily load), `date` (no real
    date), `missing` (a price or Volume is null), `nan` (a price is NaN).
    """
    missing = F.col("Volume").isNull()
    nan = F.lit(False)
    for c in PRICE_COLUMNS:
        missing = missing | F.col(c).isNull()
        nan = nan | F.isnan(F.col(c))
    return (
        F.when(~is_daily(F.col("request_interval")), "interval")
        .when(F.col("Date").isNull(), "date")
        .when(missing, "missing")
        .when(nan, "nan")
    )


def clean_bars(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bars of daily loads with a real date and no null or NaN required field.

    Columns are the curated ones without `Inserted_At`, then those in `keep`. This is
    the input of every one-per-key choice, before any bar is dropped for being older.
    """
    daily = raw.where(F.col("request_interval") == F.lit(DAILY_INTERVAL))
    bars = explode_payloads(daily, keep)
    return bars.where(is_complete()).select(
        F.col("ticker").alias("Symbol"), "Date", "Open", "High", "Low", "Close",
        "Adj_Close", "Volume", F.col("ticker").alias("Ticker"),
        F.col("load_timestamp").alias("Load_Timestamp"), *keep,
    )


def latest_first(extra: Sequence[Column] = ()) -> list[Column]:
    """Order that puts the winning copy of a bar first.

    Latest `Load_Timestamp` (null oldest), then `extra`, then the six values
    descending with nulls last (NaN sorts above every number).
    """
    return (
        [F.col("Load_Timestamp").desc_nulls_last()]
        + list(extra)
        + [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
    )


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under `order`.

    `row_number() == 1` lets Spark keep only the best row per key within each
    map task before the shuffle (a partial window group limit), so a hot key
    moves one row per task, not all its copies. Null keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_latest(bars: DataFrame, keys: Sequence[str] = CURATED_KEY) -> DataFrame:
    """One bar per key: the latest load wins, ties by the six values descending."""
    return first_by(bars, keys, latest_first())


def dedup_bars(
    bars: DataFrame, keys: Sequence[str] = CURATED_KEY, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """One row per key: the first under `order_by`, or any one row when it is None.

    Without an order this is `dropDuplicates`, whose survivor Spark does not
    define; with the default order of `keep_latest` the survivor is fixed.
    """
    if order_by is None:
        return bars.dropDuplicates(list(keys))
    return first_by(bars, keys, order_by)


def stamp_load(
    df: DataFrame, period: str, interval: str = DAILY_INTERVAL, at: datetime | Column | None = None
) -> DataFrame:
    """Add the load lineage of landed rows: request period, interval and load time."""
    return df.withColumns(
        {"request_period": F.lit(period), "request_interval": F.lit(interval), "load_timestamp": run_time(at)}
    )


def stamp_insert(df: DataFrame, inserted_at: datetime | Column | None = None) -> DataFrame:
    """Add `Inserted_At`: the given run time, or the current time when omitted."""
    return df.withColumn("Inserted_At", run_time(inserted_at))


def curate_prices(raw: DataFrame, inserted_at: datetime | Column | None = None) -> DataFrame:
    """The clean daily bar of each symbol and date, from overlapping raw loads.

    Symbol and Ticker are the raw ticker unchanged (null is one key); prices
    are not rounded; a broken newer bar falls back to an older good one,
    because bars are cleaned before one per key is kept.
    """
    return stamp_insert(keep_latest(clean_bars(raw)), inserted_at).select(*CURATED_COLUMNS)
