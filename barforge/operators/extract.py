"""Extraction: the symbol list, provider answers, and the payloads that land.

The provider is any DataFrame of flat bars with the provider table's columns
(`barforge.schemas.PROVIDER_SCHEMA`); a live provider is wrapped by
`barforge.sources.provider` into such a frame, one task per group of
symbols.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import as_date, parse_period, period_start, run_time
from barforge.functions.payload import bar_struct, encode_bars, error_envelope, sorted_bars
from barforge.operators.curate import first_by
from barforge.schemas import (
    BAR_COLUMNS,
    DAILY_INTERVAL,
    DEFAULT_PERIOD,
    NO_DATA_MESSAGE,
    VALUE_COLUMNS,
    WIDE_FIELDS,
)


def active_symbols(universe: DataFrame) -> DataFrame:
    """Distinct symbol values of active universe rows, unchanged, as column `symbol`."""
    return universe.where(F.col("is_active")).select("symbol").distinct()


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise ValueError when `df` has no row (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"no {what}")
    return df


def normalized_symbol(c: Column) -> Column:
    """Symbol with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalize_universe(universe: DataFrame) -> DataFrame:
    """One row per cleaned symbol: entries mapping to it, any active, first added."""
    sym = normalized_symbol(F.col("symbol"))
    return (
        universe.select(sym.alias("symbol"), "is_active", "added_at")
        .where(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.bool_or("is_active").alias("is_active"),
            F.min("added_at").alias("first_added"),
        )
    )


def select_symbols(bars: DataFrame, symbols: DataFrame, key: str = "ticker") -> DataFrame:
    """Bars whose `key` equals a listed symbol exactly; a symbol listed twice adds nothing.

    A left semi join: each bar appears as often as before. Spark sizes the
    symbol side at run time and broadcasts it only when it is small.
    """
    return bars.join(symbols, bars[key] == symbols["symbol"], "left_semi")


def in_lookback(d: Column, as_of: date | str, period: str, include_as_of: bool = True) -> Column:
    """`as_of - period < d <= as_of` (or `< as_of`), the period on the calendar."""
    end = as_date(as_of)
    upper = d <= end if include_as_of else d < end
    return (d > period_start(end, period)) & upper


def lookback_window(bars: DataFrame, as_of: date | str, period: str) -> DataFrame:
    """Stored rows dated within the trailing period that ends on `as_of`."""
    return bars.where(in_lookback(F.col("Date"), as_of, period))


def latest_fetch_first() -> list[Column]:
    """Order that puts the most recent provider answer for a bar first."""
    return (
        [F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc_nulls_last()]
        + [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
    )


def provider_answer(
    provider: DataFrame, symbols: DataFrame, as_of: date | str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Each listed symbol's bars before `as_of` in the period, one per date.

    Per date the row of the latest fetch wins, then the highest fetch_id.
    The date filter is pushed to the provider scan.
    """
    window = provider.where(in_lookback(F.col("Date"), as_of, period, include_as_of=False))
    listed = select_symbols(window, symbols)
    return first_by(listed, ["ticker", "Date"], latest_fetch_first()).select(*BAR_COLUMNS)


def fetch_history(
    provider: DataFrame,
    symbols: DataFrame,
    as_of: date | str,
    period: str = DEFAULT_PERIOD,
    interval: str = DAILY_INTERVAL,
) -> DataFrame:
    """Daily bars of every listed symbol for the trailing period before `as_of`."""
    if interval != DAILY_INTERVAL:
        raise ValueError(f"only daily bars are supported, not interval {interval!r}")
    parse_period(period)
    require_rows(symbols, "symbols to fetch")
    return provider_answer(provider, symbols, as_of, period)


def no_data_error(symbol: Column) -> Column:
    return F.concat(F.lit(NO_DATA_MESSAGE), symbol)


def error_envelopes(
    provider: DataFrame, symbols: DataFrame, as_of: date | str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Per listed symbol: distinct bar dates answered, and the envelope if none."""
    window = provider.where(in_lookback(F.col("Date"), as_of, period, include_as_of=False))
    counts = window.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count_distinct("Date").alias("n_bars")
    )
    out = symbols.join(counts, "symbol", "left").select(
        F.col("symbol").alias("ticker"), F.coalesce("n_bars", F.lit(0)).alias("n_bars")
    )
    err = F.when(F.col("n_bars") == 0, no_data_error(F.col("ticker")))
    return out.select("ticker", "n_bars", err.alias("error")).withColumn(
        "payload", F.when(F.col("error").isNotNull(), error_envelope(F.col("error")))
    )


def source_availability(
    provider: DataFrame, symbols: DataFrame, as_of: date | str, period: str = "1d"
) -> DataFrame:
    """Per listed symbol: provider rows dated in the period ending on `as_of`."""
    window = provider.where(in_lookback(F.col("Date"), as_of, period))
    counts = window.groupBy(F.col("ticker").alias("symbol")).agg(F.count(F.lit(1)).alias("n_bars"))
    out = symbols.join(counts, "symbol", "left").select(
        F.col("symbol").alias("ticker"), F.coalesce("n_bars", F.lit(0)).alias("n_bars")
    )
    return out.withColumn("is_available", F.col("n_bars") > 0)


def pack_payloads(bars: DataFrame, keys: list[str]) -> DataFrame:
    """One JSON array of bars per key group, ordered by date, with its bar count.

    A group is one provider answer (a fetch, or a symbol-year), so its size
    is bounded by the answer, not by the table.
    """
    return bars.groupBy(*keys).agg(
        encode_bars(sorted_bars(F.collect_list(bar_struct(F.col("Date"))))).alias("data"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def encode_fetches(provider: DataFrame) -> DataFrame:
    """Each provider fetch as the JSON payload text that lands in the raw table.

    Repeated rows are kept in the payload. They are counted per fetch first,
    with map-side partial aggregation, so copies cross the shuffle as one row
    with a count and are expanded again only inside the payload.
    """
    bar = bar_struct(F.col("Date")).alias("bar")
    counted = provider.groupBy("fetch_id", "ticker", bar).agg(F.count(F.lit(1)).alias("n"))
    packed = counted.groupBy("fetch_id").agg(
        F.min("ticker").alias("ticker"),
        F.collect_list(F.struct("bar", "n")).alias("bars"),
        F.sum("n").alias("n_bars"),
    )
    expanded = F.flatten(F.transform("bars", lambda x: F.array_repeat(x["bar"], x["n"].cast("int"))))
    return packed.select(
        "fetch_id", "ticker", encode_bars(sorted_bars(expanded)).alias("data"), F.col("n_bars").cast("long")
    )


def latest_provider_bars(provider: DataFrame) -> DataFrame:
    """One provider row per (ticker, Date): latest fetch, then highest fetch_id."""
    return first_by(provider, ["ticker", "Date"], latest_fetch_first())


def pack_by_year(provider: DataFrame) -> DataFrame:
    """Each ticker's latest bars packed into one payload per calendar year."""
    latest = latest_provider_bars(provider).withColumn("year", F.year("Date"))
    return pack_payloads(latest, ["ticker", "year"]).select("ticker", "year", "data", "n_bars")


def land_payloads(
    symbols: DataFrame, bars: DataFrame, load_ts, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """One raw row per symbol: its bars as a JSON array, or the no-data envelope."""
    packed = pack_payloads(bars.withColumnRenamed("ticker", "symbol"), ["symbol"])
    joined = symbols.join(packed, "symbol", "left")
    data = F.coalesce(F.col("data"), error_envelope(no_data_error(F.col("symbol"))))
    return joined.select(
        data.alias("data"),
        F.col("symbol").alias("ticker"),
        F.lit(period).alias("request_period"),
        F.lit(DAILY_INTERVAL).alias("request_interval"),
        run_time(load_ts).alias("load_timestamp"),
    )


def wide_columns(columns: list[str]) -> list[tuple[str, str, str]]:
    """(column, field, symbol) for every `<field>_<symbol>` column of a wide frame."""
    out = []
    for c in columns:
        for f in sorted(WIDE_FIELDS, key=len, reverse=True):
            if c.startswith(f + "_") and len(c) > len(f) + 1:
                out.append((c, f, c[len(f) + 1:]))
                break
    return out


def flatten_wide(wide: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One bar row per Date and symbol of a wide provider frame.

    The column layout is read from the schema; each row is unpivoted with one
    generator, so there is no shuffle. A (Date, symbol) whose six values are
    all null gives no row unless `keep_empty`.
    """
    by_symbol: dict[str, dict[str, str]] = {}
    for col, field, symbol in wide_columns(wide.columns):
        by_symbol.setdefault(symbol, {})[field] = col
    types = {"Volume": "bigint"}
    structs = []
    for symbol, fields in by_symbol.items():
        values = [
            (F.col(f"`{fields[f]}`") if f in fields else F.lit(None)).cast(types.get(f, "double")).alias(f)
            for f in ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]
        ]
        structs.append(F.struct(F.lit(symbol).alias("ticker"), *values))
    flat = wide.select("Date", F.inline(F.array(*structs))).select(*BAR_COLUMNS)
    if keep_empty:
        return flat
    any_value = F.lit(False)
    for c in VALUE_COLUMNS:
        any_value = any_value | F.col(c).isNotNull()
    return flat.where(any_value)


def land_wide_frame(wide: DataFrame, load_ts, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Raw rows, one per symbol named in the wide frame's columns."""
    flat = flatten_wide(wide, keep_empty=True)
    has_value = F.lit(False)
    for c in VALUE_COLUMNS:
        has_value = has_value | F.col(c).isNotNull()
    packed = flat.groupBy("ticker").agg(
        F.collect_list(F.when(has_value, bar_struct(F.col("Date")))).alias("bars")
    )
    data = F.when(F.size("bars") > 0, encode_bars(sorted_bars(F.col("bars")))).otherwise(
        error_envelope(no_data_error(F.col("ticker")))
    )
    return packed.select(
        data.alias("data"), "ticker",
        F.lit(period).alias("request_period"),
        F.lit(DAILY_INTERVAL).alias("request_interval"),
        run_time(load_ts).alias("load_timestamp"),
    )
