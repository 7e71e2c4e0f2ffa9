"""Analytics over curated bars: returns, rolling statistics, roll-ups and rankings.

Curated bars are unique per (Symbol, Date), so a window partitioned by Symbol
holds at most one row per calendar day of that symbol's history: its size is
bounded by the calendar, whatever the number of loads or the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.arith import ieee_divide, safe_divide
from barforge.functions.compare import is_finite, issue_codes
from barforge.functions.dates import (
    DEFAULT_HOLIDAYS,
    as_date,
    is_trading_day,
    parse_period,
    period_start,
    trading_days_between,
)
from barforge.operators.curate import first_by


def _by_symbol() -> Window:
    return Window.partitionBy("Symbol").orderBy("Date")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close and adjusted returns against each symbol's previous bar.

    Null for the first bar, a null operand or a zero divisor; NaN and
    infinite results are kept.
    """
    prev_close = F.lag("Close").over(_by_symbol())
    prev_adj = F.lag("Adj_Close").over(_by_symbol())
    return bars.select(
        "Symbol", "Date",
        F.lag("Date").over(_by_symbol()).alias("prev_date"),
        (safe_divide(F.col("Close"), prev_close) - 1).alias("ret"),
        (safe_divide(F.col("Adj_Close"), prev_adj) - 1).alias("adj_ret"),
    )


def _rolling_mean(c: str, n: int) -> Column:
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    usable = F.count(F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c)), 1)).over(w)
    return F.when(usable == n, F.avg(c).over(w))


def moving_averages(bars: DataFrame, windows: Sequence[int] = (20, 50)) -> DataFrame:
    """Simple moving averages of Adj_Close over the last n bars (not days).

    Null until n bars exist or when any Adj_Close in the window is null or NaN.
    """
    return bars.select(
        "Symbol", "Date", *[_rolling_mean("Adj_Close", n).alias(f"sma_{n}") for n in windows]
    )


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of adj_ret over this bar and the n - 1 before it.

    Null when fewer than n finite returns are in the window.
    """
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    finite = F.count(F.when(is_finite(F.col("adj_ret")), 1)).over(w)
    return returns.select(
        "Symbol", "Date",
        F.when(finite == n, F.stddev_samp("adj_ret").over(w)).alias(f"vol_{n}"),
    )


def rollup_bars(bars: DataFrame, period: str) -> DataFrame:
    """One OHLCV bar per symbol and calendar week (Monday start) or month.

    Open is the first bar's Open, Close and Adj_Close the last bar's, High the
    largest High, Low the smallest Low, Volume the sum. Partial aggregation
    runs before the shuffle.
    """
    if period == "week":
        start, name = F.date_trunc("week", "Date").cast("date"), "week_start"
    elif period == "month":
        start, name = F.trunc("Date", "month"), "month_start"
    else:
        raise ValueError("period must be 'week' or 'month'")
    return bars.groupBy("Symbol", start.alias(name)).agg(
        F.min_by("Open", "Date").alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        F.max_by("Close", "Date").alias("Close"),
        F.max_by("Adj_Close", "Date").alias("Adj_Close"),
        F.sum("Volume").alias("Volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def top_movers(returns: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the k symbols with the largest |ret| (ties by Symbol)."""
    kept = returns.where(F.col("Symbol").isNotNull() & is_finite(F.col("ret")))
    w = Window.partitionBy("Date").orderBy(F.abs("ret").desc(), F.col("Symbol").asc())
    return (
        kept.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Date", F.col("rank").cast("int").alias("rank"), "Symbol", "ret")
    )


def volume_leaders(bars: DataFrame, start: date | str, end: date | str, k: int = 20) -> DataFrame:
    """The k symbols with the highest mean daily Volume between start and end.

    Per-symbol means are aggregated in parallel; only the top k rows reach
    the final ranking (each task keeps its own top k first).
    """
    kept = bars.where(
        F.col("Symbol").isNotNull() & F.col("Date").between(as_date(start), as_date(end))
    )
    per_symbol = kept.groupBy("Symbol").agg(
        F.avg("Volume").alias("avg_volume"), F.count(F.lit(1)).alias("n_bars")
    )
    order = [F.col("avg_volume").desc(), F.col("Symbol").asc()]
    top = per_symbol.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Symbol", "avg_volume", "n_bars",
    )


def latest_bars(bars: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Each symbol's bar with the largest Date (on or before `as_of` if given)."""
    if as_of is not None:
        bars = bars.where(F.col("Date") <= as_date(as_of))
    return first_by(bars, ["Symbol"], [F.col("Date").desc()])


def as_of_close(symbols: DataFrame, bars: DataFrame, as_of: date | str) -> DataFrame:
    """Every listed symbol's last close on or before `as_of` (nulls if none)."""
    last = latest_bars(bars, as_of).select(
        F.col("Symbol").alias("symbol"), F.col("Date").alias("price_date"), "Close", "Adj_Close"
    )
    return symbols.join(last, "symbol", "left").select("symbol", "price_date", "Close", "Adj_Close")


def stale_symbols(symbols: DataFrame, bars: DataFrame, as_of: date | str, max_days: int = 4) -> DataFrame:
    """Listed symbols whose history stops more than `max_days` before `as_of`, or never starts."""
    last = (
        bars.where(F.col("Date") <= as_date(as_of))
        .groupBy(F.col("Symbol").alias("symbol"))
        .agg(F.max("Date").alias("last_date"))
    )
    out = symbols.join(last, "symbol", "left").select(
        "symbol", "last_date",
        F.datediff(as_date(as_of), F.col("last_date")).cast("int").alias("days_stale"),
    )
    return out.where(F.col("last_date").isNull() | (F.col("days_stale") > max_days))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of Adj_Close per symbol, with its dates.

    One ordered pass per symbol keeps the running peak (largest Adj_Close so
    far, earliest date on ties); the deepest drawdown is then a plain
    aggregate, taking the earliest trough on ties.
    """
    kept = bars.where(
        F.col("Symbol").isNotNull() & is_finite(F.col("Adj_Close")) & (F.col("Adj_Close") > 0)
    )
    run = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("Adj_Close").alias("v"), (-F.unix_date("Date")).alias("d"))).over(run)
    with_peak = kept.select("Symbol", "Date", "Adj_Close", peak.alias("peak"))
    dd = with_peak.select(
        "Symbol", "Date",
        (F.col("Adj_Close") / F.col("peak.v") - 1).alias("dd"),
        F.date_from_unix_date(-F.col("peak.d")).alias("peak_date"),
    )
    worst = dd.groupBy("Symbol").agg(
        F.min(F.struct("dd", "Date", "peak_date")).alias("w")
    )
    return worst.select(
        "Symbol",
        F.col("w.dd").alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.Date").alias("trough_date"),
    )


def adjusted_ohlc(bars: DataFrame) -> DataFrame:
    """Open, High and Low scaled by Adj_Close / Close, on the adjusted close's basis."""
    valid = (
        F.col("Adj_Close").isNotNull() & ~F.isnan("Adj_Close")
        & is_finite(F.col("Close")) & (F.col("Close") != 0)
    )
    factor = F.col("Adj_Close") / F.col("Close")
    return bars.select(
        "Symbol", "Date",
        *[F.when(valid, F.col(c) * factor).alias(f"adj_{c.lower()}") for c in ("Open", "High", "Low")],
        F.when(valid, F.col("Adj_Close")).alias("adj_close"),
    )


def adjustment_events(bars: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Dividend adjustment steps: where Adj_Close / Close changes between bars."""
    kept = bars.where(
        is_finite(F.col("Close")) & is_finite(F.col("Adj_Close")) & (F.col("Close") != 0)
    ).select("Symbol", "Date", (F.col("Adj_Close") / F.col("Close")).alias("ratio"))
    prev = kept.select(
        "Symbol", "Date",
        F.lag("Date").over(_by_symbol()).alias("prev_date"),
        ieee_divide(F.lag("ratio").over(_by_symbol()), F.col("ratio")).alias("factor"),
    )
    return prev.where(F.col("prev_date").isNotNull() & (F.abs(F.col("factor") - 1) > tolerance)).select(
        "Symbol", F.col("Date").alias("ex_date"), "prev_date", "factor"
    )


def ohlc_sanity(bars: DataFrame) -> DataFrame:
    """Curated bars with implausible values, each with its sorted issue codes."""
    o, h, lo, c, a, v = (F.col(x) for x in ("Open", "High", "Low", "Close", "Adj_Close", "Volume"))
    inf = F.lit(float("inf"))
    prices = [o, h, lo, c]
    checks = [
        ("high_below_low", h < lo),
        ("open_outside", (o > h) | (o < lo)),
        ("close_outside", (c > h) | (c < lo)),
        ("non_positive", reduce(or_, [p <= 0 for p in prices])),
        ("infinite", reduce(or_, [F.abs(p) == inf for p in prices] + [F.abs(a) == inf])),
        ("zero_volume", v == 0),
        ("negative_volume", v < 0),
        ("null_adj", a.isNull() | F.isnan(a)),
    ]
    return (
        bars.select("Symbol", "Date", issue_codes(checks).alias("issues"))
        .where(F.size("issues") > 0)
    )


def symbol_coverage(bars: DataFrame, holidays=DEFAULT_HOLIDAYS) -> DataFrame:
    """Span of each symbol's history and the trading days inside it without a bar.

    Trading days are counted in closed form from the span's ends, so no
    calendar table is generated.
    """
    per = bars.groupBy("Symbol").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(is_trading_day(F.col("Date"), holidays), 1)).alias("trading_bars"),
    )
    expected = trading_days_between(F.col("first_date"), F.col("last_date"), holidays)
    return per.select(
        "Symbol", "first_date", "last_date", "n_bars",
        expected.alias("expected_days"),
        (expected - F.col("trading_bars")).alias("missing_days"),
    )


def trading_day_gaps(bars: DataFrame, holidays=DEFAULT_HOLIDAYS) -> DataFrame:
    """Runs of consecutive missing trading days inside each symbol's history.

    Gaps are measured between neighbouring bars; neighbouring gaps separated
    only by bars on non-trading days are one run, so they are merged by a
    running count of trading-day bars.
    """
    seq = bars.select(
        "Symbol", "Date",
        F.lag("Date").over(_by_symbol()).alias("prev"),
        F.sum(F.when(is_trading_day(F.col("Date"), holidays), 1).otherwise(0))
        .over(_by_symbol().rowsBetween(Window.unboundedPreceding, -1)).alias("run"),
    ).where(F.col("prev").isNotNull())
    between = F.sequence(F.date_add("prev", 1), F.date_sub("Date", 1))
    gap = seq.where(F.datediff("Date", "prev") > 1).select(
        "Symbol", F.coalesce("run", F.lit(0)).alias("run"),
        F.filter(between, lambda x: is_trading_day(x, holidays)).alias("days"),
    ).where(F.size("days") > 0)
    gap = gap.select(
        "Symbol", "run", F.array_min("days").alias("gs"), F.array_max("days").alias("ge"),
        F.size("days").alias("n"),
    )
    return gap.groupBy("Symbol", "run").agg(
        F.min("gs").alias("gap_start"), F.max("ge").alias("gap_end"), F.sum("n").alias("missing_days")
    ).drop("run")


def market_correlation(returns: DataFrame, n: int = 60) -> DataFrame:
    """Rolling correlation of each symbol's adjusted return with the market's.

    The market return of a date is the equal-weight mean of the finite
    adjusted returns of all symbols on it (one grouped aggregate, one row
    per date, joined back on Date). corr_n is the Pearson correlation over
    this bar and the n - 1 before it, null unless all n returns are finite,
    or when either series is constant in the window.
    """
    kept = returns.where(F.col("Symbol").isNotNull()).select("Symbol", "Date", "adj_ret")
    finite = is_finite(F.col("adj_ret"))
    market = kept.where(finite).groupBy("Date").agg(F.avg("adj_ret").alias("market_ret"))
    joined = kept.join(market, "Date", "left")
    w = _by_symbol().rowsBetween(-(n - 1), 0)
    usable = F.count(F.when(finite & F.col("market_ret").isNotNull(), 1)).over(w)
    spread = F.stddev_samp("adj_ret").over(w) * F.stddev_samp("market_ret").over(w)
    corr = F.when((usable == n) & (spread > 0), F.corr("adj_ret", "market_ret").over(w))
    return joined.select("Symbol", "Date", "market_ret", corr.alias(f"corr_{n}"))


def gap_refetch_requests(gaps: DataFrame, as_of: date | str, periods: Sequence[str]) -> DataFrame:
    """Provider requests that would refill each run of missing trading days.

    For every gap the shortest of `periods` whose lookback from `as_of`
    reaches back past the gap's first day, or null when none does. Gaps are
    one small row each; no data is re-read.
    """
    ordered = sorted(periods, key=lambda p: _period_days(parse_period(p)))
    day = as_date(as_of)
    choice = F.lit(None).cast("string")
    for p in reversed(ordered):
        choice = F.when(period_start(day, p) < F.col("gap_start"), F.lit(p)).otherwise(choice)
    return gaps.select("Symbol", "gap_start", "gap_end", "missing_days", choice.alias("request_period"))


def _period_days(parsed: tuple[int, str]) -> int:
    n, unit = parsed
    return n * {"y": 366, "mo": 31, "d": 1}[unit]


def symbol_dashboard(symbols: DataFrame, bars: DataFrame, as_of: date | str) -> DataFrame:
    """Every listed symbol's latest price, recent changes, one-year range and usual volume.

    Bars count up to `as_of` if their Close is finite and above 0. Changes are
    against the bar before the latest one, and against the last bar a calendar
    month and a year earlier. A symbol without bars has nulls.
    """
    usable = bars.where((F.col("Date") <= as_date(as_of)) & (F.col("Close") > 0) & (F.col("Close") < float("inf")))
    latest_first = Window.partitionBy("Symbol").orderBy(F.desc("Date"))
    ranked = usable.select(
        "Symbol", "Date", "Close", "Volume",
        F.row_number().over(latest_first).alias("n"),
        F.first("Date").over(latest_first).alias("price_date"),
    )
    month_before, year_before = (F.add_months("price_date", -months) for months in (1, 12))

    def last_close(when):
        return F.max_by("Close", F.when(when, F.col("Date")))

    in_year = F.when(F.col("Date") > year_before, F.col("Close"))
    numbers = ranked.groupBy(F.col("Symbol").alias("symbol")).agg(
        F.max("Date").alias("price_date"),
        F.max_by("Close", "Date").alias("close"),
        *[
            (F.max_by("Close", "Date") / last_close(when) - 1).alias(name)
            for name, when in (
                ("change_1d", F.col("n") == 2),
                ("change_1mo", F.col("Date") <= month_before),
                ("change_1y", F.col("Date") <= year_before),
            )
        ],
        F.max(in_year).alias("high_1y"),
        F.min(in_year).alias("low_1y"),
        F.avg(F.when(F.col("n") <= 20, F.col("Volume"))).alias("avg_volume_20"),
    )
    return symbols.join(numbers, "symbol", "left")


def momentum_backtest(bars: DataFrame, parts: int = 10) -> DataFrame:
    """Monthly returns of holding the past year's strongest symbols, against holding all.

    A symbol's price in a month is its last Adj_Close there. For each month,
    symbols with a price in the month before and twelve months before that are
    ranked by the ratio of the two, and the first of `parts` equal parts is held.
    A symbol without a price in the month returns 0. Rows per month are one per
    symbol, and growth runs over months, so no window grows with the bars.
    """
    usable = bars.where(F.col("Symbol").isNotNull() & (F.col("Adj_Close") > 0) & (F.col("Adj_Close") < float("inf")))
    prices = usable.groupBy("Symbol", F.trunc("Date", "month").alias("month")).agg(
        F.max_by("Adj_Close", "Date").alias("price")
    )
    by_month = Window.partitionBy("Symbol").orderBy(F.year("month") * 12 + F.month("month"))

    def price_after(months: int):
        return F.max("price").over(by_month.rangeBetween(months, months))

    candidates = prices.select(
        "Symbol",
        F.add_months("month", 1).alias("month_start"),
        (F.col("price") / price_after(-12)).alias("signal"),
        F.coalesce(price_after(1) / F.col("price") - 1, F.lit(0.0)).alias("ret"),
    ).where(F.col("signal").isNotNull())
    month = Window.partitionBy("month_start")
    held = F.expr(f"(n_candidates + {parts - 1}) div {parts}")
    monthly = (
        candidates.join(prices.select(F.col("month").alias("month_start")).distinct(), "month_start", "left_semi")
        .withColumn("place", F.row_number().over(month.orderBy(F.desc("signal"), "Symbol")))
        .withColumn("n_candidates", F.count(F.lit(1)).over(month))
        .groupBy("month_start", "n_candidates", held.alias("n_held"))
        .agg(
            F.avg(F.when(F.col("place") <= held, F.col("ret"))).alias("strategy_ret"),
            F.avg("ret").alias("market_ret"),
        )
    )
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "*",
        F.product(1 + F.col("strategy_ret")).over(so_far).alias("strategy_growth"),
        F.product(1 + F.col("market_ret")).over(so_far).alias("market_growth"),
    )
