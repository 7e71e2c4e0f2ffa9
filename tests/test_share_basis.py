"""Split adjustment and the reports built on it, on small made-up histories."""

from datetime import date, datetime

import pytest

from barforge.operators import analytics, history

BARS = (
    "Symbol string, Date date, Open double, High double, Low double, Close double,"
    " Adj_Close double, Volume double, Load_Timestamp timestamp"
)


def bar(symbol, day, price, load=None, volume=100.0):
    return (symbol, day, *[price] * 5, volume, load)


def test_only_bars_loaded_before_a_split_are_rescaled(spark):
    day = date(2026, 1, 5)
    loads = [None, datetime(2026, 1, 6), datetime(2026, 1, 8), datetime(2026, 1, 20)]
    rows = [bar("AAA", date(2026, 1, 5 + k), 60.0, load) for k, load in enumerate(loads)]
    rows += [bar(None, day, 60.0), bar("BBB", day, float("nan"))]
    events = spark.createDataFrame(
        [("AAA", datetime(2026, 1, 7), 2.0), ("AAA", datetime(2026, 1, 10), 3.0)],
        "Symbol string, previous_load timestamp, split_ratio double",
    )
    out = history.split_adjusted(spark.createDataFrame(rows, BARS), events).collect()
    found = {(r["Symbol"], r["Date"].day): (r["factor"], r["Close"], r["Volume"]) for r in out}
    assert len(out) == len(rows)
    assert found["AAA", 5] == found["AAA", 6] == (6.0, 10.0, 600.0)
    assert found["AAA", 7] == (3.0, 20.0, 300.0)
    assert found["AAA", 8] == found[None, 5] == (1.0, 60.0, 100.0)
    assert found["BBB", 5][1] != found["BBB", 5][1]


def test_dashboard_compares_with_the_last_bars_a_month_and_a_year_before(spark):
    days = [date(2025, 3, 31), date(2026, 2, 27), date(2026, 3, 2), date(2026, 3, 30), date(2026, 3, 31)]
    rows = [bar("AAA", d, 10.0 * (k + 1), volume=float(k)) for k, d in enumerate(days)]
    rows += [bar("AAA", date(2026, 4, 1), 999.0), bar("AAA", date(2026, 3, 29), float("inf"))]
    symbols = spark.createDataFrame([("AAA",), ("ZZZ",)], "symbol string")
    out = analytics.symbol_dashboard(symbols, spark.createDataFrame(rows, BARS), date(2026, 3, 31))
    found = {r["symbol"]: r.asDict() for r in out.collect()}
    a = found["AAA"]
    assert (a["price_date"], a["close"], a["high_1y"], a["low_1y"]) == (days[-1], 50.0, 50.0, 20.0)
    assert [a[c] for c in ("change_1d", "change_1mo", "change_1y")] == pytest.approx([0.25, 1.5, 4.0])
    assert a["avg_volume_20"] == 2.0
    assert set(found["ZZZ"].values()) == {"ZZZ", None}


def test_momentum_holds_last_years_strongest_symbols(spark):
    prices = {"UP": (10, 30, 33), "FLAT": (10, 10, 9), "GONE": (10, 20, None), "NEW": (None, 5, 50)}
    days = [date(2025, 1, 31), date(2026, 1, 30), date(2026, 2, 27)]
    rows = [bar(s, d, float(p)) for s, own in prices.items() for d, p in zip(days, own) if p]
    rows.append(bar("UP", date(2026, 1, 2), 1.0))
    (row,) = analytics.momentum_backtest(spark.createDataFrame(rows, BARS), parts=3).collect()
    assert (row["month_start"], row["n_candidates"], row["n_held"]) == (date(2026, 2, 1), 3, 1)
    assert row["strategy_ret"] == pytest.approx(0.1) and row["market_ret"] == pytest.approx(0, abs=1e-12)
    assert row["strategy_growth"] == pytest.approx(1.1)
