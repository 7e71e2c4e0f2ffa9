"""The closed-form trading-day count against a day-by-day count."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from barforge.functions.dates import is_trading_day, trading_days_between

HOLIDAYS = {(1, 1), (7, 4), (12, 25)}


def brute_force(start: date, end: date) -> int:
    n, d = 0, start
    while d <= end:
        if d.weekday() < 5 and (d.month, d.day) not in HOLIDAYS:
            n += 1
        d += timedelta(days=1)
    return n


def test_trading_days_between_matches_counting(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(2000):
        start = date(2014, 1, 1) + timedelta(days=rng.randrange(0, 4500))
        end = start + timedelta(days=rng.choice([0, 1, 2, 3, 6, 7, 8, 13, 30, rng.randrange(0, 900)]))
        pairs.append((start, end))
    pairs += [(date(2021, 12, 24), date(2022, 1, 3)), (date(2023, 7, 1), date(2023, 7, 5)), (date(2020, 2, 29), date(2020, 3, 1))]
    df = spark.createDataFrame(pairs, "s date, e date").select(
        "s", "e", trading_days_between(F.col("s"), F.col("e")).alias("n"), is_trading_day(F.col("s")).alias("t")
    )
    for r in df.collect():
        assert r["n"] == brute_force(r["s"], r["e"]), (r["s"], r["e"], r["n"])
        assert r["t"] == (r["s"].weekday() < 5 and (r["s"].month, r["s"].day) not in HOLIDAYS)


def test_weekend_bar_does_not_break_a_gap(spark):
    from barforge.operators import analytics

    # Made-up bars: Thursday, a stray Saturday, then Wednesday; New Year's Day is a holiday.
    days = ["2024-01-04", "2024-01-06", "2024-01-10", "2023-12-29", "2024-01-02"]
    bars = spark.createDataFrame([("AAA", d) for d in days], "Symbol string, Date string").withColumn(
        "Date", F.to_date("Date")
    )
    gaps = sorted((r["gap_start"].isoformat(), r["gap_end"].isoformat(), r["missing_days"])
                  for r in analytics.trading_day_gaps(bars).collect())
    assert gaps == [("2024-01-03", "2024-01-03", 1), ("2024-01-05", "2024-01-09", 3)]
    cov = analytics.symbol_coverage(bars).first()
    assert (cov["n_bars"], cov["expected_days"], cov["missing_days"]) == (5, 8, 4)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf01):
    from barforge.plans import analytics, reports

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    before = rows(reports.loads_per_day(spark, sf01)), rows(analytics.weekly_bars(spark, sf01))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = rows(reports.loads_per_day(spark, sf01)), rows(analytics.weekly_bars(spark, sf01))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
