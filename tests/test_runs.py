"""Runs against made-up providers and payloads: run times, failures, splits and gaps."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from barforge import cli
from barforge.functions.payload import is_one_value, parse_bars
from barforge.operators import analytics, audit, history
from barforge.plans import loads
from barforge.schemas import CURATED_SCHEMA, RAW_SCHEMA
from barforge.sources.provider import fetch_from, land_fetched
from barforge.sources.tables import read_raw
from pyspark.sql import functions as F

BAR = '{"Date":"2024-01-02","Open":1.0,"High":2.0,"Low":0.5,"Close":1.5,"Adj Close":1.5,"Volume":10}'
QUOTED_ONCE_MORE = '"' + "x" * 200_000 + '"'


@pytest.mark.parametrize(
    "data,valid,bars",
    [
        (f"[{BAR}]" + " " * 300, True, 1), (f"[{BAR}]" + "\n" * 300, True, 1), (BAR, True, 1), (f"[{BAR}] [{BAR}]", False, None),
        (f"{BAR}{BAR}", False, None), (f"{BAR},{BAR}", False, None), (f"[{BAR}] oops ]", False, None), (f"[{BAR}],[]", False, None),
        (f"[{BAR}".replace('"', "'") + "]", False, None), (QUOTED_ONCE_MORE, True, None), ('{"a":1,"a":2}', True, 1),
        ("[]", True, 0), ("null", True, None), ("NaN", True, None), ("", False, None), (f"[{BAR}, {BAR[:30]}", False, None),
        ("12", True, None), ('"a" "b"', False, None), (None, False, None),
    ],
)
def test_one_complete_value(spark, data, valid, bars):
    row = spark.createDataFrame([(data,)], "data string").select(is_one_value("data"), F.size(parse_bars("data"))).first()
    assert tuple(row) == (valid, bars)


def test_repeated_keys_are_valid(spark):
    raw = spark.createDataFrame([('{"a":1,"a":2}', "T", "1d", "1d", None), ('[{"a":1,"a":2}]', "U", "1d", "1d", None)], RAW_SCHEMA)
    assert audit.split_rejects(raw).where("rejected").count() == 0
    assert {r["ticker"]: (r["kind"], r["n_elements"]) for r in audit.raw_json_validity(raw).collect()} == {"T": ("object", None), "U": ("array", 1)}


def test_a_malformed_answer_costs_only_its_ticker(spark):
    def answers(symbol, period, interval):
        """A made-up provider, of which some answers are malformed."""
        frame = pd.DataFrame({
            "Date": [date(2024, 1, 2)], "Open": [1.0], "High": [2.0], "Low": [0.5], "Close": [1.5], "Adj_Close": [1.5], "Volume": [10.0],
        })
        if symbol == "LACKS":
            return frame.drop(columns="Close")
        return frame.assign(Volume=10.5) if symbol == "PARTS" else frame

    symbols = spark.createDataFrame([("FINE",), ("LACKS",), ("PARTS",)], "symbol string")
    landed = {r["ticker"]: r["data"] for r in land_fetched(symbols, fetch_from(symbols, answers, "1d", tasks=1), "1d", None).collect()}
    assert landed["FINE"].startswith("[") and landed["LACKS"].startswith('{"error"') and landed["PARTS"].startswith('{"error"')


def test_the_second_daily_run_wins(spark, tmp_path):
    universe = spark.createDataFrame([("AAA", True)], "symbol string, is_active boolean")
    day = date(2026, 3, 3)

    def bars(close):
        at = datetime(2026, 3, 3, 12)
        return spark.createDataFrame(
            [(1, "AAA", day - timedelta(1), 9.0 - close, 9.0, 1.0, close, close, 5, at)],
            "fetch_id long, ticker string, Date date, Open double, High double, Low double, Close double, Adj_Close double, Volume long, fetched_at timestamp",
        )

    raw, target = str(tmp_path / "raw"), str(tmp_path / "target")
    for close in (2.0, 3.0):
        loads.daily_elt_run(spark, universe, bars(close), raw, target, day, "AAA")
    rows = spark.read.schema(CURATED_SCHEMA).parquet(target).orderBy("Inserted_At").collect()
    assert [r["Close"] for r in rows] == [2.0, 3.0]
    assert read_raw(spark, raw).select("load_timestamp").distinct().count() == 2


def test_incremental_load_from_the_command_line(spark, tmp_path):
    raw, target = str(tmp_path / "raw"), str(tmp_path / "target")
    spark.createDataFrame([(f"[{BAR}]", "AAA", "1d", "1d", datetime(2024, 1, 3))], RAW_SCHEMA).write.parquet(raw)
    spark.createDataFrame([], CURATED_SCHEMA).write.parquet(target)
    cli.main(["incremental_load", raw, target])
    cli.main(["incremental_load", raw, target])
    assert [r["Close"] for r in spark.read.parquet(target).collect()] == [1.5]


def test_splits_and_zero_values(spark):
    first, second = datetime(2024, 2, 1), datetime(2024, 2, 2)
    rows = []
    for k, (before, after) in enumerate([((100.0, 10), (50.0, 20)), ((80.0, 30), (40.0, 60)), ((5.0, 7), (0.0, 7)), ((6.0, 0), (3.0, 9))]):
        for at, (close, volume) in ((first, before), (second, after)):
            rows.append(("AAA", date(2024, 1, 2 + k), close, close, close, close, close, volume, "AAA", at))
    schema = "Symbol string, Date date, Open double, High double, Low double, Close double, Adj_Close double, Volume long, Ticker string, Load_Timestamp timestamp"
    events = history.split_events(spark.createDataFrame(rows, schema)).collect()
    assert [(e["split_ratio"], e["restated_bars"]) for e in events] == [(2.0, 2)]


def test_gap_over_a_long_closure(spark):
    bars = spark.createDataFrame([("AAA", date(2024, 3, 1)), ("AAA", date(2024, 3, 18))], "Symbol string, Date date")
    closed = [(3, d) for d in range(2, 15)]
    gaps = analytics.trading_day_gaps(bars, closed).collect()
    assert [(g["gap_start"], g["gap_end"], g["missing_days"]) for g in gaps] == [(date(2024, 3, 15), date(2024, 3, 15), 1)]
    assert analytics.trading_day_gaps(bars, [(3, d) for d in range(2, 18)]).count() == 0


def test_scan_of_files_with_differing_columns(spark, tmp_path):
    raw = spark.createDataFrame([("[]", "A", "1d", "1d", None), ("[]", "B", "5d", "1d", None)], RAW_SCHEMA)
    raw.where("ticker = 'A'").withColumnRenamed("data", "DATA").write.parquet(str(tmp_path / "a"))
    raw.where("ticker = 'B'").withColumn("extra", F.lit(1)).drop("request_period").write.parquet(str(tmp_path / "b"))
    rows = {tuple(r) for r in read_raw(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).collect()}
    assert rows == {("[]", "A", "1d", "1d", None), ("[]", "B", None, "1d", None)}
