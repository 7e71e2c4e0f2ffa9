"""Landing provider answers and the daily load from them, also as separate processes."""

import json
import math
import os
import subprocess
import sys
from datetime import date, datetime

import pytest

from barforge.operators.answers import land_answers
from barforge.plans import answers as jobs
from barforge.sources.tables import read_raw, read_table

FIELDS = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
SCHEMA = (
    "answer_id long, ticker string, request_period string, request_interval string, error string, fields array<string>, "
    "bars array<struct<Date date, Open double, High double, Low double, Close double, Adj_Close double, Volume double>>"
)


def bar(volume=10.0, close=1.5, day=2):
    return (date(2024, 1, day), 1.0, 2.0, 0.5, close, 1.25, volume)


def expected(row):
    """The payload by the rules, in plain Python."""
    present = [b for b in row["bars"] or [] if b is not None]
    missing = [f for f in FIELDS if f not in (row["fields"] or [])]
    if row["error"] is not None:
        return {"error": row["error"]}
    if not present:
        return {"error": "No data returned for " + row["ticker"]}
    if missing:
        return missing
    return [
        {f: (b[f.replace(" ", "_")].isoformat() if f == "Date" and b["Date"] else b[f.replace(" ", "_")]) for f in FIELDS}
        for b in present
    ]


def same(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(same(a[k], b[k]) for k in a)
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def check(answers, landed):
    landed = {row["answer_id"]: row for row in landed.collect()}
    rows = answers.collect()
    assert len(rows) == len(landed)
    for row in rows:
        got, want = json.loads(landed[row["answer_id"]]["data"]), expected(row)
        if isinstance(want, list) and want and isinstance(want[0], str):
            assert list(got) == ["error"] and all(f in got["error"] for f in want)
        else:
            assert same(got, want), (got, want)
        if isinstance(got, list):
            whole = [b["Volume"] for b in got if b["Volume"] is not None and abs(b["Volume"]) < 2**63 and b["Volume"] % 1 == 0]
            assert all(isinstance(v, int) for v in whole)


def test_every_kind_of_answer(spark):
    nan, infinite = float("nan"), float("inf")
    made_up = [
        ([bar(), None, bar(10.5), bar()], FIELDS, None),
        ([bar(nan, infinite), bar(None, None), bar(3e9, -infinite), bar(0.0), bar(1e300)], [*FIELDS[::-1], "Dividends"], None),
        ([bar()], FIELDS[:-1], None),
        ([bar()], ["Date", "open", "Adj_Close"], None),
        ([bar()], None, None),
        ([], FIELDS, None),
        ([None], FIELDS, None),
        (None, None, 'it\'s "broken"\n\\ Zürich  '),
        (None, None, ""),
        ([bar()], FIELDS, "late failure"),
    ]
    rows = [(i, f"T'{i}", "1d", "1d", error, fields, bars) for i, (bars, fields, error) in enumerate(made_up)]
    answers = spark.createDataFrame(rows, SCHEMA)
    landed = land_answers(answers, datetime(2024, 1, 3))
    check(answers, landed)
    # Changing one answer changes no other row.
    changed = spark.createDataFrame([rows[0][:4] + ("down", None, None), *rows[1:]], SCHEMA)
    before, after = ({tuple(r) for r in frame.collect()} for frame in (landed, land_answers(changed, datetime(2024, 1, 3))))
    assert {r[0] for r in before ^ after} == {0}


def test_stored_answers(spark, odd, tmp_path, caplog):
    raw = str(tmp_path / "raw")
    landed = jobs.land_provider_answers(spark, odd, raw)
    check(read_table(spark, odd, "provider_answers"), landed)
    assert read_raw(spark, raw).count() == landed.count()
    assert landed.select("load_timestamp").distinct().count() == 1
    failed = landed.where("data like '{%'").count()
    assert failed and len([r for r in caplog.records if r.message.startswith("no bars landed for")]) == failed
    with pytest.raises(ValueError):
        jobs.append_answers(read_table(spark, odd, "provider_answers").limit(0), raw)
    assert read_raw(spark, raw).count() == landed.count()


def command(*arguments):
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    options = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    env = os.environ | {"PYTHONPATH": package, "PYSPARK_SUBMIT_ARGS": options}
    return subprocess.run([sys.executable, "-m", "barforge", *arguments], env=env, capture_output=True, timeout=300).returncode


def test_days_as_separate_processes(spark, tmp_path):
    raw, target = str(tmp_path / "raw"), str(tmp_path / "target")
    days = {
        "first": [(1, "AAA", "1d", "1d", None, FIELDS, [bar(close=1.0), bar(close=1.0, day=3)]), (2, "BBB", "1d", "1d", None, FIELDS, [bar()])],
        "second": [(3, "AAA", "1d", "1d", None, FIELDS, [bar(close=2.0)]), (4, "BBB", "1d", "1d", "down", None, None)],
        "none": [],
    }
    status = []
    for day, rows in days.items():
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / day))
        status.append(command("daily_answers_load", str(tmp_path / day), raw, target))
    assert status[:2] == [0, 0] and status[2] != 0
    rows = [(r["Symbol"], r["Date"].day, r["Close"]) for r in spark.read.parquet(target).orderBy("Inserted_At", "Symbol", "Date").collect()]
    assert rows == [("AAA", 2, 1.0), ("AAA", 3, 1.0), ("BBB", 2, 1.5), ("AAA", 2, 2.0), ("AAA", 3, 1.0), ("BBB", 2, 1.5)]
    assert spark.read.parquet(target).where("Load_Timestamp > Inserted_At").count() == 0
    assert read_raw(spark, raw).count() == 4
