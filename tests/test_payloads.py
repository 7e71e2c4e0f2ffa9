"""Payload parsing, cleaning and one-per-key rules on small hand-made loads.

All tickers, prices and error texts below are made up for the tests.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from barforge.operators import audit, curate
from barforge.schemas import RAW_SCHEMA

T1 = datetime(2025, 10, 1, tzinfo=timezone.utc)
T2 = datetime(2025, 10, 2, tzinfo=timezone.utc)
GOOD = '{"Date":"2024-01-02","Open":10.0,"High":12.5,"Low":9.5,"Close":11.0,"Adj Close":10.5,"Volume":1200}'


def bar(date="2024-01-02", open_=10.0, close=11.0, adj=10.5, volume=1200, extra=""):
    return (
        f'{{"Date":"{date}","Open":{open_},"High":12.5,"Low":9.5,"Close":{close},'
        f'"Adj Close":{adj},"Volume":{volume}{extra}}}'
    )


def raw(spark, rows):
    full = [(d, t, "10y", i, ts) for d, t, i, ts in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def curated_count(spark, data):
    return curate.curate_prices(raw(spark, [(data, "AAA", "1d", T1)])).count()


@pytest.mark.parametrize(
    "data,expected",
    [
        (f"[{GOOD}]", 1),
        (GOOD, 1),
        ('{"error":"No data returned for AAA"}', 0),
        ("[]", 0),
        (None, 0),
        ("null", 0),
        ("", 0),
        ("oops", 0),
        (f"[{GOOD}", 0),
        (f"[null, {GOOD}]", 1),
        (f"[1, {GOOD}]", 0),
        (bar(close="NaN"), 0),
        (bar(close='"NaN"'), 0),
        (bar(close="Infinity"), 1),
        (bar(close='"1.5"'), 0),
        (bar(volume="7.0"), 0),
        (bar(volume="NaN"), 0),
        (GOOD.lower(), 0),
        (bar(open_=5, volume=3000000000, extra=',"Note":"x"'), 1),
        (f"[{GOOD}] trailing", 0),
        (f"\n\t [{GOOD}]\r\n\n", 1),
        ("[\n  " + GOOD.replace(",", ",\n    ") + "\n]\n", 1),
        (f"[{GOOD}}}", 0),
        (f"{GOOD} ]", 0),
        ("<html><body>busy</body></html>", 0),
    ],
)
def test_payload_edge_cases(spark, data, expected):
    assert curated_count(spark, data) == expected


@pytest.mark.parametrize("date", ["2024-02-30", "2024-1-5", "01/05/2024", "2024-01-05 00:00:00", "n/a", ""])
def test_invalid_dates_are_dropped(spark, date):
    assert curated_count(spark, bar(date=date)) == 0


def test_later_load_wins_and_broken_later_bar_falls_back(spark):
    rows = [
        (f"[{bar(close=11.0)}, {bar(date='2024-01-03', close=20.0)}]", "AAA", "1d", T1),
        (f"[{bar(close=12.0)}, {bar(date='2024-01-03', close='NaN')}]", "AAA", "1d", T2),
    ]
    out = {r["Date"].isoformat(): r for r in curate.curate_prices(raw(spark, rows)).collect()}
    assert out["2024-01-02"]["Close"] == 12.0
    assert out["2024-01-02"]["Load_Timestamp"] == T2.replace(tzinfo=None)
    assert out["2024-01-03"]["Close"] == 20.0


def test_ties_within_one_load_take_the_higher_open(spark):
    rows = [(f"[{bar(open_=10.0)}, {bar(open_=11.0)}]", "AAA", "1d", T1)]
    out = curate.curate_prices(raw(spark, rows)).collect()
    assert len(out) == 1 and out[0]["Open"] == 11.0


def test_null_load_time_is_oldest(spark):
    rows = [(f"[{bar(close=1.0)}]", "AAA", "1d", None), (f"[{bar(close=2.0)}]", "AAA", "1d", T1)]
    assert curate.curate_prices(raw(spark, rows)).first()["Close"] == 2.0


def test_null_ticker_is_one_key_and_tickers_stay_unchanged(spark):
    rows = [
        (f"[{bar()}]", None, "1d", T1), (f"[{bar()}]", None, "1d", T2),
        (f"[{bar()}]", "BRK-B", "1d", T1), (f"[{bar()}]", "O'X", "1d", T1),
        (f"[{bar()}]", " brk-b", "1d", T1),
    ]
    out = curate.curate_prices(raw(spark, rows)).collect()
    assert sorted([r["Symbol"] or "" for r in out]) == ["", " brk-b", "BRK-B", "O'X"]
    assert all(r["Symbol"] == r["Ticker"] for r in out)


def test_only_daily_loads_are_curated(spark):
    rows = [(f"[{bar()}]", "AAA", "1wk", T1), (f"[{bar()}]", "BBB", None, T1)]
    assert curate.curate_prices(raw(spark, rows)).count() == 0


def test_infinite_negative_and_inverted_prices_pass(spark):
    rows = [(f"[{bar(open_='-1.0', close='Infinity')}]", "AAA", "1d", T1)]
    r = curate.curate_prices(raw(spark, rows)).first()
    assert r["Open"] == -1.0 and r["Close"] == float("inf")


def test_explode_keeps_positions_and_null_elements(spark):
    rows = [(f"[null, {GOOD}]", "AAA", "1d", T1), ('{"error":"x"}', "BBB", "1d", T1)]
    out = curate.explode_payloads(raw(spark, rows)).orderBy("ticker", "position").collect()
    assert [(r["ticker"], r["position"], r["Open"]) for r in out] == [
        ("AAA", 0, None), ("AAA", 1, 10.0), ("BBB", 0, None)
    ]


def test_quarantine_plus_clean_is_everything(spark):
    rows = [(f"[null, {GOOD}, {bar(date='bad')}, {bar(close='null')}, {bar(open_='NaN')}]", "AAA", "1d", T1),
            (f"[{GOOD}]", "BBB", "5d", T1)]
    bars = curate.explode_payloads(raw(spark, rows)).withColumn("reason", curate.rejection_reason())
    reasons = sorted((r["reason"] or "clean") for r in bars.collect())
    assert reasons == ["clean", "date", "date", "interval", "missing", "nan"]


@pytest.mark.parametrize(
    "data,kind,n,err,rejected",
    [
        ("[1, 2]", "array", 2, None, None),
        ('{"error": "HTTP 429"}', "object", None, "HTTP 429", None),
        ("null", "null", None, None, None),
        ('"text"', "string", None, None, None),
        ("NaN", "number", None, None, None),
        ("-Infinity", "number", None, None, None),
        ("true", "boolean", None, None, None),
        ("[1] x", None, None, None, "invalid_json"),
        ("12 x", None, None, None, "invalid_json"),
        ("   ", None, None, None, "empty"),
        (None, None, None, None, "null"),
        (f"[{GOOD}", None, None, None, "invalid_json"),
    ],
)
def test_json_kinds_and_rejects(spark, data, kind, n, err, rejected):
    df = raw(spark, [(data, "AAA", "1d", T1)])
    v = audit.raw_json_validity(df).first()
    assert (v["kind"], v["n_elements"], v["error"]) == (kind, n, err)
    s = audit.split_rejects(df).first()
    assert s["reason"] == rejected and s["rejected"] == (rejected is not None)


def test_payload_status_categories(spark):
    rows = [
        (f"[{GOOD}]", "AAA", "1d", T1), (GOOD, "AAA", "1d", T1),
        ('{"error":"old"}', "AAA", "1d", T1), ('{"error":"new"}', "AAA", "1d", T2),
        ('{"error":"a"}', "AAA", "1d", T2), ("[]", "AAA", "1d", T1), ("null", "AAA", "1d", T1),
        ("junk", "AAA", "1d", T1), (None, "AAA", "1d", T1), ("[null]", "AAA", "1d", T1),
    ]
    r = audit.payload_status(raw(spark, rows)).first()
    assert (r["loads"], r["ok_loads"], r["error_loads"], r["empty_loads"], r["broken_loads"]) == (10, 2, 3, 2, 3)
    assert r["last_error"] == "a"


def test_loads_per_day_counts(spark):
    rows = [(f"[{GOOD}, {GOOD}]", "AAA", "1d", T1), ('{"error":"x"}', "BBB", "1d", T1),
            ("[]", None, "1d", T1), (f"[{GOOD}]", "AAA", "1d", None)]
    out = {r["load_date"]: r for r in audit.loads_per_day(raw(spark, rows)).collect()}
    day = out[T1.date()]
    assert (day["loads"], day["tickers"], day["bars"], day["envelopes"], day["unusable"]) == (3, 2, 3, 1, 1)
    assert out[None]["loads"] == 1


def test_validate_raw_flags_every_copy(spark):
    rows = [(f"[{GOOD}]", " aaa", "1d", T1), (f"[{GOOD}]", " aaa", "1d", T1),
            (f"[{GOOD}]", None, "1h", None)]
    df = spark.createDataFrame(
        [(d, t, p, i, ts) for (d, t, i, ts), p in zip(rows, ["10y", "10y", "2y"])], RAW_SCHEMA
    )
    out = sorted(tuple(r["issues"]) for r in audit.validate_raw(df).collect())
    assert out == [
        ("bad_interval", "bad_period", "null_load_timestamp", "null_ticker"),
        ("repeated_row", "unclean_ticker"),
        ("repeated_row", "unclean_ticker"),
    ]


def test_stream_alerts_kinds(spark):
    rows = [('{"error":"boom"}', "AAA", "1d", T1), ("[]", "BBB", "1d", T1), (f"[{GOOD}]", "CCC", "1d", T1)]
    out = sorted((r["ticker"], r["kind"], r["message"]) for r in audit.stream_alerts(raw(spark, rows)).collect())
    assert out == [("AAA", "error", "boom"), ("BBB", "unusable", None)]


def test_date_text_and_json_number_types(spark):
    df = curate.explode_payloads(raw(spark, [(bar(date="2024-01-05", volume="1e3"), "AAA", "1d", T1)]))
    r = df.select("date_text", "Date", "Volume").first()
    assert r["date_text"] == "2024-01-05" and r["Date"].isoformat() == "2024-01-05" and r["Volume"] is None
    assert df.where(F.col("Open").isNotNull()).count() == 1


def test_variant_view_and_lineage_helpers(spark, tmp_path):
    df = audit.with_variant(raw(spark, [(f"[{GOOD}]", "AAA", "1d", T1), ("oops", "BBB", "1d", T1)]))
    got = {r["ticker"]: r["c"] for r in df.select("ticker", F.try_variant_get("payload", "$[0].Close", "double").alias("c")).collect()}
    assert got == {"AAA": 11.0, "BBB": None}
    df.write.parquet(str(tmp_path / "v"))
    assert spark.read.parquet(str(tmp_path / "v")).schema["payload"].dataType.typeName() == "variant"
    stamped = curate.stamp_load(spark.createDataFrame([("x",)], "data string"), "10y", at=T1).first()
    assert (stamped["request_period"], stamped["request_interval"]) == ("10y", "1d")


def test_unordered_dedup_keeps_one_row_per_key(spark):
    rows = [(f"[{bar(open_=10.0)}, {bar(open_=11.0)}]", "AAA", "1d", T1)]
    bars = curate.clean_bars(raw(spark, rows))
    assert curate.dedup_bars(bars, order_by=None).count() == 1


def test_zero_closes_do_not_fail_division(spark):
    from barforge.operators import analytics

    # Made-up bars: a zero close, a zero adjusted close and a NaN adjusted close.
    bars = spark.createDataFrame(
        [
            ("AAA", "2024-01-02", 1.0, 2.0, 0.5, 0.0, 1.0, 10),
            ("AAA", "2024-01-03", 1.0, 2.0, 0.5, 1.0, 0.0, 10),
            ("AAA", "2024-01-04", 1.0, 2.0, 0.5, 2.0, float("nan"), 10),
            ("AAA", "2024-01-05", 1.0, 2.0, 0.5, 2.0, 1.0, 10),
        ],
        "Symbol string, Date string, Open double, High double, Low double, Close double, Adj_Close double, Volume long",
    ).withColumn("Date", F.to_date("Date"))
    adj = {r["Date"].day: r for r in analytics.adjusted_ohlc(bars).collect()}
    assert adj[2]["adj_open"] is None and adj[3]["adj_open"] == 0.0 and adj[4]["adj_close"] is None
    ret = {r["Date"].day: r for r in analytics.daily_returns(bars).collect()}
    assert ret[3]["ret"] is None and ret[4]["adj_ret"] is None and ret[5]["ret"] == 0.0
    events = analytics.adjustment_events(bars).collect()
    assert [(r["ex_date"].day, r["factor"]) for r in events] == [(5, 0.0)]


def test_conform_raw_matches_names_and_fills_missing(spark):
    from barforge.sources.tables import conform_raw

    df = spark.createDataFrame([("[]", "AAA", 1)], "DATA string, Ticker string, extra int")
    out = conform_raw(df)
    assert out.columns == ["data", "ticker", "request_period", "request_interval", "load_timestamp"]
    r = out.first()
    assert (r["data"], r["ticker"], r["request_period"], r["load_timestamp"]) == ("[]", "AAA", None, None)


def test_split_rejects_raises_on_an_empty_batch(spark, tmp_path):
    from barforge.plans import reports

    spark.createDataFrame([], RAW_SCHEMA).write.parquet(str(tmp_path / "raw_loads.parquet"))
    with pytest.raises(ValueError):
        reports.split_rejects(spark, str(tmp_path))


def test_status_of_payloads_with_repeated_keys(spark):
    texts = {
        '{"error": "a", "error": "b"}': "error", '{"error": null}': "error", '{"Close": NaN, "Close": 2}': "ok",
        '[{"Close": 1, "Close": 2}]': "ok", '[1, {"a": NaN}]': "ok", '["{x", 1]': "broken", "[[{}]]": "broken",
        "[]": "empty", " null ": "empty", "[] []": "broken", '{"a": 1': "broken", "7": "broken", None: "broken", " ": "broken",
    }
    raw = spark.createDataFrame([(t, str(t), "10y", "1d", None) for t in texts], RAW_SCHEMA)
    found = {}
    for row in audit.payload_status(raw).collect():
        found[row["ticker"]] = next(k for k in ("ok", "error", "empty", "broken") if row[f"{k}_loads"])
        if row["ticker"].startswith('{"error": "a"'):
            assert row["last_error"] == "b"
    assert found == {str(t): kind for t, kind in texts.items()}
