"""Laws and brute-force checks for the jobs that have no SQL statement."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from barforge.functions.payload import parse_bars
from barforge.operators import audit, curate, extract, history, sketches
from barforge.plans import curation, extraction, loads, reports
from barforge.schemas import CURATED_SCHEMA, PROVIDER_SCHEMA
from barforge.sources import store
from barforge.sources.scratch import new_folder
from barforge.sources.tables import read_raw, read_table, table_path
from barforge.streaming import jobs as streams

VALUES = ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows_of(df, cols):
    return Counter(tuple(_key(r[c]) for c in cols) for r in df.collect())


def decoded(df, group_cols):
    bars = df.select(*group_cols, F.inline(parse_bars(F.col("data"))))
    return bars.select(
        *group_cols, F.to_date("Date").alias("Date"), "Open", "High", "Low", "Close",
        F.col("`Adj Close`").alias("Adj_Close"), "Volume",
    )


def test_encode_payloads_round_trip(spark, sf01):
    provider = read_table(spark, sf01, "provider_bars")
    encoded = extraction.encode_payloads(spark, sf01)
    cols = ["fetch_id", "Date", *VALUES]
    assert rows_of(decoded(encoded, ["fetch_id"]), cols) == rows_of(provider, cols)
    sizes = provider.groupBy("fetch_id").count()
    assert encoded.join(sizes, "fetch_id").where(F.col("count") != F.col("n_bars")).count() == 0


def test_pack_by_year_returns_latest_bars_once(spark, sf01):
    packed = extraction.pack_payloads_by_year(spark, sf01)
    latest = extract.latest_provider_bars(read_table(spark, sf01, "provider_bars"))
    cols = ["ticker", "Date", *VALUES]
    assert rows_of(decoded(packed, ["ticker"]), cols) == rows_of(latest, cols)


def test_land_wide_frame_matches_flatten(spark, sf01):
    landed = loads.land_wide_frame(spark, sf01)
    flat = extraction.flatten_wide_frame(spark, sf01)
    cols = ["ticker", "Date", *VALUES]
    got = decoded(landed.where(F.col("data").startswith("[")), ["ticker"])
    assert rows_of(got, cols) == rows_of(flat, cols)
    assert landed.count() == len(extract.wide_columns(read_table(spark, sf01, "wide_frames").columns)) // 6


def test_flatten_wide_symbols_keep_underscores(spark, sf01):
    symbols = {r["ticker"] for r in extraction.flatten_wide_frame(spark, sf01).select("ticker").distinct().collect()}
    assert "ZQK_B" in symbols


def test_incremental_load_second_run_adds_nothing(spark, sf01):
    target = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(target)
    raw_path = table_path(sf01, "raw_loads")
    first = loads.incremental_load(spark, raw_path, target)
    n = first.count()
    assert n > 0
    assert first.select("Symbol", "Date").distinct().count() == n
    assert loads.incremental_load(spark, raw_path, target).count() == 0
    assert spark.read.parquet(target).count() == spark.read.parquet(table_path(sf01, "price_history")).count() + n


def test_resume_writes_only_the_missing_rows(spark, sf01):
    raw_path = table_path(sf01, "raw_loads")
    full_target = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(full_target)
    everything = loads.incremental_load(spark, raw_path, full_target)
    part_target = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(part_target)
    done = everything.where(F.col("Date") < "2026-01-01")
    done.write.mode("append").parquet(part_target)
    resumed = loads.incremental_load(spark, raw_path, part_target)
    key = ["Symbol", "Date"]
    assert rows_of(resumed.unionByName(done), key + VALUES) == rows_of(everything, key + VALUES)
    assert loads.incremental_load(spark, raw_path, part_target).count() == 0


def test_replay_appends_each_key_once_in_day_order(spark, sf01):
    target = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(target)
    from datetime import date

    out = loads.replay_daily_runs(spark, table_path(sf01, "raw_loads"), target, date(2026, 3, 30), date(2026, 4, 20))
    n = out.count()
    assert out.select("Symbol", "Date").distinct().count() == n
    # Brute force: run the insert-only load day by day and compare.
    target2 = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(target2)
    raw = read_raw(spark, table_path(sf01, "raw_loads"))
    expected = Counter()
    d = date(2026, 3, 30)
    from datetime import datetime, timedelta, timezone

    while d <= date(2026, 4, 20):
        cutoff = datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=1)
        visible = raw.where(F.col("load_timestamp") < F.lit(cutoff))
        cur = curate.curate_prices(visible, datetime(d.year, d.month, d.day, 23, tzinfo=timezone.utc))
        held = spark.read.schema(CURATED_SCHEMA).parquet(target2)
        fresh = store.materialize(loads.new_keys(cur, held), "brute")
        fresh.write.mode("append").parquet(target2)
        expected.update(rows_of(fresh, ["Symbol", "Date", *VALUES, "Inserted_At"]))
        d += timedelta(days=1)
    assert rows_of(out, ["Symbol", "Date", *VALUES, "Inserted_At"]) == expected


def test_upsert_and_repair_give_one_row_per_key(spark, sf01):
    for job in ("upsert", "repair"):
        target = new_folder(spark, "t")
        spark.read.parquet(table_path(sf01, "price_history")).write.parquet(target)
        if job == "upsert":
            out = loads.upsert_latest_bars(spark, table_path(sf01, "raw_loads"), target)
        else:
            out = loads.repair_target_duplicates(spark, target)
            again = loads.repair_target_duplicates(spark, target)
            assert rows_of(again, ["Symbol", "Date", *VALUES]) == rows_of(out, ["Symbol", "Date", *VALUES])
        assert out.count() == out.select("Symbol", "Date").distinct().count()


def test_rebuild_is_split_by_year(spark, sf01):
    folder = new_folder(spark, "rebuild")
    out = loads.rebuild_curated_table(spark, sf01, folder)
    assert out.count() == curation.curate_prices(spark, sf01).count()
    one = spark.read.parquet(folder).where("year = 2025")
    assert one.count() == out.where(F.year("Date") == 2025).count()
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().executedPlan().toString()


def test_append_raw_partitioned_doubles_on_second_append(spark, sf01):
    folder = new_folder(spark, "raw")
    first = reports_count = loads.append_raw_partitioned(spark, sf01, folder).count()
    loads.append_raw_partitioned(spark, sf01, folder)
    assert store.read_raw_partitioned(spark, folder).count() == 2 * first
    assert reports_count == read_raw(spark, table_path(sf01, "raw_loads")).count()


def test_load_audit_totals_agree_with_the_jobs(spark, sf01):
    audit_rows = reports.load_audit(spark, sf01)
    totals = audit.audit_totals(audit_rows).first()
    assert totals["curated_rows"] == curation.curate_prices(spark, sf01).count()
    assert totals["parsed_bars"] == curation.explode_raw_bars(spark, sf01).count()
    raw_count = read_raw(spark, table_path(sf01, "raw_loads")).count()
    assert totals["raw_rows"] == raw_count
    clean = curate.clean_bars(read_raw(spark, table_path(sf01, "raw_loads"))).count()
    assert totals["clean_bars"] == clean


def test_heavy_tickers_within_bounds(spark, odd):
    raw = read_table(spark, odd, "raw_loads")
    exact = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).alias("b")
    ).collect()
    n = sum(r["n"] for r in exact)
    total_bytes = sum(r["b"] for r in exact)
    share = 0.05
    # A tiny epsilon forces the counter summary to drop tickers on this small table.
    est = {r["ticker"]: r for r in sketches.heavy_tickers(raw.repartition(3), share, 0.02).collect()}
    for r in exact:
        if r["n"] >= share * n:
            assert r["ticker"] in est
        if r["n"] < share * n / 2:
            assert r["ticker"] not in est
        if r["ticker"] in est:
            assert abs(est[r["ticker"]]["est_rows"] - r["n"]) <= 0.02 * n
            assert abs(est[r["ticker"]]["est_bytes"] - r["b"]) <= 0.02 * total_bytes


def test_approx_distinct_dates_within_bounds(spark, sf01):
    clean = curate.clean_bars(read_raw(spark, table_path(sf01, "raw_loads")))
    exact = {r["Symbol"]: r["n"] for r in clean.groupBy("Symbol").agg(F.count_distinct("Date").alias("n")).collect()}
    est = {r["Symbol"]: r["est_dates"] for r in reports.approx_distinct_bar_dates(spark, sf01).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= max(2, 0.25 * exact[s]) for s in exact)


def test_volume_quantiles_are_present_values_near_the_rank(spark, sf01):
    bars = curation.curate_prices(spark, sf01)
    by_symbol = {}
    for r in bars.select("Symbol", "Volume").collect():
        by_symbol.setdefault(r["Symbol"], []).append(r["Volume"])
    for r in reports.approx_volume_quantiles(spark, sf01).collect():
        vols = sorted(by_symbol[r["Symbol"]])
        n = len(vols)
        assert r["n_bars"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vols) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_reproducible_across_partitionings(spark, sf01):
    bars = curation.curate_prices(spark, sf01)
    a = sketches.sample_per_symbol(bars.repartition(3), 0.05, 7)
    b = sketches.sample_per_symbol(bars.repartition(11), 0.05, 7)
    assert rows_of(a, ["Symbol", "Date"]) == rows_of(b, ["Symbol", "Date"])
    n = bars.count()
    k = a.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1


def test_version_history_intervals_chain(spark, sf01):
    v = reports.bar_version_history(spark, sf01)
    assert v.where(F.col("is_current")).count() == v.select("Symbol", "Date").distinct().count()
    starts = v.alias("a").join(
        v.alias("b"),
        (F.col("a.Symbol").eqNullSafe(F.col("b.Symbol"))) & (F.col("a.Date") == F.col("b.Date"))
        & (F.col("b.version") == F.col("a.version") + 1),
    )
    assert starts.where(F.col("a.valid_to") != F.col("b.valid_from")).count() == 0


def test_provider_vs_raw_statuses(spark, sf01):
    d = reports.provider_vs_raw_diff(spark, sf01)
    assert {r["status"] for r in d.select("status").distinct().collect()} <= {"only_provider", "only_raw", "differs"}
    assert d.where((F.col("status") == "differs") & (F.size("diff_columns") == 0)).count() == 0


def test_extract_and_land_one_row_per_symbol(spark, sf01):
    landed = loads.extract_and_land(spark, sf01)
    symbols = extract.active_symbols(read_table(spark, sf01, "symbol_universe"))
    assert landed.count() == symbols.count()
    answer = extraction.fetch_history(spark, sf01)
    cols = ["ticker", "Date", *VALUES]
    assert rows_of(decoded(landed.where(F.col("data").startswith("[")), ["ticker"]), cols) == rows_of(answer, cols)


def test_streams_agree_with_batch_jobs(spark, sf01):
    raw_dir = new_folder(spark, "rawdir")
    read_raw(spark, table_path(sf01, "raw_loads")).repartition(4).write.parquet(raw_dir)
    ck = new_folder(spark, "ck")
    audit_stream = streams.stream_load_audit(spark, raw_dir, new_folder(spark, "s"), ck)
    batch = reports.load_audit(spark, sf01)
    cols = ["ticker", "raw_rows", "parsed_bars", "clean_bars", "envelopes"]
    assert rows_of(audit_stream, cols) == rows_of(batch, cols)
    latest = streams.stream_latest_bar(spark, raw_dir, new_folder(spark, "s"), new_folder(spark, "ck"))
    cols = ["Symbol", "Date", *VALUES, "Load_Timestamp"]
    from barforge.plans import analytics

    assert rows_of(latest, cols) == rows_of(analytics.latest_bar_per_symbol(spark, sf01), cols)


def test_incremental_stream_restart_writes_nothing_twice(spark, sf01):
    raw_dir = new_folder(spark, "rawdir")
    read_raw(spark, table_path(sf01, "raw_loads")).repartition(4).write.parquet(raw_dir)
    target = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(target)
    ck, appended = new_folder(spark, "ck"), new_folder(spark, "a")
    first = streams.incremental_load_stream(spark, raw_dir, target, ck, appended).count()
    again = streams.incremental_load_stream(spark, raw_dir, target, ck, appended)
    assert again.count() == first
    assert again.select("Symbol", "Date").distinct().count() == first
    batch_target = new_folder(spark, "t")
    spark.read.parquet(table_path(sf01, "price_history")).write.parquet(batch_target)
    expected = loads.incremental_load(spark, table_path(sf01, "raw_loads"), batch_target)
    assert rows_of(again, ["Symbol", "Date"]) == rows_of(expected, ["Symbol", "Date"])


def test_stream_landing_equals_batch_encoding(spark, sf01):
    src = new_folder(spark, "prov")
    spark.read.schema(PROVIDER_SCHEMA).parquet(table_path(sf01, "provider_bars")).repartition(4, "Date").write.parquet(src)
    paths = (new_folder(spark, "l"), new_folder(spark, "b"), new_folder(spark, "ck"))
    landed = streams.stream_land_provider_bars(spark, src, *paths, max_files=1)
    assert landed.count() == landed.select("fetch_id").distinct().count()
    again = streams.stream_land_provider_bars(spark, src, *paths, max_files=1)
    assert again.count() == landed.count()
    cols = ["fetch_id", "Date", *VALUES]
    assert rows_of(decoded(landed, ["fetch_id"]), cols) == rows_of(read_table(spark, sf01, "provider_bars"), cols)


def test_select_symbols_rejects_an_empty_list(spark, sf01):
    import pytest

    empty = read_table(spark, sf01, "symbol_universe").where("false")
    with pytest.raises(ValueError):
        extract.fetch_history(read_table(spark, sf01, "provider_bars"), extract.active_symbols(empty), "2026-09-30")
    with pytest.raises(ValueError):
        extract.fetch_history(read_table(spark, sf01, "provider_bars"), extract.active_symbols(read_table(spark, sf01, "symbol_universe")), "2026-09-30", interval="1wk")


def test_dedup_provider_is_one_row_per_key(spark, sf01):
    d = history.dedup_provider(read_table(spark, sf01, "provider_bars"))
    assert d.count() == d.select("ticker", "Date").distinct().count()
    assert os.path.isdir(sf01)


def test_encoded_payloads_use_bare_non_numbers(spark):
    import json as pyjson

    rows = [(1, "AAA", "2024-01-02", float("nan"), 1.0, 1.0, float("inf"), None, 5)]
    df = spark.createDataFrame(
        rows, "fetch_id long, ticker string, Date string, Open double, High double, Low double, Close double, Adj_Close double, Volume long"
    ).withColumn("Date", F.to_date("Date"))
    text = extract.encode_fetches(df).first()["data"]
    assert '"NaN"' not in text and "NaN" in text and "Infinity" in text
    bar = pyjson.loads(text)[0]
    assert math.isnan(bar["Open"]) and bar["Close"] == float("inf") and bar["Adj Close"] is None


def test_watermarked_curation_equals_the_batch_if_no_load_is_late(spark, sf01):
    raw_dir = new_folder(spark, "rawdir")
    raw = read_raw(spark, table_path(sf01, "raw_loads")).where("load_timestamp is not null")
    raw.repartition(4).write.parquet(raw_dir)
    out = streams.stream_watermarked_curation(
        spark, raw_dir, new_folder(spark, "t"), new_folder(spark, "ck"), lateness="4000 days", max_files=2
    )
    cols = ["Symbol", "Date", *VALUES, "Load_Timestamp"]
    expected = rows_of(curate.keep_latest(curate.clean_bars(raw)), cols)
    assert expected and rows_of(out, cols) == expected


def test_half_written_batch_log_loses_no_bar(spark, sf01):
    raw_dir, target, log = (new_folder(spark, n) for n in ("rawdir", "t", "log"))
    raw = read_raw(spark, table_path(sf01, "raw_loads"))
    raw.write.parquet(raw_dir)
    bars = curate.keep_latest(curate.clean_bars(raw)).withColumn("Inserted_At", F.current_timestamp())
    bars = bars.select(*CURATED_SCHEMA.names)
    bars.limit(0).write.parquet(target)
    bars.where("hash(Date) % 2 = 0").write.parquet(f"{log}/batch_id=0")
    logged = streams.incremental_load_stream(spark, raw_dir, target, new_folder(spark, "ck"), log)
    expected = rows_of(bars, ["Symbol", "Date", *VALUES])
    assert rows_of(logged, ["Symbol", "Date", *VALUES]) == expected
    assert rows_of(spark.read.parquet(target), ["Symbol", "Date", *VALUES]) == expected


def test_stream_restarts_do_not_count_twice(spark, sf01):
    raw_dir = new_folder(spark, "rawdir")
    raw = read_raw(spark, table_path(sf01, "raw_loads"))
    raw.repartition(3).write.parquet(raw_dir)
    audit_paths = (new_folder(spark, "s"), new_folder(spark, "ck"))
    alert_paths = (new_folder(spark, "a"), new_folder(spark, "ck"))
    latest_paths = (new_folder(spark, "s"), new_folder(spark, "ck"))
    first_audit = rows_of(streams.stream_load_audit(spark, raw_dir, *audit_paths), ["ticker", "raw_rows", "clean_bars"])
    first_alerts = streams.stream_error_alerts(spark, raw_dir, *alert_paths).count()
    first_latest = rows_of(streams.stream_latest_bar(spark, raw_dir, *latest_paths), ["Symbol", "Date", "Close"])
    # New raw rows land: a second copy of the table. The restarted streams read only them.
    raw.write.mode("append").parquet(raw_dir)
    audit = rows_of(streams.stream_load_audit(spark, raw_dir, *audit_paths), ["ticker", "raw_rows", "clean_bars"])
    doubled = Counter({(t, 2 * r, 2 * c): n for (t, r, c), n in first_audit.items()})
    assert audit == doubled
    assert streams.stream_error_alerts(spark, raw_dir, *alert_paths).count() == 2 * first_alerts
    assert rows_of(streams.stream_latest_bar(spark, raw_dir, *latest_paths), ["Symbol", "Date", "Close"]) == first_latest


def test_heavy_tickers_with_a_hot_ticker_and_reduced_counters(spark):
    import random

    # Made-up load rows: one ticker holds a third of them, 400 others share the rest.
    rng = random.Random(3)
    rows = [("HOT", "x" * rng.randrange(1, 50)) for _ in range(1000)]
    rows += [(f"T{rng.randrange(400)}", "y" * rng.randrange(1, 50)) for _ in range(2000)]
    rows.append((None, None))
    df = spark.createDataFrame(rows, "ticker string, data string").repartition(6)
    share, eps = 0.01, 0.005  # 200 counters per task, far fewer than the 401 tickers
    est = {r["ticker"]: r for r in sketches.heavy_tickers(df, share, eps).collect()}
    n = len(rows)
    total_bytes = sum(len(d) for _, d in rows if d)
    exact = Counter(t for t, _ in rows)
    exact_bytes = Counter()
    for t, d in rows:
        exact_bytes[t] += len(d) if d else 0
    assert "HOT" in est
    for t, c in exact.items():
        if c >= share * n:
            assert t in est
        if c < share * n / 2:
            assert t not in est
        if t in est:
            assert abs(est[t]["est_rows"] - c) <= eps * n
            assert abs(est[t]["est_bytes"] - exact_bytes[t]) <= eps * total_bytes
