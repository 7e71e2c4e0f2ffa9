"""Jobs that write: landing raw rows and loading the curated target table.

Each job takes the paths of the tables it reads and writes. Rows that a job
returns are materialised before the target changes, so the returned frame
is what was written and does not change when the target does. Load and insert
times are the time of the run unless they are given.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from barforge.functions.compare import keys_match
from barforge.operators import audit as U
from barforge.operators import extract as X
from barforge.operators.curate import clean_bars, curate_prices, first_by, latest_first
from barforge.operators.history import repair_duplicates
from barforge.plans.defaults import RUN_DAY
from barforge.schemas import CURATED_COLUMNS, CURATED_KEY, CURATED_SCHEMA, DEFAULT_PERIOD, VALUE_COLUMNS
from barforge.sources import store
from barforge.sources.buckets import append_bucketed, bucketed_table
from barforge.sources.provider import fetch_from, land_fetched
from barforge.sources.scratch import new_folder
from barforge.sources.tables import read_raw, read_raw_table, read_table, spread_rows

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return spread_rows(read_raw(spark, path))


def new_keys(curated: DataFrame, target: DataFrame) -> DataFrame:
    """Curated bars whose (Symbol, Date) the target does not hold (null matches null).

    Only the two key columns of the target are read.
    """
    held = target.select(*CURATED_KEY)
    return curated.join(held, keys_match(curated, held, CURATED_KEY), "left_anti")


def new_keys_by_bucket(curated: DataFrame, target: DataFrame) -> DataFrame:
    """As `new_keys`, for a target in buckets of the key, which stays where it is.

    Buckets serve plain equality only, so bars without a symbol are looked up apart. The
    split reaches the scan of the raw table, so no payload is parsed twice.
    """
    held = target.select(*CURATED_KEY)
    named, unnamed = F.col("Symbol").isNotNull(), F.col("Symbol").isNull()
    by_key = curated.where(named).join(held.where(named), CURATED_KEY, "left_anti")
    by_date = curated.where(unnamed).join(held.where(unnamed).select("Date"), "Date", "left_anti")
    return by_key.unionByName(by_date)


def append_raw_partitioned(spark: SparkSession, root: str, raw_dir: str | None = None) -> DataFrame:
    """Append every raw row to a raw folder split by landing date; return the folder.

    The folder is a new one under the checkpoint root unless `raw_dir` is given.
    """
    raw_dir = raw_dir or new_folder(spark, "raw")
    store.append_raw_partitioned(read_raw_table(spark, root), raw_dir)
    return store.read_raw_partitioned(spark, raw_dir)


def curate_and_append(
    spark: SparkSession, raw_path: str, target_path: str, inserted_at: datetime | None = None
) -> DataFrame:
    """Read the raw table, log counts and a preview, curate, and append to the target.

    Existing target keys are not looked at, so repeated runs repeat bars.
    The curated count is observed during the write, so the plan runs once.
    Returns the whole target after the write.
    """
    raw = read_raw(spark, raw_path)
    log.info("raw rows read: %d", raw.count())
    for row in U.preview(raw, 5).collect():
        log.info("raw row: %s", row.asDict())
    counted = Observation("curated")
    curated = curate_prices(spread_rows(raw), inserted_at).observe(
        counted, F.count(F.lit(1)).alias("rows")
    )
    store.append(curated, target_path)
    log.info("curated rows appended: %d", counted.get["rows"])
    return spark.read.schema(CURATED_SCHEMA).parquet(target_path)


def incremental_load(
    spark: SparkSession, raw_path: str, target_path: str, inserted_at: datetime | None = None, buckets: int = 0
) -> DataFrame:
    """Append curated bars whose key the target lacks; return the appended rows.

    Insert-only: existing target rows are never changed, so a second run
    (or the resumption of an interrupted one) appends only what is missing. A
    target kept in that many `buckets` isn't shuffled to find the missing keys.
    """
    curated = curate_prices(_raw(spark, raw_path), inserted_at)
    if buckets:
        target = spark.table(bucketed_table(spark, target_path, buckets))
        fresh = store.materialize(new_keys_by_bucket(curated, target), "incremental")
        append_bucketed(fresh, target_path, buckets)
        return fresh
    target = spark.read.schema(CURATED_SCHEMA).parquet(target_path)
    fresh = store.materialize(new_keys(curated, target), "incremental")
    store.append(fresh, target_path)
    return fresh


def rebuild_curated_table(
    spark: SparkSession,
    root: str,
    target_path: str | None = None,
    inserted_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the target with a fresh curation of all raw history, split by year.

    Returns the target read back (a new folder under the checkpoint root
    unless `target_path` is given); a filter on `year` reads one folder.
    """
    target_path = target_path or new_folder(spark, "curated")
    curated = curate_prices(spread_rows(read_raw_table(spark, root)), inserted_at)
    curated.withColumn("year", F.year("Date")).write.mode("overwrite").partitionBy("year").parquet(
        target_path
    )
    return spark.read.parquet(target_path).select(*CURATED_COLUMNS)


def upsert_latest_bars(
    spark: SparkSession, raw_path: str, target_path: str, inserted_at: datetime | None = None
) -> DataFrame:
    """Merge fresh curated bars into the target, one row per key; replace the target.

    The latest load wins; on equal load times the fresh bar beats stored
    copies; among stored copies the latest insert, then the values decide.
    """
    target = spark.read.schema(CURATED_SCHEMA).parquet(target_path).withColumn("_fresh", F.lit(0))
    fresh = curate_prices(_raw(spark, raw_path), inserted_at).withColumn("_fresh", F.lit(1))
    order = latest_first([F.col("_fresh").desc(), F.col("Inserted_At").desc_nulls_last()])
    merged = first_by(target.unionByName(fresh), CURATED_KEY, order).select(*CURATED_COLUMNS)
    return store.replace(merged, target_path)


def repair_target_duplicates(spark: SparkSession, target_path: str) -> DataFrame:
    """Replace the target with one row per key, the most recently loaded copy."""
    target = spark.read.schema(CURATED_SCHEMA).parquet(target_path)
    return store.replace(repair_duplicates(target).select(*CURATED_COLUMNS), target_path)


def replay_daily_runs(
    spark: SparkSession, raw_path: str, target_path: str, start: date, end: date
) -> DataFrame:
    """Catch up the insert-only load for each day from start to end, in order.

    Day d sees the raw rows loaded before d + 1 (UTC) and appends the keys
    the target lacks, stamped d 23:00 UTC. A key is therefore appended on
    the first run day on which one of its clean bars is visible, with the
    latest bar visible that day. That is computed for all days in one pass;
    the per-day appends then write each day's rows in date order.
    """
    bars = clean_bars(_raw(spark, raw_path)).where(F.col("Load_Timestamp").isNotNull())
    # Copies of a bar cannot change which bar wins, so they are folded first.
    bars = bars.dropDuplicates([*CURATED_KEY, "Load_Timestamp", *VALUE_COLUMNS])
    bars = bars.withColumn("_seen", store.utc_day("Load_Timestamp"))
    target = spark.read.schema(CURATED_SCHEMA).parquet(target_path)
    bars = new_keys(bars, target)
    first_seen = F.min("_seen").over(Window.partitionBy(*CURATED_KEY))
    day = F.greatest(first_seen, F.lit(start))
    visible = bars.withColumn("run_day", day).where(
        (F.col("run_day") <= F.lit(end)) & (F.col("_seen") <= F.col("run_day"))
    )
    chosen = first_by(visible, CURATED_KEY, latest_first())
    # d at 23:00 UTC, independent of the session time zone.
    stamped = chosen.withColumn(
        "Inserted_At", F.timestamp_seconds(F.unix_date("run_day") * 86_400 + 23 * 3_600)
    )
    result = store.materialize(
        stamped.select(*CURATED_COLUMNS, F.col("run_day").cast("date")), "replay"
    )
    # The days that append something: at most one value per day of the range.
    days = sorted(r["run_day"] for r in result.select("run_day").distinct().collect())
    for d in days:
        store.append(result.where(F.col("run_day") == F.lit(d)).select(*CURATED_COLUMNS), target_path)
    return result


def _report_rejects(checked: DataFrame) -> None:
    """Keep payloads that could not be landed in a rejects table and log how many."""
    rejected = checked.where("rejected")
    if rejected.isEmpty():
        return
    spark = checked.sparkSession
    path = new_folder(spark, "rejected-payloads")
    rejected.write.parquet(path)
    count = spark.read.parquet(path).count()
    log.warning("skipped %d payloads that are not valid JSON; kept in %s", count, path)


def land_symbols(
    spark: SparkSession,
    universe: DataFrame,
    provider: DataFrame,
    raw_path: str,
    as_of: date,
    period: str = DEFAULT_PERIOD,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Fetch each listed symbol's bars and append one raw JSON row per symbol.

    Symbols without bars land the no-data envelope; payloads that could not
    be stored as JSON are logged and skipped. Returns the rows written.
    """
    symbols = X.require_rows(X.active_symbols(universe), "symbols to fetch")
    bars = X.provider_answer(provider, symbols, as_of, period)
    landed = X.land_payloads(symbols, bars, load_ts, period)
    checked = store.materialize(U.split_rejects(landed), "landed")
    _report_rejects(checked)
    good = checked.where(~F.col("rejected")).drop("rejected", "reason")
    store.append(good, raw_path)
    return good


def source_is_available(
    provider: DataFrame, probe_symbol: str, as_of: date, days: int = 5, period: str = DEFAULT_PERIOD
) -> bool:
    """True when the probe symbol's answer has a bar dated in the `days` days before `as_of`."""
    probe = X.provider_answer(
        provider, provider.sparkSession.createDataFrame([(probe_symbol,)], "symbol string"), as_of, period
    )
    recent = probe.where(F.col("Date") >= F.date_sub(F.lit(as_of), days))
    return not recent.isEmpty()


def daily_elt_run(
    spark: SparkSession,
    universe: DataFrame,
    provider: DataFrame,
    raw_path: str,
    target_path: str,
    as_of: date,
    probe_symbol: str,
    load_ts: datetime | None = None,
    inserted_at: datetime | None = None,
) -> DataFrame:
    """One scheduled run: probe, fetch and land, curate all raw history, append.

    When the probe symbol has no recent bar nothing is written and no rows
    are returned. Returns the appended curated rows.
    """
    if not source_is_available(provider, probe_symbol, as_of):
        log.warning("source unavailable for %s on %s; run skipped", probe_symbol, as_of)
        return spark.createDataFrame([], CURATED_SCHEMA)
    land_symbols(spark, universe, provider, raw_path, as_of, DEFAULT_PERIOD, load_ts)
    curated = store.materialize(curate_prices(_raw(spark, raw_path), inserted_at), "elt")
    store.append(curated, target_path)
    return curated


def extract_and_land(
    spark: SparkSession,
    root: str,
    raw_dir: str | None = None,
    as_of: date = RUN_DAY,
    period: str = DEFAULT_PERIOD,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Fetch the listed symbols from the provider table and land raw rows.

    Rows are appended to `raw_dir`, a new folder under the checkpoint root
    unless given; returns the rows written.
    """
    raw_dir = raw_dir or new_folder(spark, "raw")
    return land_symbols(
        spark, read_table(spark, root, "symbol_universe"), read_table(spark, root, "provider_bars"),
        raw_dir, as_of, period, load_ts,
    )


def land_wide_frame(
    spark: SparkSession, root: str, raw_dir: str | None = None, load_ts: datetime | None = None
) -> DataFrame:
    """Append a wide multi-symbol download to the raw table, one JSON payload per symbol.

    Rows are appended to `raw_dir`, a new folder under the checkpoint root
    unless given; returns the rows written.
    """
    raw_dir = raw_dir or new_folder(spark, "raw")
    landed = store.materialize(X.land_wide_frame(read_table(spark, root, "wide_frames"), load_ts), "wide")
    store.append(landed, raw_dir)
    return landed


def land_from_provider(
    spark: SparkSession,
    universe: DataFrame,
    fetch,
    raw_path: str,
    period: str = DEFAULT_PERIOD,
    load_ts: datetime | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch every listed symbol through a live provider function and land raw rows.

    `fetch(symbol, period, interval)` runs inside executor tasks (see
    `barforge.sources.provider`); a symbol that raised lands its error as an
    envelope, one with no bars the no-data envelope. The fetched bars are
    written once before packing, so a retried task does not call the
    provider again for rows already landed in this run. Returns the rows
    written.
    """
    symbols = X.require_rows(X.active_symbols(universe), "symbols to fetch")
    fetched = store.materialize(fetch_from(symbols, fetch, period, tasks=tasks), "fetched")
    landed = land_fetched(symbols, fetched, period, load_ts)
    checked = store.materialize(U.split_rejects(landed), "landed")
    _report_rejects(checked)
    good = checked.where(~F.col("rejected")).drop("rejected", "reason")
    store.append(good, raw_path)
    return good


def provider_is_available(spark: SparkSession, fetch, probe_symbol: str, as_of: date, days: int = 5) -> bool:
    """True when the provider answers the probe symbol with a bar in the `days` days before `as_of`.

    The call runs in one task; an exception counts as unavailable.
    """
    probe = spark.createDataFrame([(probe_symbol,)], "symbol string")
    bars = fetch_from(probe, fetch, "1mo", tasks=1).where(F.col("error").isNull())
    recent = bars.where((F.col("Date") >= F.date_sub(F.lit(as_of), days)) & (F.col("Date") < F.lit(as_of)))
    return not recent.isEmpty()


def daily_run_from_provider(
    spark: SparkSession,
    universe: DataFrame,
    fetch,
    raw_path: str,
    target_path: str,
    as_of: date,
    probe_symbol: str,
    load_ts: datetime | None = None,
    inserted_at: datetime | None = None,
) -> DataFrame:
    """The scheduled run against a live provider: probe, fetch and land, curate, append.

    Nothing is written when the probe fails. Returns the appended curated rows.
    """
    if not provider_is_available(spark, fetch, probe_symbol, as_of):
        log.warning("provider unavailable for %s on %s; run skipped", probe_symbol, as_of)
        return spark.createDataFrame([], CURATED_SCHEMA)
    land_from_provider(spark, universe, fetch, raw_path, DEFAULT_PERIOD, load_ts)
    curated = store.materialize(curate_prices(_raw(spark, raw_path), inserted_at), "elt")
    store.append(curated, target_path)
    return curated
