"""Streaming versions of the load, audit and landing jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barforge.functions.payload import parse_bars
from barforge.operators import audit as U
from barforge.operators.curate import clean_bars, keep_latest
from barforge.operators.extract import encode_fetches
from barforge.plans.loads import new_keys
from barforge.schemas import CURATED_COLUMNS, CURATED_KEY, CURATED_SCHEMA, PROVIDER_SCHEMA, RAW_SCHEMA
from barforge.sources import store

log = logging.getLogger(__name__)


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files under `path`, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Start a stream writer; with `available_now`, process what exists and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def incremental_load_stream(
    spark: SparkSession, raw_dir: str, target_path: str, checkpoint: str, appended_path: str
) -> DataFrame:
    """Insert-only load as a stream: each micro-batch appends bars of new keys.

    A batch keeps one bar per key, drops keys the target already holds (only
    target keys within the batch's date range are read), and appends the
    rest stamped with the batch time. Each batch first logs its rows under
    `appended_path` (one folder per batch), marks the log as complete, then
    appends to the target only keys it still lacks. A replayed batch reuses a
    complete log and writes a half-written one anew, so restarts neither write
    a key twice nor lose one. The log, all rows the stream appended, is returned.
    """
    bars = clean_bars(read_stream(spark, raw_dir, RAW_SCHEMA))

    def load(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch_dir = f"{appended_path}/batch_id={batch_id}"
        marker = f"{appended_path}/_complete/batch_id={batch_id}"
        # A replayed batch reuses the rows it already logged, so the log and
        # the target get the same rows whichever step a failure interrupted.
        # Without the marker, nothing has reached the target yet.
        done = read_if_exists(s, marker)
        if done is None or done.isEmpty():
            latest = store.materialize(keep_latest(batch), f"stream-latest-{batch_id}")
            low, high = latest.agg(F.min("Date"), F.max("Date")).first()
            if low is None:
                return
            # Only target keys inside the batch's dates can clash; the Date
            # filter reaches the Parquet scan, so a daily batch reads a few days.
            target = s.read.schema(CURATED_SCHEMA).parquet(target_path).where(
                F.col("Date").between(F.lit(low), F.lit(high))
            )
            fresh = new_keys(latest, target).withColumn("Inserted_At", F.current_timestamp())
            fresh.select(*CURATED_COLUMNS).write.mode("overwrite").parquet(batch_dir)
            s.range(1).coalesce(1).write.mode("overwrite").parquet(marker)
        logged = s.read.schema(CURATED_SCHEMA).parquet(batch_dir)
        low, high = logged.agg(F.min("Date"), F.max("Date")).first()
        target = s.read.schema(CURATED_SCHEMA).parquet(target_path).where(
            F.col("Date").between(F.lit(low), F.lit(high))
        )
        missing = new_keys(logged, target)
        if not missing.isEmpty():
            store.append(store.materialize(missing, f"stream-batch-{batch_id}"), target_path)

    run_stream(bars.writeStream.foreachBatch(load), checkpoint)
    logged = read_if_exists(spark, appended_path)
    if logged is None:
        return spark.createDataFrame([], CURATED_SCHEMA)
    return logged.select(*CURATED_COLUMNS)


def stream_load_audit(spark: SparkSession, raw_dir: str, state_path: str, checkpoint: str) -> DataFrame:
    """Running per-ticker counts of raw rows, parsed bars, clean bars and envelopes.

    Counts are a streaming aggregation, held in the checkpointed state
    store, so a restart counts no raw row twice. Each batch overwrites the
    state table with the complete counts.
    """
    raw = read_stream(spark, raw_dir, RAW_SCHEMA)
    bars = parse_bars(F.col("data"))

    def clean(b):
        ok = b["Volume"].isNotNull() & F.try_to_date(b["Date"], "yyyy-MM-dd").isNotNull()
        for c in ("Open", "High", "Low", "Close"):
            ok = ok & b[c].isNotNull() & ~F.isnan(b[c])
        return ok

    daily = F.coalesce(F.col("request_interval") == "1d", F.lit(False))
    per_row = raw.select(
        "ticker",
        U.bar_count(F.col("data")).alias("parsed"),
        F.when(daily, F.coalesce(F.size(F.filter(bars, clean)), F.lit(0))).otherwise(0).alias("clean"),
        U.is_envelope(F.col("data")).cast("int").alias("envelope"),
    )
    counts = per_row.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum("parsed").cast("long").alias("parsed_bars"),
        F.sum("clean").cast("long").alias("clean_bars"),
        F.sum("envelope").cast("long").alias("envelopes"),
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    run_stream(counts.writeStream.outputMode("complete").foreachBatch(save), checkpoint)
    return spark.read.parquet(state_path)


def stream_error_alerts(spark: SparkSession, raw_dir: str, alert_path: str, checkpoint: str) -> DataFrame:
    """An alert row for every landed envelope or unusable load, appended to a folder."""
    alerts = U.stream_alerts(read_stream(spark, raw_dir, RAW_SCHEMA))
    run_stream(alerts.writeStream.format("parquet").option("path", alert_path), checkpoint)
    return spark.read.parquet(alert_path)


def stream_latest_bar(spark: SparkSession, raw_dir: str, state_path: str, checkpoint: str) -> DataFrame:
    """The latest clean bar of every symbol, kept as a streaming aggregate.

    The maximum of (Date, Load_Timestamp, values) per Symbol is exactly the
    latest bar with the curated tie-break (nulls are smallest, NaN largest),
    so the state holds one struct per symbol.
    """
    bars = clean_bars(read_stream(spark, raw_dir, RAW_SCHEMA))
    best = bars.groupBy("Symbol").agg(
        F.max(
            F.struct("Date", "Load_Timestamp", "Open", "High", "Low", "Close", "Adj_Close", "Volume")
        ).alias("b")
    )
    latest = best.select(
        "Symbol", "b.Date", "b.Open", "b.High", "b.Low", "b.Close", "b.Adj_Close", "b.Volume",
        "b.Load_Timestamp",
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    run_stream(latest.writeStream.outputMode("complete").foreachBatch(save), checkpoint)
    return spark.read.parquet(state_path)


def stream_land_provider_bars(
    spark: SparkSession,
    provider_dir: str,
    landed_path: str,
    bars_path: str,
    checkpoint: str,
    max_files: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Land each provider fetch as one raw payload row, merging rows that arrive late.

    Provider rows are kept in `bars_path` and landed payloads in
    `landed_path`, both split into `buckets` folders by a hash of fetch_id.
    A micro-batch stores its rows, then re-packs only the buckets it touched
    from everything stored in them and overwrites just those buckets of the
    landed table. Work per batch is bounded by the touched buckets, state
    lives in storage rather than executor memory, and a replayed batch
    overwrites its own rows, so no fetch is landed twice.
    """
    rows = read_stream(spark, provider_dir, PROVIDER_SCHEMA, max_files)
    bucket = F.pmod(F.xxhash64("fetch_id"), F.lit(buckets)).cast("int")

    def land(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        keyed = batch.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            keyed.write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite").partitionBy("bucket", "batch_id").parquet(bars_path)
        )
        touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = s.read.parquet(bars_path).where(F.col("bucket").isin(touched))
        fetch_rows = stored.drop("batch_id", "bucket")
        payloads = encode_fetches(fetch_rows).join(
            fetch_rows.groupBy("fetch_id").agg(F.max("fetched_at").alias("load_timestamp")), "fetch_id"
        )
        (
            payloads.withColumn("bucket", bucket)
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite").partitionBy("bucket").parquet(landed_path)
        )

    run_stream(rows.writeStream.foreachBatch(land), checkpoint)
    return spark.read.parquet(landed_path).drop("bucket")


def stream_watermarked_curation(
    spark: SparkSession,
    raw_dir: str,
    target_path: str,
    checkpoint: str,
    lateness: str = "3 days",
    buckets: int = 64,
    max_files: int | None = None,
) -> DataFrame:
    """Curate raw loads as a stream with bounded state.

    Bars are grouped per key and load day under a watermark on the load
    time, so a key's state is dropped once the watermark passes its day and
    loads later than `lateness` are ignored. Each (key, day) result that a
    batch changes is merged into the target at once, where the latest load
    wins, so loads that are on time never wait for the watermark. The target is
    split into `buckets` folders by a hash of Symbol, and a batch rewrites
    only the buckets it touched.
    """
    bars = clean_bars(read_stream(spark, raw_dir, RAW_SCHEMA, max_files)).where(F.col("Load_Timestamp").isNotNull())
    per_day = (
        bars.withWatermark("Load_Timestamp", lateness)
        .groupBy(*CURATED_KEY, F.window("Load_Timestamp", "1 day"))
        .agg(F.max(F.struct("Load_Timestamp", "Open", "High", "Low", "Close", "Adj_Close", "Volume", "Ticker")).alias("b"))
        .select(*CURATED_KEY, "b.*")
    )
    bucket = F.pmod(F.xxhash64("Symbol"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = batch.withColumn("Inserted_At", F.current_timestamp()).select(*CURATED_COLUMNS)
        fresh = store.materialize(fresh.withColumn("bucket", bucket), f"curation-batch-{batch_id}")
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = read_if_exists(s, target_path)
        if stored is not None:
            fresh = stored.where(F.col("bucket").isin(touched)).unionByName(fresh)
        merged = store.materialize(keep_latest(fresh), f"curation-merge-{batch_id}")
        (
            merged.write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite").partitionBy("bucket").parquet(target_path)
        )

    run_stream(per_day.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return spark.read.parquet(target_path).select(*CURATED_COLUMNS)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now
        return df
    except AnalysisException:
        return None
