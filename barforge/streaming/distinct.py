"""Passing landed raw rows on once, without the copies that a retried landing leaves."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.schemas import RAW_COLUMNS, RAW_SCHEMA
from barforge.sources import store
from barforge.streaming.jobs import read_if_exists, read_stream, run_stream

#: What makes two rows copies: a digest of the payload and what was asked for.
COPY_KEY = ["digest", "ticker", "request_period", "request_interval"]
_SEEN = "digest string, ticker string, request_period string, request_interval string, at long"


def first_copies(arrived: DataFrame, seen: DataFrame, delay: timedelta) -> DataFrame:
    """`row` of the arrived rows that pass: COPY_KEY, at (microseconds, may be null) and row.

    A row is held back if a copy arrived with it that is earlier by at most `delay`, or
    if a copy seen before is that near on either side. Of copies with one time one
    passes; without a time they are copies of each other only.
    """
    micros = int(delay.total_seconds() * 1_000_000)
    new = arrived.groupBy(*COPY_KEY, "at").agg(F.min("row").alias("row"))
    both = new.unionByName(seen.distinct().withColumn("row", F.lit(None).cast("long")))
    near = Window.partitionBy(*COPY_KEY, F.isnull("at")).orderBy("at")
    is_seen = F.when(F.isnull("row"), 1)
    earlier = F.count("at").over(near.rangeBetween(-micros, -1))
    known = F.count(is_seen).over(near.rangeBetween(-micros, micros))
    return both.withColumns({"earlier": earlier, "known": known}).where("row is not null and earlier = 0 and known = 0").select("row")


def stream_distinct_loads(
    spark: SparkSession,
    raw_dir: str,
    passed_path: str,
    seen_path: str,
    checkpoint: str,
    delay: timedelta = timedelta(hours=1),
    max_files: int | None = None,
) -> DataFrame:
    """Append each newly landed raw row to a second raw table, unless it is a copy of a recent one.

    Keys seen are remembered, as digests, until the latest load is more than `delay`
    past them. They lie in `seen_path`, one folder for each batch, as do the rows in
    `passed_path`; a batch that is replayed after a failure replaces its own folders,
    so no row passes twice. Returns all rows passed so far.
    """

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        landed = store.materialize(batch.withColumn("row", F.monotonically_increasing_id()), f"landed-{batch_id}")
        keys = landed.select("row", F.sha2("data", 256).alias("digest"), *COPY_KEY[1:], F.unix_micros("load_timestamp").alias("at"))
        seen = read_if_exists(session, f"{seen_path}/batch={batch_id - 1}", _SEEN)
        seen = session.createDataFrame([], _SEEN) if seen is None else seen
        passing = first_copies(keys, seen, delay)
        landed.join(passing, "row", "left_semi").select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{passed_path}/batch={batch_id}")
        known = seen.unionByName(keys.select(*COPY_KEY, "at")).distinct()
        latest = known.agg(F.max("at")).first()[0] or 0
        recent = F.isnull("at") | (F.col("at") >= latest - int(delay.total_seconds() * 1_000_000))
        known.where(recent).write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")

    run_stream(read_stream(spark, raw_dir, RAW_SCHEMA, max_files).writeStream.foreachBatch(pass_on), checkpoint)
    passed = read_if_exists(spark, passed_path, RAW_SCHEMA)
    return spark.createDataFrame([], RAW_SCHEMA) if passed is None else passed.select(*RAW_COLUMNS)


#: The rows that pass if all of the view raw_loads arrives together, with a delay of one hour.
DISTINCT_LOADS_SQL = """SELECT DISTINCT * FROM raw_loads r WHERE NOT EXISTS (
  SELECT 1 FROM raw_loads e WHERE e.data IS NOT DISTINCT FROM r.data AND e.ticker IS NOT DISTINCT FROM r.ticker
    AND e.request_period IS NOT DISTINCT FROM r.request_period
    AND e.request_interval IS NOT DISTINCT FROM r.request_interval
    AND e.load_timestamp < r.load_timestamp AND e.load_timestamp >= r.load_timestamp - INTERVAL 1 HOUR)"""
