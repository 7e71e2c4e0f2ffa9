"""The daily load from stored provider answers: land them all, curate, append."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.answers import land_answers
from barforge.operators.curate import curate_prices
from barforge.operators.extract import require_rows
from barforge.schemas import RAW_COLUMNS
from barforge.sources import store
from barforge.sources.scratch import new_folder
from barforge.sources.tables import read_raw, read_table, spread_rows

log = logging.getLogger(__name__)


def append_answers(answers: DataFrame, raw_path: str, load_ts: datetime | None = None) -> DataFrame:
    """Append one raw row per answer to the raw table; return the rows with their `answer_id`.

    An empty batch raises. Tickers whose answer became an error envelope are logged
    one by one, as they stream past the driver.
    """
    require_rows(answers, "provider answers to land")
    landed = store.materialize(land_answers(answers, load_ts), "answers")
    store.append(landed.select(*RAW_COLUMNS), raw_path)
    failed = landed.where(F.startswith("data", F.lit("{"))).select("ticker", "data")
    for row in failed.toLocalIterator():
        log.warning("no bars landed for %s: %s", row["ticker"], row["data"])
    return landed


def land_provider_answers(
    spark: SparkSession, root: str, raw_dir: str | None = None, load_ts: datetime | None = None
) -> DataFrame:
    """Land every stored provider answer as one raw row, in a new folder unless `raw_dir` is given."""
    return append_answers(read_table(spark, root, "provider_answers"), raw_dir or new_folder(spark, "raw"), load_ts)


def daily_answers_load(
    spark: SparkSession,
    answers_path: str,
    raw_path: str,
    target_path: str,
    load_ts: datetime | None = None,
    inserted_at: datetime | None = None,
) -> DataFrame:
    """One day's load: land the answers, curate all raw rows landed so far, append the bars.

    Bars of later loads win, so a second day's answers replace the first day's in
    the rows that it appends. Returns the appended rows.
    """
    append_answers(spark.read.parquet(answers_path), raw_path, load_ts)
    curated = store.materialize(curate_prices(spread_rows(read_raw(spark, raw_path)), inserted_at), "daily")
    store.append(curated, target_path)
    return curated
