"""Writing Parquet tables: append, replace, and partitioned layouts.

Plain Parquet folders have no transactions, so a table is replaced by first
materialising the new rows in a scratch folder and then overwriting the
target from that copy; the target is never read and overwritten by the same
plan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.schemas import RAW_SCHEMA
from barforge.sources.scratch import new_folder

log = logging.getLogger(__name__)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new scratch folder and return it read back.

    This cuts the lineage: later reads do not recompute `df` and do not see
    later changes of the tables it was computed from. The folder is on the
    shared checkpoint storage, so the copy survives lost executors.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_new(df: DataFrame, path: str | None, label: str) -> DataFrame:
    """Write `df` as a new table at `path` (a new scratch folder when None); return it read back."""
    spark = df.sparkSession
    path = path or new_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at `path` with the rows of `df`.

    The rows are first written to a staged copy on the checkpoint storage
    and the target is then overwritten from it. Spark removes the old files
    when the overwrite starts, so if that write fails the target can be
    restored from the staged copy, whose path is logged first. Returns the
    staged copy, which stays valid when the target is replaced again later.
    """
    spark = df.sparkSession
    staged_path = new_folder(spark, "replace")
    df.write.parquet(staged_path)
    staged = spark.read.schema(df.schema).parquet(staged_path)
    log.info("replacing %s from the staged copy %s", path, staged_path)
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return staged


RAW_PARTITIONED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("load_date", T.DateType())]
)


def read_raw_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw folder split by `load_date`; filters on load_date prune folders."""
    return spark.read.schema(RAW_PARTITIONED_SCHEMA).parquet(path)


def utc_day(ts_col: str) -> F.Column:
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    )


def append_raw_partitioned(raw: DataFrame, path: str) -> None:
    """Append raw rows to a folder split by the UTC landing date.

    Rows are rebalanced by date first, so that a date gets few files and a large one is still split.
    """
    dated = raw.withColumn("load_date", utc_day("load_timestamp"))
    append(dated.hint("rebalance", "load_date"), path, ["load_date"])
