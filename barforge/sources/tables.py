"""Tables kept as Parquet under one folder, one `<name>.parquet` entry each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.schemas import RAW_COLUMNS, RAW_SCHEMA


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when the scan yields too few partitions.

    A raw table written as one large file is read by one task, which then
    parses every payload alone. When the scan has fewer partitions than the
    cluster has cores, a round-robin repartition spreads the parsing; a table
    already stored as many files is left as it is, so no shuffle is added.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def conform_raw(df: DataFrame) -> DataFrame:
    """Give a raw frame exactly the five raw columns, in order and typed.

    Names match case-insensitively (`DATA` reads as `data`); a missing column
    is null and extra columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in RAW_SCHEMA.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan landed raw rows with the fixed five-column schema.

    The path may be one file or a folder of files written at different times
    with different columns; the fixed schema is applied, so nothing is
    inferred from the data and a file lacking a column gives null in it.
    Column names match case-insensitively.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(RAW_SCHEMA).parquet(*paths)
    return df.select(*RAW_COLUMNS)


def read_raw_table(spark: SparkSession, root: str, name: str = "raw_loads") -> DataFrame:
    return read_raw(spark, table_path(root, name))
