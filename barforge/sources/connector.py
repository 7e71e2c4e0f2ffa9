"""Reading and writing named tables of an external database over JDBC.

Source and target may be different databases and schemas: each call takes
its own connection options (url, user, password, driver, ...). Reads can be
split into parallel range scans on a numeric, date or timestamp column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    options: dict[str, str],
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read `table`; with a partition column, in `num_partitions` parallel range scans.

    The bounds only decide the split points; rows outside them are still
    read (by the first and last scan), so the result does not depend on the
    number of splits.
    """
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a number of partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_table(
    df: DataFrame,
    options: dict[str, str],
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Write `df` to `table` (append, or overwrite to replace it).

    Each task writes its own partition in batches; a failed write raises.
    """
    writer = df.write.format("jdbc").options(**options).option("dbtable", table).mode(mode)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def round_trip(
    df: DataFrame,
    write_options: dict[str, str],
    read_options: dict[str, str],
    table: str,
    partition_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
) -> DataFrame:
    """Replace `table` with `df`, then read it back in parallel splits."""
    write_table(df, write_options, table, mode="overwrite")
    return read_table(
        df.sparkSession, read_options, table, partition_column, lower_bound, upper_bound, num_partitions
    )
