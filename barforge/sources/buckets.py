"""The curated table kept in buckets, so that a join on its key doesn't move it.

A bucketed table is known to the session's catalog under a name; its files lie at a
path like those of any other table and can be read from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from barforge.schemas import CURATED_KEY, CURATED_SCHEMA


def bucketed_table(spark: SparkSession, path: str, buckets: int) -> str:
    """Name of the curated table at `path`, split into buckets by symbol and date.

    It is made known to the catalog if it isn't yet. All its files must have been written
    by `append_bucketed` with the same number of buckets.
    """
    name = f"curated_{buckets}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CURATED_SCHEMA)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({', '.join(CURATED_KEY)}) INTO {buckets} BUCKETS LOCATION '{quoted}'"
    )
    return name


def append_bucketed(df: DataFrame, path: str, buckets: int) -> None:
    """Append curated rows to their buckets, one new file for each bucket that gets any."""
    spark = df.sparkSession
    name = bucketed_table(spark, path, buckets)
    df.select(*CURATED_SCHEMA.names).repartition(buckets, *CURATED_KEY).write.insertInto(name)
    spark.catalog.refreshTable(name)
