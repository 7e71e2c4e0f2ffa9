"""Withdrawing bad loads, and loading into a target kept in buckets."""

from collections import Counter
from datetime import date, datetime

import pytest
from oracle import scale_dir

from barforge.operators.curate import curate_prices
from barforge.plans.loads import incremental_load, new_keys_by_bucket
from barforge.schemas import CURATED_SCHEMA
from barforge.sources.buckets import append_bucketed, bucketed_table
from barforge.sources.tables import read_raw_table, read_table

NOW = datetime(2026, 10, 1)


def everything(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_target_gets_the_same_bars(spark, scale, tmp_path):
    plain, bucketed = str(tmp_path / "plain"), str(tmp_path / "bucketed")
    held = spark.createDataFrame(
        [(None, date(2026, 3, 2), *[1.0] * 5, 1, None, NOW, NOW)], CURATED_SCHEMA
    ).unionByName(read_table(spark, scale_dir(scale), "price_history").select(*CURATED_SCHEMA.names))
    held.write.parquet(plain)
    append_bucketed(held, bucketed, 8)
    raw = f"{scale_dir(scale)}/raw_loads.parquet"
    expected = everything(incremental_load(spark, raw, plain, NOW))
    assert everything(incremental_load(spark, raw, bucketed, NOW, buckets=8)) == expected
    assert incremental_load(spark, raw, bucketed, NOW, buckets=8).count() == 0
    assert everything(spark.read.schema(CURATED_SCHEMA).parquet(bucketed)) == everything(
        spark.read.schema(CURATED_SCHEMA).parquet(plain)
    )


def test_bucketed_target_is_not_shuffled(spark, odd, tmp_path):
    path = str(tmp_path / "bucketed")
    append_bucketed(read_table(spark, odd, "price_history"), path, 8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = []
        for target in (spark.table(bucketed_table(spark, path, 8)), spark.read.parquet(path)):
            fresh = new_keys_by_bucket(curate_prices(read_raw_table(spark, odd), NOW), target)
            shuffles.append(fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(Symbol"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert shuffles[0] == shuffles[1] - 1
