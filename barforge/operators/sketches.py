"""Approximate statistics in one bounded-memory pass.

* `approx_distinct_dates` - HyperLogLog++ distinct count per symbol.
* `approx_volume_quantiles` - Greenwald-Khanna quantiles per symbol.
* `heavy_tickers` - Misra-Gries frequent items: each task keeps at most k
  counters (rows and bytes per ticker); summaries from all tasks are added.
  A count is underestimated by at most (rows of the task) / (k + 1), so the
  sum is within N / (k + 1) of the truth, whatever the skew.
* `sample_per_symbol` - a hash-based Bernoulli sample, the same rows for the
  same seed however the data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_dates(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct dates each symbol's clean bars cover."""
    return clean.groupBy("Symbol").agg(
        F.approx_count_distinct("Date", rsd).cast("long").alias("est_dates")
    )


def approx_volume_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of Volume per symbol; n_bars is exact.

    Each returned value is a Volume of the symbol whose rank is within
    n / accuracy of the exact rank.
    """
    q = F.percentile_approx("Volume", [0.5, 0.95], accuracy)
    per = bars.groupBy("Symbol").agg(F.count(F.lit(1)).alias("n_bars"), q.alias("q"))
    return per.select(
        "Symbol", "n_bars", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")
    )


_SUMMARY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters, lowering all by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.Series(dtype="int64")
        size = pd.Series(dtype="int64")
        total_rows = 0
        total_bytes = 0
        for b in batches:
            key = b["ticker"].fillna("\x00null")
            nbytes = b["nbytes"].fillna(0).astype("int64")
            total_rows += len(b)
            total_bytes += int(nbytes.sum())
            rows = _reduce(rows.add(key.value_counts(), fill_value=0), k)
            size = _reduce(size.add(nbytes.groupby(key).sum(), fill_value=0), k)
        keys = rows.index.union(size.index)
        out = pd.DataFrame(
            {
                "ticker": [None if x == "\x00null" else x for x in keys],
                "rows": rows.reindex(keys, fill_value=0).astype("int64").values,
                "bytes": size.reindex(keys, fill_value=0).astype("int64").values,
                "is_total": False,
            }
        )
        total = pd.DataFrame(
            {"ticker": [None], "rows": [total_rows], "bytes": [total_bytes], "is_total": [True]}
        )
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_tickers(raw: DataFrame, share: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Tickers holding at least `share` of raw rows, with estimated rows and bytes.

    Estimates are within epsilon x N rows and epsilon x total bytes. Every
    ticker at or above share x N is returned and none below share x N / 2
    (requires epsilon <= share / 2).
    """
    if not 0 < epsilon <= share / 2:
        raise ValueError("epsilon must be positive and at most share / 2")
    k = math.ceil(1 / epsilon)
    slim = raw.select("ticker", F.coalesce(F.octet_length("data"), F.lit(0)).cast("long").alias("nbytes"))
    parts = slim.mapInPandas(_summaries(k), _SUMMARY)
    merged = parts.groupBy("ticker", "is_total").agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )
    # The run total is one row, so attaching it to every counter is a lookup
    # of a single broadcast row.
    total = merged.where("is_total").agg(F.sum("rows").alias("n")).withColumn("_one", F.lit(1))
    counters = merged.where(~F.col("is_total")).withColumn("_one", F.lit(1))
    with_n = counters.join(F.broadcast(total), "_one")
    threshold = (F.lit(share) - F.lit(epsilon)) * F.col("n")
    return with_n.where(F.col("rows") >= threshold).select(
        "ticker", F.col("rows").alias("est_rows"), F.col("bytes").alias("est_bytes")
    )


def sample_per_symbol(bars: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each bar kept with probability `fraction`, decided by a hash of its key and the seed."""
    h = F.xxhash64(F.col("Symbol"), F.col("Date"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return bars.where(u < fraction)
