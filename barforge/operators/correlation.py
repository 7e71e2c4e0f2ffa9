"""Pairwise correlation of daily returns between symbols, over common dates.

All pairs of S symbols are S(S-1)/2 results, so the work is a matrix
product, not a row-pair join. Symbols are hashed into blocks, and each block is
stored once, as one row that holds its (date x symbol) return matrix. Every two
blocks then meet in a join without a key, which reads the stored rows again
instead of shuffling copies of them, so scratch space grows with the returns
and not with the number of pairs. A block pair gives all its correlations with
masked matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.sources.scratch import new_folder

BLOCK_SCHEMA = "block int, symbols array<string>, days array<int>, x binary"
PAIR_SCHEMA = "symbol_a string, symbol_b string, n_days bigint, corr double"

#: Blocks grow up to this many symbols; ten years of their returns take about 10 MB.
LARGEST_BLOCK = 512


def block_count(symbols: int, block_size: int = 32) -> int:
    """Blocks for that many symbols: of `block_size` each, or of more if there would be very many."""
    return max(1, math.ceil(symbols / max(block_size, min(LARGEST_BLOCK, 2 * math.isqrt(symbols)))))


def _pack_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    wide = pdf.pivot(index="day", columns="Symbol", values="x")
    # Differences to a symbol's first return keep small variances exact.
    wide = wide - wide.bfill().iloc[0]
    values = wide.to_numpy(dtype="float64").tobytes()
    return pd.DataFrame({"block": [key[0]], "symbols": [list(wide.columns)], "days": [list(wide.index)], "x": [values]})


def return_blocks(returns: DataFrame, blocks: int) -> DataFrame:
    """One row per block of symbols: its symbols, its days (since 1970) and its return matrix, NaN where none.

    `returns` holds Symbol, Date and x, one row per symbol and date.
    """
    block = F.pmod(F.xxhash64("Symbol"), F.lit(blocks)).cast("int")
    rows = returns.select("Symbol", F.unix_date("Date").alias("day"), "x", block.alias("block"))
    return rows.groupBy("block").applyInPandas(_pack_block, BLOCK_SCHEMA)


def _correlations(X: np.ndarray, Y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each column of X with each of Y; NaN for a constant series."""
    mx, my = ~np.isnan(X), ~np.isnan(Y)
    X0, Y0 = np.where(mx, X, 0.0), np.where(my, Y, 0.0)
    mxf, myf = mx.astype("float64"), my.astype("float64")
    n = mxf.T @ myf
    sx, sy = X0.T @ myf, mxf.T @ Y0
    sxx, syy = (X0 * X0).T @ myf, mxf.T @ (Y0 * Y0)
    sxy = X0.T @ Y0
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        corr = cov / np.sqrt(vx * vy)
    # Variance within rounding of zero means a constant series.
    flat = (vx <= 1e-12 * np.maximum(sxx, 1e-300)) | (vy <= 1e-12 * np.maximum(syy, 1e-300))
    return n, np.where(flat, np.nan, np.clip(corr, -1.0, 1.0))


def _pair_stats(min_days: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                symbols, days, values = (
                    [batch.column(f"{side}_{name}")[k] for side in ("left", "right")] for name in ("symbols", "days", "x")
                )
                days = [d.values.to_numpy() for d in days]
                X, Y = (np.frombuffer(v.as_buffer()).reshape(len(d), -1) for v, d in zip(values, days))
                if not np.array_equal(*days):
                    _, in_x, in_y = np.intersect1d(*days, assume_unique=True, return_indices=True)
                    X, Y = X[in_x], Y[in_y]
                n, corr = _correlations(X, Y)
                wanted = n >= min_days
                if batch.column("left_block")[k] == batch.column("right_block")[k]:
                    wanted = np.triu(wanted, 1)
                i, j = np.nonzero(wanted)
                names = pa.concat_arrays([s.values for s in symbols])
                rank = np.empty(len(names), dtype="int64")
                rank[np.argsort(names.to_numpy(zero_copy_only=False))] = np.arange(len(names))
                other = j + X.shape[1]
                ordered = rank[i] < rank[other]
                yield pa.RecordBatch.from_arrays(
                    [
                        names.take(pa.array(np.where(ordered, i, other))),
                        names.take(pa.array(np.where(ordered, other, i))),
                        pa.array(n[i, j].astype("int64")),
                        pa.array(corr[i, j], from_pandas=True),
                    ],
                    names=["symbol_a", "symbol_b", "n_days", "corr"],
                )

    return compute


def return_correlations(
    returns: DataFrame, min_days: int = 60, block_size: int = 32, blocks: int | None = None
) -> DataFrame:
    """Pearson correlation of adj_ret for each symbol pair with >= min_days common dates.

    `returns` holds Symbol, Date and adj_ret; rows with a null Symbol or a
    non-finite return are ignored. The number of blocks follows from the distinct
    symbol count and `block_size` unless given. The blocks are written to a scratch
    folder, each to a file of its own, so that a task reads few at a time.
    """
    kept = returns.where(
        F.col("Symbol").isNotNull() & F.col("adj_ret").isNotNull() & ~F.isnan("adj_ret")
        & (F.abs("adj_ret") != float("inf"))
    ).select("Symbol", "Date", F.col("adj_ret").alias("x"))
    if blocks is None:
        blocks = block_count(kept.select("Symbol").distinct().count(), block_size)
    path = new_folder(returns.sparkSession, "return-blocks")
    return_blocks(kept, blocks).write.option("maxRecordsPerFile", 1).parquet(path)
    stored = returns.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)
    left, right = (stored.select([F.col(c).alias(f"{side}_{c}") for c in stored.columns]) for side in ("left", "right"))
    pairs = left.join(right, F.col("left_block") <= F.col("right_block"))
    return pairs.mapInArrow(_pair_stats(min_days), PAIR_SCHEMA)
