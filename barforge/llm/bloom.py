"""A blocked Bloom filter of fixed size, as rows that any join can use.

Each key sets a few bits of one 64-bit block. The filter is a table of the
blocks in use, so it is bounded by the number of blocks and may be broadcast.
It passes every key that it holds, and some others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a filter; with more keys than that, more other keys pass.
BLOCKS = 1 << 19
#: Bits that a key sets in its block.
BITS = 4


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _bits(key: str) -> Column:
    """The bits of a key in its block: six bits of a second hash name each of them."""
    places = [
        f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}, 'bits'), {6 * k}) & 63 as int))"
        for k in range(BITS)
    ]
    return F.expr(" | ".join(places))


def keep_possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be among those of ``keys``."""
    filled = keys.groupBy(_block(key).alias("_block")).agg(F.bit_or(_bits(key)).alias("_filled"))
    return (
        rows.withColumn("_block", _block(key)).join(F.broadcast(filled), "_block")
        .filter(F.col("_filled").bitwiseAND(_bits(key)) == _bits(key))
        .drop("_block", "_filled")
    )
