"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The parts of all vectors lie in flat blocks along a Hilbert curve, so that a block
holds neighbours. A block knows the box around its parts and their sum. In each
round a block first asks which entries can be nearest to any point of its box: an
entry is out if, over the whole box, another one is nearer. Only this shortlist is
compared with the parts, and if it has one entry, the stored sum goes there at once.
All sums are of whole numbers, so codebooks don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.exact_sums import totals
from barforge.sources.store import materialize

#: Parts in a block.
BLOCK = 128

_BLOCK_SCHEMA = "part int, ids binary, data binary, low binary, high binary, total binary"


@dataclass
class Codes:
    """``vectors``: the input's other columns, codes (array of int) and error; codebooks by part, entry, component."""

    vectors: DataFrame
    codebooks: np.ndarray


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points on a grid of 2**bits steps, as sortable longs.

    Undoes the turns and mirrorings of the curve bit by bit, from the highest on
    (J. Skilling, Programming the Hilbert curve, 2004). bits times dimensions is at most 64.
    """
    axes = points.T.astype(np.uint64)
    for bit in reversed(range(1, bits)):
        below = np.uint64((1 << bit) - 1)
        for axis in axes:
            high = (axis >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(high, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turns = np.zeros(len(points), np.uint64)
    for bit in range(1, bits):
        turns ^= np.where((axes[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= turns
    key = np.zeros(len(points), np.uint64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(bit)) & np.uint64(1))
    return (key ^ np.uint64(1 << 63)).view(np.int64)


def shortlist(low: np.ndarray, high: np.ndarray, middle: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Entries that are nearest, or as near as the nearest, to some point of a box; in order."""
    best = book[((book - middle) ** 2).sum(1).argmin()]
    toward = best - book
    # Over the box, the least of |x - entry|^2 - |x - best|^2, which is linear in x.
    lead = 2 * (np.where(toward > 0, low, high) * toward).sum(1) + (book**2).sum(1) - (best**2).sum()
    return np.flatnonzero(lead <= 0)


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    for row in range(len(batch)):
        part, ids, *rest = (column[row].as_py() for column in batch.columns)
        data, low, high, total = (np.frombuffer(cell, np.float64) for cell in rest)
        yield part, np.frombuffer(ids, np.int64), data.reshape(-1, width), low, high, total


def _compare(data: np.ndarray, book: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry among the listed ones, and its squared distance."""
    entries = book[listed]
    reach = (entries**2).sum(1) - 2 * data @ entries.T
    nearest = reach.argmin(1)
    return listed[nearest], reach[np.arange(len(data)), nearest] + (data**2).sum(1)


def _lay_out(known: DataFrame, first: np.ndarray, parts: int) -> DataFrame:
    """All vectors' parts in blocks along a Hilbert curve."""
    width = first.shape[1] // parts
    sorted_by = min(width, 64)
    bits = min(4, 64 // sorted_by)
    # The grid follows the spread of the first vectors; it shapes blocks, not results.
    middle, spread = first.mean(), max(first.std(), 1.0)

    def key_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("v").flatten().to_numpy().reshape(len(batch), parts, width)
            for part in range(parts):
                data = np.ascontiguousarray(vectors[:, part])
                grid = (data[:, :sorted_by] - middle) / (4 * spread) + 0.5
                keys = hilbert_keys(np.clip(np.floor(grid * 2**bits), 0, 2**bits - 1), bits)
                cells = pa.FixedSizeListArray.from_arrays(pa.array(data.ravel()), width).cast(pa.list_(pa.float64()))
                columns = [pa.array(np.full(len(batch), part, np.int32)), pa.array(keys), batch.column("row"), cells]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "key", "row", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            ids = batch.column("row").to_numpy()
            data = batch.column("data").flatten().to_numpy().reshape(len(batch), width)
            borders = np.union1d(np.arange(0, len(batch), BLOCK), np.flatnonzero(np.diff(part)) + 1)
            rows = []
            for at, end in zip(borders, [*borders[1:], len(batch)]):
                block = data[at:end]
                cells = ids[at:end], block, block.min(0), block.max(0), block.sum(0)
                rows.append((part[at], *(cell.tobytes() for cell in cells)))
            if rows:
                columns = [pa.array(column, pa.binary() if i else pa.int32()) for i, column in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "ids", "data", "low", "high", "total"])

    order = ["part", "key", "row"]
    keyed = known.select("row", "v").mapInArrow(key_parts, "part int, key long, row long, data array<double>")
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _BLOCK_SCHEMA)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codes:
    """Fit a codebook for each of ``parts`` equal parts, and code every vector by it.

    ``vectors`` has a long ``vec_id`` and ``v``, an array of whole numbers (doubles, squared
    distances under 2**53) of one length that ``parts`` divides. Codebooks start as the
    parts of the ``entries`` vectors with the smallest ids. Each round replaces every
    entry by the mean, rounded down, of the parts nearest to it; unused ones stay, and of
    equally near ones the first is taken. ``error`` is the squared distance to the coded
    vector. Rows without an id or with a null vector take no part; repeated rows are
    all kept and counted. Other columns are passed on, but for any named codes or error.
    An empty table gives an empty one.
    """
    known = vectors.filter("vec_id is not null and v is not null")
    others = [c for c in vectors.columns if c not in ("v", "codes", "error")]
    first = np.array([row["v"] for row in known.orderBy("vec_id", "v").limit(entries).select("v").collect()])
    if not len(first):
        empty = known.select(*others, F.lit(None).cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return Codes(empty, np.zeros((parts, 0, 0), np.int64))
    width = first.shape[1] // parts
    books = np.ascontiguousarray(first.reshape(-1, parts, width).swapaxes(0, 1))
    numbered = known.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("kept"), "v")
    numbered = materialize(numbered, "vectors")
    blocks = materialize(_lay_out(numbered, first, parts), "blocks")

    def add(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for part, ids, data, low, high, total in _blocks(batch, width):
            listed = shortlist(low, high, total / len(ids), books[part])
            if len(listed) == 1:
                sums[part, listed[0], :-1] += total.astype(np.int64)
                sums[part, listed[0], -1] += len(ids)
            else:
                code, _ = _compare(data, books[part], listed)
                order = code.argsort()
                used, at = np.unique(code[order], return_index=True)
                sums[part, used, :-1] += np.add.reduceat(data[order], at).astype(np.int64)
                sums[part, used, -1] += np.diff([*at, len(code)])

    for _ in range(rounds):
        sums = totals(blocks, add, (parts, len(first), width + 1))
        used = sums[..., -1] > 0
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, data, low, high, total in _blocks(batch, width):
                code, error = _compare(data, books[part], shortlist(low, high, total / len(ids), books[part]))
                columns = np.full(len(ids), part, np.int32), ids, code.astype(np.int32), error.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "row", "code", "error"])

    found = blocks.mapInArrow(assign, "part int, row long, code int, error long")
    codes = F.array(*[F.max(F.when(F.col("part") == part, F.col("code"))) for part in range(parts)])
    coded = found.groupBy("row").agg(codes.alias("codes"), F.sum("error").alias("error"))
    joined = numbered.select("row", "kept").join(coded, "row").select("kept.*", "codes", "error")
    return Codes(joined, books.astype(np.int64))
