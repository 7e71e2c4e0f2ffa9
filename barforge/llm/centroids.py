"""Exact k-means over vectors of whole numbers, kept as codes of the values that occur.

Vectors are stored in chunks. In a chunk every block of neighbouring dimensions
has a dictionary of its distinct subvectors, and each vector is the list of its
codes. Blocks start as single dimensions and join while few combinations occur,
so that repeated vectors end up as one code. A round computes the distances of
the dictionaries' entries to the centroids once, and a vector's distance is the
sum of what its codes stand for. New centroids come from how often each code
occurs in a cluster. Nothing is rounded, so results don't depend on the order of rows.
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

#: Vectors that share dictionaries.
CHUNK = 32_768
#: Blocks of dimensions join while their dictionary has at most one entry for so many vectors.
VECTORS_PER_ENTRY = 4

#: A chunk: ids, and for each block its number of dimensions, entries and the vectors' codes.
_CHUNK_SCHEMA = "ids binary, widths array<int>, entries array<binary>, codes array<binary>"

Block = tuple[np.ndarray, np.ndarray]


@dataclass
class Clusters:
    """``members`` has vec_id, cluster and (squared) distance; the arrays have a row for each cluster."""

    members: DataFrame
    centroids: np.ndarray
    inertia: np.ndarray


def encode(vectors: np.ndarray) -> list[Block]:
    """Blocks of dimensions as (distinct subvectors, each vector's code), in order."""
    limit = len(vectors) // VECTORS_PER_ENTRY
    blocks = []
    for column in vectors.T:
        entries, codes = np.unique(column, return_inverse=True)
        blocks.append((entries[:, None], codes))
    merged = True
    while merged:
        merged, joined = False, []
        while blocks:
            first = blocks.pop(0)
            if blocks and max(len(first[0]), len(blocks[0][0])) <= limit:
                entries, codes = blocks[0]
                pairs, both = np.unique(first[1] * len(entries) + codes, return_inverse=True)
                if len(pairs) <= limit:
                    left, right = np.divmod(pairs, len(entries))
                    first = np.hstack([first[0][left], entries[right]]), both
                    blocks.pop(0)
                    merged = True
            joined.append(first)
        blocks = joined
    return blocks


def _pack(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    blocks = encode(vectors)
    columns = [
        ids.tobytes(),
        [entries.shape[1] for entries, _ in blocks],
        [entries.astype("<i8").tobytes() for entries, _ in blocks],
        [codes.astype("<u2").tobytes() for _, codes in blocks],
    ]
    types = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary())]
    names = ["ids", "widths", "entries", "codes"]
    return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names=names)


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, vectors, waiting = [], [], 0
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            part = batch.slice(start, CHUNK)
            if waiting + len(part) > CHUNK:
                yield _pack(np.concatenate(ids), np.concatenate(vectors))
                ids, vectors, waiting = [], [], 0
            ids.append(part.column("vec_id").to_numpy())
            vectors.append(part.column("v").flatten().to_numpy().reshape(len(part), -1))
            waiting += len(part)
    if waiting:
        yield _pack(np.concatenate(ids), np.concatenate(vectors))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[Block]]]:
    for row in range(len(batch)):
        ids, widths, entries, codes = (column[row].as_py() for column in batch.columns)
        blocks = [
            (np.frombuffer(e, "<i8").reshape(-1, width), np.frombuffer(c, "<u2"))
            for width, e, c in zip(widths, entries, codes)
        ]
        yield np.frombuffer(ids, np.int64), blocks


def _nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its squared distance."""
    distance, start = np.int64(0), 0
    for entries, codes in blocks:
        part = centroids[:, start : start + entries.shape[1]]
        distance = distance + ((entries[:, None] - part) ** 2).sum(2)[codes]
        start += entries.shape[1]
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(cluster)), cluster]


def cluster_vectors(vectors: DataFrame, seeds: str, k: int = 8, rounds: int = 10) -> Clusters:
    """Lloyd's algorithm in whole numbers; ties go to the cluster of the smaller number.

    ``vectors`` has a long ``vec_id`` and ``v``, an array of longs of one length, each
    below 2**27 in size. The first centroids are the ``k`` vectors for which the SQL
    expression ``seeds`` is smallest, in that order. New centroids are means rounded
    down; a cluster without vectors keeps its centroid. Rows without an id or with a
    null vector take no part. Repeated rows count as often as they occur. Fewer than
    ``k`` vectors give as many clusters. Other columns are ignored; an empty table gives an empty one.
    """
    known = vectors.filter("vec_id is not null and v is not null")
    first = known.orderBy(F.expr(seeds), "vec_id", "v").limit(k).select("v").collect()
    centroids = np.array([row["v"] for row in first], np.int64)
    if not first:
        empty = known.selectExpr("vec_id", "0 as cluster", "0L as distance")
        return Clusters(empty, centroids, np.zeros(0, np.int64))
    chunks = materialize(known.select("vec_id", "v").mapInArrow(_pack_chunks, _CHUNK_SCHEMA), "chunks")
    n, dimensions = centroids.shape

    def sums_of(centroids: np.ndarray) -> np.ndarray:
        """For each cluster: the sum of its vectors, their number, and the sum of their distances."""

        def add(batch: pa.RecordBatch, sums: np.ndarray) -> None:
            for _, blocks in _chunks(batch):
                cluster, distance = _nearest(blocks, centroids)
                start = 0
                for entries, codes in blocks:
                    often = np.bincount(cluster * len(entries) + codes, minlength=n * len(entries))
                    sums[:, start : start + entries.shape[1]] += often.reshape(n, -1) @ entries
                    start += entries.shape[1]
                sums[:, -2] += np.bincount(cluster, minlength=n)
                np.add.at(sums[:, -1], cluster, distance)

        return totals(chunks, add, (n, dimensions + 2))

    for _ in range(rounds):
        sums = sums_of(centroids)
        used = sums[:, -2] > 0
        centroids[used] = sums[used, :-2] // sums[used, -2:-1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, blocks in _chunks(batch):
                cluster, distance = _nearest(blocks, centroids)
                columns = [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    members = chunks.mapInArrow(assign, "vec_id long, cluster int, distance long")
    return Clusters(members, centroids, sums_of(centroids)[:, -1])
