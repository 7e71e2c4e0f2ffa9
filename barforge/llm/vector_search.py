"""Exact nearest vectors by inner product, without reading every component.

Candidates lie in blocks, dimension by dimension. A block of queries adds up
scores for a few dimensions at a time. What the remaining dimensions can add is
at most the product of the remaining lengths (Cauchy-Schwarz), so candidates
whose best case is below the worst case of ``k`` others are dropped, and only
the survivors' columns are kept for the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and queries that search it together.
CANDIDATES = 4096
QUERIES = 1024
#: Dimensions that are added up before candidates are dropped.
STEP = 16


def _top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Each query's best candidates of a block: query, candidate and score. Vectors are columns."""
    dimensions = len(vectors)
    cuts = range(0, dimensions, STEP)
    # Length of what is left from each cut on, rounded up so that bounds stay bounds.
    rest_v = [np.sqrt((vectors[c:] ** 2).sum(0)) * (1 + 1e-9) for c in cuts]
    rest_q = [np.sqrt((queries[:, c:] ** 2).sum(1)) * (1 + 1e-9) for c in cuts]
    first = queries[:, :STEP] @ vectors[:STEP]
    found = []
    for q, (query, query_id) in enumerate(zip(queries, query_ids)):
        left = np.flatnonzero(ids != query_id)
        score = first[q, left]
        for step, cut in enumerate(cuts):
            if step:
                score = score + query[cut : cut + STEP] @ vectors[cut : cut + STEP, left]
            if step + 1 < len(cuts) and len(left) > k:
                slack = rest_q[step + 1][q] * rest_v[step + 1][left]
                worst = np.partition(score - slack, len(left) - k)[len(left) - k]
                alive = score + slack >= worst
                left, score = left[alive], score[alive]
        best = np.lexsort((ids[left], -score))[:k]
        found.append((np.full(len(best), query_id), ids[left[best]], score[best]))
    return map(np.concatenate, zip(*found))


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors packed into blocks of about ``size`` rows: {name}_block, {name}_ids, {name}_data."""
    n = max(1, -(-vectors.count() // size))

    def pack(rows: pa.Table) -> pa.Table:
        data = rows.column("v").combine_chunks().flatten().to_numpy()
        ids = rows.column("vec_id").to_numpy()
        return pa.table({
            "block": rows.column("block")[:1],
            "ids": pa.array([ids.tobytes()], pa.binary()),
            "data": pa.array([data.tobytes()], pa.binary()),
        })

    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        .groupBy("block").applyInArrow(pack, "block long, ids binary, data binary")
        .toDF(f"{name}_block", f"{name}_ids", f"{name}_data")
    )


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors`` has a long ``vec_id`` and an array of whole numbers ``v`` (doubles,
    products under 2**53) of one length; ``is_query`` is an SQL condition for the
    queries, each of which searches all rows but those with its own id. Equal
    scores rank by id. Rows without an id, or with a null vector, take no part.
    Of repeated rows one is kept. Other columns are ignored; an empty table gives
    an empty one.
    """
    known = vectors.filter("vec_id is not null and v is not null").select("vec_id", "v").distinct()
    candidates = _blocks(known, CANDIDATES, "c")
    queries = _blocks(known.filter(is_query), QUERIES, "q")
    n_blocks = queries.count()
    # Every block of queries visits every block of candidates, one task row for each visit.
    visits = candidates.withColumn("q_block", F.explode(F.expr(f"sequence(0L, {max(0, n_blocks - 1)}L)")))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                c_ids, q_ids = (np.frombuffer(row[n], np.int64) for n in ("c_ids", "q_ids"))
                v = np.ascontiguousarray(np.frombuffer(row["c_data"]).reshape(len(c_ids), -1).T)
                q = np.frombuffer(row["q_data"]).reshape(len(q_ids), -1)
                query_id, vec_id, score = _top(q, q_ids, v, c_ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_id), pa.array(vec_id), pa.array(score.astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    found = visits.join(queries, "q_block").select("c_ids", "c_data", "q_ids", "q_data").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
