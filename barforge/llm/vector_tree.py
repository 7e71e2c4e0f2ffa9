"""Approximate nearest vectors by inner product, through a tree of clusters.

A tree of k-means clusters is fitted to a bounded sample; every vector then lies in
one of its leaves. A query walks the tree best bin first: a priority queue holds the
clusters seen so far, and the one whose centre has the highest inner product with the
query is opened next. How many leaves a search visits is measured, not guessed: for some
queries all vectors are compared, and visits are widened until the leaves visited
hold the wanted share of their true neighbours.

To search, leaves that lie side by side are put together in tiles of bounded size, and
a leaf that is too large takes several. A query is sent to the tiles that hold its leaves.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.sources.store import materialize

#: Most vectors that the tree is fitted to, sampled vectors in a leaf, and clusters in a cluster.
SAMPLE = 32_768
LEAF = 64
BRANCHES = 16
#: Queries for which all vectors are compared, to measure how many leaves must be visited.
MEASURED = 256
#: Most vectors in a tile, and how many of them are compared with so many queries at a time.
TILE = 131_072
VECTORS = 4096
QUERIES = 256

_FOUND = "query_id long, vec_id long, score double, leaf int"


@dataclass
class Tree:
    """Clusters: their centres, children, and (for leaves) number; cluster 0 holds all."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray
    n_leaves: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the top, always the child with the nearest centre."""
        leaf = np.empty(len(vectors), np.int32)
        open_ = [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            below = self.children[node]
            if not below:
                leaf[rows] = self.leaf[node]
                continue
            nearest = _nearest(vectors[rows], self.centres[below])
            open_ += [(child, rows[nearest == i]) for i, child in enumerate(below) if (nearest == i).any()]
        return leaf

    def walk(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, the leaves in the order in which it opens them."""
        for scores in -(queries @ self.centres.T):
            yield self._open(scores.tolist())

    def _open(self, cost: list[float]) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (cost[child], child))
            else:
                yield int(self.leaf[node])


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def _split(vectors: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """The k-means cluster of each vector."""
    centres = vectors[draw.choice(len(vectors), k, replace=False)]
    for _ in range(8):
        cluster = _nearest(vectors, centres)
        for i in np.unique(cluster):
            centres[i] = vectors[cluster == i].mean(0)
    return _nearest(vectors, centres)


def grow(sample: np.ndarray) -> Tree:
    """Cluster the sample, and every cluster again, until at most LEAF of its vectors are left."""
    draw = np.random.default_rng(0)
    centres, children, leaf, members, n_leaves = [sample.mean(0)], [[]], [-1], [sample], 0
    for node, inside in enumerate(members):  # grows as clusters are split
        if len(inside) > LEAF:
            cluster = _split(inside, min(BRANCHES, -(-len(inside) // LEAF)), draw)
            parts = [inside[cluster == i] for i in np.unique(cluster)]
            if len(parts) > 1:
                children[node] = list(range(len(members), len(members) + len(parts)))
                centres += [part.mean(0) for part in parts]
                children += [[] for _ in parts]
                leaf += [-1] * len(parts)
                members += parts
                continue
    # Number leaves from left to right, so that neighbours in the tree have neighbouring numbers.
    walk = [0]
    while walk:
        node = walk.pop()
        if children[node]:
            walk += reversed(children[node])
        else:
            leaf[node], n_leaves = n_leaves, n_leaves + 1
    return Tree(np.array(centres), children, np.array(leaf), n_leaves)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k`` best rows of (query, vec_id, score, leaf); ties to the smaller id."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["query"]))]
    starts = np.flatnonzero(np.diff(found["query"], prepend=-1))
    place = np.arange(len(found)) - np.repeat(starts, np.diff([*starts, len(found)]))
    return found[place < k]


_ROW = np.dtype([("query", np.int64), ("vec_id", np.int64), ("score", np.float64), ("leaf", np.int32)])


def _compare(queries, query_ids, vectors, ids, leaves, k, visited=None, known=None) -> np.ndarray:
    """The ``k`` best of ``vectors`` for each query, and of what is ``known`` so far.

    ``visited`` says for each query and leaf whether the query looks there.
    """
    found = [known] if known is not None else []
    for at in range(0, len(ids), VECTORS):
        v, i, leaf = (x[at : at + VECTORS] for x in (vectors, ids, leaves))
        asked = np.arange(len(queries)) if visited is None else np.flatnonzero(visited[:, np.unique(leaf)].any(1))
        if not len(asked):
            continue
        scores = queries[asked] @ v.T
        if visited is not None:
            scores[~visited[asked][:, leaf]] = -np.inf
        scores[query_ids[asked, None] == i] = -np.inf
        # A little slack: equal vectors must not differ by how the product was rounded.
        worst = np.partition(scores, -k, axis=1)[:, [-k]] if len(i) > k else np.full((len(asked), 1), -np.inf)
        q, c = np.nonzero((scores >= worst - 1e-12 * np.abs(np.where(np.isfinite(worst), worst, 0))) & (scores > -np.inf))
        new = np.empty(len(q), _ROW)
        new["query"], new["vec_id"], new["leaf"] = asked[q], i[c], leaf[c]
        new["score"] = np.concatenate(
            [(queries[asked[q[s : s + 65536]]] * v[c[s : s + 65536]]).sum(1) for s in range(0, len(q), 65536)] or [[]]
        )
        found = [_best(np.concatenate([*found, new]), k)]
    return found[0] if found else np.empty(0, _ROW)


def _as_batch(found: np.ndarray, query_ids: np.ndarray) -> pa.RecordBatch:
    columns = query_ids[found["query"]], found["vec_id"], found["score"], found["leaf"]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["query_id", "vec_id", "score", "leaf"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def needed_visits(placed: DataFrame, tree: Tree, is_query: str, k: int, recall: float) -> int:
    """How many leaves queries must visit to find the share ``recall`` of their true neighbours."""
    measured = placed.filter(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).select("vec_id", "v").toArrow()
    if not len(measured):
        return 1
    queries, query_ids = _vectors(measured.combine_chunks().to_batches()[0]), measured.column("vec_id").to_numpy()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            ids, leaves = (batch.column(c).to_numpy() for c in ("vec_id", "leaf"))
            known = _compare(queries, query_ids, _vectors(batch), ids, leaves, k, known=known)
        if known is not None:
            yield _as_batch(known, query_ids)

    true = _ranked(placed.mapInArrow(scan, _FOUND), k).select("query_id", "leaf").toArrow()
    if not len(true):
        return 1
    order = np.array([list(leaves) for leaves in tree.walk(queries)])
    row = {query: i for i, query in enumerate(query_ids.tolist())}
    at = np.argsort(order, axis=1)[[row[q] for q in true.column("query_id").to_pylist()], true.column("leaf").to_numpy()]
    return int(np.sort(at)[int(np.ceil(recall * len(at))) - 1]) + 1


def nearest(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.95) -> DataFrame:
    """About the ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors`` has a long ``vec_id`` and ``v``, an array of finite numbers of one length;
    ``is_query`` is an SQL condition for the queries, each of which searches all rows but
    those with its own id. Scores are exact; ``recall`` is the share of true neighbours
    found, as measured on up to 256 queries. Equal scores rank by id. Rows without
    an id or with a null vector take no part; of repeated rows one is kept. Leaves with
    fewer than ``k`` vectors in all are never enough: a query then opens more. Other
    columns are ignored; an empty table gives an empty one.
    """
    known = vectors.filter("vec_id is not null and v is not null").select("vec_id", "v").distinct()
    known = materialize(known, "vectors")
    total = known.count()
    if not total:
        return known.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0d as score")
    sample = known.filter(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(total)) < SAMPLE).limit(2 * SAMPLE)
    tree = grow(_vectors((sample if total > SAMPLE else known).select("v").toArrow().combine_chunks().to_batches()[0]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(_vectors(batch))))

    placed = materialize(known.mapInArrow(place, known.select("vec_id", "v", F.lit(0).alias("leaf")).schema), "placed")
    sizes = np.zeros(tree.n_leaves, np.int64)
    for row in placed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    visits = needed_visits(placed, tree, is_query, k, recall)

    # Leaves side by side share a tile; one that is too large takes several.
    partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    room = min(TILE, max(VECTORS, -(-total // partitions)))
    pieces = np.maximum(1, -(-sizes // room))
    first, tile, filled = np.zeros(tree.n_leaves, np.int64), 0, 0
    for leaf, size in enumerate(sizes):
        if filled and filled + size > room:
            tile, filled = tile + 1, 0
        first[leaf] = tile
        filled += size
        if pieces[leaf] > 1:
            tile, filled = tile + pieces[leaf], 0

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors to their tile, and queries to the tiles of the leaves that they visit."""
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            tiles = first[leaves] + np.arange(len(batch)) % pieces[leaves]
            yield _to_tiles(batch, tiles, False, leaves[:, None])

    def enough(leaves: Iterator[int]) -> np.ndarray:
        opened, held = [], 0
        for leaf in leaves:
            opened.append(leaf)
            held += sizes[leaf]
            if len(opened) >= visits and held > k:
                break
        return np.sort(opened)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_tile = defaultdict(list)
            for row, leaves in enumerate(map(enough, tree.walk(_vectors(batch)))):
                tiles, at = np.unique(first[leaves], return_index=True)
                for tile, listed in zip(tiles, np.split(leaves, at[1:])):
                    by_tile[tile].append((row, listed))
            for tile, asked in by_tile.items():
                rows, listed = zip(*asked)
                # A leaf that takes several tiles has them for itself.
                for piece in range(pieces[listed[0][0]]):
                    yield _to_tiles(batch.take(pa.array(rows)), np.full(len(rows), tile + piece), True, listed)

    schema = "tile long, asks boolean, vec_id long, v array<double>, leaves array<int>"
    both = placed.mapInArrow(send, schema).union(placed.filter(is_query).mapInArrow(ask, schema))
    dealt = both.repartitionById(partitions, F.expr(f"cast(tile % {partitions} as int)"))
    found = dealt.sortWithinPartitions("tile", "asks").mapInArrow(_search(k, tree.n_leaves), _FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _to_tiles(batch: pa.RecordBatch, tiles: np.ndarray, asks: bool, leaves) -> pa.RecordBatch:
    columns = [
        pa.array(tiles),
        pa.array(np.full(len(batch), asks)),
        batch.column("vec_id"),
        batch.column("v").cast(pa.list_(pa.float64())),
        pa.array(list(leaves), pa.list_(pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["tile", "asks", "vec_id", "v", "leaves"])


def _search(k: int, n_leaves: int):
    """Compare queries with the vectors of their tile, which arrive before them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, waiting, ready = -1, [], None
        for batch in batches:
            tiles, asks = batch.column("tile").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            borders = np.flatnonzero(np.diff(tiles * 2 + asks)) + 1
            for at, end in zip([0, *borders], [*borders, len(batch)]):
                part = batch.slice(at, end - at)
                if not len(part):
                    continue
                if tiles[at] != tile:
                    tile, waiting, ready = tiles[at], [], None
                if not asks[at]:
                    waiting.append((_vectors(part), part.column("vec_id").to_numpy(), part.column("leaves").flatten().to_numpy()))
                    continue
                if ready is None and waiting:
                    vectors, ids, leaves = map(np.concatenate, zip(*waiting))
                    order = np.lexsort((ids, leaves))
                    waiting, ready = [], (vectors[order], ids[order], leaves[order])
                for start in range(0, len(part) if ready else 0, QUERIES):
                    asked = part.slice(start, QUERIES)
                    visited = np.zeros((len(asked), n_leaves), bool)
                    lists = asked.column("leaves")
                    rows = np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())
                    visited[rows, lists.flatten().to_numpy()] = True
                    query_ids = asked.column("vec_id").to_numpy()
                    yield _as_batch(_compare(_vectors(asked), query_ids, *ready, k, visited), query_ids)

    return search
