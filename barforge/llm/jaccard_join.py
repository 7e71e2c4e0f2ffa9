"""Find documents that share most of their five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of 0.75 or
more. Such sets share a shingle among the rarest quarter of each, so documents
are joined on these prefixes only, rare shingles first. Lengths and positions
of a shared shingle bound what two sets can have in common. Cuts through both
sets at the same places bound it again, as no shingle is shared across a cut.
Only the pairs that are left are compared in full, once each.

Copies are folded into one set first. Groups of near copies need no comparison
of all pairs: every document that shares a shingle is compared with the one
that has the fewest rarer shingles, and afterwards only documents that are
still in different components are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.bloom import keep_possible
from barforge.llm.components import connected_components
from barforge.llm.shingles import mix, shingle_sets
from barforge.sources.store import materialize

#: Counters of shingle frequencies. Shingles that share one count as equally frequent,
#: which changes the order of the prefixes and so the work, but no result.
COUNTERS = 1 << 18
_COUNTER_SHIFT = np.uint64(64 - 18)
_KEPT_BITS = np.uint64(63 - 18)


#: Whether sets of n1 and n2 shingles can link, if their first common one is at places p1 and p2.
LENGTHS_ALLOW = "4 * least(n1, n2) >= 3 * greatest(n1, n2)"
PLACES_ALLOW = "7 * least(n1 - p1, n2 - p2) >= 3 * (n1 + n2)"


def _cut(shingles: np.ndarray) -> bytes:
    """How many of a document's shingles lie in each of equal parts of the hash range.

    There are about two in a part, so one byte holds their number.
    """
    bits = max(1, (len(shingles) // 2).bit_length())
    return np.bincount(shingles >> np.uint64(64 - bits), minlength=1 << bits).astype(np.uint8).tobytes()


def _most_common(a: bytes, b: bytes) -> int:
    """How many shingles two documents can share at most, by the numbers in their parts."""
    parts = min(len(a), len(b))
    x, y = (np.frombuffer(c, np.uint8).reshape(parts, -1).sum(1, dtype=np.int64) for c in (a, b))
    return int(np.minimum(x, y).sum())


def _texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit signature (s1, s2) and the cuts of each document's shingle set.

    After these rows, every task adds how many shingles it met by counter
    (``counter``, ``met``), so that one pass over the texts gives both.
    """
    names = ["doc_id", "n_shingles", "s1", "s2", "cuts", "counter", "met"]

    def rows(batches):
        counts, doc_id = np.zeros(COUNTERS, np.int64), None
        for batch in batches:
            doc_id = batch.column("doc_id")
            found = list(shingle_sets(_texts(batch)))
            if found:
                counts += np.bincount(np.concatenate(found) >> _COUNTER_SHIFT, minlength=COUNTERS)
            sums = [(x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)) for x in found]
            signature = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            columns = [pa.array(map(len, found), pa.int64()), *map(pa.array, signature.T.copy())]
            columns.append(pa.array(map(_cut, found), pa.binary()))
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([doc_id, *columns, none, none], names=names)
        met = np.flatnonzero(counts)
        if len(met):
            none = pa.nulls(len(met), pa.int64())
            ids = pa.nulls(len(met), doc_id.type)
            columns = [ids, none, none, none, pa.nulls(len(met), pa.binary()), pa.array(met), pa.array(counts[met])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(
        rows,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()},"
        " n_shingles long, s1 long, s2 long, cuts binary, counter long, met long",
    )


def prefixes(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """doc_id, n and the rarest quarter of each document's shingles, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity.astype(np.uint64) << _KEPT_BITS)
    kept = (np.uint64(1) << _KEPT_BITS) - np.uint64(1)

    def rows(batches):
        rank = shared.value
        for batch in batches:
            sizes, first = [], []
            for found in shingle_sets(_texts(batch)):
                order = np.sort(rank[found >> _COUNTER_SHIFT] | (found & kept))
                sizes.append(len(found))
                first.append(order[: len(found) // 4 + 1])
            ends = np.cumsum([0, *map(len, first)])
            values = np.concatenate(first).view(np.int64) if first else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                ],
                names=["doc_id", "n", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        rows,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n int, prefix array<long>",
    )


def _share(batches):
    """Of rows sorted by shingle, those whose shingle another row has, with the shingle's first row.

    Only one row is held from batch to batch, however many share a shingle.
    """
    first, first_sent = None, False
    for batch in batches:
        carried = first is not None
        rows = pa.concat_batches([first, batch]) if carried else batch
        if not len(rows):
            continue
        token = rows.column("token").to_numpy()
        begins = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        sizes = np.diff([*begins, len(rows)])
        group_first, many = np.repeat(begins, sizes), np.repeat(sizes > 1, sizes)
        if carried and first_sent:
            many[0] = False
        sent = np.flatnonzero(many)
        firsts = rows.take(pa.array(group_first[sent]))
        columns = [*rows.take(pa.array(sent)).columns, *(firsts.column(c) for c in ("p", "n", "doc_id"))]
        yield pa.RecordBatch.from_arrays(columns, names=["token", "p", "n", "doc_id", "p1", "n1", "first_id"])
        first_sent = bool(sizes[-1] > 1) or (carried and first_sent and len(begins) == 1)
        first = rows.slice(int(begins[-1]), 1)


def _may_link(batches):
    """The pairs that can link by the cuts through their shingle sets."""
    for batch in batches:
        sides = zip(*(batch.column(c).to_pylist() for c in ("cuts_a", "cuts_b", "n_shingles_a", "n_shingles_b")))
        possible = [7 * _most_common(a, b) >= 3 * (n1 + n2) for a, b, n1, n2 in sides]
        yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))


def _compare(batches):
    """The pairs whose shingle sets link."""
    for batch in batches:
        linked = []
        for x, y in zip(shingle_sets(_texts(batch, "text_a")), shingle_sets(_texts(batch, "text_b"))):
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(common > 0 and 100 * common >= 75 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with the columns of both documents, named with _a and _b."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Most documents are in no pair; the filter spares them the shuffle.
    rows = materialize(keep_possible(rows, ids, "doc_id"), "sides")
    for side in ("a", "b"):
        names = [side if c == "doc_id" else f"{c}_{side}" for c in rows.columns]
        pairs = pairs.join(rows.toDF(*names), side)
    return pairs


def verify(pairs: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of document ids that link; ``members`` has the documents' cuts."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    pairs = materialize(pairs.distinct(), "pairs")
    cut = _with_both(pairs, members.select("doc_id", "n_shingles", "cuts"))
    possible = materialize(cut.mapInArrow(_may_link, f"a {doc_id}, b {doc_id}").distinct(), "possible")
    both = _with_both(possible, docs.select("doc_id", "text"))
    return materialize(both.mapInArrow(_compare, f"a {doc_id}, b {doc_id}"), "links")


def link_near_copies(docs: DataFrame) -> DataFrame:
    """Group documents by links: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Words are what white space separates, with A-Z as a-z; a text of
    fewer than five words is one shingle. A text without words, or a null one,
    has no shingles and no links. Rows with equal ids are one document with the
    links of all its texts. A null id takes part in nothing and gets a null
    component. Other columns are ignored; an empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    described = materialize(describe(docs), "described")
    # At most COUNTERS rows, whatever the corpus.
    met = described.filter("counter is not null").groupBy("counter").agg(F.sum("met").alias("met")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[met["counter"].to_numpy(np.int64)] = met["met"]
    rarity = np.empty(COUNTERS, np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(COUNTERS)

    members = described.filter("counter is null").drop("counter", "met")
    sets = (
        members.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("s1", "s2").agg(F.min("doc_id").alias("set_id"))
    )
    postings = (
        prefixes(docs, rarity)
        .join(sets.select(F.col("set_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select("doc_id", "n", F.posexplode("prefix").alias("p", "token"))
        .select("token", "p", "n", "doc_id")
    )
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    shared = materialize(
        postings.repartition("token").sortWithinPartitions("token", "p", "n", "doc_id").mapInArrow(
            _share, f"token long, p int, n int, doc_id {doc_id}, p1 int, n1 int, first_id {doc_id}"
        ),
        "shared",
    ).filter("doc_id <> first_id")
    near_first = shared.withColumnsRenamed({"p": "p2", "n": "n2"}).filter(LENGTHS_ALLOW).filter(PLACES_ALLOW)
    links = verify(near_first.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")), docs, members)
    groups = connected_components(links)

    grouped = shared.join(groups.toDF("doc_id", "component"), "doc_id", "left").select(
        "token", "p", "n", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    apart = grouped.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    grouped = materialize(grouped.join(apart.filter("x <> y").select("token"), "token", "left_semi"), "apart")
    others = (
        grouped.toDF("token", "p1", "n1", "a", "c1")
        .join(grouped.toDF("token", "p2", "n2", "b", "c2"), "token")
        .filter("c1 < c2").filter(LENGTHS_ALLOW).filter(PLACES_ALLOW)
    )
    more = verify(others.select("a", "b"), docs, members)
    groups = connected_components(links.union(more)).toDF("set_id", "component")
    return (
        members.join(sets, ["s1", "s2"], "left")
        .join(groups, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id"))
            .when(F.col("doc_id").isNotNull(), F.coalesce("component", "set_id"))
            .alias("component_id"),
        )
    )
