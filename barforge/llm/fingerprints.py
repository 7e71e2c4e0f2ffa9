"""Document fingerprints from closed syncmers.

A window of five words is an anchor if, among the word pairs inside it, the one
with the smallest hash is the first or the last. That depends on these five
words only, so an edit elsewhere moves no anchor, and a passage has the same
anchors in every document. The fingerprint keeps the smallest anchor hashes of
the whole text; two fingerprints estimate how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a window, and in the pairs that are compared inside it.
WINDOW = 5
INNER = 2
#: Anchors in a fingerprint, each of eight hexadecimal digits.
KEPT = 64

#: Neighbours are found within ranges of this many ids.
IDS_TOGETHER = 1024
#: Ranges of ids up to which one row for each is broadcast; beyond it, Spark joins by shuffle.
BROADCAST_RANGES = 1_000_000


def with_anchors(docs: DataFrame, text: str = "text", name: str = "anchors") -> DataFrame:
    """Add the anchors of a text: an array of (hash, word), ``word`` being the place from 0.

    A text of fewer words than a window has one anchor, of all its words; a null
    text, or one without words, has none.
    """
    inside = WINDOW - INNER + 1
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    pairs = F.transform(
        F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))).alias("b")),
        lambda x: F.xxhash64(x["a"], x["b"]),
    )
    return (
        docs.withColumn("_words", words)
        .withColumn("_pairs", pairs)
        .withColumn(
            name,
            F.when(F.size("_words") == 0, F.expr("cast(array() as array<struct<hash:bigint,word:int>>)"))
            .when(F.size("_words") < WINDOW, F.array(F.struct(F.xxhash64("_words").alias("hash"), F.lit(0).alias("word"))))
            .otherwise(F.expr(f"""
                filter(
                    transform(slice(_pairs, 1, size(_pairs) - {inside}), (first, i) -> struct(
                        if(array_min(slice(_pairs, i + 1, {inside})) in (first, _pairs[i + {inside - 1}]),
                           xxhash64(slice(_pairs, i + 1, {inside})), null) as hash,
                        i as word)),
                    x -> x.hash is not null)""")),
        )
        .drop("_words", "_pairs")
    )


def fingerprint(anchors: str) -> Column:
    """The smallest distinct anchor hashes, in order, as hexadecimal digits."""
    hashes = F.transform(anchors, lambda x: F.right(F.lpad(F.hex(x["hash"]), 16, "0"), F.lit(8)))
    return F.array_join(F.slice(F.array_sort(F.array_distinct(hashes)), 1, KEPT), "")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two texts' anchors, from 0 to 1; 1 if both have none."""
    parts = [F.regexp_extract_all(x, F.lit("(.{8})"), F.lit(1)) for x in (a, b)]
    smallest = F.slice(F.array_sort(F.array_union(*parts)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(*parts), smallest))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(shared / F.greatest(F.size(smallest), F.lit(1)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller id; the first follows the last.

    Ids are whole numbers. They are dealt into ranges that are ordered apart; the
    first document of each range also stands at the end of the range before it.
    Documents with a null id have no neighbours.
    """
    known = docs.filter("doc_id is not null").withColumn("_range", F.expr(f"floor(doc_id / {IDS_TOGETHER})"))
    ranges = known.groupBy("_range").agg(F.max("doc_id").alias("_head"))
    in_turn = Window.orderBy(F.desc("_range"))
    heads = ranges.select(
        "_head",
        F.coalesce(F.lag("_range").over(in_turn), F.min("_range").over(Window.partitionBy())).alias("_before"),
    )
    heads = F.broadcast(heads) if ranges.count() <= BROADCAST_RANGES else heads
    places = F.expr("if(_before is null, array(struct(_range as r, false as guest)),"
                    " array(struct(_range as r, false as guest), struct(_before as r, true as guest)))")
    order = Window.partitionBy("_place.r").orderBy("_place.guest", F.desc("doc_id"), *columns[1:])
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    placed = (
        known.join(heads, F.col("doc_id") == F.col("_head"), "left")
        .withColumn("_place", F.explode(places))
        .select("*", *(c.alias(n) for n, c in following.items()))
        .filter(~F.col("_place.guest"))
        .select(*docs.columns, *following)
    )
    return placed.unionByName(docs.filter("doc_id is null"), allowMissingColumns=True)
