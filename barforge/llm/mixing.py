"""Mix the documents of several sources to target weights.

A source's target may be several times its size, so every document is first
taken as many whole times as the ratio says. What is left of the target is
filled by Pareto order sampling: each document draws random odds, these are
divided by the odds with which it should be included, and documents are taken
in that order until the target is reached. Inclusion odds grow with a document's
words, so long documents come first and short ones fill the rest. Where the next
document is too long for what is left, the order goes on past it. The draw is a
hash of the document, so a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.sources.store import materialize

#: Relative weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken.
MOST_COPIES = 3
#: Steps of the order in which a source's documents are summed up together.
STEPS = 1 << 14
#: A source is full when less than this share of its target is left.
CLOSE = 0.005

WORD = r"[^\x20\x09-\x0D]+"


def _random(columns: list[str]) -> F.Column:
    """A number between 0 and 1 that depends on the row only."""
    return (F.pmod(F.xxhash64(F.lit("mix"), *columns), F.lit(1 << 52)) + 0.5) / (1 << 52)


def _order() -> F.Column:
    """Random odds over inclusion odds, as a number from 0 to 1: small ones are taken first.

    A document's inclusion odds are those of its source times its own size, set against the mean size.
    """
    included = F.col("inclusion") / (1 - F.col("inclusion")) * F.greatest("size", F.lit(1)) / F.col("mean_size")
    odds = F.col("random") / (1 - F.col("random")) / included
    return F.when(F.col("inclusion") > 0, odds / (1 + odds)).otherwise(1.0)


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join what is known of each row's source; a null source is a source."""
    sources = sources.withColumnRenamed("source", "its_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["its_source"]), how).drop("its_source")


def _next_stretch(ordered: DataFrame, sources: DataFrame) -> DataFrame:
    """How far each source's documents fill its gap, in order: source, until and words.

    Only documents after ``start`` that fit the gap by themselves count. ``until`` is the
    place of the first one that doesn't fit after those before it, or null.
    """
    left = _with_source(ordered, sources.select("source", "start", "gap")).filter("order > start and size <= gap")
    so_far = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, 0)
    # Sum up by steps of the order first, then document by document in the step where the gap ends.
    steps = (
        left.groupBy("source", "gap", "step").agg(F.sum("size").alias("words"))
        .withColumn("reached", F.sum("words").over(so_far.orderBy("step")))
        .groupBy("source").agg(
            F.min(F.when(F.col("reached") > F.col("gap"), F.col("step"))).alias("last_step"),
            F.coalesce(F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))), F.lit(0)).alias("before"),
        )
    )
    steps = materialize(steps, "steps")
    within = (
        _with_source(left, steps).filter("step = last_step")
        .groupBy("source", "gap", "before", "order").agg(F.sum("size").alias("words"))
        .withColumn("reached", F.col("before") + F.sum("words").over(so_far.orderBy("order")))
        .groupBy("source").agg(
            F.min(F.when(F.col("reached") > F.col("gap"), F.col("order"))).alias("until"),
            F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))).alias("reached"),
        )
    )
    return _with_source(steps, within, "left").select("source", "until", F.coalesce("reached", "before").alias("words"))


def _is_taken() -> F.Column:
    """The document lies in one of its source's stretches and was short enough for it."""
    order, size = F.col("order"), F.col("size")
    return F.exists(
        "stretches", lambda s: (order > s["start"]) & (order < s["until"]) & (size <= s["gap"]) & (s["gap"] > 0)
    )


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """source, source_size, mean_size and target, in words; the targets add up to all sizes.

    Targets are in proportion to the weights, but none exceeds ``most`` times its
    source. Sources are gone through in the order in which a rising common level
    fills them: the level is highest at the first one that it doesn't fill.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    bound = F.col("source_size") * most
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0))
    return (
        sized.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.greatest(F.avg("size"), F.lit(1.0)).alias("mean_size")
        )
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(bound, F.col("weight") * F.max("level").over(everything)).cast("double"))
        .select("source", "source_size", "mean_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents with the number of times the mix takes each of them.

    Adds ``size`` (words that white space separates), ``source_size``, ``target``
    and ``copies``; columns of these names are replaced. Documents are taken in order
    as long as one fits what is left of the target, then one more if that comes closer
    to it. A null text has no words, and a null source is a source, the last by name.
    Equal rows are taken equally often. An empty table gives an empty one.
    """
    added = ["size", "source_size", "target", "copies"]
    others = [c for c in docs.columns if c not in added]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # The documents' own columns travel as one, so that no helper column can clash with them.
    drawn = docs.select(F.struct(*others).alias("kept"), "source", size.alias("size"), _random(["doc_id", "text"]).alias("random"))
    sized = materialize(drawn.select("source", "size", "random"), "sizes")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = materialize(
        source_targets(sized, weights, most)
        .withColumn("whole", F.floor(ratio)).withColumn("inclusion", ratio - F.col("whole"))
        .withColumn("gap", F.col("inclusion") * F.col("source_size")).withColumn("start", F.lit(-1.0))
        .withColumn("stretches", F.expr("cast(array() as array<struct<start: double, until: double, gap: double>>)")),
        "sources",
    )
    known = sources.select("source", "inclusion", "mean_size")
    ordered = _with_source(sized, known).withColumn("order", _order())
    ordered = materialize(ordered.select("source", "size", "random", "order", F.floor(F.col("order") * STEPS).alias("step")), "order")
    while not sources.filter((F.col("start") <= 1) & (F.col("gap") > F.col("target") * CLOSE)).isEmpty():
        stretch = F.struct("start", F.coalesce("until", F.lit(2.0)).alias("until"), "gap")
        filled = _with_source(sources, _next_stretch(ordered, sources), "left").select(
            *[c for c in sources.columns if c not in ("gap", "start", "stretches")],
            (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap"),
            F.coalesce("until", F.lit(2.0)).alias("start"),
            F.concat("stretches", F.array(stretch)).alias("stretches"),
        )
        sources = materialize(filled, "sources")

    off = F.abs(F.col("size") - F.col("gap"))
    extra = _with_source(ordered, sources.select("source", "gap", "stretches")).filter(~_is_taken() & (off < F.col("gap")))
    extra = extra.groupBy("source").agg(F.min(F.struct(off.alias("off"), "random", "size")).alias("extra"))
    sources = materialize(_with_source(sources, extra, "left"), "sources")
    taken = _is_taken() | F.expr("struct(random, size) <=> struct(extra.random, extra.size)")
    return (
        _with_source(drawn, sources).withColumn("order", _order())
        .withColumn("copies", F.col("whole") + taken.cast("long"))
        .select(*[F.col(f"kept.`{c}`") for c in others], *added)
    )
