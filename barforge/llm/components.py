"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has columns ``a`` and ``b``. Every round ties each node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, until
    all components are stars; the number of rounds grows with the logarithm of
    the longest path. Null nodes, loops and repeated links change nothing.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        tied = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = tied.filter("u <> v").distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("m"))
        tied = (
            tied.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
        )
        edges = materialize(tied.filter("u <> v").distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
