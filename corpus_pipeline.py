"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents for the
next one; `run` writes every stage's result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import jaccard_join, jobs, line_dedup, mixing, packing, toxicity
from barforge.sources.store import materialize
from barforge.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier, fitted to the labelled ones, calls toxic."""
    labels = read_table(spark, root, "labels").filter(f"not {jobs.HELD_OUT}")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out of documents that an earlier document has."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cleaned = line_dedup.drop_recurring_lines(docs.select("doc_id", "text", others))
    now = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[(now[c] if c in now else F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    repeats = jaccard_join.link_near_copies(docs).filter("component_id < doc_id").select("doc_id")
    return docs.join(repeats.distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights in the mix."""
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    mixed = mixing.mix_sources(whole).filter("copies > 0")
    return mixed.select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_recurring_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents: where each piece of the mix lies in its sequence."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "stage")
    return docs
