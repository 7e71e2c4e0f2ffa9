"""Corpus jobs over a folder of tables: (spark, folder) -> result."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import (
    centroids,
    fingerprints,
    jaccard_join,
    license_scan,
    line_dedup,
    mixing,
    packing,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
    vector_search,
    vector_tree,
)
from barforge.sources.store import materialize
from barforge.sources.tables import read_table

#: A text of more tokens doesn't fit the context of a small model.
TOKEN_LIMIT = 512


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"))
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return jaccard_join.link_near_copies(read_table(spark, root, "documents"))


#: Whether a document is kept apart from training, to measure the classifier.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Classifier:
    """A classifier fitted to labelled documents that aren't held out."""
    labels = read_table(spark, root, "labels").filter(f"not {HELD_OUT}")
    return toxicity.fit(read_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    scored = toxicity.score_documents(read_table(spark, root, "documents"), toxicity_model(spark, root))
    return scored.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


#: Hosts and path beginnings whose pages are wanted or not.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page by the URL rules."""
    listed = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    return url_filter.judge_pages(read_table(spark, root, "pages"), rules)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product.

    Components are counted in steps of 1/64, so that scores are exact.
    """
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = read_table(spark, root, "embeddings").filter(finite).select("vec_id", steps.alias("v"))
    return vector_search.exact_top_k(vectors, "vec_id % 20 = 0", k=20)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have."""
    cleaned = line_dedup.drop_recurring_lines(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_dropped", "text")


def fingerprint_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, and again with its last third replaced by another's text.

    Shows how far an edit moves a fingerprint, against the distance to another document.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_anchors(docs)
    docs = docs.select("doc_id", "text", fingerprints.fingerprint("anchors").alias("fingerprint"))
    docs = fingerprints.with_next(docs, ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr(
        "concat(left(text, cast(n_chars - n_chars div 3 as int)), left(coalesce(next_text, ''), cast(n_chars div 3 as int)))"
    )
    docs = fingerprints.with_anchors(docs.withColumn("edited", edited), "edited")
    docs = docs.withColumn("edited_fingerprint", fingerprints.fingerprint("anchors"))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


#: Components of an embedding.
DIMENSIONS = 64


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of the usual length without null, infinite or undefined components."""
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return read_table(spark, root, "embeddings").filter(f"size(embedding) = {DIMENSIONS} and {finite}")


def _in_steps(steps: int) -> Column:
    """The embedding with components counted in steps of 1/``steps``, rounded down."""
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))


def _digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """Code every embedding in four bytes, and show what that loses, in all and for each label."""
    vectors = _embeddings(spark, root).select("vec_id", "label", _in_steps(1024).cast("array<double>").alias("v"))
    coded = vector_codes.compress(vectors)
    codes = materialize(coded.vectors, "codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.concat_ws("", digits).alias("code"),
        "error",
        "label_error",
        F.lit(_digest(coded.codebooks)).alias("codebooks_sha256"),
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding, the 20 others that look nearest by inner product."""
    vectors = _embeddings(spark, root).filter("exists(embedding, x -> x <> 0)")
    return vector_tree.nearest(vectors.select("vec_id", F.col("embedding").alias("v")), "vec_id % 20 = 0", k=20)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings, and how tight they are."""
    vectors = _embeddings(spark, root).select("vec_id", _in_steps(1024).alias("v"))
    found = centroids.cluster_vectors(vectors, seeds="sha2(concat('3:', vec_id), 256)", k=8)
    facts = [(int(inertia), _digest(centroid)) for inertia, centroid in zip(found.inertia, found.centroids)]
    of_cluster = F.array(*[F.struct(F.lit(i).alias("inertia"), F.lit(d).alias("digest")) for i, d in facts or [(0, "")]])
    fact = F.get(of_cluster, "cluster")
    return found.members.select(
        "vec_id",
        "cluster",
        "distance",
        fact["inertia"].cast("long").alias("cluster_inertia"),
        F.lit(int(found.inertia.sum())).cast("long").alias("inertia"),
        fact["digest"].alias("centroid_sha256"),
    )
