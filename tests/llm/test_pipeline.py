"""The corpus pipeline's stages over the test tables, and over rows that are hard to handle."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barforge.sources.tables import read_table


def test_stages_keep_the_columns(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
        assert docs.count() > 0.3 * before, name


def test_whole_run_fills_sequences(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    filled = {r["sequence_id"]: r["sum(length)"] for r in packed.groupBy("sequence_id").sum("length").collect()}
    assert filled and max(filled.values()) <= 1024


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[1:-1])
def test_hard_rows(spark, sf001, name, stage):
    """Nulls, empty texts, ties, repeated rows, no rows, and columns named like a stage's own."""
    clashing = ["n_dropped", "size", "target", "copies", "copy", "cut", "kept", "component_id", "version"]
    text = "one line of this text is long enough to be told apart from others"
    made_up = [(1, text, "a"), (2, None, "a"), (3, "", None), (4, "short", None), (4, "short", None), (5, "b " * 3000, "c")]
    rows = [(i, t, "en", source, len(t or ""), *clashing) for i, t, source in made_up]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in clashing)
    docs = spark.createDataFrame(rows, schema)
    result = stage(spark, docs, sf001)
    assert result.columns == docs.columns and stage(spark, docs.limit(0), sf001).count() == 0
    assert {tuple(r) for r in result.select(*clashing).collect()} == {tuple(clashing)}
    if name != "source mix":
        assert {1, 4, 5} <= {r["doc_id"] for r in result.collect()}
        assert result.where(F.col("n_chars") != F.length("text")).count() == 0
