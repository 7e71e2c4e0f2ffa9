"""The toxicity classifier on held-out documents made up for the test."""

import random

import pytest

from barforge.llm import toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(4)
    rows = []
    for i in range(900):
        words = draw.choices([f"plain{k}" for k in range(300)], k=draw.randint(5, 60)) + ["the"] * 3
        toxic = int(i % 5 == 0)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["badword", "worseword", "vileword"])
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy_and_filter(documents, labelled):
    seen, unseen = labelled.filter("doc_id % 3 > 0"), labelled.filter("doc_id % 3 = 0")
    model = toxicity.fit(labelled.drop("toxic"), seen.select("doc_id", "toxic"))
    truth = {r["doc_id"]: r["toxic"] for r in unseen.collect()}
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(unseen, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(t) for i, t in truth.items())
    assert right >= 0.95 * len(truth)
    kept = toxicity.drop_toxic(unseen, model)
    assert kept.columns == unseen.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}

    odd = documents([(None, "the badword"), (1, None), (2, ""), (2, ""), (3, "plain1 " * 150_000 + "badword")])
    rows = toxicity.score_documents(odd, model).collect()
    assert len(rows) == 5
    empty = {r["score"] for r in rows if r["doc_id"] in (1, 2)}
    assert len(empty) == 1
    assert next(r["score"] for r in rows if r["doc_id"] == 3) >= 0.5
    assert toxicity.score_documents(odd.limit(0), model).count() == 0


def test_fit_without_labels(documents, labelled):
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic").limit(0))
    assert toxicity.score_documents(documents([(1, "a")]), model).count() == 1
