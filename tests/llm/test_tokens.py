"""Token counts and packing against the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm import packing, token_counts, vocabulary

ODD_TEXTS = [
    None, "", " ", "a", "hello world  foo\n\nbar \n x", "don't we're 're 'r I'll  'll",
    "a<|endoftext|>b  <|endoftext|> <|endo", "--------------===", "  \t\t  x", "café \U0001f600 中文字",
    " " * 200 + "a", "1234567 89,0.1", "\x1c!\x1c a\x85b c", "x" * 5000, "the same text", "the same text",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary.default_vocabulary())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(documents, library):
    rows = [*enumerate(ODD_TEXTS), (None, "null id")]
    got = {r["doc_id"]: r for r in token_counts.count_tokens(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i]["n_tokens"] == len(ids_of(library, text))
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_every_prefix_and_budget(library):
    encoder = vocabulary.encoder(vocabulary.default_vocabulary())
    draw = random.Random(1)
    parts = ["a", "re", "'", " ", "  ", "\n", "!", "1", "é", "the", "ing", "<|endoftext|>", "\t", ".", "ll", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(300)]
    for text in texts + [t for t in ODD_TEXTS if t and len(t) < 300]:
        counts = token_counts.PrefixCounts(text, encoder.token_bytes[encoder.encode(text)].tobytes())
        exact = [len(ids_of(library, text[:n])) for n in range(len(text) + 1)]
        assert [counts.tokens_at(n) for n in range(len(text) + 1)] == exact
        for budget in range(exact[-1] + 2):
            assert counts.longest_within(budget) == max(n for n, c in enumerate(exact) if c <= budget)


def test_packing_round_trip(spark, documents, library):
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join(["word"] * draw.randint(0, 900)) for _ in range(80)]
    docs = documents(enumerate(texts))
    placed = packing.pack_documents(docs)
    rows = placed.collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = [*ids_of(library, texts[r["doc_id"]]), 2][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
        assert whole.get(r["doc_id"], 0) == r["start"]
        assert r["length"] == 1024 or r["piece"] == 0
        whole[r["doc_id"]] = r["start"] + r["length"]
    assert whole == {i: len(ids_of(library, t)) + 1 for i, t in enumerate(texts)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024
    assert len(filled) <= -(-sum(filled.values()) // 1024) * 1.1 + 1
    built = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequence_tokens(docs, placed).collect()}
    assert built == filled


def test_packing_odd_rows(documents):
    rows = packing.pack_documents(documents([(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, None)])).collect()
    assert len(rows) == 5
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 5
    assert packing.pack_documents(documents([(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_close_to_the_bound(seed):
    draw = random.Random(seed)
    counts = {}
    for _ in range(draw.choice([1, 5, 300, 3000])):
        length = draw.choice([draw.randint(1, 1024), draw.randint(1, 300), 1024])
        counts[length] = counts.get(length, 0) + draw.choice([1, 3, 40])
    runs = packing.plan_sequences(counts)
    starts = {}
    for length, first, each, sequence, place in runs.tolist():
        starts.setdefault(length, []).append((first, each, sequence, place))
    spans = {}
    for length, n in counts.items():
        for number in range(n):
            first, each, sequence, place = max(r for r in starts[length] if r[0] <= number)
            ahead, slot = divmod(number - first, each)
            spans.setdefault(sequence + ahead, []).append((place + slot * length, length))
    for parts in spans.values():
        at = 0
        for place, length in sorted(parts):
            assert place == at
            at += length
        assert at <= 1024
    least = max(-(-sum(s * n for s, n in counts.items()) // 1024), sum(n for s, n in counts.items() if s > 512))
    assert len(spans) <= 1.1 * least + 7


def test_very_long_white_space(documents):
    """Blanks and line breaks without end are counted and packed like any other text."""
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 2_000_000, 3: "c d"}
    exact = Tokenizer.from_file(vocabulary.default_vocabulary())
    expected = {i: len(exact.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    counted = token_counts.count_tokens(documents(texts.items())).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counted} == expected
    pieces = packing.pack_documents(documents(texts.items())).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"]: r["n"] - 1 for r in pieces} == expected
