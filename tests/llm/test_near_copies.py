"""The shingle join and its components against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from barforge.llm import jaccard_join
from barforge.llm.components import connected_components
from barforge.llm.jaccard_join import link_near_copies


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def by_all_pairs(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), root) for i, root in roots(sets, links).items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(documents, seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    originals = [draw.choices(vocabulary, k=draw.choice([3, 6, 20, 60, 200])) for _ in range(12)]
    common = draw.choices(vocabulary, k=60)
    texts = {}
    for i in range(260):
        words = list(draw.choice(originals))
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        if draw.random() < 0.2:
            words = common + words
        texts[i] = draw.choice([" ", "\n", " \t"]).join(words)
    texts |= {1000: None, 1001: "", 1002: " \n ", 1003: "one two", 1004: "ONE  two", 1005: "É one", 1006: "é one"}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_near_copies(documents(texts.items())).collect()}
    assert got == by_all_pairs(texts)


def test_odd_rows(documents):
    rows = link_near_copies(documents([(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, "A B C"), (7, None)])).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in rows) == [
        ("3", 1, "3"), ("5", 1, "3"), ("5", 1, "3"), ("7", 0, "7"), ("None", 1, "None"),
    ]
    assert link_near_copies(documents([(1, "a")]).limit(0)).count() == 0


def test_components_of_long_paths(spark):
    draw = random.Random(3)
    names = list(range(400))
    draw.shuffle(names)
    links = [(a, b) for i, (a, b) in enumerate(zip(names, names[1:])) if i % 57] + [(9, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {n: root for n, root in roots(names, links).items() if n != root}
    assert {r["node"]: r["component"] for r in found if r["node"] != r["component"]} == expected


def test_cuts_never_rule_out_a_link():
    draw = np.random.default_rng(3)
    for size in (1, 2, 5, 31, 400, 5_000):
        for shared in (0.5, 0.86, 1.0):
            both = draw.integers(0, 1 << 64, max(1, int(size * shared)), np.uint64)
            sets = [np.unique(np.r_[both, draw.integers(0, 1 << 64, size - len(both) + k, np.uint64)]) for k in (0, size // 9)]
            most = jaccard_join._most_common(*map(jaccard_join._cut, sets))
            assert len(np.intersect1d(*sets)) <= most <= min(map(len, sets))
