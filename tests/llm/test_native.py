"""Licence notices, URL rules, recurring lines, fingerprints and mixing against plain Python."""

import re

from pyspark.sql import functions as F

from barforge.llm import fingerprints, license_scan, line_dedup, mixing, url_filter


def test_license_places(documents):
    texts = {
        1: "Foo. Released under the MIT License.", 2: "under the mit under the MIT-license; cc by nc CC BY-NC 4.0",
        3: None, 4: "", 5: "the the the license mit under", 6: "Apache License, Version 2.0 é " + "x " * 5000 + "cc by nc",
        7: "GNU General Public License, version 3", 8: "license " * 3000,
    }
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(documents(texts.items())).collect()}
    for i, text in texts.items():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places, labels = [], set()
        for label, _, phrase in license_scan.BASE_TEMPLATES:
            phrase = phrase.split()
            own = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
            places += own
            labels |= {label} if own else set()
        got = rows[i]
        assert (got["n_words"], got["n_base"], got["base_labels"]) == (len(words), len(places), ",".join(sorted(labels)))
        assert (got["first_word"], got["last_word"]) == (min(places, default=None), max(places, default=None))
        assert labels <= set(got["labels"].split(",")) | {""}
    assert rows[7]["labels"] == "gpl-3"
    assert rows[1]["score"] == 1 and rows[3]["score"] == 0
    assert license_scan.scan_licenses(documents([(1, "a")]).limit(0)).count() == 0


def test_license_texts_and_file_headers(documents):
    header = "the GNU {}General Public License as published by\n# the Free Software Foundation; either version {} of the License"
    texts = {
        1: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        2: header.format("", 2), 3: header.format("", 3), 4: header.format("Lesser ", "2.1"),
        5: "Creative Commons Attribution-ShareAlike 4.0 International",
        6: "GNU Lesser General Public License, version 3", 7: "GNU Affero General Public License version 3",
        8: header.format("Affero ", 3),
    }
    rows = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(documents(texts.items())).collect()}
    assert rows == {1: "mit", 2: "gpl-2", 3: "gpl-3", 4: "lgpl", 5: "cc-by-sa", 6: "lgpl", 7: "agpl", 8: "agpl"}


def test_license_score_is_that_of_the_best_place(documents):
    text = "It is under the MIT license, see below. Released under the MIT license. Not under the MIT license."
    assert license_scan.scan_licenses(documents([(1, text)])).first()["score"] == 1


def test_url_rules(spark):
    listed = [("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/1", "allow"), ("com/de", "block"), ("com/de", "block")]
    urls = [
        None, "", "no scheme", "http://a.org", "http://a.org/", "HTTP://B.A.ORG/x/?q", "http://b.a.org/x/12#f",
        "http://xa.org/x/1", "http://x.com/de?u=http://a.org/", "http://x.com/fr", "http://com/deep", "://org/",
        "http://a.org:80/x/", "http://" + "a." * 3000 + "org/x", "http://x.com/fr",
    ]
    pages = spark.createDataFrame([(i, u, "html", "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    rows = url_filter.judge_pages(pages, spark.createDataFrame(listed, "rule string, verdict string")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        url = urls[row["page_id"]] or ""
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1] if "://" in url else "").groups()
        host = host.lower()
        fitting = [
            (len(rule), rule, verdict) for rule, verdict in listed for h, p in [rule.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)
        ]
        expected = max(fitting)[1:] if fitting else (None, "allow")
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *expected)


def test_recurring_lines(documents):
    passage = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i % 7)}" for i in range(60))
    edited = passage.replace("wordff", "other", 1)
    texts = {
        1: f"own line of the first\n{passage}\nPage 3 of 10 pages", 2: f"{passage}\nown line of the second",
        3: f"another one by the third\n{edited}\nPage 4 of 10 pages", 4: None, 5: "", 6: "Yes.", 7: "Yes.", 8: passage,
    }
    rows = {r["doc_id"]: r for r in line_dedup.drop_recurring_lines(documents([*texts.items(), (None, passage)])).collect()}
    assert rows[1]["text"] == texts[1]
    assert rows[2]["text"] == "own line of the second"
    assert rows[3]["text"] == "another one by the third"
    assert rows[4]["text"] is None and rows[5]["text"] == "" and rows[7]["text"] == "Yes."
    assert rows[8]["text"] == "" and rows[None]["text"] == passage
    assert rows[3]["n_dropped"] == 2 and rows[1]["score"] == "kept"
    assert line_dedup.drop_recurring_lines(documents([(1, "a")]).limit(0)).count() == 0


def test_copied_passages_inside_other_lines(documents):
    def sentences(name, n):
        return [" ".join(f"{name}{chr(97 + i)}{chr(97 + k * (i + 3) % 26)}" for k in range(12)) + "." for i in range(n)]

    passage, own = sentences("old", 12), sentences("new", 4)
    edited = [s.replace("oldc", "Oldc", 1).replace("oldi", "Oldi", 1) for s in passage]
    added = [passage[0].replace(" ", " added ", 1), *passage[1:]]
    chinese = ["这是一个只为测试而写的很长的句子，里面没有空格，也没有数字。", "第二个句子同样很长，它在每一篇文章里都是一样的，没有变化。"]
    texts = {
        1: " ".join(passage), 2: " ".join([own[0], *passage, own[1]]), 3: " ".join([own[2], *edited]),
        4: " ".join([*added, own[3]]), 5: "".join(chinese), 6: "另外一篇文章从这里开始，它有自己的第一个句子，后面才是别人的。" + "".join(chinese),
    }
    rows = {r["doc_id"]: r for r in line_dedup.drop_recurring_lines(documents(texts.items())).collect()}
    assert rows[1]["text"] == texts[1] and rows[5]["text"] == texts[5]
    assert rows[2]["text"] == f"{own[0]} {own[1]}"
    assert rows[3]["text"] == own[2]
    assert rows[4]["text"] == f"{added[0]} {own[3]}"
    assert rows[6]["text"] == texts[6].removesuffix("".join(chinese))
    assert [rows[i]["n_dropped"] for i in texts] == [0] * 6


def test_short_lines_recur_in_many_documents(documents):
    texts = {i: f"Les.\nAll rights reserved.\n}}\n{'Rare.' if i < 3 else 'own'}" for i in range(1, 9)}
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(documents(texts.items())).collect()}
    assert rows[1] == texts[1] and rows[2] == "}\nRare." and rows[3] == "}\nown" and rows[8] == "}"


def test_rows_of_numbers_are_content(documents):
    texts = {i: "\n".join(f"{i * k} {i + k}.5 {k}00{i} {i}{k}7 | total" for k in range(1, 20)) for i in (1, 2, 3)}
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(documents(texts.items())).collect()}
    assert rows == texts
    # Of a long line, the part that no other document has stays.
    shared = [" ".join(f"both{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(12)) + "." for i in range(60)]
    own = " ".join(f"own{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(180))
    texts = {1: " ".join([*shared, own.replace("own", "first")]), 2: " ".join([*shared, own])}
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(documents(texts.items())).collect()}
    assert rows == {1: texts[1], 2: own}


def test_fingerprints_tell_edits_from_other_texts(documents):
    def words(seed):
        return [f"w{(i * i * seed + 7 * i) % 9973}" for i in range(600)]

    texts = {1: " ".join(words(3)), 2: " ".join(words(3)), 3: " ".join(words(3)[:450] + words(5)[:150]),
             4: " ".join(words(11)), 5: "", 6: None, 7: "a b"}
    docs = fingerprints.with_anchors(documents(texts.items())).withColumn("f", fingerprints.fingerprint("anchors"))
    first = docs.filter("doc_id = 1").select(F.col("f").alias("g"))
    near = {r["doc_id"]: r["near"] for r in docs.join(first).select("doc_id", fingerprints.likeness("f", "g").alias("near")).collect()}
    assert near[1] == near[2] == 1
    assert near[3] > 0.4 and near[4] < 0.1 and near[5] == near[6] == 0
    anchors = {r["doc_id"]: {(a["hash"], a["word"]) for a in r["anchors"]} for r in docs.collect()}
    # An edit behind word 450 moves no anchor before it.
    assert {a for a in anchors[1] if a[1] < 440} == {a for a in anchors[3] if a[1] < 440}


def test_next_document(documents):
    ids = [5, 2000, 1023, 1024, 99999, -7]
    docs = documents([(i, f"text {i}") for i in ids] + [(None, "lost")])
    found = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(docs, ["text"]).collect()}
    ordered = sorted(ids, reverse=True)
    assert found == {a: f"text {b}" for a, b in zip(ordered, ordered[1:] + ordered[:1])} | {None: None}
    assert fingerprints.with_next(docs.limit(0), ["text"]).count() == 0


def test_mixing_reaches_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), s) for s, n in [("a", 40), ("b", 2000), ("c", 500), (None, 30)] for i in range(n)]
    rows += [(-1, None, "a"), (-1, None, "a"), (None, "w w", "b"), (7, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    sizes = {r["source"]: r["source_size"] for r in got}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    # Share by weight, again and again, until no source exceeds three times its size.
    targets, open_sources, left = {}, set(sizes), total
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] >= 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    targets |= share
    for source, target in targets.items():
        own = [r for r in got if r["source"] == source]
        assert abs(own[0]["target"] - target) < 1e-6 * total
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 25
        assert max(r["copies"] for r in own) <= 3
    again = mixing.mix_sources(docs.repartition(5))
    assert again.exceptAll(mixed).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_comes_as_close_as_documents_allow(spark):
    """Few documents of very unequal size: off by at most half of the shortest one left out (of the longest, if all are in)."""
    sizes = {"a": [400, 90, 60, 33, 21, 8, 5, 3, 2, 1], "b": [1000, 9, 9, 9, 4, 2, 1], "c": [700, 650, 5]}
    rows = [(i * 100 + k, "w " * n, s) for i, (s, own) in enumerate(sizes.items()) for k, n in enumerate(own)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source, own in sizes.items():
        mine = [r for r in got if r["source"] == source]
        target, whole = mine[0]["target"], int(mine[0]["target"] / sum(own))
        left_out = min((r["size"] for r in mine if r["copies"] == whole), default=max(own))
        off = abs(sum(r["size"] * r["copies"] for r in mine) - target)
        assert off <= left_out / 2 + mixing.CLOSE * target


def test_mix_prefers_long_documents(spark):
    rows = [(i, "w " * (5 if i % 2 else 50), "b" if i < 2000 else "a") for i in range(4000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    copies = {n: [r["copies"] for r in got if r["size"] == n and r["source"] == "b"] for n in (5, 50)}
    assert sum(copies[50]) > 1.2 * sum(copies[5]) > 0


def test_mix_keeps_columns_of_any_name(spark):
    names = ["cut", "extra", "random", "inclusion", "whole", "its_source", "kept", "step"]
    rows = [(i, "some words here " * (i % 5), f"s{i % 3}", *[f"{n}{i}" for n in names]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    assert {tuple(r)[: len(docs.columns)] for r in mixing.mix_sources(docs).collect()} == set(rows)
