"""Find licence notices in documents by the positions of rare words.

Every document keeps the positions of those words that occur in licence
templates. A template's key phrase is looked up by its rarest word in the
corpus first; the positions of its other words, each shifted by its place in
the phrase, are then intersected with it, next rarest first. What is left are
the places where the phrase stands. The rest of the template's words, looked up
at such a place in the same way, tell how much of the notice is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.url_filter import LOWER, UPPER
from barforge.sources.store import materialize

#: Words are runs of digits, letters and characters beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"

#: Label, notice and the phrase that must stand in it.
BASE_TEMPLATES = [
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
]
_GPL_HEADER = "gnu general public license as published by the free software foundation"
MORE_TEMPLATES = [
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification",
     "redistribution and use in source and binary forms"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    # What the licences' own texts and the usual file headers say.
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge to any person obtaining a copy"),
    *(
        (f"gpl-{n}", f"under the terms of the {_GPL_HEADER} {either}version {n}", f"{_GPL_HEADER} {either}version {n}")
        for n in (2, 3) for either in ("either ", "")
    ),
    ("lgpl", "under the terms of the gnu library general public license", "gnu library general public license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike"),
]


def _postings(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Each document's number of words, and where the words of the vocabulary stand."""
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(1))
    placed = F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("place"))))
    return docs.select("doc_id", words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(placed).alias("found")
    )


def _starts(word: str, offset: int) -> Column:
    """Where a phrase would start, for each place of its word at ``offset``."""
    own = F.filter("found", lambda x: x["word"] == word)
    return F.transform(own, lambda x: x["place"] - offset)


def _places(phrase: list[str], documents_with: dict[str, int]) -> Column:
    """All places where the phrase stands, from its rarest word on."""
    rarest_first = sorted(range(len(phrase)), key=lambda i: (documents_with.get(phrase[i], 0), i))
    places = _starts(phrase[rarest_first[0]], rarest_first[0])
    for i in rarest_first[1:]:
        places = F.array_intersect(places, _starts(phrase[i], i))
    rarest = phrase[rarest_first[0]]
    return F.when(F.exists("found", lambda x: x["word"] == rarest), places).otherwise(F.array().cast("array<int>"))


def _share(notice: list[str], phrase: list[str], places: Column) -> Column:
    """The share of the notice's words that stand in order around a place of the phrase, at the best one."""
    before = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
    # Every word names the places that it fits; the best place is named most often.
    named = F.array_sort(F.concat(*(F.array_intersect(places, _starts(w, i - before)) for i, w in enumerate(notice))))

    def count(so_far: Column, place: Column) -> Column:
        run = F.when(so_far["place"] == place, so_far["run"] + 1).otherwise(1)
        return F.struct(place.alias("place"), run.alias("run"), F.greatest(so_far["most"], run).alias("most"))

    start = F.struct(F.lit(None).cast("int").alias("place"), F.lit(0).alias("run"), F.lit(0).alias("most"))
    most = F.aggregate(named, start, count, lambda x: x["most"])
    return F.when(F.size(places) > 0, most / len(notice)).otherwise(0.0)


def scan_licenses(docs: DataFrame, base=BASE_TEMPLATES, more=MORE_TEMPLATES) -> DataFrame:
    """Licence notices of whole texts, a row for each document.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (the first and last of these, by word from 0), base_labels, labels
    (comma-joined, sorted) and score (the share of the most complete notice that
    is there). A text without notices, an empty or a null one has no places, null
    first_word and last_word, empty labels and score 0. Null ids and repeated rows
    are answered row by row; other columns are ignored; an empty table gives an
    empty one.
    """
    templates = [(label, notice.split(), phrase.split()) for label, notice, phrase in [*base, *more]]
    vocabulary = sorted({w for _, notice, _ in templates for w in notice})
    found = materialize(_postings(docs, vocabulary), "postings")
    # A row for each word of the templates.
    counted = found.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    documents_with = {r["word"]: r["count"] for r in counted.collect()}

    names = [f"places_{i}" for i in range(len(templates))]
    placed = found.select(
        "*", *(_places(phrase, documents_with).alias(n) for n, (_, _, phrase) in zip(names, templates))
    )
    labels = [F.when(F.size(n) > 0, label) for n, (label, _, _) in zip(names, templates)]
    shares = [_share(notice, phrase, F.col(n)) for n, (_, notice, phrase) in zip(names, templates)]

    def joined(some: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*some)))), ",")

    places = F.concat(*names[: len(base)])
    return placed.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(labels[: len(base)]).alias("base_labels"),
        joined(labels).alias("labels"),
        F.greatest(*shares).alias("score"),
    )
