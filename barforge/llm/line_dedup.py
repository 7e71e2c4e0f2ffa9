"""Drop passages that follow a template which recurs across documents.

Lines are cut into pieces, at the ends of sentences where there are any, so that a
copied passage is found inside other lines and between edits. A piece is placed in a
tree of fixed depth, as log parsers do: by its number of words, then by its leading
half, and below that by each of the other two quarters, so that the other one may
vary. It has a second place by its trailing half. So pieces meet that differ in one
quarter, wherever it is. Short pieces are placed by all of their words. Words with
digits are variable fields, if there are at most four of them and enough other words
are fixed; in tables and other rows of numbers, the numbers count. Pieces of several
documents that share a place are boilerplate or a copied passage; the first document
keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.sources.store import materialize

#: A template recurs if several documents have it and its pieces weigh so much in all: each
#: one weighs its bytes and four more. The shorter it is, the more of them it takes.
RECURRING_WEIGHT, PIECE_WEIGHT = 40, 4
#: Pieces from this length on may vary in one quarter.
OPEN_FROM = 8
#: Variable fields in a template at most, and fixed words at least.
MOST_FIELDS, LEAST_FIXED = 4, 3

#: Branches of the tree are counted in one of so many documents, to find those that more than
#: one in a hundred has. Their pieces are dealt to so many tasks; the result doesn't depend on it.
COUNTED, HOT_SHARE, SPREAD = 64, 0.01, 64

#: Signs for a border between pieces and for what was cut out; Unicode bars both from texts.
BORDER, CUT = "\uFFFF", "\uFFFE"

LINE_BREAK = "\n"

#: Characters of scripts without spaces between words: three of them count as a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"(?:[^\s{UNSPACED}]++|[{UNSPACED}]{{1,3}}+)"
#: Texts without a character from here on are read by shorter patterns, with the same result.
PLAIN = r"[^\x00-\u0DFF]"


def _piece(word: str, ends: str = "", pauses: str = "") -> str:
    """A line's next piece: eight to sixteen words, up to the end of a sentence, else up to a clause or certain last letters.

    So borders depend on the words around them, and copies have the same ones. Fewer
    than eight last words of the line join it.
    """
    blank, end = r"[ \t\r\f\x0B]", r"(?=\n|\z)"
    nth, sentence, clause = rf"(?:{word}{blank}*+)", f"[.!?]{blank}{ends}", f"[.!?,;:aglrty]{blank}{pauses}"
    return (
        rf"{blank}*+(?:{nth}{{1,8}}+(?:(?<!{sentence}){nth}){{0,8}}+(?:(?<={sentence})|{end})"
        rf"|{nth}{{1,8}}+(?:(?<!{clause}){nth}){{0,8}}+)(?:{nth}{{1,7}}+{end})?+"
    )


def _is_plain(text: str) -> Column:
    return ~F.col(text).rlike(PLAIN)


def _pieces(text: str) -> Column:
    """The text in pieces; together they are the text. Line breaks are pieces of their own."""
    marked = f"{BORDER}$0{BORDER}"
    any_script = F.regexp_replace(text, _piece(WORD, "|[。！？]", "|[。！？，、；：]"), marked)
    return F.split(F.when(_is_plain(text), F.regexp_replace(text, _piece(r"\S++"), marked)).otherwise(any_script), BORDER)


def _with_words(pieces: DataFrame) -> DataFrame:
    """Add the words of each piece, with variable fields masked, and how many have no digits."""
    content, has_digit = F.col("content"), F.col("content").rlike(r"\d")
    every_script = F.regexp_extract_all(content, F.lit(WORD), F.lit(0))
    pieces = pieces.withColumn("words", F.when(F.col("plain"), F.split(F.trim(content), " ")).otherwise(every_script))
    without_digit = F.size(F.filter("words", lambda w: ~w.rlike(r"\d")))
    pieces = pieces.withColumn("fixed", F.when(has_digit, without_digit).otherwise(F.size("words")))
    fields = F.size("words") - F.col("fixed")
    masked = F.transform("words", lambda w: F.when(w.rlike(r"\d"), "<*>").otherwise(w))
    variable = (fields > 0) & (fields <= MOST_FIELDS) & (F.col("fixed") >= LEAST_FIXED)
    return pieces.withColumn("words", F.when(variable, masked).otherwise(F.col("words")))


def _placed_pieces(docs: DataFrame) -> DataFrame:
    """A row for each place of each piece: doc_id, version, piece, weight, branch, and the quarters a and b below it."""
    # What concerns the whole text is computed before there is a row for each piece.
    texts = docs.filter("doc_id is not null").select(
        "doc_id", F.hash("text").alias("version"), _is_plain("text").alias("plain"), _pieces("text").alias("pieces")
    )
    # The outer form adds no filter on the pieces, for which they would be made again.
    pieces = texts.select("doc_id", "version", "plain", F.posexplode_outer("pieces").alias("piece", "content"))
    # Pieces without letters and digits, such as brackets and rules, are structure.
    pieces = pieces.filter(F.col("content").rlike(r"[\p{L}\d]"))
    pieces = _with_words(pieces).withColumn("weight", F.octet_length(F.trim("content")) + PIECE_WEIGHT)
    words, count = F.col("words"), F.size("words")
    quarter, half = F.ceil(count / 4).cast("int"), F.ceil(count / 2).cast("int")
    borders = [(F.lit(1), quarter), (quarter + 1, half - quarter), (half + 1, quarter), (half + quarter + 1, count)]
    pieces = pieces.withColumn("quarters", F.array(*[F.hash(F.slice(words, start, length)) for start, length in borders]))
    q = [F.col("quarters")[k] for k in range(4)]

    def place(branch: Column, a: Column, b: Column) -> Column:
        return F.struct(branch.alias("branch"), a.alias("a"), b.alias("b"))

    varies = (count >= OPEN_FROM) & (F.col("fixed") - quarter >= LEAST_FIXED)
    leading = place(F.xxhash64(count, F.lit("leading"), q[0], q[1]), q[2], q[3])
    trailing = place(F.xxhash64(count, F.lit("trailing"), q[2], q[3]), q[0], q[1])
    whole = place(F.xxhash64(count, words), F.lit(0), F.lit(0))
    places = F.when(varies, F.array(leading, trailing)).otherwise(F.array(whole))
    return pieces.select("doc_id", "version", "piece", "weight", F.inline(places))


def _hot_branches(placed: DataFrame) -> DataFrame:
    """Branches that many documents have, as far as a fixed share of the documents tells.

    Their number is bounded by the pieces of a document divided by HOT_SHARE.
    """
    counted = placed.filter(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED)) == 0).select("doc_id", "branch").distinct()
    counted = materialize(counted, "counted")
    documents = counted.select(F.count_distinct("doc_id")).first()[0]
    often = counted.groupBy("branch").count().filter(F.col("count") > max(2, HOT_SHARE * documents))
    return often.select("branch", F.lit(True).alias("hot"))


def _compared(placed: DataFrame, *by: str) -> DataFrame:
    """Compare pieces with the first document's among the rows that agree on ``by`` and one quarter.

    Adds ``repeats``, whether that is an earlier document, and ``leads``, whether it is the piece's own.
    """
    repeats, leads = F.lit(False), F.lit(False)
    for below in ("a", "b"):
        together = Window.partitionBy(*by, below)
        first, weight = F.min("doc_id").over(together), F.sum("weight").over(together)
        repeats = repeats | ((first < F.col("doc_id")) & (weight >= RECURRING_WEIGHT))
        leads = leads | (first == F.col("doc_id"))
    return placed.withColumns({"repeats": repeats, "leads": leads})


def recurring_pieces(docs: DataFrame) -> DataFrame:
    """doc_id, version and the numbers of the pieces that an earlier document has as well.

    Pieces are dealt by branch, once. Those of hot branches are dealt by document too:
    every such share finds its own repeats, and only the pieces that lead in it meet again.
    """
    placed = _placed_pieces(docs)
    share = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(-1).alias("share")
    dealt = placed.join(F.broadcast(_hot_branches(placed)), "branch", "left").select(*placed.columns, share)
    found = _compared(dealt.repartition("branch", "share"), "branch", "share")
    found = materialize(found.filter("repeats or (share >= 0 and leads)"), "found")
    met_again = _compared(found.filter("share >= 0 and leads").drop("repeats", "leads"), "branch")
    repeated = found.filter("repeats").unionByName(met_again.filter("repeats"))
    return repeated.groupBy("doc_id", "version").agg(F.collect_set("piece").alias("dropped"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without the passages that earlier documents have.

    Earlier means a smaller ``doc_id``. What is left of a line stays one line. No
    document is dropped: one whose lines all recur is left with an empty text. Null
    and empty texts stay as they are, and so do documents with a null id. Of rows with
    equal ids, none is earlier, and each loses what its own text repeats. Adds
    ``n_dropped``, the number of lines of which nothing is left; a column of that name
    is replaced. An empty table gives an empty one.
    """
    kept = F.struct(*[c for c in docs.columns if c != "n_dropped"])
    rows = docs.select(kept.alias("kept"), "doc_id", "text", F.hash("text").alias("version"))
    cut = rows.join(recurring_pieces(docs), ["doc_id", "version"], "left").withColumn("pieces", F.when(F.col("dropped").isNotNull(), _pieces("text")))
    # The pieces that stay, with a sign wherever some before them are gone.
    cut = cut.withColumn("left", F.array_except(F.expr("sequence(0, size(pieces))"), "dropped"))
    shown = F.transform(
        "left",
        lambda i, k: F.concat(
            F.when(i > F.coalesce(F.get("left", k - 1), F.lit(-1)) + 1, CUT).otherwise(""),
            F.coalesce(F.get("pieces", i), F.lit("")),
        ),
    )
    cut = cut.withColumn("lines", F.split(F.array_join(shown, ""), LINE_BREAK))
    gone = F.filter("lines", lambda line: line.rlike(rf"^[\s{CUT}]*{CUT}[\s{CUT}]*$"))
    rest = F.filter("lines", lambda line: ~line.rlike(rf"^[\s{CUT}]*{CUT}[\s{CUT}]*$"))
    clean = F.transform(rest, lambda line: F.when(line.contains(CUT), F.rtrim(F.replace(line, F.lit(CUT)))).otherwise(line))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(clean, LINE_BREAK))
    others = [text.alias(c) if c == "text" else F.col(f"kept.`{c}`") for c in docs.columns if c != "n_dropped"]
    return cut.select(*others, F.when(F.col("dropped").isNull(), 0).otherwise(F.size(gone)).alias("n_dropped"))
