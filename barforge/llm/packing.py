"""Pack documents into as few training sequences as possible.

Token counts are whole numbers up to the capacity, so how many pieces there are
of each length says all that packing needs: the plan is made for lengths, in a
table whose size does not depend on the corpus, and every piece then finds its
place from its number among the pieces of its length.

Pieces of more than a third of the capacity meet at most twice in a sequence.
From the longest down, each is paired with the longest partner that still fits,
which leaves the fewest of them alone. Shorter pieces then fill the gaps, each
going to the tightest gap that holds it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm import vocabulary
from barforge.sources.store import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2

#: Pieces of one length that are numbered by one task.
NUMBERED_TOGETHER = 20_000

#: Numbers within a length stay below this.
_MOST = 1 << 48


def cut_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32, ids.

    A document is its token ids and ``end_id``. Only longer ones are cut; what
    exceeds whole pieces comes first. ``ids`` are little-endian 32-bit numbers.
    """
    path = vocabulary_file or vocabulary.default_vocabulary()

    def cut(batches):
        encoder = vocabulary.encoder(path)
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [], [], [])
            for row, text in enumerate(batch.column("text")):
                data = encoder.encode(text.as_py()).astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                total = len(data) // 4
                ends = range(total % capacity or capacity, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = data[4 * start : 4 * end]
                    values = (row, piece, start, end - start, zlib.crc32(part), part)
                    for column, value in zip(rows, values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows[0], pa.int64())),
                    pa.array(rows[1], pa.int32()),
                    *(pa.array(column, pa.int64()) for column in rows[2:5]),
                    pa.array(rows[5], pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut,
        f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, ids binary",
    )


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    A row says where a run of pieces goes: length, number of the run's first
    piece among those of its length, pieces of the run in each sequence, first
    sequence, and place of the run's first piece in its sequences.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    open_by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def place(length: int, n: int, each: int, first: int, gap: int) -> None:
        runs.append((length, placed[length], each, first, capacity - gap))
        placed[length] += n
        left[length] -= n

    large = sorted((s for s in left if 3 * s > capacity), reverse=True)
    for length in large:
        for partner in large:
            if partner > min(length, capacity - length) or not left[partner]:
                continue
            n = min(left[length], left[partner]) if partner < length else left[length] // 2
            if n:
                place(length, n, 1, sequences, capacity)
                place(partner, n, 1, sequences, capacity - length)
                open_by_gap[capacity - length - partner].append((sequences, n))
                sequences += n
            if not left[length]:
                break
        if n := left[length]:
            place(length, n, 1, sequences, capacity)
            open_by_gap[capacity - length].append((sequences, n))
            sequences += n

    for length in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        for gap in range(length, capacity):
            each = gap // length
            while left[length] and open_by_gap[gap]:
                first, n = open_by_gap[gap].pop()
                full = min(n, left[length] // each)
                if full:
                    place(length, full * each, each, first, gap)
                    open_by_gap[gap - each * length].append((first, full))
                rest = left[length] if full < n else 0
                if rest:
                    place(length, rest, rest, first + full, gap)
                    open_by_gap[gap - rest * length].append((first + full, 1))
                if n > full + bool(rest):
                    open_by_gap[gap].append((first + full + bool(rest), n - full - bool(rest)))
        if n := left[length]:
            each = capacity // length
            full, rest = divmod(n, each)
            if full:
                place(length, full * each, each, sequences, capacity)
                open_by_gap[capacity - each * length].append((sequences, full))
            if rest:
                place(length, rest, rest, sequences + full, capacity)
                open_by_gap[capacity - rest * length].append((sequences + full, 1))
            sequences += full + bool(rest)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def number_pieces(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add ``number``, from 0 among the pieces of the same length.

    A length may hold most of the corpus, so its pieces are dealt into groups of
    bounded size, which are numbered apart and put one after another.
    """
    spark = pieces.sparkSession
    groups = [(s, -(-n // NUMBERED_TOGETHER)) for s, n in counts.items()]
    dealt = pieces.join(
        F.broadcast(spark.createDataFrame(groups, "length long, groups long")), "length"
    ).withColumn("group", F.expr("pmod(xxhash64(doc_id, piece), groups)"))
    sizes = dealt.groupBy("length", "group").count()
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(
        "length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("number", F.row_number().over(within) - 1)
        .join(first, ["length", "group"])
        .withColumn("number", F.col("number") + F.col("first"))
        .drop("group", "groups", "first")
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Returns a row per piece (`cut_documents`) with ``sequence_id`` and
    ``offset``, the piece's place there; sequences have no gaps before their
    end. `sequence_tokens` builds the sequences themselves.

    A null or empty text is a document of ``end_id`` alone. Null ids and
    repeated rows are packed like any others, each row once. Other columns are
    ignored, and an empty table gives an empty one.
    """
    pieces = materialize(
        cut_documents(docs, capacity, end_id, vocabulary_file).drop("ids"), "pieces"
    )
    # One row for each length, so at most `capacity` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(counts, capacity)

    def place(batches):
        keys = runs[:, 0] * _MOST + runs[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            run = runs[np.searchsorted(keys, length * _MOST + number, "right") - 1]
            sequence, slot = np.divmod(number - run[:, 1], run[:, 2])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in names),
                    pa.array(run[:, 3] + sequence),
                    pa.array(run[:, 4] + slot * length),
                ],
                names=[*names, "sequence_id", "offset"],
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    doc_id = pieces.schema["doc_id"].dataType.simpleString()
    return number_pieces(pieces, counts).select(*names, "number").mapInArrow(
        place,
        f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long,"
        " sequence_id long, offset long",
    )


def sequence_tokens(
    docs: DataFrame,
    placed: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """The packed sequences: sequence_id, ids (little-endian 32-bit numbers).

    Document ids must be unique and not null here, since pieces are found by them.
    """
    ids = cut_documents(docs, capacity, end_id, vocabulary_file).select("doc_id", "piece", "ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        placed.join(ids, ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))
    )
