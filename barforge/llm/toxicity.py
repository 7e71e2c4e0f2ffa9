"""A convolutional text classifier for toxicity, trained from labelled documents.

Every word and every word beginning has an embedding, found by hash. Filters of
one, two and three words slide over the text, each filter keeps its highest
answer (max pooling), and a logistic layer weighs these answers. Filters are
linear, so scoring adds up one table row for each word. Only the places that
won a filter's maximum change the embeddings in training.

A threshold is then fitted for each language on labelled documents that the
training did not see, and scores are shifted so that 0.5 is that threshold. The
language is guessed from function words in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.shingles import word_hashes

#: Function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to in is that for with was this are by",
    "fr": "le la les et des un une dans sur pour pas au du",
    "de": "der die das und den ist nicht ein zu für von sie auf",
    "es": "el los las y en por una con para del como más se",
}

#: Bounds of the labelled documents that a model is fitted to.
TOXIC_EXAMPLES = 2_000
CLEAN_EXAMPLES = 4_000

BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
WORD_BEGINNING = 6  # bytes
EPOCHS = 12
AT_ONCE = 100_000  # words

_BYTE = np.arange(256)
_BETWEEN_WORDS = (_BYTE < 0x80) & ~np.array([chr(b).isalnum() for b in _BYTE])


def _language_table() -> np.ndarray:
    """For the lowest 16 bits of a word's hash: the number of its language, or 0."""
    table = np.zeros(1 << 16, np.int8)
    for k, words in enumerate(FUNCTION_WORDS.values(), 1):
        for hashes, _ in word_hashes([words.encode()], _BETWEEN_WORDS):
            table[hashes.astype(np.uint16)] = k
    return table


_LANGUAGE = _language_table()


def read_texts(texts: list[bytes]):
    """Of each text: bucket numbers of its words and word beginnings, and its language's number."""
    for hashes, borders in word_hashes(texts, _BETWEEN_WORDS, WORD_BEGINNING):
        buckets = (hashes >> np.uint64(64 - 15)).astype(np.int32)
        buckets[1] += BUCKETS
        languages = _LANGUAGE[hashes[0].astype(np.uint16)]
        for first, last in zip(borders[:-1], borders[1:]):
            met = np.bincount(languages[first:last], minlength=len(FUNCTION_WORDS) + 1)[1:]
            yield buckets[:, first:last], int(met.argmax()) + 1 if met.any() else 0


def _best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the best gap between logits; 0 without toxic examples.

    Best is the highest F0.5, which minds a clean document that is rejected more
    than a toxic one that is missed.
    """
    if not toxic.any() or toxic.all():
        return 0.0
    order = np.argsort(-logits)
    right = np.cumsum(toxic[order])
    value = 1.25 * right / (np.arange(1, len(order) + 1) + 0.25 * toxic.sum())
    ranked = np.append(logits[order], logits.min() - 1)
    value[ranked[:-1] == ranked[1:]] = 0  # equal logits can't be parted
    best = int(value.argmax())
    return float(ranked[best] + ranked[best + 1]) / 2


@dataclass
class Classifier:
    embeddings: np.ndarray  # bucket, dimension
    filters: list[np.ndarray]  # by width: word of the filter, dimension, filter
    bias: np.ndarray
    weights: np.ndarray  # the last one is the constant
    thresholds: np.ndarray  # by language number

    @classmethod
    def new(cls, seed: int) -> Classifier:
        draw = np.random.default_rng(seed)
        return cls(
            draw.normal(0, 0.1, (2 * BUCKETS, DIMENSIONS)).astype(np.float32),
            [draw.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.zeros(len(WIDTHS) * FILTERS, np.float32),
            np.append(draw.normal(0.3, 0.1, len(WIDTHS) * FILTERS), -1).astype(np.float32),
            np.zeros(len(FUNCTION_WORDS) + 1),
        )

    def tables(self) -> np.ndarray:
        """What each bucket adds to each filter at each of the filter's words."""
        return np.concatenate([self.embeddings @ k for f in self.filters for k in f], axis=1)

    def pool(self, buckets: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer in one text, and where it is."""
        n = buckets.shape[1]
        padded = np.zeros((max(n, 1) + WIDTHS[-1] - 1, tables.shape[1]), np.float32)
        padded[:n] = tables[buckets[0]] + tables[buckets[1]]
        best, at, column = [], [], 0
        for width in WIDTHS:
            answers = np.zeros((max(n, 1), FILTERS), np.float32)
            for k in range(width):
                answers += padded[k : k + len(answers), column : column + FILTERS]
                column += FILTERS
            at.append(answers.argmax(0))
            best.append(answers[at[-1], np.arange(FILTERS)])
        return np.maximum(np.concatenate(best) + self.bias, 0), np.concatenate(at)

    def logit(self, buckets: np.ndarray, tables: np.ndarray) -> float:
        """Before calibration. Long texts are read in overlapping parts, since only maxima count."""
        parts = range(0, max(1, buckets.shape[1]), AT_ONCE)
        pooled = [self.pool(buckets[:, i : i + AT_ONCE + WIDTHS[-1] - 1], tables)[0] for i in parts]
        return float(np.max(pooled, axis=0) @ self.weights[:-1] + self.weights[-1])

    def calibrate(self, examples: list[np.ndarray], languages: np.ndarray, toxic: np.ndarray) -> None:
        """For each language, the best threshold; for rare ones that of all together."""
        tables = self.tables()
        logits = np.array([self.logit(x, tables) for x in examples])
        self.thresholds[:] = _best_threshold(logits, toxic)
        for k in range(len(self.thresholds)):
            own = languages == k
            if min(toxic[own].sum(), (~toxic[own]).sum()) >= 20:
                self.thresholds[k] = _best_threshold(logits[own], toxic[own])

    def scores(self, texts: list[bytes], tables: np.ndarray) -> np.ndarray:
        logits = [self.logit(x, tables) - self.thresholds[k] for x, k in read_texts(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -500, 500)))

    def learn(self, examples: list[np.ndarray], toxic: np.ndarray, seed: int) -> None:
        """Gradient steps with a rate for each parameter (AdaGrad), 32 texts at a time."""
        draw = np.random.default_rng(seed)
        parameters = [self.embeddings, self.bias, self.weights, *self.filters]
        squares = [np.full_like(p, 1e-4) for p in parameters]
        weight = np.where(toxic, (len(toxic) / max(1, toxic.sum())) ** 0.5, 1)
        for _ in range(EPOCHS):
            for batch in np.array_split(draw.permutation(len(examples)), -(-len(examples) // 32)):
                changes = [np.zeros_like(p) for p in parameters[1:]]
                touched, steps = [], []
                used = np.unique(np.concatenate([examples[i].ravel() for i in batch]))
                tables = np.concatenate([self.embeddings[used] @ k for f in self.filters for k in f], axis=1)
                for i in batch:
                    words = examples[i]
                    pooled, at = self.pool(np.searchsorted(used, words), tables)
                    chance = 1 / (1 + np.exp(-(pooled @ self.weights[:-1] + self.weights[-1])))
                    slope = np.float32((chance - toxic[i]) * weight[i] / len(batch))
                    changes[1] += slope * np.append(pooled, 1)
                    back = slope * self.weights[:-1] * (pooled > 0)
                    changes[0] += back
                    for j, width in enumerate(WIDTHS):
                        part = slice(j * FILTERS, (j + 1) * FILTERS)
                        for k in range(width):
                            place = at[part] + k
                            live = np.flatnonzero((place < words.shape[1]) & (back[part] != 0))
                            for row in words[:, place[live]]:
                                changes[2 + j][k][:, live] += self.embeddings[row].T * back[part][live]
                                touched.append(row)
                                steps.append(self.filters[j][k][:, live].T * back[part][live, None])
                for p, s, change in zip(parameters[1:], squares[1:], changes):
                    s += change**2
                    p -= 0.05 * change / np.sqrt(s)
                if touched:
                    rows, place = np.unique(np.concatenate(touched), return_inverse=True)
                    change = np.zeros((len(rows), DIMENSIONS), np.float32)
                    np.add.at(change, place, np.concatenate(steps))
                    squares[0][rows] += change**2
                    self.embeddings[rows] -= 0.05 * change / np.sqrt(squares[0][rows])


def fit(docs: DataFrame, labels: DataFrame, seed: int = 1) -> Classifier:
    """Fit a classifier to labelled documents (``labels``: doc_id, toxic).

    At most TOXIC_EXAMPLES and CLEAN_EXAMPLES documents are used, chosen by a hash
    of their ids; every fourth is kept for the thresholds. Null labels, and labels
    without a document, are ignored. Without any, scores say nothing.
    """
    chosen = None
    for toxic, most in ((1, TOXIC_EXAMPLES), (0, CLEAN_EXAMPLES)):
        part = labels.filter(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)

    def read(batches):
        for batch in batches:
            found = list(read_texts([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.array([k for _, k in found], pa.int32()),
                    pa.array([x.tobytes() for x, _ in found], pa.binary()),
                ],
                names=["toxic", "language", "words"],
            )

    # Broadcasting is safe: the examples are bounded by the two constants.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (
        examples.orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text", "toxic")
        .mapInArrow(read, "toxic int, language int, words binary").collect()
    )
    words = [np.frombuffer(r["words"], np.int32).reshape(2, -1) for r in rows]
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    languages = np.array([r["language"] for r in rows], int)
    model = Classifier.new(seed)
    kept = np.arange(len(rows)) % 4 == 0
    if len(rows) > 1:
        model.learn([w for w, k in zip(words, kept) if not k], toxic[~kept], seed)
        model.calibrate([w for w, k in zip(words, kept) if k], languages[kept], toxic[kept])
    return model


def _score_batches(docs: DataFrame, model: Classifier, result, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        tables = shared.value.tables()
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield result(batch, shared.value.scores(texts, tables))

    return docs.mapInArrow(score, schema)


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score of whole texts: from 0 to 1, toxic from 0.5.

    Only the text counts. A null text is scored like an empty one. Each row is
    scored by itself: equal texts have equal scores, null ids and repeated rows
    stay, other columns are ignored, and an empty table gives an empty one.
    """
    def result(batch, scores):
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return _score_batches(docs.select("doc_id", "text"), model, result, f"doc_id {doc_id}, score double")


def drop_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents, with all their columns, that score under 0.5."""
    def result(batch, scores):
        return batch.filter(pa.array(scores < 0.5))

    return _score_batches(docs, model, result, docs.schema)
