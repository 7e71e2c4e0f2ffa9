"""Exact token counts of documents and of every prefix of them.

White space never follows other characters within a token, so a text falls into
chunks that are encoded independently: the count at the start of a chunk plus
the count of the chunk's own prefix is the count at any prefix of the text.

One encoding of the whole text gives the counts at all chunk starts; they are
kept as the byte length of each token. Within a chunk, a prefix ends in exactly
one token, and what stands before that token is the encoding of a shorter
prefix, so a dynamic programme finds the counts at all prefixes in one pass.
`PrefixCounts` answers "how many tokens are the first n characters" and "how
much of the text fits a budget" from these, without encoding the text again.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm import vocabulary

_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
#: White space never follows text within a pretoken, so these chunks encode independently.
_CHUNK_START = regex.compile(rf"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LEADING_SPACE = regex.compile(rf"[{_SPACE}]*+")
_PRETOKEN = regex.compile(vocabulary.PRETOKEN)



class ChunkCounter:
    """Token counts at each prefix of one chunk: white space, then other characters."""

    def __init__(self, path: str):
        self._ids, special, self._halves = vocabulary.load(path)
        self._longest = max(map(len, self._ids))
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._pairs: dict[tuple[bytes, bytes], bool] = {}

    def counts(self, chunk: str) -> list[int]:
        counts: list[int] = []
        start = before = 0
        for found in self._special.finditer(chunk) if self._special else ():
            # Until its last character, a special string is ordinary text.
            part = self._plain(chunk[start : found.end() - 1])
            counts += [before + n for n in part]
            before += (part[found.start() - start - 1] if found.start() > start else 0) + 1
            counts.append(before)
            start = found.end()
        return counts + [before + n for n in self._plain(chunk[start:])]

    def _plain(self, text: str) -> list[int]:
        """Counts at each prefix of white space followed by other characters."""
        space = _LEADING_SPACE.match(text).end()
        counts = self._word_counts(text[:space]) if space else []
        if space == len(text):
            return counts
        # The last character of a run of white space is cut off; a blank joins the next word.
        joined = space > 0 and text[space - 1] == " "
        before = counts[space - 2] if space > 1 else 0
        if space and not joined:
            before += self._word_counts(text[space - 1])[-1]
        for word in _PRETOKEN.findall(text, space - joined):
            part = self._word_counts(word)
            counts += [before + n for n in part[joined:]]
            before += part[-1]
            joined = False
        return counts

    def _word_counts(self, word: str) -> list[int]:
        """The dynamic programme over one pretoken, read at its character ends."""
        data, ids, longest = word.encode("utf-8", "replace"), self._ids, self._longest
        last, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in ids and (not start or self._adjacent(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        if len(data) == len(word):
            found = counts[1:]
        else:
            found = [counts[i] for i in np.cumsum([len(c.encode("utf-8", "replace")) for c in word])]
        if word in ("'re", "'ve", "'ll"):  # cut short, these are an apostrophe and a letter
            found[1] = 2
        return found

    def _adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the bytes of two tokens, side by side, are encoded as just these two."""
        known = self._pairs.get((left, right))
        if known is None:
            ids, never = self._ids, len(self._ids)
            # A merge across the border comes first if both its halves still stand alone by then.
            known = self._pairs[left, right] = not any(
                (rank := ids.get(a + b, never)) < a_until and rank <= b_until and rank < never
                for a, a_until in self._edge(left, 1)
                for b, b_until in self._edge(right, 0)
            )
        return known

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that stood at one side of a token while it was merged, and until which merge."""
        pieces, until = [], len(self._ids)
        while True:
            pieces.append((token, until))
            if token not in self._halves:
                return pieces
            until, token = self._ids[token], self._halves[token][side]


@functools.lru_cache(maxsize=2)
def _chunk_counter(path: str) -> ChunkCounter:
    return ChunkCounter(path)


class PrefixCounts:
    """Token counts at every prefix of a text whose token lengths are known."""

    def __init__(self, text: str, token_lengths: bytes, vocabulary_file: str | None = None):
        self._text = text
        self._within = _chunk_counter(vocabulary_file or vocabulary.default_vocabulary()).counts
        self._starts = [0, *(m.start() for m in _CHUNK_START.finditer(text))]
        size = [len(text[a:b].encode()) for a, b in zip(self._starts, self._starts[1:])]
        ends = np.cumsum(np.frombuffer(token_lengths, np.uint8), dtype=np.int64)
        self._before = np.searchsorted(ends, np.cumsum([0, *size]), "right")

    def _chunk(self, k: int) -> str:
        return self._text[self._starts[k] : (self._starts[k + 1 :] or [None])[0]]

    def tokens_at(self, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` characters, encoded by themselves."""
        k = int(np.searchsorted(self._starts, n_chars, "right")) - 1
        inside = self._within(self._chunk(k))[: n_chars - self._starts[k]]
        return int(self._before[k]) + (inside[-1] if inside else 0)

    def longest_within(self, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens."""
        k = int(np.searchsorted(self._before, budget, "right")) - 1
        if k < 0:
            return 0
        # A chunk has a token at least, so the answer lies in the last chunk that may begin.
        left = budget - int(self._before[k])
        fitting = [i for i, n in enumerate(self._within(self._chunk(k)), 1) if n <= left]
        return self._starts[k] + max(fitting, default=0)


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of whole texts: doc_id, n_bytes, n_tokens, token_lengths.

    ``token_lengths`` has one byte a token, its length in UTF-8, from which
    `PrefixCounts` tells the count at every prefix. Special strings in a text
    count as their special token. A null text counts as empty: no bytes, no
    tokens. Each row is answered by itself, so null ids, repeated rows and other
    columns make no difference, and an empty table gives an empty one. A text of
    any length takes time in proportion to it.
    """
    path = vocabulary_file or vocabulary.default_vocabulary()

    def count(batches):
        encoder = vocabulary.encoder(path)
        for batch in batches:
            lengths = [
                encoder.token_bytes[encoder.encode(text.as_py())].tobytes()
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_bytes"),
                    pa.array(map(len, lengths), pa.int64()),
                    pa.array(lengths, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "token_lengths"],
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "text", n_bytes.alias("n_bytes"))
    doc_id = sized.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(
        count, f"doc_id {doc_id}, n_bytes long, n_tokens long, token_lengths binary"
    )
