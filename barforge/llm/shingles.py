"""Word and word-shingle hashes of whole texts, computed for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

WORDS = 5

#: Bytes of text that are hashed together; a longer text is hashed alone.
AT_ONCE = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_PLACE = mix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def _together(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) >= AT_ONCE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def word_hashes(
    texts: list[bytes], separator: np.ndarray = _SPACE, leading: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of a few texts at a time, and where each text's words begin and end.

    Words are what stands between the bytes marked in ``separator``; A-Z count as
    a-z. With ``leading``, there is a second row of hashes, of that many first bytes.
    """
    for group in _together(texts):
        data = np.frombuffer(b" " + b" ".join(group) + b" ", np.uint8)
        gap = separator[data]
        starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        power, inverse = _powers(max(AT_ONCE + 2, 1 << len(data).bit_length()))
        total = np.cumsum(_CODE[data] * power[: len(data)], dtype=np.uint64)
        if leading:
            ends = np.stack([ends, np.minimum(ends, starts + leading)])
        hashes = mix((total[ends - 1] - total[starts - 1]) * inverse[starts])
        borders = np.cumsum([0, *(len(t) + 1 for t in group)])
        yield hashes, np.searchsorted(starts, borders + 1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; one of all words if there are fewer than five."""
    for words, borders in word_hashes(texts):
        n_spans = max(0, len(words) - WORDS + 1)
        spans = np.zeros(n_spans, np.uint64)
        for k in range(WORDS):
            spans += words[k : n_spans + k] * _PLACE[k]
        spans = mix(spans)
        for first, last in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if last - first >= WORDS:
                yield np.unique(spans[first : last - WORDS + 1])
            else:
                n = last - first
                whole = (words[first:last] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True)
                yield mix(whole + np.uint64(n))[: n > 0]
