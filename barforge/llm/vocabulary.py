"""Byte-level BPE vocabularies read from a tokenizers ``.json`` file."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level BPE cuts a text before merging.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts of these characters only are cut alike by every Unicode version.
SETTLED = regex.compile(r"[\t\n\r -~¡-ɏ‐-‧€]*+")

# Very long white space exhausts the stack of the fast encoder's pattern matcher.
LONG_BLANK = regex.compile(r"\s{5000}")


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _bytes_by_character() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load(path: str) -> tuple[dict[bytes, int], dict[str, int], dict[bytes, tuple[bytes, bytes]]]:
    """Ids by token bytes, in merge order; ids by special string; the two halves of merged tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    stand_in = _bytes_by_character()

    def as_bytes(token: str) -> bytes:
        return bytes(map(stand_in.__getitem__, token))

    ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    halves = {}
    for merge in spec["model"]["merges"]:
        left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
        halves[left + right] = (left, right)
    return ids, special, halves


class Encoder:
    """Token ids of whole texts, as the tokenizers library gives them by default.

    Special strings in a text become their special ids.
    """

    def __init__(self, path: str):
        ids, special, _ = load(path)
        self._fast = tiktoken.Encoding(
            "corpus", pat_str=PRETOKEN, mergeable_ranks=ids, special_tokens=special
        )
        self._exact = Tokenizer.from_file(path)
        #: UTF-8 bytes of each token, by id.
        self.token_bytes = np.zeros(max([*ids.values(), *special.values()]) + 1, np.uint8)
        for token, i in ids.items():
            self.token_bytes[i] = len(token)
        for token, i in special.items():
            self.token_bytes[i] = len(token.encode())

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null text has none."""
        text = text or ""
        if SETTLED.fullmatch(text) and not (len(text) >= 5000 and LONG_BLANK.search(text)):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
