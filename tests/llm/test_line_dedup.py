"""Line dedup against comparing every two pieces in plain Python."""

import random

import pytest

from barforge.llm import line_dedup


def sentence(draw, n, pool=400):
    return " ".join("w" + "abcdefghij"[draw.randrange(10)] + "".join(chr(97 + int(d)) for d in str(draw.randrange(pool))) for _ in range(n)) + "."


def quarters(words):
    quarter, half = -(-len(words) // 4), -(-len(words) // 2)
    return [tuple(p) for p in (words[:quarter], words[quarter:half], words[half : half + quarter], words[half + quarter :])]


@pytest.mark.parametrize("hot", [False, True])
def test_pieces_that_differ_in_one_quarter(documents, monkeypatch, hot):
    """Made-up lines of one piece each, copied between documents with up to three changed words."""
    if hot:  # every branch is dealt by document too, which must change nothing
        monkeypatch.setattr(line_dedup, "COUNTED", 1)
        monkeypatch.setattr(line_dedup, "HOT_SHARE", 0)
        monkeypatch.setattr(line_dedup, "SPREAD", 3)
    draw = random.Random(4)
    known = [sentence(draw, draw.randrange(8, 15)) for _ in range(40)]
    texts = {}
    for i in range(1, 60):
        lines = []
        for _ in range(6):
            words = draw.choice(known).split() if draw.random() < 0.6 else sentence(draw, 10).split()
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words) - 1)] = sentence(draw, 1).strip(".")
            lines.append(" ".join(words))
        texts[i] = "\n".join(lines)
    seen, expected = [], {}
    for i, text in texts.items():
        lines = [line.split() for line in text.split("\n")]
        repeats = [
            any(len(old) == len(new) and sum(a == b for a, b in zip(quarters(old), quarters(new))) >= 3 for old in seen)
            for new in lines
        ]
        expected[i] = "\n".join(" ".join(line) for line, repeated in zip(lines, repeats) if not repeated)
        seen += lines
    assert sum(len(t) for t in expected.values()) < 0.8 * sum(len(t) for t in texts.values())
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(documents(texts.items())).collect()}
    assert got == expected


def test_different_texts_under_one_id(documents):
    draw = random.Random(5)
    copied, own = sentence(draw, 12), sentence(draw, 12)
    rows = [(1, copied), (2, f"{copied}\n{own}"), (2, f"{own} {own}\nlast  "), (2, "\n\n")]
    got = sorted(r["text"] for r in line_dedup.drop_recurring_lines(documents(rows)).collect())
    assert got == sorted([copied, own, f"{own} {own}\nlast  ", "\n\n"])


def test_long_texts_and_blanks(documents):
    draw = random.Random(6)
    copied = " ".join(sentence(draw, 12, 10**9) for _ in range(20_000))
    rows = [(1, copied), (2, "Own beginning of the second text, which nobody else has. " + copied), (3, " " * 50_000 + "\n" * 50_000)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(documents(rows)).collect()}
    assert got[1] == copied and len(got[2]) < 100 and got[3] == rows[2][1]
