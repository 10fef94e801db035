"""Small made-up corpora for the text operators."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Turns (doc_id, text) or (doc_id, text, source) rows into a documents frame."""

    def make(rows, parts: int = 3):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(parts)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared passages, repeated lines, empty ones."""
    draw = random.Random(7)
    vocabulary = [f"w{n}" for n in range(400)] + ["Élan", "straße", "日本語", "#tag", "a|b"]

    def prose(count: int) -> list[str]:
        return [draw.choice(vocabulary) for _ in range(count)]

    passage = prose(60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three four", "One TWO three four", "same same same same same same same"]
    for size in (6, 12, 30, 90, 300):
        base = prose(size)
        texts.append(" ".join(base))
        texts.append("  ".join(base) + "\n")
        for changes in (1, 2, size // 20, size // 12, size // 6):
            other = list(base)
            for _ in range(changes):
                other[draw.randrange(size)] = "changed"
            texts.append(" ".join(other))
    for _ in range(25):
        texts.append(" ".join(prose(draw.randrange(5, 80)) + passage[draw.randrange(20) :] + prose(draw.randrange(40))))
    texts.append(" ".join(passage + passage + prose(5) + passage))
    texts.append("\n".join([" ".join(prose(7))] * 3 + ["", "other line", "other line "]))
    texts.append(" ".join(prose(30_000)))
    order = list(range(len(texts)))
    draw.shuffle(order)
    return list(zip((3 * n for n in order), texts, strict=True))
