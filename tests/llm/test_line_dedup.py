import random
import re

import numpy as np

from touchline.llm import hash_parts, line_dedup
from touchline.llm.line_dedup import drop_shared_lines
from touchline.llm.perfect_hash import PerfectHash

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def without_shared(docs, least_chars=10, least_documents=2) -> dict:
    """The rules read line by line."""
    holders: dict[str, set[int]] = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc_id)
    found = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < least_chars or len(holders[key_of(x)]) < least_documents or min(holders[key_of(x)]) == doc_id]
        found[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def lined_texts() -> list[tuple[int, str | None]]:
    """Invented texts of lines that come back in other cases and with other white space."""
    draw = random.Random(11)
    pool = [f"Line number {n} of the pool" for n in range(60)] + ["short", "", "  ", "ten chars!", "nine char", "\x1cé日本語日本語日本語", "ÉLAN and more", "élan and more"]
    texts: list[str | None] = [None, "", "\n", "\n\n", " \t\r"]
    for n in range(150):
        lines = [draw.choice(pool) for _ in range(draw.randrange(1, 12))] + [f"only in text {n}"] * draw.randrange(3)
        draw.shuffle(lines)
        texts.append("\n".join(draw.choice(("{}", " {}\r", "\t{}  ", "{}")).format(draw.choice((x, x.upper() if x.isascii() else x))) for x in lines))
    texts.append("\n".join(["a line that all hold"] * 500 + ["x" * 300_000]))
    order = draw.sample(range(1000), len(texts))
    return list(zip(order, texts, strict=True))


def result(frame) -> dict:
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in frame.collect()}


def test_removal_matches_a_plain_reading(make_docs, odd_texts):
    for texts in (lined_texts(), odd_texts):
        assert result(drop_shared_lines(make_docs(texts, 5))) == without_shared(texts)


def test_many_shards_and_shares_give_the_same(make_docs, monkeypatch):
    texts = lined_texts()
    monkeypatch.setattr(hash_parts, "PART_ENTRIES", 60)
    monkeypatch.setattr(line_dedup, "BLOCKS_TOGETHER", 2)
    assert result(drop_shared_lines(make_docs(texts, 9), 3, 4)) == without_shared(texts, 3, 4)


def test_every_key_gets_its_own_place():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20_000).astype(np.uint64)
    keys = np.unique(keys)
    hashed = PerfectHash.of(keys)
    assert sorted(hashed.places(keys).tolist()) == list(range(len(keys)))
    assert len(hashed.bits) * 8 < 5 * len(keys)
    assert PerfectHash.of(keys[:0]).places(keys[:3]).tolist() == [-1, -1, -1]


def test_missing_and_repeated_ids(make_docs):
    line = "a line that comes back"
    rows = [(4, line), (4, f"{line}\n{line}"), (None, f"{line}\nonly here, twice"), (None, "only here, twice"), (9, line)]
    found = sorted((r["doc_id"] or 0, r["n_lines"], r["n_dropped"], r["text"]) for r in drop_shared_lines(make_docs(rows)).collect())
    assert found == [(0, 1, 0, "only here, twice"), (0, 2, 1, "only here, twice"), (4, 1, 0, line), (4, 2, 0, f"{line}\n{line}"), (9, 1, 1, "")]


def test_empty_table(make_docs):
    assert drop_shared_lines(make_docs([])).count() == 0
