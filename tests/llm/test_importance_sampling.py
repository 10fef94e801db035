import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from touchline.llm import feature_table
from touchline.llm.feature_table import Stretches, intern, ngram_stretches
from touchline.llm.importance_sampling import importance_sample
from touchline.llm.word_arrays import ASCII_BARE, split_words


def features(text: str | None, longest: int) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def sample(docs, target, longest=1, buckets=10_000, percent=10, least=20) -> dict:
    """The rules read one document at a time."""

    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest))

    s, t = counts(x for _, x in docs), counts(target)
    S, T = sum(s.values()), sum(t.values())
    found = {}
    for doc_id, text in docs:
        held = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in (zlib.crc32(f.encode()) % buckets for f in held)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc_id] = [len(held), weight, score, None]
    fit = sorted((d for d, x in docs if len(features(x, 1)) >= least), key=lambda d: (-found[d][2], d))
    for rank, doc_id in enumerate(fit[: len(fit) * percent // 100], 1):
        found[doc_id][3] = rank
    return found


def test_hashes_are_xxhash64():
    draw = np.random.default_rng(1)
    texts = [bytes(draw.integers(97, 123, n % 70 + 1, dtype=np.uint8)) for n in range(300)]
    ends = np.cumsum([len(t) for t in texts])
    stretches = Stretches(np.frombuffer(b"".join(texts), dtype=np.uint8), ends - [len(t) for t in texts], ends)
    assert stretches.hashes().tolist() == [xxhash.xxh64_intdigest(t) for t in texts]


def test_equal_hashes_with_other_bytes_keep_their_own_slots():
    words = split_words(pa.array(["one two one twice two", "a rather long word-like thing thing one"]))
    stretches, _ = ngram_stretches(words, 1)
    holder, slot = intern(stretches, np.full(len(stretches.sizes), 3, dtype=np.uint64))
    texts = [bytes(stretches.data[a : a + n]) for a, n in zip(stretches.starts, stretches.sizes)]
    assert len(set(slot.tolist())) == len(set(texts)) == (holder >= 0).sum()
    assert all((slot[i] == slot[j]) == (texts[i] == texts[j]) for i in range(len(texts)) for j in range(len(texts)))


def test_runs_are_joined_by_one_space():
    texts = ["One,  two\tTHREE", None, "", "é-x  y", "z"]
    stretches, text_of = ngram_stretches(split_words(pa.array(texts), ASCII_BARE), 3)
    found = [(int(t), bytes(stretches.data[a : a + n]).decode()) for t, a, n in zip(text_of, stretches.starts, stretches.sizes)]
    assert sorted(found) == sorted((i, f) for i, t in enumerate(texts) for f in features(t, 3))


def test_draw_matches_a_plain_reading(make_docs, odd_texts, spark, monkeypatch):
    target = [t for _, t in odd_texts[10:14]] + [None, "w1 w2 w3"]
    docs = make_docs(odd_texts)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for options in ({}, {"longest": 3, "buckets": 50, "percent": 60, "least_words": 3}):
        found = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in importance_sample(docs, goal, **options).collect()}
        plain = {{"least_words": "least"}.get(k, k): v for k, v in options.items()}
        assert found == sample(odd_texts, target, **plain)


def test_repeated_missing_and_no_rows(make_docs, spark):
    text = " ".join(f"word{n}" for n in range(30))
    goal = spark.createDataFrame([], "text string")
    rows = [(1, text), (1, text), (None, text), (2, text), (3, None)]
    found = importance_sample(make_docs(rows), goal, percent=100).collect()
    assert sorted((r["rank"] or 0, r["doc_id"] is None) for r in found) == [(0, False), (0, True), (1, False), (2, False), (3, False)]
    assert importance_sample(make_docs([]), goal).count() == 0
    assert feature_table.FeatureTable(split_words(pa.array([None, ""])), 2, 10).count.sum() == 0
