from collections import defaultdict

from plain import words_of

from touchline.llm.mixing import mix_copies, mix_documents


def targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Share out by weight; what is above a source's limit goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = {s: weight[s] for s in order if s not in fixed}
        left = total - sum(fixed.values())
        out = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s in out if out[s] > most * sizes[s] + 1e-9}
        if not above:
            return fixed | out
        fixed |= above


def rows():
    """Four sources, one of them null, one empty-named and one very large."""
    sources = ["books", "web", None, "", "Zeta", "é"]
    return [(n, f"w{n} " * (n % 37), sources[0 if n % 3 == 0 else n % 6]) for n in range(1500)] + [(2000, None, "web"), (2001, "", "void")]


def test_words_taken_meet_the_targets(make_docs):
    docs = rows()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, source in docs:
        size[source] += len(words_of(text))
    found = mix_copies(make_docs(docs)).collect()
    assert len(found) == len(docs)
    for r in found:
        assert 0 <= r["copies"] <= 2 and r["source_size"] == size[r["source"]]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    wanted = targets(size)
    for source in size:
        assert abs(target[source] - wanted[source]) < 1e-6 * max(1, wanted[source])
        assert abs(taken[source] - wanted[source]) <= 2 * 37


def test_reruns_agree_whatever_the_partitions(make_docs):
    a, b = (sorted(map(tuple, mix_copies(make_docs(rows(), parts)).collect()), key=str) for parts in (2, 7))
    assert a == b


def test_documents_come_as_often_as_counted(make_docs):
    docs = make_docs(rows())
    copies = {r["doc_id"]: r["copies"] for r in mix_copies(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    seen = defaultdict(int)
    for r in mixed.collect():
        seen[r["doc_id"]] += 1
    assert dict(seen) == {k: v for k, v in copies.items() if v}


def test_empty_table(make_docs):
    assert mix_copies(make_docs([])).count() == 0
