from plain import repetition

from touchline.llm.repetition import judge_repetition


def test_counts_match_a_plain_reading(make_docs, odd_texts):
    texts = [d for d in odd_texts if len(d[1] or "") < 20_000]
    found = {r["doc_id"]: r.asDict() for r in judge_repetition(make_docs(texts)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        wanted = repetition(text)
        assert {k: found[doc_id][k] for k in wanted} == wanted
        failed = wanted["n_words"] < 50 or 100 * wanted["n_repeat_words"] > 50 * wanted["n_words"]
        assert found[doc_id]["base_failed"] == failed
        assert not (failed and found[doc_id]["kept"])


def test_repeated_passages_and_lines_reject_a_text(make_docs):
    fresh = " ".join(f"word{n}" for n in range(200))
    passage = " ".join(f"part{n}" for n in range(40))
    lines = "\n".join(["a line that comes back again"] * 10 + [f"line number {n} is fresh" for n in range(20)])
    found = judge_repetition(make_docs([(1, fresh), (2, f"{fresh} {passage} x {passage} y {passage}"), (3, lines)]))
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {1: True, 2: False, 3: False}


def test_empty_table(make_docs):
    assert judge_repetition(make_docs([])).count() == 0
