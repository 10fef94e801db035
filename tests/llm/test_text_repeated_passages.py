from plain import without_repeats, words_of

from touchline.llm.repeated_passages import remove_repeated_passages


def test_removal_matches_a_plain_reading(make_docs, odd_texts):
    wanted = without_repeats(odd_texts)
    found = {r["doc_id"]: r for r in remove_repeated_passages(make_docs(odd_texts, 5)).collect()}
    assert len(found) == len(odd_texts)
    for doc_id, text in odd_texts:
        count = len(words_of(text))
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"]) == (count, count - len(wanted[doc_id])), text
        assert found[doc_id]["text"] == " ".join(wanted[doc_id])


def test_of_rows_with_one_id_a_single_copy_stays(make_docs):
    text = " ".join(f"word{n}" for n in range(30))
    found = remove_repeated_passages(make_docs([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0), (1, 30), (2, 30)]


def test_rows_without_an_id_come_last(make_docs):
    text, other = (" ".join(f"{word}{n}" for n in range(30)) for word in ("word", "other"))
    last = 2**63 - 1
    for parts in (1, 4):
        rows = [(None, text), (None, other), (None, other), (None, None), (last, text), (-5, "short")]
        found = remove_repeated_passages(make_docs(rows, parts)).collect()
        counts = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found)
        assert counts == [(False, -5, 1, 0), (False, last, 30, 0), (True, 0, 0, 0), (True, 0, 30, 0), (True, 0, 30, 30), (True, 0, 30, 30)]


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0
