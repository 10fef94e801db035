import random

from plain import near_components

from touchline.llm import near_duplicates
from touchline.llm.near_duplicates import drop_near_duplicates, near_duplicate_components


def test_components_match_all_pairs(make_docs, odd_texts):
    wanted = near_components(odd_texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(make_docs(odd_texts)).collect()}
    assert found == wanted


def test_chains_of_edits_around_the_limit(make_docs):
    draw = random.Random(3)
    rows = []
    for family in range(12):
        text = [f"f{family}x{draw.randrange(500)}" for _ in range(draw.randrange(5, 120))]
        for step in range(12):
            rows.append((100 * family + step, " ".join(text)))
            for _ in range(max(1, len(text) // draw.choice((30, 40, 60)))):
                text[draw.randrange(len(text))] = f"new{draw.randrange(10_000)}"
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(make_docs(rows)).collect()}
    assert found == near_components(rows)


def test_unlinked_members_of_groups_over_many_parts(make_docs, monkeypatch):
    # Copies of one text with so many edits that few of them are linked with each other.
    draw = random.Random(5)
    rows = []
    for family in range(4):
        base = [f"f{family}x{n}" for n in range(140)]
        for copy in range(40):
            text = list(base)
            for _ in range(draw.randrange(3, 9)):
                text[draw.randrange(len(text))] = f"new{draw.randrange(10_000)}"
            rows.append((100 * family + copy, " ".join(text)))
    wanted = near_components(rows)
    for block, part in ((near_duplicates.BLOCK_MEMBERS, near_duplicates.PART_MEMBERS), (7, 30)):
        monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
        monkeypatch.setattr(near_duplicates, "PART_MEMBERS", part)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(make_docs(rows)).collect()}
        assert found == wanted


def test_one_of_each_group_stays(make_docs):
    text = " ".join(f"word{n}" for n in range(60))
    rows = [(5, text), (3, text + " more"), (8, text.upper()), (9, "alone here"), (10, None), (11, None), (9, "alone here"), (None, text)]
    docs = make_docs(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [10, 11, 3, 9, None]


def test_empty_table(make_docs):
    assert near_duplicate_components(make_docs([])).count() == 0
