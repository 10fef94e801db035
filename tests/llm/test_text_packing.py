import os
import struct
import zlib
from collections import defaultdict

import pytest

from touchline.llm.packing import nonnegative_least_squares, pack_documents, plan_sequences, token_pieces


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(make_docs, odd_texts, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    odd = ["don't STOP!? a.b,c. <|endoftext|> x</w>", "İstanbul ſ ǅ ﬁ ²³ é  x y", "日本語。テキスト, «мир»...", "​zero​width ﻿", "it's 1,000.50% (ok)\u0085next \x1cx"]
    texts = odd_texts + [(10_000 + n, t) for n, t in enumerate(odd)]
    size = 256
    pieces = defaultdict(dict)
    sequences = defaultdict(list)
    for r in pack_documents(make_docs(texts), tokenizer_path, size, with_ids=True).collect():
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == {doc_id for doc_id, _ in texts}
    for doc_id, text in texts:
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [pieces[doc_id][n] for n in range(len(pieces[doc_id]))]
        assert [i for p in parts for i in struct.unpack(f"<{p['length']}I", p["ids"])] == wanted, text
        assert [p["start"] for p in parts] == list(range(0, len(wanted), size))
    total = 0
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= size
        total += end
    assert len(sequences) <= 1.02 * total / size + 2


def test_least_squares_finds_a_known_answer():
    import numpy as np

    a = np.array([[1.0, 0, 1], [0, 1, 1], [2, 1, 0]])
    assert np.allclose(nonnegative_least_squares(a, a @ [3.0, 0, 2]), [3, 0, 2])
    assert np.allclose(nonnegative_least_squares(np.eye(2), np.array([1.0, -1.0])), [1, 0])


def test_plan_uses_every_piece_once():
    import numpy as np

    counts = np.random.default_rng(1).integers(0, 40, 4097)
    counts[0] = 0
    used = np.zeros(4097, dtype=np.int64)
    made = 0
    for lengths, times in plan_sequences(counts):
        assert sum(lengths) <= 4096
        np.add.at(used, lengths, times)
        made += times
    assert (used == counts).all()
    assert made <= 1.01 * (counts @ np.arange(4097)) / 4096 + 1


def test_empty_table(make_docs, tokenizer_path):
    assert token_pieces(make_docs([]), tokenizer_path).count() == 0
    assert pack_documents(make_docs([]), tokenizer_path).count() == 0
