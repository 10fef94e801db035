"""Plain readings of the text operators' rules, one text or pair at a time, to compare
the operators with. They are only fit for a few small texts."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def repetition(text: str | None) -> dict[str, int]:
    words = words_of(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(covered),
    }


ASSIGN = re.compile(
    r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def without_repeats(docs: list[tuple[int, str | None]], size: int = 20) -> dict[int, list[str]]:
    """The words of each document that are in no run of ``size`` words found earlier."""
    seen: set[tuple[str, ...]] = set()
    kept = {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words, gone = words_of(text), set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i : i + size])
            if run in seen:
                gone.update(range(i, i + size))
            seen.add(run)
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def near_components(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """(set size, smallest linked doc_id) of each document, from all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    root = {doc_id: doc_id for doc_id in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc_id: (len(s), find(doc_id)) for doc_id, s in sets.items()}
