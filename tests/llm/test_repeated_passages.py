"""Removal of repeated passages against a search of all windows in plain Python."""

from __future__ import annotations

import random
import re

from tillroll.llm.repeated_passages import LENGTH, remove_repeats
from tillroll.sources.tables import read_table


def _by_hand(rows):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows]
    order = lambda i: -(2**63) if i is None else i
    first = {}
    for doc_id, words in split:
        for at in range(len(words) - LENGTH + 1):
            window = tuple(words[at : at + LENGTH])
            first[window] = min(order(doc_id), first.get(window, order(doc_id)))
    out = []
    for doc_id, words in split:
        gone = set()
        for at in range(len(words) - LENGTH + 1):
            if first[tuple(words[at : at + LENGTH])] < order(doc_id):
                gone.update(range(at, at + LENGTH))
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def _found(docs, **options):
    return sorted((tuple(r) for r in remove_repeats(docs, **options).collect()), key=str)


def test_odd_rows(documents, odd_rows):
    assert _found(documents(odd_rows, clashing=True)) == _by_hand(odd_rows)


def test_passages_at_any_offset(documents, prose):
    draw = random.Random(4)
    passages = [prose(100 + k, n) for k, n in enumerate([12, 13, 14, 20, 60])]
    rows = []
    for i in range(150):
        words = prose(1000 + i, draw.randrange(40))
        for passage in draw.choices(passages, k=2):
            at = draw.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((draw.randrange(400), " ".join(words)))
    assert _found(documents(rows)) == _by_hand(rows)
    assert _found(documents(rows), block_bytes=2000) == _by_hand(rows)


def test_few_words_repeated_without_end(documents):
    rows = [(i, "a b " * (10 * i) + "a") for i in range(1, 9)] + [(20, "a " * 500), (21, "a " * 12), (22, "a " * 13)]
    assert _found(documents(rows)) == _by_hand(rows)


def test_real_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    assert _found(docs) == _by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_empty_table(documents):
    assert _found(documents([])) == []
