"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tillroll.llm.exact_copies import drop_copies, mark_copies


def _by_hand(rows, choose):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    # A null id sorts before all others.
    best = {t: choose(ids, key=lambda i: (i is not None, i or 0)) for t, ids in groups.items()}
    return sorted(
        ((i, best[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids), key=str
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_odd_rows(documents, odd_rows, keep, choose):
    found = mark_copies(documents(odd_rows, clashing=True).repartition(7), keep).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == _by_hand(odd_rows, choose)
    # Exactly one row of each text stays, repeated rows included.
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_a_large_group_over_many_runs(spark, documents):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)]
    found = mark_copies(documents(rows).repartition(40), "largest", fan_in=3).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == _by_hand(rows, max)


def test_dropping_keeps_columns_and_one_row_of_each_text(documents, odd_rows):
    docs = documents(odd_rows, clashing=True)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({r[1] or "" for r in odd_rows})


def test_empty_table(documents):
    assert mark_copies(documents([])).count() == 0
    assert drop_copies(documents([])).count() == 0
