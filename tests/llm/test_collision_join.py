"""The collision join against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import re
import string

import pytest

from tillroll.llm import linked_groups
from tillroll.llm.collision_join import join_near_copies, least_collisions
from tillroll.sources.tables import read_table

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    width = min(4, max(1, len(words)))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def _expected(rows):
    """``doc_id, n_shingles, component_id, kept`` of each row."""
    sets = {}
    for i, text, *_ in rows:
        if i is not None and (found := _shingles(text)):
            sets.setdefault(found, set()).add(i)
    label = {i: i for i, *_ in rows}

    def merge(ids):
        labels = {label[i] for i in ids}
        for i, own in label.items():
            if own in labels:
                label[i] = min(labels)

    for ids in sets.values():
        merge(ids)
    texts = list(sets)
    for n, a in enumerate(texts):
        for b in texts[n + 1 :]:
            if 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                merge(sets[a] | sets[b])
    return sorted(((i, len(_shingles(text)), label[i], i == label[i]) for i, text, *_ in rows), key=repr)


def _found(docs):
    return sorted((tuple(r) for r in join_near_copies(docs).collect()), key=repr)


def test_odd_rows(documents, odd_rows):
    rows = odd_rows + [(20, "Short Words"), (21, "short wordS"), (22, "ÄRGER über"), (23, "ärger über")]
    assert _found(documents(rows, clashing=True)) == _expected(rows)


def _family(origin, size, changes, draw, first):
    for i in range(size):
        words = list(origin)
        for at in draw.sample(range(len(words)), draw.randrange(changes + 1)):
            words[at] = f"new{draw.randrange(10**6)}"
        yield first + i, " ".join(words)


@pytest.mark.parametrize("part", [512, 16])
def test_families_of_near_copies(documents, prose, monkeypatch, part):
    """Some members change so much that they are linked with few others or none."""
    monkeypatch.setattr(linked_groups, "_PART", part)
    draw, rows = random.Random(3), []
    for family, size in enumerate([2, 3, 40, 150]):
        rows += _family(prose(family, 120), size, 6, draw, len(rows))
    rows += [(len(rows) + i, " ".join(prose(50 + i, 90))) for i in range(30)]
    expected = _expected(rows)
    assert len({c for _, _, c, _ in expected}) > 34
    assert _found(documents(rows)) == expected


def test_pairs_built_on_one_template(documents, prose, monkeypatch):
    """All texts share most of their signature, but each is linked with one other only."""
    monkeypatch.setattr(linked_groups, "_PART", 16)
    template, rows = prose(9, 450), []
    for pair in range(60):
        own = prose(100 + pair, 62)
        rows += [(len(rows), " ".join(template + own)), (len(rows) + 1, " ".join(template + own[:-45] + prose(900 + pair, 45)))]
    expected = _expected(rows)
    assert sum(kept for *_, kept in expected) == 60
    assert _found(documents(rows)) == expected


def test_different_texts_under_one_id(documents, prose):
    one, two = prose(7, 120), prose(8, 120)
    rows = [(5, " ".join(one)), (5, " ".join(two)), (6, " ".join(one[:-1])), (7, " ".join(two[:-1])), (8, "alone here")]
    assert {(i, c) for i, _, c, _ in _found(documents(rows))} == {(5, 5), (6, 5), (7, 5), (8, 8)}


def test_real_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    assert _found(docs) == _expected([tuple(r) for r in docs.collect()])


def test_pairs_at_the_threshold_have_the_least_collisions():
    assert least_collisions(16, 0.8, 3e-6) == 4
    assert least_collisions(32, 0.8, 3e-6) > 10
    assert least_collisions(10, 1.0, 0.1) == 10


def test_empty_table(documents):
    assert _found(documents([])) == []
