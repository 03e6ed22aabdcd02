"""The similarity join against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import re

from tillroll.llm import similarity_join
from tillroll.llm.similarity_join import join_similar, least_matches
from tillroll.sources.tables import read_table


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    width = min(5, max(1, len(words)))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _classes(rows, threshold=0.8):
    """Smallest id connected to each id; texts without a word and null ids stand alone."""
    sets = [(i, s) for i, text, *_ in rows if i is not None and (s := _shingles(text))]
    label = {i: i for i, *_ in rows}
    while True:
        before = dict(label)
        for n, (i, a) in enumerate(sets):
            for j, b in sets[n + 1 :]:
                if label[i] != label[j] and min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                    shared = len(a & b)
                    if shared >= threshold * (len(a) + len(b) - shared):
                        label[i] = label[j] = min(label[i], label[j])
        if label == before:
            return label


def _found(docs):
    return {(r.doc_id, r.class_id) for r in join_similar(docs).collect()}


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows, clashing=True)
    assert join_similar(docs).count() == len(odd_rows)
    assert _found(docs) == set(_classes(odd_rows).items())


def test_families_of_near_copies(documents, prose):
    draw = random.Random(6)
    rows = []
    for family in range(12):
        origin = prose(family, 150)
        for _ in range(25):
            words = list(origin)
            # Up to two changed places of 150 leave a similarity to the origin well above the threshold.
            for at in draw.sample(range(150), draw.randrange(3)):
                words[at] = f"new{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    assert _found(documents(rows)) == set(_classes(rows).items())


def _links(rows, threshold=0.8):
    """Number of other texts, all of them different, that are similar to each."""
    sets = {i: _shingles(text) for i, text in rows}
    return {i: sum(i != j and len(a & b) >= threshold * len(a | b) for j, b in sets.items()) for i, a in sets.items()}


def test_family_built_on_one_template(documents, prose, monkeypatch):
    # Two texts are similar only if they share their own part, and all share most bands with many others.
    monkeypatch.setattr(similarity_join, "_PART", 64)
    template, rows = prose(9, 450), []
    for pair in range(150):
        own = prose(100 + pair, 62)
        rows += [(len(rows), " ".join(template + own)), (len(rows) + 1, " ".join(template + own[:-45] + prose(900 + pair, 45)))]
    expected = _links(rows)
    assert set(expected.values()) == {1}
    found = join_similar(documents(rows)).collect()
    assert {(r.doc_id, r.class_id) for r in found} == set(_classes(rows).items())
    assert {r.doc_id: r.n_links for r in found} == expected


def test_links_between_all_members_of_a_family(documents, prose, monkeypatch):
    monkeypatch.setattr(similarity_join, "_PART", 64)
    origin, rows = prose(10, 200), []
    for i in range(200):
        rows.append((i, " ".join([*origin[:i], f"new{i}", *origin[i + 1 :]])))
    assert {r.doc_id: r.n_links for r in join_similar(documents(rows)).collect()} == _links(rows)


def test_different_texts_under_one_id(documents, prose):
    one, two = prose(7, 120), prose(8, 120)
    rows = [(5, " ".join(one)), (5, " ".join(two)), (6, " ".join(one[:-1])), (7, " ".join(two[:-1])), (8, "alone here")]
    assert _found(documents(rows)) == {(5, 5), (6, 5), (7, 5), (8, 8)}


def test_links_count_verified_texts(documents, prose):
    words = prose(3, 100)
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[:-1])), (4, " ".join(prose(4, 100)))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in join_similar(documents(rows)).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (4, 0)}


def test_real_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    assert _found(docs) == set(_classes([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]).items())


def test_pruning_drops_only_unlikely_pairs():
    needed = least_matches(0.8, 1e-5)
    assert all(m < 0.8 * n for n, m in needed.items())
    assert list(needed.values()) == sorted(needed.values())


def test_empty_table(documents):
    assert _found(documents([])) == set()
