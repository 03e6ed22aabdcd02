"""Mixing: the raked weights hit every target, and the sample follows them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tillroll.llm.source_mixing import DEFAULT_TOPICS, mix_sources


def _shares(rows, side, value):
    total = defaultdict(float)
    for r in rows:
        total[r[side]] += value(r)
    return {k: v / sum(total.values()) for k, v in total.items()}


@pytest.fixture(scope="module")
def mixed(documents, prose):
    rows = []
    for i in range(6000):
        lang, source = "en" if i % 10 else "de", "big" if i % 4 else "small"
        rows.append((i, " ".join(prose(i, 20)) + (" released under" if i % 3 == 0 else ""), lang, source))
    targets = {"lang": {"en": 0.6, "de": 0.4}, "source": {"big": 0.5, "small": 0.5}, "topic": {"licensed": 0.5, "general": 0.5}}
    return targets, mix_sources(documents(rows), DEFAULT_TOPICS, shares=targets, most=100.0).collect()


@pytest.mark.parametrize("side", ["lang", "source", "topic"])
def test_weights_reach_targets(mixed, side):
    targets, rows = mixed
    weighted = _shares(rows, side, lambda r: r.n_tokens * r.weight)
    assert weighted == pytest.approx(targets[side], abs=0.002)


@pytest.mark.parametrize("side", ["lang", "source", "topic"])
def test_sample_follows_weights(mixed, side):
    targets, rows = mixed
    assert all(0 < r.probability <= 1 for r in rows)
    sampled = _shares([r for r in rows if r.sampled], side, lambda r: r.n_tokens)
    assert sampled == pytest.approx(targets[side], abs=0.06)


def test_other_cells_make_up_for_bounded_ones(documents, prose):
    # German texts of the small source would need 2.9 times the mean weight.
    rows = [(i, " ".join(prose(i, 20)), "en" if i % 10 else "de", "big" if i // 10 % 4 else "small") for i in range(2000)]
    targets = {"lang": {"en": 0.83, "de": 0.17}, "source": {"big": 0.58, "small": 0.42}}
    found = mix_sources(documents(rows), DEFAULT_TOPICS, shares=targets, most=2.0).collect()
    assert max(r.weight for r in found) == pytest.approx(2.0, abs=0.01)
    for side, target in targets.items():
        assert _shares(found, side, lambda r: r.n_tokens * r.probability) == pytest.approx(target, abs=0.002)


def _raked(cells, targets, rounds=200):
    """Proportional fitting in plain Python: mass of each cell."""
    total, mass = sum(cells.values()), dict(cells)
    for _ in range(rounds):
        for side, wanted in enumerate(targets):
            sums = defaultdict(float)
            for cell, m in mass.items():
                sums[cell[side]] += m
            mass = {cell: m * wanted[cell[side]] * total / sums[cell[side]] for cell, m in mass.items()}
    return mass


def test_weights_match_plain_fitting(mixed):
    targets, rows = mixed
    cells = defaultdict(int)
    for r in rows:
        cells[r.source, r.lang, r.topic] += r.n_tokens
    expected = _raked(cells, [targets["source"], targets["lang"], targets["topic"]])
    for r in rows:
        cell = r.source, r.lang, r.topic
        assert r.weight == pytest.approx(expected[cell] / cells[cell], rel=0.01)
        assert r.missed <= 0.001


def test_unreachable_targets_are_reported(documents, prose):
    rows = [(i, " ".join(prose(i, 20)), "en" if i % 10 else "de", "a") for i in range(500)]
    found = mix_sources(documents(rows), DEFAULT_TOPICS, shares={"lang": {"en": 0.5, "de": 0.5}}, most=2.0).collect()
    # A tenth of the tokens at twice their weight is a fifth, not a half.
    assert all(r.missed == pytest.approx(0.6, abs=0.1) for r in found if r.lang == "de")


def test_odd_rows(documents, odd_rows):
    rows = mix_sources(documents(odd_rows, clashing=True), DEFAULT_TOPICS).collect()
    assert len(rows) == len(odd_rows)
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == sorted((i or 0, len((t or "").encode().split())) for i, t, *_ in odd_rows)
    assert all(r.weight > 0 and 0 < r.probability <= 1 for r in rows)


def test_empty_table(documents):
    assert mix_sources(documents([]), DEFAULT_TOPICS).count() == 0
