"""The search for hard negatives against plain Python over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives
from tillroll.llm.hard_negatives import mine_hard_negatives
from tillroll.sources.tables import read_table

_SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, every):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for own, vector, label in usable:
        if own % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable if i != own)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(-s, i) for s, i, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            found += [(own, positive, n + 1, i, -minus, s) for n, (s, i) in enumerate(fit[:10])]
    return sorted(found)


def _found(vectors, every):
    return sorted(tuple(r) for r in mine_hard_negatives(vectors, f"vec_id % {every} = 0").collect())


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "_BUCKET", 16)


def _random_rows(n, width, labels, seed=1):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(labels)]
    rows = []
    for i in range(n):
        label, size = draw.randrange(labels), draw.choice([0.1, 1, 3])
        # Values of 1/8 steps are exact as floats, and make ties.
        rows.append((i, [round(8 * size * (c + draw.gauss(0, 0.8))) / 8 for c in centres[label]], label))
    return rows


@pytest.mark.parametrize("width, labels", [(2, 3), (12, 4), (30, 2)])
def test_all_pairs(spark, small_blocks, width, labels):
    rows = _random_rows(400, width, labels)
    assert _found(spark.createDataFrame(rows, _SCHEMA), 20) == _expected(rows, 20)


def test_odd_rows(spark, small_blocks):
    rows = _random_rows(120, 3, 3, seed=2)
    rows += [
        (200, None, 1), (210, [1.0, None, 2.0], 1), (220, [1.0, float("nan"), 2.0], 1), (230, [float("inf"), 0.0, 0.0], 1),
        (240, [1.0, 1.0, 1.0], None), (250, [0.0, 0.0, 0.0], 1), (260, [], 2), (-10, [1.0, 2.0, 3.0], 0), (270, [2.0], 1),
    ]
    # A large group of equal vectors, some of them anchors.
    rows += [(1000 + i, [1.5, -0.5, 2.0], i % 2) for i in range(300)]
    vectors = spark.createDataFrame(rows, _SCHEMA)
    clashing = vectors.withColumns({c: F.lit("x") for c in ("anchor_id", "score", "vector", "range", "place", "lows", "copy", "a", "r")})
    assert _found(clashing, 10) == _expected(rows, 10)


def test_no_anchor_and_no_rows(spark):
    assert _found(spark.createDataFrame([], _SCHEMA), 10) == []
    assert _found(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], _SCHEMA), 10) == []


def test_real_vectors(spark, small_dir):
    vectors = read_table(spark, small_dir, "embeddings")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    assert _found(vectors, 100) == _expected(rows, 100)
