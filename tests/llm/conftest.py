"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators might use inside; as columns of the input they must not disturb them.
_CLASHING = [
    "label", "digest", "run", "best", "block", "key", "band", "rep", "score", "features", "weight", "tokens", "topic",
    "words", "lines", "body", "stratum", "kept", "class_id", "candidate", "path", "before", "after", "probability", "_found",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from ``(doc_id, text, lang, source)`` rows; shorter rows end in nulls."""

    def make(rows, clashing=False):
        full = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
        made = spark.createDataFrame(full, _SCHEMA)
        return made.withColumns({c: F.lit("x") for c in _CLASHING}) if clashing else made

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented words, drawn evenly; equal seeds give equal texts."""

    def make(seed, n_words, vocabulary=3000):
        draw = random.Random(seed)
        return [f"w{draw.randrange(vocabulary)}" for _ in range(n_words)]

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Rows that hold nulls, repeats, ties, signs of many scripts and one very long text."""
    long = " ".join(prose(1, 60_000))
    plain = " ".join(prose(2, 80))
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n\x0b\x0c\r ", "en", "a"),
        (4, "one", "en", None),
        (5, plain, "en", "a"),
        (5, plain, "en", "a"),
        (6, plain, "de", "b"),
        (7, plain.replace(" ", "\n"), "de", "b"),
        (8, long, None, "b"),
        (9, long + " tail", "fr", "b"),
        (10, "Ünï cödé 日本語 \U0001f600   a\x00b " + plain, "fr", ""),
        (None, plain, "en", "a"),
        (None, None, None, None),
        (-3, "#### $$$ %% " * 30, "en", "a"),
    ]
