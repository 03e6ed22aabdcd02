"""Quality counts and chosen levels against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

from tillroll.llm.quality_rules import LEVELS, RULES, _at_most, apply_rules
from tillroll.sources.tables import read_table

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = _WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if _WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def _check(docs, labels):
    rows = apply_rules(docs, labels).collect()
    texts = Counter((r.doc_id, *_counts(r.text)) for r in docs.select("doc_id", "text").collect())
    assert texts == Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows
    )
    assert not any(r.kept and r.base_failed for r in rows)
    return rows


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_odd_rows(spark, documents, odd_rows):
    rows = _check(documents(odd_rows, clashing=True), _labels(spark, [(5, 1, 0), (None, 1, None), (6, None, None)]))
    # Hardly any labels, so no level is safe and only the base rules reject.
    assert all(r.kept != r.base_failed for r in rows)


def test_real_documents(spark, small_dir):
    _check(read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "labels"))


def test_binomial_bound(spark):
    cases = [(k, n) for n in (1, 30, 400, 3000) for k in (0, 1, 5, 20) if k <= n]
    found = spark.createDataFrame(cases, "k long, n long").selectExpr("k", "n", f"{_at_most('k', 'n', 0.02)} AS p").collect()
    for r in found:
        exact = sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.p - exact) < 1e-9


def _at_most_exactly(k, n, p):
    return sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


def _expected_levels(rows, good, texts):
    """Level of each language, chosen by plain arithmetic on the counts of the labelled documents."""
    held = {}
    for r in rows:
        if r.doc_id in good and not r.base_failed:
            counts = {"n_words": r.n_words, "word_chars": r.word_chars, "n_symbols": r.n_symbols, "n_dup_lines": r.n_dup_lines,
                      "n_repeat_words": r.n_repeat_words, "n_capitals": r.n_capitals}
            shares = [(counts[value.split(" / ")[0]] / counts[value.split(" / ")[1]], cuts) for value, cuts in RULES.values()]
            failed = [any(share > cuts[v] for share, cuts in shares) for v in range(LEVELS)]
            text, lang = texts[r.doc_id]
            held.setdefault(lang, {})[text] = failed
    levels = {}
    for lang, found in held.items():
        levels[lang] = 0
        for v in range(LEVELS):
            if _at_most_exactly(sum(f[v] for f in found.values()), len(found), 0.02) > 0.05 / len(held):
                break
            levels[lang] = v + 1
    return levels


def test_levels_are_as_strict_as_labels_allow(spark, documents, prose):
    """Good documents with few symbols, copies of one of them, and junk full of symbols, in three languages."""
    def text(i, symbols):
        return " ".join(prose(i, 60)) + " #" * symbols

    good = [(i, text(i, (i % 97 == 0) * 9), "en") for i in range(600)]
    # Too few labels to prove anything, although copies make them look like many.
    good += [(1000 + i, text(i % 100, 0), "de") for i in range(400)]
    good += [(2000 + i, text(i, (i % 40 == 0) * 30), None) for i in range(500)]
    junk = [(10_000 + i, text(i, 45), lang) for i, lang in enumerate(["en", "de", None] * 20)]
    rows = apply_rules(documents(good + junk), _labels(spark, [(i, 1, 0) for i, *_ in good])).collect()
    texts = {i: (t, lang) for i, t, lang in good + junk}
    levels = _expected_levels(rows, {i for i, *_ in good}, texts)
    assert {texts[r.doc_id][1]: r.level for r in rows} == levels
    assert levels["en"] > 0 and levels["de"] == 0 and levels["en"] > levels[None]
    rejected = {r.doc_id for r in rows if not r.kept}
    assert {i for i, _, lang in junk if lang == "en"} <= rejected
    assert not any(texts[i][1] == "de" for i in rejected)


def test_empty_tables(spark, documents):
    assert apply_rules(documents([]), _labels(spark, [])).count() == 0
