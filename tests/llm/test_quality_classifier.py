"""The quality classifier: accuracy on documents whose labels it did not see, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm.quality_classifier import score_quality
from tillroll.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    scored = score_quality(docs, labels.where(~held)).join(labels.where(held & F.col("quality").isNotNull()), "doc_id").collect()
    good, bad = ([r for r in scored if r.quality == q] for q in (1, 0))
    wins = sum((g.score > b.score) + (g.score == b.score) / 2 for g in good for b in bad)
    assert wins >= 0.95 * len(good) * len(bad)
    assert sum(r.accepted for r in good) >= 0.95 * len(good)


def test_odd_rows(spark, documents, odd_rows, prose):
    good = [(100 + i, " ".join(prose(i, 90)), "en", "a") for i in range(60)]
    bad = [(200 + i, "$$ ## " * 40 + str(i), "en", "b") for i in range(60)]
    labels = spark.createDataFrame(
        [(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in bad] + [(None, 1), (100, 1), (5, None)], "doc_id long, quality int"
    )
    rows = score_quality(documents(odd_rows + good + bad, clashing=True), labels).collect()
    assert len(rows) == len(odd_rows) + 120
    accepted = {r.doc_id for r in rows if r.accepted}
    assert {i for i, *_ in good} <= accepted
    assert not accepted & {i for i, *_ in bad}
    # Without a word there is nothing to keep.
    assert not accepted & {1, 2, 3}


def test_without_labels_all_texts_pass(spark, documents, odd_rows):
    rows = score_quality(documents(odd_rows), spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.doc_id for r in rows if r.accepted} == {i for i, text, *_ in odd_rows if (text or "").split()}


def test_empty_table(spark, documents):
    assert score_quality(documents([]), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0
