"""The corpus pipeline: what each stage keeps and returns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    """The documents before the first stage and after each."""
    docs = read_table(spark, small_dir, "documents")
    tables = [docs]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        folder = str(tmp_path_factory.mktemp("stages") / str(k))
        stage(spark, tables[-1], small_dir).write.parquet(folder)
        tables.append(spark.read.parquet(folder))
    return tables


def test_stages_return_documents(stages):
    assert all(t.columns == stages[0].columns for t in stages[:-1])
    assert stages[-1].columns == [*stages[0].columns, "token_ids", "n_tokens"]


def test_each_stage_keeps_rows_of_the_one_before(stages):
    ids = [{r.doc_id for r in t.select("doc_id").collect()} for t in stages]
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert ids[-1] == ids[-2] != set()


def test_no_copies_are_left(stages):
    texts = [r.text for r in stages[2].collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {r.text for r in stages[1].collect()}


def test_empty_and_odd_documents(spark, small_dir, documents, odd_rows):
    for rows in ([], odd_rows):
        docs = documents(rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, small_dir)
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() <= len(rows)
