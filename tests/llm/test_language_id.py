"""Language identification: accuracy on documents that it did not learn from, and odd rows."""

from __future__ import annotations

from tillroll.llm.language_id import document_languages, identify, learn_dictionaries
from tillroll.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01").join(
        read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang"), "doc_id"
    )
    held = found.where("held_out AND lang IS NOT NULL AND lang_pred != 'und'").collect()
    assert len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_rows(spark, documents, odd_rows, small_dir):
    learned = learn_dictionaries(read_table(spark, small_dir, "documents"))
    rows = identify(documents(odd_rows, clashing=True), learned).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        if not any(map(str.isalpha, r.text or "")):
            assert (r.lang_pred, r.score, r.accepted) == ("und", 0.0, False)
        else:
            assert r.lang_pred in learned and 0 <= r.score <= 1


def test_narrow_margins_are_not_accepted(documents):
    same = b"one two three four"
    row = identify(documents([(1, "one two three")]), {"b": same, "a": same}).first()
    assert (row.lang_pred, row.accepted) == ("a", False)


def test_nothing_to_learn_from(documents):
    assert learn_dictionaries(documents([(1, None, "en"), (2, "text", None)])) == {}
    assert identify(documents([(1, "text")]), {}).first().lang_pred == "und"
    assert identify(documents([]), {"en": b"text"}).count() == 0
