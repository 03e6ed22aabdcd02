"""The secret scan on made-up keys: none of these values was ever a credential."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tillroll.llm.secret_scan import find_candidates, scan_secrets


def _digest(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def _documents(numbers):
    secrets = [(2 * i, f"set api key = {_digest(i)} and go on", "en", "config") for i in numbers]
    return secrets + [(2 * i + 1, f"see commit {_digest(-i)} for the change", "en", "notes") for i in numbers]


def test_candidates_and_their_neighbours(documents):
    rows = [(1, "a\tb key=abcdefghijklmnop, c\n d"), (2, "0123456789abcdef"), (3, "short words only"), (4, "(abcdefghijklmnop|qrstuvwxyz0123456) z")]
    found = sorted((r.doc_id, r.word_no, r.candidate, r.before2, r.before, r.after) for r in find_candidates(documents(rows, clashing=True)).collect())
    assert found == [
        (1, 2, "key=abcdefghijklmnop", "a", "b", "c"),
        (2, 0, "0123456789abcdef", None, None, None),
        (4, 0, "abcdefghijklmnop", None, None, "z"),
        (4, 0, "qrstuvwxyz0123456", None, None, "z"),
    ]


def test_forest_sorts_out_false_findings(documents):
    learned = documents(_documents(range(1, 150)))
    findings = find_candidates(learned).withColumn("secret", (F.col("doc_id") % 2 == 0).cast("int"))
    judged = scan_secrets(documents(_documents(range(1000, 1060)), clashing=True), findings).collect()
    assert len(judged) == 120
    assert sum(r.is_secret == (r.doc_id % 2 == 0) for r in judged) >= 118


def test_odd_rows(documents, odd_rows):
    odd = documents(odd_rows + [(50, "x" * 200_000 + " " + "é" * 20), (51, "a" * 15)])
    learned = find_candidates(documents(_documents(range(1, 40))))
    judged = scan_secrets(odd, learned.withColumn("secret", (F.col("doc_id") % 2 == 0).cast("int"))).collect()
    assert sorted(r.doc_id for r in judged) == [50, 50]


def test_labels_of_one_kind_and_none(documents):
    docs = documents(_documents(range(1, 5)))
    found = find_candidates(docs)
    assert all(not r.is_secret for r in scan_secrets(docs, found.withColumn("secret", F.lit(0))).collect())
    assert all(r.is_secret is None for r in scan_secrets(docs, found.withColumn("secret", F.lit(None).cast("int"))).collect())
    assert scan_secrets(documents([]), found.withColumn("secret", F.lit(1))).count() == 0


def test_many_copies_of_few_findings(documents):
    """Copies must neither crowd out the other labels nor vanish together when few findings are chosen."""
    docs = documents(_documents([1, 2] * 1500))
    findings = find_candidates(docs).withColumn("secret", F.col("before").isin("=").cast("int"))
    judged = scan_secrets(documents(_documents([1, 2])), findings, max_findings=20).collect()
    assert {r.doc_id: r.is_secret for r in judged} == {2: True, 3: False, 4: True, 5: False}
