"""Conformed labels, arrival checks and drop-file checks against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from purchase_rows import EDGE_ROWS, make_purchases
from pyspark.sql import functions as F
from test_csv_loading import FILES, lines_frame

from tillroll import tasks
from tillroll.operators import arrivals, conform, drop_files
from tillroll.operators.ingest import load_typed_lines
from tillroll.sources.tables import read_purchase_files, read_purchases, read_store_receipts

DAY = 86_400_000_000


def _usual_spellings(values):
    """Usual spelling of each value of one column."""
    counts, groups = Counter(v for v in values if v is not None), defaultdict(list)
    for value in counts:
        groups[re.sub("[ \t\n\x0b\x0c\r\xa0-]+", " ", value.lower()).strip(" ")].append(value)
    return {v: min(group, key=lambda s: (-counts[s], s)) for group in groups.values() for v in group}


@pytest.mark.parametrize("limit", [conform.MOST_BROADCAST, 0])
def test_conformed_labels(spark, small_dir, monkeypatch, limit):
    monkeypatch.setattr(conform, "MOST_BROADCAST", limit)
    odd = ["Bi-Weekly", "BI WEEKLY", "bi  weekly ", "bi--weekly", "bi\xa0weekly", "M", "Male", "-", " ", "", None, "Hawaiʻi", "hawaii"]
    made = make_purchases(spark, EDGE_ROWS).withColumn("color", F.get(F.array(*map(F.lit, odd)), (F.col("purchase_id") - 100).cast("int")))
    for df in (made, read_purchases(spark, small_dir)):
        conformed = conform.conform_labels(df)
        assert conformed.rows.schema == df.schema
        rows, found = df.collect(), conformed.rows.collect()
        usual = {c: _usual_spellings([r[c] for r in rows]) for c in conform.TEXT_COLUMNS}
        assert Counter(tuple(usual.get(c, {}).get(r[c], r[c]) for c in df.columns) for r in rows) == Counter(map(tuple, found))
        counts = Counter((c, r[c], usual[c][r[c]]) for r in rows for c in usual if r[c] is not None and usual[c][r[c]] != r[c])
        assert {tuple(r)[:3]: r.n_rows for r in conformed.replacements.collect()} == counts
        assert conform.conform_labels(conformed.rows).replacements.isEmpty()


def test_replacements_are_listed(spark, small_dir):
    assert tasks.conform_labels(spark, small_dir).count() == read_purchases(spark, small_dir).count()
    assert tasks.replaced_labels(spark, small_dir).columns == ["column_name", "value", "replacement", "n_rows"]


def _month(micros):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date().replace(day=1)


def test_late_arrivals(spark, small_dir, time_zone):
    df, receipts = read_purchases(spark, small_dir), read_store_receipts(spark, small_dir)
    store, expected = dict(map(tuple, receipts.select("purchase_id", "store").collect())), defaultdict(list)
    times = df.select("purchase_id", F.unix_micros("purchased_at").alias("bought"), F.unix_micros("ingested_at").alias("came"), "purchase_amount")
    for r in times.collect():
        if r.came - r.bought > DAY:
            expected[store.get(r.purchase_id), _month(r.came)].append(r.purchase_amount)
    found = {(r.store, r.arrival_month): (r.late_rows, r.late_sales) for r in arrivals.late_arrivals(df, receipts).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for key, amounts in expected.items():
        known = [a for a in amounts if a is not None]
        assert found[key] == (len(amounts), pytest.approx(sum(known)) if known else None)


def test_exactly_a_day_is_not_late(spark):
    rows = [(1, 0, DAY, 5.0), (2, 0, DAY + 1, None), (2, 0, DAY + 1, None), (3, 0, 40 * DAY, 2.0)]
    df = spark.createDataFrame(rows, "purchase_id long, a long, b long, purchase_amount double").select(
        "purchase_id", "purchase_amount", F.timestamp_micros("a").alias("purchased_at"), F.timestamp_micros("b").alias("ingested_at")
    )
    receipts = spark.createDataFrame([(2, "store_0001"), (3, None), (9, "store_0002")], "purchase_id long, store string")
    found = [tuple(r) for r in arrivals.late_arrivals(df, receipts).collect()]
    assert found == [("store_0001", dt.date(1970, 1, 1), 2, None), (None, dt.date(1970, 2, 1), 1, 2.0)]


def test_season_label_drift(spark, small_dir, time_zone):
    df, expected = read_purchases(spark, small_dir), defaultdict(lambda: [0, 0, 0])
    for r in df.select("location", "season", F.unix_micros("purchased_at").alias("at")).collect():
        right = ["Winter", "Spring", "Summer", "Fall"][_month(r.at).month % 12 // 3]
        drifts = r.season is not None and r.season != right
        counts = expected[r.location]
        counts[0] += 1
        counts[1] += drifts
        counts[2] += drifts and r.season.strip(" \t\n\x0b\x0c\r").lower() == right.lower()
    found = {r.location: (r.orders, r.disagreeing, r.spelling_only, r.drift_share) for r in arrivals.season_label_drift(df).collect()}
    assert found == {k: (*c, c[1] / c[0]) for k, c in expected.items()}


def _files(lines):
    held = defaultdict(dict)
    for r in lines.collect():
        held[r.file_name][r.line_no] = r.line
    return {name: [own[n] for n in sorted(own)] for name, own in held.items()}


def test_resent_files(spark, small_dir):
    made = {**FILES, "b.csv": FILES["a.csv"], "Z.csv": FILES["a.csv"], "swapped.csv": [FILES["a.csv"][i] for i in (0, 2, 1, 3)], "header_2.csv": FILES["header_only.csv"]}
    for lines in (lines_frame(spark, made).orderBy(F.rand(3)), read_purchase_files(spark, small_dir)):
        groups = defaultdict(list)
        for name, own in _files(lines).items():
            groups[tuple(own)].append(name)
        expected = sorted((name, min(names), len(own) - 1) for own, names in groups.items() for name in names if name != min(names))
        assert [tuple(r) for r in drop_files.resent_files(lines).collect()] == expected
    assert drop_files.resent_files(lines_frame(spark, made).limit(0)).isEmpty()


def test_file_outcomes(spark, small_dir):
    outcomes = {r.file_name: r.reason for r in drop_files.file_outcomes(lines_frame(spark, FILES)).collect()}
    bad = {
        "missing_amount.csv": "missing_header", "lower_header.csv": "missing_header", "short_line.csv": "field_count",
        "bad_age.csv": "bad_number", "dollar.csv": "bad_number",
    }
    assert outcomes == {name: bad.get(name) for name in FILES}

    lines = read_purchase_files(spark, small_dir)
    outcomes = {r.file_name: r.status for r in drop_files.file_outcomes(lines).collect()}
    rejected = {r.file_name for r in load_typed_lines(lines).rejected.collect()}
    assert outcomes == {name: "rejected" if name in rejected else "accepted" for name in _files(lines)}


def test_store_file_quality(spark):
    paths = {f"incoming/store_{i % 3:04d}/2025/01/0{i % 9 + 1}/batch_{i}.csv": FILES[name] for i, name in enumerate(FILES)}
    counted = {(r.store, r.status, r.reason): r.files for r in drop_files.store_file_quality(lines_frame(spark, {**paths, "x.csv": FILES["a.csv"]})).collect()}
    assert sum(counted.values()) == len(FILES) + 1
    assert counted[None, "accepted", None] == 1
    assert {store for store, *_ in counted} == {None, "store_0000", "store_0001", "store_0002"}
