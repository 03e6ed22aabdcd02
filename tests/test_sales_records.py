"""Consolidated sales, customer records, receipts, order values, markets and the demand forecast."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from purchase_rows import make_purchases
from pyspark.sql import functions as F

from tillroll import tasks
from tillroll.operators import markets, receipts, significance
from tillroll.operators.customer_master import PROFILE_COLUMNS, customer_master
from tillroll.plans.consolidate import consolidate_sales
from tillroll.schema import PURCHASE_COLUMNS, SOURCE_HEADERS
from tillroll.sources.tables import read_purchases

DAY = 86_400_000_000
BASE = (1, 30, "Male", "Clothing", 10.0, "Idaho", "Yes", 3, "Weekly")


def _rows(spark, *changes):
    """Purchases that differ from one row in the named columns; times are given in microseconds."""
    same = make_purchases(spark, [BASE]).first().asDict()
    schema = make_purchases(spark, []).schema
    plain = [{**same, "purchased_at": 0, "ingested_at": 0, **change} for change in changes]
    names = [f"{f.name} {'long' if f.name.endswith('_at') else f.dataType.simpleString()}" for f in schema]
    made = spark.createDataFrame([tuple(r[c] for c in PURCHASE_COLUMNS) for r in plain], ", ".join(names))
    return made.withColumns({c: F.timestamp_micros(c) for c in ("purchased_at", "ingested_at")})


def test_a_record_combines_the_latest_known_values(spark, time_zone):
    df = _rows(
        spark,
        {"purchased_at": 1, "ingested_at": 9, "gender": "old", "location": "Utah", "age": 20},
        {"purchased_at": 2, "ingested_at": 3, "gender": "early", "location": None, "age": 21},
        {"purchased_at": 2, "ingested_at": 4, "gender": "Z", "location": None, "age": 22},
        {"purchased_at": 2, "ingested_at": 4, "gender": "a", "location": None, "age": None},
        {"customer_id": 2, **{c: None for c in PROFILE_COLUMNS}},
        {"customer_id": None},
    )
    found = {r.customer_id: r for r in customer_master(df.union(df)).withColumns({c: F.unix_micros(c) for c in ("first_purchase", "last_purchase")}).collect()}
    assert found.keys() == {1, 2}
    assert (found[1].gender, found[1].location, found[1].age) == ("a", "Utah", 22)
    assert (found[1].first_purchase, found[1].last_purchase) == (1, 2)
    assert all(found[2][c] is None for c in PROFILE_COLUMNS)


def test_every_kind_of_gap(spark):
    df = _rows(spark, *[{"purchase_id": p} for p in (1, 1, 2, 3, 3)])
    held = spark.createDataFrame([(2, "store_0001"), (3, None), (4, "store_0002"), (5, None)], "purchase_id long, store string")
    found = {tuple(r) for r in receipts.receipt_reconciliation(df, held).collect()}
    assert found == {(1, "no_receipt", None), (3, "no_store", None), (4, "no_purchase", "store_0002"), (5, "no_purchase", None)}


def test_standard_error_allows_for_repeat_customers(spark):
    draw = random.Random(3)
    rows = [
        {"customer_id": draw.choice([None, 1, 1, *range(2, 12)]), "gender": draw.choice(["Male", " male", "FEMALE", "x", "", None]),
         "purchase_amount": draw.choice([None, 5.0, 7.5, 100.0, -3.0]), "discount_applied": draw.choice(["Yes", "yes ", None])}
        for _ in range(300)
    ]
    found = {(r.group_a, r.group_b): r for r in significance.order_value_tests(_rows(spark, *rows), 5).where("dimension = 'gender'").collect()}
    groups = defaultdict(list)
    for n, r in enumerate(rows):
        name = (r["gender"] or "").strip().lower()
        if name and r["purchase_amount"] is not None:
            groups[name].append((r["customer_id"] or f"guest {n}", r["purchase_amount"]))
    assert found.keys() == {("female", "male"), ("female", "x"), ("male", "x")}
    for (a, b), r in found.items():
        deviations, means = Counter(), []
        for group, sign in ((groups[a], 1), (groups[b], -1)):
            means.append(sum(amount for _, amount in group) / len(group))
            for who, amount in group:
                deviations[who] += sign * (amount - means[-1]) / len(group)
        error = math.sqrt(sum(d * d for d in deviations.values()))
        assert (r.difference, r.standard_error) == pytest.approx((means[0] - means[1], error))
        assert r.is_significant == int(abs(means[0] - means[1]) > 1.96 * error)


def test_groups_of_few_customers_are_not_tested(spark):
    df = _rows(spark, *[{"customer_id": c % 29, "gender": g} for c in range(60) for g in ("a", "b")])
    assert significance.order_value_tests(df).count() == 0


def test_similar_markets_ignore_size_and_spelling(spark):
    sold = {"Ohio": "aab", "utah ": "aaaabb", "UTAH": "", "Iowa": "b", "Guam": "z", "Maine": "aab"}
    df = _rows(spark, *[{"location": place, "item_purchased": item} for place, items in sold.items() for item in items])
    found = [tuple(r) for r in markets.similar_markets(df).collect()]
    low = round(1 / math.sqrt(5), 9)
    assert found == [
        ("iowa", 1, "maine", low), ("iowa", 2, "ohio", low), ("iowa", 3, "utah", low),
        ("maine", 1, "ohio", 1.0), ("maine", 2, "utah", 1.0), ("maine", 3, "iowa", low),
        ("ohio", 1, "maine", 1.0), ("ohio", 2, "utah", 1.0), ("ohio", 3, "iowa", low),
        ("utah", 1, "maine", 1.0), ("utah", 2, "ohio", 1.0), ("utah", 3, "iowa", low),
    ]


def _units(df, after, until):
    at = F.unix_micros("purchased_at")
    name = [F.lower(F.btrim(c, F.lit(" \t\n\x0b\x0c\r"))).alias(c) for c in ("location", "item_purchased")]
    rows = df.where((at > after) & (at <= until)).select(*name, "purchase_id").distinct().collect()
    return Counter((r[0], r[1]) for r in rows if r[0] and r[1])


def test_demand_forecast_beats_repeating_the_last_period(spark, data_root, time_zone):
    df = read_purchases(spark, f"{data_root}/sf0.01")
    latest = df.agg(F.max(F.unix_micros("purchased_at"))).first()[0]
    cut = latest - 28 * DAY
    actual, before = _units(df, cut, latest), _units(df, cut - 28 * DAY, cut)
    found = {(r.location, r.item): r for r in markets.demand_forecast(df).collect()}
    assert found.keys() == _units(df, -1, latest).keys()
    assert all(r.actual_units == actual[k] and r.forecast_units >= 0 and r.next_units >= 0 for k, r in found.items())
    assert sum(actual.values()) >= 1000
    missed = sum((r.forecast_units - r.actual_units) ** 2 for r in found.values())
    assert missed <= 0.7 * sum((before[k] - actual[k]) ** 2 for k in found)


def test_later_sales_change_no_forecast(spark, small_dir):
    df = read_purchases(spark, small_dir)
    at = F.unix_micros("purchased_at")
    latest = df.agg(F.max(at)).first()[0]
    later = df.where(at > latest - 28 * DAY).withColumn("purchase_id", -F.col("purchase_id"))
    changed = df.where((at <= latest - 28 * DAY) | (at == latest)).union(later.withColumn("location", F.lit("Idaho"))).union(later.withColumn("item_purchased", F.lit("New")))
    first, second = ({(r.location, r.item): r.forecast_units for r in markets.demand_forecast(t).collect()} for t in (df, changed))
    both = first.keys() & second.keys()
    assert len(both) > 500 and all(first[k] == second[k] for k in both)
    assert all(units == 0 for forecast in (first, second) for k, units in forecast.items() if k not in both)


def test_short_history_repeats_itself(spark):
    df = _rows(spark, *[{"purchase_id": p, "purchased_at": p * 9 * DAY} for p in range(6)])
    row = markets.demand_forecast(df).first()
    # Days 0, 9 and 18 are the past of the forecast, whose cut-off is day 17.
    assert (row.actual_units, row.forecast_units) == (4, 2.0)


HEADER = ",".join(name for name, _, _ in SOURCE_HEADERS)


def _line(customer, age="30"):
    return f"{customer},{age},Male,Hat,Clothing,5.0,Idaho,M,Red,Fall,4.0,Yes,Cash,Express,No,No,3,Cash,Weekly"


def test_each_sale_once_with_store_and_date(spark, tmp_path, time_zone):
    feed = _rows(
        spark,
        {"purchase_id": 1, "ingested_at": 1, "age": 40},
        {"purchase_id": 1, "ingested_at": 2, "age": 50, "purchased_at": DAY + 1},
        {"purchase_id": 1, "ingested_at": 2, "age": None, "purchased_at": DAY},
        {"purchase_id": 2, "purchased_at": DAY - 1},
    )
    held = spark.createDataFrame([(1, "store_0007"), (9, "store_0009")], "purchase_id long, store string")
    files = {
        "incoming/store_0001/2025/02/28/batch_1.csv": [HEADER, _line(5), _line(5)],
        "incoming/store_0001/2025/02/28/batch_1_resend.csv": [HEADER, _line(5), _line(5)],
        "incoming/store_0001/2025/02/30/batch_2.csv": [HEADER, _line(6)],
        "elsewhere/batch_3.csv": [HEADER, _line(7)],
        "incoming/store_0002/2025/03/01/batch_4.csv": [HEADER, _line(8, "abc")],
        "incoming/store_0002/2025/03/01/batch_4_resend.csv": [HEADER, _line(8, "abc")],
    }
    lines = spark.createDataFrame([(f, n + 1, line) for f, text in files.items() for n, line in enumerate(text)], "file_name string, line_no int, line string")
    runs = [consolidate_sales(spark, feed, held, lines, str(tmp_path / "out")) for _ in range(2)]
    for run in runs:
        found = sorted((tuple(r) for r in run.sales.select("source", "purchase_id", "file_name", "line_no", "store", "sale_date", "customer_id", "age").collect()), key=repr)
        first, second, third = list(files)[0], list(files)[2], list(files)[3]
        assert found == sorted([
            ("feed", 1, None, None, "store_0007", dt.date(1970, 1, 2), 1, None),
            ("feed", 2, None, None, None, dt.date(1970, 1, 1), 1, 30),
            ("files", None, first, 2, "store_0001", dt.date(2025, 2, 28), 5, 30),
            ("files", None, first, 3, "store_0001", dt.date(2025, 2, 28), 5, 30),
            ("files", None, second, 2, "store_0001", None, 6, 30),
            ("files", None, third, 2, None, None, 7, 30),
        ], key=repr)
        reasons = {r.file_name.rsplit("/")[-1]: r.reason for r in run.left_out.collect()}
        assert reasons.keys() == {"batch_1_resend.csv", "batch_4.csv", "batch_4_resend.csv"}
        assert reasons["batch_1_resend.csv"] == f"repeats {first}"


def test_consolidated_sales_job(spark, small_dir):
    sales = tasks.consolidated_sales(spark, small_dir)
    assert sales.where("source = 'feed'").count() == read_purchases(spark, small_dir).select("purchase_id").distinct().count()
    left_out = {r.file_name for r in tasks.files_left_out(spark, small_dir).collect()}
    assert left_out >= {r.file_name for r in tasks.resent_files(spark, small_dir).collect()}
    typed = tasks.normalize_sales(spark, small_dir)
    assert sales.where("source = 'files'").count() == typed.where(~F.col("file_name").isin(list(left_out) or [""])).count()


@pytest.mark.parametrize("analysis", [customer_master, significance.order_value_tests, markets.similar_markets, markets.demand_forecast])
def test_empty_table(spark, analysis):
    assert analysis(make_purchases(spark, [])).collect() == []
