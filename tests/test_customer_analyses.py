"""Baskets, scores, cohorts, subscriptions and the churn forecast against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn_model, loyalty
from tillroll.sources.tables import read_purchases

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _micros(moment):
    return (moment - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def _date(micros):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()


def _purchases(spark, rows):
    """Purchases from ``(customer_id, moment, item, amount, subscription_status)``."""
    plain = [(c, _micros(at), item, amount, status) for c, at, item, amount, status in rows]
    made = spark.createDataFrame(plain, "customer_id long, at long, item_purchased string, purchase_amount double, subscription_status string")
    return made.withColumn("purchased_at", F.timestamp_micros("at")).drop("at")


def _made_up(n=600, seed=1):
    """Few customers and items, so that ties, repeats and full baskets are common; customer 1 holds a third of all rows."""
    draw = random.Random(seed)
    items = ["Hat", " hat", "SHIRT", "shirt\t", "Belt", "tie", "Tie ", "", " ", None, *[f"rare {i}" for i in range(9)]]
    rows = []
    for _ in range(n):
        customer = 1 if draw.random() < 0.33 else draw.choice([None, *range(2, 40)])
        # Whole days make equal times common, and midnights fall into another month west of Greenwich.
        at = START + dt.timedelta(days=draw.randrange(300)) + dt.timedelta(microseconds=draw.choice([0, 0, 1]))
        item = draw.choice(items[:10]) if draw.random() < 0.97 else draw.choice(items[10:])
        rows.append((customer, at, item, draw.choice([None, 0.0, 9.99, 20.0, -5.0]), draw.choice(["Yes", "yes", "No", "No", " yes", None])))
    return rows + rows[:50]


def _from_table(df):
    found = df.select("customer_id", F.unix_micros("purchased_at").alias("at"), "item_purchased", "purchase_amount", "subscription_status").collect()
    return [tuple(r) for r in found]


@pytest.fixture(params=["made up", "table"])
def table(spark, small_dir, request):
    df = _purchases(spark, _made_up()) if request.param == "made up" else read_purchases(spark, small_dir)
    return df, _from_table(df)


def _baskets(rows):
    held = defaultdict(set)
    for customer, _, item, *_ in rows:
        name = (item or "").strip(" \t\n\x0b\x0c\r").lower()
        if customer is not None and name:
            held[customer].add(name)
    return held


def _pairs(held):
    return Counter(pair for basket in held.values() for pair in combinations(sorted(basket), 2))


def test_rfm_scores(table, time_zone):
    df, rows = table
    latest = _date(max(r[1] for r in rows))
    held = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            held[r[0]].append(r)
    measured = {}
    for customer, own in held.items():
        amounts = [r[3] for r in own if r[3] is not None]
        measured[customer] = ((latest - _date(max(r[1] for r in own))).days, len(own), round(sum(amounts), 2) if amounts else None)

    def score(value, every):
        return 1 + 5 * sum(v < value for v in every) // len(every)

    worst_first = [[f(m) for m in measured.values()] for f in _RFM]
    expected = {(c, *m, *[score(f(m), every) for f, every in zip(_RFM, worst_first)]) for c, m in measured.items()}
    assert {tuple(r) for r in loyalty.rfm_scores(df).collect()} == expected


_RFM = [lambda m: -m[0], lambda m: m[1], lambda m: float("-inf") if m[2] is None else m[2]]


def test_cohort_retention(table, time_zone):
    df, rows = table
    months = defaultdict(set)
    for customer, at, *_ in rows:
        if customer is not None:
            day = _date(at)
            months[customer].add(12 * day.year + day.month - 1)
    last, cohorts = max(m for own in months.values() for m in own), Counter(min(own) for own in months.values())
    expected = []
    for cohort, size in sorted(cohorts.items()):
        for since in range(last - cohort + 1):
            active = sum(min(own) == cohort and cohort + since in own for own in months.values())
            expected.append((dt.date(cohort // 12, cohort % 12 + 1, 1), since, size, active, active / size))
    assert [tuple(r) for r in loyalty.cohort_retention(df).collect()] == expected


def test_subscription_history(table, time_zone):
    df, rows = table
    states = defaultdict(dict)
    for customer, at, _, _, status in rows:
        if customer is not None and status is not None:
            states[customer][at] = max(states[customer].get(at, 0), int(status.lower() == "yes"))
    expected = set()
    for customer, own in states.items():
        starts = [at for n, at in enumerate(sorted(own)) if n == 0 or own[at] != own[sorted(own)[n - 1]]]
        expected |= {(customer, own[at], at, following) for at, following in zip(starts, [*starts[1:], None])}
    found = loyalty.subscription_history(df).select("customer_id", "is_subscribed", F.unix_micros("valid_from"), F.unix_micros("valid_to"))
    assert {tuple(r) for r in found.collect()} == expected


def _ranked_right(scored):
    """Share of pairs of a churned and another customer whose scores are in the right order."""
    gone, stayed = ([r.churn_score for r in scored if r.churned == c] for c in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in gone for b in stayed) / (len(gone) * len(stayed))


def test_churn_forecast_ranks_customers(spark, small_dir):
    df = read_purchases(spark, small_dir)
    scored = churn_model.churn_forecast(df).collect()
    times = [(r[0], r[1]) for r in _from_table(df) if r[0] is not None]
    cut = max(r[1] for r in _from_table(df)) - 90 * 86_400_000_000
    after = {c for c, at in times if at > cut}
    assert {r.customer_id: r.churned for r in scored} == {c: int(c not in after) for c, at in times if at <= cut}
    assert len(scored) == len({r.customer_id for r in scored})
    assert all(0 <= r.churn_score <= 1 for r in scored)
    assert _ranked_right(scored) >= 0.65


def test_later_purchases_change_no_score(spark, small_dir):
    df = read_purchases(spark, small_dir)
    cut = dt.datetime(2026, 9, 1, tzinfo=UTC)
    known = df.where(F.unix_micros("purchased_at") <= _micros(cut))
    scores, fewer = ({r.customer_id: r.churn_score for r in churn_model.churn_forecast(t, cut_off=cut).collect()} for t in (df, known))
    assert scores == fewer


def test_churn_forecast_without_history(spark):
    rows = [(c, START + dt.timedelta(days=100 * c), "hat", 1.0, None) for c in range(1, 5)]
    scored = {r.customer_id: (r.churn_score, r.churned) for r in churn_model.churn_forecast(_purchases(spark, rows)).collect()}
    assert scored.keys() == {1, 2, 3}
    assert scored[1] > scored[2] > scored[3]
