"""Exact quantiles and outlier tests against brute force and degenerate inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, stats
from tillroll.schema import NUMERIC_COLUMNS, PURCHASE_SCHEMA

from purchase_rows import EDGE_ROWS, make_purchases


def brute_quantile(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(7)
    amounts = [float(x) for x in np.round(rng.lognormal(3, 1, 3000), 2)]
    amounts[5] = None
    amounts[17] = -12.5  # a refund
    rows = [
        (i, i % 50, int(rng.integers(0, 90)), amounts[i], float(rng.integers(10, 50)) / 10, int(rng.integers(-1, 60)))
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "purchase_id long, customer_id long, age int, purchase_amount double, "
                                     "review_rating double, previous_purchases int").repartition(7)
    got = stats.numeric_summary(df).collect()[0]
    cols = {"age": 2, "amt": 3, "rating": 4, "prev": 5}
    for short, idx in cols.items():
        values = [r[idx] for r in rows]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert got[f"{short}_{name}"] == pytest.approx(brute_quantile(values, p), rel=1e-12), (short, name)
        non_null = np.array([v for v in values if v is not None], dtype=float)
        assert got[f"{short}_mean"] == pytest.approx(non_null.mean(), rel=1e-9)
        assert got[f"{short}_std"] == pytest.approx(non_null.std(), rel=1e-9)
    assert got.n == 3000


def test_empty_input(spark):
    empty = spark.createDataFrame([], PURCHASE_SCHEMA)
    summary = stats.numeric_summary(empty).collect()[0]
    assert summary.n == 0 and summary.age_q1 is None and summary.amt_std is None
    rates = stats.iqr_outlier_rates(empty).collect()[0]
    assert all(v is None for v in rates)
    assert stats.iqr_outlier_flags(empty).count() == 0


def test_one_row(spark):
    df = make_purchases(spark, EDGE_ROWS[:1])
    b = stats.iqr_bounds(df).collect()[0]
    assert b.amt_q1 == b.amt_q3 == 10.0
    s = stats.pearson_skewness(df).collect()[0]
    assert s.amount_skewness == 0.0
    f = stats.iqr_outlier_flags(df).collect()[0]
    assert f.amount_outlier == 0


def test_constant_column_in_many_partitions(spark):
    df = (
        spark.range(100_000)
        .select(
            F.col("id").alias("purchase_id"),
            F.lit(1).cast("long").alias("customer_id"),
            (F.col("id") % 60).cast("int").alias("age"),
            (F.col("id") % 97).cast("double").alias("purchase_amount"),
            F.lit(3.7).alias("review_rating"),
            (F.col("id") % 40).cast("int").alias("previous_purchases"),
        )
        .repartition(7)
    )
    s = stats.pearson_skewness(df).collect()[0]
    assert s.rating_skewness == 0.0
    flagged = stats.zscore_outlier_flags(df).agg(F.sum("rating_z_outlier")).collect()[0][0]
    assert flagged == 0


def test_all_null_column(spark):
    rows = [r[:4] + (None,) + r[5:] for r in EDGE_ROWS]
    df = make_purchases(spark, rows)
    s = stats.numeric_summary(df).collect()[0]
    assert s.amt_q1 is None and s.amt_mean is None and s.amt_std is None
    assert stats.pearson_skewness(df).collect()[0].amount_skewness is None
    assert {r.amount_outlier for r in stats.iqr_outlier_flags(df).collect()} == {0}
    assert {r.amount_z_outlier for r in stats.zscore_outlier_flags(df).collect()} == {None}


def test_values_on_the_fence_are_not_flagged(spark):
    base = EDGE_ROWS[0]
    rows = [base[:4] + (float(v),) + base[5:] for v in (2, 4, 5, 6, 9)]
    df = make_purchases(spark, rows)
    b = stats.stats_row(df).collect()[0]
    assert b["purchase_amount__lower_fence"] == 1.0 and b["purchase_amount__upper_fence"] == 9.0
    assert [r.amount_outlier for r in stats.iqr_outlier_flags(df).collect()] == [0] * 5


def test_outlier_report_counts_agree_with_flags(spark):
    df = make_purchases(spark, EDGE_ROWS)
    report = {r.column_name: r for r in stats.outlier_report(df).collect()}
    flags = stats.with_outlier_flags(df).collect()
    for c in NUMERIC_COLUMNS:
        assert report[c.column].iqr_outliers == sum(r[f"{c.flag}_outlier"] for r in flags)
        assert report[c.column].z_outliers == sum(r[f"{c.flag}_z_outlier"] or 0 for r in flags)
    kept = stats.flagged_outliers(df).count()
    assert kept == sum(
        1 for r in flags if any(r[f"{c.flag}_outlier"] == 1 or r[f"{c.flag}_z_outlier"] == 1 for c in NUMERIC_COLUMNS)
    )


def test_approximate_quantiles_within_rank_tolerance(spark):
    rng = np.random.default_rng(3)
    values = [float(x) for x in rng.normal(50, 20, 20000).round(1)]
    df = spark.createDataFrame(
        [(i, i, int(v) % 90, v, 3.0, i % 30) for i, v in enumerate(values)],
        "purchase_id long, customer_id long, age int, purchase_amount double, review_rating double, "
        "previous_purchases int",
    ).repartition(5)
    got = approx.approx_numeric_summary(df).collect()[0]
    s = sorted(values)
    m = len(s)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        lo = s[max(0, int(np.floor((p - 0.01) * m)) - 1)]
        hi = s[min(m - 1, int(np.ceil((p + 0.01) * m)) - 1)]
        assert lo <= got[f"amt_{name}"] <= hi


def test_approximate_distinct_within_two_percent(spark):
    df = spark.range(200_000).select(
        (F.col("id") % 37_813).alias("customer_id"), F.lit(1.0).alias("purchase_amount")
    )
    est = approx.approx_total_customers(df).collect()[0][0]
    assert abs(est - 37_813) <= 0.02 * 37_813
    nulls = spark.createDataFrame([(None,), (None,)], "customer_id long")
    assert approx.approx_total_customers(nulls).collect()[0][0] == 0
