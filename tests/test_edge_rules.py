"""Hand-computed results on twelve edge rows: flags, NULLs, grain, bands."""

from __future__ import annotations

import pytest

from tillroll.operators import breakdowns, customers, kpis, profiling, selections, stats
from tillroll.operators.ingest import enrich_flags


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_yes_flags_only_exact_lowercase_yes(edge):
    flags = [r.is_subscribed for r in enrich_flags(edge).collect()]
    assert flags == [1, 1, 1] + [0] * 9


def test_null_counts(edge):
    counts = dict(rows(profiling.null_counts(edge)))
    assert counts["customer_id"] == 2
    assert counts["category"] == 0
    for c in ["age", "gender", "purchase_amount", "location", "subscription_status", "previous_purchases",
              "frequency_of_purchases"]:
        assert counts[c] == 1, c
    assert counts["color"] == 0
    assert list(counts) == sorted(counts)


def test_duplicate_rows(edge):
    dups = profiling.duplicate_rows(edge).collect()
    assert len(dups) == 1 and dups[0].dup_count == 2 and dups[0].customer_id == 1


def test_kpis(edge):
    k = kpis.kpi_summary(edge).collect()[0]
    assert k.total_sales == 1460
    assert k.average_order_value == pytest.approx(1460 / 11)
    assert k.total_customers == 8
    assert k.repeat_purchase_rate == pytest.approx(3 / 9)
    assert kpis.total_customers(edge).collect()[0][0] == 8
    assert kpis.repeat_purchase_rate(edge).collect()[0][0] == pytest.approx(3 / 9)


def test_repeat_diagnostics(edge):
    assert dict(rows(kpis.repeat_diagnostics(edge))) == {
        "Unique Customers": 8,
        "Total Transactions": 12,
        "Customers with Multiple Orders": 3,
    }


def test_sales_by_location_order_and_null_group(edge):
    assert rows(breakdowns.sales_by_location(edge)) == [
        ("Nevada", 1040.0, 3),
        ("Idaho", 210.0, 4),
        ("Montana", 160.0, 4),
        (None, 50.0, 1),
    ]


def test_top_categories_tie_broken_by_key(edge):
    top = rows(breakdowns.sales_by_category(edge).limit(3))
    assert top == [("Clothing", 1210.0, 6), ("Accessories", 110.0, 2), ("Footwear", 70.0, 2)]


def test_age_bands(edge):
    got = {r.age_group: r.customers for r in breakdowns.age_group_analysis(edge).collect()}
    assert got == {"18-25": 3, "26-35": 2, "36-50": 2, "51-70": 2, "Other": 3}


def test_selection_all_locations_keeps_non_null(edge):
    all_locations = ["Montana", "Idaho", "Nevada"]
    kept = selections.filter_by_selection(edge, {"location": all_locations + [None]})
    assert kept.count() == 11
    assert kept.agg({"purchase_amount": "sum"}).collect()[0][0] == 1410
    assert selections.filter_by_selection(edge, {"location": []}).count() == 0


def test_amount_quartiles_and_flags(edge):
    b = stats.iqr_bounds(edge).collect()[0]
    assert (b.amt_q1, b.amt_q3) == (25.0, 75.0)
    flags = stats.iqr_outlier_flags(edge).collect()
    assert [f.amount_outlier for f in flags] == [0] * 9 + [1, 0, 0]
    z = stats.zscore_outlier_flags(edge).collect()
    assert z[9].amount_z_outlier == 1
    assert z[8].amount_z_outlier is None
    assert all(f.rating_z_outlier == 0 for f in z)


def test_skewness(edge):
    s = stats.pearson_skewness(edge).collect()[0]
    assert s.amount_skewness == pytest.approx(0.9009, abs=1e-4)
    assert s.rating_skewness == 0.0


def test_lifetime_value_counts_profiles(edge):
    got = {r.segment: (r.customers, r.avg_clv, r.segment_revenue) for r in customers.clv_by_segment(edge).collect()}
    assert got["High Frequency / Loyal"] == (2, 35.0, 70.0)
    assert got["High Frequency / Established"] == (1, 50.0, 50.0)
    assert got["Medium Frequency / Established"] == (1, 40.0, 40.0)
    assert got["Medium Frequency / New"] == (1, 50.0, 50.0)
    assert got["Low Frequency / New"][0] == 4
    assert got["Low Frequency / New"][2] == 1130.0
    assert sum(v[2] for v in got.values()) == 1340.0


def test_churn(edge):
    got = dict(rows(customers.churn_by_segment(edge)))
    assert got == {"High Risk": pytest.approx(1 / 3), "Medium Risk": 0.0, "Low Risk": 0.0}
    assert list(got) == ["High Risk", "Low Risk", "Medium Risk"]


def test_shares_sum_to_hundred(edge):
    g = breakdowns.gender_analysis(edge).collect()
    assert sum(r.customer_percentage for r in g) == pytest.approx(100.0)
    # The NULL-gender group has no amount, so its revenue share is NULL.
    assert sum(r.sales_percentage for r in g if r.sales_percentage is not None) == pytest.approx(100.0)
    assert [r.sales_percentage for r in g if r.gender is None] == [None]
    share = breakdowns.category_share(edge).collect()
    assert share[-1].cumulative_percentage == pytest.approx(100.0)


def test_payment_other_methods_only_with_more_than_k(edge):
    got = breakdowns.payment_top_with_other(edge, k=3).collect()
    assert [r.payment_method for r in got] == ["x"]


def test_latest_purchases_keeps_one_copy(spark, edge):
    from pyspark.sql import functions as F

    from tillroll.operators.cleaning import latest_purchases

    # A re-sent copy of purchase 101, arriving a day later with a new amount.
    resent = edge.where("purchase_id = 102").withColumn("purchase_amount", F.lit(25.0)).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")
    )
    kept = latest_purchases(edge.unionByName(resent)).collect()
    assert len(kept) == 11
    assert [r.purchase_amount for r in kept if r.purchase_id == 102] == [25.0]
    assert len([r for r in kept if r.purchase_id == 100]) == 1


def test_sales_by_month(spark, edge):
    rows = breakdowns.sales_by_month(edge).collect()
    assert [(r.month, r.sales, r.orders) for r in rows] == [("2025-03", 1460.0, 12)]
