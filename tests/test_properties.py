"""Properties on generated purchase rows: totals reconcile, partitioning does
not change results, quantiles equal brute force, narrowing never adds rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import breakdowns, kpis, selections, stats

from purchase_rows import make_purchases

TEXT = st.sampled_from(["Montana", "montana", " Montana", "Idaho", "Hawaiʻi", None])
CATEGORY = st.sampled_from(["Clothing", "Footwear", "clothing", None])
AMOUNT = st.one_of(st.none(), st.integers(-50, 5000).map(lambda c: c / 4))
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(0, 200)),
    st.sampled_from(["Male", "Female", "Non-binary", None]),
    CATEGORY,
    AMOUNT,
    TEXT,
    st.sampled_from(["Yes", "yes", " Yes", "true", None]),
    st.one_of(st.none(), st.integers(-1, 999)),
    st.sampled_from(["Weekly", "Bi Weekly", "Annually", "quarterly", None]),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def brute_quantile(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@SETTINGS
@given(st.lists(ROW, min_size=0, max_size=40))
def test_breakdowns_reconcile_with_totals(spark, rows):
    df = make_purchases(spark, rows)
    total = kpis.total_sales(df).collect()[0][0]
    by_location = breakdowns.sales_by_location(df).collect()
    assert sum(r.orders for r in by_location) == len(rows)
    amounts = [r[4] for r in rows if r[4] is not None]
    if amounts:
        assert sum(r.sales or 0 for r in by_location) == total == sum(amounts)
    else:
        assert total is None


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_results_survive_repartitioning(spark, rows):
    df = make_purchases(spark, rows)
    spread = df.repartition(5)
    for op in (stats.numeric_summary, kpis.kpi_summary, stats.iqr_outlier_rates):
        a, b = op(df).collect()[0], op(spread).collect()[0]
        for x, y in zip(a, b):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(st.lists(ROW, min_size=0, max_size=40))
def test_quartiles_equal_brute_force(spark, rows):
    df = make_purchases(spark, rows)
    got = stats.iqr_bounds(df).collect()[0]
    amounts = [r[4] for r in rows]
    for name, p in (("amt_q1", 0.25), ("amt_q3", 0.75)):
        exp = brute_quantile(amounts, p)
        assert (got[name] is None and exp is None) or math.isclose(got[name], exp, rel_tol=1e-12)


@SETTINGS
@given(st.lists(ROW, min_size=0, max_size=40), st.lists(TEXT, max_size=3), st.lists(CATEGORY, max_size=2))
def test_narrowing_a_selection_never_adds_rows(spark, rows, locations, categories):
    df = make_purchases(spark, rows)
    wide = selections.filter_by_selection(df, {"location": locations}).count()
    narrow = selections.filter_by_selection(df, {"location": locations, "category": categories}).count()
    assert narrow <= wide
    assert wide == sum(1 for r in rows if r[5] is not None and r[5] in locations)
