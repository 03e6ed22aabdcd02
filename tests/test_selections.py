"""Saved selections and page slices against a row-by-row recomputation."""

from __future__ import annotations

import pytest

from tillroll.functions.labels import AGE_BANDS
from tillroll.operators import selections

from purchase_rows import EDGE_ROWS, make_purchases

# Saved selections: (filter_id, dimension, value).  Filter 3 lists location
# only with NULL, so it keeps nothing; filter 4 repeats a row; filter 5
# names a value that never occurs; filter 6 mixes two dimensions.
FILTERS = [
    (1, "location", "Montana"),
    (1, "location", "Idaho"),
    (2, "category", "Clothing"),
    (2, "location", "Nevada"),
    (3, "location", None),
    (4, "category", "Footwear"),
    (4, "category", "Footwear"),
    (5, "location", "Puerto Rico"),
    (6, "category", "Clothing"),
    (6, "category", "Accessories"),
    (6, "location", "Montana"),
    (6, "location", None),
]


def keeps(row: dict, fid: int) -> bool:
    dims = {}
    for f, d, v in FILTERS:
        if f == fid:
            dims.setdefault(d, set())
            if v is not None:
                dims[d].add(v)
    return all(row[d] is not None and row[d] in vals for d, vals in dims.items())


def expected_kpis(rows, fid):
    kept = [r for r in rows if keeps(r, fid)]
    amounts = [r["purchase_amount"] for r in kept if r["purchase_amount"] is not None]
    groups = {}
    for r in kept:
        groups[r["customer_id"]] = groups.get(r["customer_id"], 0) + 1
    return (
        float(sum(amounts)) if amounts else 0.0,
        sum(amounts) / len(amounts) if amounts else 0.0,
        len({r["customer_id"] for r in kept if r["customer_id"] is not None}),
        sum(1 for n in groups.values() if n > 1) / len(groups) if groups else 0.0,
    )


@pytest.fixture()
def filters(spark):
    return spark.createDataFrame(FILTERS, "filter_id long, dimension string, value string")


def test_filtered_kpis_match_row_by_row_recomputation(spark, edge, filters):
    rows = [r.asDict() for r in edge.collect()]
    got = {r.filter_id: tuple(r)[1:] for r in selections.filtered_kpis(edge, filters).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for fid in got:
        exp = expected_kpis(rows, fid)
        assert got[fid][0] == pytest.approx(exp[0])
        assert got[fid][1] == pytest.approx(exp[1])
        assert got[fid][2] == exp[2]
        assert got[fid][3] == pytest.approx(exp[3])
    assert got[3] == (0.0, 0.0, 0, 0.0)
    assert got[5] == (0.0, 0.0, 0, 0.0)


def test_filter_sales_matches_predicate(spark, edge, filters):
    rows = [r.asDict() for r in edge.collect()]
    for fid in (1, 2, 3, 4, 6):
        got = selections.filter_sales(edge, filters, fid).count()
        assert got == sum(1 for r in rows if keeps(r, fid)), fid
    # The smallest id is the default.
    assert selections.filter_sales(edge, filters).count() == sum(1 for r in rows if keeps(r, 1))


def test_narrowing_never_adds_rows(spark, edge):
    wide = selections.filter_by_selection(edge, {"category": ["Clothing", "Footwear"]}).count()
    narrow = selections.filter_by_selection(edge, {"category": ["Clothing"], "location": ["Idaho"]}).count()
    assert narrow <= wide


def test_filtered_breakdowns_sum_to_kept_revenue(spark, edge, filters):
    rows = [r.asDict() for r in edge.collect()]
    got = selections.filtered_breakdowns(edge, filters).collect()
    for fid in (1, 2, 4, 6):
        kept = sum(r["purchase_amount"] or 0 for r in rows if keeps(r, fid))
        for breakdown in ("location", "size_color", "category", "season"):
            total = sum(r.sales or 0 for r in got if r.filter_id == fid and r.breakdown == breakdown)
            assert total == pytest.approx(kept), (fid, breakdown)
    assert not [r for r in got if r.filter_id in (3, 5)]
    null_location = [r for r in got if r.filter_id == 6 and r.breakdown == "location"]
    assert {r.location for r in null_location} == {"Montana"}


def band(age):
    for label, lo, hi in AGE_BANDS:
        if age is not None and lo <= age <= hi:
            return label
    return "Other"


def test_slice_kpis_and_slice_sales(spark, edge):
    slices = spark.createDataFrame(
        [
            (10, "Montana", None, None, None, None, None),
            (11, None, "Clothing", None, None, "Other", None),
            (12, None, None, None, None, None, None),
            (13, "Puerto Rico", None, None, None, None, "Male"),
            (14, None, None, None, None, "18-25", "Female"),
        ],
        "slice_id long, location string, category string, season string, size string, age_group string, "
        "gender string",
    )
    rows = [r.asDict() for r in edge.collect()]
    for r in rows:
        r["age_group"] = band(r["age"])

    def match(r, s):
        return all(v is None or (r[k] is not None and r[k] == v) for k, v in s.items() if k != "slice_id")

    got = {r.slice_id: r for r in selections.slice_kpis(edge, slices).collect()}
    for s in slices.collect():
        kept = [r for r in rows if match(r, s.asDict())]
        amounts = [r["purchase_amount"] for r in kept if r["purchase_amount"] is not None]
        assert got[s.slice_id].total_sales == pytest.approx(sum(amounts))
        assert got[s.slice_id].total_customers == len({r["customer_id"] for r in kept if r["customer_id"]})
        sliced = selections.slice_sales(edge, slices, s.slice_id).count()
        assert sliced == len(kept), s.slice_id
    assert got[12].total_sales == 1460.0
    assert selections.slice_sales(edge, slices).count() == sum(1 for r in rows if r["location"] == "Montana")


def test_filter_options_lists_null_and_exact_values(spark):
    rows = list(EDGE_ROWS) + [(9, 30, "Male", "clothing", 5.0, " Montana", "No", 3, "Weekly")]
    df = make_purchases(spark, rows)
    opts = [tuple(r) for r in selections.filter_options(df).collect()]
    locations = [v for d, v in opts if d == "location"]
    assert locations == [" Montana", "Idaho", "Montana", "Nevada", None]
    assert [d for d, _ in opts][:1] == ["location"]
    assert ("category", "clothing") in opts and ("category", "Clothing") in opts
