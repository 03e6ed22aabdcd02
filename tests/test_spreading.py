"""The number of tasks follows the number of rows, so that a growing table needs no more memory in a task."""

from __future__ import annotations

import pytest

from tillroll.functions import spreading
from tillroll.operators import cleaning, profiling, selections, significance
from tillroll.plans import report


@pytest.fixture()
def filters(spark):
    return spark.createDataFrame([(1, "location", "Montana")], "filter_id long, dimension string, value string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "result",
    [
        lambda df, _: cleaning.latest_purchases(df),
        lambda df, _: profiling.duplicate_rows(df),
        lambda df, _: profiling.data_quality_profile(df),
        lambda df, _: significance._grouped_orders(df),
        lambda df, filters: selections.filtered_kpis(df, filters),
        lambda df, filters: report.dashboard_panels(df, filters),
    ],
    ids=[
        "latest_purchases",
        "duplicate_rows",
        "data_quality_profile",
        "order_value_tests",
        "filtered_kpis",
        "dashboard_refresh",
    ],
)
def test_tasks_follow_the_rows(edge, filters, monkeypatch, result):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1)
    rows = edge.where("purchase_amount IS NOT NULL")
    assert f", {rows.count()}), REPARTITION_BY_NUM" in _plan(result(rows, filters))


def test_repeated_rows_are_counted_without_dealing_whole_rows(edge):
    plan = _plan(profiling.data_quality_profile(edge))
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt and all("hashpartitioning(row_digest" in line for line in dealt)


def test_row_digests_tell_rows_apart_as_grouping_does(spark, time_zone):
    schema = "a string, b string, x double, f float, at timestamp, raw binary, many array<string>"
    same = ("a", None, 1.5, 2.5, None, b"1", ["p"])
    rows = spark.createDataFrame(
        [same, same]
        + [("a", b, None, None, None, None, None) for b in ("", "-", "1:a", None)]
        + [("a1:", "b", None, None, None, None, None), ("a", "1:b", None, None, None, None, None)]
        + [(None, None, x, x, None, None, None) for x in (0.0, -0.0, float("nan"), float("nan"), 1.0)]
        + [(None, None, None, None, None, None, many) for many in (["p, q"], ["p", "q"], ["p", "q"])],
        schema,
    )
    # Both instants are 01:30 in New York, an hour apart; the third is a microsecond later.
    micros = [1_762_061_400_000_000, 1_762_065_000_000_000, 1_762_065_000_000_001, 1_762_065_000_000_001]
    instants = spark.createDataFrame([(m,) for m in micros], "m long").selectExpr(
        "NULL AS a", "NULL AS b", "NULL AS x", "NULL AS f", "timestamp_micros(m) AS at", "NULL AS raw", "NULL AS many"
    )
    rows = rows.union(instants)
    copies = sorted(r.dup_count for r in profiling.duplicate_groups(rows).collect())
    assert copies == [2, 2, 2, 2, 2]
    assert sorted(r.dup_count for r in profiling.duplicate_groups(profiling.row_digests(rows)).collect()) == copies
    assert profiling.row_digests(rows).distinct().count() == rows.distinct().count()
