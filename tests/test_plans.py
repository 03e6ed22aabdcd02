"""Plan shape: pruned scans, pushed filters, no Python in the hot path."""

from __future__ import annotations

from tillroll import tasks
from tillroll.operators import profiling, selections, stats
from tillroll.sources.tables import read_purchases


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def operators_above(df, operator: str) -> list[str]:
    """Names of the operators between one in the plan, given by a part of its text, and the result."""
    lines = [(len(x) - len(x.lstrip(" :+-*")), x.lstrip(" :+-*")) for x in plan(df).splitlines()]
    at = [n for n, (_, text) in enumerate(lines) if operator in text]
    assert len(at) == 1, f"{operator} occurs {len(at)} times"
    depth, found = lines[at[0]][0], []
    for indent, text in reversed(lines[: at[0]]):
        if indent < depth:
            depth = indent
            found.append(text.split(") ")[-1] if text[0] == "(" else text)
    return found


def test_choosing_rows_scans_once_and_shuffles_none(spark, small_dir):
    for job in (tasks.filter_sales, tasks.slice_sales):
        above = operators_above(job(spark, small_dir), "purchases.parquet")
        assert not any("Exchange" in name for name in above), above


def test_rows_are_multiplied_per_selection_after_the_last_shuffle_of_customers(spark, small_dir):
    for job in (tasks.filtered_kpis, tasks.slice_kpis):
        above = [name.split("(")[0].split()[0] for name in operators_above(job(spark, small_dir), "Generate explode(sel_ids")]
        # Customer totals, then KPIs per selection: all before anything is shuffled again.
        assert above[: above.index("Exchange")].count("HashAggregate") == 3, above


def test_statistics_scan_the_rows_once(spark, small_dir, monkeypatch):
    counted = []

    def value_counts(df, columns, count=stats.value_counts):
        counted.append(count(df, columns))
        return counted[-1]

    monkeypatch.setattr(stats, "value_counts", value_counts)
    for summary in (stats.iqr_bounds, stats.statistical_summary, stats.numeric_summary, stats.outlier_report):
        assert "purchases.parquet" not in plan(summary(read_purchases(spark, small_dir)))
        assert plan(counted.pop()).count("purchases.parquet") == 1 and not counted


def test_breakdown_reads_only_its_columns(spark, small_dir):
    p = plan(tasks.sales_by_category(spark, small_dir))
    assert "ReadSchema: struct<category:string,purchase_amount:double>" in p


def test_selection_filter_reaches_the_scan(spark, small_dir):
    df = selections.filter_by_selection(read_purchases(spark, small_dir), {"location": ["Maine", "Ohio"]})
    assert "PushedFilters: [In(location" in plan(df)


def test_null_counts_scan_once(spark, small_dir):
    p = plan(profiling.null_counts(read_purchases(spark, small_dir)))
    assert p.count("FileScan parquet") == 1


def test_no_python_evaluation_in_any_query(spark, small_dir):
    for name in ["filtered_kpis", "filtered_breakdowns", "slice_kpis", "numeric_summary", "csv_ingest",
                 "normalize_sales", "flagged_outliers", "clv_by_segment", "data_quality_profile"]:
        p = plan(getattr(tasks, name)(spark, small_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name
