"""Every query with DuckDB SQL gives the same rows as DuckDB on real tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from tillroll import tasks
from tillroll.operators import (
    breakdowns,
    cleaning,
    customer_master,
    customers,
    ingest,
    kpis,
    markets,
    profiling,
    receipts,
    selections,
    significance,
    stats,
)
from tillroll.plans import report
from tillroll.streaming import breakdowns as stream_breakdowns

CASES = {
    "sales_by_location": breakdowns.SALES_BY_LOCATION_SQL,
    "sales_by_size_color": breakdowns.SALES_BY_SIZE_COLOR_SQL,
    "sales_by_category": breakdowns.SALES_BY_CATEGORY_SQL,
    "sales_by_season": breakdowns.SALES_BY_SEASON_SQL,
    "gender_analysis": breakdowns.GENDER_ANALYSIS_SQL,
    "sales_by_gender_category": breakdowns.SALES_BY_GENDER_CATEGORY_SQL,
    "payment_method_analysis": breakdowns.PAYMENT_METHOD_ANALYSIS_SQL,
    "age_group_analysis": breakdowns.AGE_GROUP_ANALYSIS_SQL,
    "category_share": breakdowns.CATEGORY_SHARE_SQL,
    "top_size_color": breakdowns.TOP_SIZE_COLOR_SQL,
    "top_locations": breakdowns.TOP_LOCATIONS_SQL,
    "payment_top_with_other": breakdowns.PAYMENT_TOP_WITH_OTHER_SQL,
    "total_sales": kpis.TOTAL_SALES_SQL,
    "average_order_value": kpis.AVERAGE_ORDER_VALUE_SQL,
    "total_customers": kpis.TOTAL_CUSTOMERS_SQL,
    "repeat_purchase_rate": kpis.REPEAT_PURCHASE_RATE_SQL,
    "kpi_summary": kpis.KPI_SUMMARY_SQL,
    "repeat_diagnostics": kpis.REPEAT_DIAGNOSTICS_SQL,
    "customer_value": kpis.CUSTOMER_VALUE_SQL,
    "customer_segments": customers.CUSTOMER_SEGMENTS_SQL,
    "churn_labels": customers.CHURN_LABELS_SQL,
    "churn_by_segment": customers.CHURN_BY_SEGMENT_SQL,
    "clv_by_segment": customers.CLV_BY_SEGMENT_SQL,
    "top_clv_segments": customers.TOP_CLV_SEGMENTS_SQL,
    "table_schema": profiling.TABLE_SCHEMA_SQL,
    "dataset_overview": profiling.DATASET_OVERVIEW_SQL,
    "null_counts": profiling.NULL_COUNTS_SQL,
    "duplicate_rows": profiling.DUPLICATE_ROWS_SQL,
    "data_quality_profile": profiling.DATA_QUALITY_PROFILE_SQL,
    "numeric_summary": stats.NUMERIC_SUMMARY_SQL,
    "iqr_bounds": stats.IQR_BOUNDS_SQL,
    "pearson_skewness": stats.PEARSON_SKEWNESS_SQL,
    "statistical_summary": stats.STATISTICAL_SUMMARY_SQL,
    "iqr_outlier_flags": stats.IQR_OUTLIER_FLAGS_SQL,
    "zscore_outlier_flags": stats.ZSCORE_OUTLIER_FLAGS_SQL,
    "iqr_outlier_rates": stats.IQR_OUTLIER_RATES_SQL,
    "outlier_report": stats.OUTLIER_REPORT_SQL,
    "flagged_outliers": stats.FLAGGED_OUTLIERS_SQL,
    "filter_options": selections.FILTER_OPTIONS_SQL,
    "filter_sales": selections.FILTER_SALES_SQL,
    "slice_sales": selections.SLICE_SALES_SQL,
    "filtered_kpis": selections.FILTERED_KPIS_SQL,
    "filtered_breakdowns": selections.FILTERED_BREAKDOWNS_SQL,
    "slice_kpis": selections.SLICE_KPIS_SQL,
    "enrich_flags": ingest.ENRICH_FLAGS_SQL,
    "executive_report": report.EXECUTIVE_REPORT_SQL,
    "customer_value_upsert": kpis.CUSTOMER_VALUE_SQL,
    "stream_kpi_summary": kpis.KPI_SUMMARY_SQL,
    "stream_sales_breakdowns": stream_breakdowns.STREAM_SALES_BREAKDOWNS_SQL,
    "stream_filtered_kpis": selections.FILTERED_KPIS_SQL,
    "sales_by_month": breakdowns.SALES_BY_MONTH_SQL,
    "latest_purchases": cleaning.LATEST_PURCHASES_SQL,
    "customer_master": customer_master.CUSTOMER_MASTER_SQL,
    "receipt_reconciliation": receipts.RECEIPT_RECONCILIATION_SQL,
    "order_value_tests": significance.ORDER_VALUE_TESTS_SQL,
    "similar_markets": markets.SIMILAR_MARKETS_SQL,
}


def normal(v):
    if isinstance(v, float):
        return 0.0 if v == 0 else v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sort_key(row):
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["purchases", "purchase_files", "saved_filters", "page_slices", "store_receipts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, duck, small_dir, name):
    df = getattr(tasks, name)(spark, small_dir)
    got = [tuple(normal(v) for v in r) for r in df.collect()]
    cur = duck.execute(CASES[name])
    expected = [tuple(normal(v) for v in r) for r in cur.fetchall()]
    assert df.columns == [d[0] for d in cur.description]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=sort_key), sorted(expected, key=sort_key)):
        assert all(same(x, y) for x, y in zip(g, e)), (g, e)
