"""Report jobs that store many small results as one long table.

Every section is an ordinary operator result, unpivoted into rows of
``(section, row_key, metric, value_num, value_text)``: the section is the
operator's name, ``row_key`` the group label (NULL for one-row sections and
for a NULL group), ``metric`` an output column and its value a double (text
goes in ``value_text``).  Sections are unioned and written once, replacing
the previous run, so a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import breakdowns, customers, kpis, profiling, selections, stats

LONG_COLUMNS = ["section", "row_key", "metric", "value_num", "value_text"]


def long_rows(section: str, df: DataFrame, key: str | None, metrics: list[str], text: tuple = ()) -> DataFrame:
    """Unpivot one result into report rows, one per (group, metric)."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    structs = [
        F.struct(
            F.lit(m).alias("metric"),
            (F.lit(None).cast("double") if m in text else F.col(m).cast("double")).alias("value_num"),
            (F.col(m).cast("string") if m in text else F.lit(None).cast("string")).alias("value_text"),
        )
        for m in metrics
    ]
    return df.select(
        F.lit(section).alias("section"), key_col.alias("row_key"), F.inline(F.array(*structs))
    ).select(*LONG_COLUMNS)


def executive_sections(df: DataFrame) -> DataFrame:
    """The ten sections of the executive report, as one long DataFrame.

    The outlier-rate and skewness sections share one statistics table.
    """
    numeric = stats.column_statistics(df)
    parts = [
        long_rows("dataset_overview", profiling.dataset_overview(df), None,
                  ["row_count", "column_count", "column_names"], text=("column_names",)),
        long_rows("null_counts", profiling.null_counts(df), "column_name", ["null_count"]),
        long_rows("kpi_summary", kpis.kpi_summary(df), None,
                  ["total_sales", "average_order_value", "total_customers", "repeat_purchase_rate"]),
        long_rows("top_locations", breakdowns.top_locations(df, 10), "location", ["sales"]),
        long_rows("sales_by_category", breakdowns.sales_by_category(df), "category", ["sales"]),
        long_rows("sales_by_season", breakdowns.sales_by_season(df), "season", ["sales"]),
        long_rows("clv_by_segment", customers.clv_by_segment(df), "segment",
                  ["customers", "avg_clv", "segment_revenue"]),
        long_rows("churn_by_segment", customers.churn_by_segment(df), "segment", ["churn_rate"]),
        long_rows("iqr_outlier_rates", stats.outlier_rate_row(numeric), None,
                  ["age_outlier_rate", "amount_outlier_rate", "rating_outlier_rate",
                   "previous_purchases_outlier_rate"]),
        long_rows("pearson_skewness", stats.skewness_row(numeric), None,
                  ["age_skewness", "amount_skewness", "rating_skewness", "previous_purchases_skewness"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def executive_report(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Compute the executive report and replace ``<out_dir>/executive_report``."""
    return _write_and_read(spark, executive_sections(df).coalesce(1), f"{out_dir}/executive_report")


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``row_key``: the group values as a JSON array (NULL stays null)."""
    return df.withColumn("row_key", F.to_json(F.array(*[F.col(k).cast("string") for k in keys])))


def business_sections(df: DataFrame) -> DataFrame:
    """All breakdowns, lifetime value, repeat diagnostics, churn, gender,
    payment and age analyses as one long table."""
    specs = [
        ("sales_by_location", breakdowns.sales_by_location(df), ["location"], ["sales", "orders"]),
        ("sales_by_size_color", breakdowns.sales_by_size_color(df), ["size", "color"], ["sales", "orders"]),
        ("sales_by_category", breakdowns.sales_by_category(df), ["category"], ["sales", "orders"]),
        ("sales_by_season", breakdowns.sales_by_season(df), ["season"], ["sales", "orders"]),
        ("sales_by_gender_category", breakdowns.sales_by_gender_category(df), ["gender", "category"],
         ["sales", "orders", "avg_order_value"]),
        ("top_size_color", breakdowns.top_size_color(df), ["size", "color"],
         ["orders", "total_sales", "avg_order_value"]),
        ("category_share", breakdowns.category_share(df), ["category"],
         ["sales", "sales_percentage", "cumulative_percentage"]),
        ("clv_by_segment", customers.clv_by_segment(df), ["segment"], ["customers", "avg_clv", "segment_revenue"]),
        ("repeat_diagnostics", kpis.repeat_diagnostics(df), ["metric"], ["value"]),
        ("churn_by_segment", customers.churn_by_segment(df), ["segment"], ["churn_rate"]),
        ("gender_analysis", breakdowns.gender_analysis(df), ["gender"],
         ["customers", "total_sales", "avg_order_value", "customer_percentage", "sales_percentage"]),
        ("payment_method_analysis", breakdowns.payment_method_analysis(df), ["payment_method"],
         ["transactions", "total_sales", "avg_transaction_value", "usage_percentage"]),
        ("payment_top_with_other", breakdowns.payment_top_with_other(df), ["payment_method"],
         ["transactions", "total_sales", "sales_percentage"]),
        ("age_group_analysis", breakdowns.age_group_analysis(df), ["age_group"],
         ["customers", "total_sales", "avg_order_value"]),
    ]
    out = None
    for section, result, keys, metrics in specs:
        part = long_rows(section, _keyed(result, keys), "row_key", metrics)
        out = part if out is None else out.unionByName(part)
    return out


def business_analysis_run(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Run the business analysis set and replace ``<out_dir>/business_analysis``."""
    return _write_and_read(spark, business_sections(df).coalesce(1), f"{out_dir}/business_analysis")


DASHBOARD_COLUMNS = ["panel", "filter_id", "row_key", "metric", "value_num", "value_text"]


def dashboard_panels(df: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """One refresh for every saved selection, as one long table.

    Panels: the option lists, the four KPIs and four breakdowns of every
    selection, and the unfiltered lifetime value and churn panels (which
    ignore selections).  ``filter_id`` is NULL for panels shared by all.
    """
    options = selections.filter_options(df).select(
        F.lit("filter_options").alias("panel"),
        F.lit(None).cast("bigint").alias("filter_id"),
        F.to_json(F.array("dimension", "value")).alias("row_key"),
        F.lit("value").alias("metric"),
        F.lit(None).cast("double").alias("value_num"),
        F.col("value").alias("value_text"),
    )
    # The KPI panel needs customer grain, the breakdowns do not; matching
    # them separately keeps the breakdown join at combination grain.
    kpi = selections.filtered_kpis(df, saved_filters)
    breakdowns_by_filter = selections.filtered_breakdowns(df, saved_filters)
    kpi_long = kpi.select(
        "filter_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value_num"))
                    for m in ["total_sales", "average_order_value", "total_customers", "repeat_purchase_rate"]
                ]
            )
        ),
    ).select(
        F.lit("filtered_kpis").alias("panel"), "filter_id", F.lit(None).cast("string").alias("row_key"),
        "metric", "value_num", F.lit(None).cast("string").alias("value_text"),
    )
    breakdown = breakdowns_by_filter.select(
        F.concat(F.lit("breakdown:"), F.col("breakdown")).alias("panel"),
        "filter_id",
        F.to_json(F.array("location", "size", "color", "category", "season")).alias("row_key"),
        F.lit("sales").alias("metric"),
        F.col("sales").alias("value_num"),
        F.lit(None).cast("string").alias("value_text"),
    )
    clv = long_rows("clv_by_segment", customers.clv_by_segment(df), "segment",
                    ["customers", "avg_clv", "segment_revenue"])
    churn = long_rows("churn_by_segment", customers.churn_by_segment(df), "segment", ["churn_rate"])
    shared = clv.unionByName(churn).select(
        F.col("section").alias("panel"), F.lit(None).cast("bigint").alias("filter_id"),
        "row_key", "metric", "value_num", "value_text",
    )
    return options.unionByName(kpi_long).unionByName(breakdown).unionByName(shared).select(*DASHBOARD_COLUMNS)


# DuckDB SQL stating the executive report's rows, over a view ``purchases``; used by the tests.

def _executive_report_sql() -> str:
    ctes = {
        "ov": profiling.DATASET_OVERVIEW_SQL,
        "nc": profiling.NULL_COUNTS_SQL,
        "kp": kpis.KPI_SUMMARY_SQL,
        "tl": breakdowns.TOP_LOCATIONS_SQL,
        "sc": breakdowns.SALES_BY_CATEGORY_SQL,
        "ss": breakdowns.SALES_BY_SEASON_SQL,
        "cl": customers.CLV_BY_SEGMENT_SQL,
        "ch": customers.CHURN_BY_SEGMENT_SQL,
        "ir": stats.IQR_OUTLIER_RATES_SQL,
        "sk": stats.PEARSON_SKEWNESS_SQL,
    }
    sections = [
        ("dataset_overview", "ov", None, ["row_count", "column_count"]),
        ("null_counts", "nc", "column_name", ["null_count"]),
        ("kpi_summary", "kp", None, ["total_sales", "average_order_value", "total_customers", "repeat_purchase_rate"]),
        ("top_locations", "tl", "location", ["sales"]),
        ("sales_by_category", "sc", "category", ["sales"]),
        ("sales_by_season", "ss", "season", ["sales"]),
        ("clv_by_segment", "cl", "segment", ["customers", "avg_clv", "segment_revenue"]),
        ("churn_by_segment", "ch", "segment", ["churn_rate"]),
        ("iqr_outlier_rates", "ir", None,
         ["age_outlier_rate", "amount_outlier_rate", "rating_outlier_rate", "previous_purchases_outlier_rate"]),
        ("pearson_skewness", "sk", None,
         ["age_skewness", "amount_skewness", "rating_skewness", "previous_purchases_skewness"]),
    ]
    with_clause = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    selects = []
    for section, cte, key, metrics in sections:
        key_sql = f"CAST({key} AS VARCHAR)" if key else "CAST(NULL AS VARCHAR)"
        for m in metrics:
            selects.append(
                f"SELECT '{section}' AS section, {key_sql} AS row_key, '{m}' AS metric, "
                f"CAST({m} AS DOUBLE) AS value_num, CAST(NULL AS VARCHAR) AS value_text FROM {cte}"
            )
    selects.append(
        "SELECT 'dataset_overview', CAST(NULL AS VARCHAR), 'column_names', CAST(NULL AS DOUBLE), column_names FROM ov"
    )
    return "WITH " + with_clause + "\n" + "\nUNION ALL ".join(selects)


EXECUTIVE_REPORT_SQL = _executive_report_sql()
