"""Runnable jobs over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the lazy result DataFrame of one analysis.  Jobs that
write tables (publishing, upserts, reports, streams) put their outputs in a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    approx,
    arrivals,
    baskets,
    breakdowns,
    churn_model,
    cleaning,
    conform,
    customers,
    drop_files,
    kpis,
    loyalty,
    markets,
    profiling,
    receipts,
    selections,
    significance,
    stats,
)
from tillroll.operators.customer_master import customer_master as _customer_master
from tillroll.operators.ingest import enrich_flags as _enrich_flags
from tillroll.plans import consolidate, publish, report, storage, upsert
from tillroll.session import job_folder
from tillroll.sources.csv_drops import Ingested
from tillroll.sources.tables import (
    read_page_slices,
    read_purchase_files,
    read_purchases,
    read_saved_filters,
    read_store_receipts,
)
from tillroll.streaming import breakdowns as stream_breakdowns
from tillroll.streaming import files as stream_files
from tillroll.streaming import kpis as stream_kpis


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, data_dir)


# Breakdowns


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sales_by_location(_purchases(spark, data_dir))


def sales_by_size_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sales_by_size_color(_purchases(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sales_by_category(_purchases(spark, data_dir))


def sales_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sales_by_season(_purchases(spark, data_dir))


def gender_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.gender_analysis(_purchases(spark, data_dir))


def sales_by_gender_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sales_by_gender_category(_purchases(spark, data_dir))


def payment_method_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.payment_method_analysis(_purchases(spark, data_dir))


def age_group_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.age_group_analysis(_purchases(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_share(_purchases(spark, data_dir))


def top_size_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_size_color(_purchases(spark, data_dir), k=20)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_locations(_purchases(spark, data_dir), k=10)


def payment_top_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.payment_top_with_other(_purchases(spark, data_dir), k=3)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.sales_by_month(_purchases(spark, data_dir))


def latest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_purchases(_purchases(spark, data_dir))


# KPIs


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.total_sales(_purchases(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.average_order_value(_purchases(spark, data_dir))


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.total_customers(_purchases(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.repeat_purchase_rate(_purchases(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_summary(_purchases(spark, data_dir))


def repeat_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.repeat_diagnostics(_purchases(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_value(_purchases(spark, data_dir))


# Customers


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(_purchases(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_labels(_purchases(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_by_segment(_purchases(spark, data_dir))


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_by_segment(_purchases(spark, data_dir))


def top_clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_clv_segments(_purchases(spark, data_dir), k=5)


# Profiling


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_schema(_purchases(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(_purchases(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_purchases(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(_purchases(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.data_quality_profile(_purchases(spark, data_dir))


# Statistics and outliers


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.numeric_summary(_purchases(spark, data_dir))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.iqr_bounds(_purchases(spark, data_dir))


def pearson_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_skewness(_purchases(spark, data_dir))


def statistical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.statistical_summary(_purchases(spark, data_dir))


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.iqr_outlier_flags(_purchases(spark, data_dir))


def zscore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.zscore_outlier_flags(_purchases(spark, data_dir))


def iqr_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.iqr_outlier_rates(_purchases(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.outlier_report(_purchases(spark, data_dir))


def flagged_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.flagged_outliers(_purchases(spark, data_dir))


# Approximate statistics


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_numeric_summary(_purchases(spark, data_dir))


def approx_total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_total_customers(_purchases(spark, data_dir))


def approx_iqr_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_iqr_outlier_rates(_purchases(spark, data_dir))


def approx_pearson_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_pearson_skewness(_purchases(spark, data_dir))


# Dashboard selections and page slices


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.filter_options(_purchases(spark, data_dir))


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.filter_sales(_purchases(spark, data_dir), read_saved_filters(spark, data_dir))


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.slice_sales(_purchases(spark, data_dir), read_page_slices(spark, data_dir))


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.filtered_kpis(_purchases(spark, data_dir), read_saved_filters(spark, data_dir))


def filtered_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.filtered_breakdowns(_purchases(spark, data_dir), read_saved_filters(spark, data_dir))


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.slice_kpis(_purchases(spark, data_dir), read_page_slices(spark, data_dir))


# Loading CSV drop files


def _rows_of(spark: SparkSession, job: str, data_dir: str, loaded: Ingested) -> DataFrame:
    """The loaded rows; the rejected files are written down for :func:`rejected_files`.

    Both come from lines that are parsed once and stay in the checkpoint folder,
    since the rows are read from there.
    """
    store = job_folder(spark, job, data_dir)
    run_id = storage.last_commit(spark, store)[0] + 1
    loaded.rejected.write.mode("overwrite").parquet(f"{store}/rejected/run_id={run_id}")
    storage.commit(spark, store, run_id)
    return loaded.rows


def rejected_files(spark: SparkSession, data_dir: str, job: str = "csv_ingest") -> DataFrame:
    """Files that the last run of ``csv_ingest`` or ``normalize_sales`` rejected, each with a reason."""
    store = job_folder(spark, job, data_dir)
    return spark.read.parquet(f"{store}/rejected/run_id={storage.last_commit(spark, store)[0]}")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rows of every accepted drop file; :func:`rejected_files` lists the others."""
    return _rows_of(spark, "csv_ingest", data_dir, publish.StagedLines(spark, read_purchase_files(spark, data_dir)).raw())


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every drop file that parses and casts cleanly; :func:`rejected_files` lists the others."""
    return _rows_of(spark, "normalize_sales", data_dir, publish.StagedLines(spark, read_purchase_files(spark, data_dir)).typed())


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all drop files, replace the published tables, return the clean one."""
    out = job_folder(spark, "publish_tables", data_dir)
    return publish.publish_tables(spark, read_purchase_files(spark, data_dir), out).clean


def incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append drop files not loaded before; return the clean table so far."""
    store = job_folder(spark, "incremental_publish", data_dir)
    publish.incremental_publish_run(spark, read_purchase_files(spark, data_dir), store)
    return publish.clean_table(spark, store)


def enrich_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich_flags(_purchases(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.resent_files(read_purchase_files(spark, data_dir))


def store_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.store_file_quality(read_purchase_files(spark, data_dir))


# Customers over time, and what they buy together


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_model.churn_forecast(_purchases(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.rfm_scores(_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.cohort_retention(_purchases(spark, data_dir))


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.subscription_history(_purchases(spark, data_dir))


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.cross_sell_pairs(_purchases(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_recommendations(_purchases(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_master(_purchases(spark, data_dir))


def order_value_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance.order_value_tests(_purchases(spark, data_dir))


# Places and what they sell


def similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.similar_markets(_purchases(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.demand_forecast(_purchases(spark, data_dir))


# Labels and dates


def conform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows with one spelling per label; :func:`replaced_labels` lists what was replaced."""
    store = job_folder(spark, "conform_labels", data_dir)
    conformed = conform.conform_labels(_purchases(spark, data_dir))
    run_id = storage.last_commit(spark, store)[0] + 1
    conformed.replacements.write.mode("overwrite").parquet(f"{store}/replaced/run_id={run_id}")
    storage.commit(spark, store, run_id)
    return conformed.rows


def replaced_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling that the last run of ``conform_labels`` replaced: column, value, replacement and number of rows."""
    store = job_folder(spark, "conform_labels", data_dir)
    return spark.read.parquet(f"{store}/replaced/run_id={storage.last_commit(spark, store)[0]}")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.late_arrivals(_purchases(spark, data_dir), read_store_receipts(spark, data_dir))


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts.receipt_reconciliation(_purchases(spark, data_dir), read_store_receipts(spark, data_dir))


def season_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.season_label_drift(_purchases(spark, data_dir))


# Jobs that write results


def consolidated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales of the feed and the drop files, each once; :func:`files_left_out` lists the files not used."""
    out = job_folder(spark, "consolidated_sales", data_dir)
    lines = read_purchase_files(spark, data_dir)
    return consolidate.consolidate_sales(spark, _purchases(spark, data_dir), read_store_receipts(spark, data_dir), lines, out).sales


def files_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop files that the last run of ``consolidated_sales`` left out, each with a reason."""
    return consolidate.last_consolidated(spark, job_folder(spark, "consolidated_sales", data_dir)).left_out


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "executive_report", data_dir)
    return report.executive_report(spark, _purchases(spark, data_dir), out)


def business_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "business_analysis_run", data_dir)
    return report.business_analysis_run(spark, _purchases(spark, data_dir), out)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.dashboard_panels(_purchases(spark, data_dir), read_saved_filters(spark, data_dir))


def customer_value_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly arrived rows into the stored per-customer table; return it."""
    store = job_folder(spark, "customer_value_upsert", data_dir)
    upsert.customer_value_upsert_run(spark, _purchases(spark, data_dir), store)
    return upsert.current_customer_value(spark, store)


# Streaming jobs: each call processes what has arrived since the last call
# (all of it the first time) and returns the current result.


def stream_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_folder(spark, "stream_kpi_summary", data_dir)
    return stream_kpis.stream_kpi_summary(spark, data_dir, "purchases.parquet", store, files_per_batch=None)


def stream_sales_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_folder(spark, "stream_sales_breakdowns", data_dir)
    return stream_breakdowns.stream_sales_breakdowns(spark, data_dir, "purchases.parquet", store, files_per_batch=None)


def stream_filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_folder(spark, "stream_filtered_kpis", data_dir)
    return stream_kpis.stream_filtered_kpis(
        spark, data_dir, "purchases.parquet", read_saved_filters(spark, data_dir), store, files_per_batch=None
    )


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_folder(spark, "stream_publish_files", data_dir)
    return stream_files.stream_publish_files(spark, data_dir, "purchase_files.parquet", store, files_per_batch=None)
