"""Headline KPIs kept current while purchase rows stream in.

Distinct customers and the repeat rate need per-customer row counts over the
whole stream, so each micro-batch is folded to one row per customer (per
selection for the filtered KPIs) and written as that batch's *delta*.  The
current KPIs regroup the committed deltas by customer and aggregate them;
the per-customer state is therefore spread over files and partitions, never
held by one task.  Late rows are not special: nothing is dropped for
lateness, and repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.kpis import kpis_from_customers
from tillroll.operators.selections import kept_customer_totals, saved_filter_constraints
from tillroll.schema import FILTER_DIMENSIONS
from tillroll.streaming.common import batch_writer, folded_deltas, read_stream, run_to_end

AMOUNT = "purchase_amount"
_DELTA_SCHEMA = "customer_id bigint, rows bigint, amount_sum double, amount_count bigint"
_SELECTION_DELTA_SCHEMA = "sel_id bigint, " + _DELTA_SCHEMA
_MEASURES = ["rows", "amount_sum", "amount_count"]


def _customer_delta(batch: DataFrame) -> DataFrame:
    return batch.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(AMOUNT).alias("amount_sum"),
        F.count(AMOUNT).alias("amount_count"),
    )


def current_kpi_summary(spark: SparkSession, store: str) -> DataFrame:
    """The four KPIs over every committed batch; NULL reported as 0."""
    per_customer = folded_deltas(spark, store, "customer_deltas", _DELTA_SCHEMA, ["customer_id"], _MEASURES)
    return kpis_from_customers(per_customer, zero_fill=True)


def stream_kpi_summary(
    spark: SparkSession, folder: str, name_glob: str, store: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream purchase files through the KPI sink; return current KPIs."""
    stream = read_stream(spark, folder, name_glob, files_per_batch).select("customer_id", AMOUNT)
    run_to_end(stream, batch_writer(spark, store, "customer_deltas", _customer_delta), f"{store}/checkpoint")
    return current_kpi_summary(spark, store)


def current_filtered_kpis(spark: SparkSession, store: str, saved_filters: DataFrame) -> DataFrame:
    """KPIs of every saved selection over every committed batch."""
    per_customer = folded_deltas(
        spark, store, "selection_deltas", _SELECTION_DELTA_SCHEMA, ["sel_id", "customer_id"], _MEASURES
    )
    kpis = kpis_from_customers(per_customer, zero_fill=False, group_keys=["sel_id"])
    ids = saved_filter_constraints(saved_filters).select("sel_id").distinct()
    return (
        ids.join(kpis, "sel_id", "left")
        .select(
            F.col("sel_id").alias("filter_id"),
            F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
            F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
            F.coalesce("repeat_purchase_rate", F.lit(0.0)).alias("repeat_purchase_rate"),
        )
        .orderBy("filter_id")
    )


def stream_filtered_kpis(
    spark: SparkSession,
    folder: str,
    name_glob: str,
    saved_filters: DataFrame,
    store: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Stream purchases through every saved selection; return current KPIs.

    The saved selections are static; each micro-batch is matched against
    them with the same combination-based evaluation as the batch operator.
    """
    constraints = saved_filter_constraints(saved_filters)
    stream = read_stream(spark, folder, name_glob, files_per_batch).select(*FILTER_DIMENSIONS, "customer_id", AMOUNT)

    def delta(batch: DataFrame) -> DataFrame:
        return kept_customer_totals(batch, constraints, FILTER_DIMENSIONS)

    run_to_end(stream, batch_writer(spark, store, "selection_deltas", delta), f"{store}/checkpoint")
    return current_filtered_kpis(spark, store, saved_filters)
