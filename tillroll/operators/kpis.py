"""Headline KPIs and the per-customer totals behind them.

Distinct customers and the repeat rate both come from one per-customer
aggregate: rows are first combined map-side per customer id, so the in-store
house account, which holds a large share of all rows, reaches the shuffle as
one partial row per map task rather than as millions of rows.  "Customer"
means different things in different KPIs, and each keeps its own meaning:

* ``total_customers`` counts distinct non-NULL ids (guests are not counted);
* ``repeat_purchase_rate`` counts id groups, all NULL ids forming one group;
* breakdowns that report ``customers`` count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT = "purchase_amount"


def customer_value(df: DataFrame) -> DataFrame:
    """Revenue and row count per customer id; NULL ids form one row."""
    return df.groupBy("customer_id").agg(
        F.sum(AMOUNT).alias("customer_revenue"),
        F.count(F.lit(1)).alias("orders_per_customer"),
    )


def _per_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(AMOUNT).alias("amount_sum"),
        F.count(AMOUNT).alias("amount_count"),
    )


def kpis_from_customers(per_customer: DataFrame, zero_fill: bool, group_keys=()) -> DataFrame:
    """Four KPIs from per-customer totals (optionally per extra group keys).

    ``per_customer`` holds one row per customer id (and group key) with
    ``rows``, ``amount_sum`` and ``amount_count``; the NULL id is one group.
    """
    aggs = [
        F.sum("amount_sum").alias("total_sales"),
        F.try_divide(F.sum("amount_sum"), F.sum("amount_count")).alias("average_order_value"),
        F.count("customer_id").alias("total_customers"),
        F.avg(F.when(F.col("rows") > 1, 1.0).otherwise(0.0)).alias("repeat_purchase_rate"),
    ]
    grouped = per_customer.groupBy(*group_keys) if group_keys else per_customer
    out = grouped.agg(*aggs)
    if zero_fill:
        out = out.select(
            *group_keys,
            F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
            F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
            F.coalesce("repeat_purchase_rate", F.lit(0.0)).alias("repeat_purchase_rate"),
        )
    return out


def total_sales(df: DataFrame) -> DataFrame:
    """Sum of non-NULL amounts, refunds included; NULL when there is none."""
    return df.agg(F.sum(AMOUNT).alias("total_sales"))


def average_order_value(df: DataFrame) -> DataFrame:
    """Mean of the non-NULL amounts."""
    return df.agg(F.avg(AMOUNT).alias("average_order_value"))


def total_customers(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL customer ids.

    Counted as the non-NULL keys of a per-customer aggregate, which combines
    rows map-side before the shuffle instead of expanding them.
    """
    return (
        df.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.count("customer_id").alias("total_customers"))
    )


def repeat_purchase_rate(df: DataFrame) -> DataFrame:
    """Share of customer id groups (NULL ids one group) with more than one row."""
    return (
        df.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.avg(F.when(F.col("rows") > 1, 1.0).otherwise(0.0)).alias("repeat_purchase_rate"))
    )


def kpi_summary(df: DataFrame) -> DataFrame:
    """The four headline KPIs in one row; a missing value is reported as 0."""
    return kpis_from_customers(_per_customer(df), zero_fill=True)


def repeat_diagnostics(df: DataFrame) -> DataFrame:
    """Unique customers, total transactions and customers with several orders.

    On empty input the first two are 0 and the last is NULL.
    """
    per = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    one = per.agg(
        F.count("customer_id").alias("unique_customers"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.sum(F.when(F.col("rows") > 1, 1).otherwise(0)).cast("bigint").alias("multi"),
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("Unique Customers").alias("metric"), F.col("unique_customers").alias("value")),
                F.struct(F.lit("Total Transactions").alias("metric"), F.col("total_transactions").alias("value")),
                F.struct(F.lit("Customers with Multiple Orders").alias("metric"), F.col("multi").alias("value")),
            )
        )
    )


TOTAL_SALES_SQL = "SELECT SUM(purchase_amount) AS total_sales FROM purchases"

AVERAGE_ORDER_VALUE_SQL = "SELECT AVG(purchase_amount) AS average_order_value FROM purchases"

TOTAL_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_id) AS total_customers FROM purchases"

REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM purchases GROUP BY customer_id)
SELECT AVG(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS repeat_purchase_rate FROM c
"""

KPI_SUMMARY_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM purchases GROUP BY customer_id)
SELECT COALESCE((SELECT SUM(purchase_amount) FROM purchases), 0)::DOUBLE AS total_sales,
       COALESCE((SELECT AVG(purchase_amount) FROM purchases), 0)::DOUBLE AS average_order_value,
       (SELECT COUNT(DISTINCT customer_id) FROM purchases)::BIGINT AS total_customers,
       COALESCE((SELECT AVG(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END) FROM c), 0)::DOUBLE AS repeat_purchase_rate
"""

REPEAT_DIAGNOSTICS_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM purchases GROUP BY customer_id)
SELECT 'Unique Customers' AS metric, (SELECT COUNT(DISTINCT customer_id) FROM purchases)::BIGINT AS value
UNION ALL
SELECT 'Total Transactions', (SELECT COUNT(*) FROM purchases)::BIGINT
UNION ALL
SELECT 'Customers with Multiple Orders', (SELECT SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) FROM c)::BIGINT
"""

CUSTOMER_VALUE_SQL = """
SELECT customer_id, SUM(purchase_amount) AS customer_revenue, COUNT(*) AS orders_per_customer
FROM purchases GROUP BY customer_id
"""
