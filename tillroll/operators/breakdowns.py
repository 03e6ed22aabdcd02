"""Revenue breakdowns by product, place, demographic and payment.

Every breakdown is one ``groupBy`` with partial aggregation before the
shuffle, so only one row per group and map task crosses the network however
many purchase rows there are.  Group values compare exactly: case, blanks and
Unicode spelling count, and NULL forms its own group.  ``sales`` sums the
non-NULL amounts (NULL when none) while ``orders`` counts rows, so
``sales / orders`` is not the mean order value when amounts are missing.
Shares are taken over the grouped rows, never over purchase rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.labels import age_group
from tillroll.functions.ordering import ranked_desc, share_of_total

AMOUNT = "purchase_amount"


def sales_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue and row count per group of ``keys``; best sellers first."""
    return (
        df.groupBy(*keys)
        .agg(F.sum(AMOUNT).alias("sales"), F.count(F.lit(1)).alias("orders"))
        .orderBy(*ranked_desc("sales", keys))
    )


def sales_by_location(df: DataFrame) -> DataFrame:
    """Revenue and purchase rows per location."""
    return sales_by(df, ["location"])


def sales_by_size_color(df: DataFrame) -> DataFrame:
    """Revenue and purchase rows per size and color pair."""
    return sales_by(df, ["size", "color"])


def sales_by_category(df: DataFrame) -> DataFrame:
    """Revenue and purchase rows per product category."""
    return sales_by(df, ["category"])


def sales_by_season(df: DataFrame) -> DataFrame:
    """Revenue and purchase rows per season label."""
    return sales_by(df, ["season"])


def gender_analysis(df: DataFrame) -> DataFrame:
    """Rows, revenue, mean order value and shares per gender value.

    ``customers`` counts purchase rows, not distinct shoppers.  Both shares
    are on a 0-100 scale and NULL when their total is 0 or NULL.
    """
    grouped = df.groupBy("gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(AMOUNT).alias("total_sales"),
        F.avg(AMOUNT).alias("avg_order_value"),
    )
    return grouped.select(
        "gender",
        "customers",
        "total_sales",
        "avg_order_value",
        share_of_total("customers").alias("customer_percentage"),
        share_of_total("total_sales").alias("sales_percentage"),
    ).orderBy(*ranked_desc("total_sales", ["gender"]))


def sales_by_gender_category(df: DataFrame) -> DataFrame:
    """Category mix per gender, ordered by gender then revenue."""
    return (
        df.groupBy("gender", "category")
        .agg(
            F.sum(AMOUNT).alias("sales"),
            F.count(F.lit(1)).alias("orders"),
            F.avg(AMOUNT).alias("avg_order_value"),
        )
        .orderBy(
            F.col("gender").asc_nulls_last(),
            F.col("sales").desc_nulls_last(),
            F.col("category").asc_nulls_last(),
        )
    )


def payment_method_analysis(df: DataFrame) -> DataFrame:
    """Transactions, revenue, mean value and share of transactions per method."""
    grouped = df.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(AMOUNT).alias("total_sales"),
        F.avg(AMOUNT).alias("avg_transaction_value"),
    )
    return grouped.select(
        "payment_method",
        "transactions",
        "total_sales",
        "avg_transaction_value",
        share_of_total("transactions").alias("usage_percentage"),
    ).orderBy(*ranked_desc("total_sales", ["payment_method"]))


def age_group_analysis(df: DataFrame) -> DataFrame:
    """Rows, revenue and mean order value per age band (18-25 ... 51-70, Other)."""
    return (
        df.groupBy(age_group("age").alias("age_group"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(AMOUNT).alias("total_sales"),
            F.avg(AMOUNT).alias("avg_order_value"),
        )
        .orderBy(*ranked_desc("total_sales", ["age_group"]))
    )


def category_share(df: DataFrame) -> DataFrame:
    """Each category's revenue share and the running share of the leaders.

    Categories are ranked by revenue (NULL last, ties by name); the running
    share sums the shares of this row and every row ranked before it.
    """
    grouped = df.groupBy("category").agg(F.sum(AMOUNT).alias("sales"))
    ranked = Window.orderBy(*ranked_desc("sales", ["category"])).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_share = grouped.withColumn("sales_percentage", share_of_total("sales"))
    return with_share.withColumn(
        "cumulative_percentage", F.sum("sales_percentage").over(ranked)
    ).orderBy(*ranked_desc("sales", ["category"]))


def top_size_color(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best size and color pairs by revenue."""
    return (
        df.groupBy("size", "color")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(AMOUNT).alias("total_sales"),
            F.avg(AMOUNT).alias("avg_order_value"),
        )
        .orderBy(*ranked_desc("total_sales", ["size", "color"]))
        .limit(k)
    )


def top_locations(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best locations by revenue."""
    return (
        df.groupBy("location")
        .agg(F.sum(AMOUNT).alias("sales"))
        .orderBy(*ranked_desc("sales", ["location"]))
        .limit(k)
    )


OTHER_METHODS = "Other Methods"


def payment_top_with_other(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` payment methods with most revenue; the rest as Other Methods.

    Ranking and relabelling run on the grouped rows (one per method), so the
    second aggregation is over a handful of rows.
    """
    grouped = df.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(AMOUNT).alias("total_sales")
    )
    rank = F.row_number().over(Window.orderBy(*ranked_desc("total_sales", ["payment_method"])))
    # The rank is a column of its own: worked out again after the relabelling,
    # tied methods could change places.
    labelled = grouped.withColumn("is_other", rank > k).withColumn(
        "payment_method",
        F.when(F.col("is_other"), F.lit(OTHER_METHODS)).otherwise(F.col("payment_method")),
    )
    merged = labelled.groupBy("payment_method", "is_other").agg(
        F.sum("transactions").alias("transactions"), F.sum("total_sales").alias("total_sales")
    )
    return merged.select(
        "payment_method",
        "transactions",
        "total_sales",
        share_of_total("total_sales").alias("sales_percentage"),
    ).orderBy(F.col("is_other").asc(), *ranked_desc("total_sales", ["payment_method"]))


def sales_by_month(df: DataFrame) -> DataFrame:
    """Revenue and purchase rows per calendar month of purchase (UTC), in
    month order: the time trend behind the season labels."""
    month = F.date_format(utc_date("purchased_at"), "yyyy-MM").alias("month")
    return (
        df.groupBy(month)
        .agg(F.sum(AMOUNT).alias("sales"), F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("month").asc_nulls_last())
    )


# DuckDB SQL stating each breakdown's result, over a view ``purchases``; used by the tests.

SALES_BY_LOCATION_SQL = """
SELECT location, SUM(purchase_amount) AS sales, COUNT(*) AS orders
FROM purchases GROUP BY location
ORDER BY sales DESC NULLS LAST, location ASC NULLS LAST
"""

SALES_BY_SIZE_COLOR_SQL = """
SELECT size, color, SUM(purchase_amount) AS sales, COUNT(*) AS orders
FROM purchases GROUP BY size, color
ORDER BY sales DESC NULLS LAST, size ASC NULLS LAST, color ASC NULLS LAST
"""

SALES_BY_CATEGORY_SQL = """
SELECT category, SUM(purchase_amount) AS sales, COUNT(*) AS orders
FROM purchases GROUP BY category
ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST
"""

SALES_BY_SEASON_SQL = """
SELECT season, SUM(purchase_amount) AS sales, COUNT(*) AS orders
FROM purchases GROUP BY season
ORDER BY sales DESC NULLS LAST, season ASC NULLS LAST
"""

GENDER_ANALYSIS_SQL = """
WITH g AS (
  SELECT gender, COUNT(*) AS customers, SUM(purchase_amount) AS total_sales,
         AVG(purchase_amount) AS avg_order_value
  FROM purchases GROUP BY gender
)
SELECT gender, customers, total_sales, avg_order_value,
       CAST(customers AS DOUBLE) * 100.0 / NULLIF(SUM(customers) OVER (), 0) AS customer_percentage,
       total_sales * 100.0 / NULLIF(SUM(total_sales) OVER (), 0) AS sales_percentage
FROM g
ORDER BY total_sales DESC NULLS LAST, gender ASC NULLS LAST
"""

SALES_BY_GENDER_CATEGORY_SQL = """
SELECT gender, category, SUM(purchase_amount) AS sales, COUNT(*) AS orders,
       AVG(purchase_amount) AS avg_order_value
FROM purchases GROUP BY gender, category
ORDER BY gender ASC NULLS LAST, sales DESC NULLS LAST, category ASC NULLS LAST
"""

PAYMENT_METHOD_ANALYSIS_SQL = """
WITH g AS (
  SELECT payment_method, COUNT(*) AS transactions, SUM(purchase_amount) AS total_sales,
         AVG(purchase_amount) AS avg_transaction_value
  FROM purchases GROUP BY payment_method
)
SELECT payment_method, transactions, total_sales, avg_transaction_value,
       CAST(transactions AS DOUBLE) * 100.0 / NULLIF(SUM(transactions) OVER (), 0) AS usage_percentage
FROM g
ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST
"""

AGE_GROUP_ANALYSIS_SQL = """
SELECT CASE WHEN age BETWEEN 18 AND 25 THEN '18-25'
            WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 50 THEN '36-50'
            WHEN age BETWEEN 51 AND 70 THEN '51-70'
            ELSE 'Other' END AS age_group,
       COUNT(*) AS customers, SUM(purchase_amount) AS total_sales,
       AVG(purchase_amount) AS avg_order_value
FROM purchases GROUP BY 1
ORDER BY total_sales DESC NULLS LAST, age_group ASC NULLS LAST
"""

CATEGORY_SHARE_SQL = """
WITH g AS (
  SELECT category, SUM(purchase_amount) AS sales FROM purchases GROUP BY category
), s AS (
  SELECT category, sales, sales * 100.0 / NULLIF(SUM(sales) OVER (), 0) AS sales_percentage FROM g
)
SELECT category, sales, sales_percentage,
       SUM(sales_percentage) OVER (ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_percentage
FROM s
ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST
"""

TOP_SIZE_COLOR_SQL = """
SELECT size, color, COUNT(*) AS orders, SUM(purchase_amount) AS total_sales,
       AVG(purchase_amount) AS avg_order_value
FROM purchases GROUP BY size, color
ORDER BY total_sales DESC NULLS LAST, size ASC NULLS LAST, color ASC NULLS LAST
LIMIT 20
"""

TOP_LOCATIONS_SQL = """
SELECT location, SUM(purchase_amount) AS sales
FROM purchases GROUP BY location
ORDER BY sales DESC NULLS LAST, location ASC NULLS LAST
LIMIT 10
"""

PAYMENT_TOP_WITH_OTHER_SQL = """
WITH g AS (
  SELECT payment_method, COUNT(*) AS transactions, SUM(purchase_amount) AS total_sales
  FROM purchases GROUP BY payment_method
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST) AS rk
  FROM g
), m AS (
  SELECT CASE WHEN rk <= 3 THEN payment_method ELSE 'Other Methods' END AS payment_method,
         rk > 3 AS is_other,
         SUM(transactions) AS transactions, SUM(total_sales) AS total_sales
  FROM r GROUP BY 1, 2
)
SELECT payment_method, CAST(transactions AS BIGINT) AS transactions, total_sales,
       total_sales * 100.0 / NULLIF(SUM(total_sales) OVER (), 0) AS sales_percentage
FROM m
ORDER BY is_other, total_sales DESC NULLS LAST, payment_method ASC NULLS LAST
"""

SALES_BY_MONTH_SQL = """
SELECT strftime(purchased_at, '%Y-%m') AS month, SUM(purchase_amount) AS sales, COUNT(*) AS orders
FROM purchases GROUP BY 1 ORDER BY month ASC NULLS LAST
"""
