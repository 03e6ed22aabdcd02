"""Do order values really differ between groups of orders, or only by chance?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import plain_name
from tillroll.functions.spreading import spread_by
from tillroll.plans.storage import stored

# Width of a 95% confidence interval, in standard errors to each side.
_NORMAL_95 = 1.96


def _grouped_orders(df: DataFrame) -> DataFrame:
    """``dimension, grp, customer_id, purchase_amount``: each order once per dimension that groups it."""
    dimensions = {c: plain_name(c) for c in ("gender", "payment_method")}
    dimensions |= {c: F.when(F.lower(c) == "yes", "yes").otherwise("no") for c in ("discount_applied", "promo_code_used")}
    groups = F.array(*[F.struct(F.lit(name).alias("dimension"), group.alias("grp")) for name, group in dimensions.items()])
    orders = df.select("customer_id", "purchase_amount", *dimensions).where("purchase_amount IS NOT NULL")
    # Dealt by payment method too, so that the orders of one large customer do not meet in one task.
    return spread_by(orders, "customer_id", "payment_method").select("customer_id", "purchase_amount", F.inline(groups)).where("grp != ''")


def order_value_tests(df: DataFrame, min_customers: int = 30) -> DataFrame:
    """Mean order values of each two groups of a dimension, and whether they differ significantly.

    Orders are grouped by gender, by payment method, and by whether a discount or a promo
    code applied.  Orders of one customer resemble each other, so the standard error adds up
    deviations per customer, over both groups; an order without a customer stands for
    itself.  Groups with fewer than ``min_customers`` known customers are ignored.

    Orders are dealt out a bounded number to a task, and shrink there to a row per group
    and customer before these are put together.  Orders without a customer shrink to
    their number, sum and variance.
    """
    customers = stored(
        _grouped_orders(df).groupBy("dimension", "grp", "customer_id").agg(
            F.count("*").alias("n"), F.sum("purchase_amount").alias("total"), F.var_pop("purchase_amount").alias("variance")
        ),
        "customers-per-group",
    )
    groups = customers.groupBy("dimension", "grp").agg(
        F.sum("n").alias("orders"), (F.sum("total") / F.sum("n")).alias("mean"), F.count("customer_id").alias("known")
    ).where(F.col("known") >= min_customers)

    off = F.col("total") - F.col("n") * F.col("mean")
    alone = F.col("n") * F.col("variance") + off * off / F.col("n")
    deviations = stored(
        customers.join(groups, ["dimension", "grp"]).select(
            "dimension", "grp", "mean", "customer_id",
            (off / F.col("orders")).alias("deviation"),
            (F.when(F.col("customer_id").isNull(), alone).otherwise(off * off) / F.col("orders") / F.col("orders")).alias("square"),
        ),
        "customer-deviations",
    )
    # A customer has one row per group here, and two groups share few or many of them.
    shared = (
        spread_by(deviations.where("customer_id IS NOT NULL"), "dimension", "customer_id").groupBy("dimension", "customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("grp", "deviation"))).alias("held")).where(F.size("held") > 1)
        .select("dimension", "held", F.explode("held").alias("a")).select("dimension", "a", F.explode("held").alias("b")).where("a.grp < b.grp")
        .groupBy("dimension", F.col("a.grp").alias("group_a"), F.col("b.grp").alias("group_b"))
        .agg(F.sum(F.col("a.deviation") * F.col("b.deviation")).alias("product"))
    )
    spread = stored(deviations.groupBy("dimension", "grp").agg(F.first("mean").alias("mean"), F.sum("square").alias("squares")), "group-spreads")
    first, second = (spread.select("dimension", *[F.col(c).alias(f"{new}_{side}") for c, new in _SIDES.items()]) for side in "ab")
    squared = F.col("squares_a") + F.col("squares_b") - 2 * F.coalesce("product", F.lit(0.0))
    return (
        first.join(second, "dimension").where("group_a < group_b").join(shared, ["dimension", "group_a", "group_b"], "left")
        .withColumn("difference", F.col("mean_a") - F.col("mean_b"))
        .withColumn("standard_error", F.sqrt(F.greatest(squared, F.lit(0.0))))
        .withColumn("is_significant", (F.abs("difference") > _NORMAL_95 * F.col("standard_error")).cast("int"))
        .select("dimension", "group_a", "group_b", "mean_a", "mean_b", "difference", "standard_error", "is_significant")
        .orderBy("dimension", "group_a", "group_b")
    )


_SIDES = {"grp": "group", "mean": "mean", "squares": "squares"}


ORDER_VALUE_TESTS_SQL = """
WITH dims AS (
  SELECT *, ROW_NUMBER() OVER () AS row_no FROM purchases WHERE purchase_amount IS NOT NULL
), orders AS (
  SELECT 'gender' AS dimension, LOWER(TRIM(gender, E' \\t\\n\\x0B\\f\\r')) AS grp, * FROM dims
  UNION ALL SELECT 'payment_method', LOWER(TRIM(payment_method, E' \\t\\n\\x0B\\f\\r')), * FROM dims
  UNION ALL SELECT 'discount_applied', CASE WHEN LOWER(discount_applied) = 'yes' THEN 'yes' ELSE 'no' END, * FROM dims
  UNION ALL SELECT 'promo_code_used', CASE WHEN LOWER(promo_code_used) = 'yes' THEN 'yes' ELSE 'no' END, * FROM dims
), groups AS (
  SELECT dimension, grp, AVG(purchase_amount) AS mean, COUNT(*) AS n FROM orders
  WHERE grp <> '' GROUP BY ALL HAVING COUNT(DISTINCT customer_id) >= 30
), pairs AS (
  SELECT a.dimension, a.grp AS group_a, b.grp AS group_b, a.mean AS mean_a, b.mean AS mean_b, a.n AS n_a, b.n AS n_b
  FROM groups a JOIN groups b ON a.dimension = b.dimension AND a.grp < b.grp
), deviations AS (
  SELECT p.dimension, group_a, group_b, COALESCE('c' || customer_id, 'r' || row_no) AS who,
         SUM(CASE WHEN grp = group_a THEN (purchase_amount - mean_a) / n_a ELSE -(purchase_amount - mean_b) / n_b END) AS d
  FROM pairs p JOIN orders o ON o.dimension = p.dimension AND o.grp IN (group_a, group_b) GROUP BY ALL
), errors AS (
  SELECT dimension, group_a, group_b, SQRT(SUM(d * d)) AS standard_error FROM deviations GROUP BY ALL
)
SELECT dimension, group_a, group_b, mean_a, mean_b, mean_a - mean_b AS difference, standard_error,
       CAST(ABS(mean_a - mean_b) > 1.96 * standard_error AS INTEGER) AS is_significant
FROM pairs JOIN errors USING (dimension, group_a, group_b)
"""
