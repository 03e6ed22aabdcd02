"""Cleaning steps for the purchase feed.

Stores re-send records: the same purchase can arrive twice, later copies
carrying a later ``ingested_at``, and some rows arrive as exact copies.
``latest_purchases`` keeps one row per purchase id, the latest arrival, so
counts and revenue stop double-counting re-sent records.  The window is
partitioned by purchase id, which is unique up to a handful of copies, so no
partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.spreading import spread_by


def latest_purchases(df: DataFrame) -> DataFrame:
    """One row per purchase_id: the copy with the latest ingested_at.

    Copies that arrived at the same instant are ordered by every other
    column, so the kept row does not depend on partitioning.
    """
    others = [c for c in df.columns if c not in ("purchase_id", "ingested_at")]
    latest_first = Window.partitionBy("purchase_id").orderBy(
        F.col("ingested_at").desc(), *[F.col(c).asc_nulls_last() for c in others]
    )
    return spread_by(df, "purchase_id").withColumn("__copy", F.row_number().over(latest_first)).where(F.col("__copy") == 1).drop("__copy")


LATEST_PURCHASES_SQL = """
SELECT * EXCLUDE (copy_rank) FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY purchase_id
    ORDER BY ingested_at DESC, customer_id ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST,
             item_purchased ASC NULLS LAST, category ASC NULLS LAST, purchase_amount ASC NULLS LAST,
             location ASC NULLS LAST, size ASC NULLS LAST, color ASC NULLS LAST, season ASC NULLS LAST,
             review_rating ASC NULLS LAST, subscription_status ASC NULLS LAST, payment_method ASC NULLS LAST,
             shipping_type ASC NULLS LAST, discount_applied ASC NULLS LAST, promo_code_used ASC NULLS LAST,
             previous_purchases ASC NULLS LAST, preferred_payment_method ASC NULLS LAST,
             frequency_of_purchases ASC NULLS LAST, purchased_at ASC NULLS LAST) AS copy_rank
  FROM purchases
) WHERE copy_rank = 1
"""
