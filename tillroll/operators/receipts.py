"""Purchases against store receipts: what is missing on either side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def receipt_reconciliation(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """``purchase_id, gap, store`` of every purchase and receipt that do not match up.

    ``gap`` is ``no_receipt`` for a purchase without a receipt, ``no_purchase`` for a
    receipt whose purchase never arrived and ``no_store`` if the receipt names no store.
    Repeated and re-sent purchases give one row at most.

    Both tables are stacked and grouped by id, so that they take one shuffle in
    which copies combine early, instead of a distinct and a join.
    """
    bought = df.select("purchase_id", F.lit(True).alias("bought"), F.lit(None).cast("boolean").alias("receipted"), F.lit(None).cast("string").alias("store"))
    receipted = receipts.select("purchase_id", F.lit(None).cast("boolean"), F.lit(True), "store")
    gap = (
        F.when(F.col("receipted").isNull(), "no_receipt")
        .when(F.col("bought").isNull(), "no_purchase")
        .when(F.col("store").isNull(), "no_store")
    )
    ids = bought.union(receipted).groupBy("purchase_id").agg(*[F.max(c).alias(c) for c in ("bought", "receipted", "store")])
    return ids.select("purchase_id", gap.alias("gap"), "store").where("gap IS NOT NULL")


RECEIPT_RECONCILIATION_SQL = """
WITH bought AS (SELECT DISTINCT purchase_id FROM purchases)
SELECT purchase_id, 'no_receipt' AS gap, NULL AS store FROM bought ANTI JOIN store_receipts USING (purchase_id)
UNION ALL
SELECT purchase_id, 'no_purchase', store FROM store_receipts ANTI JOIN bought USING (purchase_id)
UNION ALL
SELECT purchase_id, 'no_store', NULL FROM store_receipts SEMI JOIN bought USING (purchase_id) WHERE store IS NULL
"""
