"""One current record per customer, put together from their purchase rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = [
    "age",
    "gender",
    "location",
    "subscription_status",
    "preferred_payment_method",
    "frequency_of_purchases",
    "previous_purchases",
]


def customer_master(df: DataFrame) -> DataFrame:
    """The latest known value of each profile column, with the first and last purchase of every customer.

    A value is the latest by time of purchase, then by arrival; if rows of the same
    times differ, the largest value counts.  Each column is judged on its own, so a
    record can combine several rows, and a missing value never hides an earlier one.
    Rows without a customer are ignored.

    Every value is a maximum, so a customer with a large share of all rows reaches
    the only shuffle as one row per task.
    """

    def latest(name: str):
        dated = F.struct("purchased_at", "ingested_at", name)
        return F.max(F.when(F.col(name).isNotNull(), dated))[name].alias(name)

    return df.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        *[latest(c) for c in PROFILE_COLUMNS], F.min("purchased_at").alias("first_purchase"), F.max("purchased_at").alias("last_purchase")
    )


CUSTOMER_MASTER_SQL = """
SELECT customer_id,
       FIRST(age ORDER BY purchased_at DESC, ingested_at DESC, age DESC) FILTER (age IS NOT NULL) AS age,
       FIRST(gender ORDER BY purchased_at DESC, ingested_at DESC, gender DESC) FILTER (gender IS NOT NULL) AS gender,
       FIRST(location ORDER BY purchased_at DESC, ingested_at DESC, location DESC)
         FILTER (location IS NOT NULL) AS location,
       FIRST(subscription_status ORDER BY purchased_at DESC, ingested_at DESC, subscription_status DESC)
         FILTER (subscription_status IS NOT NULL) AS subscription_status,
       FIRST(preferred_payment_method ORDER BY purchased_at DESC, ingested_at DESC, preferred_payment_method DESC)
         FILTER (preferred_payment_method IS NOT NULL) AS preferred_payment_method,
       FIRST(frequency_of_purchases ORDER BY purchased_at DESC, ingested_at DESC, frequency_of_purchases DESC)
         FILTER (frequency_of_purchases IS NOT NULL) AS frequency_of_purchases,
       FIRST(previous_purchases ORDER BY purchased_at DESC, ingested_at DESC, previous_purchases DESC)
         FILTER (previous_purchases IS NOT NULL) AS previous_purchases,
       MIN(purchased_at) AS first_purchase, MAX(purchased_at) AS last_purchase
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
