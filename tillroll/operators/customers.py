"""Customer profiles, segments, lifetime value and churn risk.

A *profile* is a distinct raw ``(customer_id, frequency_of_purchases,
previous_purchases)`` triple, taken before any lower-casing.  A shopper whose
rows disagree on frequency or previous purchases has several profiles, and
each profile is labelled, counted and valued on its own: lifetime value
counts such a customer once per profile, with the full revenue each time.
That keeps segment figures comparable with earlier reports; callers who want
one row per customer should deduplicate profiles first.

Both sides of the lifetime-value join are aggregated to customer grain before
the join, so a heavy account reaches the join as one revenue row plus its
(bounded) set of profiles.  Neither side is hinted for broadcast: both grow
with the number of customers, and adaptive execution picks the strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import churn_flag, churn_risk, freq_segment, tenure_segment

PROFILE = ["customer_id", "frequency_of_purchases", "previous_purchases"]


def customer_profiles(df: DataFrame) -> DataFrame:
    """Distinct raw profiles; NULLs are values and NULL ids form profiles too."""
    return df.select(*PROFILE).distinct()


def customer_segments(df: DataFrame) -> DataFrame:
    """Frequency and tenure segment of every customer profile."""
    return customer_profiles(df).select(
        *PROFILE,
        freq_segment("frequency_of_purchases").alias("freq_segment"),
        tenure_segment("previous_purchases").alias("tenure_segment"),
    )


def churn_labels(df: DataFrame) -> DataFrame:
    """Churn-risk tier and 0/1 churn proxy flag of every customer profile."""
    risk = churn_risk("frequency_of_purchases")
    return customer_profiles(df).select(
        *PROFILE,
        risk.alias("churn_risk"),
        churn_flag(risk, "previous_purchases").alias("is_churn_proxy"),
    )


def churn_by_segment(df: DataFrame) -> DataFrame:
    """Mean churn flag per risk tier over profiles, highest rate first."""
    return (
        churn_labels(df)
        .groupBy(F.col("churn_risk").alias("segment"))
        .agg(F.avg("is_churn_proxy").alias("churn_rate"))
        .orderBy(F.col("churn_rate").desc_nulls_last(), F.col("segment").asc_nulls_last())
    )


def clv_by_segment(df: DataFrame) -> DataFrame:
    """Historical lifetime value per ``<frequency> / <tenure>`` segment.

    Profiles with a NULL customer id are dropped by the inner join.
    ``customers`` counts profiles; ``avg_clv`` and ``segment_revenue`` are
    the mean and sum of the non-NULL customer revenues.
    """
    revenue = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("purchase_amount").alias("customer_revenue")
    )
    segments = customer_segments(df).where(F.col("customer_id").isNotNull())
    joined = segments.join(revenue, "customer_id", "inner")
    return (
        joined.groupBy(F.concat_ws(" / ", "freq_segment", "tenure_segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("customer_revenue").alias("avg_clv"),
            F.sum("customer_revenue").alias("segment_revenue"),
        )
        .orderBy(F.col("avg_clv").desc_nulls_last(), F.col("segment").asc_nulls_last())
    )


def top_clv_segments(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` segments with the highest average lifetime value."""
    return clv_by_segment(df).limit(k)


_SEGMENT_CASES = """
    CASE WHEN LOWER(frequency_of_purchases) IN ('weekly', 'bi-weekly') THEN 'High Frequency'
         WHEN LOWER(frequency_of_purchases) IN ('fortnightly', 'monthly') THEN 'Medium Frequency'
         ELSE 'Low Frequency' END AS freq_segment,
    CASE WHEN previous_purchases >= 40 THEN 'Loyal'
         WHEN previous_purchases >= 20 THEN 'Established'
         ELSE 'New' END AS tenure_segment"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_id, frequency_of_purchases, previous_purchases, {_SEGMENT_CASES}
FROM (SELECT DISTINCT customer_id, frequency_of_purchases, previous_purchases FROM purchases)
"""

_CHURN_CASES = """
    CASE WHEN LOWER(frequency_of_purchases) = 'annually' THEN 'High Risk'
         WHEN LOWER(frequency_of_purchases) IN ('every 3 months', 'quarterly') THEN 'Medium Risk'
         ELSE 'Low Risk' END"""

CHURN_LABELS_SQL = f"""
SELECT customer_id, frequency_of_purchases, previous_purchases,
       {_CHURN_CASES} AS churn_risk,
       CASE WHEN {_CHURN_CASES} = 'High Risk' AND previous_purchases < 10 THEN 1 ELSE 0 END AS is_churn_proxy
FROM (SELECT DISTINCT customer_id, frequency_of_purchases, previous_purchases FROM purchases)
"""

CHURN_BY_SEGMENT_SQL = f"""
WITH l AS ({CHURN_LABELS_SQL})
SELECT churn_risk AS segment, AVG(is_churn_proxy)::DOUBLE AS churn_rate
FROM l GROUP BY churn_risk
ORDER BY churn_rate DESC NULLS LAST, segment ASC NULLS LAST
"""

CLV_BY_SEGMENT_SQL = f"""
WITH seg AS ({CUSTOMER_SEGMENTS_SQL}),
rev AS (SELECT customer_id, SUM(purchase_amount) AS customer_revenue FROM purchases
        WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT freq_segment || ' / ' || tenure_segment AS segment, COUNT(*) AS customers,
       AVG(customer_revenue) AS avg_clv, SUM(customer_revenue) AS segment_revenue
FROM seg JOIN rev ON seg.customer_id = rev.customer_id
GROUP BY 1
ORDER BY avg_clv DESC NULLS LAST, segment ASC NULLS LAST
"""

TOP_CLV_SEGMENTS_SQL = CLV_BY_SEGMENT_SQL + "LIMIT 5\n"
