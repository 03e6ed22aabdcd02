"""Checks of dates: purchases that arrive late, and season labels that drift from the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_DAY, utc_date, utc_month

# Season of each month, December first.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def late_arrivals(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """``store, arrival_month, late_rows, late_sales``: rows that arrived over 24 hours after the purchase.

    The store comes from the purchase's receipt, NULL without one.  Months are in
    UTC.  Late rows are picked in the scan and combined per purchase before they
    meet the receipts, which grow as fast as the purchases.
    """
    late = df.where(F.unix_micros("ingested_at") - F.unix_micros("purchased_at") > MICROS_PER_DAY)
    per_purchase = late.groupBy("purchase_id", utc_month("ingested_at").alias("arrival_month")).agg(
        F.count("*").alias("late_rows"), F.sum("purchase_amount").alias("late_sales")
    )
    return (
        per_purchase.join(receipts.where("store IS NOT NULL").select("purchase_id", "store"), "purchase_id", "left")
        .groupBy("store", "arrival_month").agg(F.sum("late_rows").alias("late_rows"), F.sum("late_sales").alias("late_sales"))
        .orderBy(F.col("store").asc_nulls_last(), "arrival_month")
    )


def season_label_drift(df: DataFrame) -> DataFrame:
    """Share of each location's rows whose season label disagrees with the month of purchase (UTC).

    Labels compare exactly, as in filters and breakdowns.  ``spelling_only`` counts the
    disagreeing rows that agree once case and white space at the ends are ignored.
    A row without a label does not disagree.
    """
    months = F.month(utc_date("purchased_at")) % 12
    expected = F.element_at(F.array(*map(F.lit, SEASONS)), (F.floor(months / 3) + 1).cast("int"))
    drifts = F.coalesce(F.col("season") != expected, F.lit(False))
    spelled = F.lower(F.btrim("season", F.lit(" \t\n\x0b\x0c\r"))) == F.lower(expected)
    return (
        df.groupBy("location")
        .agg(F.count("*").alias("orders"), F.count_if(drifts).alias("disagreeing"), F.count_if(drifts & spelled).alias("spelling_only"))
        .withColumn("drift_share", F.col("disagreeing") / F.col("orders"))
        .orderBy(F.desc("drift_share"), F.col("location").asc_nulls_last())
    )
