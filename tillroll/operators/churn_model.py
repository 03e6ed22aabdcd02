"""Which customers are about to stop buying: a model that learns from earlier purchases.

The model learns from the past only.  At an earlier date, as far before the cut-off
as the forecast looks ahead, it sees what each customer had bought until then and
whether they bought again before the cut-off.  It then scores what every customer had bought
by the cut-off itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_DAY
from tillroll.plans.storage import stored

FEATURES = ["recency", "tenure", "frequency", "recent", "pace", "overdue"]


def _features(daily: DataFrame, until: int) -> DataFrame:
    """``customer_id`` and what is known of each customer at the time ``until`` (microseconds)."""
    known = daily.where(F.col("at") <= until)
    age = (F.lit(until) - F.col("at")) / MICROS_PER_DAY
    totals = known.groupBy("customer_id").agg(
        F.min(age).alias("since_last"), F.max(age).alias("since_first"), F.count("*").alias("n"), F.count_if(age < 90).alias("n_recent")
    )
    gap = (F.col("since_first") - F.col("since_last") + 30) / F.col("n")
    return totals.select(
        "customer_id",
        F.log1p("since_last").alias("recency"),
        F.log1p("since_first").alias("tenure"),
        F.log1p("n").alias("frequency"),
        F.log1p("n_recent").alias("recent"),
        F.log1p(gap).alias("pace"),
        F.log1p(F.col("since_last") / gap).alias("overdue"),
    )


def _with_outcome(features: DataFrame, purchases: DataFrame, after: int, until: Column) -> DataFrame:
    """``churned`` is 1 unless the customer bought in the time after ``after`` and up to ``until``."""
    came_back = purchases.where((F.col("at") > after) & (F.col("at") <= until)).select("customer_id").distinct()
    return features.join(came_back.withColumn("back", F.lit(True)), "customer_id", "left").withColumn("churned", F.col("back").isNull().cast("int")).drop("back")


def churn_forecast(df: DataFrame, days: int = 90, cut_off: dt.datetime | None = None) -> DataFrame:
    """``customer_id, churn_score, churned`` of every customer with a purchase by the cut-off.

    The cut-off is ``days`` days before the latest purchase unless given.  ``churned``
    is 1 if no purchase followed it.  ``churn_score``, from 0 to 1, is the likelihood of that,
    worked out from purchases up to the cut-off alone.

    Repeated rows count once.  If all customers of the past behaved alike, there
    is nothing to learn, and the score rises with the time since the last purchase.
    """
    purchases = stored(
        df.where("customer_id IS NOT NULL").select("customer_id", F.unix_micros("purchased_at").alias("at")).distinct(), "purchase-times"
    )
    if cut_off is None:
        latest = df.agg(F.max(F.unix_micros("purchased_at"))).first()[0] or 0
        cut = latest - days * MICROS_PER_DAY
    else:
        cut = df.sparkSession.range(1).select(F.unix_micros(F.lit(cut_off))).first()[0]
    earlier = cut - days * MICROS_PER_DAY
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = stored(_with_outcome(_features(purchases, earlier), purchases, earlier, F.lit(cut)), "past-customers")
    scored = _with_outcome(_features(purchases, cut), purchases, cut, F.lit((1 << 63) - 1))
    if past.select("churned").distinct().count() < 2:
        score = 1 - 1 / (1 + F.col("recency"))
    else:
        learner = LogisticRegression(labelCol="churned", regParam=0.001, maxIter=30, probabilityCol="chances")
        scored = learner.fit(assembler.transform(past)).transform(assembler.transform(scored))
        score = vector_to_array("chances")[1]
    # Sums of doubles vary in their last digits with the layout of the table.
    return scored.select("customer_id", F.round(score, 6).alias("churn_score"), "churned")
