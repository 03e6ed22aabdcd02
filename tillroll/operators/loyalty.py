"""How recently, how often and for how long customers buy: scores and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date, utc_month
from tillroll.operators.stats import value_ranks
from tillroll.plans.storage import stored

# Below every revenue: customers without a known amount are worse than all others.
_NO_REVENUE = -1.7976931348623157e308


def rfm_scores(df: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, frequency and value of every customer, each scored from 1 to ``levels``.

    A score is ``1 + floor(levels * w / n)``, with w of all n customers strictly
    worse.  Repeated rows count; rows without a customer are ignored.

    Customers with equal values share a score, so a score depends on the value
    alone.  The number of worse customers is worked out on the distinct values,
    range by range, and leaves ``levels - 1`` limits per measure.  These are
    broadcast: no customer is ever ranked among all others in one task.
    """
    customers = stored(
        df.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
            utc_date(F.max("purchased_at")).alias("last_day"),
            F.count("*").alias("orders"),
            F.round(F.sum("purchase_amount"), 2).alias("revenue"),
        ),
        "customer-totals",
    )
    latest = df.agg(utc_date(F.max("purchased_at")).alias("latest"))
    customers = customers.crossJoin(F.broadcast(latest)).withColumn("recency_days", F.date_diff("latest", "last_day"))
    measures = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("orders").cast("double"),
        "value_score": F.coalesce("revenue", F.lit(_NO_REVENUE)),
    }
    values = customers.select(F.inline(F.array(*[F.struct(F.lit(m).alias("column_name"), v.alias("v")) for m, v in measures.items()])))
    counts = stored(values.groupBy("column_name", "v").agg(F.count("*").alias("cnt")), "measure-counts")
    n = F.broadcast(customers.agg(F.count("*").alias("n")))
    buckets = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranked = value_ranks(counts, buckets).crossJoin(n).withColumn("level", F.expr(f"CAST({levels} * (cum - cnt) DIV n AS INT)"))
    limits = ranked.agg(
        *[
            F.array(*[F.min(F.when((F.col("column_name") == m) & (F.col("level") >= s), F.col("v"))) for s in range(1, levels)]).alias(f"{m}_from")
            for m in measures
        ]
    )

    def score(measure: str, value):
        return (1 + F.size(F.filter(f"{measure}_from", lambda limit: limit <= value))).alias(measure)

    return customers.crossJoin(F.broadcast(limits)).select(
        "customer_id", "recency_days", "orders", "revenue", *[score(m, v) for m, v in measures.items()]
    )


def cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each monthly cohort of new customers that buys again in every later month (UTC).

    A cohort's months run up to the last month in which anyone bought, also where
    none of the cohort did.  Each customer's distinct months are combined before
    the only shuffle of customers, so repeated rows and large accounts weigh little.
    """
    months = df.where("customer_id IS NOT NULL").select("customer_id", utc_month("purchased_at").alias("month"))
    active = (
        months.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"))
    )
    # One row per pair of months from here on.
    counts = stored(active.withColumn("months_since", F.round(F.months_between("month", "cohort_month")).cast("int")), "cohort-months")
    last = F.broadcast(counts.agg(F.max("month").alias("last")))
    cohorts = counts.where("months_since = 0").crossJoin(last).select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.round(F.months_between("last", "cohort_month")).cast("int"))).alias("months_since"),
    )
    return (
        cohorts.join(counts.drop("month"), ["cohort_month", "months_since"], "left")
        .withColumn("active_customers", F.coalesce("active_customers", F.lit(0)).cast("long"))
        .select("cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"))
        .orderBy("cohort_month", "months_since")
    )


def subscription_history(df: DataFrame) -> DataFrame:
    """From when to when each customer was subscribed: ``is_subscribed, valid_from, valid_to``.

    A period is a longest run of equal states in the order of purchase; the last
    one of a customer is open.  A purchase shows a subscription when its lower-cased
    status is exactly ``yes``, and one such row outweighs others of the same time.

    A customer may hold a large share of all rows.  Runs are therefore found inside
    each month of a customer, and only the ends of the months meet.
    """
    status = F.when(F.lower("subscription_status") == "yes", 1).otherwise(0)
    states = (
        df.where("customer_id IS NOT NULL AND subscription_status IS NOT NULL")
        .groupBy("customer_id", "purchased_at").agg(F.max(status).alias("state"))
        .withColumn("month", utc_month("purchased_at"))
    )
    inside = Window.partitionBy("customer_id", "month").orderBy("purchased_at")
    runs = stored(states.withColumn("before", F.lag("state").over(inside)).where("before IS NULL OR before != state"), "monthly-runs")

    months = Window.partitionBy("customer_id").orderBy("month")
    ends = runs.groupBy("customer_id", "month").agg(F.max_by("state", "purchased_at").alias("end"))
    earlier = ends.select("customer_id", "month", F.lag("end").over(months).alias("carried"))
    starts = runs.join(earlier, ["customer_id", "month"]).withColumn("before", F.coalesce("before", "carried")).where("before IS NULL OR before != state")

    firsts = starts.groupBy("customer_id", "month").agg(F.min("purchased_at").alias("first"))
    later = firsts.select("customer_id", "month", F.lead("first").over(months).alias("following"))
    return starts.join(later, ["customer_id", "month"]).select(
        "customer_id",
        F.col("state").alias("is_subscribed"),
        F.col("purchased_at").alias("valid_from"),
        F.coalesce(F.lead("purchased_at").over(inside), F.col("following")).alias("valid_to"),
    )
