"""Keep a stored per-customer revenue table current, run after run.

Each run takes the purchase rows that arrived (by ``ingested_at``) since the
high mark of the last finished run, aggregates them per customer, and merges
them into the stored table: existing customers have revenue and row count
raised, new customers are inserted, and all NULL ids stay one row.  The
merge is a union of the previous version with the run's per-customer delta,
regrouped by customer id, written as a new version under ``run_id=<n>``;
the run is recorded (with its new high mark) only after that write.  A run
that stops midway leaves no record, so its rows are applied exactly once by
the next attempt.  Late rows count whenever they arrive.  Rows can share an
arrival time, so each run keeps the rows at its high mark, and the next run
takes up the others that have come since with that same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import storage

_TABLE_SCHEMA = "customer_id bigint, customer_revenue double, orders_per_customer bigint"


def current_customer_value(spark: SparkSession, store: str) -> DataFrame:
    """The stored per-customer table as of the latest finished run."""
    last, _ = storage.last_commit(spark, store)
    if last == 0:
        return spark.createDataFrame([], _TABLE_SCHEMA)
    return spark.read.schema(_TABLE_SCHEMA).parquet(f"{store}/table/run_id={last}")


def customer_value_upsert_run(
    spark: SparkSession, purchases: DataFrame, store: str, upto: str | None = None
) -> int:
    """Merge rows that arrived since the last run (up to ``upto``, inclusive)."""
    last, mark = storage.last_commit(spark, store)
    run_id = last + 1
    arrived = purchases
    # Marks are microseconds since 1970: a local time can occur twice, and depends
    # on the session.
    arrival = F.col("ingested_at")
    if mark is not None:
        at_mark = arrival == F.timestamp_micros(F.lit(int(mark)))
        applied = storage.read_or_empty(spark, f"{store}/at_mark/run_id={last}", purchases.schema)
        later = arrived.where(arrival > F.timestamp_micros(F.lit(int(mark))))
        arrived = later.unionByName(arrived.where(at_mark).exceptAll(applied.select(purchases.columns)))
    if upto is not None:
        arrived = arrived.where(F.col("ingested_at") <= F.to_timestamp(F.lit(upto)))
    # The run's delta carries each customer's latest arrival, so the new high
    # mark is read from the small written delta rather than by a second scan.
    delta = arrived.groupBy("customer_id").agg(
        F.sum("purchase_amount").alias("customer_revenue"),
        F.count(F.lit(1)).alias("orders_per_customer"),
        F.max(F.unix_micros(arrival)).alias("latest_arrival"),
    )
    delta_path = f"{store}/delta/run_id={run_id}"
    delta.write.mode("overwrite").parquet(delta_path)
    delta = spark.read.parquet(delta_path)
    reached = delta.agg(F.max("latest_arrival")).first()[0]
    high = mark if reached is None else str(reached)
    merged = (
        current_customer_value(spark, store)
        .unionByName(delta.drop("latest_arrival"))
        .groupBy("customer_id")
        .agg(
            F.sum("customer_revenue").alias("customer_revenue"),
            F.sum("orders_per_customer").cast("bigint").alias("orders_per_customer"),
        )
    )
    merged.write.mode("overwrite").parquet(f"{store}/table/run_id={run_id}")
    at_high = purchases.where(F.lit(False) if high is None else arrival == F.timestamp_micros(F.lit(int(high))))
    at_high.write.mode("overwrite").parquet(f"{store}/at_mark/run_id={run_id}")
    storage.commit(spark, store, run_id, high)
    return run_id
