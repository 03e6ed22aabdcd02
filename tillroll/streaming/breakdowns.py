"""Revenue and row counts by location, category and season, kept current.

This job keeps its running totals in Spark's streaming state store: the
stream is stacked into (breakdown, group_value, amount) rows and grouped, and
each micro-batch emits the groups it changed with their new totals (update
mode).  The sink writes those changes per batch; the current breakdown takes
each group's row from the latest committed batch.  The state holds one entry
per distinct group value, so it stays small however many rows stream in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.streaming.common import batch_writer, committed, read_stream, run_to_end

BREAKDOWN_COLUMNS = ["location", "category", "season"]
_UPDATE_SCHEMA = "breakdown string, group_value string, sales double, orders bigint"


def stacked_breakdowns(stream: DataFrame, columns: list[str] = BREAKDOWN_COLUMNS) -> DataFrame:
    """Running sales and rows per (breakdown, group_value) of a stream."""
    stacked = stream.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("breakdown"),
                        F.col(c).alias("group_value"),
                        F.col("purchase_amount").alias("amount"),
                    )
                    for c in columns
                ]
            )
        )
    )
    return stacked.groupBy("breakdown", "group_value").agg(
        F.sum("amount").alias("sales"), F.count(F.lit(1)).alias("orders")
    )


def current_breakdowns(spark: SparkSession, store: str) -> DataFrame:
    """Each group's latest totals over the committed batches."""
    updates = committed(spark, store, "updates", _UPDATE_SCHEMA)
    latest = Window.partitionBy("breakdown", "group_value").orderBy(F.col("run_id").desc())
    return (
        updates.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("breakdown", "group_value", "sales", "orders")
        .orderBy("breakdown", F.col("sales").desc_nulls_last(), F.col("group_value").asc_nulls_last())
    )


def stream_sales_breakdowns(
    spark: SparkSession, folder: str, name_glob: str, store: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream purchase files into the running breakdowns; return them."""
    stream = read_stream(spark, folder, name_glob, files_per_batch).select(*BREAKDOWN_COLUMNS, "purchase_amount")
    run_to_end(
        stacked_breakdowns(stream),
        batch_writer(spark, store, "updates", lambda batch: batch),
        f"{store}/checkpoint",
        output_mode="update",
    )
    return current_breakdowns(spark, store)


STREAM_SALES_BREAKDOWNS_SQL = """
SELECT 'location' AS breakdown, location AS group_value, SUM(purchase_amount) AS sales, COUNT(*) AS orders
FROM purchases GROUP BY location
UNION ALL
SELECT 'category', category, SUM(purchase_amount), COUNT(*) FROM purchases GROUP BY category
UNION ALL
SELECT 'season', season, SUM(purchase_amount), COUNT(*) FROM purchases GROUP BY season
"""
