"""One sales table from the purchase feed and the CSV drop files, each sale once.

Each run writes the sales and the list of files left out anew and records itself
last, so a run that stopped midway is never seen and is simply done again.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.drop_files import resent_files
from tillroll.plans import storage
from tillroll.plans.publish import StagedLines
from tillroll.schema import PURCHASE_COLUMNS, SOURCE_HEADERS

Consolidated = namedtuple("Consolidated", ["sales", "left_out"])

_SALES_COLUMNS = [name for _, name, _ in SOURCE_HEADERS]


def feed_sales(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """One sale per purchase_id, from its row that arrived last, with the receipt's store.

    Rows that arrived together are compared column by column, missing values first.
    The sales stay where their purchase_id put them to meet the receipts.
    """
    last_first = Window.partitionBy("purchase_id").orderBy(F.desc("ingested_at"), *[F.col(c).asc_nulls_first() for c in PURCHASE_COLUMNS])
    latest = df.withColumn("_copy", F.row_number().over(last_first)).where("_copy = 1")
    return latest.join(receipts.select("purchase_id", "store"), "purchase_id", "left").select(
        F.lit("feed").alias("source"),
        "purchase_id",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        "store",
        utc_date("purchased_at").alias("sale_date"),
        *_SALES_COLUMNS,
    )


def file_sales(typed: DataFrame) -> DataFrame:
    """One sale per typed drop-file line; store and date come from the folders in the file's path."""
    store = F.regexp_extract("file_name", r"(?:^|/)(store_[0-9]{4})/", 1)
    day = F.regexp_extract("file_name", r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return typed.select(
        F.lit("files").alias("source"),
        F.lit(None).cast("bigint").alias("purchase_id"),
        "file_name",
        "line_no",
        F.when(store != "", store).alias("store"),
        F.try_to_date(F.when(day != "", day), "yyyy/MM/dd").alias("sale_date"),
        *_SALES_COLUMNS,
    )


def last_consolidated(spark: SparkSession, out_dir: str) -> Consolidated:
    """The tables of the last finished run."""
    last, _ = storage.last_commit(spark, out_dir)
    return Consolidated(*[spark.read.parquet(f"{out_dir}/{name}/run_id={last}") for name in Consolidated._fields])


def consolidate_sales(spark: SparkSession, df: DataFrame, receipts: DataFrame, lines: DataFrame, out_dir: str) -> Consolidated:
    """Writes all sales, and the files left out with a reason; returns both tables read back.

    Files are left out if they are malformed or repeat another file.  Equal lines
    within a file stay, since nothing tells a copy from a second sale.
    """
    run_id = storage.last_commit(spark, out_dir)[0] + 1
    staged = StagedLines(spark, lines)
    typed = staged.typed()
    repeats = resent_files(lines).select("file_name", F.concat(F.lit("repeats "), "original_file").alias("reason"))
    # A file can be malformed and a repeat; the first reason found keeps it out.
    left_out = typed.rejected.select("file_name", "reason", F.lit(1).alias("order")).union(repeats.withColumn("order", F.lit(2)))
    left_out.groupBy("file_name").agg(F.min_by("reason", "order").alias("reason")).write.mode("overwrite").parquet(f"{out_dir}/left_out/run_id={run_id}")
    skipped = spark.read.parquet(f"{out_dir}/left_out/run_id={run_id}").select("file_name")
    sales = feed_sales(df, receipts).unionByName(file_sales(typed.rows.join(skipped, "file_name", "left_anti")))
    sales.write.mode("overwrite").parquet(f"{out_dir}/sales/run_id={run_id}")
    storage.commit(spark, out_dir, run_id)
    staged.remove()
    return last_consolidated(spark, out_dir)
