"""Load CSV drop files into the clean typed table as they arrive.

The drop-file lines stream in stored order, and the lines of one CSV file may
arrive in several micro-batches.  So each batch stores its lines, and every
file that it brings lines of is judged anew from all lines stored so far, with
the batch ingestion rules.  Accepted rows and rejected files are written under
the batch id; readers take each file from the last batch that judged it.  A
replayed batch overwrites its own output, so a restart loads no line twice and
loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ingest import load_typed
from tillroll.plans import storage
from tillroll.sources.csv_drops import bind_lines
from tillroll.streaming.common import read_stream, run_to_end


def _judged(spark: SparkSession, store: str) -> DataFrame:
    """(file_name, run_id) of every committed batch that brought lines of a file."""
    return storage.only_committed(spark, store, storage.read_or_empty(spark, f"{store}/judged", "file_name string, run_id long"))


def _latest(spark: SparkSession, store: str, table: DataFrame) -> DataFrame:
    """The rows of each file from the last committed batch that judged it."""
    last = _judged(spark, store).groupBy(F.col("file_name").alias("_file")).agg(F.max("run_id").alias("_run"))
    is_last = F.col("file_name").eqNullSafe(F.col("_file")) & (F.col("run_id") == F.col("_run"))
    return table.join(last, is_last, "left_semi").drop("run_id")


def _all_lines(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """Every line stored so far of the files that the batch brought lines of."""
    files = spark.read.parquet(f"{store}/judged/run_id={batch_id}").select(F.col("file_name").alias("_file"))
    same_file = F.col("file_name").eqNullSafe(F.col("_file"))
    earlier = _judged(spark, store).where(F.col("run_id") < batch_id).join(files, same_file, "left_semi")
    # One id per batch at most; only the folders of these batches are read.
    runs = [r.run_id for r in earlier.select("run_id").distinct().collect()]
    lines = spark.read.parquet(*[f"{store}/lines/run_id={run}" for run in [*runs, batch_id]])
    return lines.join(files, same_file, "left_semi") if runs else lines


def clean_rows(spark: SparkSession, store: str) -> DataFrame:
    """The clean table: typed rows of every accepted file."""
    return _latest(spark, store, spark.read.parquet(f"{store}/clean"))


def rejected_files(spark: SparkSession, store: str) -> DataFrame:
    """(file_name, reason) of every file that is rejected with the lines it has so far."""
    return _latest(spark, store, storage.read_or_empty(spark, f"{store}/rejected", "file_name string, reason string, run_id long"))


def stream_publish_files(
    spark: SparkSession, folder: str, name_glob: str, store: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream drop-file lines into the clean table; return the table so far."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/lines/run_id={batch_id}")
        files = spark.read.parquet(f"{store}/lines/run_id={batch_id}").select("file_name").distinct()
        files.write.mode("overwrite").parquet(f"{store}/judged/run_id={batch_id}")
        # Both outputs read the parsed lines; keep them for the second pass.
        # If a cached block is lost it is re-parsed from the stored lines.
        bound, headers = bind_lines(_all_lines(spark, store, batch_id))
        bound.persist()
        headers.persist()
        try:
            typed = load_typed(bound, headers)
            typed.rows.write.mode("overwrite").parquet(f"{store}/clean/run_id={batch_id}")
            typed.rejected.write.mode("overwrite").parquet(f"{store}/rejected/run_id={batch_id}")
        finally:
            bound.unpersist()
            headers.unpersist()
        storage.commit(spark, store, batch_id)

    run_to_end(read_stream(spark, folder, name_glob, files_per_batch), sink, f"{store}/checkpoint")
    return clean_rows(spark, store)
