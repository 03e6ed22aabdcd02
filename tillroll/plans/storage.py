"""Small helpers for jobs that write tables and record committed runs.

A run writes its outputs under ``<table>/run_id=<n>`` and records success
last, as a one-row ``_commits/run_id=<n>`` table.  Readers only trust runs
with a commit record, so a run that stopped midway is invisible and is
simply redone (overwriting its own partial folders) by the next attempt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import fresh_folder

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("high_mark", T.StringType(), True),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty DataFrame of ``schema`` if it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def committed_runs(spark: SparkSession, store: str) -> DataFrame:
    """(run_id, high_mark) of every run that finished."""
    return read_or_empty(spark, f"{store}/_commits", _COMMIT_SCHEMA)


def last_commit(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Id and high mark of the latest finished run; (0, None) before the first.

    The commit table holds one row per run, so this reads a handful of rows.
    """
    row = committed_runs(spark, store).orderBy(F.col("run_id").desc()).limit(1).collect()
    if not row:
        return 0, None
    return int(row[0]["run_id"]), row[0]["high_mark"]


def commit(spark: SparkSession, store: str, run_id: int, high_mark: str | None = None) -> None:
    """Record a run as finished; written last, after all its outputs."""
    marker = spark.createDataFrame([(high_mark,)], "high_mark string")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{store}/_commits/run_id={run_id}")


def only_committed(spark: SparkSession, store: str, table: DataFrame) -> DataFrame:
    """Rows of a run-partitioned table that belong to finished runs.

    The commit table grows with the number of runs, so the join strategy is
    left to the optimizer's size check rather than forced to broadcast.
    """
    runs = committed_runs(spark, store).select("run_id")
    return table.join(runs, "run_id", "left_semi")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    For an intermediate result that several later steps read: its work is done
    once, and the loss of an executor never repeats it.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in this run, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
