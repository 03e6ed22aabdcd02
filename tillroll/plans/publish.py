"""Load CSV drop files into published tables: full reloads and appends.

``publish_tables`` publishes three outputs anew on every run: the raw text table
(``raw``), the clean typed table (``clean``) and the list of rejected files
(``rejected``); earlier ones stay readable.  It also registers the views ``sales_raw``, ``sales`` and
``sales_enriched`` (the clean table plus 0/1 flags) for SQL users.

``incremental_publish`` appends only files not seen by an earlier finished
run.  Each run writes its rows under ``run_id=<n>`` and records itself last;
a stopped run is invisible and is redone by the next attempt, so no file is
ever loaded twice.

Both jobs first write the parsed, header-bound lines once to a staging
folder under the shared checkpoint folder.  Every output is then derived from
that staged table, so each line is parsed once, and the staged copy cuts the
lineage: losing an executor later never re-parses the drop files.  It is removed
at the end of the run.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ingest import enrich_flags, load_typed
from tillroll.plans import storage
from tillroll.session import fresh_folder
from tillroll.sources.csv_drops import Ingested, bind_lines, file_rejections

Published = namedtuple("Published", ["clean", "raw", "rejected"])

_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)


class StagedLines:
    """Drop-file lines, parsed once and written to a folder of their own under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, lines: DataFrame):
        self.spark, self.folder = spark, fresh_folder(spark, "staging")
        for name, table in zip(("bound", "headers"), bind_lines(lines)):
            table.write.parquet(f"{self.folder}/{name}")
        self.bound, self.headers = (spark.read.parquet(f"{self.folder}/{name}") for name in ("bound", "headers"))

    def raw(self) -> Ingested:
        """Text rows, and the files that do not parse."""
        rejected = file_rejections(self.bound, self.headers)
        return Ingested(self.bound.join(rejected, "file_name", "left_anti").drop("problem"), rejected)

    def typed(self) -> Ingested:
        """Typed rows, and the files that do not parse or cast."""
        return load_typed(self.bound, self.headers)

    def remove(self) -> None:
        """Deletes the written lines, once all results are written."""
        storage.remove_own(self.spark, self.folder)


def published_tables(spark: SparkSession, out_dir: str) -> Published:
    """The tables of the last finished publish."""
    last, _ = storage.last_commit(spark, out_dir)
    return Published(*[spark.read.parquet(f"{out_dir}/{name}/run_id={last}") for name in Published._fields])


def publish_tables(spark: SparkSession, lines: DataFrame, out_dir: str) -> Published:
    """Reload every drop file and publish the raw, clean and rejected tables anew.

    Each run writes tables of its own and records itself last.  Readers of an
    earlier publish are not disturbed, and a stopped run is never seen.  Returns
    the published tables read back; the views always show the latest ones.
    """
    run_id = storage.last_commit(spark, out_dir)[0] + 1
    staged = StagedLines(spark, lines)
    raw, typed = staged.raw(), staged.typed()
    for name, table in {"raw": raw.rows, "clean": typed.rows, "rejected": typed.rejected}.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}/run_id={run_id}")
    storage.commit(spark, out_dir, run_id)
    staged.remove()
    published = published_tables(spark, out_dir)
    published.raw.createOrReplaceTempView("sales_raw")
    published.clean.createOrReplaceTempView("sales")
    enrich_flags(published.clean).createOrReplaceTempView("sales_enriched")
    return published


def seen_files(spark: SparkSession, store: str) -> DataFrame:
    """Files handled by finished runs: (file_name, status, run_id)."""
    seen = storage.read_or_empty(spark, f"{store}/seen", _SEEN_SCHEMA)
    return storage.only_committed(spark, store, seen)


def clean_table(spark: SparkSession, store: str, schema: T.StructType | None = None) -> DataFrame:
    """The appended clean table: rows of every finished run."""
    try:
        table = spark.read.parquet(f"{store}/clean")
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return storage.only_committed(spark, store, table).drop("run_id")


def rejected_files(spark: SparkSession, store: str) -> DataFrame:
    """(file_name, reason) of every file a finished run rejected."""
    table = storage.read_or_empty(
        spark, f"{store}/rejected", "file_name string, reason string, run_id long"
    )
    return storage.only_committed(spark, store, table).drop("run_id")


def incremental_publish_run(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """One append run: load files not seen before; return the run id.

    A file counts as seen once a finished run appended or rejected it.  A
    re-sent copy under another file name is a new file.
    """
    last, _ = storage.last_commit(spark, store)
    run_id = last + 1
    new_lines = lines.join(seen_files(spark, store).select("file_name"), "file_name", "left_anti")
    staged = StagedLines(spark, new_lines)
    typed = staged.typed()
    typed.rows.write.mode("overwrite").parquet(f"{store}/clean/run_id={run_id}")
    typed.rejected.write.mode("overwrite").parquet(f"{store}/rejected/run_id={run_id}")
    # Every file of the run is now seen, also one holding only a header line.
    files = new_lines.select("file_name").distinct()
    status = files.join(typed.rejected, "file_name", "left").select(
        "file_name",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
    )
    status.write.mode("overwrite").parquet(f"{store}/seen/run_id={run_id}")
    storage.commit(spark, store, run_id)
    staged.remove()
    return run_id
