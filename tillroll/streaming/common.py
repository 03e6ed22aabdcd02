"""Shared pieces of the streaming jobs.

Every job reads a table folder as a file stream, in stored order, a bounded
size of files per micro-batch.  Sinks are ``foreachBatch`` functions that
write each batch's output under ``run_id=<batch id>`` with overwrite, then
record the batch as committed.  Structured Streaming replays a batch whose
offsets were logged but not committed, and the replay overwrites the same
folder, so after any stop and restart every input row counts exactly once.
The streaming checkpoint keeps the source progress; restarting with the same
checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans import storage


# Stored size of the files that one micro-batch reads, if their number is not limited.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, folder: str, name_glob: str, files_per_batch: int | None = 1) -> DataFrame:
    """A file stream over the table ``name_glob`` in ``folder``.

    A table stored as a folder is streamed from that folder.  Otherwise the
    Parquet files of ``folder`` whose names match are.  New files are picked up
    by later micro-batches, oldest first; a file that was read once and is then
    rewritten under its old name is not.

    A micro-batch takes ``files_per_batch`` files.  If that is None, it takes files up to
    ``BATCH_BYTES``, so that many small files do not each pay for a batch of their own.
    """
    folder = folder.rstrip("/")
    found = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/{name_glob}")
    if not any(fnmatch(file.rpartition("/")[2], name_glob) for file in found.inputFiles()):
        folder, name_glob = f"{folder}/{name_glob}", "*"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(found.schema)
        .option("pathGlobFilter", name_glob)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def run_to_end(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``sink``, then stop.

    The same call later (same checkpoint) picks up only rows that arrived
    since; a continuous deployment would use a processing-time trigger.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_writer(spark: SparkSession, store: str, table: str, build: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` sink writing ``build(batch)`` to ``<store>/<table>/run_id=<id>``.

    The batch is committed only after its output is written; a replayed
    batch overwrites its own folder.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{store}/{table}/run_id={batch_id}")
        storage.commit(spark, store, batch_id)

    return sink


def committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """Rows of ``<store>/<table>`` written by committed batches."""
    rows = storage.read_or_empty(spark, f"{store}/{table}", schema + ", run_id long")
    return storage.only_committed(spark, store, rows)


def _latest_snapshot(spark: SparkSession, store: str, table: str) -> int:
    """Highest batch id folded into a recorded snapshot of ``table``, or -1."""
    marks = storage.read_or_empty(spark, f"{store}/_snapshots/{table}", "upto long")
    row = marks.agg(F.max("upto").alias("upto")).collect()[0]
    return -1 if row["upto"] is None else int(row["upto"])


def folded_deltas(
    spark: SparkSession,
    store: str,
    table: str,
    schema: str,
    keys: list[str],
    measures: list[str],
    fold_every: int = 16,
) -> DataFrame:
    """Current totals per ``keys``: the latest snapshot plus newer deltas.

    Each batch leaves one delta folder, so without folding, reading the
    current totals would grow with the number of batches.  Once
    ``fold_every`` committed batches lie beyond the latest snapshot, they are
    folded with it into a new snapshot, written before its marker; a stop in
    between leaves the old snapshot in force.
    """
    upto = _latest_snapshot(spark, store, table)
    snapshot = storage.read_or_empty(spark, f"{store}/{table}_snapshot/upto={upto}", schema)
    newer = committed(spark, store, table, schema).where(F.col("run_id") > upto)
    # Pending batches come from the commit table (one row per batch), not
    # from a scan of the deltas themselves.
    pending = storage.committed_runs(spark, store).where(F.col("run_id") > upto)
    state = pending.agg(F.count(F.lit(1)).alias("n"), F.max("run_id").alias("top")).collect()[0]
    current = (
        snapshot.unionByName(newer.drop("run_id"))
        .groupBy(*keys)
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    if state["n"] >= fold_every:
        top = int(state["top"])
        newer_upto = committed(spark, store, table, schema).where(
            (F.col("run_id") > upto) & (F.col("run_id") <= top)
        )
        folded = (
            snapshot.unionByName(newer_upto.drop("run_id"))
            .groupBy(*keys)
            .agg(*[F.sum(m).alias(m) for m in measures])
        )
        folded.write.mode("overwrite").parquet(f"{store}/{table}_snapshot/upto={top}")
        marker = spark.createDataFrame([(True,)], "folded boolean")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{store}/_snapshots/{table}/upto={top}")
        return folded_deltas(spark, store, table, schema, keys, measures, fold_every)
    return current
