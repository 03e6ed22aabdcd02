"""Exact deduplication by a tree-merge of sorted digest runs.

Every input partition folds its rows into a run: one entry per distinct text,
ordered by digest.  Runs then merge in rounds, ``fan_in`` neighbours at a time,
until one logical run is left; each merge keeps the winning identifier and adds
up the copies.  A text that a third of all rows share therefore reaches a merge
as at most ``fan_in`` entries, never as its rows.  The answers go back down the
same tree, so no join sees more than ``fan_in`` entries of one text either.
Within a round the digests spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.sources.tables import read_table

# Texts are equal when SHA-256, a second independent hash and the length agree.
_SAME_TEXT = ["digest", "check", "n_bytes"]


def mark_copies(docs: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  ``keep`` is
    ``smallest`` or ``largest``, by doc_id.  Texts compare byte for byte; a
    null text equals an empty one.  Of rows that repeat a doc_id as well as a
    text exactly one is kept.  A null doc_id sorts before all others.  Other
    columns are ignored, whatever their names.  An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            F.struct(F.col("doc_id"), F.monotonically_increasing_id().alias("row")).alias("own"),
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.xxhash64(text).alias("check"),
            F.octet_length(text).alias("n_bytes"),
        ),
        "digest-runs",
    )
    last_run = rows.agg(F.max("run")).first()[0] or 0

    levels = [rows.groupBy("run", *_SAME_TEXT).agg(best("own").alias("best"), F.count("*").alias("copies"))]
    runs = last_run + 1
    above = F.floor(F.col("run") / fan_in).cast("int")
    while runs > 1:
        levels.append(
            levels[-1]
            .withColumn("run", above)
            .groupBy("run", *_SAME_TEXT)
            .agg(best("best").alias("best"), F.sum("copies").alias("copies"))
        )
        runs = -(-runs // fan_in)

    answers = levels[-1]
    for level in reversed(levels[:-1]):
        found = answers.withColumnRenamed("run", "above")
        answers = (
            level.select("run", above.alias("above"), *_SAME_TEXT)
            .join(found, ["above", *_SAME_TEXT])
            .drop("above")
        )
    return rows.join(answers, ["run", *_SAME_TEXT]).select(
        F.col("own.doc_id").alias("doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("own.row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without exact copies of a text, all columns unchanged.

    One row stays of each group that :func:`mark_copies` finds, under the same
    rules for nulls and repeated rows.
    """
    kept = mark_copies(docs, keep).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")
    )
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return (
        docs.withColumn("_text_key", digest)
        .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_text")), "left_semi")
        .dropDuplicates(["doc_id", "_text_key"])
        .drop("_text_key")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the newest (largest) doc_id stays."""
    return mark_copies(read_table(spark, data_dir, "documents"), keep="largest")
