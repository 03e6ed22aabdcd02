"""What became of each CSV drop file: repeats under a second name, and why files are rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ingest import cast_problem
from tillroll.plans.storage import stored
from tillroll.sources.csv_drops import bind_lines


def resent_files(lines: DataFrame) -> DataFrame:
    """``file_name, original_file, data_lines`` of every file that repeats another one line by line.

    The smallest name of a group of equal files is the original.  Each file gets a
    fingerprint that does not depend on the order of its lines, so lines combine
    before the shuffle and no file is gathered.  Files with equal fingerprints are
    then compared with their original line by line.
    """
    numbered = F.xxhash64("line_no", "line")
    prints = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.bit_xor(numbered).alias("one"), F.bit_xor(F.xxhash64(numbered, F.crc32("line"), "line_no")).alias("two")
    )
    prints = stored(prints, "file-fingerprints")
    groups = prints.groupBy("n_lines", "one", "two").agg(F.min("file_name").alias("original_file"), F.count("*").alias("files")).where("files > 1")
    likely = stored(
        prints.join(groups, ["n_lines", "one", "two"]).where("file_name != original_file").select("file_name", "original_file", "n_lines"), "likely-copies"
    )
    originals = lines.select(F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("original_line"))
    originals = originals.join(likely.select("original_file").distinct(), "original_file", "left_semi")
    equal = (
        lines.select("file_name", "line_no", "line").join(likely, "file_name")
        .join(originals, ["original_file", "line_no"]).where("line = original_line")
        .groupBy("file_name", "original_file", "n_lines").agg(F.count("*").alias("equal_lines"))
    )
    return equal.where("equal_lines = n_lines").select("file_name", "original_file", (F.col("n_lines") - 1).alias("data_lines")).orderBy("file_name")


def file_outcomes(lines: DataFrame) -> DataFrame:
    """``file_name, status, reason`` of every drop file.

    A file is rejected for the first of these that applies: ``missing_header`` (the
    header lacks a source column), ``field_count`` (a line has another number of
    fields than the header) or ``bad_number``.  Accepted files have no reason.
    """
    bound, headers = bind_lines(lines)
    faults = {
        "missing_header": F.col("header_problem").isNotNull() | F.col("n_header").isNull(),
        "field_count": F.coalesce("bad_lines", F.lit(0)) > 0,
        "bad_number": F.coalesce("bad_numbers", F.lit(0)) > 0,
    }
    reason = F.coalesce(*[F.when(fault, F.lit(name)) for name, fault in faults.items()])
    per_file = bound.groupBy("file_name").agg(F.count("problem").alias("bad_lines"), F.count(cast_problem()).alias("bad_numbers"))
    return (
        per_file.join(headers, "file_name", "full").withColumn("reason", reason)
        .select("file_name", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason")
    )


def store_file_quality(lines: DataFrame) -> DataFrame:
    """Number of files accepted and rejected per store and reason; the store is the path's ``store_NNNN`` folder."""
    store = F.regexp_extract("file_name", r"(?:^|/)(store_[0-9]{4})/", 1)
    return (
        file_outcomes(lines).groupBy(F.when(store != "", store).alias("store"), "status", "reason").agg(F.count("*").alias("files"))
        .orderBy(F.col("store").asc_nulls_last(), "status", F.col("reason").asc_nulls_first())
    )
