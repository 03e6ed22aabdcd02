"""Near copies through an inverted index of MinHash signatures.

Each distinct set of shingles is posted under its coordinate-value pairs.  Lists
of one document are dropped.  Two texts at the threshold agree on several posted
coordinates, so they meet in one of the first few lists of both, from the rarest
on.  Only these lists are merged (the prefix), and the long ones are skipped.
Inside a list, the collisions of two texts are counted over the whole signature,
and pairs with too few are left out.  The remaining ones form clusters, in which
links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import rows_of, stored
from tillroll.llm.linked_groups import connect, with_members
from tillroll.llm.word_windows import shingles
from tillroll.sources.tables import read_table

SHINGLE = 4
# Coordinates of a signature, and how many of them are posted.
COORDINATES, POSTED = 32, 16


def least_collisions(coordinates: int, threshold: float, misses: float) -> int:
    """The collisions that a pair at the threshold has, except with probability ``misses``."""
    chance = 0.0
    for m in range(coordinates + 1):
        chance += comb(coordinates, m) * threshold**m * (1 - threshold) ** (coordinates - m)
        if chance > misses:
            return m
    return coordinates


def signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles in each coordinate."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 1024):
        least = np.minimum(least, (found[at : at + 1024] * factors).min(1))
    return least


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a digest of the set, its posted coordinates and its signature; null without a word."""

    @F.pandas_udf("n_shingles long, same binary, posted array<long>, signature binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        factors = np.random.default_rng(7).integers(1, 2**63, COORDINATES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        for texts in batches:
            rows = []
            for found in shingles(texts, SHINGLE, lower=True):
                least = signature(found, factors)
                # The high bits of a minimum are mostly zero, so the middle ones stand for it when collisions are counted.
                short = (least >> np.uint64(24)).astype(np.uint16).tobytes()
                some = (xxhash.xxh3_128_digest(found.tobytes()), least[:POSTED].view(np.int64), short) if len(found) else (None,) * 3
                rows.append((len(found), *some))
            yield pd.DataFrame(rows, columns=["n_shingles", "same", "posted", "signature"])

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def _merged_lists(texts: DataFrame, prefix: int) -> DataFrame:
    """``group, members, node``: each text under the first ``prefix`` of its lists, from the shortest on."""
    posts = texts.select("node", F.posexplode("posted")).select("node", F.xxhash64("pos", "col").alias("group"))
    held = with_members(posts).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("members", "group"))).alias("lists"))
    # Coordinates without a second text come first in the order, and were dropped above.
    merged = F.size("lists") - (POSTED - prefix)
    return held.where(merged > 0).select("node", F.inline(F.slice("lists", F.lit(1), merged))).select("node", "group", "members")


def _collisions(least: int):
    def matcher(rows: pd.DataFrame):
        values = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(len(rows), COORDINATES)
        return lambda x, others: (values[others] == values[x]).sum(1) >= least

    return matcher


def _similar(threshold_percent: int):
    def matcher(rows: pd.DataFrame):
        sets = list(shingles(rows["text"], SHINGLE, lower=True))
        sizes = np.array([len(s) for s in sets])

        def linked(x: int, others: np.ndarray) -> np.ndarray:
            own, found = sets[x], np.zeros(len(others), bool)
            sized = np.flatnonzero(100 * np.minimum(sizes[others], len(own)) >= threshold_percent * np.maximum(sizes[others], len(own)))
            if len(sized):
                held = sizes[others[sized]]
                every = np.concatenate([sets[i] for i in others[sized]])
                hit = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                shared = np.add.reduceat(hit, np.cumsum(held) - held, dtype=np.int64)
                found[sized] = 100 * shared >= threshold_percent * (len(own) + held - shared)
            return found

        return linked

    return matcher


def join_near_copies(docs: DataFrame, threshold_percent: int = 80, misses: float = 3e-6) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of four-word shingles, A-Z in lower
    case, have a Jaccard similarity of ``threshold_percent`` or more.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks the document that bears it.  Each of the two filters on signatures
    misses a pair that is just at the threshold with a probability of ``misses`` at most.

    A text with fewer words than a shingle is one shingle as a whole.  Null texts
    and texts without a word have no shingles and are linked with nothing, nor is a
    null doc_id.  Very long texts are read whole.  Repeated rows get equal results;
    different texts under one doc_id connect what is similar to either.  Columns
    other than ``doc_id`` and ``text`` are ignored, and an empty table gives no rows.
    """
    share = threshold_percent / 100
    sketched = stored(sketch(docs), "signatures")
    first = F.min(F.struct("doc_id", "posted", "signature")).alias("first")
    texts = stored(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same").agg(first)
        .select("same", F.col("first.doc_id").alias("node"), "first.posted", "first.signature"),
        "distinct-sets",
    )
    lists = _merged_lists(texts, POSTED - least_collisions(POSTED, share, misses) + 1)
    posted = stored(lists.join(texts.select("node", "signature"), "node"), "merged-lists")
    clusters = stored(connect(posted, "signature", _collisions(least_collisions(COORDINATES, share, misses))), "clusters")

    members = with_members(clusters.withColumnRenamed("label", "group"))
    documents = rows_of(docs.select(F.col("doc_id").alias("node"), "text"), "node", members)
    read = stored(members.join(documents, "node"), "clustered-texts")
    labels = connect(read, "text", _similar(threshold_percent))

    found = sketched.where("same IS NOT NULL").select("doc_id", "same").distinct()
    classes = (
        found.join(texts.select("same", "node"), "same").join(labels, "node", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("label", "node")).alias("component_id"))
    )
    return (
        sketched.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near copies among all documents."""
    return join_near_copies(read_table(spark, data_dir, "documents"))
