"""Jaccard similarity join on word shingles, with Bayesian pruning of candidates.

Documents with equal sets of shingles form one class, which the first of them
represents.  Representatives that agree on a band of MinHash values are
candidates.  Their MinHash values are then compared a few at a time, and a pair
is dropped as soon as the posterior probability that it reaches the threshold
falls below a tolerance.  The rest is verified exactly on the shingles.

All members of a candidate group are compared with each other.  A large group is
cut into parts, and every two parts meet in a block of their own, so that its
pairs spread over many tasks.  Blocks return the number of links of each text
and one link that keeps it connected, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_block, stored, whole_blocks
from tillroll.llm.components import component_labels
from tillroll.llm.word_windows import shingles
from tillroll.sources.tables import read_table

SHINGLE = 5
BANDS, BAND_ROWS = 24, 4
_HASHES = BANDS * BAND_ROWS
_STEP = 16
_MARKS = 1 << 20
# Texts of a candidate group that go to a block together; a block holds two such parts at most.
_PART = 512
_BLOCK_ROWS = "block long, turn int, part int, crossed boolean, same binary, rep long, minhash array<short>"


def _minhash_factors() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, _HASHES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def minhashes(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each hash function."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 1024):
        least = np.minimum(least, (found[at : at + 1024] * factors).min(1))
    # The high bits of a minimum are mostly zero, so the middle ones stand for it.
    return (least >> np.uint64(24)).astype(np.uint16).view(np.int16)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, same`` (a digest of the shingle set) and ``minhash`` of every document with a word."""

    @F.pandas_udf("same binary, minhash array<short>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        factors = _minhash_factors()
        for texts in batches:
            rows = [(xxhash.xxh3_128_digest(s.tobytes()), minhashes(s, factors)) if len(s) else (None, None) for s in shingles(texts, SHINGLE)]
            yield pd.DataFrame(rows, columns=["same", "minhash"], dtype=object)

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*").where("same IS NOT NULL")


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After how many compared values, how many must agree for a pair to go on.

    With a uniform prior, m matches of n leave the similarity a Beta(m + 1, n -
    m + 1) posterior; the chance that it reaches the threshold equals that of a
    binomial(n + 1, threshold) being m at most.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(_STEP, _HASHES + 1, _STEP)}


def _in_blocks(texts: DataFrame) -> DataFrame:
    """The texts in each block where they meet others: both members of a pair agree on band ``turn``.

    In a ``crossed`` block, two parts of a group meet, and only texts of
    different parts are compared.
    """
    rows = [F.xxhash64(F.lit(b), *[F.col("minhash")[b * BAND_ROWS + r] for r in range(BAND_ROWS)]) for b in range(BANDS)]
    bands = texts.select("same", F.posexplode(F.array(*rows)).alias("turn", "band"))
    groups = bands.groupBy("band").agg(F.ceil(F.count("*") / _PART).cast("int").alias("parts"), F.count("*").alias("members"))
    members = bands.join(groups.where("members > 1"), "band").withColumn("part", F.pmod(F.xxhash64("same"), "parts").cast("int"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other"))
    return met.select(block.alias("block"), "turn", "part", (F.col("part") != F.col("other")).alias("crossed"), "same").join(texts, "same")


def _likely_pairs(rows: pd.DataFrame, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of both texts of every pair that no step of the comparison drops.

    Texts that agree on several bands meet several times; the first band counts.
    """
    block, turn, part, crossed = (rows[c].to_numpy() for c in ("block", "turn", "part", "crossed"))
    values = np.stack(rows["minhash"].to_numpy())
    bands = values.view(np.int64)
    one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    start = np.arange(len(rows))
    for step in range(1, len(rows)):
        start = start[: np.searchsorted(start, len(rows) - step)]
        start = start[block[start] == block[start + step]]
        if not len(start):
            break
        x = start[~crossed[start] | (part[start] != part[start + step])]
        x = x[(bands[x] == bands[x + step]).argmax(1) == turn[x]]
        for n, m in least.items():
            x = x[(values[x, :n] == values[x + step, :n]).sum(1) >= m]
        one.append(x)
        two.append(x + step)
    return np.concatenate(one), np.concatenate(two)


def _verified(rows: pd.DataFrame, least: dict[int, int], threshold: float) -> pd.DataFrame:
    """``same, rep, near, links`` of the texts with a link: their links, and the ``rep`` of one text they are connected to."""
    one, two = _likely_pairs(rows, least)
    order = np.argsort(one, kind="stable")
    firsts, cuts = np.unique(one[order], return_index=True)
    sizes = rows["shingles"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    ids = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
    held = np.zeros(len(ids), np.uint8)
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for x, others in zip(firsts, np.split(two[order], cuts[1:])):
        own = ids[ends[x] - sizes[x] : ends[x]]
        held[own] = 1
        low, high = others[0], others[-1] + 1
        begin = ends[low:high] - sizes[low:high]
        shared = np.add.reduceat(held[ids[begin[0] : ends[high - 1]]], begin - begin[0], dtype=np.int64)[others - low]
        held[own] = 0
        near = others[shared >= threshold * (sizes[x] + sizes[others] - shared)]
        if len(near):
            links[x] += len(near)
            links[near] += 1
            roots = np.unique(root[np.append(near, x)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    rep = rows["rep"].to_numpy()
    return pd.DataFrame({"same": rows["same"], "rep": rep, "near": rep[root], "links": links})[links > 0]


def join_similar(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    ``class_id`` is the smallest doc_id among all documents that are connected
    through similarities of ``threshold`` or more.  ``n_links`` is the number
    of different texts that are as similar to the document's own; equal texts
    count once, and the links of different texts under one doc_id are added up.
    Shingles are windows of five
    words, as they stand; a text with fewer words is one shingle.  Texts without
    a word, null ones included, are similar to nothing.  A null doc_id is left
    alone as well.  Repeated rows get equal results, and different texts under
    one doc_id connect all that is similar to either; an empty table gives no rows.
    """

    least = least_matches(threshold, tolerance)

    @F.pandas_udf("same binary, shingles array<long>")
    def all_shingles(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        # Eight bytes per word outweigh the texts, so they leave in small frames.
        for some in batched((s for texts in batches for s in shingles(texts, SHINGLE)), 500):
            yield pd.DataFrame([(xxhash.xxh3_128_digest(s.tobytes()), s.view(np.int64)) for s in some], columns=["same", "shingles"], dtype=object)

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_blocks(batches):
            yield rows.iloc[np.unique(np.concatenate(_likely_pairs(rows, least)))]

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_blocks(batches):
            yield _verified(rows, least, threshold)

    sketched = stored(sketch(docs.where("doc_id IS NOT NULL")), "sketches")
    first = F.min(F.struct("doc_id", "minhash")).alias("first")
    texts = stored(sketched.groupBy("same").agg(first).select("same", F.col("first.doc_id").alias("rep"), "first.minhash"), "distinct-texts")
    columns = [c.split()[0] for c in _BLOCK_ROWS.split(", ")]
    # The shingles are large, so only texts with a likely partner take them to their blocks.
    met = stored(by_block(_in_blocks(texts).select(columns)).mapInPandas(likely, _BLOCK_ROWS), "likely-texts")
    # Most texts have none.  At most _MARKS short hashes of those that do
    # reach every task, so the others stay out of the shuffle.
    mark = F.pmod(F.xxhash64("rep"), F.lit(_MARKS)).alias("mark")
    sets = (
        docs.select(F.col("doc_id").alias("rep"), "text")
        .join(F.broadcast(met.select(mark).distinct()), mark == F.col("mark"), "left_semi")
        .join(met.select("rep").distinct(), "rep", "left_semi")
        .select(all_shingles("text").alias("s")).select("s.*").dropDuplicates(["same"])
    )
    found = stored(
        by_block(met.join(sets, "same")).mapInPandas(verified, "same binary, rep long, near long, links long"), "similarity-links"
    )
    labels = component_labels(found.select(F.col("rep").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "rep")
    degree = found.groupBy("same").agg(F.sum("links").alias("links"))
    classes = texts.select("same", "rep").join(labels, "rep", "left").join(degree, "same", "left")
    return (
        docs.select("doc_id").join(
            sketched.select("doc_id", "same").distinct().join(classes, "same")
            .groupBy("doc_id").agg(F.min(F.coalesce("label", "rep")).alias("class_id"), F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document, at a similarity of 0.8 or more."""
    return join_similar(read_table(spark, data_dir, "documents"))
