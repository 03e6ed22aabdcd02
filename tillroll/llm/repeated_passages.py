"""Removal of passages that an earlier document already holds.

A passage is a window of ``LENGTH`` words.  Only anchors are compared across
all documents first: windows of ``PERIOD`` words at places that are in ``COVER``
modulo ``PERIOD``.  ``COVER`` is a difference cover, so wherever two documents
share a passage, some anchor inside it is at a cover place in both.  The search
then extends from the shared anchors to the full passages around them.

Documents lie in blocks, by a hash of their id.  A block tells the other blocks
each hash once, however many of its documents hold it, packed into one array
per hash range, and gets back one bit per hash.  So a passage that a third of
all documents share costs no more than one entry per block, and no pairs of
documents are ever formed.  Blocks and ranges are sized by ``block_bytes``; the
number of packed arrays is the square of the number of blocks, so very large
corpora need larger blocks (1 GB for 100 TB) and executors to match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.word_windows import MULTIPLIERS, hash_windows, hash_words
from tillroll.sources.tables import read_table

LENGTH = 13
PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo 7 is one of two of these places

_NO_ID = -(2**63)


def _groups(*keys: np.ndarray) -> np.ndarray:
    """First places of the runs of equal keys in sorted arrays."""
    change = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    return np.flatnonzero(np.append(len(keys[0]) > 0, change)) if len(keys[0]) else np.zeros(0, np.int64)


class Block:
    """The words of some documents, sorted by id, and their distinct anchors."""

    def __init__(self, docs: pd.DataFrame):
        self.docs = docs.sort_values("key", kind="stable", ignore_index=True)
        self.words, self.lengths = hash_words(self.docs["text"])
        self.owner = np.repeat(np.arange(len(self.docs)), self.lengths)
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.left = self.lengths[self.owner] - self.place
        # Documents shorter than a passage have no part in the search.
        at_cover = np.isin(self.place % PERIOD, COVER) & (self.left >= PERIOD) & (self.lengths[self.owner] >= LENGTH)
        self.anchor_at = np.flatnonzero(at_cover)
        hashes = hash_windows(self.words, PERIOD)[self.anchor_at]
        order = np.argsort(hashes, kind="stable")
        first = _groups(hashes[order])
        self.anchors = hashes[order][first]
        last = np.append(first[1:], len(order)) - 1
        owner = self.owner[self.anchor_at[order]]
        self.in_several = owner[first] != owner[last] if len(first) else np.zeros(0, bool)
        self.anchor_of = np.empty(len(order), np.int64)
        self.anchor_of[order] = np.repeat(np.arange(len(first)), last - first + 1)

    def passages(self, shared: np.ndarray) -> None:
        """Finds the passages around shared anchors (one flag per distinct anchor)."""
        hit = np.zeros(len(self.words) + PERIOD, np.int64)
        hit[self.anchor_at[shared[self.anchor_of]]] = 1
        before = np.append(0, np.cumsum(hit))
        near = before[PERIOD : PERIOD + len(self.words)] > before[: len(self.words)]
        self.passage_at = np.flatnonzero(near & (self.left >= LENGTH))
        one, two = (hash_windows(self.words, LENGTH, m)[self.passage_at] if len(self.words) >= LENGTH else np.zeros(0, np.uint64) for m in MULTIPLIERS)
        order = np.lexsort((two, one))
        first = _groups(one[order], two[order])
        self.found = one[order][first], two[order][first]
        self.passage_of = np.empty(len(order), np.int64)
        self.passage_of[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        keys = self.docs["key"].to_numpy(np.int64)
        # Sorting is stable and documents are in order of id, so the first holder has the smallest.
        self.holder = keys[self.owner[self.passage_at]]
        self.first_holder = self.holder[order][first]

    def kept(self, elsewhere: np.ndarray) -> pd.DataFrame:
        """The texts without passages that a smaller id holds, here or (one flag per passage) in another block."""
        repeated = elsewhere[self.passage_of] | (self.first_holder[self.passage_of] < self.holder)
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, self.passage_at[repeated], 1)
        np.add.at(edges, self.passage_at[repeated] + LENGTH, -1)
        stays = np.cumsum(edges)[:-1] == 0
        rows, end = [], 0
        for key, text, n in zip(self.docs["key"], self.docs["text"], self.lengths, strict=True):
            start, end = end, end + n
            words = (text or "").encode().split()
            mine = stays[start:end]
            left = words if mine.all() else [w for w, s in zip(words, mine, strict=True) if s]
            rows.append((key, n, n - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept_text"])


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted hashes pass from one hash range into the next."""
    return np.searchsorted(hashes, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))


def _bits(packed: pd.DataFrame, hashes: np.ndarray, ranges: int) -> np.ndarray:
    """One flag per hash, from the answers of all hash ranges."""
    answers = dict(zip(packed["range"], packed["bits"], strict=True))
    sizes = np.diff(np.concatenate([[0], _cuts(hashes, ranges), [len(hashes)]]))
    flags = [np.unpackbits(np.frombuffer(answers[r], np.uint8), count=n) for r, n in enumerate(sizes) if n]
    return np.concatenate(flags).astype(bool) if flags else np.zeros(0, bool)


def _answer(rows: pd.DataFrame, sizes: np.ndarray, flags: np.ndarray) -> pd.DataFrame:
    ends = np.cumsum(sizes)
    bits = [np.packbits(flags[e - n : e]).tobytes() for e, n in zip(ends, sizes, strict=True)]
    return pd.DataFrame({"block": rows["block"], "range": rows["range"], "bits": bits})


def _shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Which anchors of one hash range are in several documents."""
    hashes = [np.frombuffer(x, np.uint64) for x in rows["hashes"]]
    sizes = np.array([len(x) for x in hashes])
    values = np.concatenate(hashes)
    several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(rows["several"], sizes, strict=True)])
    order = np.argsort(values, kind="stable")
    first = _groups(values[order])
    count = np.diff(np.append(first, len(order)))
    flags = np.empty(len(order), bool)
    flags[order] = np.repeat((count > 1) | np.logical_or.reduceat(several[order] > 0, first), count)
    return _answer(rows, sizes, flags)


def _held_earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """Which passages of one hash range have a holder in another block with a smaller id than all here."""
    one, two, holder = (np.concatenate([np.frombuffer(x, t) for x in rows[c]]) for c, t in (("one", np.uint64), ("two", np.uint64), ("holder", np.int64)))
    sizes = np.array([len(x) // 8 for x in rows["one"]])
    order = np.lexsort((holder, two, one))
    first = _groups(one[order], two[order])
    smallest = np.repeat(holder[order][first], np.diff(np.append(first, len(order))))
    flags = np.empty(len(order), bool)
    flags[order] = smallest < holder[order]
    return _answer(rows, sizes, flags)


def remove_repeats(docs: DataFrame, block_bytes: int = 24 << 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``.

    Removed is each word inside a window of ``LENGTH`` words that also starts
    in a document with a smaller doc_id.  Windows are judged on the input, so a
    removal never hides another repeat.  What is left is joined by single
    spaces.  A null text has no words.  A null doc_id is smaller than all
    others.  Rows that repeat a doc_id do not count as earlier than each other.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // block_bytes))
    placed = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("key"),
        "text",
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    ).repartition(blocks, "block")

    def told(block: int, hashes: np.ndarray, columns: dict[str, Callable[[slice], bytes]]) -> pd.DataFrame:
        """One row per hash range that has hashes, with the packed columns of that range."""
        edges = np.concatenate([[0], _cuts(hashes, blocks), [len(hashes)]])
        full = np.flatnonzero(np.diff(edges))
        packed = {c: [pack(slice(edges[r], edges[r + 1])) for r in full] for c, pack in columns.items()}
        return pd.DataFrame({"range": full, "block": block, **packed})

    def anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        return told(
            key[0],
            block.anchors,
            {
                "hashes": lambda part: block.anchors[part].tobytes(),
                "several": lambda part: np.packbits(block.in_several[part]).tobytes(),
            },
        )

    def passages(key: tuple, rows: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        block.passages(_bits(shared, block.anchors, blocks))
        one, two = block.found
        return told(
            key[0],
            one,
            {
                "one": lambda part: one[part].tobytes(),
                "two": lambda part: two[part].tobytes(),
                "holder": lambda part: block.first_holder[part].tobytes(),
            },
        )

    def kept(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        about_anchors = answers["about_anchors"].astype(bool)
        block.passages(_bits(answers[about_anchors], block.anchors, blocks))
        return block.kept(_bits(answers[~about_anchors], block.found[0], blocks))

    answer = "block int, range int, bits binary"
    by_block = placed.groupBy("block")
    shared = (
        by_block.applyInPandas(anchors, "range int, block int, hashes binary, several binary")
        .groupBy("range").applyInPandas(_shared_anchors, answer)
    )
    earlier = (
        by_block.cogroup(shared.groupBy("block"))
        .applyInPandas(passages, "range int, block int, one binary, two binary, holder binary")
        .groupBy("range").applyInPandas(_held_earlier, answer)
    )
    answers = shared.withColumn("about_anchors", F.lit(True)).unionByName(earlier.withColumn("about_anchors", F.lit(False)))
    return (
        by_block.cogroup(answers.groupBy("block"))
        .applyInPandas(kept, "key long, n_words long, n_removed long, kept_text string")
        .select(F.nullif("key", F.lit(_NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text")
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats of earlier ones, with a digest of what is left."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
