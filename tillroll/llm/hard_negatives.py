"""Hard negatives: the vectors closest to an anchor that carry another label.

Rows lie in blocks of bounded size.  Inside a block, vectors of similar length
share a bucket, which keeps the values of each coordinate in a sorted list.  A
search knows the score that a vector has to reach.  It stops at the first bucket
whose vectors are too short for it.  In the others, that score leaves a feasible
range of values for each of the anchor's largest coordinates.  Only vectors inside
all these ranges are scored, so the result is exact.

Anchors meet all rows, block by block.  Each block returns its best few rows for
an anchor, and the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

# Most rows and most anchors that meet in one task, and vectors of similar length per bucket.
_ROWS, _ANCHORS, _BUCKET = 8192, 1024, 1024
# Coordinates of the anchor whose feasible ranges are intersected.
_FOCUS = 4
# Room for rounding in the feasible ranges.
_ROOM = 1e-9


def _matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    held = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        held[i, : len(v)] = v
    return held


class LengthBuckets:
    """Vectors in buckets of similar length, longest first, each with sorted lists of its coordinates."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = []
        for rows in np.split(order, range(_BUCKET, len(order), _BUCKET)):
            directions = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
            lists = directions.argsort(0)
            values = np.take_along_axis(directions, lists, 0)
            self.buckets.append((lengths[rows[0]], rows, vectors[rows], np.ascontiguousarray(lists.T), np.ascontiguousarray(values.T)))

    def best(self, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray, ranges: list[tuple[float, float]], k: int) -> Iterator:
        """For each range of scores, places and scores of the ``k`` best allowed vectors inside it; ties go to smaller ids."""
        length = np.sqrt((anchor**2).sum())
        focus = np.argsort(-np.abs(anchor), kind="stable")[:_FOCUS]
        own = np.arccos(np.clip(anchor[focus] / max(length, 1e-300), -1, 1))
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ranges]
        for longest, rows, held, lists, values in self.buckets:
            least = min(max(low, scores[-1]) if len(scores) == k else low for (low, _), (_, scores) in zip(ranges, found))
            reach = length * longest
            if least > reach * (1 + _ROOM):
                break
            places = np.arange(len(rows))
            if least > 0:
                # Directions within `angle` of the anchor's differ from it by at most that on every axis.
                angle = np.arccos(min(1.0, least / reach))
                lows = np.cos(np.minimum(np.pi, own + angle)) - _ROOM
                highs = np.cos(np.maximum(0, own - angle)) + _ROOM
                hits = np.zeros(len(rows), np.int8)
                for f, low, high in zip(focus, lows, highs):
                    first, last = np.searchsorted(values[f], (low, high))
                    hits[lists[f, first:last]] += 1
                places = np.flatnonzero(hits == len(focus))
            places = places[allowed[rows[places]]]
            scores = held[places] @ anchor
            for n, (low, high) in enumerate(ranges):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    every = np.append(found[n][0], rows[places[inside]])
                    reached = np.append(found[n][1], scores[inside])
                    top = np.lexsort((ids[every], -reached))[:k]
                    found[n] = every[top], reached[top]
        return found


def _best_partners(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, range, place, vec_id, score``: the ``k`` best rows in each of an anchor's ranges of scores."""

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(held) and len(asked):
            width = max(max(map(len, held["vector"])), max(map(len, asked["vector"])))
            index, ids, labels = LengthBuckets(_matrix(held["vector"], width)), held["vec_id"].to_numpy(), held["label"].to_numpy()
            for own, vector, label, lows, highs in zip(asked["anchor_id"], _matrix(asked["vector"], width), asked["label"], asked["lows"], asked["highs"]):
                allowed = ((labels == label) == same_label) & (ids != own)
                for n, (places, scores) in enumerate(index.best(vector, allowed, ids, list(zip(lows, highs)), k)):
                    found.append((np.full(len(places), own), np.full(len(places), n), ids[places], scores.astype(np.int64)))
        return pd.DataFrame(dict(zip(("anchor_id", "range", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    row_blocks, anchor_blocks = (max(1, -(-t.count() // most)) for t, most in ((rows, _ROWS), (anchors, _ANCHORS)))
    held = rows.withColumn("r", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks))).withColumn(
        "a", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))
    )
    asked = anchors.withColumn("a", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int")).withColumn(
        "r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long")))
    )
    found = held.groupBy("r", "a").cogroup(asked.groupBy("r", "a")).applyInPandas(
        search, "anchor_id long, range long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` is the SQL condition
    that picks the anchors.  Components are cut to integers of 1/``scale``, so scores
    are integer inner products, exact below 2^53.  An anchor's positives are its
    best ``positives`` rows of the same label.  For each of them, the best ``negatives``
    rows of other labels follow whose score lies between ``low`` and ``high`` percent
    of the positive's; they are neither trivially far nor likely to be mislabelled.

    Ties go to the smaller vec_id.  Rows with a null id or label, or whose vector is
    null or has a null or non-finite component, take no part.  Vectors of different
    lengths are compared as if the shorter one ended in zeros.  Rows under the anchor's
    own id are never its partners; other repeated rows count each.  Of several rows
    under one anchor's id, the smallest (label, then vector) is the anchor.  Other columns are
    ignored, and an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(inf)))
    usable = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            "label",
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        ),
        "vectors",
    )
    # Equal vectors score alike, so of a large group of copies only the smallest ids can be among the best.
    most = max(positives + 1, negatives)
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    rows = stored(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy"), "distinct-vectors")
    asked = (
        usable.where(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("own"))
        .select("anchor_id", "own.*")
    )
    everything = asked.withColumns({"lows": F.array(F.lit(-inf)), "highs": F.array(F.lit(inf))})
    near = stored(_best_partners(rows, everything, positives, same_label=True), "positives")

    bounds = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("near"))
    ranged = asked.join(bounds, "anchor_id").withColumns(
        {
            "lows": F.transform("near", lambda p: F.ceil(p.score * low / 100).cast("double")),
            "highs": F.transform("near", lambda p: F.floor(p.score * high / 100).cast("double")),
        }
    )
    far = _best_partners(rows, ranged.drop("near"), negatives, same_label=False)
    named = near.select("anchor_id", (F.col("place") - 1).cast("long").alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(named, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
