"""Connected components of texts that are linked only inside given groups.

A group may hold a large share of all texts, so no group is gathered whole, nor
are all its pairs compared.  Groups are cut into parts, twice and differently, and
each part links its members.  That connects nearly all of a family of copies.
What is still apart in a group then meets the rest of the group, in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import by_block, stored, whole_blocks
from tillroll.llm.components import component_labels

# Members of a group that go to a block together; a block holds two such parts at most.
_PART = 512

# For the rows of a batch: a function of one row's place and the places of later
# rows that tells which of them it is linked to.
Matcher = Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]


def with_members(rows: DataFrame) -> DataFrame:
    """The rows whose ``group`` has several, with their number as ``members``."""
    counts = stored(rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "group-sizes")
    # Under 20,000 groups can have more than a 20,000th of all rows each, so they
    # are broadcast.  The others are small enough for a shuffle.
    large = F.col("members") > rows.count() / 20000
    frequent = F.broadcast(counts.where(large))
    rest = rows.join(frequent, "group", "left_anti").join(counts.where(~large), "group")
    return rows.join(frequent, "group").unionByName(rest)


def _links(rows: pd.DataFrame, matcher: Matcher) -> pd.DataFrame:
    """Enough links ``a, b`` to connect all that is linked inside the blocks; rows of one ``part`` count as connected."""
    block, node = rows["block"].to_numpy(), rows["node"].to_numpy()
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    linked = matcher(rows)
    root = np.unique(rows["apart"], return_inverse=True)[1]
    one, two = [], []
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        for x in range(start, end - 1):
            if (root[start:end] == root[x]).all():
                break
            others = x + 1 + np.flatnonzero(root[x + 1 : end] != root[x])
            near = others[linked(x, others)] if len(others) else others
            if len(near):
                one += [node[x]] * len(near)
                two += node[near].tolist()
                inside = root[start:end]
                inside[np.isin(inside, root[near])] = root[x]
    return pd.DataFrame({"a": np.array(one, np.int64), "b": np.array(two, np.int64)})


def _linked_blocks(rows: DataFrame, matcher: Matcher, purpose: str) -> DataFrame:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_blocks(batches):
            yield _links(rows, matcher)

    return stored(by_block(rows).mapInPandas(links, "a long, b long"), purpose)


def _part(parts, *salt):
    return F.pmod(F.xxhash64("node", *salt), parts)


def _still_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of cut groups whose group is not connected yet, in the blocks where they meet.

    The largest connected part of a group is never compared with itself.
    """
    labelled = members.where(f"members > {_PART}").join(labels, "node", "left").withColumn("apart", F.coalesce("label", "node")).drop("label")
    labelled = labelled.withColumn("slot", _part(F.ceil(F.col("members") / _PART)))
    sizes = labelled.groupBy("group", "apart").agg(F.count("*").alias("size"), F.max("members").alias("members"))
    groups = (
        sizes.groupBy("group")
        .agg(F.max_by("apart", F.struct("size", "apart")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("total"), F.max("members").alias("held"))
        .where("total > most")
        .select(
            "group", "main", F.ceil(F.col("most") / _PART).alias("mains"), F.ceil((F.col("total") - F.col("most")) / _PART).alias("others"),
            # One row per slot, so that a large group joins in as many pieces as it was cut into.
            F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("held") / _PART) - 1)).alias("slot"),
        )
    )
    is_main = F.col("apart") == F.col("main")
    placed = labelled.join(groups, ["group", "slot"]).withColumn(
        "place", F.when(is_main, F.col("others") + _part(F.col("mains"), F.lit(2))).otherwise(_part(F.col("others"), F.lit(2)))
    )
    last = F.when(is_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1)
    met = placed.withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return met.withColumn("block", F.xxhash64("group", F.least("place", "meets"), F.greatest("place", "meets")))


def connect(members: DataFrame, payload: str, matcher: Matcher) -> DataFrame:
    """``node, label`` of every node with a link: the smallest node it is connected to.

    ``members`` has a row for each node of a ``group``, with the number of
    ``members`` of that group (or more) and the column ``payload`` that the matcher reads.
    """
    turns = F.sequence(F.lit(0), F.when(F.col("members") > _PART, 1).otherwise(0))
    cut = members.withColumn("turn", F.explode(turns)).withColumn("apart", F.col("node"))
    block = F.xxhash64("group", "turn", _part(F.ceil(F.col("members") / _PART), "group", "turn"))
    columns = ["block", "node", "apart", payload]
    links = _linked_blocks(cut.withColumn("block", block).select(columns), matcher, "part-links")
    labels = component_labels(links)
    if members.where(f"members > {_PART}").isEmpty():
        return labels
    rest = _linked_blocks(_still_apart(members, labels).select(columns), matcher, "group-links")
    return component_labels(links.unionByName(rest))
