"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_folder

# A word: a longest run of characters other than space, tab, \n, \v, \f and \r.
WORD = r"[^\x20\x09-\x0D]+"


def chosen_rows(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of the columns ``by``, in the order of that hash.

    A cut on the hash, set by the number of rows, comes first.  So only a few
    times ``rows`` are ever sorted in one place, however large the table is.
    ``by`` should tell rows apart: those that agree on it stay or go together.
    """
    share = min(1.0, 4 * rows / max(1, df.count()))
    place = F.xxhash64(*by)
    return df.where(F.pmod(place, F.lit(1 << 40)) < int(share * (1 << 40))).orderBy(place, *by).limit(rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the table however often they need
    it, and the loss of an executor never repeats the work behind it.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def rows_of(rows: DataFrame, key: str, chosen: DataFrame, marks: int = 1 << 20) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``chosen``, before a join that drops the rest.

    At most ``marks`` short hashes of the chosen keys reach every task, so most
    other rows stay out of the shuffle.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(marks)).alias("_mark")
    return rows.join(F.broadcast(chosen.select(mark).distinct()), mark == F.col("_mark"), "left_semi")


def in_slices(texts: Iterable[str | None], size: int = 1 << 21) -> Iterator[list[str | None]]:
    """The texts in lists of about ``size`` characters, so that work on a batch takes bounded memory.

    A longer text is a list of its own.
    """
    held, total = [], 0
    for text in texts:
        length = len(text or "")
        if held and total + length > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += length
    if held:
        yield held


def by_block(rows: DataFrame) -> DataFrame:
    """The rows dealt over all shuffle partitions by their ``block``, those of one block in a row."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "block").sortWithinPartitions("block")


def whole_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, cut so that none of the blocks is split."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(rows["block"], rows["block"].iloc[-1])) if len(rows) else 0
        if last:
            yield rows[:last]
        rest = rows[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest
