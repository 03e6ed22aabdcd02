"""Dealing rows over as many tasks as their number needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a task: few enough that a hash table or a sort over all their columns fits in memory.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows need.  They are counted, which over Parquet files reads the footers only."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys``, with more tasks for more rows, so that no task needs more memory as a table grows.

    Grouping by the keys, or a window over them, then needs no other shuffle.
    """
    return df.repartition(tasks_for(df), *keys)
