"""Sort orders and shares used by the ranked breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def ranked_desc(measure: str, keys: list[str]) -> list[Column]:
    """Measure descending with NULL last, ties by the keys ascending, NULL last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def share_of_total(measure: str) -> Column:
    """``measure * 100 / total of measure`` over all rows of a grouped result.

    Meant for grouped results (one row per group), where an unpartitioned
    window holds only as many rows as there are groups.  A zero or NULL total
    gives NULL.
    """
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return F.try_divide(F.col(measure).cast("double") * F.lit(100.0), total)
