"""Approximate statistics for very large inputs.

These trade exactness of quantiles and distinct counts for bounded memory:
``percentile_approx`` keeps a mergeable quantile sketch per task and
``approx_count_distinct`` a HyperLogLog++ sketch, so every step is one
streaming pass with fixed-size partial results.  Counts, sums, means,
deviations, minima and maxima stay exact.

With ``accuracy = 10_000`` the rank error of a quantile is at most
``n / 10_000``, well inside a 1 % rank tolerance.  The distinct count uses a
relative standard deviation of 0.5 %, so a 2 % error is four deviations away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.stats import TUKEY_K, iqr_flag
from tillroll.schema import NUMERIC_COLUMNS, NumericColumn

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.005


def _approx_quantiles(c: str, probs: list[float], accuracy: int):
    return F.percentile_approx(F.col(c).cast("double"), probs, accuracy)


def approx_numeric_summary(
    df: DataFrame,
    columns: list[NumericColumn] = NUMERIC_COLUMNS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """As ``numeric_summary``, with sketched quartiles and median."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [
            F.min(c.column).alias(f"{c.short}_min"),
            _approx_quantiles(c.column, [0.25, 0.5, 0.75], accuracy).alias(f"__{c.short}_q"),
            F.max(c.column).alias(f"{c.short}_max"),
            F.avg(c.column).alias(f"{c.short}_mean"),
            F.when(F.min(c.column) == F.max(c.column), F.lit(0.0))
            .otherwise(F.stddev_pop(c.column))
            .alias(f"{c.short}_std"),
        ]
    row = df.agg(*aggs)
    out = [F.col("n")]
    for c in columns:
        q = F.col(f"__{c.short}_q")
        out += [
            F.col(f"{c.short}_min"),
            q[0].alias(f"{c.short}_q1"),
            q[1].alias(f"{c.short}_median"),
            q[2].alias(f"{c.short}_q3"),
            F.col(f"{c.short}_max"),
            F.col(f"{c.short}_mean"),
            F.col(f"{c.short}_std"),
        ]
    return row.select(*out)


def approx_total_customers(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL customer ids (0 when none)."""
    return df.agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_total_customers"))


def approx_iqr_outlier_rates(
    df: DataFrame,
    columns: list[NumericColumn] = NUMERIC_COLUMNS,
    k: float = TUKEY_K,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Share of rows outside Tukey fences built from sketched quartiles.

    The fences are one row, broadcast to the second pass that flags rows.
    """
    fences = df.agg(
        *[_approx_quantiles(c.column, [0.25, 0.75], accuracy).alias(f"__{c.column}") for c in columns]
    )
    bounds = fences.select(
        *[
            e
            for c in columns
            for e in (
                (F.col(f"__{c.column}")[0] - F.lit(k) * (F.col(f"__{c.column}")[1] - F.col(f"__{c.column}")[0]))
                .alias(f"__{c.column}_lo"),
                (F.col(f"__{c.column}")[1] + F.lit(k) * (F.col(f"__{c.column}")[1] - F.col(f"__{c.column}")[0]))
                .alias(f"__{c.column}_hi"),
            )
        ]
    )
    # ``bounds`` is a global aggregate, exactly one row: attaching it adds
    # columns to every purchase row, never rows.
    joined = df.select(*[c.column for c in columns]).crossJoin(F.broadcast(bounds))
    return joined.agg(
        *[
            F.avg(iqr_flag(F.col(c.column), F.col(f"__{c.column}_lo"), F.col(f"__{c.column}_hi")))
            .alias(f"{c.long}_outlier_rate")
            for c in columns
        ]
    )


def approx_pearson_skewness(
    df: DataFrame,
    columns: list[NumericColumn] = NUMERIC_COLUMNS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Pearson's second coefficient with exact mean and deviation and a
    sketched median; 0 on a constant column, NULL on an all-NULL one."""
    aggs = []
    for c in columns:
        x = F.col(c.column)
        skew = (
            F.when(F.min(x) == F.max(x), F.lit(0.0))
            .otherwise(
                F.lit(3.0)
                * (F.avg(x) - F.percentile_approx(x.cast("double"), 0.5, accuracy))
                / F.stddev_pop(x)
            )
        )
        aggs.append(skew.alias(f"{c.long}_skewness"))
    return df.agg(*aggs)
