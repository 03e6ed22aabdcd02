"""Summary statistics, exact quartiles, skewness and outlier tests.

Exact quartiles without a single-task merge
-------------------------------------------
Spark's ``percentile`` aggregate merges every distinct value into one task's
memory.  Here the numeric columns are instead folded in one scan into a
*value-count table*: one row per (column, distinct value) with its number of
rows, built with partial aggregation before the shuffle.  Its size is bounded
by the number of distinct values (ages, ratings, prices in cents), not by the
number of purchase rows.  The distinct values are then cut into ranges, each
range gets its offset (the rows in lower ranges) from a small table, and a
running count inside every range, each in its own task, gives every value
its exact rank range.  Each quantile picks the value or the two values
around rank ``p * (n - 1)`` and interpolates linearly between them.

Means, population deviations and outlier counts come from the same table, so
the statistics cost one scan of the purchase rows.  Per-row flags need the
rows again: they join the statistics, which are one row by construction and
therefore safe to broadcast to every task.

A column whose non-NULL values are all equal has deviation 0 and skewness 0
by definition, even if floating-point sums leave a tiny non-zero residue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import stored
from tillroll.schema import NUMERIC_COLUMNS, NumericColumn

QUARTILES = (0.25, 0.5, 0.75)
TUKEY_K = 1.5
Z_THRESHOLD = 3.0


def value_counts(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """One row per (column_name, value) with its row count; NULL is a value.

    The columns are stacked inside the scan stage and combined map-side, so
    the shuffle carries distinct values only.
    """
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c.column).alias("column_name"),
                        F.col(c.column).cast("double").alias("v"),
                    )
                    for c in columns
                ]
            )
        )
    )
    return stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))


def _interpolated(lo: Column, hi: Column, position: Column) -> Column:
    return lo + (hi - lo) * (position - F.floor(position))


def _buckets_per_column(df: DataFrame, columns: list[NumericColumn]) -> int:
    """Range buckets per column: a few tasks per core across all columns."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, (4 * cores) // max(1, len(columns)))


def value_ranks(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Each distinct value with ``cum``: the non-NULL rows at or below it.

    The distinct values of every column are cut into ``n_buckets`` ranges at
    approximate quantiles of the values themselves, so the ranges hold about
    equally many distinct values.  A bucket's offset (the rows in lower
    buckets) comes from a table of at most columns x buckets rows, and the
    running count inside each (column, bucket) range runs in its own task.
    The cut points only spread the work; every rank is exact.
    """
    nn = F.when(F.col("v").isNotNull(), F.col("cnt")).otherwise(F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)] or [0.5]
    cuts = counts.where(F.col("v").isNotNull()).groupBy("column_name").agg(
        F.percentile_approx("v", probs, 10_000).alias("cuts")
    )
    # One row per column: a bounded broadcast.
    bucketed = counts.join(F.broadcast(cuts), "column_name", "left").select(
        "column_name",
        "v",
        "cnt",
        F.when(F.col("v").isNull(), F.lit(-1))
        .otherwise(F.size(F.filter("cuts", lambda c: c <= F.col("v"))))
        .alias("bucket"),
    )
    totals = bucketed.groupBy("column_name", "bucket").agg(F.sum(nn).alias("in_bucket"))
    below = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "column_name", "bucket", F.coalesce(F.sum("in_bucket").over(below), F.lit(0)).alias("offset")
    )
    running = (
        Window.partitionBy("column_name", "bucket")
        .orderBy("v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # At most columns x buckets offsets: a bounded broadcast.
    return bucketed.join(F.broadcast(offsets), ["column_name", "bucket"]).select(
        "column_name", "v", "cnt", (F.col("offset") + F.sum(nn).over(running)).alias("cum")
    )


def column_statistics(
    df: DataFrame,
    columns: list[NumericColumn] = NUMERIC_COLUMNS,
    k: float = TUKEY_K,
    z: float = Z_THRESHOLD,
    n_buckets: int | None = None,
) -> DataFrame:
    """Long statistics table: one row per numeric column.

    Columns: column_name, rows (all rows), n (non-NULL), min, q1, median, q3,
    max, mean, std (population), constant, iqr, lower_fence, upper_fence,
    iqr_outliers, z_outliers.  Quantiles are exact and interpolated.
    """
    # Written once: every statistic below reads this small table, not the rows.
    counts = stored(value_counts(df, columns), "value-counts")
    nn = F.when(F.col("v").isNotNull(), F.col("cnt")).otherwise(F.lit(0))
    moments = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(nn).alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.try_divide(F.sum(F.col("v") * F.col("cnt")), F.sum(nn)).alias("mean"),
    )
    # moments holds one row per column, so joining it back is a tiny broadcast.
    spread = (
        counts.join(F.broadcast(moments.select("column_name", "mean", "n")), "column_name")
        .groupBy("column_name")
        .agg(
            F.try_divide(
                F.sum(F.when(F.col("v").isNotNull(), F.col("cnt") * (F.col("v") - F.col("mean")) ** 2)),
                F.max("n"),
            ).alias("variance")
        )
    )
    ranks = value_ranks(counts, n_buckets or _buckets_per_column(df, columns)).join(
        F.broadcast(moments.select("column_name", "n")), "column_name"
    )
    picks = []
    for name, p in zip(("q1", "median", "q3"), QUARTILES):
        pos = F.lit(p) * (F.col("n") - 1)
        picks.append(F.min(F.when(F.col("cum") > F.floor(pos), F.col("v"))).alias(f"{name}_lo"))
        picks.append(F.min(F.when(F.col("cum") > F.ceil(pos), F.col("v"))).alias(f"{name}_hi"))
    quantiles = ranks.groupBy("column_name").agg(*picks)

    per_column = moments.join(spread, "column_name").join(quantiles, "column_name", "left")
    quart = {}
    for name, p in zip(("q1", "median", "q3"), QUARTILES):
        pos = F.lit(p) * (F.col("n") - 1)
        quart[name] = _interpolated(F.col(f"{name}_lo"), F.col(f"{name}_hi"), pos).alias(name)
    constant = (F.col("min") == F.col("max")).alias("constant")
    stats = per_column.select(
        "column_name",
        "rows",
        F.col("n").cast("bigint").alias("n"),
        "min",
        quart["q1"],
        quart["median"],
        quart["q3"],
        "max",
        "mean",
        F.when(F.col("min") == F.col("max"), F.lit(0.0))
        .otherwise(F.sqrt("variance"))
        .alias("std"),
        constant,
    )
    stats = stats.withColumns(
        {
            "iqr": F.col("q3") - F.col("q1"),
            "lower_fence": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
            "upper_fence": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")),
        }
    )
    # Outlier counts from the value-count table: the statistics hold one row
    # per column, so the join is a broadcast of at most four rows.
    flagged = counts.join(F.broadcast(stats), "column_name").select(
        "column_name",
        (iqr_flag(F.col("v"), F.col("lower_fence"), F.col("upper_fence")) * F.col("cnt")).alias("iqr_n"),
        (
            F.coalesce(z_flag(F.col("v"), F.col("mean"), F.col("std"), F.col("constant"), z), F.lit(0))
            * F.col("cnt")
        ).alias("z_n"),
    )
    outliers = flagged.groupBy("column_name").agg(
        F.sum("iqr_n").cast("bigint").alias("iqr_outliers"),
        F.sum("z_n").cast("bigint").alias("z_outliers"),
    )
    return stats.join(outliers, "column_name", "left")


def iqr_flag(value: Column, lower: Column, upper: Column) -> Column:
    """1 strictly outside the fences, else 0; NULL values and fences give 0."""
    return F.when((value < lower) | (value > upper), F.lit(1)).otherwise(F.lit(0))


def z_flag(value: Column, mean: Column, std: Column, constant: Column, z: float = Z_THRESHOLD) -> Column:
    """NULL for a NULL value, 0 on a constant column, else 1 when |z| > z."""
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(constant, F.lit(0))
        .when(F.abs(value - mean) / std > F.lit(z), F.lit(1))
        .otherwise(F.lit(0))
    )


def skewness_expr(mean: Column, median: Column, std: Column, constant: Column) -> Column:
    """Pearson's second coefficient ``3 * (mean - median) / std``."""
    return F.when(constant, F.lit(0.0)).otherwise(F.lit(3.0) * (mean - median) / std)


def _pick(c: NumericColumn, expr: Column) -> Column:
    return F.when(F.col("column_name") == F.lit(c.column), expr)


def stats_row(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """The statistics of every column side by side in one row.

    Field names are ``<column>__<statistic>``; used to flag rows.
    """
    stats = column_statistics(df, columns)
    fields = {}
    for c in columns:
        for s in ("mean", "std", "lower_fence", "upper_fence"):
            fields[f"{c.column}__{s}"] = _pick(c, F.col(s))
        fields[f"{c.column}__constant"] = _pick(c, F.col("constant").cast("int"))
    # A global aggregate returns exactly one row, also for empty input.
    row = stats.agg(*[F.max(expr).alias(name) for name, expr in fields.items()])
    return row.select(
        *[
            F.col(n).cast("boolean").alias(n) if n.endswith("__constant") else F.col(n)
            for n in fields
        ]
    )


def numeric_summary(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """n, then min, q1, median, q3, max, mean and std of every numeric column.

    ``n`` counts all rows; min and max keep the column's type; the rest skip
    NULLs and are NULL when a column has no value.
    """
    stats = column_statistics(df, columns)
    types = dict(df.dtypes)
    aggs = [F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("n")]
    for c in columns:
        for s in ("min", "q1", "median", "q3", "max", "mean", "std"):
            expr = F.max(_pick(c, F.col(s)))
            if s in ("min", "max"):
                expr = expr.cast(types[c.column])
            aggs.append(expr.alias(f"{c.short}_{s}"))
    return stats.agg(*aggs)


def iqr_bounds(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """First and third quartiles and their spread for every numeric column."""
    stats = column_statistics(df, columns)
    aggs = []
    for c in columns:
        for s in ("q1", "q3", "iqr"):
            aggs.append(F.max(_pick(c, F.col(s))).alias(f"{c.short}_{s}"))
    return stats.agg(*aggs)


def skewness_row(stats: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """One-row skewness table from a statistics table."""
    skew = skewness_expr(F.col("mean"), F.col("median"), F.col("std"), F.col("constant"))
    return stats.agg(*[F.max(_pick(c, skew)).alias(f"{c.long}_skewness") for c in columns])


def outlier_rate_row(stats: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """One-row IQR outlier-rate table from a statistics table."""
    rate = F.try_divide(F.col("iqr_outliers").cast("double"), F.col("rows"))
    return stats.agg(*[F.max(_pick(c, rate)).alias(f"{c.long}_outlier_rate") for c in columns])


def pearson_skewness(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson's second skewness coefficient of every numeric column."""
    return skewness_row(column_statistics(df, columns), columns)


def iqr_outlier_rates(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Share of all rows outside the Tukey fences, per numeric column.

    Rows with a NULL value count in the denominator only; NULL on empty input.
    """
    return outlier_rate_row(column_statistics(df, columns), columns)


def _every_column(df: DataFrame, columns: list[NumericColumn]) -> DataFrame:
    """The statistics of all columns, in order; columns without a row to describe have NULLs."""
    names = df.sparkSession.createDataFrame([(c.column, i) for i, c in enumerate(columns)], "column_name string, _order int")
    return names.join(column_statistics(df, columns), "column_name", "left")


def statistical_summary(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: IQR outlier rate beside Pearson skewness."""
    stats = _every_column(df, columns)
    return stats.select(
        "column_name",
        F.try_divide(F.col("iqr_outliers").cast("double"), F.col("rows")).alias("outlier_rate"),
        skewness_expr(F.col("mean"), F.col("median"), F.col("std"), F.col("constant")).alias("skewness"),
        "_order",
    ).orderBy("_order").drop("_order")


def outlier_report(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: quartiles, fences, mean, deviation, both outlier
    counts, the IQR outlier rate and the skewness."""
    stats = _every_column(df, columns)
    return stats.select(
        "column_name",
        "q1",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "mean",
        "std",
        F.coalesce("iqr_outliers", F.lit(0)).cast("bigint").alias("iqr_outliers"),
        F.coalesce("z_outliers", F.lit(0)).cast("bigint").alias("z_outliers"),
        F.try_divide(F.col("iqr_outliers").cast("double"), F.col("rows")).alias("outlier_rate"),
        skewness_expr(F.col("mean"), F.col("median"), F.col("std"), F.col("constant")).alias("skewness"),
        "_order",
    ).orderBy("_order").drop("_order")


def with_outlier_flags(
    df: DataFrame,
    columns: list[NumericColumn] = NUMERIC_COLUMNS,
    iqr: bool = True,
    zscore: bool = True,
) -> DataFrame:
    """All input columns plus IQR flags ``<flag>_outlier`` and z flags
    ``<flag>_z_outlier``, with statistics over the whole input.

    The one-row statistics are broadcast, so every task flags its own rows
    without a shuffle of the purchase rows.
    """
    row = stats_row(df, columns)
    # ``row`` is a global aggregate, exactly one row: attaching it to every
    # purchase row adds columns, never rows.
    joined = df.crossJoin(F.broadcast(row))
    flags = []
    if iqr:
        for c in columns:
            flags.append(
                iqr_flag(F.col(c.column), F.col(f"{c.column}__lower_fence"), F.col(f"{c.column}__upper_fence"))
                .alias(f"{c.flag}_outlier")
            )
    if zscore:
        for c in columns:
            flags.append(
                z_flag(
                    F.col(c.column),
                    F.col(f"{c.column}__mean"),
                    F.col(f"{c.column}__std"),
                    F.col(f"{c.column}__constant"),
                ).alias(f"{c.flag}_z_outlier")
            )
    return joined.select(*[F.col(n) for n in df.columns], *flags)


def iqr_outlier_flags(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Per row: purchase_id, customer_id and four 0/1 Tukey-fence flags."""
    flagged = with_outlier_flags(df.select("purchase_id", "customer_id", *[c.column for c in columns]), columns, zscore=False)
    return flagged.select("purchase_id", "customer_id", *[f"{c.flag}_outlier" for c in columns])


def zscore_outlier_flags(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Per row: purchase_id, customer_id and four z-score flags (NULL value, NULL flag)."""
    flagged = with_outlier_flags(df.select("purchase_id", "customer_id", *[c.column for c in columns]), columns, iqr=False)
    return flagged.select("purchase_id", "customer_id", *[f"{c.flag}_z_outlier" for c in columns])


def flagged_outliers(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """Rows that either test flags in any numeric column, with all eight flags."""
    flagged = with_outlier_flags(df, columns)
    names = [f"{c.flag}_outlier" for c in columns] + [f"{c.flag}_z_outlier" for c in columns]
    any_flag = None
    for n in names:
        cond = F.col(n) == 1
        any_flag = cond if any_flag is None else (any_flag | cond)
    return flagged.where(any_flag)


# DuckDB SQL stating the same results, over a view ``purchases``; used by the tests.

def _numeric_summary_sql() -> str:
    parts = ["COUNT(*) AS n"]
    for c in NUMERIC_COLUMNS:
        x, s = c.column, c.short
        parts += [
            f"MIN({x}) AS {s}_min",
            f"QUANTILE_CONT({x}, 0.25) AS {s}_q1",
            f"QUANTILE_CONT({x}, 0.5) AS {s}_median",
            f"QUANTILE_CONT({x}, 0.75) AS {s}_q3",
            f"MAX({x}) AS {s}_max",
            f"AVG({x}) AS {s}_mean",
            f"CASE WHEN MIN({x}) = MAX({x}) THEN 0.0 ELSE STDDEV_POP({x}) END AS {s}_std",
        ]
    return "SELECT " + ",\n       ".join(parts) + "\nFROM purchases"


NUMERIC_SUMMARY_SQL = _numeric_summary_sql()


def _iqr_bounds_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        x, s = c.column, c.short
        parts += [
            f"QUANTILE_CONT({x}, 0.25)::DOUBLE AS {s}_q1",
            f"QUANTILE_CONT({x}, 0.75)::DOUBLE AS {s}_q3",
            f"(QUANTILE_CONT({x}, 0.75) - QUANTILE_CONT({x}, 0.25))::DOUBLE AS {s}_iqr",
        ]
    return "SELECT " + ",\n       ".join(parts) + "\nFROM purchases"


IQR_BOUNDS_SQL = _iqr_bounds_sql()

# Long statistics, one row per column: the base of the SQL below.
_LONG_STATS_SQL = """
WITH long AS (
  SELECT 'age' AS column_name, age::DOUBLE AS v FROM purchases
  UNION ALL SELECT 'purchase_amount', purchase_amount FROM purchases
  UNION ALL SELECT 'review_rating', review_rating FROM purchases
  UNION ALL SELECT 'previous_purchases', previous_purchases::DOUBLE FROM purchases
), s AS (
  SELECT column_name, COUNT(*) AS rows, MIN(v) AS mn, MAX(v) AS mx, AVG(v) AS mean,
         CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE STDDEV_POP(v) END AS std,
         QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.5) AS median, QUANTILE_CONT(v, 0.75) AS q3
  FROM long GROUP BY column_name
), f AS (
  SELECT long.column_name,
         SUM(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END) AS iqr_outliers,
         SUM(CASE WHEN v IS NULL OR mn = mx THEN 0 WHEN ABS(v - mean) / std > 3 THEN 1 ELSE 0 END) AS z_outliers
  FROM long JOIN s ON long.column_name = s.column_name GROUP BY long.column_name
), st AS (
  SELECT s.*, f.iqr_outliers, f.z_outliers,
         CASE WHEN mn = mx THEN 0.0 ELSE 3 * (mean - median) / std END AS skewness,
         CASE WHEN s.column_name = 'age' THEN 1 WHEN s.column_name = 'purchase_amount' THEN 2
              WHEN s.column_name = 'review_rating' THEN 3 ELSE 4 END AS ord
  FROM s JOIN f ON s.column_name = f.column_name
)
"""

PEARSON_SKEWNESS_SQL = _LONG_STATS_SQL + """
SELECT MAX(CASE WHEN column_name = 'age' THEN skewness END) AS age_skewness,
       MAX(CASE WHEN column_name = 'purchase_amount' THEN skewness END) AS amount_skewness,
       MAX(CASE WHEN column_name = 'review_rating' THEN skewness END) AS rating_skewness,
       MAX(CASE WHEN column_name = 'previous_purchases' THEN skewness END) AS previous_purchases_skewness
FROM st
"""

IQR_OUTLIER_RATES_SQL = _LONG_STATS_SQL + """
SELECT MAX(CASE WHEN column_name = 'age' THEN iqr_outliers / rows END)::DOUBLE AS age_outlier_rate,
       MAX(CASE WHEN column_name = 'purchase_amount' THEN iqr_outliers / rows END)::DOUBLE AS amount_outlier_rate,
       MAX(CASE WHEN column_name = 'review_rating' THEN iqr_outliers / rows END)::DOUBLE AS rating_outlier_rate,
       MAX(CASE WHEN column_name = 'previous_purchases' THEN iqr_outliers / rows END)::DOUBLE
         AS previous_purchases_outlier_rate
FROM st
"""

STATISTICAL_SUMMARY_SQL = _LONG_STATS_SQL + """
SELECT column_name, (iqr_outliers / rows)::DOUBLE AS outlier_rate, skewness FROM st ORDER BY ord
"""

OUTLIER_REPORT_SQL = _LONG_STATS_SQL + """
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, mean, std,
       iqr_outliers::BIGINT AS iqr_outliers, z_outliers::BIGINT AS z_outliers,
       (iqr_outliers / rows)::DOUBLE AS outlier_rate, skewness
FROM st ORDER BY ord
"""

_FLAG_STATS_SQL = """
WITH s AS (
  SELECT QUANTILE_CONT(age, 0.25) AS a1, QUANTILE_CONT(age, 0.75) AS a3,
         AVG(age) AS am, STDDEV_POP(age) AS asd, MIN(age) = MAX(age) AS ac,
         QUANTILE_CONT(purchase_amount, 0.25) AS m1, QUANTILE_CONT(purchase_amount, 0.75) AS m3,
         AVG(purchase_amount) AS mm, STDDEV_POP(purchase_amount) AS msd,
         MIN(purchase_amount) = MAX(purchase_amount) AS mc,
         QUANTILE_CONT(review_rating, 0.25) AS r1, QUANTILE_CONT(review_rating, 0.75) AS r3,
         AVG(review_rating) AS rm, STDDEV_POP(review_rating) AS rsd,
         MIN(review_rating) = MAX(review_rating) AS rc,
         QUANTILE_CONT(previous_purchases, 0.25) AS p1, QUANTILE_CONT(previous_purchases, 0.75) AS p3,
         AVG(previous_purchases) AS pm, STDDEV_POP(previous_purchases) AS psd,
         MIN(previous_purchases) = MAX(previous_purchases) AS pc
  FROM purchases
), flagged AS (
  SELECT p.*,
    CASE WHEN age < a1 - 1.5 * (a3 - a1) OR age > a3 + 1.5 * (a3 - a1) THEN 1 ELSE 0 END AS age_outlier,
    CASE WHEN purchase_amount < m1 - 1.5 * (m3 - m1) OR purchase_amount > m3 + 1.5 * (m3 - m1)
         THEN 1 ELSE 0 END AS amount_outlier,
    CASE WHEN review_rating < r1 - 1.5 * (r3 - r1) OR review_rating > r3 + 1.5 * (r3 - r1)
         THEN 1 ELSE 0 END AS rating_outlier,
    CASE WHEN previous_purchases < p1 - 1.5 * (p3 - p1) OR previous_purchases > p3 + 1.5 * (p3 - p1)
         THEN 1 ELSE 0 END AS prev_purchases_outlier,
    CASE WHEN age IS NULL THEN NULL WHEN ac THEN 0 WHEN ABS(age - am) / asd > 3 THEN 1 ELSE 0 END
      AS age_z_outlier,
    CASE WHEN purchase_amount IS NULL THEN NULL WHEN mc THEN 0
         WHEN ABS(purchase_amount - mm) / msd > 3 THEN 1 ELSE 0 END AS amount_z_outlier,
    CASE WHEN review_rating IS NULL THEN NULL WHEN rc THEN 0
         WHEN ABS(review_rating - rm) / rsd > 3 THEN 1 ELSE 0 END AS rating_z_outlier,
    CASE WHEN previous_purchases IS NULL THEN NULL WHEN pc THEN 0
         WHEN ABS(previous_purchases - pm) / psd > 3 THEN 1 ELSE 0 END AS prev_purchases_z_outlier
  FROM purchases p, s
)
"""

IQR_OUTLIER_FLAGS_SQL = _FLAG_STATS_SQL + """
SELECT purchase_id, customer_id, age_outlier, amount_outlier, rating_outlier, prev_purchases_outlier
FROM flagged
"""

ZSCORE_OUTLIER_FLAGS_SQL = _FLAG_STATS_SQL + """
SELECT purchase_id, customer_id, age_z_outlier, amount_z_outlier, rating_z_outlier, prev_purchases_z_outlier
FROM flagged
"""

FLAGGED_OUTLIERS_SQL = _FLAG_STATS_SQL + """
SELECT * FROM flagged
WHERE age_outlier = 1 OR amount_outlier = 1 OR rating_outlier = 1 OR prev_purchases_outlier = 1
   OR age_z_outlier = 1 OR amount_z_outlier = 1 OR rating_z_outlier = 1 OR prev_purchases_z_outlier = 1
"""
