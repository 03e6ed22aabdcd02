"""Data-quality profiling of any DataFrame: schema, size, NULLs, duplicates.

NULL counts for every column come from a single aggregate over one scan and
are then unpivoted, rather than one scan per column.  Duplicate detection
groups on every column.  Nearly all rows differ, so they are dealt by their
values before they are grouped, a bounded number to a task.  Where repeated
rows are only counted, a digest travels in place of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.spreading import spread_by
from tillroll.operators.stats import column_statistics
from tillroll.schema import NUMERIC_COLUMNS, NumericColumn, sql_type_name

_SCHEMA_TYPE = T.StructType(
    [
        T.StructField("cid", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("notnull", T.BooleanType(), False),
    ]
)


def table_schema(df: DataFrame) -> DataFrame:
    """Columns as rows: position from 0, name, SQL type and not-null flag.

    No constraint is declared on Parquet tables, so ``notnull`` is false.
    """
    spark = df.sparkSession
    rows = [(i, f.name, sql_type_name(f.dataType), False) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, _SCHEMA_TYPE)


def dataset_overview(df: DataFrame) -> DataFrame:
    """Row count, column count and the column names joined by ``, ``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(", ".join(df.columns)).alias("column_names"),
    )


def _null_count_row(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns],
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column (empty strings are not NULL), sorted by column name."""
    row = _null_count_row(df).drop("__rows")
    return row.unpivot([], df.columns, "column_name", "null_count").orderBy("column_name")


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of rows equal on every column (NULL equals NULL) seen twice or more."""
    return (
        spread_by(df, *df.columns).groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .where(F.col("dup_count") > 1)
    )


def _digest_text(field: T.StructField) -> Column:
    """The value as text, with its length before it; ``-`` for NULL.

    Two values have one text only if grouping takes them as equal: -0.0 equals 0.0, and
    an instant is its microseconds, as clock times come twice when summer time ends.
    """
    value = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value.cast("double") + F.lit(0.0)
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, T.BinaryType):
        value = F.hex(value)
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digests(df: DataFrame) -> DataFrame:
    """``row_digest``, the SHA-256 of each row, beside its nested columns, which the digest leaves out."""
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    texts = [_digest_text(f) for f in df.schema.fields if f.name not in nested]
    return df.select(F.unhex(F.sha2(F.concat(F.lit(""), *texts), 256)).alias("row_digest"), *nested)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every repeated row with its number of copies, most repeated first."""
    return duplicate_groups(df).orderBy(F.col("dup_count").desc())


def data_quality_profile(df: DataFrame, columns: list[NumericColumn] = NUMERIC_COLUMNS) -> DataFrame:
    """One row per column: type, NULL count, table size, duplicate groups and,
    for the numeric columns, min, quartiles, max, mean and deviation."""
    meta = table_schema(df).select(F.col("cid"), F.col("name").alias("column_name"), "type")
    nulls_wide = _null_count_row(df)
    table_size = nulls_wide.select(F.col("__rows").cast("bigint").alias("row_count"))
    nulls = nulls_wide.drop("__rows").unpivot([], df.columns, "column_name", "null_count")
    dups = duplicate_groups(row_digests(df)).agg(F.count(F.lit(1)).alias("duplicate_groups"))
    numeric = [c for c in columns if c.column in df.columns]
    stats = column_statistics(df, numeric).select(
        "column_name",
        F.col("min").cast("double").alias("min"),
        "q1",
        "median",
        "q3",
        F.col("max").cast("double").alias("max"),
        "mean",
        "std",
    )
    # table_size and dups are single-row aggregates: bounded broadcasts.
    return (
        meta.join(nulls, "column_name", "left")
        .crossJoin(F.broadcast(table_size))
        .crossJoin(F.broadcast(dups))
        .join(stats, "column_name", "left")
        .select(
            "cid",
            "column_name",
            "type",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            "row_count",
            F.col("duplicate_groups").cast("bigint").alias("duplicate_groups"),
            "min",
            "q1",
            "median",
            "q3",
            "max",
            "mean",
            "std",
        )
        .orderBy("cid")
    )


# DuckDB SQL stating the same results, over a view ``purchases``; used by the tests.

_COLUMNS_SQL = """
SELECT (ordinal_position - 1)::INTEGER AS cid, column_name AS name,
       CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP' ELSE data_type END AS type,
       FALSE AS notnull
FROM information_schema.columns WHERE table_name = 'purchases'
"""

TABLE_SCHEMA_SQL = _COLUMNS_SQL + "ORDER BY cid\n"

DATASET_OVERVIEW_SQL = """
SELECT COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'purchases')::INTEGER
         AS column_count,
       (SELECT string_agg(column_name, ', ' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'purchases') AS column_names
FROM purchases
"""

NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT {counts} FROM purchases) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) ORDER BY column_name
"""

_ALL_COLUMNS = (
    "purchase_id, customer_id, age, gender, item_purchased, category, purchase_amount, location, size, "
    "color, season, review_rating, subscription_status, payment_method, shipping_type, discount_applied, "
    "promo_code_used, previous_purchases, preferred_payment_method, frequency_of_purchases, purchased_at, "
    "ingested_at"
)

NULL_COUNTS_SQL = NULL_COUNTS_SQL.format(
    counts=", ".join(f"COUNT(*) - COUNT({c}) AS {c}" for c in _ALL_COLUMNS.split(", "))
)

DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL_COLUMNS}, COUNT(*) AS dup_count
FROM purchases GROUP BY ALL HAVING COUNT(*) > 1 ORDER BY dup_count DESC
"""

DATA_QUALITY_PROFILE_SQL = f"""
WITH meta AS ({_COLUMNS_SQL}),
nulls AS ({NULL_COUNTS_SQL}),
dups AS (SELECT COUNT(*) AS duplicate_groups FROM (
  SELECT COUNT(*) AS c FROM purchases GROUP BY {_ALL_COLUMNS} HAVING COUNT(*) > 1)),
long AS (
  SELECT 'age' AS column_name, age::DOUBLE AS v FROM purchases
  UNION ALL SELECT 'purchase_amount', purchase_amount FROM purchases
  UNION ALL SELECT 'review_rating', review_rating FROM purchases
  UNION ALL SELECT 'previous_purchases', previous_purchases::DOUBLE FROM purchases
), st AS (
  SELECT column_name, MIN(v) AS min, QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.5) AS median,
         QUANTILE_CONT(v, 0.75) AS q3, MAX(v) AS max, AVG(v) AS mean,
         CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE STDDEV_POP(v) END AS std
  FROM long GROUP BY column_name
)
SELECT meta.cid, meta.name AS column_name, meta.type, nulls.null_count,
       (SELECT COUNT(*) FROM purchases) AS row_count, dups.duplicate_groups,
       st.min, st.q1, st.median, st.q3, st.max, st.mean, st.std
FROM meta JOIN nulls ON meta.name = nulls.column_name
CROSS JOIN dups
LEFT JOIN st ON meta.name = st.column_name
ORDER BY meta.cid
"""
