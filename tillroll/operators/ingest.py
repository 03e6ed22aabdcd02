"""Strict typing of parsed drop-file rows, and the 0/1 flag view.

Casting is strict and file-grained: if any non-NULL value of a numeric
column in a file is not a plain decimal number (optional minus sign, digits,
optional fraction), the whole file is rejected and gives no rows.  Integers
written with a fraction, such as ``25.0``, are accepted and rounded half up.
Text columns stay exactly as written: nothing is trimmed, filled, corrected
or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import yes_flag
from tillroll.schema import SOURCE_HEADERS
from tillroll.sources.csv_drops import Ingested, bind_lines, file_rejections

DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

# Target type of each numeric source column.
NUMERIC_TYPES = {name: t for _, name, t in SOURCE_HEADERS if t != "string"}


def _typed(column: str, spark_type: str):
    text = F.col(column)
    if spark_type in ("int", "bigint"):
        as_decimal = text.try_cast("decimal(38,10)")
        return F.round(as_decimal, 0).try_cast(spark_type)
    return text.try_cast(spark_type)


def _cast_problem(column: str, spark_type: str):
    text = F.col(column)
    bad_text = text.isNotNull() & ~text.rlike(DECIMAL_NUMBER)
    overflow = text.isNotNull() & _typed(column, spark_type).isNull()
    return (
        F.when(bad_text, F.format_string("line %d: %s is not a number: %s", F.col("line_no"), F.lit(column), text))
        .when(overflow, F.format_string("line %d: %s out of range: %s", F.col("line_no"), F.lit(column), text))
    )


def cast_problem():
    """Why a parsed line does not cast, NULL if it does."""
    return F.coalesce(*[_cast_problem(c, t) for c, t in NUMERIC_TYPES.items()])


def _typed_columns():
    return [
        "file_name",
        "line_no",
        *[_typed(name, t).alias(name) if t != "string" else F.col(name) for _, name, t in SOURCE_HEADERS],
    ]


def normalize_sales(ingested: Ingested) -> Ingested:
    """Cast parsed rows to the typed purchase schema, rejecting whole files.

    Returns typed rows (file_name, line_no, customer_id bigint, age int, ...,
    purchase_amount and review_rating double, text columns as written) and
    every rejected file, from parsing or from casting, with a reason.
    """
    checked = ingested.rows.withColumn("problem", cast_problem())
    cast_rejected = (
        checked.where(F.col("problem").isNotNull())
        .groupBy("file_name")
        .agg(F.min_by("problem", "line_no").alias("reason"))
    )
    typed = checked.join(cast_rejected, "file_name", "left_anti").select(*_typed_columns())
    return Ingested(typed, ingested.rejected.unionByName(cast_rejected))


def load_typed(bound: DataFrame, headers: DataFrame) -> Ingested:
    """Typed rows and rejected files straight from header-bound lines.

    Same result as ``normalize_sales(csv_ingest(...))``, in one pass: parse
    and cast problems are judged together per line, so each file is decided
    by a single aggregate and a single anti-join.
    """
    checked = bound.withColumn("problem", F.coalesce(F.col("problem"), cast_problem()))
    rejected = file_rejections(checked, headers)
    typed = checked.join(rejected, "file_name", "left_anti").select(*_typed_columns())
    return Ingested(typed, rejected)


def load_typed_lines(lines: DataFrame) -> Ingested:
    """Typed rows and rejected files of raw drop-file lines."""
    bound, headers = bind_lines(lines)
    return load_typed(bound, headers)


def enrich_flags(df: DataFrame) -> DataFrame:
    """All columns plus is_subscribed, discount_flag and promo_flag (0/1).

    Each flag is 1 only when the lower-cased text is exactly ``yes``.
    """
    return df.withColumns(
        {
            "is_subscribed": yes_flag("subscription_status"),
            "discount_flag": yes_flag("discount_applied"),
            "promo_flag": yes_flag("promo_code_used"),
        }
    )


ENRICH_FLAGS_SQL = """
SELECT *,
       CASE WHEN LOWER(subscription_status) = 'yes' THEN 1 ELSE 0 END AS is_subscribed,
       CASE WHEN LOWER(discount_applied) = 'yes' THEN 1 ELSE 0 END AS discount_flag,
       CASE WHEN LOWER(promo_code_used) = 'yes' THEN 1 ELSE 0 END AS promo_flag
FROM purchases
"""
