"""One spelling for each label in the text columns of the purchase rows."""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import stored
from tillroll.schema import PURCHASE_SCHEMA

TEXT_COLUMNS = [f.name for f in PURCHASE_SCHEMA if f.dataType.simpleString() == "string"]

# Replacements that are sent to every task; more are joined as the optimizer sees fit.
MOST_BROADCAST = 200_000

Conformed = namedtuple("Conformed", ["rows", "replacements"])


def learn_replacements(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """``column_name, value, replacement, n_rows`` of every value that is not its label's usual spelling.

    Values are spellings of one label when they agree in lower case, with runs of
    white space, non-breaking spaces and hyphens as one blank and none at the ends.
    The most frequent spelling is the usual one; ties go to the smallest.

    One scan counts the values of all columns, combined before the shuffle; labels
    are worked out once per distinct value.
    """
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = stacked.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    label = F.btrim(F.regexp_replace(F.lower("value"), r"[\s\u00A0-]+", " "))
    spelled = stored(counts.withColumn("label", label), "label-spellings")
    # Sorting by the negative count makes the smallest struct the most frequent and then smallest spelling.
    usual = spelled.groupBy("column_name", "label").agg(F.min(F.struct(-F.col("n_rows"), "value")).alias("usual"), F.count("*").alias("spellings"))
    several = usual.where("spellings > 1").select("column_name", "label", F.col("usual.value").alias("replacement"))
    return spelled.join(several, ["column_name", "label"]).where("value != replacement").select("column_name", "value", "replacement", "n_rows")


def conform_labels(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> Conformed:
    """The rows with one spelling per label in each column, and the replacements made.

    NULL stays NULL, other columns and the number of rows are unchanged, and
    conforming the result again changes nothing.
    """
    replacements = stored(learn_replacements(df, columns), "label-replacements")
    numbers = {r.column_name: r.n for r in replacements.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    small = sum(numbers.values()) <= MOST_BROADCAST
    rows = df
    for column in numbers:
        own = replacements.where(F.col("column_name") == column).select(F.col("value").alias("_spelling"), F.col("replacement").alias("_usual"))
        rows = rows.join(F.broadcast(own) if small else own, rows[column] == F.col("_spelling"), "left")
        rows = rows.withColumn(column, F.coalesce("_usual", column)).drop("_spelling", "_usual")
    return Conformed(rows, replacements)
