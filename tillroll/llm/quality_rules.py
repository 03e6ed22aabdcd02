"""Quality rules whose cutoffs carry a bound on how many good documents they reject.

Each document gets a few counts, worked out inside its own row.  The rules have a
common scale of levels, from lax to strict: at each level, every rule has a cutoff.
Labelled good documents test the levels of each language in this order.  An exact
binomial test asks whether all rules together reject at most ``max_loss`` of them,
and the first level that fails the test ends it.  The last one that passed is used.
Tests in a fixed order need no correction for their number; only the number of
languages is corrected for.  A language with too few labelled documents gets no
level, so nothing is rejected there without evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, stored
from tillroll.sources.tables import read_table

# Rule: measure of a document, and its cutoff at each level; a document fails above a cutoff.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", [1.2, 0.8, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02]),
    "repeat_share": ("n_repeat_words / n_words", [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "dup_lines_per_word": ("n_dup_lines / n_words", [0.1, 0.08, 0.05, 0.035, 0.02, 0.01, 0.005, 0.002]),
    "capitals_share": ("n_capitals / word_chars", [0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15]),
}
LEVELS = 8

# Words covered by a window of three words that occurs twice or more.  Windows
# are sorted by hash, so equal ones are neighbours; `w` and `s` name the word
# list and the sorted windows, so each is computed once per document.
_REPEAT_WORDS = """
    CASE WHEN size(words) < 4 THEN 0L ELSE
    transform(array(words), w ->
      transform(array(sort_array(transform(sequence(0, size(w) - 3),
                      i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) AS h, i AS i)))), s ->
        CAST(size(array_distinct(flatten(transform(
          filter(s, (x, j) -> x.h = get(s, j - 1).h OR x.h = get(s, j + 1).h),
          x -> array(x.i, x.i + 1, x.i + 2))))) AS BIGINT))[0])[0] END
"""


def _letters_left(pattern: str):
    return F.length(F.regexp_replace("body", pattern, "")).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts of every document; a null text has no words."""
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(WORD))
    return (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("body"))
        .withColumn("words", F.regexp_extract_all("body", F.lit(WORD), F.lit(0)))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            "lang",
            F.xxhash64("body").alias("text_hash"),
            F.size("words").cast("long").alias("n_words"),
            _letters_left(r"[\x20\x09-\x0D]+").alias("word_chars"),
            _letters_left(r"[^#*$%&|<>]+").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_REPEAT_WORDS).alias("n_repeat_words"),
            _letters_left(r"[^\p{Lu}]+").alias("n_capitals"),
        )
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    )


def _at_most(k: str, n: str, p: float) -> str:
    """SQL for P(X <= k) of a binomial(n, p), summed from log terms so that nothing overflows."""
    odds = p / (1 - p)
    return f"""
        exp({n} * ln(1 - {p}D)) + IF({k} = 0, 0D, aggregate(sequence(1L, greatest({k}, 1L)),
          struct({n} * ln(1 - {p}D) AS term, 0D AS total),
          (a, i) -> struct(a.term + ln(({n} - i + 1) / i * {odds}D) AS term,
                           a.total + exp(a.term + ln(({n} - i + 1) / i * {odds}D)) AS total),
          a -> a.total))"""


def _fails_from():
    """The first level, from 1, at which a document fails a rule; one more than there are levels if it fails none."""
    passed = [
        F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + F.when(F.expr(f"IF(n_words = 0, 0, {value})") <= cut, 1).otherwise(0))
        for value, cuts in RULES.values()
    ]
    return F.least(*passed) + 1


def safe_levels(measured: DataFrame, labels: DataFrame, max_loss: float, error: float) -> DataFrame:
    """``stratum, level``: the strictest level that each language may use, 0 if it may use none.

    ``max_loss`` bounds the share of good documents that all rules together
    reject in a stratum.  ``error`` is the chance that any stratum breaks its
    bound.  Copies of a text are no independent evidence and count once.
    """
    good = (
        measured.where("NOT base_failed")
        .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
        .select("stratum", "text_hash", "fails_from").distinct()
    )
    lost = [F.count_if(F.col("fails_from") <= level).alias(f"lost_{level}") for level in range(1, LEVELS + 1)]
    counted = stored(good.groupBy("stratum").agg(F.count("*").alias("n"), *lost), "level-tests")
    allowed = error / max(1, counted.count())
    safe = F.array(*[F.expr(f"lost_{v} < {max_loss} * n AND {_at_most(f'lost_{v}', 'n', max_loss)} <= {allowed!r}D") for v in range(1, LEVELS + 1)])
    first_unsafe = F.array_position(safe, F.lit(False))
    return counted.select("stratum", F.when(first_unsafe == 0, LEVELS).otherwise(first_unsafe - 1).cast("int").alias("level"))


def apply_rules(docs: DataFrame, labels: DataFrame, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """The counts of every document, whether it fails the base rules, and whether it is kept.

    Base rules: under 50 words, or over half of the words in repeated
    three-word windows.  ``fails_from`` is the level from which the other rules
    reject a document, and ``level`` the one that its language uses.

    A null text has no words, and a null language is a stratum of its own.  Very
    long texts are read whole.  Repeated rows are judged one by one; columns other than
    ``doc_id``, ``text`` and ``lang`` are ignored, and an empty table gives no rows.
    """
    stratum = F.coalesce(F.concat(F.lit("lang "), F.col("lang")), F.lit(""))
    measured = stored(measure(docs).withColumns({"stratum": stratum, "fails_from": _fails_from()}), "quality-counts")
    # One row per language.
    levels = F.broadcast(safe_levels(measured, labels, max_loss, error))
    return (
        measured.join(levels, "stratum", "left")
        .withColumn("level", F.coalesce("level", F.lit(0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("fails_from") > F.col("level")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_capitals", "fails_from", "level",
        )
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with levels tested on the labelled ones."""
    return apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
