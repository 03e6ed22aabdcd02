"""Scan for secrets, with a random forest that sorts out false findings.

Candidates are long runs of letters, digits and the signs that keys are made
of.  The forest judges each by its length, how its characters change from one
kind to another, how much of it dictionary words cover, where the document came
from and which words stand around it.  It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, chosen_rows, stored

_KEY = r"[\p{L}\p{N}_\-+/=.]{16,}"
_NUMBERS = ["length", "digits", "changes", "spread", "covered"]
_WORDS = ["path", "before", "before2", "after"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, word_no, candidate, before2, before, after`` for every candidate.

    ``path`` is the document's source.  ``word_no`` counts words from 0; the
    words around a candidate are null at the ends of the text.
    """
    def around(words: Column) -> Column:
        places = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: (F.octet_length(F.get(words, i)) >= 16) & F.get(words, i).rlike(_KEY),
        )
        return F.transform(
            places,
            lambda i: F.struct(
                i.alias("word_no"),
                F.get(words, i).alias("word"),
                F.get(words, i - 2).alias("before2"),
                F.get(words, i - 1).alias("before"),
                F.get(words, i + 1).alias("after"),
            ),
        )

    # As an element of an array, the word list is made once and not at each use.
    split = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return (
        docs.where(F.col("text").rlike(_KEY))
        .select("doc_id", F.col("source").alias("path"), F.explode(F.flatten(F.transform(split, around))).alias("f"))
        .select("doc_id", "path", "f.*")
        .withColumn("candidate", F.explode(F.regexp_extract_all("word", F.lit(_KEY), F.lit(0))))
        .drop("word")
    )


def learn_dictionary(docs: DataFrame, max_words: int = 400) -> list[str]:
    """The most frequent words of four to eight letters in all documents."""
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}\p{N}])\p{L}{4,8}(?![\p{L}\p{N}])"), F.lit(0))).alias("w")
    )
    return [r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(max_words).collect()]


def _without(pattern: str) -> Column:
    return F.length(F.regexp_replace("candidate", pattern, ""))


def _features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    length = F.length("candidate")
    known = "(?i)" + "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) if dictionary else r"(?!)"
    changes = r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})|(?<=\p{Ll})(?=\p{Lu})"
    plain = {w: F.lower(F.regexp_replace(F.coalesce(w, F.lit("")), r"[\p{N}\"'(),;]+", "")) for w in _WORDS}
    return candidates.withColumns(
        {
            "length": length.cast("double"),
            "digits": 1 - _without(r"\p{N}") / length,
            "changes": (F.size(F.split("candidate", changes)) - 1) / length,
            "spread": F.size(F.array_distinct(F.split("candidate", ""))) / length,
            "covered": 1 - _without(known) / length,
            **{f"{w}_word": word for w, word in plain.items()},
        }
    )


def scan_secrets(docs: DataFrame, findings: DataFrame, max_findings: int = 20000, trees: int = 20) -> DataFrame:
    """Every candidate of ``docs`` with ``probability`` and ``is_secret``.

    ``findings`` has the columns of :func:`find_candidates` and ``secret``, 1
    for a true secret and 0 for a false finding.  Equal findings, with the same words
    around them, count once; at most ``max_findings``, chosen by a hash, train the
    forest.  Its dictionary holds the 400 most frequent words of all documents.

    A candidate is a secret from probability one half on.  With labels of one kind
    only, all candidates get that label.  Without any label nothing is judged, and
    both columns are null.  Documents without a candidate, null and empty texts included,
    give no rows, nor does an empty table.  Very long texts are read whole, repeated rows give
    repeated findings, and other columns are ignored.
    """
    dictionary = learn_dictionary(docs)
    distinct = ["candidate", "before2", "before", "after", "secret"]
    known = stored(findings.where("secret IN (0, 1)").dropDuplicates(distinct), "distinct-findings")
    chosen = chosen_rows(known, max_findings, *distinct)
    labelled = stored(_features(chosen, dictionary).withColumn("label", F.col("secret").cast("double")), "labelled-findings")
    candidates = _features(find_candidates(docs), dictionary)
    scored = ["doc_id", "path", "word_no", "candidate", "probability", "is_secret"]
    kinds = [r.label for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        only = F.lit(kinds[0] if kinds else None).cast("double")
        return candidates.withColumns({"probability": only, "is_secret": only > 0}).select(scored)

    hasher = FeatureHasher(inputCols=_NUMBERS + [f"{w}_word" for w in _WORDS], outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11, featureSubsetStrategy="0.2", probabilityCol="chances")
    model = forest.fit(hasher.transform(labelled).select("features", "label"))
    return (
        model.transform(hasher.transform(candidates))
        .withColumn("probability", vector_to_array("chances")[1])
        .withColumn("is_secret", F.col("probability") >= 0.5)
        .select(scored)
    )
