"""Language identification by compression.

Each language has a zstandard dictionary of raw words.  A text belongs to the
language whose dictionary compresses its words best.  Each word of a text counts
once, in lower case and without digits or signs, so that tables, shouting and
repetition don't outweigh the language.  The words are compressed in pieces, so
the dictionary helps with every part of a long text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

_LETTERS = re.compile(r"[^\W\d_]+")
_PIECE = 8192


def distinct_words(text: str) -> str:
    """The words of a text in lower case, each once, in the order of the text."""
    return " ".join(dict.fromkeys(_LETTERS.findall(text.lower())))


def learn_dictionaries(docs: DataFrame, texts_per_language: int = 400, chars_per_text: int = 1000) -> dict[str, bytes]:
    """Raw dictionary of each language, from the rows of ``docs`` with a language and a text.

    The dictionaries are fitted on a bounded sample: passages of
    ``chars_per_text`` characters from ``texts_per_language`` texts, chosen by
    a hash of doc_id.  Without such rows the result is empty.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # The cut on the hash leaves a few times the texts that are wanted, so that
    # no task ranks all texts of a common language.  The counts have one row per
    # language and are broadcast, so the cut comes before anything is shuffled.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = (
        labelled.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(draw * F.col("texts") < 4 * texts_per_language)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language).select("doc_id").collect()
    )
    ids = [row[0] for row in chosen]
    # A passage from inside the text: openings are often the same boilerplate.
    start = F.greatest(F.lit(1), F.floor(F.length("text") / 2 - chars_per_text / 2)).cast("int")
    passages = labelled.where(F.col("doc_id").isin(ids)).select(
        "lang", "doc_id", F.col("text").substr(start, F.lit(chars_per_text)).alias("passage")
    )
    learned: dict[str, list[str]] = {}
    for row in sorted(passages.collect(), key=lambda r: (r.lang, str(r.doc_id), r.passage)):
        learned.setdefault(row.lang, []).append(row.passage)
    return {lang: " ".join(map(distinct_words, found)).encode() for lang, found in learned.items()}


class CompressionClassifier:
    """Chooses the dictionary that compresses a text best."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=level, dict_data=held, write_content_size=False, write_dict_id=False
            )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and margin: the share by which the next best dictionary does worse."""
        if not self.compressors or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        data = distinct_words(text).encode()
        pieces = [data[i : i + _PIECE] for i in range(0, len(data), _PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self.compressors.items())
        (best, lang), (following, _) = sizes[0], sizes[1] if len(sizes) > 1 else (2 * sizes[0][0], "")
        return lang, 1 - best / following


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the margin between the two best languages, from 0 to 1; a
    margin below ``min_margin`` is too narrow and ``accepted`` is false.  Ties
    go to the first language in alphabetical order.  A text that is null or
    has no letter is ``und``, with score 0, and not accepted.  Only the text is
    looked at, whole.  Repeated rows get equal results, and an empty table gives no rows.  Columns with these three names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(known.value)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "score"])

    return (
        docs.withColumn("_found", predict("text"))
        .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")})
        .withColumn("accepted", (F.col("lang_pred") != "und") & (F.col("score") >= min_margin))
        .drop("_found")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    dictionaries = learn_dictionaries(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), dictionaries).drop("text")
