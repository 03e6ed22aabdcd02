"""From raw documents to tokens for training, in five stages.

Each stage takes what the one before kept and writes its result as a table, so
a stage that fails or loses executors starts from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, exact_copies, quality_classifier, similarity_join, source_mixing
from tillroll.llm.common import stored
from tillroll.sources.tables import read_table


def _chosen(docs: DataFrame, verdicts: DataFrame, condition: str) -> DataFrame:
    """The rows of ``docs`` whose verdict meets the condition, columns unchanged."""
    chosen = verdicts.where(condition).select(F.col("doc_id").alias("_chosen")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects, texts without a word among them."""
    return _chosen(docs, quality_classifier.score_quality(docs, read_table(spark, data_dir, "labels")), "accepted")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts, the one with the smallest doc_id."""
    return exact_copies.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest doc_id."""
    return _chosen(docs, similarity_join.join_similar(docs), "doc_id <=> class_id")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents towards an evener mix of sources, languages and topics."""
    return _chosen(docs, source_mixing.mix_sources(docs, source_mixing.DEFAULT_TOPICS), "sampled")


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each text's token ids, as unsigned 32-bit little-endian integers, and their number."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.default_tokenizer())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources", mixed_documents),
    ("BPE encoding", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
