"""A quality classifier trained by co-training.

Two classifiers look at different views of a document: one at its text, one at
the page data that came with it (source, language, length).  In each round, both score
all unlabelled documents, and each passes some of those it is sure of to the other
to learn from.  Labelled documents that neither has seen then calibrate both and weigh
them against each other.  The combined classifier scores every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import chosen_rows, stored
from tillroll.sources.tables import read_table

_SOURCES, _LANGS, _LENGTHS = 32, 8, 12


def text_view(text: str | None) -> np.ndarray:
    """Share of each ASCII character, capitals, other scripts, distinct words; word length; whether there is text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words = (text or "").split()
    if not words:
        return np.zeros(133, np.float32)
    counts = np.bincount(data, minlength=256) / len(data)
    extra = [counts[65:91].sum(), counts[128:].sum(), len(set(words)) / len(words), len(data) / len(words) / 20, 1.0]
    # Roots bring out rare signs, which tell more than common letters.
    return np.sqrt(np.append(counts[:128], extra)).astype(np.float32)


def page_view(source: str | None, lang: str | None, length: int) -> np.ndarray:
    """Source and language by hash, and the size of the page by powers of four."""
    view = np.zeros(_SOURCES + _LANGS + _LENGTHS, np.float32)
    view[zlib.crc32((source or "").encode()) % _SOURCES] = 1
    view[_SOURCES + zlib.crc32((lang or "").encode()) % _LANGS] = 1
    view[_SOURCES + _LANGS + min(_LENGTHS - 1, length.bit_length() // 2)] = 1
    return view


class Logistic:
    """Logistic regression with a ridge penalty, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        z = self._scaled(x)
        self.w = np.zeros(z.shape[1])
        penalty = np.full(len(self.w), ridge)
        penalty[-1] = 1e-3
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ self.w, -30, 30)))
            step = np.linalg.solve((z.T * (p * (1 - p))) @ z + np.diag(penalty), z.T @ (y - p) - penalty * self.w)
            self.w += step
            if np.abs(step).max() < 1e-4:
                break

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._scaled(x) @ self.w, -30, 30)


class CoTrained:
    """Two classifiers, trained on each other's sure labels, and their calibrated combination.

    ``sure(models, counts, number)`` gives, for each of the models and each label, views
    and keys of documents that the model is sure bear this label.  Those whose key is in
    ``labelled`` are left out, as their labels are known.
    """

    def __init__(self, views: list[np.ndarray], y: np.ndarray, labelled: set[int], sure: Callable, rounds: int, per_round: int, max_loss: float):
        held = np.arange(len(y)) % 4 == 0
        seen = [[v[~held]] for v in views], [[y[~held]] for _ in views]
        taken = [set(labelled), set(labelled)]
        for number in range(rounds):
            self.models = [Logistic(np.concatenate(x), np.concatenate(t)) for x, t in zip(*seen, strict=True)]
            # Pseudo-labels come in the proportion of the true ones.
            counts = [max(1, int(share * per_round)) for share in (1 - y.mean(), y.mean())]
            for teacher, label, found, keys in sure(self.models, counts, number):
                pupil = 1 - teacher
                new = np.array([k not in taken[pupil] for k in keys], bool)
                taken[pupil].update(keys)
                seen[0][pupil].append(found[pupil][new])
                seen[1][pupil].append(np.full(new.sum(), float(label)))
        self.models = [Logistic(np.concatenate(x), np.concatenate(t)) for x, t in zip(*seen, strict=True)]
        self.combined = Logistic(self._logits([v[held] for v in views]), y[held])
        good = self.score([v[held] for v in views])[y[held] == 1]
        self.cutoff = min(0.5, float(np.quantile(good, max_loss)))

    def _logits(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([m.logit(v) for m, v in zip(self.models, views, strict=True)])

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.combined.logit(self._logits(views))))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, text_view, page_view`` of every document."""

    @F.pandas_udf("text_view array<float>, page_view array<float>")
    def views(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, source, lang in batches:
            yield pd.DataFrame(
                {
                    "text_view": [text_view(t) for t in text],
                    "page_view": [page_view(s, g, len(t or "")) for t, s, g in zip(text, source, lang, strict=True)],
                }
            )

    return docs.select("doc_id", views("text", "source", "lang").alias("v")).select("doc_id", "v.*")


def _stacked(rows: pd.DataFrame) -> list[np.ndarray]:
    widths = {"text_view": 133, "page_view": _SOURCES + _LANGS + _LENGTHS}
    return [np.array(rows[c].tolist(), float).reshape(len(rows), w) for c, w in widths.items()]


def _sure_documents(described: DataFrame, models: list[Logistic], counts: list[int], number: int) -> Iterator[tuple]:
    """For each model and label, ``counts[label]`` of all documents whose label the model is sure of.

    They are chosen by a hash of the text's view, so they are spread over the whole
    corpus, and copies of a text are one document.  Tasks return only as many as are wanted in all.
    """
    columns = ["teacher", "label", "place", "key", "text_view", "page_view"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {(teacher, label): [] for teacher in (0, 1) for label in (0, 1)}
        for rows in batches:
            views = _stacked(rows)
            for (teacher, label), held in best.items():
                logit = models[teacher].logit(views[teacher])
                found = rows[(logit if label else -logit) > 3].assign(teacher=teacher, label=label)[columns]
                held[:] = [pd.concat([*held, found]).drop_duplicates("key").nsmallest(counts[label], "place")]
        yield from (rows for held in best.values() for rows in held)

    placed = described.withColumn("place", F.xxhash64("key", F.lit(number)))
    schema = "teacher int, label int, place long, key long, text_view array<float>, page_view array<float>"
    sure = placed.select("place", "key", "text_view", "page_view").mapInPandas(choose, schema)
    first = Window.partitionBy("teacher", "label").orderBy("place")
    rows = sure.dropDuplicates(["teacher", "label", "key"]).withColumn("n", F.row_number().over(first))
    wanted = rows.where(F.col("n") <= F.when(F.col("label") == 1, counts[1]).otherwise(counts[0])).toPandas()
    for (teacher, label), found in wanted.sort_values(["teacher", "label", "n"]).groupby(["teacher", "label"]):
        yield teacher, label, _stacked(found), found["key"].tolist()


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8000,
    rounds: int = 4,
    per_round: int = 800,
    max_loss: float = 0.01,
) -> DataFrame:
    """``doc_id, score, accepted`` for every row of ``docs``.

    ``labels`` holds ``doc_id, quality`` with 1 for good and 0 for bad.  At most
    ``max_labelled`` labelled documents, chosen by a hash of doc_id, are used for
    training.  In each of the ``rounds``, each classifier labels ``per_round`` of all
    other documents for the other one.  A document is accepted unless its
    score is below one half and below that of all but ``max_loss`` of the good
    held-out documents.  A text that is null or has no word scores 0 and is
    rejected.  With fewer than eight good or eight bad labels there is nothing to
    learn, and every other text scores 1.  Very long texts are read whole.  Ties do not
    matter, as each document is scored on its own.  Repeated rows get equal scores;
    other columns are ignored, and an empty table gives no rows.
    """
    described = stored(describe(docs).withColumn("key", F.xxhash64("text_view")), "quality-views")
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = chosen_rows(described.join(known, "doc_id"), max_labelled, "doc_id").toPandas()
    y = labelled["quality"].to_numpy(float)
    has_text = F.element_at("text_view", -1) > 0
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return described.select("doc_id", F.when(has_text, 1.0).otherwise(0.0).alias("score"), has_text.alias("accepted"))

    def sure(models: list[Logistic], counts: list[int], number: int) -> Iterator[tuple]:
        return _sure_documents(described.where(has_text), models, counts, number)

    model = CoTrained(_stacked(labelled), y, set(labelled["key"]), sure, rounds, per_round, max_loss)

    @F.pandas_udf("double")
    def score(text: pd.Series, page: pd.Series) -> pd.Series:
        return pd.Series(model.score([np.stack(text).astype(float), np.stack(page).astype(float)]))

    return described.select(
        "doc_id", F.when(has_text, score("text_view", "page_view")).otherwise(0.0).alias("score")
    ).withColumn("accepted", F.col("score") >= max(model.cutoff, 1e-9))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of all documents, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
