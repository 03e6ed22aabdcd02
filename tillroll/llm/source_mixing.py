"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed per cell (source, language, topic).  The cell weights
are then scaled to the target share of every source, every language and every
topic in turn, again and again, until all three hold at once.  No weight may
exceed a bound; other cells make up for those that reach it.  Each document is
sampled with a probability proportional to the weight of its cell, so the
sample has the target mix in expectation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, stored
from tillroll.sources.tables import read_table

_SIDES = ["source", "lang", "topic"]
# Rounds of raking between two looks at the targets.
_AT_ONCE = 4

# Topic: terms that mark it.  A document belongs to the first that it mentions.
DEFAULT_TOPICS = {
    "licensed": ["licensed under", "released under", "general public license"],
    "contact": ["@", "+1 ("],
}


def topic_of(text: Column, topics: dict[str, list[str]], other: str = "general") -> Column:
    """The first topic with a term in the text, in lower case; ``other`` if none has."""
    found, low = F.lit(other), F.lower(text)
    for topic, terms in reversed(topics.items()):
        mentioned = F.lit(False)
        for term in terms:
            mentioned = mentioned | F.contains(low, F.lit(term))
        found = F.when(mentioned, topic).otherwise(found)
    return found


def _target_share(tokens: Column, side: str, evenness: float, shares: dict[str, float] | None) -> Column:
    """Unscaled target of a value: its given share, or its tempered share of the tokens."""
    total = F.sum(tokens).over(Window.partitionBy(side))
    if not shares:
        return F.pow(total, F.lit(1 - evenness))
    given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    return F.coalesce(F.try_element_at(given, F.coalesce(F.col(side), F.lit(""))), F.lit(min(shares.values())))


def rake(cells: DataFrame, evenness: float, shares: dict[str, dict[str, float]], most: float, tolerance: float, max_rounds: int) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``, the factor on each cell's tokens, at most ``most``.

    ``missed`` is the largest relative distance of the cell's source, language or
    topic from its target.  The rounds end once none is over ``tolerance``, or
    when they bring the targets no closer.
    """
    targets = {f"_{s}": _target_share(F.col("tokens"), s, evenness, shares.get(s)) for s in _SIDES}
    part = {f"_{s}_part": F.col("tokens") / F.sum("tokens").over(Window.partitionBy(s)) for s in _SIDES}
    cells = cells.withColumns(targets | part)
    total, *sums = cells.agg(F.sum("tokens"), *[F.sum(F.col(f"_{s}") * F.col(f"_{s}_part")) for s in _SIDES]).first()
    # With targets that add up to all tokens, the mean weight is 1.
    scale = {s: (total or 1) / (x or 1.0) for s, x in zip(_SIDES, sums)}
    cells = cells.withColumn("mass", F.col("tokens").cast("double"))
    # Windows over the cells, of which there is one per combination of values;
    # each step brings one side to its targets.  What the bound takes from a
    # cell, the next steps give to the others of its source, language and topic.
    def reached(side: str) -> Column:
        """Mass of the cell's value, relative to its target."""
        return F.sum("mass").over(Window.partitionBy(side)) / (F.col(f"_{side}") * scale[side])

    before = float("inf")
    for _ in range(0, max_rounds, _AT_ONCE):
        for side in _SIDES * _AT_ONCE:
            cells = cells.withColumn("mass", F.least(F.col("mass") / reached(side), F.col("tokens") * most))
        cells = stored(cells.withColumn("missed", F.greatest(*[F.abs(reached(s) - 1) for s in _SIDES])), "raked-cells")
        worst = cells.agg(F.max("missed")).first()[0] or 0.0
        if worst <= tolerance or worst > 0.99 * before:
            break
        before = worst
    return cells.withColumn("weight", F.col("mass") / F.col("tokens")).select(*_SIDES, "tokens", "mass", "weight", "missed")


def mix_sources(
    docs: DataFrame,
    topics: dict[str, list[str]],
    evenness: float = 0.15,
    shares: dict[str, dict[str, float]] | None = None,
    most: float = 2.0,
    tolerance: float = 0.001,
    max_rounds: int = 64,
    seed: int = 17,
) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, weight, missed, probability, sampled`` for every document.

    The target of a source, language or topic is its share of all tokens to the
    power ``1 - evenness``: 0 keeps the mix as it is and 1 makes all equal.
    ``shares`` gives fixed targets instead, as ``{"lang": {"en": 0.5, ...}}``;
    a value it leaves out gets the smallest of them.  ``weight`` is relative to
    the mean over all tokens.  The heaviest cells are kept whole.  No cell gets
    more than ``most`` times the weight that keeps the mix as it is; the others
    of its source, language and topic get more instead.  ``missed`` tells by how much,
    relatively, the document's source, language or topic still misses its target: at most
    ``tolerance``, unless the bound or conflicting targets keep it away or ``max_rounds`` are over.

    Tokens are words split at white space.  A null source or language is a
    value of its own; a null text has no tokens and is judged by its cell.
    The draw depends on doc_id and ``seed`` alone, so repeated rows stay or go
    together.  Very long texts are read whole, other columns are ignored, and an
    empty table gives no rows.
    """
    counted = stored(
        docs.select(
            "doc_id",
            "source",
            "lang",
            topic_of(F.coalesce("text", F.lit("")), topics).alias("topic"),
            F.coalesce(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), F.lit(0)).cast("long").alias("n_tokens"),
        ),
        "token-counts",
    )
    # One token more per cell keeps a cell of empty texts from dividing by nothing.
    cells = stored(counted.groupBy(*_SIDES).agg((F.sum("n_tokens") + 1).alias("tokens")), "cells")
    raked = rake(cells, evenness, shares or {}, most, tolerance, max_rounds)
    total, mass, heaviest = raked.agg(F.sum("tokens"), F.sum("mass"), F.max("weight")).first()
    mean = (mass or 1.0) / (total or 1)
    full = (heaviest or 1.0) / mean

    same = [F.col(f"d.{s}").eqNullSafe(F.col(f"c.{s}")) for s in _SIDES]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (
        counted.alias("d")
        .join(raked.alias("c"), same)
        .select("d.*", (F.col("weight") / mean).alias("weight"), "missed")
        .withColumn("probability", F.least(F.lit(1.0), F.col("weight") / full))
        .withColumn("sampled", draw < F.col("probability"))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight and outcome of every document, for an evener mix of sources, languages and topics."""
    return mix_sources(read_table(spark, data_dir, "documents"), DEFAULT_TOPICS)
