"""What sells where: locations with a similar sales mix, and a forecast of demand."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_DAY
from tillroll.functions.labels import plain_name
from tillroll.plans.storage import stored


def _placed_items(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``location, item`` of every row that names both, with the given columns."""
    named = df.select(plain_name("location").alias("location"), plain_name("item_purchased").alias("item"), *columns)
    return named.where("location != '' AND item != ''")


def similar_markets(df: DataFrame, markets: int = 3) -> DataFrame:
    """The locations whose sales mix is most like each location's: ``location, market_rank, similar_location, similarity``.

    A mix is the number of purchase rows of each item; two mixes compare by their cosine,
    whatever the size of the locations.  Locations without a common item do not pair up.
    All rows shrink to one count per location and item, on which the pairs are formed.
    """
    counts = stored(_placed_items(df).groupBy("location", "item").agg(F.count("*").cast("double").alias("n")), "sales-mixes")
    sizes = counts.groupBy("location").agg(F.sum(F.col("n") * F.col("n")).alias("size"))
    left, right = (counts.select("item", F.col("location").alias(f"location_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    dots = (
        left.join(right, "item").where("location_a < location_b")
        .groupBy("location_a", "location_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("dot"))
    )
    for side in "ab":
        dots = dots.join(sizes.select(F.col("location").alias(f"location_{side}"), F.col("size").alias(f"size_{side}")), f"location_{side}")
    cosine = F.round(F.col("dot") / F.sqrt(F.col("size_a") * F.col("size_b")), 9)
    both_ways = F.array(*[F.struct(F.col(f"location_{a}").alias("location"), F.col(f"location_{b}").alias("similar_location")) for a, b in ("ab", "ba")])
    closest = Window.partitionBy("location").orderBy(F.desc("similarity"), "similar_location")
    return (
        dots.select(cosine.alias("similarity"), F.inline(both_ways)).where("similarity > 0")
        .withColumn("market_rank", F.row_number().over(closest)).where(F.col("market_rank") <= markets)
        .select("location", "market_rank", "similar_location", "similarity")
        .orderBy("location", "market_rank")
    )


SIMILAR_MARKETS_SQL = """
WITH named AS (
  SELECT LOWER(TRIM(location, E' \\t\\n\\x0B\\f\\r')) AS place, LOWER(TRIM(item_purchased, E' \\t\\n\\x0B\\f\\r')) AS item
  FROM purchases
), mixes AS (
  SELECT place AS location, item, CAST(COUNT(*) AS DOUBLE) AS n FROM named
  WHERE place <> '' AND item <> '' GROUP BY place, item
), sizes AS (
  SELECT location, SUM(n * n) AS size FROM mixes GROUP BY location
), cosines AS (
  SELECT a.location, b.location AS similar_location, ROUND(SUM(a.n * b.n) / SQRT(ANY_VALUE(s.size * t.size)), 9) AS similarity
  FROM mixes a JOIN mixes b ON a.item = b.item AND a.location <> b.location
  JOIN sizes s ON s.location = a.location JOIN sizes t ON t.location = b.location GROUP BY a.location, b.location
)
SELECT location, CAST(ROW_NUMBER() OVER (PARTITION BY location ORDER BY similarity DESC, similar_location) AS INTEGER) AS market_rank,
       similar_location, similarity
FROM cosines WHERE similarity > 0 QUALIFY market_rank <= 3
"""


# Periods whose sales the model learns to predict, the latest ones before its own forecast.
_LESSONS = 6
# Periods that the model averages a share over; the last feature covers all that are known.
_SPANS = {"latest": 1, "recent": 3, "usual": None}


def _expected_total(totals: list[int], period: int, year: int) -> float:
    """All units expected in a period: those of a year before, times the growth since.

    ``totals`` holds the units of each period, the latest first.  Without a year of
    history, the last known period repeats.
    """
    now, then = totals[period + 1 : period + 4], totals[period + 1 + year : period + 4 + year]
    if len(then) < 3 or not sum(then):
        return float(totals[period + 1])
    return totals[period + year] * sum(now) / sum(then)


def _shares(totals: list[int], period: int, year: int) -> list[Column]:
    """Units expected in a period if a location sells the same share of an item as before."""
    features = []
    for name, span in _SPANS.items():
        known = totals[period + 1 :][:span]
        part = F.slice("sold", period + 2, len(known))
        scale = _expected_total(totals, period, year) / max(sum(known), 1)
        features.append((F.aggregate(part, F.lit(0).cast("long"), lambda total, units: total + units) * scale).alias(name))
    return features


def _forecast(sold: DataFrame, totals: list[int], period: int, year: int, name: str) -> DataFrame:
    """Adds the units expected in a period, worked out from the periods before it alone.

    A linear model learns from earlier periods how well the latest, the recent and the
    usual share of an item predict its sales.
    """
    lessons = [
        F.struct(F.element_at("sold", lesson + 1).alias("units"), *_shares(totals, lesson, year))
        for lesson in range(period + 1, min(period + 1 + _LESSONS, len(totals) - 1))
    ]
    expected = F.col("usual")
    if lessons:
        past = stored(sold.select(F.inline(F.array(*lessons))).where("usual > 0"), "past-demand")
        if not past.isEmpty():
            assembler = VectorAssembler(inputCols=list(_SPANS), outputCol="features")
            model = LinearRegression(labelCol="units", regParam=0.001, solver="normal").fit(assembler.transform(past))
            expected = F.lit(float(model.intercept))
            for feature, weight in zip(_SPANS, model.coefficients):
                expected += F.col(feature) * float(weight)
    # Sums of doubles vary in their last digits with the layout of the table.
    units = F.when(F.col("usual") > 0, F.round(F.greatest(expected, F.lit(0.0)), 4)).otherwise(0.0)
    return sold.select("*", *_shares(totals, period, year)).withColumn(name, units).drop(*_SPANS)


def demand_forecast(df: DataFrame, days: int = 28, history: int = 26) -> DataFrame:
    """Units of each item that every location will sell in the ``days`` after the latest purchase.

    Columns: location, item, forecast_units, actual_units, next_units.  ``next_units`` is the
    forecast.  ``forecast_units`` is the same forecast made ``days`` days earlier, from the
    purchases known then, to be compared with ``actual_units``, what was sold since.

    The total follows the season a year before and the growth since; each location and
    item gets its share of it.  Units are distinct purchases, so re-sent rows do not count twice.
    The model looks at the last ``history`` periods; what a location has not sold
    in them is forecast at 0.  Only the count of each location, item and period leaves
    the first aggregation, and only one total per period reaches the driver.
    """
    at = F.unix_micros("purchased_at")
    first, latest = df.agg(F.min(at), F.max(at)).first()
    length = days * MICROS_PER_DAY
    periods = 2 if latest is None else max(2, min(history + 1, (latest - first) // length))
    age = (F.lit(latest or 0) - F.col("at")) / length
    units = (
        _placed_items(df, "purchase_id", at.alias("at")).select("location", "item", "purchase_id", F.floor(age).cast("int").alias("period"))
        .distinct().groupBy("location", "item", "period").agg(F.count("*").alias("units"))
    )
    by_period = F.map_from_entries(F.collect_list(F.struct("period", "units")))
    every_period = F.sequence(F.lit(0), F.lit(periods - 1))
    sold = stored(
        units.groupBy("location", "item").agg(by_period.alias("by_period"))
        .select("location", "item", F.transform(every_period, lambda p: F.coalesce(F.try_element_at("by_period", p), F.lit(0))).alias("sold")),
        "units-per-period",
    )
    totals = [t or 0 for t in sold.agg(*[F.sum(F.element_at("sold", p + 1)) for p in range(periods)]).first()]
    # Period 0 is the last one that has been; -1 is the coming one.
    for period, name in ((0, "forecast_units"), (-1, "next_units")):
        sold = _forecast(sold, totals, period, round(365 / days), name)
    return sold.select("location", "item", "forecast_units", F.element_at("sold", 1).alias("actual_units"), "next_units")
