"""Dashboard selections and page slices, evaluated for many selections at once.

A *selection* ANDs its dimensions and ORs the values within one dimension:
a row is kept when, for every dimension the selection lists, the row's value
equals one of the listed non-NULL values exactly (case and blanks count).  A
NULL row value never matches; a dimension listed only with NULL keeps
nothing; a dimension not listed is unconstrained.  A *page slice* is the same
with at most one value per dimension, NULL meaning "all".

Evaluating every saved selection is relational division, done once over the
distinct *dimension combinations* of the data rather than over purchase rows:

1. the purchase rows are pre-aggregated map-side to one row per combination
   (and per customer where KPIs need customers);
2. each combination is stacked into (dimension, value) pairs and equi-joined
   with the selection constraints; the constraint table is small and its
   size is known to the optimizer, which broadcasts it;
3. a combination is kept by a selection when it matches as many dimensions as
   the selection constrains.

The join emits only real matches, never all (row, selection) pairs, and no
purchase row is shuffled more than once.  Results are then regrouped per
selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import age_group
from tillroll.functions.spreading import tasks_for
from tillroll.operators.kpis import kpis_from_customers
from tillroll.schema import FILTER_DIMENSIONS, SLICE_DIMENSIONS

AMOUNT = "purchase_amount"


def filter_options(df: DataFrame, dims: list[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Distinct values of each dashboard dimension, NULL included.

    One scan stacks all dimensions; ordered by dimension, then value with
    NULL last.
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
    ).distinct()
    order = F.array_position(F.array(*[F.lit(d) for d in dims]), F.col("dimension"))
    return stacked.orderBy(order, F.col("value").asc_nulls_last())


def selection_predicate(selection: dict[str, list]) -> Column:
    """A filter for one in-memory selection ``{dimension: [values]}``.

    Omitted dimensions are unconstrained; an empty list keeps nothing.  The
    ``IN`` lists reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for dim, values in selection.items():
        kept = [v for v in values if v is not None]
        cond = cond & (F.col(dim).isin(kept) if kept else F.lit(False))
    return cond


def filter_by_selection(df: DataFrame, selection: dict[str, list]) -> DataFrame:
    """Rows one in-memory selection keeps, all columns unchanged."""
    return df.where(selection_predicate(selection))


def saved_filter_constraints(saved_filters: DataFrame) -> DataFrame:
    """Saved selections as distinct (sel_id, dimension, value) constraints."""
    return saved_filters.select(
        F.col("filter_id").alias("sel_id"), "dimension", "value"
    ).distinct()


def page_slice_constraints(page_slices: DataFrame, dims: list[str] = SLICE_DIMENSIONS) -> DataFrame:
    """Page slices as (sel_id, dimension, value) constraints, one per non-NULL column."""
    stacked = page_slices.select(
        F.col("slice_id").alias("sel_id"),
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])),
    )
    return stacked.where(F.col("value").isNotNull())


def _join_kept(rows: DataFrame, matches: DataFrame, dims: list[str]) -> DataFrame:
    """Join rows to matched combinations on every dimension, NULL equal to NULL.

    The match side's dimension columns are renamed first, so the join is
    unambiguous even though both sides derive from the same scan.
    """
    renamed = matches.select(*[F.col(d).alias(f"__m_{d}") for d in dims], *[c for c in matches.columns if c not in dims])
    cond = None
    for d in dims:
        c = rows[d].eqNullSafe(renamed[f"__m_{d}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond).drop(*[f"__m_{d}" for d in dims])


def selection_matches(combos: DataFrame, constraints: DataFrame, dims: list[str], tasks: int = 1) -> DataFrame:
    """(dims..., sel_id) for every distinct combination each selection keeps.

    ``combos`` holds distinct values of ``dims``.  Selections with no
    constraint at all keep nothing here; callers that allow them (page
    slices) treat them as "all rows" separately.  ``tasks`` is the least number of
    tasks to match them in.
    """
    need = constraints.groupBy("sel_id").agg(F.countDistinct("dimension").alias("need"))
    # Each combination fans out into one row per matching constraint, many
    # times its own size, so spread the (small) combination table over several
    # tasks per core first.  Hash-partitioning on the dimensions also places
    # every hit of a combination in one partition, so counting hits per
    # (combination, selection) needs no further shuffle.
    spread = combos.repartition(max(tasks, 4 * combos.sparkSession.sparkContext.defaultParallelism), *dims)
    stacked = spread.select(
        *dims,
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
        ),
    )
    wanted = constraints.where(F.col("value").isNotNull())
    # Constraints are distinct and a combination has one value per
    # dimension, so each (combination, selection, dimension) hits at most once.
    hits = (
        stacked.join(wanted, ["dimension", "value"])
        .groupBy(*dims, "sel_id")
        .agg(F.count(F.lit(1)).alias("got"))
    )
    return hits.join(need, "sel_id").where(F.col("got") == F.col("need")).select(*dims, "sel_id")


def _combination_totals(df: DataFrame, dims: list[str], keys: list[str] = ()) -> DataFrame:
    return df.groupBy(*dims, *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(AMOUNT).alias("amount_sum"),
        F.count(AMOUNT).alias("amount_count"),
    )


def kept_totals(df: DataFrame, constraints: DataFrame, dims: list[str]) -> DataFrame:
    """(sel_id, dims..., rows, amount_sum, amount_count) over kept rows.

    Rows are pre-aggregated per combination before they meet the matched
    combinations, so the join sees aggregates, not rows.
    """
    per_combo = _combination_totals(df, dims)
    return _join_kept(per_combo, selection_matches(per_combo.select(*dims), constraints, dims, tasks_for(df)), dims)


def kept_customer_totals(df: DataFrame, constraints: DataFrame, dims: list[str]) -> DataFrame:
    """(sel_id, customer_id, rows, amount_sum, amount_count) over kept rows.

    A row that many selections keep travels once, with the list of their ids.  It
    is dealt by customer and multiplied only there, where its totals end up.  The
    number of tasks follows the rows, as each holds the totals of all its customers.
    """
    tasks = tasks_for(df)
    spread_rows = df.select(*dims, "customer_id", AMOUNT).repartition(tasks, *dims, "customer_id")
    per_combo = _combination_totals(spread_rows, dims, ["customer_id"])
    matches = selection_matches(df.select(*dims).distinct(), constraints, dims, tasks)
    kept = _join_kept(per_combo, matches.groupBy(*dims).agg(F.collect_list("sel_id").alias("sel_ids")), dims)
    by_customer = kept.select("customer_id", "sel_ids", "rows", "amount_sum", "amount_count").repartition(tasks, "customer_id")
    return (
        by_customer.withColumn("sel_id", F.explode("sel_ids"))
        .groupBy("sel_id", "customer_id")
        .agg(F.sum("rows").alias("rows"), F.sum("amount_sum").alias("amount_sum"), F.sum("amount_count").alias("amount_count"))
    )


def _kpis_per_selection(df: DataFrame, constraints: DataFrame, dims: list[str], all_ids: DataFrame) -> DataFrame:
    return _zero_filled_kpis(kept_customer_totals(df, constraints, dims), all_ids)


def _zero_filled_kpis(per_customer: DataFrame, all_ids: DataFrame) -> DataFrame:
    kpis = kpis_from_customers(per_customer, zero_fill=False, group_keys=["sel_id"])
    return all_ids.join(kpis, "sel_id", "left").select(
        "sel_id",
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
        F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce("repeat_purchase_rate", F.lit(0.0)).alias("repeat_purchase_rate"),
    )


def filtered_kpis(df: DataFrame, saved_filters: DataFrame, dims: list[str] = FILTER_DIMENSIONS) -> DataFrame:
    """The four headline KPIs of every saved selection, repeats counted after
    filtering; one row per filter_id, zeros when a filter keeps nothing."""
    constraints = saved_filter_constraints(saved_filters)
    ids = constraints.select("sel_id").distinct()
    out = _kpis_per_selection(df, constraints, dims, ids)
    return out.withColumnRenamed("sel_id", "filter_id").orderBy("filter_id")


BREAKDOWNS = {
    "location": ["location"],
    "size_color": ["size", "color"],
    "category": ["category"],
    "season": ["season"],
}


def _breakdowns_from_kept(kept: DataFrame) -> DataFrame:
    cols = ["location", "size", "color", "category", "season"]
    sets = [[F.col("sel_id")] + [F.col(c) for c in group] for group in BREAKDOWNS.values()]
    grouped = kept.groupingSets(sets, "sel_id", *cols).agg(
        F.sum("amount_sum").alias("sales"), F.grouping_id().alias("gid")
    )
    label = None
    for name, group in BREAKDOWNS.items():
        gid = sum(1 << (len(cols) - 1 - cols.index(c)) for c in cols if c not in group)
        cond = F.col("gid") == F.lit(gid)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return grouped.select(F.col("sel_id").alias("filter_id"), label.alias("breakdown"), *cols, "sales")


def filtered_breakdowns(df: DataFrame, saved_filters: DataFrame, dims: list[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Revenue by location, size and color, category and season per saved selection.

    One grouping-sets aggregate computes all four breakdowns; its grouping id
    names the breakdown and tells a real NULL group from an unused column.
    """
    kept = kept_totals(df, saved_filter_constraints(saved_filters), dims)
    return _breakdowns_from_kept(kept)


def _first_selection(wanted: DataFrame, key: str, chosen_id: int | None, fields: list[Column]) -> DataFrame:
    """One row with the ``fields`` of the chosen selection, or of the one with the smallest id; no row if there is none."""
    if chosen_id is not None:
        wanted = wanted.where(F.col(key) == chosen_id)
    return wanted.agg(F.min_by(F.struct(*fields), key).alias("wanted")).where("wanted IS NOT NULL").select("wanted.*")


def filter_sales(
    df: DataFrame, saved_filters: DataFrame, filter_id: int | None = None, dims: list[str] = FILTER_DIMENSIONS
) -> DataFrame:
    """Purchase rows kept by one saved selection (the smallest id by default).

    The selection becomes one row with a list of values per dimension.  It is
    broadcast and filters the rows as they are scanned, so none is shuffled.
    """
    lists = [F.collect_set(F.when(F.col("dimension") == d, F.col("value"))).alias(f"_{d}_values") for d in dims]
    used = [F.coalesce(F.max(F.col("dimension") == d), F.lit(False)).alias(f"_{d}_used") for d in dims]
    per_filter = saved_filters.groupBy("filter_id").agg(*lists, *used)
    chosen = _first_selection(per_filter, "filter_id", filter_id, [F.col(c) for c in per_filter.columns if c != "filter_id"])
    kept = F.lit(True)
    for d in dims:
        kept = kept & (~F.col(f"_{d}_used") | F.array_contains(f"_{d}_values", F.col(d)))
    return df.crossJoin(F.broadcast(chosen)).where(kept).select(*df.columns)


def with_age_group(df: DataFrame) -> DataFrame:
    """Purchase rows with their derived age band."""
    return df.withColumn("age_group", age_group("age"))


def slice_sales(
    df: DataFrame, page_slices: DataFrame, slice_id: int | None = None, dims: list[str] = SLICE_DIMENSIONS
) -> DataFrame:
    """Purchase rows matching one page slice (the smallest id by default).

    The slice is one row, broadcast, and filters the rows as they are scanned.
    """
    chosen = _first_selection(page_slices, "slice_id", slice_id, [F.col(d).alias(f"_{d}_value") for d in dims])
    kept = F.lit(True)
    for d in dims:
        kept = kept & (F.col(f"_{d}_value").isNull() | (F.col(d) == F.col(f"_{d}_value")))
    return with_age_group(df).crossJoin(F.broadcast(chosen)).where(kept).select(*df.columns)


def slice_kpis(df: DataFrame, page_slices: DataFrame, dims: list[str] = SLICE_DIMENSIONS) -> DataFrame:
    """The four headline KPIs of every page slice; a slice of all NULLs covers all rows."""
    constraints = page_slice_constraints(page_slices, dims)
    ids = page_slices.select(F.col("slice_id").alias("sel_id"))
    constrained = _kpis_per_selection(with_age_group(df), constraints, dims, ids)
    open_ids = ids.join(constraints.select("sel_id").distinct(), "sel_id", "left_anti")
    overall = kpis_from_customers(
        df.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(AMOUNT).alias("amount_sum"),
            F.count(AMOUNT).alias("amount_count"),
        ),
        zero_fill=True,
    )
    # Open slices take the overall KPIs: a join with a one-row aggregate.
    open_kpis = open_ids.crossJoin(F.broadcast(overall))
    constrained = constrained.join(open_ids, "sel_id", "left_anti")
    return (
        constrained.unionByName(open_kpis)
        .withColumnRenamed("sel_id", "slice_id")
        .orderBy("slice_id")
    )


# DuckDB SQL stating the same results, over views ``purchases``, ``saved_filters`` and
# ``page_slices``; used by the tests.

FILTER_OPTIONS_SQL = """
SELECT dimension, value FROM (
  SELECT DISTINCT 'location' AS dimension, location AS value, 1 AS o FROM purchases
  UNION ALL SELECT DISTINCT 'category', category, 2 FROM purchases
  UNION ALL SELECT DISTINCT 'season', season, 3 FROM purchases
  UNION ALL SELECT DISTINCT 'size', size, 4 FROM purchases
  UNION ALL SELECT DISTINCT 'color', color, 5 FROM purchases
) ORDER BY o, value ASC NULLS LAST
"""

# Every saved filter against every purchase row: a brute-force statement of
# the selection rule, independent of the combination-based evaluation.
_FILTER_KEPT_SQL = """
WITH f AS (SELECT DISTINCT filter_id, dimension, value FROM saved_filters),
fs AS (
  SELECT filter_id,
    BOOL_OR(dimension = 'location') AS has_location,
    LIST(value) FILTER (WHERE dimension = 'location' AND value IS NOT NULL) AS location_values,
    BOOL_OR(dimension = 'category') AS has_category,
    LIST(value) FILTER (WHERE dimension = 'category' AND value IS NOT NULL) AS category_values,
    BOOL_OR(dimension = 'season') AS has_season,
    LIST(value) FILTER (WHERE dimension = 'season' AND value IS NOT NULL) AS season_values,
    BOOL_OR(dimension = 'size') AS has_size,
    LIST(value) FILTER (WHERE dimension = 'size' AND value IS NOT NULL) AS size_values,
    BOOL_OR(dimension = 'color') AS has_color,
    LIST(value) FILTER (WHERE dimension = 'color' AND value IS NOT NULL) AS color_values
  FROM f GROUP BY filter_id
),
kept AS (
  SELECT fs.filter_id, p.*
  FROM fs CROSS JOIN purchases p
  WHERE (NOT has_location OR COALESCE(list_contains(location_values, p.location), FALSE))
    AND (NOT has_category OR COALESCE(list_contains(category_values, p.category), FALSE))
    AND (NOT has_season OR COALESCE(list_contains(season_values, p.season), FALSE))
    AND (NOT has_size OR COALESCE(list_contains(size_values, p.size), FALSE))
    AND (NOT has_color OR COALESCE(list_contains(color_values, p.color), FALSE))
)
"""

_KPI_COLUMNS_SQL = """
  COALESCE(SUM(purchase_amount), 0)::DOUBLE AS total_sales,
  COALESCE(AVG(purchase_amount), 0)::DOUBLE AS average_order_value,
  COUNT(DISTINCT customer_id)::BIGINT AS total_customers"""

FILTERED_KPIS_SQL = _FILTER_KEPT_SQL + f""",
k AS (SELECT filter_id, {_KPI_COLUMNS_SQL} FROM kept GROUP BY filter_id),
c AS (SELECT filter_id, customer_id, COUNT(*) AS n FROM kept GROUP BY filter_id, customer_id),
r AS (SELECT filter_id, AVG(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS rr FROM c GROUP BY filter_id)
SELECT fs.filter_id, COALESCE(k.total_sales, 0)::DOUBLE AS total_sales,
       COALESCE(k.average_order_value, 0)::DOUBLE AS average_order_value,
       COALESCE(k.total_customers, 0)::BIGINT AS total_customers,
       COALESCE(r.rr, 0)::DOUBLE AS repeat_purchase_rate
FROM fs LEFT JOIN k ON fs.filter_id = k.filter_id LEFT JOIN r ON fs.filter_id = r.filter_id
ORDER BY fs.filter_id
"""

FILTERED_BREAKDOWNS_SQL = _FILTER_KEPT_SQL + """
SELECT filter_id,
       CASE GROUPING(location, size, color, category, season)
            WHEN 15 THEN 'location' WHEN 19 THEN 'size_color' WHEN 29 THEN 'category' ELSE 'season' END
         AS breakdown,
       location, size, color, category, season, SUM(purchase_amount) AS sales
FROM kept
GROUP BY GROUPING SETS ((filter_id, location), (filter_id, size, color), (filter_id, category), (filter_id, season))
"""

_PURCHASE_COLUMNS_SQL = (
    "p.purchase_id, p.customer_id, p.age, p.gender, p.item_purchased, p.category, p.purchase_amount, "
    "p.location, p.size, p.color, p.season, p.review_rating, p.subscription_status, p.payment_method, "
    "p.shipping_type, p.discount_applied, p.promo_code_used, p.previous_purchases, "
    "p.preferred_payment_method, p.frequency_of_purchases, p.purchased_at, p.ingested_at"
)

FILTER_SALES_SQL = _FILTER_KEPT_SQL + f"""
SELECT {_PURCHASE_COLUMNS_SQL.replace('p.', '')}
FROM kept WHERE filter_id = (SELECT MIN(filter_id) FROM saved_filters)
"""

_AGE_GROUP_SQL = """CASE WHEN p.age BETWEEN 18 AND 25 THEN '18-25' WHEN p.age BETWEEN 26 AND 35 THEN '26-35'
       WHEN p.age BETWEEN 36 AND 50 THEN '36-50' WHEN p.age BETWEEN 51 AND 70 THEN '51-70' ELSE 'Other' END"""

_SLICE_KEPT_SQL = f"""
WITH kept AS (
  SELECT s.slice_id, p.*
  FROM page_slices s CROSS JOIN purchases p
  WHERE (s.location IS NULL OR p.location = s.location)
    AND (s.category IS NULL OR p.category = s.category)
    AND (s.season IS NULL OR p.season = s.season)
    AND (s.size IS NULL OR p.size = s.size)
    AND (s.gender IS NULL OR p.gender = s.gender)
    AND (s.age_group IS NULL OR {_AGE_GROUP_SQL} = s.age_group)
)
"""

SLICE_SALES_SQL = _SLICE_KEPT_SQL + f"""
SELECT {_PURCHASE_COLUMNS_SQL.replace('p.', '')}
FROM kept WHERE slice_id = (SELECT MIN(slice_id) FROM page_slices)
"""

SLICE_KPIS_SQL = _SLICE_KEPT_SQL + f""",
k AS (SELECT slice_id, {_KPI_COLUMNS_SQL} FROM kept GROUP BY slice_id),
c AS (SELECT slice_id, customer_id, COUNT(*) AS n FROM kept GROUP BY slice_id, customer_id),
r AS (SELECT slice_id, AVG(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS rr FROM c GROUP BY slice_id)
SELECT s.slice_id, COALESCE(k.total_sales, 0)::DOUBLE AS total_sales,
       COALESCE(k.average_order_value, 0)::DOUBLE AS average_order_value,
       COALESCE(k.total_customers, 0)::BIGINT AS total_customers,
       COALESCE(r.rr, 0)::DOUBLE AS repeat_purchase_rate
FROM page_slices s LEFT JOIN k ON s.slice_id = k.slice_id LEFT JOIN r ON s.slice_id = r.slice_id
ORDER BY s.slice_id
"""
