"""Cross-platform comparisons within a cell, roll-up scorecards and price effects.

A comparison is one (run, address, product) seen on at least two platforms.
After the cell dedup each platform has at most one row per comparison, so a
window over the comparison key holds at most one row per platform: bounded
by the platforms dimension, however hot an address is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta import config
from canasta.functions import duck
from canasta.functions.numeric import money_mean, pct, round_ratio
from canasta.functions.text import promo_category, strip_ws
from canasta.operators.cells import cell_rows, usable_cells
from canasta.operators.promotions import promo_case_sql
from canasta.operators.measures import is_free

COMPARISON_KEY = ("run_id", "address_id", "product_id")


def _compared(rows: DataFrame, measure: str) -> DataFrame:
    """Rows of comparisons on ``measure``, with the comparison's size, minimum and mean."""
    w = Window.partitionBy(*COMPARISON_KEY)
    m = F.col(measure)
    return (
        rows.withColumn("_n", F.count(m).over(w))
        .withColumn("_min", F.min(m).over(w))
        .withColumn("_max", F.max(m).over(w))
        .withColumn("_sum", F.sum(m).over(w))
        .where(F.col("_n") >= 2)
    )


def cheapest_platform_by_cell(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per (run, address, product) with ≥ 2 priced platforms: cheapest total, its platforms, and the spread."""
    u = usable_cells(obs, platforms).where(F.col("final_price_total").isNotNull())
    g = u.groupBy(*COMPARISON_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("platforms_compared"),
        F.min("final_price_total").alias("cheapest_total"),
        F.max("final_price_total").alias("_max"),
        F.collect_list(F.struct(F.col("final_price_total").alias("t"), F.col("platform").alias("p"))).alias("_all"),
    )
    winners = F.array_sort(
        F.transform(F.filter("_all", lambda x: x["t"] == F.col("cheapest_total")), lambda x: x["p"])
    )
    return g.where(F.col("platforms_compared") >= 2).select(
        *COMPARISON_KEY,
        "platforms_compared",
        "cheapest_total",
        winners.alias("cheapest_platforms"),
        (F.col("_max") - F.col("cheapest_total")).cast("decimal(12,2)").alias("spread"),
    )


CHEAPEST_PLATFORM_BY_CELL_SQL = f"""
WITH {duck.CELL_ROWS},
t AS (SELECT * FROM usable WHERE final_price_total IS NOT NULL),
g AS (
  SELECT run_id, address_id, product_id, CAST(count(*) AS INTEGER) AS platforms_compared,
         min(final_price_total) AS cheapest_total, max(final_price_total) AS mx
  FROM t GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT g.run_id, g.address_id, g.product_id, platforms_compared, cheapest_total,
       (SELECT list_sort(list(platform)) FROM t
        WHERE t.run_id = g.run_id AND t.address_id = g.address_id AND t.product_id = g.product_id
          AND t.final_price_total = g.cheapest_total) AS cheapest_platforms,
       CAST(mx - cheapest_total AS DECIMAL(12,2)) AS spread
FROM g
"""


def cheapest_platform_share(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per city and platform: comparisons entered, wins at the lowest total (ties all win), win share."""
    u = usable_cells(obs, platforms).where(F.col("final_price_total").isNotNull())
    c = _compared(u, "final_price_total").where(F.col("city").isNotNull())
    g = c.groupBy("city", "platform").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("final_price_total") == F.col("_min")).alias("wins"),
    )
    return g.withColumn("win_pct", round_ratio(F.col("wins") * 100, F.col("compared"), 1))


CHEAPEST_PLATFORM_SHARE_SQL = f"""
WITH {duck.CELL_ROWS},
c AS (
  SELECT *, count(*) OVER k AS n, min(final_price_total) OVER k AS mn
  FROM usable WHERE final_price_total IS NOT NULL
  WINDOW k AS (PARTITION BY run_id, address_id, product_id)
),
g AS (
  SELECT city, platform, count(*) AS compared, count(*) FILTER (WHERE final_price_total = mn) AS wins
  FROM c WHERE n >= 2 AND city IS NOT NULL GROUP BY city, platform
)
SELECT *, {duck.ratio('wins * 100', 'compared', 1)} AS win_pct FROM g
"""


def chain_markup(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per restaurant and platform, how far prices sit above the cheapest platform of the same cell."""
    u = usable_cells(obs, platforms).where(F.col("price_product") > 0)
    c = _compared(u, "price_product").withColumn(
        "_markup", F.col("price_product").cast("double") / F.col("_min").cast("double") - 1.0
    )
    return c.groupBy("restaurant", "platform").agg(
        F.count(F.lit(1)).alias("comparisons"),
        (F.avg("_markup") * 100.0).alias("avg_markup_pct"),
        (F.max("_markup") * 100.0).alias("max_markup_pct"),
    )


CHAIN_MARKUP_SQL = f"""
WITH {duck.CELL_ROWS},
c AS (
  SELECT *, count(*) OVER k AS n,
         CAST(price_product AS DOUBLE) / CAST(min(price_product) OVER k AS DOUBLE) - 1.0 AS markup
  FROM usable WHERE price_product > 0
  WINDOW k AS (PARTITION BY run_id, address_id, product_id)
)
SELECT restaurant, platform, count(*) AS comparisons, avg(markup) * 100.0 AS avg_markup_pct,
       max(markup) * 100.0 AS max_markup_pct
FROM c WHERE n >= 2 GROUP BY restaurant, platform
"""


def relative_price_index(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Price against the cross-platform mean of the same cell, averaged by platform, city and category."""
    u = usable_cells(obs, platforms).where(F.col("price_product") > 0)
    c = _compared(u, "price_product").where(F.col("city").isNotNull())
    ratio = F.col("price_product").cast("double") / (F.col("_sum").cast("double") / F.col("_n"))
    return c.groupBy("platform", "city", "product_category").agg(
        F.count(F.lit(1)).alias("comparisons"), (F.avg(ratio) * 100.0).alias("price_index")
    )


RELATIVE_PRICE_INDEX_SQL = f"""
WITH {duck.CELL_ROWS},
c AS (
  SELECT *, count(*) OVER k AS n,
         CAST(price_product AS DOUBLE) / (CAST(sum(price_product) OVER k AS DOUBLE) / count(*) OVER k) AS ratio
  FROM usable WHERE price_product > 0
  WINDOW k AS (PARTITION BY run_id, address_id, product_id)
)
SELECT platform, city, product_category, count(*) AS comparisons, avg(ratio) * 100.0 AS price_index
FROM c WHERE n >= 2 AND city IS NOT NULL GROUP BY platform, city, product_category
"""


def scorecard_rollup(obs: DataFrame) -> DataFrame:
    """Price, fee, free share and availability by platform, city and zone type with subtotals."""
    cells = cell_rows(obs)
    ok = F.col("restaurant_available")
    n_valid = F.count_if(ok)
    g = cells.rollup("platform", "city", "zone_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        n_valid.alias("valid"),
        money_mean(F.when(ok, F.col("price_product"))).alias("avg_price"),
        money_mean(F.when(ok, F.col("delivery_fee"))).alias("avg_fee"),
        pct(ok & is_free(), n_valid).alias("free_pct"),
        pct(ok, F.count(F.lit(1))).alias("availability_pct"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return g.select(
        level.cast("int").alias("level"),
        "platform",
        "city",
        "zone_type",
        "rows",
        "valid",
        "avg_price",
        "avg_fee",
        "free_pct",
        "availability_pct",
    )


def _scorecard_sql() -> str:
    body = f"""count(*) AS rows, count(*) FILTER (WHERE restaurant_available) AS valid,
       {duck.money_mean('price_product', 'restaurant_available')} AS avg_price,
       {duck.money_mean('delivery_fee', 'restaurant_available')} AS avg_fee,
       {duck.pct('restaurant_available AND delivery_fee = 0', 'count(*) FILTER (WHERE restaurant_available)')}
         AS free_pct,
       {duck.pct('restaurant_available', 'count(*)')} AS availability_pct"""
    return f"""
WITH {duck.CELL_ROWS}
SELECT 3 AS level, platform, city, zone_type, {body} FROM cell_rows GROUP BY platform, city, zone_type
UNION ALL
SELECT 2, platform, city, NULL, {body} FROM cell_rows GROUP BY platform, city
UNION ALL
SELECT 1, platform, NULL, NULL, {body} FROM cell_rows GROUP BY platform
UNION ALL
SELECT 0, NULL, NULL, NULL, {body} FROM cell_rows
"""


SCORECARD_ROLLUP_SQL = _scorecard_sql()


# --- price effects -----------------------------------------------------------


def platform_price_effects(obs: DataFrame, platforms: DataFrame, focal: str = config.FOCAL_PLATFORM) -> DataFrame:
    """Platform price levels against the focal platform, controlling for address × product.

    Fits ln(price) = a[platform] + b[address, product] by least squares. The
    cell effects b are eliminated exactly: per cell, with m the vector of
    row counts per platform, s the per-platform sums of ln(price), n and S
    the cell totals, the reduced normal equations are

        (Σ_cells diag(m) − m mᵀ / n) · a = Σ_cells (s − m S / n)

    Spark sums the P × P matrix and the P-vector over all cells (one
    aggregate, then one global sum), so only a platforms-sized system reaches
    the driver, where it is solved with ``a[focal] = 0`` for the platforms
    connected to the focal one through shared cells.
    """
    spark = obs.sparkSession
    codes = sorted(r["platform"] for r in platforms.select("platform").distinct().collect())
    p_count = len(codes)
    index = {c: i for i, c in enumerate(codes)}
    fit = usable_cells(obs, platforms).where(F.col("price_product") > 0)
    y = F.ln(F.col("price_product").cast("double"))
    pos = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("platform")) - 1
    per_cell = fit.groupBy("address_id", "product_id").agg(
        *[F.count_if(pos == i).cast("double").alias(f"m{i}") for i in range(p_count)],
        *[F.sum(F.when(pos == i, y)).alias(f"s{i}") for i in range(p_count)],
    )
    per_cell = per_cell.fillna(0.0)
    n = sum((F.col(f"m{i}") for i in range(p_count)), F.lit(0.0))
    total = sum((F.col(f"s{i}") for i in range(p_count)), F.lit(0.0))
    sums = []
    for i in range(p_count):
        mi = F.col(f"m{i}")
        for j in range(p_count):
            mj = F.col(f"m{j}")
            entry = (mi if i == j else F.lit(0.0)) - mi * mj / n
            sums.append(F.sum(entry).alias(f"M{i}_{j}"))
        sums.append(F.sum(F.col(f"s{i}") - mi * total / n).alias(f"r{i}"))
        sums.append(F.sum(mi).alias(f"rows{i}"))
        for j in range(p_count):
            sums.append(F.count_if((mi > 0) & (F.col(f"m{j}") > 0)).alias(f"L{i}_{j}"))
    row = per_cell.agg(*sums).collect()[0]
    effects = _solve_effects(row, p_count, index.get(focal))
    out = [(c, int(row[f"rows{index[c]}"] or 0), effects[index[c]]) for c in codes if (row[f"rows{index[c]}"] or 0) > 0]
    return spark.createDataFrame(out, "platform string, rows bigint, effect_pct double")


def _solve_effects(row, p_count: int, focal_idx: int | None) -> list:
    effects: list = [None] * p_count
    if focal_idx is None:
        return effects
    linked = np.array([[(row[f"L{i}_{j}"] or 0) > 0 for j in range(p_count)] for i in range(p_count)])
    reach = {focal_idx}
    frontier = [focal_idx]
    while frontier:
        i = frontier.pop()
        for j in range(p_count):
            if linked[i, j] and j not in reach:
                reach.add(j)
                frontier.append(j)
    if (row[f"rows{focal_idx}"] or 0) == 0:
        return effects
    free = sorted(j for j in reach if j != focal_idx)
    effects[focal_idx] = 0.0
    if not free:
        return effects
    m = np.array([[row[f"M{i}_{j}"] or 0.0 for j in free] for i in free])
    r = np.array([row[f"r{i}"] or 0.0 for i in free])
    a = np.linalg.solve(m, r)
    for k, j in enumerate(free):
        effects[j] = float(100.0 * (np.exp(a[k]) - 1.0))
    return effects



def zone_price_gradient(obs: DataFrame, platforms: DataFrame, base_zone: str = config.HIGH_INCOME_ZONE,
                        zone_order=config.ZONE_ORDER) -> DataFrame:
    """How a platform's price and fee for a product step across zone types, against a base zone.

    Usable run cells with a price, per (platform, product, zone type):
    rows, mean price and fee to cents, and ``price_index`` = 100 × the
    zone's exact mean price ÷ the base zone's (NULL without base rows).
    The index is read on the small aggregate, one window per platform and
    product.
    """
    u = usable_cells(obs, platforms).where(F.col("price_product").isNotNull() & F.col("zone_type").isNotNull())
    g = u.groupBy("platform", "product_id", "zone_type").agg(
        F.count(F.lit(1)).alias("rows"),
        money_mean("price_product").alias("avg_price"),
        money_mean("delivery_fee").alias("avg_fee"),
        F.sum("price_product").cast("double").alias("_s"),
    )
    mean = F.col("_s") / F.col("rows")
    base = F.max(F.when(F.col("zone_type") == base_zone, mean)).over(Window.partitionBy("platform", "product_id"))
    order = F.array_position(F.array(*[F.lit(z) for z in zone_order]), F.col("zone_type")).cast("int")
    return g.select(
        "platform",
        "product_id",
        "zone_type",
        order.alias("zone_order"),
        "rows",
        "avg_price",
        "avg_fee",
        F.when(base > 0, mean * 100.0 / base).alias("price_index"),
    )


ZONE_PRICE_GRADIENT_SQL = f"""
WITH {duck.CELL_ROWS},
g AS (
  SELECT platform, product_id, zone_type, count(*) AS rows, {duck.money_mean('price_product')} AS avg_price,
         {duck.money_mean('delivery_fee')} AS avg_fee, CAST(sum(price_product) AS DOUBLE) / count(*) AS m
  FROM usable WHERE price_product IS NOT NULL AND zone_type IS NOT NULL GROUP BY 1, 2, 3
)
SELECT platform, product_id, zone_type,
       CAST(nullif(list_position(['high_income', 'mid_high', 'mid', 'popular', 'suburban', 'popular_suburban'],
                                 zone_type), 0) AS INTEGER) AS zone_order,
       rows, avg_price, avg_fee,
       CASE WHEN b > 0 THEN m * 100.0 / b END AS price_index
FROM (SELECT *, max(CASE WHEN zone_type = 'high_income' THEN m END) OVER (PARTITION BY platform, product_id) AS b FROM g)
"""


def promo_lift_by_category(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """What each kind of promotion does to a platform's total cost against its rivals.

    In comparisons on the total (a run, address and product priced by at
    least two platforms), a cell's index is 100 × its total ÷ the comparison's
    mean total. Per platform and promotion category: cells showing that
    category and their mean index, the platform's cells showing no promotion
    and theirs, and the lift between the two in index points (negative: the
    promotion makes the platform cheaper than usual against its rivals).
    """
    u = usable_cells(obs, platforms).where(F.col("final_price_total").isNotNull())
    c = _compared(u, "final_price_total")
    index = F.col("final_price_total").cast("double") * 100.0 / (F.col("_sum").cast("double") / F.col("_n"))
    shown = F.filter(F.coalesce("discounts_active", F.array().cast("array<string>")),
                     lambda x: x.isNotNull() & (strip_ws(x) != ""))
    cats = F.array_distinct(F.transform(shown, lambda x: promo_category(x)))
    rows = c.select("platform", index.alias("_index"), cats.alias("_cats"))
    base = rows.where(F.size("_cats") == 0).groupBy("platform").agg(
        F.count(F.lit(1)).alias("base_rows"), F.avg("_index").alias("base_index")
    )
    per_cat = (
        rows.select("platform", "_index", F.explode("_cats").alias("category"))
        .groupBy("platform", "category")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("_index").alias("price_index"))
    )
    out = per_cat.join(base, "platform", "left")
    return out.select(
        "platform",
        "category",
        "rows",
        "price_index",
        F.coalesce("base_rows", F.lit(0)).cast("long").alias("base_rows"),
        "base_index",
        (F.col("price_index") - F.col("base_index")).alias("lift"),
    )


PROMO_LIFT_BY_CATEGORY_SQL = f"""
WITH {duck.CELL_ROWS},
c AS (
  SELECT platform, CAST(final_price_total AS DOUBLE) * 100.0
           / (CAST(sum(final_price_total) OVER k AS DOUBLE) / count(*) OVER k) AS idx,
         count(*) OVER k AS n,
         list_distinct(list_transform(
           list_filter(discounts_active, lambda x: x IS NOT NULL
                       AND regexp_replace(x, '^{duck.WS}+|{duck.WS}+$', '', 'g') <> ''),
           lambda x: {promo_case_sql('lower(x)')})) AS cats
  FROM usable WHERE final_price_total IS NOT NULL
  WINDOW k AS (PARTITION BY run_id, address_id, product_id)
),
r AS (SELECT * FROM c WHERE n >= 2),
b AS (SELECT platform, count(*) AS base_rows, avg(idx) AS base_index FROM r WHERE len(cats) = 0 GROUP BY platform),
p AS (SELECT platform, category, count(*) AS rows, avg(idx) AS price_index
      FROM (SELECT platform, idx, unnest(cats) AS category FROM r) GROUP BY 1, 2)
SELECT p.platform, p.category, p.rows, p.price_index, coalesce(b.base_rows, 0) AS base_rows, b.base_index,
       p.price_index - b.base_index AS lift
FROM p LEFT JOIN b ON p.platform = b.platform
"""
