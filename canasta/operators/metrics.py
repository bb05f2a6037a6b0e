"""Per-platform aggregates behind the report's charts, KPIs and notebook tables.

Every function is one ``groupBy().agg()`` of conditional aggregates over the
observations, so Spark combines partial aggregates map-side before the
shuffle and a hot address or platform never lands whole on one task. Means,
rates and rounding come from ``canasta.functions.numeric`` (exact sums, then
half away from zero). Inputs are observation DataFrames; dimensions join by
key and are small enough for the adaptive planner to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta import config
from canasta.functions import duck
from canasta.functions.numeric import (
    cents,
    eta_mean,
    exact_mean,
    money_mean,
    pct,
    round_money,
    round_ratio,
)
from canasta.functions.snapshots import is_combined, run_id
from canasta.operators.measures import is_free, valid


def _avail():
    return F.col("restaurant_available")


def _zone_order(col: str = "zone_type", order=config.ZONE_ORDER):
    return F.array_position(F.array(*[F.lit(z) for z in order]), F.col(col)).cast("int")


def _zone_order_sql(col: str = "zone_type", order=config.ZONE_ORDER) -> str:
    items = ", ".join(f"'{z}'" for z in order)
    return f"CAST(nullif(list_position([{items}], {col}), 0) AS INTEGER)"


# --- chart tables ---------------------------------------------------------


def price_comparison(obs: DataFrame) -> DataFrame:
    """Mean product price per platform and product name, on valid rows."""
    return valid(obs).groupBy("platform", "product_name").agg(money_mean("price_product").alias("avg_price"))


PRICE_COMPARISON_SQL = f"""
SELECT platform, product_name, {duck.money_mean('price_product')} AS avg_price
FROM observations WHERE restaurant_available GROUP BY platform, product_name
"""


def fee_by_zone(obs: DataFrame, zone_order=config.ZONE_ORDER) -> DataFrame:
    """Mean delivery fee per platform and zone type, zero fees included, on valid rows."""
    return (
        valid(obs)
        .where(F.col("zone_type").isNotNull())
        .groupBy("platform", "zone_type")
        .agg(money_mean("delivery_fee").alias("avg_delivery_fee"))
        .select("platform", "zone_type", _zone_order("zone_type", zone_order).alias("zone_order"), "avg_delivery_fee")
    )


FEE_BY_ZONE_SQL = f"""
SELECT platform, zone_type, {_zone_order_sql()} AS zone_order,
       {duck.money_mean('delivery_fee')} AS avg_delivery_fee
FROM observations WHERE restaurant_available AND zone_type IS NOT NULL
GROUP BY platform, zone_type
"""


def eta_by_city(obs: DataFrame) -> DataFrame:
    """Mean delivery-time midpoint per platform and city, on valid rows, to 1 decimal."""
    return (
        valid(obs)
        .where(F.col("city").isNotNull())
        .groupBy("platform", "city")
        .agg(eta_mean("estimated_delivery_min", "estimated_delivery_max").alias("avg_eta"))
    )


ETA_BY_CITY_SQL = f"""
SELECT platform, city, {duck.eta_mean()} AS avg_eta
FROM observations WHERE restaurant_available AND city IS NOT NULL GROUP BY platform, city
"""


def free_delivery_rate(obs: DataFrame) -> DataFrame:
    """Share of valid rows with a zero fee per platform and city; NULL fees stay in the base."""
    return (
        valid(obs)
        .where(F.col("city").isNotNull())
        .groupBy("platform", "city")
        .agg(F.count(F.lit(1)).alias("rows"), pct(is_free(), F.count(F.lit(1))).alias("free_pct"))
    )


FREE_DELIVERY_RATE_SQL = f"""
SELECT platform, city, count(*) AS rows, {duck.pct('delivery_fee = 0', 'count(*)')} AS free_pct
FROM observations WHERE restaurant_available AND city IS NOT NULL GROUP BY platform, city
"""


def _base_choice(grouped: DataFrame) -> DataFrame:
    """Flag whether the whole input has a valid anchor row (``_use_anchor``).

    ``grouped`` is already aggregated to at most one row per chart cell, so the
    unpartitioned window runs over a result bounded by the dimensions.
    """
    return grouped.withColumn("_use_anchor", F.max(F.col("_anchor_rows")).over(Window.partitionBy()) > 0)


def total_cost_matrix(obs: DataFrame, platforms=config.PLATFORM_CODES, anchor: str = config.ANCHOR_PRODUCT,
                      zone_order=config.ZONE_ORDER) -> DataFrame:
    """Mean anchor total cost per zone type, one column per platform.

    Base rows are valid anchor rows, or all valid rows when the input has no
    valid anchor row at all. Both variants are aggregated in the same pass and
    the choice is made on the small result.
    """
    v = valid(obs)
    is_anchor = F.col("product_id") == anchor
    aggs = [F.count_if(is_anchor).alias("_anchor_rows")]
    for p in platforms:
        on_p = F.col("platform") == p
        total = F.col("final_price_total")
        aggs += [
            F.sum(cents(F.when(on_p & is_anchor, total))).alias(f"_a_s_{p}"),
            F.count(F.when(on_p & is_anchor, total)).alias(f"_a_n_{p}"),
            F.sum(cents(F.when(on_p, total))).alias(f"_all_s_{p}"),
            F.count(F.when(on_p, total)).alias(f"_all_n_{p}"),
        ]
    g = _base_choice(v.groupBy("zone_type").agg(*aggs))
    use = F.col("_use_anchor")
    cols = [
        round_money(F.when(use, F.col(f"_a_s_{p}")).otherwise(F.col(f"_all_s_{p}")),
                    F.when(use, F.col(f"_a_n_{p}")).otherwise(F.col(f"_all_n_{p}"))).alias(p)
        for p in platforms
    ]
    has_base = ~use | (F.col("_anchor_rows") > 0)
    out = g.where(F.col("zone_type").isNotNull() & has_base).select(
        "zone_type", _zone_order("zone_type", zone_order).alias("zone_order"), *cols
    )
    any_value = None
    for p in platforms:
        any_value = F.col(p).isNotNull() if any_value is None else (any_value | F.col(p).isNotNull())
    return out.where(any_value)


def _anchor_base_sql(anchor: str = config.ANCHOR_PRODUCT) -> str:
    return f"""
base AS (
  SELECT * FROM observations
  WHERE restaurant_available
    AND (product_id = '{anchor}'
         OR NOT EXISTS (SELECT 1 FROM observations WHERE restaurant_available AND product_id = '{anchor}'))
)"""


TOTAL_COST_MATRIX_SQL = f"""
WITH {_anchor_base_sql()},
m AS (
  SELECT zone_type, {_zone_order_sql()} AS zone_order,
         {duck.money_mean('final_price_total', "platform = 'veloz'")} AS veloz,
         {duck.money_mean('final_price_total', "platform = 'mandado'")} AS mandado,
         {duck.money_mean('final_price_total', "platform = 'antojo'")} AS antojo
  FROM base WHERE zone_type IS NOT NULL GROUP BY zone_type
)
SELECT * FROM m WHERE veloz IS NOT NULL OR mandado IS NOT NULL OR antojo IS NOT NULL
"""


def cost_breakdown(obs: DataFrame, anchor: str = config.ANCHOR_PRODUCT) -> DataFrame:
    """Per platform, rounded mean price, fee and service fee of the anchor; total is their sum."""
    v = valid(obs)
    is_anchor = F.col("product_id") == anchor
    aggs = [F.count_if(is_anchor).alias("_anchor_rows")]
    for c in ("price_product", "delivery_fee", "service_fee"):
        aggs += [
            F.sum(cents(F.when(is_anchor, F.col(c)))).alias(f"_a_s_{c}"),
            F.count(F.when(is_anchor, F.col(c))).alias(f"_a_n_{c}"),
            F.sum(cents(c)).alias(f"_all_s_{c}"),
            F.count(c).alias(f"_all_n_{c}"),
        ]
    g = _base_choice(v.groupBy("platform").agg(*aggs))
    use = F.col("_use_anchor")
    means = {
        c: round_money(F.when(use, F.col(f"_a_s_{c}")).otherwise(F.col(f"_all_s_{c}")),
                       F.when(use, F.col(f"_a_n_{c}")).otherwise(F.col(f"_all_n_{c}")))
        for c in ("price_product", "delivery_fee", "service_fee")
    }
    out = g.where(~use | (F.col("_anchor_rows") > 0)).select(
        "platform",
        means["price_product"].alias("avg_price"),
        means["delivery_fee"].alias("avg_delivery_fee"),
        means["service_fee"].alias("avg_service_fee"),
    )
    return out.withColumn(
        "total", (F.col("avg_price") + F.col("avg_delivery_fee") + F.col("avg_service_fee")).cast("decimal(12,2)")
    )


COST_BREAKDOWN_SQL = f"""
WITH {_anchor_base_sql()},
m AS (
  SELECT platform, {duck.money_mean('price_product')} AS avg_price,
         {duck.money_mean('delivery_fee')} AS avg_delivery_fee,
         {duck.money_mean('service_fee')} AS avg_service_fee
  FROM base GROUP BY platform
)
SELECT *, CAST(avg_price + avg_delivery_fee + avg_service_fee AS DECIMAL(12,2)) AS total FROM m
"""


# --- KPIs and statistics ---------------------------------------------------


def kpi_aggregates(anchor: str = config.ANCHOR_PRODUCT) -> list:
    """The six headline measures as aggregate expressions over all rows of a group."""
    is_anchor = F.col("product_id") == anchor
    n_valid = F.count_if(_avail())
    return [
        money_mean(F.when(_avail() & is_anchor, F.col("price_product"))).alias("anchor_price"),
        money_mean(F.when(_avail(), F.col("delivery_fee"))).alias("avg_delivery_fee"),
        eta_mean(F.when(_avail(), F.col("estimated_delivery_min")), F.when(_avail(), F.col("estimated_delivery_max"))).alias(
            "avg_eta"
        ),
        pct(_avail() & is_free(), n_valid).alias("free_delivery_pct"),
        pct(_avail(), F.count(F.lit(1))).alias("availability_pct"),
        money_mean(F.when(_avail(), F.col("price_product"))).alias("avg_product_price"),
    ]


def platform_kpis(obs: DataFrame, anchor: str = config.ANCHOR_PRODUCT) -> DataFrame:
    """Anchor price, fee, ETA, free share, availability and mean price per platform."""
    return obs.groupBy("platform").agg(*kpi_aggregates(anchor))


KPI_SELECT_SQL = f"""
  SELECT platform,
         {duck.money_mean('price_product', "restaurant_available AND product_id = 'doble_queso'")} AS anchor_price,
         {duck.money_mean('delivery_fee', 'restaurant_available')} AS avg_delivery_fee,
         {duck.eta_mean('restaurant_available')} AS avg_eta,
         {duck.pct('restaurant_available AND delivery_fee = 0', 'count(*) FILTER (WHERE restaurant_available)')}
           AS free_delivery_pct,
         {duck.pct('restaurant_available', 'count(*)')} AS availability_pct,
         {duck.money_mean('price_product', 'restaurant_available')} AS avg_product_price
"""

PLATFORM_KPIS_SQL = KPI_SELECT_SQL + "  FROM observations GROUP BY platform\n"

SNAPSHOT_KPIS_SQL = KPI_SELECT_SQL + """  FROM observations
  WHERE platform IS NOT NULL
    AND coalesce(snapshot_file = (SELECT max(snapshot_file) FROM observations
                                  WHERE starts_with(snapshot_file, 'combined_')),
                 (SELECT max(snapshot_file) FROM observations WHERE starts_with(snapshot_file, 'combined_')) IS NULL)
  GROUP BY platform
"""


def dataset_stats(obs: DataFrame) -> DataFrame:
    """Rows, valid rows, distinct addresses and cities, and the sorted platform list."""
    return obs.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(_avail()).alias("valid_count"),
        F.count_distinct("address_id").alias("address_count"),
        F.count_distinct("city").alias("city_count"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
    )


DATASET_STATS_SQL = """
SELECT count(*) AS row_count, count(*) FILTER (WHERE restaurant_available) AS valid_count,
       count(DISTINCT address_id) AS address_count, count(DISTINCT city) AS city_count,
       list_sort(list(DISTINCT platform)) AS platforms
FROM observations
"""


def status_counts(obs: DataFrame) -> DataFrame:
    """Rows per platform by outcome; error rows count as available."""
    s = F.col("scrape_status")
    return obs.groupBy("platform").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(s == "success").alias("success_count"),
        F.count_if(s == "error").alias("error_count"),
        F.count_if(s == "mock").alias("mock_count"),
        F.count_if(_avail()).alias("available_count"),
    )


STATUS_COUNTS_SQL = """
SELECT platform, count(*) AS row_count,
       count(*) FILTER (WHERE scrape_status = 'success') AS success_count,
       count(*) FILTER (WHERE scrape_status = 'error') AS error_count,
       count(*) FILTER (WHERE scrape_status = 'mock') AS mock_count,
       count(*) FILTER (WHERE restaurant_available) AS available_count
FROM observations GROUP BY platform
"""


def platform_summary(obs: DataFrame, anchor: str = config.ANCHOR_PRODUCT) -> DataFrame:
    """Priced rows, anchor price, fees, ETA and free share per platform, all to 2 decimals."""
    n = F.count(F.lit(1))
    return (
        valid(obs)
        .groupBy("platform")
        .agg(
            F.count("price_product").alias("priced_rows"),
            money_mean(F.when(F.col("product_id") == anchor, F.col("price_product"))).alias("anchor_price"),
            money_mean("delivery_fee").alias("avg_delivery_fee"),
            money_mean("service_fee").alias("avg_service_fee"),
            eta_mean("estimated_delivery_min", "estimated_delivery_max", 2).alias("avg_eta"),
            pct(is_free(), n, 2).alias("free_pct"),
        )
    )


PLATFORM_SUMMARY_SQL = f"""
SELECT platform, count(price_product) AS priced_rows,
       {duck.money_mean('price_product', "product_id = 'doble_queso'")} AS anchor_price,
       {duck.money_mean('delivery_fee')} AS avg_delivery_fee,
       {duck.money_mean('service_fee')} AS avg_service_fee,
       {duck.eta_mean(digits=2)} AS avg_eta,
       {duck.pct('delivery_fee = 0', 'count(*)', 2)} AS free_pct
FROM observations WHERE restaurant_available GROUP BY platform
"""


def price_distribution(obs: DataFrame, anchor: str = config.ANCHOR_PRODUCT, approximate: bool = False) -> DataFrame:
    """Five-number summary, mean and population SD of the anchor price per platform.

    Quartiles interpolate linearly between order statistics. The exact
    ``percentile`` keeps a count per distinct price in each group (prices are
    cents on a bounded range); ``approximate=True`` switches to the
    fixed-memory ``percentile_approx`` sketch.
    """
    x = F.col("price_product").cast("double")
    base = valid(obs).where((F.col("product_id") == anchor) & F.col("price_product").isNotNull())
    if approximate:
        qs = F.percentile_approx(x, [0.25, 0.5, 0.75], 10000).cast("array<double>")
    else:
        qs = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = base.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("min_price"),
        qs.alias("_q"),
        F.max(x).alias("max_price"),
        exact_mean("price_product").alias("mean_price"),
        F.stddev_pop(x).alias("sd_price"),
    )
    return g.select(
        "platform",
        "n",
        "min_price",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max_price",
        "mean_price",
        "sd_price",
    )


PRICE_DISTRIBUTION_SQL = """
SELECT platform, count(*) AS n, CAST(min(price_product) AS DOUBLE) AS min_price,
       quantile_cont(CAST(price_product AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(price_product AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(price_product AS DOUBLE), 0.75) AS q3,
       CAST(max(price_product) AS DOUBLE) AS max_price,
       CAST(sum(price_product) AS DOUBLE) / count(*) AS mean_price,
       stddev_pop(CAST(price_product AS DOUBLE)) AS sd_price
FROM observations
WHERE restaurant_available AND product_id = 'doble_queso' AND price_product IS NOT NULL
GROUP BY platform
"""


def availability_by_city(obs: DataFrame) -> DataFrame:
    """Unrounded share of all rows with the store available, per platform and city."""
    return (
        obs.where(F.col("city").isNotNull())
        .groupBy("platform", "city")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_avail()).alias("_avail"))
        .select("platform", "city", "rows", ((F.col("_avail") * 100).cast("double") / F.col("rows")).alias("availability_pct"))
    )


AVAILABILITY_BY_CITY_SQL = """
SELECT platform, city, count(*) AS rows,
       CAST(count(*) FILTER (WHERE restaurant_available) * 100 AS DOUBLE) / count(*) AS availability_pct
FROM observations WHERE city IS NOT NULL GROUP BY platform, city
"""


def address_coverage(addresses: DataFrame, products: DataFrame, platforms: DataFrame) -> DataFrame:
    """Addresses per city, per zone type and in total, with the cells of a full run."""
    counts = (
        addresses.cube("city", "zone_type")
        .agg(F.count(F.lit(1)).alias("address_count"), F.grouping_id().alias("_gid"))
        .where(F.col("_gid") > 0)
        .select(
            F.when(F.col("_gid") == 1, "city").when(F.col("_gid") == 2, "zone_type").otherwise("all").alias("level"),
            F.when(F.col("_gid") == 1, F.col("city")).when(F.col("_gid") == 2, F.col("zone_type")).alias("value"),
            "address_count",
        )
        .where((F.col("level") == "all") | F.col("value").isNotNull())
    )
    per_run = (
        products.agg(F.count(F.lit(1)).alias("_np"))
        .withColumn("_k", F.lit(1))
        .join(platforms.agg(F.count(F.lit(1)).alias("_nq")).withColumn("_k", F.lit(1)), "_k")
    )
    return (
        counts.withColumn("_k", F.lit(1))
        .join(per_run, "_k")
        .select("level", "value", "address_count", (F.col("address_count") * F.col("_np") * F.col("_nq")).alias("grid_cells"))
    )


ADDRESS_COVERAGE_SQL = """
WITH c AS (
  SELECT 'city' AS level, city AS value, count(*) AS address_count FROM addresses WHERE city IS NOT NULL GROUP BY city
  UNION ALL
  SELECT 'zone_type', zone_type, count(*) FROM addresses WHERE zone_type IS NOT NULL GROUP BY zone_type
  UNION ALL
  SELECT 'all', NULL, count(*) FROM addresses
)
SELECT level, value, address_count,
       address_count * (SELECT count(*) FROM products) * (SELECT count(*) FROM platforms) AS grid_cells
FROM c
"""


def total_cost_gap(obs: DataFrame, platforms: DataFrame, anchor: str = config.ANCHOR_PRODUCT,
                   rival_profile: str = "C") -> DataFrame:
    """Anchor cost structure from stored totals per platform, and the total gap to profile C."""
    base = valid(obs).where(F.col("product_id") == anchor)
    g = base.groupBy("platform").agg(
        money_mean("price_product").alias("avg_price"),
        money_mean("delivery_fee").alias("avg_delivery_fee"),
        money_mean("service_fee").alias("avg_service_fee"),
        money_mean("final_price_total").alias("avg_total"),
    )
    j = g.join(platforms.select("platform", "profile"), "platform")
    rival_total = F.max(F.when(F.col("profile") == rival_profile, F.col("avg_total"))).over(Window.partitionBy())
    return j.select(
        "platform",
        "avg_price",
        "avg_delivery_fee",
        "avg_service_fee",
        "avg_total",
        (F.col("avg_total") - rival_total).cast("decimal(12,2)").alias("gap_vs_c"),
    )


TOTAL_COST_GAP_SQL = f"""
WITH g AS (
  SELECT o.platform, p.profile,
         {duck.money_mean('price_product')} AS avg_price,
         {duck.money_mean('delivery_fee')} AS avg_delivery_fee,
         {duck.money_mean('service_fee')} AS avg_service_fee,
         {duck.money_mean('final_price_total')} AS avg_total
  FROM observations o JOIN platforms p ON o.platform = p.platform
  WHERE restaurant_available AND product_id = 'doble_queso'
  GROUP BY o.platform, p.profile
)
SELECT platform, avg_price, avg_delivery_fee, avg_service_fee, avg_total,
       CAST(avg_total - (SELECT max(avg_total) FROM g WHERE profile = 'C') AS DECIMAL(12,2)) AS gap_vs_c
FROM g
"""


def executive_summary(obs: DataFrame, platforms: DataFrame, anchor: str = config.ANCHOR_PRODUCT) -> DataFrame:
    """Per platforms row: anchor price, fees, whole-minute ETA, whole-percent free share, promotions per row."""
    v = valid(obs)
    n = F.count(F.lit(1))
    g = v.groupBy("platform").agg(
        money_mean(F.when(F.col("product_id") == anchor, F.col("price_product"))).alias("anchor_price"),
        money_mean("delivery_fee").alias("avg_delivery_fee"),
        money_mean("service_fee").alias("avg_service_fee"),
        eta_mean("estimated_delivery_min", "estimated_delivery_max", 0).cast("int").alias("avg_eta"),
        pct(is_free(), n, 0).cast("int").alias("free_delivery_pct"),
        round_ratio(F.sum(F.coalesce(F.size("discounts_active"), F.lit(0))), n, 1).alias("promos_per_row"),
    )
    return platforms.select("platform").join(g, "platform", "left")


EXECUTIVE_SUMMARY_SQL = f"""
WITH g AS (
  SELECT platform,
         {duck.money_mean('price_product', "product_id = 'doble_queso'")} AS anchor_price,
         {duck.money_mean('delivery_fee')} AS avg_delivery_fee,
         {duck.money_mean('service_fee')} AS avg_service_fee,
         CAST({duck.eta_mean(digits=0)} AS INTEGER) AS avg_eta,
         CAST({duck.pct('delivery_fee = 0', 'count(*)', 0)} AS INTEGER) AS free_delivery_pct,
         {duck.ratio('CAST(sum(coalesce(len(discounts_active), 0)) AS BIGINT)', 'count(*)', 1)} AS promos_per_row
  FROM observations WHERE restaurant_available GROUP BY platform
)
SELECT p.platform, g.anchor_price, g.avg_delivery_fee, g.avg_service_fee, g.avg_eta, g.free_delivery_pct,
       g.promos_per_row
FROM platforms p LEFT JOIN g ON p.platform = g.platform
"""


# --- runs ------------------------------------------------------------------


def with_run(obs: DataFrame) -> DataFrame:
    return obs.withColumn("run_id", run_id("snapshot_file")).withColumn("_combined", is_combined("snapshot_file"))


RUN_ROWS_SQL = f"""
r AS (SELECT *, {duck.RUN_ID} AS run_id, starts_with(snapshot_file, 'combined_') AS is_comb FROM observations),
run_rows AS (
  SELECT r.* FROM r JOIN (SELECT run_id, bool_or(is_comb) AS has_comb FROM r GROUP BY run_id) c
    ON r.run_id IS NOT DISTINCT FROM c.run_id
  WHERE r.is_comb = c.has_comb
)"""


def run_summary(obs: DataFrame, anchor: str = config.ANCHOR_PRODUCT) -> DataFrame:
    """Rows, platforms, cities, valid share and per-platform anchor price and fee of each run.

    Rows are first reduced to one partial aggregate per (run, file kind,
    platform); the run's file kind is chosen on that small result, so no raw
    row is shuffled by run.
    """
    r = with_run(obs)
    is_anchor = F.col("product_id") == anchor
    part = r.groupBy("run_id", "_combined", "platform").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_avail()).alias("_valid"),
        F.count_if(_avail() & is_anchor).alias("_anchor_rows"),
        F.sum(cents(F.when(_avail() & is_anchor, F.col("price_product")))).alias("_ap_s"),
        F.count(F.when(_avail() & is_anchor, F.col("price_product"))).alias("_ap_n"),
        F.sum(cents(F.when(_avail(), F.col("delivery_fee")))).alias("_fee_s"),
        F.count(F.when(_avail(), F.col("delivery_fee"))).alias("_fee_n"),
        F.collect_set(F.when(F.col("city") != "", F.col("city"))).alias("_cities"),
    )
    w = Window.partitionBy("run_id")
    chosen = part.withColumn("_has_combined", F.max("_combined").over(w)).where(F.col("_combined") == F.col("_has_combined"))
    anchor_entry = F.when(F.col("_anchor_rows") > 0, F.struct(F.col("platform"), round_money(F.col("_ap_s"), F.col("_ap_n"))))
    fee_entry = F.when(F.col("_valid") > 0, F.struct(F.col("platform"), round_money(F.col("_fee_s"), F.col("_fee_n"))))
    out = chosen.groupBy("run_id").agg(
        F.sum("_rows").alias("total_rows"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cities")))).alias("cities"),
        F.sum("_valid").alias("valid_rows"),
        F.map_from_entries(F.array_sort(F.collect_list(anchor_entry))).alias("anchor_price_by_platform"),
        F.map_from_entries(F.array_sort(F.collect_list(fee_entry))).alias("fee_by_platform"),
    )
    return out.select(
        "run_id",
        F.col("total_rows").cast("long").alias("total_rows"),
        "platforms",
        "cities",
        F.col("valid_rows").cast("long").alias("valid_rows"),
        F.floor(F.col("valid_rows") * 100 / F.col("total_rows")).cast("int").alias("valid_pct"),
        F.col("anchor_price_by_platform").cast("map<string,decimal(12,2)>").alias("anchor_price_by_platform"),
        F.col("fee_by_platform").cast("map<string,decimal(12,2)>").alias("fee_by_platform"),
    )


RUN_SUMMARY_SQL = f"""
WITH {RUN_ROWS_SQL},
pa AS (
  SELECT run_id, platform, {duck.money_mean('price_product')} AS v FROM run_rows
  WHERE restaurant_available AND product_id = 'doble_queso' GROUP BY run_id, platform
),
pf AS (
  SELECT run_id, platform, {duck.money_mean('delivery_fee')} AS v FROM run_rows
  WHERE restaurant_available GROUP BY run_id, platform
),
t AS (
  SELECT run_id, count(*) AS total_rows, list_sort(list(DISTINCT platform)) AS platforms,
         list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL AND city <> '')) AS cities,
         count(*) FILTER (WHERE restaurant_available) AS valid_rows
  FROM run_rows GROUP BY run_id
)
SELECT t.run_id, t.total_rows, t.platforms, coalesce(t.cities, []) AS cities, t.valid_rows,
       CAST(floor(t.valid_rows * 100 / t.total_rows) AS INTEGER) AS valid_pct,
       (SELECT map(list(platform ORDER BY platform), list(v ORDER BY platform)) FROM pa WHERE pa.run_id = t.run_id)
         AS anchor_price_by_platform,
       (SELECT map(list(platform ORDER BY platform), list(v ORDER BY platform)) FROM pf WHERE pf.run_id = t.run_id)
         AS fee_by_platform
FROM t
"""


def eta_promise_width(obs: DataFrame) -> DataFrame:
    """Width of the promised delivery window (max − min minutes) per platform and zone type.

    Over valid rows with both bounds: mean width to 1 decimal, and how many
    promises are inverted (minimum above maximum), a capture or display fault.
    """
    lo, hi = F.col("estimated_delivery_min").cast("long"), F.col("estimated_delivery_max").cast("long")
    both = lo.isNotNull() & hi.isNotNull()
    width = F.when(both, hi - lo)
    return (
        valid(obs)
        .where(F.col("zone_type").isNotNull())
        .groupBy("platform", "zone_type")
        .agg(
            F.count(width).alias("rows"),
            round_ratio(F.sum(width), F.count(width), 1).alias("avg_width"),
            F.count_if(both & (lo > hi)).alias("inverted"),
        )
        .where(F.col("rows") > 0)
    )


ETA_PROMISE_WIDTH_SQL = f"""
SELECT platform, zone_type, count(w) AS rows,
       {duck.ratio('CAST(sum(w) AS BIGINT)', 'count(w)', 1)} AS avg_width,
       count(*) FILTER (WHERE w < 0) AS inverted
FROM (SELECT platform, zone_type,
             CAST(estimated_delivery_max AS BIGINT) - estimated_delivery_min AS w
      FROM observations WHERE restaurant_available AND zone_type IS NOT NULL)
GROUP BY platform, zone_type HAVING count(w) > 0
"""
