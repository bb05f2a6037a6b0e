"""Data-quality checks on dimensions and observations, as aggregate jobs.

Each check is a conditional count inside one aggregate pass; the per-rule
results are turned into rows with ``inline`` on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta import config
from canasta.functions import duck
from canasta.functions.joins import dimension
from canasta.functions.snapshots import run_id, run_start
from canasta.functions.text import strip_ws
from canasta.operators.metrics import RUN_ROWS_SQL, with_run

ADDRESS_REQUIRED = ("id", "city", "zone", "zone_type", "full_address")
PRODUCT_REQUIRED = ("id", "name", "category", "restaurant", "reference_price_mxn")
OBSERVATION_REQUIRED = (
    "platform",
    "timestamp",
    "scrape_status",
    "address_id",
    "city",
    "zone",
    "zone_type",
    "product_id",
    "product_name",
    "product_category",
    "restaurant",
    "delivery_fee",
    "estimated_delivery_min",
    "estimated_delivery_max",
    "discounts_active",
    "restaurant_available",
    "final_price_total",
)


def _check(table: str, name: str, value: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check"),
        value.cast("long").alias("value"),
        passed.alias("passed"),
    )


def check_dimensions(addresses: DataFrame, products: DataFrame, required_cities=config.REQUIRED_CITIES,
                     address_bounds=config.ADDRESS_COUNT_RANGE, min_products: int = config.MIN_PRODUCTS) -> DataFrame:
    """Required fields, row-count bounds and required cities of the two dimensions."""
    a_aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ADDRESS_REQUIRED]
    a_aggs += [
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.array_except(F.array(*[F.lit(c) for c in required_cities]), F.collect_set("city"))).alias(
            "missing_cities"
        ),
    ]
    lo, hi = address_bounds
    a_checks = [_check("addresses", f"null_{c}", F.col(f"null_{c}"), F.col(f"null_{c}") == 0) for c in ADDRESS_REQUIRED]
    a_checks += [
        _check("addresses", "row_count", F.col("row_count"), F.col("row_count").between(lo, hi)),
        _check("addresses", "missing_cities", F.col("missing_cities"), F.col("missing_cities") == 0),
    ]
    a = addresses.agg(*a_aggs).select(F.inline(F.array(*a_checks)))
    p_aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PRODUCT_REQUIRED]
    p_aggs.append(F.count(F.lit(1)).alias("row_count"))
    p_checks = [_check("products", f"null_{c}", F.col(f"null_{c}"), F.col(f"null_{c}") == 0) for c in PRODUCT_REQUIRED]
    p_checks.append(_check("products", "row_count", F.col("row_count"), F.col("row_count") >= min_products))
    p = products.agg(*p_aggs).select(F.inline(F.array(*p_checks)))
    return a.unionByName(p)


def _check_dimensions_sql() -> str:
    parts = []
    for c in ADDRESS_REQUIRED:
        parts.append(f"SELECT 'addresses' AS table_name, 'null_{c}' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) "
                     f"AS value, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM addresses")
    parts.append("SELECT 'addresses', 'row_count', count(*), count(*) BETWEEN 20 AND 50 FROM addresses")
    cities = " UNION ALL ".join(f"SELECT '{c}' AS c" for c in config.REQUIRED_CITIES)
    parts.append(f"SELECT 'addresses', 'missing_cities', count(*), count(*) = 0 FROM ({cities}) r "
                 f"WHERE r.c NOT IN (SELECT city FROM addresses WHERE city IS NOT NULL)")
    for c in PRODUCT_REQUIRED:
        parts.append(f"SELECT 'products', 'null_{c}', count(*) FILTER (WHERE {c} IS NULL), "
                     f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM products")
    parts.append("SELECT 'products', 'row_count', count(*), count(*) >= 3 FROM products")
    return "\nUNION ALL\n".join(parts)


CHECK_DIMENSIONS_SQL = _check_dimensions_sql()


def _observation_rules(anchor: str, price_range, fee_range, eta_range) -> list[tuple[str, Column, Column]]:
    """(rule, applies-to, violated) for every observation rule.

    A value rule applies to available rows whose columns it reads are all
    set; ``checked`` counts those rows and ``violations`` the ones breaking it.
    """
    ok = F.col("restaurant_available")
    price, fee = F.col("price_product"), F.col("delivery_fee")
    lo_eta, hi_eta = F.col("estimated_delivery_min"), F.col("estimated_delivery_max")
    total = F.col("final_price_total")
    rules = [(f"null_{c}", F.lit(True), F.col(c).isNull()) for c in OBSERVATION_REQUIRED]
    rules += [
        ("anchor_price_range", ok & F.col("product_id").isNotNull() & price.isNotNull(),
         (F.col("product_id") == anchor) & ~price.between(*price_range)),
        ("fee_range", ok & fee.isNotNull(), ~fee.between(*fee_range)),
        ("eta_min_range", ok & lo_eta.isNotNull(), ~lo_eta.between(*eta_range)),
        ("eta_order", ok & lo_eta.isNotNull() & hi_eta.isNotNull(), lo_eta > hi_eta),
        ("total_ge_price", ok & total.isNotNull() & price.isNotNull(), total < price),
    ]
    return rules


def check_observations(obs: DataFrame, anchor: str = config.ANCHOR_PRODUCT, price_range=config.ANCHOR_PRICE_RANGE,
                       fee_range=config.FEE_RANGE, eta_range=config.ETA_MIN_RANGE) -> DataFrame:
    """Violations per platform and rule: missing required fields and unrealistic values."""
    rules = _observation_rules(anchor, price_range, fee_range, eta_range)
    aggs = []
    for i, (_, applies, violated) in enumerate(rules):
        aggs += [F.count_if(applies).alias(f"c{i}"), F.count_if(applies & violated).alias(f"v{i}")]
    g = obs.groupBy("platform").agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"v{i}").alias("violations"))
        for i, (name, _, _) in enumerate(rules)
    ]
    return g.select("platform", F.inline(F.array(*rows)))


def _check_observations_sql() -> str:
    lo_p, hi_p = config.ANCHOR_PRICE_RANGE
    lo_f, hi_f = config.FEE_RANGE
    lo_e, hi_e = config.ETA_MIN_RANGE
    rules = [(f"null_{c}", "true", f"{c} IS NULL") for c in OBSERVATION_REQUIRED]
    rules += [
        ("anchor_price_range", "restaurant_available AND product_id IS NOT NULL AND price_product IS NOT NULL",
         f"product_id = 'doble_queso' AND price_product NOT BETWEEN {lo_p} AND {hi_p}"),
        ("fee_range", "restaurant_available AND delivery_fee IS NOT NULL", f"delivery_fee NOT BETWEEN {lo_f} AND {hi_f}"),
        ("eta_min_range", "restaurant_available AND estimated_delivery_min IS NOT NULL",
         f"estimated_delivery_min NOT BETWEEN {lo_e} AND {hi_e}"),
        ("eta_order", "restaurant_available AND estimated_delivery_min IS NOT NULL AND estimated_delivery_max IS NOT NULL",
         "estimated_delivery_min > estimated_delivery_max"),
        ("total_ge_price", "restaurant_available AND final_price_total IS NOT NULL AND price_product IS NOT NULL",
         "final_price_total < price_product"),
    ]
    parts = [
        f"SELECT platform, '{n}' AS rule, count(*) FILTER (WHERE {a}) AS checked, "
        f"count(*) FILTER (WHERE ({a}) AND ({v})) AS violations FROM observations GROUP BY platform"
        for n, a, v in rules
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_OBSERVATIONS_SQL = _check_observations_sql()


def check_completeness(obs: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored run and platform: rows, expected, present, missing and duplicated grid cells, extra rows.

    The grid of a run is its distinct addresses × the product dimension.
    Rows are first reduced to counts per cell, those of combined and of other
    files apart (combined map-side). Only the totals per run and platform then
    choose between the two, so no stored row is shuffled by run.
    """
    kinds = {"combined": F.col("_combined"), "other": ~F.col("_combined")}
    known = dimension(
        products.select(F.col("id").alias("product_id")).distinct().withColumn("_known", F.lit(True)), bound=products
    )
    cells = (
        with_run(obs).groupBy("run_id", "platform", "address_id", "product_id")
        .agg(*(F.count_if(rows).alias(kind) for kind, rows in kinds.items()))
        .join(known, "product_id", "left")
    )
    in_grid = F.col("_known").isNotNull()
    totals = [
        F.struct(
            F.sum(kind).alias("row_count"),
            F.count_if(in_grid & (F.col(kind) > 0)).alias("present_cells"),
            F.count_if(in_grid & (F.col(kind) >= 2)).alias("duplicate_cells"),
            F.sum(F.when(in_grid, 0).otherwise(F.col(kind))).alias("extra_rows"),
        ).alias(kind)
        for kind in kinds
    ]
    addresses = (
        cells.groupBy("run_id", "address_id").agg(*(F.max(F.col(kind) > 0).alias(kind) for kind in kinds))
        .groupBy("run_id").agg(*(F.count_if(F.col(kind)).alias(f"{kind}_addresses") for kind in kinds))
    )
    n_products = products.agg(F.count(F.lit(1)).alias("_products")).withColumn("_k", F.lit(1))
    out = cells.groupBy("run_id", "platform").agg(*totals).join(addresses, "run_id").withColumn("_k", F.lit(1)).join(n_products, "_k")
    chosen = lambda name: F.when(F.col("combined_addresses") > 0, F.col(f"combined{name}")).otherwise(F.col(f"other{name}"))
    expected = chosen("_addresses") * F.col("_products")
    return out.select(
        "run_id",
        "platform",
        chosen(".row_count").cast("long").alias("row_count"),
        expected.cast("long").alias("expected_cells"),
        chosen(".present_cells").alias("present_cells"),
        (expected - chosen(".present_cells")).cast("long").alias("missing_cells"),
        chosen(".duplicate_cells").alias("duplicate_cells"),
        chosen(".extra_rows").cast("long").alias("extra_rows"),
    ).where("row_count > 0")


CHECK_COMPLETENESS_SQL = f"""
WITH {RUN_ROWS_SQL},
cells AS (
  SELECT run_id, platform, address_id, product_id, count(*) AS n,
         product_id IN (SELECT id FROM products) AS known
  FROM run_rows GROUP BY 1, 2, 3, 4
),
ra AS (SELECT run_id, count(DISTINCT address_id) AS a FROM run_rows GROUP BY run_id)
SELECT c.run_id, platform, CAST(sum(n) AS BIGINT) AS row_count,
       any_value(ra.a) * (SELECT count(*) FROM products) AS expected_cells,
       count(*) FILTER (WHERE known) AS present_cells,
       any_value(ra.a) * (SELECT count(*) FROM products) - count(*) FILTER (WHERE known) AS missing_cells,
       count(*) FILTER (WHERE known AND n >= 2) AS duplicate_cells,
       CAST(coalesce(sum(n) FILTER (WHERE NOT known), 0) AS BIGINT) AS extra_rows
FROM cells c JOIN ra ON c.run_id IS NOT DISTINCT FROM ra.run_id
GROUP BY c.run_id, platform
"""


def failure_reasons(obs: DataFrame) -> DataFrame:
    """Failed rows per platform and first line of the error message."""
    first_line = F.split(F.col("error_message"), r"\r\n|\r|\n", 2)[0]
    return (
        obs.where(F.col("scrape_status") == "error")
        .withColumn("reason", strip_ws(first_line))
        .groupBy("platform", "reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("address_id").alias("addresses"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


FAILURE_REASONS_SQL = f"""
SELECT platform, regexp_replace(split_part(replace(replace(error_message, E'\\r\\n', E'\\n'), E'\\r', E'\\n'),
                                           E'\\n', 1), '^{duck.WS}+|{duck.WS}+$', '', 'g') AS reason,
       count(*) AS rows, count(DISTINCT address_id) AS addresses, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM observations WHERE scrape_status = 'error' GROUP BY 1, 2
"""


def late_observations(obs: DataFrame, late_after_minutes: int = config.LATE_AFTER_MINUTES) -> DataFrame:
    """Per run and platform: rows, rows stored long after the run started, and the largest delay."""
    r = obs.withColumn("run_id", run_id("snapshot_file"))
    delay_us = F.timestamp_diff("MICROSECOND", run_start("run_id"), F.col("timestamp"))
    g = r.withColumn("_d", delay_us).groupBy("run_id", "platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") > late_after_minutes * 60_000_000).alias("late_rows"),
        F.max("_d").alias("_max_d"),
    )
    max_minutes = (F.col("_max_d") - F.pmod(F.col("_max_d"), F.lit(60_000_000))) / 60_000_000
    return g.select("run_id", "platform", "rows", "late_rows", max_minutes.cast("long").alias("max_delay_minutes"))


LATE_OBSERVATIONS_SQL = f"""
WITH r AS (
  SELECT *, {duck.RUN_ID} AS run_id,
         date_diff('microsecond', strptime({duck.RUN_ID}, '%Y-%m-%d_%H-%M'), timestamp) AS d
  FROM observations
)
SELECT run_id, platform, count(*) AS rows, count(*) FILTER (WHERE d > 7200000000) AS late_rows,
       CAST(floor(max(d) / 60000000.0) AS BIGINT) AS max_delay_minutes
FROM r GROUP BY run_id, platform
"""


def capture_blockages(visits: DataFrame, elements: DataFrame) -> DataFrame:
    """Longest stretches of consecutive blank visits of a platform in a capture run, and whether another visit followed.

    A visit is blank if its page failed to load or left no text at all. Many in a row that end with the run
    point to blocking, single ones to chance.
    """
    seen = elements.select("visit_id").distinct().withColumn("_seen", F.lit(True))
    run = Window.partitionBy("run_id", "platform")
    blank = F.col("load_error").isNotNull() | F.col("_seen").isNull()
    # Blank visits between the same two good ones have the same number of good ones before them.
    good = F.count_if(~F.col("blank"))
    ordered = visits.join(seen, "visit_id", "left").withColumn("blank", blank).select(
        "*", good.over(run.orderBy("timestamp", "visit_id")).alias("before"), good.over(run).alias("all")
    )
    return ordered.where("blank").groupBy("run_id", "platform", "before").agg(
        F.min(F.struct("timestamp", "visit_id"))["visit_id"].alias("first_visit_id"), F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"), F.count("*").alias("blank_visits"), F.count("load_error").alias("load_errors"),
        F.count_distinct("address_id").alias("addresses"), (F.first("all") > F.col("before")).alias("recovered"),
    ).select("first_visit_id", "run_id", "platform", "started_at", "ended_at", "blank_visits", "load_errors", "addresses", "recovered")


CAPTURE_BLOCKAGES_SQL = """
WITH v AS (
  SELECT *, load_error IS NOT NULL OR visit_id NOT IN (SELECT visit_id FROM elements) AS blank,
         row_number() OVER (PARTITION BY run_id, platform ORDER BY timestamp, visit_id) AS i,
         count(*) OVER (PARTITION BY run_id, platform) AS n
  FROM visits),
b AS (SELECT *, i - row_number() OVER (PARTITION BY run_id, platform ORDER BY i) AS stretch FROM v WHERE blank)
SELECT arg_min(visit_id, i) AS first_visit_id, run_id, platform, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS blank_visits,
       count(load_error) AS load_errors, count(DISTINCT address_id) AS addresses, max(i) < any_value(n) AS recovered
FROM b GROUP BY run_id, platform, stretch
"""
