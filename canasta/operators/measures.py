"""Row-level measures shared by every comparison, and the total-cost rule.

Valid rows are those with the store available. Failed captures keep
``restaurant_available`` true, so error rows count as valid and stay in every
rate's denominator; ``exclude_errors`` drops them where a caller wants that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.functions.joins import dimension
from canasta.functions.numeric import eta_sum


def valid(df: DataFrame, exclude_errors: bool = False) -> DataFrame:
    out = df.where(F.col("restaurant_available"))
    if exclude_errors:
        out = out.where(F.col("scrape_status") != "error")
    return out


def segment(df: DataFrame, **equals) -> DataFrame:
    """Rows matching every given column: a value means equality, a list or tuple means membership.

    ``segment(obs, city="San Aurelio", platform=["veloz", "antojo"])``; NULL values never match.
    """
    out = df
    for name, value in equals.items():
        c = F.col(name)
        out = out.where(c.isin(*value) if isinstance(value, (list, tuple, set)) else c == value)
    return out


def eta_mid() -> Column:
    """(min + max) / 2 minutes, NULL if either bound is NULL."""
    return eta_sum("estimated_delivery_min", "estimated_delivery_max") / 2.0


def is_free() -> Column:
    """Free delivery: fee exactly 0; a NULL fee is not free."""
    return F.coalesce(F.col("delivery_fee") == 0, F.lit(False))


def promo_count() -> Column:
    """Number of promotion strings on the row, blank ones included."""
    return F.coalesce(F.size("discounts_active"), F.lit(0)).cast("int")


def with_labels(df: DataFrame, platforms: DataFrame, zone_labels: dict[str, str] | None = None,
                keep_code: bool = False) -> DataFrame:
    """Add ``platform_label`` (from the platforms table) and, given a mapping, ``zone_label``.

    An unknown code gives NULL, or the code itself with ``keep_code``. The
    zone mapping is a literal map in the plan, so no join is needed.
    """
    labels = dimension(platforms.select("platform", F.col("label").alias("platform_label")))
    out = df.join(labels, "platform", "left")
    if keep_code:
        out = out.withColumn("platform_label", F.coalesce("platform_label", "platform"))
    if zone_labels is not None:
        pairs = [F.lit(x) for kv in sorted(zone_labels.items()) for x in kv]
        label = F.try_element_at(F.create_map(*pairs), F.col("zone_type"))
        out = out.withColumn("zone_label", F.coalesce(label, F.col("zone_type")) if keep_code else label)
    return out


def observation_measures(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per-row label, ETA midpoint, free flag and promotion count, rows unchanged."""
    labels = dimension(platforms.select("platform", F.col("label").alias("platform_label")))
    return obs.join(labels, "platform", "left").select(
        "snapshot_file",
        "platform",
        "address_id",
        "product_id",
        "timestamp",
        "platform_label",
        eta_mid().alias("eta_mid"),
        is_free().alias("is_free"),
        promo_count().alias("promo_count"),
    )


OBSERVATION_MEASURES_SQL = """
SELECT o.snapshot_file, o.platform, o.address_id, o.product_id, o.timestamp,
       p.label AS platform_label,
       (CAST(estimated_delivery_min AS BIGINT) + estimated_delivery_max) / 2.0 AS eta_mid,
       coalesce(delivery_fee = 0, false) AS is_free,
       CAST(coalesce(len(discounts_active), 0) AS INTEGER) AS promo_count
FROM observations o LEFT JOIN platforms p ON o.platform = p.platform
"""


def service_and_total(price: Column, fee: Column, rate: Column) -> tuple[Column, Column]:
    """Service fee = price × rate and total = price + fee + service, both to cents.

    Both stay NULL unless the price is set and non-zero, the fee is set and
    the platform has a rate.
    """
    ok = price.isNotNull() & (price != 0) & fee.isNotNull() & rate.isNotNull()
    service = F.when(ok, F.round(price * rate, 2).cast("decimal(12,2)"))
    total = F.when(ok, F.round(price + fee + service, 2).cast("decimal(12,2)"))
    return service, total


def total_cost_recompute(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Recompute service fee and total from the platform's rate; flag disagreements."""
    rates = dimension(platforms.select("platform", F.col("service_rate").alias("_rate")))
    joined = obs.join(rates, "platform", "left")
    service, total = service_and_total(F.col("price_product"), F.col("delivery_fee"), F.col("_rate"))
    out = joined.select(
        "snapshot_file",
        "platform",
        "address_id",
        "product_id",
        "timestamp",
        "service_fee",
        "final_price_total",
        service.alias("service_calc"),
        total.alias("total_calc"),
    )
    return out.withColumn(
        "matches",
        F.col("service_fee").eqNullSafe(F.col("service_calc")) & F.col("final_price_total").eqNullSafe(F.col("total_calc")),
    )


TOTAL_COST_RECOMPUTE_SQL = """
WITH r AS (
  SELECT o.*, p.service_rate AS rate,
         (price_product IS NOT NULL AND price_product <> 0 AND delivery_fee IS NOT NULL
          AND p.service_rate IS NOT NULL) AS ok
  FROM observations o LEFT JOIN platforms p ON o.platform = p.platform
), c AS (
  SELECT *, CASE WHEN ok THEN CAST(round(price_product * rate, 2) AS DECIMAL(12,2)) END AS service_calc
  FROM r
)
SELECT snapshot_file, platform, address_id, product_id, timestamp, service_fee, final_price_total,
       service_calc,
       CASE WHEN ok THEN CAST(round(price_product + delivery_fee + service_calc, 2) AS DECIMAL(12,2)) END AS total_calc,
       (service_fee IS NOT DISTINCT FROM service_calc
        AND final_price_total IS NOT DISTINCT FROM
            CASE WHEN ok THEN CAST(round(price_product + delivery_fee + service_calc, 2) AS DECIMAL(12,2)) END) AS matches
FROM c
"""
