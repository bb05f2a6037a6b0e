"""Bounded-memory approximate aggregates: price percentiles and distinct counts.

``percentile_approx`` keeps a fixed-size quantile summary per group and
``approx_count_distinct`` a HyperLogLog++ sketch, both merged map-side, so
neither grows with the number of rows or distinct values in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.functions.snapshots import week_start
from canasta.operators.measures import valid

# Quantile summary accuracy: rank error at most n / accuracy (0.1% here, well
# inside a 1% rank tolerance).
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01


def approx_price_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per platform and product, with the exact count."""
    base = valid(obs).where(F.col("price_product").isNotNull())
    q = F.percentile_approx("price_product", [0.1, 0.5, 0.9], accuracy)
    g = base.groupBy("platform", "product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "platform",
        "product_id",
        "n",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
    )


def approx_distinct_counts(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Weekly row count and estimated distinct addresses and address-product cells per platform."""
    cell = F.when(
        F.col("address_id").isNotNull() & F.col("product_id").isNotNull(),
        F.xxhash64("address_id", "product_id"),
    )
    return (
        obs.withColumn("week_start", week_start("timestamp"))
        .groupBy("platform", "week_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("address_id", rsd).cast("double").alias("addresses"),
            F.approx_count_distinct(cell, rsd).cast("double").alias("cells"),
        )
    )
