"""Prices far from what a product usually costs on its platform.

Exact medians come from a histogram: rows shrink to one count per distinct price
already inside each map task, and a running count over the prices finds the middle.
So the rows of a popular product never meet in one task, only its distinct prices do.
The second median, of the distances from the first, reads the same histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions import duck
from canasta.functions.joins import dimension
from canasta.operators.cells import usable_cells

GROUP = ("platform", "product_id")
# A price is set aside when it lies more than this many median distances from the median.
SPREADS = 5
REASON = "price far from the platform's usual price of the product"


def weighted_median(histogram: DataFrame, group: tuple[str, ...], value: str, times: str) -> DataFrame:
    """(group, median) of the decimal ``value``, each standing ``times`` over; an even number of values gives the mean of the middle two."""
    counts = histogram.groupBy(*group, value).agg(F.sum(times).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*group).orderBy(value))
    ranked = counts.select("*", upto.alias("_upto"), F.sum("_n").over(Window.partitionBy(*group)).alias("_all"))
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(value)))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col(value)))
    return ranked.groupBy(*group).agg(((lower + upper) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(15,4)").alias("median"))


def usual_prices(cells: DataFrame) -> DataFrame:
    """(platform, product_id, typical_price, spread): the median price, and the median distance from it."""
    histogram = cells.where("price_product is not null").groupBy(*GROUP, "price_product").agg(F.count("*").alias("times"))
    typical = weighted_median(histogram, GROUP, "price_product", "times").withColumnRenamed("median", "typical_price")
    distances = histogram.join(typical, [*GROUP]).withColumn("distance", F.abs(F.col("price_product") - F.col("typical_price")))
    spread = weighted_median(distances, GROUP, "distance", "times").withColumnRenamed("median", "spread")
    return typical.join(spread, [*GROUP])


def split_price_outliers(cells: DataFrame, spreads: int = SPREADS) -> tuple[DataFrame, DataFrame]:
    """(outliers, clean): the priced rows of ``cells``, those far from the usual price apart with a ``reason``.

    Where half of all prices are the same, the spread is zero and every other price is an outlier.
    Rows without a price are in neither.
    """
    usual = dimension(usual_prices(cells))
    rows = cells.where("price_product is not null").join(usual, [*GROUP])
    far = F.abs(F.col("price_product") - F.col("typical_price")) > F.col("spread") * spreads
    off = (F.col("price_product") - F.col("typical_price")).cast("double") * 100
    deviation = F.try_divide(off, F.col("typical_price").cast("double"))
    outliers = rows.where(far).select(*cells.columns, F.col("typical_price").cast("decimal(14,3)").alias("typical_price"),
                                      deviation.alias("deviation_pct"), F.lit(REASON).alias("reason"))
    return outliers, rows.where(~far).select(*cells.columns)


def quarantine_price_outliers(obs: DataFrame, platforms: DataFrame, out_dir: str) -> DataFrame:
    """Write the priced cells as a ``clean`` and a ``quarantine`` table below ``out_dir``; returns the quarantined prices.

    The clean table keeps all observation columns, so every comparison can run on it.
    """
    spark = obs.sparkSession
    # One row per cell of a run, kept because the medians and both tables are made from it.
    usable_cells(obs, platforms).write.parquet(f"{out_dir}/cells")
    outliers, clean = split_price_outliers(spark.read.parquet(f"{out_dir}/cells"))
    outliers.write.parquet(f"{out_dir}/quarantine")
    clean.write.parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/quarantine").select(
        "run_id", "platform", "address_id", "product_id", "price_product", "typical_price", "deviation_pct"
    )


PRICE_OUTLIERS_SQL = f"""
WITH {duck.CELL_ROWS},
priced AS (SELECT * FROM usable WHERE price_product IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY platform, product_id ORDER BY price_product) AS r,
                  count(*) OVER (PARTITION BY platform, product_id) AS n FROM priced),
typical AS (SELECT platform, product_id, CAST(sum(CAST(price_product * 100 AS BIGINT)) * (2 // count(*)) AS BIGINT) AS twice
            FROM ranked WHERE 2 * r IN (n, n + 1, n + 2) GROUP BY ALL),
away AS (SELECT p.*, t.twice, abs(2 * CAST(price_product * 100 AS BIGINT) - t.twice) AS d FROM priced p JOIN typical t USING (platform, product_id)),
far AS (SELECT *, row_number() OVER (PARTITION BY platform, product_id ORDER BY d) AS r,
               count(*) OVER (PARTITION BY platform, product_id) AS n FROM away),
spread AS (SELECT platform, product_id, sum(d) * (2 // count(*)) AS twice_d FROM far WHERE 2 * r IN (n, n + 1, n + 2) GROUP BY ALL)
SELECT run_id, platform, address_id, product_id, price_product, CAST(CAST(twice AS DECIMAL(18,3)) / 200 AS DECIMAL(14,3)) AS typical_price,
       100 * (CAST(price_product AS DOUBLE) - twice / 200.0) / nullif(twice / 200.0, 0) AS deviation_pct
FROM away JOIN spread USING (platform, product_id) WHERE 2 * d > {SPREADS} * twice_d
"""
