"""What a whole order costs, and how prices move over months on the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions import duck
from canasta.functions.joins import dimension
from canasta.operators.cells import usable_cells

ORDER = ("run_id", "address_id", "restaurant")


def order_totals(obs: DataFrame, platforms: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order and platform that can fill it: (run_id, address_id, restaurant, platform, fee, total).

    An order is one of each product of a restaurant at one address in one run. A platform can fill it
    if it has a price for every one of these products and a delivery fee for any of them. The fee is paid
    once (the largest shown), and the service fee is taken from the subtotal.
    """
    menu = products.select(F.col("id").alias("product_id"), "restaurant")
    sizes = menu.groupBy("restaurant").agg(F.count("*").alias("size"))
    priced = usable_cells(obs, platforms).where("price_product > 0").drop("restaurant").join(dimension(menu), "product_id")
    # The fee may stand on a product without a price, but then the order can't be filled anyway.
    baskets = priced.groupBy(*ORDER, "platform").agg(
        F.count("*").alias("found"), F.sum("price_product").alias("subtotal"), F.max("delivery_fee").alias("fee")
    )
    rates = platforms.select("platform", "service_rate")
    service = F.round(F.col("subtotal") * F.col("service_rate"), 2)
    return (
        baskets.join(dimension(sizes, bound=products), "restaurant").where("found = size and fee is not null")
        .join(dimension(rates), "platform")
        .select(*ORDER, "platform", "fee", (F.col("subtotal") + F.col("fee") + service).cast("decimal(18,2)").alias("total"))
    )


def order_basket_cost(obs: DataFrame, platforms: DataFrame, products: DataFrame) -> DataFrame:
    """Per restaurant and platform, the mean total of the orders that two or more platforms can fill, and how often it is the lowest."""
    order = Window.partitionBy(*ORDER)
    compared = order_totals(obs, platforms, products).select(
        "*", F.count("*").over(order).alias("fillers"), F.min("total").over(order).alias("lowest")
    ).where("fillers > 1")
    total, rows = F.sum("total").cast("double"), F.count("*")
    return compared.groupBy("restaurant", "platform").agg(
        rows.alias("orders"), (total / rows).alias("avg_total"), (F.sum("fee").cast("double") * 100 / total).alias("fee_pct"),
        (F.count_if(F.col("total") == F.col("lowest")) * 100 / rows).alias("cheapest_pct"),
    )


ORDER_BASKET_COST_SQL = f"""
WITH {duck.CELL_ROWS},
sizes AS (SELECT restaurant, count(*) AS size FROM products GROUP BY ALL),
baskets AS (
  SELECT run_id, address_id, p.restaurant, u.platform, sum(price_product) AS subtotal, max(delivery_fee) AS fee, any_value(size) AS size
  FROM usable u JOIN products p ON u.product_id = p.id JOIN sizes s ON s.restaurant = p.restaurant
  GROUP BY run_id, address_id, p.restaurant, u.platform
  HAVING count(*) FILTER (WHERE price_product > 0) = any_value(size) AND max(delivery_fee) IS NOT NULL),
totals AS (SELECT b.*, subtotal + fee + CAST(round(subtotal * service_rate, 2) AS DECIMAL(18,2)) AS total
           FROM baskets b JOIN platforms USING (platform)),
compared AS (SELECT *, count(*) OVER o AS n, min(total) OVER o AS lowest FROM totals WINDOW o AS (PARTITION BY run_id, address_id, restaurant))
SELECT restaurant, platform, count(*) AS orders, CAST(sum(total) AS DOUBLE) / count(*) AS avg_total,
       100 * CAST(sum(fee) AS DOUBLE) / CAST(sum(total) AS DOUBLE) AS fee_pct,
       100.0 * CAST(count(*) FILTER (WHERE total = lowest) AS DOUBLE) / count(*) AS cheapest_pct
FROM compared WHERE n > 1 GROUP BY restaurant, platform
"""


def monthly_price_index(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per platform and month, the mean price change of products at addresses priced in this month and the platform's last one with prices.

    The change is a geometric mean, so that a rise and its reversal cancel out. The index chains the
    changes from 100 and starts again at 100 in a month that shares no product and address with the one before.
    """
    month = F.substring("run_id", 1, 7).alias("month")
    cents = (F.col("price_product") * 100).cast("long")
    prices = (
        usable_cells(obs, platforms).where("price_product > 0")
        .groupBy("platform", "address_id", "product_id", month).agg((F.sum(cents) / F.count("*")).alias("price"))
    )
    cell, series = Window.partitionBy("platform", "address_id", "product_id").orderBy("month"), Window.partitionBy("platform").orderBy("month")
    steps = prices.select(
        "platform", "month", F.lag("month").over(cell).alias("before"), F.ln(F.col("price") / F.lag("price").over(cell)).alias("step")
    )
    # A cell can have skipped a month of its platform; only steps from the platform's last month count.
    by_gap = steps.groupBy("platform", "month", "before").agg(F.count("step").alias("n"), F.sum("step").alias("steps"))
    months = by_gap.select("platform", "month").distinct().withColumn("last", F.lag("month").over(series))
    matched = F.col("before") == F.col("last")
    changes = by_gap.join(months, ["platform", "month"]).groupBy("platform", "month").agg(
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched_cells"), F.sum(F.when(matched, F.col("steps"))).alias("steps")
    )
    change = F.try_divide("steps", "matched_cells")
    chain = changes.select("*", change.alias("change"), F.count_if(F.col("matched_cells") == 0).over(series).alias("chain"))
    total = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.partitionBy("platform", "chain").orderBy("month"))
    return chain.select("platform", "month", "matched_cells", (F.expm1("change") * 100).alias("change_pct"), (F.exp(total) * 100).alias("price_index"))


MONTHLY_PRICE_INDEX_SQL = f"""
WITH RECURSIVE {duck.CELL_ROWS},
prices AS (SELECT platform, address_id, product_id, run_id[1:7] AS month, CAST(sum(price_product) AS DOUBLE) / count(*) AS price
           FROM usable WHERE price_product > 0 GROUP BY ALL),
months AS (SELECT platform, month, row_number() OVER (PARTITION BY platform ORDER BY month) AS i FROM (SELECT DISTINCT platform, month FROM prices)),
changes AS (
  SELECT m.platform, m.month, m.i, count(b.price) AS matched, exp(avg(ln(a.price / b.price))) AS g
  FROM months m JOIN prices a ON a.platform = m.platform AND a.month = m.month
  LEFT JOIN months l ON l.platform = m.platform AND l.i = m.i - 1
  LEFT JOIN prices b ON b.platform = l.platform AND b.month = l.month AND b.address_id = a.address_id AND b.product_id = a.product_id
  GROUP BY ALL),
chain AS (
  SELECT *, 100.0::DOUBLE AS price_index FROM changes WHERE i = 1
  UNION ALL SELECT c.*, coalesce(p.price_index * c.g, 100.0) FROM chain p JOIN changes c ON c.platform = p.platform AND c.i = p.i + 1)
SELECT platform, month, matched AS matched_cells, 100 * (g - 1) AS change_pct, price_index FROM chain
"""
