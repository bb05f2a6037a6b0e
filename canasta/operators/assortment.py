"""Menu items that every platform sells but the product list doesn't cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions import duck
from canasta.functions.joins import dimension
from canasta.functions.numeric import money_mean
from canasta.functions.text import WS, menu_price, strip_ws

# The name on a menu item ends where the line, a price or a separator begins.
NAME_END = r"[\n\r$·]"


def plain_name(text: Column) -> Column:
    """``text`` in lower case, trimmed, with single blanks."""
    return F.lower(F.regexp_replace(strip_ws(text), f"{WS}+", " "))


def product_list_candidates(elements: DataFrame, platforms: DataFrame, products: DataFrame) -> DataFrame:
    """Per restaurant, the item names found on every platform that hold no search term of the restaurant's products.

    ``visits`` counts the visits that showed the item, ``avg_price`` is the mean of its shown prices. On each
    page only the items found by the first selector that found any count, and repeated rows count once.
    """
    wanted = dimension(platforms.select("platform"))
    items = elements.where("role = 'menu_item'").join(wanted, "platform", "left_semi")
    page = Window.partitionBy("visit_id", "card_pos")
    columns = ["visit_id", "card_pos", "platform", "restaurant", "selector_rank", "dom_pos", "text"]
    items = items.select(*columns).distinct().withColumn("first", F.min("selector_rank").over(page)).where("selector_rank = first and text is not null")
    items = items.select("platform", "restaurant", "visit_id", plain_name(F.regexp_substr("text", F.lit(f"^[^{NAME_END[1:]}+"))).alias("item_name"),
                         menu_price("text").alias("price")).where("item_name <> ''")
    # Names repeat over thousands of visits, so they are counted first and compared with the search terms after.
    found = items.groupBy("restaurant", "item_name").agg(
        F.count_distinct("platform").alias("found_on"), F.count_distinct("visit_id").alias("visits"), money_mean("price").alias("avg_price")
    )
    names = F.when(F.size("search_terms") > 0, F.col("search_terms")).otherwise(F.array("name"))
    terms = products.select("restaurant", F.explode(names).alias("term")).select("restaurant", plain_name(F.col("term")).alias("term")).where("term is not null")
    terms = terms.groupBy("restaurant").agg(F.collect_set("term").alias("terms"))
    covered = F.coalesce(F.exists("terms", lambda term: F.col("item_name").contains(term)), F.lit(False))
    everywhere = found.join(F.broadcast(platforms.agg(F.count_distinct("platform").alias("platforms"))), F.col("found_on") == F.col("platforms"))
    return everywhere.join(dimension(terms, bound=products), "restaurant", "left").where(~covered).select("restaurant", "item_name", "visits", "avg_price")


PRODUCT_LIST_CANDIDATES_SQL = rf"""
WITH items AS (
  SELECT DISTINCT e.* FROM elements e
  WHERE role = 'menu_item' AND platform IN (SELECT platform FROM platforms)
  QUALIFY selector_rank = min(selector_rank) OVER (PARTITION BY visit_id, card_pos)),
named AS (
  SELECT *, lower(regexp_replace(regexp_replace(regexp_extract(text, '^[^\n\r$·]*'), '^{duck.WS}+|{duck.WS}+$', '', 'g'), '{duck.WS}+', ' ', 'g')) AS item_name,
         try_cast(replace(regexp_extract(text, '\${duck.WS}*([0-9,]+(?:\.[0-9]+)?)', 1), ',', '') AS DECIMAL(18,2)) AS price
  FROM items WHERE text IS NOT NULL),
terms AS (
  SELECT restaurant, lower(regexp_replace(regexp_replace(t, '^{duck.WS}+|{duck.WS}+$', '', 'g'), '{duck.WS}+', ' ', 'g')) AS term
  FROM (SELECT restaurant, unnest(CASE WHEN len(search_terms) > 0 THEN search_terms ELSE [name] END) AS t FROM products))
SELECT restaurant, item_name, count(DISTINCT visit_id) AS visits, {duck.money_mean('price')} AS avg_price
FROM named n
WHERE item_name <> '' AND NOT EXISTS (SELECT 1 FROM terms t WHERE t.restaurant = n.restaurant AND contains(item_name, term))
GROUP BY ALL HAVING count(DISTINCT platform) = (SELECT count(DISTINCT platform) FROM platforms)
"""
