"""From captured page text to store metadata, product prices and failure rows.

Input is the capture layout: ``visits`` (one store search of a platform for a
restaurant at an address in a run) and ``elements`` (text found on the
visit's pages, with the listing card it belongs to, which of the page's
alternative selectors found it, and its position in page order).

Every per-visit decision is an aggregate keyed by ``visit_id`` (and card):
a page is a bounded group, so the hot address only contributes many small
groups. The ordered picks of the capture ("first selector that matched",
"first card naming the store", "first matching menu item") are ``min`` of a
struct whose leading fields are the ordering keys, which Spark combines
map-side like any other aggregate. Dimensions (platforms, products) join by
key and are small enough for the planner to broadcast, so the skewed
``restaurant`` key never drives a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta.config import MAX_PROMOTIONS
from canasta.functions import duck
from canasta.functions.joins import dimension, expand
from canasta.functions.numeric import round_ratio
from canasta.functions.snapshots import run_start, week_start
from canasta.functions.text import eta_bounds, fee_by_profile, menu_price, strip_ws

SELECTED_ROLES = ("store_card", "fee", "eta", "menu_item")
# Elements equal in these columns are copies of one page node.
COPY_KEY = ("visit_id", "role", "selector_rank", "dom_pos")


def _first(struct_fields: list[Column]) -> Column:
    """The smallest struct of the group: an ordered pick on its leading fields."""
    return F.min(F.struct(*struct_fields))


def first_matching_source(elements: DataFrame) -> DataFrame:
    """Elements found by the first selector that found anything, per visit and role.

    Store cards are grouped per visit; fee, ETA and menu items per visit and
    card. Promotions are not selected this way. Exact repeated rows collapse.
    """
    # Copies collapse first (a partial aggregate per map task), so however many
    # copies a node has, each window group holds one page's elements.
    e = (
        elements.where(F.col("role").isin(*SELECTED_ROLES))
        .select("visit_id", "role", "card_pos", "selector_rank", "dom_pos", "text")
        .dropDuplicates(list(COPY_KEY))
    )
    card_group = F.when(F.col("role") != "store_card", F.col("card_pos"))
    w = Window.partitionBy("visit_id", "role", card_group)
    kept = e.withColumn("_min_rank", F.min("selector_rank").over(w)).where(F.col("selector_rank") == F.col("_min_rank"))
    return kept.drop("_min_rank")


FIRST_MATCHING_SOURCE_SQL = """
SELECT DISTINCT visit_id, role, card_pos, selector_rank, dom_pos, text FROM (
  SELECT *, min(selector_rank) OVER (PARTITION BY visit_id, role,
                                     CASE WHEN role <> 'store_card' THEN card_pos END) AS mr
  FROM elements WHERE role IN ('store_card', 'fee', 'eta', 'menu_item')
) WHERE selector_rank = mr
"""


def _first_text(elements: DataFrame, role: str) -> DataFrame:
    """Per (visit, card): text of the smallest-dom_pos element of the first matching selector."""
    pick = (
        elements.where(F.col("role") == role)
        .groupBy("visit_id", "card_pos")
        .agg(_first([F.col("selector_rank"), F.col("dom_pos"), F.col("text"), F.col("platform")]).alias("_p"))
    )
    return pick.select("visit_id", "card_pos", F.col("_p.platform").alias("platform"), F.col("_p.text").alias("text"))


def extract_fees(elements: DataFrame, platforms: DataFrame) -> DataFrame:
    """Delivery fee of each visited store page, read by the fee-text rule of its platform's profile."""
    profiles = dimension(platforms.select("platform", "profile"))
    fees = _first_text(elements, "fee").join(profiles, "platform", "left")
    return fees.select(
        "visit_id",
        "card_pos",
        "platform",
        F.col("text").alias("fee_text"),
        fee_by_profile(F.col("text"), F.col("profile")).alias("delivery_fee"),
    )


def extract_etas(elements: DataFrame) -> DataFrame:
    """Delivery-time range of each visited store page."""
    etas = _first_text(elements, "eta")
    lo, hi = eta_bounds(F.col("text"))
    return etas.select("visit_id", "card_pos", F.col("text").alias("eta_text"), lo.alias("eta_min"), hi.alias("eta_max"))


def selected_menu_items(elements: DataFrame) -> DataFrame:
    """Menu items of the first matching selector per (visit, card), repeats collapsed, with their price."""
    w = Window.partitionBy("visit_id", "card_pos")
    items = (
        elements.where(F.col("role") == "menu_item")
        .select("visit_id", "role", "card_pos", "selector_rank", "dom_pos", "restaurant", "text")
        .dropDuplicates(list(COPY_KEY))
    )
    kept = items.withColumn("_min_rank", F.min("selector_rank").over(w)).where(F.col("selector_rank") == F.col("_min_rank"))
    return (
        kept.select("visit_id", "card_pos", "dom_pos", "restaurant", "text")
        .dropDuplicates(["visit_id", "card_pos", "dom_pos"])
        .withColumn("price", menu_price(F.col("text")))
    )


def extract_menu_prices(elements: DataFrame) -> DataFrame:
    """The '$' price shown on each selected menu item (NULL when it shows none)."""
    return selected_menu_items(elements).select("visit_id", "card_pos", "dom_pos", "text", "price")


def collect_promotions(elements: DataFrame, max_items: int = 5) -> DataFrame:
    """Per visited store page: distinct stripped promotion texts longer than 2 characters, sorted, first 5."""
    text = strip_ws(F.col("text"))
    keep = F.when(F.length(text) > 2, text)
    return (
        elements.where(F.col("role") == "promo")
        .groupBy("visit_id", "card_pos")
        .agg(F.slice(F.array_sort(F.collect_set(keep)), 1, max_items).alias("promotions"))
    )


COLLECT_PROMOTIONS_SQL = f"""
SELECT visit_id, card_pos,
       coalesce(list_sort(list(DISTINCT t) FILTER (WHERE length(t) > 2))[1:5], []) AS promotions
FROM (SELECT visit_id, card_pos, regexp_replace(text, '^{duck.WS}+|{duck.WS}+$', '', 'g') AS t
      FROM elements WHERE role = 'promo')
GROUP BY visit_id, card_pos
"""


def _names_store(text: Column, restaurant: Column) -> Column:
    return F.coalesce(F.lower(text).contains(F.lower(restaurant)), F.lit(False))


def match_store(elements: DataFrame) -> DataFrame:
    """Chosen listing card per visit: the first card naming the restaurant, else the first card.

    Only the cards of the first selector that found any are considered;
    ``matched`` tells whether the choice named the restaurant. Visits without
    store cards get no row (the store was not found).
    """
    cards = elements.where(F.col("role") == "store_card")
    pick = cards.groupBy("visit_id").agg(
        _first(
            [
                F.col("selector_rank"),
                (~_names_store(F.col("text"), F.col("restaurant"))).alias("unmatched"),
                F.col("dom_pos"),
                F.col("card_pos"),
                F.col("restaurant"),
                F.col("platform"),
            ]
        ).alias("_p")
    )
    return pick.select(
        "visit_id",
        F.col("_p.card_pos").alias("card_pos"),
        (~F.col("_p.unmatched")).alias("matched"),
        F.col("_p.restaurant").alias("restaurant"),
        F.col("_p.platform").alias("platform"),
    )


MATCH_STORE_SQL = """
SELECT visit_id, card_pos, matched FROM (
  SELECT visit_id, card_pos, coalesce(contains(lower(text), lower(restaurant)), false) AS matched,
         row_number() OVER (PARTITION BY visit_id ORDER BY selector_rank,
                            coalesce(contains(lower(text), lower(restaurant)), false) DESC, dom_pos) AS rn
  FROM elements WHERE role = 'store_card'
) WHERE rn = 1
"""


def product_terms(products: DataFrame) -> DataFrame:
    """Products with search terms defaulted to the product name."""
    terms = F.when(F.coalesce(F.size("search_terms"), F.lit(0)) > 0, F.col("search_terms")).otherwise(
        F.array(F.col("name"))
    )
    return products.withColumn("search_terms", terms)


def page_results(elements: DataFrame, platforms: DataFrame | None = None) -> DataFrame:
    """Per visit, in one aggregate: chosen card, fee, ETA, promotions and the priced menu items.

    Elements are shuffled once by ``visit_id`` and each page (a group bounded
    by what one store page shows) is collected into an array; the capture
    rules then run as JVM higher-order functions over that array, with the
    same semantics as the single-rule operators above.
    """
    price = F.when(F.col("role") == "menu_item", menu_price(F.col("text")))
    # Only text that a rule reads later is moved: a card counts by whether it names the store, a menu item without price by its selector.
    read_later = F.col("role").isin("fee", "eta", "promo") | price.isNotNull()
    item = F.struct(
        F.col("role"),
        F.col("card_pos"),
        F.col("selector_rank"),
        F.col("dom_pos"),
        F.when(read_later, F.col("text")).alias("text"),
        ((F.col("role") == "store_card") & ~_names_store(F.col("text"), F.col("restaurant"))).alias("unmatched"),
        price.alias("price"),
    )
    # collect_set drops exact copies inside each map task's partial aggregate.
    pages = elements.groupBy("visit_id").agg(
        F.collect_set(item).alias("_items"), F.first("platform").alias("_pf"), F.first("restaurant").alias("_rest")
    )

    def of_role(role: str, card: Column | None = None) -> Column:
        if card is None:
            return F.filter("_items", lambda x: x["role"] == role)
        return F.filter("_items", lambda x: (x["role"] == role) & (x["card_pos"] == card))

    cards = F.transform(
        of_role("store_card"),
        lambda x: F.struct(x["selector_rank"], x["unmatched"], x["dom_pos"], x["card_pos"]),
    )
    chosen = F.array_min(cards)
    pages = pages.withColumn("_chosen", chosen).withColumn("card_pos", F.col("_chosen.card_pos"))
    card = F.col("card_pos")

    def first_text(role: str) -> Column:
        picks = F.transform(of_role(role, card), lambda x: F.struct(x["selector_rank"], x["dom_pos"], x["text"]))
        return F.array_min(picks)["text"]

    promos = F.transform(of_role("promo", card), lambda x: strip_ws(x["text"]))
    promos = F.slice(F.array_sort(F.array_distinct(F.filter(promos, lambda t: F.length(t) > 2))), 1, MAX_PROMOTIONS)
    menu = of_role("menu_item", card)
    min_rank = F.array_min(F.transform(menu, lambda x: x["selector_rank"]))
    priced = F.filter(menu, lambda x: (x["selector_rank"] == min_rank) & x["price"].isNotNull())
    pages = pages.select(
        "visit_id",
        "card_pos",
        (~F.col("_chosen.unmatched")).alias("matched"),
        F.col("_pf").alias("platform"),
        F.col("_rest").alias("restaurant"),
        first_text("fee").alias("fee_text"),
        first_text("eta").alias("eta_text"),
        promos.alias("promotions"),
        F.transform(priced, lambda x: F.struct(x["dom_pos"].alias("dom_pos"), F.lower(x["text"]).alias("low"),
                                               x["price"].alias("price"))).alias("menu"),
    )
    if platforms is None:
        pages = pages.withColumn("profile", F.lit(None).cast("string"))
    else:
        pages = pages.join(dimension(platforms.select("platform", "profile")), "platform", "left")
    lo, hi = eta_bounds(F.col("eta_text"))
    return pages.select(
        "visit_id",
        "platform",
        "restaurant",
        "card_pos",
        "matched",
        fee_by_profile(F.col("fee_text"), F.col("profile")).alias("delivery_fee"),
        lo.alias("eta_min"),
        hi.alias("eta_max"),
        "promotions",
        "menu",
    )


def first_term_match(menu: Column, terms: Column) -> Column:
    """(dom_pos, price) of the first priced menu item (page order) containing one of the lower-cased terms."""
    hits = F.filter(menu, lambda m: F.exists(terms, lambda t: m["low"].contains(t)))
    return F.array_min(F.transform(hits, lambda m: F.struct(m["dom_pos"].alias("dom_pos"), m["price"].alias("price"))))


def match_products(elements: DataFrame, products: DataFrame) -> DataFrame:
    """Menu price of each product of the visit's restaurant on the chosen store page.

    The first selected menu item (page order) that contains a search term and
    shows a '$' price gives ``price`` and ``item_dom_pos``; NULL otherwise.
    Built on ``page_results``: one shuffle of the elements by visit, then a
    join to the products of the visit's restaurant (a broadcast dimension).
    """
    # Fee, ETA and promotion text plays no part, so it isn't shuffled.
    needed = elements.where(F.col("role").isin("store_card", "menu_item"))
    pages = page_results(needed).where(F.col("card_pos").isNotNull())
    prods = dimension(
        product_terms(products).select(
            F.col("id").alias("product_id"), "restaurant", F.transform("search_terms", F.lower).alias("_terms")
        )
    )
    # The pick is computed once into a column and then split, not once per field.
    hits = (
        pages.select("visit_id", "platform", "restaurant", "menu")
        .join(prods, "restaurant")
        .withColumn("_hit", first_term_match(F.col("menu"), F.col("_terms")))
    )
    return hits.select(
        "visit_id", "platform", "product_id", F.col("_hit.dom_pos").alias("item_dom_pos"),
        F.col("_hit.price").alias("price"),
    )


def menu_match_rate(elements: DataFrame, products: DataFrame) -> DataFrame:
    """How often each product's menu price is found, per platform."""
    found = match_products(elements, products)
    g = found.groupBy("platform", "product_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("price").alias("found")
    )
    return g.withColumn("found_pct", round_ratio(F.col("found") * 100, F.col("attempts"), 1))


def coverage_grid(visits: DataFrame, platforms: DataFrame, products: DataFrame) -> DataFrame:
    """Every platform × address × product cell each capture run is expected to fill.

    A run's addresses are the distinct addresses among its visits. They are
    expanded by the platforms and then by the products, whose sizes are checked,
    so the output is the expected grid itself and no row carries a whole list.
    """
    run_addresses = visits.select("run_id", "address_id").distinct()
    cells = expand(expand(run_addresses, platforms.select("platform")), products.select(F.col("id").alias("product_id")))
    return cells.select("run_id", "platform", "address_id", "product_id")


COVERAGE_GRID_SQL = """
SELECT r.run_id, p.platform, r.address_id, d.id AS product_id
FROM (SELECT DISTINCT run_id, address_id FROM visits) r, platforms p, products d
"""


def failure_rows(visits: DataFrame, elements: DataFrame, products: DataFrame) -> DataFrame:
    """One error row per failed visit and product of its restaurant: page never loaded, or store not found."""
    with_cards = elements.where(F.col("role") == "store_card").select("visit_id").distinct()
    loaded = visits.where(F.col("load_error").isNull())
    not_found = loaded.join(with_cards, "visit_id", "left_anti").withColumn("error_kind", F.lit("store_not_found"))
    load_failed = visits.where(F.col("load_error").isNotNull()).withColumn("error_kind", F.lit("load_failed"))
    failed = load_failed.unionByName(not_found)
    prods = dimension(products.select(F.col("id").alias("product_id"), "restaurant"))
    return failed.join(prods, "restaurant").select(
        "visit_id",
        "run_id",
        "platform",
        "address_id",
        "restaurant",
        "product_id",
        "error_kind",
        F.when(F.col("error_kind") == "load_failed", F.col("load_error")).alias("error_message"),
    )


FAILURE_ROWS_SQL = """
WITH f AS (
  SELECT *, 'load_failed' AS error_kind FROM visits WHERE load_error IS NOT NULL
  UNION ALL
  SELECT *, 'store_not_found' FROM visits
  WHERE load_error IS NULL AND visit_id NOT IN (SELECT visit_id FROM elements WHERE role = 'store_card')
)
SELECT f.visit_id, f.run_id, f.platform, f.address_id, f.restaurant, p.id AS product_id, f.error_kind,
       CASE WHEN f.error_kind = 'load_failed' THEN f.load_error END AS error_message
FROM f JOIN products p ON f.restaurant = p.restaurant
"""


def visit_pages(elements: DataFrame) -> DataFrame:
    """Per visit: chosen card, whether it names the store, and the cards holding fee and ETA text."""
    names = _names_store(F.col("text"), F.col("restaurant"))
    is_card = F.col("role") == "store_card"
    g = elements.groupBy("visit_id").agg(
        F.min(
            F.when(
                is_card,
                F.struct(F.col("selector_rank"), (~names).alias("unmatched"), F.col("dom_pos"), F.col("card_pos")),
            )
        ).alias("_c"),
        F.collect_set(F.when(F.col("role") == "fee", F.col("card_pos"))).alias("_fee_cards"),
        F.collect_set(F.when(F.col("role") == "eta", F.col("card_pos"))).alias("_eta_cards"),
    )
    return g.select(
        "visit_id",
        F.col("_c").isNotNull().alias("has_cards"),
        F.col("_c.card_pos").alias("card_pos"),
        (~F.col("_c.unmatched")).alias("matched"),
        F.array_contains("_fee_cards", F.col("_c.card_pos")).alias("has_fee"),
        F.array_contains("_eta_cards", F.col("_c.card_pos")).alias("has_eta"),
    )


def capture_health_by_run(visits: DataFrame, elements: DataFrame) -> DataFrame:
    """Per capture run and platform: visits, load failures, missing stores, unmatched stores, missing fee or ETA."""
    pages = visit_pages(elements)
    v = visits.join(pages, "visit_id", "left")
    has_cards = F.coalesce(F.col("has_cards"), F.lit(False))
    loaded = F.col("load_error").isNull()
    return v.groupBy("run_id", "platform").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(~loaded).alias("load_errors"),
        F.count_if(loaded & ~has_cards).alias("no_cards"),
        F.count_if(has_cards & ~F.col("matched")).alias("unmatched"),
        F.count_if(has_cards & ~F.col("has_fee")).alias("no_fee"),
        F.count_if(has_cards & ~F.col("has_eta")).alias("no_eta"),
    )


CAPTURE_HEALTH_BY_RUN_SQL = """
WITH c AS (
  SELECT visit_id, card_pos, matched FROM (
    SELECT visit_id, card_pos, coalesce(contains(lower(text), lower(restaurant)), false) AS matched,
           row_number() OVER (PARTITION BY visit_id ORDER BY selector_rank,
                              coalesce(contains(lower(text), lower(restaurant)), false) DESC, dom_pos) AS rn
    FROM elements WHERE role = 'store_card') WHERE rn = 1
),
v AS (
  SELECT v.*, c.card_pos IS NOT NULL AS has_cards, c.matched,
         EXISTS (SELECT 1 FROM elements e WHERE e.visit_id = v.visit_id AND e.role = 'fee' AND e.card_pos = c.card_pos)
           AS has_fee,
         EXISTS (SELECT 1 FROM elements e WHERE e.visit_id = v.visit_id AND e.role = 'eta' AND e.card_pos = c.card_pos)
           AS has_eta
  FROM visits v LEFT JOIN c ON v.visit_id = c.visit_id
)
SELECT run_id, platform, count(*) AS visits,
       count(*) FILTER (WHERE load_error IS NOT NULL) AS load_errors,
       count(*) FILTER (WHERE load_error IS NULL AND NOT has_cards) AS no_cards,
       count(*) FILTER (WHERE has_cards AND NOT matched) AS unmatched,
       count(*) FILTER (WHERE has_cards AND NOT has_fee) AS no_fee,
       count(*) FILTER (WHERE has_cards AND NOT has_eta) AS no_eta
FROM v GROUP BY run_id, platform
"""


_FEE_RE = r"\$?" + duck.WS + r"*([0-9,]+(?:\.[0-9]+)?)"
_MENU_RE = r"\$" + duck.WS + r"*([0-9,]+(?:\.[0-9]+)?)"
_ETA_RANGE_RE = "([0-9]+)" + duck.WS + "*[-–]" + duck.WS + "*([0-9]+)"
_ETA_MIN_RE = "([0-9]+)" + duck.WS + "*min"


def _amount_sql(text: str, pattern: str) -> str:
    digits = f"replace(regexp_extract({text}, '{pattern}', 1), ',', '')"
    return (f"CAST(round(TRY_CAST(CASE WHEN regexp_matches({text}, '{pattern}') AND {digits} <> '' THEN {digits} END "
            f"AS DECIMAL(38,10)), 2) AS DECIMAL(12,2))")


_FIRST_TEXT_SQL = """
  SELECT visit_id, card_pos, platform, text FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id, card_pos ORDER BY selector_rank, dom_pos) AS rn
    FROM elements WHERE role = '{role}') WHERE rn = 1
"""

EXTRACT_FEES_SQL = f"""
WITH f AS ({_FIRST_TEXT_SQL.format(role='fee')}),
j AS (SELECT f.*, p.profile, {_amount_sql('f.text', _FEE_RE)} AS num,
             contains(lower(f.text), 'gratis') AS gratis, contains(lower(f.text), 'free') AS free_word
      FROM f LEFT JOIN platforms p ON f.platform = p.platform)
SELECT visit_id, card_pos, platform, text AS fee_text,
       CASE WHEN text IS NULL THEN NULL
            WHEN profile = 'A' THEN CASE WHEN gratis THEN 0.00::DECIMAL(12,2) ELSE num END
            WHEN profile = 'B' THEN CASE WHEN regexp_matches(text, '{_FEE_RE}') THEN num
                                         WHEN gratis OR free_word THEN 0.00::DECIMAL(12,2) END
            WHEN profile = 'C' THEN CASE WHEN gratis OR contains(text, '$0') THEN 0.00::DECIMAL(12,2) ELSE num END
       END AS delivery_fee
FROM j
"""

EXTRACT_ETAS_SQL = f"""
WITH f AS ({_FIRST_TEXT_SQL.format(role='eta')})
SELECT visit_id, card_pos, text AS eta_text,
       CASE WHEN regexp_matches(text, '{_ETA_RANGE_RE}') THEN TRY_CAST(regexp_extract(text, '{_ETA_RANGE_RE}', 1) AS INTEGER)
            WHEN regexp_matches(text, '{_ETA_MIN_RE}') THEN TRY_CAST(regexp_extract(text, '{_ETA_MIN_RE}', 1) AS INTEGER)
       END AS eta_min,
       CASE WHEN regexp_matches(text, '{_ETA_RANGE_RE}') THEN TRY_CAST(regexp_extract(text, '{_ETA_RANGE_RE}', 2) AS INTEGER)
            WHEN regexp_matches(text, '{_ETA_MIN_RE}')
              THEN TRY_CAST(TRY_CAST(regexp_extract(text, '{_ETA_MIN_RE}', 1) AS BIGINT) + 10 AS INTEGER)
       END AS eta_max
FROM f
"""

_SELECTED_ITEMS_SQL = f"""
  SELECT DISTINCT visit_id, card_pos, dom_pos, restaurant, text, {_amount_sql('text', _MENU_RE)} AS price FROM (
    SELECT *, min(selector_rank) OVER (PARTITION BY visit_id, card_pos) AS mr FROM elements WHERE role = 'menu_item'
  ) WHERE selector_rank = mr
"""

EXTRACT_MENU_PRICES_SQL = f"SELECT visit_id, card_pos, dom_pos, text, price FROM ({_SELECTED_ITEMS_SQL})"

_CHOSEN_SQL = """
  SELECT visit_id, card_pos, restaurant, platform FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY selector_rank,
                                 coalesce(contains(lower(text), lower(restaurant)), false) DESC, dom_pos) AS rn
    FROM elements WHERE role = 'store_card') WHERE rn = 1
"""

MATCH_PRODUCTS_SQL = f"""
WITH c AS ({_CHOSEN_SQL}),
p AS (SELECT id, restaurant, CASE WHEN len(search_terms) > 0 THEN search_terms ELSE [name] END AS terms FROM products),
a AS (SELECT c.visit_id, c.card_pos, p.id AS product_id, p.terms FROM c JOIN p ON c.restaurant = p.restaurant),
h AS (
  SELECT a.visit_id, a.product_id, i.dom_pos, i.price,
         row_number() OVER (PARTITION BY a.visit_id, a.product_id ORDER BY i.dom_pos) AS rn
  FROM a JOIN ({_SELECTED_ITEMS_SQL}) i ON i.visit_id = a.visit_id AND i.card_pos = a.card_pos
  WHERE i.price IS NOT NULL AND len(list_filter(a.terms, lambda t: contains(lower(i.text), lower(t)))) > 0
)
SELECT a.visit_id, a.product_id, h.dom_pos AS item_dom_pos, h.price
FROM a LEFT JOIN h ON a.visit_id = h.visit_id AND a.product_id = h.product_id AND h.rn = 1
"""

MENU_MATCH_RATE_SQL = f"""
WITH m AS ({MATCH_PRODUCTS_SQL}), c AS ({_CHOSEN_SQL})
SELECT c.platform, m.product_id, count(*) AS attempts, count(m.price) AS found,
       {duck.ratio('count(m.price) * 100', 'count(*)', 1)} AS found_pct
FROM m JOIN c ON m.visit_id = c.visit_id GROUP BY c.platform, m.product_id
"""


def capture_selector_drift(elements: DataFrame) -> DataFrame:
    """Share of page groups found only by a fallback selector, per platform, capture week and role.

    A group is a visit's store cards, or a (visit, card)'s fee, ETA or menu
    items, as in ``first_matching_source``. When the first selector that
    finds anything is not the preferred one (rank above 1), the page layout
    has likely changed; a rising share flags a selector to update before
    captures start failing.
    """
    e = elements.where(F.col("role").isin(*SELECTED_ROLES))
    card_group = F.when(F.col("role") != "store_card", F.col("card_pos"))
    groups = e.groupBy("visit_id", "role", card_group.alias("_card")).agg(
        F.min("selector_rank").alias("_rank"), F.first("platform").alias("platform"), F.first("run_id").alias("run_id")
    )
    week = week_start(run_start("run_id"))
    return (
        groups.withColumn("week_start", week)
        .groupBy("platform", "week_start", "role")
        .agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("_rank") > 1).alias("fallback_groups"))
        .withColumn("fallback_pct", round_ratio(F.col("fallback_groups") * 100, F.col("groups"), 1))
    )


CAPTURE_SELECTOR_DRIFT_SQL = f"""
WITH g AS (
  SELECT visit_id, role, CASE WHEN role <> 'store_card' THEN card_pos END AS c, min(selector_rank) AS r,
         any_value(platform) AS platform, any_value(run_id) AS run_id
  FROM elements WHERE role IN ('store_card', 'fee', 'eta', 'menu_item') GROUP BY 1, 2, 3
)
SELECT platform, CAST(date_trunc('week', strptime(run_id, '%Y-%m-%d_%H-%M')) AS DATE) AS week_start, role,
       count(*) AS groups, count(*) FILTER (WHERE r > 1) AS fallback_groups,
       {duck.ratio('count(*) FILTER (WHERE r > 1) * 100', 'count(*)', 1)} AS fallback_pct
FROM g GROUP BY 1, 2, 3
"""
