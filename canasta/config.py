"""Business constants of the comparison: platforms, anchor product, orders and rules.

They are defaults. Every operator that uses one takes it as a keyword argument,
so a deployment with other platform codes or another benchmark product passes
its own values instead of editing this module.
"""

from __future__ import annotations

# Platform codes. The focal platform is the one the report is written for
# (profile A); the two rivals follow fee-text profiles B and C.
FOCAL_PLATFORM = "veloz"
RIVAL_B = "mandado"
RIVAL_C = "antojo"
PLATFORM_CODES = (FOCAL_PLATFORM, RIVAL_B, RIVAL_C)

# The benchmark product whose price heads the KPI table.
ANCHOR_PRODUCT = "doble_queso"

# Display order of zone types on charts; unlisted types sort last.
ZONE_ORDER = ("high_income", "mid_high", "mid", "popular", "suburban", "popular_suburban")

# Cities that a usable address dimension must contain.
REQUIRED_CITIES = ("Valle Alto", "Puerto Lindo", "San Aurelio")

# Segments of the five head-to-head findings.
POPULAR_ZONE = "popular"
HIGH_INCOME_ZONE = "high_income"
CAPITAL_CITY = "Valle Alto"
FREE_DELIVERY_CITY = "San Aurelio"
FAST_FOOD = "fast_food"

# Promotion categories, first matching rule wins. Each rule is a list of term
# groups; the rule holds when the lower-cased text contains at least one term of
# every group. Terms are matched as plain substrings by default.
PROMO_RULES = (
    ("free_shipping", (("envío gratis", "envio gratis", "shipping"),)),
    ("percent_off", (("%",), ("descuento", "off"))),
    ("membership", (("prime", "one", "suscripci", "membresia"),)),
    ("first_order", (("primer pedido", "primera compra", "primera vez"),)),
    ("coupon", (("cupón", "cupon", "código", "codigo"),)),
    ("fixed_amount", (("$",), ("descuento",))),
    ("bundle_or_gift", (("2x1", "gratis"),)),
)
# The rules of the analysis notebook: fewer terms, and no category for bundles and gifts.
NOTEBOOK_PROMO_RULES = (
    ("free_shipping", (("envío gratis", "envio gratis"),)),
    ("percent_off", (("%",), ("descuento", "off"))),
    ("membership", (("prime", "one", "suscripci"),)),
    ("first_order", (("primer pedido", "primera compra"),)),
    ("coupon", (("cupón", "cupon", "código"),)),
    ("fixed_amount", (("$",), ("descuento",))),
)
PROMO_OTHER = "other"

# Terms that only need to start a word under whole-word matching; symbols in
# SYMBOL_TERMS match anywhere.
PREFIX_TERMS = ("suscripci",)
SYMBOL_TERMS = ("%", "$")

# Data-quality bounds on observations (inclusive).
ANCHOR_PRICE_RANGE = (70, 180)
FEE_RANGE = (0, 80)
ETA_MIN_RANGE = (10, 70)

# Row-count bounds on the configured dimensions.
ADDRESS_COUNT_RANGE = (20, 50)
MIN_PRODUCTS = 3

# A stored row is late when its time is this long after its run started.
LATE_AFTER_MINUTES = 120

# How many promotions one store page keeps.
MAX_PROMOTIONS = 5
