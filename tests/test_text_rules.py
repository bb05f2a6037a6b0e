"""Page-text parsers and promotion rules on hand-written cases, odd ones included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from canasta.functions.text import eta_bounds, fee_by_profile, menu_price, promo_category, strip_ws

FEE_CASES = [
    # text, A, B, C
    ("Envío $1,029.50", "1029.50", "1029.50", "1029.50"),
    ("Gratis desde $149", "0", "149", "0"),
    ("Free", None, "0", None),
    ("$0.50", "0.50", "0.50", "0"),
    ("25 min · $19", "25", "25", "25"),
    ("Hoy, $19", None, None, None),
    ("ENVÍO GRATIS", "0", "0", "0"),
    ("$,", None, None, None),
    ("Envío $ 29", "29", "29", "29"),
    (None, None, None, None),
]


def _dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


@pytest.mark.parametrize("profile_idx,profile", [(1, "A"), (2, "B"), (3, "C")])
def test_fee_rules_by_profile(spark, profile_idx, profile):
    df = spark.createDataFrame([(c[0],) for c in FEE_CASES], "text string")
    got = [r[0] for r in df.select(fee_by_profile(F.col("text"), F.lit(profile))).collect()]
    assert got == [_dec(c[profile_idx]) for c in FEE_CASES]


def test_unknown_profile_gives_null(spark):
    df = spark.createDataFrame([("$19",)], "text string")
    assert df.select(fee_by_profile(F.col("text"), F.lit("Z"))).first()[0] is None


def test_eta_shapes(spark):
    cases = [
        ("20–30 min", (20, 30)),
        ("25 min", (25, 35)),
        ("1 h 5 min", (5, 15)),
        ("25 MIN", (None, None)),
        ("Llega en 30-45 min", (30, 45)),
        ("Entrega programada", (None, None)),
        ("20 –\n30 min", (20, 30)),
        ("99999999999-5 min", (None, 5)),
        (None, (None, None)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "text string")
    lo, hi = eta_bounds(F.col("text"))
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [want for _, want in cases]


def test_menu_prices(spark):
    cases = [
        ("Torta\n$1,149.50", "1149.50"),
        ("MXN 129", None),
        ("Antes $149 · Ahora $129", "149"),
        ("Precio: $ 85", "85"),
        ("Combo $,", None),
        ("Papas $45.555", "45.56"),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "text string")
    got = [r[0] for r in df.select(menu_price(F.col("text"))).collect()]
    assert got == [_dec(w) for _, w in cases]


# Promotion texts below are made up for the test.
PROMO_CASES = [
    ("Envío gratis para socios Prime", "free_shipping", "free_shipping"),
    ("15% off hoy", "percent_off", "percent_off"),
    ("Regalo en tu primer pedido", "membership", "first_order"),
    ("Más promociones", "membership", "other"),
    ("Cupón: $15 de descuento", "coupon", "coupon"),
    ("$40 de descuento", "fixed_amount", "fixed_amount"),
    ("2x1 en postres", "bundle_or_gift", "bundle_or_gift"),
    ("Nuevo", "other", "other"),
    ("SUSCRIPCIÓN con envío", "membership", "membership"),
    ("Prime", "membership", "membership"),
]


def test_promo_categories_substring_and_whole_word(spark):
    df = spark.createDataFrame([(c[0],) for c in PROMO_CASES], "text string")
    rows = df.select(promo_category(F.col("text")), promo_category(F.col("text"), whole_words=True)).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in PROMO_CASES]


def test_strip_unicode_white_space(spark):
    df = spark.createDataFrame([("  15% off \n",), ("\t ",)], "text string")
    assert [r[0] for r in df.select(strip_ws("text")).collect()] == ["15% off", ""]
