"""A hand-computed case: one platform with an 8% rate, anchor product only."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from canasta.operators import metrics
from canasta.sources.tables import OBSERVATION_SCHEMA


def d(v):
    return None if v is None else Decimal(v)


def _row(status, available, price, fee, service, total, eta, promos):
    lo, hi = eta if eta else (None, None)
    return (
        "combined_2026-03-04_10-30.json", "veloz", dt.datetime(2026, 3, 4, 10, 45), status, None,
        "va_centro_1", "Valle Alto", "Centro", "popular", "Calle 1", "doble_queso", "Doble", "fast_food",
        "Burger Norte", d(price), d(fee), d(service), lo, hi, promos, available, d(total), None,
    )


@pytest.fixture(scope="module")
def case(spark):
    rows = [
        _row("success", True, "100", "0", "8.00", "108.00", (20, 30), ["15% off hoy", "5% off"]),
        _row("success", True, "110", "30", "8.80", "148.80", (30, 40), []),
        _row("success", True, "120", None, None, None, None, []),
        _row("error", True, None, None, None, None, None, []),
        _row("success", False, None, None, None, None, None, []),
    ]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_kpis(case):
    k = metrics.platform_kpis(case).first()
    assert k["anchor_price"] == Decimal("110.00")
    assert k["avg_delivery_fee"] == Decimal("15.00")
    assert k["avg_eta"] == 30.0
    assert k["free_delivery_pct"] == 25.0
    assert k["availability_pct"] == 80.0


def test_cost_breakdown_sums_rounded_means_and_gap_uses_stored_totals(case, spark):
    c = metrics.cost_breakdown(case).first()
    assert c["total"] == Decimal("133.40")
    platforms = spark.createDataFrame([("veloz", "Veloz", "C", Decimal("0.08"), 1)],
                                      "platform string, label string, profile string, service_rate decimal(6,4), sort_pos int")
    g = metrics.total_cost_gap(case, platforms).first()
    assert g["avg_total"] == Decimal("128.40") and g["gap_vs_c"] == Decimal("0.00")


def test_rounding_is_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from canasta.functions.numeric import money_mean, round_ratio

    df = spark.createDataFrame([(Decimal("0.12"),), (Decimal("0.13"),)], "x decimal(12,2)")
    assert df.agg(money_mean("x")).first()[0] == Decimal("0.13")
    neg = spark.createDataFrame([(-1,), (-2,)], "n long").agg(round_ratio(F.sum("n"), F.count("n"), 0)).first()[0]
    assert neg == -2.0


def test_labels_unknown_codes(spark, case):
    from canasta.operators.measures import with_labels

    platforms = spark.createDataFrame([("veloz", "Veloz", "A", Decimal("0.08"), 1)],
                                      "platform string, label string, profile string, service_rate decimal(6,4), sort_pos int")
    # Made-up zone labels for the test.
    zones = {"popular": "Popular"}
    rows = case.withColumn("zone_type", F.lit("popular")).unionByName(
        case.withColumn("platform", F.lit("otra")).withColumn("zone_type", F.lit("rural"))
    )
    got = {(r["platform"], r["platform_label"], r["zone_label"]) for r in with_labels(rows, platforms, zones).collect()}
    assert got == {("veloz", "Veloz", "Popular"), ("otra", None, None)}
    kept = {(r["platform_label"], r["zone_label"]) for r in with_labels(rows, platforms, zones, keep_code=True).collect()}
    assert kept == {("Veloz", "Popular"), ("otra", "rural")}
