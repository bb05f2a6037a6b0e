"""Outliers, neighbours, baskets, the monthly index and list candidates on small made-up rows with known results."""

from __future__ import annotations

import random
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt
from statistics import median

import pytest

from canasta.operators import assortment, baskets, nearby, outliers
from canasta.session import new_work_dir
from canasta.sources.tables import ADDRESS_SCHEMA, ELEMENT_SCHEMA, OBSERVATION_SCHEMA, PLATFORM_SCHEMA, PRODUCT_SCHEMA


def table(spark, schema, rows):
    """Rows given as dicts; what they don't name is NULL."""
    return spark.createDataFrame([tuple(r.get(name) for name in schema.fieldNames()) for r in rows], schema)


def observed(spark, rows):
    """Observations from (run, platform, address, product, price, fee)."""
    import datetime as dt

    at = dt.datetime(2026, 1, 1)
    return table(spark, OBSERVATION_SCHEMA, [
        {"snapshot_file": f"combined_{run}.json", "platform": platform, "timestamp": at, "scrape_status": "success", "address_id": address,
         "product_id": product, "restaurant": "any", "restaurant_available": True, "discounts_active": [],
         "price_product": None if price is None else Decimal(str(price)), "delivery_fee": None if fee is None else Decimal(str(fee))}
        for run, platform, address, product, price, fee in rows
    ])


@pytest.fixture(scope="module")
def platforms(spark):
    rates = {"veloz": "0.0800", "mandado": "0.0600", "antojo": "0.0400"}
    return table(spark, PLATFORM_SCHEMA, [{"platform": p, "label": p, "service_rate": Decimal(rate)} for p, rate in rates.items()])


def test_outliers_by_plain_medians(spark, platforms):
    pick = random.Random(1)
    rows = []
    for product, prices in {
        "even": [10, 10.01, 12, 13, 90, 0], "odd": [5, 5.5, 6, 6.5, 500], "same": [7, 7, 7, 7.01], "one": [3], "none": [None, None],
        "zero": [0, 0, 0, 4], "many": [round(pick.gauss(80, 6), 2) for _ in range(400)] + [8.0, 800.0],
    }.items():
        rows += [("2026-01-05_10-00", "veloz", f"a{i}", product, price, 20) for i, price in enumerate(prices)]
    folder = new_work_dir(spark, "tests")
    found = outliers.quarantine_price_outliers(observed(spark, rows), platforms, folder)
    expected = set()
    for product in {r[3] for r in rows}:
        prices = {r[2]: Decimal(str(r[4])) for r in rows if r[3] == product and r[4] is not None}
        if prices:
            typical = median(prices.values())
            spread = median(abs(p - typical) for p in prices.values())
            expected |= {(product, a, p, typical) for a, p in prices.items() if abs(p - typical) > 5 * spread}
    assert {(r.product_id, r.address_id, r.price_product, r.typical_price) for r in found.collect()} == expected
    assert [r.deviation_pct for r in found.where("product_id = 'zero'").collect()] == [None]
    clean, quarantine = spark.read.parquet(f"{folder}/clean"), spark.read.parquet(f"{folder}/quarantine")
    assert clean.count() + quarantine.count() == sum(r[4] is not None for r in rows)
    assert set(OBSERVATION_SCHEMA.fieldNames()) <= set(clean.columns) and quarantine.where("reason is null").isEmpty()


def test_neighbours_equal_comparing_every_pair(spark, platforms):
    """Points around a city, a pole, the date line and one building; distances near the limit on both sides."""
    pick, spots = random.Random(2), {}
    for name, lat, lng in (("city", 19.4, -99.1), ("pole", 89.99, 10), ("line", 0.0, 180), ("south", -60.0, -180)):
        for i in range(40):
            east = lng + pick.uniform(-0.03, 0.03) / cos(radians(min(lat, 89.9)))
            spots[f"{name}{i}"] = (min(lat + pick.uniform(-0.03, 0.03), 90.0), (east + 180) % 360 - 180)
    spots |= {f"house{i}": (10.0, 10.0) for i in range(5)} | {"alone": (45.0, 45.0)}
    addresses = [{"id": i, "lat": lat, "lng": lng} for i, (lat, lng) in spots.items()]
    addresses += [addresses[0], {"id": "moved", "lat": 10.0, "lng": 10.0}, {"id": "moved", "lat": 10.0, "lng": 10.001}, {"id": "bad", "lat": 95.0, "lng": 0.0}]
    fees = {a: pick.randrange(10, 60) for a in [*spots, "moved", "bad"]}
    obs = observed(spark, [("2026-01-05_10-00", "veloz", a, "p", 10, fee) for a, fee in fees.items()] + [("2026-01-05_10-00", "antojo", "house0", "p", 1, 5)])
    found = {(r.platform, r.address_id): (r.neighbours, r.fee, r.neighbour_fee) for r in nearby.fee_vs_neighbours(obs, platforms, table(spark, ADDRESS_SCHEMA, addresses)).collect()}

    def km(a, b):
        (la, na), (lb, nb) = [tuple(map(radians, spots[x])) for x in (a, b)]
        return 2 * 6371 * asin(sqrt(min(1, sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((nb - na) / 2) ** 2)))

    expected = {}
    for a in spots:
        near = [fees[b] for b in spots if b != a and km(a, b) <= 2]
        if near:
            expected["veloz", a] = (len(near), float(fees[a]), pytest.approx(sum(near) / len(near)))
    assert found == expected and ("veloz", "alone") not in found and found["veloz", "house0"][0] == 4
    assert any(spots[a][1] * spots[b][1] < 0 and km(a, b) <= 2 for a in spots for b in spots if a.startswith("line") and b.startswith("line"))


def test_baskets_with_a_missing_product_and_a_tie(spark, platforms):
    products = table(spark, PRODUCT_SCHEMA, [{"id": p, "name": p, "restaurant": r} for p, r in (("a", "R"), ("b", "R"), ("c", "S"))])
    run = "2026-01-05_10-00"
    obs = observed(spark, [
        # First address: veloz 100 + 20 + 8, mandado 100 + 22 + 6: a tie; antojo lacks a product.
        (run, "veloz", "x", "a", 60, 20), (run, "veloz", "x", "b", 40, 15), (run, "mandado", "x", "a", 60, 22), (run, "mandado", "x", "b", 40, None),
        (run, "antojo", "x", "a", 1, 1),
        # Second: a price of zero and a missing fee leave one platform, which isn't compared.
        (run, "veloz", "y", "a", 60, 20), (run, "veloz", "y", "b", 40, 15), (run, "mandado", "y", "a", 0, 5), (run, "mandado", "y", "b", 40, 5),
        (run, "antojo", "y", "a", 60, None), (run, "antojo", "y", "b", 40, None),
        # Another restaurant: 10 + 5 + 0.80 against 10 + 0 + 0.40.
        (run, "veloz", "x", "c", 10, 5), (run, "antojo", "x", "c", 10, 0),
    ])
    found = {(r.restaurant, r.platform): tuple(r)[2:] for r in baskets.order_basket_cost(obs, platforms, products).collect()}
    assert found == {
        ("R", "veloz"): (1, 128.0, pytest.approx(100 * 20 / 128), 100.0), ("R", "mandado"): (1, 128.0, pytest.approx(100 * 22 / 128), 100.0),
        ("S", "veloz"): (1, 15.8, pytest.approx(100 * 5 / 15.8), 0.0), ("S", "antojo"): (1, 10.4, 0.0, 100.0),
    }


def test_monthly_index_with_a_gap_and_a_changed_assortment(spark, platforms):
    cell = lambda month, address, product, price: (f"2026-{month}-05_10-00", "veloz", address, product, price, 10)
    obs = observed(spark, [
        cell("01", "x", "a", 100), cell("01", "x", "b", 50), cell("01", "y", "a", 10),
        cell("02", "x", "a", 200), cell("02", "x", "b", 25), cell("02", "x", "new", 999),  # twice and half: no change on the whole
        cell("04", "x", "a", 220), cell("04", "y", "a", 40),  # March has no prices; y was last seen in January
        cell("05", "z", "a", 70),  # nothing in common: starts again
        cell("06", "z", "a", 77), cell("06", "x", "a", 0),
    ])
    found = {r.month: tuple(r)[2:] for r in baskets.monthly_price_index(obs, platforms).collect()}
    near = pytest.approx
    assert found == {
        "2026-01": (0, None, 100.0), "2026-02": (2, near(0, abs=1e-9), near(100)), "2026-04": (1, near(10), near(110)), "2026-05": (0, None, 100.0),
        "2026-06": (1, near(10), near(110)),
    }


def test_candidates_are_on_every_platform_and_covered_by_no_term(spark, platforms):
    products = table(spark, PRODUCT_SCHEMA, [
        {"id": "1", "name": "Papas  Grandes", "restaurant": "R"}, {"id": "2", "name": "x", "restaurant": "R", "search_terms": ["Doble Queso"]},
    ])
    rows = []
    for visit, platform in enumerate(["veloz", "mandado", "antojo", "veloz"]):
        texts = ["Café  FRÍO $ 1,020.50", "papas grandes $10", "Super doble queso · $5", "$3", None, "Solo\nrápido $4"]
        if platform != "antojo":
            texts.append("Agua $9")
        rows += [{"visit_id": visit, "platform": platform, "restaurant": "R", "card_pos": 1, "role": "menu_item", "selector_rank": 2, "dom_pos": i, "text": t}
                 for i, t in enumerate(texts)]
    rows.append(rows[0])  # an exact copy
    rows.append(dict(rows[0], selector_rank=3, dom_pos=90, text="Agua $1"))  # found by a later selector only
    rows.append(dict(rows[0], platform="otro", visit_id=77))
    found = assortment.product_list_candidates(table(spark, ELEMENT_SCHEMA, rows), platforms, products)
    assert sorted(tuple(r) for r in found.collect()) == [("R", "café frío", 4, Decimal("1020.50")), ("R", "solo", 4, Decimal("4.00"))]
