"""A made-up capture for tests: one run, one address, two platforms, of which only one was visited."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from canasta.sources import tables as t

RUN = "2026-03-04_10-30"
PLACE = {"run_id": RUN, "platform": "veloz", "address_id": "a1", "restaurant": "Fonda Uno"}


def element(role: str, dom_pos: int, text: str) -> dict:
    return {**PLACE, "visit_id": 1, "card_pos": 1, "role": role, "selector_rank": 1, "dom_pos": dom_pos, "text": text}


PAGE = [element("store_card", 0, "Fonda Uno"), element("fee", 1, "Costo de envío: $20"), element("menu_item", 2, "Taco\n$50")]


def capture_tables(spark: SparkSession) -> list[DataFrame]:
    """Visits, elements, addresses, products and platforms."""
    rows = {
        "visits": [{**PLACE, "visit_id": 1, "timestamp": datetime(2026, 3, 4, 10, 31)}],
        "elements": PAGE,
        "addresses": [{"id": "a1", "city": "Valle Alto"}],
        "products": [{"id": "taco", "name": "Taco", "category": "fast_food", "restaurant": "Fonda Uno"}],
        "platforms": [{"platform": name, "profile": "A", "service_rate": Decimal("0.1000")} for name in ("veloz", "antojo")],
    }
    return [spark.createDataFrame(found, t.SCHEMAS[name]) for name, found in rows.items()]
