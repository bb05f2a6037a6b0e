"""The fused per-visit assembly agrees with the standalone capture operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canasta.operators import capture
from canasta.plans import jobs


def test_assembly_covers_the_grid_once(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = jobs.capture_to_observations(spark, d)
    grid = jobs.coverage_grid(spark, d)
    keys = out.select(
        F.regexp_extract("snapshot_file", r"^combined_(.*)\.json$", 1).alias("run_id"),
        "platform", "address_id", "product_id",
    )
    assert keys.count() == grid.count()
    assert keys.exceptAll(grid).count() == 0
    errors = out.where("scrape_status = 'error'")
    assert errors.where("price_product IS NOT NULL OR delivery_fee IS NOT NULL OR size(discounts_active) > 0").count() == 0
    failed = jobs.failure_rows(spark, d).count()
    assert errors.where("error_message <> 'no capture visit for this store'").count() == failed
