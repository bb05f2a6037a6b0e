"""Sketches within their stated error, and price effects against a direct least-squares fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from canasta.operators import market, sketches
from canasta.operators.cells import usable_cells
from canasta.sources import tables as t


def test_quantiles_within_rank_tolerance(spark, data_root):
    obs = t.observations(spark, f"{data_root}/sf0.01")
    got = {(r["platform"], r["product_id"]): r for r in sketches.approx_price_quantiles(obs).collect()}
    values = (
        obs.where("restaurant_available AND price_product IS NOT NULL")
        .groupBy("platform", "product_id")
        .agg(F.sort_array(F.collect_list("price_product")).alias("v"))
        .collect()
    )
    assert len(values) == len(got)
    for r in values:
        v = r["v"]
        n = len(v)
        g = got[(r["platform"], r["product_id"])]
        assert g["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == g[name]]
            assert ranks and any(abs(k - q * n) <= tol for k in ranks), (name, q, n, ranks)


def test_distinct_counts_within_five_percent(spark, data_root):
    obs = t.observations(spark, f"{data_root}/sf0.01")
    got = sketches.approx_distinct_counts(obs)
    exact = (
        obs.withColumn("week_start", F.date_trunc("week", "timestamp").cast("date"))
        .groupBy("platform", "week_start")
        .agg(F.count_distinct("address_id").alias("a"), F.count_distinct("address_id", "product_id").alias("c"))
    )
    for r in got.join(exact, ["platform", "week_start"]).collect():
        assert abs(r["addresses"] - r["a"]) <= 0.05 * r["a"]
        assert abs(r["cells"] - r["c"]) <= 0.05 * r["c"]


def test_price_effects_match_direct_least_squares(spark, data_root):
    d = f"{data_root}/sf0.01"
    obs, platforms = t.observations(spark, d), t.platforms(spark, d)
    got = {r["platform"]: r for r in market.platform_price_effects(obs, platforms).collect()}
    rows = (
        usable_cells(obs, platforms).where("price_product > 0")
        .select("platform", "address_id", "product_id", F.ln(F.col("price_product").cast("double")).alias("y"))
        .collect()
    )
    codes = sorted({r["platform"] for r in rows})
    cells = sorted({(r["address_id"], r["product_id"]) for r in rows})
    free = [c for c in codes if c != "veloz"]
    x = np.zeros((len(rows), len(free) + len(cells)))
    for i, r in enumerate(rows):
        if r["platform"] != "veloz":
            x[i, free.index(r["platform"])] = 1.0
        x[i, len(free) + cells.index((r["address_id"], r["product_id"]))] = 1.0
    beta = np.linalg.lstsq(x, np.array([r["y"] for r in rows]), rcond=None)[0]
    assert got["veloz"]["effect_pct"] == 0.0
    for k, c in enumerate(free):
        want = 100.0 * (np.exp(beta[k]) - 1.0)
        assert abs(got[c]["effect_pct"] - want) <= 1e-6 * max(1.0, abs(want))
        assert got[c]["rows"] == sum(1 for r in rows if r["platform"] == c)


def test_expansion_by_a_dimension_in_many_blocks(spark):
    """The same rows come from one block and from many, broadcast or not."""
    from canasta.functions.joins import expand

    left, by = spark.range(3).toDF("a"), spark.range(50).selectExpr("id % 40 as b")
    want = sorted((a, b % 40) for a in range(3) for b in range(50))
    for options in ({}, {"block_rows": 7}, {"block_rows": 7, "max_rows": 0}):
        assert sorted(map(tuple, expand(left, by, **options).collect())) == want
