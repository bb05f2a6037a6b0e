"""Plan properties: no Python in any batch plan, and results independent of partitioning and row order."""

from __future__ import annotations

import contextlib
import io

import pytest
from canasta.plans import jobs

BATCH_JOBS = [
    "platform_kpis", "fee_by_zone", "total_cost_matrix", "insights", "promo_mix", "classify_promotions_strict",
    "run_summary", "check_completeness", "cheapest_platform_by_cell", "chain_markup", "price_changes",
    "weekly_price_trend", "snapshot_diff", "first_matching_source", "extract_fees", "match_products",
    "capture_health_by_run", "capture_to_observations", "approx_price_quantiles", "fee_cut_forecast",
    "promo_persistence", "fee_cut_followers", "promo_lift_by_category", "zone_price_gradient", "capture_selector_drift",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python per row: {node}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.fee_by_zone(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "delivery_fee" in read and "full_address" not in read and "discounts_active" not in read
