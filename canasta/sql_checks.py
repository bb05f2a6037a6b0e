"""Reference SQL of each job, for DuckDB over the same tables.

Each entry states a job's result independently of its Spark plan; the tests
run both and compare. Views are the tables under their own names.
"""

from __future__ import annotations

from canasta.operators import assortment, baskets, capture, market, measures, metrics, nearby, outliers, quality
from canasta.plans import report
from canasta.streaming import jobs as streams

REFERENCE_SQL = {
    "observation_measures": measures.OBSERVATION_MEASURES_SQL,
    "total_cost_recompute": measures.TOTAL_COST_RECOMPUTE_SQL,
    "price_comparison": metrics.PRICE_COMPARISON_SQL,
    "fee_by_zone": metrics.FEE_BY_ZONE_SQL,
    "eta_by_city": metrics.ETA_BY_CITY_SQL,
    "free_delivery_rate": metrics.FREE_DELIVERY_RATE_SQL,
    "total_cost_matrix": metrics.TOTAL_COST_MATRIX_SQL,
    "cost_breakdown": metrics.COST_BREAKDOWN_SQL,
    "platform_kpis": metrics.PLATFORM_KPIS_SQL,
    "dataset_stats": metrics.DATASET_STATS_SQL,
    "status_counts": metrics.STATUS_COUNTS_SQL,
    "platform_summary": metrics.PLATFORM_SUMMARY_SQL,
    "price_distribution": metrics.PRICE_DISTRIBUTION_SQL,
    "availability_by_city": metrics.AVAILABILITY_BY_CITY_SQL,
    "address_coverage": metrics.ADDRESS_COVERAGE_SQL,
    "total_cost_gap": metrics.TOTAL_COST_GAP_SQL,
    "run_summary": metrics.RUN_SUMMARY_SQL,
    "notebook_analysis": metrics.EXECUTIVE_SUMMARY_SQL,
    "snapshot_report": metrics.SNAPSHOT_KPIS_SQL,
    "exported_snapshot_report": metrics.SNAPSHOT_KPIS_SQL,
    "report_from_files": report.REPORT_FROM_FILES_SQL,
    "cheapest_platform_by_cell": market.CHEAPEST_PLATFORM_BY_CELL_SQL,
    "cheapest_platform_share": market.CHEAPEST_PLATFORM_SHARE_SQL,
    "chain_markup": market.CHAIN_MARKUP_SQL,
    "relative_price_index": market.RELATIVE_PRICE_INDEX_SQL,
    "scorecard_rollup": market.SCORECARD_ROLLUP_SQL,
    "check_dimensions": quality.CHECK_DIMENSIONS_SQL,
    "check_observations": quality.CHECK_OBSERVATIONS_SQL,
    "check_completeness": quality.CHECK_COMPLETENESS_SQL,
    "capture_blockages": quality.CAPTURE_BLOCKAGES_SQL,
    "failure_reasons": quality.FAILURE_REASONS_SQL,
    "late_observations": quality.LATE_OBSERVATIONS_SQL,
    "first_matching_source": capture.FIRST_MATCHING_SOURCE_SQL,
    "extract_fees": capture.EXTRACT_FEES_SQL,
    "extract_etas": capture.EXTRACT_ETAS_SQL,
    "extract_menu_prices": capture.EXTRACT_MENU_PRICES_SQL,
    "collect_promotions": capture.COLLECT_PROMOTIONS_SQL,
    "match_store": capture.MATCH_STORE_SQL,
    "match_products": capture.MATCH_PRODUCTS_SQL,
    "menu_match_rate": capture.MENU_MATCH_RATE_SQL,
    "coverage_grid": capture.COVERAGE_GRID_SQL,
    "failure_rows": capture.FAILURE_ROWS_SQL,
    "capture_health_by_run": capture.CAPTURE_HEALTH_BY_RUN_SQL,
    "capture_selector_drift": capture.CAPTURE_SELECTOR_DRIFT_SQL,
    "eta_promise_width": metrics.ETA_PROMISE_WIDTH_SQL,
    "zone_price_gradient": market.ZONE_PRICE_GRADIENT_SQL,
    "promo_lift_by_category": market.PROMO_LIFT_BY_CATEGORY_SQL,
    "quarantine_price_outliers": outliers.PRICE_OUTLIERS_SQL,
    "fee_vs_neighbours": nearby.FEE_VS_NEIGHBOURS_SQL,
    "order_basket_cost": baskets.ORDER_BASKET_COST_SQL,
    "monthly_price_index": baskets.MONTHLY_PRICE_INDEX_SQL,
    "product_list_candidates": assortment.PRODUCT_LIST_CANDIDATES_SQL,
    "stream_platform_kpis": metrics.PLATFORM_KPIS_SQL,
    "stream_status_monitor": streams.STATUS_MONITOR_SQL,
}
