"""Runnable jobs: each reads the tables under ``data_dir`` and returns its result.

A job is ``job(spark, data_dir) -> DataFrame``. It only wires tables to the
operator that does the work, so the operator stays reusable on any
DataFrame of the same shape (a stream's micro-batch, a filtered segment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canasta.operators import assortment, baskets, capture, compare, history, market, measures, metrics, nearby, outliers, promotions, quality, sketches
from canasta.plans import assemble, collect, report
from canasta.session import new_work_dir
from canasta.sources import dimensions, snapshots, store
from canasta.sources import tables as t
from canasta.streaming import jobs as streams

# --- per-row measures -------------------------------------------------------


def observation_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.observation_measures(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def total_cost_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.total_cost_recompute(t.observations(spark, data_dir), t.platforms(spark, data_dir))


# --- chart tables and KPIs --------------------------------------------------


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_comparison(t.observations(spark, data_dir))


def fee_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fee_by_zone(t.observations(spark, data_dir))


def eta_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.eta_by_city(t.observations(spark, data_dir))


def free_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.free_delivery_rate(t.observations(spark, data_dir))


def total_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_cost_matrix(t.observations(spark, data_dir))


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cost_breakdown(t.observations(spark, data_dir))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.platform_kpis(t.observations(spark, data_dir))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dataset_stats(t.observations(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.status_counts(t.observations(spark, data_dir))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.platform_summary(t.observations(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_distribution(t.observations(spark, data_dir))


def availability_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.availability_by_city(t.observations(spark, data_dir))


def address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.address_coverage(
        t.addresses(spark, data_dir), t.products(spark, data_dir), t.platforms(spark, data_dir)
    )


def total_cost_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_cost_gap(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.run_summary(t.observations(spark, data_dir))


# --- head-to-head -----------------------------------------------------------


def fee_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.fee_gap(t.observations(spark, data_dir))


def eta_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.eta_gap(t.observations(spark, data_dir))


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.price_gap(t.observations(spark, data_dir))


def free_delivery_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.free_delivery_gap(t.observations(spark, data_dir))


def promo_intensity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.promo_intensity_gap(t.observations(spark, data_dir))


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.insights(t.observations(spark, data_dir))


# --- promotions -------------------------------------------------------------


def classify_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.classify_promotions(t.observations(spark, data_dir))


def classify_promotions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.classify_promotions_strict(t.observations(spark, data_dir))


def promo_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promo_mix(t.observations(spark, data_dir))


def promo_rules_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promo_rules_comparison(t.observations(spark, data_dir))


def promo_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promo_category_rank(t.observations(spark, data_dir))


def promo_text_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promo_text_top(t.observations(spark, data_dir))


# --- notebook -----------------------------------------------------------------


def notebook_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive summary; the notebook's other tables go to a fresh folder in the work area."""
    return report.notebook_report(
        t.observations(spark, data_dir),
        t.platforms(spark, data_dir),
        t.addresses(spark, data_dir),
        t.products(spark, data_dir),
        out_dir=new_work_dir(spark, "notebook"),
    )


# --- snapshots and stores -------------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(t.observations(spark, data_dir))


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the newest snapshot; its chart tables go to a fresh folder in the work area."""
    return report.snapshot_report(t.observations(spark, data_dir), out_dir=new_work_dir(spark, "report"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_diff(t.observations(spark, data_dir))


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-platform, combined and CSV exports as gzip files, and return the flat export rows."""
    obs = t.observations(spark, data_dir)
    snapshots.write_snapshot_exports(obs, new_work_dir(spark, "export"), "gzip")
    return snapshots.export_rows(obs)


def exported_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the newest snapshot, computed from exported files alone."""
    folder = new_work_dir(spark, "export")
    snapshots.write_snapshot_exports(t.observations(spark, data_dir), folder, "gzip")
    return report.snapshot_report(snapshots.read_combined_export(spark, folder))


def report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs from stored snapshot files, written first from the stored rows."""
    work = new_work_dir(spark, "report-from-files")
    snapshots.write_snapshot_files(t.observations(spark, data_dir), f"{work}/files", compression="gzip")
    return report.report_from_files(spark, f"{work}/files", f"{work}/report")


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored rows into a new keyed snapshot store and return the store."""
    root = new_work_dir(spark, "snapshot-store")
    return store.ingest_snapshots(
        spark, t.observations(spark, data_dir), t.platforms(spark, data_dir), f"{root}/store", f"{root}/quarantine"
    )


def current_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new price board with all snapshots merged into it."""
    path = new_work_dir(spark, "price-board")
    store.upsert_board(spark, path, t.observations(spark, data_dir))
    return store.board_view(store.read_board(spark, path))


# --- history --------------------------------------------------------------------


def run_kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_kpi_deltas(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def fee_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fee_cut_alerts(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_changes(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_price_trend(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def weekly_fee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_fee_trend(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def fee_cut_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fee_cut_forecast(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def daypart_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daypart_comparison(t.observations(spark, data_dir), t.platforms(spark, data_dir))


# --- cross-platform ---------------------------------------------------------------


def cheapest_platform_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.cheapest_platform_by_cell(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def cheapest_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.cheapest_platform_share(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def chain_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.chain_markup(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def relative_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.relative_price_index(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def scorecard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.scorecard_rollup(t.observations(spark, data_dir))


def platform_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.platform_price_effects(t.observations(spark, data_dir), t.platforms(spark, data_dir))


# --- quality ---------------------------------------------------------------------


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_dimensions(t.addresses(spark, data_dir), t.products(spark, data_dir))


def check_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_observations(t.observations(spark, data_dir))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_completeness(t.observations(spark, data_dir), t.products(spark, data_dir))


def capture_blockages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.capture_blockages(t.visits(spark, data_dir), t.elements(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.failure_reasons(t.observations(spark, data_dir))


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_observations(t.observations(spark, data_dir))


# --- sketches --------------------------------------------------------------------


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(t.observations(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_counts(t.observations(spark, data_dir))


# --- captures --------------------------------------------------------------------


def first_matching_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.first_matching_source(t.elements(spark, data_dir))


def extract_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.extract_fees(t.elements(spark, data_dir), t.platforms(spark, data_dir))


def extract_etas(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.extract_etas(t.elements(spark, data_dir))


def extract_menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.extract_menu_prices(t.elements(spark, data_dir))


def collect_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.collect_promotions(t.elements(spark, data_dir))


def match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.match_store(t.elements(spark, data_dir)).select("visit_id", "card_pos", "matched")


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.match_products(t.elements(spark, data_dir), t.products(spark, data_dir)).drop("platform")


def menu_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.menu_match_rate(t.elements(spark, data_dir), t.products(spark, data_dir))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.coverage_grid(t.visits(spark, data_dir), t.platforms(spark, data_dir), t.products(spark, data_dir))


def failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.failure_rows(t.visits(spark, data_dir), t.elements(spark, data_dir), t.products(spark, data_dir))


def capture_health_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_health_by_run(t.visits(spark, data_dir), t.elements(spark, data_dir))


def capture_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble.assemble_observations(
        t.visits(spark, data_dir),
        t.elements(spark, data_dir),
        t.addresses(spark, data_dir),
        t.products(spark, data_dir),
        t.platforms(spark, data_dir),
    )


def collect_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured runs taken to stored snapshots, snapshot files and the report, in a fresh folder in the work area."""
    return collect.collect_to_report(
        t.visits(spark, data_dir),
        t.elements(spark, data_dir),
        t.addresses(spark, data_dir),
        t.products(spark, data_dir),
        t.platforms(spark, data_dir),
        new_work_dir(spark, "collect-to-report"),
    ).drop("folder")


# --- dimensions ------------------------------------------------------------------


def read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean address dimension; ids with conflicting rows are written to a report in the work area."""
    addresses = t.addresses(spark, data_dir)
    dimensions.address_conflicts(addresses).write.parquet(new_work_dir(spark, "address-conflicts"))
    return dimensions.clean_addresses(addresses)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.clean_products(t.products(spark, data_dir))


def limit_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured addresses in file order with their position (no limit given: all of them)."""
    return dimensions.limit_addresses(t.addresses(spark, data_dir))


# --- streams (each run catches up with the tables in ``data_dir`` as its source) ---------


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-ingest")
    streams.stream_snapshot_ingest(
        spark, data_dir, t.platforms(spark, data_dir), f"{root}/store", f"{root}/quarantine", f"{root}/checkpoint"
    )
    return streams.read_table_or_empty(spark, store.STORE_SCHEMA, f"{root}/store").select(*store.STORE_COLUMNS)


def stream_current_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-board")
    streams.stream_current_price_board(spark, data_dir, f"{root}/board", f"{root}/checkpoint")
    board = streams.read_table_or_empty(spark, store.BOARD_SCHEMA, f"{root}/board")
    return store.board_view(board.select(*[f.name for f in store.BOARD_SCHEMA.fields]))


def stream_platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-kpis")
    streams.stream_platform_kpis(spark, data_dir, f"{root}/kpis", f"{root}/checkpoint")
    kpis = streams.read_table_or_empty(spark, streams.KPI_SCHEMA, f"{root}/kpis")
    return kpis.select(*[f.name for f in streams.KPI_SCHEMA.fields])


def stream_status_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-monitor")
    streams.stream_status_monitor(spark, data_dir, f"{root}/monitor", f"{root}/checkpoint")
    return streams.read_monitor(spark, f"{root}/monitor")


def stream_fee_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-alerts")
    streams.stream_fee_cut_alerts(
        spark, data_dir, t.platforms(spark, data_dir), f"{root}/state", f"{root}/alerts", f"{root}/checkpoint"
    )
    return streams.read_alerts(spark, f"{root}/alerts")


def stream_capture_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-capture")
    streams.stream_capture_assembly(
        spark,
        data_dir,
        t.addresses(spark, data_dir),
        t.products(spark, data_dir),
        t.platforms(spark, data_dir),
        f"{root}/tables",
        f"{root}/checkpoint",
    )
    return streams.read_assembled(spark, f"{root}/tables")


# --- further comparisons ------------------------------------------------------------


def capture_selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_selector_drift(t.elements(spark, data_dir))


def promo_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promo_price_effect(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def eta_promise_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.eta_promise_width(t.observations(spark, data_dir))


def store_availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.store_availability_trend(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def zone_price_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.zone_price_gradient(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def promo_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.promo_lift_by_category(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def promo_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.promo_persistence(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def fee_cut_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fee_cut_followers(t.observations(spark, data_dir), t.platforms(spark, data_dir))


# --- orders, months and places ------------------------------------------------------


def quarantine_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices far from the usual one; they and the remaining rows go to a fresh folder in the work area."""
    return outliers.quarantine_price_outliers(
        t.observations(spark, data_dir), t.platforms(spark, data_dir), new_work_dir(spark, "price-outliers")
    )


def fee_vs_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearby.fee_vs_neighbours(t.observations(spark, data_dir), t.platforms(spark, data_dir), t.addresses(spark, data_dir))


def order_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.order_basket_cost(t.observations(spark, data_dir), t.platforms(spark, data_dir), t.products(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.monthly_price_index(t.observations(spark, data_dir), t.platforms(spark, data_dir))


def product_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return assortment.product_list_candidates(t.elements(spark, data_dir), t.platforms(spark, data_dir), t.products(spark, data_dir))
