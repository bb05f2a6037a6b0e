"""The two reports as plans over one chosen set of rows.

``snapshot_report`` picks the newest stored snapshot and derives the KPI
table, the seven chart tables, the five insights and the dataset statistics
from it; these rows are stored once and reused by every table.
``report_from_files`` does the same from stored snapshot files alone.
``notebook_report`` runs the analysis notebook's tables over all observations,
each with a scan of only the columns it needs. Each table is written as its own
small Parquet output.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canasta.operators import compare, metrics, promotions
from canasta.sources.snapshots import latest_snapshot, read_snapshot_files, snapshot_sources
from canasta.sources.tables import OBSERVATION_SCHEMA

log = logging.getLogger(__name__)


def _write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.coalesce(1).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def report_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """Chart tables, insights and dataset statistics of one set of observation rows."""
    return {
        "price_comparison": metrics.price_comparison(rows),
        "fee_by_zone": metrics.fee_by_zone(rows),
        "eta_by_city": metrics.eta_by_city(rows),
        "free_delivery_rate": metrics.free_delivery_rate(rows),
        "total_cost_matrix": metrics.total_cost_matrix(rows),
        "cost_breakdown": metrics.cost_breakdown(rows),
        "promo_mix": promotions.promo_mix(rows),
        "insights": compare.insights(rows),
        "dataset_stats": metrics.dataset_stats(rows),
    }


def write_report(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``rows`` and all report tables made from them below ``out_dir``; returns the stored rows."""
    rows.write.mode("errorifexists").parquet(f"{out_dir}/rows")
    rows = rows.sparkSession.read.schema(OBSERVATION_SCHEMA).parquet(f"{out_dir}/rows")
    _write_tables(report_tables(rows), out_dir)
    return rows


def snapshot_report(obs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """KPI table of the newest combined snapshot (or all per-platform files without one).

    With ``out_dir`` the chart tables, insights and dataset statistics of the
    same rows are written there as well.
    """
    rows = latest_snapshot(obs).where("platform IS NOT NULL")
    return metrics.platform_kpis(rows if out_dir is None else write_report(rows, out_dir))


def report_from_files(spark: SparkSession, folder: str, out_dir: str, only: str | None = None) -> DataFrame:
    """KPIs per source and platform from the snapshot files below ``folder``.

    One source is the newest combined file, the other all per-platform files, which
    serve when there is no combined one. The rows and report tables of each go to a folder of its
    name below ``out_dir``; ``only`` names the one to report on. A source without a readable file is logged and left out; without any, that is an error.
    """
    reports = []
    for source, paths in snapshot_sources(spark, folder).items():
        if only not in (None, source):
            continue
        try:
            rows = read_snapshot_files(spark, paths)
        except ValueError as error:
            log.warning("no report from %s: %s", source, error)
            continue
        rows = write_report(rows, f"{out_dir}/{source}")
        kpis = rows.groupBy("platform").agg(F.count("*").alias("rows"), *metrics.kpi_aggregates())
        reports.append(kpis.select(F.lit(source).alias("source"), "*"))
    if not reports:
        raise ValueError(f"no readable snapshot file in {folder}")
    return reduce(DataFrame.unionByName, reports)


REPORT_FROM_FILES_SQL = f"""
WITH named AS (SELECT *, CASE WHEN snapshot_file = (SELECT max(snapshot_file) FROM observations WHERE starts_with(snapshot_file, 'combined_'))
                              THEN 'combined' WHEN NOT starts_with(snapshot_file, 'combined_') THEN 'platform_files' END AS source FROM observations)
{metrics.KPI_SELECT_SQL.replace("SELECT platform,", "SELECT source, platform, count(*) AS rows,")} FROM named WHERE source IS NOT NULL GROUP BY source, platform
"""


def notebook_tables(obs: DataFrame, platforms: DataFrame, addresses: DataFrame, products: DataFrame) -> dict:
    return {
        "platform_summary": metrics.platform_summary(obs),
        "price_distribution": metrics.price_distribution(obs),
        "availability_by_city": metrics.availability_by_city(obs),
        "address_coverage": metrics.address_coverage(addresses, products, platforms),
        "total_cost_gap": metrics.total_cost_gap(obs, platforms),
    }


def notebook_report(obs: DataFrame, platforms: DataFrame, addresses: DataFrame, products: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """The notebook's executive summary; with ``out_dir`` its other tables are written too."""
    if out_dir is not None:
        _write_tables(notebook_tables(obs, platforms, addresses, products), out_dir)
    return metrics.executive_summary(obs, platforms)
