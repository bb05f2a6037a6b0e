"""One stored row per grid cell of a run, and the rows fit for price comparison.

A run's cell (run, platform, address, product) can be stored several times:
in the combined file, in the platform's own file, and as exact repeats. The
surviving copy has the greatest timestamp, then the smallest file name.

The dedup is ``row_number() = 1`` over the cell key. Spark plans that as a
window group limit, which already drops losing copies inside each map task
before the shuffle, and a cell's copies are a bounded group, so the hot
address (present in every run) only spreads over its many cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions.joins import dimension
from canasta.functions.snapshots import run_id

CELL_KEY = ("run_id", "platform", "address_id", "product_id")


def latest_copy(df: DataFrame, key) -> DataFrame:
    """Keep, per ``key``, the row with the greatest timestamp, then smallest snapshot file."""
    w = Window.partitionBy(*key).orderBy(F.col("timestamp").desc(), F.col("snapshot_file").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def cell_rows(obs: DataFrame) -> DataFrame:
    """Observations with ``run_id``, one row per (run_id, platform, address_id, product_id)."""
    return latest_copy(obs.withColumn("run_id", run_id("snapshot_file")), CELL_KEY)


def known_platform_rows(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Rows whose platform has a profile (all copies of a cell share their platform)."""
    return obs.join(dimension(platforms.select("platform")), "platform", "left_semi")


def usable_cells(obs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Cell rows with the store available, not failed, and a platform that has a profile.

    The platform test runs before the dedup, which it does not change; the
    availability and status tests run after it, on the surviving copy.
    """
    cells = cell_rows(known_platform_rows(obs, platforms))
    return cells.where(F.col("restaurant_available") & (F.col("scrape_status") != "error"))
