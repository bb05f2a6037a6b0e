"""Continuous versions of the snapshot, KPI, monitoring, board, alert and capture jobs.

Each job takes a source folder, the paths of its output tables and a
checkpoint folder (all on shared storage), runs until it has caught up with
the files that have landed, and can be started again with the same paths to
continue where it stopped. Results equal the batch jobs over the same rows,
whatever the batch boundaries.

Event time and arrival order disagree by far more than a day in stored
data (late rows are appended after much newer ones), so no job evicts state
by watermark: state is keyed by platform, by platform × hour or lives in
the keyed stores, and so grows with time, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canasta import config
from canasta.functions import duck
from canasta.functions.joins import dimension
from canasta.functions.numeric import cents, eta_sum, round_money, round_ratio
from canasta.operators.history import fee_cuts
from canasta.operators.measures import is_free
from canasta.plans.assemble import assemble_observations
from canasta.sources import store
from canasta.sources.published import publish
from canasta.sources.tables import ELEMENT_SCHEMA, OBSERVATION_SCHEMA, VISIT_SCHEMA
from canasta.streaming.runner import (  # re-exported for the job wrappers
    merge_by_key,
    read_table_or_empty,
    run_until_caught_up,
    start_foreach_batch,
    table_stream,
    upsert_by_key,
)

# --- snapshot store and price board ----------------------------------------------


def stream_snapshot_ingest(spark: SparkSession, source_dir: str, platforms: DataFrame, store_path: str,
                           quarantine_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Upsert every micro-batch of snapshot rows into the keyed store; quarantine unknown platforms."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = store.split_known_platforms(batch, platforms)
        store.upsert_store(spark, store_path, accepted)
        store.upsert_quarantine(spark, quarantine_path, rejected)

    stream = table_stream(spark, source_dir, "observations", max_files_per_trigger)
    run_until_caught_up(start_foreach_batch(stream, handle, checkpoint))


def stream_current_price_board(spark: SparkSession, source_dir: str, board_path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Upsert every micro-batch into the stored price board (newest candidate per cell wins)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert_board(spark, board_path, batch)

    stream = table_stream(spark, source_dir, "observations", max_files_per_trigger)
    run_until_caught_up(start_foreach_batch(stream, handle, checkpoint))


# --- KPIs ---------------------------------------------------------------------------

KPI_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("anchor_price", T.DecimalType(12, 2)),
        T.StructField("avg_delivery_fee", T.DecimalType(12, 2)),
        T.StructField("avg_eta", T.DoubleType()),
        T.StructField("free_delivery_pct", T.DoubleType()),
        T.StructField("availability_pct", T.DoubleType()),
        T.StructField("avg_product_price", T.DecimalType(12, 2)),
    ]
)


def kpi_partials(rows: DataFrame, anchor: str = config.ANCHOR_PRODUCT) -> DataFrame:
    """Additive per-platform sums and counts from which the six KPIs follow exactly."""
    ok = F.col("restaurant_available")
    is_anchor = F.col("product_id") == anchor
    eta = F.when(ok, eta_sum("estimated_delivery_min", "estimated_delivery_max"))
    return rows.groupBy("platform").agg(
        F.sum(cents(F.when(ok & is_anchor, F.col("price_product")))).alias("anchor_s"),
        F.count(F.when(ok & is_anchor, F.col("price_product"))).alias("anchor_n"),
        F.sum(cents(F.when(ok, F.col("delivery_fee")))).alias("fee_s"),
        F.count(F.when(ok, F.col("delivery_fee"))).alias("fee_n"),
        F.sum(eta).alias("eta_s"),
        F.count(eta).alias("eta_n"),
        F.count_if(ok & is_free()).alias("free_n"),
        F.count_if(ok).alias("valid_n"),
        F.count(F.lit(1)).alias("rows_n"),
        F.sum(cents(F.when(ok, F.col("price_product")))).alias("price_s"),
        F.count(F.when(ok, F.col("price_product"))).alias("price_n"),
    )


def kpis_from_partials(p: DataFrame) -> DataFrame:
    return p.select(
        "platform",
        round_money(F.col("anchor_s"), F.col("anchor_n")).alias("anchor_price"),
        round_money(F.col("fee_s"), F.col("fee_n")).alias("avg_delivery_fee"),
        round_ratio(F.col("eta_s"), F.col("eta_n") * 2, 1).alias("avg_eta"),
        round_ratio(F.col("free_n") * 100, F.col("valid_n"), 1).alias("free_delivery_pct"),
        round_ratio(F.col("valid_n") * 100, F.col("rows_n"), 1).alias("availability_pct"),
        round_money(F.col("price_s"), F.col("price_n")).alias("avg_product_price"),
    )


def stream_platform_kpis(spark: SparkSession, source_dir: str, kpi_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep the per-platform KPI table current: running partials in checkpointed state, republished per batch."""

    def handle(updated: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, kpi_path, kpis_from_partials(updated), KPI_SCHEMA, ["platform"], ["platform"])

    partials = kpi_partials(table_stream(spark, source_dir, "observations", max_files_per_trigger))
    run_until_caught_up(start_foreach_batch(partials, handle, checkpoint, output_mode="update"))


# --- hourly monitor ----------------------------------------------------------------------

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error_rows", T.LongType()),
        T.StructField("unavailable_rows", T.LongType()),
        T.StructField("error_pct", T.DoubleType()),
        T.StructField("window_date", T.DateType()),
    ]
)


def hourly_status(rows: DataFrame) -> DataFrame:
    """Rows, errors and unavailable stores per platform and event-time hour."""
    return rows.groupBy("platform", F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("scrape_status") == "error").alias("error_rows"),
        F.count_if(~F.col("restaurant_available")).alias("unavailable_rows"),
    )


def with_error_pct(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("error_pct", round_ratio(F.col("error_rows") * 100, F.col("rows"), 1))


def stream_status_monitor(spark: SparkSession, source_dir: str, monitor_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Hourly health per platform; a late row updates its own hour's running counts."""

    def handle(updated: DataFrame, batch_id: int) -> None:
        rows = with_error_pct(updated).withColumn("window_date", F.to_date("window_start"))
        upsert_by_key(spark, monitor_path, rows, MONITOR_SCHEMA, ["platform", "window_start"], ["window_date"])

    hourly = hourly_status(table_stream(spark, source_dir, "observations", max_files_per_trigger))
    run_until_caught_up(start_foreach_batch(hourly, handle, checkpoint, output_mode="update"))


def read_monitor(spark: SparkSession, monitor_path: str) -> DataFrame:
    return read_table_or_empty(spark, MONITOR_SCHEMA, monitor_path).drop("window_date")


# --- fee-cut alerts ----------------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("restaurant", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("prev_run_id", T.StringType()),
        T.StructField("prev_fee", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("drop", T.DoubleType()),
    ]
)
SERIES_KEY = ["platform", "address_id", "restaurant"]


SERIES_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("restaurant", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("fee", T.DoubleType()),
    ]
)


def stream_fee_cut_alerts(spark: SparkSession, source_dir: str, platforms: DataFrame, work_dir: str,
                          alerts_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep fee-cut alerts current as snapshot rows arrive.

    Three keyed tables under ``work_dir`` carry the state:

    - ``cells``: the latest copy per run cell (the snapshot store);
    - ``series``: one fee per store and run (NULL once no usable row is left),
      recomputed only for the (run, platform) partitions a batch touched;
    - the alerts, whose touched series are rebuilt from ``series`` alone.

    A late row that changes a run's fee therefore also withdraws or raises
    the alerts it affects, and a batch reads only its own runs from the
    large cell store.
    """
    cells_path, series_path = f"{work_dir}/cells", f"{work_dir}/series"

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = store.split_known_platforms(batch, platforms)
        touched = accepted.select("run_id", *SERIES_KEY).distinct()
        # The upsert returns the stored rows of the partitions it rewrote.
        cells = store.upsert_store(spark, cells_path, accepted).join(touched, ["run_id", *SERIES_KEY], "left_semi")
        usable = F.col("restaurant_available") & (F.col("scrape_status") != "error")
        fee = F.when(usable, F.col("delivery_fee"))
        fees = cells.groupBy(*SERIES_KEY, "run_id").agg(
            F.try_divide(F.sum(fee).cast("double"), F.count(fee).cast("double")).alias("fee")
        )
        upsert_by_key(spark, series_path, fees, SERIES_SCHEMA, [*SERIES_KEY, "run_id"], ["platform"])
        series_keys = touched.select(*SERIES_KEY).distinct()
        series = (
            read_table_or_empty(spark, SERIES_SCHEMA, series_path)
            .join(series_keys, SERIES_KEY, "left_semi")
            .where(F.col("fee").isNotNull())
        )
        fresh = fee_cuts(series).select(*[f.name for f in ALERT_SCHEMA.fields])
        old = read_table_or_empty(spark, ALERT_SCHEMA, alerts_path)
        # Rewrite only the platform partitions the batch touched.
        kept = old.join(series_keys.select("platform").distinct(), "platform", "left_semi").join(
            series_keys, SERIES_KEY, "left_anti"
        )
        # A row without address marks each touched platform, so that a partition whose last alert
        # was withdrawn is still replaced. ``read_alerts`` leaves these rows out.
        marks = series_keys.select("platform").distinct()
        alerts = kept.where("address_id is not null").unionByName(fresh).unionByName(marks, allowMissingColumns=True)
        publish(alerts, alerts_path, ["platform"])

    stream = table_stream(spark, source_dir, "observations", max_files_per_trigger)
    run_until_caught_up(start_foreach_batch(stream, handle, checkpoint))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold after the last batch."""
    alerts = read_table_or_empty(spark, ALERT_SCHEMA, alerts_path).where("address_id is not null")
    return alerts.select(*[f.name for f in ALERT_SCHEMA.fields])


# --- capture assembly ------------------------------------------------------------------------

CAPTURE_ENVELOPE = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("visit", VISIT_SCHEMA),
        T.StructField("element", ELEMENT_SCHEMA),
    ]
)
ELEMENT_COPY_KEY = ("visit_id", "role", "selector_rank", "dom_pos")
VISIT_STORE_SCHEMA = VISIT_SCHEMA
ELEMENT_STORE_SCHEMA = T.StructType(ELEMENT_SCHEMA.fields + [T.StructField("part", T.LongType())])
OUTPUT_SCHEMA = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("capture_run", T.StringType())])


def _capture_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    v = table_stream(spark, source_dir, "visits", max_files_per_trigger)
    e = table_stream(spark, source_dir, "elements", max_files_per_trigger)
    visits = v.select("run_id", F.struct(*v.columns).alias("visit"), F.lit(None).cast(ELEMENT_SCHEMA).alias("element"))
    elements = e.select("run_id", F.lit(None).cast(VISIT_SCHEMA).alias("visit"), F.struct(*e.columns).alias("element"))
    return visits.unionByName(elements)


def _add_page_text(spark: SparkSession, path: str, elements: DataFrame, runs: DataFrame) -> DataFrame:
    """Store ``elements`` as the next part of the page text at ``path``, as they came; returns the page text of ``runs``.

    Text that came again, in a repeated batch or a later capture file, counts as it came last.
    """
    number = read_table_or_empty(spark, ELEMENT_STORE_SCHEMA, path).agg(F.coalesce(F.max("part") + 1, F.lit(0))).first()[0]
    publish(elements.withColumn("part", F.lit(number).cast("long")), path, ["part"], gather=False)
    # The bounds let the scan skip files of other times.
    first, last = runs.agg(F.min("run_id"), F.max("run_id")).first()
    stored = read_table_or_empty(spark, ELEMENT_STORE_SCHEMA, path)
    stored = stored.where(F.col("run_id").between(first, last) | F.col("run_id").isNull())
    runs = dimension(runs.select(F.col("run_id").alias("_run")))
    stored = stored.join(runs, F.col("run_id").eqNullSafe(F.col("_run")), "left_semi")
    if not stored.where(F.col("part") < number).isEmpty():
        newest = Window.partitionBy(*ELEMENT_COPY_KEY).orderBy(F.desc("part"))
        stored = stored.withColumn("_rank", F.rank().over(newest)).where("_rank = 1")
    return stored.select(*ELEMENT_SCHEMA.fieldNames())


def stream_capture_assembly(spark: SparkSession, source_dir: str, addresses: DataFrame, products: DataFrame,
                            platforms: DataFrame, work_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Assemble observations as visits and page text arrive.

    Visits and elements stream through one query (so batches apply in
    order). For every run a batch touches, the stored and new visits are merged
    (repeats collapsed) and replace the run's partition; page text, by far the
    larger table, is only added to what is stored. All the run's visits and text
    are then assembled to replace that run's observations. Late page text of a
    run therefore updates it.
    """
    visits_path, elements_path, out_path = (f"{work_dir}/{n}" for n in ("visits", "elements", "observations"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_visits = batch.where(F.col("visit").isNotNull()).select("visit.*").dropDuplicates(["visit_id"])
        new_elements = batch.where(F.col("element").isNotNull()).select("element.*")
        # The assembly reads what is stored of every run the batch touches (in either table).
        runs = batch.select("run_id").distinct()
        visits = merge_by_key(spark, visits_path, new_visits, VISIT_STORE_SCHEMA, ["visit_id"], ["run_id"], runs)
        visits = publish(visits, visits_path, ["run_id"])
        elements = _add_page_text(spark, elements_path, new_elements, runs)
        obs = assemble_observations(visits, elements, addresses, products, platforms)
        rows = obs.withColumn("capture_run", F.regexp_extract("snapshot_file", r"^combined_(.*)\.json$", 1))
        publish(rows, out_path, ["capture_run"])

    run_until_caught_up(start_foreach_batch(_capture_stream(spark, source_dir, max_files_per_trigger), handle,
                                            checkpoint))


def read_assembled(spark: SparkSession, work_dir: str) -> DataFrame:
    out = read_table_or_empty(spark, OUTPUT_SCHEMA, f"{work_dir}/observations")
    return out.select(*[f.name for f in OBSERVATION_SCHEMA.fields])


STATUS_MONITOR_SQL = f"""
SELECT platform, date_trunc('hour', timestamp) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE scrape_status = 'error') AS error_rows,
       count(*) FILTER (WHERE NOT restaurant_available) AS unavailable_rows,
       {duck.ratio("count(*) FILTER (WHERE scrape_status = 'error') * 100", 'count(*)', 1)} AS error_pct
FROM observations GROUP BY 1, 2
"""
