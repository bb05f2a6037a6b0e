"""Streams fed in several files with a stop and a restart end equal to the batch jobs."""

from __future__ import annotations

import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from capture_rows import PAGE, capture_tables, element
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from canasta.plans import jobs
from canasta.session import checkpoint_root
from canasta.sources import tables as t
from canasta.streaming import jobs as streams
from canasta.streaming.runner import table_stream


def _split(src: str, name: str, out_dir: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` files in table order; return their paths."""
    table = pq.read_table(f"{src}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = f"{out_dir}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def staged(spark, data_root, tmp_path):
    """(source folder fed in two steps, work root, function landing the remaining files)."""
    src = f"{data_root}/sf0.01"
    parts_dir = tmp_path / "parts"
    source = tmp_path / "source"
    parts_dir.mkdir()
    source.mkdir()
    files = []
    for name in ("observations", "visits", "elements"):
        files += _split(src, name, str(parts_dir), 4)
    first = [f for f in files if f.endswith(("-000.parquet", "-001.parquet"))]
    for f in first:
        shutil.copy(f, source)

    def land_rest():
        for f in files:
            if f not in first:
                shutil.copy(f, source)

    root = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex}"
    return str(source), root, land_rest, src


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_row_withdraws_the_only_alert(spark, data_root, tmp_path):
    """Made-up fees: a cut from 30 to 20 disappears when a late copy corrects the first fee to 20."""
    src = f"{data_root}/sf0.01"
    platforms = t.platforms(spark, src)
    one = t.observations(spark, src).where("platform = 'veloz' and scrape_status = 'success'").limit(1)

    def land(run: str, at: str, fee: int) -> None:
        one.withColumns({
            "snapshot_file": F.lit(f"combined_{run}.json"), "timestamp": F.lit(at).cast("timestamp_ntz"),
            "delivery_fee": F.lit(fee).cast("decimal(12,2)"), "restaurant_available": F.lit(True),
        }).write.parquet(f"{tmp_path}/source/observations-{at[:13]}.parquet")

    def alerts() -> int:
        args = [f"{tmp_path}/{name}" for name in ("state", "alerts", "checkpoint")]
        streams.stream_fee_cut_alerts(spark, f"{tmp_path}/source", platforms, *args)
        return streams.read_alerts(spark, args[1]).count()

    land("2026-03-04_10-30", "2026-03-04 10:45:00", 30)
    land("2026-03-05_10-30", "2026-03-05 10:45:00", 20)
    assert alerts() == 1
    land("2026-03-04_10-30", "2026-03-04 19:45:00", 20)
    assert alerts() == 0


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.01"
    for name in ("observations", "visits", "elements"):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("platforms", "products", "addresses"):
        shutil.copy(f"{src}/{name}.parquet", tmp_path)
    for name in ("snapshot_ingest", "platform_kpis", "status_monitor", "current_price_board", "fee_cut_alerts", "capture_assembly"):
        job = getattr(jobs, f"stream_{name}")
        _same(job(spark, str(tmp_path)), job(spark, src))


def test_missing_stream_source_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        table_stream(spark, str(tmp_path), "observations")


def test_capture_stream_equals_batch(spark, staged):
    source, root, land_rest, src = staged
    args = (t.addresses(spark, src), t.products(spark, src), t.platforms(spark, src))
    streams.stream_capture_assembly(spark, source, *args, f"{root}/w", f"{root}/c", 2)
    land_rest()
    streams.stream_capture_assembly(spark, source, *args, f"{root}/w", f"{root}/c", 2)
    got = streams.read_assembled(spark, f"{root}/w")
    want = jobs.capture_to_observations(spark, src)
    _same(got, want.select(*got.columns))
    assert got.where(F.col("scrape_status") == "success").count() > 0


def test_capture_stream_page_text_before_its_visits(spark, data_root, tmp_path):
    """Elements landing before their visits still end in the batch result."""
    src = f"{data_root}/sf0.01"
    parts, source = tmp_path / "parts", tmp_path / "source"
    parts.mkdir()
    source.mkdir()
    visit_files = _split(src, "visits", str(parts), 2)
    element_files = _split(src, "elements", str(parts), 2)
    root = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex}"
    args = (t.addresses(spark, src), t.products(spark, src), t.platforms(spark, src))
    for f in element_files + visit_files[:1]:
        shutil.copy(f, source)
    streams.stream_capture_assembly(spark, str(source), *args, f"{root}/w", f"{root}/c", 1)
    shutil.copy(visit_files[1], source)
    streams.stream_capture_assembly(spark, str(source), *args, f"{root}/w", f"{root}/c", 1)
    got = streams.read_assembled(spark, f"{root}/w")
    want = jobs.capture_to_observations(spark, src)
    _same(got, want.select(*got.columns))


def test_page_text_is_stored_once_and_its_last_copy_counts(spark, tmp_path):
    """Text that lands later joins what is stored, which isn't written again; a corrected price replaces the first one."""
    visits, elements, *dimensions = capture_tables(spark)
    root = f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex}"

    def price():
        streams.stream_capture_assembly(spark, str(tmp_path), *dimensions, f"{root}/w", f"{root}/c")
        return {r.platform: r.price_product for r in streams.read_assembled(spark, f"{root}/w").collect()}

    visits.write.parquet(f"{tmp_path}/visits-1.parquet")
    elements.write.parquet(f"{tmp_path}/elements-1.parquet")
    assert price() == {"veloz": 50, "antojo": None}
    later = [element("menu_item", 2, "Taco\n$45"), element("promo", 3, "2x1 en tacos")]
    spark.createDataFrame(later, t.ELEMENT_SCHEMA).write.parquet(f"{tmp_path}/elements-2.parquet")
    assert price() == {"veloz": 45, "antojo": None}
    assert spark.read.parquet(f"{root}/w/elements/data").count() == len(PAGE) + len(later)
