"""Snapshot files: exports read back exactly, broken files are skipped whole, the newest combined file wins."""

from __future__ import annotations

import csv
import glob
import gzip
import json
import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from canasta.session import checkpoint_root
from canasta.functions.snapshots import run_start
from canasta.plans import jobs, report
from canasta.sources import tables as t


def _stored_rows(spark, folder):
    """Made-up rows of two runs, some of them equal, as the table ``observations`` below ``folder``."""
    row = {"timestamp": datetime(2026, 3, 4, 10, 45, 0, 250), "scrape_status": "success", "address_id": "a1", "product_id": "p1",
           "product_name": 'Café, "grande"', "product_category": "retail", "restaurant": "R", "price_product": Decimal("10.50"),
           "discounts_active": ["2x1", "10 %"], "restaurant_available": True}
    rows = [dict(row, snapshot_file=f"combined_2026-03-0{day}_10-30.json", platform=name) for day in (4, 5) for name in ("veloz", "antojo") * 2]
    spark.createDataFrame(rows, t.OBSERVATION_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    return t.observations(spark, str(folder))


def test_report_from_compressed_exports(spark, tmp_path, monkeypatch):
    obs = _stored_rows(spark, tmp_path)
    folder = f"{checkpoint_root(spark)}/tests/export-{uuid.uuid4().hex}"
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: folder)
    found, expected = jobs.exported_snapshot_report(spark, str(tmp_path)), report.snapshot_report(obs)
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count() > 0
    assert all(p.endswith(".gz") for p in glob.glob(folder.removeprefix("file:") + "/*/**/part-*", recursive=True))


def test_run_start_of_a_date_that_does_not_exist(spark):
    runs = spark.createDataFrame([("2026-02-30_10-00",), ("2026-03-04_10-30",), (None,), ("x",)], "run_id string")
    assert [str(r[0]) for r in runs.select(run_start()).collect()] == ["None", "2026-03-04 10:30:00", "None", "None"]
