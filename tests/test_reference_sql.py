"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from canasta.plans import jobs
from canasta.sql_checks import REFERENCE_SQL
from rowsets import assert_same_rows, duck_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    cols, rows = duck_rows(data_dir, REFERENCE_SQL[name])
    assert_same_rows(getattr(jobs, name)(spark, data_dir), cols, rows)
