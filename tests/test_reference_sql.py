"""Every job that has a reference SQL file returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pathlib

import pytest

from faregrid.plans import jobs
from tests.compare import assert_same_rows, duckdb_over

SQL_DIR = pathlib.Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    result = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_over(data_dir).execute((SQL_DIR / f"{name}.sql").read_text())
    expected_columns = [d[0] for d in expected.description]
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected.fetchall(), result.columns)

