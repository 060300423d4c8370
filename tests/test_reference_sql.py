"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import ragline
from ragline import jobs
from tests.compare import diff, duck_rows, duck_views, same_rows, spark_rows

SQL_FILES = sorted(Path(ragline.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("sql_path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, sql_path, folder_name):
    from tests.conftest import data_root

    folder = f"{data_root()}/{folder_name}"
    job = getattr(jobs, sql_path.stem)
    df = job(spark, folder)
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(duck_views(folder), sql_path.read_text(), columns)
    assert same_rows(got, want), diff(got, want)
