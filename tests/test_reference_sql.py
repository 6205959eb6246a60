"""Jobs with reference SQL return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from lavoura.plans import grids
from lavoura.plans import reference_sql

TABLES = ("postcode_ranges", "municipalities", "states", "grid_cells")


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,job", [
    ("validate_grid", grids.validate_grid),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, job, scale):
    folder = os.path.join(data_root, scale)
    expected = sorted(map(tuple, _duck(folder, reference_sql(name))), key=repr)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=repr)
    assert got == expected
