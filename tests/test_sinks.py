"""Writers: BOM CSV, partitioned layers, the base writer and read-back types."""

from __future__ import annotations

import glob
import os

import pytest

from lavoura.plans.base import build_base, read_policy_base, write_policy_base
from lavoura.sources.sinks import write_csv, write_layers
from lavoura.sources.tables import with_read_nulls


def test_csv_with_bom_and_separator(spark, tmp_path):
    df = spark.createDataFrame([(1, "São Paulo"), (2, None)], "codigo bigint, nome string")
    write_csv(df, str(tmp_path / "out"), sep=";", bom=True)
    (part,) = glob.glob(str(tmp_path / "out" / "*.csv"))
    raw = open(part, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfcodigo;nome")
    assert "São Paulo".encode("utf-8") in raw


def test_layers_partitioned_by_grid_and_period(spark, tmp_path):
    df = spark.createDataFrame([("h05", "2020", "1", 1.0), ("h05", "ACUM_2020_2024", "1", 2.0), ("h10", "2020", "9", 3.0)],
                               "grade string, periodo string, grid_id string, v double")
    write_layers(df, str(tmp_path / "layers"))
    parts = sorted(os.path.relpath(p, tmp_path / "layers") for p in glob.glob(str(tmp_path / "layers" / "*" / "*")))
    assert parts == ["grade=h05/periodo=2020", "grade=h05/periodo=ACUM_2020_2024", "grade=h10/periodo=2020"]


def test_base_written_by_year_and_read_back(spark, small_folder, tmp_path):
    rows = spark.read.parquet(os.path.join(small_folder, "policy_rows.parquet"))
    out = str(tmp_path / "base")
    write_policy_base(build_base(with_read_nulls(rows)), out)
    back = read_policy_base(spark, out)
    assert back.count() == rows.count()
    assert dict(back.dtypes)["ano_apolice"] == "bigint"
    assert back.schema["premio_liquido"].metadata.get("comment")
    with pytest.raises(ValueError):
        write_policy_base(build_base(with_read_nulls(rows.limit(0))), str(tmp_path / "empty"))
