"""Totals, keys, line numbers and streams that must not lose anything; the rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lavoura.functions.numbers import zsum
from lavoura.functions.text import name_match_key, slug
from lavoura.plans.audits import year_state_summary
from lavoura.streaming.policy_stream import stream_policy_base, stream_year_state_summary


def test_sums_keep_huge_and_tiny_values(spark):
    total = lambda values: spark.createDataFrame([(v,) for v in values], "v double").agg(zsum(F.col("v"))).first()[0]
    assert total([1e33, 1.0, None]) == 1e33
    assert total([4e-7, None]) == 4e-7
    assert total([0.1] * 10) == 1.0
    many = spark.range(1000).select((F.col("id") / 100).alias("v"))
    assert many.repartition(7).agg(zsum(F.col("v"))).first() == many.coalesce(1).agg(zsum(F.col("v"))).first()


def test_keys_decompose_fully(spark):
    row = spark.createDataFrame([("N.ª Senhora", "Área ½")], "city string, name string")
    assert row.select(name_match_key(F.col("city")), slug(F.col("name"))).first()[:] == ("N SENHORA", "area_1_2")


def test_streams_read_tables_of_several_files(spark, small_folder, tmp_path):
    rows = spark.read.parquet(os.path.join(small_folder, "policy_rows.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / "policy_rows.parquet"))
    assert stream_policy_base(spark, str(tmp_path)).count() == rows.count()
    key = lambda table: sorted(map(str, table.select(sorted(table.columns)).collect()))
    assert key(stream_year_state_summary(spark, str(tmp_path))) == key(year_state_summary(spark, small_folder))
