"""Quantile class breaks, legends, dialect detection and the policy stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lavoura.plans import audits, base, mapping
from lavoura.streaming import policy_stream


def _classes(spark, values, classes=5, exact=True):
    df = spark.createDataFrame([("g", float(v)) for v in values], "k string, v double")
    rows = mapping.quantile_classes_of(df, ["k"], "v", classes=classes, exact=exact).orderBy("classe").collect()
    return [(r["classe"], round(r["limite_inferior"], 9), round(r["limite_superior"], 9)) for r in rows]


def test_repeated_breaks_removed(spark):
    assert _classes(spark, [0, 0, 0, 0, 10]) == [(1, 0.0, 2.0), (2, 2.0, 10.0)]


def test_constant_layer_is_widened(spark):
    assert _classes(spark, [5, 5, 5]) == [(1, 5.0, 5.05)]
    assert _classes(spark, [0, 0]) == [(1, 0.0, 1.0)]


def test_exact_breaks_interpolate(spark):
    got = _classes(spark, range(1, 11))
    assert [round(b, 6) for _, b, _ in got] == [1.0, 2.8, 4.6, 6.4, 8.2]


def test_approximate_breaks_are_values(spark):
    values = list(range(1000))
    got = _classes(spark, values, exact=False)
    assert got[0][1] == 0.0 and got[-1][2] == 999.0
    for _, low, _ in got[1:]:
        assert low in values


def test_values_get_upper_inclusive_classes(spark):
    layer = spark.createDataFrame([("g", float(v)) for v in [0, 0, 0, 0, 10]], "k string, v double")
    classes = mapping.quantile_classes_of(layer, ["k"], "v")  # breaks 0, 2, 10
    values = spark.createDataFrame([("g", v) for v in [0.0, 2.0, 2.5, 10.0, 11.0]], "k string, v double")
    got = sorted((r["v"], r["classe"]) for r in mapping.with_class(values, ["k"], "v", classes).collect())
    assert got == [(0.0, 1), (2.0, 1), (2.5, 2), (10.0, 2), (11.0, None)]


def test_category_domain_limit(spark):
    rows = [("h10", "2020", f"S{i:02d}", None, None, "BAIXA_CONCENTRACAO") for i in range(40)]
    rows += [("h10", "2021", "B", "A", " ", "NULL")]
    df = spark.createDataFrame(rows, "grade string, periodo string, cultura_lider string, seguradora_lider string, "
                                     "evento_lider string, classificacao_concentracao string")
    out = mapping.category_domain_of(df).collect()
    fields = {(r["periodo"], r["campo"]) for r in out}
    assert ("2020", "cultura_lider") not in fields  # 40 labels: more than 35
    assert ("2020", "classificacao_concentracao") in fields
    assert {(r["campo"], r["valor"], r["ordem"]) for r in out if r["periodo"] == "2021"} == {
        ("cultura_lider", "B", 1), ("seguradora_lider", "A", 1)}


def test_stream_matches_batch_and_resumes(spark, data_root, tmp_path):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "policy_rows.parquet"))
    landing = str(tmp_path / "landing")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(landing)
    base_path, ckpt = str(tmp_path / "base"), str(tmp_path / "ckpt")
    q = policy_stream.start_policy_base_stream(policy_stream.landed_row_stream(spark, landing), base_path, ckpt)
    q.awaitTermination()
    # A second file lands; the restarted query takes only the new rows.
    second.coalesce(1).write.mode("append").parquet(landing)
    q = policy_stream.start_policy_base_stream(policy_stream.landed_row_stream(spark, landing), base_path, ckpt)
    q.awaitTermination()
    streamed = base.read_policy_base(spark, base_path)
    batch = base.build_base(policy_stream.with_read_nulls(rows))
    assert streamed.count() == rows.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_summary_equals_batch(spark, small_folder):
    streamed = policy_stream.stream_year_state_summary(spark, small_folder)
    batch = audits.year_state_summary(spark, small_folder)
    cols = ["ano_apolice", "uf", "registros", "premio_liquido", "registros_com_indenizacao"]
    s = {tuple(r[c] for c in cols) for r in streamed.select(*cols).collect()}
    b = {tuple(r[c] for c in cols) for r in batch.select(*cols).collect()}
    assert s == b
