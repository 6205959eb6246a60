"""Physical plans: no nested-loop spatial join and no Python in the cleaning rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from lavoura.functions.text import clean_text_strict
from lavoura.plans import base, coordinates, grids, points
from lavoura.sources.tables import policy_rows, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_a_hash_join(spark, small_folder):
    raw = policy_rows(spark, small_folder)
    mesh = read_table(spark, small_folder, "municipality_mesh")
    plan = _plan(points.checked_points(raw, mesh))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_cleaning_runs_without_python(spark, small_folder):
    plan = _plan(base.policy_base(spark, small_folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_coordinate_audit_reads_only_its_columns(spark, small_folder):
    plan = coordinates.coordinate_audit(spark, small_folder)._jdf.queryExecution().sparkPlan()
    read = plan.collectLeaves().head().output().mkString(" ")
    assert "nr_decimal_latitude" in read and "vl_premio_liquido" not in read and "nm_razao_social" not in read


def test_grid_layers_clean_only_the_texts_they_use(spark, small_folder):
    raw, mesh = policy_rows(spark, small_folder), read_table(spark, small_folder, "municipality_mesh")
    layer_points = points.accepted_points(raw, mesh, columns=grids.LAYER_POINT_COLUMNS)
    read = layer_points._jdf.queryExecution().sparkPlan().collectLeaves().head().output().mkString(" ")
    assert "nm_razao_social" in read and "nm_municipio_propriedade" not in read and "nm_classif_produto" not in read


def test_single_characters_are_replaced_without_patterns(spark):
    cleaned = spark.createDataFrame([("a\u00a0 \ufffdb\x01",)], "t string").select(clean_text_strict(F.col("t")).alias("t"))
    assert cleaned.first().t == "A B"
    assert cleaned._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 2
