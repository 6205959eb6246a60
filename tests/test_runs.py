"""Production runs write the same tables the self-contained jobs return."""

from __future__ import annotations

import glob
import os

from lavoura.plans import markets, points, runs, territorial
from lavoura.plans.base import BASE_COLUMNS, policy_base, read_policy_base, write_policy_base


def test_base_and_market_runs(spark, small_folder, tmp_path):
    out = str(tmp_path)
    runs.run_policy_base(spark, small_folder, out)
    runs.run_market_tables(spark, f"{out}/base", f"{out}/markets")
    written = spark.read.parquet(f"{out}/markets/market_share")
    direct = markets.market_share(spark, small_folder)
    assert written.count() == direct.count()
    cols = ["ano_apolice", "uf", "municipio", "cultura", "seguradora", "ranking_por_premio"]
    assert written.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    leaders = spark.read.parquet(f"{out}/markets/municipality_leading_insurer")
    assert leaders.count() == territorial.municipality_leading_insurer(spark, small_folder).count()
    assert glob.glob(os.path.join(out, "year_state_summary", "*.csv"))
    assert glob.glob(os.path.join(out, "markets", "negative_premiums", "*.csv"))


def test_manifest_describes_every_market_table(spark, small_folder, tmp_path):
    manifest = {r.tabela: r for r in runs.publish_market_tables(spark, small_folder, str(tmp_path)).collect()}
    assert len(manifest) == 22
    base = read_policy_base(spark, f"{tmp_path}/base")
    for name, table_of, form, _ in runs.MARKET_TABLES:
        assert (manifest[name].formato, manifest[name].linhas) == (form, table_of(base).count()), name
    total = markets.market_by_crop_of(base).agg({"premio_liquido_total": "sum"}).first()[0]
    assert abs(manifest["market_share"].premio_liquido_total - total) < 0.01 and manifest["rate_profile"].premio_liquido_total is None


def test_base_parts_are_read_by_name(spark, small_folder, tmp_path):
    """A part written without a column, made up here, reads it as null."""
    path = str(tmp_path / "base")
    write_policy_base(policy_base(spark, small_folder).limit(20), path)
    part = read_policy_base(spark, path).limit(5).drop("taxa", "ano_apolice")
    part.write.parquet(f"{path}/ano_apolice=1999")
    read = read_policy_base(spark, path)
    assert read.columns == list(BASE_COLUMNS) and read.count() == 25
    assert read.where("ano_apolice = 1999 and taxa is null").count() == 5


def test_point_layers_hold_the_same_records(spark, small_folder, tmp_path):
    layers = {r.camada: r for r in runs.publish_point_layers(spark, small_folder, str(tmp_path)).collect()}
    years = [name[3:] for name in layers if name.startswith("pt_")]
    assert years and all(layers[f"pt_{y}"].n_registros == layers[f"loc_{y}"].n_registros for y in years)
    assert layers["loc_acum_2020_2024"].n_registros == sum(layers[f"pt_{y}"].n_registros for y in years)
    assert all(r.longitude_min <= r.longitude_max and r.latitude_min <= r.latitude_max for r in layers.values())


def test_grid_layers_agree_and_a_second_run_doubles_nothing(spark, small_folder, tmp_path):
    first = {tuple(r)[:3]: tuple(r)[3:] for r in runs.publish_grid_layers(spark, small_folder, str(tmp_path)).collect()}
    for (name, grade, period), (_, _, records, _) in first.items():
        if name in ("cult", "cult_sem_dom"):
            assert records == first[name.replace("cult", "cultseg"), grade, period][2]
            assert records <= first["total", grade, period][2]
    second = {tuple(r)[:3]: tuple(r)[3:] for r in runs.publish_grid_layers(spark, small_folder, str(tmp_path)).collect()}
    assert {k: v[:3] for k, v in first.items()} == {k: v[:3] for k, v in second.items()} and len(first) > 5


def test_point_layers_check_positions_once(spark, small_folder, tmp_path, monkeypatch):
    calls, checked_points = [], points.checked_points
    monkeypatch.setattr(points, "checked_points", lambda *tables: calls.append(1) or checked_points(*tables))
    runs.publish_point_layers(spark, small_folder, str(tmp_path))
    assert len(calls) == 1
