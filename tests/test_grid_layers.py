"""Crop layers on made-up located points: canonical crops, scenarios, ranks and leaders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lavoura.functions.wkb import polygon_wkb
from lavoura.plans import grids

COLUMNS = ("grade string, grid_id string, ano_apolice bigint, cultura string, seguradora string, "
           "premio_liq_rs double, limite_garantia_rs double, area_total_ha double, subvencao_rs double, "
           "indenizacao_rs double, tem_indenizacao tinyint, evento_preponderante string, coord_chave string")


def _located(spark):
    # Made-up located points in one cell: two insurers tie on soybean, a null insurer, a
    # crop spelling that canonicalises to soybean, an excluded insurer written with a
    # no-break space, and a coffee variant.
    rows = [
        ("h10", "1", 2021, "SOJA", "S1", 100.0, 1000.0, 10.0, 0.0, 0.0, 0, None, "a"),
        ("h10", "1", 2021, "SOJA", "S2", 100.0, 1000.0, 10.0, 0.0, 50.0, 1, "SECA", "b"),
        ("h10", "1", 2022, "SOJA SAFRINHA", None, 40.0, 400.0, 4.0, 0.0, 0.0, 0, None, "b"),
        ("h10", "1", 2022, "SOJA", "CAMPO FORTE  SEGUROS S.A.", 500.0, 5000.0, 50.0, 0.0, 0.0, 0, None, "c"),
        ("h10", "1", 2023, "CAFÉ ARÁBICA", "S1", 30.0, 300.0, 3.0, 0.0, 0.0, 0, None, "a"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def _grid(spark):
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    return spark.createDataFrame([("h10", "1", 0.0, 1.0, 1.0, 0.0, 5880, bytearray(polygon_wkb([ring])))],
                                 "grade string, id string, left double, top double, right double, bottom double, "
                                 "srid int, geometry binary")


def _cumulative(df):
    return {tuple(r[k] for k in ("cultura", "seguradora")) if "seguradora" in df.columns else r["cultura"]: r
            for r in df.where(F.col("periodo") == "ACUM_2020_2024").collect()}


def test_exact_names_leave_variants_out(spark):
    crop, insurer = grids.crop_layers(_located(spark), _grid(spark), canonical=False)
    assert set(_cumulative(crop)) == {"SOJA"}
    soy = _cumulative(crop)["SOJA"]
    assert soy["n_registros"] == 3 and soy["n_seguradoras"] == 3
    assert soy["seguradora_lider"] == "CAMPO FORTE  SEGUROS S.A."


def test_canonical_and_residual_scenario(spark):
    crop, insurer = grids.crop_layers(_located(spark), _grid(spark), canonical=True)
    assert set(_cumulative(crop)) == {"SOJA", "CAFÉ"}
    excluded = ("CAMPO FORTE SEGUROS S.A.",)
    r_crop, r_insurer = grids.crop_layers(_located(spark), _grid(spark), canonical=True, excluded_insurers=excluded)
    ins = _cumulative(r_insurer)
    assert set(ins) == {("SOJA", "S1"), ("SOJA", "S2"), ("SOJA", None), ("CAFÉ", "S1")}
    # S1 and S2 tie: both rank 1 and both are flagged as leaders; the null insurer ranks 2.
    assert ins[("SOJA", "S1")]["ranking_premio_seg"] == 1 and ins[("SOJA", "S2")]["ranking_premio_seg"] == 1
    assert ins[("SOJA", None)]["ranking_premio_seg"] == 2
    assert ins[("SOJA", "S1")]["eh_seguradora_lider"] == 1
    assert ins[("SOJA", "S1")]["market_share_seg_pct"] == pytest.approx(round(100 * 100 / 240, 2))
    soy = _cumulative(r_crop)["SOJA"]
    # One leader per cell and crop: ties go to the smallest name.
    assert soy["seguradora_lider"] == "S1" and soy["premio_lider_rs"] == pytest.approx(100.0)
    assert soy["share_seguradora_lider_pct"] == pytest.approx(round(100 * 100 / 240, 2))
    shares = [100 / 240, 100 / 240, 40 / 240]
    assert soy["hhi_premio"] == pytest.approx(round(10000 * sum(s * s for s in shares), 2))
    assert soy["evento_lider"] == "SECA" and soy["n_localizacoes"] == 2


def test_crop_and_insurer_names_are_matched_once_per_name(spark):
    rows = grids.crop_layer_rows(_located(spark), canonical=True, excluded_insurers=("CAMPO FORTE SEGUROS S.A.",))
    assert "regexp_replace" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.where("periodo = 'ACUM_2020_2024' and seguradora is null and cultura = 'SOJA'").count() == 1
