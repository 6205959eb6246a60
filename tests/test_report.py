"""Report re-aggregation and tables on made-up stored layers."""

from __future__ import annotations

import pytest

from lavoura.functions.wkb import polygon_wkb
from lavoura.plans import report

INSURER = ("grade string, periodo string, grid_id string, cultura string, seguradora string, premio_liq_rs double, "
           "limite_garantia_rs double, indenizacao_rs double, area_total_ha double, subvencao_rs double, "
           "n_registros bigint, n_localizacoes bigint, n_registros_indenizados bigint")
CROP = ("grade string, periodo string, grid_id string, cultura string, n_registros bigint, n_localizacoes bigint, "
        "area_total_ha double, limite_garantia_rs double, premio_liq_rs double, subvencao_rs double, "
        "indenizacao_rs double, n_registros_indenizados bigint")
P = "ACUM_2020_2024"


def _grid(spark):
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    blob = bytearray(polygon_wkb([ring]))
    return spark.createDataFrame([("h10", "1", blob), ("h10", "2", blob)], "grade string, id string, geometry binary")


def _layers(spark):
    # Made-up stored layer rows of the report grid and period (already rounded).
    insurer = spark.createDataFrame([
        ("h10", P, "1", "SOJA", "S1", 60.0, 600.0, 6.0, 6.0, 0.0, 2, 1, 0),
        ("h10", P, "1", "SOJA", "S2", 40.0, 400.0, 0.0, 4.0, 0.0, 1, 1, 0),
        ("h10", P, "1", "SOJA", None, 900.0, 9.0, 0.0, 9.0, 0.0, 5, 1, 0),
        ("h10", P, "1", "SOJA SAFRINHA", "S1", 20.0, 200.0, 0.0, 2.0, 0.0, 1, 1, 0),
        ("h10", P, "2", "UVA", None, 10.0, 100.0, 0.0, 1.0, 0.0, 1, 1, 0),
        ("h05", P, "1", "SOJA", "S9", 5.0, 5.0, 0.0, 1.0, 0.0, 1, 1, 0),
    ], INSURER)
    crop = spark.createDataFrame([
        ("h10", P, "1", "SOJA", 8, 2, 19.0, 1009.0, 1000.0, 0.0, 6.0, 0),
        ("h10", P, "1", "SOJA SAFRINHA", 1, 1, 2.0, 200.0, 20.0, 0.0, 0.0, 0),
        ("h10", P, "2", "UVA", 1, 1, 1.0, 100.0, 10.0, 0.0, 0.0, 0),
    ], CROP)
    return crop, insurer


def test_reaggregation(spark):
    crop, insurer = _layers(spark)
    ins = report.reaggregate_insurer_layer(insurer, _grid(spark))
    rows = {(r["grid_id"], r["cultura"], r["seguradora"]): r for r in ins.collect()}
    # Null insurers are dropped; SOJA SAFRINHA joins SOJA; the other grid is ignored.
    assert set(rows) == {("1", "SOJA", "S1"), ("1", "SOJA", "S2")}
    s1 = rows[("1", "SOJA", "S1")]
    assert s1["premio_liq_rs"] == 80.0 and s1["premio_total_cultura_hex"] == 120.0
    assert s1["market_share_seg_pct"] == pytest.approx(100 * 80 / 120) and s1["eh_seguradora_lider"] == 1
    crops = {(r["grid_id"], r["cultura"]): r for r in report.reaggregate_crop_layer(crop, ins, _grid(spark)).collect()}
    soy = crops[("1", "SOJA")]
    assert soy["premio_liq_rs"] == 1020.0 and soy["n_registros"] == 9
    assert soy["seguradora_lider"] == "S1" and soy["n_seguradoras"] == 2
    assert soy["hhi_premio"] == pytest.approx(10000 * ((80 / 120) ** 2 + (40 / 120) ** 2))
    grape = crops[("2", "UVA")]
    assert grape["seguradora_lider"] is None and grape["hhi_premio"] is None and grape["n_seguradoras"] is None
    assert grape["classificacao_concentracao"] is None and grape["geometry"] is not None


def test_pivot_zero_fills_and_pools(spark):
    ins = spark.createDataFrame(
        [("1", "SOJA", f"S{i}", float(100 - i)) for i in range(8)] + [("1", "UVA", "S0", 5.0)],
        "grid_id string, cultura string, seguradora string, premio_liq_rs double")
    out = report.crop_insurer_pivot_of(ins).collect()
    pairs = {(r["cultura"], r["seguradora"]): (r["premio_liq_rs"], r["ordem_cultura"]) for r in out}
    assert len(pairs) == 2 * 7
    assert pairs[("SOJA", "OUTRAS SEGURADORAS")] == (94.0 + 93.0, 1)
    assert pairs[("UVA", "S3")] == (0.0, 2)
    assert pairs[("UVA", "S0")] == (5.0, 2)


def test_concentration_distribution_is_zero_filled(spark):
    crops = spark.createDataFrame([("SOJA", "ALTA_CONCENTRACAO"), ("SOJA", None), ("UVA", "BAIXA_CONCENTRACAO")],
                                  "cultura string, classificacao_concentracao string")
    got = [(r["ordem"], r["classe"], r["quantidade"]) for r in report.concentration_distribution_of(crops).collect()]
    assert got == [(1, "BAIXA_CONCENTRACAO", 0), (2, "CONCENTRACAO_MODERADA", 0), (3, "ALTA_CONCENTRACAO", 1)]


def test_formatted_summary(spark):
    summary = spark.createDataFrame([("SOJA", 1234567.5, None, 10.4, 0.0, 3, 7)],
                                    "cultura string, premio_liq_rs double, limite_garantia_rs double, "
                                    "area_total_ha double, indenizacao_rs double, hexagonos bigint, seguradoras bigint")
    r = report.formatted_crop_summary_of(summary).first()
    assert (r["premio"], r["limite"], r["area"], r["indenizacao"], r["hexagonos"]) == ("R$ 1.234.568", "-", "10", "R$ 0", "3")
