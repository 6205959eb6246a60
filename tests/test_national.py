"""National, state and peril tables on made-up rows, with totals worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lavoura.plans import audits, markets, national, perils, reconciliation, territorial
from test_markets import _base


@pytest.fixture(scope="module")
def base(spark):
    """The made-up market rows; the claim of 20 has a peril, the claim of 5 has none."""
    return _base(spark).withColumn("evento_preponderante", F.when(F.col("valor_indenizacao") == 20, "SECA")).cache()


def values(row, *names):
    return tuple(row[name] for name in names)


TOTALS = ("area_total", "limite_garantia_total", "premio_liquido_total", "valor_indenizacao_total")


def test_crops_are_ranked_over_complete_years(base):
    soy, maize = national.crop_ranking_of(base).collect()
    counts = ("cultura", "quantidade_apolices", "seguradoras_atuantes", "ufs_atuantes")
    assert values(soy, *counts, *TOTALS) == ("SOJA", 5, 2, 2, 21, 1700, 280, 20)
    assert values(maize, *counts, *TOTALS) == ("MILHO", 1, 1, 1, 0, 700, 70, 5)


def test_insurers_are_ranked_over_complete_years(base):
    rows = national.insurer_ranking_of(base).collect()
    names = ("seguradora", "premio_liquido_total", "quantidade_apolices", "culturas_atuantes", "ufs_atuantes", "municipios_atuantes")
    assert [values(r, *names) for r in rows] == [
        ("S1", 160, 2, 1, 1, 2), ("S2", 150, 2, 1, 2, 2), ("S3", 70, 1, 1, 1, 1), (None, -30, 1, 1, 1, 1)]


def test_national_shares_count_missing_insurers(base):
    rows = national.national_share_of(base).where("ano_apolice = 2024 and cultura = 'SOJA'").collect()
    assert [values(r, "seguradora", "ranking_por_premio") for r in rows] == [("S1", 1), ("S2", 2), (None, 3)]
    assert values(rows[0], "premio_total_cultura", "area_total_cultura", "apolices_totais_cultura") == (280, 18, 4)
    assert values(rows[0], "market_share_premio", "market_share_area", "market_share_apolices") == pytest.approx(
        (160 / 280, 16 / 18, 2 / 4))


def test_year_and_state_overviews(base):
    soy = "ano_apolice = 2024 and cultura = 'SOJA'"
    year = national.year_crop_overview_of(base).where(soy).first()
    assert values(year, "quantidade_apolices", "seguradoras_atuantes", "municipios_atuantes", *TOTALS) == (4, 2, 2, 18, 1700, 280, 20)
    assert values(year, "premio_por_area", "taxa_media_simples", "taxa_media_ponderada_limite") == pytest.approx(
        (280 / 18, 4.5, 5900 / 1700))
    state = national.state_crop_overview_of(base).where(soy + " and uf = 'PR'").first()
    assert values(state, "quantidade_apolices", "seguradoras_atuantes", "municipios_atuantes", *TOTALS) == (3, 2, 1, 17, 1600, 270, 20)
    crop = markets.national_crop_summary_of(base).where(soy).first()
    assert values(crop, "registros", "ids_apolice_unicos", "municipios_com_registro", *TOTALS) == (5, 4, 2, 18, 1700, 280, 20)


def test_leading_crop_of_a_municipality(base):
    row = territorial.municipality_leading_crop_of(base).where("municipio = 'A'").first()
    assert tuple(row) == (2024, "PR", "4100001", "A", "SOJA", 270, pytest.approx(270 / 340))


def test_perils_share_the_loss_of_their_market(base):
    rows = {(r.cultura, r.evento_preponderante): r for r in perils.peril_losses_of(base).collect()}
    names = ("registros_indenizados", "apolices_indenizadas", "valor_indenizacao_total", "participacao_evento_pct",
             "relacao_indenizacao_premio_pct")
    assert set(rows) == {("SOJA", "SECA"), ("MILHO", None)}
    assert values(rows["SOJA", "SECA"], *names) == pytest.approx((1, 1, 20, 100, 2000 / 270))
    assert values(rows["MILHO", None], *names) == pytest.approx((1, 1, 5, 100, 500 / 70))


def test_municipality_keys_are_checked_against_the_official_list(spark, base):
    towns = spark.createDataFrame([(4100001, "á", 41), (4100002, "C", 41)], "codigo_ibge long, nome string, codigo_uf int")
    states = spark.createDataFrame([(41, "PR", "Paraná")], "codigo_uf int, uf string, nome string")
    other = base.where("uf = 'PR'").limit(1).withColumn("uf", F.lit("SC"))
    renamed = base.where("uf = 'PR'").limit(1).withColumn("municipio", F.lit("Z"))
    rows = reconciliation.municipality_reconciliation_of(base.union(other).union(renamed), towns, states).collect()
    names = ("situacao", "chaves_do_codigo", "registros")
    assert {values(r, "uf", "municipio"): values(r, *names) for r in rows} == {
        ("PR", "A"): ("CONFERE", 3, 5), ("SC", "A"): ("UF_DIVERGENTE", 3, 1), ("PR", "Z"): ("NOME_DIVERGENTE", 3, 1),
        ("SP", "B"): ("CODIGO_DESCONHECIDO", 1, 2), (None, None): ("CODIGO_AUSENTE", None, 1)}


def test_repeated_policy_ids(base):
    assert tuple(audits.id_uniqueness_of(base).first()) == (9, 8, 1, 1.125)
