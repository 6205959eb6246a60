"""Market tables on a small hand-built base with odd rows (nulls, negatives, ties)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lavoura.plans import audits, markets, territorial
from lavoura.plans.base import BASE_COLUMNS


def _base(spark):
    # Made-up policy rows: two municipalities, a null municipality, tied insurers, a null
    # insurer, a negative premium, a missing year and an invalid year.
    rows = [
        # year, uf, code, municipio, cultura, seguradora, id, premio, area, limite, taxa, claim
        (2024, "PR", "4100001", "A", "SOJA", "S1", "i1", 100.0, 10.0, 1000.0, 5.0, None),
        (2024, "PR", "4100001", "A", "SOJA", "S1", "i1", 50.0, 5.0, 500.0, None, 20.0),
        (2024, "PR", "4100001", "A", "SOJA", "S2", "i2", 150.0, 0.0, 0.0, 4.0, None),
        (2024, "PR", "4100001", "A", "SOJA", None, "i3", -30.0, 2.0, 100.0, 6.0, None),
        (2024, "PR", "4100001", "A", "MILHO", "S3", "i4", 70.0, None, 700.0, 2.0, 5.0),
        (2024, None, None, None, "SOJA", "S1", "i5", 10.0, 1.0, 100.0, 3.0, None),
        (2023, "SP", "3500001", "B", "SOJA", "S2", "i6", 0.0, 3.0, 0.0, None, None),
        (None, "SP", "3500001", "B", "SOJA", "S2", "i7", 40.0, 4.0, 400.0, 1.0, None),
        (1900, "SP", "3500001", "B", "SOJA", "S2", "i8", 999.0, 1.0, 1.0, 1.0, None),
    ]
    df = spark.createDataFrame(rows,
                               "ano_apolice bigint, uf string, codigo_municipio string, municipio string, "
                               "cultura string, seguradora string, id_apolice_anon string, premio_liquido double, "
                               "area_total double, limite_garantia double, taxa double, valor_indenizacao double")
    df = df.select(
        "*",
        F.lit(None).cast("double").alias("subvencao_federal"),
        F.coalesce(F.col("valor_indenizacao") > 0, F.lit(False)).alias("tem_indenizacao"),
        F.lit(False).alias("tem_subvencao"),
        F.coalesce(~F.col("ano_apolice").between(2000, 2030), F.lit(False)).alias("flag_ano_invalido"),
    )
    return df


def test_filtered_base_keeps_missing_year(spark):
    base = _base(spark)
    by_crop = markets.market_by_crop_of(base)
    years = {r["ano_apolice"] for r in by_crop.collect()}
    assert years == {2024, 2023, None}


def test_market_share_and_hhi(spark):
    rows = markets.market_share_of(_base(spark)).where(
        (F.col("ano_apolice") == 2024) & (F.col("municipio") == "A") & (F.col("cultura") == "SOJA")).collect()
    by = {r["seguradora"]: r for r in rows}
    assert set(by) == {"S1", "S2", None}
    total = 100 + 50 + 150 - 30
    assert by["S1"]["premio_total_mercado"] == pytest.approx(total)
    assert by["S1"]["seguradoras_atuantes_mercado"] == 3
    # S1 and S2 tie at 150: both rank 1, the null insurer ranks 3.
    assert by["S1"]["ranking_por_premio"] == 1 and by["S2"]["ranking_por_premio"] == 1
    assert by[None]["ranking_por_premio"] == 3
    shares = [150 / total, 150 / total, -30 / total]
    assert by["S1"]["hhi_premio"] == pytest.approx(10000 * sum(s * s for s in shares))
    assert sum(r["market_share_premio"] for r in rows) == pytest.approx(1.0)
    # Area total of S2 is 0: its area share is 0, never null, because the market area is positive.
    assert by["S2"]["market_share_area"] == pytest.approx(0.0)


def test_leaders_keep_ties(spark):
    leaders = markets.market_leaders_of(_base(spark)).where(
        (F.col("municipio") == "A") & (F.col("cultura") == "SOJA")).collect()
    assert sorted(r["seguradora_lider_por_premio"] for r in leaders) == ["S1", "S2"]


def test_market_by_insurer_measures(spark):
    row = markets.market_by_insurer_of(_base(spark)).where(
        (F.col("municipio") == "A") & (F.col("cultura") == "SOJA") & (F.col("seguradora") == "S1")).first()
    assert row["registros"] == 2 and row["ids_apolice_unicos"] == 1
    assert row["taxa_media_simples"] == pytest.approx(5.0)
    assert row["taxa_media_ponderada_limite"] == pytest.approx(5000.0 / 1500.0)
    assert row["premio_por_area"] == pytest.approx(150.0 / 15.0)
    assert row["ids_com_indenizacao"] == 1 and row["registros_com_indenizacao"] == 1
    neg = markets.market_by_insurer_of(_base(spark)).where(F.col("seguradora").isNull()).first()
    assert neg["registros_premio_negativo"] == 1 and neg["premio_liquido_positivo"] == 0.0


def test_null_municipality_never_matches_leaders(spark):
    overview = territorial.territorial_overview_of(_base(spark))
    null_row = overview.where(F.col("uf").isNull()).first()
    assert null_row["seguradora_lider_por_premio"] is None
    assert null_row["cultura_lider_por_premio"] is None
    a = overview.where(F.col("municipio") == "A").collect()
    # Two tied insurers (S1, S2 at 150 each on SOJA... and S3 on MILHO) times one leading crop.
    assert len(a) == len({r["seguradora_lider_por_premio"] for r in a})


def test_id_histogram(spark):
    base = _base(spark)
    one = audits.id_uniqueness_of(base).first()
    assert (one["registros"], one["ids_apolice_unicos"], one["registros_repetidos_por_id"]) == (9, 8, 1)
    assert one["media_registros_por_id"] == pytest.approx(1.125)
    hist = {r["registros_por_id"]: (r["quantidade_ids"], r["percentual_ids"]) for r in audits.id_multiplicity_of(base).collect()}
    assert hist == {1: (7, 87.5), 2: (1, 12.5)}


def test_schema_of_base_columns_is_complete():
    assert len(BASE_COLUMNS) == 36
