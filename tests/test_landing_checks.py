"""Repeated landings, header checks and open markets on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lavoura.plans import opportunities, reconciliation
from lavoura.sources.tables import POLICY_TEXT_COLUMNS


@pytest.fixture(scope="module")
def landed(spark):
    """File b repeats a line of a and one of its own; null and empty text differ."""
    rows = [("a", 1, "SOJA", "10,50"), ("a", 2, None, "1"), ("a", 3, "", "1"), ("b", 1, "SOJA", "10,50"), ("b", 2, "UVA", "2"),
            ("b", 3, "UVA", "2"), ("b", 4, "UVA", "2"), ("b", 5, "uva", "2")]
    df = spark.createDataFrame(rows, "source_file string, source_line long, nm_cultura_global string, vl_premio_liquido string")
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in POLICY_TEXT_COLUMNS if c not in df.columns])


def test_repeats_count_against_the_first_landing(landed):
    rows = reconciliation.repeated_landings_of(landed).collect()
    assert {tuple(r) for r in rows} == {("b", "a", 1, 20.0, 10.5), ("b", "b", 2, 40.0, 4.0)}


def test_premium_open_to_other_insurers(spark):
    schema = ("grade string, periodo string, grid_id string, cultura string, premio_liq_rs double, seguradora_lider string, "
              "hhi_premio double, classificacao_concentracao string")
    crops = spark.createDataFrame([("h", "2024", "1", "SOJA", 200.0, "X", 9.0, "ALTA"), ("h", "2024", "2", "SOJA", 50.0, "X", 9.0, "ALTA"),
                                   ("h", "2024", "3", "SOJA", 0.0, "Y", None, None)], schema)
    rest = spark.createDataFrame([("h", "2024", "1", "SOJA", 50.0, "Y", 5.0, "BAIXA")], schema)
    rows = {r.grid_id: r for r in opportunities.accessible_market_of(crops, rest).collect()}
    assert (rows["1"].acessivel_pct, rows["1"].seguradora_lider_remanescente, rows["1"].hhi_premio_remanescente) == (25, "Y", 5)
    assert (rows["2"].premio_acessivel, rows["2"].acessivel_pct, rows["2"].seguradora_lider_remanescente) == (0, 0, None)
    assert rows["3"].acessivel_pct is None


def test_expansion_targets_rank_open_markets_with_ties(spark):
    low, high = "BAIXA_CONCENTRACAO", "ALTA_CONCENTRACAO"
    crops = spark.createDataFrame([("1", "SOJA", low), ("2", "SOJA", low), ("3", "SOJA", low), ("4", "SOJA", high), ("5", "SOJA", low)],
                                  "grid_id string, cultura string, classificacao_concentracao string")
    insurers = spark.createDataFrame(
        [("1", "SOJA", "OWN CO", 20.0, 20.0, 100.0), ("1", "SOJA", "B", 80.0, 80.0, 100.0), ("2", "SOJA", "B", 80.0, 100.0, 80.0),
         ("3", "SOJA", "B", 10.0, 100.0, 10.0), ("4", "SOJA", "B", 900.0, 100.0, 900.0)],
        "grid_id string, cultura string, seguradora string, premio_liq_rs double, market_share_seg_pct double, premio_total_cultura_hex double")
    rows = {r.grid_id: r for r in opportunities.expansion_targets_of(crops, insurers, " own  co").collect()}
    assert {i: r.posicao for i, r in rows.items()} == {"1": 1, "2": 1, "3": 3, "4": None, "5": None}
    assert (rows["1"].premio_proprio, rows["1"].participacao_propria_pct, rows["1"].premio_disponivel) == (20, 20, 80)
    assert (rows["5"].premio_mercado, rows["5"].participacao_propria_pct) == (0, 0)
