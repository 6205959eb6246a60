"""Audit tables on a made-up base: summaries, quality counts and rate distributions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lavoura.plans import audits


def _base(spark):
    # Made-up base rows: a missing year and state, a negative premium and rates.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        year = 2021 if i % 2 else 2022
        rows.append((year, "PR" if i % 3 else None, f"f{i % 4}.csv", rng.choice([None, round(rng.uniform(1, 9), 4)]),
                     float(i), -5.0 if i == 7 else 10.0, i % 5 == 0, i % 7 == 0))
    rows.append((None, None, "f0.csv", 2.0, 1.0, 1.0, False, False))
    df = spark.createDataFrame(rows, "ano_apolice bigint, uf string, arquivo_origem string, taxa double, "
                                     "limite_garantia double, premio_liquido double, tem_indenizacao boolean, "
                                     "tem_subvencao boolean")
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in ("area_total", "subvencao_federal", "valor_indenizacao")])


def test_year_state_summary(spark):
    out = {(r["ano_apolice"], r["uf"]): r for r in audits.year_state_summary_of(_base(spark)).collect()}
    assert (None, None) in out and out[(None, None)]["registros"] == 1
    r = out[(2021, "PR")]
    assert r["percentual_registros_indenizados"] == pytest.approx(100 * r["registros_com_indenizacao"] / r["registros"])
    assert r["premio_medio_por_registro"] == pytest.approx(r["premio_liquido"] / r["registros"])
    assert out[(2021, None)]["area_total"] == 0.0


def test_rate_profile_exact_and_approximate(spark):
    base = _base(spark)
    exact = {r["ano_apolice"]: r for r in audits.rate_profile_of(base).collect()}
    approx = {r["ano_apolice"]: r for r in audits.rate_profile_of(base, exact=False).collect()}
    rows = base.select("ano_apolice", "taxa").collect()
    for year in (2021, 2022):
        values = np.array(sorted(r["taxa"] for r in rows if r["ano_apolice"] == year and r["taxa"] is not None))
        e = exact[year]
        assert e["registros_com_taxa"] == len(values)
        assert [e["taxa_p25"], e["taxa_mediana"], e["taxa_p75"]] == pytest.approx(
            list(np.quantile(values, [0.25, 0.5, 0.75])))
        a = approx[year]
        n = len(values)
        for q, col in ((0.25, "taxa_p25"), (0.5, "taxa_mediana"), (0.75, "taxa_p75")):
            ranks = [i + 1 for i, v in enumerate(values) if v == a[col]]
            # Ranks are whole numbers, so groups under 100 values get one rank of slack.
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1.0)
    assert exact[None]["registros_com_taxa"] == 1
