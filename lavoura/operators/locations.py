"""Summaries of geolocated points per place (a position or a grid cell) and period.

Periods are each spatial year and the cumulative period. Rows are duplicated once into
their year and once into the cumulative period, so every period is computed by one
aggregation (distinct counts cannot be added across years).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import concentration_class
from lavoura.functions.numbers import pct, ratio, round_half_even, zsum
from lavoura.operators.competition import hhi_of_members, single_leader

POINT_SUMS = ("area_total_ha", "limite_garantia_rs", "premio_liq_rs", "subvencao_rs", "indenizacao_rs")


def period_rows(points: DataFrame, years=config.SPATIAL_YEARS, cumulative: str = config.CUMULATIVE_PERIOD) -> DataFrame:
    """Each point once in its year's period and once in the cumulative period.

    Adds `periodo` (the year as text, or the cumulative label) and `ano_periodo` (the
    year, null for the cumulative period).
    """
    rows = points.where(F.col("ano_apolice").isin(*years))
    periods = F.array(
        F.struct(F.col("ano_apolice").cast("string").alias("periodo"), F.col("ano_apolice").alias("ano_periodo")),
        F.struct(F.lit(cumulative).alias("periodo"), F.lit(None).cast("bigint").alias("ano_periodo")),
    )
    return rows.select("*", F.inline(periods))


def _sums() -> list[Column]:
    return [zsum(F.col(c)).alias(c) for c in POINT_SUMS]


def leader_of(rows: DataFrame, keys: list[str], category: str, value: str, out: str,
              value_out: str | None = None) -> DataFrame:
    """Single leader per group of `keys`: the category with the largest summed value."""
    per_cat = rows.groupBy(*keys, category).agg(zsum(F.col(value)).alias("_v"))
    return single_leader(per_cat, keys, category, "_v", out, value_out)


def peril_leader(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Main peril by summed claims over rows with a claim and a named peril."""
    paid = rows.where((F.col("tem_indenizacao") == 1) & F.col("evento_preponderante").isNotNull())
    return leader_of(paid, keys, "evento_preponderante", "indenizacao_rs", "evento_lider")


def claim_ratios(burn: bool = True, per_hectare: bool = False) -> list[Column]:
    out = [
        pct(F.col("n_registros_indenizados"), F.col("n_registros")).alias("freq_indenizacao_pct"),
        pct(F.col("indenizacao_rs"), F.col("premio_liq_rs")).alias("relacao_indenizacao_premio_pct"),
    ]
    if burn:
        out.append(pct(F.col("indenizacao_rs"), F.col("limite_garantia_rs")).alias("relacao_indenizacao_limite_pct"))
    if per_hectare:
        out += [
            ratio(F.col("premio_liq_rs"), F.col("area_total_ha")).alias("premio_por_ha"),
            ratio(F.col("limite_garantia_rs"), F.col("area_total_ha")).alias("limite_por_ha"),
        ]
    return out


def join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys with null-safe equality (null keys match each other)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def place_summary(rows: DataFrame) -> DataFrame:
    """Per (periodo, coord_chave): position, years, counts, money, leaders and claim ratios."""
    keys = ["periodo", "coord_chave"]
    agg = rows.groupBy(*keys).agg(
        F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"),
        F.min("ano_apolice").alias("ano_inicio"), F.max("ano_apolice").alias("ano_fim"),
        F.count(F.lit(1)).alias("n_registros"),
        F.countDistinct("ano_apolice").alias("n_anos"),
        F.countDistinct("seguradora").alias("n_seguradoras"),
        F.countDistinct("cultura").alias("n_culturas"),
        *_sums(),
        F.coalesce(F.sum("tem_indenizacao"), F.lit(0)).cast("bigint").alias("n_registros_indenizados"),
    )
    out = join_on(agg, leader_of(rows, keys, "cultura", "premio_liq_rs", "cultura_lider"), keys)
    out = join_on(out, leader_of(rows, keys, "seguradora", "premio_liq_rs", "seguradora_lider"), keys)
    out = join_on(out, peril_leader(rows, keys), keys)
    out = out.select("*", *claim_ratios())
    return round_columns(out, [*POINT_SUMS, "freq_indenizacao_pct", "relacao_indenizacao_premio_pct",
                               "relacao_indenizacao_limite_pct"])


def round_columns(df: DataFrame, columns: list[str], places: int = 2) -> DataFrame:
    return df.withColumns({c: round_half_even(F.col(c), places) for c in columns})


def cell_summary_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per cell group: counts, money, claim ratios, three leaders, HHI and its class."""
    agg = rows.groupBy(*keys).agg(
        F.first("ano_periodo").alias("ano_apolice"),
        F.count(F.lit(1)).alias("n_registros"),
        F.countDistinct("coord_chave").alias("n_localizacoes"),
        F.countDistinct("ano_apolice").alias("n_anos"),
        F.countDistinct("seguradora").alias("n_seguradoras"),
        F.countDistinct("cultura").alias("n_culturas"),
        *_sums(),
        F.coalesce(F.sum("tem_indenizacao"), F.lit(0)).cast("bigint").alias("n_registros_indenizados"),
    )
    per_insurer = rows.groupBy(*keys, "seguradora").agg(zsum(F.col("premio_liq_rs")).alias("_v"))
    out = join_on(agg, leader_of(rows, keys, "cultura", "premio_liq_rs", "cultura_lider"), keys)
    out = join_on(out, single_leader(per_insurer, keys, "seguradora", "_v", "seguradora_lider"), keys)
    out = join_on(out, peril_leader(rows, keys), keys)
    out = join_on(out, hhi_of_members(per_insurer, keys, "_v"), keys)
    out = out.select(
        "*", *claim_ratios(burn=True, per_hectare=True),
        concentration_class(F.col("hhi_premio")).alias("classificacao_concentracao"),
    )
    return round_columns(out, [*POINT_SUMS, "freq_indenizacao_pct", "relacao_indenizacao_premio_pct",
                               "relacao_indenizacao_limite_pct", "premio_por_ha", "limite_por_ha", "hhi_premio"])
