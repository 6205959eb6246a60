"""Aggregate building blocks: money totals, counts, rates and unit ratios.

Every builder returns aggregate Columns for one `groupBy().agg()`; Spark plans the partial
(map-side) and final aggregation, so a hot key (one municipality with a large share of the
rows) is reduced on each mapper before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.functions.numbers import count_true, pct, ratio, zsum

# Money totals of the market tables: (output column, base column).
MARKET_SUMS = (
    ("area_total", "area_total"),
    ("limite_garantia_total", "limite_garantia"),
    ("premio_liquido_total", "premio_liquido"),
    ("subvencao_federal_total", "subvencao_federal"),
    ("valor_indenizacao_total", "valor_indenizacao"),
)

POLICY_ID = "id_apolice_anon"


def market_sums() -> list[Column]:
    return [zsum(F.col(src)).alias(name) for name, src in MARKET_SUMS]


def distinct_nonnull(c: str) -> Column:
    return F.countDistinct(F.col(c))


def distinct_places(*cols: str) -> Column:
    """Distinct municipality tuples with nulls read as empty text, so an all-null tuple counts once."""
    return F.countDistinct(*[F.coalesce(F.col(c), F.lit("")) for c in cols])


def weighted_rate_sum() -> Column:
    """Sum of rate times sum insured, a null factor counting as 0."""
    return zsum(F.coalesce(F.col("taxa"), F.lit(0.0)) * F.coalesce(F.col("limite_garantia"), F.lit(0.0)))


def unit_ratios(with_limit_per_area: bool = True) -> list[Column]:
    """Premium per area, limit per area and premium over limit, each null unless the
    denominator is above 0."""
    out = [ratio(F.col("premio_liquido_total"), F.col("area_total")).alias("premio_por_area")]
    if with_limit_per_area:
        out.append(ratio(F.col("limite_garantia_total"), F.col("area_total")).alias("limite_garantia_por_area"))
    out.append(ratio(F.col("premio_liquido_total"), F.col("limite_garantia_total")).alias("taxa_implicita_premio_limite"))
    return out


def market_measures(df: DataFrame, keys: list[str], count_insurers: bool = False) -> DataFrame:
    """Counts, totals, rates and ratios of the municipal market tables per `keys` group."""
    aggs = [
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct(POLICY_ID).alias("ids_apolice_unicos"),
    ]
    if count_insurers:
        aggs.append(distinct_nonnull("seguradora").alias("seguradoras_atuantes"))
    aggs += [
        zsum(F.col("area_total")).alias("area_total"),
        zsum(F.col("limite_garantia")).alias("limite_garantia_total"),
        zsum(F.col("premio_liquido")).alias("premio_liquido_total"),
        zsum(F.when(F.col("premio_liquido") >= 0, F.col("premio_liquido"))).alias("premio_liquido_positivo"),
        count_true(F.col("premio_liquido") < 0).alias("registros_premio_negativo"),
        zsum(F.col("subvencao_federal")).alias("subvencao_federal_total"),
        zsum(F.col("valor_indenizacao")).alias("valor_indenizacao_total"),
        count_true(F.col("tem_indenizacao")).alias("registros_com_indenizacao"),
        F.countDistinct(F.when(F.col("tem_indenizacao"), F.col(POLICY_ID))).alias("ids_com_indenizacao"),
        F.avg("taxa").alias("taxa_media_simples"),
        weighted_rate_sum().alias("_taxa_x_limite"),
    ]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(
        "*",
        ratio(F.col("_taxa_x_limite"), F.col("limite_garantia_total")).alias("taxa_media_ponderada_limite"),
        *unit_ratios(),
        pct(F.col("registros_com_indenizacao"), F.col("registros")).alias("percentual_registros_com_indenizacao"),
    ).drop("_taxa_x_limite")
