"""Territorial tables: municipality-year business, leaders, concentration and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import concentration_class, market_size_band
from lavoura.functions.numbers import pct, ratio, zsum
from lavoura.operators.competition import hhi_over, leaders_with_ties, market_window, share_of, total_over
from lavoura.operators.measures import POLICY_ID, market_sums
from lavoura.plans.base import policy_base
from lavoura.plans.markets import MUNICIPALITY
from lavoura.plans.national import complete_years

MUNICIPALITY_YEAR = ["ano_apolice", *MUNICIPALITY]


def municipality_year_of(base: DataFrame) -> DataFrame:
    agg = complete_years(base).groupBy(*MUNICIPALITY_YEAR).agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        F.countDistinct("cultura").alias("culturas_atuantes"),
        *market_sums(),
        F.countDistinct(F.when(F.col("tem_indenizacao"), F.col(POLICY_ID))).alias("quantidade_apolices_indenizadas"),
    )
    return agg.select(
        "*",
        ratio(F.col("premio_liquido_total"), F.col("area_total")).alias("premio_por_area"),
        ratio(F.col("limite_garantia_total"), F.col("area_total")).alias("limite_garantia_por_area"),
        ratio(F.col("premio_liquido_total"), F.col("limite_garantia_total")).alias("taxa_implicita_premio_limite"),
        pct(F.col("quantidade_apolices_indenizadas"), F.col("quantidade_apolices")).alias("percentual_apolices_indenizadas"),
    )


def municipality_year(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_year_of(policy_base(spark, folder))


def municipality_leading_insurer_of(base: DataFrame) -> DataFrame:
    """Leading insurer(s) by premium per municipality-year, with its share and the HHI."""
    per_insurer = complete_years(base).groupBy(*MUNICIPALITY_YEAR, "seguradora").agg(
        zsum(F.col("premio_liquido")).alias("premio_liquido_total")
    )
    total = total_over("premio_liquido_total", MUNICIPALITY_YEAR)
    scored = per_insurer.select(
        "*",
        total.alias("premio_total_municipio"),
        F.count(F.lit(1)).over(market_window(MUNICIPALITY_YEAR)).alias("seguradoras_atuantes"),
        share_of("premio_liquido_total", total).alias("_share"),
    )
    scored = scored.withColumn("hhi_premio", hhi_over("_share", MUNICIPALITY_YEAR))
    leaders = leaders_with_ties(scored, MUNICIPALITY_YEAR, "premio_liquido_total")
    return leaders.select(
        *MUNICIPALITY_YEAR,
        F.col("seguradora").alias("seguradora_lider_por_premio"),
        F.col("premio_liquido_total").alias("premio_lider"),
        F.col("_share").alias("market_share_premio_lider"),
        "seguradoras_atuantes", "hhi_premio",
        concentration_class(F.col("hhi_premio")).alias("classificacao_concentracao"),
    )


def municipality_leading_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_leading_insurer_of(policy_base(spark, folder))


def municipality_leading_crop_of(base: DataFrame) -> DataFrame:
    """Leading crop(s) by premium per municipality-year, with its share of the municipality."""
    per_crop = complete_years(base).groupBy(*MUNICIPALITY_YEAR, "cultura").agg(
        zsum(F.col("premio_liquido")).alias("premio_liquido_total")
    )
    total = total_over("premio_liquido_total", MUNICIPALITY_YEAR)
    scored = per_crop.select("*", share_of("premio_liquido_total", total).alias("_share"))
    leaders = leaders_with_ties(scored, MUNICIPALITY_YEAR, "premio_liquido_total")
    return leaders.select(
        *MUNICIPALITY_YEAR,
        F.col("cultura").alias("cultura_lider_por_premio"),
        F.col("premio_liquido_total").alias("premio_cultura_lider"),
        F.col("_share").alias("market_share_cultura_lider"),
    )


def municipality_leading_crop(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_leading_crop_of(policy_base(spark, folder))


def territorial_overview_of(base: DataFrame) -> DataFrame:
    """Municipality-year map table with both leaders, concentration and size band.

    Leaders are matched by plain equality, so a null key never matches; tied leaders
    multiply the rows of their municipality-year.
    """
    years = municipality_year_of(base)
    insurers = municipality_leading_insurer_of(base).select(
        *MUNICIPALITY_YEAR, "seguradora_lider_por_premio", "premio_lider", "market_share_premio_lider",
        "hhi_premio", "classificacao_concentracao",
    )
    crops = municipality_leading_crop_of(base)
    joined = years.join(insurers, MUNICIPALITY_YEAR, "left").join(crops, MUNICIPALITY_YEAR, "left")
    return joined.withColumn("faixa_tamanho_mercado", market_size_band(F.col("premio_liquido_total")))


def territorial_overview(spark: SparkSession, folder: str) -> DataFrame:
    return territorial_overview_of(policy_base(spark, folder))


RANKING_COLUMNS = (
    "ano_apolice", "uf", "codigo_municipio", "municipio", "quantidade_apolices", "seguradoras_atuantes",
    "culturas_atuantes", "area_total", "limite_garantia_total", "premio_liquido_total",
    "subvencao_federal_total", "valor_indenizacao_total", "premio_por_area", "limite_garantia_por_area",
    "taxa_implicita_premio_limite", "seguradora_lider_por_premio", "market_share_premio_lider",
    "hhi_premio", "classificacao_concentracao", "cultura_lider_por_premio",
    "market_share_cultura_lider", "faixa_tamanho_mercado",
)


def municipality_ranking_of(base: DataFrame, year: int = config.LAST_COMPLETE_YEAR) -> DataFrame:
    overview = territorial_overview_of(base.where(F.col("ano_apolice") == year))
    return overview.select(*RANKING_COLUMNS).orderBy(F.col("premio_liquido_total").desc())


def municipality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_ranking_of(policy_base(spark, folder))


def municipality_crop_ranking_of(base: DataFrame, year: int = config.LAST_COMPLETE_YEAR,
                                 crops=config.ANALYSED_CROPS) -> DataFrame:
    rows = complete_years(base).where((F.col("ano_apolice") == year) & F.col("cultura").isin(*crops))
    agg = rows.groupBy(*MUNICIPALITY_YEAR, "cultura").agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        *market_sums(),
    )
    out = agg.select(
        "*",
        ratio(F.col("premio_liquido_total"), F.col("area_total")).alias("premio_por_area"),
        ratio(F.col("limite_garantia_total"), F.col("area_total")).alias("limite_garantia_por_area"),
        ratio(F.col("premio_liquido_total"), F.col("limite_garantia_total")).alias("taxa_implicita_premio_limite"),
    )
    return out.orderBy(F.col("premio_liquido_total").desc())


def municipality_crop_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_crop_ranking_of(policy_base(spark, folder))
