"""National tables: crop and insurer rankings and year, crop and state overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import year_status
from lavoura.functions.numbers import ratio
from lavoura.operators.competition import rank_desc, share_of, total_over
from lavoura.operators.measures import POLICY_ID, distinct_places, market_sums, weighted_rate_sum
from lavoura.plans.base import filtered_base, policy_base
from lavoura.plans.markets import MUNICIPALITY


def complete_years(base: DataFrame) -> DataFrame:
    """Filtered base up to the last complete year (rows without a year are left out)."""
    return filtered_base(base).where(F.col("ano_apolice") <= config.LAST_COMPLETE_YEAR)


def with_year_status(base: DataFrame) -> DataFrame:
    return filtered_base(base).withColumn("status_ano", year_status(F.col("ano_apolice")))


def _by_premium(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("premio_liquido_total").desc())


def _by_year_then_premium(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("ano_apolice").asc_nulls_last(), F.col("premio_liquido_total").desc())


def crop_ranking_of(base: DataFrame) -> DataFrame:
    agg = complete_years(base).groupBy("cultura").agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        F.countDistinct("uf").alias("ufs_atuantes"),
        *market_sums(),
    )
    return _by_premium(agg)


def crop_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return crop_ranking_of(policy_base(spark, folder))


def year_crop_overview_of(base: DataFrame) -> DataFrame:
    agg = with_year_status(base).groupBy("ano_apolice", "status_ano", "cultura").agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        distinct_places(*MUNICIPALITY).alias("municipios_atuantes"),
        *market_sums(),
        F.avg("taxa").alias("taxa_media_simples"),
        weighted_rate_sum().alias("_taxa_x_limite"),
    )
    out = agg.select(
        "ano_apolice", "status_ano", "cultura", "quantidade_apolices", "seguradoras_atuantes",
        "municipios_atuantes", "area_total", "limite_garantia_total", "premio_liquido_total",
        "subvencao_federal_total", "valor_indenizacao_total",
        ratio(F.col("premio_liquido_total"), F.col("area_total")).alias("premio_por_area"),
        ratio(F.col("limite_garantia_total"), F.col("area_total")).alias("limite_garantia_por_area"),
        ratio(F.col("premio_liquido_total"), F.col("limite_garantia_total")).alias("taxa_implicita_premio_limite"),
        "taxa_media_simples",
        ratio(F.col("_taxa_x_limite"), F.col("limite_garantia_total")).alias("taxa_media_ponderada_limite"),
    )
    return _by_year_then_premium(out)


def year_crop_overview(spark: SparkSession, folder: str) -> DataFrame:
    return year_crop_overview_of(policy_base(spark, folder))


def national_share_of(base: DataFrame) -> DataFrame:
    """Each insurer's national share of each crop and year by premium, area and policies."""
    keys = ["ano_apolice", "cultura"]
    agg = with_year_status(base).groupBy("ano_apolice", "status_ano", "cultura", "seguradora").agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        *market_sums(),
    )
    out = agg.select(
        "*",
        total_over("premio_liquido_total", keys).alias("premio_total_cultura"),
        total_over("area_total", keys).alias("area_total_cultura"),
        total_over("quantidade_apolices", keys).alias("apolices_totais_cultura"),
        rank_desc("premio_liquido_total", keys).cast("bigint").alias("ranking_por_premio"),
    )
    out = out.select(
        "ano_apolice", "status_ano", "cultura", "seguradora", "quantidade_apolices", "area_total",
        "limite_garantia_total", "premio_liquido_total", "subvencao_federal_total",
        "valor_indenizacao_total", "premio_total_cultura", "area_total_cultura", "apolices_totais_cultura",
        share_of("premio_liquido_total", F.col("premio_total_cultura")).alias("market_share_premio"),
        share_of("area_total", F.col("area_total_cultura")).alias("market_share_area"),
        share_of("quantidade_apolices", F.col("apolices_totais_cultura")).alias("market_share_apolices"),
        "ranking_por_premio",
    )
    return out.orderBy(F.col("ano_apolice").asc_nulls_last(), F.col("cultura").asc_nulls_last(), "ranking_por_premio")


def national_share(spark: SparkSession, folder: str) -> DataFrame:
    return national_share_of(policy_base(spark, folder))


def insurer_ranking_of(base: DataFrame) -> DataFrame:
    agg = complete_years(base).groupBy("seguradora").agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        F.countDistinct("cultura").alias("culturas_atuantes"),
        F.countDistinct("uf").alias("ufs_atuantes"),
        distinct_places(*MUNICIPALITY).alias("municipios_atuantes"),
        *market_sums(),
    )
    return _by_premium(agg)


def insurer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return insurer_ranking_of(policy_base(spark, folder))


def state_crop_overview_of(base: DataFrame) -> DataFrame:
    agg = with_year_status(base).groupBy("ano_apolice", "status_ano", "uf", "cultura").agg(
        F.countDistinct(POLICY_ID).alias("quantidade_apolices"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        distinct_places("codigo_municipio", "municipio").alias("municipios_atuantes"),
        *market_sums(),
    )
    out = agg.select(
        "*",
        ratio(F.col("premio_liquido_total"), F.col("area_total")).alias("premio_por_area"),
        ratio(F.col("premio_liquido_total"), F.col("limite_garantia_total")).alias("taxa_implicita_premio_limite"),
    )
    return _by_year_then_premium(out)


def state_crop_overview(spark: SparkSession, folder: str) -> DataFrame:
    return state_crop_overview_of(policy_base(spark, folder))
