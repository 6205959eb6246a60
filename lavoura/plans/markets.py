"""Municipal crop-market tables: business per insurer and crop, shares, leaders.

A municipality is the triple (uf, codigo_municipio, municipio); a market is a year,
municipality and crop. Null is a value of every key. All tables read the filtered base
(rows with an invalid year removed; rows without a year stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.functions.numbers import ratio, zsum
from lavoura.operators.competition import hhi_over, market_window, rank_desc, share_of, total_over
from lavoura.operators.measures import POLICY_ID, distinct_places, market_measures
from lavoura.plans.base import filtered_base, policy_base

MUNICIPALITY = ["uf", "codigo_municipio", "municipio"]
MARKET = ["ano_apolice", *MUNICIPALITY, "cultura"]


def market_by_insurer_of(base: DataFrame) -> DataFrame:
    return market_measures(filtered_base(base), [*MARKET, "seguradora"])


def market_by_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return market_by_insurer_of(policy_base(spark, folder))


def market_by_crop_of(base: DataFrame) -> DataFrame:
    return market_measures(filtered_base(base), MARKET, count_insurers=True)


def market_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    return market_by_crop_of(policy_base(spark, folder))


def market_share_of(base: DataFrame) -> DataFrame:
    """Competition inside each municipal crop market by premium, area and policies.

    Only the three measures needed are aggregated per insurer; the windows then run on
    one row per insurer and share one exchange on the market key.
    """
    per_insurer = filtered_base(base).groupBy(*MARKET, "seguradora").agg(
        zsum(F.col("premio_liquido")).alias("premio_liquido_total"),
        zsum(F.col("area_total")).alias("area_total"),
        F.countDistinct(POLICY_ID).alias("ids_apolice_unicos"),
    )
    shares = per_insurer.select(
        "*",
        total_over("premio_liquido_total", MARKET).alias("premio_total_mercado"),
        total_over("area_total", MARKET).alias("area_total_mercado"),
        total_over("ids_apolice_unicos", MARKET).alias("ids_total_mercado"),
        F.count(F.lit(1)).over(market_window(MARKET)).alias("seguradoras_atuantes_mercado"),
    )
    shares = shares.select(
        "*",
        share_of("premio_liquido_total", F.col("premio_total_mercado")).alias("market_share_premio"),
        share_of("area_total", F.col("area_total_mercado")).alias("market_share_area"),
        share_of("ids_apolice_unicos", F.col("ids_total_mercado")).alias("market_share_ids"),
        rank_desc("premio_liquido_total", MARKET).alias("ranking_por_premio"),
        rank_desc("area_total", MARKET).alias("ranking_por_area"),
        rank_desc("ids_apolice_unicos", MARKET).alias("ranking_por_ids"),
    )
    return shares.select(
        "*",
        hhi_over("market_share_premio", MARKET).alias("hhi_premio"),
        hhi_over("market_share_area", MARKET).alias("hhi_area"),
        hhi_over("market_share_ids", MARKET).alias("hhi_ids"),
    ).withColumns({c: F.col(c).cast("bigint") for c in ("ranking_por_premio", "ranking_por_area", "ranking_por_ids")})


def market_share(spark: SparkSession, folder: str) -> DataFrame:
    return market_share_of(policy_base(spark, folder))


def market_leaders_of(base: DataFrame) -> DataFrame:
    """The leading insurer(s) by premium of each municipal crop market, ties all kept."""
    shares = market_share_of(base)
    return shares.where(F.col("ranking_por_premio") == 1).select(
        *MARKET,
        F.col("seguradora").alias("seguradora_lider_por_premio"),
        F.col("premio_liquido_total").alias("premio_lider"),
        F.col("market_share_premio").alias("market_share_premio_lider"),
        "seguradoras_atuantes_mercado", "hhi_premio",
    )


def market_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return market_leaders_of(policy_base(spark, folder))


def national_crop_summary_of(base: DataFrame) -> DataFrame:
    """National totals per year and crop, by year then premium descending."""
    agg = filtered_base(base).groupBy("ano_apolice", "cultura").agg(
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct(POLICY_ID).alias("ids_apolice_unicos"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        distinct_places(*MUNICIPALITY).alias("municipios_com_registro"),
        zsum(F.col("area_total")).alias("area_total"),
        zsum(F.col("limite_garantia")).alias("limite_garantia_total"),
        zsum(F.col("premio_liquido")).alias("premio_liquido_total"),
        zsum(F.col("subvencao_federal")).alias("subvencao_federal_total"),
        zsum(F.col("valor_indenizacao")).alias("valor_indenizacao_total"),
    )
    return agg.select(
        "*",
        ratio(F.col("premio_liquido_total"), F.col("area_total")).alias("premio_por_area"),
        ratio(F.col("premio_liquido_total"), F.col("limite_garantia_total")).alias("taxa_implicita_premio_limite"),
    ).orderBy(F.col("ano_apolice").asc_nulls_last(), F.col("premio_liquido_total").desc())


def national_crop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return national_crop_summary_of(policy_base(spark, folder))
