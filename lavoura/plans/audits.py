"""Audit tables over the whole (unfiltered) policy base.

These give a first look at the landed data: totals by year and state, quality counts by
file, coverage by year, how many rows share a policy id, outliers and rate distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.functions.numbers import count_true, pct, ratio, round_half_up, zsum
from lavoura.functions.text import canonical_crop
from lavoura.operators.measures import POLICY_ID
from lavoura.plans.base import policy_base

YEAR_STATE_SUMS = ("area_total", "limite_garantia", "premio_liquido", "subvencao_federal", "valor_indenizacao")


def year_state_summary_of(base: DataFrame) -> DataFrame:
    """Records, money totals and claim counts per (policy year, state); nulls are groups."""
    agg = base.groupBy("ano_apolice", "uf").agg(
        F.count(F.lit(1)).alias("registros"),
        *[zsum(F.col(c)).alias(c) for c in YEAR_STATE_SUMS],
        count_true(F.col("tem_indenizacao")).alias("registros_com_indenizacao"),
        count_true(F.col("tem_subvencao")).alias("registros_com_subvencao"),
    )
    return year_state_ratios(agg)


def year_state_ratios(agg: DataFrame) -> DataFrame:
    return agg.select(
        "ano_apolice", "uf", "registros", *YEAR_STATE_SUMS,
        "registros_com_indenizacao", "registros_com_subvencao",
        pct(F.col("registros_com_indenizacao"), F.col("registros")).alias("percentual_registros_indenizados"),
        ratio(F.col("premio_liquido"), F.col("registros")).alias("premio_medio_por_registro"),
        ratio(F.col("limite_garantia"), F.col("registros")).alias("limite_garantia_medio_por_registro"),
    ).orderBy(F.col("ano_apolice").asc_nulls_last(), F.col("uf").asc_nulls_last())


def year_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return year_state_summary_of(policy_base(spark, folder))


FLAG_COUNTS = (
    ("ano_invalido", "flag_ano_invalido"),
    ("municipio_ausente", "flag_municipio_ausente"),
    ("cultura_ausente", "flag_cultura_ausente"),
    ("seguradora_ausente", "flag_seguradora_ausente"),
    ("area_negativa", "flag_area_negativa"),
    ("premio_negativo", "flag_premio_negativo"),
    ("indenizacao_negativa", "flag_indenizacao_negativa"),
)


def file_quality_of(base: DataFrame) -> DataFrame:
    """Quality counts and percentages per landed file."""
    agg = base.groupBy("arquivo_origem", "periodo_origem").agg(
        F.count(F.lit(1)).alias("registros"),
        count_true(F.col("ano_apolice").isNull()).alias("ano_ausente"),
        *[count_true(F.col(flag)).alias(name) for name, flag in FLAG_COUNTS],
    )
    return agg.select(
        "*",
        *[pct(F.col(c), F.col("registros")).alias(f"percentual_{c}")
          for c in ("ano_ausente", "municipio_ausente", "cultura_ausente", "seguradora_ausente")],
    )


def file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return file_quality_of(policy_base(spark, folder))


def annual_coverage_of(base: DataFrame) -> DataFrame:
    """Date range, records, policies, reach and money totals per policy year."""
    return base.groupBy("ano_apolice").agg(
        F.min("data_apolice").alias("primeira_data_apolice"),
        F.max("data_apolice").alias("ultima_data_apolice"),
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct(POLICY_ID).alias("ids_apolice_unicos"),
        F.countDistinct("municipio").alias("municipios_com_registro"),
        F.countDistinct("seguradora").alias("seguradoras_atuantes"),
        zsum(F.col("area_total")).alias("area_total"),
        zsum(F.col("limite_garantia")).alias("limite_garantia_total"),
        zsum(F.col("premio_liquido")).alias("premio_liquido_total"),
        zsum(F.col("subvencao_federal")).alias("subvencao_federal_total"),
        zsum(F.col("valor_indenizacao")).alias("valor_indenizacao_total"),
        count_true(F.col("tem_indenizacao")).alias("registros_com_indenizacao"),
    ).orderBy(F.col("ano_apolice").asc_nulls_last())


def annual_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return annual_coverage_of(policy_base(spark, folder))


def rows_per_id(base: DataFrame) -> DataFrame:
    """One row per pseudonymous id with its number of base rows."""
    return base.groupBy(POLICY_ID).agg(F.count(F.lit(1)).alias("registros_por_id"))


def id_uniqueness_of(base: DataFrame) -> DataFrame:
    """Rows, distinct ids, their difference and mean rows per id, in one row.

    Counted as two aggregate levels (rows per id, then totals) so the distinct count
    needs no global de-duplication in one task.
    """
    per_id = rows_per_id(base)
    totals = per_id.agg(
        F.coalesce(F.sum("registros_por_id"), F.lit(0)).cast("bigint").alias("registros"),
        F.count(F.col(POLICY_ID)).alias("ids_apolice_unicos"),
    )
    return totals.select(
        "registros", "ids_apolice_unicos",
        (F.col("registros") - F.col("ids_apolice_unicos")).alias("registros_repetidos_por_id"),
        round_half_up(ratio(F.col("registros").cast("double"), F.col("ids_apolice_unicos")), 4)
        .alias("media_registros_por_id"),
    )


def id_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return id_uniqueness_of(policy_base(spark, folder))


def id_multiplicity_of(base: DataFrame) -> DataFrame:
    """Histogram of rows per id, with the percentage of ids in each bucket."""
    per_id = rows_per_id(base).where(F.col(POLICY_ID).isNotNull())
    hist = per_id.groupBy("registros_por_id").agg(F.count(F.lit(1)).alias("quantidade_ids"))
    total = F.sum("quantidade_ids").over(Window.partitionBy())
    return hist.select(
        "registros_por_id", "quantidade_ids",
        round_half_up(F.lit(100.0) * F.col("quantidade_ids") / total, 4).alias("percentual_ids"),
    ).orderBy("registros_por_id")


def id_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return id_multiplicity_of(policy_base(spark, folder))


def negative_premiums_of(base: DataFrame) -> DataFrame:
    """Every base row with a negative net premium, with its provenance."""
    return base.where(F.col("premio_liquido") < 0).select(
        "ano_apolice", "uf", "codigo_municipio", "municipio", "seguradora", "cultura",
        "classificacao_produto", "area_total", "limite_garantia", "premio_liquido",
        "subvencao_federal", "valor_indenizacao", "data_apolice", "arquivo_origem", "linha_origem",
    ).orderBy(
        F.col("ano_apolice").asc_nulls_last(), F.col("uf").asc_nulls_last(),
        F.col("municipio").asc_nulls_last(), "arquivo_origem", "linha_origem",
    )


def negative_premiums(spark: SparkSession, folder: str) -> DataFrame:
    return negative_premiums_of(policy_base(spark, folder))


def top_limits_of(base: DataFrame, n: int = 100) -> DataFrame:
    """The n rows with the largest sum insured (a top-k report; ties by file and line)."""
    return base.where(F.col("limite_garantia").isNotNull()).select(
        "ano_apolice", "uf", "codigo_municipio", "municipio", "seguradora", "cultura",
        "classificacao_produto", "area_total", "limite_garantia", "premio_liquido", "taxa",
        "subvencao_federal", "valor_indenizacao", "data_apolice", "arquivo_origem", "linha_origem",
    ).orderBy(F.col("limite_garantia").desc(), "arquivo_origem", "linha_origem").limit(n)


def top_limits(spark: SparkSession, folder: str) -> DataFrame:
    return top_limits_of(policy_base(spark, folder))


def rate_profile_of(base: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, extremes, quartiles and mean of the premium rate per policy year.

    Exact quartiles interpolate linearly at position (n - 1) q. The exact aggregate keeps
    one counter per distinct rate value of a year (rates have few distinct values); the
    approximate variant bounds memory for any distribution with a rank error of n / accuracy.
    """
    rated = base.where(F.col("taxa").isNotNull())
    qs = [0.25, 0.5, 0.75]
    if exact:
        quart = F.percentile(F.col("taxa"), F.array(*[F.lit(q) for q in qs]))
    else:
        quart = F.percentile_approx(F.col("taxa"), qs, accuracy)
    agg = rated.groupBy("ano_apolice").agg(
        F.count(F.lit(1)).alias("registros_com_taxa"),
        F.min("taxa").alias("taxa_minima"),
        quart.alias("_q"),
        F.max("taxa").alias("taxa_maxima"),
        F.avg("taxa").alias("taxa_media_simples"),
    )
    return agg.select(
        "ano_apolice", "registros_com_taxa", "taxa_minima",
        F.col("_q")[0].alias("taxa_p25"), F.col("_q")[1].alias("taxa_mediana"), F.col("_q")[2].alias("taxa_p75"),
        "taxa_maxima", "taxa_media_simples",
    ).orderBy(F.col("ano_apolice").asc_nulls_last())


def rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rate_profile_of(policy_base(spark, folder))


def approx_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rate_profile_of(policy_base(spark, folder), exact=False)


def crop_canonical_map_of(base: DataFrame) -> DataFrame:
    """Every cleaned crop name with its canonical analysis crop and row count."""
    counts = base.where(F.col("cultura").isNotNull()).groupBy("cultura").agg(F.count(F.lit(1)).alias("registros"))
    return counts.select("cultura", canonical_crop(F.col("cultura")).alias("cultura_padronizada"), "registros")


def crop_canonical_map(spark: SparkSession, folder: str) -> DataFrame:
    return crop_canonical_map_of(policy_base(spark, folder))
