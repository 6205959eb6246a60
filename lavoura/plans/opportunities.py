"""Where a market is open: premium outside the dominant insurers, and room for one insurer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.numbers import pct
from lavoura.functions.text import insurer_match_key
from lavoura.plans import grids
from lavoura.plans.report import ReportInputs

DEFAULT_INSURER = "SEMENTE SEGURADORA S/A"
OPEN_CLASSES = config.CONCENTRATION_CLASSES[:2]


def accessible_market_of(crops: DataFrame, residual: DataFrame) -> DataFrame:
    """Each cell's crop market beside what remains of it without the dominant insurers."""
    keys = [*grids.CELL, "cultura"]
    compared = ("seguradora_lider", "hhi_premio", "classificacao_concentracao")
    rest = residual.select(*keys, F.col("premio_liq_rs").alias("_resto"),
                           *[F.col(c).alias(f"{c}_remanescente") for c in compared])
    out = crops.select(*keys, F.col("premio_liq_rs").alias("premio_total"), *compared).join(rest, keys, "left")
    out = out.withColumn("premio_acessivel", F.coalesce("_resto", F.lit(0.0)))
    return out.select(
        *keys, "premio_total", "premio_acessivel",
        pct(F.col("premio_acessivel"), F.col("premio_total")).alias("acessivel_pct"),
        *[name for c in compared for name in (c, f"{c}_remanescente")],
    )


def accessible_market(spark: SparkSession, folder: str, excluded=config.EXCLUDED_INSURERS) -> DataFrame:
    located, cells = grids._located(spark, folder)
    crops, _ = grids.crop_layers(located, cells, canonical=True, full_grid_columns=False)
    residual, _ = grids.crop_layers(located, cells, canonical=True, excluded_insurers=excluded, full_grid_columns=False)
    return accessible_market_of(crops, residual)


def expansion_targets_of(crops: DataFrame, insurers: DataFrame, insurer: str = DEFAULT_INSURER) -> DataFrame:
    """Cell-crop markets ranked by the premium that the insurer doesn't have yet.

    Only markets with premium and without high concentration are ranked. The ranking window
    holds at most one row per cell and crop of a single grid.
    """
    keys = ["grid_id", "cultura"]
    own = insurer_match_key(F.col("seguradora")) == insurer_match_key(F.lit(insurer))
    markets = insurers.groupBy(*keys).agg(
        F.max("premio_total_cultura_hex").alias("premio_mercado"),
        F.sum(F.when(own, F.col("premio_liq_rs"))).alias("premio_proprio"),
        F.sum(F.when(own, F.col("market_share_seg_pct"))).alias("_participacao"),
    )
    zero = F.lit(0.0)
    out = crops.select(*keys, "classificacao_concentracao").join(markets, keys, "left").select(
        *keys, F.coalesce("premio_mercado", zero).alias("premio_mercado"),
        F.coalesce("premio_proprio", zero).alias("premio_proprio"),
        F.when(F.col("premio_proprio").isNull(), zero).otherwise(F.col("_participacao")).alias("participacao_propria_pct"),
        "classificacao_concentracao",
    ).withColumn("premio_disponivel", F.col("premio_mercado") - F.col("premio_proprio"))
    candidate = F.coalesce((F.col("premio_mercado") > 0) & F.col("classificacao_concentracao").isin(*OPEN_CLASSES), F.lit(False))
    place = F.rank().over(Window.partitionBy("_candidato").orderBy(F.col("premio_disponivel").desc()))
    return out.withColumn("_candidato", candidate).select(
        *keys, "premio_mercado", "premio_proprio", "participacao_propria_pct", "premio_disponivel",
        "classificacao_concentracao", F.when(F.col("_candidato"), place).cast("bigint").alias("posicao"),
    )


def expansion_targets(spark: SparkSession, folder: str, insurer: str = DEFAULT_INSURER) -> DataFrame:
    inputs = ReportInputs(spark, folder)
    return expansion_targets_of(inputs.crops, inputs.insurers, insurer)
