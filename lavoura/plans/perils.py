"""Claims by peril: what each peril costs a year, state and crop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.functions.numbers import count_true, pct, zsum
from lavoura.operators.competition import total_over
from lavoura.operators.measures import POLICY_ID
from lavoura.plans.base import filtered_base, policy_base


def peril_losses_of(base: DataFrame) -> DataFrame:
    """Claims, loss and share of the loss per peril in each year, state and crop.

    Rows without a claim only add their premium to the market's total. Claims without a
    peril form a row of their own.
    """
    market = ["ano_apolice", "uf", "cultura"]
    claim = F.col("tem_indenizacao")
    perils = filtered_base(base).groupBy(*market, "evento_preponderante").agg(
        count_true(claim).alias("registros_indenizados"),
        F.countDistinct(F.when(claim, F.col(POLICY_ID))).alias("apolices_indenizadas"),
        zsum(F.when(claim, F.col("valor_indenizacao"))).alias("valor_indenizacao_total"),
        zsum(F.col("premio_liquido")).alias("_premio"),
    )
    perils = perils.select(
        "*", total_over("valor_indenizacao_total", market).alias("_perda_mercado"),
        total_over("_premio", market).alias("_premio_mercado"),
    )
    return perils.where(F.col("registros_indenizados") > 0).select(
        *market, "evento_preponderante", "registros_indenizados", "apolices_indenizadas", "valor_indenizacao_total",
        pct(F.col("valor_indenizacao_total"), F.col("_perda_mercado")).alias("participacao_evento_pct"),
        pct(F.col("valor_indenizacao_total"), F.col("_premio_mercado")).alias("relacao_indenizacao_premio_pct"),
    )


def peril_losses(spark: SparkSession, folder: str) -> DataFrame:
    return peril_losses_of(policy_base(spark, folder))
