"""Checks of landed rows against each other and against the official municipality list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.functions.numbers import parse_number, pct, zsum
from lavoura.functions.text import name_match_key, null_read_tokens
from lavoura.plans.base import filtered_base, policy_base
from lavoura.sources.tables import POLICY_TEXT_COLUMNS, read_table


def repeated_landings_of(rows: DataFrame) -> DataFrame:
    """Policy lines landed more than once, per file of the repeats and file of the first one.

    Rows are equal when all business columns are, as written. The first by file and line is
    the original. Only a digest of the content is shuffled, and the copies in one file are
    counted before that, so a line landed very often makes no large group.
    """
    content = F.sha2(F.to_json(F.array(*[F.col(c) for c in POLICY_TEXT_COLUMNS])), 256)
    per_file = rows.select(
        content.alias("_content"), "source_file", "source_line",
        parse_number(null_read_tokens(F.col("vl_premio_liquido"))).alias("_premio"),
    ).groupBy("_content", "source_file").agg(F.count(F.lit(1)).alias("_linhas"), F.max("_premio").alias("_premio"))
    first = F.min("source_file").over(Window.partitionBy("_content"))
    repeats = per_file.withColumn("arquivo_primeiro", first).withColumn(
        "_repetidas", F.col("_linhas") - (F.col("source_file") == F.col("arquivo_primeiro")).cast("bigint"))
    pairs = repeats.where("_repetidas > 0").groupBy("source_file", "arquivo_primeiro").agg(
        F.sum("_repetidas").alias("linhas_repetidas"),
        zsum(F.col("_premio") * F.col("_repetidas")).alias("premio_repetido"),
    )
    sizes = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_total"))
    return pairs.join(sizes, "source_file").select(
        F.col("source_file").alias("arquivo"), "arquivo_primeiro", "linhas_repetidas",
        pct(F.col("linhas_repetidas"), F.col("_total")).alias("percentual_do_arquivo"), "premio_repetido",
    )


def repeated_landings(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_landings_of(read_table(spark, folder, "policy_rows"))


def municipality_reconciliation_of(base: DataFrame, municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Every municipality key of the market tables beside the official municipality of its code.

    The first difference found names the situation: no code, unknown code, another state,
    another name. Case, accents and punctuation of names don't count.
    """
    official = municipalities.join(states.select("codigo_uf", F.col("uf").alias("uf_oficial")), "codigo_uf", "left").select(
        F.col("codigo_ibge").cast("string").alias("codigo_municipio"), F.col("nome").alias("nome_oficial"), "uf_oficial")
    keys = filtered_base(base).groupBy("uf", "codigo_municipio", "municipio").agg(
        F.count(F.lit(1)).alias("registros"), zsum(F.col("premio_liquido")).alias("premio_liquido_total"))
    per_code = keys.groupBy("codigo_municipio").agg(F.count(F.lit(1)).alias("chaves_do_codigo"))
    same_name = name_match_key(F.col("municipio")).eqNullSafe(name_match_key(F.col("nome_oficial")))
    situation = (
        F.when(F.col("codigo_municipio").isNull(), "CODIGO_AUSENTE")
        .when(F.col("nome_oficial").isNull(), "CODIGO_DESCONHECIDO")
        .when(~F.coalesce(F.col("uf") == F.col("uf_oficial"), F.lit(False)), "UF_DIVERGENTE")
        .when(F.col("municipio").isNull() | ~same_name, "NOME_DIVERGENTE")
        .otherwise("CONFERE")
    )
    return keys.join(official, "codigo_municipio", "left").join(per_code, "codigo_municipio", "left").select(
        "uf", "codigo_municipio", "municipio", "nome_oficial", "uf_oficial", situation.alias("situacao"),
        "chaves_do_codigo", "registros", "premio_liquido_total",
    )


def municipality_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return municipality_reconciliation_of(
        policy_base(spark, folder), read_table(spark, folder, "municipalities"), read_table(spark, folder, "states"))
