"""Readers of the landed Parquet tables, by name, from a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.functions.text import null_read_tokens
from lavoura.session import configure

# Business columns of a landed policy row, all text, as named after header normalisation.
POLICY_TEXT_COLUMNS = (
    "nm_razao_social", "cd_processo_susep", "nr_proposta", "id_proposta", "dt_proposta",
    "dt_inicio_vigencia", "dt_fim_vigencia", "nr_documento_segurado", "nm_municipio_propriedade",
    "sg_uf_propriedade", "latitude", "nr_grau_lat", "nr_min_lat", "nr_seg_lat", "longitude",
    "nr_grau_long", "nr_min_long", "nr_seg_long", "nr_decimal_latitude", "nr_decimal_longitude",
    "nm_classif_produto", "nm_cultura_global", "nr_area_total", "nr_animal",
    "nr_produtividade_estimada", "nr_produtividade_segurada", "niveldecobertura",
    "vl_limite_garantia", "vl_premio_liquido", "pe_taxa", "vl_subvencao_federal", "nr_apolice",
    "dt_apolice", "ano_apolice", "cd_geocmu", "valor_indenizacao", "evento_preponderante", "dt_carga",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def with_read_nulls(rows: DataFrame) -> DataFrame:
    """Null every business field that is exactly a read-time null token; other columns kept.

    Columns a file lacks are added as null text, so every reader sees the full layout.
    """
    present = set(rows.columns)
    exprs = []
    for name in rows.columns:
        exprs.append(null_read_tokens(F.col(name)).alias(name) if name in POLICY_TEXT_COLUMNS else F.col(name))
    for name in POLICY_TEXT_COLUMNS:
        if name not in present:
            exprs.append(F.lit(None).cast("string").alias(name))
    return rows.select(*exprs)


def policy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed policy rows with read-time null tokens already nulled."""
    return with_read_nulls(read_table(spark, folder, "policy_rows"))
