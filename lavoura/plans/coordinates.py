"""Coordinate audit and resolution for policy rows of the spatial years (2020-2024).

The spatial jobs read the landed rows directly (not the base) and clean them with the
stricter text rule S; the year is the declared year only, with no date fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import padded_municipality_code
from lavoura.functions.geo import dms_latitude, dms_longitude, in_envelope
from lavoura.functions.numbers import number_from_text, number_text, parse_number, pct, round_half_even, to_whole_year
from lavoura.functions.text import clean_text_diagnostic, clean_text_strict
from lavoura.operators.barrier import derived_columns_barrier
from lavoura.sources.tables import policy_rows

DMS_FIELDS = ("nr_grau_lat", "nr_min_lat", "nr_seg_lat", "nr_grau_long", "nr_min_long", "nr_seg_long")


def declared_year() -> Column:
    return to_whole_year(parse_number(F.col("ano_apolice")))


def spatial_rows(raw: DataFrame, years=config.SPATIAL_YEARS) -> DataFrame:
    """Landed rows of the spatial years, with the declared year as `_year`."""
    return raw.withColumn("_year", declared_year()).where(F.col("_year").isin(*years))


POINT_TEXT = (
    ("uf", "sg_uf_propriedade"),
    ("municipio", "nm_municipio_propriedade"),
    ("seguradora", "nm_razao_social"),
    ("classificacao_produto", "nm_classif_produto"),
    ("cultura", "nm_cultura_global"),
    ("evento_preponderante", "evento_preponderante"),
)

POINT_MONEY = (
    ("area_total_ha", "nr_area_total"),
    ("limite_garantia_rs", "vl_limite_garantia"),
    ("premio_liq_rs", "vl_premio_liquido"),
    ("subvencao_rs", "vl_subvencao_federal"),
    ("indenizacao_rs", "valor_indenizacao"),
)

DECIMAL_FIELDS = (("latitude_decimal", "nr_decimal_latitude"), ("longitude_decimal", "nr_decimal_longitude"))


def point_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """Cleaned fields and resolved coordinates of every spatial-year row, in one table.

    With columns given, only those are built, and only their sources are read.

    Two narrow projections (first parsing steps, then values) with no shuffle; both the
    field-cleaning and the coordinate-resolution jobs select from it.
    """
    rows = spatial_rows(raw)
    numeric = POINT_MONEY + DECIMAL_FIELDS + tuple((f, f) for f in DMS_FIELDS)
    stage1 = rows.select(
        "source_file", "source_line", F.col("_year").alias("ano_apolice"),
        *[clean_text_strict(F.col(src)).alias(name) for name, src in POINT_TEXT],
        padded_municipality_code(F.col("cd_geocmu")).alias("codigo_municipio"),
        *[number_text(F.col(src)).alias(f"_n_{name}") for name, src in numeric],
    )
    stage2 = stage1.select(
        "source_file", "source_line", "ano_apolice", *[n for n, _ in POINT_TEXT], "codigo_municipio",
        *[number_from_text(F.col(f"_n_{name}")).alias(name) for name, _ in numeric],
    )
    lat_dms = dms_latitude(F.col("nr_grau_lat"), F.col("nr_min_lat"), F.col("nr_seg_lat"))
    lon_dms = dms_longitude(F.col("nr_grau_long"), F.col("nr_min_long"), F.col("nr_seg_long"))
    stage3 = stage2.select(
        "*",
        (F.coalesce(F.col("indenizacao_rs"), F.lit(0.0)) > 0).cast("tinyint").alias("tem_indenizacao"),
        lat_dms.alias("latitude_dms"), lon_dms.alias("longitude_dms"),
        in_envelope(F.col("latitude_decimal"), F.col("longitude_decimal")).alias("coord_decimal_valida"),
    )
    stage3 = stage3.withColumn("coord_dms_valida", in_envelope(F.col("latitude_dms"), F.col("longitude_dms")))
    dec, dms = F.col("coord_decimal_valida"), F.col("coord_dms_valida")
    resolved = stage3.select(
        "*",
        F.when(dec, F.col("latitude_decimal")).otherwise(F.col("latitude_dms")).alias("latitude"),
        F.when(dec, F.col("longitude_decimal")).otherwise(F.col("longitude_dms")).alias("longitude"),
        F.when(dec, F.lit("DECIMAL")).when(dms, F.lit("DMS")).otherwise(F.lit("SEM_COORDENADA_VALIDA")).alias("fonte_coordenada"),
        (dec | dms).alias("coordenada_valida_brasil"),
    )
    return derived_columns_barrier(resolved.select(*columns) if columns else resolved)


CLEAN_POINT_COLUMNS = (
    "source_file", "source_line", "ano_apolice", "uf", "codigo_municipio", "municipio", "seguradora",
    "classificacao_produto", "cultura", "evento_preponderante", "area_total_ha", "limite_garantia_rs",
    "premio_liq_rs", "subvencao_rs", "indenizacao_rs", "tem_indenizacao",
)

RESOLVED_COLUMNS = (
    "source_file", "source_line", "ano_apolice", "latitude_decimal", "longitude_decimal",
    "latitude_dms", "longitude_dms", "latitude", "longitude", "fonte_coordenada", "coordenada_valida_brasil",
)


def clean_point_fields(spark: SparkSession, folder: str) -> DataFrame:
    return point_rows(policy_rows(spark, folder), *CLEAN_POINT_COLUMNS)


def resolve_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return point_rows(policy_rows(spark, folder), *RESOLVED_COLUMNS)


AUDIT_COUNTS = (
    "coord_decimal_preenchida", "coord_decimal_valida_brasil", "latitude_decimal_positiva",
    "longitude_decimal_positiva", "tem_latitude_texto", "tem_longitude_texto", "tem_dms_latitude",
    "tem_dms_longitude",
)


def _audit_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """Year, decimal coordinates and checks of every spatial-year row, with further raw columns."""
    rows = spatial_rows(raw)
    lat = parse_number(F.col("nr_decimal_latitude"))
    lon = parse_number(F.col("nr_decimal_longitude"))
    return derived_columns_barrier(rows.select(
        "*",
        lat.alias("latitude_decimal"), lon.alias("longitude_decimal"),
    ).select(
        "*",
        (F.col("latitude_decimal").isNotNull() & F.col("longitude_decimal").isNotNull()).alias("coord_decimal_preenchida"),
        in_envelope(F.col("latitude_decimal"), F.col("longitude_decimal")).alias("coord_decimal_valida_brasil"),
        F.coalesce(F.col("latitude_decimal") > 0, F.lit(False)).alias("latitude_decimal_positiva"),
        F.coalesce(F.col("longitude_decimal") > 0, F.lit(False)).alias("longitude_decimal_positiva"),
        F.col("latitude").isNotNull().alias("tem_latitude_texto"),
        F.col("longitude").isNotNull().alias("tem_longitude_texto"),
        (F.col("nr_grau_lat").isNotNull() & F.col("nr_min_lat").isNotNull() & F.col("nr_seg_lat").isNotNull()).alias("tem_dms_latitude"),
        (F.col("nr_grau_long").isNotNull() & F.col("nr_min_long").isNotNull() & F.col("nr_seg_long").isNotNull()).alias("tem_dms_longitude"),
    ).select("_year", "latitude_decimal", "longitude_decimal", *AUDIT_COUNTS, *columns))


def coordinate_audit_of(raw: DataFrame) -> DataFrame:
    """Completeness and plausibility of the raw coordinate fields per year."""
    rows = _audit_rows(raw)
    agg = rows.groupBy(F.col("_year").alias("ano_apolice")).agg(
        F.count(F.lit(1)).alias("registros_total"),
        *[F.count(F.when(F.col(c), F.lit(1))).alias(c) for c in AUDIT_COUNTS],
    )
    return agg.select(
        "*",
        *[round_half_even(pct(F.col(c), F.col("registros_total")), 2).alias(f"pct_{c}") for c in AUDIT_COUNTS],
    ).orderBy("ano_apolice")


def coordinate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_audit_of(policy_rows(spark, folder))


SAMPLE_RAW = (
    "cd_geocmu", "nr_decimal_latitude", "nr_decimal_longitude", "latitude", "longitude",
    *DMS_FIELDS, "nr_area_total", "vl_premio_liquido", "valor_indenizacao", "evento_preponderante",
)
SAMPLE_COLUMNS = (
    "amostra", "ano_apolice", "uf", "cd_geocmu", "municipio", "cultura", "seguradora",
    "nr_decimal_latitude", "nr_decimal_longitude", "latitude_decimal", "longitude_decimal", "latitude",
    "longitude", *DMS_FIELDS, "nr_area_total", "vl_premio_liquido", "valor_indenizacao", "evento_preponderante",
)


def coordinate_samples_of(raw: DataFrame, per_group: int = 30) -> DataFrame:
    """Up to `per_group` distinct example rows per year with valid, and with filled but
    implausible, decimal coordinates, in order of first occurrence (file, line).

    Only a compact fingerprint of each candidate row is shuffled: the first position of
    each distinct fingerprint, then the first `per_group` positions per (sample, year)
    (Spark limits each group before the shuffle). The chosen positions, a bounded set,
    are joined back by broadcast to fetch the full rows.
    """
    rows = _audit_rows(
        raw, "source_file", "source_line", "sg_uf_propriedade", "nm_municipio_propriedade", "nm_cultura_global",
        "nm_razao_social", *SAMPLE_RAW,
    ).where(F.col("coord_decimal_preenchida"))
    rows = rows.select(
        "source_file", "source_line",
        F.when(F.col("coord_decimal_valida_brasil"), F.lit("VALIDA")).otherwise(F.lit("INVALIDA")).alias("amostra"),
        F.col("_year").alias("ano_apolice"),
        clean_text_diagnostic(F.col("sg_uf_propriedade")).alias("uf"),
        clean_text_diagnostic(F.col("nm_municipio_propriedade")).alias("municipio"),
        clean_text_diagnostic(F.col("nm_cultura_global")).alias("cultura"),
        clean_text_diagnostic(F.col("nm_razao_social")).alias("seguradora"),
        "latitude_decimal", "longitude_decimal", *[c for c in SAMPLE_RAW],
    )
    content = [F.col(c) for c in SAMPLE_COLUMNS if c not in ("amostra", "ano_apolice")]
    # Hashes skip nulls, so the fingerprint also covers which fields are null.
    nulls = [c.isNull() for c in content]
    fp = rows.select(
        "amostra", "ano_apolice", "source_file", "source_line",
        F.xxhash64(*content, *nulls).alias("_h1"), F.hash(*content, *nulls).alias("_h2"),
        F.crc32(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0002")) for c in content])).alias("_h3"),
    )
    first = fp.groupBy("amostra", "ano_apolice", "_h1", "_h2", "_h3").agg(
        F.min(F.struct("source_file", "source_line")).alias("_first")
    )
    w = Window.partitionBy("amostra", "ano_apolice").orderBy("_first")
    chosen = first.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_group).select(
        F.col("_first.source_file").alias("source_file"), F.col("_first.source_line").alias("source_line"), "_n",
    )
    picked = rows.join(F.broadcast(chosen), ["source_file", "source_line"], "inner")
    return picked.orderBy("amostra", "ano_apolice", "_n").select(*SAMPLE_COLUMNS)


def coordinate_samples(spark: SparkSession, folder: str) -> DataFrame:
    return coordinate_samples_of(policy_rows(spark, folder))
