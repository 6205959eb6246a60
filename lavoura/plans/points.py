"""Geolocated policy points: positions checked against the municipality they declare.

A spatial-year row with a valid position is joined (left, point-in-polygon) to the
municipal mesh; it is accepted when its declared municipality code equals the code of
the polygon holding it, a missing code matching no polygon. The mesh is broadcast
after a size check, so the points are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura.functions.codes import padded_municipality_code
from lavoura import config
from lavoura.functions.geo import location_key, project
from lavoura.functions.numbers import pct, round_half_even
from lavoura.functions.wkb import point_wkb
from lavoura.operators.locations import period_rows, place_summary
from lavoura.operators.spatial import fitted_buckets, join_points_to_polygons
from lavoura.operators.tables import resolve_column
from lavoura.plans.coordinates import CLEAN_POINT_COLUMNS, point_rows
from lavoura.session import checkpointed
from lavoura.sources.tables import policy_rows, read_table

# Candidate names of the municipality code column of a mesh, in order of preference.
MESH_CODE_COLUMNS = ("cd_mun", "cd_mun7", "cd_geocmu", "codmun", "cod_mun")

# Bucket edge for the municipal mesh when it has no polygon to size it from, in degrees,
# and the boundary tolerance.
MESH_BUCKET_DEGREES = 0.25
MESH_EDGE_TOLERANCE = 1e-10

POINT_COLUMNS = (
    *CLEAN_POINT_COLUMNS[:9], "area_total_ha", "limite_garantia_rs", "premio_liq_rs", "subvencao_rs",
    "indenizacao_rs", "tem_indenizacao", "evento_preponderante", "latitude", "longitude",
    "fonte_coordenada", "coord_chave",
)


def mesh_buckets(mesh: DataFrame, bucket_size: float = MESH_BUCKET_DEGREES) -> tuple[DataFrame, float, int]:
    """The municipal mesh keyed by its padded code, cut into buckets sized to a typical
    municipality (`bucket_size` without polygons), with its SRID.

    A CRS is required and must be one system for the whole mesh (a few distinct values of
    a fixed-size table are collected to check it). SIRGAS 2000 (4674) reads as WGS 84.
    """
    srids = [r["srid"] for r in mesh.select("srid").distinct().collect()]
    if not srids or any(s is None for s in srids):
        raise ValueError("municipal mesh has polygons without a CRS (srid)")
    if len(srids) > 1:
        raise ValueError(f"municipal mesh mixes spatial reference systems: {sorted(srids)}")
    code = resolve_column(mesh, list(MESH_CODE_COLUMNS))
    keyed = mesh.select(padded_municipality_code(F.col(code)).alias("codigo_municipio_malha"), "geometry")
    buckets, size = fitted_buckets(keyed, ["codigo_municipio_malha"], bucket_size)
    return buckets, size, int(srids[0])


def checked_points(raw: DataFrame, mesh: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Valid-position rows joined to the mesh, with their location key; `aceito` marks accepted rows.

    Points are projected into the mesh's CRS when it is not geographic.
    With columns given, only those are cleaned, and those that the check itself needs.
    """
    needed = dict.fromkeys((*columns, "codigo_municipio", "latitude", "longitude", "coordenada_valida_brasil")) if columns else ()
    rows = point_rows(raw, *[name for name in needed if name != "coord_chave"]).where(F.col("coordenada_valida_brasil"))
    buckets, size, srid = mesh_buckets(mesh)
    x, y = project(F.col("longitude"), F.col("latitude"), srid)
    rows = rows.withColumn("_mx", x).withColumn("_my", y)
    tolerance = MESH_EDGE_TOLERANCE if srid in config.GEOGRAPHIC_SRIDS else 1e-3
    joined = join_points_to_polygons(
        rows, "_mx", "_my", buckets, ["codigo_municipio_malha"], size, how="left", tolerance=tolerance,
    ).drop("_mx", "_my")
    return joined.withColumn("aceito", F.col("codigo_municipio").eqNullSafe(F.col("codigo_municipio_malha"))) \
        .withColumn("coord_chave", location_key(F.col("latitude"), F.col("longitude")))


def accepted_of(checked: DataFrame, columns: tuple[str, ...] = POINT_COLUMNS) -> DataFrame:
    """The accepted rows of checked points."""
    return checked.where(F.col("aceito")).select(*columns)


def accepted_points(raw: DataFrame, mesh: DataFrame, keep: bool = False,
                    columns: tuple[str, ...] = POINT_COLUMNS) -> DataFrame:
    """Accepted geolocated rows with their location key (no geometry column).

    keep: materialise them in the checkpoint folder, for jobs that read them several times.
    """
    pts = accepted_of(checked_points(raw, mesh, columns), columns)
    return checkpointed(pts) if keep else pts


def geolocated_points_of(raw: DataFrame, mesh: DataFrame) -> DataFrame:
    pts = accepted_points(raw, mesh)
    return pts.withColumn("geometry", point_wkb(F.col("longitude"), F.col("latitude")))


def geolocated_points(spark: SparkSession, folder: str) -> DataFrame:
    return geolocated_points_of(policy_rows(spark, folder), read_table(spark, folder, "municipality_mesh"))


def write_points(points: DataFrame, path: str) -> None:
    """Write accepted points as Parquet partitioned by policy year; fail when there is none."""
    if points.isEmpty():
        raise ValueError("no policy point was accepted")
    points.write.mode("overwrite").partitionBy("ano_apolice").parquet(path)


REJECTED_COLUMNS = (
    "source_file", "source_line", "ano_apolice", "uf", "codigo_municipio", "municipio", "cultura",
    "seguradora", "latitude", "longitude", "fonte_coordenada",
)


def rejected_samples_of(checked: DataFrame, per_file: int = 50) -> DataFrame:
    """Up to `per_file` rejected rows of checked points per landed file, smallest line first.

    The row_number limit is applied per group before the shuffle, so only `per_file`
    rows per file and partition travel.
    """
    rejected = checked.where(~F.col("aceito"))
    w = Window.partitionBy("source_file").orderBy("source_line")
    return rejected.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_file).select(*REJECTED_COLUMNS)


def rejected_samples(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_samples_of(checked_points(policy_rows(spark, folder), read_table(spark, folder, "municipality_mesh")))


def point_funnel_of(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows surviving each geolocation step per spatial year, up to the accepted points."""
    rows = point_rows(raw, "ano_apolice", "coord_decimal_valida", "coord_dms_valida", "coordenada_valida_brasil")
    steps = rows.groupBy("ano_apolice").agg(
        F.count(F.lit(1)).alias("registros_total"),
        F.count(F.when(F.col("coord_decimal_valida"), F.lit(1))).alias("coord_decimal_valida"),
        F.count(F.when(F.col("coord_dms_valida"), F.lit(1))).alias("coord_dms_valida"),
        F.count(F.when(F.col("coordenada_valida_brasil"), F.lit(1))).alias("coord_valida_brasil"),
    )
    accepted = accepted.groupBy("ano_apolice").agg(
        F.count(F.lit(1)).alias("pontos_aceitos_municipio"),
        F.countDistinct("coord_chave").alias("locais_unicos"),
    )
    out = steps.join(accepted, "ano_apolice", "left").fillna(0, ["pontos_aceitos_municipio", "locais_unicos"])
    return out.withColumn(
        "pct_pontos_aceitos_municipio",
        round_half_even(pct(F.col("pontos_aceitos_municipio"), F.col("registros_total")), 2),
    ).orderBy("ano_apolice")


def point_funnel(spark: SparkSession, folder: str) -> DataFrame:
    raw = policy_rows(spark, folder)
    return point_funnel_of(raw, accepted_points(raw, read_table(spark, folder, "municipality_mesh"), keep=True))


def location_summary_of(raw: DataFrame, mesh: DataFrame) -> DataFrame:
    """Accepted points aggregated per position, per year and over the whole period."""
    pts = period_rows(accepted_points(raw, mesh, keep=True))
    return place_summary(pts)


def location_summary(spark: SparkSession, folder: str) -> DataFrame:
    return location_summary_of(policy_rows(spark, folder), read_table(spark, folder, "municipality_mesh"))

