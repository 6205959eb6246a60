"""Grid layers: accepted points aggregated over user-supplied hexagon grids.

Each accepted point is projected into the grid's CRS and assigned to the cell strictly
containing it, for every grid at once (one broadcast bucketed join against all grids).
Every layer, period, crop set and scenario is derived from that one assignment; a
production run persists it with `write_cell_assignment` and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import concentration_class
from lavoura.functions.geo import project
from lavoura.functions.numbers import pct, round_half_even, zsum
from lavoura.functions.text import canonical_crop, insurer_match_key
from lavoura.functions.wkb import is_polygonal
from lavoura.operators.competition import dense_rank_desc, hhi_of_members, single_leader, total_over
from lavoura.operators.locations import (
    POINT_SUMS, cell_summary_rows, claim_ratios, join_on, peril_leader, period_rows, round_columns,
)
from lavoura.operators.spatial import join_points_to_polygons, levelled_buckets
from lavoura.operators.tables import with_mapped
from lavoura.plans.points import POINT_COLUMNS, accepted_points
from lavoura.session import checkpointed
from lavoura.sources.tables import policy_rows, read_table

GRID_COLUMNS = ("id", "left", "top", "right", "bottom", "srid", "geometry")
CELL = ["grade", "periodo", "grid_id"]

# What the grid layers show or count of a point; its place names, product class and source stay out.
LAYER_POINT_COLUMNS = tuple(name for name in POINT_COLUMNS if name not in (
    "uf", "codigo_municipio", "municipio", "classificacao_produto", "fonte_coordenada"))

# Points this close to an edge of a projected grid's cell count as on it.
GRID_EDGE_TOLERANCE_METRES = 1e-3


def validate_grid_of(grids: DataFrame) -> DataFrame:
    """Per grid: cell count, missing CRS, null and duplicate ids, non-polygonal geometries."""
    agg = grids.groupBy("grade").agg(
        F.count(F.lit(1)).alias("celulas"),
        F.count(F.when(F.col("srid").isNull(), F.lit(1))).alias("sem_srid"),
        F.count(F.when(F.col("id").isNull(), F.lit(1))).alias("ids_nulos"),
        (F.count("id") - F.countDistinct("id")).alias("ids_duplicados"),
        F.count(F.when(~is_polygonal(F.col("geometry")), F.lit(1))).alias("geometrias_nao_poligonais"),
    )
    checks = ("sem_srid", "ids_nulos", "ids_duplicados", "geometrias_nao_poligonais")
    valid = None
    for c in checks:
        v = F.col(c) == 0
        valid = v if valid is None else valid & v
    return agg.withColumn("valida", valid)


def validate_grid(spark: SparkSession, folder: str) -> DataFrame:
    return validate_grid_of(read_table(spark, folder, "grid_cells"))


def require_valid_grids(grids: DataFrame) -> list[tuple[str, int]]:
    """Stop with an error naming every invalid grid; return the (grade, srid) pairs.

    Collects one small row per grid (grid tables are user-supplied and small).
    """
    report = validate_grid_of(grids).collect()
    bad = sorted(r["grade"] for r in report if not r["valida"])
    if bad:
        raise ValueError(f"invalid grid(s): {', '.join(str(b) for b in bad)}")
    srids = grids.select("grade", "srid").distinct().collect()
    return [(r["grade"], int(r["srid"])) for r in srids]


def _tolerance(srid: int) -> float:
    return 1e-10 if srid in config.GEOGRAPHIC_SRIDS else GRID_EDGE_TOLERANCE_METRES


def points_in_cells(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Every point with (grade, grid_id) of each cell strictly containing it.

    Points are projected into each grid CRS present; grids sharing a CRS are joined at once.
    """
    pairs = require_valid_grids(grids)
    out = None
    for srid in sorted({s for _, s in pairs}):
        grades = [g for g, s in pairs if s == srid]
        cells = grids.where(F.col("grade").isin(*grades) & (F.col("srid") == srid)).select(
            "grade", F.col("id").alias("grid_id"), "geometry")
        buckets = levelled_buckets(cells, ["grade", "grid_id"])
        x, y = project(F.col("longitude"), F.col("latitude"), srid)
        projected = points.withColumn("_gx", x).withColumn("_gy", y)
        joined = join_points_to_polygons(
            projected, "_gx", "_gy", buckets, ["grade", "grid_id"], tolerance=_tolerance(srid),
        ).drop("_gx", "_gy")
        out = joined if out is None else out.unionByName(joined)
    return checkpointed(out)


def _inputs(spark: SparkSession, folder: str, columns: tuple[str, ...] = LAYER_POINT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    points = accepted_points(policy_rows(spark, folder), read_table(spark, folder, "municipality_mesh"), keep=True, columns=columns)
    return points, read_table(spark, folder, "grid_cells")


def point_cell_assignment_of(points: DataFrame, grids: DataFrame) -> DataFrame:
    return points_in_cells(points.select("source_file", "source_line", "longitude", "latitude"), grids) \
        .select("source_file", "source_line", "grade", "grid_id")


def point_cell_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return point_cell_assignment_of(*_inputs(spark, folder))


def write_cell_assignment(located: DataFrame, path: str) -> DataFrame:
    """Persist the located points (points with their cells) and read them back for reuse."""
    located.write.mode("overwrite").partitionBy("grade").parquet(path)
    return located.sparkSession.read.parquet(path)


def _with_grid(layer: DataFrame, grids: DataFrame) -> DataFrame:
    """Attach the cell's grid columns after aggregation (inner join on grade and id)."""
    cells = grids.select("grade", F.col("id").alias("grid_id"), *[F.col(c) for c in GRID_COLUMNS])
    return layer.join(cells, ["grade", "grid_id"], "inner")


CELL_SUMMARY_COLUMNS = (
    "grade", "periodo", "grid_id", "ano_apolice", *GRID_COLUMNS, "n_registros", "n_localizacoes", "n_anos",
    "n_seguradoras", "n_culturas", *POINT_SUMS, "n_registros_indenizados", "freq_indenizacao_pct",
    "relacao_indenizacao_premio_pct", "relacao_indenizacao_limite_pct", "premio_por_ha", "limite_por_ha",
    "cultura_lider", "seguradora_lider", "evento_lider", "hhi_premio", "classificacao_concentracao",
)


def cell_summary_of(located: DataFrame, grids: DataFrame) -> DataFrame:
    rows = period_rows(located)
    layer = cell_summary_rows(rows, CELL)
    return _with_grid(layer, grids).select(*CELL_SUMMARY_COLUMNS)


def cell_summary(spark: SparkSession, folder: str) -> DataFrame:
    points, grids = _inputs(spark, folder)
    return cell_summary_of(points_in_cells(points, grids), grids)


# Crop layers ---------------------------------------------------------------------------

CROP_INSURER_METRICS = (
    "n_registros", "n_localizacoes", *POINT_SUMS, "n_registros_indenizados", "premio_total_cultura_hex",
    "market_share_seg_pct", "freq_indenizacao_pct", "relacao_indenizacao_premio_pct", "premio_por_ha",
    "limite_por_ha", "ranking_premio_seg", "eh_seguradora_lider",
)
CROP_METRICS = (
    "n_registros", "n_localizacoes", "n_anos", "n_seguradoras", *POINT_SUMS, "n_registros_indenizados",
    "freq_indenizacao_pct", "relacao_indenizacao_premio_pct", "relacao_indenizacao_limite_pct",
    "premio_por_ha", "limite_por_ha", "seguradora_lider", "premio_lider_rs", "share_seguradora_lider_pct",
    "hhi_premio", "classificacao_concentracao", "evento_lider",
)


def crop_layer_rows(located: DataFrame, canonical: bool, crops=None,
                    excluded_insurers: tuple[str, ...] | None = None) -> DataFrame:
    """Located rows of the layer's crops, per period, for one layer variant.

    canonical: replace each crop by its canonical crop before the crop filter.
    excluded_insurers: drop these insurers (compared on a normalised key; null kept).
    """
    rows = located
    if canonical:
        rows = with_mapped(rows, "cultura", "cultura", canonical_crop)
    if crops is None:
        crops = config.CANONICAL_LAYER_CROPS if canonical else config.LAYER_CROPS
    rows = rows.where(F.col("cultura").isin(*crops))
    if excluded_insurers:
        keys = [k.replace(" ", " ").strip().upper() for k in excluded_insurers]
        keys = [" ".join(k.split()) for k in keys]
        rows = with_mapped(rows, "seguradora", "_insurer_key", insurer_match_key)
        rows = rows.where(F.col("seguradora").isNull() | ~F.col("_insurer_key").isin(*keys)).drop("_insurer_key")
    return period_rows(rows)


def crop_insurer_layer(rows: DataFrame) -> DataFrame:
    """Per cell, crop and insurer: business, share of the cell-crop market, dense rank, leader flag."""
    keys = [*CELL, "cultura", "seguradora"]
    market = [*CELL, "cultura"]
    agg = rows.groupBy(*keys).agg(
        F.first("ano_periodo").alias("ano_apolice"),
        F.count(F.lit(1)).alias("n_registros"),
        F.countDistinct("coord_chave").alias("n_localizacoes"),
        *[zsum(F.col(c)).alias(c) for c in POINT_SUMS],
        F.coalesce(F.sum("tem_indenizacao"), F.lit(0)).cast("bigint").alias("n_registros_indenizados"),
    )
    total = total_over("premio_liq_rs", market)
    out = agg.select(
        "*",
        total.alias("premio_total_cultura_hex"),
        pct(F.col("premio_liq_rs"), total).alias("market_share_seg_pct"),
        dense_rank_desc("premio_liq_rs", market).cast("bigint").alias("ranking_premio_seg"),
        *claim_ratios(burn=False, per_hectare=True),
    )
    out = out.withColumn("eh_seguradora_lider", (F.col("ranking_premio_seg") == 1).cast("tinyint"))
    return round_columns(out, [*POINT_SUMS, "market_share_seg_pct", "freq_indenizacao_pct",
                               "relacao_indenizacao_premio_pct", "premio_por_ha", "limite_por_ha"])


def crop_layer(rows: DataFrame, insurer_layer: DataFrame) -> DataFrame:
    """Per cell and crop: business, ratios, leading insurer with its share, HHI, peril."""
    keys = [*CELL, "cultura"]
    agg = rows.groupBy(*keys).agg(
        F.first("ano_periodo").alias("ano_apolice"),
        F.count(F.lit(1)).alias("n_registros"),
        F.countDistinct("coord_chave").alias("n_localizacoes"),
        F.countDistinct("ano_apolice").alias("n_anos"),
        F.countDistinct("seguradora").alias("n_seguradoras"),
        *[zsum(F.col(c)).alias(c) for c in POINT_SUMS],
        F.coalesce(F.sum("tem_indenizacao"), F.lit(0)).cast("bigint").alias("n_registros_indenizados"),
    )
    per_insurer = rows.groupBy(*keys, "seguradora").agg(zsum(F.col("premio_liq_rs")).alias("_v"))
    leader = single_leader(per_insurer, keys, "seguradora", "_v", "seguradora_lider", "premio_lider_rs")
    share = insurer_layer.select(*keys, F.col("seguradora").alias("seguradora_lider"),
                                 F.col("market_share_seg_pct").alias("share_seguradora_lider_pct"))
    out = join_on(agg, leader, keys)
    out = join_on(out, share, [*keys, "seguradora_lider"])
    out = join_on(out, hhi_of_members(per_insurer, keys, "_v"), keys)
    out = join_on(out, peril_leader(rows, keys), keys)
    out = out.select(
        "*", *claim_ratios(burn=True, per_hectare=True),
        concentration_class(F.col("hhi_premio")).alias("classificacao_concentracao"),
    )
    return round_columns(out, [*POINT_SUMS, "freq_indenizacao_pct", "relacao_indenizacao_premio_pct",
                               "relacao_indenizacao_limite_pct", "premio_por_ha", "limite_por_ha",
                               "share_seguradora_lider_pct", "hhi_premio"])


def crop_layers(located: DataFrame, grids: DataFrame, canonical: bool,
                excluded_insurers: tuple[str, ...] | None = None,
                full_grid_columns: bool = True) -> tuple[DataFrame, DataFrame]:
    """(cell x crop, cell x crop x insurer) layers of one variant, with grid columns."""
    rows = crop_layer_rows(located, canonical, excluded_insurers=excluded_insurers)
    insurer = crop_insurer_layer(rows)
    crop = crop_layer(rows, insurer)
    grid_cols = GRID_COLUMNS if full_grid_columns else ("geometry",)
    crop_out = _with_grid(crop, grids).select(*CELL, "ano_apolice", "cultura", *grid_cols, *CROP_METRICS)
    insurer_out = _with_grid(insurer, grids).select(
        *CELL, "ano_apolice", "cultura", "seguradora", *grid_cols, *CROP_INSURER_METRICS)
    return crop_out, insurer_out


def _located(spark: SparkSession, folder: str, grade: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Located points and grid cells, of all grids or of one; every grid must be valid."""
    points, grids = _inputs(spark, folder)
    if grade:
        require_valid_grids(grids)
        grids = grids.where(F.col("grade") == grade)
    return points_in_cells(points, grids), grids


def cell_crop_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return crop_layers(*_located(spark, folder), canonical=False)[1]


def cell_crop(spark: SparkSession, folder: str) -> DataFrame:
    return crop_layers(*_located(spark, folder), canonical=False)[0]


def cell_crop_insurer_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return crop_layers(*_located(spark, folder), canonical=True, full_grid_columns=False)[1]


def cell_crop_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return crop_layers(*_located(spark, folder), canonical=True, full_grid_columns=False)[0]


def residual_cell_crop_insurer(spark: SparkSession, folder: str,
                               excluded=config.EXCLUDED_INSURERS) -> DataFrame:
    return crop_layers(*_located(spark, folder), canonical=True, excluded_insurers=excluded,
                       full_grid_columns=False)[1]


def residual_cell_crop(spark: SparkSession, folder: str, excluded=config.EXCLUDED_INSURERS) -> DataFrame:
    return crop_layers(*_located(spark, folder), canonical=True, excluded_insurers=excluded,
                       full_grid_columns=False)[0]


# Audits --------------------------------------------------------------------------------

def _grid_periods(grids: DataFrame) -> DataFrame:
    """Every (grade, periodo) pair: each grid with each period, built without a join."""
    periods = [str(y) for y in config.SPATIAL_YEARS] + [config.CUMULATIVE_PERIOD]
    return grids.select("grade").distinct().select(
        "grade", F.explode(F.array(*[F.lit(p) for p in periods])).alias("periodo"))


def _points_per_period(points: DataFrame) -> DataFrame:
    return period_rows(points).groupBy("periodo").agg(F.count(F.lit(1)).alias("_pontos"))


def grid_audit_of(points: DataFrame, located: DataFrame, grids: DataFrame) -> DataFrame:
    """Per grid and period: points, points inside the grid and occupied cells."""
    per_period = _points_per_period(points)
    per_grid = period_rows(located).groupBy("grade", "periodo").agg(
        F.count(F.lit(1)).alias("pontos_associados_grade"),
        F.countDistinct("grid_id").alias("celulas_com_registros"),
    )
    out = _grid_periods(grids).join(per_period, "periodo", "left").join(per_grid, ["grade", "periodo"], "left")
    out = out.select(
        "grade", "periodo",
        F.coalesce(F.col("_pontos"), F.lit(0)).alias("pontos_validos"),
        F.coalesce(F.col("pontos_associados_grade"), F.lit(0)).alias("pontos_associados_grade"),
        F.coalesce(F.col("celulas_com_registros"), F.lit(0)).alias("celulas_com_registros"),
    )
    return out.select(
        "grade", "periodo", "pontos_validos", "pontos_associados_grade",
        round_half_even(pct(F.col("pontos_associados_grade"), F.col("pontos_validos")), 2).alias("pct_pontos_associados"),
        "celulas_com_registros",
    )


def grid_audit(spark: SparkSession, folder: str) -> DataFrame:
    points, grids = _inputs(spark, folder)
    return grid_audit_of(points, points_in_cells(points, grids), grids)


def grid_crop_audit_of(points: DataFrame, located: DataFrame, grids: DataFrame, canonical: bool = True,
                       excluded_insurers: tuple[str, ...] | None = None) -> DataFrame:
    """Per grid and period: points, points left in the crop layers, and the layers' row counts."""
    rows = crop_layer_rows(located, canonical, excluded_insurers=excluded_insurers)
    kept = rows.groupBy("grade", "periodo").agg(F.count(F.lit(1)).alias("_kept"))
    crop_rows = rows.select(*CELL, "cultura").distinct().groupBy("grade", "periodo").agg(F.count(F.lit(1)).alias("_crop"))
    insurer_rows = rows.select(*CELL, "cultura", "seguradora").distinct().groupBy("grade", "periodo") \
        .agg(F.count(F.lit(1)).alias("_insurer"))
    out = (_grid_periods(grids).join(_points_per_period(points), "periodo", "left")
           .join(kept, ["grade", "periodo"], "left").join(crop_rows, ["grade", "periodo"], "left")
           .join(insurer_rows, ["grade", "periodo"], "left"))
    out = out.select(
        "grade", "periodo",
        F.coalesce(F.col("_pontos"), F.lit(0)).alias("pontos_georreferenciados"),
        F.coalesce(F.col("_kept"), F.lit(0)).alias("pontos_culturas_selecionadas_associados"),
        F.coalesce(F.col("_crop"), F.lit(0)).alias("hex_cultura_com_registro"),
        F.coalesce(F.col("_insurer"), F.lit(0)).alias("hex_cultura_seguradora_com_registro"),
    )
    return out.select(
        "grade", "periodo", "pontos_georreferenciados", "pontos_culturas_selecionadas_associados",
        round_half_even(pct(F.col("pontos_culturas_selecionadas_associados"), F.col("pontos_georreferenciados")), 2)
        .alias("pct_pontos_associados"),
        "hex_cultura_com_registro", "hex_cultura_seguradora_com_registro",
    )


def grid_crop_audit(spark: SparkSession, folder: str) -> DataFrame:
    points, grids = _inputs(spark, folder)
    return grid_crop_audit_of(points, points_in_cells(points, grids), grids)

