"""Map classes and legends for the grid layers and the report maps.

Quantile class breaks are computed per layer with Spark's exact percentile aggregate
(linear interpolation at position (n - 1) q), or its approximate counterpart for very
large layers; repeated breaks are removed and each class spans two consecutive breaks,
the upper one included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura import config
from lavoura.plans import grids
from lavoura.plans.report import ReportInputs
from lavoura.session import checkpointed

LEGEND_FIELDS = ("cultura_lider", "seguradora_lider", "evento_lider", "classificacao_concentracao")


def _breaks_to_classes(grouped: DataFrame, keys: list[str], breaks: Column) -> DataFrame:
    """Distinct breaks (or the widened degenerate pair) exploded into classes 1..k."""
    with_b = grouped.select(*keys, F.array_distinct(breaks).alias("_b"), "_max", "_min")
    widen = F.when(F.col("_max") == 0, F.lit(1.0)).otherwise(F.abs(F.col("_max")) * 0.01)
    fixed = F.when(F.size("_b") >= 2, F.col("_b")).otherwise(F.array(F.col("_min"), F.col("_max") + widen))
    exploded = with_b.select(*keys, fixed.alias("_b")).select(
        *keys, "_b", F.posexplode(F.slice(F.col("_b"), 2, 1 << 20)).alias("_i", "limite_superior"))
    return exploded.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("classe"),
        F.element_at(F.col("_b"), (F.col("_i") + 1).cast("int")).alias("limite_inferior"),
        "limite_superior",
    )


def quantile_classes_of(values: DataFrame, keys: list[str], value: str, classes: int = 5,
                        exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Class breaks of `value` per group of `keys` over its finite non-null values."""
    v = F.col(value)
    rows = values.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    qs = [i / classes for i in range(classes + 1)]
    if exact:
        quant = F.percentile(v, F.array(*[F.lit(q) for q in qs]))
    else:
        inner = F.percentile_approx(v, qs[1:-1], accuracy)
        quant = F.concat(F.array(F.min(v)), inner, F.array(F.max(v)))
    grouped = rows.groupBy(*keys).agg(quant.alias("_q"), F.max(v).alias("_max"), F.min(v).alias("_min"))
    return _breaks_to_classes(grouped, keys, F.col("_q"))


def with_class(values: DataFrame, keys: list[str], value: str, classes: DataFrame, out: str = "classe") -> DataFrame:
    """Attach to each value the first class whose upper break it does not exceed.

    The first class includes its lower break; values above the last break (or not finite)
    get no class. The breaks of a layer (a handful) are gathered per layer and joined.
    """
    bounds = classes.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("classe", "limite_superior"))).alias("_bounds"))
    joined = values.join(bounds, keys, "left")
    v = F.col(value)
    uppers = F.transform(F.col("_bounds"), lambda b: b["limite_superior"])
    position = F.size(F.filter(uppers, lambda u: v > u)) + 1
    finite = v.isNotNull() & ~F.isnan(v)
    return joined.withColumn(out, F.when(finite & (position <= F.size(uppers)), position.cast("int"))).drop("_bounds")


def quantile_classes(spark: SparkSession, folder: str) -> DataFrame:
    located, grid_cells = grids._located(spark, folder)
    layer = grids.cell_summary_of(located, grid_cells)
    return quantile_classes_of(layer, ["grade", "periodo"], "premio_liq_rs")


def approx_quantile_classes(spark: SparkSession, folder: str) -> DataFrame:
    located, grid_cells = grids._located(spark, folder)
    layer = grids.cell_summary_of(located, grid_cells)
    return quantile_classes_of(layer, ["grade", "periodo"], "premio_liq_rs", exact=False)


def category_domain_of(layer: DataFrame, fields=LEGEND_FIELDS, max_categories: int = 35) -> DataFrame:
    """Sorted distinct legend values per layer and field; none when there are too many."""
    stacked = ", ".join(f"'{f}', {f}" for f in fields)
    long = layer.selectExpr("grade", "periodo", f"stack({len(fields)}, {stacked}) as (campo, valor)")
    clean = long.where(F.col("valor").isNotNull() & ~F.trim(F.col("valor")).isin("", "NULL", "<NULL>"))
    values = clean.select("grade", "periodo", "campo", "valor").distinct()
    group = Window.partitionBy("grade", "periodo", "campo")
    counted = values.withColumn("_n", F.count(F.lit(1)).over(group))
    kept = counted.where(F.col("_n") <= max_categories)
    return kept.select(
        "grade", "periodo", "campo", "valor",
        F.row_number().over(group.orderBy("valor")).cast("int").alias("ordem"),
    )


def category_domain(spark: SparkSession, folder: str) -> DataFrame:
    located, grid_cells = grids._located(spark, folder)
    return category_domain_of(grids.cell_summary_of(located, grid_cells))


def with_pooled_categories(rows: DataFrame, keys: list[str], field: str, max_categories: int = 11,
                           out: str = "categoria_mapa") -> DataFrame:
    """Attach map labels: of every group's labels the m - 1 most frequent are kept, the others pooled as OUTROS.

    A null label counts as SEM INFORMACAO; equally frequent labels go by name.
    """
    label = F.coalesce(F.col(field), F.lit(config.NO_INFORMATION))
    counts = rows.groupBy(*keys, label.alias(out)).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(out).asc()))
    kept = counts.withColumn("_kept", rank < max_categories).drop("_n")
    return rows.withColumn(out, label).join(kept, [*keys, out]).withColumn(
        out, F.when(F.col("_kept"), F.col(out)).otherwise(F.lit(config.OTHERS))).drop("_kept")


def lump_rare_categories_of(crops: DataFrame, crop: str = config.COMPETITION_CROP,
                            field: str = "seguradora_lider", max_categories: int = 11) -> DataFrame:
    """Map labels of one crop's cells."""
    rows = crops.where(F.col("cultura") == crop).select("cultura", "grid_id", field)
    return with_pooled_categories(rows, ["cultura"], field, max_categories).select("grid_id", field, "categoria_mapa")


def lump_rare_categories(spark: SparkSession, folder: str) -> DataFrame:
    return lump_rare_categories_of(ReportInputs(spark, folder).crops)


def report_map_classes_of(crops: DataFrame, highlighted=config.REPORT_CROPS,
                          competition_crop: str = config.COMPETITION_CROP, classes: int = 6) -> DataFrame:
    """Six-class breaks of premium per highlighted crop, and of HHI for the competition crop."""
    premium = crops.where(F.col("cultura").isin(*highlighted)).select(
        F.lit("premio_liq_rs").alias("campo"), "cultura", F.col("premio_liq_rs").alias("_v"))
    hhi = crops.where(F.col("cultura") == competition_crop).select(
        F.lit("hhi_premio").alias("campo"), "cultura", F.col("hhi_premio").alias("_v"))
    maps = premium.unionByName(hhi)
    return quantile_classes_of(maps, ["campo", "cultura"], "_v", classes=classes)


def report_map_classes(spark: SparkSession, folder: str) -> DataFrame:
    return report_map_classes_of(ReportInputs(spark, folder).crops)


def report_map_layers_of(cell_summary: DataFrame, crops: DataFrame, residual_crops: DataFrame,
                         highlighted=config.REPORT_CROPS, competition_crop: str = config.COMPETITION_CROP,
                         classes: int = 6, max_categories: int = 11) -> DataFrame:
    """Every hexagon of every report map with its colour class or its category.

    cell_summary and residual_crops hold the report's grid and period only. Graded maps show
    total premium and limit, each highlighted crop's premium and the competition crop's
    concentration; a value's class is the first whose upper break it doesn't exceed. Category
    maps show who leads the competition crop, with all insurers and without the dominant ones.
    Breaks and category counts belong to one map each; all maps are classified in one pass.
    """
    def graded(rows: DataFrame, maps: F.Column, value: str) -> DataFrame:
        return rows.select(maps.alias("mapa"), "grid_id", F.col(value).cast("double").alias("valor"), "geometry")

    def leaders(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("cultura") == competition_crop).select(
            F.lit(name).alias("mapa"), "grid_id", "seguradora_lider", "geometry")

    values = (
        graded(cell_summary, F.lit("premio_total"), "premio_liq_rs")
        .unionByName(graded(cell_summary, F.lit("limite_total"), "limite_garantia_rs"))
        .unionByName(graded(crops.where(F.col("cultura").isin(*highlighted)), F.concat(F.lit("premio_"), "cultura"), "premio_liq_rs"))
        .unionByName(graded(crops.where(F.col("cultura") == competition_crop), F.lit(f"hhi_{competition_crop}"), "hhi_premio"))
    )
    finite = checkpointed(values.where(F.abs("valor") < float("inf")))
    breaks = quantile_classes_of(finite, ["mapa"], "valor", classes=classes)
    categories = leaders(crops, f"lider_{competition_crop}").unionByName(
        leaders(residual_crops, f"lider_{competition_crop}_sem_dominantes"))
    columns = ["mapa", "grid_id", "valor", "classe", "categoria", "geometry"]
    return with_class(finite, ["mapa"], "valor", breaks).withColumn("categoria", F.lit(None).cast("string")).select(*columns) \
        .unionByName(with_pooled_categories(categories, ["mapa"], "seguradora_lider", max_categories, "categoria")
                     .select("mapa", "grid_id", F.lit(None).cast("double").alias("valor"), F.lit(None).cast("int").alias("classe"),
                             "categoria", "geometry"))


def report_map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """The colour classes and categories of all hexagons on the report's maps."""
    inputs = ReportInputs(spark, folder)
    return report_map_layers_of(inputs.report_slice(inputs.cell_summary), inputs.crops, inputs.report_slice(inputs.residual_crops()))
