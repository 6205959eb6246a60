"""Report tables over the cumulative 10 km canonical crop layers.

The report re-sums the stored (rounded) layer rows by canonical crop, drops rows without
an insurer before computing shares, and derives its summary tables, rankings, pivot and
distributions from those two re-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import concentration_class
from lavoura.functions.formatting import money_br, whole_number_br
from lavoura.functions.numbers import pct, ratio
from lavoura.functions.text import canonical_crop
from lavoura.operators.competition import dense_rank_desc, single_leader, total_over
from lavoura.operators.locations import join_on
from lavoura.plans import grids
from lavoura.session import checkpointed, scratch_folder
from lavoura.sources.sinks import write_csv

INSURER_SUMS = ("premio_liq_rs", "limite_garantia_rs", "indenizacao_rs", "area_total_ha", "subvencao_rs")
INSURER_COUNTS = ("n_registros", "n_localizacoes", "n_registros_indenizados")
CELL_MEASURES = ("grade", "periodo", "grid_id", "premio_liq_rs", "limite_garantia_rs", "indenizacao_rs", "n_registros")
CROP_SUMS = ("n_registros", "n_localizacoes", "area_total_ha", "limite_garantia_rs", "premio_liq_rs",
             "subvencao_rs", "indenizacao_rs", "n_registros_indenizados")


def _report_slice(layer: DataFrame, grade: str, period: str) -> DataFrame:
    """The stored rows of one grid and period (materialised once), failing when there are none."""
    rows = checkpointed(layer.where((F.col("grade") == grade) & (F.col("periodo") == period)))
    if rows.isEmpty():
        raise ValueError(f"layer for grid {grade} and period {period} is missing or empty")
    return rows


def _cell_geometry(grid_cells: DataFrame, grade: str) -> DataFrame:
    """One geometry per cell id of the report grid."""
    return grid_cells.where(F.col("grade") == grade).groupBy(F.col("id").alias("grid_id")).agg(
        F.first("geometry").alias("geometry"))


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0))


def reaggregate_insurer_layer(insurer_layer: DataFrame, grid_cells: DataFrame,
                              grade: str = config.REPORT_GRADE, period: str = config.REPORT_PERIOD) -> DataFrame:
    rows = _report_slice(insurer_layer, grade, period)
    rows = rows.withColumn("cultura", canonical_crop(F.col("cultura"))).where(F.col("seguradora").isNotNull())
    keys = ["grid_id", "cultura", "seguradora"]
    market = ["grid_id", "cultura"]
    agg = rows.groupBy(*keys).agg(
        *[_zero_sum(c).cast("double").alias(c) for c in INSURER_SUMS],
        *[_zero_sum(c).cast("bigint").alias(c) for c in INSURER_COUNTS],
    )
    total = total_over("premio_liq_rs", market)
    out = agg.select(
        "*",
        total.alias("premio_total_cultura_hex"),
        pct(F.col("premio_liq_rs"), total).alias("market_share_seg_pct"),
        dense_rank_desc("premio_liq_rs", market).cast("bigint").alias("ranking_premio_seg"),
    ).withColumn("eh_seguradora_lider", (F.col("ranking_premio_seg") == 1).cast("tinyint"))
    return out.join(_cell_geometry(grid_cells, grade), "grid_id", "left")


def reaggregate_crop_layer(crop_layer: DataFrame, reaggregated_insurers: DataFrame, grid_cells: DataFrame,
                           grade: str = config.REPORT_GRADE, period: str = config.REPORT_PERIOD) -> DataFrame:
    rows = _report_slice(crop_layer, grade, period).withColumn("cultura", canonical_crop(F.col("cultura")))
    keys = ["grid_id", "cultura"]
    agg = rows.groupBy(*keys).agg(
        *[(_zero_sum(c).cast("bigint") if c.startswith("n_") else _zero_sum(c).cast("double")).alias(c)
          for c in CROP_SUMS],
    )
    ins = reaggregated_insurers
    leader = single_leader(ins, keys, "seguradora", "premio_liq_rs", "seguradora_lider")
    share = ins.select(*keys, F.col("seguradora").alias("seguradora_lider"),
                       F.col("market_share_seg_pct").alias("share_seguradora_lider_pct"))
    s = F.coalesce(F.col("market_share_seg_pct"), F.lit(0.0)) / 100.0
    hhi = ins.groupBy(*keys).agg((F.sum(s * s) * 10000.0).alias("hhi_premio"),
                                 F.count(F.lit(1)).alias("n_seguradoras"))
    out = join_on(agg, leader, keys)
    out = join_on(out, share, [*keys, "seguradora_lider"])
    out = join_on(out, hhi, keys)
    out = out.select(
        "*",
        concentration_class(F.col("hhi_premio")).alias("classificacao_concentracao"),
        pct(F.col("n_registros_indenizados"), F.col("n_registros")).alias("freq_indenizacao_pct"),
        pct(F.col("indenizacao_rs"), F.col("premio_liq_rs")).alias("relacao_indenizacao_premio_pct"),
        pct(F.col("indenizacao_rs"), F.col("limite_garantia_rs")).alias("relacao_indenizacao_limite_pct"),
        ratio(F.col("premio_liq_rs"), F.col("area_total_ha")).alias("premio_por_ha"),
        ratio(F.col("limite_garantia_rs"), F.col("area_total_ha")).alias("limite_por_ha"),
    ).join(_cell_geometry(grid_cells, grade), "grid_id", "left")
    return out.select(
        "grid_id", "cultura", "geometry", *CROP_SUMS, "seguradora_lider", "share_seguradora_lider_pct",
        "hhi_premio", "classificacao_concentracao", "n_seguradoras", "freq_indenizacao_pct",
        "relacao_indenizacao_premio_pct", "relacao_indenizacao_limite_pct", "premio_por_ha", "limite_por_ha",
    )


INSURER_REPORT_COLUMNS = (
    "grid_id", "cultura", "seguradora", *INSURER_SUMS, *INSURER_COUNTS, "premio_total_cultura_hex",
    "market_share_seg_pct", "ranking_premio_seg", "eh_seguradora_lider", "geometry",
)


class ReportInputs:
    """The canonical cumulative layers of the report grid and their re-aggregations."""

    def __init__(self, spark: SparkSession, folder: str):
        located, grid_cells = grids._located(spark, folder, config.REPORT_GRADE)
        self.located, self.grid_cells = located, grid_cells
        crop, insurer = grids.crop_layers(located, grid_cells, canonical=True, full_grid_columns=False)
        self.cell_summary = grids.cell_summary_of(located, grid_cells)
        self.insurers = reaggregate_insurer_layer(insurer, grid_cells).select(*INSURER_REPORT_COLUMNS)
        self.crops = reaggregate_crop_layer(crop, self.insurers, grid_cells)

    def residual_crops(self, excluded=config.EXCLUDED_INSURERS) -> DataFrame:
        """The canonical crop layer without the dominant insurers."""
        return grids.crop_layers(self.located, self.grid_cells, canonical=True, excluded_insurers=excluded,
                                 full_grid_columns=False)[0]

    @staticmethod
    def report_slice(layer: DataFrame) -> DataFrame:
        """A layer's rows of the report's grid and period."""
        return layer.where((F.col("grade") == config.REPORT_GRADE) & (F.col("periodo") == config.REPORT_PERIOD))


def reaggregate_cell_crop_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return ReportInputs(spark, folder).insurers


def reaggregate_cell_crop(spark: SparkSession, folder: str) -> DataFrame:
    return ReportInputs(spark, folder).crops


def report_crop_summary_of(crops: DataFrame, highlighted=config.REPORT_CROPS) -> DataFrame:
    rows = crops.where(F.col("cultura").isin(*highlighted))
    return rows.groupBy("cultura").agg(
        F.sum("premio_liq_rs").alias("premio_liq_rs"),
        F.sum("limite_garantia_rs").alias("limite_garantia_rs"),
        F.sum("area_total_ha").alias("area_total_ha"),
        F.sum("indenizacao_rs").alias("indenizacao_rs"),
        F.countDistinct("grid_id").alias("hexagonos"),
        F.sum("n_seguradoras").cast("bigint").alias("seguradoras"),
    ).orderBy(F.col("premio_liq_rs").desc())


def report_crop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report_crop_summary_of(ReportInputs(spark, folder).crops)


def report_insurer_ranking_of(insurers: DataFrame, highlighted=config.REPORT_CROPS) -> DataFrame:
    rows = insurers.where(F.col("cultura").isin(*highlighted))
    return rows.groupBy("seguradora").agg(
        F.sum("premio_liq_rs").alias("premio_liq_rs"),
        F.sum("limite_garantia_rs").alias("limite_garantia_rs"),
        F.sum("indenizacao_rs").alias("indenizacao_rs"),
        F.countDistinct("cultura").alias("culturas"),
        F.countDistinct("grid_id").alias("hexagonos"),
    ).orderBy(F.col("premio_liq_rs").desc())


def report_insurer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return report_insurer_ranking_of(ReportInputs(spark, folder).insurers)


def headline_metrics_of(cell_summary: DataFrame, crops: DataFrame, insurers: DataFrame,
                        grade: str = config.REPORT_GRADE, period: str = config.REPORT_PERIOD) -> DataFrame:
    """One-row summary; the three sources are stacked and aggregated once (no join)."""
    cells = cell_summary.where((F.col("grade") == grade) & (F.col("periodo") == period)).select(
        F.lit("cell").alias("_kind"), "grid_id", "premio_liq_rs", "limite_garantia_rs", "indenizacao_rs",
        "n_registros", F.lit(None).cast("string").alias("_label"))
    crop_labels = crops.select(F.lit("crop").alias("_kind"), F.lit(None).cast("string").alias("grid_id"),
                               *[F.lit(None).cast("double").alias(c) for c in ("premio_liq_rs", "limite_garantia_rs", "indenizacao_rs")],
                               F.lit(None).cast("bigint").alias("n_registros"), F.col("cultura").alias("_label"))
    insurer_labels = insurers.select(F.lit("insurer").alias("_kind"), F.lit(None).cast("string").alias("grid_id"),
                                     *[F.lit(None).cast("double").alias(c) for c in ("premio_liq_rs", "limite_garantia_rs", "indenizacao_rs")],
                                     F.lit(None).cast("bigint").alias("n_registros"), F.col("seguradora").alias("_label"))
    stacked = cells.unionByName(crop_labels).unionByName(insurer_labels)
    kind = F.col("_kind")
    return stacked.agg(
        F.coalesce(F.sum(F.when(kind == "cell", F.col("premio_liq_rs"))), F.lit(0.0)).alias("premio_total"),
        F.coalesce(F.sum(F.when(kind == "cell", F.col("limite_garantia_rs"))), F.lit(0.0)).alias("limite_total"),
        F.coalesce(F.sum(F.when(kind == "cell", F.col("indenizacao_rs"))), F.lit(0.0)).alias("indenizacao_total"),
        F.countDistinct(F.when(kind == "cell", F.col("grid_id"))).alias("n_hexagonos"),
        F.coalesce(F.sum(F.when(kind == "cell", F.col("n_registros"))), F.lit(0)).cast("bigint").alias("n_registros"),
        F.countDistinct(F.when(kind == "crop", F.col("_label"))).alias("n_culturas"),
        F.countDistinct(F.when(kind == "insurer", F.col("_label"))).alias("n_seguradoras"),
    )


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    r = ReportInputs(spark, folder)
    return headline_metrics_of(r.cell_summary, r.crops, r.insurers)


def top_cells_of(cell_summary: DataFrame, n: int = 10, grade: str = config.REPORT_GRADE,
                 period: str = config.REPORT_PERIOD) -> DataFrame:
    """The n cells with the largest cumulative premium (a top-k report)."""
    rows = cell_summary.where((F.col("grade") == grade) & (F.col("periodo") == period))
    return rows.select("grid_id", "premio_liq_rs", "limite_garantia_rs", "indenizacao_rs", "n_registros") \
        .orderBy(F.col("premio_liq_rs").desc_nulls_last(), F.col("grid_id").asc()).limit(n)


def top_cells(spark: SparkSession, folder: str) -> DataFrame:
    return top_cells_of(grids.cell_summary_of(*grids._located(spark, folder)))


def crop_insurer_pivot_of(insurers: DataFrame, highlighted=config.REPORT_CROPS, max_crops: int = 6,
                          max_insurers: int = 6) -> DataFrame:
    """Premium per highlighted crop and insurer group: the largest insurers by name, the rest pooled.

    Crop and insurer totals are small aggregates; the kept names (at most `max_crops` and
    `max_insurers`, a fixed bound) are collected to build the zero-filled pivot.
    """
    rows = insurers.where(F.col("cultura").isin(*highlighted)).select(
        "cultura", "seguradora", F.coalesce(F.col("premio_liq_rs"), F.lit(0.0)).alias("premio"))
    crop_totals = rows.groupBy("cultura").agg(F.sum("premio").alias("total")) \
        .orderBy(F.col("total").desc(), F.col("cultura").asc()).limit(max_crops).collect()
    kept_crops = [r["cultura"] for r in crop_totals]
    kept = rows.where(F.col("cultura").isin(*kept_crops)) if kept_crops else rows.limit(0)
    top = kept.groupBy("seguradora").agg(F.sum("premio").alias("total")) \
        .orderBy(F.col("total").desc(), F.col("seguradora").asc()).limit(max_insurers + 1).collect()
    named = [r["seguradora"] for r in top[:max_insurers]]
    groups = named + ([config.OTHER_INSURERS] if len(top) > max_insurers else [])
    grouped = kept.withColumn(
        "grupo", F.when(F.col("seguradora").isin(*named), F.col("seguradora")).otherwise(F.lit(config.OTHER_INSURERS)))
    sums = grouped.groupBy("cultura", "grupo").agg(F.sum("premio").alias("premio_liq_rs"))
    # Every (kept crop, insurer group) pair: the bounded group list spread over each crop.
    crops = rows.select("cultura").distinct().where(F.col("cultura").isin(*kept_crops)) if kept_crops else rows.limit(0)
    pairs = crops.select("cultura", F.explode(F.array(*[F.lit(g) for g in groups] or [F.lit(None).cast("string")])).alias("grupo"))
    ordem = None
    for pos, crop in enumerate(kept_crops, start=1):
        ordem = (F.when if ordem is None else ordem.when)(F.col("cultura") == crop, F.lit(pos))
    out = pairs.join(sums, ["cultura", "grupo"], "left").select(
        "cultura", F.col("grupo").alias("seguradora"),
        F.coalesce(F.col("premio_liq_rs"), F.lit(0.0)).alias("premio_liq_rs"),
        (ordem if ordem is not None else F.lit(None)).cast("int").alias("ordem_cultura"),
    )
    return out.where(F.col("seguradora").isNotNull()).orderBy("ordem_cultura", "seguradora")


def crop_insurer_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return crop_insurer_pivot_of(ReportInputs(spark, folder).insurers)


def concentration_distribution_of(crops: DataFrame, crop: str = config.COMPETITION_CROP) -> DataFrame:
    """Cells of the competition crop per concentration class, three rows in fixed order."""
    rows = crops.where(F.col("cultura") == crop)
    counts = rows.agg(*[F.count(F.when(F.col("classificacao_concentracao") == c, F.lit(1))).alias(f"c{i}")
                        for i, c in enumerate(config.CONCENTRATION_CLASSES)])
    stacked = ", ".join(f"{i + 1}, '{c}', c{i}" for i, c in enumerate(config.CONCENTRATION_CLASSES))
    out = counts.selectExpr(f"stack({len(config.CONCENTRATION_CLASSES)}, {stacked}) as (ordem, classe, quantidade)")
    return out.select(F.col("ordem").cast("int"), "classe", F.col("quantidade").cast("bigint")).orderBy("ordem")


def concentration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return concentration_distribution_of(ReportInputs(spark, folder).crops)


def formatted_crop_summary_of(summary: DataFrame) -> DataFrame:
    return summary.select(
        "cultura",
        money_br(F.col("premio_liq_rs")).alias("premio"),
        money_br(F.col("limite_garantia_rs")).alias("limite"),
        whole_number_br(F.col("area_total_ha")).alias("area"),
        money_br(F.col("indenizacao_rs")).alias("indenizacao"),
        whole_number_br(F.col("hexagonos")).alias("hexagonos"),
        whole_number_br(F.col("seguradoras")).alias("seguradoras"),
    )


def formatted_crop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return formatted_crop_summary_of(report_crop_summary_of(ReportInputs(spark, folder).crops))


INDICATORS = {
    "premio_total": ("Prêmio líquido na grade", money_br), "limite_total": ("Limite de garantia na grade", money_br),
    "indenizacao_total": ("Indenização registrada", money_br), "n_hexagonos": ("Hexágonos com registros", whole_number_br),
    "n_registros": ("Registros agregados", whole_number_br), "n_seguradoras": ("Seguradoras identificadas", whole_number_br),
}
CROP_TABLE = {
    "cultura": ("Cultura", None), "premio_liq_rs": ("Prêmio líquido", money_br), "limite_garantia_rs": ("Limite de garantia", money_br),
    "area_total_ha": ("Área (ha)", whole_number_br), "indenizacao_rs": ("Indenização", money_br),
    "hexagonos": ("Hexágonos", whole_number_br), "seguradoras": ("Soma de seguradoras", whole_number_br),
}
INSURER_TABLE = {
    "seguradora": ("Seguradora", None), "premio_liq_rs": ("Prêmio líquido", money_br), "limite_garantia_rs": ("Limite de garantia", money_br),
    "indenizacao_rs": ("Indenização", money_br), "culturas": ("Culturas", whole_number_br), "hexagonos": ("Hexágonos", whole_number_br),
}


def table_cells(name: str, rows: DataFrame, columns: dict, order: list[F.Column]) -> DataFrame:
    """A short table as numbered cells (tabela, linha, coluna, titulo, texto).

    columns gives each column's heading and its display format (None: the text as it is, '-' for null).
    """
    text = lambda column, form: form(F.col(column)) if form else F.coalesce(F.col(column), F.lit("-"))
    cells = F.array(*[F.struct(F.lit(title).alias("titulo"), text(column, form).alias("texto")) for column, (title, form) in columns.items()])
    line = F.row_number().over(Window.orderBy(*order))
    return rows.withColumn("linha", line).select(F.lit(name).alias("tabela"), "linha", F.posexplode(cells).alias("coluna", "celula")) \
        .select("tabela", "linha", (F.col("coluna") + 1).alias("coluna"), "celula.*")


def report_table_cells(headline: DataFrame, crop_summary: DataFrame, insurer_ranking: DataFrame, insurers: int = 10) -> DataFrame:
    """The written report's indicator panel, crop table and table of the leading insurers as display text.

    Rows go by premium, equal premiums by name.
    """
    by = lambda name: [F.col("premio_liq_rs").desc_nulls_last(), F.col(name).asc()]
    leading = insurer_ranking.orderBy(*by("seguradora")).limit(insurers)
    return table_cells("indicadores", headline, INDICATORS, [F.lit(1)]) \
        .unionByName(table_cells("culturas", crop_summary, CROP_TABLE, by("cultura"))) \
        .unionByName(table_cells("seguradoras", leading, INSURER_TABLE, by("seguradora")))


def report_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the report's data tables as CSV in `out` (a new scratch folder if unset); return its tables' cells."""
    out = out or scratch_folder(spark, "report-tables")
    inputs = ReportInputs(spark, folder)
    inputs.insurers, inputs.crops = checkpointed(inputs.insurers), checkpointed(inputs.crops)
    cells = checkpointed(inputs.report_slice(inputs.cell_summary).select(*CELL_MEASURES))
    crop_summary = checkpointed(report_crop_summary_of(inputs.crops))
    ranking = checkpointed(report_insurer_ranking_of(inputs.insurers))
    by_premium = lambda table, name: table.orderBy(F.col("premio_liq_rs").desc_nulls_last(), name)
    write_csv(by_premium(crop_summary, "cultura"), f"{out}/report_crop_summary", bom=True)
    write_csv(by_premium(ranking, "seguradora"), f"{out}/report_insurer_ranking", bom=True)
    write_csv(top_cells_of(cells), f"{out}/top_cells", bom=True)
    return report_table_cells(headline_metrics_of(cells, inputs.crops, inputs.insurers), crop_summary, ranking)
