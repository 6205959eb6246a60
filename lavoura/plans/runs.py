"""Production runs: each computes its shared intermediate once and writes every table.

The per-table functions elsewhere are self-contained (each derives what it needs from the
landed tables). These runs are what a scheduled pipeline calls: the base is written once
and the market tables read it; the accepted points and their cell assignment are written
once and every layer, period, crop set and scenario is derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.wkb import point_wkb
from lavoura.operators.locations import period_rows, place_summary
from lavoura.plans import audits, base, grids, markets, national, points, postal, profiling, territorial
from lavoura.plans.report import reaggregate_crop_layer, reaggregate_insurer_layer
from lavoura.session import checkpointed, scratch_folder
from lavoura.sources.landed import file_dialects
from lavoura.sources.sinks import write_csv, write_layers, write_parquet
from lavoura.sources.store import publish, read_published
from lavoura.sources.tables import policy_rows, read_table


def run_policy_base(spark: SparkSession, folder: str, out: str) -> None:
    """Write the base (partitioned by year) and its whole-base audit tables."""
    base.write_policy_base(base.policy_base(spark, folder), f"{out}/base")
    written = base.read_policy_base(spark, f"{out}/base")
    write_csv(audits.year_state_summary_of(written), f"{out}/year_state_summary", bom=True)
    write_csv(audits.file_quality_of(written), f"{out}/file_quality", bom=True)


# The market tables: (name, function of the base, format, byte-order mark).
MARKET_TABLES = (
    ("annual_coverage", audits.annual_coverage_of, "csv", True),
    ("id_uniqueness", audits.id_uniqueness_of, "csv", True),
    ("id_multiplicity", audits.id_multiplicity_of, "csv", True),
    ("negative_premiums", audits.negative_premiums_of, "csv", False),
    ("top_limits", audits.top_limits_of, "csv", False),
    ("rate_profile", audits.rate_profile_of, "csv", True),
    ("market_by_insurer", markets.market_by_insurer_of, "parquet", False),
    ("market_by_crop", markets.market_by_crop_of, "parquet", False),
    ("market_share", markets.market_share_of, "parquet", False),
    ("market_leaders", markets.market_leaders_of, "parquet", False),
    ("national_crop_summary", markets.national_crop_summary_of, "csv", False),
    ("crop_ranking", national.crop_ranking_of, "csv", False),
    ("year_crop_overview", national.year_crop_overview_of, "csv", False),
    ("national_share", national.national_share_of, "csv", False),
    ("insurer_ranking", national.insurer_ranking_of, "csv", False),
    ("state_crop_overview", national.state_crop_overview_of, "csv", False),
    ("municipality_year", territorial.municipality_year_of, "parquet", False),
    ("municipality_leading_insurer", territorial.municipality_leading_insurer_of, "parquet", False),
    ("municipality_leading_crop", territorial.municipality_leading_crop_of, "parquet", False),
    ("territorial_overview", territorial.territorial_overview_of, "parquet", False),
    ("municipality_ranking", territorial.municipality_ranking_of, "csv", False),
    ("municipality_crop_ranking", territorial.municipality_crop_ranking_of, "csv", False),
)


def run_market_tables(spark: SparkSession, base_path: str, out: str) -> DataFrame:
    """Write every audit, national and territorial table from a written base.

    Returns the manifest: format, rows and total premium of each table, as read back.
    The list of negative premiums grows with the base, so it may take several files.
    """
    b, manifest = base.read_policy_base(spark, base_path), None
    for name, table_of, form, bom in MARKET_TABLES:
        table, path = table_of(b), f"{out}/{name}"
        if form == "csv":
            write_csv(table, path, bom=bom, single_file=name != "negative_premiums")
            written = spark.read.schema(table.schema).option("header", True).option("escape", '"').csv(path)
        else:
            write_parquet(table, path)
            written = spark.read.schema(table.schema).parquet(path)
        premium = F.lit(None).cast("double")
        if "premio_liquido_total" in table.columns:
            premium = F.coalesce(F.sum("premio_liquido_total"), F.lit(0.0))
        line = written.agg(F.count(F.lit(1)).alias("linhas"), premium.alias("premio_liquido_total")).select(
            F.lit(name).alias("tabela"), F.lit(form).alias("formato"), "linhas", "premio_liquido_total")
        manifest = line if manifest is None else manifest.unionByName(line)
    return manifest


def publish_market_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the base and all market tables in `out` (a new scratch folder if unset); their manifest."""
    out = out or scratch_folder(spark, "market-tables")
    base.write_policy_base(base.policy_base(spark, folder), f"{out}/base")
    return run_market_tables(spark, f"{out}/base", out)


def landed_schema_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the profiles of the landed files as CSV and report their columns against those expected."""
    out = out or scratch_folder(spark, "landed-profiles")
    files, rows = read_table(spark, folder, "landed_files"), read_table(spark, folder, "policy_rows")
    dialects = checkpointed(file_dialects(files))
    inventory = profiling.column_inventory_of(dialects)
    write_csv(profiling.file_inventory_of(dialects, rows), f"{out}/file_inventory", bom=True)
    write_csv(inventory, f"{out}/column_inventory", bom=True)
    write_csv(profiling.column_profile_of(inventory, rows), f"{out}/column_profile", bom=True)
    write_csv(profiling.file_samples_of(rows), f"{out}/file_samples", bom=True, single_file=False)
    return profiling.landed_schema_report_of(inventory, files, rows)


def run_geolocation(spark: SparkSession, folder: str, out: str) -> None:
    """Write accepted points (partitioned by year), rejected samples and the funnel."""
    raw, mesh = policy_rows(spark, folder), read_table(spark, folder, "municipality_mesh")
    checked = checkpointed(points.checked_points(raw, mesh))
    accepted = points.accepted_of(checked)
    points.write_points(accepted.withColumn("geometry", point_wkb(F.col("longitude"), F.col("latitude"))), f"{out}/points")
    write_csv(points.rejected_samples_of(checked), f"{out}/rejected_samples", bom=True)
    write_csv(points.point_funnel_of(raw, accepted), f"{out}/point_funnel", bom=True)


def publish_point_layers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write accepted points and their locations as map layers, one per period, in `out`
    (a new scratch folder if unset); records, premium and extent of each layer, as read back.
    """
    out = out or scratch_folder(spark, "point-layers")
    raw, mesh = policy_rows(spark, folder), read_table(spark, folder, "municipality_mesh")
    checked = checkpointed(points.checked_points(raw, mesh))
    accepted = points.accepted_of(checked)
    geometry = point_wkb(F.col("longitude"), F.col("latitude"))
    places = place_summary(period_rows(accepted))
    described = None
    for kind, layer, records in (
        ("pt", accepted.withColumn("camada", F.concat(F.lit("pt_"), F.col("ano_apolice"))), F.count(F.lit(1))),
        ("loc", places.withColumn("camada", F.concat(F.lit("loc_"), F.lower("periodo"))), F.sum("n_registros")),
    ):
        layer, path = layer.withColumn("geometry", geometry), f"{out}/{kind}"
        write_parquet(layer, path, partition_by=["camada"])
        rows = spark.read.schema(layer.schema).parquet(path).groupBy("camada").agg(
            F.count(F.lit(1)).alias("feicoes"), records.alias("n_registros"),
            F.coalesce(F.sum("premio_liq_rs"), F.lit(0.0)).alias("premio_liq_rs"),
            *[of(axis).alias(f"{axis}_{end}") for end, of in (("min", F.min), ("max", F.max)) for axis in ("longitude", "latitude")],
        )
        described = rows if described is None else described.unionByName(rows)
    write_csv(points.rejected_samples_of(checked), f"{out}/rejected_samples", bom=True)
    write_csv(points.point_funnel_of(raw, accepted), f"{out}/point_funnel", bom=True)
    return described


def write_grid_layers(pts: DataFrame, grid_cells: DataFrame, out: str, excluded=config.EXCLUDED_INSURERS) -> DataFrame:
    """Every grid layer from one cell assignment, partitioned by grid and period, with the audits.

    Returns rows, cells, records and premium per stored layer, grid and period, as read back.
    """
    located = grids.write_cell_assignment(grids.points_in_cells(pts, grid_cells), f"{out}/assignment")
    crop, insurer = grids.crop_layers(located, grid_cells, canonical=True)
    rest_crop, rest_insurer = grids.crop_layers(located, grid_cells, canonical=True, excluded_insurers=excluded)
    described = None
    for name, folder, layer in (
        ("total", "cell_summary", grids.cell_summary_of(located, grid_cells)),
        ("cult", "cell_crop", crop), ("cultseg", "cell_crop_insurer", insurer),
        ("cult_sem_dom", "residual_cell_crop", rest_crop), ("cultseg_sem_dom", "residual_cell_crop_insurer", rest_insurer),
    ):
        write_layers(layer, f"{out}/{folder}")
        rows = located.sparkSession.read.schema(layer.schema).parquet(f"{out}/{folder}").groupBy("grade", "periodo").agg(
            F.count(F.lit(1)).alias("linhas"), F.countDistinct("grid_id").alias("celulas"),
            F.sum("n_registros").alias("n_registros"), F.sum("premio_liq_rs").alias("premio_liq_rs"),
        ).select(F.lit(name).alias("camada"), "*")
        described = rows if described is None else described.unionByName(rows)
    write_csv(grids.grid_audit_of(pts, located, grid_cells), f"{out}/grid_audit", bom=True)
    write_csv(grids.grid_crop_audit_of(pts, located, grid_cells), f"{out}/grid_crop_audit", bom=True)
    write_csv(grids.grid_crop_audit_of(pts, located, grid_cells, excluded_insurers=excluded),
              f"{out}/residual_grid_crop_audit", bom=True)
    return described


def publish_grid_layers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All grid layers of the landed rows in `out` (a new scratch folder if unset), and what is stored."""
    return write_grid_layers(*grids._inputs(spark, folder, points.POINT_COLUMNS), out or scratch_folder(spark, "grid-layers"))


def run_grid_layers(spark: SparkSession, points_path: str, grid_folder: str, out: str,
                    excluded=config.EXCLUDED_INSURERS) -> None:
    """Every grid layer from written points, and the report's re-aggregated layers."""
    pts = spark.read.parquet(points_path).drop("geometry")
    grid_cells = read_table(spark, grid_folder, "grid_cells")
    write_grid_layers(pts, grid_cells, out, excluded)
    stored_insurer = spark.read.parquet(f"{out}/cell_crop_insurer")
    stored_crop = spark.read.parquet(f"{out}/cell_crop")
    reagg_insurer = reaggregate_insurer_layer(stored_insurer, grid_cells)
    write_parquet(reagg_insurer, f"{out}/report_cell_crop_insurer")
    write_parquet(reaggregate_crop_layer(stored_crop, reagg_insurer, grid_cells), f"{out}/report_cell_crop")


def run_postcodes(spark: SparkSession, folder: str, out: str) -> dict[str, int]:
    """Write the municipality postal-code table (';' CSV with BOM) and return match counts."""
    table = postal.municipality_postcodes(spark, folder)
    write_csv(table, f"{out}/municipality_postcodes", sep=";", bom=True)
    return postal.postcode_match_counts(spark.read.option("header", True).option("sep", ";")
                                        .csv(f"{out}/municipality_postcodes"))


def publish_crop_layers(located: DataFrame, points_: DataFrame, grid_cells: DataFrame, store: str, canonical: bool,
                        first: bool = False) -> DataFrame:
    """Replace a store's crop layers by those with exact or canonical crop names, and its audit with them.

    Returns rows and premium per layer, grid, period and crop, as read back.
    """
    crop, insurer = grids.crop_layers(located, grid_cells, canonical=canonical, full_grid_columns=not canonical)
    publish({"cult": crop, "cultseg": insurer},
            {"grid_crop_audit": grids.grid_crop_audit_of(points_, located, grid_cells, canonical=canonical)}, store, first)
    stored = [read_published(located.sparkSession, store, name).select(
        F.lit(name).alias("camada"), "grade", "periodo", "cultura", "premio_liq_rs") for name in ("cult", "cultseg")]
    return checkpointed(stored[0].unionByName(stored[1]).groupBy("camada", "grade", "periodo", "cultura").agg(
        F.count(F.lit(1)).alias("linhas"), F.coalesce(F.sum("premio_liq_rs"), F.lit(0.0)).alias("premio_liq_rs")))


def exact_and_canonical_crop_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fill a crop-layer store (new scratch folder if unset) with exact crop names, replace it by canonical ones, compare both.

    The comparison shows which crops gained rows and premium from spelling variants.
    """
    store = store or scratch_folder(spark, "crop-layers")
    accepted, grid_cells = grids._inputs(spark, folder)
    located = grids.points_in_cells(accepted, grid_cells)
    before = publish_crop_layers(located, accepted, grid_cells, store, canonical=False, first=True)
    after = publish_crop_layers(located, accepted, grid_cells, store, canonical=True)
    earlier = before.withColumnsRenamed({"linhas": "linhas_antes", "premio_liq_rs": "premio_liq_rs_antes"})
    return after.join(earlier, ["camada", "grade", "periodo", "cultura"], "left").fillna(0, ["linhas_antes", "premio_liq_rs_antes"])
