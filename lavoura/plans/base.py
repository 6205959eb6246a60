"""The policy base: typed, pseudonymised and flagged policy rows.

Every market job reads the base. Building it is a single narrow projection over the
landed rows (no shuffle), so each job can derive it lazily and Catalyst prunes the
columns and expressions it does not use; a production run writes it once with
`write_policy_base` and points the market jobs at the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura import config
from lavoura.functions.codes import file_period, municipality_code
from lavoura.functions.dates import date_from_text, date_text, parse_date
from lavoura.functions.numbers import number_from_text, number_text, parse_number, to_whole_year
from lavoura.functions.text import clean_text, extract_state
from lavoura.sources.tables import policy_rows, with_read_nulls

TEXT_FIELDS = (
    ("seguradora", "nm_razao_social"),
    ("processo_susep", "cd_processo_susep"),
    ("municipio", "nm_municipio_propriedade"),
    ("classificacao_produto", "nm_classif_produto"),
    ("cultura", "nm_cultura_global"),
    ("evento_preponderante", "evento_preponderante"),
)

NUMBER_FIELDS = (
    ("area_total", "nr_area_total"),
    ("quantidade_animais", "nr_animal"),
    ("produtividade_estimada", "nr_produtividade_estimada"),
    ("produtividade_segurada", "nr_produtividade_segurada"),
    ("nivel_cobertura", "niveldecobertura"),
    ("limite_garantia", "vl_limite_garantia"),
    ("premio_liquido", "vl_premio_liquido"),
    ("taxa", "pe_taxa"),
    ("subvencao_federal", "vl_subvencao_federal"),
    ("valor_indenizacao", "valor_indenizacao"),
)

DATE_FIELDS = (
    ("data_proposta", "dt_proposta"),
    ("data_inicio_vigencia", "dt_inicio_vigencia"),
    ("data_fim_vigencia", "dt_fim_vigencia"),
    ("data_apolice", "dt_apolice"),
)

FLAG_COLUMNS = (
    "tem_indenizacao", "tem_subvencao", "flag_ano_invalido", "flag_municipio_ausente",
    "flag_cultura_ausente", "flag_seguradora_ausente", "flag_area_negativa",
    "flag_premio_negativo", "flag_indenizacao_negativa",
)

BASE_COLUMNS = (
    "seguradora", "processo_susep", "data_proposta", "data_inicio_vigencia", "data_fim_vigencia",
    "municipio", "uf", "classificacao_produto", "cultura", "area_total", "quantidade_animais",
    "produtividade_estimada", "produtividade_segurada", "nivel_cobertura", "limite_garantia",
    "premio_liquido", "taxa", "subvencao_federal", "data_apolice", "ano_apolice",
    "codigo_municipio", "valor_indenizacao", "evento_preponderante", "arquivo_origem",
    "periodo_origem", "linha_origem", "id_apolice_anon",
) + FLAG_COLUMNS

BASE_DESCRIPTIONS = {
    "seguradora": "Insurer name, cleaned (trimmed, collapsed white space, upper case)",
    "processo_susep": "Product process number at the insurance regulator, cleaned",
    "data_proposta": "Proposal date",
    "data_inicio_vigencia": "Start of cover",
    "data_fim_vigencia": "End of cover",
    "municipio": "Municipality of the farm, cleaned name",
    "uf": "State of the farm, two letters",
    "classificacao_produto": "Product class (agricultural, livestock, forestry, aquaculture)",
    "cultura": "Crop, cleaned name",
    "area_total": "Insured area in hectares",
    "quantidade_animais": "Insured head count",
    "produtividade_estimada": "Expected yield, kg/ha",
    "produtividade_segurada": "Insured yield, kg/ha",
    "nivel_cobertura": "Coverage level as written (70 or 0.70)",
    "limite_garantia": "Sum insured, BRL",
    "premio_liquido": "Net premium, BRL",
    "taxa": "Premium rate, percent",
    "subvencao_federal": "Federal premium subsidy, BRL",
    "data_apolice": "Policy date",
    "ano_apolice": "Policy year (declared year, else the year of the policy date)",
    "codigo_municipio": "Municipality code as declared, digits only",
    "valor_indenizacao": "Claim paid, BRL",
    "evento_preponderante": "Main peril of the claim, cleaned",
    "arquivo_origem": "Landed file the row came from",
    "periodo_origem": "Period in the landed file name",
    "linha_origem": "1-based data line within the landed file",
    "id_apolice_anon": "Pseudonymous policy id: digest of insurer, policy identifier and year",
    "tem_indenizacao": "A claim above zero was paid",
    "tem_subvencao": "A federal subsidy above zero was granted",
    "flag_ano_invalido": "Policy year present but outside 2000-2030",
    "flag_municipio_ausente": "Municipality name and code both missing",
    "flag_cultura_ausente": "Crop missing",
    "flag_seguradora_ausente": "Insurer missing",
    "flag_area_negativa": "Negative insured area",
    "flag_premio_negativo": "Negative net premium",
    "flag_indenizacao_negativa": "Negative claim",
}


def text_columns(raw: DataFrame) -> dict[str, Column]:
    """Cleaned text, state and municipality code of raw policy rows."""
    out = {name: clean_text(F.col(src)) for name, src in TEXT_FIELDS}
    out["uf"] = extract_state(clean_text(F.col("sg_uf_propriedade")))
    out["codigo_municipio"] = municipality_code(F.col("cd_geocmu"))
    return out


def number_columns() -> dict[str, Column]:
    return {name: parse_number(F.col(src)) for name, src in NUMBER_FIELDS}


def date_columns() -> dict[str, Column]:
    return {name: parse_date(F.col(src)) for name, src in DATE_FIELDS}


def _length_prefixed(*parts: Column) -> Column:
    """Unambiguous concatenation: each part written as '<length>:<text>'."""
    pieces = []
    for p in parts:
        pieces += [F.length(p).cast("string"), F.lit(":"), p]
    return F.concat(*pieces)


def policy_identifier() -> Column:
    """First present of policy number, proposal id and proposal number, else '<file>_<line>'."""
    return F.coalesce(
        clean_text(F.col("nr_apolice")),
        clean_text(F.col("id_proposta")),
        clean_text(F.col("nr_proposta")),
        F.concat(F.col("source_file"), F.lit("_"), F.col("source_line").cast("string")),
    )


def pseudonymous_id(seguradora: Column, identifier: Column, year: Column) -> Column:
    """Hex SHA-256 of insurer (or a placeholder), policy identifier and year.

    Two rows share an id exactly when they agree on all three parts; a missing year is a
    value of its own. The digest reveals none of its inputs.
    """
    year_text = F.coalesce(year.cast("string"), F.lit("null"))
    return F.sha2(_length_prefixed(F.coalesce(seguradora, F.lit(config.NO_INSURER)), identifier, year_text), 256)


def _flags() -> list[Column]:
    def neg(c: str) -> Column:
        return F.coalesce(F.col(c) < 0, F.lit(False))

    year = F.col("ano_apolice")
    return [
        (F.coalesce(F.col("valor_indenizacao"), F.lit(0.0)) > 0).alias("tem_indenizacao"),
        (F.coalesce(F.col("subvencao_federal"), F.lit(0.0)) > 0).alias("tem_subvencao"),
        F.coalesce(~year.between(config.VALID_YEAR_MIN, config.VALID_YEAR_MAX), F.lit(False)).alias("flag_ano_invalido"),
        (F.col("municipio").isNull() & F.col("codigo_municipio").isNull()).alias("flag_municipio_ausente"),
        F.col("cultura").isNull().alias("flag_cultura_ausente"),
        F.col("seguradora").isNull().alias("flag_seguradora_ausente"),
        neg("area_total").alias("flag_area_negativa"),
        neg("premio_liquido").alias("flag_premio_negativo"),
        neg("valor_indenizacao").alias("flag_indenizacao_negativa"),
    ]


def build_base(raw: DataFrame) -> DataFrame:
    """The policy base of landed rows (already read-null cleaned), with column descriptions.

    Three narrow projections: cleaned texts and first parsing steps; typed numbers and
    dates; then year, id and flags. Keeping them apart lets each cleaned text be computed
    once and keeps every generated method small enough for whole-stage code generation.
    """
    texts = text_columns(raw)
    stage1 = raw.select(
        "source_file", "source_line",
        *[c.alias(n) for n, c in texts.items()],
        *[number_text(F.col(src)).alias(f"_n_{n}") for n, src in NUMBER_FIELDS],
        *[date_text(F.col(src)).alias(f"_d_{n}") for n, src in DATE_FIELDS],
        number_text(F.col("ano_apolice")).alias("_n_ano"),
        policy_identifier().alias("_identifier"),
    )
    stage2 = stage1.select(
        "source_file", "source_line", "_identifier", *texts.keys(),
        *[number_from_text(F.col(f"_n_{n}")).alias(n) for n, _ in NUMBER_FIELDS],
        *[date_from_text(F.col(f"_d_{n}")).alias(n) for n, _ in DATE_FIELDS],
        to_whole_year(number_from_text(F.col("_n_ano"))).alias("_declared_year"),
    )
    stage2 = stage2.withColumn(
        "ano_apolice", F.coalesce(F.col("_declared_year"), F.year("data_apolice").cast("bigint"))
    )
    stage3 = stage2.select(
        "*",
        pseudonymous_id(F.col("seguradora"), F.col("_identifier"), F.col("ano_apolice")).alias("id_apolice_anon"),
        F.col("source_file").alias("arquivo_origem"),
        file_period(F.col("source_file")).alias("periodo_origem"),
        F.col("source_line").alias("linha_origem"),
        *_flags(),
    )
    return stage3.select(*[F.col(c).alias(c, metadata={"comment": BASE_DESCRIPTIONS[c]}) for c in BASE_COLUMNS])


def policy_base(spark: SparkSession, folder: str) -> DataFrame:
    """The whole policy base derived from the landed rows in `folder`."""
    return build_base(policy_rows(spark, folder))


def filtered_base(base: DataFrame) -> DataFrame:
    """The base without rows flagged with an invalid year (rows with no year stay)."""
    return base.where(~F.col("flag_ano_invalido"))


# Jobs for the individual steps, keyed by the raw row (source_file, source_line).

def clean_policy_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = policy_rows(spark, folder)
    cols = text_columns(raw)
    order = ("seguradora", "processo_susep", "municipio", "uf", "classificacao_produto", "cultura",
             "evento_preponderante", "codigo_municipio")
    return raw.select("source_file", "source_line", *[cols[n].alias(n) for n in order])


def parse_policy_numbers(spark: SparkSession, folder: str) -> DataFrame:
    base = policy_base(spark, folder)
    return base.select(
        F.col("arquivo_origem").alias("source_file"), F.col("linha_origem").alias("source_line"),
        *[n for n, _ in NUMBER_FIELDS],
    )


def parse_policy_dates(spark: SparkSession, folder: str) -> DataFrame:
    base = policy_base(spark, folder)
    return base.select(
        F.col("arquivo_origem").alias("source_file"), F.col("linha_origem").alias("source_line"),
        *[n for n, _ in DATE_FIELDS],
    )


def policy_ids(spark: SparkSession, folder: str) -> DataFrame:
    base = policy_base(spark, folder)
    return base.select(
        F.col("arquivo_origem").alias("source_file"), F.col("linha_origem").alias("source_line"),
        "ano_apolice", "id_apolice_anon",
    )


def policy_flags(spark: SparkSession, folder: str) -> DataFrame:
    base = policy_base(spark, folder)
    return base.select(
        F.col("arquivo_origem").alias("source_file"), F.col("linha_origem").alias("source_line"),
        *FLAG_COLUMNS,
    )


def build_policy_base(spark: SparkSession, folder: str) -> DataFrame:
    return policy_base(spark, folder)


def write_policy_base(base: DataFrame, path: str) -> None:
    """Write the base as Parquet partitioned by policy year, replacing earlier output.

    Spark removes the earlier output before the job starts, so readers find nothing meanwhile;
    a rerun after a stop neither loses nor doubles rows. Fails when the base is empty.
    """
    if base.isEmpty():
        raise ValueError("no landed policy rows to build the base from")
    base.write.mode("overwrite").option("compression", "snappy").partitionBy("ano_apolice").parquet(path)


def read_policy_base(spark: SparkSession, path: str) -> DataFrame:
    """A written base with all its columns, read by name; a column that a part lacks is null there."""
    no_rows = spark.createDataFrame([], "source_file string, source_line bigint")
    return spark.read.schema(build_base(with_read_nulls(no_rows)).schema).parquet(path).select(*BASE_COLUMNS)
