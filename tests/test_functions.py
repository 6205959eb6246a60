"""Column rules: numbers, dates, text, codes, crops, coordinates and display formats."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lavoura.functions import codes, dates, formatting, geo, numbers, text


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


NUMBERS = [
    ("1.234,56", 1234.56), ("1234,56", 1234.56), ("1,234.56", 1234.56), ("1234.56", 1234.56),
    ("R$ 1.000", 1000.0), ("(12,5)", -12.5), ("1,234", 1.234), ("-23.456", -23456.0),
    ("0.125", 125.0), ("1e5", 15.0), ("1,234,567", None), ("(-5)", None), ("abc", None),
    (" 7 ", 7.0), ("-", None), ("", None), (None, None), ("1.234.567", 1234567.0),
    ("R$ 1.234,56", 1234.56), ("(1.234,56)", -1234.56), ("  70,00 ", 70.0),
]


def test_parse_number(spark):
    got = _apply(spark, [v for v, _ in NUMBERS], numbers.parse_number)
    assert got == [e for _, e in NUMBERS]


DATES = [
    ("01/02/2020", "2020-02-01 00:00:00"), ("1/2/2020", "2020-02-01 00:00:00"),
    ("2020-02-01", "2020-02-01 00:00:00"), ("01-02-2020", "2020-02-01 00:00:00"),
    ("31/02/2020", None), ("01/02/20", None), ("1/2/2020 3:4:5", "2020-02-01 03:04:05"),
    ("2020-2-1 13:04:59", "2020-02-01 13:04:59"), ("2020-02-01 24:00:00", None),
    (" 01/02/2020 ", "2020-02-01 00:00:00"), ("1600-01-01", None), ("x", None), (None, None),
    ("29/02/2024", "2024-02-29 00:00:00"), ("29/02/2023", None),
]


def test_parse_date(spark):
    got = _apply(spark, [v for v, _ in DATES], lambda c: dates.parse_date(c).cast("string"))
    assert got == [e for _, e in DATES]


def test_parse_date_type_has_no_zone(spark):
    df = spark.createDataFrame([("01/02/2020",)], "v string").select(dates.parse_date(F.col("v")).alias("d"))
    assert df.schema["d"].dataType.typeName() == "timestamp_ntz"


def test_clean_text_rule(spark):
    values = ["  seguradora \t  x ", " café ", "n/a", " - ", "None", "NA", "ok", None, ""]
    assert _apply(spark, values, text.clean_text) == ["SEGURADORA X", "CAFÉ", None, None, None, None, "OK", None, None]


def test_extract_state(spark):
    got = _apply(spark, ["SP.", "paraná", "S", " rs ", None], lambda c: text.extract_state(text.clean_text(c)))
    assert got == ["SP", "PA", None, "RS", None]


def test_strict_and_diagnostic_text(spark):
    # Made-up field with a replacement character, a tab and a no-break space.
    raw = "a\ufffdb\tc\u00a0 d"
    assert _apply(spark, [raw, "NULL"], text.clean_text_strict) == ["ABC D", None]
    assert _apply(spark, [raw, "NULL"], text.clean_text_diagnostic) == ["ABC D", "NULL"]


def test_municipality_codes(spark):
    values = ["4106902.0", " 4106902 ", "0", "0000000", "", "12345", "41069020", None]
    assert _apply(spark, values, codes.municipality_code) == ["4106902", "4106902", None, None, None, "12345", "41069020", None]
    assert _apply(spark, values, codes.padded_municipality_code) == [
        "4106902", "4106902", None, None, None, "0012345", "41069020", None]


def test_canonical_crop(spark):
    values = ["CAFÉ ARÁBICA", "MILHO CONSORCIADO", "SOJA E MILHO CONSORCIADO", "MILHO SEGUNDA SAFRA",
              "MILHO 2 SAFRA", "MILHO 1 SAFRA", "MILHO 1ª SAFRA IRRIGADO", "MILHO PRIMEIRA SAFRA",
              "SOJA SAFRINHA", "MACADÂMIA", "UVA NIAGARA", "TRIGO", None]
    assert _apply(spark, values, text.canonical_crop) == [
        "CAFÉ", "MILHO 2ª SAFRA", "MILHO 2ª SAFRA", "MILHO 2ª SAFRA", "MILHO 2ª SAFRA", "MILHO 1ª SAFRA",
        "MILHO 1ª SAFRA IRRIGADO", "MILHO 1ª SAFRA", "SOJA", "MAÇÃ", "UVA", "TRIGO", None]


def test_slug_and_name_keys(spark):
    assert _apply(spark, ["Prêmio Total (R$)", "VALOR_INDENIZAÇÃO", "NivelDeCobertura"], text.slug) == [
        "premio_total_r", "valor_indenizacao", "niveldecobertura"]
    assert _apply(spark, ["São João d'Aliança", " Mogi-Mirim ", None], text.name_match_key) == [
        "SAO JOAO D ALIANCA", "MOGI MIRIM", ""]


def test_postcodes(spark):
    assert _apply(spark, ["1001-000", "01001000", " 74000-000 ", "abc", "123456789"], codes.postcode) == [
        "01001000", "01001000", "74000000", None, "123456789"]
    assert _apply(spark, ["74000000", None], codes.format_postcode) == ["74000-000", None]


def test_file_period(spark):
    names = ["apolices_2006_2015_lote000.csv", "apolices_2025_lote000 (1).csv", "sem_ano.csv"]
    assert _apply(spark, names, codes.file_period) == ["2006_2015", "2025", "nao_identificado"]


def test_labels(spark):
    assert _apply(spark, [0.0, 1499.9, 1500.0, 2500.0, 12000.0], codes.concentration_class, "double") == [
        "BAIXA_CONCENTRACAO", "BAIXA_CONCENTRACAO", "CONCENTRACAO_MODERADA", "ALTA_CONCENTRACAO", "ALTA_CONCENTRACAO"]
    assert _apply(spark, [2024, 2025, 2026, None], codes.year_status, "bigint") == [
        "ANO_COMPLETO", "ANO_PARCIAL", "ANO_A_VALIDAR", "ANO_A_VALIDAR"]
    assert _apply(spark, [1e8, 3e7, 5e6, 4.9e6], codes.market_size_band, "double") == ["MUITO_ALTO", "ALTO", "MEDIO", "BAIXO"]


def test_brazilian_display(spark):
    assert _apply(spark, [1234567.5, -1234.4, 0.5, None], formatting.whole_number_br, "double") == [
        "1.234.568", "-1.234", "0", "-"]
    assert _apply(spark, [1234.6, None], formatting.money_br, "double") == ["R$ 1.235", "-"]


def test_dms_and_envelope(spark):
    df = spark.createDataFrame(
        [(-23.0, 30.0, 0.0), (15.0, 6.0, 36.0), (5.0, 0.0, 0.0), (10.0, 60.0, 0.0), (10.0, 1.0, None)],
        "d double, m double, s double")
    lat = [r[0] for r in df.select(geo.dms_latitude(F.col("d"), F.col("m"), F.col("s"))).collect()]
    assert lat[0] == pytest.approx(-23.5) and lat[1] == pytest.approx(-15.11) and lat[2] == 5.0
    assert lat[3] is None and lat[4] is None
    lon = [r[0] for r in df.select(geo.dms_longitude(F.col("d"), F.col("m"), F.col("s"))).collect()]
    assert lon[1] == pytest.approx(-15.11)
    env = spark.createDataFrame([(-35.0, -75.0), (6.0, -30.0), (6.01, -50.0), (None, -50.0)], "a double, b double")
    assert [r[0] for r in env.select(geo.in_envelope(F.col("a"), F.col("b"))).collect()] == [True, True, False, False]


def test_location_key(spark):
    df = spark.createDataFrame([(-23.5, -51.25), (-0.0000004, 1e-7), (-5.0000005, 10.0)], "a double, b double")
    keys = [r[0] for r in df.select(geo.location_key(F.col("a"), F.col("b"))).collect()]
    assert keys[0] == "-23.500000|-51.250000"
    assert keys[1] == "0.000000|0.000000"


def test_polyconic_origin_and_symmetry(spark):
    df = spark.createDataFrame([(-54.0, 0.0), (-50.0, -20.0), (-58.0, -20.0), (-54.0, -20.0)], "lon double, lat double")
    x, y = geo.polyconic(F.col("lon"), F.col("lat"))
    pts = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert pts[0] == pytest.approx((5_000_000.0, 10_000_000.0))
    # Symmetric about the central meridian; on it, y is the meridian arc (2,212,366.25 m at 20 S on GRS80).
    assert pts[1][0] - 5e6 == pytest.approx(5e6 - pts[2][0], abs=1e-6)
    assert pts[1][1] == pytest.approx(pts[2][1], abs=1e-6)
    assert 10_000_000.0 - pts[3][1] == pytest.approx(2_212_366.25, abs=1.0)
    assert math.isclose(pts[3][0], 5e6, abs_tol=1e-6)


def test_percent_display(spark):
    assert _apply(spark, [12.34, 0.05, None], formatting.percent_br, "double") == ["12,3%", "0,1%", "-"]


def test_table_operators(spark):
    from lavoura.operators.tables import coerce_measures, keep_top_groups, resolve_column

    df = spark.createDataFrame([("a", "1,5"), ("b", "x"), ("c", None), ("a", "2")], "CD_MUN string, v string")
    assert resolve_column(df, ["cd_mun7", "cd_mun"]) == "CD_MUN"
    with pytest.raises(ValueError):
        resolve_column(df, ["codmun"])
    coerced = coerce_measures(df, ["v", "w"]).orderBy("CD_MUN", "v").collect()
    assert [(r["v"], r["w"]) for r in coerced] == [(0.0, 0.0), (2.0, 0.0), (0.0, 0.0), (0.0, 0.0)]
    nums = spark.createDataFrame([("a", 5.0), ("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", None)], "k string, v double")
    assert sorted(r["k"] for r in keep_top_groups(nums, "k", "v", n=2).collect()) == ["a", "a", "b"]


@pytest.mark.parametrize("clean", [text.clean_text, text.clean_text_strict])
def test_null_tokens_are_looked_up_without_cleaning_twice(spark, clean):
    plan = spark.createDataFrame([("a",)], "v string").select(clean(F.col("v")).alias("t"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("upper(") == 1
    assert _apply(spark, ["  soja  x ", "nan", "", None], clean) == ["SOJA X", None, None, None]
