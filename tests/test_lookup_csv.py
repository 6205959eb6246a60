"""Lookup files of varying delimiter and header, on values made up to be hard to write and read."""

from __future__ import annotations

import pytest

from lavoura.sources.lookup_csv import matched_headers, read_lookup_csv, POSTCODE_HEADERS
from lavoura.sources.sinks import write_csv

VALUES = [
    (" sp ", "Line\nbreak", "001", "q\"uo\"te"), ("MG", "semi;colon, comma", "cr\rlf\r\n", "\\"), ("", None, '"', '""'),
    ("MG", "semi;colon, comma", "cr\rlf\r\n", "\\"), ("\n", "\t", "#", "'"),
]


def test_values_survive_both_spellings(spark, tmp_path):
    table = spark.createDataFrame(VALUES, "a string, b string, c string, d string")
    write_csv(table.toDF("UF", "CIDADE", "CEP DE", "CEP ATÉ"), f"{tmp_path}/comma", bom=True)
    write_csv(table.select("d", "a", "b", "c", "a").toDF("Cep_Final", " uf ", "Municipio", "cep_inicial", "uf_nome"), f"{tmp_path}/semi", sep=";")
    rows = read_lookup_csv(spark, {"one": f"{tmp_path}/comma", "two": f"{tmp_path}/semi"})
    assert rows.columns == ["arquivo", "uf", "municipio_cep", "cep_inicial", "cep_final"]
    expected = [(name, *(value or None for value in row)) for name in ("one", "two") for row in VALUES]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected, key=str)


def test_missing_columns_are_named(spark, tmp_path):
    table = spark.createDataFrame([("SP", "1")], "UF string, `CEP DE` string")
    write_csv(table, f"{tmp_path}/short", sep=";")
    with pytest.raises(ValueError, match="short lacks the columns municipio_cep, cep_final"):
        read_lookup_csv(spark, {"short": f"{tmp_path}/short"})


def test_headers_match_exactly_or_in_part():
    assert matched_headers(["UF da cidade", "uf", " Nome do Município", "UF"], POSTCODE_HEADERS) == {"municipio_cep": 0, "uf": 1}
