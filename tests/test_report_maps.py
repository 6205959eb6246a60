"""Map classes, categories, display tables and the replaceable layer store on rows made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from lavoura.plans import mapping, report
from lavoura.sources.store import publish, read_published

CELLS = "grid_id string, premio_liq_rs double, limite_garantia_rs double, geometry binary"
CROPS = "grid_id string, cultura string, premio_liq_rs double, hhi_premio double, seguradora_lider string, geometry binary"


def test_every_map_has_its_own_classes_and_categories(spark):
    shape = bytearray(b"shape")
    cells = spark.createDataFrame([(str(i), float(i), None if i else 5.0, shape) for i in range(7)], CELLS)
    # Thirteen cells led by A to L, one of them by nobody; M leads most, and K, L and nobody tie for the last places.
    leaders = ["M"] * 3 + ["A", "B", "C", "D", "E", "F", "G", "H"] * 2 + ["L", "K", None]
    crops = spark.createDataFrame(
        [(f"s{i}", "SOJA", 100.0 * (i % 2), float("nan") if i == 0 else 10_000.0, name, shape) for i, name in enumerate(leaders)]
        + [("u", "UVA", 3.0, 1.0, "A", shape), ("x", "TRIGO", 3.0, 1.0, "A", shape)], CROPS)
    found = mapping.report_map_layers_of(cells, crops, crops.where("seguradora_lider = 'A'")).collect()
    maps = {}
    for row in found:
        assert row.geometry == shape
        maps.setdefault(row.mapa, {})[row.grid_id] = (row.valor, row.classe) if row.categoria is None else row.categoria
    assert len(found) == sum(map(len, maps.values()))
    # Breaks are 0, 1, ..., 6: a value on a break belongs to the class that ends there, the lowest to the first.
    assert maps["premio_total"] == {str(i): (float(i), max(i, 1)) for i in range(7)}
    assert maps["limite_total"] == {"0": (5.0, 1)}
    # Half the values are 0 and half 100, so breaks repeat and 0, 50 and 100 remain.
    assert set(maps["premio_SOJA"].values()) == {(0.0, 1), (100.0, 2)}
    assert "s0" not in maps["hhi_SOJA"] and maps["hhi_SOJA"]["s1"] == (10_000.0, 1)
    assert maps["premio_UVA"] == {"u": (3.0, 1)} and "premio_TRIGO" not in maps and "hhi_UVA" not in maps
    kept = set(maps["lider_SOJA"].values())
    assert kept == {*"MABCDEFGHK", "OUTROS"} and maps["lider_SOJA"][f"s{len(leaders) - 1}"] == "OUTROS"
    assert maps["lider_SOJA_sem_dominantes"] == {"s3": "A", "s11": "A"}


def test_tables_become_numbered_cells(spark):
    headline = spark.createDataFrame([(1234567.5, None, 0.0, 12, 3456, 7)], "premio_total double, limite_total double, "
                                     "indenizacao_total double, n_hexagonos long, n_registros long, n_seguradoras long")
    crops = spark.createDataFrame(
        [("UVA", 5.0, 1.0, 2.5, None, 1, 2), ("MAÇÃ", 5.0, 1.0, 3.5, 0.0, 1, 2), ("SOJA", 9.0, 1.0, 1.0, 0.0, 1, 2)],
        "cultura string, premio_liq_rs double, limite_garantia_rs double, area_total_ha double, indenizacao_rs double, "
        "hexagonos long, seguradoras long")
    insurers = spark.createDataFrame([(f"S{i:02}", 1.0, 1.0, 1.0, 1, 1) for i in range(12)], "seguradora string, premio_liq_rs double, "
                                     "limite_garantia_rs double, indenizacao_rs double, culturas long, hexagonos long")
    cells = {(row.tabela, row.linha, row.coluna): (row.titulo, row.texto)
             for row in report.report_table_cells(headline, crops, insurers.orderBy(F.desc("seguradora"))).collect()}
    assert len(cells) == 6 + 3 * 7 + 10 * 6
    assert cells["indicadores", 1, 1] == ("Prêmio líquido na grade", "R$ 1.234.568")
    assert cells["indicadores", 1, 2] == ("Limite de garantia na grade", "-")
    assert cells["indicadores", 1, 5] == ("Registros agregados", "3.456")
    # Equal premiums go by name, halves round to even.
    assert [cells["culturas", line, 1][1] for line in (1, 2, 3)] == ["SOJA", "MAÇÃ", "UVA"]
    assert cells["culturas", 2, 4] == ("Área (ha)", "4") and cells["culturas", 3, 4][1] == "2" and cells["culturas", 3, 5][1] == "-"
    assert [cells["seguradoras", line, 1][1] for line in range(1, 11)] == [f"S{i:02}" for i in range(10)]


def test_report_data_tables_are_written_whole(spark, small_folder, tmp_path):
    cells = report.report_tables(spark, small_folder, str(tmp_path))
    headings = {}
    for name in ("report_crop_summary", "report_insurer_ranking", "top_cells"):
        written, = glob.glob(f"{tmp_path}/{name}/*.csv")
        with open(written, encoding="utf-8") as file:
            headings[name], *lines = file.read().splitlines()
        assert lines and headings[name].startswith("﻿")
    assert headings["top_cells"] == "﻿grid_id,premio_liq_rs,limite_garantia_rs,indenizacao_rs,n_registros"
    assert cells.where("tabela = 'indicadores'").count() == 6


def _layer(spark, rows):
    return spark.createDataFrame(rows, "grade string, periodo string, n long")


def test_a_store_is_replaced_whole_or_not_at_all(spark, tmp_path):
    store = f"{tmp_path}/store"
    first = _layer(spark, [("h05", "2020", 1), ("h05", "2021", 2)])
    publish({"cult": first, "cultseg": first}, {"audit": first}, store, first=True)
    before = sorted(read_published(spark, store, "cult").select("grade", "periodo", "n").collect())
    assert before == sorted(first.collect())

    # A second run that stops half-way, after one layer was written.
    broken = first.withColumn("n", F.raise_error("stopped").cast("long"))
    with pytest.raises(Exception, match="stopped"):
        publish({"cult": _layer(spark, [("h10", "2020", 9)]), "cultseg": broken}, {}, store)
    assert sorted(read_published(spark, store, "cult").select("grade", "periodo", "n").collect()) == before

    publish({"cult": _layer(spark, [("h10", "2022", 3)]), "cultseg": first.limit(0)}, {}, store)
    assert [tuple(row) for row in read_published(spark, store, "cult").select("grade", "periodo", "n").collect()] == [("h10", "2022", 3)]
    assert read_published(spark, store, "cultseg").count() == 0
    with pytest.raises(LookupError, match="audit"):
        read_published(spark, store, "audit")
    with pytest.raises(Exception, match="(?i)exists"):
        publish({"cult": first}, {}, store, first=True)
