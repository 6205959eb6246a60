"""Geolocation on made-up landed rows: acceptance rules, boundaries and the mesh CRS."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lavoura.functions.geo import polyconic
from lavoura.functions.wkb import polygon_wkb
from lavoura.plans.points import accepted_points, checked_points
from lavoura.sources.tables import with_read_nulls

SQUARE = [(-51.0, -21.0), (-49.0, -21.0), (-49.0, -19.0), (-51.0, -19.0), (-51.0, -21.0)]


def _rows(spark):
    # Made-up landed rows (text as landed): inside with the right code, inside with a wrong
    # code, outside with no code, on the boundary, swapped axes, and a DMS-only position.
    data = [
        ("f.csv", 1, "2021", "-20,5", "-50,5", "4100001", None, None, None, None, None, None),
        ("f.csv", 2, "2021", "-20,5", "-50,5", "4100002", None, None, None, None, None, None),
        ("f.csv", 3, "2022", "-10,0", "-40,0", None, None, None, None, None, None, None),
        ("f.csv", 4, "2022", "-20,0", "-49,0", "4100001", None, None, None, None, None, None),
        ("f.csv", 5, "2023", "-50,5", "-20,5", "4100001", None, None, None, None, None, None),
        ("f.csv", 6, "2024", None, None, "4100001", "20", "30", "0", "50", "15", "0"),
    ]
    df = spark.createDataFrame(data, "source_file string, source_line bigint, ano_apolice string, "
                                     "nr_decimal_latitude string, nr_decimal_longitude string, cd_geocmu string, "
                                     "nr_grau_lat string, nr_min_lat string, nr_seg_lat string, "
                                     "nr_grau_long string, nr_min_long string, nr_seg_long string")
    return with_read_nulls(df)


def _mesh(spark, projected: bool):
    ring = SQUARE
    srid = 4674
    if projected:
        pts = spark.createDataFrame(ring, "lon double, lat double")
        x, y = polyconic(F.col("lon"), F.col("lat"))
        ring = [(r[0], r[1]) for r in pts.select(x, y).collect()]
        srid = 5880
    return spark.createDataFrame([("4100001", "A", "PR", srid, bytearray(polygon_wkb([ring])))],
                                 "cd_mun string, nm_mun string, sigla_uf string, srid int, geometry binary")


@pytest.mark.parametrize("projected", [False, True])
def test_acceptance_rules(spark, projected):
    checked = {r["source_line"]: r for r in checked_points(_rows(spark), _mesh(spark, projected)).collect()}
    # Swapped axes fall outside the envelope and never reach the mesh.
    assert set(checked) == {1, 2, 3, 4, 6}
    assert checked[1]["aceito"] and checked[1]["codigo_municipio_malha"] == "4100001"
    assert not checked[2]["aceito"]
    assert checked[3]["aceito"] and checked[3]["codigo_municipio_malha"] is None
    assert not checked[4]["aceito"] and checked[4]["codigo_municipio_malha"] is None
    assert checked[6]["fonte_coordenada"] == "DMS" and checked[6]["aceito"]
    assert checked[6]["latitude"] == pytest.approx(-20.5) and checked[6]["longitude"] == pytest.approx(-50.25)


def test_accepted_points_have_location_keys(spark):
    pts = accepted_points(_rows(spark), _mesh(spark, False)).orderBy("source_line").collect()
    assert [r["source_line"] for r in pts] == [1, 3, 6]
    assert pts[0]["coord_chave"] == "-20.500000|-50.500000"


def test_mesh_without_crs_fails(spark):
    mesh = _mesh(spark, False).withColumn("srid", F.lit(None).cast("int"))
    with pytest.raises(ValueError):
        checked_points(_rows(spark), mesh)
