"""The bucketed point-in-polygon join equals a brute-force test at any bucket size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lavoura.functions.wkb import geometry_type_code, multipolygon_wkb, polygon_rings, polygon_wkb
from lavoura.operators.spatial import join_points_to_polygons, polygon_buckets


def _inside(x, y, rings):
    """Reference even-odd test over all rings, boundary points excluded."""
    odd = False
    for ring in rings:
        n = len(ring)
        for i in range(n - 1):
            (x1, y1), (x2, y2) = ring[i], ring[i + 1]
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
    return odd


def _square(x0, y0, size):
    return [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]


def _shapes():
    # Made-up polygons: a square with a hole, a concave L, a triangle and a two-part
    # multipolygon; the hole holds an enclave polygon of its own.
    return {
        "holed": [_square(0, 0, 10), list(reversed(_square(3, 3, 4)))],
        "enclave": [_square(3, 3, 4)],
        "ell": [[(12, 0), (20, 0), (20, 3), (15, 3), (15, 9), (12, 9), (12, 0)]],
        "tri": [[(0, 12), (8, 12), (4, 19), (0, 12)]],
        "parts": [[_square(22, 12, 3)], [_square(27, 15, 2)]],
    }


@pytest.fixture(scope="module")
def polygons(spark):
    rows = []
    for key, rings in _shapes().items():
        blob = multipolygon_wkb(rings) if key == "parts" else polygon_wkb(rings)
        rows.append((key, bytearray(blob)))
    return spark.createDataFrame(rows, "pid string, geometry binary")


def test_wkb_round_trip(polygons):
    for row in polygons.collect():
        assert polygon_rings(bytes(row["geometry"]))
    codes = [r[0] for r in polygons.select(geometry_type_code(F.col("geometry"))).collect()]
    assert sorted(set(codes)) == [3, 6]


@pytest.mark.parametrize("bucket", [0.7, 2.5, 40.0])
def test_join_matches_brute_force(spark, polygons, bucket):
    rng = random.Random(7)
    pts = [(i, rng.uniform(-2, 32), rng.uniform(-2, 22)) for i in range(1500)]
    # Boundary, vertex and hole-edge points, which are outside by definition.
    pts += [(5000, 0.0, 5.0), (5001, 10.0, 10.0), (5002, 3.0, 5.0), (5003, 15.0, 6.0), (5004, 4.0, 12.0)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    buckets = polygon_buckets(polygons, ["pid"], bucket)
    got = {(r["id"], r["pid"]) for r in join_points_to_polygons(df, "x", "y", buckets, ["pid"], bucket).collect()}
    shapes = _shapes()
    expected = set()
    for pid, x, y in pts:
        for key, rings in shapes.items():
            flat = [r for part in rings for r in part] if key == "parts" else rings
            if _inside(x, y, flat):
                expected.add((pid, key))
    assert got == expected


def test_left_join_keeps_unmatched(spark, polygons):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 100.0, 100.0), (3, 5.0, 5.0)], "id long, x double, y double")
    out = join_points_to_polygons(df, "x", "y", polygon_buckets(polygons, ["pid"], 2.0), ["pid"], 2.0, how="left")
    got = {(r["id"], r["pid"]) for r in out.collect()}
    assert got == {(1, "holed"), (2, None), (3, "enclave")}


def test_fitted_buckets_give_the_same_join(spark, polygons):
    from lavoura.operators.spatial import fitted_buckets

    rng = random.Random(11)
    pts = [(i, rng.uniform(-2, 32), rng.uniform(-2, 22)) for i in range(800)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    fitted, size = fitted_buckets(polygons, ["pid"], 1.0)
    assert size > 0
    fixed = polygon_buckets(polygons, ["pid"], 40.0)
    a = {(r["id"], r["pid"]) for r in join_points_to_polygons(df, "x", "y", fitted, ["pid"], size).collect()}
    b = {(r["id"], r["pid"]) for r in join_points_to_polygons(df, "x", "y", fixed, ["pid"], 40.0).collect()}
    assert a == b and a


def test_polygons_of_any_size_touch_few_buckets(spark):
    from lavoura.operators.spatial import levelled_buckets

    # Made-up squares from 0.01 to 10,000 wide around one place, the smallest inside all others, and one without extent.
    squares = {f"{side:g}": _square(5 - side / 3, 7 - side / 3, side) for side in (0.01, 0.5, 1.0, 3.0, 64.0, 10_000.0)}
    rows = [(key, bytearray(polygon_wkb([ring]))) for key, ring in (squares | {"none": _square(5, 7, 0)}).items()]
    buckets = levelled_buckets(spark.createDataFrame(rows, "pid string, geometry binary"), ["pid"])
    per_polygon = {row["pid"]: row["count"] for row in buckets.groupBy("pid").count().collect()}
    assert set(per_polygon) == set(squares) and max(per_polygon.values()) <= 9

    rng = random.Random(3)
    spreads = (0.01, 1.0, 50.0, 9_000.0)
    pts = [(i, 5 + rng.uniform(-1, 1) * spreads[i % 4], 7 + rng.uniform(-1, 1) * spreads[i % 4]) for i in range(800)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    joined = join_points_to_polygons(df, "x", "y", buckets, ["pid"])
    assert joined.columns == ["id", "x", "y", "pid"]
    expected = sorted((i, key) for i, x, y in pts for key, ring in squares.items() if _inside(x, y, [ring]))
    assert sorted((row["id"], row["pid"]) for row in joined.collect()) == expected
    shuffled = join_points_to_polygons(df, "x", "y", buckets, ["pid"], broadcast_limit=0)
    assert sorted((row["id"], row["pid"]) for row in shuffled.collect()) == expected
    assert join_points_to_polygons(df, "x", "y", buckets.where("false"), ["pid"]).count() == 0
    with pytest.raises(ValueError):
        join_points_to_polygons(df, "x", "y", buckets, ["pid"], how="left")
