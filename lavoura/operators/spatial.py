"""Point-in-polygon joins as bucketed equi-joins.

Spark has no spatial predicate, and a bare predicate join would be a nested loop. Here
each polygon's bounding box is cut into square buckets; a bucket row keeps only the
polygon edges that can matter for points in it (edges overlapping the bucket's row band
and reaching its right side). A point falls in exactly one bucket, so the join is an
equi-join on the bucket with the exact test in the join condition: inside means an odd
number of edge crossings of a ray towards +x, and not on an edge (boundaries excluded).

Polygon tables are fixed-size dimensions. They are broadcast when their measured size is
under a limit, so the (large, possibly skewed) point side is never shuffled; above the
limit the join falls back to a shuffled equi-join on the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.session import checkpointed
from lavoura.sources.polygons import polygon_edges

DEFAULT_BROADCAST_LIMIT = 512 * 1024 * 1024


def bucket_polygons(prepared: DataFrame, keys: list[str], size: float | Column) -> DataFrame:
    """One row per (polygon, bucket) with the edges relevant to points in that bucket.

    The size may differ by polygon, as an expression of the keys.
    """
    s = F.lit(size)
    with_range = prepared.select(
        *keys, "edges",
        F.floor(F.col("xmin") / s).alias("_bx0"), F.floor(F.col("xmax") / s).alias("_bx1"),
        F.floor(F.col("ymin") / s).alias("_by0"), F.floor(F.col("ymax") / s).alias("_by1"),
    )
    pairs = F.flatten(F.transform(
        F.sequence(F.col("_bx0"), F.col("_bx1")),
        lambda bx: F.transform(F.sequence(F.col("_by0"), F.col("_by1")),
                               lambda by: F.struct(bx.alias("bucket_x"), by.alias("bucket_y"))),
    ))
    cells = with_range.select(*keys, "edges", F.inline(pairs))
    lo_y = F.col("bucket_y") * s
    hi_y = (F.col("bucket_y") + 1) * s
    lo_x = F.col("bucket_x") * s
    relevant = F.filter(
        F.col("edges"),
        lambda e: (F.greatest(e["y1"], e["y2"]) >= lo_y) & (F.least(e["y1"], e["y2"]) <= hi_y)
        & (F.greatest(e["x1"], e["x2"]) >= lo_x),
    )
    return cells.select(*keys, "bucket_x", "bucket_y", relevant.alias("edges"))


def point_bucket(x: Column, y: Column, size: float | Column) -> tuple[Column, Column]:
    s = F.lit(size)
    return F.floor(x / s), F.floor(y / s)


def strictly_inside(x: Column, y: Column, edges: Column, tolerance: float) -> Column:
    """Odd crossing count of the +x ray and not within `tolerance` of any edge."""
    def crosses(e):
        straddles = (e["y1"] > y) != (e["y2"] > y)
        x_at = e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        # A straddling edge is never horizontal, so the division is only done when safe.
        return F.when(straddles, x < x_at).otherwise(F.lit(False))

    def on_edge(e):
        dx = e["x2"] - e["x1"]
        dy = e["y2"] - e["y1"]
        cross = dx * (y - e["y1"]) - dy * (x - e["x1"])
        length = F.sqrt(dx * dx + dy * dy)
        within_x = (x >= F.least(e["x1"], e["x2"]) - tolerance) & (x <= F.greatest(e["x1"], e["x2"]) + tolerance)
        within_y = (y >= F.least(e["y1"], e["y2"]) - tolerance) & (y <= F.greatest(e["y1"], e["y2"]) + tolerance)
        return (F.abs(cross) <= tolerance * length) & within_x & within_y

    odd = (F.size(F.filter(edges, crosses)) % 2) == 1
    return odd & ~F.exists(edges, on_edge)


def polygon_buckets(polygons: DataFrame, keys: list[str], bucket_size: float) -> DataFrame:
    return bucket_polygons(polygon_edges(polygons, keys), keys, bucket_size)


def fitted_buckets(polygons: DataFrame, keys: list[str], default_size: float) -> tuple[DataFrame, float]:
    """Decode the polygons once and cut them into buckets sized to the typical polygon.

    The bucket edge is the median bounding-box extent (an approximate percentile over the
    small polygon table), so each bucket touches a few polygons whatever the grid's cell
    size; `default_size` is used when there is no polygon.
    """
    prepared = checkpointed(polygon_edges(polygons, keys))
    extent = prepared.select(
        F.percentile_approx(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")), 0.5)
    ).first()[0]
    size = float(extent) if extent and extent > 0 else float(default_size)
    return bucket_polygons(prepared, keys, size), size


def levelled_buckets(polygons: DataFrame, keys: list[str]) -> DataFrame:
    """Decode the polygons once and cut each into buckets that suit its own extent.

    The bucket edge is 2 to the power of bucket_level: at most the longer side of the polygon's
    bounding box, and over half of it. So a polygon touches at most nine buckets, however much
    polygons differ in size. Polygons without extent contain no point and are left out.
    """
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    prepared = checkpointed(polygon_edges(polygons, keys)).where(extent > 0) \
        .withColumn("bucket_level", F.floor(F.log2(extent)).cast("int"))
    return bucket_polygons(prepared, [*keys, "bucket_level"], _level_size("bucket_level"))


def _level_size(level: str) -> Column:
    return F.pow(F.lit(2.0), F.col(level))


def estimated_bytes(buckets: DataFrame, keys: list[str]) -> int:
    """Approximate in-memory size of a bucketed polygon table (one small aggregate job)."""
    stats = buckets.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size("edges")), F.lit(0)).alias("edges"),
        *[F.coalesce(F.sum(F.length(F.col(k).cast("string"))), F.lit(0)).alias(f"_len_{i}") for i, k in enumerate(keys)],
    ).first()
    key_bytes = sum(int(stats[f"_len_{i}"]) for i in range(len(keys)))
    return int(stats["rows"]) * 64 + int(stats["edges"]) * 48 + key_bytes


def join_points_to_polygons(points: DataFrame, x: str, y: str, buckets: DataFrame, keys: list[str],
                            bucket_size: float | None = None, how: str = "inner", tolerance: float = 0.0,
                            broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Attach the polygon keys of every polygon strictly containing each point.

    `how` is 'inner' (points in no polygon are dropped) or 'left' (they keep null keys).
    A point inside several overlapping polygons gives one row per polygon.
    Without a bucket_size, the buckets are levelled ones: each point looks into one bucket of
    every level that occurs. Only inner joins can do that.
    """
    levelled = bucket_size is None
    if levelled and how != "inner":
        raise ValueError("levelled buckets serve inner joins only")
    # Decode and cut the polygons once: the size check and the join read the same files.
    buckets = checkpointed(buckets)
    if levelled:
        # One small row per level; there are about as many as grids of different cell size.
        levels = [F.lit(row["bucket_level"]) for row in buckets.select("bucket_level").distinct().collect()]
        points = points.withColumn("_p_level", F.explode(F.array(*levels).cast("array<int>")))
        bucket_size = _level_size("_p_level")
    bx, by = point_bucket(F.col(x), F.col(y), bucket_size)
    pts = points.withColumn("_px_bucket", bx).withColumn("_py_bucket", by)
    right = buckets.select(
        *[F.col(k).alias(f"_poly_{k}") for k in keys],
        F.col("bucket_x").alias("_poly_bx"), F.col("bucket_y").alias("_poly_by"),
        F.col("edges").alias("_poly_edges"), *([F.col("bucket_level").alias("_poly_level")] if levelled else []),
    )
    if estimated_bytes(buckets, keys) <= broadcast_limit:
        right = F.broadcast(right)
    cond = (
        (F.col("_px_bucket") == F.col("_poly_bx")) & (F.col("_py_bucket") == F.col("_poly_by"))
        & strictly_inside(F.col(x), F.col(y), F.col("_poly_edges"), tolerance)
    )
    if levelled:
        cond = (F.col("_p_level") == F.col("_poly_level")) & cond
    joined = pts.join(right, cond, how)
    return joined.drop("_px_bucket", "_py_bucket", "_p_level", "_poly_bx", "_poly_by", "_poly_edges", "_poly_level") \
        .withColumnsRenamed({f"_poly_{k}": k for k in keys})
