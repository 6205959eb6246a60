"""Polygon tables (municipal mesh, user grids) prepared for point-in-polygon joins.

WKB geometries are decoded once per polygon on the executors (mapInPandas over the small,
fixed-size polygon table) into an array of edges and a bounding box; everything after
that is native Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lavoura.functions.wkb import polygon_rings

EDGE_TYPE = StructType([
    StructField("x1", DoubleType()), StructField("y1", DoubleType()),
    StructField("x2", DoubleType()), StructField("y2", DoubleType()),
])


def _edges_of(rings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Edge end points (x1, y1, x2, y2 arrays) of all rings, degenerate edges dropped."""
    starts, ends = [], []
    for ring in rings:
        if len(ring) < 2:
            continue
        a, b = ring[:-1], ring[1:]
        # Close the ring when the closing vertex was left out.
        if not np.array_equal(ring[0], ring[-1]):
            a = np.vstack([a, ring[-1:]])
            b = np.vstack([b, ring[:1]])
        keep = ~((a[:, 0] == b[:, 0]) & (a[:, 1] == b[:, 1]))
        starts.append(a[keep])
        ends.append(b[keep])
    if not starts:
        return None
    a, b = np.vstack(starts), np.vstack(ends)
    if len(a) == 0:
        return None
    return a[:, 0], a[:, 1], b[:, 0], b[:, 1]


def polygon_edges(polygons: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """One row per polygon: the key columns, its edges (all rings) and bounding box.

    Geometries that are not (Multi)Polygons or have no edge are dropped. Decoding runs in
    Python once per polygon, spread over the cores; the edge structs are assembled in Spark.
    """
    key_fields = [polygons.schema[k] for k in keys]
    coords = ("x1", "y1", "x2", "y2")
    schema = StructType(key_fields + [StructField(c, ArrayType(DoubleType())) for c in coords])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {k: [] for k in keys}
            out.update({c: [] for c in coords})
            for i, blob in enumerate(pdf[geometry]):
                edges = _edges_of(polygon_rings(blob))
                if edges is None:
                    continue
                for k in keys:
                    out[k].append(pdf[k].iat[i])
                for c, values in zip(coords, edges):
                    out[c].append(values)
            # Empty columns would lose their list type.
            if out["x1"]:
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    # Polygon tables are small files of much work per row, so they are dealt over all cores.
    cores = polygons.sparkSession.sparkContext.defaultParallelism
    decoded = polygons.select(*keys, geometry).repartition(cores).mapInPandas(decode, schema)
    edges = F.arrays_zip(*[F.col(c) for c in coords])
    return decoded.select(
        *keys,
        edges.cast(ArrayType(EDGE_TYPE)).alias("edges"),
        F.least(F.array_min("x1"), F.array_min("x2")).alias("xmin"),
        F.least(F.array_min("y1"), F.array_min("y2")).alias("ymin"),
        F.greatest(F.array_max("x1"), F.array_max("x2")).alias("xmax"),
        F.greatest(F.array_max("y1"), F.array_max("y2")).alias("ymax"),
    )
