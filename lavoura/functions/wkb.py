"""Well-known binary (WKB) geometry helpers.

Geometry type checks are native column expressions. Decoding polygon rings runs in Python
once per polygon (polygon tables are small, fixed-size dimensions) and encoding point
WKB is an Arrow-batched pandas UDF used only when points are written out.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

_WKB_POINT, _WKB_POLYGON, _WKB_MULTIPOLYGON = 1, 3, 6


def geometry_type_code(g: Column) -> Column:
    """Base WKB geometry type (1 point, 3 polygon, 6 multipolygon, ...), null if unreadable.

    Handles both byte orders, ISO Z/M codes (1003, 2003, 3003) and EWKB flag bits.
    """
    order = F.hex(F.substring(g, 1, 1))
    le = F.concat(*[F.hex(F.substring(g, i, 1)) for i in (5, 4, 3, 2)])
    be = F.hex(F.substring(g, 2, 4))
    hex_code = F.when(order == "01", le).when(order == "00", be)
    code = F.conv(hex_code, 16, 10).cast("bigint").bitwiseAND(F.lit(0x0FFFFFFF))
    return F.when(F.length(g) >= 5, code % 1000)


def is_polygonal(g: Column) -> Column:
    """True when the geometry is a WKB Polygon or MultiPolygon; false for null or others."""
    return F.coalesce(geometry_type_code(g).isin(_WKB_POLYGON, _WKB_MULTIPOLYGON), F.lit(False))


def _read_header(buf: bytes, pos: int) -> tuple[str, int, bool, int]:
    endian = "<" if buf[pos] == 1 else ">"
    (code,) = struct.unpack_from(endian + "I", buf, pos + 1)
    pos += 5
    has_srid = bool(code & 0x20000000)
    has_z = bool(code & 0x80000000) or (code & 0x0FFFFFFF) // 1000 in (1, 3)
    has_m = bool(code & 0x40000000) or (code & 0x0FFFFFFF) // 1000 in (2, 3)
    if has_srid:
        pos += 4
    dims = 2 + int(has_z) + int(has_m)
    return endian, (code & 0x0FFFFFFF) % 1000, dims, pos


def _read_polygon(buf: bytes, pos: int, endian: str, dims: int, rings: list) -> int:
    (nrings,) = struct.unpack_from(endian + "I", buf, pos)
    pos += 4
    for _ in range(nrings):
        (npts,) = struct.unpack_from(endian + "I", buf, pos)
        pos += 4
        pts = np.frombuffer(buf, dtype=np.dtype(endian + "f8"), count=npts * dims, offset=pos)
        rings.append(pts.reshape(npts, dims)[:, :2].astype(np.float64))
        pos += 8 * npts * dims
    return pos


def polygon_rings(buf: bytes | None) -> list[np.ndarray]:
    """Rings (n x 2 arrays of x, y) of a WKB Polygon or MultiPolygon; [] for other input."""
    if buf is None or len(buf) < 5:
        return []
    buf = bytes(buf)
    endian, kind, dims, pos = _read_header(buf, 0)
    rings: list[np.ndarray] = []
    if kind == _WKB_POLYGON:
        _read_polygon(buf, pos, endian, dims, rings)
    elif kind == _WKB_MULTIPOLYGON:
        (nparts,) = struct.unpack_from(endian + "I", buf, pos)
        pos += 4
        for _ in range(nparts):
            part_endian, part_kind, part_dims, pos = _read_header(buf, pos)
            if part_kind != _WKB_POLYGON:
                return []
            pos = _read_polygon(buf, pos, part_endian, part_dims, rings)
    return rings


def polygon_wkb(rings: list[list[tuple[float, float]]]) -> bytes:
    """Little-endian WKB Polygon from rings of (x, y) pairs (used to build test input)."""
    out = [struct.pack("<BII", 1, _WKB_POLYGON, len(rings))]
    for ring in rings:
        out.append(struct.pack("<I", len(ring)))
        out.append(np.asarray(ring, dtype="<f8").tobytes())
    return b"".join(out)


def multipolygon_wkb(polygons: list[list[list[tuple[float, float]]]]) -> bytes:
    return struct.pack("<BII", 1, _WKB_MULTIPOLYGON, len(polygons)) + b"".join(
        polygon_wkb(p) for p in polygons
    )


_POINT_DTYPE = np.dtype([("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")])


@pandas_udf(BinaryType())
def point_wkb(x: pd.Series, y: pd.Series) -> pd.Series:
    """Little-endian WKB Point per row (null when either coordinate is null)."""
    n = len(x)
    rec = np.zeros(n, dtype=_POINT_DTYPE)
    rec["order"] = 1
    rec["kind"] = _WKB_POINT
    rec["x"] = x.to_numpy(dtype="float64", na_value=np.nan)
    rec["y"] = y.to_numpy(dtype="float64", na_value=np.nan)
    offsets = np.arange(0, (n + 1) * _POINT_DTYPE.itemsize, _POINT_DTYPE.itemsize, dtype=np.int32)
    missing = (x.isna() | y.isna()).to_numpy()
    validity = None
    if missing.any():
        validity = pa.py_buffer(np.packbits(~missing, bitorder="little"))
    arr = pa.Array.from_buffers(
        pa.binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(rec.tobytes())]
    )
    return arr.to_pandas()
