"""Well-known binary for shape columns.

Spark has no enabled built-in that exposes WKB coordinates, so encoding and
decoding run as Arrow-batched pandas UDFs: small per-row helpers over the
byte layout (ISO WKB, little-endian out; either byte order in).
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import SHAPE

_POLYGON, _MULTIPOLYGON = 3, 6


def _encode_polygon(poly) -> bytes:
    out = [struct.pack("<BII", 1, _POLYGON, len(poly))]
    for ring in poly:
        out.append(struct.pack("<I", len(ring)))
        out.append(b"".join(struct.pack("<dd", p["x"], p["y"]) for p in ring))
    return b"".join(out)


def encode(shape, multi: bool) -> bytes | None:
    if shape is None:
        return None
    if multi or len(shape) != 1:
        return struct.pack("<BII", 1, _MULTIPOLYGON, len(shape)) + b"".join(_encode_polygon(p) for p in shape)
    return _encode_polygon(shape[0])


def _read_polygon(buf: bytes, off: int):
    order = "<" if buf[off] == 1 else ">"
    kind = struct.unpack_from(order + "I", buf, off + 1)[0] % 1000
    if kind != _POLYGON:
        raise ValueError("not a polygon")
    n_rings = struct.unpack_from(order + "I", buf, off + 5)[0]
    off += 9
    rings = []
    for _ in range(n_rings):
        n = struct.unpack_from(order + "I", buf, off)[0]
        off += 4
        pts = struct.unpack_from(order + "d" * (2 * n), buf, off)
        off += 16 * n
        rings.append([{"x": pts[2 * i], "y": pts[2 * i + 1]} for i in range(n)])
    return rings, off


def decode(buf) -> list | None:
    if buf is None:
        return None
    try:
        buf = bytes(buf)
        order = "<" if buf[0] == 1 else ">"
        kind = struct.unpack_from(order + "I", buf, 1)[0] % 1000
        if kind == _POLYGON:
            poly, end = _read_polygon(buf, 0)
            return [poly] if end == len(buf) else None
        if kind == _MULTIPOLYGON:
            n = struct.unpack_from(order + "I", buf, 5)[0]
            off, polys = 9, []
            for _ in range(n):
                poly, off = _read_polygon(buf, off)
                polys.append(poly)
            return polys if off == len(buf) else None
    except (struct.error, IndexError, ValueError):
        return None
    return None


def _encode_series(shapes: pd.Series, multi: pd.Series) -> pd.Series:
    return pd.Series([encode(s, bool(m)) for s, m in zip(shapes, multi)])


def _decode_series(buf: pd.Series) -> pd.Series:
    return pd.Series([decode(b) for b in buf])


def shape_to_wkb(shape: Column, multi: Column) -> Column:
    _ship()
    return F.pandas_udf(_encode_series, T.BinaryType())(shape, multi)


def wkb_to_shape(buf: Column) -> Column:
    _ship()
    return F.pandas_udf(_decode_series, SHAPE)(buf)


def _ship() -> None:
    from pyspark.sql import SparkSession

    from ..plans.shipping import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
