"""Building footprints: GeoJSON feature lines in, shape tables out.

Footprints arrive as the lines of GeoJSON FeatureCollection files, one
Feature per line with list punctuation around it.  ``extract_features``
isolates the features, ``parse_shapes`` turns Polygon and MultiPolygon
geometry into the shape column (``array<array<array<struct<x,y>>>>``) with
its bounding box, and ``write_shapes`` / ``read_shapes`` store shape tables
as WKT text or WKB binary and read them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..functions.columns import materialize
from ..functions.json_text import is_object

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
_POLY = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTI = T.ArrayType(_POLY)


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def feature_text(value: Column) -> Column:
    """A line with surrounding white space and one trailing comma removed,
    and a trailing ``]}`` (the collection closer) removed only when the rest
    is not valid JSON on its own."""
    t = F.regexp_replace(_strip_ws(value), r",$", "")
    closed = F.regexp_replace(F.regexp_replace(t, r"\]\}$", ""), r"\s+$", "")
    # A valid object ending in "]}" never stays valid without those two
    # characters, and a valid object followed by "]}" always does, so the
    # closer goes exactly when the shortened text parses.
    return F.when(t.endswith("]}") & is_object(closed), closed).otherwise(t)


def extract_features(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """One row per line holding a complete GeoJSON Feature (any geometry)."""
    staged = materialize(lines, {"feature": feature_text(F.col("value"))}, keep=list(keep))
    staged = materialize(staged, {"__type": F.when(
        is_object(F.col("feature")), F.from_json(F.col("feature"), _FEATURE)["type"])})
    return staged.filter(F.col("__type") == "Feature").drop("__type")


def _positions_ok(rings_of_positions: Column) -> Column:
    """Every position has at least two non-null numbers."""
    return F.forall(rings_of_positions, lambda ring: F.forall(
        ring, lambda p: (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull()))


def _to_points(rings: Column) -> Column:
    return F.transform(rings, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))


def parse_shapes(features: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Polygon and MultiPolygon features to shapes with bounding boxes.

    Adds ``shape``, ``multi`` (written as a MultiPolygon), ``geom_type`` and
    the four box columns; other geometries, null geometry and non-numeric
    coordinates give no row.  Coordinates are read as the double nearest
    their decimal text.
    """
    geom = F.from_json(F.col("feature"), _FEATURE)["geometry"]
    staged = materialize(features, {"geom_type": geom["type"], "__coords": geom["coordinates"]}, keep=list(keep))
    staged = staged.filter(F.col("geom_type").isin("Polygon", "MultiPolygon"))
    # each row's coordinates are parsed once, with the schema of its type
    staged = materialize(staged, {
        "__poly": F.when(F.col("geom_type") == "Polygon", F.from_json(F.col("__coords"), _POLY)),
        "__multi": F.when(F.col("geom_type") == "MultiPolygon", F.from_json(F.col("__coords"), _MULTI))},
        keep=[*keep, "geom_type"])
    poly, multi = F.col("__poly"), F.col("__multi")
    shaped = staged.select(
        *keep, "geom_type",
        F.when(F.col("geom_type") == "Polygon",
               F.when(_positions_ok(poly), F.array(_to_points(poly))))
        .otherwise(F.when(F.forall(multi, _positions_ok), F.transform(multi, _to_points)))
        .alias("shape"))
    shaped = shaped.filter(F.col("shape").isNotNull()
                           & (F.size(F.flatten(F.flatten(F.col("shape")))) > 0))
    shaped = materialize(shaped, {"shape": F.col("shape")})
    box = G.shape_box(F.col("shape"))
    return shaped.select(*keep, "geom_type", (F.col("geom_type") == "MultiPolygon").alias("multi"),
                         "shape", *[box[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")])


def footprint_shapes(lines: DataFrame) -> DataFrame:
    """Footprint lines straight to shapes: line_id, geom_type, multi, shape, box."""
    return parse_shapes(extract_features(lines, keep=("line_id",)), keep=("line_id",))


def shape_stats(shapes: DataFrame) -> DataFrame:
    """Counts of polygons, rings and listed positions per shape."""
    s = F.col("shape")
    return shapes.select(
        "line_id", "geom_type",
        F.size(s).alias("n_polygons"),
        F.size(F.flatten(s)).alias("n_rings"),
        F.size(F.flatten(F.flatten(s))).alias("n_vertices"),
        "xmin", "ymin", "xmax", "ymax")


# --------------------------------------------------------------------------
# storage


def with_wkt(shapes: DataFrame, out: str = "wkt") -> DataFrame:
    return shapes.withColumn(out, G.shape_wkt(F.col("shape"), F.col("multi")))


def write_shapes(shapes: DataFrame, path: str, encoding: str = "wkt",
                 keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Replace the shape table at ``path`` (a new version, see
    ``versions.py``); returns the table as written.

    ``wkt`` stores a ``wkt`` text column, ``wkb`` a ``geometry`` binary
    column (little-endian ISO WKB), ``native`` the shape column itself.
    The box columns are always kept so readers can prune by location.
    """
    box = ["xmin", "ymin", "xmax", "ymax"]
    if encoding == "wkt":
        out = with_wkt(shapes).select(*keep, "wkt", *box)
    elif encoding == "wkb":
        from .wkb import shape_to_wkb
        out = shapes.select(*keep, shape_to_wkb(F.col("shape"), F.col("multi")).alias("geometry"), *box)
    elif encoding == "native":
        out = shapes.select(*keep, "multi", "shape", *box)
    else:
        raise ValueError(f"unknown shape encoding {encoding!r}")
    from .versions import write_version
    return out.sparkSession.read.parquet(write_version(out.write, path))


_WKT_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def shapes_from_wkt(wkt: Column) -> Column:
    """POLYGON / MULTIPOLYGON text to a shape; null when unreadable.

    The text is rewritten into the JSON array form of the coordinates and
    parsed with an explicit schema, so no per-row Python runs.
    """
    t = _strip_ws(wkt)
    up = F.upper(t)
    body = F.regexp_replace(t, r"^[A-Za-z]+\s*", "")
    num_pair = rf"({_WKT_NUM})\s+({_WKT_NUM})"
    js = F.regexp_replace(body, num_pair, "[$1,$2]")
    js = F.regexp_replace(F.regexp_replace(js, r"\(", "["), r"\)", "]")
    js = F.regexp_replace(js, r"\s+", "")
    valid_chars = js.rlike(r"^[\[\],0-9eE.+\-]*$")
    poly = F.from_json(js, _POLY)
    multi = F.from_json(js, _MULTI)
    as_poly = F.when(poly.isNotNull() & _positions_ok(poly), F.array(_to_points(poly)))
    as_multi = F.when(multi.isNotNull() & F.forall(multi, _positions_ok), F.transform(multi, _to_points))
    return F.when(valid_chars & up.startswith("POLYGON"), as_poly) \
        .when(valid_chars & up.startswith("MULTIPOLYGON"), as_multi)


def read_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored geometry table from its WKB ``geometry`` column, or else
    its WKT ``wkt`` column, into shapes with bounding boxes.  Rows whose
    geometry is null or unreadable give no row.  ``path`` is a table folder,
    or a versioned table whose newest version is read."""
    from .versions import current_version
    df = spark.read.parquet(current_version(spark, path) or path)
    return shapes_from_stored(df)


def shapes_from_stored(df: DataFrame) -> DataFrame:
    if "geometry" in df.columns:
        from .wkb import wkb_to_shape
        shaped = df.withColumn("shape", wkb_to_shape(F.col("geometry")))
    elif "wkt" in df.columns:
        shaped = df.withColumn("shape", shapes_from_wkt(F.col("wkt")))
    else:
        raise ValueError("no geometry or wkt column")
    shaped = shaped.filter(F.col("shape").isNotNull() & (F.size(F.flatten(F.flatten(F.col("shape")))) > 0))
    box = G.shape_box(F.col("shape"))
    return shaped.select("shape", *[box[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")])
