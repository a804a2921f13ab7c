"""The nearest shape to each point, however far away.

Shapes lie in small grid cells, which lie in ever larger ones, up to one that holds
all.  The search goes down from there.  In each round a cell is left out for a point
when its nearest corner is farther than another cell's farthest one, so a point
keeps a few cells whatever their number, and finally meets the shapes of those few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from .spatial import BOX

SMALLEST_CELL = 0.001   # degrees
FAN = 8                 # cells of one level side by side in one of the next
LEVELS = 7
METRES_PER_DEGREE = 3.141592653589793 / 180 * G.EARTH_RADIUS_M


def _box_distances() -> tuple[Column, Column]:
    """From the point (x, y) to the nearest and to the farthest place of the row's box."""
    x, y, shrink = F.col("x"), F.col("y"), F.cos(F.radians("y"))
    apart = [F.greatest(F.lit(0.0), F.col("xmin") - x, x - F.col("xmax")) * shrink,
             F.greatest(F.lit(0.0), F.col("ymin") - y, y - F.col("ymax"))]
    across = [F.greatest(F.abs(F.col("xmin") - x), F.abs(F.col("xmax") - x)) * shrink,
              F.greatest(F.abs(F.col("ymin") - y), F.abs(F.col("ymax") - y))]
    return F.hypot(*apart), F.hypot(*across)


def nearest_shapes(points: DataFrame, shapes: DataFrame, key: list[str]) -> DataFrame:
    """``points`` (``key`` columns, x, y and others) with ``line_id`` and ``distance_m`` of
    the nearest of ``shapes`` (line_id, shape and box), ties to the smallest line_id.

    Distances are planar, see :func:`geometry.distance_to_shape`.  Shapes without vertices
    are never nearest; without any other, both columns are null."""
    middle = [(F.col(a) / 2 + F.col(b) / 2) / SMALLEST_CELL for a, b in (("xmin", "xmax"), ("ymin", "ymax"))]
    placed = shapes.filter(F.col("xmin").isNotNull()).select(
        "line_id", "shape", *BOX, *[F.floor(m).alias(c) for m, c in zip(middle, ("cx", "cy"))])
    extent = [F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")]
    levels = [placed.groupBy("cx", "cy").agg(*extent)]
    for _ in range(LEVELS - 1):
        levels.append(levels[-1].groupBy(*[F.floor(F.col(c) / FAN).alias(c) for c in ("cx", "cy")]).agg(*extent))

    near, far = _box_distances()
    found = points.select(*key, "x", "y", F.lit(0).cast("long").alias("in_x"), F.lit(0).cast("long").alias("in_y"))
    for number, cells in reversed(list(enumerate(levels))):
        above = [(F.floor(F.col(c) / FAN) if number < LEVELS - 1 else F.lit(0).cast("long")).alias(i)
                 for c, i in (("cx", "in_x"), ("cy", "in_y"))]
        met = found.join(cells.select("*", *above), ["in_x", "in_y"])
        met = met.select(*key, "x", "y", "cx", "cy", near.alias("near"), F.min(far).over(Window.partitionBy(*key)).alias("reach"))
        found = met.filter(F.col("near") <= F.col("reach") * (1 + 1e-9)).select(
            *key, "x", "y", F.col("cx").alias("in_x"), F.col("cy").alias("in_y"), "reach")
    candidates = found.join(placed.withColumnsRenamed({"cx": "in_x", "cy": "in_y"}), ["in_x", "in_y"]).filter(
        near <= F.col("reach") * (1 + 1e-9))
    away = G.distance_to_shape(G.shape_polygon_edges(F.col("shape")), F.col("x"), F.col("y"))
    best = (candidates.select(*key, F.struct(away.alias("away"), "line_id").alias("shape")).filter("shape.away IS NOT NULL")
            .groupBy(*key).agg(F.min("shape").alias("nearest")))
    return points.join(best, key, "left").select(
        *points.columns, "nearest.line_id", (F.col("nearest.away") * METRES_PER_DEGREE).alias("distance_m"))
