"""Shape-against-area operators: box clipping and circular-zone overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from .spatial import BOX, estimated_bytes, grid_pairs, level_for


def _box_ring(x0: float, y0: float, x1: float, y1: float):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in pts])


def clip_to_box(shapes: DataFrame, lat: float, lon: float, margin: float = 0.04) -> DataFrame:
    """Shapes meeting the square [lon +/- margin] x [lat +/- margin], edges
    included, uncut.  The box test on the stored box columns is pushed to
    the Parquet scan; only surviving rows get the exact test."""
    x0, x1, y0, y1 = lon - margin, lon + margin, lat - margin, lat + margin
    near = shapes.filter((F.col("xmax") >= x0) & (F.col("xmin") <= x1)
                         & (F.col("ymax") >= y0) & (F.col("ymin") <= y1))
    ring = _box_ring(x0, y0, x1, y1)
    ring_edges = G.ring_edges(ring)
    hit = G.ring_meets_shape(ring, ring_edges, F.col("shape"), G.shape_edges(F.col("shape")),
                             G.shape_polygon_edges(F.col("shape")))
    return near.filter(hit)


def zone_pairs(zones: DataFrame, shapes: DataFrame, width: float, strategy: str = "auto", **join_opts) -> DataFrame:
    """(zone, shape) pairs whose polygons share a point, with the total pair
    count on every row.  ``zones``: ignition_id and a closed ``ring`` about
    ``width`` degrees wide; the join uses the one grid level that suits it.
    The smaller side is broadcast if it is small enough.

    The pairs are checkpointed to the shared checkpoint folder so the count
    and the returned rows come from one computation.
    """
    xs = F.transform(F.col("ring"), lambda p: p["x"])
    ys = F.transform(F.col("ring"), lambda p: p["y"])
    areas = zones.select("ignition_id", "ring", G.ring_edges(F.col("ring")).alias("ring_edges"),
                         F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                         F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    areas = areas.withColumns({"mid_x": (F.col("xmin") + F.col("xmax")) / 2, "mid_y": (F.col("ymin") + F.col("ymax")) / 2})
    areas = areas.withColumns(G.ring_discs(F.col("ring_edges"), F.col("mid_x"), F.col("mid_y")))
    buildings = shapes.select("line_id", "shape", "xmin", "ymin", "xmax", "ymax")
    probe, build, key, side = buildings, areas, "line_id", "p_"
    if estimated_bytes(shapes) < estimated_bytes(zones):
        probe, build, key, side = areas, buildings, "ignition_id", "b_"
    # cells well below the zones' width: few of their buildings lie outside the zone
    pairs = grid_pairs(probe, build, probe_key=[key], levels=[level_for(width / 4)], strategy=strategy, **join_opts)
    # Most buildings lie wholly inside or outside: only those near the ring need all edges.
    nearest, farthest = G.box_distances(*[F.col(side + c) for c in BOX], F.col("mid_x"), F.col("mid_y"))
    shape = F.col("shape")
    exact = G.ring_meets_shape(F.col("ring"), F.col("ring_edges"), shape, G.shape_edges(shape), G.shape_polygon_edges(shape))
    hit = F.when(nearest > F.col("outer_radius"), False).when(farthest < F.col("inner_radius"), True).otherwise(exact)
    found = pairs.filter(hit).select("ignition_id", "line_id").checkpoint()
    total = found.count()
    return found.withColumn("pair_count", F.lit(total).cast("long"))
