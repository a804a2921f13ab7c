"""Planar geometry as Spark column expressions.

A point is ``struct<x:double,y:double>`` (x = longitude, y = latitude).  A
shape is ``array<array<array<point>>>``: polygons, each a list of closed
rings (outer ring first, holes after), each a list of vertices.  Every
predicate here is planar in degrees and runs JVM-side through built-in and
higher-order functions, so no Python worker is involved.

Edges are precomputed once per shape as ``array<struct<ax,ay,bx,by>>`` (per
polygon for containment tests) and reused by every candidate pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
SHAPE = T.ArrayType(T.ArrayType(RING))
EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("ax", "ay", "bx", "by")])

# Mean Earth radius used to turn metres into degrees of arc.
EARTH_RADIUS_M = 6378137.0


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


# --------------------------------------------------------------------------
# boxes, edges, centroids


def shape_box(shape: Column) -> dict[str, Column]:
    """xmin, ymin, xmax, ymax over all vertices of a shape."""
    pts = F.flatten(F.flatten(shape))
    return {
        "xmin": F.array_min(F.transform(pts, lambda p: p["x"])),
        "ymin": F.array_min(F.transform(pts, lambda p: p["y"])),
        "xmax": F.array_max(F.transform(pts, lambda p: p["x"])),
        "ymax": F.array_max(F.transform(pts, lambda p: p["y"])),
    }


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of one ring."""
    return F.when(F.size(ring) >= 2, F.transform(
        F.sequence(F.lit(1), F.size(ring) - 1),
        lambda i: F.struct(ring[i - 1]["x"].alias("ax"), ring[i - 1]["y"].alias("ay"),
                           ring[i]["x"].alias("bx"), ring[i]["y"].alias("by")),
    )).otherwise(F.array().cast(T.ArrayType(EDGE)))


def polygon_edges(polygon: Column) -> Column:
    return F.flatten(F.transform(polygon, ring_edges))


def shape_edges(shape: Column) -> Column:
    """All edges of all rings of all polygons."""
    return F.flatten(F.transform(shape, polygon_edges))


def shape_polygon_edges(shape: Column) -> Column:
    """Edges grouped per polygon: ``array<array<edge>>``."""
    return F.transform(shape, polygon_edges)


def first_vertex(poly: Column) -> tuple[Column, Column]:
    """x and y of a polygon's first vertex; null for an empty polygon."""
    vertex = F.get(F.get(poly, F.lit(0)), F.lit(0))
    return vertex["x"], vertex["y"]


def _ring_area_terms(ring: Column) -> Column:
    """(2*area, 6*area*cx, 6*area*cy) of a ring, computed relative to its
    first vertex to avoid cancellation on small outlines far from 0."""
    edges = ring_edges(ring)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc, e):
        x0 = F.get(ring, F.lit(0))["x"]
        y0 = F.get(ring, F.lit(0))["y"]
        ax = e["ax"] - x0
        ay = e["ay"] - y0
        bx = e["bx"] - x0
        by = e["by"] - y0
        cross = ax * by - bx * ay
        return F.struct((acc["a"] + cross).alias("a"),
                        (acc["cx"] + (ax + bx) * cross).alias("cx"),
                        (acc["cy"] + (ay + by) * cross).alias("cy"))

    def finish(s):
        x0, y0 = (F.coalesce(F.get(ring, F.lit(0))[c], F.lit(0.0)) for c in "xy")  # an empty ring has no area
        return F.struct(s["a"].alias("a"), (s["cx"] + 3.0 * x0 * s["a"]).alias("cx"),
                        (s["cy"] + 3.0 * y0 * s["a"]).alias("cy"))

    return F.aggregate(edges, zero, step, finish)


def shape_centroid(shape: Column) -> Column:
    """Area centroid (holes subtracted, polygons weighted by area), or null
    when the total area is zero.

    Each ring contributes its area with the sign that makes the outer ring
    positive and holes negative, whatever their winding in the file.
    """
    def poly_terms(polygon):
        raw = F.transform(polygon, _ring_area_terms)
        return F.transform(raw, lambda t, idx: F.struct(
            (t["a"] * F.signum(t["a"]) * F.when(idx == 0, 1.0).otherwise(-1.0)).alias("a"),
            (t["cx"] * F.signum(t["a"]) * F.when(idx == 0, 1.0).otherwise(-1.0)).alias("cx"),
            (t["cy"] * F.signum(t["a"]) * F.when(idx == 0, 1.0).otherwise(-1.0)).alias("cy")))

    terms = F.flatten(F.transform(shape, poly_terms))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(
        terms, zero,
        lambda acc, t: F.struct((acc["a"] + t["a"]).alias("a"), (acc["cx"] + t["cx"]).alias("cx"),
                                (acc["cy"] + t["cy"]).alias("cy")),
        lambda tot: F.when(tot["a"] != 0.0, F.struct((tot["cx"] / (3.0 * tot["a"])).alias("x"),
                                                     (tot["cy"] / (3.0 * tot["a"])).alias("y"))))


# --------------------------------------------------------------------------
# predicates


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_meet(e: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Closed segments e and (a, b) share at least one point (touching counts)."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], ax, ay)
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], bx, by)
    o3 = _orient(ax, ay, bx, by, e["ax"], e["ay"])
    o4 = _orient(ax, ay, bx, by, e["bx"], e["by"])
    boxes = ((F.greatest(F.least(e["ax"], e["bx"]), F.least(ax, bx)) <= F.least(F.greatest(e["ax"], e["bx"]), F.greatest(ax, bx)))
             & (F.greatest(F.least(e["ay"], e["by"]), F.least(ay, by)) <= F.least(F.greatest(e["ay"], e["by"]), F.greatest(ay, by))))
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return ((cross == 0.0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))


def crossings_odd(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd rule: a ray to +x from the point crosses the edges an odd
    number of times."""
    hits = F.filter(edges, lambda e: ((e["ay"] > py) != (e["by"] > py))
                    & (px < (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]))
    return (F.size(hits) % 2) == 1


def shape_contains_point(poly_edges: Column, px: Column, py: Column) -> Column:
    """Point strictly inside some polygon (inside its outer ring, outside its
    holes) and on none of that polygon's edges or vertices."""
    return F.exists(poly_edges, lambda pe: crossings_odd(pe, px, py)
                    & ~F.exists(pe, lambda e: on_edge(e, px, py)))


def point_in_filled_shape(poly_edges: Column, px: Column, py: Column) -> Column:
    """Point inside the filled area of some polygon by the even-odd rule
    (boundary undecided; callers test edges separately)."""
    return F.exists(poly_edges, lambda pe: crossings_odd(pe, px, py))


def point_in_triangle(px, py, x1, y1, x2, y2, x3, y3) -> Column:
    """Point inside or on a triangle of either winding; one without area is a
    line or a point, and holds only what lies on it."""
    d1 = _orient(x1, y1, x2, y2, px, py)
    d2 = _orient(x2, y2, x3, y3, px, py)
    d3 = _orient(x3, y3, x1, y1, px, py)
    has_neg = (d1 < 0) | (d2 < 0) | (d3 < 0)
    has_pos = (d1 > 0) | (d2 > 0) | (d3 > 0)
    in_box = (px.between(F.least(x1, x2, x3), F.greatest(x1, x2, x3))
              & py.between(F.least(y1, y2, y3), F.greatest(y1, y2, y3)))
    return ~(has_neg & has_pos) & in_box


def triangle_meets_shape(shape: Column, edges: Column, poly_edges: Column,
                         x1, y1, x2, y2, x3, y3) -> Column:
    """A triangle and a shape share at least one point.

    True when some polygon's first vertex lies in the triangle (shape inside
    or touching), when any triangle edge meets any shape edge, or when the
    triangle's first vertex lies in the filled shape (triangle inside).  A
    triangle wholly inside a hole meets none of these.
    """
    first_inside = F.exists(shape, lambda poly: point_in_triangle(
        *first_vertex(poly), x1, y1, x2, y2, x3, y3))
    edge_hit = F.exists(edges, lambda e: segments_meet(e, x1, y1, x2, y2)
                        | segments_meet(e, x2, y2, x3, y3) | segments_meet(e, x3, y3, x1, y1))
    return F.coalesce(first_inside, F.lit(False)) | edge_hit | point_in_filled_shape(poly_edges, x1, y1)


def outline_points(shape: Column) -> dict[str, Column]:
    """Four vertices spread over the first polygon's outer ring, as the columns
    vx0, vy0 ... vx3, vy3; null for an empty polygon."""
    ring = F.get(F.get(shape, F.lit(0)), F.lit(0))
    return {f"v{c}{k}": F.get(ring, F.floor(F.size(ring) * k / 4).cast("int"))[c] for k in range(4) for c in "xy"}


def triangle_sides(x1, y1, x2, y2, x3, y3) -> dict[str, Column]:
    """Per side k of a triangle, its unit normal into the triangle (side<k>_x, side<k>_y).

    A point whose product with the normal is below side<k>_low lies clearly beyond that
    side, and one above all three side<k>_high clearly in the triangle; the margin is far
    above rounding errors.  All are NaN for a triangle without area, which settles nothing."""
    corners, out = [(x1, y1), (x2, y2), (x3, y3)], {}
    margin = 1e-9 * (1 + F.greatest(*[F.abs(c) for corner in corners for c in corner]))
    for k in range(3):
        (ax, ay), (bx, by), (cx, cy) = corners[k], corners[(k + 1) % 3], corners[(k + 2) % 3]
        nx, ny = by - ay, ax - bx
        turn = F.signum(nx * (cx - ax) + ny * (cy - ay))
        length = F.when(turn != 0, F.hypot(nx, ny) * turn)
        nx, ny = nx / length, ny / length
        value = {"x": nx, "y": ny, "low": nx * ax + ny * ay - margin, "high": nx * ax + ny * ay + margin}
        out |= {f"side{k}_{name}": F.coalesce(v, F.lit(math.nan)) for name, v in value.items()}
    return out


def ring_discs(ring_edge_list: Column, px: Column, py: Column) -> dict[str, Column]:
    """``inner_radius``: a disc around the point that the ring holds, 0 if the point is
    outside; ``outer_radius``: one that holds the ring.  Both leave room for rounding."""
    def to_edge(e):
        dx, dy, ax, ay = e["bx"] - e["ax"], e["by"] - e["ay"], px - e["ax"], py - e["ay"]
        length = dx * dx + dy * dy
        at = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (ax * dx + ay * dy) / length))).otherwise(0.0)
        return F.hypot(ax - at * dx, ay - at * dy)

    inner = F.array_min(F.transform(ring_edge_list, to_edge)) - 1e-9
    outer = F.array_max(F.transform(ring_edge_list, lambda e: F.hypot(e["ax"] - px, e["ay"] - py))) + 1e-9
    return {"inner_radius": F.when(crossings_odd(ring_edge_list, px, py), inner).otherwise(0.0), "outer_radius": outer}


def box_distances(xmin, ymin, xmax, ymax, px, py) -> tuple[Column, Column]:
    """The least and the greatest distance from a point to a box."""
    zero = F.lit(0.0)
    return (F.hypot(F.greatest(zero, xmin - px, px - xmax), F.greatest(zero, ymin - py, py - ymax)),
            F.hypot(F.greatest(px - xmin, xmax - px), F.greatest(py - ymin, ymax - py)))


def ring_meets_shape(ring: Column, ring_edge_list: Column, shape: Column, edges: Column,
                     poly_edges: Column) -> Column:
    """A closed ring (a simple polygon without holes) and a shape share at
    least one point."""
    first_in_ring = F.exists(shape, lambda poly: crossings_odd(
        ring_edge_list, *first_vertex(poly)))
    edge_hit = F.exists(edges, lambda e: F.exists(
        ring_edge_list, lambda z: segments_meet(e, z["ax"], z["ay"], z["bx"], z["by"])))
    ring_in_shape = point_in_filled_shape(poly_edges, *(F.get(ring, F.lit(0))[c] for c in "xy"))
    return F.coalesce(first_in_ring, F.lit(False)) | edge_hit | ring_in_shape


# --------------------------------------------------------------------------
# constructions


def wind_cone(lat: Column, lon: Column, mph: Column, direction: Column,
              base_m: float = 500.0, gain: float = 0.1, half_angle: float = 30.0) -> dict[str, Column]:
    """Downwind triangle of a fire.

    Reach L = base_m * (1 + gain * mph) metres; the cone points to
    (direction + 180) mod 360, so a wind *from* the north blows south.  Null
    wind counts as calm from the north.  Vertices sit at bearings
    heading +/- half_angle, at L converted to degrees of arc, with the
    longitude offset widened by 1 / cos(latitude).
    """
    speed = F.coalesce(mph, F.lit(0.0))
    heading = F.pmod(F.coalesce(direction, F.lit(0.0)) + 180.0, F.lit(360.0))
    reach = base_m * (1.0 + gain * speed)
    arc = F.degrees(reach / EARTH_RADIUS_M)
    coslat = F.cos(F.radians(lat))
    b2 = F.radians(heading + half_angle)
    b3 = F.radians(heading - half_angle)
    return {
        "heading_deg": heading,
        "reach_m": reach,
        "x2": lon + arc * F.sin(b2) / coslat,
        "y2": lat + arc * F.cos(b2),
        "x3": lon + arc * F.sin(b3) / coslat,
        "y3": lat + arc * F.cos(b3),
    }


def circle_ring(x: Column, y: Column, radius: float, sides: int = 32) -> Column:
    """Regular polygon inscribed in a circle, closed (sides + 1 vertices)."""
    step = 2.0 * math.pi / sides
    return F.transform(F.sequence(F.lit(0), F.lit(sides)), lambda k: F.struct(
        (x + radius * F.cos(F.when(k == sides, F.lit(0)).otherwise(k) * step)).alias("x"),
        (y + radius * F.sin(F.when(k == sides, F.lit(0)).otherwise(k) * step)).alias("y")))


# --------------------------------------------------------------------------
# text output


def format_coord(v: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form."""
    s = v.cast("string")
    # Exponent form, d.dddE-x: move the point in the text, as no decimal type holds all doubles.
    digits = F.regexp_replace(F.regexp_extract(s, r"(\d+(\.\d+)?)E", 1), r"\.(0$)?", "")
    places = F.regexp_extract(s, r"E(.+)", 1).try_cast("int")
    moved = (F.when(places < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits))
             .when(F.length(digits) <= places + 1, F.rpad(digits, places + 1, "0"))
             .otherwise(F.concat(F.substr(digits, F.lit(1), places + 1), F.lit("."), F.substr(digits, places + 2))))
    return F.when(F.instr(s, "E") > 0, F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), moved)
                  ).otherwise(F.regexp_replace(s, r"\.0$", ""))


def distance_to_shape(poly_edges: Column, px: Column, py: Column) -> Column:
    """Planar distance from a point to a shape's area, in degrees of latitude: degrees of
    longitude shrink with the cosine of the point's latitude.  0 inside and on an edge;
    null for a shape without edges."""
    shrink = F.cos(F.radians(py))

    def to_edge(e):
        ax, ay, bx, by = (e["ax"] - px) * shrink, e["ay"] - py, (e["bx"] - px) * shrink, e["by"] - py
        dx, dy = bx - ax, by - ay
        length = dx * dx + dy * dy
        at = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / length))).otherwise(0.0)
        return F.hypot(ax + at * dx, ay + at * dy)

    nearest = F.array_min(F.transform(F.flatten(poly_edges), to_edge))
    return F.when(shape_contains_point(poly_edges, px, py), 0.0).otherwise(nearest)


def _ring_wkt(ring: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(
        ring, lambda p: F.concat(format_coord(p["x"]), F.lit(" "), format_coord(p["y"]))), ", "), F.lit(")"))


def _polygon_wkt(polygon: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(polygon, _ring_wkt), ", "), F.lit(")"))


def shape_wkt(shape: Column, multi: Column) -> Column:
    """WKT of a shape: POLYGON for a single polygon that was not written as
    a multipolygon, else MULTIPOLYGON."""
    return F.when(multi | (F.size(shape) != 1),
                  F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(shape, _polygon_wkt), ", "), F.lit(")"))
                  ).otherwise(F.concat(F.lit("POLYGON "), _polygon_wkt(shape[0])))


def point_wkt(x: Column, y: Column) -> Column:
    return F.concat(F.lit("POINT ("), format_coord(x), F.lit(" "), format_coord(y), F.lit(")"))
