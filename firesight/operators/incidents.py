"""Fire incidents: detections that chains of nearness in space and time hold together.

Positions are points on a sphere, in cells so small that all in one cell are near each
other; with time slots as long as the allowed gap, so is everything in one cell and slot.
Such a group is one node of the graph, however many detections it has.  Groups in
neighbouring cells are linked when two of their positions are near enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import EARTH_RADIUS_M
from .components import component_ids

CELL = ["cell_x", "cell_y", "cell_z", "slot"]


def sphere_point(lat: Column, lon: Column) -> list[Column]:
    """A position as x, y, z in metres from the Earth's centre."""
    flat = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return [flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_RADIUS_M]


def straight_line(metres: float) -> float:
    """The straight distance between two places that are ``metres`` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2))


def incident_ids(detections: DataFrame, radius_m: float = 1000.0, gap_h: float = 24.0) -> DataFrame:
    """``detections`` (event_id, latitude, longitude, acq_ts and others) with
    ``incident_id``, the smallest event_id of the detection's incident.

    Two detections are linked when at most ``radius_m`` and ``gap_h`` apart.  One without
    acq_ts is linked to nothing.  event_id must be unique."""
    reach, gap = straight_line(radius_m), round(gap_h * 3600e6)
    side = reach / 3 ** 0.5 * (1 - 1e-9)
    at = sphere_point(F.col("latitude"), F.col("longitude"))
    time = F.unix_micros("acq_ts")
    placed = detections.withColumns({
        **{c: F.floor(v / side) for c, v in zip(CELL, at)}, "slot": F.floor(time / gap)})
    timed = placed.filter(F.col("acq_ts").isNotNull())
    nodes = timed.groupBy(*CELL).agg(F.min("event_id").alias("node"))
    # A position's first and last time in a slot say all about gaps to other slots.
    spots = (timed.groupBy(*CELL, "latitude", "longitude").agg(F.min(time).alias("first"), F.max(time).alias("last"))
             .select(*CELL, "first", "last", F.array(*at).alias("place")).join(nodes, CELL))

    near = [f"{c} + {name} AS {c}" for c, name in zip(CELL, ("dx", "dy", "dz", "ds"))]
    steps = " LATERAL VIEW ".join(f"explode(sequence({low}, {high})) {name} AS {name}" for name, low, high in
                                  (("dx", -2, 2), ("dy", -2, 2), ("dz", -2, 2), ("ds", 0, 1)))
    later = "ds > 0 OR dx > 0 OR dx = 0 AND (dy > 0 OR dy = 0 AND dz > 0)"
    around = detections.sparkSession.sql(
        f"SELECT node AS u, {', '.join(CELL)}, {', '.join(near).replace(' AS ', ' AS to_')} FROM {{nodes}} LATERAL VIEW {steps} WHERE {later}", nodes=nodes)
    neighbours = around.join(nodes.toDF(*[f"to_{c}" for c in CELL], "v"), [f"to_{c}" for c in CELL]).select("u", "v")
    one, other = (spots.select(F.col("node").alias(n), *[F.col(c).alias(f"{n}_{c}") for c in ("first", "last", "place")]) for n in "uv")
    apart = F.aggregate(F.zip_with("u_place", "v_place", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    links = neighbours.join(one, "u").join(other, "v").filter(
        (apart <= reach * reach) & (F.col("v_first") - F.col("u_last") <= gap)).select("u", "v")
    found = component_ids(links).withColumnsRenamed({"component": "incident_id"})
    grouped = nodes.join(found, "node", "left").select(*CELL, F.coalesce("incident_id", "node").alias("incident_id"))
    return (placed.join(grouped, CELL, "left")
            .select(*detections.columns, F.coalesce("incident_id", "event_id").alias("incident_id")))


def incident_report(grouped: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per incident: its detections, times and extent, and how many assets the
    cones of its detections touch.  ``hits``: event_id and the asset's key."""
    key = ["line_id", "element_type", "element_id"]
    touched = (hits.join(grouped.select("event_id", "incident_id"), "event_id").select("incident_id", *key).distinct()
               .groupBy("incident_id").agg(F.count(F.lit(1)).alias("assets")))
    report = grouped.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("detections"), F.min("acq_ts").alias("first_acq"), F.max("acq_ts").alias("last_acq"),
        F.min("longitude").alias("xmin"), F.max("longitude").alias("xmax"),
        F.min("latitude").alias("ymin"), F.max("latitude").alias("ymax"))
    return report.join(touched, "incident_id", "left").fillna(0, "assets")
