"""What came after a fire report: further fires near it, a satellite's confirmation, or
a silence of the sensor."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from .spatial import grid_pairs, level_for


def _slot(time: Column, hours: float) -> Column:
    return F.floor(F.unix_micros(time) / round(hours * 3600e6))


def _box(x: Column, y: Column, wide: Column, high: Column) -> dict[str, Column]:
    return {"xmin": x - wide, "ymin": y - high, "xmax": x + wide, "ymax": y + high}


def followers(cones: DataFrame, hours: float = 24.0, **join_opts) -> DataFrame:
    """Per event of ``cones``, how many others were detected up to ``hours`` later, elsewhere
    but no farther than its cone reaches, and how many of these inside the cone.

    ``cones``: event_id, latitude, longitude, acq_ts, wind_known and the cone's columns."""
    x, y, arc = F.col("longitude"), F.col("latitude"), F.degrees(F.col("reach_m") / G.EARTH_RADIUS_M)
    shrink = F.cos(F.radians("latitude"))
    timed = cones.filter(F.col("acq_ts").isNotNull())
    slot = _slot(F.col("acq_ts"), hours)
    first = (timed.filter("reach_m >= 0").select("event_id", "latitude", "longitude", "acq_ts", "x2", "y2", "x3", "y3", arc.alias("arc"), shrink.alias("shrink"))
             .withColumns(_box(x, y, F.col("arc") / F.col("shrink") * (1 + 1e-9), F.col("arc") * (1 + 1e-9)))
             .withColumn("slot", F.explode(F.array(slot, slot + 1))))
    later = timed.select(y.alias("later_y"), x.alias("later_x"), F.col("acq_ts").alias("later_ts"), slot.alias("later_slot"),
                         x.alias("xmin"), y.alias("ymin"), x.alias("xmax"), y.alias("ymax"))
    pairs = grid_pairs(first, later, probe_key=["event_id"], on=("slot", "later_slot"), **join_opts)
    gap = F.unix_micros("later_ts") - F.unix_micros("acq_ts")
    dx, dy = F.col("later_x") - x, F.col("later_y") - y
    near = F.sqrt(dx * F.col("shrink") * dx * F.col("shrink") + dy * dy) <= F.col("arc")
    inside = G.point_in_triangle(F.col("later_x"), F.col("later_y"), x, y, *[F.col(c) for c in ("x2", "y2", "x3", "y3")])
    found = (pairs.filter((gap > 0) & (gap <= round(hours * 3600e6)) & near & ((dx != 0) | (dy != 0)))
             .groupBy("event_id").agg(F.count(F.lit(1)).alias("followers"), F.count_if(inside).alias("downwind")))
    return cones.select("event_id", "reach_m", "wind_known").join(found, "event_id", "left").fillna(0, ["followers", "downwind"])


def confirmed_fires(fires: DataFrame, detections: DataFrame, radius_m: float, window_h: float, **join_opts) -> DataFrame:
    """The sensor_id and event_id of each of ``fires`` (with latitude, longitude, seen_at)
    that one of ``detections`` (latitude, longitude, acq_ts) confirms: at most ``radius_m``
    away and ``window_h`` before or after.  Positions off the globe confirm nothing."""
    window = round(window_h * 3600e6)
    seen = fires.filter(F.col("seen_at").isNotNull() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)).select(
        "*", F.col("longitude").alias("xmin"), F.col("latitude").alias("ymin"), F.col("longitude").alias("xmax"),
        F.col("latitude").alias("ymax"), _slot(F.col("seen_at"), window_h).alias("slot"))
    arc = math.degrees(radius_m / G.EARTH_RADIUS_M) * 1.001
    x, y, slot = F.col("longitude"), F.col("latitude"), _slot(F.col("acq_ts"), window_h)
    # Detections repeat in place and time; each of them is needed once.
    spots = detections.filter(F.col("acq_ts").isNotNull()).select("latitude", "longitude", "acq_ts").distinct()
    spots = (spots.withColumns(_box(x, y, arc / F.cos(F.radians("latitude")), F.lit(arc)))
             .withColumn("near_slot", F.explode(F.array(slot - 1, slot, slot + 1)))
             .withColumnsRenamed({"latitude": "sat_y", "longitude": "sat_x"}))
    pairs = grid_pairs(seen, spots, probe_key=["event_id", "seen_at"], levels=[level_for(2 * arc)], on=("slot", "near_slot"), **join_opts)
    half = [F.sin(F.radians(a - b) / 2) for a, b in ((F.col("sat_y"), y), (F.col("sat_x"), x))]
    chord = half[0] * half[0] + F.cos(F.radians("sat_y")) * F.cos(F.radians("latitude")) * half[1] * half[1]
    away = 2 * G.EARTH_RADIUS_M * F.asin(F.sqrt(chord))
    gap = F.abs(F.unix_micros("acq_ts") - F.unix_micros("seen_at"))
    return pairs.filter((away <= radius_m) & (gap <= window)).select("sensor_id", "event_id").distinct()


def silences(arrivals: DataFrame) -> DataFrame:
    """Per sensor_id, its number of messages, the last arrival_ts and the longest time
    between two in a row, null for a single message.

    Gaps are taken within each hour first, then between the hours that have messages, so
    a sensor with very many messages is spread over tasks."""
    hour = F.date_trunc("hour", "arrival_ts")
    within = Window.partitionBy("sensor_id", "hour").orderBy("time")
    time = F.col("time")
    hours = (arrivals.select("sensor_id", "arrival_ts", hour.alias("hour"), F.unix_micros("arrival_ts").alias("time"))
             .withColumn("gap", time - F.lag("time").over(within))
             .groupBy("sensor_id", "hour").agg(F.count(F.lit(1)).alias("messages"), F.max("arrival_ts").alias("last_arrival"),
                                               F.min("time").alias("first"), F.max("time").alias("last"), F.max("gap").alias("gap")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("sensor_id").orderBy("hour"))
    return hours.withColumn("gap", F.greatest("gap", between)).groupBy("sensor_id").agg(
        F.sum("messages").alias("messages"), F.max("last_arrival").alias("last_arrival"), (F.max("gap") / 1e6).alias("longest_silence_s"))
