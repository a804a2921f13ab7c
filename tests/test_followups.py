"""Fires after fires, confirmations and silences against brute force on made-up rows."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from firesight.functions import geometry as G
from firesight.operators import followups

R = G.EARTH_RADIUS_M
START = datetime(2026, 7, 1)


def side(ax, ay, bx, by, px, py):
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def test_confirmations_equal_brute_force(spark):
    rng = random.Random(8)
    place = lambda: (36 + rng.random() * 0.1, -120 + rng.random() * 0.1)
    fires = [(f"s{i % 3}", f"f{i % 200}", *place(), START + timedelta(hours=rng.random() * 90)) for i in range(300)]
    fires += [("s0", "no time", 36.0, -120.0, None), ("s0", "no place", None, -120.0, START), ("s0", "off", 96.0, -120.0, START)]
    seen = [(*place(), START + timedelta(hours=rng.randrange(90))) for _ in range(150)] + [(36.0, -120.0, None)]

    def metres(a, b):
        (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
        return 2 * R * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2))

    expected = {(s, e) for s, e, y, x, t in fires for p, q, u in seen
                if t and y and y <= 90 and u and abs(t - u) <= timedelta(hours=12) and metres((y, x), (p, q)) <= 1000}
    found = followups.confirmed_fires(
        spark.createDataFrame(fires, "sensor_id string, event_id string, latitude double, longitude double, seen_at timestamp"),
        spark.createDataFrame(seen, "latitude double, longitude double, acq_ts timestamp"), 1000, 12)
    assert {tuple(r) for r in found.collect()} == expected and 20 < len(expected) < 280


def test_longest_silence_spans_hours(spark):
    rng = random.Random(1)
    rows = [(f"s{rng.randrange(3)}", START + timedelta(seconds=rng.choice([rng.random() * 9000, 90000 + rng.random() * 50]))) for _ in range(200)]
    rows += [("once", START), ("twice", START), ("twice", START)]
    found = {r.sensor_id: r for r in followups.silences(spark.createDataFrame(rows, "sensor_id string, arrival_ts timestamp")).collect()}
    for sensor in {s for s, _ in rows}:
        times = sorted(t for s, t in rows if s == sensor)
        gap = max(((b - a).total_seconds() for a, b in zip(times, times[1:])), default=None)
        r = found[sensor]
        assert (r.messages, r.last_arrival) == (len(times), times[-1]) and r.longest_silence_s == pytest.approx(gap)
