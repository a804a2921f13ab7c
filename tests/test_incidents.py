"""Nearest shapes, incidents and stream progress against brute force on made-up rows."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from firesight.functions import geometry as G
from firesight.operators import incidents, nearest, stream_progress

R = G.EARTH_RADIUS_M
SHAPES = "line_id long, shape array<array<array<struct<x:double,y:double>>>>"


def ring(x, y, size):
    x, y = float(x), float(y)
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def distance(shape, px, py):
    """In metres, from a point to a shape's edges, or 0 inside."""
    shrink, best = math.cos(math.radians(py)), math.inf
    for polygon in shape:
        inside = False
        for points in polygon:
            for (ax, ay), (bx, by) in zip(points, points[1:]):
                inside ^= (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax
                a, d = ((ax - px) * shrink, ay - py), ((bx - ax) * shrink, by - ay)
                at = min(1, max(0, -(a[0] * d[0] + a[1] * d[1]) / (d[0] ** 2 + d[1] ** 2)))
                best = min(best, math.hypot(a[0] + at * d[0], a[1] + at * d[1]))
        if inside:
            return 0.0
    return best * math.pi / 180 * R


def test_nearest_shape_equals_brute_force(spark):
    """Dense shapes, a courtyard, an equal pair, a far-off shape and far-off points."""
    rng = random.Random(4)
    shapes = {i: [[ring(-120 + rng.gauss(0, 0.01), 36 + rng.gauss(0, 0.01), rng.choice([1e-4, 3e-3]))]] for i in range(300)}
    shapes |= {400: [[ring(-119, 35, 0.01), ring(-118.998, 35.002, 0.006)]], 402: [[ring(-121, 37, 0.001)]],
               401: [[ring(-121, 37, 0.001)]], 403: [[ring(-80, 10, 5.0)]]}
    points = [(i, -120 + rng.gauss(0, 0.02), 36 + rng.gauss(0, 0.02)) for i in range(150)]
    points += [(200, -118.995, 35.005), (201, -121.0, 37.0), (202, 170.0, -80.0), (203, -121.5, 37.5), (204, -60.0, 12.0)]
    table = spark.createDataFrame([*shapes.items(), (500, [])], SHAPES)
    table = table.withColumns(G.shape_box(F.col("shape")))
    asked = spark.createDataFrame(points, "point long, x double, y double")
    found = {r.point: r for r in nearest.nearest_shapes(asked, table, ["point"]).collect()}
    assert len(found) == len(points)
    for i, x, y in points:
        metres, line_id = min((distance(s, x, y), k) for k, s in shapes.items())
        assert found[i].line_id == line_id and found[i].distance_m == pytest.approx(metres, abs=1e-6)
    alone = nearest.nearest_shapes(asked, table.filter("line_id = 500"), ["point"]).collect()
    assert len(alone) == len(points) and {(r.line_id, r.distance_m) for r in alone} == {(None, None)}


def great_circle(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(h))


def test_incidents_equal_brute_force(spark):
    """A chain of 60 km, a dense fire of two weeks, scattered fires and some without time."""
    rng = random.Random(9)
    start = datetime(2026, 7, 1)
    rows = [(f"chain{i:03}", 38.0 + i * 0.008, -121.0, start + timedelta(hours=i * 20)) for i in range(70)]
    rows += [(f"dense{i:03}", 36 + rng.randrange(5) * 3e-3, -120 + rng.randrange(5) * 3e-3, start + timedelta(hours=rng.randrange(330))) for i in range(250)]
    rows += [(f"odd{i:03}", 40 + rng.random() * 0.2, -122 + rng.random() * 0.2, start + timedelta(hours=rng.randrange(200))) for i in range(250)]
    rows += [(f"no time{i}", 36.0, -120.0, None) for i in range(3)]
    label = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if a[3] and b[3] and a[0] < b[0] and abs(a[3] - b[3]) <= timedelta(hours=24) and great_circle(a[1:3], b[1:3]) <= 1000:
                old, new = max(label[a[0]], label[b[0]]), min(label[a[0]], label[b[0]])
                if old != new:
                    label = {k: new if v == old else v for k, v in label.items()}
    events = spark.createDataFrame(rows, "event_id string, latitude double, longitude double, acq_ts timestamp").repartition(4)
    grouped = incidents.incident_ids(events).checkpoint()
    assert {r.event_id: r.incident_id for r in grouped.collect()} == label
    assert label["chain069"] == "chain000" and label["no time1"] == "no time1"
    hits = spark.createDataFrame([("chain001", 1), ("chain009", 1), ("chain009", 2), ("odd001", 1)], "event_id string, line_id long")
    hits = hits.withColumns({"element_type": F.lit("node"), "element_id": F.lit(1)})
    report = {r.incident_id: r for r in incidents.incident_report(grouped, hits).collect()}
    chain = report["chain000"]
    assert (chain.detections, chain.assets, chain.first_acq, chain.last_acq) == (70, 2, rows[0][3], rows[69][3])
    assert (chain.ymin, chain.ymax, chain.xmin) == (38, rows[69][1], -121) and report["no time0"].assets == 0
    assert sum(r.detections for r in report.values()) == len(rows)


def test_lag_counts_replays_once(spark):
    at = lambda s: datetime(2026, 7, 1) + timedelta(seconds=s)
    runs = [(1, 0, 9, at(20)), (1, 0, 9, at(12)), (1, 0, 4, None), (2, None, None, None), (3, 10, 9000, at(100)),
            (4, 8, 10, at(5)), (5, 20, 30, None), (6, None, None, at(7))]
    batches = spark.createDataFrame(runs, "batch_id long, first_msg_id long, last_msg_id long, output_at timestamp")
    alerting = spark.createDataFrame([(3, at(0), 3), (9, at(10), 1), (8500, at(30.5), 2), (9001, at(0), 9)], "msg_id long, arrival_ts timestamp, alerts long")
    found = {r.batch_id: tuple(r)[1:] for r in stream_progress.batch_lag(batches, alerting).collect()}
    assert found == {1: (4, pytest.approx(9.5), 2.0, 12.0, True), 3: (2, 69.5, 69.5, 69.5, False),
                     4: (1, -5.0, -5.0, -5.0, True), 6: (0, None, None, None, None)}
