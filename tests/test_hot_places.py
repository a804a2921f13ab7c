import json
import random

from pyspark.sql import functions as F

from firesight.functions import geometry as G
from firesight.operators.shapes import zone_pairs
from firesight.operators.spatial import grid_pairs
from firesight.plans.jobs import store_alerts
from firesight.sources.alert_store import AlertStore

random.seed(5)


def _assets(spark, n=60):
    """Made-up slanted buildings around (-120, 38), every fifth with a courtyard."""
    rows = []
    for i in range(n):
        x, y, half = -120 + random.uniform(-.02, .02), 38 + random.uniform(-.02, .02), random.choice([.0002, .003])
        ring = lambda h: [(x - h, y), (x, y - h), (x + h, y), (x, y + h), (x - h, y)]
        rows.append((i, "node", i, "School", f"School {i}", [[ring(half), ring(half / 2)] if i % 5 == 0 else [ring(half)]]))
    shape = "array<array<array<struct<x:double,y:double>>>>"
    found = spark.createDataFrame(rows, f"line_id long, element_type string, element_id long, building_type string, building_name string, shape {shape}")
    return found.withColumns(G.shape_box(F.col("shape")))


def test_pairs_of_one_busy_cell_are_spread_over_tasks(spark):
    box = lambda name, n: spark.range(n).select(F.col("id").alias(name), *[F.lit(0.005).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
    pairs = grid_pairs(box("fire", 400), box("building", 50), probe_key=["fire"], strategy="shuffle", hot_pairs=1000)
    tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 20_000 and max(tasks) < 10_000


def test_buildings_of_one_busy_cell_are_spread_over_tasks(spark):
    box = lambda name, n: spark.range(n).select(F.col("id").alias(name), *[F.lit(0.005).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
    pairs = grid_pairs(box("fire", 3), box("building", 5000), probe_key=["fire"], strategy="shuffle", hot_build=100)
    assert pairs.distinct().count() == pairs.count() == 15_000
    most = pairs.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("building").alias("n")).agg(F.max("n")).first()[0]
    assert most < 1000


def test_store_keeps_the_last_alert_of_a_key_and_every_one_without(spark, tmp_path):
    assets = _assets(spark, 3).withColumn("wkt", F.concat(F.lit("shape "), "line_id"))
    weather = "fire_lat double, fire_lon double, temperature double, wind_speed_mph double, wind_direction_deg double, humidity_percent double"
    rows = [(msg, line, "node", line, event, "2026-07-01T00:00:00Z", *[1.0] * 6, "School", name)
            for msg, line, event, name in [(1, 2, "a", "S"), (2, 0, "a", "S"), (2, 1, "a", "S"), (3, 0, None, "S"), (4, 0, None, "S"), (5, 2, "a", None)]]
    alerts = spark.createDataFrame(rows, "msg_id long, line_id long, element_type string, element_id long, event_id string, event_time string, "
                                         f"{weather}, building_type string, building_name string")
    store = AlertStore(spark, str(tmp_path))
    kept = store_alerts(store, alerts, assets, "2026-10-01 00:00:00").select("event_id", "building_name", "building_geom").collect()
    assert [tuple(r) for r in kept] == [("a", "S", "shape 1")]
    rejected = store.read_rejects().select("event_id", "building_name", "building_geom").collect()
    assert sorted(map(str, map(tuple, rejected))) == ["('a', None, 'shape 2')", "(None, 'S', 'shape 0')", "(None, 'S', 'shape 0')"]


def test_zones_meet_the_buildings_that_all_edges_tell(spark):
    buildings, shape = _assets(spark), F.col("shape")
    zones = spark.createDataFrame([(f"zone {i}", -120 + random.uniform(-.02, .02), 38 + random.uniform(-.02, .02)) for i in range(9)],
                                  "ignition_id string, x double, y double")
    zones = zones.select("ignition_id", G.circle_ring(F.col("x"), F.col("y"), 0.015).alias("ring"))
    hit = G.ring_meets_shape(F.col("ring"), G.ring_edges(F.col("ring")), shape, G.shape_edges(shape), G.shape_polygon_edges(shape))
    want = sorted(map(tuple, zones.crossJoin(buildings).filter(hit).select("ignition_id", "line_id").collect()))
    for strategy in ("broadcast", "shuffle"):
        got = zone_pairs(zones, buildings, width=0.03, strategy=strategy).select("ignition_id", "line_id")
        assert len(want) > 50 and sorted(map(tuple, got.collect())) == want
