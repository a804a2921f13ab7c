import json

import pytest
from pyspark.sql import functions as F

from firesight.functions import geometry as G
from firesight.operators.shapes import clip_to_box, zone_pairs
from firesight.sources import footprints as FP


def _square(x, y, half):
    return [[x - half, y - half], [x + half, y - half], [x + half, y + half], [x - half, y + half], [x - half, y - half]]


# made-up buildings around (10, 20)
BUILDINGS = {
    1: [_square(10, 20, 0.001)],                              # in the middle
    2: [_square(10.06, 20, 0.01)],                            # its west edge is 0.05 away
    3: [_square(10.07, 20, 0.01)],                            # just out of reach
    4: [_square(10, 20, 1.0), _square(10, 20, 0.5)],          # a courtyard around everything
    5: [_square(10, 20, 1.0)],                                # covers everything
    6: [_square(10.049, 20.049, 0.0005)],                     # in the box's corner, outside the circle
}


@pytest.fixture(scope="module")
def shapes(spark):
    lines = [(i, "made_up.geojson", i, json.dumps({"type": "Feature", "properties": {}, "geometry": {
        "type": "Polygon", "coordinates": rings}})) for i, rings in BUILDINGS.items()]
    return FP.footprint_shapes(spark.createDataFrame(lines, "line_id long, file_name string, line_no long, value string"))


def test_clip_keeps_shapes_that_touch_the_box(shapes):
    got = sorted(r.line_id for r in clip_to_box(shapes, 20.0, 10.0, 0.0500001).collect())
    assert got == [1, 2, 5, 6]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_zones_meet_the_same_shapes_however_joined(spark, shapes, strategy):
    centres = spark.createDataFrame([("here", 10.0, 20.0), ("far", 50.0, 50.0)], "ignition_id string, x double, y double")
    zones = centres.select("ignition_id", G.circle_ring(F.col("x"), F.col("y"), 0.0500001).alias("ring"))
    got = sorted(map(tuple, zone_pairs(zones, shapes, width=0.1, strategy=strategy).collect()))
    assert got == [("here", 1, 3), ("here", 2, 3), ("here", 5, 3)]
