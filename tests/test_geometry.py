import itertools
import random

from pyspark.sql import functions as F

from firesight.functions import geometry as G
from firesight.operators.spatial import grid_pairs


def _cone(spark, lat, lon, mph, deg):
    df = spark.createDataFrame([(lat, lon, mph, deg)], "lat double, lon double, mph double, deg double")
    c = G.wind_cone(F.col("lat"), F.col("lon"), F.col("mph"), F.col("deg"))
    return df.select(*[v.alias(k) for k, v in c.items()]).first()


def test_cone_examples(spark):
    # expected vertices computed from the cone formula
    r = _cone(spark, 33.9533, -117.3961, 15.0, 270.0)
    assert (round(r.x2, 7), round(r.y2, 7), round(r.x3, 7), round(r.y3, 7)) == (-117.3843765, 33.9476855, -117.3843765, 33.9589145)
    r = _cone(spark, 33.9533, -117.3961, None, None)
    assert (round(r.x2, 7), round(r.y2, 7), round(r.x3, 7), round(r.y3, 7)) == (-117.3988074, 33.9494102, -117.3933926, 33.9494102)
    r = _cone(spark, 33.9533, -117.3961, 25.0, 45.0)
    assert (round(r.x2, 7), round(r.y2, 7), round(r.x3, 7), round(r.y3, 7)) == (-117.4144062, 33.9492312, -117.4010051, 33.9381151)
    r = _cone(spark, 33.9533, -117.3961, 0.0, -90.0)
    assert r.heading_deg == 90.0


def sq(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


SHAPES = {
    "square": [[sq(0, 0, 4, 4)]],
    "holed": [[sq(0, 0, 8, 8), sq(2, 2, 6, 6)]],
    "multi": [[sq(0, 0, 1, 1)], [sq(10, 10, 12, 12)]],
}


def _shape_df(spark, rows):
    data = [(k, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in shp])
            for k, shp in rows]
    return spark.createDataFrame(data, "k string, shape array<array<array<struct<x:double,y:double>>>>")


def _tri_hits(spark, shape, tri):
    df = _shape_df(spark, [("s", shape)])
    (x1, y1), (x2, y2), (x3, y3) = tri
    hit = G.triangle_meets_shape(F.col("shape"), G.shape_edges(F.col("shape")), G.shape_polygon_edges(F.col("shape")),
                                 F.lit(float(x1)), F.lit(float(y1)), F.lit(float(x2)), F.lit(float(y2)),
                                 F.lit(float(x3)), F.lit(float(y3)))
    return df.select(hit).first()[0]


def test_triangle_intersects_cases(spark):
    sqr = SHAPES["square"]
    assert _tri_hits(spark, sqr, [(4, 4), (6, 4), (6, 6)])            # shared vertex
    assert _tri_hits(spark, sqr, [(4, 0), (4, 4), (6, 2)])            # shared edge
    assert _tri_hits(spark, sqr, [(1, 1), (2, 1), (1, 2)])            # cone inside building
    assert _tri_hits(spark, sqr, [(-10, -10), (20, -10), (-10, 20)])  # building inside cone
    assert _tri_hits(spark, sqr, [(-1, 2), (5, 1), (5, 3)])           # crossing, no vertex of the cone inside
    assert not _tri_hits(spark, SHAPES["holed"], [(3, 3), (4, 3), (3, 4)])   # inside the hole
    assert _tri_hits(spark, SHAPES["multi"], [(11, 11), (11.5, 11), (11, 11.5)])  # second part
    assert not _tri_hits(spark, sqr, [(5, 5), (6, 5), (5, 6)])        # apart


def _contains(spark, shape, x, y):
    df = _shape_df(spark, [("s", shape)])
    return df.select(G.shape_contains_point(G.shape_polygon_edges(F.col("shape")), F.lit(float(x)), F.lit(float(y)))).first()[0]


def test_contains_cases(spark):
    sqr = SHAPES["square"]
    assert _contains(spark, sqr, 2, 2)
    assert not _contains(spark, sqr, 4, 2)      # on an edge
    assert not _contains(spark, sqr, 0, 0)      # on a vertex
    assert not _contains(spark, SHAPES["holed"], 4, 4)   # in the hole
    assert not _contains(spark, SHAPES["holed"], 2, 4)   # on the hole's edge
    assert _contains(spark, SHAPES["holed"], 1, 4)
    assert _contains(spark, [[[(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4), (0, 0)]]], 1, 2)  # level with a vertex


def test_centroid_with_hole(spark):
    df = _shape_df(spark, [("a", [[sq(0, 0, 4, 4), sq(2, 2, 4, 4)]]), ("z", [[[(0, 0), (1, 1), (2, 2), (0, 0)]]])])
    rows = {r.k: r.c for r in df.select("k", G.shape_centroid(F.col("shape")).alias("c")).collect()}
    assert abs(rows["a"].x - 5 / 3) < 1e-12 and abs(rows["a"].y - 5 / 3) < 1e-12
    assert rows["z"] is None


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(5)
    tris, boxes = [], []
    for i in range(60):
        x, y = rnd.uniform(0, 0.2), rnd.uniform(0, 0.2)
        s = rnd.choice([0.001, 0.01, 0.05, 0.3])
        tris.append((i, x, y, x + rnd.uniform(-s, s), y + rnd.uniform(-s, s), x + rnd.uniform(-s, s), y + rnd.uniform(-s, s)))
    for j in range(80):
        x, y, w = rnd.uniform(0, 0.2), rnd.uniform(0, 0.2), rnd.uniform(0.0005, 0.02)
        boxes.append((j % 70, [[sq(x, y, x + w, y + w)]]))  # repeated keys pair separately
    t = spark.createDataFrame(tris, "tid int, longitude double, latitude double, x2 double, y2 double, x3 double, y3 double")
    b = _shape_df(spark, [(str(k), s) for k, s in boxes])
    b = b.withColumns({k: v for k, v in G.shape_box(F.col("shape")).items()}).withColumn(
        "edges", G.shape_edges(F.col("shape"))).withColumn("poly_edges", G.shape_polygon_edges(F.col("shape")))
    hit = G.triangle_meets_shape(F.col("shape"), F.col("edges"), F.col("poly_edges"), F.col("longitude"), F.col("latitude"),
                                 F.col("x2"), F.col("y2"), F.col("x3"), F.col("y3"))
    brute = sorted((r.tid, r.k) for r in t.crossJoin(b).filter(hit).select("tid", "k").collect())
    probe = t.withColumns({"xmin": F.least("longitude", "x2", "x3"), "ymin": F.least("latitude", "y2", "y3"),
                           "xmax": F.greatest("longitude", "x2", "x3"), "ymax": F.greatest("latitude", "y2", "y3")})
    for cell, strategy in itertools.product([0.005, 0.02, 0.1], ["broadcast", "shuffle"]):
        got = grid_pairs(probe, b, probe_key=["tid"], cell=cell, strategy=strategy, hot_rows=3).filter(hit)
        assert sorted((r.tid, r.k) for r in got.select("tid", "k").collect()) == brute
    assert len(brute) > 10


def test_coordinates_of_any_size_are_written_plainly(spark):
    from decimal import Decimal

    values = [1e9, -1.05e9, 123456789.25, 1e-5, -1.05e-7, 1.7976931348623157e308, 2.5e-300, 1e21, 37.25, -0.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in df.select("v", G.format_coord(F.col("v"))).collect():
        assert float(text) == v and "E" not in text
        assert Decimal(text) == Decimal(repr(v)) and text == format(Decimal(repr(v)).normalize(), "f")


def test_a_cone_without_length_holds_one_point(spark):
    x = [F.lit(1.0), F.lit(2.0)] * 3
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.1), (0.0, 0.0)], "px double, py double")
    assert [r[0] for r in df.select(G.point_in_triangle(F.col("px"), F.col("py"), *x)).collect()] == [True, False, False]
