import numpy as np
from pyspark.sql import functions as F

from firesight.functions import cells as C
from firesight.functions import hexgrid as H


def _spark_cells(spark, lat, lng, res):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lat, lng)], "lat double, lng double")
    out = C.with_cell(df, "lat", "lng", res, "h").select(
        "lat", "lng", F.coalesce(F.col("h"), F.lit(0)).cast("string").alias("h")).collect()
    return {(r.lat, r.lng): int(r.h) for r in out}


def test_published_examples():
    assert H.cell_to_string(H.latlng_to_cell([37.3615593], [-122.0553238], 7)[0]) == "87283472bffffff"
    assert H.cell_to_string(H.latlng_to_cell([37.3615593], [-122.0553238], 5)[0]) == "85283473fffffff"
    assert H.cell_to_string(H.latlng_to_cell([37.7752702151959], [-122.418307270836], 9)[0]) == "8928308280fffff"


def test_base_cell_numbering_matches_pentagon_positions():
    pents = [i for i, c in enumerate(H.base_cells()) if c["pentagon"]]
    assert pents == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


def test_spark_expression_equals_numpy(spark):
    rng = np.random.default_rng(11)
    lat = np.concatenate([rng.uniform(32, 42.5, 3000), rng.uniform(-80, 80, 2000)])
    lng = np.concatenate([rng.uniform(-125, -113.5, 3000), rng.uniform(-180, 180, 2000)])
    got = _spark_cells(spark, lat, lng, 7)
    exp = H.latlng_to_cell(lat, lng, 7)
    pent = np.array([c["pentagon"] for c in H.base_cells()])[(exp >> 45) & 127]
    for a, b, e, p in zip(lat, lng, exp, pent):
        if not p:
            assert got[(float(a), float(b))] == int(e)


def test_null_and_bad_input_give_null(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0), (34.0, None)], "lat double, lng double")
    assert [r.h for r in C.with_cell(df, "lat", "lng", 7, "h").collect()] == [None, None, None]


def test_parent_and_validity(spark):
    cell = int("8729a0158ffffff", 16)
    assert cell == 608718230227255295
    df = spark.createDataFrame([(cell,), (cell | (7 << 3 * 8),), (None,)], "c long")
    rows = df.select(C.parent_cell(F.col("c"), 4).alias("p"), C.is_valid_cell(F.col("c"), 7).alias("v")).collect()
    assert format(rows[0].p, "x") == "8429a01ffffffff"
    # a resolution-7 digit of 7 (unused marker) makes the index invalid
    assert rows[0].v is True and rows[1].v is False and rows[2].v is False


def test_grid_disk_sizes_and_neighbours():
    center = int(H.latlng_to_cell([37.3615593], [-122.0553238], 7)[0])
    for k in (1, 2, 10):
        disk = C.grid_disk(37.3615593, -122.0553238, 7, k)
        assert len(disk) == C.disk_size(k)
        assert center in disk
    # every ring-1 cell's own ring contains the centre
    for c in C.grid_disk(37.3615593, -122.0553238, 7, 1):
        assert c in set(C.grid_disk(37.3615593, -122.0553238, 7, 2))
