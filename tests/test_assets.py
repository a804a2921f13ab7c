import logging

from firesight.functions import cells as C
from firesight.operators import alerts as AL
from firesight.operators import assets as A
from firesight.plans import jobs
from firesight.plans.dashboard import dashboard_view


def test_categories_follow_match_order(spark):
    rows = [(1, "Ambulance Station"), (2, "Preschool"), (3, None), (4, "school"), (5, "Clinic;Doctors"),
            (6, "Police"), (7, "Fire Station"), (8, "Community Centre")]
    df = spark.createDataFrame(rows, "line_id long, building_type string")
    got = {r.line_id: (r.category, list(r.color)) for r in A.categorize(df).collect()}
    assert got[1] == ("Medical", [220, 20, 60, 200])
    assert got[2] == ("Civic/Other", [112, 128, 144, 200])
    assert got[3][0] == "Civic/Other" and got[4][0] == "Education" and got[5][0] == "Medical"
    assert got[6] == ("Emergency", [255, 140, 0, 200]) and got[7][0] == "Emergency" and got[8][0] == "Civic/Other"


def test_risk_flag_matches_names_exactly(spark):
    # made-up assets and alert names
    assets = spark.createDataFrame([(1, "School", "Oak School"), (2, "School", "oak school"), (3, "Clinic", ""),
                                    (4, "Clinic", None), (5, "Clinic", "Oak School")],
                                   "line_id long, building_type string, building_name string")
    names = spark.createDataFrame([("Oak School",), ("",), (None,), ("Oak School",)], "building_name string")
    got = {r.line_id: (r.at_risk, list(r.color)) for r in A.flag_at_risk(A.categorize(assets), names).collect()}
    assert got[1] == (True, [255, 255, 0, 255]) and got[5][0] is True
    assert got[2][0] is False and got[3][0] is False and got[4][0] is False
    assert got[2][1] == [255, 215, 0, 200]
    assert len(got) == 5


def test_density_skips_invalid_cells(spark):
    good = int("8729a0158ffffff", 16)
    df = spark.createDataFrame([(good,), (good,), (good | (7 << 24),), (None,)], "h3_res7 long")
    rows = A.density_rollup(df).collect()
    assert [(format(r.h3_res4, "x"), r.building_count) for r in rows] == [("8429a01ffffffff", 2)]


def test_totals_and_category_counts(spark):
    # made-up assets: building 1 holds two services, the last one has no valid cell
    cells = [C.grid_disk(lat, lon, 7, 0)[0] for lat, lon in ((34.0, -118.0), (40.0, -122.0))]
    df = spark.createDataFrame([(1, "School", cells[0]), (1, "Clinic", cells[0]), (2, "School", cells[1]), (3, None, None)],
                               "line_id long, building_type string, h3_res7 long")
    assert tuple(A.asset_totals(df).first()) == (4, 3, 2, 2)
    counts = {r.category: r.n for r in A.category_counts(A.categorize(df)).collect()}
    assert counts == {"Education": 2, "Medical": 1, "Civic/Other": 1}


def test_sample_depends_on_seed_not_on_partitions(spark):
    shapes = spark.range(1000).withColumnRenamed("id", "line_id")

    def draw(df, n, seed):
        return sorted(r.line_id for r in A.sample_shapes(df, n, seed).collect())

    first = draw(shapes, 100, 1)
    assert len(set(first)) == 100 and first == draw(shapes.repartition(7), 100, 1) != draw(shapes, 100, 2)
    assert 350 < sum(first) / 100 < 650
    assert draw(shapes, 5000, 1) == list(range(1000))


def test_dashboard_view_of_made_up_assets(spark):
    near, far = (C.grid_disk(lat, lon, 7, 0)[0] for lat, lon in ((34.0, -118.0), (40.0, -122.0)))
    assets = spark.createDataFrame(
        [(1, "node", 7, near, "School", "Oak School"), (2, "way", 8, near, "Clinic", "Elm Clinic"), (3, "node", 9, far, "School", "Oak School")],
        "line_id long, element_type string, element_id long, h3_res7 long, building_type string, building_name string")
    alert = {"event_id": "sim_1", "building_name": "Oak School", "fire_lat": 34.0, "fire_lon": -118.0,
             "wind_speed_mph": 10.0, "wind_direction_deg": 90.0}
    live = spark.createDataFrame([alert, alert | {"event_id": "a", "building_name": "Elm Clinic"}], AL.LIVE_SCHEMA)
    view = dashboard_view(spark, assets, live, 34.0, -118.0, source="sim")
    assert {(r.line_id, r.category, r.at_risk) for r in view.assets.collect()} == {(1, "Education", True), (2, "Medical", False)}
    assert [r.event_id for r in view.latest.collect()] == ["sim_1"] and view.cones.count() == 1
    assert {r.source: r.alert_count for r in view.counts.collect()} == {"all": 2, "live": 1, "sim": 1}
    assert {r.category: r.n for r in view.categories.collect()} == {"Education": 1, "Medical": 1}


def test_clip_logs_how_many_rows_it_stored(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO, logger=jobs.__name__):
        n = jobs.clip_to_bbox(spark, sf0001).count()
    assert n > 0 and f"stored {n} footprints" in caplog.text
