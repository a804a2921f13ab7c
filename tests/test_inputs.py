import json
import uuid

from pyspark.sql import functions as F

from firesight.operators import feeds as FD
from firesight.operators import pois as P
from firesight.sources import footprints as FP
from firesight.sources.alerts_io import read_alert_messages
from firesight.sources.messages import parse_messages


def test_parse_messages_edge_cases(spark):
    # made-up messages covering the odd shapes the topic carries
    values = [
        '{"event_id": 4711, "sensor_id": 12, "latitude": "34.1", "longitude": -117, "is_fire": true, "event_time": "t"}',
        "[1, 2]", '{"event_id": "a", "latitude": 34.5', None, '"text"',
        '{"event_id": true, "sensor_id": {"a": 1}, "is_fire": "true", "temperature": 1e2}',
        '{"wind_direction_deg": -45, "Latitude": 3}',
    ]
    df = spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")
    rows = {r.msg_id: r for r in parse_messages(df).collect()}
    assert (rows[0].event_id, rows[0].sensor_id, rows[0].latitude, rows[0].longitude, rows[0].is_fire) == ("4711", "12", None, -117.0, True)
    for i in (1, 2, 3, 4):
        assert all(v is None for k, v in rows[i].asDict().items() if k != "msg_id")
    assert rows[5].event_id is None and rows[5].sensor_id is None and rows[5].is_fire is None and rows[5].temperature == 100.0
    assert rows[6].wind_direction_deg == -45.0 and rows[6].latitude is None


def test_repeated_keys_and_digits_as_written(spark):
    # made-up messages
    values = ['{"event_id": 1.50, "sensor_id": "a", "sensor_id": "b", "is_fire": true}',
              '{"event_id": 1, "event_id": 2.10, "extra": {"x": 1, "x": 2}, "event_time": 1E2}',
              '{"event_id": "a"} x', '{"event_id": "a"}]', '{"event_id": "a"}]}', '{"event_id": "a"}, {"event_id": "b"}',
              '{"event_id": "a"}, "b": {}', ""]
    df = spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")
    rows = {r.msg_id: r for r in parse_messages(df).collect()}
    assert (rows[0].event_id, rows[0].sensor_id, rows[0].is_fire) == ("1.50", "b", True)
    assert (rows[1].event_id, rows[1].event_time) == ("2.10", "1E2")
    assert [rows[i].event_id for i in range(2, 8)] == [None] * 6
    alert = spark.createDataFrame([('{"event_id": 7.0, "building_name": "x", "building_name": "y"}',)], "value string")
    assert read_alert_messages(alert).select("event_id", "building_name").first() == ("7.0", "y")
    line = '{"type": "Feature", "properties": {"h": 1, "h": 2}, "geometry": null}'
    assert [r.feature for r in FP.extract_features(_lines(spark, [line + ",", line + "]}"])).collect()] == [line] * 2


def _lines(spark, values):
    return spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)],
                                 "line_id long, file_name string, line_no int, value string")


def test_feature_extraction_and_shapes(spark):
    poly = {"type": "Polygon", "coordinates": [[[-120.1, 34.1], [-120.0, 34.1], [-120.0, 34.2], [-120.1, 34.1]]]}
    multi = {"type": "MultiPolygon", "coordinates": [poly["coordinates"], [[[1, 1], [2, 1], [2, 2], [1, 1]]]]}
    feat = lambda g, extra="": json.dumps({"type": "Feature", "properties": {"h": 1}, "geometry": g}) + extra
    values = ['{"type":"FeatureCollection",', '"features": [', feat(poly, ","), "  " + feat(multi, " ,  "),
              feat(None, ","), feat({"type": "Point", "coordinates": [1, 2]}, ","), feat(poly)[:40],
              feat(poly, "]}"), json.dumps({"type": "Feature", "geometry": poly, "bbox": [1, 2]}),
              feat({"type": "Polygon", "coordinates": [[["a", 1]]]}, ",")]
    lines = _lines(spark, values)
    feats = {r.line_id: r.feature for r in FP.extract_features(lines).collect()}
    assert sorted(feats) == [2, 3, 4, 5, 7, 8, 9]
    assert feats[7] == feat(poly) and feats[8].endswith("]}")
    shapes = {r.line_id: r for r in FP.footprint_shapes(lines).collect()}
    assert sorted(shapes) == [2, 3, 7, 8]
    assert shapes[3].multi and len(shapes[3].shape) == 2 and (shapes[3].xmin, shapes[3].ymax) == (-120.1, 34.2)
    stats = {r.line_id: r for r in FP.shape_stats(FP.footprint_shapes(lines)).collect()}
    assert (stats[3].n_polygons, stats[3].n_rings, stats[3].n_vertices) == (2, 2, 8)


def test_wkt_and_wkb_round_trip(spark, sf0001, tmp_path):
    from firesight.plans import jobs as J
    fp = J.footprints(spark, sf0001)
    base = sorted((r.shape, r.xmin, r.ymin, r.xmax, r.ymax) for r in fp.select("shape", "xmin", "ymin", "xmax", "ymax").collect())
    for enc in ("wkt", "wkb"):
        path = str(tmp_path / enc)
        FP.write_shapes(fp, path, encoding=enc)
        back = sorted(tuple(r) for r in FP.read_shapes(spark, path).collect())
        assert back == base
    wkt = FP.with_wkt(fp).select("wkt").first()[0]
    assert wkt.startswith("POLYGON ((") or wkt.startswith("MULTIPOLYGON (((")
    assert "E" not in wkt


def test_poi_selection_and_csv_round_trip(spark, tmp_path):
    rows = [("node", 1, 34.0, -120.0, None, {"amenity": "animal_hospital", "name": 'The "A", School'}),
            ("node", 1, 34.0, -120.0, None, {"amenity": "animal_hospital", "name": 'The "A", School'}),
            ("way", 2, None, None, (35.0, -119.0), {"building": "school", "amenity": "cafe"}),
            ("relation", 3, None, None, (35.0, -119.0), {"emergency": "fire_station"}),
            ("way", 4, None, None, None, {"amenity": "hospital"}),
            ("node", 5, 50.0, -120.0, None, {"amenity": "hospital"}),
            ("node", 6, 33.0, -118.0, None, {"amenity": "clinic;doctors", "name": " Ünïcode clinic "})]
    df = spark.createDataFrame(rows, "type string, id long, lat double, lon double, "
                                     "center struct<lat:double,lon:double>, tags map<string,string>")
    pois = {r.id: r for r in P.essential_pois(df).collect()}
    assert sorted(pois) == ["1", "2", "6"]
    assert pois["1"].type == "Animal Hospital" and pois["2"].type == "Cafe" and pois["2"].name == "Unknown"
    assert pois["6"].type == "Clinic;Doctors" and pois["6"].name == " Ünïcode clinic "
    path = str(tmp_path / "pois")
    written = P.write_pois(P.essential_pois(df), path)
    back = sorted(tuple(r) for r in P.read_pois(spark, path).collect())
    assert back == sorted(tuple(r) for r in written.collect())


def test_hotspot_ids_filter_and_times(spark):
    rows = [(0, "a", "33.9533", " -117.3961 ", "2026-03-17", "0912", "nominal"),
            (1, "a", "34.12", "-118.0", "2026-06-01", "912", None),
            (2, "b", "34.1200", "-118.0", "2026-06-01", "912", "low"),
            (3, "b", "NaN", "-118.0", "2026-06-01", "0912", "h"),
            (4, "b", "34.1.2", "-118.0", "2026-06-01", "0912", "h"),
            (5, "c", "43.0", "-118.0", "2026-06-01", "0912", "Low")]
    df = spark.createDataFrame(rows, "line_id long, source_file string, latitude string, longitude string, "
                                     "acq_date string, acq_time string, confidence string")
    ids = {r.line_id: r.event_id for r in FD.hotspot_ids(df).collect()}
    assert ids[0] == "e7585932-6079-59c8-84ed-8e609132d0ff"
    assert ids[1] == ids[2] == str(uuid.uuid5(uuid.NAMESPACE_DNS, "34.1200_-118.0000_2026-06-01_912"))
    assert ids[3] is None and ids[4] is None
    kept = {r.line_id: r.confidence for r in FD.filter_hotspots(df).collect()}
    assert kept == {0: "nominal", 1: "n/a"}
    t = df.select("line_id", FD.acquisition_ts(F.col("acq_date"), F.col("acq_time")).alias("t")).collect()
    assert {r.line_id: r.t.strftime("%H:%M") for r in t if r.t}[1] == "09:12"


def test_weather_as_of_equals_brute_force(spark, sf001):
    from firesight.functions import cells as C
    from firesight.plans import jobs as J
    events = J.hotspots_to_events(spark, sf001)
    obs = J.normalize_weather(spark, sf001)
    got = {r.event_id: r.request_id for r in FD.enrich(events, obs).collect()}
    ev = C.with_cell(events, "latitude", "longitude", 7, "c").select("event_id", "acq_ts", "c").collect()
    ob = C.with_cell(obs, "latitude", "longitude", 7, "c").select("request_id", "fetched_at", "c").collect()
    for e in ev:
        cands = [(o.fetched_at, o.request_id) for o in ob
                 if e.acq_ts is not None and o.c is not None and o.c == e.c and o.fetched_at <= e.acq_ts]
        assert got[e.event_id] == (max(cands)[1] if cands else None)
    assert sum(v is not None for v in got.values()) > 0
