"""Odd but valid inputs, made up for the tests, must neither stop a job nor be lost."""

import gzip

from pyspark.sql import functions as F

from firesight.functions.text import fixed4, iso_utc
from firesight.operators.assets import with_centroid_cell
from firesight.operators.feeds import acquisition_ts
from firesight.operators.spatial import grid_pairs
from firesight.plans.workspace import input_state, job_path
from firesight.sources.hotspot_files import read_hotspot_files


def test_poll_file_with_a_hundred_columns(spark, tmp_path):
    names = [f"extra{i}" for i in range(95)] + ["latitude", "longitude", "acq_date", "acq_time", "confidence"]
    cells = ['"a, ""b"""'] * 95 + ["38.5", "-121.0", "2026-07-01", "", '"n,x"']
    (tmp_path / "poll.csv").write_text(",".join(names) + "\n" + ",".join(cells) + "\n1,2\n")
    rows = read_hotspot_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("poll.csv", "38.5", "-121.0", "2026-07-01", None, "n,x"), ("poll.csv", None, None, None, None, None)], key=repr)


def test_huge_coordinates_do_not_stop_the_job(spark):
    rows = spark.createDataFrame([(1e40,), (-2.5e300,), (38.5,)], "x double").select(fixed4(F.col("x")).alias("t"))
    texts = [r.t for r in rows.collect()]
    assert texts[2] == "38.5000" and float(texts[0]) == 1e40 and float(texts[1]) == -2.5e300


def test_times_do_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("SELECT timestamp_micros(1782907384000500) AS t, '2026-07-01' AS d, '905' AS h").select(
            iso_utc(F.col("t")).alias("text"), F.unix_seconds(acquisition_ts(F.col("d"), F.col("h"))).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.text == "2026-07-01T12:03:04.000500Z"
    assert row.s == 1782864000 + 9 * 3600 + 5 * 60


def test_input_state_follows_the_files(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    before = input_state(spark, path)
    assert input_state(spark, path) == before
    spark.range(2).write.mode("append").parquet(path)
    assert input_state(spark, path) != before
    here = job_path(spark, "job", "file:///data/x")
    monkeypatch.chdir(tmp_path)
    assert job_path(spark, "job", "file:///data/x") == here


def test_boxes_of_any_width_find_their_pairs(spark):
    boxes = "{} long, xmin double, ymin double, xmax double, ymax double"
    probe = spark.createDataFrame([(1, -1e12, 30.0, 1e12, 90.0), (2, -120.0, 35.0, -119.9, 35.1)], boxes.format("fire"))
    build = spark.createDataFrame([(7, -120.0, 35.05, -119.99, 35.06), (8, 10.0, 50.0, 10.1, 50.1),
                                   (9, 5e5, 40.0, 5e5 + 1, 41.0)], boxes.format("asset"))
    for strategy in ("broadcast", "shuffle"):
        pairs = grid_pairs(probe, build, probe_key=["fire"], strategy=strategy)
        assert sorted((r.fire, r.asset) for r in pairs.collect()) == [(1, 7), (1, 8), (1, 9), (2, 7)]


def test_empty_rings_have_no_centroid_and_stop_nothing(spark):
    kind = "line_id long, shape array<array<array<struct<x:double,y:double>>>>"
    square = [[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]]
    rows = spark.createDataFrame([(1, [[[]]]), (2, [square]), (3, [square, [[]]])], kind)
    got = {r.line_id: (r.centroid_x, r.centroid_y) for r in with_centroid_cell(rows).collect()}
    assert got == {1: (None, None), 2: (1.0, 1.0), 3: (1.0, 1.0)}


def test_polls_are_read_as_written_and_opened_as_binary(spark, tmp_path):
    lines = ["latitude,acq_date,note,confidence", ' 38.50 ,"é, ""x""",n,', "", '1,\t,"",é']
    (tmp_path / "poll.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "empty.csv").write_text("")
    found = read_hotspot_files(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("poll.csv", " 38.50 ", None, 'é, "x"', None, None), ("poll.csv", "1", None, "\t", None, "é")], key=repr)
    assert "binaryfile" in found._jdf.queryExecution().toString().lower()
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"longitude\n-121\n"))
    both = read_hotspot_files(spark, str(tmp_path))
    assert both.exceptAll(found).collect() == [("packed.csv.gz", None, "-121", None, None, None)]
