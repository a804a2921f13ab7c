import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from firesight.operators import alerts as AL
from firesight.plans import jobs as J
from firesight.plans.oracles import oracle_sql
from firesight.plans.retention import archive
from firesight.sources.alert_store import AlertStore


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


TABLES = ("alert_log", "fire_messages", "weather_payloads", "ignitions", "map_elements", "hotspot_rows")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_sql()))
def test_jobs_match_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    expected = _rows(con.execute(oracle_sql()[name]).fetchall())
    got = _rows(getattr(J, name)(spark, root).collect())
    assert got == expected


LIVE_ROW = "event_id string, event_time timestamp, fire_lat double, fire_lon double, temperature double, " \
    "wind_speed_mph double, wind_direction_deg double, humidity_percent double, building_name string, " \
    "building_type string, building_geom string, ingestion_ts timestamp"


def _log(spark, rows):
    return spark.createDataFrame(rows, "record_id long, batch_id long, " + LIVE_ROW)


def _alert(rec, batch, eid, t, lat, lon, temp, mph, deg, hum, name, typ, ingest):
    geom = f"POINT ({lon} {lat})"
    return (rec, batch, eid, t, lat, lon, temp, mph, deg, hum, name, typ, geom, ingest)


def test_store_scenario(spark, tmp_path):
    # made-up alerts: two inserts of one key and one of another
    t1 = dt.datetime(2026, 3, 17, 0, 0)
    t2 = dt.datetime(2026, 3, 17, 0, 1)
    e1 = _alert(0, 0, "e1", t1, 33.95, -117.39, 95.0, 15.0, 270.0, 20.0, "UCR Medical", "Hospital", t1)
    e2 = _alert(1, 1, "e2", t2, 33.96, -117.38, 100.0, 20.0, 180.0, 15.0, "Riverside School", "School", t2)
    e1b = _alert(2, 1, "e1", t1, 33.95, -117.39, 95.0, 15.0, 270.0, 20.0, "UCR Medical", "Hospital", t2)
    store = AlertStore(spark, str(tmp_path / "store"))
    store.replace(AL.upsert(_log(spark, [e1])))
    live = store.replace(AL.upsert(_log(spark, [e1, e2, e1b])))
    assert live.count() == 2
    assert AL.latest_alerts(live, 10).count() == 2
    assert store.reset().count() == 0
    assert [r.alert_count for r in AL.count_alerts(store.read()).collect()] == [0, 0, 0]


def test_upsert_batchwise_equals_whole_and_is_idempotent(spark, sf001):
    log = J.alert_log(spark, sf001)
    whole = AL.upsert(log)
    batches = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    acc = None
    for b in batches[:: max(1, len(batches) // 5)] + [batches[-1] + 1]:
        part = log.filter(F.col("batch_id") < b)
        acc = AL.upsert(part)
    assert sorted(map(tuple, acc.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    again = AL.upsert(log.unionByName(log.filter(F.col("batch_id") == batches[0])))
    assert again.count() == whole.count()


def test_store_takes_batches_in_any_order_and_keeps_each_reject_once(spark, sf0001, tmp_path):
    log = J.alert_log(spark, sf0001)
    store = AlertStore(spark, str(tmp_path / "store"))
    cut = log.agg(F.expr("percentile_approx(batch_id, 0.5)")).first()[0]
    early, late = log.filter(F.col("batch_id") <= cut), log.filter(F.col("batch_id") > cut)
    for batch in (early, late, early):
        store.upsert(batch)
    assert _rows(store.read().collect()) == _rows(AL.upsert(log).collect())
    rejects = [(r.batch_id, r.record_id) for r in store.read_rejects().collect()]
    assert sorted(rejects) == sorted((r.batch_id, r.record_id) for r in AL.rejects(log).collect())


def test_reports_follow_the_store_they_are_given(spark, sf0001, tmp_path):
    store = AlertStore(spark, str(tmp_path / "store"))
    full = J.upsert_alerts(spark, sf0001, store=store).count()
    counts = lambda: {r.source: r.alert_count for r in J.count_alerts(spark, sf0001, store=store).collect()}
    assert counts()["all"] == full > 0
    assert J.purge_simulated(spark, sf0001, store=store).count() == counts()["live"]
    assert counts()["sim"] == 0
    now = "2100-01-01 00:00:00"
    moved = J.archive_alerts(spark, sf0001, now, store=store).first()
    again = J.archive_alerts(spark, sf0001, now, store=store).first()
    assert (moved.rows_after, again.rows_before, again.rows_archived) == (0, 0, 0)
    assert store.read_archive().count() == moved.rows_archived
    J.reset_alert_store(spark, sf0001, store=store)
    assert set(counts().values()) == {0}
    assert J.latest_alerts(spark, sf0001, store=store).count() == 0
    assert J.upsert_alerts(spark, sf0001, store=store).count() == full
    # the log's own reports are not touched by any of this
    assert {r.source: r.alert_count for r in J.count_alerts(spark, sf0001).collect()}["all"] == full


def test_source_classes_follow_like_semantics(spark):
    ids = ["simple", "sim", "sim_1", "simX", "stress_test_9", "stressXtestY", "Sim_1", "live-1"]
    df = spark.createDataFrame([(i,) for i in ids], "event_id string")
    got = {r.event_id: r.c for r in df.select("event_id", AL.source_class(F.col("event_id")).alias("c")).collect()}
    assert got == {"simple": "sim", "sim": "live", "sim_1": "sim", "simX": "sim", "stress_test_9": "sim",
                   "stressXtestY": "sim", "Sim_1": "live", "live-1": "live"}


def test_archive_properties(spark, tmp_path):
    now = dt.datetime(2026, 10, 1)
    cutoff = now - dt.timedelta(days=7)
    rows = [_alert(i, 0, f"e{i}", cutoff, 34.0, -118.0, 90.0, 1.0, 1.0, 1.0, f"b{i}", "School",
                   cutoff + dt.timedelta(seconds=s)) for i, s in enumerate([-10, -1, 0, 5, 100])]
    store = AlertStore(spark, str(tmp_path / "store"))
    before = store.replace(AL.upsert(_log(spark, rows)))
    keys_before = sorted(r.event_id for r in before.collect())
    r1 = archive(store, now, 7).first()
    assert (r1.rows_before, r1.rows_archived, r1.rows_after) == (5, 2, 3)
    r2 = archive(store, now, 7).first()
    assert (r2.rows_before, r2.rows_archived, r2.rows_after) == (3, 0, 3)
    kept = sorted(r.event_id for r in store.read().collect())
    archived = sorted(r.event_id for r in store.read_archive().collect())
    assert sorted(kept + archived) == keys_before
    assert "e2" in kept  # exactly at the cutoff stays


def test_histogram_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 20, 100, None]], "latency_ms long")
    rows = AL.latency_histogram(df, bins=4).collect()
    assert [r.n for r in rows] == [3, 0, 0, 1]  # width 25
    one = AL.latency_histogram(spark.createDataFrame([(5,), (5,)], "latency_ms long"), bins=4).collect()
    assert [(r.bin, r.lower_ms, r.upper_ms, r.n) for r in one] == [(0, 5.0, 5.0, 2)]
    assert AL.latency_histogram(spark.createDataFrame([(None,)], "latency_ms long"), 4).count() == 0


def test_digest_of_empty_table(spark):
    empty = spark.createDataFrame([], AL.LIVE_SCHEMA)
    r = AL.alert_digest(empty).first()
    assert r.alert_count == 0 and r.temperature is None and r.top_names == [] and r.top_types == []
