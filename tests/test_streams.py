import datetime as dt
import os

from pyspark.sql import functions as F

from firesight.operators import alerts as AL
from firesight.plans import jobs as J
from firesight.sources.tables import read_table
from firesight.streaming.alert_sink import persist_alert_stream, stored_paths


def _land(df, folder, order_col, parts):
    """Split a table into `parts` files by `order_col` order, as landed."""
    rows = df.orderBy(order_col).withColumn("__part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        rows.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:03d}"))


def _land_flat(spark, df, folder, order_col, parts):
    tmp = folder + "_staging"
    _land(df, tmp, order_col, parts)
    os.makedirs(folder, exist_ok=True)
    for p in sorted(os.listdir(tmp)):
        for f in os.listdir(os.path.join(tmp, p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(tmp, p, f), os.path.join(folder, f"{p}.parquet"))


def test_alert_sink_equals_upsert_with_replay(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "alert_log")
    src = str(tmp_path / "log")
    _land_flat(spark, log, src, "record_id", 5)
    base, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    live = persist_alert_stream(spark, src, base, ck, max_files_per_trigger=2, schema=log.schema)
    # a replayed batch overwrites its own folder
    live = persist_alert_stream(spark, src, base, ck, max_files_per_trigger=2, schema=log.schema)
    exp = AL.upsert(log)
    assert sorted(map(tuple, live.select(*AL.LIVE_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, exp.collect()), key=repr)


def test_alert_sink_reads_few_tables_after_many_batches(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "alert_log")
    src, base = str(tmp_path / "log"), str(tmp_path / "store")
    _land_flat(spark, log, src, "record_id", 5)
    live = persist_alert_stream(spark, src, base, str(tmp_path / "ck"), 1, log.schema, compact_every=2)
    batches = len(list((tmp_path / "store" / "upserts").glob("batch=*")))
    assert batches >= 5 and len(stored_paths(spark, base)) == 1 + batches % 2
    assert sorted(map(tuple, live.collect()), key=repr) == sorted(map(tuple, AL.upsert(log).collect()), key=repr)


def test_end_to_end_stream_equals_batch_and_resumes(spark, sf0001):
    stream = J.end_to_end_alerts(spark, sf0001)
    batch = J.end_to_end_alerts_batch(spark, sf0001)
    key = lambda r: (r.event_id, r.building_name)
    assert sorted(map(key, stream.collect())) == sorted(map(key, batch.collect()))
    again = J.end_to_end_alerts(spark, sf0001)
    assert again.count() == stream.count()


POLL = ("line_id long, source_file string, polled_at timestamp, latitude string, longitude string, "
        "acq_date string, acq_time string, confidence string")


def test_dedup_job_gives_one_row_per_hotspot(spark, sf0001):
    from firesight.plans import jobs
    rows = jobs.dedup_hotspot_stream(spark, sf0001).collect()
    known = {tuple(r) for r in jobs.new_hotspots(spark, sf0001).select("event_id", "line_id").collect()}
    assert rows and len({r.event_id for r in rows}) == len(rows) and {(r.event_id, r.line_id) for r in rows} <= known
