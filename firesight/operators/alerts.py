"""The live alert table and its reports.

Alerts arrive as an append log of upserts (one row per received alert, with
the sink's ``batch_id`` and a ``record_id`` in arrival order).  The live
table holds, per key, the last row written; it is resolved with a
``max_by`` aggregation, which Spark runs map-side first, so a key that holds
a large share of the log never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G

LIVE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("fire_lat", T.DoubleType()),
    T.StructField("fire_lon", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("wind_direction_deg", T.DoubleType()),
    T.StructField("humidity_percent", T.DoubleType()),
    T.StructField("building_name", T.StringType()),
    T.StructField("building_type", T.StringType()),
    T.StructField("building_geom", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType()),
])
LIVE_COLUMNS = [f.name for f in LIVE_SCHEMA.fields]
DEFAULT_KEY = ("event_id", "building_name")

# Event id patterns (SQL LIKE, where _ is any one character) of simulated
# and load-test alerts.
SIM_PATTERNS = ("sim_%", "stress_test_%")


def key_present(key=DEFAULT_KEY) -> Column:
    out = F.lit(True)
    for k in key:
        out = out & F.col(k).isNotNull()
    return out


def latest_per_key(log: DataFrame, order: list[str], key=DEFAULT_KEY,
                   columns: list[str] | None = None) -> DataFrame:
    """Last row per key by ``order`` (a total order on the log).  Rows
    with a null key part are not stored."""
    columns = columns or LIVE_COLUMNS
    rows = log.filter(key_present(key))
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]),
                                             F.struct(*[F.col(c) for c in order])).alias("__row"))
    return latest.select("__row.*")


def upsert(log: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """Live table from the sink's log, applied in (batch_id, record_id) order."""
    return latest_per_key(log, ["batch_id", "record_id"], key)


def rejects(log: DataFrame) -> DataFrame:
    """Upserts that cannot be stored because part of the key is null."""
    reason = (F.when(F.col("event_id").isNull(), F.lit("null_event_id"))
              .when(F.col("building_name").isNull(), F.lit("null_building_name")))
    return log.filter(reason.isNotNull()).select("record_id", "batch_id", reason.alias("reason"))


def source_class(event_id: Column) -> Column:
    is_sim = F.lit(False)
    for p in SIM_PATTERNS:
        is_sim = is_sim | F.coalesce(event_id.like(p), F.lit(False))
    return F.when(is_sim, F.lit("sim")).otherwise(F.lit("live"))


def filter_source(live: DataFrame, source: str = "all") -> DataFrame:
    """Rows of one source class; any value but sim or live keeps all."""
    if source in ("sim", "live"):
        return live.filter(source_class(F.col("event_id")) == source)
    return live


def count_alerts(live: DataFrame) -> DataFrame:
    """Three rows: all, live and sim counts (one pass over the table)."""
    cls = source_class(F.col("event_id"))
    agg = live.agg(F.count(F.lit(1)).alias("all"),
                   F.count_if(cls == "live").alias("live"),
                   F.count_if(cls == "sim").alias("sim"))
    return agg.select(F.expr("stack(3, 'all', `all`, 'live', `live`, 'sim', `sim`) as (source, alert_count)"))


def latest_alerts(live: DataFrame, limit: int = 500, source: str = "all") -> DataFrame:
    """Newest alerts by event time (nulls last; ties by event_id then
    building_name), ranked 1..n.  A distributed top-k: each task keeps its
    best ``limit`` rows, and only those are merged and ranked."""
    order = [F.col("event_time").desc_nulls_last(), F.col("event_id").asc(), F.col("building_name").asc()]
    top = filter_source(live, source).orderBy(*order).limit(limit)
    # ranking the at most `limit` rows left
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LIVE_COLUMNS)


def alert_digest(live: DataFrame, source: str = "all", limit: int = 100) -> DataFrame:
    """Count, rank-1 weather and the first five names and types of the
    newest ``limit`` alerts, as one row."""
    top = latest_alerts(live, limit, source)
    weather = F.struct("temperature", "humidity_percent", "wind_speed_mph", "wind_direction_deg")
    firsts = F.array_sort(F.collect_list(F.struct("rank", "building_name", "building_type")))
    agg = top.agg(F.count(F.lit(1)).alias("alert_count"), F.min_by(weather, "rank").alias("w"),
                  F.slice(firsts, 1, 5).alias("firsts"))
    return agg.select("alert_count", "w.temperature", "w.humidity_percent", "w.wind_speed_mph",
                      "w.wind_direction_deg",
                      F.transform("firsts", lambda s: s["building_name"]).alias("top_names"),
                      F.transform("firsts", lambda s: s["building_type"]).alias("top_types"))


def _floor_ms(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 1000)


def alert_latency(live: DataFrame, limit: int = 500) -> DataFrame:
    """Milliseconds from event to storage for the most recently stored."""
    order = [F.col("ingestion_ts").desc(), F.col("event_id").asc(), F.col("building_name").asc()]
    top = live.orderBy(*order).limit(limit)
    return top.select("event_id", "building_name", "event_time", "ingestion_ts",
                      (_floor_ms(F.col("ingestion_ts")) - _floor_ms(F.col("event_time"))).cast("long")
                      .alias("latency_ms"))


def latency_summary(latency: DataFrame, target_s: float = 30.0) -> DataFrame:
    v = latency.filter(F.col("latency_ms").isNotNull()).select((F.col("latency_ms") / 1000.0).alias("s"))
    agg = v.agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_s"), F.min("s").alias("min_s"),
                F.max("s").alias("max_s"))
    return agg.withColumn("meets_target", F.when(F.col("n") > 0, F.col("mean_s") < target_s))


def latency_histogram(latency: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins over the recent latencies, empty bins included.

    The input is the bounded recent-alert window, so its values are gathered
    into one array and binned there."""
    vals = latency.filter(F.col("latency_ms").isNotNull()).agg(
        F.collect_list(F.col("latency_ms").cast("double")).alias("v"),
        F.min(F.col("latency_ms").cast("double")).alias("lo"),
        F.max(F.col("latency_ms").cast("double")).alias("hi"))
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")
    w = (hi - lo) / bins

    def bin_of(x):
        return F.least(F.floor((x - lo) / w), F.lit(bins - 1))

    one = F.array(F.struct(F.lit(0).alias("bin"), lo.alias("lower_ms"), lo.alias("upper_ms"),
                           F.size(v).cast("long").alias("n")))
    many = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: F.struct(
        b.alias("bin"), (lo + b * w).alias("lower_ms"), (lo + (b + 1) * w).alias("upper_ms"),
        F.size(F.filter(v, lambda x: bin_of(x) == b)).cast("long").alias("n")))
    rows = vals.filter(F.size(v) > 0).select(F.explode(F.when(lo == hi, one).otherwise(many)).alias("r"))
    return rows.select("r.*")


def alert_geometry(live: DataFrame) -> DataFrame:
    """Fire origin and downwind cone of every located live alert."""
    a = live.filter(F.col("fire_lat").isNotNull() & F.col("fire_lon").isNotNull())
    cone = G.wind_cone(F.col("fire_lat"), F.col("fire_lon"), F.col("wind_speed_mph"),
                       F.col("wind_direction_deg"))
    return a.select("event_id", "building_name", F.col("fire_lon").alias("origin_x"),
                    F.col("fire_lat").alias("origin_y"), cone["x2"].alias("x2"), cone["y2"].alias("y2"),
                    cone["x3"].alias("x3"), cone["y3"].alias("y3"))
