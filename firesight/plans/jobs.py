"""Named jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the raw Parquet
tables, runs one piece of the system end to end and returns its result as a
DataFrame.  Jobs that store tables write them under the session workspace
(see ``workspace.py``) and return what they wrote, read back from storage.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators import assets as A
from ..operators import pois as P
from ..operators import risk as R
from ..sources import footprints as FP
from ..sources.geoparquet import write_geoparquet
from ..sources.messages import parse_messages
from ..sources.tables import read_table, table_path
from ..operators import alerts as AL
from ..operators import feeds as FD
from ..operators import followups
from ..operators.incidents import incident_ids, incident_report
from ..operators.nearest import nearest_shapes
from ..operators.stream_progress import batch_lag, hourly_backlog
from ..sources.alert_store import AlertStore
from ..functions import geometry as G
from ..functions.text import read_iso_utc
from .workspace import input_state, job_path, stream_source_path

# Publish time used by the jobs' default runs (a fixed UTC instant keeps
# repeated runs identical); every job also takes ``now`` explicitly.
DEFAULT_NOW = "2026-10-01 00:00:00"

logger = logging.getLogger(__name__)

ALERT_KEY = ["msg_id", "line_id", "element_type", "element_id"]


# ---------------------------------------------------------------- fire events

def parse_fire_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw fire messages to the ten typed event fields, one row per message."""
    return parse_messages(read_table(spark, root, "fire_messages"))


def filter_fires(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events that report a fire."""
    return R.filter_fires(parse_fire_messages(spark, root))


def wind_cones(spark: SparkSession, root: str) -> DataFrame:
    """The downwind triangle of every located fire."""
    return R.wind_cones(filter_fires(spark, root)).select(
        "msg_id", "heading_deg", "reach_m", "x2", "y2", "x3", "y3")


# ---------------------------------------------------------------- footprints

def footprints(spark: SparkSession, root: str) -> DataFrame:
    """Internal footprint table: line_id, geom_type, multi, shape and box."""
    return FP.footprint_shapes(read_table(spark, root, "footprint_lines"))


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    """Standalone GeoJSON features from the collection files' lines."""
    return FP.extract_features(read_table(spark, root, "footprint_lines"))


def ingest_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature geometry summary of the polygon features."""
    return FP.shape_stats(footprints(spark, root))


def stored_footprints(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """The footprint shape table, written once per state of the input files
    (native encoding with the box columns) and read back; later jobs start from
    the stored table instead of re-parsing GeoJSON, until a file changes."""
    from ..sources.versions import current_version
    path = job_path(spark, "footprints", root, input_state(spark, table_path(root, "footprint_lines")))
    current = current_version(spark, path)
    if not rebuild and current:
        return spark.read.parquet(current)
    return FP.write_shapes(footprints(spark, root), path, encoding="native")


def convert_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Shape table with bounding boxes, stored and read back."""
    return stored_footprints(spark, root, rebuild=True).select("line_id", "shape", "xmin", "ymin", "xmax", "ymax")


def export_geoparquet(spark: SparkSession, root: str) -> DataFrame:
    """The footprints as GeoParquet files, for other map and data tools; read back."""
    path = job_path(spark, "geoparquet", root)
    return write_geoparquet(stored_footprints(spark, root), path).select("line_id", "geometry")


# ---------------------------------------------------------------- POIs and assets

def select_essential_elements(spark: SparkSession, root: str) -> DataFrame:
    """Essential-service map elements in the state box, once each."""
    sel = P.select_essential(read_table(spark, root, "map_elements"))
    return sel.select(F.col("type").alias("element_type"), F.col("id").alias("element_id"),
                      F.col("pos_lat").alias("lat"), F.col("pos_lon").alias("lon"))


def normalize_pois(spark: SparkSession, root: str) -> DataFrame:
    """Essential services as flat POIs with a readable type and a name."""
    return P.essential_pois(read_table(spark, root, "map_elements"))


def label_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Footprints labelled with the POIs strictly inside them."""
    return A.label_buildings(stored_footprints(spark, root), normalize_pois(spark, root))


def assign_cells(spark: SparkSession, root: str) -> DataFrame:
    """Centroid and resolution-7 cell of every footprint."""
    fp = stored_footprints(spark, root)
    return A.with_centroid_cell(fp).select("line_id", "centroid_x", "centroid_y", "h3_res7")


def asset_table(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """The stored asset table (all columns, including the WKT and the
    geometry-type flag), built and written when missing or asked to."""
    from ..sources.versions import current_version
    path = job_path(spark, "assets", root, input_state(
        spark, table_path(root, "footprint_lines"), table_path(root, "map_elements")))
    current = current_version(spark, path)
    if not rebuild and current:
        return spark.read.parquet(current)
    assets = A.build_assets(stored_footprints(spark, root), normalize_pois(spark, root))
    return A.write_assets(assets, path)


def prepare_assets(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the cell-partitioned asset table, replacing the
    earlier one; returns its rows."""
    return asset_table(spark, root, rebuild=True).select(*A.ASSET_COLUMNS)


# ---------------------------------------------------------------- risk

def assets_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for every (fire, asset) whose cone touches the asset."""
    events = parse_fire_messages(spark, root)
    return R.assets_at_risk(events, asset_table(spark, root))


def encode_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows packed as the alert topic's JSON messages."""
    return R.alert_messages(parse_fire_messages(spark, root), asset_table(spark, root))


# ---------------------------------------------------------------- shapes

def write_shapes(spark: SparkSession, root: str, encoding: str = "wkt") -> DataFrame:
    """Store the footprints as WKT (or WKB) and return what was written."""
    path = job_path(spark, f"shapes_{encoding}", root)
    out = FP.write_shapes(stored_footprints(spark, root), path, encoding=encoding)
    return out.select("line_id", "wkt") if encoding == "wkt" else out


def sample_point(spark: SparkSession, root: str) -> tuple[float, float]:
    """A deterministic point inside the data: the box midpoint of the
    footprint with the smallest line id (a top-1, not a scan to the driver)."""
    r = (stored_footprints(spark, root).orderBy("line_id").select(
        ((F.col("ymin") + F.col("ymax")) / 2).alias("lat"), ((F.col("xmin") + F.col("xmax")) / 2).alias("lon"))
        .first())
    return (float(r.lat), float(r.lon)) if r else (0.0, 0.0)


def clip_to_bbox(spark: SparkSession, root: str, lat: float | None = None, lon: float | None = None,
                 margin: float = 0.04) -> DataFrame:
    """Footprints touching a square around a point (by default a point of
    the data), stored whole as WKT.  The number of rows written is logged."""
    from ..operators.shapes import clip_to_box
    if lat is None or lon is None:
        lat, lon = sample_point(spark, root)
    fp = stored_footprints(spark, root)
    clipped = FP.with_wkt(clip_to_box(fp, lat, lon, margin)).select("line_id", "wkt")
    path = job_path(spark, "clip", root, f"{lat}_{lon}_{margin}")
    from ..sources.versions import write_version
    written = Observation()
    stored = write_version(clipped.observe(written, F.count(F.lit(1)).alias("rows")).write, path)
    logger.info("stored %d footprints in %s", written.get.get("rows", 0), stored)
    return spark.read.parquet(stored)


def footprint_extent(spark: SparkSession, root: str) -> DataFrame:
    """Overall bounding box of the footprints and its midpoint."""
    return A.footprint_extent(stored_footprints(spark, root))


def sample_footprints(spark: SparkSession, root: str, n: int = 10000, seed: int = 7) -> DataFrame:
    """Repeatable uniform sample of footprints for map previews."""
    return A.sample_shapes(stored_footprints(spark, root).select("line_id", "shape"), n, seed)


# ---------------------------------------------------------------- POI export

def export_essential_pois(spark: SparkSession, root: str) -> DataFrame:
    """Write the essential-services POI CSV; returns the rows written."""
    path = job_path(spark, "pois_csv", root)
    P.write_pois(normalize_pois(spark, root), path)
    return P.read_pois(spark, path)


# ---------------------------------------------------------------- asset reports

def categorize_assets(spark: SparkSession, root: str) -> DataFrame:
    cat = A.categorize(asset_table(spark, root))
    return cat.select("line_id", "element_type", "element_id", "building_name", "category", "color")


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.category_counts(A.categorize(asset_table(spark, root)))


def density_rollup(spark: SparkSession, root: str) -> DataFrame:
    return A.density_rollup(asset_table(spark, root))


def asset_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.asset_totals(asset_table(spark, root))


def load_neighborhood(spark: SparkSession, root: str, center_lat: float | None = None,
                      center_lon: float | None = None, margin: float = 0.3) -> DataFrame:
    """Assets in the cells around a centre (all assets without one)."""
    return A.load_neighborhood(asset_table(spark, root), center_lat, center_lon, margin).select(
        "line_id", "element_type", "element_id", "h3_res7")


def filter_viewport(spark: SparkSession, root: str, lat: float | None = None, lon: float | None = None,
                    margin: float = 0.05) -> DataFrame:
    """Assets whose centroid is strictly inside a square viewport (by
    default around a point of the data)."""
    if lat is None or lon is None:
        lat, lon = sample_point(spark, root)
    return A.filter_viewport(asset_table(spark, root), lat, lon, margin).select(
        "line_id", "element_type", "element_id")


def flag_at_risk(spark: SparkSession, root: str, source: str = "all") -> DataFrame:
    names = AL.latest_alerts(live_alerts(spark, root), 500, source)
    flagged = A.flag_at_risk(A.categorize(asset_table(spark, root)), names)
    return flagged.select("line_id", "element_type", "element_id", "at_risk", "color")


def map_view(spark: SparkSession, root: str, center_lat: float | None = None,
             center_lon: float | None = None, margin: float = 0.3, source: str = "all") -> DataFrame:
    """Assets near a centre with category, risk flag and colour."""
    from .dashboard import dashboard_view
    return dashboard_view(spark, asset_table(spark, root), live_alerts(spark, root),
                          center_lat, center_lon, margin, source).assets


# ---------------------------------------------------------------- alerts

def alert_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_log")


# The jobs on live alerts take the ``store`` they work on.  Without one, reports
# resolve the sink's whole log, and jobs that change the table do so in a new
# store of their own, filled from the log, so that no run disturbs another.

def live_alerts(spark: SparkSession, root: str, store: AlertStore | None = None) -> DataFrame:
    """The store's live table, or else the one resolved from the sink's log."""
    return store.read() if store else AL.upsert(alert_log(spark, root))


def new_store(spark: SparkSession, root: str) -> AlertStore:
    """An empty alert store in a folder of its own."""
    return AlertStore(spark, job_path(spark, "alert_store", root, uuid.uuid4().hex))


def filled_store(spark: SparkSession, root: str) -> AlertStore:
    """A new alert store with the sink's whole log applied."""
    store = new_store(spark, root)
    store.upsert(alert_log(spark, root))
    return store


def upsert_alerts(spark: SparkSession, root: str, store: AlertStore | None = None) -> DataFrame:
    """Apply the sink's log to the live table; null-key rows go to rejects."""
    return (store or new_store(spark, root)).upsert(alert_log(spark, root))


def alert_rejects(spark: SparkSession, root: str) -> DataFrame:
    return AL.rejects(alert_log(spark, root))


def filter_alert_source(spark: SparkSession, root: str, source: str = "all",
                        store: AlertStore | None = None) -> DataFrame:
    live = AL.filter_source(live_alerts(spark, root, store), source)
    return live.select("event_id", "building_name", AL.source_class(F.col("event_id")).alias("source_class"))


def count_alerts(spark: SparkSession, root: str, store: AlertStore | None = None) -> DataFrame:
    return AL.count_alerts(live_alerts(spark, root, store))


def purge_simulated(spark: SparkSession, root: str, store: AlertStore | None = None) -> DataFrame:
    """Replace the live table with its live-source rows only."""
    return (store or filled_store(spark, root)).keep(AL.source_class(F.col("event_id")) == "live")


def reset_alert_store(spark: SparkSession, root: str, store: AlertStore | None = None) -> DataFrame:
    """Clear the live table, or create it if it is missing."""
    return (store or filled_store(spark, root)).reset()


def archive_alerts(spark: SparkSession, root: str, now: str = DEFAULT_NOW, days: int = 7,
                   store: AlertStore | None = None) -> DataFrame:
    """Move rows older than the retention period to the dated archive."""
    from .retention import archive
    return archive(store or filled_store(spark, root), now, days)


def latest_alerts(spark: SparkSession, root: str, limit: int = 500, source: str = "all",
                  store: AlertStore | None = None) -> DataFrame:
    return AL.latest_alerts(live_alerts(spark, root, store), limit, source)


def alert_digest(spark: SparkSession, root: str, source: str = "all",
                 store: AlertStore | None = None) -> DataFrame:
    return AL.alert_digest(live_alerts(spark, root, store), source)


def alert_latency(spark: SparkSession, root: str, limit: int = 500, store: AlertStore | None = None) -> DataFrame:
    return AL.alert_latency(live_alerts(spark, root, store), limit)


def latency_summary(spark: SparkSession, root: str, target_s: float = 30.0) -> DataFrame:
    return AL.latency_summary(alert_latency(spark, root), target_s)


def latency_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return AL.latency_histogram(alert_latency(spark, root), bins)


def alert_geometry(spark: SparkSession, root: str) -> DataFrame:
    return AL.alert_geometry(live_alerts(spark, root))


def store_alerts(store: AlertStore, alerts: DataFrame, assets: DataFrame, now) -> DataFrame:
    """Replace the store's live table with the last alert per key, in (msg_id,
    line_id, element_type, element_id) order; null-key alerts become its rejects.

    Most alerts are replaced by later ones, so only those that stay are stored and get
    the text of their building's shape."""
    stored = [c for c in AL.LIVE_COLUMNS if c not in ("building_geom", "ingestion_ts", "event_time")]
    order = F.struct(*ALERT_KEY)
    single = F.when(~AL.key_present(), order)
    last = alerts.groupBy(*AL.DEFAULT_KEY, single.alias("single")).agg(
        F.max_by(F.struct(*ALERT_KEY, "event_time", *[c for c in stored if c not in AL.DEFAULT_KEY]), order).alias("r"))
    last = last.select(*AL.DEFAULT_KEY, "r.*").checkpoint()
    shapes = assets.select(*ALERT_KEY[1:], F.col("wkt").alias("building_geom")).dropDuplicates(ALERT_KEY[1:])
    rows = last.join(shapes, ALERT_KEY[1:], "left").withColumns({
        "event_time": read_iso_utc(F.col("event_time")), "ingestion_ts": F.lit(now).cast("timestamp")})
    return store.replace(rows.filter(AL.key_present()), rejected=rows.filter(~AL.key_present()))


def rebuild_alert_store(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                        store: AlertStore | None = None) -> DataFrame:
    """Backfill the live table from the whole fire event history."""
    assets = asset_table(spark, root)
    alerts = R.assets_at_risk(parse_fire_messages(spark, root), assets)
    return store_alerts(store or new_store(spark, root), alerts, assets, now)


# ---------------------------------------------------------------- satellite feed

def hotspot_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hotspot_rows")


def hotspot_ids(spark: SparkSession, root: str) -> DataFrame:
    return FD.hotspot_ids(hotspot_rows(spark, root)).select("line_id", "event_id")


def filter_hotspots(spark: SparkSession, root: str, reject: tuple[str, ...] = ("low",)) -> DataFrame:
    return FD.filter_hotspots(hotspot_rows(spark, root), reject)


def new_hotspots(spark: SparkSession, root: str, seen: DataFrame | None = None) -> DataFrame:
    return FD.first_sightings(FD.hotspot_ids(hotspot_rows(spark, root)), seen)


def hotspots_to_events(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return FD.hotspot_events(hotspot_rows(spark, root), now)


def normalize_weather(spark: SparkSession, root: str) -> DataFrame:
    return FD.normalize_weather(read_table(spark, root, "weather_payloads"))


def enrich_weather(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    events = FD.hotspot_events(hotspot_rows(spark, root), now)
    out = FD.enrich(events, normalize_weather(spark, root))
    return out.select("event_id", "temperature", "humidity_percent", "wind_speed_mph",
                      "wind_direction_deg", "request_id")


def satellite_events(spark: SparkSession, root: str, now: str = DEFAULT_NOW, extra: tuple[str, ...] = ()) -> DataFrame:
    events = FD.hotspot_events(hotspot_rows(spark, root), now)
    out = FD.enrich(events, normalize_weather(spark, root))
    return out.select(*FD.EVENT_FIELDS, "acq_ts", *extra)


def ingest_hotspot_feed(spark: SparkSession, root: str, now: str = DEFAULT_NOW, feed: str | None = None) -> DataFrame:
    """Landed polls to weather-enriched first-sighting events, published as JSON messages.

    With a ``feed``, which the risk stream can read too, those not on it yet are appended
    and returned.  Without one, all go to a new version of the input's own feed."""
    from ..sources.feed import append_events, publish_events
    events = satellite_events(spark, root, now)
    if not feed:
        return publish_events(events, job_path(spark, "fire_feed_satellite", root))
    new = append_events(events, read_table(spark, root, "fire_messages"), feed, ("acq_ts",))
    return parse_messages(new, keep=("acq_ts",)).select(*FD.EVENT_FIELDS, "acq_ts")


def scenario_events(spark: SparkSession, root: str) -> DataFrame:
    ev = FD.scenario_events(read_table(spark, root, "ignitions"))
    return ev.select("ignition_id", *FD.EVENT_FIELDS)


def merge_feeds(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return FD.merge_feeds(parse_fire_messages(spark, root), satellite_events(spark, root, now),
                          FD.scenario_events(read_table(spark, root, "ignitions")))


def fire_feed(spark: SparkSession, root: str) -> str:
    """A new folder for producers to append fire events to.  Jobs that publish
    use one of their own unless they are given a ``feed``; the risk stream
    reads the feed it is given beside the sensors' messages."""
    return job_path(spark, "fire_feed", root, uuid.uuid4().hex)


def what_if_events(spark: SparkSession, root: str) -> DataFrame:
    """What-if ignitions as fire events with the weather at their place and time."""
    ev = FD.scenario_events(read_table(spark, root, "ignitions"))
    return FD.enrich(ev, normalize_weather(spark, root), time_col="submitted_at", keep_event_values=True)


def publish_fire_feed(spark: SparkSession, root: str, now: str = DEFAULT_NOW, feed: str | None = None) -> DataFrame:
    """Publish satellite and what-if events, each once, to the fire event feed."""
    from ..sources.feed import append_events
    events = satellite_events(spark, root, now).select(F.lit("satellite").alias("feed"), *FD.EVENT_FIELDS).unionByName(
        what_if_events(spark, root).select(F.lit("what_if").alias("feed"), *FD.EVENT_FIELDS))
    return append_events(events, read_table(spark, root, "fire_messages"), feed or fire_feed(spark, root), ("feed",))


def what_if_alerts(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """What-if ignitions through weather, cones and the asset join; their
    events are published to the fire event feed."""
    from ..sources.feed import append_events
    ev = what_if_events(spark, root)
    append_events(ev, read_table(spark, root, "fire_messages"), feed or fire_feed(spark, root))
    hits = R.assets_at_risk(ev, asset_table(spark, root), key="ignition_id")
    return hits.select("ignition_id", "line_id", "element_type", "element_id", "event_id", "temperature",
                       "wind_speed_mph", "wind_direction_deg", "humidity_percent", "building_type",
                       "building_name")


def buffer_zones(spark: SparkSession, root: str, r: float = 0.05) -> DataFrame:
    ig = read_table(spark, root, "ignitions").filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return ig.select("ignition_id", G.circle_ring(F.col("longitude"), F.col("latitude"), r).alias("ring"))


def zone_overlaps(spark: SparkSession, root: str, r: float = 0.05, strategy: str = "auto") -> DataFrame:
    from ..operators.shapes import zone_pairs
    zones = buffer_zones(spark, root, r)
    pairs = zone_pairs(zones, stored_footprints(spark, root), width=2 * r, strategy=strategy)
    return pairs.select("ignition_id", "line_id", "pair_count")


# ---------------------------------------------------------------- streams

def detect_risk_stream(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Run the risk stream over the landed fire messages, and over what was
    published to ``feed`` if given (resuming from its checkpoint); returns the
    alert messages in the sink."""
    from ..sources.feed import published_messages
    from ..streaming.risk import run_alert_stream, sink_paths
    sources = [stream_source_path(spark, table_path(root, "fire_messages"))]
    base = job_path(spark, "risk_stream", root)
    if feed:
        published_messages(spark, feed)
        sources.append(feed)
        base = job_path(spark, "risk_stream_feed", feed)
    sink, ck = sink_paths(base)
    out = run_alert_stream(spark, sources, asset_table(spark, root), sink, ck)
    return out.select("value")


def persist_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume the sink's log as a stream into the live table."""
    from ..streaming.alert_sink import persist_alert_stream as run
    base = job_path(spark, "alert_stream", root)
    live = run(spark, stream_source_path(spark, table_path(root, "alert_log")), base, base + "/_checkpoint")
    return live.select(*AL.LIVE_COLUMNS)


def dedup_hotspot_stream(spark: SparkSession, root: str, horizon: str = "2 days") -> DataFrame:
    from ..streaming.hotspots import run_dedup_stream, stream_paths
    sink, ck = stream_paths(job_path(spark, "hotspot_dedup_stream", root))
    return run_dedup_stream(spark, stream_source_path(spark, table_path(root, "hotspot_rows")), sink, ck, horizon=horizon)


def hotspot_feed_stream(spark: SparkSession, root: str, now: str = DEFAULT_NOW, feed: str | None = None) -> DataFrame:
    """The satellite feed as a stream (resuming from its checkpoint); returns all events so
    far.  They are also published to ``feed``, if given, for the risk stream to read."""
    from ..streaming.hotspots import run_feed_stream, start_publisher, stream_paths
    sink, ck = stream_paths(job_path(spark, "hotspot_feed_stream", root))
    events = run_feed_stream(spark, stream_source_path(spark, table_path(root, "hotspot_rows")),
                             normalize_weather(spark, root), sink, ck, now)
    if feed:
        _, published = stream_paths(job_path(spark, "hotspot_publisher", feed))
        start_publisher(spark, sink, read_table(spark, root, "fire_messages"), feed, published).awaitTermination()
    return events


def end_to_end_alerts(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Satellite, sensor and what-if feeds through risk detection into the
    live alert store as one stream (resuming from its checkpoint); returns
    the live table."""
    from ..streaming.end_to_end import run_end_to_end

    def src(name):
        return stream_source_path(spark, table_path(root, name))
    base = job_path(spark, "end_to_end", root)
    live = run_end_to_end(spark, src("fire_messages"), src("hotspot_rows"), src("ignitions"),
                          asset_table(spark, root), normalize_weather(spark, root), base, now)
    return live.select(*AL.LIVE_COLUMNS)


def end_to_end_alerts_batch(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The same workload as one batch over the merged feeds."""
    feeds = merge_feeds(spark, root, now).withColumn("msg_id", F.xxhash64("feed", "event_id", "event_time", "sensor_id",
                                                                            "latitude", "longitude"))
    assets = asset_table(spark, root)
    return store_alerts(new_store(spark, root), R.assets_at_risk(feeds, assets), assets, now)


# ---------------------------------------------------------------- exposure reports

def asset_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, how often fires touched it over the whole message history:
    alert rows, distinct fire events and the latest event time."""
    return R.exposure(parse_fire_messages(spark, root), asset_table(spark, root))


def alert_density(spark: SparkSession, root: str, res: int = A.OVERVIEW_RES) -> DataFrame:
    """Live alerts per coarse hexagonal cell of the fire position, for the
    statewide alert heat layer."""
    live = live_alerts(spark, root).select("fire_lat", "fire_lon")
    cells = C.with_cell(live, "fire_lat", "fire_lon", res, "cell")
    return cells.groupBy(F.col("cell").alias("h3_cell")).agg(F.count(F.lit(1)).alias("alert_count"))


# ---------------------------------------------------------------- gaps, incidents, lag

def uncovered_services(spark: SparkSession, root: str) -> DataFrame:
    """Essential services in no footprint, for which no fire alerts, each with the nearest
    footprint."""
    shapes, pois = stored_footprints(spark, root), normalize_pois(spark, root)
    pois = pois.withColumn("element_id", F.col("id").cast("long"))
    covered = A.label_buildings(shapes, pois).select("element_type", "element_id")
    left = pois.join(covered, ["element_type", "element_id"], "left_anti").select(
        "element_type", "element_id", "type", "name", "lat", "lon", F.col("lon").alias("x"), F.col("lat").alias("y")).checkpoint()
    return nearest_shapes(left, shapes, ["element_type", "element_id"]).drop("x", "y")


def fire_incidents(spark: SparkSession, root: str, radius_m: float = 1000.0, gap_h: float = 24.0,
                   now: str = DEFAULT_NOW) -> DataFrame:
    """Satellite detections grouped into incidents, with extent, duration and the number
    of assets they threaten."""
    events = satellite_events(spark, root, now).checkpoint()
    hits = R.cones_meet_assets(R.wind_cones(events), asset_table(spark, root), ["event_id"])
    return incident_report(incident_ids(events, radius_m, gap_h), hits)


def stream_lag(spark: SparkSession, root: str, target_s: float = 30.0, record: str | None = None) -> DataFrame:
    """Per micro-batch of the risk stream, the delay from a message's arrival to the output
    of its alerts.  ``record`` is the folder that a running stream records its batches in;
    without one, the landed record is read."""
    batches = spark.read.parquet(record) if record else read_table(spark, root, "risk_batches")
    alerts = assets_at_risk(spark, root).groupBy("msg_id").agg(F.count(F.lit(1)).alias("alerts"))
    arrivals = read_table(spark, root, "fire_messages").select("msg_id", "arrival_ts")
    return batch_lag(batches, alerts.join(arrivals, "msg_id"), target_s)


def stream_backlog(spark: SparkSession, root: str, record: str | None = None) -> DataFrame:
    """Per hour, how many fire messages arrived, were processed and had to wait for the
    risk stream.  ``record`` as for ``stream_lag``."""
    batches = spark.read.parquet(record) if record else read_table(spark, root, "risk_batches")
    return hourly_backlog(batches, read_table(spark, root, "fire_messages").select("msg_id", "arrival_ts"))


def cone_hindcast(spark: SparkSession, root: str, hours: float = 24.0, now: str = DEFAULT_NOW) -> DataFrame:
    """Per satellite event, how many fires followed near it, and how many of them inside
    its wind cone."""
    events = satellite_events(spark, root, now, extra=("request_id",)).checkpoint()
    cones = R.wind_cones(events).withColumn("wind_known", F.col("request_id").isNotNull())
    return followups.followers(cones, hours)


def sensor_health(spark: SparkSession, root: str, radius_m: float = 1000.0, window_h: float = 12.0,
                  now: str = DEFAULT_NOW) -> DataFrame:
    """Per ground sensor, its longest silence and how many of its fires a satellite saw."""
    messages = read_table(spark, root, "fire_messages").filter(F.col("msg_key").isNotNull())
    fires = R.filter_fires(parse_messages(messages, keep=("msg_key",))).select(
        F.col("msg_key").alias("sensor_id"), "event_id", "latitude", "longitude", read_iso_utc(F.col("event_time")).alias("seen_at"))
    fires = fires.filter("event_id IS NOT NULL").distinct().checkpoint()
    confirmed = followups.confirmed_fires(fires, hotspots_to_events(spark, root, now), radius_m, window_h)
    counts = [df.groupBy("sensor_id").agg(F.count_distinct("event_id").alias(name)) for df, name in ((fires, "fires"), (confirmed, "confirmed"))]
    report = followups.silences(messages.select(F.col("msg_key").alias("sensor_id"), "arrival_ts"))
    return report.join(counts[0], "sensor_id", "left").join(counts[1], "sensor_id", "left").fillna(0, ["fires", "confirmed"])
