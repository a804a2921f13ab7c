"""Satellite hotspots, weather observations and what-if ignitions, turned
into fire events with the common ten-field schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cells as C
from ..functions.columns import materialize
from ..functions.text import fixed4, iso_utc, uuid5_dns
from ..sources.messages import EVENT_FIELDS

# Region the satellite feed is polled for: west, south, east, north.
HOTSPOT_REGION = (-124.0, 32.0, -114.0, 42.0)
# Weather used when none is known: temperature (F), humidity (%), wind
# speed (mph) and direction (degrees).
FALLBACK_WEATHER = (85.0, 30.0, 0.0, 0.0)
WEATHER_RES = 7

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_number(text: Column) -> Column:
    """Trimmed decimal text to a finite double, else null (blank, NaN,
    34.1.2 and other malformed text)."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < float("inf")), d)


def with_numbers(hotspots: DataFrame) -> DataFrame:
    return materialize(hotspots, {"lat_num": read_number(F.col("latitude")),
                                  "lon_num": read_number(F.col("longitude"))})


def hotspot_id(lat: Column, lon: Column, acq_date: Column, acq_time: Column) -> Column:
    """Deterministic id: UUIDv5 (DNS namespace) of LAT_LON_DATE_TIME with the
    coordinates printed to four decimals."""
    name = F.concat_ws("_", fixed4(lat), fixed4(lon), F.coalesce(acq_date, F.lit("")),
                       F.coalesce(acq_time, F.lit("")))
    return F.when(lat.isNotNull() & lon.isNotNull(), uuid5_dns(name))


def hotspot_ids(hotspots: DataFrame) -> DataFrame:
    h = with_numbers(hotspots)
    return materialize(h, {"event_id": hotspot_id(F.col("lat_num"), F.col("lon_num"),
                                                  F.col("acq_date"), F.col("acq_time"))})


def hotspot_filter(reject: tuple[str, ...] = ("low",), region=HOTSPOT_REGION) -> Column:
    west, south, east, north = region
    conf = F.coalesce(F.col("confidence"), F.lit("n/a"))
    ok = (F.col("lat_num").isNotNull() & F.col("lon_num").isNotNull()
          & F.col("lon_num").between(west, east) & F.col("lat_num").between(south, north))
    if reject:
        ok = ok & ~conf.isin(*reject)
    return ok


def filter_hotspots(hotspots: DataFrame, reject: tuple[str, ...] = ("low",)) -> DataFrame:
    h = with_numbers(hotspots)
    return h.filter(hotspot_filter(reject)).select(
        "line_id", F.col("lat_num").alias("latitude"), F.col("lon_num").alias("longitude"),
        F.coalesce(F.col("confidence"), F.lit("n/a")).alias("confidence"))


def first_sightings(with_ids: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """First row per event id in (polled_at, line_id) order, ids already
    published excluded.  A partial aggregation: each task reduces its rows
    per id before the shuffle."""
    rows = with_ids.filter(F.col("event_id").isNotNull())
    first = rows.groupBy("event_id").agg(F.min_by(F.col("line_id"), F.struct("polled_at", "line_id")).alias("line_id"))
    if seen is not None:
        first = first.join(seen.select("event_id"), "event_id", "left_anti")
    return first


def acquisition_ts(acq_date: Column, acq_time: Column) -> Column:
    """UTC instant of acquisition: YYYY-MM-DD plus HHMM (HMM accepted)."""
    t = F.regexp_replace(acq_time, r"^\s+|\s+$", "")
    hhmm = F.when(t.rlike(r"^\d{4}$"), t).when(t.rlike(r"^\d{3}$"), F.concat(F.lit("0"), t))
    text = F.concat(acq_date, F.lit(" "), F.substring(hhmm, 1, 2), F.lit(":"), F.substring(hhmm, 3, 2), F.lit("Z"))
    ok = acq_date.rlike(r"^\d{4}-\d{2}-\d{2}$") & hhmm.isNotNull()
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mmX")).cast("timestamp"))


def hotspot_events(hotspots: DataFrame, now, seen: DataFrame | None = None,
                   reject: tuple[str, ...] = ("low",)) -> DataFrame:
    """First sightings that pass the filter, as fire events.

    Ids are derived and first sightings chosen before filtering, so a
    rejected first sighting still uses up its id.  The first row of each id
    is carried whole through one ``min_by`` aggregation (partial, map-side)
    instead of being joined back.
    """
    ided = hotspot_ids(hotspots).filter(F.col("event_id").isNotNull())
    row = F.struct("line_id", "lat_num", "lon_num", "confidence", "acq_date", "acq_time")
    first = ided.groupBy("event_id").agg(F.min_by(row, F.struct("polled_at", "line_id")).alias("r"))
    if seen is not None:
        first = first.join(seen.select("event_id"), "event_id", "left_anti")
    rows = first.select("event_id", "r.*").filter(hotspot_filter(reject))
    return rows.select(
        "line_id", "event_id",
        iso_utc(F.lit(now).cast("timestamp")).alias("event_time"),
        F.concat(F.lit("nasa_viirs_"), F.coalesce(F.col("confidence"), F.lit("n/a"))).alias("sensor_id"),
        F.col("lat_num").alias("latitude"), F.col("lon_num").alias("longitude"),
        F.lit(True).alias("is_fire"),
        acquisition_ts(F.col("acq_date"), F.col("acq_time")).alias("acq_ts"))


_CURRENT = T.StructType([T.StructField("current", T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("relative_humidity_2m", T.DoubleType()),
    T.StructField("wind_speed_10m", T.DoubleType()),
    T.StructField("wind_direction_10m", T.DoubleType()),
]))])


def normalize_weather(payloads: DataFrame) -> DataFrame:
    """Complete weather responses as typed observations (values as sent)."""
    staged = materialize(payloads, {"c": F.from_json(F.col("body"), _CURRENT)["current"],
                                    "v": F.try_parse_json(F.col("body"))},
                         keep=["request_id", "latitude", "longitude", "fetched_at"])
    time_is_text = F.schema_of_variant(F.try_variant_get(F.col("v"), "$.current.time", "variant")) == "STRING"
    ok = (F.schema_of_variant(F.col("v")).startswith("OBJECT") & time_is_text
          & F.col("c.temperature_2m").isNotNull() & F.col("c.relative_humidity_2m").isNotNull()
          & F.col("c.wind_speed_10m").isNotNull() & F.col("c.wind_direction_10m").isNotNull())
    return staged.filter(F.coalesce(ok, F.lit(False))).select(
        "request_id", "latitude", "longitude", "fetched_at",
        F.col("c.time").alias("observed_local"), F.col("c.temperature_2m").alias("temperature_f"),
        F.col("c.relative_humidity_2m").alias("humidity_percent"),
        F.col("c.wind_speed_10m").alias("wind_speed_mph"),
        F.col("c.wind_direction_10m").alias("wind_direction_deg"))


def observation_intervals(obs: DataFrame) -> DataFrame:
    """Each observation's validity in its cell: from its fetch time to the
    next observation's (ties on fetch time resolved to the greater request
    id, whose interval then starts where the other's ends).

    Computed per (cell, day) so that a busy cell is spread over its days:
    the next fetch within the day comes from a window on (cell, day), the
    first fetch of the next observed day from a window over the small
    per-(cell, day) summary.  ``valid_to`` is null for a cell's last one.
    """
    o = C.with_cell(obs, "latitude", "longitude", WEATHER_RES, "w_cell")
    o = o.filter(F.col("w_cell").isNotNull()).withColumn("w_day", F.to_date("fetched_at"))
    in_day = Window.partitionBy("w_cell", "w_day").orderBy("fetched_at", "request_id")
    o = o.withColumn("next_in_day", F.lead("fetched_at").over(in_day))
    days = o.groupBy("w_cell", "w_day").agg(F.min("fetched_at").alias("day_first"))
    by_cell = Window.partitionBy("w_cell").orderBy("w_day")
    days = days.select("w_cell", "w_day", F.lead("day_first").over(by_cell).alias("next_day_first"))
    o = o.join(days, ["w_cell", "w_day"])
    return o.withColumn("valid_to", F.coalesce("next_in_day", "next_day_first")).drop("next_in_day", "next_day_first")


def enrich(events: DataFrame, obs: DataFrame, time_col: str = "acq_ts",
           fallback=FALLBACK_WEATHER, keep_event_values: bool = False) -> DataFrame:
    """Left as-of join: the latest observation in the event's cell fetched
    no later than the event time, else the fallback as a whole.

    Stateless, so it also works with a streaming ``events`` side.  Closed
    validity intervals are copied to every day they span and joined on
    (cell, day) plus a range test, so an event only meets the intervals of
    its own day; each cell's open-ended last interval is one row per cell
    and joined on the cell.  An event matches at most one interval.  With
    ``keep_event_values`` the event's own weather columns stay when no
    observation applies (what-if runs).
    """
    iv = observation_intervals(obs).select(
        "w_cell", "fetched_at", "valid_to", "request_id",
        F.struct(F.col("request_id").alias("request_id"), F.col("temperature_f").alias("t"),
                 F.col("humidity_percent").alias("h"), F.col("wind_speed_mph").alias("s"),
                 F.col("wind_direction_deg").alias("d")).alias("w"))
    closed = iv.filter(F.col("valid_to").isNotNull()).withColumn(
        "w_day", F.explode(F.sequence(F.to_date("fetched_at"), F.to_date("valid_to"))))
    opened = iv.filter(F.col("valid_to").isNull())
    ev = C.with_cell(events, "latitude", "longitude", WEATHER_RES, "e_cell")
    ev = ev.withColumn("e_day", F.to_date(F.col(time_col)))
    c = closed.select(F.col("w_cell").alias("c_cell"), F.col("w_day").alias("c_day"),
                      F.col("fetched_at").alias("c_from"), F.col("valid_to").alias("c_to"), F.col("w").alias("c_w"))
    j = ev.join(c, (F.col("e_cell") == F.col("c_cell")) & (F.col("e_day") == F.col("c_day"))
                & (F.col("c_from") <= F.col(time_col)) & (F.col(time_col) < F.col("c_to")), "left")
    op = opened.select(F.col("w_cell").alias("o_cell"), F.col("fetched_at").alias("o_from"), F.col("w").alias("o_w"))
    j = j.join(op, (F.col("e_cell") == F.col("o_cell")) & (F.col("o_from") <= F.col(time_col)), "left")
    w = F.coalesce(F.col("c_w"), F.col("o_w"))
    hit = w.isNotNull()
    if keep_event_values:
        vals = {"temperature": F.col("temperature"), "humidity_percent": F.col("humidity_percent"),
                "wind_speed_mph": F.col("wind_speed_mph"), "wind_direction_deg": F.col("wind_direction_deg")}
    else:
        vals = {k: F.lit(v) for k, v in zip(("temperature", "humidity_percent", "wind_speed_mph",
                                              "wind_direction_deg"), fallback)}
    out = j.withColumns({
        "temperature": F.when(hit, w["t"]).otherwise(vals["temperature"]).cast("double"),
        "humidity_percent": F.when(hit, w["h"]).otherwise(vals["humidity_percent"]).cast("double"),
        "wind_speed_mph": F.when(hit, w["s"]).otherwise(vals["wind_speed_mph"]).cast("double"),
        "wind_direction_deg": F.when(hit, w["d"]).otherwise(vals["wind_direction_deg"]).cast("double"),
        "request_id": F.when(hit, w["request_id"]),
    })
    return out.drop("e_cell", "e_day", "c_cell", "c_day", "c_from", "c_to", "c_w", "o_cell", "o_from", "o_w")


def scenario_events(ignitions: DataFrame, fallback_temp: float = 85.0) -> DataFrame:
    """What-if ignition points as simulated fire events."""
    ig = ignitions.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return ig.select(
        "ignition_id", iso_utc(F.col("submitted_at")).alias("event_time"),
        F.concat(F.lit("sim_"), F.col("ignition_id")).alias("event_id"),
        F.lit("dashboard_sim").alias("sensor_id"),
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
        F.coalesce(F.col("fallback_temp"), F.lit(fallback_temp)).cast("double").alias("temperature"),
        F.lit(True).alias("is_fire"), F.lit(0.0).alias("wind_speed_mph"),
        F.lit(0.0).alias("wind_direction_deg"), F.lit(30.0).alias("humidity_percent"),
        "submitted_at")


def merge_feeds(topic: DataFrame, satellite: DataFrame, what_if: DataFrame) -> DataFrame:
    """Union of the three feeds by column name, tagged with their feed."""
    def shape(df, feed):
        return df.select(F.lit(feed).alias("feed"), *[F.col(c) for c in EVENT_FIELDS])
    return shape(topic, "topic").unionByName(shape(satellite, "satellite")).unionByName(shape(what_if, "what_if"))
