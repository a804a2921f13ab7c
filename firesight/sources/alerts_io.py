"""Alert messages on the alert topic: encoding stored rows and reading the
JSON back into typed alert rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import materialize
from ..functions.json_text import field_text, is_object, variant_fields
from ..functions.text import iso_utc, read_iso_utc

ALERT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("fire_lat", T.DoubleType()),
    T.StructField("fire_lon", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("wind_direction_deg", T.DoubleType()),
    T.StructField("humidity_percent", T.DoubleType()),
    T.StructField("building_type", T.StringType()),
    T.StructField("building_name", T.StringType()),
    T.StructField("building_geom", T.StringType()),
])
TEXT = ("event_id", "event_time", "building_type", "building_name", "building_geom")
_PARSED_SCHEMA = variant_fields(ALERT_MESSAGE_SCHEMA, TEXT)


def encode_alert_rows(rows: DataFrame) -> DataFrame:
    """Stored alert rows as messages (event_time as ISO text ending in Z,
    null fields left out)."""
    fields = [iso_utc(F.col(f.name)).alias(f.name) if f.name == "event_time" else F.col(f.name)
              for f in ALERT_MESSAGE_SCHEMA.fields]
    return rows.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"))


def read_alert_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages to typed alert rows: missing or mistyped fields are null, a
    message that is not one JSON object is all null, and event_time is read
    as a UTC time (null when it is not one)."""
    raw = F.col(value)
    staged = materialize(messages, {
        "__source": raw, "__parsed": F.when(is_object(raw), F.from_json(raw, _PARSED_SCHEMA))}, keep=[])
    cols = []
    for f in ALERT_MESSAGE_SCHEMA.fields:
        c = F.col("__parsed")[f.name]
        if f.name in TEXT:
            c = field_text(c, F.col("__source"), f.name)
        cols.append((read_iso_utc(c) if f.name == "event_time" else c).alias(f.name))
    return staged.select(*cols)


def read_alert_topic(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Alert messages landed as Parquet (a ``value`` column): from the start
    as a batch, or tailing new files as a stream."""
    if stream:
        return read_alert_messages(spark.readStream.schema("value string").parquet(path))
    return read_alert_messages(spark.read.parquet(path))
