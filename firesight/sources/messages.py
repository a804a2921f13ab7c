"""Fire event messages: the JSON ``value`` of each delivered message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import materialize
from ..functions.json_text import field_text, is_object, variant_fields

# The ten fields of a fire event, in message order.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("is_fire", T.BooleanType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("wind_direction_deg", T.DoubleType()),
    T.StructField("humidity_percent", T.DoubleType()),
])
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
TEXT_FIELDS = ("event_time", "event_id", "sensor_id")

# Raw message layout of the fire event topic as landed in storage.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

_OPTS = {"mode": "PERMISSIVE", "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false"}
_PARSED_SCHEMA = variant_fields(EVENT_SCHEMA, TEXT_FIELDS)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",), value: str = "value") -> DataFrame:
    """Messages to typed fire events, one row per message.

    Numbers must be JSON numbers and flags JSON booleans (a number sent as a
    string is null); text fields accept JSON strings and numbers, the latter
    as their digits were written.  Of a repeated key, the last value counts.  A
    message that is not one JSON object gives ten nulls.
    """
    raw = F.col(value)
    staged = materialize(messages, {
        "__source": raw, "__parsed": F.when(is_object(raw), F.from_json(raw, _PARSED_SCHEMA, _OPTS))}, keep=list(keep))
    parsed = F.col("__parsed")
    return materialize(staged, {
        n: field_text(parsed[n], F.col("__source"), n) if n in TEXT_FIELDS else parsed[n] for n in EVENT_FIELDS},
        keep=list(keep))


def read_messages(spark: SparkSession, path: str | None = None, stream: bool = False,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Fire messages with an explicit schema, as a batch or a stream.

    ``fmt="parquet"`` reads landed message files at ``path``.  ``fmt="kafka"``
    subscribes to the topic named in ``options`` (Spark's Kafka source
    options, e.g. ``kafka.bootstrap.servers`` and ``subscribe``) and maps the
    records to the same layout; it needs the Kafka connector on the cluster
    and is not exercised by the tests.
    """
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**(options or {})).load()
        return raw.select(
            (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("msg_id"),
            F.col("partition").alias("msg_partition"), F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrival_ts"))
    if stream:
        r = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
