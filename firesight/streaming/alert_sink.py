"""Consume the alert stream into the live alert table.

Each micro-batch is written under its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a crash replaces its earlier output
instead of duplicating it.  Null-key rows go to a side folder.  Readers
resolve the latest row per key by the log's own (batch_id, record_id) order,
so the result does not depend on how the stream was cut into micro-batches.
Every ``compact_every`` batches the rows resolved so far are stored under
``compacted``, so a reader opens that table and the few batches after it.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import alerts as AL
from ..plans.workspace import list_subdirs, table_ready
from ..sources.alert_store import LOG_ORDER, STORED_SCHEMA
from .start import start

COMPACT_EVERY = 50


def _writer(base: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter(AL.key_present()).write.mode("overwrite").parquet(os.path.join(base, "upserts", f"batch={batch_id}"))
        batch.filter(~AL.key_present()).write.mode("overwrite").parquet(os.path.join(base, "rejects", f"batch={batch_id}"))
        if (batch_id + 1) % compact_every == 0:
            target = os.path.join(base, "compacted", f"through={batch_id:012d}-{uuid.uuid4().hex[:8]}")
            _resolved(batch.sparkSession, base).write.parquet(target)
    return write


def start_alert_sink(spark: SparkSession, log_source: str, base: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, schema=None,
                     trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Store every landed log file not yet consumed."""
    reader = spark.readStream.schema(schema or spark.read.parquet(log_source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start(reader.parquet(log_source).writeStream.foreachBatch(_writer(base, compact_every)), checkpoint, trigger)


def persist_alert_stream(spark: SparkSession, log_source: str, base: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, schema=None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The live table, as readers see it, once every landed log file is stored."""
    start_alert_sink(spark, log_source, base, checkpoint, max_files_per_trigger, schema,
                     compact_every=compact_every).awaitTermination()
    return read_live(spark, base)


def read_live(spark: SparkSession, base: str) -> DataFrame:
    return _resolved(spark, base).select(*AL.LIVE_COLUMNS)


def stored_paths(spark: SparkSession, base: str) -> list[str]:
    """The newest finished compacted table and the batches after it."""
    folder = os.path.join(base, "compacted")
    done = [d for d in list_subdirs(spark, folder) if table_ready(spark, os.path.join(folder, d))][-1:]
    through = int(done[0].split("=")[1].split("-")[0]) if done else -1
    upserts = os.path.join(base, "upserts")
    batches = [d for d in list_subdirs(spark, upserts) if d.startswith("batch=") and int(d.split("=")[1]) > through]
    return [os.path.join(folder, d) for d in done] + [os.path.join(upserts, d) for d in batches]


def _resolved(spark: SparkSession, base: str) -> DataFrame:
    """The latest row per key, with its place in the log."""
    tables = [spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA])
              for path in stored_paths(spark, base)]
    log = reduce(DataFrame.union, tables, spark.createDataFrame([], STORED_SCHEMA))
    return AL.latest_per_key(log, LOG_ORDER, columns=STORED_SCHEMA.names)
