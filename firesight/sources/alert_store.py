"""Storage of the live alert table, its rejects and its archive.

The live table and the rejects are each a series of immutable Parquet
versions (see ``versions.py``); readers take the newest finished one, and
every change (upsert, purge, reset, archive) writes a new one, so no writer
ever overwrites a location a reader may still be scanning.  Stored rows keep
their place in the sink's log (``batch_id``, ``record_id``), so a batch that
is applied again, or late, never replaces newer rows.  Archived rows go to
``<store>/archive/archive_date=<date>/run=<id>``, one folder per run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.alerts import LIVE_COLUMNS, LIVE_SCHEMA, key_present, latest_per_key
from ..plans.workspace import path_exists
from .versions import current_version, write_version

LOG_ORDER = ["batch_id", "record_id"]
STORED_SCHEMA = T.StructType([*LIVE_SCHEMA.fields, *[T.StructField(c, T.LongType()) for c in LOG_ORDER]])


class AlertStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.live_root = os.path.join(path, "live")
        self.rejects_root = os.path.join(path, "rejects")
        self.archive_root = os.path.join(path, "archive")

    def _stored(self, root: str) -> DataFrame:
        version = current_version(self.spark, root)
        if version is None:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(version)

    def _write(self, rows: DataFrame, root: str) -> None:
        order = [(F.col(c) if c in rows.columns else F.lit(None)).cast("long").alias(c) for c in LOG_ORDER]
        write_version(rows.select(*LIVE_COLUMNS, *order).write, root)

    def exists(self) -> bool:
        return current_version(self.spark, self.live_root) is not None

    def read(self) -> DataFrame:
        """The current live table; empty with the fixed schema if none."""
        return self._stored(self.live_root).select(*LIVE_COLUMNS)

    def read_rejects(self) -> DataFrame:
        """The upserts that could not be stored, each once."""
        return self._stored(self.rejects_root)

    def upsert(self, log: DataFrame) -> DataFrame:
        """Apply rows of the sink's log; those with a null key part go to the
        rejects.  Applying any of them again changes nothing."""
        log = log.select(*STORED_SCHEMA.names)
        rejected, known = log.filter(~key_present()), self.read_rejects()
        self._write(known.unionByName(rejected.join(known, LOG_ORDER, "left_anti")), self.rejects_root)
        rows = self._stored(self.live_root).unionByName(log)
        self._write(latest_per_key(rows, LOG_ORDER, columns=STORED_SCHEMA.names), self.live_root)
        return self.read()

    def replace(self, live: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
        """Make ``live`` the current table, and ``rejected`` the rejects if
        given; returns the table as stored."""
        if rejected is not None:
            self._write(rejected, self.rejects_root)
        self._write(live, self.live_root)
        return self.read()

    def keep(self, condition) -> DataFrame:
        """Keep only the live rows that meet the condition."""
        return self.replace(self._stored(self.live_root).filter(condition))

    def reset(self) -> DataFrame:
        """Create the table if missing, or clear it."""
        return self.replace(self.spark.createDataFrame([], LIVE_SCHEMA))

    def archive(self, rows: DataFrame, archive_date: str) -> str:
        target = os.path.join(self.archive_root, f"archive_date={archive_date}", f"run={uuid.uuid4().hex}")
        rows.select(*LIVE_COLUMNS).write.mode("errorifexists").parquet(target)
        return target

    def read_archive(self) -> DataFrame:
        """All archived rows; empty with the fixed schema if there are none."""
        if not path_exists(self.spark, self.archive_root):
            return self.spark.createDataFrame([], LIVE_SCHEMA)
        return self.spark.read.parquet(self.archive_root).select(*LIVE_COLUMNS)
