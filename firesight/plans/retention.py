"""Alert retention: move old live alerts to a dated archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.alert_store import AlertStore

REPORT_SCHEMA = T.StructType([
    T.StructField("rows_before", T.LongType()), T.StructField("rows_archived", T.LongType()),
    T.StructField("rows_after", T.LongType()), T.StructField("archive_date", T.DateType())])


def _as_utc(now) -> dt.datetime:
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def archive(store: AlertStore, now, days: int = 7) -> DataFrame:
    """Rows with ingestion_ts strictly before now - days move to
    ``archive_date=<UTC date of now>/run=<id>``; the archive is written
    before the live table is replaced, and nothing is written when no row
    is due.  Returns one row of before, moved and after counts."""
    spark = store.spark
    now_utc = _as_utc(now)
    cutoff = F.lit(now_utc.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    live = store.read()
    due = F.coalesce(F.col("ingestion_ts") < cutoff, F.lit(False))
    counts = live.agg(F.count(F.lit(1)).alias("n"), F.count_if(due).alias("due")).first()
    before, moved = int(counts["n"]), int(counts["due"])
    if moved:
        store.archive(live.filter(due), now_utc.date().isoformat())
        store.keep(~due)
    return spark.createDataFrame([(before, moved, before - moved, now_utc.date())], REPORT_SCHEMA)
