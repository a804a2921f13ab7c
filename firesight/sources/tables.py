"""Reading the raw input tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the system, each stored as ``<name>.parquet`` in one folder.
TABLES = ("fire_messages", "footprint_lines", "map_elements", "hotspot_rows",
          "weather_payloads", "alert_log", "ignitions")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer partitions than the
    cluster has task slots (a small file is one split) so per-row parsing
    and geometry work use every core.  Inputs that already come in many
    splits, as large tables do, are left alone: no shuffle is added."""
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; Parquet keeps column pruning and filter pushdown."""
    return spread(spark.read.parquet(table_path(root, name)))
