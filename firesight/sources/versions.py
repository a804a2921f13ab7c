"""Replacing a stored table without deleting anything.

A table at ``path`` is a series of immutable versions ``path/v=<time>-<id>``;
writing a replacement adds a version, and readers take the newest version a
finished write left behind.  Nothing is ever overwritten or removed, so a
reader still scanning an older version is never disturbed.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from ..plans.workspace import list_subdirs, table_ready


def new_version(path: str) -> str:
    return os.path.join(path, f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest finished version of the table at ``path``, if any."""
    done = [d for d in list_subdirs(spark, path)
            if d.startswith("v=") and table_ready(spark, os.path.join(path, d))]
    return os.path.join(path, done[-1]) if done else None


def write_version(writer: DataFrameWriter, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the table at ``path``; returns its folder."""
    target = new_version(path)
    writer.mode("errorifexists").format(fmt).save(target)
    return target
