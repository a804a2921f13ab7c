"""Where jobs keep what they write: the shared folder of the cluster.

Jobs that materialise tables (asset table, alert store, archives, stream
sinks and checkpoints) write under one workspace folder.  It is taken from
the session setting ``firesight.workspace`` when present, else from the
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session with neither setting gets a fresh folder of its own, which is
then also registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "firesight.workspace"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set only where it is unset and the
    session is local."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="firesight-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def workspace(spark: SparkSession) -> str:
    """The workspace folder: stable across restarts of the application as
    long as the configured folder is, since stream checkpoints live here."""
    ws = _conf(spark, WORKSPACE_CONF)
    if not ws:
        configured = _conf(spark, "spark.checkpoint.dir")
        checkpoint_dir(spark)
        base = configured or spark.sparkContext.getCheckpointDir()
        if base.startswith("file:"):
            base = base[len("file:"):]
        ws = os.path.join(base, "firesight")
        spark.conf.set(WORKSPACE_CONF, ws)
    return ws


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable location for one job's output over one input folder."""
    fs, p = _fs(spark, source)
    key = hashlib.sha1(str(fs.makeQualified(p)).encode()).hexdigest()[:12]
    return os.path.join(workspace(spark), job, key, *parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def input_state(spark: SparkSession, *paths: str) -> str:
    """A name for what the input files at ``paths`` hold now: it changes when a
    file is added, removed or written anew."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_ready(spark: SparkSession, path: str) -> bool:
    """A table folder that a finished write left behind."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for a table: a folder as it
    is, a single file as a glob matching just that file in its folder."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
