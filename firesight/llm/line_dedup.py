"""Removing lines that repeat across documents, with levelled runs of line keys.

The lines seen so far are kept as sorted runs of 128-bit line hashes.  A new
batch of documents is merge-anti-joined with the runs: hashes not found there
form a run of their own, the others are logged as repeats.  When a level holds
``fan_in`` runs, they are merged into one run of the next level, so a store
that took n batches has about log(n) runs to read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import add_columns, map_batches, scratch_folder, stored, utf8_values

SPACE = b" \t\n\x0b\x0c\r"
KEY = ["a", "b"]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte hash of a line without outer white space and with A-Z in
    lower case; None if fewer than ``min_chars`` code points are left."""
    key = line.strip(SPACE)
    if len(key) < min_chars or (len(key) < 4 * min_chars
                                and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (``doc_id``, ``a``, ``b``) per document and distinct line key."""

    def start():
        def run(batch):
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_values(batch.column("text"))):
                own = {line_key(x, min_chars) for x in text.split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            return {"doc_id": pa.array(ids, pa.int64()), "a": pa.array(halves[:, 0].copy()),
                    "b": pa.array(halves[:, 1].copy())}
        return run

    rows = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    return map_batches(rows, "doc_id long, a long, b long", start)


class LineStore:
    """The line keys of all batches added so far, each with the number of
    documents that hold it and the largest id among them."""

    SCHEMA = "a long, b long, n_docs long, last_doc long"

    def __init__(self, spark: SparkSession, root: str, fan_in: int = 3):
        self.spark, self.root, self.fan_in = spark, root, fan_in
        self.levels: list[list[str]] = [[]]
        self.repeats: list[str] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        self.written += 1
        path = f"{self.root}/run-{self.written:06d}"
        rows.sortWithinPartitions(*KEY).write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def runs(self) -> DataFrame:
        """Each key once, with the counts of the batch that brought it."""
        return self._read([p for level in self.levels for p in level])

    def add(self, keys: DataFrame) -> None:
        """Add a batch of :func:`line_keys`; a document's keys belong to one batch."""
        batch = stored(keys.groupBy(*KEY).agg(F.countDistinct("doc_id").alias("n_docs"),
                                              F.max("doc_id").alias("last_doc")), "line-batch")
        seen = self.runs().select(*KEY)
        if self.written:
            self.repeats.append(self._write(batch.join(seen, KEY, "left_semi")))
        self.levels[0].append(self._write(batch.join(seen, KEY, "left_anti")))
        self._compact()

    def _compact(self) -> None:
        for level, paths in enumerate(self.levels):
            if len(paths) < self.fan_in:
                return
            merged = self._write(self._read(paths).repartition(*KEY))
            self.levels[level] = []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(merged)

    def counts(self) -> DataFrame:
        """Each key once, with its counts over all batches."""
        return (self.runs().union(self._read(self.repeats)).groupBy(*KEY)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                        batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold,
    save in the document with the largest id; with ``n_lines`` (before) and
    ``n_dropped``.

    Lines are equal if they agree but for outer white space and the case of
    A-Z; keys under ``min_chars`` code points always stay.  A null text stays
    null and counts as one empty line.  Rows with the same ``doc_id`` count as
    one document; rows without an id are returned whole and not compared.
    """
    spark = docs.sparkSession
    keys = line_keys(docs, min_chars).withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches)))
    keys = stored(keys, "line-keys", "batch")
    store = LineStore(spark, scratch_folder(spark, "line-store"))
    for i in range(batches):
        store.add(keys.filter(F.col("batch") == i).drop("batch"))
    repeated = stored(store.counts().filter(F.col("n_docs") >= min_docs), "repeated-lines")
    losing = (keys.join(repeated, KEY).filter(F.col("doc_id") != F.col("last_doc"))
              .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("_repeated"))
              .withColumnRenamed("doc_id", "_losing_doc"))
    joined = docs.join(losing, docs["doc_id"] == losing["_losing_doc"], "left").drop("_losing_doc")
    added = StructType([StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def start():
        def run(batch):
            texts, before, dropped = [], [], []
            for text, keys in zip(utf8_values(batch.column("text")), batch.column("_repeated")):
                lines = (text or b"").split(b"\n")
                before.append(len(lines))
                if keys.is_valid:
                    gone = {np.array([k["a"], k["b"]], np.int64).tobytes() for k in keys.as_py()}
                    lines = [x for x in lines if line_key(x, min_chars) not in gone]
                    text = b"\n".join(lines)
                dropped.append(before[-1] - len(lines))
                texts.append(text)
            return {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(before, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64())}
        return run

    return add_columns(joined, added, start).drop("_repeated")
