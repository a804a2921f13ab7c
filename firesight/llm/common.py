"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.shipping import ship_package
from ..plans.workspace import checkpoint_dir

SLICE_ROWS = 500


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the cluster's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and
    recoverable when an executor is lost."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    writer = df.write.partitionBy(*partitions) if partitions else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8_values(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column as UTF-8 bytes; null stays None."""
    for start in range(0, len(column), SLICE_ROWS):
        yield from column.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist()


def map_batches(df: DataFrame, schema: str | StructType, start: Callable, rows: int | None = None) -> DataFrame:
    """``df.mapInArrow`` for functions of one batch: ``start()`` runs once in
    each task and returns a function from a batch, of ``rows`` rows at most if
    given, to a dict of columns."""
    ship_package(df.sparkSession)

    def run(batches):
        step = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows or max(batch.num_rows, 1)):
                yield pa.RecordBatch.from_pydict(step(batch.slice(first, rows)))
        # Spark keeps the process for later tasks: give back what this one cached.
        step = batch = None
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, added: StructType, start: Callable, rows: int | None = None) -> DataFrame:
    """``df`` with the columns ``added``, made as in :func:`map_batches`.

    A column of ``df`` named like an added one is replaced.  Columns that the
    function returns without their being in ``added`` (a cleaned ``text``)
    replace those of ``df``, with their type unchanged.
    """
    new = {f.name.lower() for f in added}
    df = df.drop(*[c for c in df.columns if c.lower() in new])
    names = [*df.columns, *(f.name for f in added)]

    def whole():
        step = start()

        def run(batch):
            made = step(batch)
            return {n: made[n] if n in made else batch.column(n) for n in names}

        return run

    return map_batches(df, StructType([*df.schema.fields, *added.fields]), whole, rows)


def deal_groups(rows: DataFrame, key: list[str], row_id: str, most: int, least: int = 1) -> DataFrame:
    """``rows`` split for comparing all members of each ``key`` in bounded groups.

    The members are dealt to parts of about ``most`` rows by a hash of
    ``row_id``.  Each pair of parts (``low``, ``high``) is a group; a row, of part
    ``part``, is in all groups of its part.  Two members meet in exactly one
    group if, where ``low`` and ``high`` differ, only the two sides are compared.
    Keys with fewer than ``least`` rows are left out.
    """
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_rows")).filter(F.col("_rows") >= least)
    parts = F.col("_parts")
    return (rows.join(sizes, key).withColumn("_parts", F.ceil(F.col("_rows") / most).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64(row_id), parts).cast("int"))
            .withColumn("_with", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("part", "_with")).withColumn("high", F.greatest("part", "_with"))
            .drop("_rows", "_parts", "_with"))
