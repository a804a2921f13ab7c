"""Landed satellite CSV polls, read by header name with every value as text.

Poll files differ in column order and carry extra columns, so each file is
read whole (polls are small: one file per five-minute poll), split into
lines, and every data line is mapped through its own file's header.  The
same code serves a batch read and a stream that picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the feed needs, chosen by header name in each file.
HOTSPOT_FIELDS = ("latitude", "longitude", "acq_date", "acq_time", "confidence")
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Endings of files that the text reader unpacks.
COMPRESSED = "*.{gz,bz2,deflate,lz4,snappy,zst}"
# One cell after a comma: quoted, with doubled quotes inside, or plain.
_CELL = r',(?:"(?:[^"]|"")*+"|[^,]*+)'


def _cells(line):
    """A line's values, however many there are; an empty one is null."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(0))

    def plain(cell):
        value = F.substring(cell, 2, 1 << 30)
        inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(value.startswith('"'), inner).otherwise(value), F.lit(""))

    return F.transform(found, plain)


def read_hotspot_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """One row per data line over all files; header-only files give none;
    an empty field is null; source_file is the file's name."""
    def whole(**options):
        return (spark.readStream if stream else spark.read).options(wholetext=True, **options).format("text").load(folder)

    # Opening a file costs far less as binary than as text, which only compressed polls need.
    if stream or whole(pathGlobFilter=COMPRESSED).inputFiles():
        files = whole()
    else:
        files = spark.read.format("binaryFile").schema(FILE_SCHEMA).load(folder).withColumn("value", F.col("content").cast("string"))
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    lines = F.filter(F.split(F.col("value"), r"\r?\n"), lambda x: x != "")
    staged = files.select(name.alias("source_file"), lines.alias("lines"))
    staged = staged.select("source_file", _cells(F.col("lines")[0]).alias("header"),
                           F.explode(F.slice(F.col("lines"), 2, 1 << 30)).alias("line"))
    staged = staged.select("source_file", "header", _cells(F.col("line")).alias("cells"))
    out = [F.when(F.array_position("header", c) > 0,
                  F.try_element_at(F.col("cells"), F.array_position("header", c).cast("int"))).alias(c)
           for c in HOTSPOT_FIELDS]
    return staged.select("source_file", *out)
