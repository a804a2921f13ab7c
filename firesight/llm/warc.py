"""Writing WARC archives and reading them back as a table of payload chunks.

A record is written as one row of Spark's text sink, whose line separator is the
blank line that ends a WARC record, so any store that Spark can write takes the
archives.  The reader streams each archive: a payload comes out as rows of
record id and chunk number, each with the digest of the payload so far, and no
record is held as a whole.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.shipping import ship_package
from .common import stored

CRLF = "\r\n"
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
CHUNKS = ("record_id long, chunk_no long, record_type string, refers_to long, payload binary, "
          "payload_bytes long, payload_digest string, last boolean")


def first_copies(records: DataFrame, min_bytes: int) -> DataFrame:
    """For each record whose payload another one with a smaller id holds too:
    ``record_id`` and that ``refers_to``, the smallest."""
    keys = stored(records.filter(F.octet_length("payload") >= min_bytes)
                  .select("record_id", F.sha2("payload", 256).alias("digest")), "payload-digests")
    firsts = stored(keys.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "repeated-payloads")
    return keys.join(firsts, "digest").filter("record_id <> refers_to").select("record_id", "refers_to").distinct()


def write_archives(records: DataFrame, path: str, min_bytes: int = 100, compression: str = "gzip") -> None:
    """Write ``record_id`` (long), ``uri`` and ``payload`` (text) as WARC records.

    Of equal payloads of at least ``min_bytes`` bytes, that with the smallest id
    is a response and the others are revisits of it, written without payload;
    smaller payloads are responses always.  A null payload is written empty, a
    null address as the record's id.  Rows without an id are responses.
    """
    records = records.select(F.col("record_id").cast("long"), F.col("uri").cast("string"),
                             F.coalesce("payload", F.lit("")).alias("payload"))
    rows = records.join(first_copies(records, min_bytes), "record_id", "left")
    revisit = F.col("refers_to").isNotNull()

    def urn(record):
        return F.concat(F.lit("<urn:record:"), F.coalesce(record.cast("string"), F.lit("none")), F.lit(">"))

    http = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
    size = F.octet_length("payload")
    uri = F.coalesce(F.regexp_replace("uri", r"[\x00-\x20\x7f]", "%20"), F.concat(F.lit("urn:record:"), "record_id"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.col("record_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.coalesce(uri, F.lit("urn:record:none"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Payload-Length", size.cast("string")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.when(revisit, 0).otherwise(size) + len(http)).cast("string")),
    ]
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields])
    body = F.when(revisit, "").otherwise(F.col("payload"))
    (rows.select(F.concat(head, F.lit(CRLF * 2 + http), body).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", compression).text(path))


def read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """The named fields up to a blank line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _number(urn: str | None) -> int | None:
    last = (urn or "").strip("<>").rpartition(":")[2]
    return int(last) if last.lstrip("-").isdigit() else None


def read_chunks(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all records of an archive, in order.

    Each carries the bytes and the digest of the payload up to its end; a
    revisit has one empty chunk with those of the payload it repeats.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = read_fields(stream)
        left = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while line := stream.readline():
                left -= len(line)
                if not line.strip():
                    break
        row = {"record_id": _number(fields["warc-record-id"]), "record_type": fields["warc-type"],
               "refers_to": _number(fields.get("warc-refers-to"))}
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "payload": b"", "payload_bytes": int(fields["payload-length"]),
                         "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"), "last": True}
            continue
        digest, size, number = hashlib.sha256(), 0, 0
        while left or not number:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise EOFError(f"record {row['record_id']} ends early")
            left -= len(chunk)
            size += len(chunk)
            digest.update(chunk)
            yield row | {"chunk_no": number, "payload": chunk, "payload_bytes": size,
                         "payload_digest": digest.hexdigest(), "last": not left}
            number += 1


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives of a folder as one row per record and chunk of its payload.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk's
    end, so the row marked ``last`` has those of the whole.
    """
    ship_package(spark)
    # Only the names are read here, not the content.
    files = spark.read.format("binaryFile").load(path).select("path")
    files = files.repartition(max(1, files.count()), "path")

    def run(batches):
        from pyarrow.fs import FileSystem

        schema = pa.schema([("record_id", pa.int64()), ("chunk_no", pa.int64()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("last", pa.bool_())])
        for batch in batches:
            for name in batch.column("path").to_pylist():
                if name.startswith("file:/") and not name.startswith("file:///"):
                    name = "file://" + name.removeprefix("file:")
                store, inner = FileSystem.from_uri(name)
                rows, size = [], 0
                with store.open_input_stream(inner, buffer_size=CHUNK_BYTES) as raw:
                    for row in read_chunks(io.BufferedReader(raw, CHUNK_BYTES), chunk_bytes):
                        rows.append(row)
                        size += len(row["payload"]) + 200
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(run, CHUNKS)
