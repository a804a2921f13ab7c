"""The trie of conversation prefixes: which openings conversations share.

Every conversation has one prefix for each number of turns, from none to all.  Most
prefixes occur once, and so does whatever continues them.  A count-min sketch of all
prefix digests tells which certainly do: the nodes after a conversation's first such
prefix are made where the conversation is.  Only the prefixes up to there, which may be
shared, are sent to other tasks and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..plans.shipping import ship_package
from .common import add_columns, stored

CHUNK = 1 << 16             # counters in a chunk of the sketch
SKETCH_BITS = (16, 28)      # counters in each of its two rows, at least and at most, as powers of 2
COUNTED_AT_ONCE = 4_000_000
IDS_AT_ONCE = 1_000
DIGEST = ["digest1", "digest2"]


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def conversation_prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each of ``members``, with a digest in two halves for each prefix, the
    empty one first, and the code points of the last text in it."""
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")))
    row = F.struct("turn", content.alias("content"), F.length("text").cast("long").alias("chars"))
    rows = (turns.select("conv_id", row.alias("row")).unionByName(members.select("conv_id"), allowMissingColumns=True)
            .filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")))
    lists = rows.select(F.col("conv_id").cast("long"), F.col("rows.content").alias("content"), F.col("rows.chars").alias("said"))

    def start():
        def run(batch):
            content, said = batch.column("content"), batch.column("said")
            found, sizes = [], [len(c) for c in content]
            for turns in content.to_pylist():
                digest = bytes(16)
                found.append(digest)
                for turn in turns:
                    digest = hashlib.blake2b(digest + turn, digest_size=16).digest()
                    found.append(digest)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            offsets = np.append(0, np.cumsum(np.array(sizes) + 1))
            chars = np.zeros(len(halves), np.int64)
            chars[np.delete(np.arange(len(halves)), offsets[:-1])] = said.flatten().to_numpy(zero_copy_only=False)
            return {name: _lists(offsets, values) for name, values in
                    (("digest1", halves[:, 0]), ("digest2", halves[:, 1]), ("chars", chars))}

        return run

    added = StructType([StructField(n, ArrayType(LongType())) for n in (*DIGEST, "chars")])
    return add_columns(lists, added, start).drop("content", "said")


def repeated_counters(chats: DataFrame, bits: int) -> list[np.ndarray]:
    """For both rows of a count-min sketch of all prefixes, with 2**bits counters each:
    a bitmap of the counters that are above one."""
    ship_package(chats.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = [[], []]

        def counted():
            for row, parts in enumerate(waiting):
                places = np.sort(np.concatenate(parts))
                places = places[np.append([True, True], places[2:] != places[:-2])[:len(places)]]   # two of each say it all
                chunks, starts = np.unique(places // CHUNK, return_index=True)
                within = np.split((places % CHUNK).astype(np.uint16), starts[1:])
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(np.full(len(chunks), row), pa.int32()), "chunk": pa.array(chunks, pa.int64()),
                    "places": pa.array([w.tobytes() for w in within], pa.binary())})
                parts.clear()

        for batch in batches:
            for parts, name in zip(waiting, DIGEST):
                parts.append(batch.column(name).flatten().to_numpy(zero_copy_only=False) & ((1 << bits) - 1))
            if sum(map(len, waiting[0])) > COUNTED_AT_ONCE:
                yield from counted()
        if waiting[0]:
            yield from counted()

    def above_one(table: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), np.uint16)
        bitmap = np.packbits(np.bincount(places, minlength=CHUNK) > 1).tobytes()
        return pa.table({"row": table.column("row")[:1], "chunk": table.column("chunk")[:1], "bitmap": pa.array([bitmap], pa.binary())})

    parts = chats.select(*DIGEST).mapInArrow(count, "row int, chunk long, places binary")
    found = [np.zeros((1 << bits) // 8, np.uint8) for _ in DIGEST]
    # At most 2**SKETCH_BITS[1] bits for each row, whatever the number of conversations.
    for row, chunk, bitmap in parts.groupBy("row", "chunk").applyInArrow(above_one, "row int, chunk long, bitmap binary").collect():
        found[row][chunk * CHUNK // 8:(chunk + 1) * CHUNK // 8] = np.frombuffer(bitmap, np.uint8)
    return found


def with_first_single(chats: DataFrame) -> DataFrame:
    """``chats`` with ``single``: the length of the shortest prefix that certainly no
    other conversation has, or that of the whole conversation."""
    prefixes = chats.agg(F.sum(F.size("chars"))).first()[0] or 1
    least, most = SKETCH_BITS
    bits = min(max((4 * prefixes).bit_length(), least), most)
    shared = chats.sparkSession.sparkContext.broadcast(repeated_counters(chats, bits))

    def start():
        bitmaps = shared.value

        def run(batch):
            lists = batch.column(DIGEST[0])
            sizes = np.diff(lists.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            repeated = np.ones(sizes.sum(), bool)
            for bitmap, name in zip(bitmaps, DIGEST):
                places = batch.column(name).flatten().to_numpy(zero_copy_only=False) & ((1 << bits) - 1)
                repeated &= (bitmap[places >> 3] << (places & 7) & 128).astype(bool)
            depth = np.arange(len(repeated)) - np.repeat(starts, sizes)
            first = np.minimum.reduceat(np.where(repeated, np.repeat(sizes - 1, sizes), depth), starts)
            return {"single": pa.array(first, pa.int64())}

        return run

    return add_columns(chats, StructType([StructField("single", LongType())]), start)


def _ends(rows: DataFrame) -> DataFrame:
    """For each digest, the SHA-256 of the ids of ``rows`` in order, comma-joined.

    The ids are joined in short pieces first; one task then reads a digest's pieces in
    order and never holds them all."""
    ship_package(rows.sparkSession)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = (rows.groupBy(*DIGEST, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")).agg(ids.alias("ids"))
              .repartition(*DIGEST).sortWithinPartitions(*DIGEST, "piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def row():
            return pa.RecordBatch.from_pylist([dict(zip(DIGEST, key), ends_sha256=state.hexdigest())])

        for batch in batches:
            done = []
            for *own, ids in zip(*[batch.column(c).to_pylist() for c in (*DIGEST, "ids")]):
                if own == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append(row())
                key, state = own, hashlib.sha256(ids.encode())
            yield from done
        if key:
            yield row()

    return pieces.select(*DIGEST, "ids").mapInArrow(run, "digest1 long, digest2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns``
    (conv_id, turn, role, text).

    A node is known by ``conv_id``, the smallest of the ``n_convs`` conversations that
    start with it, and ``depth``, its number of turns; ``parent_conv_id`` names the node
    before it (null for the root).  ``n_children`` nodes follow it, and ``n_leaves`` of
    those below it, or it itself, have none.  ``saved_tokens`` is how many code points of
    text its subtree saves by keeping shared turns once.  ``ends_sha256`` is the digest of
    the ids, in order and comma-joined, of the conversations that have no further turn.

    ``members`` may name further conversations (conv_id), which have no turns.  Turns are
    in order of ``turn``, nulls first; where it repeats, in that of a digest of role and
    text.  Null roles and texts are taken as empty; rows without conv_id and other columns
    are left out.  Without conversations there is no node.  A conversation's digests, 24
    bytes a turn, are one row; its texts never meet.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = conversation_prefixes(source, turns.select("conv_id").limit(0) if members is None else members)
    chats = stored(with_first_single(stored(known, "prefixes")), "screened-prefixes")
    last = F.size("chars") - 1

    # Up to the first single prefix: grouped exactly.  Each conversation stands for the
    # nodes whose smallest member it is; these are the last ones on its way.
    sent = chats.select("conv_id", last.alias("last"), F.posexplode(F.slice(F.arrays_zip(*DIGEST, "chars"), F.lit(1), F.col("single").cast("int") + 1)).alias("depth", "p"))
    sent = sent.select("conv_id", "depth", "p.*", (F.col("depth") == F.col("last")).alias("ends"))
    nodes = sent.groupBy(*DIGEST).agg(F.min("conv_id").alias("smallest"), F.every("ends").alias("closed"))
    way = Window.partitionBy("conv_id").orderBy("depth")
    stands = F.col("conv_id") == F.col("smallest")
    on_way = sent.join(nodes, DIGEST).select(
        "*", F.lag("smallest").over(way).alias("parent"),
        F.coalesce(F.lead(stands).over(way), ~F.col("ends")).cast("long").alias("children"),
        F.sum(F.when(stands, 0).otherwise(F.col("chars"))).over(way.rowsBetween(0, Window.unboundedFollowing)).alias("saved"),
        F.last(~F.col("ends") | (stands & F.col("closed"))).over(way.rowsBetween(0, Window.unboundedFollowing)).cast("long").alias("leaf"))
    shared = on_way.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    shared = shared.join(_ends(sent.filter("ends")), DIGEST, "left").drop(*DIGEST)

    # After it: one member, one way on.
    own = F.col("conv_id")
    tails = chats.filter(F.col("single") < last).select("conv_id", last.alias("last"), F.explode(F.sequence(F.col("single") + 1, last.cast("long"))).alias("depth"))
    one, ends = F.lit(1).cast("long"), F.col("depth") == F.col("last")
    tails = tails.select(
        "conv_id", "depth", own.alias("parent_conv_id"), one.alias("n_convs"), F.when(ends, 0).otherwise(1).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(ends, F.sha2(own.cast("string"), 256)).alias("ends_sha256"))
    return shared.unionByName(tails).fillna(hashlib.sha256().hexdigest(), "ends_sha256")
