"""Removing text that repeats across documents, byte for byte, with suffix arrays.

A passage repeats if a string of ``length`` bytes in it also starts in a document
with a smaller id.  All equal strings must meet in one suffix array:

1. Documents are dealt to blocks of bounded size.  Each string gets a key, the
   smallest hash of its shorter substrings, which neighbours mostly share.
2. Keys found in one document only cannot repeat; the others are sent back.
3. Runs of strings with such a key go to a shard by that key, as one segment.  Of
   equal segments in a block only those of the smallest id go; the others repeat.
4. A shard sorts the suffixes of its distinct segments by induced sorting, finds
   equal strings by common prefixes, and compares the ids of their documents.
5. What repeats goes back to the blocks as byte ranges and is cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ship_package
from .suffix_array import common_prefixes, suffix_array

BLOCK_BYTES = 4_000_000
GRAM = 20


def string_keys(text: np.ndarray, length: int) -> np.ndarray:
    """For each ``length``-byte string, the smallest hash of its 20-byte substrings."""
    words = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    h = words[:-12] * np.uint64(0x9E3779B97F4A7C15)
    for part, factor in ((words[8:-4], 0xC2B2AE3D27D4EB4F), (words[12:], 0x165667B19E3779F9)):
        h ^= h >> np.uint64(29)
        h += part
        h *= np.uint64(factor)
    h ^= h >> np.uint64(32)
    width, have = length - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:])
        have += step
    return h


def key_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one key, none across an end of a document:
    the first string's place, the place after the last's, and the key."""
    whole = np.ones(len(text), bool)
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        whole[max(start, end - length + 1):end] = False
    firsts, lasts, found = [], [], []
    for at in range(0, len(text) - length + 1, BLOCK_BYTES):
        keys = string_keys(text[at:at + BLOCK_BYTES + length - 1], length)
        valid = whole[at:at + len(keys)]
        same = np.append(False, (keys[1:] == keys[:-1]) & valid[1:] & valid[:-1])
        first = np.flatnonzero(valid & ~same)
        firsts.append(first + at)
        lasts.append(np.flatnonzero(valid & ~np.append(same[1:], False)) + 1 + at)
        found.append(keys[first])
    if not firsts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(found)


def _shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's documents, by id: the bytes of all, their ends, the ids."""
    table = table.sort_by("doc_id")
    texts = table["text"].cast(pa.binary()).to_pylist()
    text = np.frombuffer(b"".join(texts), np.uint8)
    return text, np.cumsum([len(t) for t in texts], dtype=np.int64), table["doc_id"].to_numpy()


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def _by_shard(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts by shard, the shards found, and the edges between them."""
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    return order, found, np.append(starts, len(shard))


def repeated_strings(text: np.ndarray, ends: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """By place in ``text``: the smallest number that ``firsts`` has for a segment
    holding the ``length``-byte string there.  ``ends`` are the segments' ends."""
    # Segments are parted by 1, and the last one ends in the only 0.
    spaced = np.ones(len(text) + len(ends), np.uint16)
    spaced[-1] = 0
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at = np.arange(len(text)) + owner
    spaced[at] = text.astype(np.uint16) + 2
    array = suffix_array(spaced)
    starts_group = common_prefixes(spaced, array)[array] < length
    place_owner = np.zeros(len(spaced), np.int64)
    place_owner[at] = firsts[owner]
    smallest = np.minimum.reduceat(place_owner[array], np.flatnonzero(starts_group))
    out = np.empty(len(spaced), np.int64)
    out[array] = smallest[np.cumsum(starts_group) - 1]
    return out[at]


def _segment_repeats(segments: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of each segment, the strings that a document with a smaller id has too: the
    segment's number, the first string's place in it, the place after the last's."""
    numbers: dict[bytes, int] = {}
    kind = np.array([numbers.setdefault(s, len(numbers)) for s in segments])
    firsts = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(firsts, kind, docs)
    sizes = np.array([len(s) for s in numbers])
    smallest = repeated_strings(np.frombuffer(b"".join(numbers), np.uint8), np.cumsum(sizes), firsts, length)
    starts, strings = np.cumsum(sizes) - sizes, sizes[kind] - length + 1
    owner = np.repeat(np.arange(len(segments)), strings)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    covered = smallest[starts[kind][owner] + place] < docs[owner]
    joined = np.append(False, covered[1:] & covered[:-1] & (owner[1:] == owner[:-1]))
    first = np.flatnonzero(covered & ~joined)
    last = np.flatnonzero(covered & ~np.append(joined[1:], False))
    return owner[first], place[first], place[last] + 1


def repeats_in_block(text: np.ndarray, first: np.ndarray, last: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each segment of ``text`` equals one of a document with a smaller id;
    ``docs``, the segments' ids, rise."""
    text, smallest = text.tobytes(), {}
    return np.array([smallest.setdefault(text[a:b], doc) < doc
                     for a, b, doc in zip(first.tolist(), last.tolist(), docs.tolist())], bool)


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left over.

    A byte goes if a string of ``length`` bytes (24 at least) over it also starts
    in a document with a smaller id.  Strings are taken from the texts as they
    came, and never across documents.  Null texts are empty ones.  Rows without
    an id are returned whole and not compared; rows with the same id do not
    count against each other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(1, round(size / BLOCK_BYTES))
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.octet_length("text"))), F.lit(shards))
    docs = docs.withColumn("block", place)

    def find_keys(key, table):
        text, ends, ids = _block(table.filter(pc.is_valid(table["doc_id"])))
        first, _, keys = key_runs(text, ends, length)
        owner = ids[np.searchsorted(ends, first, side="right")]
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        at = np.flatnonzero(new)
        several = np.maximum.reduceat(owner, at) != owner[at] if len(at) else new
        keys = keys[at]
        order, found, edges = _by_shard(_shards(keys, shards))
        return pa.table({"shard": found, "block": np.full(len(found), key[0].as_py()),
                         "keys": _lists(keys[order].view(np.int64), edges),
                         "several": _lists(several[order], edges)})

    def find_shared(key, table):
        keys = table["keys"].combine_chunks()
        flat = keys.flatten().to_numpy()
        several = table["several"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        _, number, count = np.unique(flat, return_inverse=True, return_counts=True)
        shared = (count > 1) | (np.bincount(number, several) > 0) if len(flat) else several
        keep = shared[number] if len(flat) else several
        edges = np.append(0, np.cumsum(keys.value_lengths().to_numpy()))
        edges = np.append(0, np.cumsum(keep))[edges]
        return pa.table({"block": table["block"], "keys": _lists(flat[keep], edges)})

    def cut_segments(key, table, shared):
        text, ends, ids = _block(table.filter(pc.is_valid(table["doc_id"])))
        first, last, keys = key_runs(text, ends, length)
        wanted = np.isin(keys.view(np.int64), shared["keys"].combine_chunks().flatten().to_numpy())
        first, last, keys = first[wanted], last[wanted], keys[wanted]
        last = last + length - 1
        doc = np.searchsorted(ends, first, side="right")
        start, size, doc = first - np.append(0, ends)[doc], (last - first).astype(np.int32), ids[doc]
        known = repeats_in_block(text, first, last, doc)
        order, found, edges = _by_shard(_shards(keys[~known], shards))
        sent = np.flatnonzero(~known)[order]
        total = np.append(0, np.cumsum(size[sent], dtype=np.int64))
        taken = text[np.repeat(first[sent] - total[:-1], size[sent]) + np.arange(total[-1])].tobytes()
        # What is known to repeat needs no bytes; it comes back by the shard with the block's number.
        rows, block = np.concatenate([sent, np.flatnonzero(known)]), key[0].as_py()
        edges, found = np.append(edges, len(rows)), np.append(found, block)
        return pa.table({
            "shard": found, "block": np.full(len(found), block), "doc": _lists(doc[rows], edges),
            "start": _lists(start[rows], edges), "size": _lists(size[rows], edges),
            "bytes": pa.array([*(taken[total[a]:total[b]] for a, b in zip(edges[:-2], edges[1:-1])), None], pa.binary())})

    def find_repeats(key, table):
        known = table.filter(pc.is_null(table["bytes"])).combine_chunks()
        table = table.filter(pc.is_valid(table["bytes"]))
        starts, sizes = (known[n].combine_chunks().flatten().to_numpy() for n in ("start", "size"))
        edges = np.append(0, np.cumsum(known["doc"].combine_chunks().value_lengths().to_numpy()))
        known = pa.table({"block": known["block"], "doc": _lists(known["doc"].combine_chunks().flatten().to_numpy(), edges),
                          "first": _lists(starts, edges), "last": _lists(starts + sizes, edges)})
        if not table.num_rows:
            return known
        flat = {n: table[n].combine_chunks().flatten().to_numpy() for n in ("doc", "start", "size")}
        text = b"".join(table["bytes"].to_pylist())
        edges = np.append(0, np.cumsum(flat["size"], dtype=np.int64)).tolist()
        owner, first, last = _segment_repeats([text[a:b] for a, b in zip(edges, edges[1:])], flat["doc"], length)
        block = np.repeat(table["block"].to_numpy(), table["doc"].combine_chunks().value_lengths().to_numpy())[owner]
        order, found, edges = _by_shard(block)
        start = flat["start"][owner]
        found = pa.table({"block": found, "doc": _lists(flat["doc"][owner][order], edges),
                          "first": _lists((start + first)[order], edges),
                          "last": _lists((start + last + length - 1)[order], edges)})
        return pa.concat_tables([found, known])

    def cut_repeats(key, table, repeats):
        flat = {n: repeats[n].combine_chunks().flatten().to_numpy() for n in ("doc", "first", "last")}
        order = np.argsort(flat["doc"], kind="stable")
        doc, first, last = (flat[n][order] for n in ("doc", "first", "last"))
        rows = []
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()):
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
            kept, spans = text, 0
            if a < b:
                inside = np.bincount(first[a:b], minlength=len(text) + 1) - np.bincount(last[a:b], minlength=len(text) + 1)
                gone = np.cumsum(inside[:len(text)]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows) if rows else [()] * 5, kinds)})

    blocks = docs.groupBy("block")
    keys = blocks.applyInArrow(find_keys, "shard long, block long, keys array<long>, several array<boolean>")
    shared = keys.groupBy("shard").applyInArrow(find_shared, "block long, keys array<long>")
    segments = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        cut_segments, "shard long, block long, doc array<long>, start array<long>, size array<int>, bytes binary")
    repeats = segments.groupBy("shard").applyInArrow(
        find_repeats, "block long, doc array<long>, first array<long>, last array<long>")
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
