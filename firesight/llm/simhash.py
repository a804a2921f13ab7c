"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint's 64 bits are cut into ``max_distance + 2`` blocks.  Two
fingerprints that differ in at most ``max_distance`` bits agree on at least two
whole blocks, so they meet under the key made of those two.  Fingerprints are
joined on these keys and the pairs verified by their Hamming distance.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import deal_groups, map_batches, stored, utf8_values
from .components import component_ids

SEED = 42
GROUP_ROWS = 4000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """A text's SimHash: a bit is set if over half of the shingles' hashes have
    it.  Fewer words than a shingle form one; no words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64,
                         len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i:i + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row (``doc_id``, ``bits``) per document; ``bits`` is the signed form."""

    def start():
        def run(batch):
            bits = [fingerprint(t, shingle_words) for t in utf8_values(batch.column("text"))]
            return {"doc_id": batch.column("doc_id"),
                    "bits": pa.array(np.array(bits, np.uint64).view(np.int64))}
        return run

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, bits long", start)


def block_masks(max_distance: int) -> list[int]:
    """For each choice of two blocks, the mask of their bits."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(blocks, 2)]


def spanning_links(own: np.ndarray, other: np.ndarray | None, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all that is linked among distinct fingerprints.

    Searches outwards from one fingerprint at a time and compares it with those
    not reached yet, so a dense group gives one link less than it has members.
    With ``other``, only links between the two sides count.
    """
    bits = own if other is None else np.concatenate([own, other])
    side = np.arange(len(bits)) >= len(own)
    left, found = np.arange(len(bits)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = np.bitwise_count((bits[left] ^ bits[i]).view(np.uint64)) <= max_distance
            if other is not None:
                near &= side[left] != side[i]
            reached = left[near]
            found += [(int(bits[i]), int(bits[j])) for j in reached]
            queue += reached.tolist()
            left = left[~near]
    return found


def near_links(distinct: DataFrame, max_distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (``u``, ``v``) between distinct ``bits`` at most ``max_distance``
    apart, enough of them to connect whatever the full set would.

    Keys with over ``group_rows`` rows are compared part by part.
    """
    masks = F.array(*map(F.lit, block_masks(max_distance)))
    keyed = distinct.select("bits", F.posexplode(masks).alias("mask", "m"))
    keyed = keyed.select("bits", "mask", F.col("bits").bitwiseAND(F.col("m")).alias("key"))
    keyed = deal_groups(keyed, ["mask", "key"], "bits", group_rows, least=2)
    group = ["mask", "key", "low", "high"]

    def run(batches):
        kept = None
        for batch in batches:
            rows = np.stack([batch.column(n).to_numpy().astype(np.int64) for n in [*group, "part", "bits"]], axis=1)
            rows = rows if kept is None else np.concatenate([kept, rows])
            if not len(rows):
                continue
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            yield links(rows, [0, *cuts.tolist()])
            kept = rows[cuts[-1] if len(cuts) else 0:]
        if kept is not None:
            yield links(kept, [0, len(kept)])

    def links(rows, edges):
        found = []
        for a, b in zip(edges, edges[1:]):
            low, high, bits, part = rows[a, 2], rows[a, 3], rows[a:b, 5], rows[a:b, 4]
            if b - a == 2 and low == high:
                if ((int(bits[0]) ^ int(bits[1])) & (1 << 64) - 1).bit_count() <= max_distance:
                    found.append((int(bits[0]), int(bits[1])))
            elif b - a > 1:
                found += spanning_links(bits, None, max_distance) if low == high else spanning_links(
                    bits[part == low], bits[part == high], max_distance)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"u": pa.array(pairs[:, 0].copy()), "v": pa.array(pairs[:, 1].copy())})

    keyed = keyed.select(*group, "part", "bits")
    return keyed.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of at most ``max_distance``
    differing bits reach, itself included.

    Equal fingerprints are linked too, those of texts without words (0)
    among them; null counts as no words.  They are compared once for all their
    documents.  A row without an id takes the group of its fingerprint but
    never names one.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = component_ids(near_links(distinct, max_distance)).withColumnRenamed("node", "bits")
    placed = distinct.join(groups, "bits", "left").withColumn("group", F.coalesce("component", "bits"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(smallest, "group").select("bits", "component_id"), "fingerprint-groups")
    return found.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
