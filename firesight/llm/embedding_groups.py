"""Near-duplicate vectors by a forest of random-projection trees.

Each level of a tree projects on a random direction, and each node splits where
half of its vectors lie on either side.  Vectors near a split go to both sides
(spill), so close pairs rarely part, and several trees make up for those that
do.  Vectors are compared within leaves, pairs verified by their cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import deal_groups, map_batches, ship_package, stored
from .components import component_ids

TREES = 5
LEAF_ROWS = 256
GROUP_ROWS = 1500
SAMPLE_ROWS = 20_000
SPILL = 0.5


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision; very large ones do not overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ProjectionForest:
    """Trees as one direction per level and one split per node."""

    def __init__(self, sample: np.ndarray, rows: int, min_cosine: float, trees: int = TREES,
                 leaf_rows: int = LEAF_ROWS, spill: float = SPILL, seed: int = 0):
        """Fit to a sample (unit rows) of ``rows`` vectors.  ``spill`` is in units
        of how far apart, as a rule, the projections of a linked pair lie."""
        levels = max(0, int(np.ceil(np.log2(max(1, rows) / leaf_rows))))
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((trees, sample.shape[1], levels))
        self.directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        self.margin = spill * (2 * (1 - min_cosine) / sample.shape[1]) ** 0.5
        #: By tree and node (1 is the root, 2n and 2n + 1 are below n); NaN: a leaf.
        self.splits = np.full((trees, 2 ** levels), np.nan)
        for tree in range(trees):
            places = sample @ self.directions[tree]
            nodes = np.ones(len(sample), np.int64)
            for level in range(levels):
                order = np.argsort(nodes, kind="stable")
                found, starts = np.unique(nodes[order], return_index=True)
                for node, members in zip(found, np.split(order, starts[1:])):
                    if node >= 2 ** level and len(members) > 1:
                        self.splits[tree, node] = np.median(places[members, level])
                split = np.where(nodes >= 2 ** level, self.splits[tree, nodes], np.nan)
                nodes = np.where(np.isnan(split), nodes, 2 * nodes + (places[:, level] > split))

    def leaves(self, tree: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the leaves they are in, one entry for each."""
        places = vectors @ self.directions[tree]
        rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for level in range(places.shape[1]):
            split = np.where(nodes >= 2 ** level, self.splits[tree, np.minimum(nodes, self.splits.shape[1] - 1)], np.nan)
            at, ends = places[rows, level], np.isnan(split)
            left, right = at <= split + self.margin, at > split - self.margin
            rows, nodes = (np.concatenate([rows[ends], rows[left], rows[right]]),
                           np.concatenate([nodes[ends], 2 * nodes[left], 2 * nodes[right] + 1]))
        return rows, nodes


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as unit rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return unit_rows(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def compare_leaf(forest: ProjectionForest, tree: int, leaf: int, vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray,
                 sides: np.ndarray | None, min_cosine: float) -> list[tuple[int, int | None, int]]:
    """The linked vectors of a group: (id, a link that joins it to others, links).

    Two vectors can share several leaves.  Their link counts only in the first
    of them, by tree and number, so the sums over all groups count it once.  ``links`` counts every copy of the vectors
    at the other end; the joining links connect all that is linked.
    """
    near = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(near, False)
    if sides is not None:
        near &= sides[:, None] != sides
    linked = np.flatnonzero(near.any(axis=1))
    near, vectors, ids, copies = near[np.ix_(linked, linked)], vectors[linked], ids[linked], copies[linked]
    for other in range(tree + 1 if len(linked) else 0):
        rows, leaves = forest.leaves(other, vectors)
        before = (leaves < leaf) | (other < tree)
        rows, leaves = rows[before], leaves[before]
        found, leaves = np.unique(leaves, return_inverse=True)
        member = np.zeros((len(linked), len(found)), np.float32)
        member[rows, leaves] = 1
        near &= member @ member.T == 0
    joined: dict[int, int | None] = {}
    left = np.ones(len(linked), bool)
    for first in range(len(linked)):
        if left[first]:
            left[first], joined[first], queue = False, None, [first]
            while queue:
                i = queue.pop()
                reached = np.flatnonzero(near[i] & left)
                left[reached] = False
                joined |= dict.fromkeys(reached.tolist(), int(ids[i]))
                queue += reached.tolist()
    links = near @ copies
    return [(int(ids[i]), to, int(links[i])) for i, to in joined.items() if links[i]]


def _comparable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(distinct: DataFrame, rows: int, min_cosine: float) -> DataFrame:
    """(``id``, ``to``, ``links``) as in :func:`compare_leaf`, for distinct vectors
    (``id``, ``copies``, ``vector``) of one length."""
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / rows)
    sample = distinct.filter(share | (F.lit(rows) <= SAMPLE_ROWS)).select("vector").toArrow()["vector"]
    forest = ProjectionForest(_matrix(sample) if len(sample) else np.zeros((0, 1)), rows, min_cosine)
    shared = distinct.sparkSession.sparkContext.broadcast(forest)

    def start():
        def run(batch):
            forest, vectors = shared.value, _matrix(batch.column("vector"))
            found = [(np.full(len(rows), tree), rows, nodes) for tree in range(len(forest.splits))
                     for rows, nodes in [forest.leaves(tree, vectors)]]
            tree, rows, nodes = map(np.concatenate, zip(*found))
            return {"id": batch.column("id").take(pa.array(rows)), "tree": pa.array(tree, pa.int32()),
                    "leaf": pa.array(nodes)}
        return run

    placed = stored(map_batches(distinct.select("id", "vector"), "id long, tree int, leaf long", start), "leaves")
    dealt = deal_groups(placed, ["tree", "leaf"], "id", GROUP_ROWS, least=2).join(distinct, "id")

    def compare(key, table):
        tree, leaf, low, high = (k.as_py() for k in key)
        found = compare_leaf(
            shared.value, tree, leaf, _matrix(table["vector"]), table["id"].to_numpy(), table["copies"].to_numpy(),
            None if low == high else table["part"].to_numpy(), min_cosine)
        ids, to, links = zip(*found) if found else ((), (), ())
        return pa.table({"id": pa.array(ids, pa.int64()), "to": pa.array(to, pa.int64()),
                         "links": pa.array(links, pa.int64())})

    return dealt.groupBy("tree", "leaf", "low", "high").applyInArrow(compare, "id long, to long, links long")


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``vector``): ``vec_id``,
    ``n_links``, the other vectors found with a cosine of ``min_cosine`` or more,
    and ``component_id``, the smallest id that links reach, itself included.

    Equal vectors are compared once and linked to each other.  Vectors that are
    null, empty or zero, or that hold null or non-finite numbers, link with
    nothing, as do vectors of different lengths.  Links are never false; the
    forest may miss a few (:class:`ProjectionForest`).
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector")
    valid = _comparable(F.col("vector"))
    distinct = stored(vectors.filter(valid & F.col("vec_id").isNotNull()).groupBy("vector")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    links = None
    for row in distinct.groupBy(F.size("vector").alias("size")).count().collect():
        found = _links(distinct.filter(F.size("vector") == row["size"]), row["count"], min_cosine)
        links = found if links is None else links.union(found)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = stored(links, "vector-links")
    groups = component_ids(links.select(F.col("id").alias("u"), F.col("to").alias("v")).dropna())
    sums = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = stored(distinct.join(sums, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                     .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")), "vector-groups")
    return vectors.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
