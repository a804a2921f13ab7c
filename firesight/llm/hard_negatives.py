"""Hard negatives: rows that score close to an anchor's positives under another label.

Scores are inner products.  Candidates get one more coordinate that gives all of them the
same length, so that the nearest ones score highest.  Each part of the candidates becomes
a cover tree: every node's centre covers all below it within the node's radius, and with
each level the radii shrink.  Centre and radius bound the scores in a node.  A search goes
down level by level, leaves out what can't reach its window of scores, and verifies the
remaining rows exactly, the best bound first, until no other can matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.shipping import ship_package
from .common import stored

PART_ROWS = 4096
QUERY_ROWS = 8192
SHRINK = 0.7
VERIFIED_FIRST = 16
VERIFIED_AT_ONCE = 8192
BOUNDED_AT_ONCE = 256
ROUNDING = 1e-5     # more than what single precision loses
SAME = 0.5      # whole-number vectors closer than this are equal
EXACT = 2.0 ** 53


@dataclass
class CoverTree:
    """Nodes in order of level, each with its parent.  A leaf holds equal rows."""

    centres: np.ndarray     # rows that are centres
    radii: np.ndarray
    parents: np.ndarray
    levels: list[slice]
    leaf_of: np.ndarray     # each row's leaf

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        """A tree over the rows of ``vectors``, which have one length."""
        centres, radii, parents, levels, leaf_of = [], [], [], [], np.zeros(len(vectors), np.int64)
        waiting = [(-1, np.arange(len(vectors)), np.inf)]
        while waiting:
            first, below = len(centres), []
            for parent, members, reach in waiting:
                own, left = vectors[members], np.ones(len(members), bool)
                squares = (own ** 2).sum(axis=1)
                while left.any():
                    centre = left.argmax()
                    away = np.sqrt(np.maximum(squares + squares[centre] - 2 * (own @ own[centre]), 0))
                    near = left & (away <= reach)
                    near[centre] = True
                    node, covered, radius = len(centres), members[near], away[near].max()
                    centres.append(members[centre])
                    radii.append(radius)
                    parents.append(parent)
                    if radius < SAME:
                        leaf_of[covered] = node
                    else:
                        below.append((node, covered, radius * SHRINK))
                    left &= ~near
            levels.append(slice(first, len(centres)))
            waiting = below
        return cls(np.array(centres), np.array(radii), np.array(parents), levels, leaf_of)

    def row_bounds(self, vectors: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The highest score that each row may have with each query; -inf below a node
        that has none from ``low`` to ``high``.  Only nodes that some query still needs
        are looked at."""
        top = np.empty((len(queries), len(self.centres)), np.float32)
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        longest = np.sqrt((vectors ** 2).sum(axis=1).max())
        queries, vectors = queries.astype(np.float32), vectors.astype(np.float32)
        low, high = low[:, None].astype(np.float32), high[:, None].astype(np.float32)
        for level in self.levels:
            nodes, above = level, None
            if level.start:
                above = top[:, self.parents[level]] > -np.inf
                needed = above.any(axis=0)
                if not needed.all():
                    top[:, level] = -np.inf
                    nodes, above = np.flatnonzero(needed) + level.start, above[:, needed]
            bound = queries @ vectors[self.centres[nodes]].T
            slack = np.outer(lengths, self.radii[nodes] + longest * ROUNDING).astype(np.float32)
            bound += slack
            inside = bound >= low * (1 - np.sign(low) * ROUNDING)
            if above is not None:
                inside &= above
            slack *= 2
            inside &= bound - slack <= high * (1 + np.sign(high) * ROUNDING)
            bound[~inside] = -np.inf
            top[:, nodes] = bound
        return top[:, self.leaf_of]


def _exact(vectors: np.ndarray) -> np.ndarray:
    """Whole-number vectors in the fastest type whose inner products are exact."""
    return vectors if len(vectors) == 0 or (vectors ** 2).sum(axis=1).max() < EXACT else vectors.astype(np.int64)


def _best(ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, queries: np.ndarray, low: np.ndarray,
          high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's rows with the ``most`` highest scores from ``low`` to ``high``, ties by
    id: numbers of queries, rows and scores.

    The rows with the best bounds are verified first; queries for which another row may
    still matter take more of them."""
    found, waiting, taken = [], np.arange(len(queries)), VERIFIED_FIRST
    while len(waiting):
        taken, later = min(taken, len(ids)), []
        for a in range(0, len(waiting), step := max(1, VERIFIED_AT_ONCE // taken)):
            now = waiting[a:a + step]
            bound = bounds[now]
            order = np.argpartition(-bound, min(taken, len(ids) - 1), axis=1)
            rows = order[:, :taken]
            left = np.take_along_axis(bound, order[:, taken:taken + 1], axis=1).max(axis=1, initial=-np.inf)
            scores = np.einsum("qrd,qd->qr", vectors[rows], queries[now])
            fits = (scores >= low[now, None]) & (scores <= high[now, None]) & (np.take_along_axis(bound, rows, axis=1) > -np.inf)
            best = np.lexsort((ids[rows], -scores, ~fits), axis=1)[:, :most]
            rows, scores, fits = (np.take_along_axis(x, best, axis=1) for x in (rows, scores, fits))
            done = (left == -np.inf) | (fits.sum(axis=1) == most) & (scores[:, -1] > left)
            query, place = np.nonzero(fits & done[:, None])
            found.append((now[query], rows[query, place], scores[query, place]))
            later.append(now[~done])
        waiting, taken = np.concatenate(later), taken * 4
    return tuple(np.concatenate(x) for x in zip(*found))


def search(candidates: DataFrame, queries: DataFrame, most: int, same_label: bool) -> DataFrame:
    """For each query, the ``most`` candidates with the highest scores in its window, ranked
    from 1, ties by smaller ``vec_id``.

    ``candidates``: vec_id, label, vector of whole numbers.  ``queries``: query (an id of
    its own), vec_id (left out of the results), label, vector, low, high.  Only candidates
    with the query's label count, or only those with another.  Vectors meet only those of
    their own length.  Each part of the candidates meets each block of queries once."""
    ship_package(candidates.sparkSession)
    n_parts = max(1, -(-candidates.count() // PART_ROWS))
    n_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    key = ["size", "part", "block"]

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(column, n):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    left = candidates.withColumns({"size": F.size("vector"), "part": dealt("vec_id", n_parts)}).withColumn("block", every(n_blocks))
    right = queries.withColumns({"size": F.size("vector"), "block": dealt("query", n_blocks)}).withColumn("part", every(n_parts))
    right = right.toDF(*right.columns)      # both may come from one table

    def matrix(table: pa.Table) -> np.ndarray:
        column = table.column("vector").combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def compare(part: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query": [], "vec_id": [], "score": []}
        if len(part) and len(block):
            vectors, wanted = matrix(part), matrix(block)
            ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
            query, own, label, low, high = (block.column(c).to_numpy() for c in ("query", "vec_id", "label", "low", "high"))
            squares = (vectors ** 2).sum(axis=1)
            tree = CoverTree.build(np.column_stack([vectors, np.sqrt(squares.max() - squares)]))
            exact = _exact(np.concatenate([vectors, wanted]))
            for a in range(0, len(wanted), BOUNDED_AT_ONCE):
                now = slice(a, a + BOUNDED_AT_ONCE)
                bounds = tree.row_bounds(vectors, wanted[now], low[now], high[now])
                bounds[((labels == label[now, None]) != same_label) | (ids == own[now, None])] = -np.inf
                queries, rows, scores = _best(ids, exact[:len(ids)], bounds, exact[len(ids):][now], low[now], high[now], most)
                for values, new in zip(found.values(), (query[now][queries], ids[rows], scores)):
                    values.append(new)
        return pa.table({n: pa.array(np.concatenate([[], *v]).astype(np.int64)) for n, v in found.items()})

    pairs = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _whole(x: Column, scale: float) -> Column:
    scaled = x.cast("double") * scale
    return F.when(F.abs(scaled) < EXACT, F.floor(scaled).cast("double")).otherwise(scaled)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: float = 256) -> DataFrame:
    """For each row that ``anchors`` picks and each of its positives, the ``negatives`` rows
    of other labels with the highest scores within ``percent`` of the positive's score.

    ``vectors``: vec_id, label, vector; other columns are left out.  An anchor's positives
    are the rows of its label with the highest scores.  Ties go to the smaller ``vec_id``.
    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers and
    the same on every machine; they must fit a long.  Rows with a null anywhere, an empty
    vector or a component that isn't finite take no part.  Of rows that share a vec_id, the
    least by label and vector does.  Fewer rows than asked for are all returned.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
            .select("vec_id", "row.label", F.transform("row.vector", lambda x: _whole(x, scale)).alias("vector")))
    rows = stored(rows, "labelled-vectors")
    wanted = rows.filter(anchors)
    everything = [F.lit(x).alias(name) for x, name in ((-float("inf"), "low"), (float("inf"), "high"))]
    found = search(rows, wanted.select(F.col("vec_id").alias("query"), "*", *everything), positives, same_label=True)
    pairs = stored(found.select(
        F.monotonically_increasing_id().alias("query"), F.col("query").alias("anchor_id"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = [(F.col("positive_score") * p / 100).alias(name) for p, name in zip(percent, ("low", "high"))]
    windows = pairs.join(wanted, F.col("anchor_id") == F.col("vec_id")).select("query", "vec_id", "label", "vector", *limits)
    return search(rows, windows, negatives, same_label=False).join(pairs, "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
