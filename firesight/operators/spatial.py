"""Spatial candidate joins on a multi-level square grid.

Both sides carry a bounding box (``xmin``, ``ymin``, ``xmax``, ``ymax``).
The *probe* side (fire cones, zones, points) is placed at one grid level:
the finest whose cells are at least as wide as its box, so every probe row
covers at most 2 x 2 cells whatever its size.  The *build* side (buildings)
is exploded into its cells at each level the probe side uses.  An
equi-join on ``(level, cx, cy)`` then yields candidate pairs, and a pair is
kept only in the cell holding the corner ``(max xmin, max ymin)`` of the
two boxes (the reference-point rule of Dittrich and Seeger), which drops
grid duplicates without any ``distinct`` and keeps real duplicates.

Physical strategy:

* ``broadcast`` when the exploded build side is provably small (the
  optimizer's size estimate of the input, unpacked and times the level fan-out, under
  ``broadcast_limit``): probe rows never move, so a hot cell on the probe
  side costs nothing extra.
* otherwise a shuffle join on the cell key.  The probe side is stored first,
  so that the rows of each cell can be counted on both sides and the build
  side is exploded at the levels that occur.  Busy cells are split on both
  sides, into blocks of at most ``hot_rows`` probe rows, ``hot_build`` build rows
  and about ``hot_pairs`` pairs to compare: each row gets a deterministic part of
  its own side and is copied to every part of the other, so no single task
  receives a whole hot cell.  The number of tasks follows from the numbers of pairs
  and rows: a few bytes of input can make very many pairs.

Unless the caller names the levels its probes can use (points: level 0
only), a broadcast build side is exploded at every level up to ``max_level``.
Probes wider than the coarsest cell stay on the coarsest level with more cells
each, so results never depend on it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_dir

BOX = ("xmin", "ymin", "xmax", "ymax")
DEFAULT_CELL = 0.01
DEFAULT_MAX_LEVEL = 10
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
DEFAULT_HOT_ROWS = 200_000
DEFAULT_HOT_PAIRS = 2_000_000
DEFAULT_HOT_BUILD = 50_000
# Times its files' size that a table takes in memory: columns unpacked, edges listed.
UNPACKED = 8
# Cells end here on either side of 0, so boxes of any width have few; what lies
# further out is in the last cell.
FARTHEST = 400.0


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame; that of a stored table is its files' size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _cell_size(level: Column, cell: float) -> Column:
    return F.lit(cell) * F.pow(F.lit(2.0), level)


def _level_of(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell: float, max_level: int) -> Column:
    ext = F.greatest(xmax - xmin, ymax - ymin)
    lvl = F.when(ext <= cell, F.lit(0)).otherwise(F.ceil(F.log(2.0, ext / cell)).cast("int"))
    return F.least(F.greatest(lvl, F.lit(0)), F.lit(max_level)).cast("int")


def _cell(x: Column, size: Column) -> Column:
    return F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), x)) / size)


def _explode_cells(df: DataFrame, p: str, cell: float) -> DataFrame:
    """One row per cell of the box; ``x0`` and ``y0`` are the first cell's numbers."""
    s = _cell_size(F.col(p + "level"), cell)
    for a in "xy":
        first, last = (_cell(F.col(f"{p}{a}{end}"), s) for end in ("min", "max"))
        df = df.withColumn(f"{p}{a}0", first).withColumn(f"{p}c{a}", F.explode(F.sequence(first, last)))
    return df


def level_for(width: float, cell: float = DEFAULT_CELL, max_level: int = DEFAULT_MAX_LEVEL) -> int:
    """The finest grid level whose cells are at least ``width`` wide."""
    return min(max(math.ceil(math.log(width / cell, 2)), 0), max_level) if width > 0 else 0


def prefix_box(df: DataFrame, p: str) -> DataFrame:
    return df.withColumnsRenamed({b: p + b for b in BOX})


def grid_pairs(probe: DataFrame, build: DataFrame, *, probe_key: list[str],
               cell: float = DEFAULT_CELL, max_level: int = DEFAULT_MAX_LEVEL,
               levels: list[int] | None = None, on: tuple[str, str] | None = None, strategy: str = "auto",
               broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
               hot_rows: int = DEFAULT_HOT_ROWS, hot_pairs: int = DEFAULT_HOT_PAIRS,
               hot_build: int = DEFAULT_HOT_BUILD) -> DataFrame:
    """Candidate pairs whose boxes overlap (touching counts), each once.

    ``probe`` and ``build`` must have the four box columns and otherwise
    distinct column names; the result has all columns of both, with the
    boxes renamed ``p_xmin`` ... and ``b_xmin`` ....  ``probe_key`` names
    columns that identify a probe row (used to salt hot cells).  ``on`` names
    a column of each side that must be equal too, such as a time slot.  Exact
    predicates are left to the caller.
    """
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    pr = prefix_box(probe, "p_")
    bd = prefix_box(build, "b_")
    pr = pr.withColumn("p_level", _level_of(*(F.col("p_" + b) for b in BOX), cell, max_level))
    if levels is None:
        # every level up to max_level: copying the small build side beats
        # an extra pass over the probe side to learn which levels occur
        levels = list(range(max_level + 1))
    else:
        # each probe goes to the finest listed level at least as coarse as
        # its own, or else to the coarsest listed one (with more cells)
        levels = sorted(set(int(v) for v in levels))
        lvl = F.lit(levels[-1])
        for v in reversed(levels):
            lvl = F.when(F.col("p_level") <= v, F.lit(v)).otherwise(lvl)
        pr = pr.withColumn("p_level", lvl.cast("int"))
    fan = 2 * len(levels) * UNPACKED
    use_broadcast = strategy == "broadcast" or (
        strategy == "auto" and estimated_bytes(build) * fan <= broadcast_limit)
    keys = [F.col("p_level") == F.col("b_level"), F.col("p_cx") == F.col("b_cx"), F.col("p_cy") == F.col("b_cy")]
    keys += [F.col(on[0]) == F.col(on[1])] if on else []
    salted = not use_broadcast and not probe.isStreaming
    if salted:
        checkpoint_dir(probe.sparkSession)
        pr = pr.checkpoint()
        levels = [r[0] for r in pr.select("p_level").distinct().collect() if r[0] is not None] or levels[:1]
    bd = bd.withColumn("b_level", F.explode(F.array(*[F.lit(int(v)) for v in levels])))
    pr = _explode_cells(pr, "p_", cell)
    bd = _explode_cells(bd, "b_", cell)
    if use_broadcast:
        joined = pr.join(F.broadcast(bd), keys, "inner")
    elif probe.isStreaming:
        joined = pr.join(bd, keys, "inner")
    else:
        joined = _salted_join(pr, bd, keys, probe_key, on, hot_rows, hot_pairs, hot_build)

    # the corner's cell is the later of the two boxes' first cells
    keep = ((F.col("p_xmin") <= F.col("b_xmax")) & (F.col("b_xmin") <= F.col("p_xmax"))
            & (F.col("p_ymin") <= F.col("b_ymax")) & (F.col("b_ymin") <= F.col("p_ymax"))
            & (F.greatest("p_x0", "b_x0") == F.col("p_cx")) & (F.greatest("p_y0", "b_y0") == F.col("p_cy")))
    drop = [side + c for side in ("p_", "b_") for c in ("level", "cx", "cy", "x0", "y0", "row_part", "col_part")]
    return joined.filter(keep).drop(*[c for c in drop if c in joined.columns])


def _salted_join(pr: DataFrame, bd: DataFrame, keys: list[Column], probe_key: list[str], on: tuple[str, str] | None,
                 hot_rows: int, hot_pairs: int, hot_build: int) -> DataFrame:
    """Shuffle join on the cell key, splitting cells with many rows or pairs into blocks."""
    cell_p, cell_b = ["p_level", "p_cx", "p_cy"], ["b_level", "b_cx", "b_cy"]
    cell_p, cell_b = (cell_p + [on[0]], cell_b + [on[1]]) if on else (cell_p, cell_b)
    counts = pr.groupBy(*cell_p).agg(F.count(F.lit(1)).alias("p_rows")).join(
        bd.groupBy(*cell_b).agg(F.count(F.lit(1)).alias("b_rows")), keys)
    pairs, b_parts = F.col("p_rows") * F.col("b_rows"), F.ceil(F.col("b_rows") / hot_build)
    p_parts = F.greatest(F.ceil(F.col("p_rows") / hot_rows), F.least(F.ceil(pairs / b_parts / hot_pairs), F.col("p_rows")))
    counts = counts.select(*cell_p, *cell_b, p_parts.cast("int").alias("p_parts"), b_parts.cast("int").alias("b_parts"),
                           pairs.alias("pairs"), (F.col("b_rows") * p_parts).alias("b_copies")).checkpoint()
    total, copies = (n or 0 for n in counts.agg(F.sum("pairs"), F.sum("b_copies")).first())
    # at most one hot cell per hot_rows or hot_build rows or hot_pairs pairs: a bounded broadcast
    hot = counts.filter("p_parts > 1 OR b_parts > 1")

    def split(df: DataFrame, cell: list[str], side: str, own: str, other: str, row: list[str]) -> DataFrame:
        """The row's part of its ``own`` side, and a copy for each part of the ``other``."""
        parts = {s: F.coalesce(F.col(s + "_parts"), F.lit(1)) for s in "pb"}
        df = df.join(F.broadcast(hot.select(*cell, "p_parts", "b_parts")), cell, "left")
        part = F.when(parts[side] > 1, F.pmod(F.xxhash64(*row), parts[side])).otherwise(0).cast("int")
        return df.withColumn(own, part).withColumn(other, F.explode(F.sequence(
            F.lit(0), parts["b" if side == "p" else "p"] - 1))).drop("p_parts", "b_parts")

    pr = split(pr, cell_p, "p", "p_row_part", "p_col_part", probe_key)
    bd = split(bd, cell_b, "b", "b_col_part", "b_row_part", bd.columns)
    least = int(pr.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if total > hot_pairs or copies > hot_build * least:
        tasks = max(least, math.ceil(total / hot_pairs), math.ceil(copies / hot_build))
        pr = pr.repartition(tasks, *cell_p, "p_row_part", "p_col_part")
        bd = bd.repartition(tasks, *cell_b, "b_row_part", "b_col_part")
    return pr.join(bd, [*keys, F.col("p_row_part") == F.col("b_row_part"), F.col("p_col_part") == F.col("b_col_part")], "inner")
