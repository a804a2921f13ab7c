"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_dir


def component_ids(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per linked node: the smallest node it
    can reach.

    ``links`` has two columns ``u`` and ``v`` of one type.  Every node moves to whichever
    of itself and its neighbours has the smallest hash, and the links move along;
    links that have become loops or copies go.  As hashes have no order along a
    chain, each round takes away a share of the nodes, however they are linked.
    Rounds are checkpointed.  Links to null and loops are ignored; no links, no rows.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("u", "v").filter("u <> v").distinct().checkpoint()
    moves: DataFrame | None = None
    while True:
        both = links.union(links.select("v", "u"))
        step = (both.groupBy("u").agg(F.min(F.struct(F.xxhash64("v").alias("h"), "v")).alias("low"))
                .select("u", F.least("low", F.struct(F.xxhash64("u").alias("h"), F.col("u").alias("v")))["v"].alias("to"))
                .checkpoint())
        if moves is None:
            moves = step
        else:
            nxt = step.select(F.col("u").alias("to"), F.col("to").alias("further"))
            moves = (moves.join(nxt, "to", "left")
                     .select("u", F.coalesce("further", "to").alias("to")).checkpoint())
        links = (links.join(step, "u").select("v", F.col("to").alias("a"))
                 .join(step.withColumnRenamed("u", "v"), "v")
                 .select(F.col("a").alias("u"), F.col("to").alias("v"))
                 .filter("u <> v").distinct().checkpoint())
        if links.isEmpty():
            smallest = moves.groupBy("to").agg(F.min("u").alias("component"))
            return moves.join(smallest, "to").select(F.col("u").alias("node"), "component")
