"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: longs); a component's id is its smallest node.

    Each round moves every node to its lowest-ranking neighbour, if that ranks below the
    node, and redirects the links. Nodes rank by id and by a fresh hash in turn: the first
    ends groups around their smallest node at once, the second shrinks even long chains by
    a constant share. Nodes with very many neighbours are combined
    by task first, and no neighbour list is ever gathered.
    """
    links = links.where("a <> b")
    left = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    rounds = []
    while not left.isEmpty():
        rank = (lambda c: F.col(c)) if len(rounds) % 2 == 0 else (lambda c: F.xxhash64(c, F.lit(len(rounds))))
        near = left.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        moves = checkpointed(near.select(F.col("a").alias("node"),
                                         F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("to")))
        rounds.append(moves)
        for end in ("a", "b"):
            left = left.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        left = checkpointed(left.where("a <> b").select("a", "b").distinct())
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = checkpointed(rounds.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to")))
    least = roots.groupBy("to").agg(F.min("node").alias("component"))
    return checkpointed(roots.join(least, "to").select("node", "component"))
