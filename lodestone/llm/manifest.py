"""A hash tree over a dataset: one root digest vouches for every row.

Rows are the leaves, in order within their group (such as a source). Runs of FANOUT
neighbouring nodes are hashed to the node above them until a group has one; the groups'
last nodes are joined to one root the same way.

Only every STORED_EVERY-th level is written. A proof needs the levels between as well. They
are hashed anew from the stored nodes below, one aligned subtree at a time, give up their
siblings and are forgotten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.common import BROADCAST_ROWS, materialise
from lodestone.llm.places import numbered

FANOUT = 16
STORED_EVERY = 2
_SUBTREE = FANOUT ** STORED_EVERY


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts behind each other, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def _parents(nodes: Column) -> Column:
    """The nodes above a list of neighbours whose first one begins a run."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(nodes, r * FANOUT + 1, FANOUT), ""), 256))


def _regenerated(items: DataFrame) -> DataFrame:
    """Add ``level_0`` to ``level_STORED_EVERY``: the nodes of each subtree, from its stored ones in ``nodes``.

    ``left`` is the number of stored nodes in the whole group. A group's last node stays as it is.
    """
    items = items.withColumn("level_0", F.transform("nodes", lambda n: n["digest"]))
    for i in range(STORED_EVERY):
        below = F.col(f"level_{i}")
        items = materialise(items, **{f"level_{i + 1}": F.when(F.col("left") > FANOUT ** i, _parents(below)).otherwise(below)})
    return items


def _subtrees(stored: DataFrame) -> DataFrame:
    """Stored nodes gathered by the node that is stored above them; each subtree has a bounded number."""
    above = F.expr(f"place div {_SUBTREE}").alias("place")
    gathered = stored.groupBy("tree", above).agg(F.max("left").alias("left"),
                                                 F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
    return _regenerated(gathered)


def _build(leaves: DataFrame, folder: str) -> int:
    """Write the stored levels of all trees (tree, place, left, digest, row) and return their number."""
    spark, level = leaves.sparkSession, 0
    leaves.write.parquet(f"{folder}/level-0")
    while (spark.read.parquet(f"{folder}/level-{level}").agg(F.max("left")).first()[0] or 0) > 1:
        nodes = _subtrees(spark.read.parquet(f"{folder}/level-{level}"))
        level += 1
        nodes.select("tree", "place", F.ceil(F.col("left") / _SUBTREE).alias("left"), F.get(f"level_{STORED_EVERY}", F.lit(0)).alias("digest"),
                     F.lit(None).cast("struct<none:int>").alias("row")).write.parquet(f"{folder}/level-{level}")
    return level + 1


def _siblings(nodes: Column, place: Column) -> Column:
    """The digests before and after ``place`` in its run, each side joined."""
    offset = place % FANOUT
    first = place - offset + 1
    return F.struct(F.array_join(F.slice(nodes, first, offset), "").alias("before"),
                    F.array_join(F.slice(nodes, first + offset + 1, FANOUT - 1 - offset), "").alias("after"))


def _proofs(spark: SparkSession, folder: str, levels: int, tops: DataFrame) -> DataFrame:
    """Each leaf's ``row`` and ``digest`` with its ``path`` of siblings and what ``tops`` (tree, path, top) say of its tree."""
    found = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(range(levels)):
        stored = spark.read.parquet(f"{folder}/level-{level}")
        if level == levels - 1:
            found = stored.join(found, ["tree", "place"])
            continue
        above = found.select("tree", "place", "path", "top")
        items = _subtrees(stored).join(above, ["tree", "place"])

        def proven(node: Column) -> Column:
            place = (node["place"] % _SUBTREE).cast("int")
            own = [F.when(F.col("left") > FANOUT ** i, F.array(_siblings(F.col(f"level_{i}"), F.floor(place / FANOUT ** i).cast("int"))))
                   .otherwise(F.array().cast("array<struct<before:string,after:string>>")) for i in range(STORED_EVERY)]
            return F.struct(node["place"].alias("place"), node["digest"].alias("digest"), node["row"].alias("row"),
                            F.concat(*own, F.col("path")).alias("path"))

        found = items.select("tree", "top", F.inline(F.transform("nodes", proven)))
    return found


def prove_rows(rows: DataFrame, folder: str, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """Write the hash tree of ``rows`` under ``folder`` and return each row with its proof.

    Groups are ordered by ``group``, null first, and rows within them by ``order`` and then
    by ``leaf``, the column that holds their digests. Repeated rows are leaves of their own.

    Gives ``row`` (all columns of ``rows``, whatever their names), ``subroot``, ``root`` and
    ``path``: the siblings of the row's node on each level up to the root. No rows, no proofs.
    """
    spark = rows.sparkSession
    rows = numbered(rows.select(F.col(group).alias("group"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                                F.col(leaf).alias("digest"), F.struct("*").alias("row")),
                    "group", [f"order_{i}" for i in range(len(order))] + ["digest"])
    one = F.lit(0).cast("long")
    groups = numbered(rows.groupBy("group").agg(F.count(F.lit(1)).alias("left")).withColumn("all", one), "all", ["group"], "tree").drop("all")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").withColumnRenamed("group", "name")
    count = groups.count()
    small = F.broadcast(groups) if count <= BROADCAST_ROWS else groups
    leaves = rows.join(small, F.col("group").eqNullSafe(F.col("name")))
    levels = _build(leaves.select("tree", "place", "left", "digest", "row"), f"{folder}/rows")

    subroots = spark.read.parquet(f"{folder}/rows/level-{levels - 1}").select(
        one.alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("left"), "digest", F.lit(None).cast("struct<none:int>").alias("row"))
    upper = _build(subroots, f"{folder}/groups-tree")
    root = spark.read.parquet(f"{folder}/groups-tree/level-{upper - 1}").select(
        "tree", F.col("digest").alias("top"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = _proofs(spark, f"{folder}/groups-tree", upper, root).select(
        F.col("place").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return _proofs(spark, f"{folder}/rows", levels, tops).select("row", "top.subroot", "top.root", "path")


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(path: Column, leaf: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))
