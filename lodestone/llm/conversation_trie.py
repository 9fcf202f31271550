"""The trie of all conversations: one node for each distinct beginning, with totals of its subtree.

A node stands for the first d turns that its members share. Training on a trie instead of
on single conversations visits each shared beginning once; the totals tell what that saves.

A node is known by a 128-bit hash of its turns. Each turn is hashed with its place, and the
hashes are combined by exclusive or, so that a beginning's hash is a running total. Results
are exact up to collisions of that hash.

Subtrees are totalled in bands of BAND depths. Nodes add their values only to ancestors in
their own band. The top nodes of the bands then form a smaller trie, which is totalled the
same way, and hand their complete totals to the band above them. A node so adds to at most
BAND others, and the rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.common import checkpointed
from lodestone.llm.places import in_ranges, running_totals

BAND = 16


class ConversationTrie(NamedTuple):
    """``nodes``: node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved.
    ``ends``: each conversation (conv_id) with the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth from 0: the node, the node above it, and the last text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(1).alias("real"), "turn", F.xxhash64(role, text).alias("h"),
                        F.xxhash64(F.lit("second"), role, text).alias("i"), F.length(text).cast("long").alias("chars"))
    zero = F.lit(0).cast("long")
    starts = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("real"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        zero.alias("h"), zero.alias("i"), zero.alias("chars"))
    order = ["real", "turn", "h", "i"]
    rows = in_ranges(starts.union(rows), "conv_id", order)
    rows = running_totals(rows, "conv_id", order, {"depth": F.lit(1).cast("long")}).withColumn("depth", F.col("depth") - 1)
    hashes = {"a": F.xxhash64("depth", "h", "i"), "b": F.xxhash64(F.lit("second"), "depth", "h", "i")}
    rows = rows.select("part", "conv_id", "depth", "chars", *[
        F.when(F.col("depth") > 0, h).otherwise(zero).alias(f"turn_{n}") for n, h in hashes.items()])
    rows = running_totals(checkpointed(rows), "conv_id", ["depth"], {n: F.col(f"turn_{n}") for n in hashes},
                          F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    above = F.struct(*[F.col(n).bitwiseXOR(F.col(f"turn_{n}")).alias(n) for n in hashes])
    return rows.select("conv_id", "depth", "chars", F.struct("a", "b").alias("node"),
                       F.when(F.col("depth") > 0, above).alias("up"))


def _with_ancestors(rows: DataFrame) -> DataFrame:
    """Add ``above``: the ancestors from the top of the band that holds the node above, down to that node."""
    band = Window.partitionBy("conv_id", F.expr(f"(depth - 1) div {BAND}")).orderBy("depth")
    return rows.withColumn("above", F.collect_list("up").over(band.rowsBetween(Window.unboundedPreceding, 0)))


def _distinct_nodes(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy("node").agg(F.max("depth").alias("depth"), F.first("above").alias("above"), *more)


def _added_up(parts: DataFrame, columns: list[str]) -> DataFrame:
    return parts.groupBy("node").agg(*[F.sum(c).alias(c) for c in columns])


def _subtree_totals(nodes: DataFrame, rows: DataFrame, deepest: int, columns: list[str]) -> DataFrame:
    """Sums of ``columns`` over the subtree of each node. ``rows`` have all beginnings with their ancestors."""
    top_of_band = F.col("depth") % BAND == 0
    same_band = F.concat(F.array("node"), F.when(top_of_band, F.slice("above", 1, 0)).otherwise(F.col("above")))
    sums = _added_up(nodes.select(F.explode(same_band).alias("node"), *columns), columns)
    if deepest < BAND:
        return sums
    sums = checkpointed(sums)
    tops = rows.where(top_of_band).select("conv_id", F.expr(f"depth div {BAND}").alias("depth"), "node", F.get("above", F.lit(0)).alias("up"))
    tops = checkpointed(_with_ancestors(tops))
    complete = _subtree_totals(_distinct_nodes(tops).join(sums, "node"), tops, deepest // BAND, columns)
    handed_up = nodes.where(top_of_band).select("node", "above").join(complete, "node")
    return _added_up(sums.union(handed_up.select(F.explode("above").alias("node"), *columns)), columns)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text); other columns are ignored.

    Turns follow by ``turn``, null first; equal turn numbers follow by a hash of role and
    text, and repeated rows count as turns of their own. A null role or text is empty.
    ``conversations`` (conv_id) may name conversations without turns, which are members of
    the root alone. A null conv_id is a conversation of its own. No conversations, no nodes.

    Per node: ``conv_id``, the smallest member; ``depth``; the parent's ``conv_id``;
    members; children; childless nodes in its subtree; and ``saved``, the characters of
    text that its subtree needn't repeat.
    """
    known = turns.select("conv_id")
    rows = _beginnings(turns, known if conversations is None else known.union(conversations.select("conv_id")))
    rows = checkpointed(_with_ancestors(rows))
    ends = checkpointed(rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    nodes = _distinct_nodes(rows, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                            F.max("chars").alias("chars"))
    ended = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_ends"))
    nodes = checkpointed(nodes.join(ended, "node", "left").withColumns({
        "n_leaves": (F.col("n_convs") == F.coalesce("n_ends", F.lit(0))).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("chars"), "parent": F.get("above", F.size("above") - 1)}))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(nodes, rows, deepest, ["n_leaves", "saved"])
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.drop("n_leaves", "saved").join(totals, "node").join(children, "node", "left").join(parents, "parent", "left")
    return ConversationTrie(out.select("node", "conv_id", "depth", "parent_conv_id", "n_convs",
                                       F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved"), ends)
