"""Mixing sources to target weights by whole blocks of words.

The words of a source are dealt to shards, and a shard's documents, one behind the other,
are cut into blocks of equally many words. Sainte-Laguë apportionment turns the sources'
targets into whole numbers of blocks, those into quotas of groups of shards, and those
into quotas of the shards. A seeded choice in each shard then says how often each block
is taken: its quota is spread evenly over its blocks from a random place on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lodestone.llm.common import checkpointed, join_by_size, words
from lodestone.session import ship_package

#: Words in a block at most; the smallest source with words has at least SOURCE_BLOCKS blocks, if it has as many words.
BLOCK_WORDS = 128
SOURCE_BLOCKS = 100
SHARD_WORDS = 1 << 18
SHARD_DOCS = 1 << 15
GROUP_SHARDS = 1 << 12


def apportion(weights: Sequence[float], seats: int, most: Sequence[int] | None = None) -> np.ndarray:
    """Whole seats by the Sainte-Laguë method: each goes to the highest quotient weight / (2 * seats so far + 1).

    No party gets over its ``most``. Equal quotients go to the earlier party. The
    quotients are not listed one by one: the lowest winning quotient is found by
    bisection, and only those next to it are ranked.
    """
    w = np.asarray(weights, float)
    cap = np.full(len(w), seats, np.int64) if most is None else np.asarray(most, np.int64)
    cap = np.where(w > 0, cap, 0)
    seats = int(min(seats, cap.sum()))
    if not seats:
        return np.zeros(len(w), np.int64)

    def above(quotient: float) -> np.ndarray:
        """How many quotients of each party are greater."""
        return np.minimum(np.ceil(np.minimum((w / quotient - 1) / 2, 2.0 ** 62)).clip(0).astype(np.int64), cap)

    low, high = w[w > 0].min() / (2 * int(cap.max()) + 3), 2 * w.max()
    for _ in range(200):
        middle = (low * high) ** 0.5
        if not low < middle < high:
            break
        low, high = (middle, high) if above(middle).sum() > seats else (low, middle)
    got = above(high)
    while (left := seats - int(got.sum())) > 0:
        quotients = np.where(got < cap, w / (2 * got + 1), -1.0)
        order = np.argsort(-quotients, kind="stable")[:left]
        best = order[quotients[order] >= quotients[order[0]] * (1 - 1e-12)]
        got[best] += 1
    return got


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, repeats: float = 2.0) -> list[float]:
    """Split ``share`` times all sizes by weight; none gets over ``repeats`` times its size, the others share the excess."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    out, free, rest = np.zeros(len(size)), np.ones(len(size), bool), share * size.sum()
    while free.any() and weight[free].sum() > 0:
        part = rest * weight / weight[free].sum()
        over = free & (part > repeats * size)
        if not over.any():
            out[free] = part[free]
            break
        out[over] = repeats * size[over]
        rest -= out[over].sum()
        free &= ~over
    return out.tolist()


def _chooser(seed: int, block: int, columns: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def choose(shard: pd.DataFrame) -> pd.DataFrame:
        """Take each block of one shard as often as its quota and the seeded choice say."""
        shard = shard.sort_values(["doc_id", "size"], kind="stable")
        ends = np.concatenate(([0], shard["size"].cumsum())).astype(np.int64)
        blocks, quota = max(1, -(-int(ends[-1]) // block)), int(shard["quota"].iloc[0])
        first = int(np.random.default_rng([seed, int(shard["source_no"].iloc[0]), int(shard["shard"].iloc[0])]).integers(blocks))
        before = lambda i: quota // blocks * i + (quota % blocks * i + first) // blocks
        whole, part = np.divmod(ends, block)
        taken = before(whole) * block + part * (before(whole + 1) - before(whole))
        return shard.assign(taken=np.diff(taken))[columns]

    return choose


def _shard_quotas(group: pd.DataFrame) -> pd.DataFrame:
    """Apportion the blocks of one group of shards."""
    group = group.sort_values("shard")
    quota = apportion(group["words"], int(group["seats"].iloc[0]), group["most"])
    return group.assign(quota=quota)[["source_no", "shard", "quota"]]


def mix_sources(docs: DataFrame, weights: Callable[[list[str | None]], list[float]], share: float = 1.5,
                repeats: int = 2, seed: int = 17, doc_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words of each document a mixture takes: ``doc_id, source, size, source_size, target, taken``.

    ``weights`` gets the sources by code point, null last, and returns their weights.
    Sizes are in words. Null and blank texts have none, so nothing is taken of them.
    ``taken`` is at most ``repeats`` times a document's size. Repeated rows count each for
    itself, other columns are dropped, and an empty table gives an empty result. Only one
    row per source and one per GROUP_SHARDS shards of SHARD_WORDS words come to the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = checkpointed(docs.select(F.col(doc_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     F.size(words(F.col(text_col))).cast("long").alias("size")))
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, weights([r["source"] for r in found]), share, repeats)
    block = min(BLOCK_WORDS, max(1, min(filter(None, sizes), default=1) // SOURCE_BLOCKS))
    rows = [(r["source"], i, r["size"], wanted[i], max(1, -(-r["size"] // SHARD_WORDS), -(-r["docs"] // SHARD_DOCS)))
            for i, r in enumerate(found)]
    sources = spark.createDataFrame(rows, "name string, source_no int, source_size bigint, target double, parts int")
    dealt = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")).cast("int")))
    shards = checkpointed(dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).withColumns({
        "most": repeats * F.ceil(F.col("words") / block), "part": F.floor(F.col("shard") / GROUP_SHARDS)}))
    parts = shards.groupBy("source_no", "part").agg(F.sum("words").alias("words"), F.sum("most").alias("most")).toPandas()
    parts = parts.sort_values(["source_no", "part"]).astype("int64")
    most = np.bincount(parts["source_no"], parts["most"], len(found)).astype(np.int64)
    seats = apportion(wanted, round(sum(wanted) / block), most)
    quotas = [(int(number), int(part), int(n)) for number, group in parts.groupby("source_no")
              for part, n in zip(group["part"], apportion(group["words"], int(seats[number]), group["most"]))]
    quotas = spark.createDataFrame(quotas, "source_no int, part bigint, seats bigint")
    quotas = checkpointed(join_by_size(shards, quotas, ["source_no", "part"]).groupBy("source_no", "part")
                          .applyInPandas(_shard_quotas, "source_no int, shard int, quota bigint"))
    schema = StructType([*sized.schema.fields, *(StructField(n, t) for n, t in (
        ("source_size", LongType()), ("target", DoubleType()), ("taken", LongType())))])
    return (join_by_size(dealt, quotas, ["source_no", "shard"]).groupBy("source_no", "shard")
            .applyInPandas(_chooser(seed, block, schema.names), schema))
