"""Near-duplicate embeddings by learned binary codes.

Iterative quantisation learns, on a bounded sample, rotations that turn vectors into
balanced bits. The codes are cut into chunks, and each chunk position has a hash table:
vectors that share a chunk meet there. As many tables are used as the wanted recall needs
for a pair right at the similarity threshold; how often the bits of such pairs agree is
measured on the sample. Vectors of each length are searched by themselves. Vectors that meet are compared by the
cosine of the originals. Equal vectors are merged first, and a crowded cell of a table is
cut into blocks which are compared pair by pair, so that no task gets a whole crowd, and
only counts and links between classes leave a task.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.common import checkpointed, join_by_size
from lodestone.llm.components import connected_components
from lodestone.session import ship_package

SAMPLE = 20_000
ROUNDS = 30
BLOCK = 1024
RECALL = 0.98
#: Sampled pairs, and bits of each, on which agreement is measured.
PAIRS = 2_000
PAIR_BITS = 256
#: What an entry in a table costs, in comparisons of two vectors.
ENTRY_COST = 256


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = ROUNDS) -> np.ndarray:
    """A rotation under which the signs of ``sample`` (centred rows) are as close to the values as can be."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        turned = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ turned)
        rotation = left @ right
    return rotation


def pairs_at(sample: np.ndarray, least: float, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``sample`` (unit vectors) with partners at the cosine ``least``.

    Partners lie in the directions in which rows differ from each other, and in any direction.
    """
    random = np.random.default_rng(seed)
    rows, one, other = (sample[random.integers(0, len(sample), PAIRS)] for _ in range(3))
    noise = random.normal(size=rows.shape)
    pairs = []
    for way in (one - other + 1e-9 * noise, noise):
        way = way - (way * rows).sum(axis=1, keepdims=True) * rows
        way /= np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-300)
        pairs.append((rows, least * rows + math.sqrt(max(0, 1 - least * least)) * way))
    return pairs


def table_plan(rows: int, agree: np.ndarray, recall: float = RECALL) -> tuple[int, int]:
    """Bits per chunk and number of tables, for the least work that finds the share ``recall`` of pairs.

    ``agree`` has, for each kind of pair at the threshold, the share of equal bits of each
    pair. Long chunks keep unrelated vectors apart but need more tables. With chunks of no
    bits, one table compares all rows.
    """
    best = rows + ENTRY_COST, 0, 1
    for bits in range(1, min(30, max(8, math.ceil(math.log2(max(rows, 2))))) + 1):
        missed = 1 - agree ** bits
        found = lambda tables: (1 - missed ** tables).mean(axis=1).min() >= recall
        each = ENTRY_COST + rows / 2 ** bits
        most = int(best[0] / each)
        if most and found(most):
            tables = bisect.bisect_left(range(1, most + 1), True, key=found) + 1
            best = min(best, (tables * each, bits, tables))
    return best[1:]


def _linked_pairs(unit: np.ndarray, codes: np.ndarray, table: int, side: np.ndarray,
                  least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked rows within one group that no earlier table has found; with two sides, only across them."""
    first, second = np.flatnonzero(side == side[0]), np.flatnonzero(side != side[0])
    if len(second):
        a, b = np.nonzero(unit[first] @ unit[second].T >= least)
        a, b = first[a], second[b]
    else:
        a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
    fresh = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    return a[fresh], b[fresh]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links lead to, for each index below ``size``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


_GROUP = ["label", "table", "code", "low", "high"]


def _compare(batches: Iterator[pa.RecordBatch], size: int, kind: type, least: float) -> Iterator[pa.RecordBatch]:
    """Links within the groups of sorted rows: ``node, links, root`` for each row that has any."""

    def groups() -> Iterator[pa.Table]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([rows[c].to_numpy() for c in _GROUP])
            starts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)) if rows.num_rows else [0]
            yield rows.slice(0, starts[-1]), starts
            held = rows.slice(starts[-1])
        if held is not None:
            yield held, np.array([0, held.num_rows])

    for rows, starts in groups():
        if not rows.num_rows:
            continue
        values = rows["vector"].combine_chunks(), rows["codes"].combine_chunks()
        vectors, codes = (np.frombuffer(b"".join(v.to_pylist()), t).reshape(rows.num_rows, -1) for v, t in zip(values, (kind, np.int32)))
        unit = vectors.astype(float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, copies, side, table = (rows[c].to_numpy() for c in ("id", "copies", "side", "table"))
        found: list[tuple[np.ndarray, ...]] = []
        for at, to in zip(starts[:-1], starts[1:]):
            if to - at > 1:
                a, b = _linked_pairs(unit[at:to], codes[at:to], table[at], side[at:to], least)
                if len(a):
                    links = np.zeros(to - at, np.int64)
                    np.add.at(links, a, copies[at:to][b])
                    np.add.at(links, b, copies[at:to][a])
                    some = np.flatnonzero(links)
                    found.append((ids[at:to][some], links[some], ids[at:to][_roots(to - at, a, b)[some]]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "links", "root"])


def _links(classes: DataFrame, size: int, kind: type, least: float, seed: int) -> DataFrame:
    """``node, links, root`` for the vectors of length ``size`` that link with others."""
    sample = np.array([r[0] for r in classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()], float)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centre = sample.mean(axis=0)
    crowd = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    turns = [learn_rotation(sample - centre, seed + i) for i in range(-(-PAIR_BITS // size))]
    turn = np.concatenate(turns, axis=1)
    signs = lambda x: (x - centre) @ turn >= 0
    bits, tables = table_plan(crowd, np.array([(signs(a) == signs(b)).mean(axis=1) for a, b in pairs_at(sample, least, seed)]))
    turns += [learn_rotation(sample - centre, seed + i) for i in range(len(turns), -(-bits * tables // size))]
    turn = np.concatenate(turns, axis=1)[:, :bits * tables]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(kind)
            unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
            signs = ((unit - centre) @ turn >= 0).reshape(len(x), tables, bits)
            codes = (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary()),
                                              pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))],
                                             ["id", "vector", "codes", "cells"])

    coded = classes.select("id", "vector").mapInArrow(encode, "id bigint, vector binary, codes binary, cells array<int>")
    coded = checkpointed(coded.join(classes.select("id", "label", "copies"), "id"))
    places = coded.select("id", "label", F.posexplode("cells").alias("table", "code"))
    crowded = checkpointed(places.groupBy("label", "table", "code").agg(F.count("*").alias("members")).where("members > 1"))
    blocks = F.ceil(F.col("members") / BLOCK)
    meets = join_by_size(places, crowded, ["label", "table", "code"]).withColumns(
        {"blocks": blocks, "side": F.pmod(F.xxhash64("id"), blocks)})
    meets = meets.select("id", "table", "code", "side", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    meets = (meets.join(coded.drop("cells"), "id").withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
             .select("id", "copies", "vector", "codes", "side", *_GROUP))
    groups = meets.repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    return checkpointed(groups.mapInArrow(lambda batches: _compare(batches, size, kind, least), "node bigint, links bigint, root bigint"))


def similar_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows link if their labels are equal and not null and the cosine of their vectors is at
    least ``least``; at that cosine RECALL of the links are found on average, and more above
    it. ``component_id`` is the smallest id that links lead to; ``kept`` marks the rows that
    have it themselves. Vectors of different lengths don't link. Those that are null or zero,
    or that hold null or non-finite values, link with nothing. ``id_col`` is a long, unique
    and not null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = np.float32 if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else np.float64
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    same = (F.xxhash64("vector").alias("h1"), F.xxhash64(F.reverse("vector")).alias("h2"))
    rows = checkpointed(rows.select("vec_id", "label", *same, F.when(usable & F.col("label").isNotNull(), F.col("vector")).alias("vector")))
    classes = checkpointed(rows.where("vector IS NOT NULL").groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    sizes = [r[0] for r in classes.select(F.size("vector").alias("size")).distinct().orderBy("size").collect()]
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, [_links(classes.where(F.size("vector") == size), size, kind, least, seed) for size in sizes])
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = classes.select("label", "h1", "h2", "copies", F.col("id").alias("node"))
    classes = join_by_size(join_by_size(classes, checkpointed(counts), "node", "left"), found, "node", "left")
    classes = checkpointed(classes.select("label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                                          F.coalesce("component", "node").alias("component")))
    judged = join_by_size(rows.where("vector IS NOT NULL").select("vec_id", "label", "h1", "h2"), classes, ["label", "h1", "h2"])
    alone = rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return judged.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id")).union(alone).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
