"""Documents whose sets of word shingles overlap by a given Jaccard similarity, as classes of linked documents.

The join is size-aware. Two sets that are similar enough share at least one of the rarest
shingles of each (so many that the others alone cannot reach the similarity), and at least
two if one more is looked at. Small sets enumerate the pairs of these few shingles, which
hardly any unrelated document repeats; for large sets pairs would be too many, so they look
up single shingles in inverted lists. The size that parts small from large is the one with
the lowest cost over all documents. Every candidate is then compared exactly.

Equal sets are merged first. Within a list, all documents are first compared with one member.
Most near copies thereby fall into one class, and only those outside the largest class of a
list are compared with its other members, so a group of near copies costs in proportion to
its size, not to the number of its pairs. Parity maps of the sets, short ones first and then
long ones, tell pairs that differ too much apart; they never reject a similar pair. Whole
sets are fetched only for the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm import hashing
from lodestone.llm.common import checkpointed, join_by_size
from lodestone.llm.components import connected_components
from lodestone.session import ship_package

#: Shingles are counted in 2 to this power hash buckets, to tell rare ones from common ones.
BUCKET_BITS = 18
#: Up to this many documents outside a list's largest class are compared with all its members at once, more in turns.
LIST_PIVOTS = 2048
#: 64-bit words of a short and of a long parity map.
PARITY_WORDS = 4
LONG_PARITY_WORDS = 64


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Document id and shingle hashes of each row."""
    texts, docs = batch.column(1), batch.column(0)
    for at, to in hashing.text_slices(texts):
        hashes, bounds = hashing.word_hashes(texts[at:to])
        for i, doc in enumerate(docs[at:to].to_pylist()):
            yield doc, hashing.shingle_hashes(hashes[bounds[i]:bounds[i + 1]], size)


def _longs(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def _parity(hashes: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """A bit map that tells whether an odd number of the hashes falls on each bit.

    Where the maps of two sets differ, so do the sets: by at least as many members.
    """
    bits = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def bucket_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall into each hash bucket, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, hashes in _sets(batch, size):
                np.add.at(total, _bucket(hashes), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = docs.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def _signatures(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: its number of shingles, a digest of its set, its parity map, its rarest shingles and what their lists cost."""
    order = np.empty(len(counts), np.uint64)
    order[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    common = counts > counts.mean()
    shared = docs.sparkSession.sparkContext.broadcast((order, common))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, common = shared.value
        for batch in batches:
            rows = []
            for doc, hashes in _sets(batch, size):
                n = len(hashes)
                with np.errstate(over="ignore"):
                    digest = int(hashing.mix(hashes).sum(dtype=np.uint64)) if n else 0
                rare = n - (percent * n + 99) // 100 + 2
                if 100 * n < percent * (n + 1):  # only an equal set can be similar enough
                    rare = 0
                buckets = _bucket(hashes)
                ranked = order[buckets] << np.uint64(64 - BUCKET_BITS) | hashes >> np.uint64(BUCKET_BITS)
                chosen = np.argpartition(ranked, rare - 1)[:rare] if 0 < rare < n else np.arange(min(rare, n))
                chosen = chosen[np.argsort(ranked[chosen])]
                rows.append((doc, n, digest - (digest >> 63 << 64), _parity(hashes), ranked[chosen], len(chosen) + int(common[buckets[chosen]].sum())))
            if rows:
                doc, n, digest, parity, rare, listed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(n, pa.int64()), pa.array(digest, pa.int64()), _longs(parity),
                     _longs(rare), pa.array(listed, pa.int64())], ["doc_id", "n_shingles", "digest", "parity", "rare", "listed"])

    return checkpointed(docs.mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, digest bigint, parity array<bigint>, rare array<bigint>, listed bigint"))


def small_size(classes: DataFrame, percent: int) -> int:
    """The largest set size whose documents enumerate pairs of shingles, by the least cost in all.

    A pair of shingles is one row. So is an entry of an inverted list, and one more if the
    shingle is common, as the entry then goes on to be compared. Sets that are small but
    could match a large one are listed either way.
    """
    rare = F.size("rare")
    sizes = classes.where(rare > 0).groupBy("n_shingles").agg(
        F.sum(rare * (rare - 1) / 2).alias("pairs"), F.sum("listed").alias("entries")).orderBy("n_shingles").toArrow()
    if not sizes.num_rows:
        return 0
    n = sizes["n_shingles"].to_numpy()
    pairs = np.concatenate(([0], np.cumsum(sizes["pairs"])))
    entries = np.concatenate(([0], np.cumsum(sizes["entries"])))
    bounds = np.concatenate(([0], n))
    listed = entries[-1] - entries[np.searchsorted(n, bounds * percent / 100)]
    listed[-1] = 0  # no large sets are left
    return int(bounds[np.argmin(pairs + listed)])


def _postings(classes: DataFrame, small: int, percent: int) -> DataFrame:
    """``key, doc``: the keys under which each class looks for others."""
    rare, n = F.col("rare"), F.col("n_shingles")
    single = F.slice("rare", 1, F.size("rare") - 1)
    pairs = F.flatten(F.transform(rare, lambda a, i: F.transform(
        F.slice(rare, i + 2, F.size(rare)), lambda b: F.xxhash64(a, b))))
    lists = classes.where((F.size(rare) > 0) & (100 * n > percent * small)).select(F.explode(single).alias("key"), "doc")
    subsets = classes.where((F.size(rare) > 0) & (n <= small)).select(F.explode(pairs).alias("key"), "doc")
    return lists.union(subsets)


def _for_both(pairs: DataFrame, docs: DataFrame, shingle: int, words: int | None = None) -> DataFrame:
    """Add to each pair the sets of both documents (``of_a``, ``of_b``), or with ``words`` their parity maps, and the sets' sizes.

    They are made from the texts of the paired documents alone.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_sets(batch, shingle))
            for at in range(0, len(rows), 1000):
                doc, hashes = zip(*rows[at:at + 1000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array([len(h) for h in hashes], pa.int64()),
                     _longs([_parity(h, words) for h in hashes] if words else hashes)], ["doc_id", "n", "of"])

    ids = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    made = checkpointed(join_by_size(docs, ids, "doc_id", "left_semi").mapInArrow(read, "doc_id bigint, n bigint, of array<bigint>"))
    for end in ("b", "a"):
        pairs = pairs.join(made.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("of").alias(f"of_{end}")), end)
    return pairs


def _linked(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    total = F.col("n_a") + F.col("n_b")
    differ = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    mapped = _for_both(checkpointed(pairs), docs, shingle, LONG_PARITY_WORDS)
    near = checkpointed(mapped.where((100 + percent) * differ <= (100 - percent) * total).select("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return _for_both(near, docs, shingle).where(100 * common >= percent * (total - common)).select("a", "b")


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document; linked documents share a component.

    Two documents are linked if their sets of ``shingle``-word shingles have at least
    ``percent`` % of their union in common. Words are runs of characters other than ASCII
    white space, with A-Z as a-z. A text with fewer words is one shingle. Null and blank
    texts have none and are linked with nothing. ``component_id`` is the smallest document
    id that links lead to. ``doc_col`` is a long, unique and not null; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = _signatures(docs, shingle, percent, bucket_counts(docs, shingle))
    classes = checkpointed(signed.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc"), *[F.min_by(c, "doc_id").alias(c) for c in ("parity", "rare", "listed")]))
    # Nearly all keys occur once. They cross one shuffle, which both sides of the join read, and end there.
    postings = _postings(classes, small_size(classes, percent), percent).repartition("key")
    shared = postings.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    live = checkpointed(postings.join(shared.select("key"), "key"))
    live = checkpointed(live.join(classes.select("doc", F.col("n_shingles").alias("n"), "parity"), "doc"))

    links, joined = [], None
    live = live.withColumns({"class": F.col("doc"), "main": F.lit(None).cast("long"), "others": F.lit(0).cast("long")})
    while not live.isEmpty():
        if links:
            outside = live.where(F.col("class") != F.col("main"))
            salt = F.when(F.col("others") <= LIST_PIVOTS, F.col("doc")).otherwise(F.pmod(F.xxhash64("doc"), F.lit(LIST_PIVOTS)))
        else:
            outside, salt = live, F.lit(0).cast("long")
        pivots = checkpointed(outside.groupBy("key", salt.alias("salt")).agg(F.min(F.struct("doc", "class", "n", "parity")).alias("pivot"))
                              .select("key", "pivot"))
        differ = reduce(Column.__add__, [F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("pivot.parity")[i])) for i in range(PARITY_WORDS)])
        near = ((F.col("class") != F.col("pivot.class"))
                & (100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n"))
                & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("pivot.n"))))
        pairs = live.join(pivots, "key").where(near).select(
            F.least("doc", "pivot.doc").alias("a"), F.greatest("doc", "pivot.doc").alias("b")).distinct()
        links.append(checkpointed(_linked(pairs, docs, shingle, percent)))
        joined = connected_components(reduce(DataFrame.union, links))
        live = live.select("key", "doc", "n", "parity").join(
            pivots.select("key", F.col("pivot.doc").alias("doc")), ["key", "doc"], "left_anti")
        live = (live.join(joined.withColumnRenamed("node", "doc"), "doc", "left")
                .withColumn("class", F.coalesce("component", "doc")).drop("component"))
        sizes = live.groupBy("key", "class").agg(F.count("*").alias("size"))
        open_keys = sizes.groupBy("key").agg(F.max_by("class", "size").alias("main"), (F.sum("size") - F.max("size")).alias("others"))
        live = checkpointed(live.join(open_keys.where("others > 0"), "key"))
    reps = classes.select("digest", "n_shingles", F.col("doc").alias("node"))
    reps = reps.join(joined, "node", "left") if links else reps.withColumn("component", F.col("node"))
    reps = reps.select("digest", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(reps, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
