"""Language-model scores: how much better a target model predicts each document than a background model.

Both are bigram models smoothed with word frequencies, over one shared vocabulary: all
words of the corpus. The background model counts all documents, the target model those
that are trusted. A document's score is the mean over its words of the target model's loss
less the background model's (the cross-entropy difference).

No document is scored by a model that counted it: its own words, and those of documents
with the same text, are taken out of both models first. The background model's counts are
scaled to as many words as the target model has, so that both are smoothed alike.

Every word and word pair has a count of its own, under a 64-bit hash, so the models grow
with the corpus and no task holds one whole. Documents are cut into blocks. Each block
sends its distinct hashes and their counts, in ranges of hashes; a range's counts are added
up over all blocks, and the sums return to the blocks that asked for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm import hashing
from lodestone.llm.common import checkpointed, join_by_size
from lodestone.session import ship_package

#: Bytes of text in a block, and about how many words a range of hashes stands for.
BLOCK_BYTES = 1 << 22
RANGE_WORDS = 1 << 20
#: How often a word must be seen until the pairs it begins weigh as much in a prediction as word frequencies.
PAIR_PRIOR = 5.0
_SCORES = "doc_id bigint, n_words bigint, target_loss double, background_loss double, difference double"


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with their first bytes side by side, then their second ones and so on."""
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    plain = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in compressed blocks, under random ids."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for at, to in hashing.text_slices(batch["text"], BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(batch.slice(at, to - at))
            yield pa.RecordBatch.from_pydict({"block": [uuid.uuid4().bytes], "docs": [sink.getvalue().to_pybytes()]})


class _Grams:
    """The words and word pairs of a block. The last bit of a hash tells pairs from words."""

    def __init__(self, docs: bytes) -> None:
        self.docs = pa.ipc.open_stream(docs).read_all().combine_chunks().to_batches()[0]
        texts, parts = self.docs["text"], []
        for at, to in hashing.text_slices(texts):
            parts.append(hashing.word_hashes(texts[at:to]))
        word = np.concatenate([h for h, _ in parts])
        self.sizes = np.concatenate([np.diff(b) for _, b in parts])
        first = np.zeros(len(word) + 1, bool)
        first[np.cumsum(self.sizes) - self.sizes] = True
        #: Places of the words that follow another one in their text.
        self.later = np.flatnonzero(~first[:-1])
        pair = hashing.mix(word[self.later - 1] * np.uint64(3) + word[self.later])
        every = np.concatenate([word & ~np.uint64(1), pair | np.uint64(1)])
        self.hashes, self.place = np.unique(every, return_inverse=True)

    def own_counts(self) -> np.ndarray:
        """For each word and then each pair, in order: how often its own document has it."""
        document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        keys = np.concatenate([document, document[self.later]]) * len(self.hashes) + self.place
        _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[group]

    def losses(self, counts: np.ndarray, scale: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
        """Negative log-probability of each word, given the counts of each word and pair without their own document.

        ``scale`` and ``words`` have, for each word, what counts are multiplied by and how
        many words that makes. A word that starts a text, or follows an unseen one, has its
        frequency.
        """
        word, pair = counts[:len(scale)] * scale, counts[len(scale):] * scale[self.later]
        chance = (word + 1) / (words + vocabulary)
        chance[self.later] = (pair + PAIR_PRIOR * chance[self.later]) / (word[self.later - 1] + PAIR_PRIOR)
        return -np.log(chance)


def _requests(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct hashes of each block with their counts, a row for each range of hashes that share their first ``bits``."""
    for batch in batches:
        for block, docs in zip(batch["block"], batch["docs"]):
            grams = _Grams(docs.as_py())
            good = np.repeat(grams.docs["good"].to_numpy(zero_copy_only=False), grams.sizes)
            good = np.concatenate([good, good[grams.later]])
            seen = np.bincount(grams.place, minlength=len(grams.hashes)).astype(np.int64)
            trusted = np.bincount(grams.place[good], minlength=len(grams.hashes)).astype(np.int64)
            part = (grams.hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            cuts = list(zip(starts, np.append(starts[1:], len(part))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.as_py()] * len(cuts), pa.binary()), pa.array(part[starts]),
                 *(pa.array([_packed(x[at:to]) for at, to in cuts], pa.binary()) for x in (grams.hashes, seen, trusted))],
                ["block", "part", "hashes", "seen", "good"])


def _answers(rows: pa.Table) -> pa.Table:
    """For each request of one range, the sums over all blocks; the first row also has the range's numbers of words."""
    asked = [_unpacked(x.as_py(), np.uint64) for x in rows["hashes"]]
    hashes, ends = np.concatenate(asked), np.cumsum([len(x) for x in asked])[:-1]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    fresh = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    starts, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
    is_word = hashes[starts] & np.uint64(1) == 0
    columns, known = {"block": rows["block"], "part": rows["part"]}, {"vocabulary": int(is_word.sum())}
    for name in ("seen", "good"):
        sums = np.add.reduceat(np.concatenate([_unpacked(x.as_py(), np.int64) for x in rows[name]])[order], starts)
        known[f"{name}_words"] = int(sums[is_word].sum())
        back = np.empty(len(order), np.int64)
        back[order] = sums[group]
        columns[name] = pa.array([_packed(x) for x in np.split(back, ends)], pa.binary())
    return pa.table(columns | {name: pa.array([n] + [0] * (len(rows) - 1), pa.int64()) for name, n in known.items()})


def score_documents(docs: DataFrame, trusted: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` for every document.

    Losses are means in nats per word. The lower ``difference``, the more a document reads
    like those whose ids ``trusted`` has. Null and blank texts have null losses. With
    nothing trusted, all words are equally likely and differences are zero. Words
    are runs of characters other than ASCII white space, with A-Z as a-z. ``doc_col`` is a
    long. Repeated rows count each for itself; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    good = checkpointed(trusted.select(F.col(doc_col).cast("long").alias("doc_id"), F.lit(True).alias("good")).distinct())
    docs = join_by_size(docs, good, "doc_id", "left").select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("good"))
    docs = docs.withColumn("print", F.md5("text"))
    same = checkpointed(docs.groupBy("print").agg(F.count("*").alias("copies"), F.count_if("good").alias("good_copies")).where("copies > 1"))
    docs = join_by_size(docs, same, "print", "left").select(
        "doc_id", "text", "good", F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("good_copies", F.col("good").cast("long")).alias("good_copies"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word has about eight bytes.
    bits = max(0, (size // 8 // RANGE_WORDS).bit_length())
    blocks = checkpointed(docs.mapInArrow(_blocks, "block binary, docs binary"))
    requests = blocks.mapInArrow(lambda batches: _requests(batches, bits), "block binary, part bigint, hashes binary, seen binary, good binary")
    answers = checkpointed(requests.groupBy("part").applyInArrow(
        _answers, "block binary, part bigint, seen binary, good binary, vocabulary bigint, seen_words bigint, good_words bigint"))
    known = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("vocabulary", "seen_words", "good_words"))).first()
    vocabulary, totals = known["vocabulary"], {"good": known["good_words"], "seen": known["seen_words"]}

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        grams, sums = _Grams(block["docs"][0].as_py()), sums.sort_by("part")
        bounds, own, means = np.concatenate(([0], np.cumsum(grams.sizes))), grams.own_counts(), []
        copies = {"good": grams.docs["good_copies"].to_numpy(), "seen": grams.docs["copies"].to_numpy()}
        # Words of each model without those of the document and its copies; the target model has the fewer.
        left = {name: totals[name] - copies[name] * grams.sizes for name in totals}
        for name in totals:
            counts = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x.as_py(), np.int64) for x in sums[name])])[grams.place]
            times = np.repeat(copies[name], grams.sizes)
            counts = counts - own * np.concatenate([times, times[grams.later]])
            scale, words = np.repeat(left["good"] / np.maximum(left[name], 1), grams.sizes), np.repeat(left["good"], grams.sizes)
            ends = np.concatenate(([0.0], np.cumsum(grams.losses(counts, scale, words, vocabulary))))
            with np.errstate(invalid="ignore"):
                means.append(np.diff(ends[bounds]) / grams.sizes)
        losses = [pa.array(x, pa.float64(), from_pandas=True) for x in (*means, means[0] - means[1])]
        return pa.table([grams.docs["doc_id"], pa.array(grams.sizes, pa.int64()), *losses],
                        ["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    return blocks.groupBy("block").cogroup(answers.select("block", "part", "seen", "good").groupBy("block")).applyInArrow(score, _SCORES)
