"""Packing documents into training sequences of a fixed length with next to no padding.

Documents longer than a sequence are cut at its length. What remains of each goes to a
pool, from which sequences are filled one by one: dynamic programming over a bit set of
reachable sums finds the lengths that together come closest to the space left (the
minimum bin slack rule), and walks back to say how many pieces of each length to take.
Where even the best choice leaves a gap, one more piece is cut to close it. Each task
packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lodestone.llm import hashing, tokens
from lodestone.session import ship_package

SEQUENCE_IDS = 2048
END_ID = 1
#: Pieces that a task keeps for choosing from.
POOL = 4096
PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
                "offset bigint")


def closest_fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near to ``space`` as it can be, never above.

    ``counts`` has the pieces there are by length. Lengths are tried from the longest,
    and the search ends as soon as the space can be filled exactly.
    """
    mask, reach, steps = (1 << space + 1) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > space:
            continue
        left, bundle = min(counts[length], space // length), 1
        while left:  # bundles of 1, 2, 4, ... pieces make every number up to the count
            bundle = min(bundle, left)
            steps.append((length, bundle, reach))
            reach |= reach << length * bundle & mask
            left -= bundle
            bundle *= 2
        if reach >> space & 1:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, bundle, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += bundle
            total -= length * bundle
    return dict(taken)


class _Packer:
    """Gives each piece of a stream of documents its sequence and its place there."""

    def __init__(self, size: int, first_sequence: int) -> None:
        self._size, self._next = size, first_sequence
        self._pool: dict[int, deque] = defaultdict(deque)
        self._pieces = 0
        self.rows: list[tuple] = []

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self._size
        for start in range(0, whole, self._size):
            self._place([(doc, start, ids[start:start + self._size], len(ids))])
        if whole < len(ids):
            self._keep((doc, whole, ids[whole:], len(ids)))
            if self._pieces > POOL:
                self._fill()

    def _keep(self, piece: tuple) -> None:
        self._pool[len(piece[2])].append(piece)
        self._pieces += 1

    def _take(self, length: int) -> tuple:
        group = self._pool[length]
        piece = group.popleft()
        if not group:
            del self._pool[length]
        self._pieces -= 1
        return piece

    def _fill(self) -> int:
        """Fill one sequence, beginning with the longest piece; return the space left, which only an empty pool leaves."""
        pieces = [self._take(max(self._pool))]
        space = self._size - len(pieces[0][2])
        for length, count in closest_fill({k: len(v) for k, v in self._pool.items()}, space).items():
            pieces += [self._take(length) for _ in range(count)]
            space -= length * count
        if space and self._pool:  # every piece left is longer than the gap
            doc, start, ids, total = self._take(max(self._pool))
            pieces.append((doc, start, ids[:space], total))
            self._keep((doc, start + space, ids[space:], total))
            space = 0
        self._place(pieces)
        return space

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self._next, offset))
            offset += len(ids)
        self._next += 1

    def close(self) -> None:
        """Empty the pool. The last sequence may stay short: its ids are cut into sequences of powers of two instead."""
        while self._pieces:
            at = len(self.rows)
            if self._fill():
                self._next -= 1
                short, self.rows[at:] = self.rows[at:], []
                self._powers([(d, s, np.frombuffer(ids, np.uint32), total) for d, s, _, ids, total, _, _ in short])

    def _powers(self, pieces: list[tuple]) -> None:
        left = sum(len(ids) for _, _, ids, _ in pieces)
        queue = deque(pieces)
        while left:
            room, chosen = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc, start, ids, total = queue.popleft()
                chosen.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    queue.appendleft((doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self._place(chosen)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_IDS, doc_col: str = "doc_id",
                   text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Pack the ids of all texts, each with ``end_id`` behind it, into sequences of ``size`` ids.

    Gives PIECE_SCHEMA: one row per piece with its ids (little-endian unsigned 32-bit
    numbers), where it begins in its document, the document's ids in all, and its sequence
    and offset there. A null or empty text is the end id alone. The last ids of a task,
    which fill no whole sequence, form sequences whose lengths are powers of two, so no
    sequence needs padding. Repeated rows are packed each for itself; other columns are
    dropped; an empty table gives no rows. ``tokenizer`` is a path that every executor has.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        packer = _Packer(size, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at, to in hashing.text_slices(batch.column(1), tokens.SLICE_BYTES):
                part = batch.slice(at, to - at)
                ids, bounds = encoder.encode(part.column(1))
                for i, doc in enumerate(part.column(0).to_pylist()):
                    packer.add(doc, np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)))
                yield from _rows(packer)
        packer.close()
        yield from _rows(packer)

    return docs.select(docs[doc_col].cast("long"), docs[text_col]).mapInArrow(pack, PIECE_SCHEMA)


def _rows(packer: _Packer) -> Iterator[pa.RecordBatch]:
    if packer.rows:
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packer.rows), types)], names)
        packer.rows = []
