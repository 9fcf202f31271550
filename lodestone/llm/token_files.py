"""Token files: the ids of a corpus in document order, in compressed and checksummed blocks.

A file holds blocks behind each other. Each has a header (magic, vocabulary size, number
of ids, number of document parts, sizes and a CRC-32 of what follows), the parts (document
id, length, whether the document goes on in the next block) and the ids as the range
coder wrote them. Blocks share no state, so a damaged one costs no other.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import files, hashing, range_coder, tokens
from lodestone.session import ship_package

BLOCK_IDS = 1 << 18
END_ID = 1
_HEADER = struct.Struct("<4sIIIIII")
_MAGIC = b"TKB1"
_PART = np.dtype([("doc", "<i8"), ("length", "<u4"), ("open", "u1")])


def write_block(stream, parts: list[tuple[int, int, bool]], ids: np.ndarray, vocabulary: int) -> None:
    table = zlib.compress(np.array(parts, _PART).tobytes(), 3)
    coded = range_coder.encode(ids, vocabulary)
    stream.write(_HEADER.pack(_MAGIC, vocabulary, len(ids), len(parts), len(table), len(coded), zlib.crc32(table + coded)))
    stream.write(table + coded)


def read_blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The parts and the ids of each block. A damaged block raises ValueError."""
    while head := stream.read(_HEADER.size):
        if len(head) < _HEADER.size:
            raise ValueError("a token file ends within a block")
        magic, vocabulary, count, parts, table_size, coded_size, check = _HEADER.unpack(head)
        body = stream.read(table_size + coded_size)
        if magic != _MAGIC or len(body) != table_size + coded_size or zlib.crc32(body) != check:
            raise ValueError("a block of a token file is damaged")
        table = np.frombuffer(zlib.decompress(body[:table_size]), _PART, parts)
        yield table, range_coder.decode(body[table_size:], count, vocabulary)


class _Writer:
    """Cuts a sequence of documents into blocks of BLOCK_IDS ids."""

    def __init__(self, stream, vocabulary: int) -> None:
        self._stream, self._vocabulary = stream, vocabulary
        self._parts: list[tuple[int, int, bool]] = []
        self._ids: list[np.ndarray] = []
        self._size = 0

    def add(self, doc: int, ids: np.ndarray) -> None:
        while self._size + len(ids) > BLOCK_IDS:
            fits = BLOCK_IDS - self._size
            self._put(doc, ids[:fits], True)
            self.flush()
            ids = ids[fits:]
        self._put(doc, ids, False)

    def _put(self, doc: int, ids: np.ndarray, more: bool) -> None:
        self._parts.append((doc, len(ids), more))
        self._ids.append(ids)
        self._size += len(ids)

    def flush(self) -> None:
        if self._parts:
            write_block(self._stream, self._parts, np.concatenate(self._ids), self._vocabulary)
            self._parts, self._ids, self._size = [], [], 0


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, doc_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> dict[int, int]:
    """Write the ids of all texts in ascending order of ``doc_col`` (long, not null); return the ids of each file by number.

    Each document ends with ``end_id``; null texts hold only that. Rows with the same
    document id follow in the order of a hash of their texts. File names sort as their
    documents do. ``tokenizer`` is a path that every executor has.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.col(doc_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    keyed = keyed.withColumn("tie", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        number, count = TaskContext.get().partitionId(), 0
        with files.replacing(f"{folder}/part-{number:06d}.ids") as stream:
            writer = _Writer(stream, encoder.vocabulary)
            for batch in batches:
                for first, last in hashing.text_slices(batch.column(1), tokens.SLICE_BYTES):
                    part = batch.slice(first, last - first)
                    ids, bounds = encoder.encode(part.column(1))
                    for i, doc in enumerate(part.column(0).to_pylist()):
                        writer.add(doc, np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)))
                    count += len(ids) + len(part)
            writer.flush()
        yield pa.RecordBatch.from_pydict({"number": [number], "ids": [count]})

    ordered = keyed.repartitionByRange("doc", "tie").sortWithinPartitions("doc", "tie").drop("tie")
    written = ordered.mapInArrow(write, "number bigint, ids bigint").collect()
    return {row["number"]: row["ids"] for row in sorted(written)}


def read_token_files(spark: SparkSession, folder: str, file_ids: dict[int, int]) -> DataFrame:
    """The documents of the files that ``write_token_files`` wrote, with the ids it returned per file.

    Gives ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary:
    little-endian unsigned 32-bit numbers).
    """
    ship_package(spark)
    starts = np.cumsum([0, *file_ids.values()]).tolist()
    rows = [(f"{folder}/part-{number:06d}.ids", start) for number, start in zip(file_ids, starts)]
    table = spark.createDataFrame(rows, "path string, start bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = files.locate(row["path"])
                at, held = row["start"], []
                with system.open_input_stream(path) as stream:
                    for parts, ids in read_blocks(stream):
                        docs, begins, values, place = [], [], [], 0
                        for doc, length, more in parts.tolist():
                            held.append(ids[place:place + length].astype("<u4").tobytes())
                            place += length
                            if not more:
                                docs.append(doc)
                                begins.append(at)
                                values.append(b"".join(held))
                                at += len(values[-1]) // 4
                                held = []
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs, pa.int64()), pa.array(begins, pa.int64()), pa.array(values, pa.binary())],
                            ["doc_id", "start", "ids"])

    return table.repartition(max(1, len(rows))).mapInArrow(read, "doc_id bigint, start bigint, ids binary")
