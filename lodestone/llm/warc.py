"""Web archives (WARC 1.1): writing with revisit records for repeated payloads, and splittable reading.

Each record is a gzip member of its own. A reading task gets a byte range of a file,
looks in it for the first bytes of gzip members, accepts the first from which one WARC
record follows another without a break, and reads every record that starts inside its
range, to its end. So one large archive is read by as many tasks as it has ranges.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import files
from lodestone.llm.common import checkpointed, join_by_size
from lodestone.session import ship_package

#: Payloads from this size on are stored once; later copies refer to the first.
REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
_MAGIC = b"\x1f\x8b\x08"
_HEAD = b"WARC/"
#: Bytes searched at a time, bytes decompressed at a time, and the most that deflate stores in a row without a break.
_CHUNK, _STEP, _STORED = 1 << 18, 1 << 14, (1 << 16) - 1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
                 "payload_bytes bigint, payload_digest string")


def with_revisits(captures: DataFrame, order: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` (SHA-1, hex), ``payload_bytes`` and ``refers_to``.

    Of captures with equal payloads of at least ``least`` bytes the one with the
    largest ``order`` (unique, not null) is kept as the response, and ``refers_to``
    names it in the others. ``captures`` has a binary column ``payload``; null counts
    as empty. Rows that repeat the response, ``order`` included, are responses too.
    Columns that have the three names already are replaced. Only digests are shuffled,
    combined by task first.
    """
    captures = captures.drop("refers_to")
    payload = F.coalesce("payload", F.lit(b""))
    known = captures.withColumns({"payload_digest": F.sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    brief = known.where(F.col("payload_bytes") >= least).select("payload_digest", order)
    kept = (brief.groupBy("payload_digest").agg(F.max(order).alias("refers_to"), F.count("*").alias("copies"))
            .where("copies > 1").drop("copies"))
    kept = checkpointed(kept)
    joined = join_by_size(known, kept, "payload_digest", "left")
    large = (F.col("payload_bytes") >= least) & (F.col("refers_to") != F.col(order))
    return joined.withColumn("refers_to", F.when(large, F.col("refers_to")))


def _line(value: str) -> str:
    """A header value on one line; URLs may hold white space that would end the header."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in value)


def _record(record_id: str, uri: str | None, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response"),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if uri is not None:
        head.append(("WARC-Target-URI", _line(uri)))
    if refers_to:
        head += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _PROFILE)]
    head.append(("Content-Length", str(len(body))))
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head) + "\r\n"
    return text.encode() + body + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, level: int = 3) -> int:
    """Write one archive per partition into ``folder`` (a URI that all executors reach); return the record count.

    ``records`` has ``record_id`` (a URI), ``target_uri``, ``payload`` (binary),
    ``payload_bytes``, ``payload_digest`` and ``refers_to`` (a record id or null).
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        with files.replacing(f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz") as out:
            for batch in batches:
                for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
                    member = zlib.compressobj(level, zlib.DEFLATED, 31)
                    rid, uri, payload, size, digest, refers_to = (v.as_py() for v in row)
                    out.write(member.compress(_record(rid, uri, payload or b"", size, digest, refers_to)) + member.flush())
                    count += 1
        yield pa.RecordBatch.from_pydict({"records": [count]})

    columns = ["record_id", "target_uri", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return records.select(columns).mapInArrow(write, "records bigint").agg(F.sum("records")).first()[0] or 0


def _member(stream, at: int) -> tuple[bytes, int]:
    """The WARC record whose gzip member begins at ``at``, and where the member ends."""
    begin, member, parts = at, zlib.decompressobj(31), []
    stream.seek(at)
    try:
        while not member.eof:
            data = stream.read(_STEP)
            if not data:
                raise ValueError(f"the archive ends within the record at byte {begin}")
            parts.append(member.decompress(data))
            at += len(data)
            if len(parts) == 1 and not _HEAD.startswith(parts[0][:len(_HEAD)]):
                raise ValueError(f"no WARC record at byte {begin}")
    except zlib.error as error:
        raise ValueError(f"damaged record at byte {begin}") from error
    record = b"".join(parts)
    if not record.startswith(_HEAD):
        raise ValueError(f"no WARC record at byte {begin}")
    return record, at - len(member.unused_data)


def _follow(stream, at: int, size: int) -> None:
    """Read records from ``at`` on, until they are more than a record's content could hold by chance or the file ends.

    Compressed content can show the bytes of another archive as they are, but never more
    than _STORED of them in a row, and never at the end of the file.
    """
    begin = at
    while at < size and at - begin <= _STORED:
        _, at = _member(stream, at)


def _begins(stream, at: int, size: int) -> bool:
    try:
        _follow(stream, at, size)
    except ValueError:
        return False
    return True


def _candidates(stream, start: int, end: int) -> Iterator[int]:
    """Where, from ``start`` on and before ``end``, the first bytes of a gzip member stand."""
    for base in range(start, end, _CHUNK):
        stream.seek(base)
        data = stream.read(min(_CHUNK, end - base) + len(_MAGIC) - 1)
        at = data.find(_MAGIC)
        while at >= 0:
            yield base + at
            at = data.find(_MAGIC, at + 1)


def _members(stream, start: int, end: int, size: int) -> Iterator[bytes]:
    """The WARC records whose gzip members begin from ``start`` on and before ``end``.

    A range that begins within the file can't tell a damaged first record from content, so
    the reader of the range before follows the records far enough to meet the damage.
    """
    end = min(end, size)
    at = start if not start else next((c for c in _candidates(stream, start, end) if _begins(stream, c, size)), end)
    if at >= end:
        return
    while at < end:
        record, at = _member(stream, at)
        yield record
    _follow(stream, at, size)


def _parse(record: bytes) -> tuple:
    """A row of RECORD_SCHEMA."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {name: value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        lengths = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size, payload = int(lengths[0]) if lengths else None, None
        label = fields.get("WARC-Payload-Digest", "")
        digest = base64.b32decode(label[5:]).hex() if label.startswith("sha1:") else None
    refers_to = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"][1:-1], kind, fields.get("WARC-Target-URI"), refers_to and refers_to[1:-1],
            payload, size, digest)


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all ``*.warc.gz`` files of a folder, as RECORD_SCHEMA.

    ``payload_digest`` and ``payload_bytes`` are computed from a response's payload and
    taken from the headers of a revisit. A damaged record, or an archive that ends within
    one, fails the job with the file and the place. An empty file or folder gives no rows.
    """
    ship_package(spark)
    # Only names and lengths: Spark reads no content for a column that nobody asks for.
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length"))
    ranges = found.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)),
                                                                 F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = checkpointed(ranges)
    count = max(1, min(ranges.count(), 100_000))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest"]
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for row in batch.to_pylist():
                system, path = files.locate(row["path"])
                rows, size = [], 0
                with system.open_input_file(path) as source:
                    stream = io.BufferedReader(source, _CHUNK)
                    for record in _members(stream, row["start"], row["start"] + split_bytes, row["length"]):
                        rows.append(_parse(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return ranges.repartition(count).mapInArrow(read, RECORD_SCHEMA)
