"""Running totals of a stream, stored as what each batch changed.

A store holds folders of rows under ``data`` and, under ``entries``, one empty file per
complete folder. The file's name says all there is to know::

    <batches so far>.<batch or all>.<data files>.<folder>

A ``batch`` folder has the newest totals of the keys that one batch changed. An ``all``
folder has the totals of every key after so many batches; compaction writes it and then
makes its entry, and this one step swaps it for everything before. A folder without an
entry does not exist for readers, so a stop at any point leaves a whole store. A new store
has an entry for no batches: one without entries is damaged, not empty.

Totals are those since the stream began. A batch that runs twice stores the same rows
twice, and readers take one of the two.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.sources.storage import create_marker, list_names, note_made, remove_made

_BATCH = "_batch"


class _Entry(NamedTuple):
    batches: int
    kind: str
    files: int
    folder: str

    @property
    def name(self) -> str:
        return f"{self.batches:012d}.{self.kind}.{self.files}.{self.folder}"

    @classmethod
    def parse(cls, name: str) -> _Entry:
        batches, kind, files, folder = name.split(".")
        return cls(int(batches), kind, int(files), folder)


def _entries(spark: SparkSession, root: str) -> list[_Entry]:
    found = [_Entry.parse(name) for name in list_names(spark, f"{root}/entries") if name[0] != "."]
    if not found:
        raise FileNotFoundError(f"{root} holds no store of running totals, or has lost its entries")
    return found


def _data_files(spark: SparkSession, root: str, folder: str) -> int:
    return sum(name.startswith("part-") for name in list_names(spark, f"{root}/data/{folder}"))


def _current(spark: SparkSession, root: str) -> list[_Entry]:
    """The newest totals of all keys and one entry for each batch since. Damage raises ValueError."""
    while True:
        found = _entries(spark, root)
        last = max((e for e in found if e.kind == "all"), default=None)
        since = {e.batches: e for e in found if last is None or e.batches > last.batches}
        used = [*([last] if last else []), *since.values()]
        expected = range(last.batches + 1, last.batches + 1 + len(since)) if last else ()
        if sorted(since) == list(expected) and all(_data_files(spark, root, e.folder) == e.files for e in used if e.files):
            return used
        if _entries(spark, root) == found:  # else a compaction has just replaced some of them
            raise ValueError(f"the store {root} has lost batches or data files")


def _add(rows: DataFrame, root: str, batches: int, kind: str) -> _Entry:
    folder = uuid.uuid4().hex
    note_made(f"{root}/data/{folder}")
    rows.withColumn(_BATCH, F.lit(batches)).write.parquet(f"{root}/data/{folder}")
    entry = _Entry(batches, kind, _data_files(rows.sparkSession, root, folder), folder)
    create_marker(rows.sparkSession, f"{root}/entries/{entry.name}")
    return entry


def open_store(spark: SparkSession, root: str) -> None:
    """Begin a store at ``root`` if there is none."""
    if not list_names(spark, f"{root}/entries"):
        create_marker(spark, f"{root}/entries/{_Entry(0, 'all', 0, 'none').name}")


def add_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Store what batch ``batch_id`` (from 0) changed. Raises ValueError if the store lacks the batches before it."""
    if max(_entries(rows.sparkSession, root)).batches < batch_id:
        raise ValueError(f"the store {root} lacks batches that the stream has finished")
    _add(rows, root, batch_id + 1, "batch")


def _totals(spark: SparkSession, root: str, entries: list[_Entry], keys: Sequence[str], schema: str) -> DataFrame:
    folders = [f"{root}/data/{e.folder}" for e in entries if e.files]
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    rows = spark.read.schema(f"{schema}, {_BATCH} int").parquet(*folders)
    values = [c for c in empty.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), _BATCH).alias("newest"))
    return newest.select(*keys, "newest.*").select(empty.columns)


def read_totals(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current totals: one row per key. ``schema`` names all columns with their types."""
    return _totals(spark, root, _current(spark, root), keys, schema)


def compact(spark: SparkSession, root: str, keys: Sequence[str], schema: str, readers_seconds: float = 60) -> list[str]:
    """Replace all stored batches by one table of current totals, while the stream and readers go on.

    Replaced folders are removed after ``readers_seconds``, so that running reads can end.
    Those that an earlier process wrote are left and returned; nothing reads them any more.
    """
    entries = _current(spark, root)
    if all(e.kind == "all" for e in entries):
        return []
    new = _add(_totals(spark, root, entries, keys, schema), root, max(entries).batches, "all")
    time.sleep(readers_seconds)
    left = []
    for old in _entries(spark, root):
        if old.batches < new.batches or (old.batches == new.batches and (old.kind == "batch" or old < new)):
            removed = [remove_made(spark, f"{root}/entries/{old.name}"), not old.files or remove_made(spark, f"{root}/data/{old.folder}")]
            if not all(removed):
                left.append(f"{root}/data/{old.folder}")
    return left
