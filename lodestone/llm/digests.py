"""Digests of lists that may be too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Neighbouring numbers joined to one text before they are hashed.
RUN = 1000


def number_list_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``group, sha256``: the SHA-256 of each group's distinct numbers in decimal, ascending, joined by commas.

    Numbers are joined to texts by runs of RUN possible values. One task reads a group's
    texts in order, a batch at a time, so that memory has a bound however large the group.
    """
    run = F.col(number) - F.pmod(F.col(number), F.lit(RUN))
    texts = rows.groupBy(group, run.alias("run")).agg(F.array_sort(F.collect_set(number)).alias("numbers"))
    texts = texts.select(F.col(group).alias("key"), "run", F.array_join(F.col("numbers").cast("array<string>"), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, kind = None, None, None
        for batch in batches:
            kind = batch.column("key").type
            keys, sums = [], []
            for new_key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if state is None or new_key != key:
                    if state is not None:
                        keys.append(key)
                        sums.append(state.hexdigest())
                    key, state = new_key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(sums, pa.string())], ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([state.hexdigest()])], ["key", "sha256"])

    schema = f"key {texts.schema['key'].dataType.simpleString()}, sha256 string"
    dealt = texts.repartition("key").sortWithinPartitions("key", "run")
    return dealt.mapInArrow(digest, schema).withColumnRenamed("key", group)
