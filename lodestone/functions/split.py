"""Seeded, partitioning-independent train/test assignment by key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1234
BUCKETS = 10000


def split_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Bucket 0..9999 of a key: the first 8 hex digits of md5('<seed>:<key>') mod 10,000.

    Rows sharing a key always share a bucket, whatever the partitioning or the
    engine, unlike ``randomSplit``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def is_train(key: Column, share: float, seed: int = DEFAULT_SEED) -> Column:
    """True when the key's bucket is below ``share`` of the bucket range."""
    return split_bucket(key, seed) < int(round(share * BUCKETS))


def bucket_sql(key_sql: str, seed: int = DEFAULT_SEED) -> str:
    """The same bucket in DuckDB SQL."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT % {BUCKETS})"
