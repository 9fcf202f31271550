"""Comparison helpers: Spark rows against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("access_log", "corpus_lines", "purchase_events", "passages", "mail_files", "mail_index",
          "lens_cases", "cover_samples", "rating_lines", "movie_lines")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _spark_value(value):
    if hasattr(value, "asDict"):
        return tuple(_spark_value(v) for v in value)
    if isinstance(value, list):
        return [_spark_value(v) for v in value]
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(_spark_value(v)) for v in row) for row in df.collect())


def duck_rows(sql: str, folder: str, views: dict | None = None) -> Counter:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, sql: str, folder: str) -> None:
    got, want = rows_of(df), duck_rows(sql, folder)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(want.values())} expected, {sum(got.values())} got;"
                             f" missing {missing}; unexpected {extra}")
