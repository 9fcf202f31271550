"""File writers. Every writer refuses an existing path unless a save mode says
otherwise, and returns the path it wrote."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's built-in Avro source, named by class so no extra package name is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = ("csv", "json", "parquet", "avro")


def _writer(df: DataFrame, mode: str, files: int | None):
    out = df.repartition(files) if files else df
    return out.write.mode(mode)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    """Headerless CSV; fields with commas or quotes are quoted, nulls are empty fields."""
    _writer(df, mode, files).csv(path, header=False)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    """JSON Lines; null fields are left out of a record."""
    _writer(df, mode, files).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    _writer(df, mode, files).parquet(path)
    return path


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> str:
    _writer(df, mode, files).format(AVRO_FORMAT).save(path)
    return path


def read_avro(spark, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_run_text(pairs: DataFrame, out_root: str, key_col: str = "word", count_col: str = "count",
                   files: int | None = None) -> str:
    """Save ``(key,count)`` lines under a new ``<out_root>/run/<id>/txt/`` and return
    the run folder. Each call takes a new random id, so no earlier run is touched."""
    run = f"{out_root.rstrip('/')}/run/{uuid.uuid4().hex}"
    lines = pairs.select(F.format_string("(%s,%d)", F.col(key_col), F.col(count_col)).alias("value"))
    _writer(lines, "errorifexists", files).text(f"{run}/txt")
    return run


def export_formats(df: DataFrame, out_root: str, formats: Sequence[str] = FORMATS, files: int | None = 1,
                   mode: str = "errorifexists") -> dict[str, str]:
    """Write one computation of ``df`` once per format under ``<out_root>/<format>``.

    The result is shuffled to ``files`` partitions (one file per format by
    default) and persisted, so the upstream work runs once and in parallel;
    the cache is released afterwards.
    """
    writers = {"csv": write_csv, "json": write_json, "parquet": write_parquet, "avro": write_avro}
    unknown = [f for f in formats if f not in writers]
    if unknown:
        raise ValueError(f"unknown formats: {unknown}")
    staged = (df.repartition(files) if files else df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {fmt: writers[fmt](staged, f"{out_root.rstrip('/')}/{fmt}", mode) for fmt in formats}
    finally:
        staged.unpersist()
