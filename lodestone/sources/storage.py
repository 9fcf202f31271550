"""Markers, listings and removal of stored folders, in any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession

_made: set[str] = set()


def _open(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, sorted; none if there is no such folder. Other faults are raised."""
    system, place = _open(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Make an empty file, which appears in a single step."""
    system, place = _open(spark, path)
    if not system.createNewFile(place):
        raise FileExistsError(path)
    note_made(path)


def note_made(path: str) -> None:
    """Remember that this process made ``path``."""
    _made.add(path)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this process made it, and tell whether it did."""
    if path not in _made:
        return False
    system, place = _open(spark, path)
    system.delete(place, True)
    _made.discard(path)
    return True
