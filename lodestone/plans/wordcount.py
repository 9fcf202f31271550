"""Word-count jobs over a corpus folder: ``<root>/<dir>/*.txt`` files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import text
from lodestone.sources import readers, writers

WORD_COUNT_DDL = "word string, count bigint"


def corpus_word_count(spark: SparkSession, corpus_root: str) -> DataFrame:
    """(word, value) counts over the ``*.txt`` files directly in each corpus folder."""
    return text.word_count(readers.read_text_dir(spark, corpus_root), "value")


@dataclass
class ExportResult:
    counts: DataFrame
    paths: dict[str, str]


def word_count_export(spark: SparkSession, corpus_root: str, out_root: str, mode: str = "errorifexists",
                      files: int = 1) -> ExportResult:
    """Count the corpus words once and export them as CSV, JSON, Parquet and Avro,
    ``files`` data files per format; an existing folder is refused unless ``mode`` allows it."""
    paths = writers.export_formats(corpus_word_count(spark, corpus_root), out_root, files=files, mode=mode)
    return ExportResult(spark.read.parquet(paths["parquet"]), paths)


def export_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(format, data_files, rows) of each exported copy, read back by Spark."""
    readers_by_format = {
        "csv": lambda p: spark.read.csv(p, schema=WORD_COUNT_DDL, header=False),
        "json": lambda p: spark.read.json(p, schema=WORD_COUNT_DDL),
        "parquet": lambda p: spark.read.parquet(p),
        "avro": lambda p: writers.read_avro(spark, p),
    }
    out = None
    for fmt, path in paths.items():
        back = readers_by_format[fmt](path)
        part = back.select(F.input_file_name().alias("_file")).agg(
                        F.count_distinct("_file").alias("data_files"),
                        F.count(F.lit(1)).alias("rows")).select(F.lit(fmt).alias("format"), "data_files", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def word_count_run_text(spark: SparkSession, corpus_root: str, out_root: str) -> tuple[DataFrame, str]:
    """Count the corpus words and save ``(word,count)`` lines under a new run folder.

    Returns the counts and the run folder (``<out_root>/run/<id>``)."""
    counts = corpus_word_count(spark, corpus_root)
    return counts, writers.write_run_text(counts, out_root)
