"""Export queries: results written once per format under the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import purchases, text, weblog
from lodestone.operators.purchases import PURCHASE_STATS_SQL
from lodestone.operators.text import WORD_COUNT_SQL
from lodestone.session import new_run_dir
from lodestone.sources import writers
from lodestone.sources.readers import read_lines
from lodestone.sources.tables import read_table

PURCHASE_STATS_DDL = ("productCategory string, paymentType string, buyingLocation string, "
                      "numOrders bigint, minOrder double, maxOrder double")


def _purchase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.purchase_stats(purchases.parse_events(read_table(spark, folder, "purchase_events")))


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase report written as headerless CSV and read back under its schema."""
    path = writers.write_csv(_purchase_stats(spark, folder), new_run_dir(spark, "csv"))
    return spark.read.csv(path, schema=PURCHASE_STATS_DDL, header=False)


def write_json(spark: SparkSession, folder: str) -> DataFrame:
    path = writers.write_json(_purchase_stats(spark, folder), new_run_dir(spark, "json"))
    return spark.read.json(path, schema=PURCHASE_STATS_DDL)


def write_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The whole parsed access log written as Parquet and read back."""
    parsed = weblog.parse_access_log(read_table(spark, folder, "access_log"))
    return spark.read.parquet(writers.write_parquet(parsed, new_run_dir(spark, "parquet")))


def _corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the corpus files that a folder read takes: ``*.txt`` directly in ``corpus/<dir>/``."""
    lines = read_table(spark, folder, "corpus_lines")
    direct_txt = lines.where(lines.path.rlike(r"^[^/]+/[^/]+/[^/]+\.txt$"))
    return text.word_count(direct_txt)


def write_avro(spark: SparkSession, folder: str) -> DataFrame:
    path = writers.write_avro(_corpus_counts(spark, folder), new_run_dir(spark, "avro"))
    return writers.read_avro(spark, path)


def write_run_text(spark: SparkSession, folder: str) -> DataFrame:
    """The ``(word,count)`` lines read back from a new run folder."""
    run = writers.write_run_text(_corpus_counts(spark, folder), new_run_dir(spark, "wordcount"))
    return read_lines(spark, f"{run}/txt")


# Expected-result SQL (DuckDB).
DIRECT_TXT_WORD_COUNT_SQL = WORD_COUNT_SQL.replace(
    "FROM corpus_lines", "FROM corpus_lines WHERE regexp_matches(path, '^[^/]+/[^/]+/[^/]+\\.txt$')")
WRITE_RUN_TEXT_SQL = f"SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS value FROM ({DIRECT_TXT_WORD_COUNT_SQL})"
# CSV keeps no leading or trailing spaces of text values.
WRITE_CSV_SQL = (
    "SELECT trim(productCategory), trim(paymentType), trim(buyingLocation), numOrders, minOrder, maxOrder "
    f"FROM ({PURCHASE_STATS_SQL})")
