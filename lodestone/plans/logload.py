"""Loading raw log lines into a table divided by day, with rejected lines kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.weblog import LOG_FIELDS
from lodestone.operators.weblog import parse_access_log, with_request_seconds
from lodestone.session import new_run_dir
from lodestone.sources.storage import list_names, note_made, remove_made
from lodestone.sources.tables import read_table

LOADED_SCHEMA = ("line_id bigint, source string, ip_address string, client_identd string, user_id string, date_time string,"
                 " method string, endpoint string, protocol string, response_code int, content_size bigint, event_time timestamp, day date")
REJECTED_SCHEMA = "line_id bigint, source string, line string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if list_names(spark, path) else spark.createDataFrame([], schema)


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded lines: typed fields, event time and the UTC day that divides the table."""
    return _stored(spark, f"{folder}/loaded", LOADED_SCHEMA)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that don't parse or have no real time, as they came."""
    return _stored(spark, f"{folder}/rejected", REJECTED_SCHEMA)


def load_log_lines(lines: DataFrame, folder: str) -> None:
    """Add ``lines`` (line_id, source, line) to the tables under ``folder``, except those that are there already.

    Lines are parsed once, into a table of their own; ids are then compared only with the
    days that the new lines touch. A load that stopped halfway is completed by repeating it.
    One load at a time may write to a folder.
    """
    spark, staged = lines.sparkSession, new_run_dir(lines.sparkSession, "parsed-log")
    note_made(staged)
    parsed = with_request_seconds(parse_access_log(lines, keep=("line_id", "source", "line"), unparsed=True))
    parsed.withColumns({"event_time": F.timestamp_seconds("seconds"), "day": F.date_from_unix_date(F.floor(F.col("seconds") / 86400).cast("int")),
                        "line": F.when(F.col("seconds").isNull(), F.col("line"))}).write.parquet(staged)
    new = spark.read.parquet(staged)
    first, last = new.agg(F.min("day"), F.max("day")).first()
    known = loaded_lines(spark, folder).where(F.col("day").between(F.lit(first), F.lit(last))).select("line_id")
    good = new.where("day IS NOT NULL").select("line_id", "source", *LOG_FIELDS, "event_time", "day").join(known, "line_id", "left_anti")
    # Few files a day, and several for a day with many lines.
    good.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{folder}/loaded")
    known = rejected_lines(spark, folder).select("line_id")
    bad = new.where("day IS NULL").select("line_id", "source", "line").join(known, "line_id", "left_anti")
    bad.write.mode("append").parquet(f"{folder}/rejected")
    remove_made(spark, staged)


def lines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines per source and UTC day; the day is null for rejected lines."""
    stored = loaded_lines(spark, folder).select("source", "day").union(
        rejected_lines(spark, folder).select("source", F.lit(None).cast("date")))
    return stored.groupBy("source", "day").agg(F.count(F.lit(1)).alias("lines"))


def access_log_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole access log into a new table and report what each source delivered per day."""
    out = new_run_dir(spark, "access-log-table")
    load_log_lines(read_table(spark, folder, "access_log"), out)
    return lines_per_day(spark, out)
