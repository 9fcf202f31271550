"""Structured Streaming versions of the running reports.

Sources are folders of Parquet files (``readStream``) under a declared
schema. Progress and aggregation state live in a checkpoint folder, so a
stopped job resumes where it stopped, neither losing nor double-counting rows.

Keyed running totals go to a changelog store: each micro-batch adds only the keys it
changed, and ``changelog.compact`` keeps reading cheap while the stream goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lodestone.functions import text as tf
from lodestone.functions.mail import mail_text_udf
from lodestone.operators import purchases
from lodestone.operators.weblog import parse_access_log, rank_endpoints
from lodestone.session import ship_package
from lodestone.streaming import changelog

ACCESS_LOG_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("source", T.StringType()),
                                  T.StructField("line", T.StringType())])
CORPUS_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("path", T.StringType()),
                              T.StructField("line_no", T.IntegerType()), T.StructField("text", T.StringType())])
PURCHASE_EVENT_SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("body", T.StringType())])
MAIL_FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("content", T.BinaryType())])


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving under ``source`` (a folder or glob).

    Give one limit for a batch, or none. Each batch opens and commits the state of every
    partition, so one of ``bytes_per_trigger`` suits many small files best.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def start_changelog(agg: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Write an update-mode aggregation to the changelog store ``out_path``."""
    root = out_path.rstrip("/")
    changelog.open_store(agg.sparkSession, root)
    return _start(agg.writeStream.outputMode("update").foreachBatch(lambda rows, batch: changelog.add_batch(rows, root, batch)),
                  checkpoint, available_now, processing_time)


def read_changelog(spark: SparkSession, out_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current totals of a changelog store, one row per key."""
    return changelog.read_totals(spark, out_path.rstrip("/"), keys, schema)


def status_counts(lines: DataFrame) -> DataFrame:
    """Running request counts per status code over parsed lines."""
    parsed = parse_access_log(lines, keep=()).select("response_code")
    return parsed.groupBy("response_code").agg(F.count(F.lit(1)).alias("count"))


def endpoint_counts(lines: DataFrame) -> DataFrame:
    parsed = parse_access_log(lines, keep=()).select("endpoint")
    return parsed.groupBy("endpoint").agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(tf.whitespace_tokens("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def purchase_counts(events: DataFrame) -> DataFrame:
    """Running purchase report; every event counts whenever it arrives (no watermark)."""
    return purchases.purchase_stats(purchases.parse_events(events))


def read_top_endpoints(spark: SparkSession, out_path: str, k: int = 25) -> DataFrame:
    """The ``k`` most requested endpoints of a store of ``endpoint_counts``, with rank 1..k."""
    counts = read_changelog(spark, out_path, ["endpoint"], "endpoint string, count bigint")
    return rank_endpoints(counts, k)


def start_spam_scoring(spark: SparkSession, mails: DataFrame, model_path: str, out_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Score arriving mail files with a saved spam pipeline, appending (file_name, prediction).

    The model is loaded once before the stream starts; the Parquet file sink
    commits each batch exactly once through its metadata log.
    """
    ship_package(spark)
    model = PipelineModel.load(model_path)
    texts = mails.select("file_name", mail_text_udf(F.col("content")).alias("text")).where(F.col("text") != "")
    scored = model.transform(texts).select("file_name", "prediction")
    return _start(scored.writeStream.outputMode("append").format("parquet").option("path", out_path),
                  checkpoint, available_now, processing_time)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
