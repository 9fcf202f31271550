"""Reports kept over a stream: each is one running aggregation in a changelog store.

The stored totals are finer than the report, which is worked out when it is read. A client
that becomes busy over several batches so appears, and an overtaken endpoint leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestone.operators import purchases, weblog
from lodestone.streaming import jobs

LOG_TOTALS = "report string, item string, count bigint, total decimal(38,0), largest bigint, smallest bigint"
HOURLY_SALES = "hour timestamp, productCategory string, orders bigint, revenue double"
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTING = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(_STATE_SETTING, None)
    spark.conf.set(_STATE_SETTING, _DISK_STATE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_SETTING)
        else:
            spark.conf.set(_STATE_SETTING, before)


def start_access_log_report(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep the totals of the web log report over arriving lines; ``read_access_log_report`` reads it at any time."""
    with state_on_disk(lines.sparkSession):
        return jobs.start_changelog(weblog.log_totals(lines), out_path, checkpoint, available_now, processing_time)


def read_access_log_report(spark: SparkSession, out_path: str, top_k: int = 25, client_threshold: int = 250) -> DataFrame:
    """The web log report over all lines so far, as ``weblog.access_log_report`` gives it."""
    totals = jobs.read_changelog(spark, out_path, ["report", "item"], LOG_TOTALS)
    return weblog.report_of_totals(totals, top_k, client_threshold)


def start_hourly_sales(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep orders and revenue per UTC hour and category, each event counted once.

    The stream remembers every ``event_id`` for good, as a repeated delivery may come at any time.
    """
    with state_on_disk(events.sparkSession):
        sales = purchases.hourly_sales(events)
        return jobs.start_changelog(sales, out_path, checkpoint, available_now, processing_time)


def read_hourly_sales(spark: SparkSession, out_path: str) -> DataFrame:
    return jobs.read_changelog(spark, out_path, ["hour", "productCategory"], HOURLY_SALES)
