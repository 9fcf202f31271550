"""Web-log queries over a table folder holding ``access_log`` (line_id, source, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import weblog as ops
from lodestone.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_access_log(_logs(spark, folder))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed line of the log as nine typed fields with its line id."""
    return _parsed(spark, folder)


def drop_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    """The log rows (line_id, line) whose line parses."""
    return ops.drop_unparsed(_logs(spark, folder).select("line_id", "line"))


def format_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows rendered back to Common Log Format lines."""
    return ops.format_access_log(_parsed(spark, folder))


def content_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.content_size_stats(_parsed(spark, folder))


def content_size_int_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.content_size_int_stats(_parsed(spark, folder))


def response_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.response_code_counts(_parsed(spark, folder))


def method_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.method_counts(_parsed(spark, folder))


def frequent_clients(spark: SparkSession, folder: str) -> DataFrame:
    return ops.frequent_clients(_parsed(spark, folder), n=250)


def top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_endpoints(_parsed(spark, folder), k=25)


def access_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Methods, top 25 endpoints, clients over 250 requests and size figures."""
    return ops.access_log_report(_logs(spark, folder))


def access_log_rdd_report(spark: SparkSession, folder: str) -> DataFrame:
    """Integer size summary, status counts, first 100 busy clients, top 10 endpoints."""
    return ops.access_log_rdd_report(_logs(spark, folder))


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_clients(_parsed(spark, folder))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_size_quantiles(_parsed(spark, folder))


def approx_top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_top_endpoints(_parsed(spark, folder))


def hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests per UTC hour of their logged time."""
    return ops.hourly_requests(_parsed(spark, folder).select("date_time"))


def sessionized_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per client address, cut by gaps of over 30 minutes."""
    return ops.sessions(_parsed(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Missing pages with the addresses that linked to them."""
    return ops.broken_links(_logs(spark, folder))
