"""Purchase statistics over JSON purchase events, in the DataFrame API and in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.sources.readers import parse_json_column

REPORT_KEYS = ("productCategory", "paymentType", "buyingLocation")

# The report as SQL text over a view of parsed events.
PURCHASE_STATS_QUERY = """
SELECT productCategory, paymentType, buyingLocation, COUNT(*) AS numOrders,
       MIN(orderTotal) AS minOrder, MAX(orderTotal) AS maxOrder
FROM {view}
GROUP BY productCategory, paymentType, buyingLocation
"""


def parse_events(events: DataFrame, body_col: str = "body") -> DataFrame:
    """Event bodies parsed under the declared purchase schema (one JSON pass)."""
    return parse_json_column(events, body_col)


def purchase_stats(parsed: DataFrame) -> DataFrame:
    """Order count and min/max total per (category, payment type, location) as written;
    nulls form their own group and invalid events count with all keys null."""
    return (parsed.groupBy(*REPORT_KEYS)
            .agg(F.count(F.lit(1)).alias("numOrders"), F.min("orderTotal").alias("minOrder"),
                 F.max("orderTotal").alias("maxOrder")))


def event_hour(ts: Column) -> Column:
    """The start of the UTC hour of an ISO time; a time without an offset is UTC, and other texts give null."""
    zoned = F.when(ts.rlike(r"(Z|[+-]\d{2}:?\d{2})\z"), ts).otherwise(F.concat(ts, F.lit("Z")))
    instant = F.when(ts.rlike(r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), zoned.try_cast("timestamp"))
    return F.timestamp_seconds(F.floor(instant.cast("bigint") / 3600) * 3600)


def hourly_sales(events: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Orders and revenue per UTC hour and category of raw events; unreadable bodies and times have a null hour.

    Events with the same ``id_col`` count once. Bodies are parsed first, so that only what is summed is shuffled.
    """
    parsed = parse_json_column(events, keep=[id_col]).select(
        id_col, event_hour(F.col("ts")).alias("hour"), "productCategory", "orderTotal")
    return (parsed.dropDuplicates([id_col]).groupBy("hour", "productCategory")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("orderTotal").alias("revenue")))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so SQL text can use it."""
    df.createOrReplaceTempView(name)
    return df


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each frame under its name and answer ``sql`` over them."""
    for name, df in views.items():
        register_view(df, name)
    return spark.sql(sql)


def purchase_stats_sql(spark: SparkSession, parsed: DataFrame, view: str = "buyings") -> DataFrame:
    """The purchase report computed by SQL over a view named ``view``."""
    return sql_over_views(spark, {view: parsed}, PURCHASE_STATS_QUERY.format(view=view))


# Expected-result SQL (DuckDB): invalid JSON bodies count as rows of nulls.
PURCHASE_STATS_SQL = """
WITH j AS (SELECT CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS b
           FROM purchase_events)
SELECT b->>'productCategory' AS productCategory, b->>'paymentType' AS paymentType,
       b->>'buyingLocation' AS buyingLocation, count(*) AS numOrders,
       min(CAST(b->>'orderTotal' AS DOUBLE)) AS minOrder, max(CAST(b->>'orderTotal' AS DOUBLE)) AS maxOrder
FROM j GROUP BY ALL
"""
