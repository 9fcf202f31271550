"""Purchase queries over a table folder holding ``purchase_events`` (event_id, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import purchases, tables
from lodestone.sources.readers import read_json
from lodestone.sources.tables import read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.parse_events(read_table(spark, folder, "purchase_events"))


def purchase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.purchase_stats(_parsed(spark, folder))


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase report as SQL text over a view named ``buyings``."""
    return purchases.purchase_stats_sql(spark, _parsed(spark, folder), "buyings")


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of the events, in no defined order."""
    return tables.preview(read_table(spark, folder, "purchase_events"), n)


def purchase_stats_job(spark: SparkSession, json_path: str, view: str = "buyings") -> DataFrame:
    """Read JSON Lines purchase events with inferred types, register them as a view
    and compute the purchase report in SQL."""
    return purchases.purchase_stats_sql(spark, read_json(spark, json_path), view)


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(column, type) rows describing a frame's schema."""
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                 "column string, type string")


def json_smoke_read(spark: SparkSession, json_path: str, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """Up to ``n`` rows of a JSON Lines file read with inferred types, and its schema."""
    df = read_json(spark, json_path)
    return tables.preview(df, n), schema_table(spark, df)
