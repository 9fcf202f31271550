"""SQL-surface queries: registered text functions used from SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import sqlfuncs
from lodestone.operators.purchases import register_view
from lodestone.sources.tables import read_table


def register_text_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Passages cleaned and mail texts extracted by SQL functions registered by name."""
    sqlfuncs.register_text_functions(spark)
    register_view(read_table(spark, folder, "passages"), "passages_view")
    register_view(read_table(spark, folder, "mail_files"), "mail_files_view")
    return spark.sql(sqlfuncs.TEXT_FUNCTIONS_QUERY.format(passages="passages_view", mail_files="mail_files_view"))
