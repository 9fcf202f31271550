"""Functions callable by name from SQL text.

``clean_text`` becomes a SQL function whose body is a Spark SQL expression, so
it runs in codegen like any built-in. ``mail_text`` is the Arrow-batched
pandas UDF that decodes a raw message and strips its markup.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lodestone.functions.mail import mail_text_udf
from lodestone.functions.text import clean_text_sql_body
from lodestone.session import ship_package


def register_text_functions(spark: SparkSession) -> None:
    """Register ``clean_text(string)`` and ``mail_text(binary)`` for the session."""
    ship_package(spark)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION clean_text(text STRING) RETURNS STRING "
              f"RETURN {clean_text_sql_body()}")
    spark.udf.register("mail_text", mail_text_udf)


TEXT_FUNCTIONS_QUERY = """
SELECT 'passage' AS src, passage AS id, clean_text(text) AS text FROM {passages}
UNION ALL
SELECT 'mail', file_name, mail_text(content) FROM {mail_files}
"""
