from pyspark.sql import functions as F

from lodestone.functions.mail import mail_text_udf
from lodestone.functions.text import clean_text
from lodestone.operators import features, sqlfuncs

from tests.support import rows_of


def test_sql_functions_give_the_values_of_the_column_functions(spark, data_root):
    """Row by row over the odd tables and made-up texts."""
    sqlfuncs.register_text_functions(spark)
    texts = spark.read.parquet(f"{data_root}/odd/passages.parquet").select("text").union(
        spark.createDataFrame([(None,), ("",), ("It's a\tDOG\x0b or x2, É!",)], "text string"))
    assert texts.where(~F.expr("clean_text(text)").eqNullSafe(clean_text("text"))).isEmpty()
    mails = spark.read.parquet(f"{data_root}/odd/mail_files.parquet")
    assert rows_of(mails.select("file_name", F.expr("mail_text(content)"))) == rows_of(mails.select("file_name", mail_text_udf(F.col("content"))))


def test_indexes_over_many_ranges_match_the_fitted_indexer(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(3000).select(F.concat(F.lit("v"), F.floor(F.sqrt("id")) * 7 % 50).alias("c"))
        got = {r["value"]: r["index"] for r in features.index_strings(df, "c").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {v: float(i) for i, v in enumerate(features.fit_string_indexer(df, ["c"]).labelsArray[0])}
