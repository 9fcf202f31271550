"""Text queries over a table folder holding ``corpus_lines`` and ``passages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions import text as tf
from lodestone.operators import features, text
from lodestone.sources.tables import read_table


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def _passages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passages")


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, word) for every token of every corpus line."""
    return text.explode_words(_corpus(spark, folder).select("line_id", "text"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_corpus(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words(_corpus(spark, folder), k=100)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.approx_distinct_words(_corpus(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """(passage, text) with the cleaned text of every passages row."""
    return text.clean_text(_passages(spark, folder))


def cleaned_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.cleaned_word_count(_passages(spark, folder))


def approx_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return text.approx_term_frequencies(_passages(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_passages(spark, folder))


def hashing_tf(spark: SparkSession, folder: str, num_features: int = 4096) -> DataFrame:
    """Hashed raw term counts of the cleaned, tokenised passages with text."""
    p = _passages(spark, folder).where(F.col("text").isNotNull())
    tokens = p.select("passage", tf.ml_tokens(tf.clean_text("text")).alias("tokens"))
    counted = features.hashing_tf(num_features, "tokens", "tf").transform(tokens)
    return features.sparse_counts(counted, "tf", keep=("passage",))


def index_strings(spark: SparkSession, folder: str) -> DataFrame:
    """(value, frequency, index) of the passage classes."""
    return features.index_strings(_passages(spark, folder), "class")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """(passage, index, indicator) for the passage classes, keeping the last slot."""
    p = _passages(spark, folder).select("passage", "class")
    indexed = features.fit_string_indexer(p, ["class"]).transform(p)
    out = features.one_hot_encode(indexed, ["class_idx"], keep=("passage",))
    return out.select("passage", F.col("class_idx").alias("index"), F.col("class_idx_vec").alias("indicator"))


# Expected-result SQL (DuckDB).
INDEX_STRINGS_SQL = """
SELECT value, frequency, (row_number() OVER (ORDER BY frequency DESC, value) - 1)::DOUBLE AS index
FROM (SELECT class AS value, count(*) AS frequency FROM passages WHERE class IS NOT NULL GROUP BY class)
"""
ONE_HOT_ENCODE_SQL = f"""
WITH i AS ({INDEX_STRINGS_SQL}), k AS (SELECT count(*) AS k FROM i)
SELECT p.passage, i.index, list_transform(range(k.k), lambda x: CASE WHEN x = i.index THEN 1.0 ELSE 0.0 END) AS indicator
FROM passages p JOIN i ON p.class = i.value, k
"""
