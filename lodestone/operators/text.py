"""Word counting and text cleaning over DataFrames of lines or passages.

Counting is ``explode`` then ``groupBy().count()``: the partial aggregate
combines hot words (the empty token, stop words) inside each task before the
shuffle, so a word holding a third of all tokens costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions import text as tf
from lodestone.operators.weblog import heavy_hitters


def explode_words(lines: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per whitespace-separated token: kept columns, ``pos`` and ``word``."""
    kept = [c for c in keep if c in lines.columns]
    return (lines.select(*kept, F.posexplode(tf.whitespace_tokens(text_col)).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Case-sensitive token frequencies (word, count); the empty token is a word too."""
    words = lines.select(F.explode(tf.whitespace_tokens(text_col)).alias("word"))
    return words.groupBy("word").count()


def top_words(lines: DataFrame, k: int = 100, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ties by word ascending, with rank 1..k."""
    top = word_count(lines, text_col).orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select("word", "count", rank.cast("int").alias("rank"))


def approx_distinct_words(lines: DataFrame, text_col: str = "text", lg_nom_entries: int = 16) -> DataFrame:
    """Estimated number of distinct words, empty token included.

    A theta sketch (exact below ``2**lg_nom_entries`` words, about 0.4%
    standard error above at the default) merges map-side, so the shuffle
    carries one small sketch per task. The sketch ignores empty strings, so
    every word gets a one-character prefix first and the empty token counts too.
    """
    words = lines.select(F.explode(tf.whitespace_tokens(text_col)).alias("word"))
    words = words.select(F.concat(F.lit("w"), F.col("word")).alias("word"))
    return words.agg(F.theta_sketch_estimate(F.theta_sketch_agg("word", lg_nom_entries)).alias("words"))


def clean_text(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("passage",)) -> DataFrame:
    """Kept columns and the cleaned text (null stays null)."""
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, tf.clean_text(text_col).alias(text_col))


def cleaned_terms(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per term of the cleaned text; null and empty texts add nothing."""
    cleaned = tf.clean_text(text_col)
    return (df.select(F.explode(F.split(cleaned, " ", -1)).alias("term"))
            .where(F.col("term") != ""))


def cleaned_word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Frequency of every cleaned term: the vocabulary a text classifier sees."""
    return cleaned_terms(df, text_col).groupBy("term").count()


def approx_term_frequencies(df: DataFrame, text_col: str = "text", share: float = 0.001) -> DataFrame:
    """Cleaned terms taking at least ``share`` of all terms, with approximate counts."""
    return heavy_hitters(cleaned_terms(df, text_col), "term", share, share * 0.9, share * 0.1, "term")


def tokenize(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("passage",),
             out_col: str = "tokens") -> DataFrame:
    """Lower-cased tokens cut at each white-space character (MLlib ``Tokenizer`` rules)."""
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, tf.ml_tokens(text_col).alias(out_col))


# Expected-result SQL (DuckDB). Tokens follow Java's split: trailing white space
# removed first, an empty line one empty token, an all-blank line none.
_WS = r"[ \t\n\x0B\f\r]"


def _tokens_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '{_WS}+$', '')"
    return (f"CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '{_WS}+') END")


EXPLODE_WORDS_SQL = f"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
  SELECT line_id, generate_subscripts(t, 1) AS pos, unnest(t) AS word
  FROM (SELECT line_id, {_tokens_sql('text')} AS t FROM corpus_lines))
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_tokens_sql('text')}) AS word FROM corpus_lines)
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

_STOP_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in tf.ENGLISH_STOP_WORDS)


def _clean_sql(col: str) -> str:
    return (f"array_to_string(list_filter(regexp_split_to_array(regexp_replace(lower({col}), "
            f"'[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'), '{_WS}+'), "
            f"lambda w: length(w) > 1 AND w NOT IN ({_STOP_SQL})), ' ')")


CLEAN_TEXT_SQL = f"SELECT passage, {_clean_sql('text')} AS text FROM passages"

CLEANED_WORD_COUNT_SQL = f"""
SELECT term, count(*) AS count FROM (
  SELECT unnest(string_split({_clean_sql('text')}, ' ')) AS term FROM passages)
WHERE term <> '' GROUP BY term
"""


def _ml_tokens_sql(col: str) -> str:
    low = f"lower({col})"
    stripped = f"regexp_replace({low}, '{_WS}+$', '')"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {low} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({stripped}, '{_WS}') END")


TOKENIZE_SQL = f"SELECT passage, {_ml_tokens_sql('text')} AS tokens FROM passages"
