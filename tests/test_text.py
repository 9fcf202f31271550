from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from lodestone.functions import text as tf
from lodestone.operators import features
from lodestone.operators import text as ops
from lodestone.plans import text as q

from tests.support import assert_same


def _one(spark, values, schema="text string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_whitespace_split_follows_java_rules(spark):
    df = _one(spark, ["a b ", " a  B", "", "  ", "x\ty\x0bz", None])
    got = [r[0] for r in df.select(tf.whitespace_tokens("text")).collect()]
    assert got == [["a", "b"], ["", "a", "B"], [""], [], ["x", "y", "z"], None]


def test_ml_tokens_match_mllib_tokenizer(spark):
    values = [" a  B", "a b ", "", "Tab\tand  Space", "x\n\ny"]
    df = _one(spark, values)
    ours = [r[0] for r in df.select(tf.ml_tokens("text")).collect()]
    theirs = [r.t for r in Tokenizer(inputCol="text", outputCol="t").transform(df).collect()]
    assert ours == theirs
    assert ours[0] == ["", "a", "", "b"] and ours[1] == ["a", "b"] and ours[2] == [""]
    assert df.where(F.lit(False)).union(_one(spark, [None])).select(tf.ml_tokens("text")).first()[0] is None


def test_clean_text_rules(spark):
    df = _one(spark, ["Don't stop the well-known café, x 42 42!", None, "the a I", ""])
    got = [r[0] for r in df.select(tf.clean_text("text")).collect()]
    assert got == ["dont stop wellknown caf 42 42", None, "", ""]


def test_stop_words_are_mllib_english_list(spark):
    assert list(tf.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(tf.ENGLISH_STOP_WORDS) == 181


def test_word_count_law(spark, sf_mid):
    corpus = spark.read.parquet(f"{sf_mid}/corpus_lines.parquet")
    total = q.explode_words(spark, sf_mid).count()
    assert q.word_count(spark, sf_mid).agg(F.sum("count")).first()[0] == total
    assert corpus.count() > 0


def test_text_queries_against_sql(spark, sf_mid, data_root):
    for folder in (sf_mid, f"{data_root}/odd"):
        for fn, sql in [(q.explode_words, ops.EXPLODE_WORDS_SQL), (q.word_count, ops.WORD_COUNT_SQL),
                        (q.top_words, ops.TOP_WORDS_SQL), (q.clean_text, ops.CLEAN_TEXT_SQL),
                        (q.cleaned_word_count, ops.CLEANED_WORD_COUNT_SQL), (q.tokenize, ops.TOKENIZE_SQL),
                        (q.index_strings, q.INDEX_STRINGS_SQL), (q.one_hot_encode, q.ONE_HOT_ENCODE_SQL)]:
            assert_same(fn(spark, folder), sql, folder)


def test_approx_distinct_words_within_two_percent(spark, sf_mid):
    exact = q.word_count(spark, sf_mid).count()
    est = q.approx_distinct_words(spark, sf_mid).first().words
    assert abs(est - exact) <= 0.02 * exact


def test_approx_term_frequencies_bounds(spark, sf_mid):
    counts = {r.term: r["count"] for r in q.cleaned_word_count(spark, sf_mid).collect()}
    total = sum(counts.values())
    got = {r.term: r["count"] for r in q.approx_term_frequencies(spark, sf_mid).collect()}
    for term, c in counts.items():
        if c >= 0.001 * total:
            assert term in got
        if c < 0.0009 * total:
            assert term not in got
    for term, c in got.items():
        assert abs(c - counts[term]) <= 0.0001 * total


def test_hashing_tf_totals_and_mllib_buckets(spark, sf_mid):
    out = q.hashing_tf(spark, sf_mid).collect()
    p = spark.read.parquet(f"{sf_mid}/passages.parquet").where("text IS NOT NULL")
    tokens = p.select("passage", tf.ml_tokens(tf.clean_text("text")).alias("tokens"))
    expected = {r.passage: float(len(r.tokens)) for r in tokens.collect()}
    mllib = {r.passage: r.v for r in HashingTF(numFeatures=4096, inputCol="tokens", outputCol="v")
             .transform(tokens).collect()}
    for row in out:
        assert row.total == expected[row.passage] == sum(row.counts)
        assert row.buckets == sorted(set(row.buckets))
        assert list(mllib[row.passage].indices) == row.buckets


def test_index_strings_ties_alphabetical(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("c",), (None,)], "c string")
    got = {r["value"]: (r["frequency"], r["index"]) for r in features.index_strings(df, "c").collect()}
    assert got == {"z": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0), "c": (1, 3.0)}


def test_empty_column_lists_are_errors(spark):
    import pytest
    df = _one(spark, ["a"])
    with pytest.raises(ValueError):
        features.fit_string_indexer(df, [])
    with pytest.raises(ValueError):
        features.one_hot_encode(df, [])


def test_sparse_counts_of_dense_and_sparse_vectors(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(1, Vectors.sparse(5, [1, 3], [2.0, 1.0])), (2, Vectors.dense([0.0, 3.0, 0.0, 1.0])),
                                (3, Vectors.sparse(3, [], []))], ["k", "v"])
    got = {r.k: (r.buckets, r.counts, r.total) for r in features.sparse_counts(df, "v", keep=("k",)).collect()}
    assert got == {1: ([1, 3], [2.0, 1.0], 3.0), 2: ([1, 3], [3.0, 1.0], 4.0), 3: ([], [], 0.0)}


def test_index_strings_several_columns(spark):
    df = spark.createDataFrame([("z", "q"), ("z", "q"), ("b", "p"), ("a", None)], "c string, d string")
    got = {(r["column"], r["value"]): (r["frequency"], r["index"]) for r in features.index_strings(df, ["c", "d"]).collect()}
    assert got == {("c", "z"): (2, 0.0), ("c", "a"): (1, 1.0), ("c", "b"): (1, 2.0),
                   ("d", "q"): (2, 0.0), ("d", "p"): (1, 1.0)}
