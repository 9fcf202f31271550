import pytest
from pyspark.sql import functions as F

from lodestone.functions.split import split_bucket
from lodestone.operators import features, split
from lodestone.plans import features as q

from tests.support import assert_same


def test_one_hot_keeps_last_slot_and_decodes(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "i double")
    out = features.one_hot_encode(df, ["i"]).orderBy("i").collect()
    assert [list(r.i_vec) for r in out] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    arrays = spark.createDataFrame([([0.0, 0.0, 1.0],), ([0.0, 0.0, 0.0],), ([1.0, None, 0.0],), ([0.0, 2.0, 1.0],)],
                                   "v array<double>")
    got = [r[0] for r in arrays.select(features.decode_one_hot(F.col("v"))).collect()]
    assert got == [2.0, None, None, 1.0]


def test_split_is_independent_of_partitioning(spark, sf_mid):
    cover = spark.read.parquet(f"{sf_mid}/cover_samples.parquet")
    a = split.split_by_key(cover, F.col("sample_id"), 0.8)[1].select("sample_id")
    b = split.split_by_key(cover.repartition(7), F.col("sample_id"), 0.8)[1].select("sample_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    buckets = cover.select(split_bucket(F.col("sample_id")).alias("b")).agg(F.min("b"), F.max("b")).first()
    assert 0 <= buckets[0] and buckets[1] < 10000


def test_feature_queries_against_sql(spark, sf_mid, data_root):
    for folder in (sf_mid, f"{data_root}/odd"):
        assert_same(q.assemble_features(spark, folder), q.ASSEMBLE_FEATURES_SQL, folder)
        assert_same(q.decode_one_hot(spark, folder), q.DECODE_ONE_HOT_SQL, folder)
        assert_same(q.train_test_split(spark, folder), q.TRAIN_TEST_SPLIT_SQL, folder)


def test_flag_predictions_nulls_are_wrong(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (None, 1.0)], "label double, prediction double")
    assert [r.result for r in features.flag_predictions(df).collect()] == ["OK", "WRONG", "WRONG"]


def test_labelled_columns_casts_label(spark):
    df = spark.createDataFrame([("0", "a.eml"), ("1", "b.eml")], "_c0 string, _c1 string")
    assert [tuple(r) for r in features.labelled_columns(df).collect()] == [(0.0, "a.eml"), (1.0, "b.eml")]


def test_assembler_drops_null_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 1.0)], "id int, a double, b double")
    out = features.assemble_features(df, ["a", "b"], keep=("id",)).collect()
    assert [(r.id, r.features) for r in out] == [(1, [1.0, 2.0])]


def test_hashing_requires_columns(spark):
    with pytest.raises(ValueError):
        features.string_indexer([])


def test_random_split_is_disjoint_and_whole(spark):
    df = spark.range(1000)
    train, test = split.split_random(df, 0.75)
    assert train.count() + test.count() == 1000
    assert train.join(test, "id").count() == 0


def test_column_decoder_matches_array_decoder(spark, data_root):
    cover = spark.read.parquet(f"{data_root}/odd/cover_samples.parquet")
    cols = [f"f{i}" for i in range(14, 54)]
    both = cover.select(features.decode_one_hot(F.array(*[F.col(c) for c in cols])).alias("a"),
                        features.decode_one_hot_columns(cols).alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
