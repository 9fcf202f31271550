from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from lodestone.operators import metrics


def test_precision_and_accuracy_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (1.0, 0.0)], "label double, prediction double")
    got = {r["class"]: r.precision for r in metrics.class_precision(df).collect()}
    assert got == {0.0: 0.5, 1.0: 0.0, 2.0: 0.0}
    assert abs(metrics.accuracy(df).first().accuracy - 1 / 3) < 1e-12
    counts = {(r.label, r.prediction): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert counts == {(0.0, 0.0): 1, (0.0, 2.0): 1, (1.0, 0.0): 1}


def test_accuracy_on_no_rows_is_null(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    assert metrics.accuracy(df).first().accuracy is None


def test_weighted_f1_and_rmse_agree_with_mllib(spark, sf_mid):
    cover = spark.read.parquet(f"{sf_mid}/cover_samples.parquet")
    scored = cover.select("label", F.when(F.col("f0") >= 3050, 1.0).otherwise(2.0).alias("prediction"))
    ours = metrics.weighted_f1(scored).first().weighted_f1
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert abs(ours - theirs) < 1e-9
    both = metrics.accuracy_and_weighted_f1(scored).first()
    assert abs(both.weighted_f1 - theirs) < 1e-9
    assert abs(both.accuracy - MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)) < 1e-9
    reg = scored.select(F.col("label").alias("rating"), F.col("prediction"))
    assert abs(metrics.rmse(reg).first().rmse
               - RegressionEvaluator(metricName="rmse", labelCol="rating").evaluate(reg)) < 1e-9
