"""MLlib classifiers: multinomial Naive Bayes on tables and text, decision
trees and random forests, with a hash-split grid search.

Estimators run inside Spark (one aggregation pass for Naive Bayes, level-wise
distributed histograms for trees); only the fitted model lives on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions import text as tf
from lodestone.functions.split import DEFAULT_SEED, split_bucket
from lodestone.operators import features, metrics


@dataclass
class JobResult:
    """A job's main table plus its side reports, all DataFrames."""
    result: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    models: dict[str, object] = field(default_factory=dict)


# ---------------------------------------------------------------- Naive Bayes on tables

@dataclass
class TabularNaiveBayes:
    """A fitted multinomial Naive Bayes over numeric features with its class table.

    ``classes`` maps each label value to the model's class position, assigned
    in ascending label order so that an exact score tie goes to the smallest label.
    """
    model: PipelineModel
    classes: DataFrame
    feature_cols: tuple[str, ...]
    label_col: str

    def predict(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Adds the predicted label (of the label column's type); input columns are kept."""
        scored = self.model.transform(df)
        labels = self.classes.select(F.col("_class").cast("double").alias("_class_pred"),
                                     F.col(self.label_col).alias(prediction_col))
        return scored.join(labels, "_class_pred", "left").select(*df.columns, prediction_col)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """(label, prior, weights): exp of the fitted log priors and log feature weights."""
        nb = self.model.stages[-1]
        pi, theta = nb.pi.toArray(), nb.theta.toArray()
        rows = [(i, math.exp(pi[i]), [math.exp(v) for v in theta[i]]) for i in range(len(pi))]
        params = spark.createDataFrame(rows, "_class int, prior double, weights array<double>")
        return (params.join(self.classes, "_class")
                .select(F.col(self.label_col).alias("label"), "prior", "weights"))


def fit_tabular_naive_bayes(df: DataFrame, feature_cols: Sequence[str], label_col: str = "label",
                            smoothing: float = 1.0) -> TabularNaiveBayes:
    """Multinomial Naive Bayes with class positions in ascending label order.

    The class table comes from a ``distinct`` over the labels (one row per
    class); the model fit is a single aggregation over the rows.
    """
    cols = tuple(feature_cols)
    classes = (df.select(label_col).distinct()
               .withColumn("_class", (F.dense_rank().over(Window.orderBy(label_col)) - 1).cast("int")))
    classes = classes.persist(StorageLevel.MEMORY_AND_DISK)
    indexed = df.join(classes, label_col).withColumn("_class_d", F.col("_class").cast("double"))
    pipe = Pipeline(stages=[features.assembler(cols, "features", handle_invalid="error"),
                            NaiveBayes(smoothing=smoothing, modelType="multinomial",
                                       featuresCol="features", labelCol="_class_d",
                                       predictionCol="_class_pred", rawPredictionCol="_class_raw",
                                       probabilityCol="_class_prob")])
    model = pipe.fit(indexed)
    return TabularNaiveBayes(model, classes, cols, label_col)


# ---------------------------------------------------------------- Naive Bayes on text

def text_pipeline(num_features: int, smoothing: float, text_col: str = "text",
                  label_col: str = "label", class_col: str | None = None) -> Pipeline:
    """Tokenizer → HashingTF → NaiveBayes, with a class indexer in front and an
    index-to-name stage behind when ``class_col`` names string classes."""
    stages = []
    if class_col is not None:
        stages.append(StringIndexer(inputCol=class_col, outputCol=label_col, stringOrderType="frequencyDesc",
                                    handleInvalid="keep"))
    stages += [Tokenizer(inputCol=text_col, outputCol="tokens"),
               features.hashing_tf(num_features, "tokens", "tf"),
               NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="tf", labelCol=label_col)]
    pipe = Pipeline(stages=stages)
    return pipe


def with_class_names(model: PipelineModel, scored: DataFrame, out_col: str = "predicted_class") -> DataFrame:
    """Map the numeric prediction back to the class names of the fitted indexer."""
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol=out_col, labels=labels).transform(scored)


def class_names(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(index, class) in the order the fitted indexer assigned."""
    return spark.createDataFrame(list(enumerate(model.stages[0].labels)), "index int, class string")


def evaluation_reports(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> dict:
    return {"confusion_matrix": metrics.confusion_matrix(scored, label_col, prediction_col),
            "precision": metrics.class_precision(scored, label_col, prediction_col),
            "accuracy": metrics.accuracy(scored, label_col, prediction_col)}


# ---------------------------------------------------------------- trees and forests

def decision_tree(impurity: str = "gini", max_depth: int = 5, max_bins: int = 32,
                  seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                  featuresCol="features", labelCol="label", cacheNodeIds=True)


def random_forest(num_trees: int = 15, impurity: str = "entropy", max_depth: int = 20, max_bins: int = 200,
                  subset: str = "auto", seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """Node ids are cached on the executors (and checkpointed with the session's
    checkpoint folder) instead of re-deriving each row's node from the trees
    every level; with depth 20 this saves about a quarter of the training time."""
    return RandomForestClassifier(numTrees=num_trees, featureSubsetStrategy=subset, impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                  featuresCol="features", labelCol="label", cacheNodeIds=True)


TREE_GRID = {"impurity": ("entropy", "gini"), "max_bins": (32, 64), "max_depth": (5, 7)}


@dataclass
class TreeSearch:
    grid: DataFrame
    model: object


def tune_trees(spark: SparkSession, train: DataFrame, make, key_col: str = "sample_id",
               outer_share: float = 0.8, inner_share: float = 0.8, seed: int = DEFAULT_SEED,
               grid: dict | None = None, parallelism: int | None = None) -> TreeSearch:
    """Grid search by weighted F1 on a second hash split of the training rows.

    ``train`` holds ``features`` and ``label``; ``make(impurity, max_bins,
    max_depth)`` builds an estimator. Validation rows are the training
    buckets at or above ``outer_share * inner_share``, so test rows are never
    seen. Fits run ``parallelism`` at a time (every grid point at once, up to 8, by
    default) over one persisted copy; the best
    point (first in grid order on ties) is refitted on all training rows.
    """
    g = grid or TREE_GRID
    points = list(product(g["impurity"], g["max_bins"], g["max_depth"]))
    cut = int(round(outer_share * inner_share * 10000))
    # Reuse the caller's cached training rows; cache them here only when nobody has.
    own_cache = not train.is_cached
    data = train.persist(StorageLevel.MEMORY_AND_DISK) if own_cache else train
    bucket = split_bucket(F.col(key_col), seed)
    inner, valid = data.where(bucket < cut), data.where(bucket >= cut)

    def score(point):
        model = make(*point).fit(inner)
        return metrics.weighted_f1_value(model.transform(valid))

    workers = parallelism or min(len(points), 8)
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        scores = list(pool.map(score, points))
    best = max(range(len(points)), key=lambda i: (-1.0 if scores[i] is None else scores[i], -i))
    rows = [(imp, bins, depth, s, i == best) for i, ((imp, bins, depth), s) in enumerate(zip(points, scores))]
    grid_df = spark.createDataFrame(rows, "impurity string, max_bins int, max_depth int, metric double, chosen boolean")
    model = make(*points[best]).fit(data)
    if own_cache:
        data.unpersist()
    return TreeSearch(grid_df, model)


def tree_shape(spark: SparkSession, model) -> DataFrame:
    """(depth, num_nodes, impurity) of a fitted decision tree."""
    return spark.createDataFrame([(model.depth, model.numNodes, model.getImpurity())],
                                 "depth int, num_nodes int, impurity string")


def cover_frames(cover: DataFrame, feature_cols: Sequence[str], share: float = 0.8,
                 seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Assembled (sample_id, features, label) train and test sides; rows with a null feature drop."""
    assembled = features.assembler(feature_cols, "features").transform(
        cover.select("sample_id", *feature_cols, "label")).select("sample_id", "features", "label")
    flag = split_bucket(F.col("sample_id"), seed) < int(round(share * 10000))
    return assembled.where(flag), assembled.where(~flag)


def scored_rows(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("sample_id", "label", "prediction")


def clean_passages(passages: DataFrame) -> DataFrame:
    """Passages with cleaned text, null text counting as empty."""
    return passages.select("passage", F.coalesce(tf.clean_text("text"), F.lit("")).alias("text"), "class")
