"""Classifier jobs over a table folder: lens cases, passages, labelled mail and cover samples."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.split import is_train
from lodestone.operators import classify as cl
from lodestone.operators import features, mail, metrics
from lodestone.sources.tables import read_table
from lodestone.session import shared_dir, ship_package

LENS_FEATURES = tuple(f"f{i}" for i in range(9))
COVER_FEATURES = tuple(f"f{i}" for i in range(54))
# The single case the lens job scores on its own.
LENS_CASE = (1, 0, 0, 1, 0, 1, 0, 0, 1)


# ---------------------------------------------------------------- lens cases

def _lens_model(spark: SparkSession, folder: str):
    lens = read_table(spark, folder, "lens_cases")
    return lens, cl.fit_tabular_naive_bayes(lens, LENS_FEATURES, "label", smoothing=1.0)


def lens_classifier_job(spark: SparkSession, folder: str) -> cl.JobResult:
    """Fit on every lens case, score the same cases, flag OK/WRONG, report accuracy
    and the prediction for the single case ``LENS_CASE``."""
    lens, nb = _lens_model(spark, folder)
    scored = features.flag_predictions(nb.predict(lens))
    case = spark.createDataFrame([LENS_CASE], ", ".join(f"{c} int" for c in LENS_FEATURES))
    return cl.JobResult(scored.select(*LENS_FEATURES, "label", "prediction", "result"),
                        {"accuracy": metrics.accuracy(scored), "single_case": nb.predict(case)},
                        {"naive_bayes": nb})


def lens_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return lens_classifier_job(spark, folder).result


def naive_bayes_tabular(spark: SparkSession, folder: str) -> DataFrame:
    """(label, prior, weights) of Naive Bayes with smoothing 1 over all lens cases."""
    _, nb = _lens_model(spark, folder)
    return nb.parameters(spark)


def score_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for every distinct feature combination of the lens cases plus ``LENS_CASE``."""
    lens, nb = _lens_model(spark, folder)
    case = spark.createDataFrame([LENS_CASE], ", ".join(f"{c} int" for c in LENS_FEATURES))
    cases = lens.select(*LENS_FEATURES).unionByName(case).distinct()
    return nb.predict(cases).select(*LENS_FEATURES, "prediction")


# ---------------------------------------------------------------- passages

def passage_classifier_job(spark: SparkSession, folder: str, train_share: float = 0.75,
                           num_features: int = 4096, smoothing: float = 0.1) -> cl.JobResult:
    """Clean, split by passage, index classes, tokenize, hash into ``num_features``
    buckets, fit Naive Bayes on the training side and score each distinct test passage."""
    passages = cl.clean_passages(read_table(spark, folder, "passages"))
    flag = is_train(F.col("passage"), train_share)
    train, test = passages.where(flag), passages.where(~flag).dropDuplicates(["passage"])
    model = cl.text_pipeline(num_features, smoothing, "text", "label", class_col="class").fit(train)
    scored = cl.with_class_names(model, model.transform(test), "predicted")
    result = scored.select("passage", "class", F.col("predicted").alias("prediction"))
    reports = cl.evaluation_reports(result, "class", "prediction")
    reports["class_names"] = cl.class_names(spark, model)
    return cl.JobResult(result, reports, {"pipeline": model})


def text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return passage_classifier_job(spark, folder).result


# ---------------------------------------------------------------- mail

def labelled_mail(spark: SparkSession, folder: str) -> DataFrame:
    """(label, file_name, text) written once to the shared checkpoint folder.

    Decoding mail is the one Python step; the fit, the scoring and every report
    read the checkpointed text instead of decoding the archive again, and the
    cut lineage means a lost executor never re-decodes it either.
    """
    ship_package(spark)
    shared_dir(spark)
    texts = mail.load_labelled_mail(read_table(spark, folder, "mail_index"), read_table(spark, folder, "mail_files"))
    return texts.checkpoint(eager=True)


def fit_spam_model(labelled: DataFrame, train_share: float = 0.75, num_features: int = 2048,
                   smoothing: float = 1.0):
    """(model, test rows): Naive Bayes over hashed tokens of the training side."""
    flag = is_train(F.col("file_name"), train_share)
    train, test = labelled.where(flag), labelled.where(~flag).dropDuplicates(["file_name"])
    model = cl.text_pipeline(num_features, smoothing, "text", "label").fit(train)
    return model, test


def spam_detector_job(spark: SparkSession, folder: str) -> cl.JobResult:
    """Pair manifest and files, extract text, fit on 75% by file name, score the rest."""
    model, test = fit_spam_model(labelled_mail(spark, folder))
    result = model.transform(test).select("file_name", "label", "prediction")
    return cl.JobResult(result, cl.evaluation_reports(result), {"pipeline": model})


def spam_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return spam_detector_job(spark, folder).result


# ---------------------------------------------------------------- cover samples

def _cover(spark: SparkSession, folder: str):
    return cl.cover_frames(read_table(spark, folder, "cover_samples"), COVER_FEATURES, 0.8)


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _cover(spark, folder)
    return cl.scored_rows(cl.decision_tree().fit(train), test)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _cover(spark, folder)
    return cl.scored_rows(cl.random_forest().fit(train), test)


def _tree_maker(impurity, max_bins, max_depth):
    return cl.decision_tree(impurity, max_depth, max_bins)


def _forest_maker(impurity, max_bins, max_depth):
    return cl.random_forest(15, impurity, max_depth, max_bins)


def tune_decision_tree_job(spark: SparkSession, folder: str) -> cl.JobResult:
    """The 8-point tree search: the grid, the chosen model refitted on all training
    rows, and that model's depth, node count and impurity."""
    train, _ = _cover(spark, folder)
    search = cl.tune_trees(spark, train, _tree_maker)
    return cl.JobResult(search.grid, {"shape": cl.tree_shape(spark, search.model)}, {"tree": search.model})


def tune_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return tune_decision_tree_job(spark, folder).result


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _cover(spark, folder)
    return cl.tune_trees(spark, train, _forest_maker).grid


def cover_type_trees_job(spark: SparkSession, folder: str) -> cl.JobResult:
    """Tree, tuned tree, forest and tuned forest; test accuracy and weighted F1 per model,
    plus each model's confusion matrix and precision, and the tuned tree's shape."""
    train, test = _cover(spark, folder)
    train = train.persist()
    # The four model builds are independent Spark jobs; running them side by
    # side keeps the executors busy between the small jobs each fit issues.
    with ThreadPoolExecutor(max_workers=4) as pool:
        tree_search = pool.submit(cl.tune_trees, spark, train, _tree_maker)
        forest_search = pool.submit(cl.tune_trees, spark, train, _forest_maker)
        tree = pool.submit(cl.decision_tree().fit, train)
        forest = pool.submit(cl.random_forest().fit, train)
        tuned_tree, tuned_forest = tree_search.result(), forest_search.result()
        models = {"decision_tree": tree.result(), "tuned_decision_tree": tuned_tree.model,
                  "random_forest": forest.result(), "tuned_random_forest": tuned_forest.model}
    rows, reports = None, {}
    for name, model in models.items():
        scored = cl.scored_rows(model, test)
        summary = metrics.accuracy_and_weighted_f1(scored)
        summary = summary.select(F.lit(name).alias("model"), "accuracy", "weighted_f1")
        rows = summary if rows is None else rows.unionByName(summary)
        reports[f"{name}_confusion_matrix"] = metrics.confusion_matrix(scored)
        reports[f"{name}_precision"] = metrics.class_precision(scored)
    reports["tuned_tree_shape"] = cl.tree_shape(spark, tuned_tree.model)
    reports["tree_grid"], reports["forest_grid"] = tuned_tree.grid, tuned_forest.grid
    train.unpersist()
    return cl.JobResult(rows, reports, models)


def cover_type_trees(spark: SparkSession, folder: str) -> DataFrame:
    return cover_type_trees_job(spark, folder).result


# Expected-result SQL (DuckDB) for Naive Bayes with smoothing 1 over the lens cases.
_F = [f"f{i}" for i in range(9)]
_NB_PARAMS = (
    "WITH c AS (SELECT label, count(*) AS n, " + ", ".join(f"sum({f}) AS s{i}" for i, f in enumerate(_F))
    + " FROM lens_cases GROUP BY label), t AS (SELECT count(*) AS k, sum(n) AS nn FROM c), "
    "m AS (SELECT label, (n + 1.0) / (nn + k) AS prior, ["
    + ", ".join(f"(s{i} + 1.0) / (" + " + ".join(f"s{j}" for j in range(9)) + " + 9)" for i in range(9))
    + "] AS weights FROM c, t)")
NAIVE_BAYES_TABULAR_SQL = _NB_PARAMS + " SELECT label, prior, weights FROM m"
_SCORES = (
    _NB_PARAMS + ", cases AS (SELECT DISTINCT " + ", ".join(_F) + " FROM lens_cases UNION SELECT "
    + ", ".join(str(v) for v in LENS_CASE) + "), "
    "s AS (SELECT " + ", ".join(f"cases.{f}" for f in _F) + ", m.label, ln(m.prior) + "
    + " + ".join(f"cases.{f} * ln(m.weights[{i + 1}])" for i, f in enumerate(_F)) + " AS score FROM cases, m), "
    "best AS (SELECT " + ", ".join(_F) + ", label AS prediction FROM s "
    "QUALIFY row_number() OVER (PARTITION BY " + ", ".join(_F) + " ORDER BY score DESC, label) = 1)")
SCORE_CASES_SQL = _SCORES + " SELECT " + ", ".join(_F) + ", prediction FROM best"
LENS_CLASSIFIER_SQL = (_SCORES + " SELECT " + ", ".join(f"l.{f}" for f in _F) + ", l.label, b.prediction, "
                       "CASE WHEN l.label = b.prediction THEN 'OK' ELSE 'WRONG' END AS result "
                       "FROM lens_cases l JOIN best b USING (" + ", ".join(_F) + ")")
