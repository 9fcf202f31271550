import math


from lodestone.operators import classify as cl
from lodestone.plans import classify as q

from tests.support import assert_same


def test_naive_bayes_formula(spark):
    df = spark.createDataFrame([(2, 0, 0), (1, 1, 0), (0, 3, 1)], "a int, b int, label int")
    nb = cl.fit_tabular_naive_bayes(df, ["a", "b"], "label", 1.0)
    got = {r.label: (r.prior, r.weights) for r in nb.parameters(spark).collect()}
    assert math.isclose(got[0][0], 0.6) and math.isclose(got[1][0], 0.4)
    assert all(math.isclose(x, y) for x, y in zip(got[0][1], [2 / 3, 1 / 3]))
    assert all(math.isclose(x, y) for x, y in zip(got[1][1], [0.2, 0.8]))
    assert sorted(r.prediction for r in nb.predict(df).collect()) == [0, 0, 1]


def test_labels_keep_their_values(spark):
    df = spark.createDataFrame([(3, 0, 1), (0, 3, 2), (2, 1, 1), (0, 2, 2)], "a int, b int, label int")
    nb = cl.fit_tabular_naive_bayes(df, ["a", "b"], "label", 1.0)
    assert [r.prediction for r in nb.predict(df).orderBy("a").collect()] == [2, 2, 1, 1]


def test_lens_queries_against_sql(spark, sf_mid, data_root):
    for folder in (sf_mid, f"{data_root}/odd"):
        assert_same(q.naive_bayes_tabular(spark, folder), q.NAIVE_BAYES_TABULAR_SQL, folder)
        assert_same(q.score_cases(spark, folder), q.SCORE_CASES_SQL, folder)
        assert_same(q.lens_classifier(spark, folder), q.LENS_CLASSIFIER_SQL, folder)
    job = q.lens_classifier_job(spark, sf_mid)
    assert job.reports["single_case"].count() == 1
    assert 0.0 <= job.reports["accuracy"].first().accuracy <= 1.0


def _majority_share(rows, label):
    values = [r[label] for r in rows]
    return max(values.count(v) for v in set(values)) / len(values)


def test_text_classifier_beats_majority(spark, data_root):
    job = q.passage_classifier_job(spark, f"{data_root}/sf0.1")
    rows = job.result.collect()
    assert len({r.passage for r in rows}) == len(rows)
    acc = sum(r["class"] == r.prediction for r in rows) / len(rows)
    assert acc > _majority_share(rows, "class")
    names = [r["class"] for r in job.reports["class_names"].orderBy("index").collect()]
    assert {r.prediction for r in rows} <= set(names)


def test_trees_beat_majority_and_search_picks_best(spark, sf_mid):
    train, test = cl.cover_frames(spark.read.parquet(f"{sf_mid}/cover_samples.parquet"), q.COVER_FEATURES)
    test_rows = test.collect()
    share = _majority_share(test_rows, "label")
    for model in (cl.decision_tree().fit(train), cl.random_forest().fit(train)):
        scored = cl.scored_rows(model, test).collect()
        assert sum(r.label == r.prediction for r in scored) / len(scored) > share
    search = cl.tune_trees(spark, train, lambda i, b, d: cl.decision_tree(i, d, b))
    grid = search.grid.collect()
    assert len(grid) == 8 and sum(r.chosen for r in grid) == 1
    chosen = [r for r in grid if r.chosen][0]
    assert chosen.metric == max(r.metric for r in grid)
    assert search.model.getMaxDepth() == chosen.max_depth and search.model.getImpurity() == chosen.impurity
