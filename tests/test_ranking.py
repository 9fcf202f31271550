from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.operators import ranking
from lodestone.operators import recommend as rec
from lodestone.plans import recommend as plans

from tests.support import assert_same


@pytest.fixture(scope="module")
def fitted(spark, sf_mid):
    return plans._fit(spark, sf_mid)


def test_charts_match_sql(spark, sf_mid, data_root):
    for folder in (sf_mid, f"{data_root}/odd", f"{data_root}/sf0.1"):
        assert_same(plans.movie_charts(spark, folder), ranking.MOVIE_CHARTS_SQL, folder)


@pytest.mark.parametrize("block", [4096, 7])
def test_similar_items_match_all_pairs(spark, monkeypatch, block):
    """Random factors with copies, opposites and a row of zeros; small blocks make many meetings."""
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranking, "_SLICE", 5)
    vectors = np.random.default_rng(2).normal(size=(60, 8)).astype(np.float32)
    vectors[5], vectors[6], vectors[7] = vectors[4] * 2, -vectors[4], 0
    factors = spark.createDataFrame([(i * 3, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")
    got = defaultdict(dict)
    scores = {}
    for row in ranking.similar_items(factors, 10).collect():
        got[row.id][row.rank] = row.similarity
        scores[row.id, row.similar_id] = row.similarity
    unit = vectors.astype(float) / np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1e-30)
    cosines = unit @ unit.T
    for i in range(60):
        best = sorted(np.delete(cosines[i], i), reverse=True)[:10]
        assert [got[i * 3][r] for r in range(1, 11)] == pytest.approx(best, abs=1e-9)
    assert all(a != b and scores.get((b, a), s) == s and s == pytest.approx(cosines[a // 3, b // 3], abs=1e-9) for (a, b), s in scores.items())


def test_few_items_give_short_lists(spark):
    factors = spark.createDataFrame([(1, [1.0]), (2, [-1.0]), (3, [2.0])], "id int, features array<float>")
    got = {(r.id, r.similar_id): r.similarity for r in ranking.similar_items(factors, 10).collect()}
    assert got == {(1, 2): -1, (1, 3): 1, (2, 1): -1, (2, 3): -1, (3, 1): 1, (3, 2): -1}
    assert ranking.similar_items(factors.limit(1)).count() == 0 and ranking.similar_items(factors.limit(0)).count() == 0


def test_quality_matches_full_lists(fitted):
    """Every user's whole ranking of all movies, worked out in Python."""
    _, train, test, model = fitted
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    seen, relevant, popularity = defaultdict(set), defaultdict(set), Counter()
    for r in train.collect():
        seen[r.user_id].add(r.movie_id)
        popularity[r.movie_id] += 1
    for r in test.where("rating >= 4").collect():
        if r.user_id in users and r.movie_id in items:
            relevant[r.user_id].add(r.movie_id)
    figures = defaultdict(list)
    for user, liked in relevant.items():
        unseen = [m for m in items if m not in seen[user]]
        orders = {"als": lambda m: -float(users[user] @ items[m]), "popular": lambda m: (-popularity[m], m)}
        for method, order in orders.items():
            hits = len(liked & set(sorted(unseen, key=order)[:10]))
            figures[method].append((hits / 10, hits / len(liked)))
    got = {r.method: r for r in ranking.ranking_quality(model, train, test).collect()}
    assert got.keys() == {"als", "popular"} and relevant
    for method, pairs in figures.items():
        assert got[method].users == len(relevant)
        assert (got[method].precision, got[method].recall) == pytest.approx(tuple(np.mean(pairs, axis=0)), abs=1e-3 if method == "als" else 1e-12)


def test_quality_without_counted_users(fitted):
    _, train, test, model = fitted
    assert {tuple(r) for r in ranking.ranking_quality(model, train, test.limit(0)).collect()} == {
        ("als", 0, None, None), ("popular", 0, None, None)}


def test_every_movie_gets_its_best_users(fitted):
    model = fitted[3]
    got = rec.recommend_for_all_movies(model, 3)
    assert got.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).where("n = 3").count() == model.itemFactors.count()


@pytest.mark.parametrize("title, expected", [("Dust (1987)\r", ("Dust (1987)\r", -1)), ("Dust (1987)\x85", ("Dust (1987)\x85", -1)),
                                             ("Dust (1987)", ("Dust", 1987)), ("Dust (19٤7)", ("Dust (19٤7)", -1))])
def test_years_only_at_the_very_end_of_a_title(spark, title, expected):
    lines = spark.createDataFrame([(f"5::{title}::Drama",)], "line string")
    row = rec.parse_movies(lines).first()
    assert (row.title, row.year) == expected
