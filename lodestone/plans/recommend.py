"""Recommendation queries over ``rating_lines`` and ``movie_lines``."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import metrics, ranking
from lodestone.operators import recommend as rec
from lodestone.operators.classify import JobResult
from lodestone.sources.tables import read_table, stored


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rec.parse_ratings(read_table(spark, folder, "rating_lines"))


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return rec.parse_movies(read_table(spark, folder, "movie_lines"))


def _fit(spark: SparkSession, folder: str):
    ratings = stored(_ratings(spark, folder), "ratings")  # ALS also checkpoints its factors in the shared folder
    train, test = rec.split_ratings(ratings, 0.9)
    return ratings, train, test, rec.fit_als(train)


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _ratings(spark, folder)


def parse_movies(spark: SparkSession, folder: str) -> DataFrame:
    return _movies(spark, folder)


def known_users(spark: SparkSession, folder: str, user_ids: Sequence[int] = rec.DEFAULT_USERS) -> DataFrame:
    return rec.known_users(_ratings(spark, folder), user_ids)


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, id, factors) of ALS rank 8, 10 rounds, regularisation 0.1 on the 90% side."""
    return rec.factor_table(_fit(spark, folder)[3])


def als_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for held-out ratings whose user and movie have factors."""
    _, _, test, model = _fit(spark, folder)
    return rec.predict(model, test).select("line_id", "user_id", "movie_id", "rating", "prediction")


def tune_als(spark: SparkSession, folder: str) -> DataFrame:
    """The 8-point search over the training side; one row per grid point."""
    train, _ = rec.split_ratings(stored(_ratings(spark, folder), "ratings"), 0.9)
    return rec.tune_als(spark, train).grid


def recommend_top_n(spark: SparkSession, folder: str, user_ids: Sequence[int] = rec.DEFAULT_USERS,
                    n: int = 10) -> DataFrame:
    ratings, _, _, model = _fit(spark, folder)
    return rec.recommend_top_n(model, rec.known_users(ratings, user_ids), n)


def recommend_for_all_users(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return rec.recommend_for_all_users(_fit(spark, folder)[3], n)


def recommendation_report(spark: SparkSession, folder: str, user_ids: Sequence[int] = rec.DEFAULT_USERS,
                          n: int = 10) -> DataFrame:
    ratings, _, _, model = _fit(spark, folder)
    return rec.recommendation_report(ratings, _movies(spark, folder), model, user_ids, n)


def movie_recommender_job(spark: SparkSession, folder: str, user_ids: Sequence[int] = rec.DEFAULT_USERS,
                          n: int = 10) -> JobResult:
    """Parse, split 90/10, fit ALS, report test RMSE over seen pairs, the 8-point search
    and ``n`` titled recommendations for each requested user."""
    ratings = stored(_ratings(spark, folder), "ratings")
    train, test = rec.split_ratings(ratings, 0.9)
    # The fit and the search are independent; they run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = pool.submit(rec.fit_als, train)
        searched = pool.submit(rec.tune_als, spark, train)
        model, search = fitted.result(), searched.result()
    report = rec.recommendation_report(ratings, _movies(spark, folder), model, user_ids, n)
    return JobResult(report, {"rmse": metrics.rmse(rec.predict(model, test)), "grid": search.grid},
                     {"als": model, "tuned_als": search.model})


def movie_recommender(spark: SparkSession, folder: str) -> DataFrame:
    return movie_recommender_job(spark, folder).result


def similar_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every movie, the ``n`` others that raters see most alike."""
    near = ranking.similar_items(_fit(spark, folder)[3].itemFactors, n)
    return near.select(F.col("id").alias("movie_id"), "rank", F.col("similar_id").alias("similar_movie_id"), "similarity")


def recommender_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at 10 of the factorisation and of the most-rated movies."""
    _, train, test, model = _fit(spark, folder)
    return ranking.ranking_quality(model, train, test)


def movie_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated movies of every genre."""
    return ranking.movie_charts(_ratings(spark, folder), _movies(spark, folder))


def recommend_for_all_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the highest scores for every movie with factors."""
    return rec.recommend_for_all_movies(_fit(spark, folder)[3], n)
