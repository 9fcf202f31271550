"""Lists made from ratings and their factorisation: charts, similar movies, and how good the lists are."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.operators.recommend import PARSE_MOVIES_SQL, PARSE_RATINGS_SQL, flatten_recommendations
from lodestone.sources.tables import stored

#: Items whose factors lie in one row, and how many of them are compared with another row at a time.
BLOCK_ITEMS = 4096
_SLICE = 512


def movie_charts(ratings: DataFrame, movies: DataFrame, n: int = 10, min_users: int = 5) -> DataFrame:
    """The ``n`` best-rated movies of each genre that at least ``min_users`` users rated, by each user's latest rating."""
    latest = ratings.groupBy("movie_id", "user_id").agg(F.max_by("rating", F.struct("ts", "line_id")).alias("rating"))
    means = latest.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("users"))
    rated = means.where(F.col("users") >= min_users).join(movies, "movie_id")
    placed = rated.withColumn("genre", F.explode(F.array_distinct("genres")))
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("users"), "movie_id")
    return placed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "genre", "rank", "movie_id", "title", "year", "mean_rating", "users")


def _unit(factors: np.ndarray) -> np.ndarray:
    """Rows of length 1; rows of zeros stay, so that they are like nothing."""
    lengths = np.linalg.norm(factors, axis=1, keepdims=True)
    return factors / np.where(lengths > 0, lengths, 1)


def similar_items(factors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` other items whose factors have the highest cosine with each item's.

    ``factors`` are an ALS model's (id, features). Items are packed into blocks. Each block
    meets every block in turn in one task, which keeps only the best ``n`` per item, so that
    neither pairs nor lists pile up.
    """
    blocks = max(1, math.ceil(factors.count() / BLOCK_ITEMS))
    packed = factors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "features")).alias("i"))
    packed = packed.select("block", F.col("i.id").alias("ids"), F.flatten("i.features").alias("values"))
    other = packed.select(F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("values").alias("other_values"))
    meetings = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(other, "other")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, near, scores = None, None, None, None

        def finished() -> pa.RecordBatch:
            order = np.argsort(-scores, axis=1, kind="stable")
            rows, ranks = np.nonzero(np.take_along_axis(scores, order, 1) > -np.inf)
            at = order[rows, ranks]
            return pa.RecordBatch.from_arrays([pa.array(ids[rows], pa.int32()), pa.array(ranks + 1, pa.int32()),
                                               pa.array(near[rows, at], pa.int32()), pa.array(scores[rows, at])],
                                              ["id", "rank", "similar_id", "similarity"])

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                table = lambda v, k: _unit(v.values.to_numpy().astype(float).reshape(len(k), -1))
                if row["block"].as_py() != block:
                    if block is not None:
                        yield finished()
                    block, ids = row["block"].as_py(), row["ids"].values.to_numpy()
                    own = table(row["values"], ids)
                    near, scores = np.zeros((len(ids), n), np.int32), np.full((len(ids), n), -np.inf)
                other_ids = row["other_ids"].values.to_numpy()
                others = table(row["other_values"], other_ids)
                for at in range(0, len(ids), _SLICE):
                    part = slice(at, at + _SLICE)
                    cosines = own[part] @ others.T
                    cosines[ids[part, None] == other_ids] = -np.inf
                    top = np.argpartition(-cosines, min(n, len(other_ids)) - 1, axis=1)[:, :n]
                    # Summed in the same order whichever item comes first.
                    exact = np.where(np.take_along_axis(cosines, top, 1) > -np.inf,
                                     np.clip((own[part, None] * others[top]).sum(2), -1, 1), -np.inf)
                    all_scores, all_near = np.hstack((scores[part], exact)), np.hstack((near[part], other_ids[top]))
                    keep = np.argpartition(-all_scores, n - 1, axis=1)[:, :n]
                    scores[part], near[part] = np.take_along_axis(all_scores, keep, 1), np.take_along_axis(all_near, keep, 1)
        if block is not None:
            yield finished()

    dealt = meetings.repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(best, "id int, rank int, similar_id int, similarity double")


def _popular_hits(train: DataFrame, seen: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Relevant items among each user's ``k`` most-rated unseen ones.

    An unseen item's place in a user's list is its place in the common chart less the seen
    items before it. The chart has to reach only as far as the most active user has seen.
    """
    most_seen = seen.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    chart = train.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").limit(k + most_seen)
    chart = chart.select("movie_id", F.row_number().over(Window.orderBy(F.desc("count"), "movie_id")).alias("place"))
    marks = seen.select("user_id", "movie_id", F.lit(1).alias("seen")).union(relevant.select("user_id", "movie_id", F.lit(0))).join(chart, "movie_id")
    marks = marks.groupBy("user_id", "place").agg(F.max("seen").alias("seen"))
    before = F.sum("seen").over(Window.partitionBy("user_id").orderBy("place"))
    return marks.withColumn("own_place", F.col("place") - before).where((F.col("seen") == 0) & (F.col("own_place") <= k)).select("user_id")


def _model_hits(model: ALSModel, seen: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Relevant items among each user's ``k`` best-scored unseen ones.

    A user's list must be longer by what the user has seen. Users are asked for in groups of
    like length, a power of two each, so that all lists together stay in proportion to the ratings.
    """
    users = relevant.select("user_id").distinct().join(seen.groupBy("user_id").count(), "user_id", "left")
    size = F.ceil(F.log2(F.coalesce("count", F.lit(0)) + k)).cast("int").alias("size")
    users = stored(users.select("user_id", size), "list-sizes")
    lists = [flatten_recommendations(model.recommendForUserSubset(users.where(F.col("size") == r["size"]), 2 ** r["size"]))
             for r in users.select("size").distinct().collect()]
    if not lists:
        return relevant.select("user_id")
    unseen = reduce(DataFrame.union, lists).join(seen, ["user_id", "movie_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    best = unseen.withColumn("place", place).where(F.col("place") <= k)
    return best.join(relevant, ["user_id", "movie_id"], "left_semi").select("user_id")


def ranking_quality(model: ALSModel, train: DataFrame, test: DataFrame, k: int = 10, liked: float = 4) -> DataFrame:
    """Precision and recall of the first ``k`` unseen movies, as the model and as popularity rank them.

    A user counts who has factors and rated a movie with factors ``liked`` or higher in ``test``.
    """
    known = lambda factors, name: factors.select(F.col("id").alias(name))
    relevant = test.where(F.col("rating") >= liked).select("user_id", "movie_id").distinct()
    relevant = relevant.join(known(model.itemFactors, "movie_id"), "movie_id", "left_semi").join(
        known(model.userFactors, "user_id"), "user_id", "left_semi").select("user_id", "movie_id")
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"))
    seen = train.select("user_id", "movie_id").distinct().join(wanted, "user_id", "left_semi")

    def measured(method: str, hits: DataFrame) -> DataFrame:
        per_user = wanted.join(hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")), "user_id", "left")
        hit = F.coalesce("hits", F.lit(0))
        return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg(hit / k).alias("precision"),
                            F.avg(hit / F.col("relevant")).alias("recall")).select(F.lit(method).alias("method"), "*")

    return measured("als", _model_hits(model, seen, relevant, k)).union(measured("popular", _popular_hits(train, seen, relevant, k)))


MOVIE_CHARTS_SQL = f"""
WITH latest AS (SELECT movie_id, user_id, arg_max(rating, (ts, line_id)) AS rating FROM ({PARSE_RATINGS_SQL}) GROUP BY ALL),
     means AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS users FROM latest GROUP BY movie_id HAVING count(*) >= 5),
     placed AS (SELECT DISTINCT unnest(genres) AS genre, movie_id, title, year FROM ({PARSE_MOVIES_SQL}))
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, users DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, year, mean_rating, users
FROM placed JOIN means USING (movie_id) QUALIFY rank <= 10
"""
