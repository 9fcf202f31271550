"""Ratings and catalogue parsing, ALS matrix factorisation and recommendation reports.

Parsing is plain Spark SQL over ``::``-separated lines. The factorisation is
MLlib's blocked ALS, which partitions users and items into blocks; all ratings of
one movie meet in its item block.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.format import plain_float_text
from lodestone.functions.split import DEFAULT_SEED, is_train, split_bucket
from lodestone.operators import metrics

DEFAULT_USERS = (456, 234, 101, 23)


def _fields(line: F.Column) -> F.Column:
    """Fields of a ``::`` line with empty trailing fields discarded (Java ``split`` rules)."""
    parts = F.split(line, "::", -1)
    last = F.array_position(F.transform(F.reverse(parts), lambda x: x != ""), True)
    return F.when(last > 0, F.slice(parts, 1, F.size(parts) - last.cast("int") + 1)).otherwise(F.slice(parts, 1, 0))


def parse_ratings(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``user::movie::rating::epoch`` lines to typed ratings; a malformed line fails the job.

    Ids and times are plain integers, ratings plain decimal numbers. The rows come out of a
    generator, so each line is split and checked once whatever later steps filter or keep.
    """
    line = F.col(line_col)
    kept = [c for c in keep if c in lines.columns]
    parts = lines.select(*kept, line.alias("_line"), F.inline(F.array(F.struct(_fields(line).alias("_f")))))
    plain = F.concat_ws("::", "_f").rlike(r"\A-?[0-9]+::-?[0-9]+::[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)::-?[0-9]+\z")
    types = {"user_id": "int", "movie_id": "int", "rating": "double", "ts": "bigint"}
    row = F.struct(*(F.get("_f", i).try_cast(t).alias(n) for i, (n, t) in enumerate(types.items())))
    parsed = parts.select(*kept, "_line", F.inline(F.array(F.struct(plain.alias("_plain"), row.alias("_r")))))
    good = F.col("_plain") & F.col("_r.user_id").isNotNull() & F.col("_r.movie_id").isNotNull() & F.col("_r.ts").isNotNull()
    fail = F.raise_error(F.concat(F.lit("malformed rating line: "), F.coalesce("_line", F.lit("null"))))
    return parsed.select(*kept, F.inline(F.when(good, F.array("_r")).otherwise(fail.cast(
        "array<struct<user_id:int,movie_id:int,rating:double,ts:bigint>>"))))


def parse_movies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id::Title (year)::Genre|Genre`` lines to (movie_id, title, year, genres).

    Lines with other than three fields drop out. A title ending in
    `` (dddd)`` gives the year and loses that ending; otherwise the year is -1.
    """
    parts = _fields(F.col(line_col))
    title_field = F.get(parts, 1)
    year_text = F.regexp_extract(title_field, r" \(([0-9]{4})\)\z", 1)
    has_year = year_text != ""
    genre_field = F.regexp_replace(F.get(parts, 2), r"\|+\z", "")
    genres = F.when(genre_field == "", F.array().cast("array<string>")).otherwise(F.split(genre_field, r"\|", -1))
    return (lines.where(F.size(parts) == 3)
            .select(F.get(parts, 0).cast("int").alias("movie_id"),
                    F.when(has_year, F.regexp_replace(title_field, r" \([0-9]{4}\)\z", "")).otherwise(title_field)
                    .alias("title"),
                    F.when(has_year, year_text.cast("int")).otherwise(F.lit(-1)).alias("year"),
                    genres.alias("genres")))


def rating_key(ratings: DataFrame) -> F.Column:
    """The split key ``user_id:movie_id``."""
    return F.concat_ws(":", ratings["user_id"].cast("string"), ratings["movie_id"].cast("string"))


def split_ratings(ratings: DataFrame, share: float = 0.9, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    flag = is_train(rating_key(ratings), share, seed)
    return ratings.where(flag), ratings.where(~flag)


def als(rank: int = 8, max_iter: int = 10, reg_param: float = 0.1, seed: int = DEFAULT_SEED, blocks: int = 10) -> ALS:
    """Explicit-feedback ALS on (user_id, movie_id, rating); unseen ids are dropped when scoring.

    Users and movies are each divided into ``blocks``, which bounds the tasks that fit at once.
    """
    return ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=max_iter, regParam=reg_param, userCol="user_id", itemCol="movie_id",
               ratingCol="rating", coldStartStrategy="drop", seed=seed)


def fit_als(train: DataFrame, rank: int = 8, max_iter: int = 10, reg_param: float = 0.1,
            seed: int = DEFAULT_SEED, blocks: int | None = None) -> ALSModel:
    """Fit ``als`` with as many ``blocks`` as the session runs tasks at once, or as given."""
    blocks = blocks or train.sparkSession.sparkContext.defaultParallelism
    return als(rank, max_iter, reg_param, seed, blocks).fit(train.select("user_id", "movie_id", "rating"))


def factor_table(model: ALSModel) -> DataFrame:
    """(kind, id, factors) for every user and movie with factors."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("id"),
                                     F.col("features").cast("array<float>").alias("factors"))
    items = model.itemFactors.select(F.lit("movie"), F.col("id").cast("int"),
                                     F.col("features").cast("array<float>"))
    return users.unionByName(items.toDF(*users.columns))


def predict(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """Dot-product predictions for pairs whose user and movie both have factors."""
    return model.transform(ratings)


@dataclass
class SearchResult:
    grid: DataFrame
    model: object


def tune_als(spark: SparkSession, train: DataFrame, ranks: Sequence[int] = (4, 8),
             max_iters: Sequence[int] = (10, 15), reg_params: Sequence[float] = (0.1, 0.05),
             inner_share: float = 0.9, outer_share: float = 0.9, seed: int = DEFAULT_SEED,
             parallelism: int | None = None, blocks: int | None = None) -> SearchResult:
    """Grid search by validation RMSE on a second hash split of the training rows.

    The validation part is the top ``1 - inner_share`` of the training buckets,
    so the search never sees test rows. Fits run ``parallelism`` at a time (every
    grid point at once, up to 8, by default); the
    winner is refitted on all training rows.
    """
    key = rating_key(train)
    cut = int(round(outer_share * inner_share * 10000))
    data = train.select("user_id", "movie_id", "rating", split_bucket(key, seed).alias("_b")).persist()
    inner, valid = data.where(F.col("_b") < cut), data.where(F.col("_b") >= cut)
    points = [(r, m, g) for r in ranks for m in max_iters for g in reg_params]

    def score(point):
        model = fit_als(inner, *point, seed, blocks)
        return metrics.rmse_value(model.transform(valid), "rating", "prediction")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism or min(len(points), 8))) as pool:
            scores = list(pool.map(score, points))
        best = min(range(len(points)), key=lambda i: (float("inf") if scores[i] is None else scores[i], i))
        model = fit_als(data, *points[best], seed, blocks)
    finally:
        data.unpersist()
    rows = [(r, m, float(g), None if s is None else float(s), i == best)
            for i, ((r, m, g), s) in enumerate(zip(points, scores))]
    return SearchResult(spark.createDataFrame(rows, "rank int, max_iter int, reg_param double, rmse double, chosen boolean"), model)


def flatten_recommendations(recs: DataFrame, user_col: str = "user_id", list_col: str = "recommendations",
                            item_field: str = "movie_id", score_field: str = "rating") -> DataFrame:
    """A list of (movie, score) per user to one row per element with its 1-based rank."""
    return (recs.select(F.col(user_col).alias("user_id"), F.posexplode(list_col).alias("pos", "r"))
            .select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r")[item_field].cast("int").alias("movie_id"),
                    F.col("r")[score_field].cast("float").alias("score")))


def recommend_top_n(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring movies for each user of ``users`` that has factors."""
    return flatten_recommendations(model.recommendForUserSubset(users.select("user_id"), n))


def recommend_for_all_users(model: ALSModel, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring movies for every user with factors."""
    return flatten_recommendations(model.recommendForAllUsers(n))


def recommend_for_all_movies(model: ALSModel, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring users for every movie with factors."""
    recs = model.recommendForAllItems(n).select("movie_id", F.posexplode("recommendations").alias("pos", "r"))
    return recs.select("movie_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.user_id").alias("user_id"),
                       F.col("r.rating").cast("float").alias("score"))


def known_users(ratings: DataFrame, user_ids: Sequence[int] | DataFrame = DEFAULT_USERS) -> DataFrame:
    """The requested ids that occur as a rating's user.

    A short list becomes an ``IN`` filter evaluated before the distinct; a table
    of ids (column ``user_id``) is matched with a left-semi join instead, so a
    long request list is never built into the plan.
    """
    if isinstance(user_ids, DataFrame):
        return ratings.select("user_id").join(user_ids.select("user_id").distinct(), "user_id", "left_semi").distinct()
    return ratings.where(F.col("user_id").isin(list(user_ids))).select("user_id").distinct()


def attach_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join to the catalogue and render ``title (year) - score``."""
    text = F.concat(F.col("title"), F.lit(" ("), F.col("year").cast("string"), F.lit(") - "),
                    plain_float_text(F.col("score")))
    return (recs.join(movies.select("movie_id", "title", "year"), "movie_id", "inner")
            .select("user_id", "rank", "movie_id", text.alias("text")))


def collect_per_user(titled: DataFrame) -> DataFrame:
    """One list of texts per user in ascending rank; lists are bounded by the report's n."""
    lists = titled.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "text"))).alias("l"))
    return lists.select("user_id", F.transform("l", lambda x: x["text"]).alias("recommendations"))


def recommendation_report(ratings: DataFrame, movies: DataFrame, model: ALSModel,
                          user_ids: Sequence[int] = DEFAULT_USERS, n: int = 10) -> DataFrame:
    """Ranked ``title (year) - score`` lists for the requested users present in the ratings."""
    users = known_users(ratings, user_ids)
    lists = collect_per_user(attach_titles(recommend_top_n(model, users, n), movies))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (users.join(lists, "user_id", "left")
            .select("user_id", F.coalesce("recommendations", empty).alias("recommendations")))


# Expected-result SQL (DuckDB) over the raw line tables.
_RATING_FIELDS = "string_split(regexp_replace(line, '(::)+$', ''), '::')"
PARSE_RATINGS_SQL = f"""
SELECT line_id, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id,
       CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM (SELECT line_id, {_RATING_FIELDS} AS f FROM rating_lines)
"""
PARSE_MOVIES_SQL = """
SELECT CAST(f[1] AS INTEGER) AS movie_id,
       CASE WHEN regexp_matches(f[2], ' \\([0-9]{4}\\)$') THEN regexp_replace(f[2], ' \\([0-9]{4}\\)$', '')
            ELSE f[2] END AS title,
       CASE WHEN regexp_matches(f[2], ' \\([0-9]{4}\\)$') THEN CAST(regexp_extract(f[2], ' \\(([0-9]{4})\\)$', 1) AS INTEGER)
            ELSE -1 END AS year,
       string_split(regexp_replace(f[3], '\\|+$', ''), '|') AS genres
FROM (SELECT string_split(regexp_replace(line, '(::)+$', ''), '::') AS f FROM movie_lines)
WHERE len(f) = 3
"""
KNOWN_USERS_SQL = f"""
SELECT DISTINCT user_id FROM ({PARSE_RATINGS_SQL}) WHERE user_id IN (456, 234, 101, 23)
"""
