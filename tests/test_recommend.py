import pytest
from pyspark.sql import functions as F

from lodestone.operators import metrics
from lodestone.operators import recommend as rec
from lodestone.plans import recommend as q

from tests.support import assert_same


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_ratings_accept_one_trailing_separator(spark):
    got = [tuple(r)[1:] for r in rec.parse_ratings(_lines(spark, ["7::9::4::100", "7::9::4::100::"])).collect()]
    assert got == [(7, 9, 4.0, 100), (7, 9, 4.0, 100)]


@pytest.mark.parametrize("bad", ["7::9::4", "7::9::4::100::1", "7::x::4::100", "7:: 9::4::100"])
def test_malformed_rating_fails_the_job(spark, bad):
    # Rating lines made up for the test; the second one is deliberately malformed.
    df = rec.parse_ratings(_lines(spark, ["1::2::3::4", bad]))
    with pytest.raises(Exception):
        df.collect()
    with pytest.raises(Exception):
        rec.known_users(df, [1]).collect()


def test_movie_titles_and_years(spark):
    lines = ["5::Dust (Redux) (1987)::Drama", "6::Dust(1987)::Drama", "7::Dust (1987)::", "8::Two::Fields::x",
             "9::Que, The (1974)::Comedy|Fantasy|"]
    got = {r.movie_id: (r.title, r.year, r.genres) for r in rec.parse_movies(_lines(spark, lines)).collect()}
    assert got == {5: ("Dust (Redux)", 1987, ["Drama"]), 6: ("Dust(1987)", -1, ["Drama"]),
                   9: ("Que, The", 1974, ["Comedy", "Fantasy"])}


def test_parsers_against_sql(spark, sf_mid, data_root):
    for folder in (sf_mid, f"{data_root}/odd"):
        assert_same(q.parse_ratings(spark, folder), rec.PARSE_RATINGS_SQL, folder)
        assert_same(q.parse_movies(spark, folder), rec.PARSE_MOVIES_SQL, folder)
        assert_same(q.known_users(spark, folder), rec.KNOWN_USERS_SQL, folder)


def test_als_quality_and_recommendations(spark, data_root):
    folder = f"{data_root}/sf0.1"
    ratings = rec.parse_ratings(spark.read.parquet(f"{folder}/rating_lines.parquet")).cache()
    train, test = rec.split_ratings(ratings, 0.9)
    model = rec.fit_als(train)
    pred = rec.predict(model, test)
    err = metrics.rmse(pred).first().rmse
    std = pred.agg(F.stddev_pop("rating")).first()[0]
    assert err < std
    factors = rec.factor_table(model)
    assert factors.where("kind = 'user'").count() == train.select("user_id").distinct().count()
    top = rec.recommend_for_all_users(model, 10).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.user_id, []).append((r.rank, r.score))
    n_items = factors.where("kind = 'movie'").count()
    for ranks in by_user.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, min(10, n_items) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
    users = [r.user_id for r in ratings.select("user_id").distinct().limit(3).collect()] + [-5]
    report = rec.recommendation_report(ratings, rec.parse_movies(spark.read.parquet(f"{folder}/movie_lines.parquet")),
                                       model, users, 10).collect()
    assert {r.user_id for r in report} == set(users[:3])
    for r in report:
        assert len(r.recommendations) <= 10
        scores = [float(t.rsplit(" - ", 1)[1]) for t in r.recommendations]
        assert scores == sorted(scores, reverse=True)
    ratings.unpersist()


def test_tune_als_picks_lowest_rmse(spark, sf_mid):
    ratings = rec.parse_ratings(spark.read.parquet(f"{sf_mid}/rating_lines.parquet"))
    train, _ = rec.split_ratings(ratings, 0.9)
    result = rec.tune_als(spark, train, ranks=(4, 8), max_iters=(5,), reg_params=(0.1,))
    grid = result.grid.collect()
    assert len(grid) == 2 and sum(r.chosen for r in grid) == 1
    assert [r for r in grid if r.chosen][0].rmse == min(r.rmse for r in grid)
    assert result.model.rank == [r for r in grid if r.chosen][0]["rank"]


def test_known_users_from_a_table(spark):
    ratings = rec.parse_ratings(_lines(spark, ["1::2::3::4", "1::3::3::4", "5::2::1::9"]))
    ids = spark.createDataFrame([(1,), (1,), (7,)], "user_id int")
    assert [r.user_id for r in rec.known_users(ratings, ids).collect()] == [1]
    assert sorted(r.user_id for r in rec.known_users(ratings, [5, 1, 9]).collect()) == [1, 5]


def test_scores_print_as_plain_shortest_decimals(spark):
    from lodestone.functions.format import plain_float_text
    cases = {4.0: "4.0", 3.5: "3.5", 0.0005: "0.0005", -0.00012345: "-0.00012345", 2.5e-8: "0.000000025",
             12345678.0: "12345678.0", 1e10: "10000000000.0", 0.0: "0.0", 4.4279017: "4.4279017"}
    df = spark.createDataFrame([(k,) for k in cases], "v double")
    got = {r.v: r.t for r in df.select("v", plain_float_text(F.col("v")).alias("t")).collect()}
    assert got == cases
