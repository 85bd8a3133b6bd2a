"""Ratings reports against independent DuckDB SQL, and the rating models by quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.plans import ratings as R
from silverline.plans import ratings_sql as Q
from silverline.sinks.files import write_csv
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (R.most_rated_titles, Q.MOST_RATED_TITLES_SQL),
    (R.most_rated_movies_by_id, Q.MOST_RATED_MOVIES_BY_ID_SQL),
    (R.top_rated_movies_min_votes, Q.TOP_RATED_MOVIES_MIN_VOTES_SQL),
    (R.genre_rating_stats, Q.GENRE_RATING_STATS_SQL),
    (R.user_rating_stats, Q.USER_RATING_STATS_SQL),
    (R.ratings_monthly_activity, Q.RATINGS_MONTHLY_ACTIVITY_SQL),
    (R.rating_histogram, Q.RATING_HISTOGRAM_SQL),
    (R.ratings_parse_failures, Q.RATINGS_PARSE_FAILURES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_typed_ratings_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(R.type_ratings(Bronze(spark, folder).ratings), Q.RATINGS_LOAD_SQL, folder)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_prediction_beats_global_mean(spark, scale):
    folder = data_dir(scale)
    typed = R.type_ratings(Bronze(spark, folder).ratings).where(
        F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    cut = F.make_timestamp(F.lit(2022), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    train = typed.where(F.col("timestamp") < cut)
    test = typed.where(F.col("timestamp") >= cut)
    mean = train.agg(F.avg("rating")).first()[0]
    pred = R.rating_prediction(spark, folder)
    assert pred.count() == test.count()
    assert pred.where(F.col("prediction").isNull() | (F.col("prediction") < 0.5)
                      | (F.col("prediction") > 5.0)).count() == 0
    # Pair predictions with truth by position within identical (user, film, time) keys.
    keys = ["user_id", "movie_id", "timestamp"]
    truth = test.groupBy(*keys).agg(F.collect_list("rating").alias("r"))
    guess = pred.groupBy(*keys).agg(F.first("prediction").alias("p"))
    joined = truth.join(guess, keys).select(F.explode("r").alias("r"), "p")
    model = joined.agg(F.avg((F.col("r") - F.col("p")) ** 2)).first()[0]
    base = joined.agg(F.avg((F.col("r") - F.lit(mean)) ** 2)).first()[0]
    assert math.sqrt(model) <= 1.01 * math.sqrt(base)


def test_recommendations_exclude_rated_films(spark):
    folder = data_dir("sf0.01")
    recs = R.movie_recommendations(spark, folder)
    rated = Bronze(spark, folder).ratings.select("user_id", "movie_id").distinct()
    assert recs.join(rated, ["user_id", "movie_id"]).count() == 0
    per_user = recs.groupBy("user_id").count()
    assert per_user.where(F.col("count") > 10).count() == 0
    users = Bronze(spark, folder).ratings.select("user_id").distinct().count()
    assert per_user.count() == users


def test_recommendations_are_the_best_unrated_films(spark):
    folder = data_dir("odd")
    b = Bronze(spark, folder)
    typed = R.type_ratings(b.ratings).where(F.col("rating").isNotNull())
    _, movie, _ = R.fit_biases(typed)
    offset = {r["movie_id"]: r["b_movie"] for r in movie.collect()}
    films = sorted(((-(offset.get(r["movie_id"]) or 0.0), r["movie_id"])
                    for r in b.movies.select("movie_id").collect()))
    rated = {}
    for r in b.ratings.select("user_id", "movie_id").collect():
        rated.setdefault(r["user_id"], set()).add(r["movie_id"])
    got = {}
    for r in R.movie_recommendations(spark, folder).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
    users = {r["user_id"] for r in typed.select("user_id").distinct().collect()}
    assert set(got) == users
    for user in users:
        want = [m for _, m in films if m not in rated.get(user, set())][:10]
        assert [m for _, m in sorted(got[user])] == want, user


def test_titles_survive_the_load(spark, tmp_path):
    """Made-up titles with quotes, commas, line breaks and outer spaces."""
    titles = ['"Great" Cats, The', "Two\nLines", " Spaces ", 'Ends with "', "Back\\slash"]
    movies = spark.createDataFrame([(str(i), t, "Drama") for i, t in enumerate(titles)], "movie_id string, title string, genres string")
    ratings = spark.createDataFrame([("u", str(i), "4.0", "1704067200") for i in range(len(titles))],
                                    "user_id string, movie_id string, rating string, timestamp string")
    for name, rows in (("movies", movies), ("ratings", ratings)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
        write_csv(rows, f"{tmp_path}/csv/{name}")
    store = R.RatingsStore(spark, f"{tmp_path}/store")
    R.load_ratings(spark, f"{tmp_path}/csv/movies", f"{tmp_path}/csv/ratings", store)
    assert sorted(r.title for r in store.read("movies").collect()) == sorted(titles)
    assert sorted(map(tuple, R.most_rated_titles(spark, str(tmp_path)).collect())) == sorted((t, 1, 4.0) for t in titles)
