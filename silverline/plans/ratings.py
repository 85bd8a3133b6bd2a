"""Film ratings: typed loading, rankings, activity reports and rating models.

Ratings are aggregated per film before they meet the film catalogue, so a film
holding a large share of all ratings is one row by the time of the join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import Bronze, new_workspace
from silverline.functions import epoch_to_timestamp, plain_decimal
from silverline.operators.aggregates import global_row_number, top_k, total_rows, with_share
from silverline.sinks.files import overwrite_table, write_csv_single_file, write_jdbc
from silverline.sources.files import read_csv_header_strings, read_csv_typed
from silverline.sources.jdbc import read_jdbc

MIN_RATING, MAX_RATING = 0.5, 5.0


def type_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with ``rating`` as a double (plain decimals only) and ``timestamp`` from epoch text."""
    return ratings.select(
        "user_id", "movie_id",
        plain_decimal("rating").alias("rating"),
        epoch_to_timestamp("timestamp").alias("timestamp"),
    )


class RatingsStore:
    """The relational copy of the film catalogue and typed ratings.

    With a JDBC ``url`` the tables are relational database tables, written with one
    connection per partition and read back in parallel partitions. Without one they
    are catalog tables in Parquet under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, url: str | None = None,
                 properties: dict[str, str] | None = None, partitions: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.url = url
        self.properties = properties or {}
        self.partitions = partitions
        # Columns that split relational reads into parallel ranges.
        self.partition_columns: dict[str, str] = {"ratings": "timestamp"}

    def overwrite(self, name: str, df: DataFrame) -> None:
        if self.url:
            write_jdbc(df, self.url, name, self.properties)
        else:
            overwrite_table(df, name, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        if self.url:
            return read_jdbc(self.spark, self.url, name, self.properties,
                             partition_column=self.partition_columns.get(name),
                             partitions=self.partitions)
        return self.spark.read.parquet(f"{self.root}/{name}")


def load_ratings(spark: SparkSession, movies_csv: str, ratings_csv: str,
                 store: RatingsStore) -> DataFrame:
    """Reads both CSV files by header with every value as text, types the ratings and
    overwrites the relational ``movies`` and ``ratings`` tables. Returns typed ratings."""
    movies = read_csv_header_strings(spark, movies_csv, multi_line=True)
    ratings = read_csv_header_strings(spark, ratings_csv)
    store.overwrite("movies", movies.select("movie_id", "title", "genres"))
    store.overwrite("ratings", type_ratings(ratings))
    return store.read("ratings")


def _per_movie(typed: DataFrame) -> DataFrame:
    return typed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("timestamp").alias("n_timed"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("sum_rating"),
    )


def most_rated_titles_report(typed: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the most timed ratings, with the mean rating (titles fold films)."""
    per = _per_movie(typed).join(movies.select("movie_id", "title"), "movie_id", "inner")
    by_title = per.groupBy("title").agg(
        F.sum("n_timed").cast("bigint").alias("qty_ratings"),
        (F.sum("sum_rating") / F.sum("n_rated")).alias("avg_rating"),
    )
    return top_k(by_title, [F.col("qty_ratings").desc(), F.col("title").asc()], k, rank_col=None)


def most_rated_titles(spark: SparkSession, bronze_dir: str, url: str | None = None) -> DataFrame:
    """Loads typed ratings into the relational store, reads them back and writes the
    ten most rated titles as one CSV file with a header."""
    b = Bronze(spark, bronze_dir)
    root = new_workspace(spark, "ratings")
    store = RatingsStore(spark, f"{root}/store", url)
    store.overwrite("movies", b.movies.select("movie_id", "title", "genres"))
    store.overwrite("ratings", type_ratings(b.ratings))
    report = most_rated_titles_report(store.read("ratings"), store.read("movies"))
    path = f"{root}/reports/most_rated_titles"
    write_csv_single_file(report, path)
    return read_csv_typed(spark, path, "title STRING, qty_ratings BIGINT, avg_rating DOUBLE", header=True, multi_line=True)


def _rated_in_catalogue(b: Bronze) -> DataFrame:
    typed = type_ratings(b.ratings).where(F.col("rating").isNotNull())
    return typed.join(b.movies.select("movie_id"), "movie_id", "left_semi")


def most_rated_movies_by_id(spark: SparkSession, bronze_dir: str, k: int = 10) -> DataFrame:
    """The k films with the most rating rows, by id, with title and mean rating."""
    b = Bronze(spark, bronze_dir)
    per = _per_movie(type_ratings(b.ratings)).join(b.movies.select("movie_id", "title"), "movie_id")
    per = per.select("movie_id", "title", F.col("n_rows").alias("ratings"),
                     (F.col("sum_rating") / F.col("n_rated")).alias("avg_rating"))
    top = top_k(per, [F.col("ratings").desc(), F.col("movie_id").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "ratings", "avg_rating")


def top_rated_movies_min_votes(spark: SparkSession, bronze_dir: str, min_votes: int = 50,
                               k: int = 20) -> DataFrame:
    """The k best-rated films among those with at least ``min_votes`` valid ratings."""
    b = Bronze(spark, bronze_dir)
    per = _rated_in_catalogue(b).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("votes"), F.avg("rating").alias("avg_rating")
    ).where(F.col("votes") >= min_votes).join(b.movies.select("movie_id", "title"), "movie_id")
    top = top_k(per, [F.col("avg_rating").desc(), F.col("votes").desc(), F.col("movie_id").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "votes", "avg_rating")


def genre_rating_stats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Ratings, mean rating and films rated per genre; a rating counts once per genre of its film."""
    b = Bronze(spark, bronze_dir)
    per = _rated_in_catalogue(b).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = b.movies.select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
    joined = per.join(genres, "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.count_distinct("movie_id").alias("movies"),
    )


def user_rating_stats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per user: ratings, mean rating, distinct films and first and last rating time."""
    typed = type_ratings(Bronze(spark, bronze_dir).ratings)
    return typed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"),
    )


def _utc_month(ts: F.Column) -> F.Column:
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.trunc(day, "month")


def ratings_monthly_activity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per UTC calendar month of rating time: ratings, active users, films and mean rating."""
    typed = type_ratings(Bronze(spark, bronze_dir).ratings).where(F.col("timestamp").isNotNull())
    return typed.groupBy(_utc_month(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"),
    )


def rating_histogram(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Ratings per typed rating value, untypable values counted under NULL, with shares."""
    ratings = Bronze(spark, bronze_dir).ratings
    per = type_ratings(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    return with_share(per, "ratings", total_rows(ratings))


def ratings_parse_failures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rating rows that cannot be typed or name an unknown film, one row per rule broken."""
    b = Bronze(spark, bronze_dir)
    known = b.movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    rows = b.ratings.join(known, "movie_id", "left")
    rating = plain_decimal("rating")
    ts = epoch_to_timestamp("timestamp")
    rules = F.array(
        F.when(rating.isNull() | (rating < MIN_RATING) | (rating > MAX_RATING), F.lit("bad_rating")),
        F.when(F.col("timestamp").isNotNull() & ts.isNull(), F.lit("bad_timestamp")),
        F.when(F.col("timestamp").isNull(), F.lit("no_timestamp")),
        F.when(F.col("_known").isNull(), F.lit("unknown_movie")),
    )
    exploded = rows.select("user_id", "movie_id", "rating", "timestamp",
                           F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return exploded


# ---------------------------------------------------------------- models

SPLIT_TIME = datetime(2022, 1, 1, tzinfo=timezone.utc)


def fit_biases(train: DataFrame, damping: float = 10.0) -> tuple[float, DataFrame, DataFrame]:
    """Baseline rating model: global mean plus damped film and user offsets.

    ``b_movie = sum(r - mu) / (n + damping)``, then ``b_user`` likewise on what the
    film offset leaves. Two grouped aggregates; no per-user or per-film model state
    is gathered on one machine.
    """
    mu = float(train.agg(F.avg("rating")).first()[0])
    movie = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + damping)).alias("b_movie"))
    user = train.join(movie, "movie_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - mu - F.col("b_movie")) / (F.count(F.lit(1)) + damping)).alias("b_user"))
    return mu, movie, user


def predict(rows: DataFrame, mu: float, movie: DataFrame, user: DataFrame) -> DataFrame:
    """Adds ``prediction``, clipped to the rating scale; unseen users or films get 0 offsets."""
    p = (F.lit(mu) + F.coalesce(F.col("b_movie"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0)))
    joined = rows.join(movie, "movie_id", "left").join(user, "user_id", "left")
    return joined.withColumn("prediction", F.least(F.greatest(p, F.lit(MIN_RATING)), F.lit(MAX_RATING))
                             ).drop("b_movie", "b_user")


DAMPINGS = (2.0, 10.0, 50.0, 250.0, 1e9)


def choose_damping(train: DataFrame, holdout: float = 0.2) -> float:
    """Picks the offset damping by error on the latest ``holdout`` share of training events.

    The largest damping (1e9) is the global mean itself, so the choice is never
    worse than the mean on the held-out events.
    """
    cut = train.approxQuantile("_t", [1.0 - holdout], 0.001)[0]
    early = train.where(F.col("_t") < cut)
    late = train.where(F.col("_t") >= cut)
    if early.limit(1).count() == 0 or late.limit(1).count() == 0:
        return DAMPINGS[1]
    best, best_err = DAMPINGS[-1], None
    for d in DAMPINGS:
        mu, movie, user = fit_biases(early, d)
        err = predict(late, mu, movie, user).agg(
            F.avg((F.col("rating") - F.col("prediction")) ** 2)).first()[0]
        if best_err is None or err < best_err:
            best, best_err = d, err
    return best


def rating_prediction(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Predicted ratings for events from 2022 on, from a model fitted on earlier events.

    The model is the damped baseline of ``fit_biases``; its damping is chosen on a
    time-ordered holdout of the training events only.
    """
    typed = type_ratings(Bronze(spark, bronze_dir).ratings).where(
        F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    t = SPLIT_TIME
    is_train = F.col("timestamp") < F.make_timestamp(
        F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    train = typed.where(is_train)
    damping = choose_damping(train.withColumn("_t", F.unix_seconds("timestamp").cast("double")))
    mu, movie, user = fit_biases(train, damping)
    test = typed.where(~is_train).select("user_id", "movie_id", "timestamp", "rating")
    return predict(test, mu, movie, user).select("user_id", "movie_id", "timestamp", "prediction")


def movie_recommendations(spark: SparkSession, bronze_dir: str, k: int = 10) -> DataFrame:
    """Per rating user, the k unrated films with the highest predicted rating.

    Under the baseline model a user's predicted ratings order films by their film
    offset alone, so one global ranking of films serves every user. A user needs
    the first k films of that ranking that they have not rated: with their rated
    films at global ranks r_1 < r_2 < ..., exactly m = #{j : r_j - j < k} of them fall
    before the k-th unrated film, so the candidates are ranks 1..k+m. That is exact
    with no fixed cap, and costs k+m rows per user instead of one per film.
    """
    b = Bronze(spark, bronze_dir)
    typed = type_ratings(b.ratings).where(F.col("rating").isNotNull())
    mu, movie, user = fit_biases(typed)
    films = b.movies.select("movie_id", "title").join(movie, "movie_id", "left").withColumn(
        "b_movie", F.coalesce("b_movie", F.lit(0.0)))
    ranked = global_row_number(films, [F.col("b_movie").desc(), F.col("movie_id").asc()], "film_rank")
    rated = b.ratings.select("user_id", "movie_id").distinct()
    rated_ranks = rated.join(ranked.select("movie_id", "film_rank"), "movie_id")
    w = Window.partitionBy("user_id").orderBy("film_rank")
    before = rated_ranks.withColumn("_j", F.row_number().over(w)).groupBy("user_id").agg(
        F.count_if(F.col("film_rank") - F.col("_j") < k).alias("_m"))
    users = typed.select("user_id").distinct().join(before, "user_id", "left").withColumn(
        "_m", F.coalesce("_m", F.lit(0)))
    cands = users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("_m") + k)).alias("film_rank"))
    picks = cands.join(ranked, "film_rank").join(rated, ["user_id", "movie_id"], "left_anti")
    scored = picks.join(user, "user_id", "left").withColumn(
        "predicted_rating",
        F.least(F.greatest(F.lit(mu) + F.col("b_movie") + F.coalesce("b_user", F.lit(0.0)),
                           F.lit(MIN_RATING)), F.lit(MAX_RATING)))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("film_rank"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "predicted_rating")
