"""Reference SQL (DuckDB dialect) for the ratings reports."""

_TYPED = """t AS (
  SELECT user_id, movie_id,
    CASE WHEN regexp_full_match(trim(rating), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
         THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
    to_timestamp(TRY_CAST(timestamp AS BIGINT)) AS ts, timestamp AS raw_ts, rating AS raw_rating
  FROM ratings
)"""

RATINGS_LOAD_SQL = f"""
WITH {_TYPED}
SELECT user_id, movie_id, rating, CAST(ts AS TIMESTAMP) AS timestamp FROM t
"""

MOST_RATED_TITLES_SQL = f"""
WITH {_TYPED}
SELECT m.title, count(t.ts) AS qty_ratings, avg(t.rating) AS avg_rating
FROM t JOIN movies m ON t.movie_id = m.movie_id
GROUP BY m.title ORDER BY qty_ratings DESC, m.title LIMIT 10
"""

MOST_RATED_MOVIES_BY_ID_SQL = f"""
WITH {_TYPED}, g AS (
  SELECT t.movie_id, any_value(m.title) AS title, count(*) AS ratings, avg(t.rating) AS avg_rating
  FROM t JOIN movies m ON t.movie_id = m.movie_id GROUP BY t.movie_id
)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank,
  movie_id, title, ratings, avg_rating
FROM g ORDER BY ratings DESC, movie_id LIMIT 10
"""

TOP_RATED_MOVIES_MIN_VOTES_SQL = f"""
WITH {_TYPED}, g AS (
  SELECT t.movie_id, any_value(m.title) AS title, count(*) AS votes, avg(t.rating) AS avg_rating
  FROM t JOIN movies m ON t.movie_id = m.movie_id WHERE t.rating IS NOT NULL
  GROUP BY t.movie_id HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, votes DESC, movie_id) AS INTEGER) AS rank,
  movie_id, title, votes, avg_rating
FROM g ORDER BY avg_rating DESC, votes DESC, movie_id LIMIT 20
"""

GENRE_RATING_STATS_SQL = f"""
WITH {_TYPED}, g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT g.genre, count(*) AS ratings, avg(t.rating) AS avg_rating, count(DISTINCT t.movie_id) AS movies
FROM t JOIN g ON t.movie_id = g.movie_id WHERE t.rating IS NOT NULL
GROUP BY g.genre
"""

USER_RATING_STATS_SQL = f"""
WITH {_TYPED}
SELECT user_id, count(*) AS ratings, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS movies,
  CAST(min(ts) AS TIMESTAMP) AS first_rated, CAST(max(ts) AS TIMESTAMP) AS last_rated
FROM t GROUP BY user_id
"""

RATINGS_MONTHLY_ACTIVITY_SQL = f"""
WITH {_TYPED}
SELECT CAST(date_trunc('month', CAST(ts AS TIMESTAMP)) AS DATE) AS month, count(*) AS ratings,
  count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

RATING_HISTOGRAM_SQL = f"""
WITH {_TYPED}
SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM ratings) AS share
FROM t GROUP BY rating
"""

RATINGS_PARSE_FAILURES_SQL = f"""
WITH {_TYPED}, k AS (SELECT DISTINCT movie_id FROM movies)
SELECT user_id, movie_id, raw_rating AS rating, raw_ts AS timestamp, 'bad_rating' AS rule FROM t
  WHERE rating IS NULL OR rating < 0.5 OR rating > 5.0
UNION ALL
SELECT user_id, movie_id, raw_rating, raw_ts, 'bad_timestamp' FROM t WHERE raw_ts IS NOT NULL AND ts IS NULL
UNION ALL
SELECT user_id, movie_id, raw_rating, raw_ts, 'no_timestamp' FROM t WHERE raw_ts IS NULL
UNION ALL
SELECT user_id, movie_id, raw_rating, raw_ts, 'unknown_movie' FROM t
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.movie_id = t.movie_id)
"""
