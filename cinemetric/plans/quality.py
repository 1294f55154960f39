"""Data-quality checks of the ratings log and the catalogue, and sketches.

These jobs read the raw tables, so a load can be checked before any
analysis runs on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.columns import is_star_value, year_match_count
from cinemetric.operators.facts import rating_issues, repeated_pairs
from cinemetric.plans.pipeline import FACTS_CTE, pipeline

NO_GENRES = "(no genres listed)"


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows counted by their first problem: null_rating, bad_rating,
    null_ts, bad_ts, repeat, superseded, unknown_movie, else ok."""
    p = pipeline(spark, data_dir)
    return rating_issues(p.ratings(), p.movies())


def repeated_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once among usable rows, with the rating that counts."""
    return repeated_pairs(pipeline(spark, data_dir).ratings())


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that are rated but missing from the catalogue, with volume and time range."""
    p = pipeline(spark, data_dir)
    known = p.movies().select("movie_id")
    return (
        p.facts.select("movie_id", "user_id", "ts")
        .join(known, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by two or more movie ids, with the ids in ascending order."""
    cat = pipeline(spark, data_dir).catalogue().select("movie_id", "title").distinct()
    return (
        cat.groupBy("title")
        .agg(F.count("*").alias("n_movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


def catalogue_issues(movies: DataFrame) -> DataFrame:
    """(movie_id, issue) for every catalogue problem that applies.

    repeated, no_year, several_years, untrimmed_title, null_genres,
    empty_genres, no_genres_listed, untidy_genres (an empty part, a part with
    surrounding space, a repeated part or a part without an upper-case letter).
    """
    copies = movies.groupBy("movie_id", "title", "genres").agg(F.count("*").alias("_rows"))
    per_id = copies.groupBy("movie_id").agg(F.sum("_rows").alias("_rows"))
    cat = copies.drop("_rows").join(per_id, "movie_id")
    parts = F.split(F.col("genres"), r"\|", -1)
    untidy = F.exists(parts, lambda t: (t == "") | (t != F.regexp_replace(t, r"^\s+|\s+$", "")) | ~t.rlike(r"\p{Lu}"))
    untidy = untidy | (F.size(F.array_distinct(parts)) < F.size(parts))
    years = year_match_count("title")
    checks = [
        ("repeated", F.col("_rows") > 1),
        ("no_year", F.coalesce(years, F.lit(0)) == 0),
        ("several_years", years >= 2),
        ("untrimmed_title", F.col("title").rlike(r"^\s|\s$")),
        ("null_genres", F.col("genres").isNull()),
        ("empty_genres", F.col("genres") == ""),
        ("no_genres_listed", F.col("genres") == NO_GENRES),
        ("untidy_genres", F.col("genres").isNotNull() & (F.col("genres") != NO_GENRES) & untidy),
    ]
    flagged = cat.select(
        "movie_id",
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
            lambda x: x.isNotNull(),
        ).alias("issues"),
    )
    return flagged.select("movie_id", F.explode("issues").alias("issue")).distinct()


def movie_catalogue_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose title or genres break the expected form."""
    return catalogue_issues(pipeline(spark, data_dir).movies())


def approx_distinct_raters(spark: SparkSession, data_dir: str, log2_slots: int = 14) -> DataFrame:
    """Per movie, the number of distinct raters estimated with a HyperLogLog sketch
    of ``2^log2_slots`` slots over rows with a star-scale rating. The sketch is
    exact for movies with few raters."""
    ratings = pipeline(spark, data_dir).ratings()
    return (
        ratings.where(is_star_value("rating"))
        .groupBy("movie_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_slots))).cast("long").alias("n_users_est"))
    )


def approx_top_movies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings rows, with their counts.

    Movie ids form a small key space, so a hash aggregate with a map-side
    partial step counts them exactly in one pass; the result satisfies any
    heavy-hitter error bound and needs no sketch.
    """
    ratings = pipeline(spark, data_dir).ratings()
    total = ratings.agg(F.count("*")).scalar()
    return (
        ratings.groupBy("movie_id")
        .agg(F.count("*").alias("n_est"))
        .where(F.col("n_est") >= total * F.lit(share))
    )


# -- Reference SQL (DuckDB) -----------------------------------------------------------

_STARS = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

RATING_QUALITY_REPORT_SQL = f"""WITH {FACTS_CTE},
counts AS (
  SELECT 'null_rating' AS issue, count(*) AS n_rows FROM ratings WHERE rating IS NULL
  UNION ALL SELECT 'bad_rating', count(*) FROM ratings WHERE rating IS NOT NULL AND NOT rating IN {_STARS}
  UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE rating IN {_STARS} AND ts IS NULL
  UNION ALL SELECT 'bad_ts', count(*) FROM ratings
    WHERE rating IN {_STARS} AND ts IS NOT NULL AND (ts <= 0 OR ts >= 10000000000)
  UNION ALL SELECT 'repeat', (SELECT count(*) FROM valid) - (SELECT count(*) FROM (SELECT DISTINCT * FROM valid))
  UNION ALL SELECT 'superseded', (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) - (SELECT count(*) FROM latest)
  UNION ALL SELECT 'unknown_movie', count(*) FROM latest WHERE movie_id NOT IN (SELECT movie_id FROM movies)
  UNION ALL SELECT 'ok', count(*) FROM latest WHERE movie_id IN (SELECT movie_id FROM movies)
)
SELECT issue, CAST(n_rows AS BIGINT) AS n_rows FROM counts WHERE n_rows > 0"""

REPEATED_RATING_KEYS_SQL = f"""WITH {FACTS_CTE}
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_max(rating, ts * 16 + CAST(rating * 2 AS BIGINT)) AS latest_rating
FROM valid GROUP BY user_id, movie_id HAVING count(*) >= 2"""

ORPHAN_RATINGS_SQL = f"""WITH {FACTS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM facts WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

TITLE_COLLISIONS_SQL = """SELECT title, count(*) AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids
FROM (SELECT DISTINCT movie_id, title FROM movies) GROUP BY title HAVING count(*) >= 2"""

MOVIE_CATALOGUE_ISSUES_SQL = r"""WITH per_id AS (SELECT movie_id, count(*) AS n_rows FROM movies GROUP BY movie_id),
cat AS (SELECT DISTINCT m.movie_id, m.title, m.genres, p.n_rows FROM movies m JOIN per_id p ON m.movie_id = p.movie_id),
parts AS (SELECT movie_id, string_split(genres, '|') AS parts FROM cat WHERE genres IS NOT NULL),
untidy AS (
  SELECT movie_id FROM parts
  WHERE len(list_filter(parts, lambda t: t = '' OR t <> trim(t, E' \t\n\r\f\x0B') OR NOT regexp_matches(t, '\p{Lu}'))) > 0
     OR len(list_distinct(parts)) < len(parts)
)
SELECT movie_id, 'repeated' AS issue FROM cat WHERE n_rows > 1
UNION SELECT movie_id, 'no_year' FROM cat WHERE NOT regexp_matches(title, '\(\d{4}\)')
UNION SELECT movie_id, 'several_years' FROM cat WHERE len(regexp_extract_all(title, '\(\d{4}\)')) >= 2
UNION SELECT movie_id, 'untrimmed_title' FROM cat WHERE regexp_matches(title, '^\s|\s$')
UNION SELECT movie_id, 'null_genres' FROM cat WHERE genres IS NULL
UNION SELECT movie_id, 'empty_genres' FROM cat WHERE genres = ''
UNION SELECT movie_id, 'no_genres_listed' FROM cat WHERE genres = '(no genres listed)'
UNION SELECT movie_id, 'untidy_genres' FROM cat
  WHERE genres IS NOT NULL AND genres <> '(no genres listed)' AND movie_id IN (SELECT movie_id FROM untidy)"""
