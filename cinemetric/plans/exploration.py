"""Exploratory profiles over train: genres, titles, eras, release years, users.

Every job reads the stored train partition (or the facts) and reduces it
with partial aggregates first; top-N jobs keep ties through a threshold
found by a distributed top-n, never a global sort.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.columns import (
    before_half_stars,
    genre_tags,
    is_half_star,
    release_year,
    separator_count,
    utc_day,
    utc_year,
)
from cinemetric.operators import tags as tg
from cinemetric.operators.stats import positions, rating_stats, top_with_ties, value_shares
from cinemetric.plans.pipeline import FACTS_CTE, SPLIT_CTE, TAGS_SQL, RatingsPipeline, pipeline
from cinemetric.workspace import lookup, write_table

# Support thresholds of the best-rated genre combinations (strictly more rows than these).
COMBO_SUPPORT = (10_000, 100_000)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).train


# -- genres ---------------------------------------------------------------------


def distinct_genre_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres strings among train rows, compared exactly; null is one value."""
    return _train(spark, data_dir).select("genres").distinct()


def genre_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct genres strings (null counted once) and of distinct tags."""
    combos = _train(spark, data_dir).select("genres").distinct()
    counted = combos.agg(F.count("*").alias("combos"))
    tags = combos.select(F.explode(genre_tags("genres")).alias("tag")).distinct()
    n_tags = tags.agg(F.count("*")).scalar()
    return counted.select(
        F.explode(
            F.array(
                F.struct(F.lit("combos").alias("what"), F.col("combos").cast("long").alias("n")),
                F.struct(F.lit("tags").alias("what"), n_tags.cast("long").alias("n")),
            )
        ).alias("s")
    ).select("s.what", "s.n")


def tag_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per genre tag; a rating counts once for each of its tags."""
    return tg.tag_counts(_train(spark, data_dir))


def rating_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (train rating, tag); a rating without tags keeps one null-tag row."""
    return tg.explode_tags(_train(spark, data_dir), ["user_id", "movie_id", "rating"], outer=True)


def combo_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genres string: n, avg, sd, se and the band avg +/- se."""
    return rating_stats(_train(spark, data_dir), "genres").select("genres", "n", "avg", "sd", "se", "low", "high")


def best_rated_combos(spark: SparkSession, data_dir: str, supports: tuple[int, ...] = COMBO_SUPPORT, n: int = 10) -> DataFrame:
    """Best-rated genres strings among those with more than ``min_n`` train
    ratings, top ``n`` by mean with ties, positioned by ascending mean.

    The per-combination statistics are computed once and filtered per threshold.
    """
    stats = rating_stats(_train(spark, data_dir).where(F.col("genres").isNotNull()), "genres", band=False)
    parts = []
    for min_n in supports:
        kept = top_with_ties(stats.where(F.col("n") > min_n), n, "avg")
        parts.append(kept.withColumn("min_n", F.lit(min_n).cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return positions(out, ["avg", "genres"], "position", by=["min_n"]).select(
        "min_n", "genres", "n", "avg", "se", F.col("position").cast("int")
    )


def widest_genre_combos(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Genres strings with the most separators (tags minus one), ties kept."""
    combos = (
        _train(spark, data_dir)
        .where(F.col("genres").isNotNull())
        .select("genres")
        .distinct()
        .withColumn("separator_count", separator_count("genres"))
    )
    return top_with_ties(combos, n, "separator_count")


def top_tags(spark: SparkSession, data_dir: str, min_count: int = 50, n: int = 20) -> DataFrame:
    """At most ``n`` tags with at least ``min_count`` train ratings, most rated first."""
    counts = tg.tag_counts(_train(spark, data_dir)).where(F.col("n_ratings") >= min_count)
    top = counts.orderBy(F.col("n_ratings").desc(), F.col("tag").asc()).limit(n)
    return positions(top, [F.col("n_ratings").desc(), F.col("tag").asc()], "rank").select(
        "tag", "n_ratings", F.col("rank").cast("int")
    )


def tag_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single tag: n, avg, sd (sample) and se over train rows carrying it."""
    return tg.tag_rating_stats(_train(spark, data_dir))


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie against every catalogue tag, with a 0/1 flag."""
    return tg.multi_hot(pipeline(spark, data_dir).catalogue())


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tags on one catalogue movie: movies carrying both and train
    ratings of such movies."""
    p = pipeline(spark, data_dir)
    return tg.cooccurrence(p.catalogue(), p.train).select("tag_a", "tag_b", "n_movies", "n_ratings")


def genre_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the sample covariance of the movies' 0/1 tag vectors,
    largest first, with each one's share of the total variance.

    The covariance comes from per-tag and per-pair movie counts, which Spark
    aggregates; only the tag-by-tag matrix reaches the driver.
    """
    cat = pipeline(spark, data_dir).catalogue()
    tagged = tg.catalogue_tags(cat)
    n_movies = cat.count()
    singles = {
        r["tag"]: int(r["n"])
        for r in tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n")).collect()
    }
    vocab = sorted(singles)
    rows = []
    if vocab and n_movies > 1:
        index = {t: i for i, t in enumerate(vocab)}
        joint = np.zeros((len(vocab), len(vocab)))
        for t, c in singles.items():
            joint[index[t], index[t]] = c
        pairs = tg.tag_pairs(cat).groupBy("tag_a", "tag_b").agg(F.count("*").alias("n")).collect()
        for r in pairs:
            a, b = index[r["tag_a"]], index[r["tag_b"]]
            joint[a, b] = joint[b, a] = r["n"]
        mean = np.array([singles[t] for t in vocab], dtype=float) / n_movies
        cov = (joint - n_movies * np.outer(mean, mean)) / (n_movies - 1)
        values = np.sort(np.clip(np.linalg.eigvalsh(cov), 0.0, None))[::-1]
        total = float(values.sum())
        rows = [(i + 1, float(v), float(v / total) if total > 0 else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "component int, variance double, share double")


def tag_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre tag and release decade: train ratings and their mean, to show
    how each genre's reception shifts with the age of its films.

    Ratings are first reduced per (genres string, decade), a partial hash
    aggregate with few groups; only those totals are split into tags. Movies
    without a release year form the null decade."""
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    per_combo = (
        _train(spark, data_dir)
        .groupBy("genres", decade.alias("decade"))
        .agg(F.count("*").alias("_n"), F.sum("rating").alias("_s"))
    )
    return (
        per_combo.select(F.explode(genre_tags("genres")).alias("tag"), "decade", "_n", "_s")
        .groupBy("tag", "decade")
        .agg(F.sum("_n").alias("n"), F.sum("_s").alias("_s"))
        .select("tag", "decade", F.col("n").cast("long").alias("n"), (F.col("_s") / F.col("n")).alias("avg"))
    )


# -- titles and movies -------------------------------------------------------------


def most_rated_titles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Most-rated titles (movies sharing a title count together), ties kept."""
    counts = _train(spark, data_dir).where(F.col("title").isNotNull()).groupBy("title").agg(F.count("*").alias("n"))
    return top_with_ties(counts, n, "n")


def _with_titles(per_movie: DataFrame, catalogue: DataFrame, *extra: str) -> DataFrame:
    """Attach catalogue title (and ``extra`` catalogue columns) to a per-movie table."""
    return per_movie.join(catalogue.select("movie_id", "title", *extra), "movie_id", "left")


def _most_rated_movies(train: DataFrame, n: int, catalogue: DataFrame) -> DataFrame:
    counts = train.groupBy("movie_id").agg(F.count("*").alias("n"))
    return _with_titles(top_with_ties(counts, n, "n"), catalogue).select("movie_id", "title", "n")


def most_rated_movies(spark: SparkSession, data_dir: str, n: int = 11) -> DataFrame:
    """Most-rated movie ids with their title, ties kept."""
    p = pipeline(spark, data_dir)
    return _most_rated_movies(p.train, n, p.catalogue())


def _top_movies(p: RatingsPipeline, n: int) -> DataFrame:
    """movie_id of the most-rated movies, stored. They hold a good part of all ratings, so these aren't shuffled by movie."""
    top = p.stored(f"top_movies_{n}", lambda path: write_table(_most_rated_movies(p.train, n, p.catalogue()).select("movie_id"), path))
    return lookup(top, top.count())


def _first_raters(train: DataFrame, top: DataFrame, n: int) -> DataFrame:
    on_top = train.join(top, "movie_id", "left_semi")
    return on_top.groupBy("user_id").agg(F.count("*").alias("n")).orderBy("user_id").limit(n)


def first_raters(spark: SparkSession, data_dir: str, n: int = 6, top_n: int = 11) -> DataFrame:
    """The ``n`` lowest user ids that rated any most-rated movie, with how many
    of those movies' ratings each gave (not the most active users)."""
    p = pipeline(spark, data_dir)
    return _first_raters(p.train, _top_movies(p, top_n), n)


def title_user_matrix(spark: SparkSession, data_dir: str, n_users: int = 6, top_n: int = 11) -> DataFrame:
    """Title-by-user grid of mean ratings for the most-rated movies and the
    first raters, users in slots u1..u6 by ascending id; empty cells are null."""
    p = pipeline(spark, data_dir)
    train = p.train
    top = _top_movies(p, top_n)
    users = [r["user_id"] for r in _first_raters(train, top, n_users).collect()]
    cells = train.join(top, "movie_id", "left_semi").where(F.col("title").isNotNull())
    slots = F.create_map(*[x for i, u in enumerate(users) for x in (F.lit(u), F.lit(f"u{i + 1}"))]) if users else None
    names = [f"u{i + 1}" for i in range(n_users)]
    if slots is None:
        titles = cells.select("title").distinct()
        return titles.select("title", *[F.lit(None).cast("double").alias(c) for c in names])
    grid = (
        cells.withColumn("slot", slots[F.col("user_id")])
        .groupBy("title")
        .pivot("slot", names)
        .agg(F.avg("rating"))
    )
    return grid.select("title", *[F.col(c).cast("double").alias(c) for c in names])


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per user."""
    return _train(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("n_ratings"))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per movie with its title."""
    p = pipeline(spark, data_dir)
    counts = p.train.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    return _with_titles(counts, p.catalogue()).select("movie_id", "title", "n_ratings")


# -- rating values and eras ---------------------------------------------------------


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each star value in train and its share of train rows."""
    return value_shares(_train(spark, data_dir), "rating").select("rating", "n", "share")


def rating_distribution_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each star value before 2003 and from 2003 on (UTC)."""
    era = F.when(before_half_stars("ts"), F.lit("before_2003")).otherwise(F.lit("from_2003"))
    return _train(spark, data_dir).groupBy(era.alias("era"), "rating").agg(F.count("*").alias("n"))


def half_star_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC review year: train ratings, those with half stars, and their share."""
    return (
        _train(spark, data_dir)
        .groupBy(utc_year("ts").alias("review_year"))
        .agg(F.count("*").alias("n"), F.count_if(is_half_star("rating")).alias("n_half"))
        .withColumn("half_share", F.col("n_half") / F.col("n"))
    )


def movie_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the mean rating in its first and in its latest year of ratings, and the change.

    Facts are first reduced to one row per movie and year, so a movie with many
    ratings is summed where its rows are read.
    """
    p = pipeline(spark, data_dir)
    years = p.facts.groupBy("movie_id", utc_year("ts").alias("year")).agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean")
    )
    ends = years.groupBy("movie_id").agg(
        F.min(F.struct("year", "n", "mean")).alias("first"), F.max(F.struct("year", "n", "mean")).alias("last")
    )
    return ends.join(p.catalogue().select("movie_id", "title"), "movie_id", "left").select(
        "movie_id",
        "title",
        F.col("first.year").alias("first_year"),
        F.col("last.year").alias("last_year"),
        F.col("first.n").alias("n_first"),
        F.col("first.mean").alias("first_mean"),
        F.col("last.n").alias("n_last"),
        F.col("last.mean").alias("last_mean"),
        (F.col("last.mean") - F.col("first.mean")).alias("change"),
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles (linear interpolation), mean, minimum and maximum of train ratings."""
    q = F.percentile(F.col("rating"), [0.25, 0.5, 0.75])
    return (
        _train(spark, data_dir)
        .agg(q.alias("q"), F.avg("rating").alias("mean"), F.min("rating").alias("minimum"), F.max("rating").alias("maximum"))
        .select(
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
            "mean",
            "minimum",
            "maximum",
        )
    )


def approx_rating_summary(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketch, rank error about
    1/accuracy of n) with the exact mean, for scales where exact quantiles cost too much."""
    q = F.percentile_approx(F.col("rating"), [0.25, 0.5, 0.75], accuracy)
    return (
        _train(spark, data_dir)
        .agg(q.alias("q"), F.avg("rating").alias("mean"))
        .select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "mean")
    )


# -- release years and delays --------------------------------------------------------


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year (null is one group): n, avg, sd, se, with train mu beside."""
    train = _train(spark, data_dir)
    mu = train.agg(F.avg("rating")).scalar()
    return rating_stats(train, "release_year", band=False).select(
        F.col("release_year").cast("int"), "n", "avg", "sd", "se", mu.alias("mu")
    )


def release_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per release year (null is one group)."""
    return _train(spark, data_dir).groupBy("release_year").agg(F.count("*").alias("n_ratings"))


def _delay():
    return (utc_year("ts") - F.col("release_year")).cast("int")


def review_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review delay in years (null is one group): n, avg and se of train ratings."""
    train = _train(spark, data_dir).withColumn("review_delay", _delay())
    return rating_stats(train, "review_delay", band=False).select("review_delay", "n", "avg", "se")


# -- users, movies and days over all facts ---------------------------------------------


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over all facts: volume, mean, sample sd, first and last UTC day
    and the number of half-star ratings."""
    facts = pipeline(spark, data_dir).facts
    return facts.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
        utc_day(F.min("ts")).alias("first_day"),
        utc_day(F.max("ts")).alias("last_day"),
        F.count_if(is_half_star("rating")).alias("n_half"),
    )


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: title, release year, volume, mean, se and active period."""
    p = pipeline(spark, data_dir)
    stats = p.facts.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        (F.stddev_samp("rating") / F.sqrt(F.count("*"))).alias("se"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    cat = p.catalogue().withColumn("release_year", release_year("title"))
    return _with_titles(stats, cat, "release_year").select(
        "movie_id", "title", "release_year", "n_ratings", "mean_rating", "se", "first_ts", "last_ts"
    )


def daily_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: facts, distinct users and mean rating."""
    facts = pipeline(spark, data_dir).facts
    return facts.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )



# -- Reference SQL (DuckDB) -----------------------------------------------------------

TAG_DECADE_STATS_SQL = f"""WITH {SPLIT_CTE},
tagged AS (
  SELECT rating, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, unnest({TAGS_SQL}) AS tag FROM train
)
SELECT tag, decade, count(*) AS n, avg(rating) AS avg FROM tagged GROUP BY tag, decade"""

_YEAR = "CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER)"
_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"
_TRAIN_TAGS = f"train_tags AS (SELECT user_id, movie_id, rating, unnest({TAGS_SQL}) AS tag FROM train)"

DISTINCT_GENRE_COMBOS_SQL = f"WITH {SPLIT_CTE} SELECT DISTINCT genres FROM train"

GENRE_CARDINALITY_SQL = f"""WITH {SPLIT_CTE}, {_TRAIN_TAGS}
SELECT 'combos' AS what, CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT genres FROM train)
UNION ALL SELECT 'tags', CAST(count(DISTINCT tag) AS BIGINT) FROM train_tags"""

TAG_RATING_COUNTS_SQL = f"""WITH {SPLIT_CTE}, {_TRAIN_TAGS}
SELECT tag, count(*) AS n_ratings FROM train_tags GROUP BY tag"""

RATING_TAGS_SQL = f"""WITH {SPLIT_CTE}
SELECT user_id, movie_id, rating,
       unnest(CASE WHEN len(coalesce({TAGS_SQL}, [])) = 0 THEN [NULL] ELSE {TAGS_SQL} END) AS tag
FROM train"""

COMBO_RATING_STATS_SQL = f"""WITH {SPLIT_CTE}
SELECT genres, n, avg, sd, sd / sqrt(n) AS se, avg - sd / sqrt(n) AS low, avg + sd / sqrt(n) AS high
FROM (SELECT genres, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) AS sd FROM train GROUP BY genres)"""

BEST_RATED_COMBOS_SQL = f"""WITH {SPLIT_CTE},
stats AS (
  SELECT genres, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se
  FROM train WHERE genres IS NOT NULL GROUP BY genres
),
per_min AS (
  SELECT CAST(m.min_n AS BIGINT) AS min_n, s.* FROM stats s JOIN (VALUES (10000), (100000)) AS m(min_n)
  ON s.n > m.min_n
),
combo_ranks AS (SELECT *, rank() OVER (PARTITION BY min_n ORDER BY avg DESC) AS rk FROM per_min)
SELECT min_n, genres, n, avg, se,
       CAST(row_number() OVER (PARTITION BY min_n ORDER BY avg, genres) AS INTEGER) AS position
FROM combo_ranks WHERE rk <= 10"""

WIDEST_GENRE_COMBOS_SQL = f"""WITH {SPLIT_CTE},
combos AS (
  SELECT genres, CAST(length(genres) - length(replace(genres, '|', '')) AS INTEGER) AS separator_count
  FROM (SELECT DISTINCT genres FROM train WHERE genres IS NOT NULL)
)
SELECT genres, separator_count FROM (
  SELECT *, rank() OVER (ORDER BY separator_count DESC) AS rk FROM combos
) WHERE rk <= 2"""

TOP_TAGS_SQL = f"""WITH {SPLIT_CTE}, {_TRAIN_TAGS}
SELECT tag, n_ratings, CAST(row_number() OVER (ORDER BY n_ratings DESC, tag) AS INTEGER) AS rank
FROM (SELECT tag, count(*) AS n_ratings FROM train_tags GROUP BY tag HAVING count(*) >= 50)
ORDER BY n_ratings DESC, tag LIMIT 20"""

TAG_RATING_STATS_SQL = f"""WITH {SPLIT_CTE}, {_TRAIN_TAGS}
SELECT tag, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) AS sd,
       stddev_samp(rating) / sqrt(count(*)) AS se
FROM train_tags GROUP BY tag"""

GENRE_MULTI_HOT_SQL = f"""WITH cat AS (SELECT DISTINCT movie_id, genres FROM movies),
tagged AS (SELECT movie_id, {TAGS_SQL} AS tags FROM cat),
vocab AS (SELECT DISTINCT unnest(tags) AS tag FROM tagged)
SELECT t.movie_id, v.tag, CASE WHEN list_contains(t.tags, v.tag) THEN 1 ELSE 0 END AS flag
FROM tagged t CROSS JOIN vocab v"""

GENRE_COOCCURRENCE_SQL = f"""WITH {SPLIT_CTE},
cat_tags AS (SELECT DISTINCT movie_id, unnest({TAGS_SQL}) AS tag FROM (SELECT DISTINCT movie_id, genres FROM movies)),
pairs AS (
  SELECT a.movie_id, a.tag AS tag_a, b.tag AS tag_b
  FROM cat_tags a JOIN cat_tags b ON a.movie_id = b.movie_id AND a.tag < b.tag
),
per_movie AS (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id)
SELECT tag_a, tag_b, count(DISTINCT p.movie_id) AS n_movies, CAST(coalesce(sum(pm.n), 0) AS BIGINT) AS n_ratings
FROM pairs p LEFT JOIN per_movie pm ON p.movie_id = pm.movie_id
GROUP BY tag_a, tag_b"""

MOST_RATED_TITLES_SQL = f"""WITH {SPLIT_CTE}
SELECT title, n FROM (
  SELECT title, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS rk
  FROM train WHERE title IS NOT NULL GROUP BY title
) WHERE rk <= 20"""

_TOP_MOVIES = """top_movies AS (
  SELECT movie_id, n FROM (
    SELECT movie_id, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS rk FROM train GROUP BY movie_id
  ) WHERE rk <= 11
)"""

MOST_RATED_MOVIES_SQL = f"""WITH {SPLIT_CTE}, {_TOP_MOVIES}
SELECT t.movie_id, c.title, t.n FROM top_movies t LEFT JOIN catalogue c ON t.movie_id = c.movie_id"""

_FIRST_RATERS = """first_raters AS (
  SELECT user_id, count(*) AS n FROM train WHERE movie_id IN (SELECT movie_id FROM top_movies)
  GROUP BY user_id ORDER BY user_id LIMIT 6
)"""

FIRST_RATERS_SQL = f"WITH {SPLIT_CTE}, {_TOP_MOVIES}, {_FIRST_RATERS} SELECT user_id, n FROM first_raters"

TITLE_USER_MATRIX_SQL = f"""WITH {SPLIT_CTE}, {_TOP_MOVIES}, {_FIRST_RATERS},
slots AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS slot FROM first_raters),
cells AS (
  SELECT t.title, t.rating, s.slot FROM train t LEFT JOIN slots s ON t.user_id = s.user_id
  WHERE t.movie_id IN (SELECT movie_id FROM top_movies) AND t.title IS NOT NULL
)
SELECT title,
""" + ",\n".join(f"  avg(rating) FILTER (WHERE slot = {i}) AS u{i}" for i in range(1, 7)) + """
FROM cells GROUP BY title"""

RATINGS_PER_USER_SQL = f"WITH {SPLIT_CTE} SELECT user_id, count(*) AS n_ratings FROM train GROUP BY user_id"

RATINGS_PER_MOVIE_SQL = f"""WITH {SPLIT_CTE}
SELECT t.movie_id, c.title, t.n_ratings
FROM (SELECT movie_id, count(*) AS n_ratings FROM train GROUP BY movie_id) t
LEFT JOIN catalogue c ON t.movie_id = c.movie_id"""

RATING_VALUE_DISTRIBUTION_SQL = f"""WITH {SPLIT_CTE}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM train) AS share FROM train GROUP BY rating"""

RATING_DISTRIBUTION_BY_ERA_SQL = f"""WITH {SPLIT_CTE}
SELECT CASE WHEN ts < 1041379200 THEN 'before_2003' ELSE 'from_2003' END AS era, rating, count(*) AS n
FROM train GROUP BY 1, 2"""

HALF_STAR_SHARE_BY_YEAR_SQL = f"""WITH {SPLIT_CTE}
SELECT review_year, n, n_half, n_half / n AS half_share FROM (
  SELECT {_YEAR} AS review_year, count(*) AS n, count(*) FILTER (WHERE rating <> floor(rating)) AS n_half
  FROM train GROUP BY 1
)"""

MOVIE_RATING_DRIFT_SQL = f"""WITH {FACTS_CTE},
years AS (SELECT movie_id, any_value(title) AS title, {_YEAR} AS year, count(*) AS n, avg(rating) AS mean FROM facts GROUP BY movie_id, 3),
ends AS (SELECT movie_id, min(year) AS first_year, max(year) AS last_year FROM years GROUP BY movie_id)
SELECT e.movie_id, a.title, e.first_year, e.last_year, a.n AS n_first, a.mean AS first_mean,
       b.n AS n_last, b.mean AS last_mean, b.mean - a.mean AS change
FROM ends e JOIN years a ON a.movie_id = e.movie_id AND a.year = e.first_year
JOIN years b ON b.movie_id = e.movie_id AND b.year = e.last_year"""

RATING_SUMMARY_SQL = f"""WITH {SPLIT_CTE}
SELECT quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q3, avg(rating) AS mean, min(rating) AS minimum, max(rating) AS maximum
FROM train"""

RELEASE_YEAR_STATS_SQL = f"""WITH {SPLIT_CTE}
SELECT release_year, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) AS sd,
       stddev_samp(rating) / sqrt(count(*)) AS se, (SELECT avg(rating) FROM train) AS mu
FROM train GROUP BY release_year"""

RELEASE_YEAR_VOLUME_SQL = f"WITH {SPLIT_CTE} SELECT release_year, count(*) AS n_ratings FROM train GROUP BY release_year"

REVIEW_DELAY_STATS_SQL = f"""WITH {SPLIT_CTE}
SELECT review_delay, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se
FROM (SELECT rating, CAST({_YEAR} - release_year AS INTEGER) AS review_delay FROM train)
GROUP BY review_delay"""

USER_ACTIVITY_PROFILE_SQL = f"""WITH {FACTS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       {_DAY.replace("ts", "min(ts)")} AS first_day, {_DAY.replace("ts", "max(ts)")} AS last_day,
       count(*) FILTER (WHERE rating <> floor(rating)) AS n_half
FROM facts GROUP BY user_id"""

MOVIE_PROFILE_SQL = f"""WITH {FACTS_CTE}
SELECT f.movie_id, c.title, TRY_CAST(regexp_extract(c.title, '\\((\\d{{4}})\\)', 1) AS INTEGER) AS release_year,
       f.n_ratings, f.mean_rating, f.se, f.first_ts, f.last_ts
FROM (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
         stddev_samp(rating) / sqrt(count(*)) AS se, min(ts) AS first_ts, max(ts) AS last_ts
  FROM facts GROUP BY movie_id
) f LEFT JOIN catalogue c ON f.movie_id = c.movie_id"""

DAILY_RATING_VOLUME_SQL = f"""WITH {FACTS_CTE}
SELECT {_DAY} AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM facts GROUP BY 1"""
