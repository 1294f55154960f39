"""Jobs that build and check the fact table, the split and the model input.

Each job takes the Spark session and the folder holding the input tables
and returns a DataFrame; jobs that produce a table other jobs read also
write it under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.columns import HALF_STAR_EPOCH, release_year, utc_day, utc_year
from cinemetric.operators.facts import FACT_COLUMNS
from cinemetric.operators.split import cold_start_reason, sample_exact
from cinemetric.operators.stats import dense_positions
from cinemetric.plans.pipeline import FACTS_CTE, SPLIT_CTE, pipeline
from cinemetric.workspace import write_table


def build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column fact table: one current rating per user and movie, with
    title and genres (null for movies the catalogue lacks). Written as a table."""
    return pipeline(spark, data_dir).facts.select(*FACT_COLUMNS)


def warm_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with ``is_holdout``: a 10% draw stratified by rating quantile bin,
    minus drawn rows whose user or movie never occurs among undrawn facts.
    Train and holdout are written as two partitions of one snapshot."""
    return pipeline(spark, data_dir).split.select(*FACT_COLUMNS, "is_holdout")


def stratified_holdout_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw before cold-start repair: each fact's rating bin and whether it was drawn."""
    return pipeline(spark, data_dir).split.select("user_id", "movie_id", "rating", "bin", "is_drawn")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn facts by why they did or did not stay in the holdout: 'kept', or
    'user' / 'movie' / 'both' for keys that never occur among undrawn facts."""
    drawn = pipeline(spark, data_dir).split.where(F.col("is_drawn"))
    return drawn.groupBy(cold_start_reason().alias("reason")).agg(F.count("*").alias("n_rows"))


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of train, holdout and all facts."""
    split = pipeline(spark, data_dir).split
    counts = split.agg(
        F.count_if(~F.col("is_holdout")).alias("train"),
        F.count_if(F.col("is_holdout")).alias("holdout"),
        F.count("*").alias("total"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("dataset"), F.col(k).cast("long").alias("n_rows"), F.lit(len(FACT_COLUMNS)).alias("n_columns"))
            for k in ("train", "holdout", "total")
        ]
    )
    return counts.select(F.explode(rows).alias("s")).select("s.dataset", "s.n_rows", "s.n_columns")


def _missing_profile(df: DataFrame, dataset: str) -> DataFrame:
    checks = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if field.dataType.simpleString() in ("double", "float"):
            missing = missing | F.isnan(c)
        checks.append(
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.coalesce(F.bool_or(missing), F.lit(False)).alias("has_missing"),
            )
        )
    return df.agg(F.array(*checks).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's columns with their Spark SQL type and whether any value is
    missing (null, or NaN for doubles)."""
    p = pipeline(spark, data_dir)
    return _missing_profile(p.train.select(*FACT_COLUMNS), "train").unionByName(
        _missing_profile(p.holdout.select(*FACT_COLUMNS), "holdout")
    )


def sample_ratings(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 2) -> DataFrame:
    """Exactly min(n, train rows) train rows, uniform without replacement and
    repeatable for a seed whatever the partitioning."""
    train = pipeline(spark, data_dir).train.select(*FACT_COLUMNS)
    return sample_exact(train, n, seed)


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input for both splits: release year from the title, review delay
    in years (UTC review year minus release year), without time, title and genres."""
    split = pipeline(spark, data_dir).split
    return split.select(
        "user_id",
        "movie_id",
        "rating",
        "release_year",
        (utc_year("ts") - F.col("release_year")).cast("int").alias("review_delay"),
        "is_holdout",
    )


def feature_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first n feature rows by user_id, then movie_id (a distributed top-n)."""
    return rating_features(spark, data_dir).orderBy("user_id", "movie_id").limit(n)


def negative_review_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts dated before their movie's release year, a data-quality signal."""
    split = pipeline(spark, data_dir).split
    delay = (utc_year("ts") - F.col("release_year")).cast("int")
    return split.where(delay < 0).select(
        "user_id", "movie_id", "title", "ts", "release_year", delay.alias("review_delay"), "is_holdout"
    )


def review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact's UTC review day and year, independent of the session time zone."""
    facts = pipeline(spark, data_dir).facts
    return facts.select(
        "user_id", "movie_id", "ts", utc_day("ts").alias("review_date"), utc_year("ts").alias("review_year")
    )


def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue movie's release year: the first "(dddd)" of its title."""
    cat = pipeline(spark, data_dir).catalogue()
    return cat.select("movie_id", "title", release_year("title").alias("release_year"))


def pre_2003_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings made before 2003-01-01 UTC, a filter on the raw epoch
    seconds so it reaches the Parquet scan."""
    return pipeline(spark, data_dir).train.where(F.col("ts") < HALF_STAR_EPOCH).select(*FACT_COLUMNS)


def key_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary codes 1..k for train user and movie ids in ascending numeric
    order (a numeric rank, not the text order a string indexer would use)."""
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        train = p.train
        users = dense_positions(train.select(F.col("user_id").alias("id")).distinct(), ["id"], "code")
        movies = dense_positions(train.select(F.col("movie_id").alias("id")).distinct(), ["id"], "code")
        both = users.select(F.lit("user").alias("kind"), "id", "code").unionByName(
            movies.select(F.lit("movie").alias("kind"), "id", "code")
        )
        return write_table(both, path)

    return p.stored("key_codes", make)


def encode_holdout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout facts with the train dictionary's codes; unseen ids get null."""
    p = pipeline(spark, data_dir)
    codes = key_codes(spark, data_dir)
    user_codes = codes.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("code").alias("user_code"))
    movie_codes = codes.where(F.col("kind") == "movie").select(
        F.col("id").alias("movie_id"), F.col("code").alias("movie_code")
    )
    return (
        p.holdout.select("user_id", "movie_id", "rating")
        .join(user_codes, "user_id", "left")
        .join(movie_codes, "movie_id", "left")
        .select("user_id", "movie_id", "rating", "user_code", "movie_code")
    )



# -- Reference SQL (DuckDB) -----------------------------------------------------------
# UTC calendar day and year of an epoch-second column, without time zones.
UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"
UTC_YEAR_SQL = "CAST(year" + UTC_DAY_SQL + " AS INTEGER)"

BUILD_FACTS_SQL = f"WITH {FACTS_CTE} SELECT user_id, movie_id, rating, ts, title, genres FROM facts"

WARM_HOLDOUT_SPLIT_SQL = (
    f"WITH {SPLIT_CTE} SELECT user_id, movie_id, rating, ts, title, genres, is_holdout FROM split"
)

STRATIFIED_HOLDOUT_DRAW_SQL = f"WITH {SPLIT_CTE} SELECT user_id, movie_id, rating, bin, is_drawn FROM split"

COLD_START_REPORT_SQL = f"""WITH {SPLIT_CTE}
SELECT CASE WHEN user_seen AND movie_seen THEN 'kept' WHEN movie_seen THEN 'user'
            WHEN user_seen THEN 'movie' ELSE 'both' END AS reason,
       count(*) AS n_rows
FROM split WHERE is_drawn GROUP BY 1"""

SPLIT_SHAPES_SQL = f"""WITH {SPLIT_CTE}
SELECT 'train' AS dataset, count(*) AS n_rows, 6 AS n_columns FROM train
UNION ALL SELECT 'holdout', count(*), 6 FROM holdout
UNION ALL SELECT 'total', count(*), 6 FROM split"""

_PROFILE_COLUMNS = (
    ("user_id", "bigint"),
    ("movie_id", "bigint"),
    ("rating", "double"),
    ("ts", "bigint"),
    ("title", "string"),
    ("genres", "string"),
)
COLUMN_NULL_PROFILE_SQL = f"WITH {SPLIT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{side}' AS dataset, '{name}' AS column_name, '{kind}' AS data_type, "
    + (
        f"coalesce(bool_or({name} IS NULL OR isnan({name})), false) AS has_missing FROM {side}"
        if kind == "double"
        else f"coalesce(bool_or({name} IS NULL), false) AS has_missing FROM {side}"
    )
    for side in ("train", "holdout")
    for name, kind in _PROFILE_COLUMNS
)

RATING_FEATURES_SQL = f"""WITH {SPLIT_CTE}
SELECT user_id, movie_id, rating, release_year,
       CAST({UTC_YEAR_SQL.format(ts="ts")} - release_year AS INTEGER) AS review_delay, is_holdout
FROM split"""

FEATURE_PREVIEW_SQL = RATING_FEATURES_SQL + "\nORDER BY user_id, movie_id LIMIT 6"

NEGATIVE_REVIEW_DELAYS_SQL = f"""WITH {SPLIT_CTE}
SELECT * FROM (
  SELECT user_id, movie_id, title, ts, release_year,
         CAST({UTC_YEAR_SQL.format(ts="ts")} - release_year AS INTEGER) AS review_delay, is_holdout
  FROM split
) WHERE review_delay < 0"""

REVIEW_DATES_SQL = f"""WITH {FACTS_CTE}
SELECT user_id, movie_id, ts, {UTC_DAY_SQL.format(ts="ts")} AS review_date,
       {UTC_YEAR_SQL.format(ts="ts")} AS review_year
FROM facts"""

MOVIE_RELEASE_YEARS_SQL = r"""SELECT DISTINCT movie_id, title,
       TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER) AS release_year
FROM movies"""

PRE_2003_RATINGS_SQL = f"""WITH {SPLIT_CTE}
SELECT user_id, movie_id, rating, ts, title, genres FROM train WHERE ts < 1041379200"""

KEY_CODES_SQL = f"""WITH {SPLIT_CTE}
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) AS code
FROM (SELECT DISTINCT user_id FROM train)
UNION ALL
SELECT 'movie', movie_id, row_number() OVER (ORDER BY movie_id) FROM (SELECT DISTINCT movie_id FROM train)"""

ENCODE_HOLDOUT_KEYS_SQL = f"""WITH {SPLIT_CTE},
uc AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_code FROM (SELECT DISTINCT user_id FROM train)),
mc AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS movie_code FROM (SELECT DISTINCT movie_id FROM train))
SELECT h.user_id, h.movie_id, h.rating, uc.user_code, mc.movie_code
FROM holdout h LEFT JOIN uc ON h.user_id = uc.user_id LEFT JOIN mc ON h.movie_id = mc.movie_id"""
