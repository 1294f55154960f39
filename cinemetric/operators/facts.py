"""Cleaning the ratings log into facts, and checking it before analysis.

A fact is one user's current rating of one movie: the log is filtered to
usable rows, copies collapse, and of several ratings of one pair the latest
wins (then the higher rating). The catalogue adds title and genres; ratings
of movies it lacks are kept with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.columns import is_star_value, is_usable_ts, release_year
from cinemetric.sources.tables import catalogue
from cinemetric.workspace import lookup

FACT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres"]

# ts < 10^10 and rating * 2 <= 10, so ts * 16 + rating * 2 orders pairs by
# (ts, rating) inside one long that a hash aggregate can take the max of.
_PACK = 16


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a rating on the star scale and a usable epoch-second time."""
    return ratings.where(is_star_value("rating") & is_usable_ts("ts"))


def _packed(ts: str = "ts", rating: str = "rating"):
    return F.col(ts) * _PACK + (F.col(rating) * 2).cast("long")


def _unpack(packed):
    return (
        (F.floor(packed / _PACK)).cast("long").alias("ts"),
        ((packed % _PACK).cast("double") / 2).alias("rating"),
    )


def latest_per_pair(ratings: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per (user_id, movie_id): the greatest ts, then the greatest rating.

    Exact copies collapse on the way. The (ts, rating) pair is packed into one
    long, so the job is a single hash aggregate. With ``buckets``, the result is
    dealt out by the hash of user_id into so many partitions.
    """
    rows = usable_ratings(ratings).select("user_id", "movie_id", _packed().alias("_k"))
    if buckets:
        rows = rows.repartition(buckets, "user_id")
    packed = rows.groupBy("user_id", "movie_id").agg(F.max("_k").alias("_k"))
    ts, rating = _unpack(F.col("_k"))
    return packed.select("user_id", "movie_id", rating, ts)


def catalogue_with_years(movies: DataFrame) -> DataFrame:
    """Catalogue rows, one per movie_id, with the release year parsed once here
    on the small side instead of on every fact."""
    # Grouped by movie_id alone, as copies of a movie are equal: Spark then knows
    # that the key is unique, and leaves out joins whose columns nobody reads.
    rows = movies.groupBy("movie_id").agg(F.max(F.struct("title", "genres")).alias("_m"))
    return rows.select("movie_id", "_m.title", "_m.genres").withColumn("release_year", release_year("title"))


def with_catalogue(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """``rows`` with title, genres and release_year of their movie, null for those the catalogue lacks.

    Costs nothing where none of the three is used.
    """
    return rows.join(lookup(catalogue_with_years(movies), movies.count()), "movie_id", "left")


def build_facts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The fact table: user_id, movie_id, rating, ts, title, genres, release_year.

    Ratings of movies missing from the catalogue are kept.
    """
    return with_catalogue(latest_per_pair(ratings), movies).select(*FACT_COLUMNS, "release_year")


def repeated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated two or more times among usable rows, with the rating that counts.

    Columns: user_id, movie_id, n_rows, n_distinct_ratings, first_ts, last_ts,
    latest_rating. Distinct ratings are counted with a ten-bit mask (one bit
    per star value), which keeps the job a single hash aggregate.
    """
    bit = F.pow(F.lit(2.0), F.col("rating") * 2).cast("long")
    grouped = (
        usable_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_or(bit).alias("_mask"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(_packed()).alias("_k"),
        )
        .where(F.col("n_rows") >= 2)
    )
    return grouped.select(
        "user_id",
        "movie_id",
        "n_rows",
        F.bit_count("_mask").cast("long").alias("n_distinct_ratings"),
        "first_ts",
        "last_ts",
        ((F.col("_k") % _PACK).cast("double") / 2).alias("latest_rating"),
    )


ISSUE_ORDER = [
    "null_rating",
    "bad_rating",
    "null_ts",
    "bad_ts",
    "repeat",
    "superseded",
    "unknown_movie",
    "ok",
]


def rating_issues(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings rows by their first data-quality problem.

    Order of checks: null rating, off-scale or NaN rating, null ts, ts out of
    range, an exact copy of an earlier row, a rating superseded by a later one
    of the same pair, a movie missing from the catalogue, else ok. The counts
    add up to the number of rows.
    """
    r = F.col("rating")
    ts = F.col("ts")
    valid = is_star_value(r) & is_usable_ts(ts)
    # Rows of the log collapse to distinct usable rows first (one per copy
    # group), then to pairs; both are hash aggregates with partial steps.
    distinct_rows = (
        ratings.where(valid)
        .groupBy("user_id", "movie_id", "rating", "ts")
        .agg(F.count("*").alias("_copies"))
        .groupBy("user_id", "movie_id")
        .agg(F.count("*").alias("_rows"), F.sum("_copies").alias("_all"))
    )
    known = catalogue(movies).select("movie_id").distinct().withColumn("_known", F.lit(True))
    pairs = distinct_rows.join(known, "movie_id", "left")
    # The pair-level totals ride along as one scalar subquery next to the
    # row-level counts, so both one-row results meet without a join.
    per_pair = pairs.agg(
        F.struct(
            F.coalesce(F.sum("_all"), F.lit(0)).alias("valid_rows"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("distinct_rows"),
            F.count("*").alias("pairs"),
            F.count_if(F.col("_known").isNull()).alias("unknown_pairs"),
        )
    ).scalar()
    counts = ratings.agg(
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(r.isNotNull() & ~is_star_value(r)).alias("bad_rating"),
        F.count_if(is_star_value(r) & ts.isNull()).alias("null_ts"),
        F.count_if(is_star_value(r) & ts.isNotNull() & ~is_usable_ts(ts)).alias("bad_ts"),
    ).select(
        "null_rating",
        "bad_rating",
        "null_ts",
        "bad_ts",
        (per_pair["valid_rows"] - per_pair["distinct_rows"]).alias("repeat"),
        (per_pair["distinct_rows"] - per_pair["pairs"]).alias("superseded"),
        per_pair["unknown_pairs"].alias("unknown_movie"),
        (per_pair["pairs"] - per_pair["unknown_pairs"]).alias("ok"),
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("issue"), F.col(k).cast("long").alias("n_rows")) for k in ISSUE_ORDER])
        ).alias("s")
    ).select("s.issue", "s.n_rows")
    return stacked.where(F.col("n_rows") > 0)
