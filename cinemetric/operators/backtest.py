"""Testing the regularized model year by year, each time on all earlier ratings.

Nothing is fitted anew per year. Ratings are summed per movie and year, which gives
every year's movie effects. These go to the ratings, a few years at a time, so each
user's effects are worked out where the user's ratings lie.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.columns import clamp_to_scale, utc_year
from cinemetric.workspace import BROADCAST_ROWS, lookup

RESULT = "year int, n_fit long, n_scored long, n_cold long, rmse double, rmse_mean double"


def movie_effects_before(sums: DataFrame, means: dict[int, float], penalty: float) -> DataFrame:
    """movie_id and, for each year in ``means``, the movie's shrunk effect from earlier ratings (c<year>), or null.

    ``sums`` has movie_id, year, n and s; ``means`` the mean of all ratings before each year.
    """

    def effect(at: int, mu: float) -> Column:
        n, s = (F.sum(F.when(F.col("year") < at, F.col(c))) for c in ("n", "s"))
        return ((s - n * F.lit(mu)) / (n + F.lit(penalty))).alias(f"c{at}")

    return sums.groupBy("movie_id").agg(*[effect(*m) for m in means.items()])


def backtest_some(rows: DataFrame, movies: DataFrame, means: dict[int, float], penalty: float) -> DataFrame:
    """year, n_scored, n_cold, rmse and rmse_mean of the years in ``means``; ``movies`` has their effects."""
    joined = rows.where(F.col("year") <= max(means)).join(movies, "movie_id", "left")

    def effect(at: int, mu: float) -> Column:
        left = F.when(F.col("year") < at, F.col("rating") - F.lit(mu) - F.col(f"c{at}"))
        return (F.sum(left) / (F.count(left) + F.lit(penalty))).alias(f"u{at}")

    def of_year(prefix: str) -> Column:
        return F.coalesce(*[F.when(F.col("year") == at, F.col(f"{prefix}{at}")) for at in means])

    users = joined.groupBy("user_id").agg(*[effect(*m) for m in means.items()])
    mu = F.coalesce(*[F.when(F.col("year") == at, F.lit(m)) for at, m in means.items()])
    scored = (
        joined.where(F.col("year").isin(*means))
        .select("user_id", "year", "rating", mu.alias("mu"), of_year("c").alias("c_i"))
        .join(users, "user_id", "left")
        .withColumn("c_u", of_year("u"))
    )
    effects = F.coalesce("c_i", F.lit(0.0)) + F.coalesce("c_u", F.lit(0.0))
    error = F.col("rating") - clamp_to_scale(F.col("mu") + effects)
    by_mean = F.col("rating") - F.col("mu")
    return scored.groupBy("year").agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("c_i").isNull() | F.col("c_u").isNull()).alias("n_cold"),
        # Rounded, as the last digits depend on the order in which tasks add up.
        F.round(F.sqrt(F.avg(error * error)), 12).alias("rmse"),
        F.round(F.sqrt(F.avg(by_mean * by_mean)), 12).alias("rmse_mean"),
    )


def backtest_years(facts: DataFrame, movie_penalty: float, user_penalty: float) -> DataFrame:
    """year, n_fit, n_scored, n_cold, rmse, rmse_mean for every year of ``facts`` but the first.

    ``facts`` has user_id, movie_id, rating and ts. Movies and users without
    earlier ratings have no effect; ``n_cold`` counts the ratings they touch.
    """
    spark = facts.sparkSession
    rows = facts.select("user_id", "movie_id", "rating", utc_year("ts").cast("int").alias("year"))
    sums = rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).cache()
    try:
        # One row per calendar year: a few hundred at most.
        totals = sums.groupBy("year").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("year").collect()
        years = [t["year"] for t in totals]
        n_fit, total = (list(accumulate(t[c] for t in totals)) for c in ("n", "s"))
        fits = dict(zip(years[1:], n_fit))
        means = {y: s / n for y, n, s in zip(years[1:], n_fit, total)}
        n_movies = sums.select("movie_id").distinct().count()
        # So many years at once that their effects take no more room than a lookup of few numbers a row.
        at_once = min(max(10 * BROADCAST_ROWS // max(n_movies, 1), 10), 30)
        found = []
        for start in range(1, len(years), at_once):
            some = {y: means[y] for y in years[start : start + at_once]}
            movies = lookup(movie_effects_before(sums, some, movie_penalty), n_movies)
            found += backtest_some(rows, movies, some, user_penalty).collect()
    finally:
        sums.unpersist()
    return spark.createDataFrame([(r["year"], fits[r["year"]], *r[1:]) for r in found], RESULT)
