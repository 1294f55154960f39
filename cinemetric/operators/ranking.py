"""How high rankings of movies put those that users went on to rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.stats import dense_positions

TOP = 10


def holdout_places(split: DataFrame, orders: DataFrame, rankings: list[str]) -> DataFrame:
    """rating, ranking and place of every holdout row in each ranking.

    ``orders`` has movie_id and each ranking's position of the movie, from 1. A
    row's place leaves out the movies that its user rated in train: of those, a
    running count over the user's movies tells how many stand above.
    ``split`` has user_id, movie_id, rating and is_holdout.
    """
    rows = split.select("user_id", "movie_id", "rating", "is_holdout").join(orders, "movie_id")

    def place(ranking: str) -> Column:
        above = Window.partitionBy("user_id").orderBy(ranking).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.col(ranking) - F.count_if(~F.col("is_holdout")).over(above)

    placed = rows.select("rating", "is_holdout", *[place(r).alias(r) for r in rankings]).where("is_holdout")
    each = F.array(*[F.struct(F.lit(r).alias("ranking"), F.col(r).alias("place")) for r in rankings])
    return placed.select("rating", F.explode(each).alias("r")).select("rating", "r.ranking", "r.place")


def ranking_hits(split: DataFrame, movies: DataFrame, weights: dict[str, Column], top: int = TOP) -> DataFrame:
    """ranking, rating, n, hit_rate (place within ``top``) and mrr (mean of 1 / place) over the holdout.

    ``weights`` names the rankings; each orders ``movies`` (all that train has) by
    its weight, greatest first, ties to the smaller movie_id.
    """
    orders = movies.select("movie_id")
    for name, weight in weights.items():
        weighed = movies.select("movie_id", weight.alias("_weight"))
        orders = orders.join(dense_positions(weighed, [F.desc("_weight"), "movie_id"], name).select("movie_id", name), "movie_id")
    return holdout_places(split, orders, list(weights)).groupBy("ranking", "rating").agg(
        F.count("*").alias("n"),
        F.avg((F.col("place") <= top).cast("double")).alias("hit_rate"),
        F.avg(1 / F.col("place")).alias("mrr"),
    )
