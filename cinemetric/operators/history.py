"""What was known of a key just before each rating.

A user's ratings are few enough for one running sum. A movie may hold a tenth of
all ratings, so its running sum is built in two levels: over months, from one row
per movie and month, and within each month, which starts from what came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = 30 * 86_400


def with_user_history(rows: DataFrame) -> DataFrame:
    """``rows`` with user_n and user_sum: count and sum of the user's ratings before ts; 0 and null if there are none."""
    earlier = Window.partitionBy("user_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    return rows.select("*", F.count("rating").over(earlier).alias("user_n"), F.sum("rating").over(earlier).alias("user_sum"))


def with_movie_history(rows: DataFrame) -> DataFrame:
    """``rows`` with movie_n and movie_sum, the same over the movie's ratings by all users."""
    month = F.floor(F.col("ts") / MONTH)
    in_order = Window.partitionBy("movie_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    # What came before a month joins its ratings as one more row, a second ahead of them.
    start = (
        rows.groupBy("movie_id", month.alias("_month"))
        .agg(F.count("rating").alias("_n"), F.sum("rating").alias("rating"))
        .select("movie_id", "_month", F.sum("_n").over(in_order).alias("_before"), F.sum("rating").over(in_order).alias("rating"))
        .where("_before > 0")
        .withColumn("ts", F.col("_month") * MONTH - 1)
    )
    both = rows.withColumn("_month", month).unionByName(start, allowMissingColumns=True)
    earlier = Window.partitionBy("movie_id", "_month").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    n = F.sum(F.coalesce("_before", F.lit(1))).over(earlier)
    return (
        both.select(*rows.columns, "_before", F.coalesce(n, F.lit(0)).alias("movie_n"), F.sum("rating").over(earlier).alias("movie_sum"))
        .where("_before is null")
        .drop("_before")
    )


def with_history(facts: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts and the count and mean of the user's and of the movie's earlier ratings.

    Facts of the same second never count for each other.
    """
    rows = with_movie_history(with_user_history(facts.select("user_id", "movie_id", "rating", "ts")))
    return rows.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "user_n",
        F.try_divide("user_sum", "user_n").alias("user_mean"),
        "movie_n",
        F.try_divide("movie_sum", "movie_n").alias("movie_mean"),
    )
