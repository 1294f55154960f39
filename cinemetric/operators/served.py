"""The served model, kept as sums per key, and what a rating drop changes in it.

A movie's effect follows from its number and sum of ratings. A user's effect needs
the user's ratings less the movies' effects; with a movie's effect written as
``share - mu * weight``, where share = sum / (n + penalty) and weight = n / (n +
penalty), it follows from four sums per user that do not depend on mu. A drop thus
touches only its own keys and the users who rated a movie whose sums it moved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.merge import latest_lines, merge_ratings
from cinemetric.workspace import lookup, write_table

USER_SUMS = ("n", "s", "share", "weight")


def _movie_terms(penalty: float, n: str = "n", s: str = "s") -> tuple[Column, Column]:
    size = F.col(n) + F.lit(float(penalty))
    return F.col(s) / size, F.col(n) / size


@dataclass
class ServedModel:
    """Stored tables of a model: ``ratings`` (user_id, movie_id, rating, ts; one row a pair),
    ``movies`` (movie_id, n, s) and ``users`` (user_id, n, s, share, weight)."""

    ratings: DataFrame
    movies: DataFrame
    users: DataFrame
    movie_penalty: float
    user_penalty: float

    def effects(self) -> DataFrame:
        """kind ('movie' or 'user'), id, n and effect, rounded to nine decimals."""
        total = self.movies.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
        mu = F.lit(total["s"] / total["n"] if total["n"] else None).cast("double")
        share, weight = _movie_terms(self.movie_penalty)
        movies = self.movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n", (share - mu * weight).alias("effect"))
        left = F.col("s") - F.col("n") * mu - (F.col("share") - mu * F.col("weight"))
        effect = left / (F.col("n") + F.lit(float(self.user_penalty)))
        users = self.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", effect.alias("effect"))
        return movies.unionByName(users).withColumn("effect", F.round("effect", 9))


def fit_served(ratings: DataFrame, movie_penalty: float, user_penalty: float, path: str) -> ServedModel:
    """A model of all ``ratings`` (user_id, movie_id, rating, ts; one row a pair), stored under ``path``."""
    movies = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    movies = write_table(movies, f"{path}/movies")
    share, weight = _movie_terms(movie_penalty)
    terms = movies.select("movie_id", share.alias("share"), weight.alias("weight"))
    users = ratings.join(lookup(terms, movies.count()), "movie_id").groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"), F.sum("share").alias("share"), F.sum("weight").alias("weight")
    )
    return ServedModel(ratings, movies, write_table(users, f"{path}/users"), movie_penalty, user_penalty)


def refresh_served(model: ServedModel, lines: DataFrame, path: str) -> ServedModel:
    """The model after a drop: ``lines`` (parsed, with file and line_no) merged by pair, stored under ``path``.

    The same lines merged again, late lines and an empty drop change nothing.
    """
    stored = model.ratings.select("user_id", "movie_id", F.col("rating").alias("_old"), F.col("ts").alias("_ts"))
    latest = latest_lines(lines).join(stored, ["user_id", "movie_id"], "left")
    # At equal times the line wins, as in the merged table.
    changes = write_table(
        latest.where("_ts is null or ts >= _ts").select(
            "user_id",
            "movie_id",
            F.col("_old").isNull().cast("long").alias("n"),
            (F.col("rating") - F.coalesce("_old", F.lit(0.0))).alias("s"),
        ).where("n <> 0 or s <> 0"),
        f"{path}/changes",
    )
    moved = changes.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).where("n <> 0 or s <> 0")
    both = model.movies.join(moved.select("movie_id", F.col("n").alias("_n"), F.col("s").alias("_s")), "movie_id", "full")

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    movies = write_table(
        both.select(
            "movie_id",
            (known("n") + known("_n")).alias("n"),
            (known("s") + known("_s")).alias("s"),
            known("n").alias("n_before"),
            known("s").alias("s_before"),
            F.col("_n").isNotNull().alias("moved"),
        ),
        f"{path}/movies",
    )
    now, before = _movie_terms(model.movie_penalty), _movie_terms(model.movie_penalty, "n_before", "s_before")
    was_rated = F.col("n_before") > 0
    terms = movies.select(
        "movie_id",
        "moved",
        *[x.alias(c) for x, c in zip(now, ("share", "weight"), strict=True)],
        *[(x - F.when(was_rated, y).otherwise(0.0)).alias(c) for x, y, c in zip(now, before, ("share_moved", "weight_moved"), strict=True)],
    )
    # Earlier ratings of moved movies, then the drop's own: new pairs bring the movie's whole terms.
    moved_terms = terms.where("moved")
    earlier = stored.join(lookup(moved_terms, moved_terms.count()), "movie_id").select(
        "user_id", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s"), F.col("share_moved").alias("share"), F.col("weight_moved").alias("weight")
    )
    own = changes.join(terms, "movie_id").select(
        "user_id", "n", "s", *[(F.col("n") * F.col(c)).alias(c) for c in ("share", "weight")]
    )
    users = model.users.unionByName(earlier).unionByName(own).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in USER_SUMS])
    merged = merge_ratings(model.ratings, lines).select("user_id", "movie_id", "rating", "ts")
    return ServedModel(
        write_table(merged, f"{path}/ratings"),
        movies.select("movie_id", "n", "s"),
        write_table(users, f"{path}/users"),
        model.movie_penalty,
        model.user_penalty,
    )


def effect_changes(before: ServedModel, after: ServedModel) -> DataFrame:
    """kind, id, n_before, n_after, effect_before, effect_after for every movie and user of ``after``."""
    old = before.effects().select("kind", "id", F.col("n").alias("n_before"), F.col("effect").alias("effect_before"))
    new = after.effects().select("kind", "id", F.col("n").alias("n_after"), F.col("effect").alias("effect_after"))
    return new.join(old, ["kind", "id"], "left").select(
        "kind", "id", F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"), "n_after", "effect_before", "effect_after"
    )
