"""Low-rank user and movie factors by alternating least squares.

Each side's normal equations are sums over its ratings, so tasks add them up before
the shuffle and a movie with a tenth of all ratings sends one row per task, not its
ratings. Only the solving of a key's few equations runs in Python.

Residuals that lie in buckets by user_id stay there: tables of users are then stored
in the same buckets, and those of movies are sent to them, so a task holds one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.workspace import lookup, write_buckets, write_table


# Buckets whose ratings are summed per movie in one task, before the sums are shuffled.
BUCKETS_A_TASK = 32


def _gathered(rows: DataFrame, buckets: int | None) -> DataFrame:
    """Several buckets to a task: one bucket alone has few ratings of most movies, so their sums would be as many as they are."""
    if not buckets:
        return rows
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(buckets / BUCKETS_A_TASK)))


def _names(rank: int) -> list[str]:
    return [f"f{k}" for k in range(rank)]


def _stored_users(users: DataFrame, path: str, buckets: int | None) -> DataFrame:
    return write_buckets(users, path, "user_id", buckets) if buckets else write_table(users, path)


def _stored_movies(movies: DataFrame, path: str) -> DataFrame:
    stored = write_table(movies, path)
    return lookup(stored, stored.count())


def starting_factors(keys: DataFrame, key: str, rank: int) -> DataFrame:
    """Small factors drawn from a hash of the key: the same on any cluster."""
    draws = [((F.pmod(F.xxhash64(key, F.lit(k)), F.lit(2001)) - 1000) / 10_000).alias(f) for k, f in enumerate(_names(rank))]
    return keys.select(key).distinct().select(key, *draws)


def solved_factors(
    residuals: DataFrame, other: DataFrame, key: str, by: str, rank: int, penalty: float, buckets: int | None = None
) -> DataFrame:
    """The factors of each ``key`` that fit its residuals best, given those of ``by`` in ``other``.

    ``penalty`` times the key's number of residuals is added to each squared factor.
    ``buckets`` is for a key that the buckets of ``residuals`` share.
    """
    names = _names(rank)
    pairs = list(combinations_with_replacement(range(rank), 2))
    sums = [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"a{n}") for n, (i, j) in enumerate(pairs)]
    sums += [F.sum(F.col("residual") * F.col(f)).alias(f"b{k}") for k, f in enumerate(names)]
    equations = _gathered(residuals.join(other, by), buckets).groupBy(key).agg(F.count("*").alias("n"), *sums)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = tuple(np.array(pairs).T)
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns)]
            left = np.zeros((batch.num_rows, rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = np.stack(columns[1 : 1 + len(pairs)], axis=1)
            left += penalty * columns[0][:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, np.stack(columns[1 + len(pairs) :], axis=1)[..., None])[..., 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=[key, *names])

    return equations.mapInArrow(solve, ", ".join([f"{key} long", *(f"{f} double" for f in names)]))


def factor_term(rank: int) -> Column:
    """The product of a row's user factors (u0, u1 ...) and movie factors (f0, f1 ...); 0 without them."""
    return sum((F.coalesce(F.col(f"u{k}") * F.col(f"f{k}"), F.lit(0.0)) for k in range(rank)), F.lit(0.0))


def with_factor_term(rows: DataFrame, users: DataFrame, movies: DataFrame, rank: int) -> DataFrame:
    """``rows`` with ``term``, the factors' share of each rating."""
    renamed = users.select("user_id", *[F.col(f"f{k}").alias(f"u{k}") for k in range(rank)])
    joined = rows.join(renamed, "user_id", "left").join(movies, "movie_id", "left")
    return joined.select(*rows.columns, factor_term(rank).alias("term"))


def fit_offsets(
    residuals: DataFrame, path: str, penalty: float = 5.0, rounds: int = 2, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(user_id, user_offset) and (movie_id, movie_offset): what is left of the one side's mean
    residual once the other's is taken off, each shrunk by ``penalty``, in turns.

    ``buckets`` is the number of buckets by user_id that ``residuals`` lie in, if they do."""
    users = residuals.select("user_id").distinct().withColumn("user_offset", F.lit(0.0))
    size = F.count("*") + F.lit(penalty)
    for n in range(rounds):
        movies = _gathered(residuals.join(users, "user_id"), buckets).groupBy("movie_id")
        movies = _stored_movies(
            movies.agg((F.sum(F.col("residual") - F.col("user_offset")) / size).alias("movie_offset")), f"{path}/movies-{n}"
        )
        users = residuals.join(movies, "movie_id").groupBy("user_id")
        users = _stored_users(
            users.agg((F.sum(F.col("residual") - F.col("movie_offset")) / size).alias("user_offset")), f"{path}/users-{n}", buckets
        )
    return users, movies


def with_offsets(rows: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``rows`` with ``offset``, the sum of the user's and the movie's offset."""
    offset = F.coalesce("user_offset", F.lit(0.0)) + F.coalesce("movie_offset", F.lit(0.0))
    joined = rows.join(users, "user_id", "left").join(movies, "movie_id", "left")
    return joined.select(*rows.columns, offset.alias("offset"))


def fit_factors(
    residuals: DataFrame, path: str, rank: int = 4, penalty: float = 0.05, rounds: int = 3, buckets: int | None = None
) -> tuple[DataFrame, DataFrame, float]:
    """(user factors, movie factors, weight) fitted on user_id, movie_id and residual.

    ``buckets`` is the number of buckets by user_id that ``residuals`` lie in, if they do.

    A tenth of the residuals, chosen by a hash of the pair, is kept from the fit.
    The weight, from 0 to 1, is how much of the factors' term serves these best, so
    factors that only follow noise add nothing.
    """
    is_kept = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(10)) == 0
    fitted, kept = residuals.where(~is_kept), residuals.where(is_kept)
    movies = _stored_movies(starting_factors(fitted, "movie_id", rank), f"{path}/movies-start")
    for n in range(rounds):
        users = _stored_users(solved_factors(fitted, movies, "user_id", "movie_id", rank, penalty), f"{path}/users-{n}", buckets)
        movies = _stored_movies(solved_factors(fitted, users, "movie_id", "user_id", rank, penalty, buckets), f"{path}/movies-{n}")
    scored = with_factor_term(kept, users, movies, rank)
    fit = scored.agg(F.sum(F.col("term") * F.col("residual")).alias("tr"), F.sum(F.col("term") * F.col("term")).alias("tt")).first()
    return users, movies, min(max(fit["tr"] / fit["tt"], 0.0), 1.0) if fit["tt"] else 0.0
