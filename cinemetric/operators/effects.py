"""Additive bias models: global mean, movie and user effects, penalty sweeps.

Six predictors are compared, all fitted on train only:

1. mean                 mu
2. movie                mu + b_i
3. movie_user           mu + b_i + b_u
4. reg_movie_user       mu + c_i + b_u
5. regularized          mu + c_i + c_u
6. regularized_capped   model 5 limited to [0.5, 5]

b_i and b_u are plain mean offsets from mu (b_u does not remove the movie
effect). c_i = sum(r - mu) / (n + lambda_m) per movie; c_u = sum(r - mu - c_i)
/ (n + lambda_u) per user. The penalties are chosen by training error: the
movie penalty scoring mu + b_u + c_i, then the user penalty scoring
mu + c_i + c_u with c_i fixed.

Sweeps never rescan the facts per penalty. The movie sweep scores each train row
at all penalties in one pass. The user sweep needs no rows: for a user with n
residuals e, the squared error at penalty lambda is Q - 2 c E + n c^2 with
c = E / (n + lambda), E = sum(e) and Q = sum(e^2).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.columns import SCALE_HIGH, SCALE_LOW, clamp_to_scale

# Candidate penalties: movie 0, 2, ..., 60; user 0, 0.25, ..., 5.
MOVIE_PENALTIES = tuple(float(2 * i) for i in range(31))
USER_PENALTIES = tuple(i * 0.25 for i in range(21))

METHODS = (
    (1, "mean"),
    (2, "movie"),
    (3, "movie_user"),
    (4, "reg_movie_user"),
    (5, "regularized"),
    (6, "regularized_capped"),
)


def global_mean(train: DataFrame) -> tuple[float, int]:
    """(mu, n): mean rating and row count of train."""
    row = train.agg(F.avg("rating").alias("mu"), F.count("*").alias("n")).first()
    return (float(row["mu"]) if row["mu"] is not None else None), int(row["n"])


def movie_sums(train: DataFrame) -> DataFrame:
    """movie_id, n, sum_r: one hash aggregate with a partial step."""
    return train.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("sum_r"))


def user_sums(train: DataFrame) -> DataFrame:
    """user_id, n, sum_r."""
    return train.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("sum_r"))


def mean_offset(n: Column, sum_r: Column, mu: float) -> Column:
    """Key mean minus mu."""
    return sum_r / n - F.lit(mu)


def shrunk_offset(n: Column, sum_r: Column, mu: float, penalty: float) -> Column:
    """sum(r - mu) / (n + penalty), written as (sum r - n mu) so half-star sums stay exact."""
    return (sum_r - n * F.lit(mu)) / (n + F.lit(float(penalty)))


def sweep(df: DataFrame, grid: tuple[float, ...], rows: Column, error: Callable[[float], Column]) -> DataFrame:
    """RMSE per penalty: ``error`` gives each row's squared error at a penalty, ``rows`` counts the ratings."""
    totals = df.agg(rows.alias("_rows"), *[F.sum(error(float(lam))).alias(f"_sse{i}") for i, lam in enumerate(grid)])
    found = F.array(
        *[
            F.struct(
                F.lit(float(lam)).alias("penalty"),
                F.sqrt(F.greatest(F.col(f"_sse{i}"), F.lit(0.0)) / F.col("_rows")).alias("rmse"),
            )
            for i, lam in enumerate(grid)
        ]
    )
    return totals.select(F.explode(found).alias("s")).select("s.penalty", "s.rmse")


def movie_penalty_sweep(
    train: DataFrame, mu: float, users: DataFrame, grid: tuple[float, ...] = MOVIE_PENALTIES, movies: DataFrame | None = None
) -> DataFrame:
    """Training RMSE of mu + b_u + c_i(lambda) for each movie penalty.

    ``users`` has user_id and b_u, ``movies`` the ``movie_sums`` if at hand. Each
    train row is scored at all penalties where it lies, so only totals leave a task:
    sums per movie would be nearly as many as ratings if every task sees most movies.
    """
    n = F.col("n")
    fitted = (movie_sums(train) if movies is None else movies).select("movie_id", "n", (F.col("sum_r") - n * F.lit(mu)).alias("_fit"))
    rows = train.join(users.select("user_id", "b_u"), "user_id", "left").join(fitted, "movie_id", "left")
    residual = F.col("rating") - F.lit(mu) - F.col("b_u")
    scored = rows.select("n", "_fit", residual.alias("_e"))
    return sweep(scored, grid, F.count("*"), lambda lam: squared(F.col("_e") - F.col("_fit") / (n + F.lit(lam))))


def squared(x: Column) -> Column:
    return x * x


def user_penalty_sweep(per_user: DataFrame, grid: tuple[float, ...] = USER_PENALTIES) -> DataFrame:
    """Training RMSE of mu + c_i + c_u(lambda) for each user penalty.

    ``per_user`` has n, sum_f = sum(r - mu - c_i) and sq_f = its sum of squares
    per user (see ``user_table``); fitted and scored residuals coincide here.
    """
    n, s = F.col("n"), F.col("sum_f")

    def error(lam: float) -> Column:
        c = s / (n + F.lit(lam))
        return F.col("sq_f") - 2 * c * s + n * c * c

    return sweep(per_user, grid, F.sum("n"), error)


def best_penalty(sweep: DataFrame) -> tuple[float, float]:
    """(penalty, rmse) with the lowest RMSE; a tie goes to the smaller penalty."""
    row = sweep.orderBy(F.col("rmse").asc(), F.col("penalty").asc()).first()
    return float(row["penalty"]), float(row["rmse"])


def user_table(train: DataFrame, mu: float, movies: DataFrame) -> DataFrame:
    """Per user: n, sum_r, sum_f and sq_f, where f = r - mu - c_i.

    ``movies`` has movie_id and c_i. One join of train to the movie table and
    one aggregate by user serve the raw user effect, the user sweep and the
    regularized user effect at once.
    """
    f = F.col("rating") - F.lit(mu) - F.col("c_i")
    return (
        train.select("user_id", "movie_id", "rating")
        .join(movies.select("movie_id", "c_i"), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("sum_r"),
            F.sum(f).alias("sum_f"),
            F.sum(f * f).alias("sq_f"),
        )
    )


@dataclass
class BiasModel:
    """A fitted model: mu, the chosen penalties and two stored effect tables.

    ``movies``: movie_id, n, b_i, c_i. ``users``: user_id, n, b_u, c_u.
    """

    mu: float
    n_train: int
    movie_penalty: float
    movie_rmse: float
    user_penalty: float
    user_rmse: float
    movies: DataFrame
    users: DataFrame
    movie_sweep: DataFrame
    user_sweep: DataFrame


def effect_columns_movies(sums: DataFrame, mu: float, penalty: float) -> DataFrame:
    n, s = F.col("n"), F.col("sum_r")
    return sums.select(
        "movie_id",
        "n",
        mean_offset(n, s, mu).alias("b_i"),
        shrunk_offset(n, s, mu, penalty).alias("c_i"),
    )


def effect_columns_users(per_user: DataFrame, mu: float, penalty: float) -> DataFrame:
    n = F.col("n")
    return per_user.select(
        "user_id",
        "n",
        mean_offset(n, F.col("sum_r"), mu).alias("b_u"),
        (F.col("sum_f") / (n + F.lit(float(penalty)))).alias("c_u"),
    )


def predictions(df: DataFrame, model: BiasModel, unseen_as_zero: bool = False) -> DataFrame:
    """Add pred_1 ... pred_6 to rows with user_id and movie_id.

    A key missing from train gives a null effect, so every prediction that
    needs it is null; with ``unseen_as_zero`` a missing effect counts as 0.
    """
    mu = F.lit(model.mu)
    joined = df.join(model.movies.select("movie_id", "b_i", "c_i"), "movie_id", "left").join(
        model.users.select("user_id", "b_u", "c_u"), "user_id", "left"
    )
    if unseen_as_zero:
        for c in ("b_i", "c_i", "b_u", "c_u"):
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    p5 = mu + F.col("c_i") + F.col("c_u")
    return (
        joined.withColumn("pred_1", mu)
        .withColumn("pred_2", mu + F.col("b_i"))
        .withColumn("pred_3", mu + F.col("b_i") + F.col("b_u"))
        .withColumn("pred_4", mu + F.col("c_i") + F.col("b_u"))
        .withColumn("pred_5", p5)
        .withColumn("pred_6", clamp_to_scale(p5, SCALE_LOW, SCALE_HIGH))
    )


def rmse(truth: Column | str, prediction: Column | str) -> Column:
    """sqrt(mean((truth - prediction)^2)) as an aggregate; null if any prediction is null."""
    t = F.col(truth) if isinstance(truth, str) else truth
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    err = t - p
    return F.when(F.count(err) == F.count(F.lit(1)), F.sqrt(F.avg(err * err)))


def leaderboard(scored: DataFrame) -> DataFrame:
    """model, method, rmse for the six predictors over the scored rows."""
    totals = scored.agg(*[rmse("rating", f"pred_{k}").alias(f"r{k}") for k, _ in METHODS])
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("model"), F.lit(name).alias("method"), F.col(f"r{k}").alias("rmse"))
            for k, name in METHODS
        ]
    )
    return totals.select(F.explode(rows).alias("s")).select("s.model", "s.method", "s.rmse")
