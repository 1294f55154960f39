"""Jobs whose result plain SQL cannot state, checked against brute-force
versions computed here: k-fold penalty choice, genre components, the
exact-size sample, the sketches and the factor model."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinemetric.functions.columns import is_star_value
from cinemetric.operators import effects as fx
from cinemetric.operators.factors import fit_factors, with_factor_term
from cinemetric.plans import exploration, modelling, preparation, quality
from cinemetric.plans.pipeline import pipeline
from cinemetric.workspace import write_buckets


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _rmse_by_penalty(df):
    return {float(r["penalty"]): r["rmse"] for r in df.collect()}


def _brute_force_cv(train: pd.DataFrame, folds: int):
    """Refit every effect on the other folds, for every fold and penalty."""
    movie_sse = defaultdict(float)
    parts = []
    for f in range(folds):
        fit, score = train[train.fold != f], train[train.fold == f]
        mu = fit.rating.mean()
        b_u = fit.groupby("user_id").rating.mean() - mu
        movie = fit.assign(r=fit.rating - mu).groupby("movie_id").r.agg(["sum", "count"])
        parts.append((f, fit, score, mu, b_u, movie))
        for lam in fx.MOVIE_PENALTIES:
            c_i = movie["sum"] / (movie["count"] + lam) if lam > 0 else movie["sum"] / movie["count"]
            pred = mu + score.user_id.map(b_u).fillna(0.0) + score.movie_id.map(c_i).fillna(0.0)
            movie_sse[lam] += float(((score.rating - pred) ** 2).sum())
    n = len(train)
    movie_rmse = {lam: math.sqrt(s / n) for lam, s in movie_sse.items()}
    lam_m = min(movie_rmse, key=lambda k: (movie_rmse[k], k))
    user_sse = defaultdict(float)
    for f, fit, score, mu, _, movie in parts:
        c_i = movie["sum"] / (movie["count"] + lam_m) if lam_m > 0 else movie["sum"] / movie["count"]
        res = fit.rating - mu - fit.movie_id.map(c_i).fillna(0.0)
        user = res.groupby(fit.user_id).agg(["sum", "count"])
        for lam in fx.USER_PENALTIES:
            c_u = user["sum"] / (user["count"] + lam) if lam > 0 else user["sum"] / user["count"]
            pred = mu + score.movie_id.map(c_i).fillna(0.0) + score.user_id.map(c_u).fillna(0.0)
            user_sse[lam] += float(((score.rating - pred) ** 2).sum())
    user_rmse = {lam: math.sqrt(s / n) for lam, s in user_sse.items()}
    return movie_rmse, user_rmse


def test_cross_validated_penalties_match_refitting_every_fold(spark, small_dir):
    folds, seed = 5, 7
    out = modelling.cross_validated_penalties(spark, small_dir, folds=folds, seed=seed)
    train = (
        pipeline(spark, small_dir)
        .train.select("user_id", "movie_id", "rating")
        .withColumn("fold", F.pmod(F.xxhash64("user_id", "movie_id", F.lit(seed)), F.lit(folds)).cast("int"))
        .toPandas()
    )
    movie_rmse, user_rmse = _brute_force_cv(train, folds)
    got_movie = _rmse_by_penalty(out.where(F.col("kind") == "movie"))
    got_user = _rmse_by_penalty(out.where(F.col("kind") == "user"))
    for lam, want in movie_rmse.items():
        assert math.isclose(got_movie[lam], want, rel_tol=1e-9), lam
    for lam, want in user_rmse.items():
        assert math.isclose(got_user[lam], want, rel_tol=1e-9), lam
    chosen = {(r["kind"], float(r["penalty"])) for r in out.where("chosen").collect()}
    assert chosen == {
        ("movie", min(movie_rmse, key=lambda k: (movie_rmse[k], k))),
        ("user", min(user_rmse, key=lambda k: (user_rmse[k], k))),
    }


def test_genre_components_match_numpy(spark, data_dir):
    got = [(r["component"], r["variance"], r["share"]) for r in
           exploration.genre_components(spark, data_dir).orderBy("component").collect()]
    cat = pipeline(spark, data_dir).catalogue().select("movie_id", "genres").toPandas()
    tags = [set(t for t in g.split("|") if t) if isinstance(g, str) else set() for g in cat.genres]
    vocab = sorted(set().union(*tags)) if tags else []
    if not vocab or len(cat) < 2:
        assert got == []
        return
    x = np.array([[1.0 if t in row else 0.0 for t in vocab] for row in tags])
    want = np.sort(np.clip(np.linalg.eigvalsh(np.cov(x, rowvar=False)), 0.0, None))[::-1]
    assert [g[0] for g in got] == list(range(1, len(vocab) + 1))
    for (_, variance, share), v in zip(got, want):
        assert math.isclose(variance, v, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(share, v / want.sum(), rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("n", [0, 1, 57, 10**9])
def test_sample_is_the_n_smallest_key_hashes(spark, data_dir, n):
    seed = 2
    got = preparation.sample_ratings(spark, data_dir, n=n, seed=seed)
    keys = [(r["user_id"], r["movie_id"]) for r in got.select("user_id", "movie_id").collect()]
    train = pipeline(spark, data_dir).train.select("user_id", "movie_id").collect()
    digest = {
        (r["user_id"], r["movie_id"]): hashlib.md5(f"sample:{seed}:{r['user_id']}:{r['movie_id']}".encode()).hexdigest()
        for r in train
    }
    want = sorted(digest, key=digest.get)[: min(n, len(digest))]
    assert len(keys) == len(set(keys)) == len(want)
    assert set(keys) == set(want)
    again = preparation.sample_ratings(spark, data_dir, n=n, seed=seed).select("user_id", "movie_id").collect()
    assert {(r["user_id"], r["movie_id"]) for r in again} == set(keys)


def test_distinct_raters_within_error(spark, data_dir):
    est = {r["movie_id"]: r["n_users_est"] for r in quality.approx_distinct_raters(spark, data_dir).collect()}
    ratings = pipeline(spark, data_dir).ratings().where(is_star_value("rating"))
    exact = {r["movie_id"]: r["n"] for r in
             ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for movie, n in exact.items():
        assert abs(est[movie] - n) <= 0.05 * n, movie


def test_heavy_hitters_meet_the_bounds(spark, data_dir):
    got = {r["movie_id"]: r["n_est"] for r in quality.approx_top_movies(spark, data_dir).collect()}
    ratings = pipeline(spark, data_dir).ratings()
    total = ratings.count()
    exact = {r["movie_id"]: r["n"] for r in ratings.groupBy("movie_id").agg(F.count("*").alias("n")).collect()}
    for movie, n in exact.items():
        if n >= 0.01 * total:
            assert movie in got
        if n < 0.005 * total:
            assert movie not in got
    for movie, n_est in got.items():
        assert abs(n_est - exact[movie]) <= 0.005 * total


def test_approximate_quartiles_stay_within_rank_error(spark, data_dir):
    accuracy = 10_000
    row = exploration.approx_rating_summary(spark, data_dir, accuracy=accuracy).first()
    values = sorted(r["rating"] for r in pipeline(spark, data_dir).train.select("rating").collect())
    n = len(values)
    if n == 0:
        return
    tol = n / accuracy + 1
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        lo = max(0, math.floor(p * n - tol))
        hi = min(n - 1, math.ceil(p * n + tol))
        assert values[lo] <= row[name] <= values[hi], name
    assert math.isclose(row["mean"], sum(values) / n)


def test_factor_model_beats_its_baseline_on_the_holdout(spark, medium_dir):
    out = modelling.matrix_factorization(spark, medium_dir)
    holdout = pipeline(spark, medium_dir).holdout
    assert out.count() == holdout.count()
    bounds = out.agg(F.min("prediction"), F.max("prediction"), F.count_if(F.col("prediction").isNull())).first()
    assert 0.5 <= bounds[0] and bounds[1] <= 5.0 and bounds[2] == 0
    errors = out.agg(*[F.avg(F.pow(F.col("rating") - F.col(c), 2)).alias(c) for c in ("baseline", "prediction")]).first()
    assert errors["prediction"] < errors["baseline"]


def test_factors_find_a_planted_structure(spark, scratch):
    """Residuals made as products of one user and one movie trait; one movie has a third of them."""
    draw = random.Random(2)
    users, movies = ([draw.choice((-1.0, 1.0)) for _ in range(n)] for n in (300, 40))
    pairs = {(u, 0) for u in range(300)} | {(u, draw.randrange(40)) for u in range(300) for _ in range(12)}
    rows = [(u, m, users[u] * movies[m] + draw.gauss(0, 0.1)) for u, m in sorted(pairs)]
    residuals = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, residual double")
    found = fit_factors(residuals, scratch, rank=2, penalty=0.01)
    assert found[2] > 0.9
    scored = with_factor_term(residuals, *found[:2], rank=2).collect()
    assert sum((r["residual"] - r["term"]) ** 2 for r in scored) / len(scored) < 0.1


def test_factors_of_users_stay_in_the_buckets_of_their_ratings(spark, scratch):
    rows = [(u, m, (-1.0) ** (u + m)) for u in range(60) for m in range(12) if (u * m) % 5]
    residuals = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, residual double")
    dealt = write_buckets(residuals.repartition(4, "user_id"), f"{scratch}/residuals", "user_id", 4)
    users, movies, weight = fit_factors(dealt, f"{scratch}/dealt", rank=2, buckets=4)
    plan = dealt.join(users.hint("merge"), "user_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    plain = fit_factors(residuals, f"{scratch}/plain", rank=2)
    assert math.isclose(weight, plain[2], rel_tol=1e-6)
    for one, other in zip((users, movies), plain, strict=False):
        for a, b in zip(sorted(one.collect()), sorted(other.collect()), strict=True):
            assert a == pytest.approx(b, abs=1e-6)
