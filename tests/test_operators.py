"""Hand-worked checks of single operators on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinemetric.functions.columns import clamp_to_scale, genre_tags, release_year, separator_count, utc_day, utc_year
from cinemetric.operators import effects as fx
from cinemetric.operators.facts import build_facts, latest_per_pair
from cinemetric.operators.split import draw_size, prefix_counts, warm_split
from cinemetric.operators.stats import dense_positions, rating_stats, top_with_ties

# A nine-cell model small enough to check by hand: three users, three movies,
# six train cells and one holdout cell per user.
TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 3.0), (3, 30, 1.0)]
HOLDOUT = [(1, 30, 2.0), (2, 20, 3.0), (3, 10, 4.0)]


def _frame(spark, rows, schema="user_id long, movie_id long, rating double"):
    return spark.createDataFrame(rows, schema)


def _fixed_model(spark, movie_penalty: float, user_penalty: float) -> fx.BiasModel:
    train = _frame(spark, TRAIN)
    mu, n = fx.global_mean(train)
    movies = fx.effect_columns_movies(fx.movie_sums(train), mu, movie_penalty)
    per_user = fx.user_table(train, mu, movies)
    users = fx.effect_columns_users(per_user, mu, user_penalty)
    return fx.BiasModel(mu, n, movie_penalty, 0.0, user_penalty, 0.0, movies, users, None, None)


def _by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_nine_cell_effects(spark):
    model = _fixed_model(spark, 2.0, 0.0)
    assert model.mu == pytest.approx(3.0)
    b_i = _by_key(model.movies, "movie_id", "b_i")
    c_i = _by_key(model.movies, "movie_id", "c_i")
    b_u = _by_key(model.users, "user_id", "b_u")
    c_u = _by_key(model.users, "user_id", "c_u")
    assert [b_i[k] for k in (10, 20, 30)] == pytest.approx([1.5, 0.5, -2.0])
    assert [b_u[k] for k in (1, 2, 3)] == pytest.approx([1.5, -0.5, -1.0])
    assert [c_i[k] for k in (10, 20, 30)] == pytest.approx([0.75, 0.25, -1.0])
    # The regularized user effect subtracts the movie effect, so it differs from b_u.
    assert [c_u[k] for k in (1, 2, 3)] == pytest.approx([1.0, -0.375, -0.625])


def test_nine_cell_predictions_and_rmse(spark):
    model = _fixed_model(spark, 2.0, 0.0)
    scored = fx.predictions(_frame(spark, HOLDOUT), model)
    by_user = {r["user_id"]: r for r in scored.collect()}
    expected = {
        1: ([3, 3, 3], 0.816497),
        2: ([1, 3.5, 4.5], 0.707107),
        3: ([2.5, 3, 3.5], 0.408248),
        4: ([3.5, 2.75, 2.75], 1.136515),
        5: ([3, 2.875, 3.125], 0.770552),
        6: ([3, 2.875, 3.125], 0.770552),
    }
    for k, (preds, _) in expected.items():
        assert [by_user[u][f"pred_{k}"] for u in (1, 2, 3)] == pytest.approx(preds)
    board = {r["model"]: r["rmse"] for r in fx.leaderboard(scored).collect()}
    for k, (_, value) in expected.items():
        assert board[k] == pytest.approx(value, abs=1e-6)


def test_sweeps_match_a_direct_loop(spark):
    train = _frame(spark, TRAIN)
    mu, _ = fx.global_mean(train)
    users = fx.user_sums(train).select("user_id", (F.col("sum_r") / F.col("n") - mu).alias("b_u"))
    grid = (0.0, 1.0, 2.0, 5.0)
    sweep = {r["penalty"]: r["rmse"] for r in fx.movie_penalty_sweep(train, mu, users, grid).collect()}
    b_u = {r["user_id"]: r["b_u"] for r in users.collect()}
    for lam in grid:
        sums: dict[int, list[float]] = {}
        for u, m, r in TRAIN:
            sums.setdefault(m, []).append(r - mu)
        c = {m: sum(v) / (len(v) + lam) for m, v in sums.items()}
        direct = math.sqrt(sum((r - (mu + b_u[u] + c[m])) ** 2 for u, m, r in TRAIN) / len(TRAIN))
        assert sweep[lam] == pytest.approx(direct, rel=1e-12)


def test_user_sweep_never_falls_and_ties_go_to_the_smaller_penalty(spark):
    model = _fixed_model(spark, 2.0, 0.0)
    per_user = fx.user_table(_frame(spark, TRAIN), model.mu, model.movies)
    rows = sorted((r["penalty"], r["rmse"]) for r in fx.user_penalty_sweep(per_user).collect())
    values = [v for _, v in rows]
    assert all(b >= a - 1e-12 for a, b in zip(values, values[1:]))
    tie = spark.createDataFrame([(4.0, 0.5), (2.0, 0.5), (6.0, 0.7)], "penalty double, rmse double")
    assert fx.best_penalty(tie) == (2.0, 0.5)


def test_regularized_effect_at_zero_equals_raw_and_shrinks(spark):
    train = _frame(spark, TRAIN)
    mu, _ = fx.global_mean(train)
    sums = fx.movie_sums(train)
    raw = _by_key(fx.effect_columns_movies(sums, mu, 0.0), "movie_id", "b_i")
    previous = None
    for lam in (0.0, 1.0, 3.0, 10.0):
        c = _by_key(fx.effect_columns_movies(sums, mu, lam), "movie_id", "c_i")
        if lam == 0.0:
            assert c == pytest.approx(raw)
        if previous is not None:
            assert all(abs(c[k]) <= abs(previous[k]) + 1e-12 for k in c)
        previous = c


def test_rmse_is_null_when_a_prediction_is_missing(spark):
    df = spark.createDataFrame([(4.0, 4.0), (3.0, None)], "rating double, p double")
    assert df.agg(fx.rmse("rating", "p").alias("r")).first()["r"] is None


def test_clamp_keeps_null_and_limits_to_scale(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (5.0,), (5.3,), (None,)], "p double")
    assert [r[0] for r in df.select(clamp_to_scale("p")).collect()] == [0.5, 0.5, 5.0, 5.0, None]


def test_release_year_takes_the_first_parenthesized_year(spark):
    df = spark.createDataFrame(
        [("2001: A (1968) (1999)",), ("No Year",), ("Range (1990-1992)",), ("Alt (Другое) (1996)",), (None,)],
        "title string",
    )
    assert [r[0] for r in df.select(release_year("title")).collect()] == [1968, None, None, 1996, None]


def test_review_year_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(1041379199,), (1041379200,)], "ts long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(utc_year("ts"), utc_day("ts").cast("string")).collect()
            assert [tuple(r) for r in rows] == [(2002, "2002-12-31"), (2003, "2003-01-01")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_tags_and_separators(spark):
    df = spark.createDataFrame([("Drama",), ("Comedy|Drama|Comedy",), ("a||b|",), (None,)], "genres string")
    rows = df.select(genre_tags("genres").alias("t"), separator_count("genres").alias("s")).collect()
    assert [r["t"] for r in rows] == [["Drama"], ["Comedy", "Drama"], ["a", "b"], None]
    assert [r["s"] for r in rows] == [0, 2, 3, None]


def test_top_with_ties_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 3), ("e", None)], "k string, w int")
    assert sorted(r["k"] for r in top_with_ties(df, 2, "w").collect()) == ["a", "b", "c"]


def test_group_of_one_row_has_no_spread(spark):
    df = spark.createDataFrame([("x", 4.0), ("y", 3.0), ("y", 5.0)], "g string, rating double")
    stats = {r["g"]: r for r in rating_stats(df, "g").collect()}
    assert stats["x"]["sd"] is None and stats["x"]["se"] is None
    assert stats["y"]["sd"] == pytest.approx(math.sqrt(2.0))


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (5.0,)], "rating double")
    row = df.agg(F.percentile("rating", [0.25, 0.5, 0.75]).alias("q"), F.avg("rating").alias("m")).first()
    assert list(row["q"]) == pytest.approx([1.75, 2.5, 3.5])
    assert row["m"] == pytest.approx(2.75)


def test_dense_positions_number_in_numeric_order(spark):
    ids = spark.createDataFrame([(2,), (10,), (1,), (300,), (25,)], "id long")
    codes = {r["id"]: r["code"] for r in dense_positions(ids, ["id"], "code").collect()}
    assert codes == {1: 1, 2: 2, 10: 3, 25: 4, 300: 5}


def test_draw_size_is_exact_decimal():
    assert draw_size(70, 0.1) == 7
    assert draw_size(71, 0.1) == 8
    assert draw_size(1, 0.1) == 1


def test_latest_rating_per_pair_wins_then_higher_rating(spark):
    rows = [
        (1, 10, 3.0, 100),
        (1, 10, 4.0, 200),
        (1, 10, 2.0, 200),
        (1, 10, 4.0, 200),  # an exact copy
        (2, 10, float("nan"), 300),
        (2, 10, 5.0, 0),
        (2, 10, 3.5, 50),
    ]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"]) for r in latest_per_pair(df).collect()}
    assert got == {(1, 10): (4.0, 200), (2, 10): (3.5, 50)}


def test_facts_keep_ratings_of_unknown_movies(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0, 100), (1, 99, 3.0, 100)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame(
        [(10, "A (2000)", "Drama"), (10, "A (2000)", "Drama")], "movie_id long, title string, genres string"
    )
    facts = {r["movie_id"]: r for r in build_facts(ratings, movies).collect()}
    assert facts[10]["title"] == "A (2000)" and facts[10]["release_year"] == 2000
    assert facts[99]["title"] is None and facts[99]["genres"] is None


def test_warm_split_moves_every_row_of_an_unseen_user_back(spark):
    rows = [
        (1, 10, True),
        (1, 20, True),  # every rating of user 1 is drawn
        (2, 10, False),
        (2, 20, False),
        (3, 10, True),
        (3, 30, False),
        (4, 30, True),  # movie 30 is also undrawn through user 3
    ]
    drawn = spark.createDataFrame(rows, "user_id long, movie_id long, is_drawn boolean")
    out = {(r["user_id"], r["movie_id"]): r["is_holdout"] for r in warm_split(drawn).collect()}
    assert out[(1, 10)] is False and out[(1, 20)] is False
    assert out[(3, 10)] is True
    assert out[(4, 30)] is False


def test_hash_prefixes_stay_few_for_many_rows(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("bin"), F.md5(F.col("id").cast("string")).alias("_h"))
    counts, _ = prefix_counts(rows, "bin", "_h", 1_000_000_000)
    try:
        assert counts.count() <= 16**3
    finally:
        counts.unpersist()
