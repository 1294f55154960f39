"""Stored stages on small tables made up for these tests: work per user or movie leaves the ratings where they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import effects as fx
from cinemetric.operators.backtest import backtest_some, movie_effects_before
from cinemetric.operators.history import with_history
from cinemetric.operators.split import warm_split
from cinemetric.plans import exploration, modelling
from cinemetric.plans.pipeline import pipeline
from cinemetric.workspace import bucket_table


@pytest.fixture
def stages(spark, scratch):
    ratings = [(u, m, 1.0 + (u + m) % 4, 1_000_000_000 + 86_400 * 20 * u + m) for u in range(40) for m in range(12) if (u * m) % 5 != 1]
    spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double, ts bigint").write.parquet(f"{scratch}/ratings.parquet")
    movies = [(m, f"Made up {m} (1999)", "Drama|War" if m % 2 else "Comedy") for m in range(11)]
    spark.createDataFrame(movies, "movie_id bigint, title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Tables as small as these would be broadcast for their size alone.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield pipeline(spark, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_features_shuffle_ratings_by_movie_only(stages):
    featured = with_history(stages.facts)
    assert "hashpartitioning(user_id" not in plan(featured) and "Join" not in plan(featured)
    assert featured.count() == stages.facts.count()


def test_genres_of_train_are_read_without_shuffling_ratings(stages):
    genres = stages.train.select("genres").distinct()
    assert "SortMergeJoin" not in plan(genres)
    assert {r["genres"] for r in genres.collect()} == {"Drama|War", "Comedy", None}
    assert "Exchange" not in plan(stages.train.groupBy("user_id").count())


def test_cold_start_flags_shuffle_no_ratings_by_user(stages):
    drawn = stages.facts.select("user_id", "movie_id", (F.col("user_id") == 3).alias("is_drawn"))
    flagged = warm_split(drawn)
    assert "hashpartitioning(user_id" not in plan(flagged)
    assert flagged.where("is_drawn and not user_seen and not is_holdout").count() == drawn.where("is_drawn").count() > 0


def test_ratings_of_the_most_rated_movies_stay_in_place(spark, stages):
    raters = exploration.first_raters(spark, stages.data_dir, top_n=3)
    assert "SortMergeJoin" not in plan(raters) and "Exchange hashpartitioning" not in plan(raters)
    assert [r["user_id"] for r in raters.collect()] == sorted(r["user_id"] for r in raters.collect())
    assert exploration.title_user_matrix(spark, stages.data_dir, top_n=3).count() >= 3


def test_recommendations_keep_each_user_in_place(spark, stages):
    modelling.recommend_top_n(spark, stages.data_dir, 3)
    ranks = spark.table(bucket_table(f"{stages.output('recommendations_top3')}-ranks"))
    assert "Exchange" not in plan(ranks.groupBy("user_id").count())


def test_unrated_places_are_found_where_ratings_lie(stages):
    rated = stages.facts.select("user_id", (F.col("movie_id") + 1).cast("int").alias("g"))
    users = stages.train.select("user_id").groupBy("user_id").count()
    found = modelling.first_unrated(users, rated, 2, 12)
    assert "hashpartitioning" not in plan(found)
    # User 3 lacks the movies 2 and 7, user 0 none.
    assert {tuple(r) for r in found.where("user_id in (0, 3)").collect()} == {(3, 3, 1), (3, 8, 2)}


def test_movie_sweep_shuffles_no_ratings(stages):
    train = stages.train.select("user_id", "movie_id", "rating")
    users = train.groupBy("user_id").agg((F.avg("rating") - 2.5).alias("b_u"))
    movies = F.broadcast(fx.movie_sums(train).localCheckpoint())
    assert "hashpartitioning" not in plan(fx.movie_penalty_sweep(train, 2.5, users, movies=movies))


def test_sums_of_other_folds_shuffle_no_ratings_by_user(stages):
    train = stages.train.select("user_id", "rating", (F.col("movie_id") % 2).alias("fold"))
    found = modelling.out_of_fold(train, "user_id", [0.0, 0.0])
    assert "Exchange" not in plan(found)
    assert found.agg(F.sum("on0") + F.sum("on1")).first()[0] == train.count()


def test_backtest_shuffles_no_ratings_by_user(stages):
    rows = stages.facts.select("user_id", "movie_id", "rating", F.year(F.timestamp_seconds("ts")).alias("year"))
    sums = rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).localCheckpoint()
    movies = F.broadcast(movie_effects_before(sums, {2002: 2.5, 2003: 2.5}, 1.0).localCheckpoint())
    found = backtest_some(rows, movies, {2002: 2.5, 2003: 2.5}, 1.0)
    assert "hashpartitioning(user_id" not in plan(found) and "hashpartitioning(movie_id" not in plan(found)
    assert found.agg(F.sum("n_scored")).first()[0] == rows.where("year in (2002, 2003)").count() > 0
