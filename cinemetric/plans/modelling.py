"""Jobs that fit, tune, score and diagnose the bias models.

The fitted model (mu, the two penalties and the movie and user effect
tables) is built once per input by the pipeline and stored; every job here
starts from it. Only mu and the two chosen penalties reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.columns import HALF_STAR_EPOCH, clamp_to_scale, genre_tags, utc_year
from cinemetric.operators import effects as fx
from cinemetric.operators.factors import fit_factors, fit_offsets, with_factor_term, with_offsets
from cinemetric.operators.stats import dense_positions
from cinemetric.plans.pipeline import MODEL_CTE, TAGS_SQL, pipeline
from cinemetric.workspace import lookup, write_buckets, write_table

SCALE_LOW, SCALE_HIGH = 0.5, 5.0


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu, the mean train rating every model starts from, and the train row count."""
    return pipeline(spark, data_dir).train.agg(F.avg("rating").alias("mu"), F.count("*").alias("n_train"))


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw movie effect b_i: the movie's mean train rating minus mu."""
    return pipeline(spark, data_dir).model.movies.select("movie_id", "n", "b_i")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user effect b_u: the user's mean train rating minus mu (movie effect not removed)."""
    return pipeline(spark, data_dir).model.users.select("user_id", "n", "b_u")


def reg_movie_effects(spark: SparkSession, data_dir: str, penalty: float | None = None) -> DataFrame:
    """Regularized movie effect c_i = sum(r - mu) / (n + penalty); the chosen
    movie penalty unless one is given."""
    p = pipeline(spark, data_dir)
    m = p.model
    lam = m.movie_penalty if penalty is None else float(penalty)
    sums = p.movie_totals()
    return sums.select(
        "movie_id",
        "n",
        F.lit(lam).alias("penalty"),
        fx.shrunk_offset(F.col("n"), F.col("sum_r"), m.mu, lam).alias("c_i"),
    )


def reg_user_effects(spark: SparkSession, data_dir: str, penalty: float | None = None) -> DataFrame:
    """Regularized user effect c_u = sum(r - mu - c_i) / (n + penalty) at the
    chosen movie penalty; the chosen user penalty unless one is given."""
    p = pipeline(spark, data_dir)
    m = p.model
    lam = m.user_penalty if penalty is None else float(penalty)
    per_user = p.per_user_sums()
    return per_user.select(
        "user_id", "n", F.lit(lam).alias("penalty"), (F.col("sum_f") / (F.col("n") + F.lit(lam))).alias("c_u")
    )


def movie_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE of mu + b_u + c_i(lambda) for lambda = 0, 2, ..., 60."""
    return pipeline(spark, data_dir).model.movie_sweep.select("penalty", "rmse")


def user_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE of mu + c_i + c_u(lambda) for lambda = 0, 0.25, ..., 5."""
    return pipeline(spark, data_dir).model.user_sweep.select("penalty", "rmse")


def _best(sweep: DataFrame, kind: str) -> DataFrame:
    return sweep.orderBy(F.col("rmse").asc(), F.col("penalty").asc()).limit(1).select(
        F.lit(kind).alias("kind"), "penalty", "rmse"
    )


def best_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie penalty, then the user penalty, with the lowest training RMSE;
    a tie goes to the smaller penalty."""
    m = pipeline(spark, data_dir).model
    return _best(m.movie_sweep, "movie").unionByName(_best(m.user_sweep, "user"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the six models in order, from the stored train and
    holdout snapshots, with penalties tuned on train. Written as a table."""
    p = pipeline(spark, data_dir)
    return p.stored("leaderboard", lambda path: write_table(fx.leaderboard(p.holdout_scored), path))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout rating scored by all six models on the same row."""
    return pipeline(spark, data_dir).holdout_scored.select(
        "user_id", "movie_id", "rating", *[f"pred_{k}" for k, _ in fx.METHODS]
    )


def _final(p) -> DataFrame:
    def make(path: str) -> DataFrame:
        scored = p.holdout_scored.select(
            "user_id",
            "movie_id",
            "rating",
            "ts",
            F.col("pred_6").alias("prediction"),
            (F.col("pred_6") - F.col("rating")).alias("error"),
        )
        return write_table(scored, path)

    return p.stored("final_predictions", make)


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model (regularized movie and user effects, capped to [0.5, 5])
    on every holdout rating, with the error. Written as a table."""
    return _final(pipeline(spark, data_dir)).select("user_id", "movie_id", "rating", "prediction", "error")


def out_of_range_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped regularized predictions strictly below 0.5 and strictly above 5."""
    scored = pipeline(spark, data_dir).holdout_scored
    return scored.agg(
        F.count_if(F.col("pred_5") < SCALE_LOW).alias("below"),
        F.count_if(F.col("pred_5") > SCALE_HIGH).alias("above"),
    )


def shrinkage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: n, sqrt(n), raw effect b_i and regularized effect c_i."""
    movies = pipeline(spark, data_dir).model.movies
    return movies.select("movie_id", "n", F.sqrt(F.col("n")).alias("sqrt_n"), "b_i", "c_i")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true rating on the holdout: rows, mean and sd of the final
    prediction, with mu for reference (exact conditional means instead of a
    fitted smoother)."""
    p = pipeline(spark, data_dir)
    mu = p.model.mu
    return _final(p).groupBy("rating").agg(
        F.count("*").alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        F.stddev_samp("prediction").alias("sd_prediction"),
        F.lit(mu).alias("mu"),
    )


def era_rounded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final predictions rounded half up to whole stars for ratings made before
    2003, when only whole stars existed."""
    final = _final(pipeline(spark, data_dir))
    rounded = F.when(F.col("ts") < HALF_STAR_EPOCH, F.round("prediction", 0)).otherwise(F.col("prediction"))
    return final.select("user_id", "movie_id", "rating", "prediction", rounded.alias("rounded"))


def _support_from(n: Column) -> Column:
    """Lower end of the decade bucket of a positive count: 1, 10, 100, ..."""
    return F.pow(F.lit(10), F.length(n.cast("string")) - 1).cast("long")


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error by how many train ratings stand behind the effects.

    Every holdout row is counted twice: once by its movie's train rating
    count and once by its user's, each bucketed by decade (1-9, 10-99, ...).
    Per (side, bucket) the job reports rows and the RMSE of the unregularized
    movie-and-user model beside the final model, which shows where shrinking
    sparse effects pays off. Both sides come from one pass over the scored
    holdout: each row is exploded into its two (side, count) pairs and one
    aggregate with a map-side partial step reduces them.
    """
    p = pipeline(spark, data_dir)
    m = p.model
    rows = (
        p.holdout_scored.select("user_id", "movie_id", "rating", "pred_3", "pred_6")
        .join(m.movies.select("movie_id", F.col("n").alias("n_movie")), "movie_id", "left")
        .join(m.users.select("user_id", F.col("n").alias("n_user")), "user_id", "left")
    )
    sides = F.array(
        F.struct(F.lit("movie").alias("side"), F.col("n_movie").alias("n_train")),
        F.struct(F.lit("user").alias("side"), F.col("n_user").alias("n_train")),
    )
    long = rows.select("rating", "pred_3", "pred_6", F.explode(sides).alias("s")).where(F.col("s.n_train").isNotNull())
    return (
        long.groupBy(F.col("s.side").alias("side"), _support_from(F.col("s.n_train")).alias("support_from"))
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred_3"), 2))).alias("rmse_movie_user"),
            F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred_6"), 2))).alias("rmse_final"),
        )
        .select("side", "support_from", (F.col("support_from") * 10 - 1).alias("support_to"), "n",
                "rmse_movie_user", "rmse_final")
    )


def rmse_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model holdout RMSE for ratings made before 2003 (whole stars only)
    and from 2003 on, beside the RMSE after rounding predictions half up to
    whole stars, to show whether rounding pays off in either era."""
    final = _final(pipeline(spark, data_dir))
    era = F.when(F.col("ts") < HALF_STAR_EPOCH, F.lit("before_2003")).otherwise(F.lit("from_2003"))
    return final.groupBy(era.alias("era")).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse_final"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.round("prediction", 0), 2))).alias("rmse_whole_star"),
    )


# Lower ends of the activity-span buckets in days: same day, under a week,
# under a month, under a year, a year or more.
SPAN_BUCKETS = (0, 1, 7, 30, 365)


def user_activity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model holdout RMSE by how long each user has been rating: the
    span in whole days between the user's first and last train rating,
    bucketed at a day, a week, a month and a year. The per-user spans are
    one partial aggregate over train; the holdout rows join them by user."""
    p = pipeline(spark, data_dir)
    spans = p.train.groupBy("user_id").agg(
        F.floor((F.max("ts") - F.min("ts")) / 86400).cast("long").alias("span_days")
    )
    bucket = F.lit(SPAN_BUCKETS[0])
    for low in SPAN_BUCKETS[1:]:
        bucket = F.when(F.col("span_days") >= low, F.lit(low)).otherwise(bucket)
    return (
        _final(p)
        .join(spans, "user_id", "left")
        .groupBy(bucket.cast("int").alias("span_from"))
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg(F.pow(F.col("error"), 2))).alias("rmse_final"),
        )
    )


# -- diagnostics over train ------------------------------------------------------


def _train_with_effects(p) -> DataFrame:
    m = p.model
    return (
        p.train.select("user_id", "movie_id", "rating", "ts", "genres", "release_year")
        .join(m.movies.select("movie_id", "b_i", "c_i"), "movie_id", "left")
        .join(m.users.select("user_id", "b_u", "c_u"), "user_id", "left")
    )


CORRELATION_VARIABLES = ("rating", "review_delay", "b_i", "b_u", "prediction")


def effect_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations over every train row with a review delay, between
    rating, review delay, b_i, b_u and mu + b_i + b_u; null for a constant variable."""
    p = pipeline(spark, data_dir)
    mu = p.model.mu
    rows = (
        _train_with_effects(p)
        .select(
            "rating",
            (utc_year("ts") - F.col("release_year")).cast("double").alias("review_delay"),
            "b_i",
            "b_u",
            (F.lit(mu) + F.col("b_i") + F.col("b_u")).alias("prediction"),
        )
        .where(F.col("review_delay").isNotNull())
    )
    names = CORRELATION_VARIABLES
    pairs = [(names[i], names[j]) for i in range(len(names)) for j in range(i + 1, len(names))]
    aggs = [F.stddev_samp(v).alias(f"sd_{v}") for v in names]
    aggs += [F.covar_samp(x, y).alias(f"cov_{x}_{y}") for x, y in pairs]
    totals = rows.agg(*aggs)
    out = F.array(
        *[
            F.struct(
                F.lit(x).alias("x"),
                F.lit(y).alias("y"),
                F.when(
                    (F.col(f"sd_{x}") > 0) & (F.col(f"sd_{y}") > 0),
                    F.try_divide(F.col(f"cov_{x}_{y}"), F.col(f"sd_{x}") * F.col(f"sd_{y}")),
                ).alias("r"),
            )
            for x, y in pairs
        ]
    )
    return totals.select(F.explode(out).alias("s")).select("s.x", "s.y", "s.r")


def _residuals(p) -> DataFrame:
    mu = p.model.mu
    return _train_with_effects(p).withColumn("residual", F.col("rating") - (F.lit(mu) + F.col("c_i") + F.col("c_u")))


def _residual_totals(p, key: str) -> DataFrame:
    """Train rows ``_n`` and sum of residuals ``_s`` per genres string or per review delay.

    Both come from one pass over train, stored as one small table.
    """

    def make(path: str) -> DataFrame:
        rows = _residuals(p).withColumn("review_delay", (utc_year("ts") - F.col("release_year")).cast("int"))
        totals = rows.groupingSets([["genres"], ["review_delay"]], "genres", "review_delay").agg(
            F.when(F.grouping("genres") == 0, F.lit("genres")).otherwise(F.lit("review_delay")).alias("_key"),
            F.count("*").alias("_n"),
            F.sum("residual").alias("_s"),
        )
        return write_table(totals, path)

    return p.stored("residual_totals", make).where(F.col("_key") == key).select(key, "_n", "_s")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre tag: train rows carrying it and their mean residual after the
    regularized movie and user effects. Residuals are summed per genres string
    first, then spread to tags."""
    per_combo = _residual_totals(pipeline(spark, data_dir), "genres")
    return (
        per_combo.select(F.explode(genre_tags("genres")).alias("tag"), "_n", "_s")
        .groupBy("tag")
        .agg(F.sum("_n").cast("long").alias("n"), (F.sum("_s") / F.sum("_n")).alias("effect"))
    )


def user_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, genre tag): rows and mean residual beyond the movie and user effects."""
    per_combo = _residuals(pipeline(spark, data_dir)).groupBy("user_id", "genres").agg(
        F.count("*").alias("_n"), F.sum("residual").alias("_s")
    )
    return (
        per_combo.select("user_id", F.explode(genre_tags("genres")).alias("tag"), "_n", "_s")
        .groupBy("user_id", "tag")
        .agg(F.sum("_n").cast("long").alias("n"), (F.sum("_s") / F.sum("_n")).alias("effect"))
    )


def review_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review delay (null is one group): rows and mean residual beyond the
    movie and user effects."""
    totals = _residual_totals(pipeline(spark, data_dir), "review_delay")
    return totals.select("review_delay", F.col("_n").alias("n"), (F.col("_s") / F.col("_n")).alias("effect"))


EXTENDED_MODELS = ("regularized_capped", "plus_genre", "plus_delay", "plus_genre_delay")


def extended_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the final model and of its extensions by genre and by
    review delay, all capped to the rating scale.

    The genre term of a movie is the mean of its tags' genre effects; the
    delay term is the review-delay effect of the row's delay. Both effects are
    fitted on train residuals of the regularized model, and a term with no
    fitted effect counts as zero. Both effect tables are small (one row per
    genres string and per delay year), so joining them to the holdout rows
    never needs a shuffle of those rows beyond the effect lookups.
    """
    p = pipeline(spark, data_dir)
    m = p.model
    tag_fx = genre_effects(spark, data_dir).select("tag", "effect")
    delay_fx = (
        review_delay_effects(spark, data_dir)
        .where(F.col("review_delay").isNotNull())
        .select("review_delay", F.col("effect").alias("delay_term"))
    )
    holdout = p.holdout.select("user_id", "movie_id", "rating", "ts", "genres", "release_year")
    combo_fx = (
        holdout.where(F.col("genres").isNotNull())
        .select("genres")
        .distinct()
        .select("genres", F.explode(genre_tags("genres")).alias("tag"))
        .join(tag_fx, "tag")
        .groupBy("genres")
        .agg(F.avg("effect").alias("genre_term"))
    )
    rows = (
        holdout.join(m.movies.select("movie_id", "c_i"), "movie_id", "left")
        .join(m.users.select("user_id", "c_u"), "user_id", "left")
        .withColumn("review_delay", (utc_year("ts") - F.col("release_year")).cast("int"))
        .join(combo_fx, "genres", "left")
        .join(delay_fx, "review_delay", "left")
    )
    base = F.lit(m.mu) + F.col("c_i") + F.col("c_u")
    genre = F.coalesce(F.col("genre_term"), F.lit(0.0))
    delay = F.coalesce(F.col("delay_term"), F.lit(0.0))
    preds = [base, base + genre, base + delay, base + genre + delay]
    sse = [F.avg(F.pow(F.col("rating") - clamp_to_scale(pred), 2)).alias(f"_mse{i}") for i, pred in enumerate(preds)]
    rmse = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("model"), F.sqrt(F.col(f"_mse{i}")).alias("rmse"))
            for i, name in enumerate(EXTENDED_MODELS)
        ]
    )
    return rows.agg(*sse).select(F.explode(rmse).alias("s")).select("s.position", "s.model", "s.rmse")


# -- recommendations ---------------------------------------------------------------


def first_unrated(users: DataFrame, rated: DataFrame, n: int, total: int) -> DataFrame:
    """user_id, g, rank: the first ``n`` of the places 1 to ``total`` that each user has no row for in ``rated`` (user_id, g)."""
    places = rated.groupBy("user_id").agg(F.collect_list("g").alias("_rated"))
    own = F.coalesce("_rated", F.array().cast("array<int>"))
    first = F.sequence(F.lit(1), F.least(F.size(own) + n, F.lit(total)))
    free = F.slice(F.array_except(first, own), 1, n)
    return (
        users.join(places, "user_id", "left")
        .select("user_id", F.posexplode(free).alias("_before", "g"))
        .select("user_id", "g", (F.col("_before") + 1).alias("rank"))
    )


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each train user's ``n`` unrated movies with the highest regularized
    score mu + c_i + c_u, ties to the smaller movie_id.

    c_u is constant per user, so every user ranks movies in one global order
    (c_i descending, then movie_id), and a user's recommendations are the
    first ``n`` global ranks the user has not rated. A user with k rated movies
    has them among the first k + n ranks, so each user costs no more than their
    own ratings, and is served where these are stored.
    """
    p = pipeline(spark, data_dir)
    m = p.model

    def make(path: str) -> DataFrame:
        ranked = dense_positions(
            m.movies.where(F.col("c_i").isNotNull()).select("movie_id", "c_i"),
            [F.col("c_i").desc(), F.col("movie_id").asc()],
            "g",
        )
        total = int(ranked.agg(F.count("*")).first()[0])
        users = m.users.select("user_id", "c_u")
        ranks = lookup(ranked.select("movie_id", F.col("g").cast("int").alias("g")), total)
        rated = p.facts.select("user_id", "movie_id").join(ranks, "movie_id")
        best = write_buckets(first_unrated(users, rated, n, total), f"{path}-ranks", "user_id", p.buckets)
        # Nearly all users share a few top ranks. Those that occur are few, and
        # broadcasting them keeps such ranks from gathering in single tasks.
        occurring = write_table(ranked.join(best.select("g").distinct(), "g", "left_semi"), f"{path}-occurring")
        scored = (
            best.join(lookup(occurring, occurring.count()), "g")
            .join(users, "user_id")
            .select(
                "user_id",
                "rank",
                "movie_id",
                (F.lit(m.mu) + F.col("c_i") + F.col("c_u")).alias("score"),
            )
        )
        return write_table(scored, path)

    return p.stored(f"recommendations_top{n}", make)


def recommended_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per movie that appears in any user's top ``n``: how many users it is
    recommended to and their share of all users given recommendations, to
    check the recommender does not collapse onto a few titles."""
    recs = recommend_top_n(spark, data_dir, n)
    users = recs.agg(F.count_distinct("user_id")).scalar()
    return recs.groupBy("movie_id").agg(F.count("*").alias("n_users")).withColumn(
        "user_share", F.col("n_users") / users
    )


# -- penalty choice by cross-validation ------------------------------------------------


def cross_validated_penalties(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 7) -> DataFrame:
    """Choose penalties by k-fold cross-validation on train instead of training error.

    Rows fall in folds by a hash of (user_id, movie_id). For each fold the
    effects are fitted on the other folds (totals minus the fold's own sums,
    so no fold is refitted from scratch) and scored on it: first the movie
    penalty for mu + b_u + c_i, then the user penalty for mu + c_i + c_u with
    c_i at the chosen movie penalty. Effects of keys absent from the other
    folds count as 0. Output: kind, penalty, rmse (over all train rows) and
    whether it was chosen.
    """
    p = pipeline(spark, data_dir)
    train = p.train.select("user_id", "movie_id", "rating").withColumn(
        "fold", F.pmod(F.xxhash64("user_id", "movie_id", F.lit(seed)), F.lit(folds)).cast("int")
    )
    fold_ids = list(range(folds))
    totals = {r["fold"]: (r["n"], r["s"]) for r in train.groupBy("fold").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).collect()}
    outside = [[sum(t[i] for g, t in totals.items() if g != f) for i in (0, 1)] for f in fold_ids]
    mus = [s / n if n else 0.0 for n, s in outside]

    def effect(f: int, lam: float = 0.0) -> Column:
        return F.when(F.col(f"on{f}") > 0, F.col(f"fit{f}") / (F.col(f"on{f}") + F.lit(lam))).otherwise(F.lit(0.0))

    def of_own_fold(values: list[Column]) -> Column:
        return F.coalesce(*[F.when(F.col("fold") == f, value) for f, value in enumerate(values)])

    users = out_of_fold(train, "user_id", mus).select("user_id", *[(F.lit(mus[f]) + effect(f)).alias(f"mean{f}") for f in fold_ids])
    movies = write_table(out_of_fold(train, "movie_id", mus), p.output("movie_folds"))
    n_movies = movies.count()

    # Movie penalty: score each row with mu_f + b_u(-f) + c_i(-f, lambda) of its fold f.
    scored = (
        train.join(users, "user_id", "left")
        .join(lookup(movies, n_movies), "movie_id", "left")
        .select(
            (F.col("rating") - of_own_fold([F.col(f"mean{f}") for f in fold_ids])).alias("_e"),
            of_own_fold([F.col(f"on{f}") for f in fold_ids]).alias("on"),
            of_own_fold([F.col(f"fit{f}") for f in fold_ids]).alias("fit"),
        )
    )
    # Without ratings in other folds the sum is 0, and so is the effect.
    movie_cv = _kept(
        fx.sweep(
            scored,
            fx.MOVIE_PENALTIES,
            F.count("*"),
            lambda lam: fx.squared(F.col("_e") - F.col("fit") / F.greatest(F.col("on") + F.lit(lam), F.lit(1.0))),
        )
    )
    lam_m = float(movie_cv.orderBy("rmse", "penalty").first()["penalty"])

    # User penalty: c_i(-f) at lam_m is fixed. Each train row meets its movie once,
    # with the expected ratings of all folds; it is scored in its own fold and
    # serves as fitting data for the others.
    movie_fx = movies.select("movie_id", *[(F.lit(mus[f]) + effect(f, lam_m)).alias(f"expected{f}") for f in fold_ids])

    def fold_sums(f: int) -> Column:
        own, residual = F.col("fold") == f, F.col("rating") - F.col(f"expected{f}")
        return F.struct(
            F.count_if(~own).alias("on"),
            F.sum(F.when(~own, residual)).alias("fit"),
            F.count_if(own).alias("m"),
            F.coalesce(F.sum(F.when(own, residual)), F.lit(0.0)).alias("E"),
            F.coalesce(F.sum(F.when(own, residual * residual)), F.lit(0.0)).alias("Q"),
        )

    per_user = (
        train.join(lookup(movie_fx, n_movies), "movie_id")
        .groupBy("user_id")
        .agg(F.array(*[fold_sums(f) for f in fold_ids]).alias("folds"))
        .select(F.inline("folds"))
    )
    user_cv = _kept(_cv_sweep(per_user, fx.USER_PENALTIES))
    lam_u = float(user_cv.orderBy("rmse", "penalty").first()["penalty"])
    return (
        movie_cv.select(F.lit("movie").alias("kind"), "penalty", "rmse", (F.col("penalty") == lam_m).alias("chosen"))
        .unionByName(
            user_cv.select(F.lit("user").alias("kind"), "penalty", "rmse", (F.col("penalty") == lam_u).alias("chosen"))
        )
    )


def out_of_fold(train: DataFrame, key: str, mus: list[float]) -> DataFrame:
    """Per key and fold f: the ratings of other folds, ``on{f}``, and the sum of what they exceed ``mus[f]`` by, ``fit{f}``."""
    by_fold = train.groupBy(key, "fold").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    columns = []
    for f, mu in enumerate(mus):
        other = F.col("fold") != f
        columns.append(F.sum(F.when(other, F.col("n")).otherwise(0)).alias(f"on{f}"))
        columns.append(F.sum(F.when(other, F.col("s") - F.col("n") * F.lit(mu)).otherwise(0.0)).alias(f"fit{f}"))
    return by_fold.groupBy(key).agg(*columns)


def _kept(sweep: DataFrame) -> DataFrame:
    """A sweep's few rows, so that they are computed once."""
    return sweep.sparkSession.createDataFrame(sweep.collect(), "penalty double, rmse double")


def _cv_sweep(per_key: DataFrame, grid: tuple[float, ...]) -> DataFrame:
    """RMSE per penalty from per-(key, fold) scored sums (m, E, Q) and
    out-of-fold fitting sums (on, fit); a key unseen outside the fold has effect 0."""
    on = F.coalesce(F.col("on"), F.lit(0))
    fit = F.coalesce(F.col("fit"), F.lit(0.0))

    def error(lam: float) -> Column:
        c = F.when(on + F.lit(lam) > 0, fit / (on + F.lit(lam))).otherwise(F.lit(0.0))
        return F.col("Q") - 2 * c * F.col("E") + F.col("m") * c * c

    return fx.sweep(per_key, grid, F.sum("m"), error)


# -- matrix factorization ---------------------------------------------------------------


def matrix_factorization(
    spark: SparkSession, data_dir: str, rank: int = 4, penalty: float = 0.05, rounds: int = 3
) -> DataFrame:
    """A low-rank model of train residuals (after the regularized effects), scored on
    the holdout. User and movie offsets are fitted in turns first, so each side's
    effect allows for the other's; the factors take what these leave. Output per
    holdout row: rating, the bias-model prediction as ``baseline`` and the
    ``prediction`` with offsets and factors added, both capped to the scale."""
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        def in_buckets(rows: DataFrame, name: str) -> DataFrame:
            return write_buckets(rows, f"{path}-{name}", "user_id", p.buckets)

        residuals = in_buckets(_residuals(p).select("user_id", "movie_id", "residual"), "residuals")
        offsets = fit_offsets(residuals, f"{path}-offsets", buckets=p.buckets)
        left = with_offsets(residuals, *offsets).select(
            "user_id", "movie_id", (F.col("residual") - F.col("offset")).alias("residual")
        )
        users, movies, weight = fit_factors(in_buckets(left, "left"), f"{path}-factors", rank, penalty, rounds, p.buckets)
        holdout = p.holdout_scored.select("user_id", "movie_id", "rating", F.col("pred_5").alias("baseline"))
        scored = with_factor_term(with_offsets(holdout, *offsets), users, movies, rank)
        prediction = F.col("baseline") + F.col("offset") + F.lit(weight) * F.col("term")
        return write_table(
            scored.select(
                "user_id",
                "movie_id",
                "rating",
                clamp_to_scale(F.col("baseline")).alias("baseline"),
                clamp_to_scale(prediction).alias("prediction"),
            ),
            path,
        )

    return p.stored(f"factor_model_{rank}_{penalty}_{rounds}", make)


# -- Reference SQL (DuckDB) -----------------------------------------------------------

_YEAR = "CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER)"

GLOBAL_MEAN_RATING_SQL = f"WITH {MODEL_CTE} SELECT mu, n_train FROM mu"

MOVIE_EFFECTS_SQL = f"WITH {MODEL_CTE} SELECT movie_id, n, b_i FROM movie_fx"

USER_EFFECTS_SQL = f"WITH {MODEL_CTE} SELECT user_id, n, b_u FROM user_fx"

REG_MOVIE_EFFECTS_SQL = f"""WITH {MODEL_CTE}
SELECT movie_id, n, (SELECT penalty FROM movie_best) AS penalty, c_i FROM reg_movie"""

REG_USER_EFFECTS_SQL = f"""WITH {MODEL_CTE}
SELECT user_id, n, (SELECT penalty FROM user_best) AS penalty, c_u FROM reg_user"""

MOVIE_PENALTY_SWEEP_SQL = f"WITH {MODEL_CTE} SELECT penalty, rmse FROM movie_sweep"

USER_PENALTY_SWEEP_SQL = f"WITH {MODEL_CTE} SELECT penalty, rmse FROM user_sweep"

BEST_PENALTIES_SQL = f"""WITH {MODEL_CTE}
SELECT 'movie' AS kind, penalty, rmse FROM movie_best
UNION ALL SELECT 'user', penalty, rmse FROM user_best"""

_RMSE = "CASE WHEN count(pred_{k}) = count(*) THEN sqrt(avg(power(rating - pred_{k}, 2))) END"
MODEL_LEADERBOARD_SQL = f"WITH {MODEL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT {k} AS model, '{name}' AS method, {_RMSE.format(k=k)} AS rmse FROM scored" for k, name in fx.METHODS
)

HOLDOUT_PREDICTIONS_SQL = f"""WITH {MODEL_CTE}
SELECT user_id, movie_id, rating, pred_1, pred_2, pred_3, pred_4, pred_5, pred_6 FROM scored"""

FINAL_PREDICTIONS_SQL = f"""WITH {MODEL_CTE}
SELECT user_id, movie_id, rating, pred_6 AS prediction, pred_6 - rating AS error FROM scored"""

OUT_OF_RANGE_PREDICTIONS_SQL = f"""WITH {MODEL_CTE}
SELECT count(*) FILTER (WHERE pred_5 < 0.5) AS below, count(*) FILTER (WHERE pred_5 > 5) AS above FROM scored"""

SHRINKAGE_TABLE_SQL = f"WITH {MODEL_CTE} SELECT movie_id, n, sqrt(n) AS sqrt_n, b_i, c_i FROM reg_movie"

CALIBRATION_CURVE_SQL = f"""WITH {MODEL_CTE}
SELECT rating, count(*) AS n, avg(pred_6) AS mean_prediction, stddev_samp(pred_6) AS sd_prediction,
       (SELECT mu FROM mu) AS mu
FROM scored GROUP BY rating"""

ERA_ROUNDED_PREDICTIONS_SQL = f"""WITH {MODEL_CTE}
SELECT user_id, movie_id, rating, pred_6 AS prediction,
       CASE WHEN ts < 1041379200 THEN round(pred_6) ELSE pred_6 END AS rounded
FROM scored"""

_CORR_NAMES = CORRELATION_VARIABLES
EFFECT_CORRELATIONS_SQL = (
    f"""WITH {MODEL_CTE},
rows AS (
  SELECT t.rating, CAST({_YEAR.replace("ts", "t.ts")} - t.release_year AS DOUBLE) AS review_delay,
         mf.b_i, u.b_u, m.mu + mf.b_i + u.b_u AS prediction
  FROM train t CROSS JOIN mu m
  JOIN movie_fx mf ON t.movie_id = mf.movie_id JOIN user_fx u ON t.user_id = u.user_id
  WHERE t.release_year IS NOT NULL
)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
        f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS r FROM rows"
        for i, x in enumerate(_CORR_NAMES)
        for y in _CORR_NAMES[i + 1 :]
    )
)

_RESIDUALS = """residuals AS (
  SELECT t.user_id, t.movie_id, t.genres, t.ts, t.release_year,
         t.rating - (m.mu + r.c_i + ru.c_u) AS residual
  FROM train t CROSS JOIN mu m
  JOIN reg_movie r ON t.movie_id = r.movie_id JOIN reg_user ru ON t.user_id = ru.user_id
)"""

GENRE_EFFECTS_SQL = f"""WITH {MODEL_CTE}, {_RESIDUALS}
SELECT tag, count(*) AS n, avg(residual) AS effect
FROM (SELECT residual, unnest({TAGS_SQL}) AS tag FROM residuals) GROUP BY tag"""

USER_GENRE_EFFECTS_SQL = f"""WITH {MODEL_CTE}, {_RESIDUALS}
SELECT user_id, tag, count(*) AS n, avg(residual) AS effect
FROM (SELECT user_id, residual, unnest({TAGS_SQL}) AS tag FROM residuals) GROUP BY user_id, tag"""

REVIEW_DELAY_EFFECTS_SQL = f"""WITH {MODEL_CTE}, {_RESIDUALS}
SELECT CAST({_YEAR} - release_year AS INTEGER) AS review_delay, count(*) AS n, avg(residual) AS effect
FROM residuals GROUP BY 1"""

# Every user against every rated-in-train movie: the brute-force statement.
RECOMMEND_TOP_N_SQL = f"""WITH {MODEL_CTE},
candidates AS (
  SELECT ru.user_id, r.movie_id, (SELECT mu FROM mu) + r.c_i + ru.c_u AS score
  FROM reg_user ru CROSS JOIN reg_movie r
  WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.user_id = ru.user_id AND f.movie_id = r.movie_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM candidates
) WHERE rank <= 10"""

ERROR_BY_SUPPORT_SQL = f"""WITH {MODEL_CTE},
sides AS (
  SELECT 'movie' AS side, mf.n AS n_train, s.rating, s.pred_3, s.pred_6
  FROM scored s JOIN movie_fx mf ON s.movie_id = mf.movie_id
  UNION ALL
  SELECT 'user' AS side, u.n AS n_train, s.rating, s.pred_3, s.pred_6
  FROM scored s JOIN user_fx u ON s.user_id = u.user_id
),
bucketed AS (
  SELECT *, CAST(power(10, length(CAST(n_train AS VARCHAR)) - 1) AS BIGINT) AS support_from FROM sides
)
SELECT side, support_from, support_from * 10 - 1 AS support_to, count(*) AS n,
       sqrt(avg(power(rating - pred_3, 2))) AS rmse_movie_user,
       sqrt(avg(power(rating - pred_6, 2))) AS rmse_final
FROM bucketed GROUP BY side, support_from"""

RMSE_BY_ERA_SQL = f"""WITH {MODEL_CTE}
SELECT CASE WHEN ts < 1041379200 THEN 'before_2003' ELSE 'from_2003' END AS era, count(*) AS n,
       sqrt(avg(power(rating - pred_6, 2))) AS rmse_final,
       sqrt(avg(power(rating - round(pred_6), 2))) AS rmse_whole_star
FROM scored GROUP BY 1"""

RECOMMENDED_MOVIES_SQL = f"""WITH recs AS ({RECOMMEND_TOP_N_SQL})
SELECT movie_id, count(*) AS n_users, count(*) / (SELECT count(DISTINCT user_id) FROM recs) AS user_share
FROM recs GROUP BY movie_id"""

EXTENDED_MODEL_LEADERBOARD_SQL = f"""WITH {MODEL_CTE}, {_RESIDUALS},
tag_fx AS (
  SELECT tag, avg(residual) AS effect FROM (SELECT residual, unnest({TAGS_SQL}) AS tag FROM residuals) GROUP BY tag
),
delay_fx AS (
  SELECT CAST({_YEAR} - release_year AS INTEGER) AS review_delay, avg(residual) AS effect FROM residuals GROUP BY 1
),
combo_fx AS (
  SELECT x.genres, avg(f.effect) AS g
  FROM (SELECT genres, unnest({TAGS_SQL}) AS tag FROM (SELECT DISTINCT genres FROM holdout)) x
  JOIN tag_fx f ON x.tag = f.tag
  GROUP BY x.genres
),
terms AS (
  SELECT h.rating, m.mu + r.c_i + ru.c_u AS base, coalesce(cf.g, 0) AS g, coalesce(df.effect, 0) AS d
  FROM holdout h CROSS JOIN mu m
  LEFT JOIN reg_movie r ON h.movie_id = r.movie_id
  LEFT JOIN reg_user ru ON h.user_id = ru.user_id
  LEFT JOIN combo_fx cf ON h.genres = cf.genres
  LEFT JOIN delay_fx df ON df.review_delay = CAST({_YEAR} - h.release_year AS INTEGER)
)
SELECT 1 AS position, 'regularized_capped' AS model, sqrt(avg(power(rating - least(greatest(base, 0.5), 5.0), 2))) AS rmse FROM terms
UNION ALL SELECT 2, 'plus_genre', sqrt(avg(power(rating - least(greatest(base + g, 0.5), 5.0), 2))) FROM terms
UNION ALL SELECT 3, 'plus_delay', sqrt(avg(power(rating - least(greatest(base + d, 0.5), 5.0), 2))) FROM terms
UNION ALL SELECT 4, 'plus_genre_delay', sqrt(avg(power(rating - least(greatest(base + g + d, 0.5), 5.0), 2))) FROM terms"""

USER_ACTIVITY_ERROR_SQL = f"""WITH {MODEL_CTE},
spans AS (SELECT user_id, CAST(floor((max(ts) - min(ts)) / 86400) AS BIGINT) AS span_days FROM train GROUP BY user_id)
SELECT CAST(CASE WHEN sp.span_days >= 365 THEN 365 WHEN sp.span_days >= 30 THEN 30 WHEN sp.span_days >= 7 THEN 7
                 WHEN sp.span_days >= 1 THEN 1 ELSE 0 END AS INTEGER) AS span_from,
       count(*) AS n, sqrt(avg(power(s.pred_6 - s.rating, 2))) AS rmse_final
FROM scored s LEFT JOIN spans sp ON s.user_id = sp.user_id
GROUP BY 1"""
