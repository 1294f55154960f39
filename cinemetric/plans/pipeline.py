"""The project's stored stages, built once per input folder and reused.

``RatingsPipeline`` turns a data folder (``ratings``, ``movies`` ...) into
the tables that almost every job starts from, writing each one under the
session's shared checkpoint folder:

* ratings - the cleaned ratings;
* split - these with rating bin, draw flag, cold-start flags and is_holdout,
  partitioned by ``split=train|holdout`` so a reader of one side prunes the
  other;
* model - mu, chosen penalties and the movie and user effect tables.

Ratings, split and user effects lie in buckets by user_id, so work per user
shuffles nothing. Title, genres and release year stay in the catalogue and are
joined to the rows that a job reads them from.

Stored stages cut the lineage: a later job reads Parquet instead of
replaying the whole chain, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import hashlib
import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import effects as fx
from cinemetric.operators.facts import FACT_COLUMNS, latest_per_pair, with_catalogue
from cinemetric.operators.split import stratified_draw, unseen_movies, warm_split
from cinemetric.sources.tables import catalogue, read_movies, read_ratings
from cinemetric.workspace import MEMO, fingerprint, lookup, output_path, write_buckets, write_table

TABLES = ("ratings", "movies", "rating_lines", "movie_lines", "archives")
FLAGS = ["bin", "is_drawn", "user_seen", "movie_seen", "is_holdout"]
SPLIT_COLUMNS = [*FACT_COLUMNS, "release_year", *FLAGS]
# Size of the ratings table per bucket, about half a million ratings.
BUCKET_BYTES = 4 * 2**20


class RatingsPipeline:
    """Stored stages for one data folder within one Spark application."""

    def __init__(self, spark: SparkSession, data_dir: str, holdout_share: float = 0.1, version: tuple = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.holdout_share = holdout_share
        key = hashlib.sha1(f"{data_dir}|{holdout_share}|{version}".encode()).hexdigest()[:16]
        self.base = output_path(spark, "stages", key)
        self._outputs: dict[str, DataFrame] = {}
        size = sum(length for name, length, *_ in version if name == "ratings")
        self.buckets = min(max(spark.sparkContext.defaultParallelism, math.ceil(size / BUCKET_BYTES)), 50_000)

    # -- inputs -----------------------------------------------------------
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, self.data_dir)

    def movies(self) -> DataFrame:
        return read_movies(self.spark, self.data_dir)

    def catalogue(self) -> DataFrame:
        return catalogue(self.movies())

    # -- facts --------------------------------------------------------------
    @cached_property
    def _latest(self) -> DataFrame:
        """user_id, movie_id, rating, ts (stored)."""
        rows = latest_per_pair(self.ratings(), self.buckets)
        return write_buckets(rows, f"{self.base}/ratings", "user_id", self.buckets)

    @cached_property
    def facts(self) -> DataFrame:
        """user_id, movie_id, rating, ts, title, genres, release_year."""
        return with_catalogue(self._latest, self.movies()).select(*FACT_COLUMNS, "release_year")

    # -- split --------------------------------------------------------------
    @cached_property
    def _sides(self) -> DataFrame:
        """The split, stored without the catalogue's columns, with its partition column ``split``."""
        drawn = stratified_draw(self._latest, share=self.holdout_share)
        unseen = write_table(unseen_movies(drawn), f"{self.base}/unseen_movies")
        flagged = warm_split(drawn, lookup(unseen, unseen.count()))
        stored = write_buckets(
            flagged.select("user_id", "movie_id", "rating", "ts", *FLAGS).withColumn(
                "split", F.when(F.col("is_holdout"), "holdout").otherwise("train")
            ),
            f"{self.base}/split",
            "user_id",
            self.buckets,
            partition_by=["split"],
        )
        return with_catalogue(stored, self.movies())

    @property
    def split(self) -> DataFrame:
        """Every fact with bin, is_drawn, user_seen, movie_seen and is_holdout."""
        return self._sides.select(*SPLIT_COLUMNS)

    @property
    def train(self) -> DataFrame:
        """Train rows: the undrawn facts plus drawn facts moved back."""
        return self._side("train")

    @property
    def holdout(self) -> DataFrame:
        return self._side("holdout")

    def _side(self, side: str) -> DataFrame:
        # The filter on the partition column prunes the other side's folder, and
        # a side without rows is an empty table.
        return self._sides.where(F.col("split") == side).withColumn(
            "is_holdout", F.lit(side == "holdout")
        ).select(*SPLIT_COLUMNS)

    # -- model --------------------------------------------------------------
    @cached_property
    def model(self) -> fx.BiasModel:
        """Fit mu, tune the movie then the user penalty on train, store effects.

        Two tables are written: per-movie sums for b_i and c_i, and per-user
        sums for b_u and c_u. mu comes from the movie sums (no extra scan of
        train), and each sweep is one aggregate whose few rows are kept in
        memory.
        """
        spark = self.spark
        train = self.train.select("user_id", "movie_id", "rating")
        msums = write_table(fx.movie_sums(train), f"{self.base}/model/movie_sums")
        totals = msums.agg(F.sum("sum_r").alias("s"), F.sum("n").alias("n"), F.count("*").alias("movies")).first()
        n_train = int(totals["n"] or 0)
        mu = float(totals["s"]) / n_train if n_train else None
        raw_users = fx.user_sums(train).select(
            "user_id", fx.mean_offset(F.col("n"), F.col("sum_r"), mu).alias("b_u")
        )
        movie_sweep = spark.createDataFrame(
            fx.movie_penalty_sweep(train, mu, raw_users, movies=lookup(msums, totals["movies"])).collect(), "penalty double, rmse double"
        ).cache()
        movie_penalty, movie_rmse = fx.best_penalty(movie_sweep)
        movies = lookup(fx.effect_columns_movies(msums, mu, movie_penalty), totals["movies"])
        per_user = self._per_user = write_buckets(
            fx.user_table(train, mu, movies), f"{self.base}/model/user_sums", "user_id", self.buckets
        )
        user_sweep = spark.createDataFrame(
            fx.user_penalty_sweep(per_user).collect(), "penalty double, rmse double"
        ).cache()
        user_penalty, user_rmse = fx.best_penalty(user_sweep)
        users = fx.effect_columns_users(per_user, mu, user_penalty)
        return fx.BiasModel(
            mu=mu,
            n_train=n_train,
            movie_penalty=movie_penalty,
            movie_rmse=movie_rmse,
            user_penalty=user_penalty,
            user_rmse=user_rmse,
            movies=movies,
            users=users,
            movie_sweep=movie_sweep,
            user_sweep=user_sweep,
        )

    def per_user_sums(self) -> DataFrame:
        self.model
        return self._per_user

    def movie_totals(self) -> DataFrame:
        """movie_id, n, sum_r over train (stored with the model)."""
        self.model
        return self.spark.read.schema("movie_id long, n long, sum_r double").parquet(f"{self.base}/model/movie_sums")

    @cached_property
    def holdout_scored(self) -> DataFrame:
        """Holdout rows with pred_1 ... pred_6 (stored)."""
        scored = fx.predictions(
            self.holdout.select("user_id", "movie_id", "rating", "ts"), self.model
        ).select("user_id", "movie_id", "rating", "ts", *[f"pred_{k}" for k, _ in fx.METHODS])
        return write_table(scored, f"{self.base}/holdout_scored")

    def output(self, name: str) -> str:
        return f"{self.base}/out/{name}"

    def stored(self, name: str, make) -> DataFrame:
        """A job output written once per pipeline under ``out/<name>``.

        ``make(path)`` writes the table to ``path`` and returns it read back;
        later calls return the stored table.
        """
        if name not in self._outputs:
            self._outputs[name] = make(self.output(name))
        return self._outputs[name]


def pipeline(spark: SparkSession, data_dir: str, holdout_share: float = 0.1) -> RatingsPipeline:
    """The pipeline for ``data_dir`` in this application, made on first use and anew when a table changed."""
    version = fingerprint(spark, data_dir, TABLES)
    key = (spark.sparkContext.applicationId, data_dir, holdout_share, version)
    return MEMO.get_or_make(key, lambda: RatingsPipeline(spark, data_dir, holdout_share, version))


# -- Reference SQL (DuckDB) ---------------------------------------------------------
# Plain, brute-force statements of the stored stages over the views
# ``ratings`` and ``movies``, used by the tests to check the Spark jobs. They
# are common table expressions that the per-job statements build on.

FACTS_CTE = r"""
valid AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts > 0 AND ts < 10000000000
),
latest AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM valid
  ) WHERE rn = 1
),
catalogue AS (SELECT DISTINCT movie_id, title, genres FROM movies),
facts AS (
  SELECT l.user_id, l.movie_id, l.rating, l.ts, c.title, c.genres,
         TRY_CAST(regexp_extract(c.title, '\((\d{4})\)', 1) AS INTEGER) AS release_year
  FROM latest l LEFT JOIN catalogue c ON l.movie_id = c.movie_id
)"""

SPLIT_CTE = FACTS_CTE + r""",
breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM facts
),
binned AS (
  SELECT f.*, CAST(1 + len(list_filter(b[2:], lambda x: x < f.rating)) AS INTEGER) AS bin,
         md5('1:' || f.user_id || ':' || f.movie_id) AS h
  FROM facts f CROSS JOIN breaks
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bin ORDER BY h) AS rk, count(*) OVER (PARTITION BY bin) AS nb
  FROM binned
),
drawn AS (SELECT * EXCLUDE (rk, nb, h), rk <= (nb + 9) // 10 AS is_drawn FROM ranked),
seen_users AS (SELECT DISTINCT user_id FROM drawn WHERE NOT is_drawn),
seen_movies AS (SELECT DISTINCT movie_id FROM drawn WHERE NOT is_drawn),
split AS (
  SELECT d.*,
         d.user_id IN (SELECT user_id FROM seen_users) AS user_seen,
         d.movie_id IN (SELECT movie_id FROM seen_movies) AS movie_seen,
         d.is_drawn AND d.user_id IN (SELECT user_id FROM seen_users)
                    AND d.movie_id IN (SELECT movie_id FROM seen_movies) AS is_holdout
  FROM drawn d
),
train AS (SELECT * FROM split WHERE NOT is_holdout),
holdout AS (SELECT * FROM split WHERE is_holdout)"""

# Every penalty scores every train row directly, the way the sweeps are
# defined; the Spark jobs get the same numbers from per-key sums.
MODEL_CTE = SPLIT_CTE + r""",
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train),
movie_fx AS (
  SELECT t.movie_id, count(*) AS n, avg(t.rating) - any_value(m.mu) AS b_i,
         sum(t.rating - m.mu) AS s
  FROM train t CROSS JOIN mu m GROUP BY t.movie_id
),
user_fx AS (
  SELECT t.user_id, count(*) AS n, avg(t.rating) - any_value(m.mu) AS b_u
  FROM train t CROSS JOIN mu m GROUP BY t.user_id
),
movie_grid AS (SELECT CAST(range AS DOUBLE) AS penalty FROM range(0, 61, 2)),
movie_sweep AS (
  SELECT g.penalty,
         sqrt(avg(power(t.rating - (m.mu + u.b_u + mf.s / (mf.n + g.penalty)), 2))) AS rmse
  FROM train t
  JOIN user_fx u ON t.user_id = u.user_id
  JOIN movie_fx mf ON t.movie_id = mf.movie_id
  CROSS JOIN movie_grid g CROSS JOIN mu m
  GROUP BY g.penalty
),
movie_best AS (SELECT penalty, rmse FROM movie_sweep ORDER BY rmse, penalty LIMIT 1),
reg_movie AS (
  SELECT movie_id, n, b_i, s / (n + (SELECT penalty FROM movie_best)) AS c_i FROM movie_fx
),
user_grid AS (SELECT range * 0.25 AS penalty FROM range(0, 21)),
user_res AS (
  SELECT t.user_id, count(*) AS n, sum(t.rating - m.mu - r.c_i) AS s
  FROM train t JOIN reg_movie r ON t.movie_id = r.movie_id CROSS JOIN mu m
  GROUP BY t.user_id
),
user_sweep AS (
  SELECT g.penalty,
         sqrt(avg(power(t.rating - (m.mu + r.c_i + ur.s / (ur.n + g.penalty)), 2))) AS rmse
  FROM train t
  JOIN reg_movie r ON t.movie_id = r.movie_id
  JOIN user_res ur ON t.user_id = ur.user_id
  CROSS JOIN user_grid g CROSS JOIN mu m
  GROUP BY g.penalty
),
user_best AS (SELECT penalty, rmse FROM user_sweep ORDER BY rmse, penalty LIMIT 1),
reg_user AS (SELECT user_id, n, s / (n + (SELECT penalty FROM user_best)) AS c_u FROM user_res),
scored AS (
  SELECT h.user_id, h.movie_id, h.rating, h.ts,
         m.mu AS pred_1,
         m.mu + mf.b_i AS pred_2,
         m.mu + mf.b_i + u.b_u AS pred_3,
         m.mu + r.c_i + u.b_u AS pred_4,
         m.mu + r.c_i + ru.c_u AS pred_5,
         CASE WHEN m.mu + r.c_i + ru.c_u IS NULL THEN NULL
              ELSE least(greatest(m.mu + r.c_i + ru.c_u, 0.5), 5.0) END AS pred_6
  FROM holdout h CROSS JOIN mu m
  LEFT JOIN movie_fx mf ON h.movie_id = mf.movie_id
  LEFT JOIN user_fx u ON h.user_id = u.user_id
  LEFT JOIN reg_movie r ON h.movie_id = r.movie_id
  LEFT JOIN reg_user ru ON h.user_id = ru.user_id
)"""

# Tags of a genres string: distinct non-empty parts between '|'.
TAGS_SQL = "list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))"
