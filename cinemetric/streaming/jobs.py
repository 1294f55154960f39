"""Streaming jobs over a data folder's drop lines, each returning its final table.

Every job keeps its checkpoint and sink under the session's checkpoint
folder, named by input and job. Running a job again, in the same or in a new
application, resumes from the checkpoint and adds only what is new.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators.merge import merge_ratings
from cinemetric.plans.ingest import PARSED_LINES_CTE
from cinemetric.sources.tables import read_ratings
from cinemetric.streaming import lines as st
from cinemetric.workspace import checkpoint_root, file_version, write_table


def _home(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    # No application id: a new application goes on where the last one stopped. A
    # drop table that is one file can only change by being replaced, and a stream
    # never reads a file twice, so its stream starts anew.
    version = file_version(spark, st.drop_lines_path(data_dir)) or ""
    key = hashlib.sha1(f"{data_dir}{version}".encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/cinemetric/streams/{key}/{name}"
    return f"{base}/sink", f"{base}/checkpoint"


def stream_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop lines as a stream into a ratings sink and a quarantine
    sink, exactly once across stops and restarts; returns the ratings sink."""
    sink, checkpoint = _home(spark, data_dir, "rating_lines")
    st.run_line_ingest(spark, st.drop_lines_path(data_dir), sink, checkpoint)
    return spark.read.parquet(f"{sink}/ratings").select("file", "line_no", "user_id", "movie_id", "rating", "ts")


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-movie counts, mean rating and last ts over distinct valid
    drop lines, maintained as a streaming aggregate of which batches write the changes."""
    sink, checkpoint = _home(spark, data_dir, "changed_movie_stats")
    st.run_movie_stats(spark, st.drop_lines_path(data_dir), sink, checkpoint)
    return st.movie_stats(spark, sink)


def stream_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines more than three days behind the newest earlier rating time."""
    sink, checkpoint = _home(spark, data_dir, "late_ratings")
    st.run_late_lines(spark, st.drop_lines_path(data_dir), sink, checkpoint)
    return st.late_lines(st.logged_lines(spark, sink))


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ratings table current from the drop stream: each batch merges
    its lines by key, and the current table merges the stored ratings with them."""
    sink, checkpoint = _home(spark, data_dir, "upsert_ratings")
    st.run_upsert(spark, st.drop_lines_path(data_dir), sink, checkpoint)
    current = merge_ratings(read_ratings(spark, data_dir), st.merged_lines(spark, sink))
    return write_table(current, f"{sink}/current")


# -- Reference SQL (DuckDB) -----------------------------------------------------------

STREAM_MOVIE_STATS_SQL = f"""WITH {PARSED_LINES_CTE},
distinct_rows AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM parsed WHERE ts > 0 AND ts < 10000000000
)
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, max(ts) AS last_ts FROM distinct_rows GROUP BY movie_id"""

STREAM_LATE_RATINGS_SQL = f"""WITH {PARSED_LINES_CTE},
ordered AS (
  SELECT *, max(ts) OVER (ORDER BY file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM parsed
)
SELECT file, line_no, user_id, movie_id, ts, max_before, max_before - ts AS lag_seconds
FROM ordered WHERE max_before - ts > 259200"""
