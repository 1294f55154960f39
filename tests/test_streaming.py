"""Streaming jobs survive stops and restarts: files that arrive after a stop
are picked up, nothing already written is written again, and the final
tables equal the batch answers over all lines."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cinemetric.functions.lines import rating_line_columns
from cinemetric.sources.tables import LINES_SCHEMA
from cinemetric.streaming import jobs
from cinemetric.streaming import lines as st

# Drop lines made up for the test, with a blank line, a malformed line, an
# off-scale rating, a repeated line and a late rating.
FIRST_DROP = [
    ("drop-1", 1, "1::10::4.0::1000000000"),
    ("drop-1", 2, "1::11::3.5::1000000100"),
    ("drop-1", 3, ""),
    ("drop-1", 4, "2::10::not-a-rating::1000000200"),
    ("drop-1", 5, "2::10::6.0::1000000300"),
]
SECOND_DROP = [
    ("drop-2", 1, "2::10::5.0::1000500000"),
    ("drop-2", 2, "1::10::4.0::1000000000"),
    ("drop-2", 3, "3::11::2.0::1000000050"),
    ("drop-2", 4, "3::12::1.5::1000600000"),
]


def _write_drop(spark, folder, rows, name):
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _batch_valid(spark, rows):
    parsed = rating_line_columns(spark.createDataFrame(rows, LINES_SCHEMA), keep=["file", "line_no"])
    return sorted(
        tuple(r) for r in parsed.where(F.col("reason").isNull())
        .select("file", "line_no", "user_id", "movie_id", "rating", "ts").collect()
    )


def test_line_ingest_resumes_after_a_stop(spark, scratch):
    source = os.path.join(scratch, "drops")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    _write_drop(spark, source, FIRST_DROP, "part=1")
    st.run_line_ingest(spark, source, sink, checkpoint)
    first = spark.read.parquet(f"{sink}/ratings").count()
    assert first == len(_batch_valid(spark, FIRST_DROP))

    # A restart with no new files writes nothing.
    st.run_line_ingest(spark, source, sink, checkpoint)
    assert spark.read.parquet(f"{sink}/ratings").count() == first

    # A file that arrives after the stop is ingested once.
    _write_drop(spark, source, SECOND_DROP, "part=2")
    st.run_line_ingest(spark, source, sink, checkpoint)
    got = sorted(
        tuple(r) for r in spark.read.parquet(f"{sink}/ratings")
        .select("file", "line_no", "user_id", "movie_id", "rating", "ts").collect()
    )
    assert got == _batch_valid(spark, FIRST_DROP + SECOND_DROP)
    quarantined = spark.read.parquet(f"{sink}/quarantine").count()
    assert quarantined == len(FIRST_DROP + SECOND_DROP) - len(got)


def test_movie_stats_after_restart_equal_the_batch_answer(spark, scratch):
    source = os.path.join(scratch, "drops")
    sink, checkpoint = os.path.join(scratch, "stats"), os.path.join(scratch, "checkpoint")
    _write_drop(spark, source, FIRST_DROP, "part=1")
    st.run_movie_stats(spark, source, sink, checkpoint)
    _write_drop(spark, source, SECOND_DROP, "part=2")
    st.run_movie_stats(spark, source, sink, checkpoint)
    # The second drop rates three movies; lines seen before change nothing.
    changed = spark.read.parquet(sink).where("batch_id > 0").select("movie_id").collect()
    assert sorted(r["movie_id"] for r in changed) == [10, 11, 12]
    _write_drop(spark, source, FIRST_DROP, "part=3")
    st.run_movie_stats(spark, source, sink, checkpoint)
    assert spark.read.parquet(sink).where("batch_id > 1").count() == 0
    got = {r["movie_id"]: (r["n"], r["mean_rating"], r["last_ts"]) for r in st.movie_stats(spark, sink).collect()}

    distinct = {(u, m, r, t) for _, _, u, m, r, t in _batch_valid(spark, FIRST_DROP + SECOND_DROP)}
    want = {}
    for _, movie, rating, ts in distinct:
        n, total, last = want.get(movie, (0, 0.0, 0))
        want[movie] = (n + 1, total + rating, max(last, ts))
    assert got == {m: (n, total / n, last) for m, (n, total, last) in want.items()}


def test_a_replaced_drop_file_is_read_again(spark, scratch):
    """The table is one file, written anew with the lines of both drops."""
    for rows in (FIRST_DROP, FIRST_DROP + SECOND_DROP):
        table = pa.Table.from_pylist([dict(zip(LINES_SCHEMA.names, r)) for r in rows])
        pq.write_table(table, os.path.join(scratch, "rating_lines.parquet"))
        got = sorted(tuple(r) for r in jobs.stream_rating_lines(spark, scratch).collect())
        assert got == _batch_valid(spark, rows)


def test_late_lines_are_judged_over_all_batches(spark, scratch):
    source = os.path.join(scratch, "drops")
    sink, checkpoint = os.path.join(scratch, "late"), os.path.join(scratch, "checkpoint")
    _write_drop(spark, source, FIRST_DROP, "part=1")
    st.run_late_lines(spark, source, sink, checkpoint)
    _write_drop(spark, source, SECOND_DROP, "part=2")
    st.run_late_lines(spark, source, sink, checkpoint)
    got = sorted((r["file"], r["line_no"]) for r in st.late_lines(st.logged_lines(spark, sink)).collect())
    # Lines 2 and 3 of the second drop are far behind the 1000500000 seen just before them.
    assert got == [("drop-2", 2), ("drop-2", 3)]
