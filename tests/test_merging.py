"""Merging new lines into ratings: ties, repeats, and streams that go on in a new application."""

from __future__ import annotations

import os
import subprocess
import sys

from cinemetric.operators.merge import merge_ratings
from cinemetric.sources.tables import LINES_SCHEMA
from cinemetric.sources.text import read_catalogue_text, read_rating_text

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
PARSED = RATINGS + ", file string, line_no bigint"


def test_merge_keeps_the_latest_and_does_not_change_when_repeated(spark):
    table = spark.createDataFrame(
        [(1, 1, 3.0, 100), (1, 1, 4.0, 100), (1, 2, 2.0, 200), (1, 3, 5.0, 300), (2, 1, 9.0, 400), (2, 2, 1.0, None)], RATINGS
    )
    lines = spark.createDataFrame(
        [
            (1, 1, 0.5, 100, "a", 1),  # as late as the stored row: the line wins
            (1, 2, 5.0, 199, "a", 2),  # late: the stored row stays
            (1, 3, 1.0, 301, "b", 1),
            (1, 3, 4.5, 301, "a", 9),  # an earlier file loses
            (3, 3, 2.5, 7, "a", 3),
            (3, 4, 2.5, 0, "a", 4),  # no usable time
        ],
        PARSED,
    )
    once = merge_ratings(table, lines)
    assert sorted(map(tuple, once.collect())) == [
        (1, 1, 0.5, 100, "line"),
        (1, 2, 2.0, 200, "table"),
        (1, 3, 1.0, 301, "line"),
        (3, 3, 2.5, 7, "line"),
    ]
    twice = merge_ratings(once.drop("source"), lines)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from cinemetric.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
for job in (jobs.stream_rating_lines, jobs.stream_upsert_ratings):
    print("ROWS", sorted((r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in job(spark, sys.argv[1]).collect()))
"""


def test_streams_go_on_in_a_new_application(spark, scratch):
    spark.createDataFrame([(1, 1, 3.0, 100), (2, 1, 3.0, 100)], RATINGS).write.parquet(f"{scratch}/ratings.parquet")

    def drop(rows):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/rating_lines.parquet")

    def run():
        code = [sys.executable, "-c", APPLICATION, scratch, os.path.join(scratch, "checkpoints")]
        done = subprocess.run(code, capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        return [eval(line[5:]) for line in done.stdout.splitlines() if line.startswith("ROWS")]

    drop([("a", 1, "1::1::4.0::150"), ("a", 2, "3::1::2.0::50")])
    assert run() == [[(1, 1, 4.0, 150), (3, 1, 2.0, 50)], [(1, 1, 4.0, 150), (2, 1, 3.0, 100), (3, 1, 2.0, 50)]]
    drop([("b", 1, "1::1::5.0::120"), ("b", 2, "3::1::1.0::60")])
    lines, current = run()
    assert lines == [(1, 1, 4.0, 150), (1, 1, 5.0, 120), (3, 1, 1.0, 60), (3, 1, 2.0, 50)]
    assert current == [(1, 1, 4.0, 150), (2, 1, 3.0, 100), (3, 1, 1.0, 60)]


def test_text_files_keep_their_line_numbers_when_split(spark, scratch):
    texts = [f"{u}::{u % 7 + 1}::4.0::{1000 + u}" if u % 10 else "broken" for u in range(1, 2001)]
    for name in ("one.dat", "two.dat"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write("\n".join(texts) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        parsed, refused = read_rating_text(spark, f"{scratch}/*.dat")
        good = parsed.select("file", "line_no", "user_id").collect()
        bad = refused.select("file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert all(r["line_no"] == r["user_id"] for r in good)
    assert len(good) == 3600
    found = sorted((os.path.basename(r["file"]), r["line_no"]) for r in bad)
    assert found == [(name, n) for name in ("one.dat", "two.dat") for n in range(10, 2001, 10)]


def test_catalogue_text_keeps_its_line_numbers(spark, scratch):
    with open(os.path.join(scratch, "movies.dat"), "w", encoding="utf-8") as file:
        file.write("1::First (1999)::Drama\n\n2::Second (2001)::Comedy|Drama\n")
    rows = read_catalogue_text(spark, f"{scratch}/movies.dat").orderBy("line_no").collect()
    assert [(r["line_no"], r["movie_id"], r["title"], r["genres"]) for r in rows] == [
        (1, 1, "First (1999)", "Drama"),
        (3, 2, "Second (2001)", "Comedy|Drama"),
    ]
