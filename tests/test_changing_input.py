"""Jobs over inputs that change, and over inputs where one side stays empty."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from cinemetric.plans import ingest, modelling, preparation
from cinemetric.sources.archives import archive_lines
from cinemetric.streaming import lines as st

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
LINES = "file string, line_no bigint, value string"


@pytest.fixture
def folder(spark, scratch):
    movies = [(m, f"Film {m} (1999)", "Drama") for m in range(1, 6)]
    spark.createDataFrame(movies, "movie_id bigint, title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    return scratch


def _rate(spark, folder, rows, mode="overwrite"):
    spark.createDataFrame(rows, RATINGS).write.mode(mode).parquet(f"{folder}/ratings.parquet")


def test_facts_follow_a_table_that_grows(spark, folder):
    _rate(spark, folder, [(u, 1 + u % 5, 4.0, 1_000_000_000 + u) for u in range(40)])
    assert preparation.build_facts(spark, folder).count() == 40
    _rate(spark, folder, [(u, 1 + u % 5, 3.0, 1_000_000_000 + u) for u in range(40, 90)], "append")
    assert preparation.build_facts(spark, folder).count() == 90


def test_an_empty_holdout_is_an_empty_table(spark, folder):
    # With one rating per user, every drawn row goes back to train.
    _rate(spark, folder, [(u, 1, 4.0, 1_000_000_000 + u) for u in range(5)])
    assert modelling.model_leaderboard(spark, folder).count() == 6
    assert preparation.column_null_profile(spark, folder).count() > 0


@pytest.mark.parametrize(("value", "valid"), [("1::2::4.0::1000000000", 1), ("not a rating", 0)])
def test_lines_all_valid_or_all_refused(spark, folder, value, valid):
    _rate(spark, folder, [(1, 1, 4.0, 1_000_000_000)])
    spark.createDataFrame([("drop", 1, value)], LINES).write.parquet(f"{folder}/rating_lines.parquet")
    assert ingest.ingest_rating_lines(spark, folder).count() == valid
    assert ingest.rating_line_quarantine(spark, folder).count() == 1 - valid


def test_an_encrypted_archive_is_reported_beside_a_good_one(spark):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("bulk/ratings.dat", "1::2::4.0::1000000000\n")
    good = content.getvalue()
    # Made up for the test: the flag bit for encryption, set in both headers of the only member.
    locked = bytearray(good)
    locked[6] |= 1
    locked[good.index(b"PK\x01\x02") + 8] |= 1
    rows = archive_lines(spark.createDataFrame([("good", good), ("locked", bytes(locked))], "name string, content binary")).collect()
    assert [r["value"] for r in rows if r["archive"] == "good" and r["value"]] == ["1::2::4.0::1000000000"]
    assert [r["problem"] for r in rows if r["archive"] == "locked"] == ["unreadable: RuntimeError"]


def test_late_lines_do_not_depend_on_the_files_that_bring_them(spark, scratch):
    day = 86_400
    rows = [(f"drop-{i // 20}", i % 20 + 1, f"{i}::1::4.0::{1_000_000_000 + (i * 7 % 30) * day}") for i in range(80)]
    lines, found = spark.createDataFrame(rows, LINES), []
    for parts in (1, 4):
        source = os.path.join(scratch, f"in-{parts}")
        lines.orderBy("value").repartition(parts).write.parquet(source)
        st.run_late_lines(spark, source, f"{scratch}/sink-{parts}", f"{scratch}/checkpoint-{parts}")
        found.append(sorted(st.late_lines(st.logged_lines(spark, f"{scratch}/sink-{parts}")).collect()))
    assert found[0] and found[0] == found[1]
