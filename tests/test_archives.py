"""Zip exports: members are streamed line by line, corrupt or incomplete
archives are reported once, and the ingest job's outputs add up."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from cinemetric.plans import ingest
from cinemetric.plans.pipeline import pipeline
from cinemetric.sources import archives as ar
from cinemetric.sources.tables import ARCHIVES_SCHEMA


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Exports made up for the test: CRLF endings, a bad line, a trailing newline,
# a member with no trailing newline, bytes that are not zip data, a zip
# without a ratings member, and a zip whose member data is damaged.
GOOD = _zip(
    {
        "export/ratings.dat": b"1::10::4.0::1000000000\r\n2::10::x::1000000001\r\n3::11::0.5::1000000002\r\n",
        "export/movies.dat": b"10::Film A (1999)::Drama\n11::Film B (2001)::Comedy|Drama",
        "export/readme.txt": b"not read",
    }
)
NO_RATINGS = _zip({"export/movies.dat": b"12::Film C (1980)::War\n"})


def _damaged() -> bytes:
    data = bytearray(_zip({"export/ratings.dat": b"5::10::3.0::1000000000\n" * 200}))
    # Flip bytes inside the compressed member data; the central directory
    # still opens, the member fails on read.
    for i in range(60, 80):
        data[i] ^= 0xFF
    return bytes(data)


def _lines(name, content):
    frames = list(ar._member_lines(name, content))
    return [tuple(r) for f in frames for r in f.itertuples(index=False)]


def test_member_lines_split_like_a_plain_split_at_lf():
    rows = _lines("good", GOOD)
    ratings = [r[3] for r in rows if r[1] == "export/ratings.dat"]
    movies = [r[3] for r in rows if r[1] == "export/movies.dat"]
    assert ratings == ["1::10::4.0::1000000000", "2::10::x::1000000001", "3::11::0.5::1000000002", ""]
    assert movies == ["10::Film A (1999)::Drama", "11::Film B (2001)::Comedy|Drama"]
    assert [r[2] for r in rows if r[1] == "export/ratings.dat"] == [1, 2, 3, 4]


def test_slices_number_lines_continuously(monkeypatch):
    monkeypatch.setattr(ar, "_SLICE", 2)
    content = _zip({"x/ratings.dat": b"a\nb\nc\nd\ne"})
    frames = list(ar._member_lines("x", content))
    assert [len(f) for f in frames] == [2, 2, 1]
    assert [n for f in frames for n in f["line_no"]] == [1, 2, 3, 4, 5]


def test_bad_archives_give_one_problem_row_and_no_lines():
    assert [r[4] for r in _lines("junk", b"not a zip file")] == ["unreadable: BadZipFile"]
    damaged = _lines("damaged", _damaged())
    assert len(damaged) == 1 and damaged[0][4].startswith("unreadable:")
    missing = _lines("no-ratings", NO_RATINGS)
    assert [r[4] for r in missing if r[4] is not None] == ["no ratings member"]
    assert len([r for r in missing if r[1] == "export/movies.dat"]) == 2


def test_ingest_archives_outputs_add_up(spark, scratch):
    data_dir = os.path.join(scratch, "exports")
    rows = [("good.zip", GOOD), ("junk.zip", b"not a zip file"), ("damaged.zip", _damaged()), ("no-ratings.zip", NO_RATINGS)]
    spark.createDataFrame(rows, ARCHIVES_SCHEMA).write.parquet(os.path.join(data_dir, "archives.parquet"))

    parsed = ingest.ingest_archives(spark, data_dir)
    got = sorted(tuple(r) for r in parsed.select("archive", "user_id", "movie_id", "rating", "ts").collect())
    assert got == [("good.zip", 1, 10, 4.0, 1000000000), ("good.zip", 3, 11, 0.5, 1000000002)]

    p = pipeline(spark, data_dir)
    problems = {r["archive"]: r["reason"] for r in spark.read.parquet(p.output("archive_problems")).collect()}
    assert set(problems) == {"junk.zip", "damaged.zip", "no-ratings.zip"}
    assert problems["no-ratings.zip"] == "no ratings member"
    quarantine = spark.read.parquet(p.output("archive_quarantine"))
    assert quarantine.where(F.col("archive") == "good.zip").count() == 1
    catalogue = spark.read.parquet(p.output("archive_catalogue"))
    assert catalogue.count() == 3
