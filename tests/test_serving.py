"""Serving operators on small rows made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cinemetric.operators.backtest import backtest_years
from cinemetric.operators.history import with_history
from cinemetric.operators.served import effect_changes, fit_served, refresh_served
from cinemetric.plans.ingest import load_text_files
from cinemetric.sources.text import read_numbered_lines

FACTS = "user_id bigint, movie_id bigint, rating double, ts bigint"
LINES = "file string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"


@pytest.fixture(scope="module")
def facts(spark):
    """User 1 rated every movie, movie 1 has a third of all ratings, and many ratings share a second."""
    draw = random.Random(8)
    pairs = {(1, m) for m in range(1, 60)} | {(u, 1) for u in range(1, 120)}
    pairs |= {(draw.randint(2, 119), draw.randint(2, 59)) for _ in range(240)}
    rows = [(u, m, draw.randint(1, 10) / 2, 1_000_000_000 + 40_000_000 * draw.randint(0, 3) + draw.randint(0, 3)) for u, m in sorted(pairs)]
    return spark.createDataFrame(rows, FACTS).cache()


def test_later_facts_change_no_earlier_history(facts):
    rows = {tuple(r) for r in with_history(facts).collect()}
    assert len(rows) == facts.count()
    cut = sorted(r["ts"] for r in facts.collect())[200]
    assert {tuple(r) for r in with_history(facts.where(F.col("ts") < cut)).collect()} == {r for r in rows if r[3] < cut}


def test_backtest_of_a_year_ignores_later_ones(spark, facts):
    every = {r["year"]: tuple(r) for r in backtest_years(facts, 2.0, 1.0).collect()}
    last = max(every)
    from_last = F.year(F.timestamp_seconds("ts")) >= last
    before = {r["year"]: tuple(r) for r in backtest_years(facts.where(~from_last), 2.0, 1.0).collect()}
    assert len(every) == 3 and before == {y: r for y, r in every.items() if y < last}
    assert backtest_years(facts.limit(0), 2.0, 1.0).count() == 0


def test_refreshed_model_equals_a_new_fit(spark, facts, scratch):
    before = fit_served(facts, 3.0, 0.5, f"{scratch}/before")
    now = 2_000_000_000
    drop = [
        ("a", 1, 1, 1, 5.0, now), ("a", 2, 1, 1, 0.5, now), ("a", 3, 500, 1, 2.0, now), ("a", 4, 500, 900, 4.0, now),
        ("b", 1, 7, 1, 5.0, 5), ("b", 2, 2, 1, 3.0, now), ("b", 2, 2, 1, 3.0, now),
    ]
    lines = spark.createDataFrame(drop, LINES)
    after = refresh_served(before, lines, f"{scratch}/after")
    anew = fit_served(after.ratings, 3.0, 0.5, f"{scratch}/anew")
    key = ["kind", "id"]
    for row in after.effects().join(anew.effects().toDF(*key, "m", "other"), key, "full").collect():
        assert row["n"] == row["m"] and abs(row["effect"] - row["other"]) < 2e-9
    again = refresh_served(after, lines, f"{scratch}/again")
    assert sorted(again.effects().collect()) == sorted(after.effects().collect())
    assert sorted(again.ratings.collect()) == sorted(after.ratings.collect())
    changes = {(r["kind"], r["id"]): r for r in effect_changes(before, after).collect()}
    assert changes["user", 500]["effect_before"] is None and changes["user", 500]["n_before"] == 0
    none = refresh_served(before, lines.limit(0), f"{scratch}/none")
    assert all(r["effect_before"] == r["effect_after"] for r in effect_changes(before, none).collect())


@pytest.mark.parametrize("block", ["128m", "64b"])
def test_text_files_keep_every_line_however_they_are_cut(spark, scratch, block):
    """Made-up drops: blank and broken lines, CR before LF and alone, no LF at the end, an empty file."""
    drops = {
        "a/one.dat": "1::10::4.5::100\r\n\n2::11::bad::100\n1::10::4.5::100\n",
        "a/two.dat": "".join(f"{n}::10::3::{n}\n" for n in range(1, 90)) + "5::12::1::7\r8",
        "three.dat": "",
    }
    for name, text in drops.items():
        os.makedirs(os.path.dirname(f"{scratch}/drops/{name}"), exist_ok=True)
        with open(f"{scratch}/drops/{name}", "w", newline="") as file:
            file.write(text)
    os.makedirs(f"{scratch}/edits")
    with open(f"{scratch}/edits/movies.dat", "w", newline="") as file:
        file.write("10::New name (2000)::Drama\r\n12::\n")
    movies = spark.createDataFrame([(10, "Old name", ""), (12, "Kept", "War")], "movie_id bigint, title string, genres string")
    setting = "spark.sql.files.maxPartitionBytes"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, block)
    try:
        lines = {(r["file"].split("/drops/")[1], r["line_no"]): r["value"] for r in read_numbered_lines(spark, f"{scratch}/drops").collect()}
        facts, refused = load_text_files(spark, f"{scratch}/drops", f"{scratch}/edits", movies, f"{scratch}/out-{block}")
        facts, refused = facts.collect(), refused.collect()
    finally:
        spark.conf.set(setting, earlier)
    want = {}
    for name, text in drops.items():
        for n, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1):
            want[name, n] = line.removesuffix("\r")
    assert lines == want
    assert len(facts) + len(refused) == len(want) and len(refused) == 3
    assert {r["title"] for r in facts} == {"New name (2000)"}
    assert {(r["line_no"], r["reason"]) for r in refused} == {(2, "blank"), (3, "bad_rating"), (90, "bad_ts")}
