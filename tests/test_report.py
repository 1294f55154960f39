"""The exploratory report's sections agree with the single-profile jobs,
which are themselves checked against SQL, and its charts are valid specs."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import exploration
from cinemetric.plans.report import CHARTS, REPORT_COLUMNS, _chart_specs, exploration_report, report_path


def _section(report, name):
    return {r["label"]: r for r in report.where(F.col("section") == name).collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def built(request, spark, small_dir, odd_dir):
    data_dir = small_dir if request.param == "small" else odd_dir
    return data_dir, exploration_report(spark, data_dir)


def test_columns_and_sections(built):
    _, report = built
    assert report.columns == REPORT_COLUMNS
    assert {r["section"] for r in report.select("section").distinct().collect()} <= set(CHARTS)


def test_positions_run_from_one_without_gaps(built):
    _, report = built
    for r in report.groupBy("section").agg(F.count("*").alias("n"), F.min("position").alias("lo"),
                                            F.max("position").alias("hi")).collect():
        assert (r["lo"], r["hi"]) == (1, r["n"])


def test_star_values_match_distribution(spark, built):
    data_dir, report = built
    got = _section(report, "rating_values")
    want = {str(float(r["rating"])): r for r in exploration.rating_value_distribution(spark, data_dir).collect()}
    assert set(got) == set(want)
    for label, r in want.items():
        assert got[label]["n_ratings"] == r["n"]
        assert math.isclose(got[label]["share"], r["share"])


def test_release_years_match_volume_and_stats(spark, built):
    data_dir, report = built
    volume = _section(report, "release_year_volume")
    want = {None if r["release_year"] is None else str(r["release_year"]): r["n_ratings"]
            for r in exploration.release_year_volume(spark, data_dir).collect()}
    assert {k: v["n_ratings"] for k, v in volume.items()} == want
    means = _section(report, "release_year_means")
    for r in exploration.release_year_stats(spark, data_dir).where(F.col("release_year").isNotNull()).collect():
        assert math.isclose(means[str(r["release_year"])]["mean_rating"], r["avg"])


def test_half_star_share_matches_job(spark, built):
    data_dir, report = built
    got = _section(report, "half_star_share_by_year")
    want = exploration.half_star_share_by_year(spark, data_dir).where(F.col("review_year").isNotNull()).collect()
    assert len(got) == len(want)
    for r in want:
        assert math.isclose(got[str(r["review_year"])]["share"], r["half_share"])


def test_tag_means_match_tag_stats(spark, built):
    data_dir, report = built
    got = _section(report, "tag_means")
    want = exploration.tag_rating_stats(spark, data_dir).where(F.col("tag").isNotNull()).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r["tag"]]["n_ratings"] == r["n"]
        assert math.isclose(got[r["tag"]]["mean_rating"], r["avg"])


def test_titles_match_most_rated_titles(spark, built):
    data_dir, report = built
    got = {k: v["n_ratings"] for k, v in _section(report, "most_rated_titles").items()}
    want = {r["title"]: r["n"] for r in exploration.most_rated_titles(spark, data_dir).collect()}
    assert got == want


def test_charts_are_vega_lite_specs(spark, built):
    _, report = built
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    specs = {r["section"]: json.loads(r["spec"]) for r in _chart_specs(report).collect()}
    assert set(specs) == sections
    for name, spec in specs.items():
        assert spec["mark"] == "bar"
        values = spec["data"]["values"]
        assert [v["position"] for v in values] == list(range(1, len(values) + 1))
        assert spec["encoding"]["y"]["field"] == CHARTS[name][3]


def test_report_files_are_written(spark, built):
    data_dir, _ = built
    base = report_path(spark, data_dir)
    charts = spark.read.json(f"{base}/charts")
    assert charts.count() == spark.read.parquet(f"{base}/sections").select("section").distinct().count()
    assert spark.read.text(f"{base}/index").count() > 0
