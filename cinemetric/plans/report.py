"""The exploratory report over train as one deliverable: tables and charts.

Every profile the report shows (star values, star values by era, release
years, review delays, half stars per review year, genres strings and titles)
is one grouping set of a single aggregate, so train is scanned once and each
task combines its rows map-side before the shuffle. The per-group totals are
stored, and the report's sections are derived from that small table:
tag profiles expand genres-string totals (never rating rows), and top-N
sections keep ties through a distributed threshold.

The report is written under the session's shared checkpoint folder:

* ``sections`` - Parquet, one row per (section, label);
* ``charts`` - JSON lines, one Vega-Lite bar-chart spec per section with its
  rows inlined, built by Spark from the stored sections;
* ``index`` - a Markdown page listing the sections and their chart files.

Each chart carries a bounded number of rows (star values, years, delays, a
top-N list), so no spec grows with the number of ratings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.columns import before_half_stars, genre_tags, is_half_star, separator_count, utc_year
from cinemetric.operators.stats import top_with_ties
from cinemetric.plans.exploration import COMBO_SUPPORT
from cinemetric.plans.pipeline import pipeline
from cinemetric.workspace import output_path, write_table

REPORT_COLUMNS = ["section", "position", "label", "n_ratings", "mean_rating", "share"]

# Grouping sets of the one train aggregate, in the order of grouping_id bits.
_DIMENSIONS = ["rating", "era", "release_year", "review_delay", "review_year", "genres", "title"]
_SETS = [["rating"], ["era", "rating"], ["release_year"], ["review_delay"], ["review_year"], ["genres"], ["title"]]

# Per section: chart title, x field and its type, y field and its title.
CHARTS = {
    "rating_values": ("Training ratings per star value", "label", "ordinal", "n_ratings", "ratings"),
    "rating_values_by_era": ("Star values before 2003 and from 2003 on", "label", "ordinal", "n_ratings", "ratings"),
    "half_star_share_by_year": ("Share of half-star ratings per review year", "label", "ordinal", "share", "half-star share"),
    "release_year_volume": ("Training ratings per release year", "label", "ordinal", "n_ratings", "ratings"),
    "release_year_means": ("Mean rating per release year", "label", "ordinal", "mean_rating", "mean rating"),
    "review_delay_means": ("Mean rating per years between release and review", "label", "ordinal", "mean_rating", "mean rating"),
    "top_tags": ("Most-rated genre tags", "label", "nominal", "n_ratings", "ratings"),
    "tag_means": ("Mean rating per genre tag", "label", "nominal", "mean_rating", "mean rating"),
    "best_rated_combos": ("Best-rated genre combinations by support", "label", "nominal", "mean_rating", "mean rating"),
    "widest_combos": ("Genre combinations with the most tags", "label", "nominal", "n_ratings", "ratings"),
    "most_rated_titles": ("Most-rated titles", "label", "nominal", "n_ratings", "ratings"),
}


def _group_totals(train: DataFrame) -> DataFrame:
    """One aggregate with a grouping set per profile: n, sum of ratings and
    half-star count per group, tagged with the set it belongs to."""
    rows = train.select(
        "rating",
        "genres",
        "title",
        F.when(before_half_stars("ts"), F.lit("before 2003")).otherwise(F.lit("from 2003")).alias("era"),
        F.col("release_year").cast("int").alias("release_year"),
        (utc_year("ts") - F.col("release_year")).cast("int").alias("review_delay"),
        utc_year("ts").cast("int").alias("review_year"),
    )
    return rows.groupingSets(_SETS, *_DIMENSIONS).agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("n"),
        F.sum("rating").alias("sum_r"),
        F.count_if(is_half_star("rating")).alias("n_half"),
    )


def _gid(*grouped: str) -> int:
    """grouping_id of a set: bit i (from the left) is 1 when dimension i is not grouped."""
    bits = "".join("0" if d in grouped else "1" for d in _DIMENSIONS)
    return int(bits, 2)


def _section(name: str, df: DataFrame, label: Column, mean: Column | None = None, share: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        label.cast("string").alias("label"),
        F.col("n").cast("long").alias("n_ratings"),
        (mean if mean is not None else F.col("sum_r") / F.col("n")).cast("double").alias("mean_rating"),
        (share if share is not None else F.lit(None)).cast("double").alias("share"),
    )


def report_sections(totals: DataFrame, supports: tuple[int, ...] = COMBO_SUPPORT,
                    n_combos: int = 10, n_titles: int = 20, n_tags: int = 20, min_tag_count: int = 50) -> DataFrame:
    """The report's rows (section, label, n_ratings, mean_rating, share) from
    the stored group totals."""

    def of(*grouped: str) -> DataFrame:
        return totals.where(F.col("gid") == _gid(*grouped))

    n_train = of("rating").agg(F.sum("n")).scalar()
    parts = [
        _section("rating_values", of("rating"), F.col("rating"), share=F.col("n") / n_train),
        _section("rating_values_by_era", of("era", "rating"), F.concat_ws(" / ", "era", F.col("rating").cast("string"))),
        _section("half_star_share_by_year", of("review_year").where(F.col("review_year").isNotNull()), F.col("review_year"),
                 share=F.col("n_half") / F.col("n")),
        _section("release_year_volume", of("release_year"), F.col("release_year")),
        _section("release_year_means", of("release_year").where(F.col("release_year").isNotNull()), F.col("release_year")),
        _section("review_delay_means", of("review_delay").where(F.col("review_delay").isNotNull()), F.col("review_delay")),
    ]

    combos = of("genres").where(F.col("genres").isNotNull())
    tags = (
        combos.select(F.explode(genre_tags("genres")).alias("tag"), "n", "sum_r")
        .groupBy("tag")
        .agg(F.sum("n").alias("n"), F.sum("sum_r").alias("sum_r"))
    )
    frequent = tags.where(F.col("n") >= min_tag_count)
    parts.append(_section("top_tags", top_with_ties(frequent, n_tags, "n"), F.col("tag")))
    parts.append(_section("tag_means", tags, F.col("tag")))

    combo_means = combos.withColumn("avg", F.col("sum_r") / F.col("n"))
    for min_n in supports:
        best = top_with_ties(combo_means.where(F.col("n") > min_n), n_combos, "avg")
        parts.append(_section("best_rated_combos", best, F.concat(F.lit(f"n>{min_n}: "), F.col("genres"))))
    widest = top_with_ties(combos.withColumn("width", separator_count("genres")), 2, "width")
    parts.append(_section("widest_combos", widest, F.col("genres")))

    titles = of("title").where(F.col("title").isNotNull())
    parts.append(_section("most_rated_titles", top_with_ties(titles, n_titles, "n"), F.col("title")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Sections read along an axis (star values, years, delays) keep the axis order;
# the others list their largest value first.
_AXIS_SECTIONS = ("rating_values", "rating_values_by_era", "half_star_share_by_year", "release_year_volume",
                  "release_year_means", "review_delay_means")
_BY_MEAN_SECTIONS = ("tag_means", "best_rated_combos")


def _section_order() -> list[Column]:
    axis = F.col("section").isin(*_AXIS_SECTIONS)
    by_mean = F.col("section").isin(*_BY_MEAN_SECTIONS)
    return [
        F.when(axis, F.col("label").try_cast("double")).asc_nulls_last(),
        F.when(by_mean, F.col("mean_rating")).desc_nulls_last(),
        F.when(~axis & ~by_mean, F.col("n_ratings")).desc_nulls_last(),
        F.col("label").asc_nulls_last(),
    ]


def _chart_specs(sections: DataFrame) -> DataFrame:
    """One Vega-Lite spec per section, the section's rows inlined as data."""
    meta = sections.sparkSession.createDataFrame(
        [(k, *v) for k, v in CHARTS.items()],
        "section string, title string, x string, x_type string, y string, y_title string",
    )
    rows = sections.groupBy("section").agg(
        F.to_json(
            F.array_sort(F.collect_list(F.struct("position", "label", "n_ratings", "mean_rating", "share")))
        ).alias("values")
    )
    spec = F.format_string(
        '{"$schema":"https://vega.github.io/schema/vega-lite/v5.json","title":"%s","data":{"values":%s},'
        '"mark":"bar","encoding":{"x":{"field":"%s","type":"%s","sort":null},'
        '"y":{"field":"%s","type":"quantitative","title":"%s"}}}',
        "title", "values", "x", "x_type", "y", "y_title",
    )
    # The metadata table has one row per section: a bounded broadcast.
    return rows.join(F.broadcast(meta), "section").select("section", spec.alias("spec"))


def _index_lines(spark: SparkSession, base: str) -> DataFrame:
    lines = ["# Exploratory report over train", "", f"Sections: `{base}/sections` (Parquet).",
             f"Charts: `{base}/charts` (JSON lines, one Vega-Lite spec per section).", ""]
    lines += [f"- {name}: {meta[0]}" for name, meta in CHARTS.items()]
    return spark.createDataFrame([(line,) for line in lines], "value string")


def report_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the report built from ``data_dir`` in this application."""
    return output_path(spark, "reports", "exploration", hashlib.sha1(data_dir.encode()).hexdigest()[:16])


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the exploratory report over train.

    Returns the stored sections: section, position (rank within a top-N
    section), label, n_ratings, mean_rating and share.
    """
    p = pipeline(spark, data_dir)
    base = report_path(spark, data_dir)
    totals = write_table(_group_totals(p.train), f"{base}/group_totals")
    ranked = report_sections(totals)
    ordered = ranked.withColumn(
        "position", F.row_number().over(Window.partitionBy("section").orderBy(*_section_order())).cast("int")
    )
    sections = write_table(ordered.select(*REPORT_COLUMNS), f"{base}/sections")
    _chart_specs(sections).coalesce(1).write.mode("overwrite").json(f"{base}/charts")
    _index_lines(spark, base).coalesce(1).write.mode("overwrite").text(f"{base}/index")
    return sections
