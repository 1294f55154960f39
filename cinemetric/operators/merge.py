"""Keeping the latest version of a keyed row when new lines arrive.

Ratings: of all candidates for one (user_id, movie_id) the greatest ts
wins; at equal ts a drop line beats a stored row, a later (file, line_no)
beats an earlier one, then the greater rating wins. Catalogue: the usable
edit line with the greatest (file, line_no) replaces a movie's row.

The result does not depend on input order, and merging the same lines twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.columns import is_usable_ts
from cinemetric.operators.facts import usable_ratings


def latest_lines(lines: DataFrame) -> DataFrame:
    """The line that counts for each (user_id, movie_id), of parsed lines with a usable ts."""
    best = (
        lines.where(is_usable_ts("ts"))
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "file", "line_no", "rating")).alias("w"))
    )
    return best.select("user_id", "movie_id", "w.rating", "w.ts", "w.file", "w.line_no")


def merge_ratings(table: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the winning rating, its ts and its source, 'line' or 'table'.

    Lines are first cut down to one per pair. What then decides (ts, whether it
    is a line, rating) fits one long, so the stored ratings pass through a single
    hash aggregate and are never sorted.
    """

    def ordered(rows: DataFrame, is_line: int) -> DataFrame:
        # ts < 10^10 and rating * 2 <= 10: five low bits hold the source and the rating.
        key = F.col("ts") * 32 + F.lit(16 * is_line) + (F.col("rating") * 2).cast("long")
        return rows.select("user_id", "movie_id", key.alias("_k"))

    both = ordered(usable_ratings(table), 0).unionByName(ordered(latest_lines(lines), 1))
    best = both.groupBy("user_id", "movie_id").agg(F.max("_k").alias("_k"))
    return best.select(
        "user_id",
        "movie_id",
        ((F.col("_k") % 16).cast("double") / 2).alias("rating"),
        F.shiftright("_k", 5).alias("ts"),
        F.when(F.col("_k") % 32 >= 16, F.lit("line")).otherwise(F.lit("table")).alias("source"),
    )


def upsert_catalogue(catalogue: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """The catalogue with edit lines applied.

    Usable lines have an id and a non-empty title. A movie with usable lines
    takes title and genres of the latest one (greatest file, then line_no);
    others keep their row. ``updated`` tells which rows came from a line.
    """
    usable = parsed_lines.where(F.col("movie_id").isNotNull() & (F.col("title") != ""))
    latest = usable.groupBy("movie_id").agg(F.max(F.struct("file", "line_no", "title", "genres")).alias("w")).select(
        "movie_id", F.col("w.title").alias("title"), F.col("w.genres").alias("genres"), F.lit(True).alias("updated")
    )
    kept = (
        catalogue.select("movie_id", "title", "genres")
        .join(latest.select("movie_id"), "movie_id", "left_anti")
        .withColumn("updated", F.lit(False))
    )
    return latest.unionByName(kept)
