"""Readers of ``::``-delimited text files and the parsers behind them.

The same parsers serve text files on disk, raw line tables and lines read
out of zip archives, so every path validates a line the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.lines import catalogue_line_columns, rating_line_columns


def parse_rating_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rating lines into typed rows and quarantined lines.

    ``lines`` has a ``value`` column plus the location columns named in
    ``keep``. Returns ``(parsed, quarantine)``: parsed has the location columns
    and user_id, movie_id, rating, ts; quarantine has the location columns,
    value and the reason the line was refused. Every input line lands in
    exactly one of the two.
    """
    keep = list(keep or [])
    typed = rating_line_columns(lines, keep=keep)
    return accepted_lines(typed, keep), refused_lines(typed, keep)


def accepted_lines(typed: DataFrame, keep: list[str]) -> DataFrame:
    """Valid rows of typed lines: the location columns and the four fields."""
    return typed.where(F.col("reason").isNull()).select(*keep, "user_id", "movie_id", "rating", "ts")


def refused_lines(typed: DataFrame, keep: list[str]) -> DataFrame:
    """Invalid rows of typed lines: the location columns, the text and the reason."""
    return typed.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def parse_catalogue_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cut catalogue lines into movie_id, title and genres.

    Lines that are empty once a byte-order mark and a trailing CR are removed
    give no row; every other line gives one, with a null id when the id text
    is not a positive integer.
    """
    return catalogue_line_columns(lines, keep=keep)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, also in folders below ``path``: ``file``, ``line_no`` (from 1) and ``value``.

    A line ends at LF; a CR before it is dropped, and any other stays. Lines are
    numbered as they are read, then moved on by the lines of the file's earlier
    blocks, so a large file stays split and no line is sorted or shuffled for it.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", r"\r\z", "").alias("value"),
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a file. Its lines have consecutive numbers in their task.
    blocks = (
        lines.groupBy("file", "_block")
        .agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
        .select("file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    )
    return lines.join(blocks, ["file", "_block"]).select("file", (F.col("_at") + F.col("_shift")).alias("line_no"), "value")


def read_rating_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read headerless ``user::movie::rating::ts`` text files.

    Returns ``(parsed, quarantine)`` with file and line number on every row.
    Blank lines are quarantined with reason 'blank'.
    """
    return parse_rating_lines(read_numbered_lines(spark, path), keep=["file", "line_no"])


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``movie_id::title::genres`` text files, with file and line number."""
    return parse_catalogue_lines(read_numbered_lines(spark, path), keep=["file", "line_no"])
