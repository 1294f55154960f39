"""Parsing of raw ``::``-delimited text lines into typed columns.

Rating lines are ``user_id::movie_id::rating::ts``; catalogue lines are
``movie_id::title::genres`` where surplus separators stay in the genres.
Everything is built from Spark's string, regex and array functions, so
parsing runs in the JVM next to the scan.

Parsing is laid out as a chain of projections - clean the line, split it,
trim the fields, type them, then judge them - so each step is computed once
per line. (A single nested expression would repeat the split and the trims
inside every branch of the checks.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.columns import STAR_VALUES, col_of

FIELD_SEPARATOR = "::"
BYTE_ORDER_MARK = "﻿"
# The white space trimmed around lines and fields: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\f\r"

_DIGITS = r"^[0-9]+$"
# Digits with at most one decimal point, at least one digit.
_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_bom(value: Column | str) -> Column:
    return F.regexp_replace(col_of(value), "^" + BYTE_ORDER_MARK, "")


def trim_space(value: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF, VT, FF)."""
    return F.btrim(col_of(value), F.lit(WHITE_SPACE))


def strip_trailing_cr(value: Column | str) -> Column:
    return F.regexp_replace(col_of(value), r"\r\z", "")


def _positive_id(text: Column) -> Column:
    number = text.try_cast("bigint")
    return F.when(text.rlike(_DIGITS) & (number > 0), number)


RATING_LINE_REASONS = (
    "blank",
    "field_count",
    "bad_user_id",
    "bad_movie_id",
    "bad_rating",
    "rating_off_scale",
    "bad_ts",
)


def rating_line_columns(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Type every rating line: keep columns, the raw value, user_id, movie_id,
    rating, ts and ``reason``.

    A line is valid when, without a leading byte-order mark and surrounding
    white space, it splits at '::' into exactly four fields which, trimmed,
    are a positive integer user_id and movie_id (digits only), a decimal
    rating (digits with at most one point) on the star scale and a
    non-negative integer ts. ``reason`` is null for a valid line and otherwise
    names the first check that failed (see ``RATING_LINE_REASONS``); typed
    fields of an invalid line are null.
    """
    keep = list(keep or [])
    cleaned = lines.select(*keep, F.col(value).alias("value"), trim_space(strip_bom(value)).alias("_line"))
    split = cleaned.select(*keep, "value", "_line", F.split("_line", FIELD_SEPARATOR, -1).alias("_parts"))
    fields = split.select(
        *keep,
        "value",
        (F.col("_line") == "").alias("_blank"),
        F.size("_parts").alias("_n"),
        *[trim_space(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(4)],
    )
    typed = fields.select(
        *keep,
        "value",
        "_blank",
        "_n",
        _positive_id(F.col("_f0")).alias("_user"),
        _positive_id(F.col("_f1")).alias("_movie"),
        F.when(F.col("_f2").rlike(_DECIMAL), F.col("_f2").try_cast("double")).alias("_number"),
        F.when(F.col("_f3").rlike(_DIGITS), F.col("_f3").try_cast("bigint")).alias("_ts"),
    )
    on_scale = F.col("_number").isin(*STAR_VALUES)
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n") != 4, F.lit("field_count"))
        .when(F.col("_user").isNull(), F.lit("bad_user_id"))
        .when(F.col("_movie").isNull(), F.lit("bad_movie_id"))
        .when(F.col("_number").isNull(), F.lit("bad_rating"))
        .when(~on_scale, F.lit("rating_off_scale"))
        .when(F.col("_ts").isNull(), F.lit("bad_ts"))
    )
    judged = typed.select(*keep, "value", "_user", "_movie", "_number", "_ts", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return judged.select(
        *keep,
        "value",
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_movie")).alias("movie_id"),
        F.when(ok, F.col("_number")).alias("rating"),
        F.when(ok, F.col("_ts")).alias("ts"),
        "reason",
    )


def catalogue_line_text(value: Column | str) -> Column:
    """A catalogue line with a leading byte-order mark and a trailing CR removed."""
    return strip_trailing_cr(strip_bom(value))


def catalogue_line_columns(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Cut catalogue lines at their first two separators into movie_id, title, genres.

    Lines that are empty once a byte-order mark and a trailing CR are removed
    give no row. With one separator the genres are ''; with none, title and
    genres are ''; further separators stay in the genres. The id is null
    unless its trimmed text is a positive integer.
    """
    keep = list(keep or [])
    text = lines.select(*keep, catalogue_line_text(value).alias("_text")).where(F.col("_text") != "")
    parts = text.select(*keep, F.split("_text", FIELD_SEPARATOR, 3).alias("_parts"))
    cut = parts.select(
        *keep,
        trim_space(F.get(F.col("_parts"), 0)).alias("_id"),
        F.coalesce(F.get(F.col("_parts"), 1), F.lit("")).alias("title"),
        F.coalesce(F.get(F.col("_parts"), 2), F.lit("")).alias("genres"),
    )
    return cut.select(*keep, _positive_id(F.col("_id")).alias("movie_id"), "title", "genres")
