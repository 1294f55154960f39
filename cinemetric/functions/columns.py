"""Column expressions shared by every job.

Each helper returns a built-in Spark ``Column`` so it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: 0.5 to 5 in half steps.
STAR_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
SCALE_LOW = 0.5
SCALE_HIGH = 5.0

# A usable rating time is positive and below 10^10 epoch seconds; larger
# values are milliseconds.
TS_UPPER = 10**10

# 2003-01-01 00:00 UTC in epoch seconds; half stars were offered from then on.
HALF_STAR_EPOCH = 1041379200

SECONDS_PER_DAY = 86400

# The release year is the first "(dddd)" in a title.
YEAR_PATTERN = r"\((\d{4})\)"

# Genre tags are separated by a literal pipe (a bare "|" is regex alternation).
TAG_SEPARATOR = r"\|"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_star_value(rating: Column | str) -> Column:
    """True when the rating is one of 0.5, 1, ..., 5 (null and NaN are not)."""
    return F.coalesce(col_of(rating).isin(*STAR_VALUES), F.lit(False))


def is_usable_ts(ts: Column | str) -> Column:
    """True for epoch seconds strictly between 0 and 10^10."""
    c = col_of(ts)
    return F.coalesce((c > 0) & (c < TS_UPPER), F.lit(False))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day holding an epoch second, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(ts) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of an epoch second."""
    return F.year(utc_day(ts))


def before_half_stars(ts: Column | str) -> Column:
    """True for ratings made before 2003-01-01 UTC."""
    return col_of(ts) < HALF_STAR_EPOCH


def release_year(title: Column | str) -> Column:
    """Four digits of the first "(dddd)" in the title as an int, else null."""
    return F.regexp_extract(col_of(title), YEAR_PATTERN, 1).try_cast("int")


def year_match_count(title: Column | str) -> Column:
    """How many "(dddd)" groups a title holds."""
    return F.regexp_count(col_of(title), F.lit(YEAR_PATTERN))


def genre_tags(genres: Column | str) -> Column:
    """Distinct non-empty tags of a genres string, as written; null stays null."""
    parts = F.split(col_of(genres), TAG_SEPARATOR, -1)
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def separator_count(genres: Column | str) -> Column:
    """Number of '|' characters, which is the number of tags minus one."""
    return F.regexp_count(col_of(genres), F.lit(TAG_SEPARATOR)).cast("int")


def is_half_star(rating: Column | str) -> Column:
    """True for ratings that are not whole numbers."""
    c = col_of(rating)
    return c != F.floor(c)


def clamp_to_scale(value: Column | str, low: float = SCALE_LOW, high: float = SCALE_HIGH) -> Column:
    """Limit a value to [low, high]; null stays null (greatest/least would skip it)."""
    c = col_of(value)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(low)), F.lit(high))
    )


def row_hash(seed: str, *keys: Column | str) -> Column:
    """Lower-case hex MD5 of "<seed>:<key1>:<key2>...", identical in Spark and DuckDB."""
    parts: list[Column] = [F.lit(str(seed))]
    for k in keys:
        parts.append(col_of(k).cast("string"))
    return F.md5(F.concat_ws(":", *parts))


def standard_error(sd: Column | str, n: Column | str) -> Column:
    return col_of(sd) / F.sqrt(col_of(n))
