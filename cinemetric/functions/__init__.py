"""Column expressions: value checks, dates, tags, hashing and line parsing."""

from cinemetric.functions.columns import (
    HALF_STAR_EPOCH,
    SCALE_HIGH,
    SCALE_LOW,
    STAR_VALUES,
    TS_UPPER,
    before_half_stars,
    clamp_to_scale,
    genre_tags,
    is_half_star,
    is_star_value,
    is_usable_ts,
    release_year,
    row_hash,
    separator_count,
    utc_day,
    utc_year,
    year_match_count,
)
from cinemetric.functions.lines import catalogue_line_columns, rating_line_columns

__all__ = [
    "HALF_STAR_EPOCH",
    "SCALE_HIGH",
    "SCALE_LOW",
    "STAR_VALUES",
    "TS_UPPER",
    "before_half_stars",
    "catalogue_line_columns",
    "clamp_to_scale",
    "genre_tags",
    "is_half_star",
    "is_star_value",
    "is_usable_ts",
    "rating_line_columns",
    "release_year",
    "row_hash",
    "separator_count",
    "utc_day",
    "utc_year",
    "year_match_count",
]
