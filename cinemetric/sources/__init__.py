"""Sources and sinks: stored tables, text files, line tables and zip archives."""

from cinemetric.sources.archives import archive_lines, read_archive_files
from cinemetric.sources.tables import (
    catalogue,
    read_archives,
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
)
from cinemetric.sources.text import (
    parse_catalogue_lines,
    parse_rating_lines,
    read_catalogue_text,
    read_rating_text,
)

__all__ = [
    "archive_lines",
    "catalogue",
    "parse_catalogue_lines",
    "parse_rating_lines",
    "read_archive_files",
    "read_archives",
    "read_catalogue_text",
    "read_movie_lines",
    "read_movies",
    "read_rating_lines",
    "read_rating_text",
    "read_ratings",
]
