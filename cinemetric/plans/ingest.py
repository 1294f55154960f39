"""Ingest jobs: raw drop lines, catalogue edits and zipped exports.

Each job parses under a declared schema, sends every line it cannot use to a
quarantine table with the reason and its location, writes its outputs under
the session's checkpoint folder and returns the main one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.merge import merge_ratings, upsert_catalogue
from cinemetric.plans.pipeline import pipeline
from cinemetric.sources.archives import CATALOGUE_MEMBER, RATINGS_MEMBER, archive_lines
from cinemetric.sources.tables import catalogue, read_archives, read_movie_lines, read_rating_lines
from cinemetric.functions.lines import rating_line_columns
from cinemetric.sources.text import (
    accepted_lines,
    parse_catalogue_lines,
    parse_rating_lines,
    read_catalogue_text,
    read_numbered_lines,
    refused_lines,
)
from cinemetric.workspace import write_table

LINE_KEYS = ["file", "line_no"]


def _typed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drop lines, parsed and written once per input, partitioned by ``accepted``."""
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        # One scan and one parse: every line is written once, partitioned by
        # whether it was accepted; each side is then read back on its own.
        typed = rating_line_columns(read_rating_lines(spark, data_dir), keep=LINE_KEYS)
        return write_table(typed.withColumn("accepted", F.col("reason").isNull()), path, partition_by=["accepted"])

    return p.stored("rating_lines_parsed", make)


def parsed_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid drop lines as typed rows."""
    return accepted_lines(_typed_rating_lines(spark, data_dir).where("accepted"), LINE_KEYS)


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines parsed into file, line_no, user_id, movie_id, rating, ts.

    A line is valid when, without a leading byte-order mark and surrounding
    space, it has exactly four '::' fields: positive integer ids, a decimal
    rating on the star scale and a non-negative integer ts. Every other line
    is written to the quarantine table with its reason.
    """
    return parsed_rating_lines(spark, data_dir)


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refused drop lines: file, line_no, value, reason."""
    return refused_lines(_typed_rating_lines(spark, data_dir).where("not accepted"), LINE_KEYS)


def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines cut into movie_id, title and genres at the first two
    '::'; surplus separators stay in the genres. Written as a table."""
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        return write_table(parse_catalogue_lines(read_movie_lines(spark, data_dir), keep=LINE_KEYS), path)

    return p.stored("movie_lines_parsed", make)


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open every zip export, parse its ratings and catalogue members, and write
    parsed ratings, parsed catalogue lines, quarantined lines and the list of
    archives that could not be used. Returns the valid rating lines, repeats kept.
    """
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        lines = write_table(archive_lines(read_archives(spark, data_dir)), p.output("archive_lines"))
        problems = lines.where(F.col("problem").isNotNull()).select("archive", F.col("problem").alias("reason"))
        write_table(problems, p.output("archive_problems"))
        body = lines.where(F.col("problem").isNull())
        ratings_lines = body.where(F.col("member").endswith(RATINGS_MEMBER))
        parsed, refused = parse_rating_lines(ratings_lines, keep=["archive", "member", "line_no"])
        write_table(refused.where(F.col("reason") != "blank"), p.output("archive_quarantine"))
        catalogue_lines = body.where(F.col("member").endswith(CATALOGUE_MEMBER))
        write_table(
            parse_catalogue_lines(catalogue_lines, keep=["archive", "member", "line_no"]),
            p.output("archive_catalogue"),
        )
        return write_table(parsed.select("archive", "user_id", "movie_id", "rating", "ts"), path)

    return p.stored("archive_ratings", make)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid drop lines into the ratings table so each pair keeps only its
    latest rating; a late line never replaces a newer stored rating. Written
    as the merged table."""
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        return write_table(merge_ratings(p.ratings(), parsed_rating_lines(spark, data_dir)), path)

    return p.stored("ratings_merged", make)


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply catalogue edit lines: new ids are added and known ids take the
    latest usable line's title and genres. Written as the merged catalogue."""
    p = pipeline(spark, data_dir)

    def make(path: str) -> DataFrame:
        merged = upsert_catalogue(p.catalogue(), ingest_movie_lines(spark, data_dir))
        return write_table(merged, path)

    return p.stored("movies_merged", make)


def load_text_files(
    spark: SparkSession, ratings_path: str, catalogue_path: str, movies: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Facts from ``::`` text files: (facts, quarantine), both written under ``output``.

    ``ratings_path`` and ``catalogue_path`` name files or folders of rating lines
    and of catalogue edits, ``movies`` the catalogue that these edit. Facts have a
    row per valid rating line, repeated lines kept, with file, line number, the
    four fields, title and genres; the last two are null for unknown movies. Every
    other rating line is in the quarantine, with file, line number, text and reason.
    """
    numbered = rating_line_columns(read_numbered_lines(spark, ratings_path), keep=LINE_KEYS)
    typed = write_table(
        numbered.withColumn("accepted", F.col("reason").isNull()), f"{output}/lines", partition_by=["accepted"]
    )
    current = upsert_catalogue(catalogue(movies), read_catalogue_text(spark, catalogue_path))
    facts = accepted_lines(typed.where("accepted"), LINE_KEYS).join(
        current.select("movie_id", "title", "genres"), "movie_id", "left"
    )
    columns = [*LINE_KEYS, "user_id", "movie_id", "rating", "ts", "title", "genres"]
    refused = refused_lines(typed.where("not accepted"), LINE_KEYS).withColumnRenamed("value", "text")
    return write_table(facts.select(*columns), f"{output}/facts"), write_table(refused, f"{output}/quarantine")


# -- Reference SQL (DuckDB) -----------------------------------------------------------

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_STARS = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

PARSED_LINES_CTE = (
    """lines AS (
  SELECT file, line_no, value, """
    + _TRIM.format(x="regexp_replace(value, '^\\x{FEFF}', '')")
    + """ AS line FROM rating_lines
),
fields AS (
  SELECT file, line_no, value, line, string_split(line, '::') AS parts FROM lines
),
typed AS (
  SELECT file, line_no, value, line, len(parts) AS n_parts,
         """
    + _TRIM.format(x="parts[1]")
    + """ AS u, """
    + _TRIM.format(x="parts[2]")
    + """ AS m,
         """
    + _TRIM.format(x="parts[3]")
    + """ AS r, """
    + _TRIM.format(x="parts[4]")
    + f""" AS t
  FROM fields
),
checked AS (
  SELECT *,
         line <> '' AND n_parts = 4
         AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) > 0
         AND regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) > 0
         AND regexp_full_match(r, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND TRY_CAST(r AS DOUBLE) IN {_STARS}
         AND regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL AS ok
  FROM typed
),
parsed AS (
  SELECT file, line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
         CAST(r AS DOUBLE) AS rating, CAST(t AS BIGINT) AS ts
  FROM checked WHERE ok
)"""
)

INGEST_RATING_LINES_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed"

INGEST_MOVIE_LINES_SQL = r"""WITH lines AS (
  SELECT file, line_no, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS v FROM movie_lines
),
cut AS (
  SELECT file, line_no, v, strpos(v, '::') AS p1 FROM lines WHERE v <> ''
),
cut2 AS (
  SELECT file, line_no,
         CASE WHEN p1 = 0 THEN v ELSE substr(v, 1, p1 - 1) END AS id_text,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(v, p1 + 2) END AS rest
  FROM cut
)
SELECT file, line_no,
       CASE WHEN regexp_full_match(regexp_replace(id_text, '^\s+|\s+$', '', 'g'), '[0-9]+')
             AND TRY_CAST(regexp_replace(id_text, '^\s+|\s+$', '', 'g') AS BIGINT) > 0
            THEN TRY_CAST(regexp_replace(id_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS movie_id,
       CASE WHEN rest IS NULL THEN ''
            WHEN strpos(rest, '::') = 0 THEN rest
            ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
       CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
            ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
FROM cut2"""

UPSERT_RATINGS_SQL = f"""WITH {PARSED_LINES_CTE},
candidates AS (
  SELECT user_id, movie_id, rating, ts, 0 AS is_line, NULL AS file, NULL AS line_no FROM ratings
  WHERE rating IN {_STARS} AND ts > 0 AND ts < 10000000000
  UNION ALL
  SELECT user_id, movie_id, rating, ts, 1, file, line_no FROM parsed WHERE ts > 0 AND ts < 10000000000
)
SELECT user_id, movie_id, rating, ts, CASE WHEN is_line = 1 THEN 'line' ELSE 'table' END AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC, is_line DESC, file DESC NULLS LAST, line_no DESC NULLS LAST,
                                        rating DESC) AS rn
  FROM candidates
) WHERE rn = 1"""

UPSERT_MOVIES_SQL = f"""WITH parsed_lines AS ({INGEST_MOVIE_LINES_SQL}),
usable AS (SELECT * FROM parsed_lines WHERE movie_id IS NOT NULL AND title <> ''),
latest AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS rn FROM usable
  ) WHERE rn = 1
)
SELECT movie_id, title, genres, true AS updated FROM latest
UNION ALL
SELECT DISTINCT movie_id, title, genres, false FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM latest)"""
