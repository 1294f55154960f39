"""Readers of the stored tables, each under a declared schema.

A data folder holds one Parquet table per name (``ratings.parquet``,
``movies.parquet``, ...). Readers declare the schema instead of inferring it,
so a file with drifting types fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinemetric.workspace import table_path

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log: user_id, movie_id, rating, ts (epoch seconds)."""
    return read_table(spark, data_dir, "ratings", RATINGS_SCHEMA)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue: movie_id, title, genres (copies of a row may repeat)."""
    return read_table(spark, data_dir, "movies", MOVIES_SCHEMA)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating drop lines: file, line_no, value."""
    return read_table(spark, data_dir, "rating_lines", LINES_SCHEMA)


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue edit lines: file, line_no, value."""
    return read_table(spark, data_dir, "movie_lines", LINES_SCHEMA)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipped bulk exports: name, content (the zip file's bytes)."""
    return read_table(spark, data_dir, "archives", ARCHIVES_SCHEMA)


def catalogue(movies: DataFrame) -> DataFrame:
    """One row per movie_id. Copies of a movie are identical, so a plain
    ``distinct`` (a hash aggregate with partial aggregation) removes them."""
    return movies.select("movie_id", "title", "genres").distinct()
