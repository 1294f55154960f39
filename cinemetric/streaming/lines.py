"""Structured Streaming jobs over rating drop lines.

The drops are read with the file stream source, so new files in the drop
folder are picked up as they arrive. Progress lives in checkpoint folders
under the session's shared checkpoint folder: a stopped job restarts where
it left off. Sinks are either Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writers that overwrite one folder per batch
id, so a batch replayed after a failure replaces its own output instead of
doubling it.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cinemetric.functions.columns import is_usable_ts
from cinemetric.functions.lines import rating_line_columns
from cinemetric.operators.merge import latest_lines
from cinemetric.operators.stats import dense_positions
from cinemetric.sources.tables import LINES_SCHEMA
from cinemetric.workspace import table_path

# Late means more than this many seconds behind the newest earlier rating time.
LATE_AFTER_SECONDS = 3 * 86400
# Lines of one file are cut into chunks of this many for the running maximum,
# so one huge file never lands in a single task.
LINE_CHUNK = 100_000
CHUNK_GROUP = 10_000
# New files are taken up in batches of about this size.
BATCH_BYTES = 8 << 30
MERGED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "file", "line_no"]


def _source_location(path: str) -> tuple[str, str | None]:
    """(folder to watch, file name filter) for a table path that may be one file."""
    parsed = urlparse(path)
    local = parsed.scheme in ("", "file")
    local_path = parsed.path if parsed.scheme == "file" else path
    if local and os.path.isfile(local_path):
        return os.path.dirname(path.rstrip("/")) or ".", os.path.basename(path.rstrip("/"))
    return path, None


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream of (file, line_no, value) rows from the Parquet files at ``path``."""
    folder, name = _source_location(path)
    reader = spark.readStream.schema(LINES_SCHEMA).option("maxBytesPerTrigger", BATCH_BYTES)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def drop_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "rating_lines")


def _parse(stream: DataFrame) -> DataFrame:
    return rating_line_columns(stream, keep=["file", "line_no"])


def run_line_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append valid lines to ``sink/ratings`` and refused lines to
    ``sink/quarantine`` until the source has no new files, exactly once."""
    parsed = _parse(read_line_stream(spark, source))
    valid = parsed.where(F.col("reason").isNull()).select("file", "line_no", "user_id", "movie_id", "rating", "ts")
    refused = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
    queries = [
        valid.writeStream.format("parquet")
        .option("path", f"{sink}/ratings")
        .option("checkpointLocation", f"{checkpoint}/ratings")
        .trigger(availableNow=True)
        .start(),
        refused.writeStream.format("parquet")
        .option("path", f"{sink}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(),
    ]
    for q in queries:
        q.awaitTermination()


def run_movie_stats(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Maintain per-movie counts, mean rating and last ts over distinct valid
    lines with a usable ts. Each batch writes the movies that it changed under its
    own id, so a replayed batch replaces its output; ``movie_stats`` reads the
    current rows."""
    parsed = _parse(read_line_stream(spark, source))
    rows = (
        parsed.where(F.col("reason").isNull() & is_usable_ts(F.col("ts")))
        .select("user_id", "movie_id", "rating", "ts")
        .dropDuplicates(["user_id", "movie_id", "rating", "ts"])
    )
    stats = rows.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"), F.max("ts").alias("last_ts")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    (
        stats.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def movie_stats(spark: SparkSession, sink: str) -> DataFrame:
    """movie_id, n, mean_rating, last_ts as of the last batch: a movie's newest row is the one with most ratings."""
    schema = "movie_id bigint, n bigint, mean_rating double, last_ts bigint"
    written = spark.read.schema(schema).parquet(sink)
    newest = written.groupBy("movie_id").agg(F.max(F.struct("n", "mean_rating", "last_ts")).alias("r"))
    return newest.select("movie_id", "r.*")


def late_lines(lines: DataFrame) -> DataFrame:
    """Valid lines whose ts is more than three days behind the greatest ts of
    all earlier valid lines (arrival order: file, then line_no).

    The running maximum is built in three levels: over groups of chunks, over
    the chunks of a group, and over the lines of a chunk. Only the groups, one
    row for up to ``CHUNK_GROUP`` chunks, meet in one task.
    """
    rows = lines.withColumn("_chunk", F.floor(F.col("line_no") / LINE_CHUNK))
    chunks = dense_positions(
        rows.groupBy("file", "_chunk").agg(F.max("ts").alias("_cmax")), ["file", "_chunk"], "_nth"
    ).withColumn("_group", F.floor(F.col("_nth") / CHUNK_GROUP))
    earlier_groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = chunks.groupBy("_group").agg(F.max("_cmax").alias("_gmax"))
    before = groups.select("_group", F.max("_gmax").over(earlier_groups).alias("_before"))
    earlier_chunks = Window.partitionBy("_group").orderBy("_nth").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunks.join(before, "_group").select(
        "file", "_chunk", F.greatest("_before", F.max("_cmax").over(earlier_chunks)).alias("_prefix")
    )
    within = Window.partitionBy("file", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    scored = (
        rows.join(prefix, ["file", "_chunk"])
        .withColumn("_inside", F.max("ts").over(within))
        .withColumn("max_before", F.greatest("_prefix", "_inside"))
    )
    return scored.where(F.col("max_before") - F.col("ts") > LATE_AFTER_SECONDS).select(
        "file",
        "line_no",
        "user_id",
        "movie_id",
        "ts",
        "max_before",
        (F.col("max_before") - F.col("ts")).alias("lag_seconds"),
    )


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_late_lines(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Log valid lines durably, each batch under its id. Which of them are late
    depends on file and line_no only, so it is judged over the whole log and not
    by the files or batches that brought the lines."""
    parsed = _parse(read_line_stream(spark, source))
    valid = parsed.where(F.col("reason").isNull()).select("file", "line_no", "user_id", "movie_id", "ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/lines/batch_id={batch_id}")

    (
        valid.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def logged_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The valid lines that ``run_late_lines`` has logged so far."""
    schema = "file string, line_no bigint, user_id bigint, movie_id bigint, ts bigint"
    return spark.read.schema(schema).parquet(f"{sink}/lines")


def run_upsert(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Merge each batch by key into the lines merged so far.

    A batch writes its result under its own id, from what the batch before it
    left, so a replayed batch gives the same table again. The work grows with
    the pairs that changed, not with the stored ratings.
    """
    parsed = _parse(read_line_stream(spark, source))
    valid = parsed.where(F.col("reason").isNull()).select(*MERGED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = merged_lines(batch.sparkSession, sink, before=batch_id)
        latest_lines(batch.unionByName(earlier)).write.mode("overwrite").parquet(f"{sink}/merged/batch_id={batch_id}")

    (
        valid.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def merged_lines(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The line that counts for each pair after the newest batch, or after the newest one before batch ``before``."""
    batches = read_if_present(spark, f"{sink}/merged")
    if batches is not None and before is not None:
        batches = batches.where(F.col("batch_id") < before)
    newest = None if batches is None else batches.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, ts bigint, file string, line_no bigint")
    return batches.where(F.col("batch_id") == newest).select(*MERGED_COLUMNS)
