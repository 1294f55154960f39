"""Exact deduplication: sorted runs of text digests merged in a tree.

Every row starts in one of 2^b runs, chosen by a hash of its id. In each round
the runs exchange entries so that four more bits of an entry's run come from its
digest, and entries that meet are merged: up to sixteen runs into one. After the
last round a digest lives in one run only, and that entry holds the row to keep.

An entry is a digest with a count and the best row so far, so even a text that
makes up a third of all rows is one entry per run. Entries merge only when, next
to the SHA-256, the normalised length and a second hash agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.text import stored
from cinemetric.workspace import table_path

BITS_A_ROUND = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"
IDENTITY = ["digest", "length", "check"]


def text_identity(text: Column | str = "text") -> list[Column]:
    """Digest, length and second hash of a text without its white space; null counts as empty."""
    bare = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE, "")
    return [
        F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.octet_length(bare).cast("long").alias("length"),
        F.xxhash64(bare).alias("check"),
    ]


def merge_runs(rows: DataFrame) -> DataFrame:
    """One row per text: its identity, ``best`` (a struct, the least of its rows) and ``group_size``.

    ``rows`` has the identity columns and the structs ``best``, whose field ``id`` spreads them over runs.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(BITS_A_ROUND, (partitions - 1).bit_length())
    home = F.shiftrightunsigned(F.xxhash64("digest"), 64 - bits)
    entries = rows.select(
        F.shiftrightunsigned(F.xxhash64("best.id", "best.row"), 64 - bits).alias("run"),
        *IDENTITY,
        "best",
        F.lit(1).cast("long").alias("group_size"),
    )
    for low in range(0, bits, BITS_A_ROUND):
        settled = F.lit((1 << min(low + BITS_A_ROUND, bits)) - 1).cast("long")
        run = F.col("run").bitwiseAND(F.bitwise_not(settled)).bitwiseOR(home.bitwiseAND(settled))
        entries = (
            entries.withColumn("run", run)
            .groupBy("run", *IDENTITY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return entries.drop("run")


def exact_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep`` (the key of the row that stays), ``group_size``, ``kept``, ``digest``.

    Texts are equal when they are so without ASCII white space; null and empty
    texts are equal. Of equal texts the longest original stays, then the
    smallest key, null keys last; of rows alike in all this, one.
    """
    found = docs.select(F.col(key).alias("id"), "text").select(
        *text_identity(),
        F.struct(
            (-F.char_length(F.coalesce("text", F.lit("")))).alias("shortness"),
            F.col("id").isNull().alias("missing"),
            "id",
            F.monotonically_increasing_id().alias("row"),
        ).alias("best"),
    )
    rows = stored(found, "digests")
    winners = merge_runs(rows).withColumnRenamed("best", "winner")
    return rows.join(winners, IDENTITY).select(
        F.col("best.id").alias(key),
        F.col("winner.id").alias("keep"),
        "group_size",
        (F.col("best.row") == F.col("winner.row")).alias("kept"),
        "digest",
    )


def without_exact_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("doc"), text_identity()[0])
    kept = exact_copies(docs, key).where("kept").select(F.col(key).alias("id"), F.col("digest").alias("own"))
    joined = rows.join(kept, F.col(f"doc.{key}").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own")))
    # Rows that repeat both key and text match the one kept row alike.
    order = Window.partitionBy("id", "own").orderBy("id", "own")
    return joined.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("doc.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's exact copies: the document that stays, the size of its group and its digest."""
    found = exact_copies(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(
        "doc_id",
        F.col("keep").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
