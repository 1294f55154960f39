"""Shards of near equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their id, so equal texts lie
side by side. The boundaries between shards are found by counting: each round
sums the exact bytes below 4096 candidate boundaries inside the range where a
splitter must lie, and the next round probes within the candidate that holds it.
A splitter is settled once the bytes it could still move are within tolerance.
Rows are exchanged once, after all splitters are known.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.text import stored
from cinemetric.workspace import table_path

DIGITS_A_ROUND = 3
KEY_DIGITS = 32
#: Bytes that a boundary may be off, as a share of one shard.
TOLERANCE = 0.001
ROWS_A_RUN = 100_000


def _digits(column: Column) -> Column:
    return F.lpad(F.hex(column), 16, "0")


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text (none if null) plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def splitters(places: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The shards - 1 boundaries, as prefixes of ``places.place``, that split ``places.size`` evenly."""
    total = places.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    # Splitter: (prefix of the range it lies in, bytes below that range)
    open_ranges = {n: ("", 0) for n in range(1, shards)}
    settled: dict[int, str] = {}
    while open_ranges and total:
        prefixes = sorted({prefix for prefix, _ in open_ranges.values()})
        known = len(prefixes[0])
        counted = (
            places.where(F.substring("place", 1, known).isin(prefixes))
            .groupBy(F.substring("place", 1, known + DIGITS_A_ROUND).alias("probe"))
            .agg(F.sum("size").alias("size"))
            .orderBy("probe")
            .collect()
        )
        for n, (prefix, below) in list(open_ranges.items()):
            target = total * n / shards
            for probe, size in counted:
                if not probe.startswith(prefix):
                    continue
                if below + size >= target:
                    break
                below += size
            if size <= allowed or len(probe) >= KEY_DIGITS:
                # The nearer edge of the last range; "~" sorts after every digit.
                settled[n] = probe if target - below <= below + size - target else probe + "~"
                del open_ranges[n]
            else:
                open_ranges[n] = (probe, below)
    return [settled.get(n, "~") for n in range(1, shards)]


def with_shard(docs: DataFrame, shards: int = 16, key: str = "doc_id", tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` plus ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 within a shard.

    Shards differ by ``tolerance`` of their size, or by one text if that is
    larger. Equal texts share a shard unless a boundary falls into a group too
    large for the tolerance. Columns of these names are replaced. Within a
    shard, rows lie in runs of about ``ROWS_A_RUN``, each sorted by place.
    """
    placed = docs.drop("shard", "slot", "_place", "_run").withColumn(
        "_place", F.concat(_digits(F.xxhash64(F.coalesce("text", F.lit("")))), _digits(F.xxhash64(F.col(key), F.lit(1))))
    )
    places = stored(placed.select(F.col("_place").alias("place"), text_bytes().alias("size")), "places")
    shard = F.lit(0)
    for boundary in splitters(places, shards, tolerance):
        shard = shard + (F.col("_place") >= boundary).cast("int")
    runs = math.ceil(places.count() / shards / ROWS_A_RUN)
    run = F.pmod(F.conv(F.substring("_place", 17, 8), 16, 10).cast("long"), F.lit(max(runs, 1)))
    sizes = places.select(F.col("place").alias("_place")).groupBy(shard.alias("shard"), run.alias("_run")).count()
    earlier = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_run").orderBy("_place")
    numbered = placed.withColumns({"shard": shard, "_run": run}).withColumn("slot", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, ["shard", "_run"])
        .withColumn("slot", F.col("slot") + F.col("_start"))
        .select(*[c for c in placed.columns if c != "_place"], "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with a checksum of each text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return with_shard(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
