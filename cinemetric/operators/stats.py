"""Grouped statistics, ties-keeping top-N, distributions and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.columns import col_of


def rating_stats(df: DataFrame, by: list[str] | str, value: str = "rating", band: bool = True) -> DataFrame:
    """Per group: n, avg, sd (sample; null for one row), se = sd / sqrt(n) and,
    with ``band``, low = avg - se and high = avg + se."""
    by = [by] if isinstance(by, str) else list(by)
    out = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(value).alias("avg"),
        F.stddev_samp(value).alias("sd"),
    )
    out = out.withColumn("se", F.col("sd") / F.sqrt(F.col("n")))
    if band:
        out = out.withColumn("low", F.col("avg") - F.col("se")).withColumn("high", F.col("avg") + F.col("se"))
    return out


def top_with_ties(df: DataFrame, n: int, weight: str) -> DataFrame:
    """Rows whose ``weight`` ranks n-th or better (rank = 1 + rows with a greater
    weight), so ties can give more than n rows; null weights are dropped.

    The n-th largest weight comes from a distributed top-n (each partition keeps
    its n best) as a scalar subquery; the rows are then a plain filter, with no
    global sort and no single-partition window.
    """
    kept = df.where(F.col(weight).isNotNull())
    threshold = kept.orderBy(F.col(weight).desc()).limit(n).agg(F.min(weight)).scalar()
    return kept.where(F.col(weight) >= threshold)


def positions(df: DataFrame, order: list[Column | str], name: str = "position", by: list[str] | None = None) -> DataFrame:
    """Number rows 1.. in ``order`` within ``by``. Meant for small, already
    reduced tables such as a top-N result."""
    w = Window.partitionBy(*(by or [])).orderBy(*[col_of(c) for c in order])
    return df.withColumn(name, F.row_number().over(w))


def value_shares(df: DataFrame, value: str = "rating") -> DataFrame:
    """Count of each distinct value and its share of all rows."""
    total = df.agg(F.count("*")).scalar()
    return df.groupBy(value).agg(F.count("*").alias("n")).withColumn("share", F.col("n") / total)


def exact_quantiles(df: DataFrame, value: str, probs: list[float]) -> Column:
    """Linearly interpolated quantiles at ``probs`` as one array column (aggregate)."""
    return F.percentile(F.col(value), probs)


def dense_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number every row 1..k in a total ``order``, across the whole table.

    A single window with no partition would sort everything in one task.
    Instead the rows are range-partitioned on the order and stored (so the
    partition of each row is fixed), each partition's size gives its starting
    offset, and rows are numbered inside their partition.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [col_of(c) for c in order]
    ranged = df.repartitionByRange(parts, *cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    w = Window.partitionBy("_part").orderBy(*cols)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.row_number().over(w) + F.col("_offset")).cast("long"))
        .drop("_part", "_offset")
    )
