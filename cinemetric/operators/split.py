"""Repeatable stratified holdout split, cold-start repair and exact-size sampling.

The draw takes, in every rating bin of n rows, the ceil(p * n) rows with the
smallest MD5 of ``"<seed>:<user_id>:<movie_id>"``. It must not sort a bin in
one task: a bin can hold a third of the data. Instead:

1. count rows per (bin, hash prefix) - a small table of at most
   bins * 16^k rows, built with a partial aggregate;
2. a running total over that small table finds, per bin, the prefix where
   the target is crossed and how many of its rows are still needed;
3. only the rows of those boundary prefixes (about n / 16^k per bin) are
   ranked, which yields one cutoff hash per bin;
4. a row is drawn when its hash is at or below its bin's cutoff.

The result is exact and independent of partitioning: only keys decide.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.columns import row_hash

SPLIT_SEED = "1"
QUANTILE_PROBES = (0.0, 0.25, 0.5, 0.75, 1.0)


def draw_size(n: int, share: float | str | Fraction) -> int:
    """ceil(share * n) computed in exact decimal arithmetic (0.1 * 70 is 7, not 8)."""
    frac = Fraction(str(share)) if not isinstance(share, Fraction) else share
    return -((-n * frac.numerator) // frac.denominator)


def quantile_breaks(df: DataFrame, column: str = "rating") -> tuple[list[float], int]:
    """(breaks, rows): the distinct values among the 0, .25, .5, .75 and 1
    quantiles (linear interpolation) and the row count, in one pass.

    ``percentile`` is exact and keeps one counter per distinct value, which is
    ten values for star ratings.
    """
    row = df.agg(F.percentile(F.col(column), list(QUANTILE_PROBES)).alias("q"), F.count("*").alias("n")).first()
    if row is None or row["q"] is None:
        return [], 0
    return sorted(set(float(v) for v in row["q"])), int(row["n"])


def bin_of(value: Column, breaks: list[float]) -> Column:
    """Bin number 1..k of a value for bins closed on the right, the first also
    holding the minimum. A single break gives one bin."""
    if len(breaks) <= 1:
        return F.lit(1)
    expr = F.when(value <= F.lit(breaks[1]), F.lit(1))
    for i in range(2, len(breaks) - 1):
        expr = expr.when(value <= F.lit(breaks[i]), F.lit(i))
    return expr.otherwise(F.lit(len(breaks) - 1))


def _prefix_length(n_rows: int) -> int:
    # Aim for about a thousand rows per boundary prefix, within 1..3 hex digits.
    # Longer prefixes are nearly as many as the rows of a task, so counting them
    # would shuffle a row for each.
    if n_rows <= 0:
        return 1
    return max(1, min(3, math.ceil(math.log(max(n_rows / 1000.0, 1.0), 16))))


def prefix_counts(df: DataFrame, group: str, hash_col: str, n_rows: int) -> tuple[DataFrame, int]:
    """Rows per (group, hash prefix), cached: a table of at most groups * 16^k rows."""
    k = _prefix_length(n_rows)
    counts = df.groupBy(group, F.substring(hash_col, 1, k).alias("_prefix")).agg(F.count("*").alias("_n"))
    return counts.cache(), k


def hash_cutoffs(df: DataFrame, group: str, hash_col: str, wanted: dict[int, int], counts: DataFrame, k: int) -> dict[int, str]:
    """Per group, the hash of the ``wanted[group]``-th smallest row.

    ``counts`` comes from ``prefix_counts``. Groups wanting zero rows are left
    out. Only the small prefix table and the rows of one boundary prefix per
    group are ever sorted.
    """
    wanted = {g: v for g, v in wanted.items() if v > 0}
    if not wanted:
        return {}
    want_map = F.create_map(*[x for g, v in wanted.items() for x in (F.lit(g), F.lit(v))])
    running = Window.partitionBy(group).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)
    boundary = (
        counts.where(F.col(group).isin(list(wanted)))
        .withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_want", want_map[F.col(group)])
        .where((F.col("_cum") >= F.col("_want")) & (F.col("_cum") - F.col("_n") < F.col("_want")))
        .select(group, "_prefix", (F.col("_want") - (F.col("_cum") - F.col("_n"))).alias("_need"))
        .collect()
    )
    if not boundary:
        return {}
    pick = None
    need_map_items = []
    for row in boundary:
        cond = (F.col(group) == F.lit(row[group])) & (F.substring(hash_col, 1, k) == F.lit(row["_prefix"]))
        pick = cond if pick is None else (pick | cond)
        need_map_items += [F.lit(row[group]), F.lit(int(row["_need"]))]
    order = Window.partitionBy(group).orderBy(hash_col)
    cut_rows = (
        df.where(pick)
        .select(group, hash_col)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == F.create_map(*need_map_items)[F.col(group)])
        .collect()
    )
    return {int(r[group]): r[hash_col] for r in cut_rows}


def smallest_by_hash(df: DataFrame, group: str, hash_col: str, share: float | None, n_rows: int, limit: int | None = None) -> dict[int, str]:
    """Cutoff hash per group for drawing ceil(share * n) rows of each group (or
    ``limit`` rows of each group)."""
    counts, k = prefix_counts(df, group, hash_col, n_rows)
    try:
        sizes = {int(r[group]): int(r["n"]) for r in counts.groupBy(group).agg(F.sum("_n").alias("n")).collect()}
        if limit is not None:
            wanted = {g: min(limit, n) for g, n in sizes.items()}
        else:
            wanted = {g: draw_size(n, share) for g, n in sizes.items()}
        return hash_cutoffs(df, group, hash_col, wanted, counts, k)
    finally:
        counts.unpersist()


def drawn_flag(group: Column, hash_col: Column, cutoffs: dict[int, str]) -> Column:
    """True when a row's hash is at or below its group's cutoff."""
    if not cutoffs:
        return F.lit(False)
    expr = None
    for g, cut in cutoffs.items():
        cond = (group == F.lit(g)) & (hash_col <= F.lit(cut))
        expr = cond if expr is None else (expr | cond)
    return F.coalesce(expr, F.lit(False))


def stratified_draw(
    facts: DataFrame,
    share: float = 0.1,
    seed: str = SPLIT_SEED,
    value: str = "rating",
    keys: tuple[str, ...] = ("user_id", "movie_id"),
) -> DataFrame:
    """Add ``bin`` (rating quantile bin) and ``is_drawn`` to every fact.

    In a bin of n facts exactly ceil(share * n) are drawn: those with the
    smallest MD5 of ``"<seed>:<key1>:<key2>"``. ``keys`` must identify a row.
    ``facts`` should be a stored table: it is scanned a few times.
    """
    breaks, n_rows = quantile_breaks(facts, value)
    hashed = facts.withColumn("bin", bin_of(F.col(value), breaks).cast("int")).withColumn(
        "_h", row_hash(seed, *keys)
    )
    cutoffs = smallest_by_hash(hashed, "bin", "_h", share, n_rows)
    return hashed.withColumn("is_drawn", drawn_flag(F.col("bin"), F.col("_h"), cutoffs)).drop("_h")


def unseen_movies(drawn: DataFrame) -> DataFrame:
    """movie_id of the movies without an undrawn row: those with few ratings, all of them drawn."""
    seen = drawn.groupBy("movie_id").agg(F.bool_or(~F.col("is_drawn")).alias("_seen"))
    return seen.where(~F.col("_seen")).select("movie_id")


def cold_start_flags(drawn: DataFrame, unseen: DataFrame | None = None) -> DataFrame:
    """Add ``user_seen`` and ``movie_seen``: whether the row's user and movie
    occur in some undrawn row. ``unseen`` are the stored ``unseen_movies``, if at hand."""
    unseen = (unseen_movies(drawn) if unseen is None else unseen).withColumn("_unseen", F.lit(True))
    per_user = F.bool_or(~F.col("is_drawn")).over(Window.partitionBy("user_id"))
    flagged = drawn.withColumn("user_seen", F.when(F.col("user_id").isNotNull(), per_user))
    return (
        flagged.join(unseen, "movie_id", "left")
        .withColumn("movie_seen", F.when(F.col("movie_id").isNotNull(), F.col("_unseen").isNull()))
        .drop("_unseen")
    )


def warm_split(drawn: DataFrame, unseen: DataFrame | None = None) -> DataFrame:
    """Add ``is_holdout``: drawn rows whose user and movie each occur in an
    undrawn row. Other drawn rows stay in train, so no row is lost and every
    holdout user and movie occurs in train."""
    flagged = cold_start_flags(drawn, unseen)
    return flagged.withColumn(
        "is_holdout",
        F.col("is_drawn") & F.coalesce(F.col("user_seen"), F.lit(False)) & F.coalesce(F.col("movie_seen"), F.lit(False)),
    )


def cold_start_reason() -> Column:
    """'user', 'movie', 'both' or 'kept' for a drawn row with seen flags."""
    return (
        F.when(F.col("user_seen") & F.col("movie_seen"), F.lit("kept"))
        .when(F.col("movie_seen"), F.lit("user"))
        .when(F.col("user_seen"), F.lit("movie"))
        .otherwise(F.lit("both"))
    )


def sample_exact(
    df: DataFrame,
    n: int,
    seed: str | int = 2,
    keys: tuple[str, ...] = ("user_id", "movie_id"),
) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement.

    Rows are ordered by the MD5 of ``"sample:<seed>:<keys>"`` (a namespace the
    split never uses, so no seed replays the split's order) and the first n are
    kept, found with the same prefix-count cutoff as the split: no single task
    ever sorts the whole table.
    """
    hashed = df.withColumn("_h", row_hash(f"sample:{seed}", *keys)).withColumn("_g", F.lit(1))
    total = hashed.count()
    cutoffs = smallest_by_hash(hashed, "_g", "_h", None, total, limit=n)
    return hashed.where(drawn_flag(F.col("_g"), F.col("_h"), cutoffs)).drop("_h", "_g")
