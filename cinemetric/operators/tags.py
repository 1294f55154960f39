"""Genre tags: exploding, counting, profiling, co-occurrence and encodings.

A genres string such as ``Comedy|Drama`` carries tags between ``|``
separators, taken exactly as written; empty parts give no tag and a tag
repeated in one string counts once. Ratings share few distinct genres
strings, so counts are first reduced per genres string (a partial hash
aggregate) and only then expanded into tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.columns import genre_tags

# Largest vocabulary placed into one literal array when encoding; larger
# vocabularies are encoded in several slices of this size.
VOCABULARY_SLICE = 10_000


def explode_tags(df: DataFrame, keep: list[str], outer: bool = True) -> DataFrame:
    """One row per (row, tag). With ``outer`` a row without tags keeps one row
    with a null tag."""
    explode = F.explode_outer if outer else F.explode
    return df.select(*keep, explode(genre_tags("genres")).alias("tag"))


def tag_counts(df: DataFrame) -> DataFrame:
    """Rows per tag, a row counting once for each of its tags."""
    per_combo = df.groupBy("genres").agg(F.count("*").alias("_n"))
    return (
        per_combo.select(F.explode(genre_tags("genres")).alias("tag"), "_n")
        .groupBy("tag")
        .agg(F.sum("_n").cast("long").alias("n_ratings"))
    )


def tag_rating_stats(df: DataFrame, value: str = "rating") -> DataFrame:
    """Per tag over the rows carrying it: n, avg, sd (sample), se.

    Per genres string the job keeps n, sum and the sum of squared deviations
    from that string's own mean; tags then pool those with the parallel
    variance formula, which stays accurate for large n.
    """
    per_combo = df.groupBy("genres").agg(
        F.count("*").alias("_n"),
        F.sum(value).alias("_s"),
        (F.var_pop(value) * F.count("*")).alias("_m2"),
    )
    exploded = per_combo.select(F.explode(genre_tags("genres")).alias("tag"), "_n", "_s", "_m2")
    exploded = exploded.withColumn("_mean", F.col("_s") / F.col("_n"))
    pooled = exploded.groupBy("tag").agg(
        F.sum("_n").alias("n"),
        F.sum("_s").alias("_s"),
        F.sum(F.col("_m2") + F.col("_n") * F.col("_mean") * F.col("_mean")).alias("_sq"),
    )
    avg = F.col("_s") / F.col("n")
    m2 = F.greatest(F.col("_sq") - F.col("n") * avg * avg, F.lit(0.0))
    sd = F.when(F.col("n") > 1, F.sqrt(m2 / (F.col("n") - 1)))
    return pooled.select(
        "tag",
        F.col("n").cast("long").alias("n"),
        avg.alias("avg"),
        sd.alias("sd"),
        (sd / F.sqrt(F.col("n"))).alias("se"),
    )


def catalogue_tags(catalogue: DataFrame) -> DataFrame:
    """(movie_id, tags) for every catalogue movie; tags may be empty or null."""
    return catalogue.select("movie_id", genre_tags("genres").alias("tags"))


def vocabulary(catalogue: DataFrame) -> DataFrame:
    """Every distinct tag of any catalogue movie."""
    return catalogue.select(F.explode(genre_tags("genres")).alias("tag")).distinct()


def tag_pairs(catalogue: DataFrame) -> DataFrame:
    """(movie_id, tag_a, tag_b) for each unordered pair of different tags of a
    movie, tag_a < tag_b in binary order. Pairs come from one movie's own tag
    list, which a genres string keeps short."""
    tags = genre_tags("genres")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a: F.transform(
                F.filter(tags, lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return catalogue.select("movie_id", F.explode(pairs).alias("p")).select("movie_id", "p.tag_a", "p.tag_b")


def cooccurrence(catalogue: DataFrame, facts: DataFrame) -> DataFrame:
    """Per tag pair: movies carrying both and fact rows whose movie carries both."""
    pairs = tag_pairs(catalogue)
    per_movie = facts.groupBy("movie_id").agg(F.count("*").alias("_rows"))
    return (
        pairs.join(per_movie, "movie_id", "left")
        .groupBy("tag_a", "tag_b")
        .agg(
            F.count_distinct("movie_id").alias("n_movies"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_ratings"),
        )
    )


def multi_hot(catalogue: DataFrame) -> DataFrame:
    """(movie_id, tag, flag) for every catalogue movie and every vocabulary tag.

    The output is the full movie-by-tag grid by definition. The vocabulary is
    counted first; it is placed into each row as literal arrays of at most
    ``VOCABULARY_SLICE`` tags, so no join and no unbounded broadcast is needed.
    """
    vocab = sorted(r["tag"] for r in vocabulary(catalogue).collect())
    tagged = catalogue_tags(catalogue)
    if not vocab:
        return tagged.select("movie_id", F.lit(None).cast("string").alias("tag"), F.lit(0).alias("flag")).limit(0)
    parts = []
    for start in range(0, len(vocab), VOCABULARY_SLICE):
        words = F.array(*[F.lit(t) for t in vocab[start : start + VOCABULARY_SLICE]])
        parts.append(
            tagged.select(
                "movie_id",
                F.explode(
                    F.transform(
                        words,
                        lambda t: F.struct(
                            t.alias("tag"),
                            F.coalesce(F.array_contains(F.col("tags"), t), F.lit(False)).cast("int").alias("flag"),
                        ),
                    )
                ).alias("x"),
            ).select("movie_id", "x.tag", "x.flag")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
