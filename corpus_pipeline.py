"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the same columns; the last one returns packed pieces of tokens.
Stages are stored as Parquet under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.decontaminate import is_contaminated, with_contamination
from cinemetric.llm.exact_dedup import without_exact_copies
from cinemetric.llm.packing import default_tokenizer, packed, token_pieces
from cinemetric.llm.quality import train_quality, with_quality
from cinemetric.llm.simhash import without_near_duplicates
from cinemetric.llm.text import free_name, stored
from cinemetric.workspace import table_path


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored like any other."""
    score = free_name(docs, "quality")
    scored = with_quality(docs, train_quality(spark, docs, sf_dir), score)
    return scored.where(f"{score} >= 0.5").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest, then the one with the smallest id. Null counts as empty."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component. Texts without words are alike."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more; texts without words stay."""
    found = free_name(docs, "contamination")
    scanned = with_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), found)
    return scanned.where(~is_contaminated(found)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack: one row per piece with its ids, sequence and offset.

    Pieces are placed by their lengths alone and take up their ids once at the end.
    Null and empty texts are one piece of one token; repeated rows are packed each.
    """
    pieces = token_pieces(docs, default_tokenizer(), keep_words=False).withColumn("piece", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    return packed(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("quality", accept_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
