"""Toxicity scores from subword embeddings averaged into a linear softmax.

See ``subwords`` for the model. It is trained on a bounded number of labelled
documents and applied to all: scoring broadcasts one short vector only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.subwords import SubwordModel, collect_bags, fit, text_margins
from cinemetric.llm.text import extended, slices, words
from cinemetric.workspace import table_path

#: Most labelled documents that the model is trained on, chosen by a hash of their id.
TRAINING_ROWS = 4_000


def with_toxicity(docs: DataFrame, model: SubwordModel, score: str = "score") -> DataFrame:
    """``docs`` (with a string column ``text``) plus a column ``score`` from 0 to 1.

    Every whole text is scored. Null and empty texts get the model's score of
    a text without words, the share of toxic texts it was balanced to. A column
    already called like the score is replaced.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            margin = text_margins(shared.value, words(batch.column("text")))
            yield batch.append_column(score, pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30)))))

    return docs.mapInArrow(run, extended(docs, score, "double"))


def toxicity_scores(spark: SparkSession, data_dir: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Every document's toxicity, learnt from ``labels.toxic`` of at most ``rows`` documents.

    Documents whose id has a CRC-32 divisible by five are held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .where(~held_out & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    # Toxic texts are few and tell the most: up to a fifth of the sample.
    order = (F.xxhash64("doc_id"), "doc_id")
    toxic = labels.where("label = 1").orderBy(*order).limit(rows // 5)
    chosen = toxic.unionByName(labels.where("label = 0").orderBy(*order).limit(rows - rows // 5))
    bags, sample = collect_bags(docs.join(F.broadcast(chosen), "doc_id").select("text", "label"))
    model = fit(bags, sample.column("label").to_numpy())
    scored = with_toxicity(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
