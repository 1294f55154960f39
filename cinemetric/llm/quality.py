"""Document quality by co-training two views.

One classifier sees the text's subwords, the other what is known about the page:
source, language and layout figures. Both start from a bounded number of labelled
documents. Each round, each view labels, among all other documents, those it is sure
of for the other view, which then learns anew from sums that Spark adds up over them.
At the end both are calibrated together on labelled documents kept aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.subwords import (
    BUCKETS,
    SubwordModel,
    bag_margins,
    bag_sums,
    collect_bags,
    fit,
    from_sums,
    margins_and_sums,
    text_margins,
)
from cinemetric.llm.text import Words, buffers, counts, extended, slices, stored, sums, words
from cinemetric.workspace import table_path

#: Most labelled documents learnt from, chosen by a hash of their id.
LABELLED_ROWS = 2_000
#: How often the views label all other documents for each other.
ROUNDS = 2
#: Log-odds from which a view is sure of a document.
CONFIDENT = 2.0
NAME_SLOTS = 48
#: Sums travel in vectors of this length.
PART = 8_192


class LinearModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -4, 4)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights + self.bias


class Quality(NamedTuple):
    text: SubwordModel
    page: LinearModel
    calibration: np.ndarray  # slope of each view's margin, then an offset


def _share(data: np.ndarray, offsets: np.ndarray, low: str, high: str) -> np.ndarray:
    return counts((data >= ord(low)) & (data <= ord(high)), offsets) / np.maximum(np.diff(offsets), 1)


def page_features(batch: pa.RecordBatch, found: Words) -> np.ndarray:
    """Source and language in hashed slots, then length and layout figures of each text."""
    offsets, data = buffers(batch.column("text"))
    size, count = np.diff(offsets), np.diff(found.starts)
    lines = counts(data == 10, offsets) + 1
    text = np.repeat(np.arange(len(size)), count)
    distinct = np.bincount(np.unique(text * max(len(found.vocabulary), 1) + found.codes) // max(len(found.vocabulary), 1), minlength=len(size))
    upper, lower = _share(data, offsets, "A", "Z"), _share(data, offsets, "a", "z")
    figures = [
        np.log1p(size), np.log1p(count), np.log(lines), np.log1p(size / lines), upper, lower,
        _share(data, offsets, "0", "9"), _share(data, offsets, "!", "+"), _share(data, offsets, "|", "|"),
        size / np.maximum(count, 1), distinct / np.maximum(count, 1),
    ]
    names = np.zeros((len(size), NAME_SLOTS))
    for column, kind in (("source", 1), ("lang", 2)):
        place, letters = buffers(batch.column(column))
        weight = np.arange(len(letters)) - np.repeat(place[:-1], np.diff(place)) + 1
        names[np.arange(len(size)), (sums(letters.astype(np.int64) * weight * weight, place) * 31 + kind) % NAME_SLOTS] += 1
    return np.column_stack([names, *figures])


def fit_page(features: np.ndarray, y: np.ndarray, steps: int = 300) -> LinearModel:
    """Logistic regression on standardised features, both labels weighted alike."""
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x, w, bias = np.clip((features - mean) / scale, -4, 4), np.zeros(features.shape[1]), 0.0
    if y.min() == y.max():
        return LinearModel(mean, scale, w, 4.0 if y[0] else -4.0)
    weight = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y)
        w -= 0.5 * (x.T @ error + 1e-3 * w)
        bias -= 0.5 * error.sum()
    return LinearModel(mean, scale, w, float(bias))


def _calibrate(margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes and offset that turn the views' margins, one row each, into log-odds (Platt scaling by Newton's method).

    A view that would count against its own verdict, given the other, is left out.
    """
    scale = margins.std(1) + 1e-6
    x = np.column_stack([*(margins / scale[:, None]), np.ones(len(y))])
    # Targets a little off 0 and 1 keep the slopes finite where the views make no mistake.
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    found, used = np.zeros(x.shape[1]), np.ones(x.shape[1], bool)
    while True:
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(found))
            slope = x.T @ (p - target) + 1e-3 * found
            found[used] -= np.clip(np.linalg.solve(curve[np.ix_(used, used)], slope[used]), -2, 2)
        against = found[:-1] < 0
        if not against.any():
            return found / np.append(scale, 1)
        used[:-1] &= ~against
        found[:] = 0


def _moments(x: np.ndarray) -> np.ndarray:
    """Count, sum and sum of squares (every two features) of the rows of ``x``."""
    return np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])


def _page_from_moments(start: LinearModel, by_label: np.ndarray) -> LinearModel:
    """Linear discriminant from the mean moments of pages labelled 0 and 1, scaled as in ``start``."""
    width = len(start.mean)
    means, squares = by_label[:, 1 : width + 1], by_label[:, width + 1 :].reshape(2, width, width)
    spread = (squares - means[:, :, None] * means[:, None, :]).mean(0) + 1e-2 * np.eye(width)
    weights = np.linalg.solve(spread, means[1] - means[0])
    return start._replace(weights=weights, bias=float(-weights @ means.mean(0)))


def handed_over(others: DataFrame, text: SubwordModel, page: LinearModel, sure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each view learns from the other over all rows: sums of bags, and moments of pages, by label.

    ``sure`` holds slope and offset of each view's log-odds. Spark adds the sums
    up; their size does not depend on the number of rows.
    """
    shared = others.sparkSession.sparkContext.broadcast((text, page, sure))
    width = len(page.mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, page, (by_text, by_page) = shared.value
        bags, moments = np.zeros((2, BUCKETS)), np.zeros((2, 1 + width + width * width))
        for batch in slices(batches):
            found = words(batch.column("text"))
            features = page_features(batch, found)
            odds = np.polyval(by_page, page.margins(features))
            margins, learnt = margins_and_sums(text, found, np.stack([odds < -CONFIDENT, odds > CONFIDENT]).astype(float))
            bags += learnt
            odds, x = np.polyval(by_text, margins), page.scaled(features)
            moments += np.stack([_moments(x[odds < -CONFIDENT]), _moments(x[odds > CONFIDENT])])
        flat = np.concatenate([bags.ravel(), moments.ravel()])
        flat = np.append(flat, np.zeros(-len(flat) % PART)).reshape(-1, PART)
        for i, part in enumerate(flat):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part], pa.list_(pa.float64()))], names=["part", "sums"])

    parts = others.select("text", "source", "lang").mapInArrow(run, "part long, sums array<double>")
    total = parts.groupBy("part").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    size = 2 * BUCKETS + 2 * (1 + width + width * width)
    flat = np.zeros(size + -size % PART)
    for part, values in total.collect():
        flat[part * PART : (part + 1) * PART] = values
    return flat[: 2 * BUCKETS].reshape(2, -1), flat[2 * BUCKETS : size].reshape(2, -1)


def _joined(labelled: np.ndarray, others: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mean of a label's labelled rows and of those handed over, both counted alike; labelled ones alone where there are no others."""
    mean = others / np.maximum(size, 1)[:, None]
    return np.where(size[:, None] > 0, (labelled + mean) / 2, labelled)


def co_train(labelled: DataFrame, others: DataFrame, rounds: int = ROUNDS) -> Quality:
    """Learn from ``labelled`` (text, source, lang, label 0/1), which the caller keeps small, and ``others`` (no label), all of them.

    A fifth of the labelled rows is kept aside for calibration. Without
    labelled rows, an empty table included, every document is accepted; with one
    label only, every document gets that one.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            page = page_features(batch, words(batch.column("text")))
            yield batch.select(["text", "label"]).append_column("page", pa.array(list(page), pa.list_(pa.float64())))

    both = labelled.select("text", "source", "lang", F.col("label").cast("double").alias("label")).where("label is not null")
    bags, rest = collect_bags(both.mapInArrow(features, "text string, label double, page array<double>"))
    y = rest.column("label").to_numpy()
    if not len(y) or y.min() == y.max():
        width, bias = NAME_SLOTS + 11, 4.0 if not len(y) or y[0] else -4.0
        page = LinearModel(np.zeros(width), np.ones(width), np.zeros(width), bias)
        return Quality(SubwordModel(np.zeros(BUCKETS, np.float32), bias), page, np.array([0.5, 0.5, 0.0]))
    pages = np.stack(rest.column("page").to_pylist())
    aside = np.zeros(len(y), bool)
    for label in (0, 1):
        aside[np.flatnonzero(y == label)[4::5]] = True
    learn, check = ~aside, aside if len(set(y[aside])) == 2 else ~aside
    text_model, page_model = fit(bags.only(learn), y[learn], steps=25), fit_page(pages[learn], y[learn])
    weights = np.stack([learn & (y == 0), learn & (y == 1)]) / [[(learn & (y == 0)).sum()], [(learn & (y == 1)).sum()]]
    own_bags = bag_sums(bags, weights)
    own_pages = np.stack([_moments(page_model.scaled(pages[w > 0])) * w.max() for w in weights])
    margins = np.stack([bag_margins(text_model, bags), page_model.margins(pages)])
    for _ in range(rounds):
        sure = np.stack([_calibrate(m[None, check], y[check]) for m in margins])
        their_bags, their_pages = handed_over(others, text_model, page_model, sure)
        text_model = from_sums(_joined(own_bags, their_bags, their_bags.sum(1)))
        page_model = _page_from_moments(page_model, _joined(own_pages, their_pages, their_pages[:, 0]))
        margins = np.stack([bag_margins(text_model, bags), page_model.margins(pages)])
    return Quality(text_model, page_model, _calibrate(margins[:, check], y[check]))


def with_quality(docs: DataFrame, model: Quality, score: str = "quality") -> DataFrame:
    """``docs`` (with text, source and lang) plus ``score``, the probability that a document is good.

    Null texts, sources and languages count as empty. A column already called
    like the score is replaced.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches):
            found = words(batch.column("text"))
            views = np.stack([text_margins(m.text, found), m.page.margins(page_features(batch, found))])
            odds = m.calibration[:-1] @ views + m.calibration[-1]
            yield batch.append_column(score, pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))

    return docs.mapInArrow(run, extended(docs, score, "double"))


def train_quality(spark: SparkSession, docs: DataFrame, data_dir: str, rounds: int = ROUNDS) -> Quality:
    """Co-train on ``LABELLED_ROWS`` documents with a label and on all others of ``docs``."""
    labels = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .where("quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    chosen = F.broadcast(stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS), "quality-sample"))
    texts = docs.select("doc_id", "text", "source", "lang")
    return co_train(texts.join(chosen, "doc_id"), texts.join(chosen, "doc_id", "left_anti"), rounds)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether it is accepted."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source", "lang")
    scored = with_quality(docs, train_quality(spark, docs, data_dir))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("accepted"))
