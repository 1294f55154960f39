"""A text classifier over subword embeddings, trained in NumPy.

A word is a bag of character n-grams between ``<`` and ``>`` plus the word
itself, all hashed into buckets. A text is the mean of its words, a word the
mean of its subwords, so an unseen misspelling shares most of its vector with
the word it hides. Between embeddings and softmax all is linear, so a trained
model is one margin per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cinemetric.llm.text import SLICE_BYTES, Words, buffers, slices, sums, words

BUCKETS = 1 << 18
NGRAMS = (3, 4, 5)


#: Entries summed at a time, so that temporary arrays stay small next to the bags.
ENTRIES_AT_ONCE = 1 << 20
#: Words cut into subwords at a time: each letter takes about a hundred bytes meanwhile.
WORDS_AT_ONCE = 20_000
#: Weight of a bucket's share in all texts beside its share under one label.
PRIOR = 0.02


class SubwordModel(NamedTuple):
    """What embeddings and softmax come down to: the log-odds of label 1 for a text of one bucket alone."""

    margins: np.ndarray
    bias: float


class Bags(NamedTuple):
    """Texts as shares of buckets: entry k says that ``row[k]`` has ``share[k]`` of its vector from ``bucket[k]``."""

    row: np.ndarray
    bucket: np.ndarray
    share: np.ndarray
    rows: int

    def only(self, keep: np.ndarray) -> Bags:
        """The rows where ``keep`` is true, numbered anew."""
        own = keep[self.row]
        number = (np.cumsum(keep) - 1).astype(np.int32)
        return Bags(number[self.row[own]], self.bucket[own], self.share[own], int(keep.sum()))


def subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, bucket) of every subword of the given words."""
    offsets, data = buffers(pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", ""))
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(offsets[1:], lengths) - np.arange(len(data))  # bytes to the word's end
    found, value = [], np.zeros(len(data), np.uint64)
    with np.errstate(over="ignore"):
        for n in range(1, max(NGRAMS) + 1):
            shifted = np.concatenate([data[n - 1 :], np.zeros(min(n - 1, len(data)), np.uint8)])
            value = value * np.uint64(0x100000001B3) + shifted + np.uint64(1)
            if n in NGRAMS:
                inside = left >= n
                found.append((owner[inside], value[inside]))
        power = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
        whole = sums(data * power[left], offsets)
        found.append((np.arange(len(lengths)), whole))
        hashed = np.concatenate([h for _, h in found]) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate([w for w, _ in found]), (hashed >> np.uint64(46)).astype(np.int64)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE_BYTES // 2):
        found: Words = words(batch.column("text"))
        owner, bucket = subwords(found.vocabulary)
        order = np.argsort(owner, kind="stable")
        bucket, ends = bucket[order], np.cumsum(np.bincount(owner, minlength=len(found.vocabulary)))
        buckets, shares = [], []
        for a, b in zip(found.starts[:-1], found.starts[1:], strict=True):
            codes, times = np.unique(found.codes[a:b], return_counts=True)
            begin = np.where(codes > 0, ends[codes - 1], 0) if len(codes) else codes
            size = ends[codes] - begin
            at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            own, where = np.unique(bucket[at], return_inverse=True)
            weight = np.bincount(where, np.repeat(times / size, size), len(own)) / max(b - a, 1)
            buckets.append(own.astype(np.int32))
            shares.append(weight.astype(np.float32))
        rest = batch.drop_columns(["text"])
        rest = rest.append_column("buckets", pa.array(buckets, pa.list_(pa.int32())))
        yield rest.append_column("shares", pa.array(shares, pa.list_(pa.float32())))


def collect_bags(texts: DataFrame) -> tuple[Bags, pa.Table]:
    """Bags of the whole texts of a small sample, and its other columns in the same order."""
    rest = texts.drop("text")
    schema = StructType.fromDDL("buckets array<int>, shares array<float>")
    table = texts.mapInArrow(_bags, StructType([*rest.schema.fields, *schema.fields])).toArrow()
    sizes = pc.list_value_length(table.column("buckets")).to_numpy()
    bags = Bags(
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
        pc.list_flatten(table.column("buckets")).to_numpy(),
        pc.list_flatten(table.column("shares")).to_numpy(),
        len(sizes),
    )
    return bags, table.select(rest.columns)


def _totals(index: np.ndarray, size: int, weights: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Sum of ``weights`` by ``index``, a part of the entries at a time."""
    total = np.zeros(size)
    for start in range(0, len(index), ENTRIES_AT_ONCE):
        part = slice(start, start + ENTRIES_AT_ONCE)
        total += np.bincount(index[part], weights(part), size)
    return total


def text_margins(model: SubwordModel, found: Words) -> np.ndarray:
    """Log-odds of label 1 for each text."""
    margin = np.zeros(len(found.vocabulary))
    for start in range(0, len(margin), WORDS_AT_ONCE):
        part = margin[start : start + WORDS_AT_ONCE]
        owner, bucket = subwords(found.vocabulary.slice(start, WORDS_AT_ONCE))
        part[:] = np.bincount(owner, model.margins[bucket], len(part)) / np.bincount(owner, minlength=len(part))
    return sums(margin[found.codes], found.starts) / np.maximum(np.diff(found.starts), 1) + model.bias


def margins_and_sums(model: SubwordModel, found: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``text_margins``, and for each row of ``weights`` (one weight per text) the weighted sum of all texts' bags."""
    margin, total = np.zeros(len(found.vocabulary)), np.zeros((len(weights), BUCKETS))
    size = np.diff(found.starts)
    of_words = [np.bincount(found.codes, np.repeat(w / np.maximum(size, 1), size), len(margin)) for w in weights]
    for start in range(0, len(margin), WORDS_AT_ONCE):
        part = slice(start, start + WORDS_AT_ONCE)
        owner, bucket = subwords(found.vocabulary[part])
        number = np.bincount(owner)
        margin[part] = np.bincount(owner, model.margins[bucket], len(number)) / number
        for row, w in zip(total, of_words, strict=True):
            each = w[part] / number
            used = np.flatnonzero((each > 0)[owner])
            row += np.bincount(bucket[used], each[owner[used]], BUCKETS)
    return sums(margin[found.codes], found.starts) / np.maximum(size, 1) + model.bias, total


def bag_sums(bags: Bags, weights: np.ndarray) -> np.ndarray:
    """For each row of ``weights`` (one weight per row of ``bags``) the weighted sum of the bags."""
    return np.stack([_totals(bags.bucket, BUCKETS, lambda part, w=w: bags.share[part] * w[bags.row[part]]) for w in weights])


def from_sums(sums_by_label: np.ndarray) -> SubwordModel:
    """A model from the sums of the bags of texts labelled 0 and 1: log-ratios of each bucket's share under both labels."""
    share = sums_by_label / np.maximum(sums_by_label.sum(1, keepdims=True), 1e-12)
    share = share + PRIOR * share.mean(0) + 1e-9
    return SubwordModel(np.log(share[1] / share[0]).astype(np.float32), 0.0)


def bag_margins(model: SubwordModel, bags: Bags) -> np.ndarray:
    found = _totals(bags.row, bags.rows, lambda part: bags.share[part] * model.margins[bags.bucket[part]])
    return found + model.bias


def fit(bags: Bags, y: np.ndarray, dimensions: int = 2, steps: int = 40, seed: int = 7) -> SubwordModel:
    """Descend on embeddings and softmax together; ``y`` holds a label 0 or 1 for each row.

    Without rows of both labels every margin is that of the label there is, or low.
    """
    y = y.astype(np.float64)
    if not len(y) or y.min() == y.max():
        return SubwordModel(np.zeros(BUCKETS, np.float32), 4.0 if len(y) and y[0] else -4.0)
    row, column, share, _ = bags
    # Subwords of a few texts say more about those texts than about the label.
    frequent = _totals(column, BUCKETS, lambda part: np.ones(len(column[part]))) >= max(1, min(10, len(y) / 10))
    used = np.flatnonzero(frequent)
    keep = frequent[column]
    row, column, share = row[keep], (np.cumsum(frequent, dtype=np.int32) - 1)[column[keep]], share[keep]
    if not len(used):
        return SubwordModel(np.zeros(BUCKETS, np.float32), float(np.log(y.mean() / (1 - y.mean()))))
    # Half-way between raw shares, ruled by common subwords, and standardised ones, ruled by rare ones.
    scale = (_totals(column, len(used), lambda part: share[part].astype(float) ** 2) / len(y)) ** -0.3
    length = np.sqrt(_totals(row, len(y), lambda part: (share[part] * scale[column[part]]) ** 2).mean())
    scale = (scale / length).astype(np.float32)
    share = share * scale[column]
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.01, (dimensions, len(used))).astype(np.float32)
    softmax = draw.normal(0, 1, (dimensions, 2))
    bias = np.log([1 - y.mean(), y.mean()])
    target = np.stack([1 - y, y], 1)
    weight = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))[:, None] / len(y)
    velocity = [np.zeros_like(v) for v in (embeddings, softmax, bias)]
    for _ in range(steps):
        hidden = np.stack([_totals(row, len(y), lambda part, e=e: share[part] * e[column[part]]) for e in embeddings], 1)
        logits = hidden @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = weight * (p / p.sum(1, keepdims=True) - target)
        back = (error @ softmax.T).T.astype(np.float32)
        slopes = (
            np.stack([_totals(column, len(used), lambda part, b=b: share[part] * b[row[part]]) for b in back])
            + 1e-4 * embeddings,
            hidden.T @ error + 1e-4 * softmax,
            error.sum(0),
        )
        for value, slope, v in zip((embeddings, softmax, bias), slopes, velocity, strict=True):
            v *= 0.9
            v -= 2 * slope
            value += v
    margins = np.zeros(BUCKETS, np.float32)
    margins[used] = (softmax[:, 1] - softmax[:, 0]) @ embeddings * scale
    return SubwordModel(margins, float(bias[1] - bias[0]))
