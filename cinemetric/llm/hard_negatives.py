"""Mining hard negatives: rows of other labels that an anchor scores nearly as high as its positives.

Scores are integer inner products, and only those that can matter are worked out.
Every row is stored with its angles to a few reference directions. For an anchor
at angle s and rows at angles t to t' from one reference, the triangle inequality
on the sphere bounds the angle between them, and so, with the rows' lengths, their
scores. A block of rows is scored against the anchors whose window it overlaps.

Anchors are taken in batches of bounded size. Two passes over the rows serve each:
the first finds the positives, the second the negatives that they ask for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.text import stored
from cinemetric.workspace import table_path

REFERENCES = 8
#: Reference directions are chosen among so many anchors.
REFERENCE_SAMPLE = 1_000
ANCHORS_A_PASS = 8_192
ANCHOR_BYTES = 32 << 20
BLOCK_ROWS = 2_048
#: Scores held at a time, in a block of rows against a group of anchors.
BLOCK_SCORES = 4_000_000
#: Candidates that a task gathers before it keeps the best of each group.
GATHERED = 400_000
#: Rows as long as this could have scores beyond a long.
TOO_LONG = 2.0**31
ROW = "id long, label long, vector array<long>, length double, angles array<double>"


class Wanted(NamedTuple):
    """What a pass looks for: the best ``n`` scores of each group from ``low`` to ``high``; group g is of anchor ``anchor[g]``."""

    n: int
    same_label: bool
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, short ones filled up with zeros."""
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _angles(vectors: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference (of length 1); rows of length 0 are at a right angle."""
    cosines = vectors @ references.T / np.where(lengths > 0, lengths, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def reference_directions(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """Up to ``n`` of the rows' directions, each the one farthest from those before it."""
    lengths = _lengths(vectors)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen = [units[0]]
    nearest = units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.stack(chosen)


def score_bounds(anchors: Anchors, lengths: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that any row of a block can have with each anchor, rounding allowed for."""
    low, high, own = angles.min(axis=0), angles.max(axis=0), anchors.angles
    nearest = np.maximum(np.maximum(own - high, low - own), 0).max(axis=1)
    around = np.where(high < np.pi - own, own + high, np.where(low > np.pi - own, 2 * np.pi - own - low, np.pi))
    farthest = around.min(axis=1)
    short, long = lengths.min(), lengths.max()
    most, least = np.cos(nearest), np.cos(farthest)
    slack = 1 + 1e-6 * anchors.lengths * long
    highest = anchors.lengths * np.where(most > 0, most * long, most * short) + slack
    return anchors.lengths * np.where(least > 0, least * short, least * long) - slack, highest


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that holds them exactly."""
    largest = _lengths(anchors).max(initial=0) * _lengths(rows).max(initial=0)
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def _best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores of each group, ties to the smaller id, group by group."""
    order = np.lexsort((ids, -scores, groups))
    own = groups[order]
    first = np.searchsorted(own, own, side="left")
    return order[np.arange(len(own)) - first < n]


def _search(anchors: Anchors, wanted: Wanted, blocks: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, score, id) of the best rows of each group among ``blocks``."""
    floor = wanted.low.astype(np.float64)
    kept = [np.zeros(0, np.int64)] * 3
    gathered: list[tuple] = []
    groups = np.argsort(wanted.anchor, kind="stable")
    starts = np.searchsorted(wanted.anchor[groups], np.arange(len(anchors.ids) + 1))

    def settle() -> None:
        nonlocal kept
        together = [np.concatenate(x) for x in zip(kept, *gathered, strict=True)]
        gathered.clear()
        best = _best(*together, wanted.n)
        kept = [x[best] for x in together]
        # A group that is full wants nothing below its last score.
        full = np.flatnonzero(np.bincount(kept[0], minlength=len(floor)) == wanted.n)
        last = np.searchsorted(kept[0], full, side="right") - 1
        floor[full] = np.maximum(floor[full], kept[1][last])

    for ids, labels, vectors, lengths, angles in blocks:
        # An anchor's window runs from the lowest floor to the highest ceiling of its groups.
        low, high = (np.full(len(anchors.ids), x) for x in (np.inf, -np.inf))
        np.minimum.at(low, wanted.anchor, floor)
        np.maximum.at(high, wanted.anchor, wanted.high)
        lowest, highest = score_bounds(anchors, lengths, angles)
        near = np.flatnonzero((highest >= low) & (lowest <= high))
        step = max(1, BLOCK_SCORES // len(ids))
        for own in (near[i : i + step] for i in range(0, len(near), step)):
            scores = exact_scores(anchors.vectors[own], vectors)
            hit = (scores >= low[own, None]) & (scores <= high[own, None])
            hit &= (anchors.labels[own, None] == labels) == wanted.same_label
            hit &= anchors.ids[own, None] != ids
            a, row = np.nonzero(hit)
            score, a = scores[a, row].astype(np.int64), own[a]
            n = starts[a + 1] - starts[a]
            at = np.repeat(np.arange(len(a)), n)
            group = groups[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - starts[a], n)]
            fits = (score[at] >= floor[group]) & (score[at] <= wanted.high[group])
            gathered.append((group[fits], score[at][fits], ids[row[at][fits]]))
            if sum(len(g) for g, *_ in gathered) > GATHERED:
                settle()
        if gathered and len(kept[0]) < len(floor) * wanted.n:
            settle()
    if gathered:
        settle()
    return tuple(kept)


def with_angles(vectors: DataFrame, references: np.ndarray) -> DataFrame:
    """``vectors`` (id, label, vector) with lengths and angles, near rows in the same part of the table."""
    shared = vectors.sparkSession.sparkContext.broadcast(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = shared.value.shape[1]
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            lengths = _lengths(rows)
            angles = _angles(rows, lengths, shared.value)
            offsets = pa.array(np.arange(len(angles) + 1) * angles.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(angles.ravel()))
            kept = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths), lists], names=["id", "label", "vector", "length", "angles"]
            )
            yield kept.filter(pa.array(lengths < TOO_LONG))

    found = vectors.mapInArrow(run, ROW)
    least = F.array_min("angles")
    tasks = max(2, vectors.sparkSession.sparkContext.defaultParallelism)
    return found.repartitionByRange(tasks, F.array_position("angles", least), least, "id").sortWithinPartitions(
        F.array_position("angles", least), least
    )


def _best_rows(rows: DataFrame, anchors: Anchors, wanted: Wanted) -> DataFrame:
    """(group, score, id): the best rows of each group over the whole table."""
    shared = rows.sparkSession.sparkContext.broadcast((tuple(anchors), tuple(wanted)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, what = Anchors(*shared.value[0]), Wanted(*shared.value[1])

        def blocks() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(start, BLOCK_ROWS)
                    ids, labels, lengths = (part.column(c).to_numpy() for c in ("id", "label", "length"))
                    angles = _matrix(part.column("angles"), own.angles.shape[1])
                    yield ids, labels, _matrix(part.column("vector"), own.vectors.shape[1]), lengths, angles

        found = _search(own, what, blocks())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["group", "score", "id"])

    found = rows.mapInArrow(run, "group long, score long, id long")
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= wanted.n)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column | str,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    anchors_a_pass: int = ANCHORS_A_PASS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``id``, ``label`` and ``vector``, whole numbers; ``is_anchor``
    is a condition on ``id``. An anchor's positives are its best ``positives``
    other rows of the same label. For each, the best ``negatives`` rows of other
    labels are returned whose score is ``low`` to ``high`` percent of the
    positive's. Ties go to the smaller id.

    Rows with a null anywhere take no part, nor do those of length 2^31 or more,
    whose scores may not fit. An id that repeats counts once, with its smallest
    label and vector. Short vectors are filled up with zeros.
    """
    whole = vectors.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    single = whole.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long"), "vector")).alias("r")).select("id", "r.*")
    single = stored(single, "vectors")
    condition = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    width = max(1, single.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = single.where(condition).orderBy("id").limit(REFERENCE_SAMPLE).select("vector").toArrow()
    references = reference_directions(_matrix(sample.column(0).combine_chunks(), width)) if len(sample) else np.eye(1, width)
    rows = stored(with_angles(single, references), "angles")
    anchor_rows = rows.where(condition)
    size = max(1, min(anchors_a_pass, ANCHOR_BYTES // (8 * width)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = [vectors.sparkSession.createDataFrame([], schema)]
    last = None
    while True:
        later = anchor_rows if last is None else anchor_rows.where(F.col("id") > last)
        page = later.orderBy("id").limit(size).toArrow().combine_chunks()
        if not len(page):
            break
        ids, labels, lengths = (page.column(c).to_numpy() for c in ("id", "label", "length"))
        vector, angle = (page.column(c).combine_chunks() for c in ("vector", "angles"))
        anchors = Anchors(ids, labels, _matrix(vector, width), lengths, _matrix(angle, len(references)))
        last = int(ids[-1])
        results.append(_mined(rows, anchors, positives, negatives, low, high))
        if len(page) < size:
            break
    return reduce(DataFrame.unionByName, results)


def _mined(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    every = np.arange(len(anchors.ids))
    no_bound = np.full(len(every), np.iinfo(np.int64).max)
    best = _best_rows(rows, anchors, Wanted(positives, True, every, -no_bound, no_bound)).toArrow()
    anchor, score, positive = (best.column(c).to_numpy() for c in ("group", "score", "id"))
    # Whole scores s with low * p <= 100 * s <= high * p.
    windows = ([-(-low * p // 100) for p in score.tolist()], [high * p // 100 for p in score.tolist()])
    wanted = Wanted(negatives, False, anchor, *(np.array(x, np.int64) for x in windows))
    pairs = pa.table({"group": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": positive, "positive_score": score})
    found = _best_rows(rows, anchors, wanted).join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "group")
    return stored(
        found.select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ),
        "hard-negatives",
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Components are scaled by 256 and rounded down. Every seventh label is moved on
    by one, which puts near copies under another label and so among the negatives.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    is_finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(is_finite).select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector"))
    return hard_negatives(vectors, "id % 100 = 0")
