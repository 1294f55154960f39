"""Benchmark passages in training texts, found by word windows.

A benchmark item is known by its windows of consecutive words. Their hashes are
broadcast as one sorted set; tasks slide over whole texts, look up windows made
of benchmark words only, and compare each hit word by word.

A benchmark is broadcast in blocks of bounded size. One too large for a single
block takes one pass per block, each adding to what the pass before it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.text import ALPHANUMERIC, extended, slices, words
from cinemetric.workspace import table_path

WINDOW = 13
BLOCK_BYTES = 32_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


class Windows(NamedTuple):
    """Benchmark windows of one length: hashes in order, their word numbers, and who has them."""

    hashes: np.ndarray
    numbers: np.ndarray
    owners: np.ndarray  # item positions, grouped by window
    starts: np.ndarray


class Benchmark(NamedTuple):
    items: np.ndarray
    vocabulary: pa.Array
    windows: dict[int, Windows]


def _hashes(numbers: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    value = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(length):
            value = (value + numbers[at + j].astype(np.uint64)) * PRIME
            value ^= value >> np.uint64(29)
    return value


def index_benchmark(items: list[str], texts: pa.Array, window: int = WINDOW) -> Benchmark:
    """The windows of each length: ``window`` words, or all of an item that has fewer."""
    found = words(texts, ALPHANUMERIC)
    names, owner = np.unique(np.array(items, dtype=object).astype(str), return_inverse=True)
    sizes = np.diff(found.starts)
    numbers = found.codes.astype(np.int64) + 1
    lengths = {}
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        own = np.flatnonzero(np.minimum(sizes, window) == length)
        count = sizes[own] - length + 1
        at = np.repeat(found.starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        distinct, group = np.unique(numbers[at[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([group.ravel(), np.repeat(owner[own], count)], 1), axis=0)
        hashes = _hashes(distinct.ravel(), np.arange(len(distinct)) * length, length)
        order = np.argsort(hashes, kind="stable")
        rank = np.argsort(order)
        pairs = pairs[np.argsort(rank[pairs[:, 0]], kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(rank[pairs[:, 0]], minlength=len(order)))])
        lengths[length] = Windows(hashes[order], distinct[order], pairs[:, 1], starts)
    return Benchmark(names, found.vocabulary, lengths)


def hits(benchmark: Benchmark, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts of the texts' words, which words are hit, texts with an item, that item)."""
    found = words(texts, ALPHANUMERIC)
    known = pc.index_in(found.vocabulary, value_set=benchmark.vocabulary.cast(found.vocabulary.type))
    numbers = (pc.fill_null(known, -1).to_numpy().astype(np.int64) + 1)[found.codes]
    # Words from here to the next foreign word or the end of the text.
    place = np.arange(len(numbers))
    text = np.repeat(np.arange(len(found.starts) - 1), np.diff(found.starts))
    stop = np.where(numbers == 0, place, len(numbers))
    room = np.minimum(np.minimum.accumulate(stop[::-1])[::-1], found.starts[1:][text]) - place
    change = np.zeros(len(numbers) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for length, windows in benchmark.windows.items():
        at = np.flatnonzero(room >= length)
        hashes = _hashes(numbers, at, length)
        first = np.searchsorted(windows.hashes, hashes)
        while len(at):  # several windows could share a hash
            alike = first < len(windows.hashes)
            alike[alike] = windows.hashes[first[alike]] == hashes[alike]
            at, hashes, first = at[alike], hashes[alike], first[alike]
            same = (numbers[at[:, None] + np.arange(length)] == windows.numbers[first]).all(1)
            np.add.at(change, at[same], 1)
            np.add.at(change, at[same] + length, -1)
            seen = np.unique(np.stack([text[at[same]], first[same]], 1), axis=0)
            count = windows.starts[seen[:, 1] + 1] - windows.starts[seen[:, 1]]
            own = np.repeat(windows.starts[seen[:, 1]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.append(np.stack([np.repeat(seen[:, 0], count), windows.owners[own]], 1))
            at, hashes, first = at[~same], hashes[~same], first[~same] + 1
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return found.starts, np.cumsum(change[:-1]) > 0, pairs[:, 0], pairs[:, 1]


def _earlier(column: pa.Array | None, starts: np.ndarray, hit: np.ndarray) -> list[list[str]]:
    """Mark the words that an earlier pass found; return the items it found."""
    if column is None:
        return [[] for _ in starts[1:]]
    rows = column.to_pylist()
    for start, row in zip(starts.tolist(), rows, strict=False):
        for span in row["spans"]:
            hit[start + span["start"] : start + span["end"]] = True
    return [row["items"] for row in rows]


def _result(starts: np.ndarray, hit: np.ndarray, items: list[list[str]]) -> pa.Array:
    size = np.diff(starts)
    edge = np.concatenate([[False], hit, [False]])
    text = np.repeat(np.arange(len(size)), size)
    first = np.zeros(len(hit) + 1, bool)
    first[starts] = True  # a span ends with its text
    begin = np.flatnonzero(hit & (~edge[:-2] | first[:-1]))
    end = np.flatnonzero(hit & (~edge[2:] | first[1:])) + 1
    own = text[begin]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - starts[own]), pa.array(end - starts[own])], names=["start", "end"]
    )
    offsets = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(size)))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(size), pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(items, pa.list_(pa.string()))],
        names=["n_words", "spans", "items"],
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str = "contamination",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` plus a struct ``into`` of ``n_words``, hit ``spans`` (word positions) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and
    digits, A-Z lower-cased. Null texts have no words, and items without words
    or without an id are never found. A column called ``into`` is replaced.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    found = docs.drop(into)
    schema = extended(found, into, FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = index_benchmark(part.column(0).to_pylist(), part.column(1), window)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, again: bool = block > 0) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                starts, hit, texts, owners = hits(shared.value, batch.column("text"))
                items = _earlier(batch.column(into) if again else None, starts, hit)
                for text, owner in zip(texts.tolist(), owners.tolist(), strict=True):
                    name = str(shared.value.items[owner])
                    if name not in items[text]:
                        items[text].append(name)
                rest = batch.drop_columns([into]) if again else batch
                yield rest.append_column(into, _result(starts, hit, items))

        found = found.mapInArrow(run, schema)
    return found


def hit_words(found: str = "contamination") -> Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: str = "contamination") -> Column:
    """Whether benchmark windows cover at least a twentieth of the words."""
    n = hit_words(found)
    return (n > 0) & (20 * n >= F.col(f"{found}.n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and of which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_contamination(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).drop("text")
    return found.select(
        "doc_id",
        "contamination.n_words",
        hit_words().alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("contamination.items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
