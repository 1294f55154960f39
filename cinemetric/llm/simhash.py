"""Near-duplicates by SimHash fingerprints and anchors of a covering code.

A fingerprint's 64 bits are cut into three blocks. Of two fingerprints that
differ in at most four bits, one block differs in at most one. The anchors of a
block are the words of a perfect Hamming code on its first 15 bits, with the
other bits free: every block has an anchor within one bit (the covering radius).
So each fingerprint goes to all anchors within two bits (covering radius plus
the block's threshold), and two linked fingerprints are sure to meet at one.

Equal fingerprints are merged before the search. Anchors compare distinct
fingerprints only and pass on a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.components import connected_components
from cinemetric.llm.text import LOWER, buffers, extended, slices, stored
from cinemetric.workspace import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = ((0, 21), (21, 21), (42, 22))
RADIUS = 1
#: Fingerprints copied to their anchors, and copies compared, at a time. An anchor is never split.
FINGERPRINTS_AT_ONCE = 5_000
COPIES_AT_ONCE = 150_000


def bit_majorities(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them.

    Every eighth bit is summed in the bytes of one integer, over at most 255
    hashes at a time so that no byte overflows.
    """
    sizes = np.diff(starts)
    pieces = -(-sizes // 255)
    first = np.concatenate([[0], np.cumsum(pieces)])
    at = np.repeat(starts[:-1], pieces) + 255 * (np.arange(first[-1]) - np.repeat(first[:-1], pieces))
    result = np.zeros(len(sizes), np.uint64)
    if not len(at):
        return result
    for low in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(low)) & np.uint64(0x0101010101010101), at)
        total = np.concatenate([np.zeros((1, 8), np.int64), np.cumsum(lanes.view(np.uint8).reshape(-1, 8), 0, np.int64)])
        count = total[first[1:]] - total[first[:-1]]
        for lane in range(8):
            set_bits = (2 * count[:, lane] > sizes).astype(np.uint64)
            result |= set_bits << np.uint64(8 * lane + low)
    return result


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over the XXH64 of its word shingles, repeats included."""
    offsets, data = buffers(texts)
    data = LOWER[data].tobytes()
    hashes, starts = [], [0]
    digest = xxhash.xxh64_intdigest
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        found = data[a:b].split()
        if found:
            line = b" ".join(found)
            ends = np.cumsum([len(w) + 1 for w in found])
            begins = [0, *ends[:-shingle].tolist()] if len(found) > shingle else [0]
            last = (ends[shingle - 1 :] - 1).tolist() if len(found) >= shingle else [len(line)]
            hashes += [digest(line[i:j], 42) for i, j in zip(begins, last, strict=True)]
        starts.append(len(hashes))
    return bit_majorities(np.array(hashes, np.uint64), np.array(starts))


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64 fingerprint bits of ``text`` as a long column in place of the text.

    Texts without words, null ones too, get fingerprint zero.
    """
    docs = docs.drop(name)
    kept = docs.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = text_fingerprints(batch.column("text"), shingle).view(np.int64)
            yield batch.drop_columns(["text"]).append_column(name, pa.array(bits))

    return docs.mapInArrow(run, extended(kept, name, "long"))


def _masks(bits: int) -> list[np.ndarray]:
    """By syndrome, the flips of at most radius + 1 bits that lead from a block to an anchor."""
    check = [i + 1 if i < 15 else 0 for i in range(bits)]
    found: list[list[int]] = [[] for _ in range(16)]
    for n in range(RADIUS + 2):
        for flips in combinations(range(bits), n):
            syndrome = 0
            for i in flips:
                syndrome ^= check[i]
            found[syndrome].append(sum(1 << i for i in flips))
    return [np.array(m, np.int64) for m in found]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, fingerprint) for every anchor that a fingerprint is copied to."""
    keys, copies = [], []
    for number, (low, bits) in enumerate(BLOCKS):
        block = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << bits) - 1)
        syndrome = np.zeros(len(block), np.int64)
        for i in range(15):
            syndrome ^= ((block >> i) & 1) * (i + 1)
        for s, masks in enumerate(_masks(bits)):
            own = syndrome == s
            keys.append(((block[own, None] ^ masks) + (number << 22)).ravel())
            copies.append(np.repeat(prints[own], len(masks)))
    return np.concatenate(keys), np.concatenate(copies)


def linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (fingerprint, smaller one) that join what links at equal keys; rows come sorted by key."""
    last = np.searchsorted(keys, keys, side="right")
    bits = prints.view(np.uint64)  # counting bits of a negative number counts those of its absolute value
    nodes, at = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    rows, step = np.arange(len(keys)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < last[rows]]
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits]
        a, b = at[near], at[near + step]
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(root, a, b)
            while (root[root] != root).any():
                root = root[root]
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): edges over distinct fingerprints with the same components as all links.

    ``prints`` has one long column of distinct fingerprints. Two link when at
    most ``max_bits`` (four at most) of their bits differ.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the anchors cover up to four differing bits")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FINGERPRINTS_AT_ONCE):
                found = batch.column(0).slice(start, FINGERPRINTS_AT_ONCE).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in anchors(found)], names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(upto: int) -> pa.RecordBatch:
            found = linked(keys[:upto], values[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

        waiting = 0
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            waiting += batch.num_rows
            if waiting >= COPIES_AT_ONCE and (whole := int(np.searchsorted(keys, keys[-1]))):
                yield links(whole)
                keys, values, waiting = keys[whole:], values[whole:], 0
        yield links(len(keys))

    return (
        prints.mapInArrow(copy, "anchor long, print long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicate_components(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: the key, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest key that links reach, the row's own
    included. Repeated rows and equal texts share it. Texts without words all
    have fingerprint zero and link like others. Rows with a null key take part;
    a component of such rows only has a null id.
    """
    rows = stored(with_fingerprint(docs.select(key, "text"), shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    links = fingerprint_links(prints.select("fingerprint"), max_bits)
    roots = connected_components(links)
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their component, with all their columns.

    Rows that repeat a key are one document, of which one row stays. Rows
    without a key are all kept.
    """
    named = docs.where(F.col(key).isNotNull())
    found = near_duplicate_components(named, key=key)
    kept = found.where(F.col(key) == F.col("component_id")).select(F.col(key).alias("kept")).distinct()
    rows = named.select(F.struct(*docs.columns).alias("doc"))
    joined = rows.join(kept, F.col(f"doc.{key}") == F.col("kept"))
    order = Window.partitionBy("kept").orderBy("kept")
    single = joined.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("doc.*")
    return single.unionByName(docs.where(F.col(key).isNull()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and near-duplicate component."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = near_duplicate_components(docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
