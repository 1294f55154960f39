"""Texts of an Arrow batch cut into words with vectorised kernels.

A batch is worked on in slices of a few megabytes, so the arrays that a task
holds are bounded by the slice, or by the longest single text.
"""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinemetric.workspace import output_path, write_table

SLICE_BYTES = 3_000_000

#: Bytes with A-Z lower-cased and all others as they are: words end at white space only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: As LOWER, but every ASCII byte that is no letter or digit becomes a space.
ALPHANUMERIC = np.array(
    [b if chr(b).isalnum() or b >= 128 else 32 for b in LOWER.tolist()], dtype=np.uint8
)


class Words(NamedTuple):
    """Words of several texts: ``vocabulary[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets from 0, UTF-8 bytes) of a string array; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def words(texts: pa.Array, table: np.ndarray = LOWER) -> Words:
    """Cut texts at white space after mapping each byte through ``table``."""
    offsets, data = buffers(texts)
    mapped = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(table[data]))
    lists = pc.ascii_split_whitespace(mapped)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    coded = flat.filter(full).dictionary_encode()
    starts = before[lists.offsets.to_numpy()] if len(texts) else np.zeros(1, np.int64)
    return Words(coded.indices.to_numpy(), coded.dictionary, starts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for each i, empty runs included."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


def counts(mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of ``mask[starts[i]:starts[i + 1]]`` are true for each i; four bytes of memory a value."""
    total = np.zeros(len(mask) + 1, np.int32)
    np.cumsum(mask, dtype=np.int32, out=total[1:])
    return np.diff(total[starts]).astype(np.int64)


def free_memory() -> None:
    """Hand back what this Python worker no longer uses: it outlives its task, beside the JVM."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row."""
    for batch in batches:
        offsets, _ = buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()
    free_memory()


def extended(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column, its type given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each action in this block once the action has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores tables as ``stored`` does, in a new folder that is removed after this block."""
    folder = output_path(spark, "llm", f"temporary-{uuid.uuid4().hex}")

    def keep(df: DataFrame, name: str) -> DataFrame:
        with freed_shuffles(spark):
            return write_table(df, f"{folder}/{name}-{uuid.uuid4().hex}")

    try:
        yield keep
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a folder of its own under the shared checkpoint folder and read it back.

    What was shuffled on the way is no longer needed then, and leaves the executors' disks.
    """
    path = output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    with freed_shuffles(df.sparkSession):
        return write_table(df, path, partition_by)
