"""Aligning the tokens that two tokenizers give to the same text.

Both cover the text's bytes. All tokens are sorted by start, and a running
maximum of their ends shows where no token reaches across: there a group ends.
Inside a group, every pair of tokens whose byte ranges overlap is a link. Links
counted over a corpus tell which token of one vocabulary stands for which of the
other, for instance to carry embeddings over.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinemetric.llm.text import buffers, slices, stored, sums
from cinemetric.workspace import table_path

#: How byte-level BPE cuts a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNMENT = "struct<a: array<int>, b: array<int>, a_sizes: array<int>, b_sizes: array<int>>"
#: Links that a task looks up at a time, or those of one text.
LINKS_A_SLICE = 500_000
#: Distinct pairs of ids that a task adds up before it hands them on.
PAIRS_A_TASK = 1_000_000
#: Pairs of ids whose counts are broadcast at a time: 17 bytes each.
PAIRS_A_PASS = 4_000_000


class Tokenizers:
    """The two tokenizers and the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        definition = json.loads(byte_bpe)
        special = {t["content"] for t in definition.get("added_tokens", [])}
        # Printable bytes stand for themselves in a vocabulary file, the others for characters from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in t): i for t, i in definition["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte-bpe", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.b = SentencePieceProcessor(model_proto=piece_bpe)
        b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes, self.b_bytes = (pa.array(x, pa.large_binary()) for x in (a_bytes, b_bytes))
        self.a_lengths, self.b_lengths = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a_bytes, b_bytes))

    def _piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return self.b.id_to_piece(i).replace("▁", " ").encode()

    @functools.cached_property
    def numbers(self) -> pa.Array:
        """Decimal ids with the mark after them: ``a,`` ``a|`` ``b,`` and ``b;``."""
        a, b = range(len(self.a_lengths)), range(len(self.b_lengths))
        marked = [(a, ","), (a, "|"), (b, ","), (b, ";")]
        return pa.array([f"{i}{mark}" for ids, mark in marked for i in ids], pa.large_string())


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_bpe: str, piece_bpe: bytes) -> Tokenizers:
    """Kept by a Python worker from task to task."""
    return Tokenizers(byte_bpe, piece_bpe)


class TokenizerFiles(NamedTuple):
    """Contents of a byte-level BPE file (JSON) and of a sentence-piece model, for the tasks."""

    byte_bpe: str
    piece_bpe: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> TokenizerFiles:
        """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder, by default that of TOKENIZER_DIR."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
            with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
                return cls(a.read(), b.read())


def group_sizes(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B each group holds, from the tokens' lengths in bytes."""
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - np.concatenate([a_lengths, b_lengths])
    is_b = np.arange(len(ends)) >= len(a_lengths)
    order = np.lexsort((is_b, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reach[:-1]
    group = np.concatenate([[0], np.cumsum(breaks)])[: len(order)]
    n = int(group[-1]) + 1 if len(group) else 0
    b_group = is_b[order]
    return np.bincount(group[~b_group], minlength=n), np.bincount(group[b_group], minlength=n)


def overlaps(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an A and a B token whose byte ranges overlap, in order of A."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    first = np.searchsorted(b_ends, a_ends - a_lengths, side="right")
    n = np.searchsorted(b_ends - b_lengths, a_ends, side="left") - first
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _list(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _aligned(tokenizers: Tokenizers, texts: pa.Array) -> pa.Array:
    offsets, data = buffers(texts)
    whole = data.tobytes()
    bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    spaced = [" " + whole[s:e].decode() if e > s else "" for s, e in bounds]
    a_each = [tokenizers.a.encode_to_numpy(t, disallowed_special=()) if t else np.zeros(0, np.uint32) for t in spaced]
    b_each = tokenizers.b.encode([t[1:] for t in spaced], num_threads=1)
    fits = np.ones(len(spaced), bool)
    flat = []
    for each, vocabulary in ((a_each, tokenizers.a_bytes), (b_each, tokenizers.b_bytes)):
        starts = _starts(np.fromiter(map(len, each), np.int64, len(each)))
        ids = np.concatenate([np.zeros(0, np.int32), *(np.asarray(x, np.int32) for x in each)]).astype(np.int32)
        at, joined = buffers(vocabulary.take(pa.array(ids)).view(pa.large_string()))
        covered = joined.tobytes()
        for i, (s, e) in enumerate(bounds):
            own = covered[at[starts[i]] : at[starts[i + 1]]]
            fits[i] &= e > s and len(own) == e - s + 1 and own[:1] == b" " and own[1:] == whole[s:e]
        flat.append((ids, np.diff(starts)))
    (a, a_sizes), (b, b_sizes) = ((ids[np.repeat(fits, n)], np.where(fits, n, 0)) for ids, n in flat)
    a_groups, b_groups = group_sizes(tokenizers.a_lengths[a], tokenizers.b_lengths[b])
    # A text's last tokens end together, so no group spans two texts.
    ends = np.searchsorted(np.cumsum(a_groups), np.cumsum(a_sizes), side="left") + 1
    cuts = np.concatenate([[0], np.where(np.cumsum(a_sizes) > 0, ends, 0)])
    lists = [_list(a, _starts(a_sizes)), _list(b, _starts(b_sizes)), _list(a_groups, cuts), _list(b_groups, cuts)]
    return pa.StructArray.from_arrays(lists, names=["a", "b", "a_sizes", "b_sizes"])


def token_groups(docs: DataFrame, files: TokenizerFiles, into: str = "alignment") -> DataFrame:
    """Every column of ``docs`` but ``text``, plus the struct ``into`` with the aligned tokens.

    ``a`` and ``b`` are the ids of a space and the text by the byte-level and by
    the sentence-piece tokenizer; strings of special tokens are plain text.
    ``a_sizes`` and ``b_sizes`` tell how many of them each group takes. Null and
    empty texts have no tokens, nor have texts that one of the tokenizers
    changes. A column called ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    kept = docs.drop(into)
    others = [f for f in kept.schema if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"`{into}` {ALIGNMENT}"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        for batch in slices(batches):
            found = _aligned(tokenizers, batch.column("text"))
            yield batch.drop_columns(["text"]).append_column(into, found)

    return kept.mapInArrow(run, schema)


class Aligned(NamedTuple):
    """Tokens of several texts in a row; text i has those from ``a_starts[i]`` to ``a_starts[i + 1]``."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    #: First group of each text.
    starts: np.ndarray


def _unpacked(alignment: pa.StructArray) -> Aligned:
    values, starts = [], []
    for name in ("a", "b", "a_sizes", "b_sizes"):
        lists = alignment.field(name)
        offsets = lists.offsets.to_numpy()
        values.append(lists.values.to_numpy()[offsets[0] : offsets[-1]])
        starts.append(offsets.astype(np.int64) - offsets[0])
    return Aligned(*values, *starts[:3])


def _pairs(tokenizers: Tokenizers, found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """(id pair of each link as one number, first link of each text)."""
    a_at, b_at = overlaps(tokenizers.a_lengths[found.a], tokenizers.b_lengths[found.b])
    width = len(tokenizers.b_lengths)
    kind = np.uint32 if len(tokenizers.a_lengths) * width < 2**32 else np.uint64
    return found.a[a_at].astype(kind) * kind(width) + found.b[b_at].astype(kind), np.searchsorted(a_at, found.a_starts, side="left")


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _stored_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, pairs of their links, first link of each row), a bounded number of links at a time."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = np.cumsum(batch.column("n_links").to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + LINKS_A_SLICE, side="right")), start + 1)
            part = batch.slice(start, end - start)
            kind = np.uint32 if sizes[start] == 4 else np.uint64
            pairs = np.frombuffer(b"".join(part.column("links").to_pylist()), kind)
            yield part, pairs, _starts(part.column("n_links").to_numpy())
            start = end
        pa.default_memory_pool().release_unused()


def linked_ids(links: DataFrame) -> DataFrame:
    """(b, pair, n, is_best) for all linked ids: their number of links in the whole corpus, and whether
    no other id of A has more of them with the same ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (keys, counts)], names=["pair", "n"])

        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for _, pairs, _ in _stored_links(batches):
            parts.append(np.unique(pairs, return_counts=True))
            if sum(len(k) for k, _ in parts) > PAIRS_A_TASK:
                parts = [_added_up(parts)]
                if len(parts[0][0]) > PAIRS_A_TASK // 2:
                    yield rows(*parts.pop())
        if parts:
            yield rows(*_added_up(parts))

    counted = links.select("n_links", "size", "links").mapInArrow(run, "pair long, n long")
    counted = counted.groupBy("pair").agg(F.sum("n").alias("n"))
    width = links.select("width").first()
    # A window holds the ids of A linked with one of B, at most the vocabulary.
    with_b = counted.withColumn("b", F.col("pair") % F.lit(width[0] if width else 1))
    return with_b.withColumn("is_best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _digests(tokenizers: Tokenizers, found: Aligned) -> list[str]:
    """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``."""
    a_group, b_group = (np.repeat(np.arange(len(n)), n) for n in (found.a_sizes, found.b_sizes))
    a_last, b_last = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
    b_before = _starts(found.b_sizes)[:-1]
    a_after = np.cumsum(found.a_sizes)
    number = np.zeros(len(found.a) + len(found.b), np.int64)
    n_a, n_b = len(tokenizers.a_lengths), len(tokenizers.b_lengths)
    number[np.arange(len(found.a)) + b_before[a_group]] = found.a + n_a * a_last
    number[np.arange(len(found.b)) + a_after[b_group]] = found.b + 2 * n_a + n_b * b_last
    at, written = buffers(tokenizers.numbers.take(pa.array(number)))
    at = at[found.a_starts + found.b_starts].tolist()
    view = memoryview(np.ascontiguousarray(written))
    return [hashlib.sha256(view[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(at[:-1], at[1:], strict=True)]


def text_links(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """For each row of ``docs``: row, doc_id, n_a, n_b, n_groups, n_links and groups_sha256, and its ``links``.

    ``links`` holds a number of ``size`` bytes for each link: the id of A times
    ``width``, the size of B's vocabulary, plus the id of B.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        for batch in slices(batches):
            found = _unpacked(_aligned(tokenizers, batch.column("text")))
            pairs, starts = _pairs(tokenizers, found)
            numbers = [np.diff(x) for x in (found.a_starts, found.b_starts, found.starts, starts)]
            data = pa.py_buffer(np.ascontiguousarray(pairs))
            links = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(starts * pairs.itemsize), data])
            same = [pa.repeat(pa.scalar(x, pa.int32()), batch.num_rows) for x in (pairs.itemsize, len(tokenizers.b_lengths))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in numbers),
                 pa.array(_digests(tokenizers, found), pa.string()), *same, links.cast(pa.binary())],
                names=["row", "doc_id", *counts, "groups_sha256", "size", "width", "links"],
            )

    kinds = [*(f"{c} long" for c in ("row", "doc_id", *counts)), "groups_sha256 string", "size int", "width int", "links binary"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(run, ", ".join(kinds))


def alignment_summary(docs: DataFrame, files: TokenizerFiles, pairs_a_pass: int = PAIRS_A_PASS) -> DataFrame:
    """Counts and a digest of the token groups of each text, and how its links rank in the corpus.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``), repeated ones
    too; texts without tokens have zeros and an empty digest. Counts of id pairs
    are broadcast in parts of about ``pairs_a_pass``, and each part's sums are
    stored before the next one starts.
    """
    texts = stored(text_links(docs, files), "text-links")
    known = stored(linked_ids(texts), "linked-ids")
    passes = max(1, -(-known.count() // pairs_a_pass))
    results = []
    for part in range(passes):
        own = known.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == part).select("pair", "n", "is_best").toArrow()
        table = docs.sparkSession.sparkContext.broadcast(tuple(own.column(i).to_numpy() for i in range(3)))

        def run(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            keys, n, best = table.value
            order = np.argsort(keys)
            # A last entry that no pair has takes those of other passes.
            keys = np.append(keys[order], np.iinfo(np.int64).max)
            n, best = np.append(n[order], 0), np.append(best[order], False)
            for batch, pairs, starts in _stored_links(batches):
                pairs = pairs.astype(np.int64)
                at = np.searchsorted(keys, pairs)
                at[keys[at] != pairs] = len(keys) - 1
                ranks = [pa.array(sums(x[at].astype(np.int64), starts)) for x in (best, n)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *ranks], names=["row", "n_best", "count_sum"])

        links = texts.select("row", "n_links", "size", "links")
        results.append(stored(links.mapInArrow(run, "row long, n_best long, count_sum long"), "link-ranks"))
    ranks = functools.reduce(DataFrame.unionByName, results).groupBy("row")
    ranks = ranks.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return texts.drop("size", "width", "links").join(ranks, "row").select(*columns)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer align in each document."""
    return alignment_summary(spark.read.parquet(table_path(data_dir, "documents")), TokenizerFiles.read())
