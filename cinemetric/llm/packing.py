"""Packing token sequences by cutting-stock column generation.

Every text is tokenised once and cut into full sequences and one remainder. The
remainders' lengths are rounded up to steps, which gives a short histogram. A
linear program over patterns (how many remainders of each length share one
sequence) covers the histogram with the fewest sequences; a knapsack prices new
patterns until none helps. Rounded-down pattern counts and a first-fit of what
they leave become slots, and ranked remainders take the slots of their length.

The program sees the histogram only, so the driver's work does not grow with the
number of texts.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetric.llm.text import SLICE_BYTES, free_memory, slices, stored, words
from cinemetric.workspace import table_path

SEQUENCE = 2048
STEP = 8
END = 1
ROWS_A_RUN = 100_000
REMEMBERED_WORDS = 400_000
# For each of those, words remembered as they are written, which take a fraction of the memory.
SPELLINGS = 4
# Texts cut into words at a time: the more, the fewer words are met again in the next slice.
WORD_SLICE_BYTES = 4 * SLICE_BYTES
MARKS = (".", ",")
AS_THEY_ARE = np.arange(256, dtype=np.uint8)


class WordTokenizer:
    """Token ids word by word, each word tokenised once while it is remembered.

    Right for tokenizers that lower-case, and drop white space rather than
    encode it. Words of Latin letters skip the slow Unicode normaliser: their
    lower-case form is final. All others take the tokenizer as it is. A full stop
    or comma after a word is tokenised apart where the tokenizer does so too.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        self.whole = Tokenizer.from_str(definition)
        plain = json.loads(definition) | {"normalizer": None}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        special = [re.escape(t["content"]) for t in plain.get("added_tokens", [])]
        self.is_latin = re.compile("(?!.*(?i:" + "|".join(special or ["(?!)"]) + "))[\x00-į]*", re.S).fullmatch
        self.known: dict[str, bytes] = {}
        self.met, self.met_ids, self.met_sizes = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)
        whole, word = (self.whole.encode(t, add_special_tokens=False).ids for t in ("tree.", "tree"))
        self.marks = MARKS if whole[: len(word)] == word and len(whole) == len(word) + 1 else ()

    def looked_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where those of each word start among them, number of ids of each); only words not met before are tokenised."""
        at = pc.index_in(vocabulary, value_set=self.met)
        new = vocabulary.filter(at.is_null())
        place = at.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.met) + np.arange(len(new))
        ids, sizes = self.ids(new.to_pylist())
        ids, sizes = np.concatenate([self.met_ids, ids]), np.concatenate([self.met_sizes, sizes])
        ends = np.cumsum(sizes)
        more = min(SPELLINGS * self.remembered - len(self.met), len(new))
        if more > 0:
            self.met = pa.concat_arrays([self.met, new[:more].cast(self.met.type)])
            self.met_sizes = sizes[: len(self.met)].copy()
            self.met_ids = ids[: ends[len(self.met) - 1]].copy()
        return ids, (ends - sizes)[place], sizes[place]

    def ids(self, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each)."""
        latin = [self.is_latin(w) is not None for w in vocabulary]
        keys = [w.lower() if plain else w for w, plain in zip(vocabulary, latin, strict=True)]
        tails = [w[-1] if plain and w.endswith(self.marks) and w[:-1].isalpha() else "" for w, plain in zip(keys, latin, strict=True)]
        keys = [w[:-1] if tail else w for w, tail in zip(keys, tails, strict=True)]
        known = self.known
        new = {w: plain for w, plain in zip([*self.marks, *keys], [True] * len(self.marks) + latin, strict=True) if w not in known}
        fresh = {}
        for tokenizer, some in (
            (self.plain, [w for w, plain in new.items() if plain]),
            (self.whole, [w for w, plain in new.items() if not plain]),
        ):
            for start in range(0, len(some), 10_000):
                part = some[start : start + 10_000]
                found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                fresh.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found, strict=True))
        tail_ids = {"": b""} | {m: known[m] if m in known else fresh[m] for m in self.marks}
        encoded = [(known[w] if w in known else fresh[w]) + tail_ids[t] for w, t in zip(keys, tails, strict=True)]
        if len(known) < self.remembered:
            known.update(fresh)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        return np.frombuffer(b"".join(encoded), "<u4"), sizes


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """Kept by a Python worker from task to task, with the words it knows."""
    return WordTokenizer(definition)


def token_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", length: int = SEQUENCE, keep_words: bool = True
) -> DataFrame:
    """Pieces of at most ``length`` tokens: key, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``tokenizer`` is the path of a tokenizer file that the driver can read.
    ``ids`` holds little-endian 32-bit integers. Each text ends with the id
    ``END``, so null and empty texts are one piece of one token. With
    ``keep_words``, Python workers keep the words they know for later tasks;
    without, they know fewer at a time and free them, which leaves more memory to
    other steps of a job.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(F.col(key), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = _tokenizer(definition.value) if keep_words else WordTokenizer(definition.value, REMEMBERED_WORDS // 8)
        for batch in slices(batches, WORD_SLICE_BYTES if keep_words else SLICE_BYTES // 2):
            found = words(batch.column("text"), AS_THEY_ARE)
            ids, first, sizes = tokens.looked_up(found.vocabulary)
            count = sizes[found.codes]
            before = np.concatenate([[0], np.cumsum(count)])
            at = np.repeat(first[found.codes] - before[:-1], count) + np.arange(before[-1])
            flat = ids[at]
            ends = before[found.starts]
            out: list[tuple] = []
            for row, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                own = np.append(flat[a:b], np.uint32(END))
                out += [(row, s, min(length, len(own) - s), len(own), own[s : s + length].tobytes()) for s in range(0, len(own), length)]
            rows, *columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                names=[key, "start", "length", "doc_tokens", "ids"],
            )
        if not keep_words:
            del tokens
            free_memory()

    kind = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(run, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")


def _best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable pattern of the given sizes within ``room``."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fits = np.searchsorted(sizes, w, side="right")
        best[w] = best[w - 1]
        if fits:
            total = values[:fits] + best[w - sizes[:fits]]
            i = int(total.argmax())
            if total[i] > best[w]:
                best[w], choice[w] = total[i], i
    pattern, w = np.zeros(len(sizes)), room
    while w > 0:
        if choice[w] < 0:
            w -= 1
        else:
            pattern[choice[w]] += 1
            w -= sizes[choice[w]]
    return best[room], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, so that every size occurs at least ``demand`` times.

    Simplex over columns made on demand: the knapsack finds the column with the
    best reduced cost. What is left after rounding down is packed first-fit,
    largest sizes first.
    """
    n = len(sizes)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ demand
    for _ in range(40 * n):
        value, column = _best_pattern(sizes, inverse.sum(0), room)
        # The program's optimum lies between total / value and total.
        if amounts.sum() * (1 - 1 / value) <= max(0.5, 1e-4 * amounts.sum()):
            break
        change = inverse @ column
        rising = change > 1e-9
        ratio = np.where(rising, amounts / np.where(rising, change, 1), np.inf)
        out = int(ratio.argmin())
        amounts -= ratio[out] * change
        amounts[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[:, out] = column
    used = np.floor(np.maximum(amounts, 0) + 1e-6).astype(int)
    patterns = [(basis[:, i].astype(int), int(k)) for i, k in enumerate(used) if k]
    left = np.maximum(demand - (basis @ used).astype(int), 0)
    bins: list[tuple[np.ndarray, int]] = []
    for i in range(n - 1, -1, -1):
        for _ in range(int(left[i])):
            for b, (content, free) in enumerate(bins):
                if free >= sizes[i]:
                    content[i] += 1
                    bins[b] = (content, free - sizes[i])
                    break
            else:
                content = np.zeros(n, int)
                content[i] = 1
                bins.append((content, room - int(sizes[i])))
    return patterns + [(content, 1) for content, _ in bins]


def slots(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, first sequence, place): rank r of a size goes to sequence first + r - first rank."""
    taken, sequence, found = np.zeros(len(sizes), int), 0, []
    for pattern, times in cutting_patterns(sizes, demand, room):
        place = 0
        for i in np.flatnonzero(pattern)[::-1]:
            for _ in range(pattern[i]):
                end = min(taken[i] + times, demand[i])
                if end > taken[i]:
                    found.append((int(sizes[i]), int(taken[i]), int(end), sequence, place))
                taken[i], place = end, place + 1
        sequence += times
    return found


def packed(pieces: DataFrame, key: str = "doc_id", length: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, the tokens before the piece in its sequence.

    ``pieces`` comes from storage (it is read several times) and has key,
    ``start`` and ``length``; other columns go along. No sequence exceeds
    ``length``. Sequence numbers may have gaps.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = F.ceil(F.col("length") / step).cast("int")
    counts = pieces.groupBy(size.alias("_size")).count().orderBy("_size").toPandas()
    if counts.empty:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    table = slots(counts["_size"].to_numpy(), counts["count"].to_numpy(), length // step)
    plan = pieces.sparkSession.createDataFrame(
        table, "_size int, _from long, _to long, _sequence long, _place int"
    )
    # Ranks within a size, counted in runs so that a frequent length is never sorted in one task.
    runs = math.ceil(int(counts["count"].max()) / ROWS_A_RUN)
    spread = pieces.withColumns({"_size": size, "_run": F.pmod(F.xxhash64(key, "start"), F.lit(runs)).cast("int")})
    earlier = Window.partitionBy("_size").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("_size", "_run").count().select(
        "_size", "_run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    order = Window.partitionBy("_size", "_run").orderBy(key, "start")
    ranked = (
        spread.withColumn("_nth", F.row_number().over(order) - 1)
        .join(starts, ["_size", "_run"])
        .withColumn("_rank", F.col("_nth") + F.col("_before"))
    )
    # The plan has as many rows as patterns have slots, whatever the number of pieces.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("_size", "_of")),
        (F.col("_size") == F.col("_of")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = token_pieces(docs, tokenizer or default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(stored(pieces, "pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
