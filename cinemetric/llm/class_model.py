"""Language-model scores from word classes found by exchange clustering.

Words are moved between classes as long as that raises the likelihood of the
corpus under P(class | previous class) * P(word | class):

* the most frequent words are exchanged one by one, which needs their bigrams only;
* then every other word, however rare, gets the class that makes its occurrences
  likeliest, given the classes of all words before and after it. This is repeated
  with the new classes.

Texts are kept as chunks, each with a vocabulary of its own. A chunk deals its words,
with what stands around them, to parts by a hash. A part has all that is known of its
words, finds their classes, and answers each chunk. No task holds all words, and Spark
moves a few blocks of columns for each chunk instead of a row for each of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.text import Words, buffers, free_memory, freed_shuffles, slices, stored, sums, temporary, words
from cinemetric.workspace import table_path

#: Words exchanged one by one; they seed the classes of all others.
SEEDS = 2_000
CLASSES = 100
#: Classes by ending, which words outside the seeds have at first.
ENDINGS = 64
UNITS = CLASSES + ENDINGS + 1  # the last is the end of a text
#: How often all words outside the seeds are assigned.
ROUNDS = 2
CHUNK_BYTES = 8_000_000
#: A chunk is cut into words in so many steps, as that takes several times its memory.
STEPS = 4
#: Words are dealt to one part for so many chunks, and to so many parts at least.
CHUNKS_A_PART = 6
LEAST_PARTS = 12
#: Words of a part whose neighbours are counted at a time.
WORDS_AT_A_TIME = 20_000


class ClassModel(NamedTuple):
    usual: np.ndarray  # class that most words of an ending have, for words never seen
    transitions: np.ndarray  # log10 P(class | previous class)
    totals: np.ndarray  # log10 of what a word's count + 1 is divided by, per class
    texts: int
    tokens: int
    distinct: int


def endings(vocabulary: pa.Array) -> np.ndarray:
    """Number of a word's ending, from its last two bytes."""
    offsets, data = buffers(vocabulary)
    last = data[offsets[1:] - 1].astype(np.int64)
    previous = np.where(np.diff(offsets) > 1, data[np.maximum(offsets[1:] - 2, 0)], 0)
    return (last * 131 + previous * 7) % ENDINGS


def _packed(codes: np.ndarray) -> bytes:
    """Word numbers compressed, first bytes first: chunks are shuffled more than once."""
    planes = np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(size)


def _block(**columns: pa.Array) -> bytes:
    """Columns of one length as compressed bytes."""
    batch, out = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _opened(block: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def dealt(vocabulary: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words, part after part, and where each part starts among them; a word's part depends on its bytes only."""
    offsets, data = buffers(vocabulary)
    within = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    weights = np.random.default_rng(0).integers(1, 1 << 40, 256)
    total = np.concatenate([[0], np.cumsum((data + np.int64(1)) * weights[within % 256])])
    part = ((total[offsets[1:]] - total[offsets[:-1]]) >> 8) % parts
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _words_in_parts(batch: pa.RecordBatch) -> Words:
    """The words of all texts, cut some texts at a time: the cutting takes several times the memory of the texts."""
    parts = [words(part.column("text")) for part in slices(iter([batch]), CHUNK_BYTES // STEPS)]
    coded = [pa.DictionaryArray.from_arrays(pa.array(p.codes), p.vocabulary.cast(pa.string())) for p in parts]
    joined = pa.chunked_array(coded).unify_dictionaries().chunks
    before = np.cumsum([0] + [len(p.codes) for p in parts])
    starts = [p.starts[:-1] + n for p, n in zip(parts, before)]
    return Words(np.concatenate([c.indices.to_numpy() for c in joined]), joined[-1].dictionary, np.concatenate([*starts, before[-1:]]))


def chunks(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Texts, many to a row: ``vocabulary``, numbers of the words in it, where texts start, and their ``ids``.

    To be stored before use, as their numbers depend on how the texts are read.
    """
    rows = docs.select((F.col(key) if key else F.lit(0)).alias("id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, CHUNK_BYTES):
            found = _words_in_parts(batch)
            columns = {
                "chunk": pa.array([number]),
                "ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")),
                "vocabulary": pa.array([_block(word=found.vocabulary)]),
                "codes": pa.array([_packed(found.codes)]),
                "starts": pa.array([found.starts.astype(np.int64).tobytes()]),
            }
            yield pa.RecordBatch.from_pydict(columns)
            number += 1

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"chunk long, ids array<{kind}>, vocabulary binary, codes binary, starts binary")


class Chunk(NamedTuple):
    number: int
    learnt: bool
    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    known: pa.StructArray | None  # place in the vocabulary, class and count of the words that have a class

    def sequence(self, units: np.ndarray, end: int) -> np.ndarray:
        """Units of the words of all texts, ``end`` before and after each."""
        return np.insert(units[self.codes], self.starts, end)


def _answered(vocabulary: pa.Array, answers: pa.Array) -> pa.StructArray:
    """What all parts answered, in their order, as ``known``."""
    order, _ = dealt(vocabulary, 1 if not len(answers) else answers[0]["parts"].as_py())
    found = pa.Table.from_batches([_opened(a["data"]) for a in answers]).combine_chunks()
    known = pa.table({"place": order, "class": found["class"], "count": found["count"]})
    return known.filter(pc.greater(known["count"], 0)).to_struct_array().combine_chunks()


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        names = batch.schema.names
        for i in range(batch.num_rows):
            ids, vocabulary = batch.column("ids")[i].values, _opened(batch.column("vocabulary")[i]).column("word")
            starts = np.frombuffer(batch.column("starts")[i].as_py(), np.int64)
            codes = _unpacked(batch.column("codes")[i].as_py(), int(starts[-1]))
            known = batch.column("known")[i].values if "known" in names else None
            if "answers" in names and batch.column("answers")[i].is_valid:
                known = _answered(vocabulary, batch.column("answers")[i].values)
            learnt = "learnt" in names and batch.column("learnt")[i].as_py()
            yield Chunk(batch.column("chunk")[i].as_py(), learnt, ids, vocabulary, codes, starts, known)
        pa.default_memory_pool().release_unused()
    free_memory()


def with_known(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Chunks plus ``known``: place, class and count of each word of theirs that ``classes`` has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _each(batches):
            place = np.arange(len(chunk.vocabulary), dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"chunk": np.full(len(place), chunk.number), "place": place, "word": chunk.vocabulary})

    places = texts.mapInArrow(run, "chunk long, place int, word string")
    known = places.join(classes, "word").groupBy("chunk").agg(F.collect_list(F.struct("place", "class", "count")).alias("known"))
    return texts.join(known, "chunk", "left")


def with_answers(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Chunks plus the ``answers`` of all parts to them, from ``assigned``."""
    answers = F.sort_array(F.collect_list(F.struct("part", "parts", "data")))
    return texts.join(found.where("chunk is not null").groupBy("chunk").agg(answers.alias("answers")), "chunk", "left")


def _classes(chunk: Chunk, seeds: pa.Array, own: np.ndarray, ending: int = CLASSES) -> np.ndarray:
    """Class of each word of the vocabulary: the one it was given, or else its seed's or its ending's, from ``ending`` on."""
    at = pc.fill_null(pc.index_in(chunk.vocabulary, value_set=seeds), -1).to_numpy().astype(np.int64)
    found = np.where(at >= 0, own[at] if len(own) else 0, ending + endings(chunk.vocabulary)) if len(at) else at
    if chunk.known is not None:
        found[chunk.known.field("place").to_numpy()] = chunk.known.field("class").to_numpy()
    return found


def _unified(blocks: list[pa.RecordBatch]) -> tuple[np.ndarray, pa.Array]:
    """(number of each word of all blocks, the different words)."""
    coded = pa.chunked_array([b.column("word") for b in blocks], pa.string()).combine_chunks().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def most_frequent(texts: DataFrame, parts: int, size: int) -> list[tuple[str, int]]:
    """(word, count) of the most frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _each(batches):
            order, cuts = dealt(chunk.vocabulary, parts)
            word, count = chunk.vocabulary.take(pa.array(order)), np.bincount(chunk.codes, minlength=len(order))[order]
            full = np.flatnonzero(np.diff(cuts))
            data = [_block(word=word[a:b], count=pa.array(count[a:b])) for a, b in zip(cuts[full], cuts[full + 1], strict=True)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32()), "data": pa.array(data, pa.binary())})

    def top(rows: pa.Table) -> pa.Table:
        blocks = [_opened(x) for x in rows["data"]]
        code, word = _unified(blocks)
        count = np.bincount(code, np.concatenate([b.column("count") for b in blocks]), len(word)).astype(np.int64)
        # Equally frequent words stay together, as the order of words decides between them.
        least = np.partition(count, -size)[-size] if len(count) > size else 0
        return pa.table({"word": word, "count": count}).filter(pa.array(count >= least))

    counts = texts.mapInArrow(run, "part int, data binary").groupBy("part").applyInArrow(top, "word string, count long")
    return [tuple(r) for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def bigrams(texts: DataFrame, seeds: pa.Array, own: np.ndarray, units: int) -> np.ndarray:
    """Counts of neighbouring units over all texts: ``own`` of the seeds, then endings, then the end."""
    shared = texts.sparkSession.sparkContext.broadcast((seeds, own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for chunk in _each(batches):
            sequence = chunk.sequence(_classes(chunk, *shared.value, units - ENDINGS - 1), units - 1)
            total += np.bincount(sequence[:-1] * units + sequence[1:], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "count"])

    found = texts.mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs = np.zeros(units * units)
    pairs[found.column("pair").to_numpy()] = found.column("count").to_numpy()
    return pairs.reshape(units, units)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, clustered: int, classes: int = CLASSES, sweeps: int = 6) -> np.ndarray:
    """Class of every unit; units from ``clustered`` on keep a class of their own.

    Starts from frequency ranks dealt out in turn. Each sweep takes every word
    out of its class and puts it where the likelihood is highest.
    """
    fixed = len(pairs) - clustered
    own = np.concatenate([np.arange(clustered) % classes, classes + np.arange(fixed)])
    total = classes + fixed
    table = np.zeros((total, total))
    np.add.at(table, (own[:, None], own[None, :]), pairs)
    for _ in range(sweeps):
        moved = 0
        for word in range(clustered):
            after = np.bincount(own, pairs[word], total)
            before = np.bincount(own, pairs[:, word], total)
            self_pairs, old = pairs[word, word], own[word]
            after[old] -= self_pairs
            before[old] -= self_pairs
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            rows, columns = table[:classes], table[:, :classes].T
            gain = (_entropy(rows + after) - _entropy(rows)).sum(1) + (_entropy(columns + before) - _entropy(columns)).sum(1)
            i = np.arange(classes)
            inside = table[i, i]
            gain += _entropy(inside + after[:classes] + before[:classes] + self_pairs) + _entropy(inside)
            gain -= _entropy(inside + after[:classes]) + _entropy(inside + before[:classes])
            # The word's neighbours count for their own classes, wherever the word goes.
            sizes = ((rows.sum(1) + before[:classes], after.sum()), (columns.sum(1) + after[:classes], before.sum()))
            for size, more in sizes:
                gain -= _entropy(size + more + self_pairs) - _entropy(size)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            own[word] = new
            moved += new != old
        if not moved:
            break
    return own


def _smoothed(table: np.ndarray) -> np.ndarray:
    """P(class | previous class)."""
    share = (table.sum(0) + 1) / (table.sum() + len(table))
    return (table + 10 * share) / (table.sum(1, keepdims=True) + 10)


def contexts(texts: DataFrame, seeds: pa.Array, own: np.ndarray, parts: int) -> DataFrame:
    """For each chunk and part: its words, and for those outside the seeds the classes before and after them.

    ``near`` has the classes before a word, then those after it (from ``UNITS`` on), ``times``
    how often, and ``n`` how many such pairs a word has: none in texts that are not learnt.
    """
    shared = texts.sparkSession.sparkContext.broadcast((seeds, own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _each(batches):
            order, cuts = dealt(chunk.vocabulary, parts)
            pair, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if chunk.learnt:
                sequence = chunk.sequence(_classes(chunk, *shared.value), UNITS - 1)
                free = pc.invert(pc.is_in(chunk.vocabulary, value_set=shared.value[0])).to_numpy(zero_copy_only=False)
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                at = np.flatnonzero(free[chunk.codes])
                code = rank[chunk.codes[at]] * 2 * UNITS
                # Where each word stands in the sequence, which has an end before each text.
                at += np.searchsorted(chunk.starts, at, side="right")
                pair, times = np.unique(np.concatenate([code + sequence[at - 1], code + UNITS + sequence[at + 1]]), return_counts=True)
            n = np.bincount(pair // (2 * UNITS), minlength=len(order)).astype(np.int16)
            near, times = (pair % (2 * UNITS)).astype(np.int16), times.astype(np.int32)
            word, full = chunk.vocabulary.take(pa.array(order)), np.flatnonzero(np.diff(cuts))
            ends = np.searchsorted(pair, cuts * 2 * UNITS)
            columns = {
                "part": pa.array(full, pa.int32()),
                "chunk": pa.array(np.full(len(full), chunk.number)),
                "words": pa.array([_block(word=word[cuts[p] : cuts[p + 1]], n=pa.array(n[cuts[p] : cuts[p + 1]])) for p in full], pa.binary()),
                "pairs": pa.array([_block(near=pa.array(near[ends[p] : ends[p + 1]]), times=pa.array(times[ends[p] : ends[p + 1]])) for p in full], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(run, "part int, chunk long, words binary, pairs binary")


def assigned(found: DataFrame, table: np.ndarray, top: list[tuple[str, int]], own: np.ndarray, parts: int) -> DataFrame:
    """Classes and counts of the words of each part from contexts: for each chunk in the order of its words, and, without a chunk, of all.

    A word gets the class in which its occurrences are likeliest, given bigrams of classes; the seeds keep their ``own``.
    """
    logs = np.log(_smoothed(table))
    before = logs[:, :CLASSES] - np.log(table.sum(0)[:CLASSES] + 1)
    seeds, counts = pa.array([w for w, _ in top], pa.string()), np.array([n for _, n in top], np.int64)
    shared = found.sparkSession.sparkContext.broadcast((np.concatenate([before, logs[:CLASSES].T]), seeds, counts, own))

    def run(rows: pa.Table) -> pa.Table:
        likely, seeds, counts, own = shared.value
        blocks, pairs = ([_opened(x) for x in rows[c]] for c in ("words", "pairs"))
        code, word = _unified(blocks)
        owner = np.repeat(code, np.concatenate([b.column("n") for b in blocks]))
        near, times = (np.concatenate([p.column(c) for p in pairs]) for c in ("near", "times"))
        kind, count = np.zeros(len(word), np.int16), np.zeros(len(word), np.int64)
        for start in range(0, len(word), WORDS_AT_A_TIME):
            size = min(WORDS_AT_A_TIME, len(word) - start)
            some = np.flatnonzero((owner >= start) & (owner < start + size))
            place = (owner[some].astype(np.int64) - start) * 2 * UNITS + near[some]
            seen = np.bincount(place, times[some], size * 2 * UNITS).reshape(size, 2 * UNITS)
            kind[start : start + size] = (seen @ likely).argmax(1)
            count[start : start + size] = seen[:, :UNITS].sum(1)
        at = pc.fill_null(pc.index_in(word, value_set=seeds), -1).to_numpy()
        kind[at >= 0], count[at >= 0] = own[at[at >= 0]], counts[at[at >= 0]]
        ends = np.cumsum([b.num_rows for b in blocks])[:-1]
        data = [_block(**{"class": pa.array(kind[c]), "count": pa.array(count[c])}) for c in np.split(code, ends)]
        learnt = pa.array(np.flatnonzero(count > 0))
        data.append(_block(word=word.take(learnt), count=pa.array(count).take(learnt), **{"class": pa.array(kind).take(learnt)}))
        part = np.full(len(data), rows["part"][0].as_py(), np.int32)
        columns = {"part": part, "parts": np.full(len(data), parts, np.int32), "chunk": [*rows["chunk"].to_pylist(), None]}
        free_memory()
        return pa.table({**columns, "data": data}, pa.schema({"part": pa.int32(), "parts": pa.int32(), "chunk": pa.int64(), "data": pa.binary()}))

    return found.groupBy("part").applyInArrow(run, "part int, parts int, chunk long, data binary")


def word_classes(found: DataFrame) -> DataFrame:
    """(word, count, class) of all words, from ``assigned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                block = _opened(data)
                yield pa.RecordBatch.from_pydict({"word": block["word"], "count": block["count"], "class": block["class"].cast(pa.int32())})

    return found.where("chunk is null").select("data").mapInArrow(run, "word string, count long, class int")


Store = Callable[[DataFrame, str], DataFrame]


def fitted(every: DataFrame, keep: Store, keep_classed: Store) -> tuple[ClassModel, DataFrame, DataFrame]:
    """The model, count and class of every word (word, count, class), and all chunks with the answers on their words.

    ``every`` are stored chunks; the model learns from those with ``learnt``. Tables on
    the way are stored by ``keep``, the last chunks by ``keep_classed``.
    """
    texts = every.where("learnt")
    parts = max(LEAST_PARTS, every.count() // CHUNKS_A_PART)
    top = most_frequent(texts, parts, SEEDS)
    seeds = pa.array([w for w, _ in top], pa.string())
    pairs = bigrams(texts, seeds, np.arange(len(seeds)), len(seeds) + ENDINGS + 1)
    units = exchange(pairs, len(seeds))
    own, table = units[: len(seeds)], np.zeros((UNITS, UNITS))
    np.add.at(table, (units[:, None], units[None, :]), pairs)
    classed = every
    for left in range(ROUNDS, 0, -1):
        found = keep(assigned(contexts(classed, seeds, own, parts), table, top, own, parts), "word-classes")
        classed = (keep if left > 1 else keep_classed)(with_answers(every, found), "classed-chunks")
        table = bigrams(classed.where("learnt"), seeds, own, UNITS)
    classes = word_classes(found)
    kinds, usual = _by_ending(classes)
    tokens, distinct = classes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = texts.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    # A class holds its tokens, one more for each word, and one for all words never seen.
    totals = np.log10(table.sum(0) + kinds + 1)
    model = ClassModel(usual, np.log10(_smoothed(table)), totals, ends, tokens + ends, distinct + int(ends > 0))
    return model, classes, classed


def train(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model, and count and class of every word (word, count, class)."""
    with temporary(docs.sparkSession) as keep:
        texts = keep(chunks(docs).withColumn("learnt", F.lit(True)), "chunks")
        model, classes, _ = fitted(texts, keep, keep)
        return model, stored(classes, "word-classes")


def _by_ending(classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many words each class has, and the class that most words of each ending have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENDINGS * UNITS, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(endings(batch.column(0)) * UNITS + batch.column(1).to_numpy(), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])

    found = classes.select("word", "class").mapInArrow(run, "place long, n long").where("n > 0").groupBy("place").agg(F.sum("n").alias("n"))
    table = np.zeros(ENDINGS * UNITS)
    for place, n in found.collect():
        table[place] = n
    table = table.reshape(ENDINGS, UNITS)
    return table.sum(0), np.where(table.any(1), table.argmax(1), table.sum(0).argmax())


def with_scores(docs: DataFrame, model: ClassModel, classes: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``n_tokens``, ``n_known``, ``base_score`` (unigrams, add one), ``score``.

    Both scores are log10 probabilities of the whole text with its end. Null
    and empty texts are an end only.
    """
    return scored(with_known(stored(chunks(docs, key), "chunks"), classes), model, key)


def scored(texts: DataFrame, model: ClassModel, key: str) -> DataFrame:
    """As ``with_scores``, from chunks with what is ``known`` of their words."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    each = float(np.log10(model.tokens + model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for chunk in _each(batches):
            unit, count = m.usual[endings(chunk.vocabulary)], np.zeros(len(chunk.vocabulary), np.int64)
            if chunk.known is not None:
                place = chunk.known.field("place").to_numpy()
                unit[place], count[place] = chunk.known.field("class").to_numpy(), chunk.known.field("count").to_numpy()
            sequence = chunk.sequence(unit, UNITS - 1)
            step = np.concatenate([[0.0], m.transitions[sequence[:-1], sequence[1:]] - m.totals[sequence[1:]]])
            ends = chunk.starts + np.arange(len(chunk.starts))
            # The end of a text is sure to be the end's class's only word.
            step[ends[1:]] += m.totals[-1]
            logs = sums(np.log10(count + 1.0)[chunk.codes], chunk.starts)
            size = np.diff(chunk.starts) + 1
            known = sums((count > 0)[chunk.codes].astype(np.int64), chunk.starts) + int(m.texts > 0)
            base = logs + np.log10(m.texts + 1) - size * each
            columns = [chunk.ids, pa.array(size), pa.array(known), pa.array(base), pa.array(sums(step[1:], ends) + logs)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_tokens", "n_known", "base_score", "score"])

    kind = texts.schema["ids"].dataType.elementType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double"
    return texts.mapInArrow(run, schema)


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them, by a CRC-32 of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    learnt = chunks(docs.where(~held_out), "doc_id").withColumn("learnt", F.lit(True))
    others = chunks(docs.where(held_out), "doc_id").withColumns({"chunk": -1 - F.col("chunk"), "learnt": F.lit(False)})
    # All texts are cut into words once, and meet the final classes once.
    with temporary(spark) as keep, freed_shuffles(spark):
        model, _, classed = fitted(keep(learnt.unionByName(others), "chunks"), keep, stored)
    return scored(classed, model, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
