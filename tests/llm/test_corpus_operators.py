"""Corpus operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinemetric.llm import class_model, decontaminate, exact_dedup, packing, sharding, simhash
from cinemetric.llm.text import words
from cinemetric.workspace import output_path

SCHEMA = "doc_id bigint, text string, shard string, fingerprint string"
WORDS = ["tree", "Über", "river", "stone,", "the", "of", "a.", "日本", "cloud", "<|endoftext|>", "x-1", "été"]


def _texts() -> list[str | None]:
    draw = random.Random(5)
    texts: list[str | None] = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(60)]
    long = " ".join(draw.choices(WORDS, k=9_000))
    odd = [None, "", " \n\t", "a", long, long + " tree", long.replace(" ", "\n", 50), "9" * 3_000, *texts[:6], texts[7] + " "]
    return texts + odd


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "s", "f") for i, t in rows], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = {r["doc_id"]: (r["keep"], r["group_size"], r["kept"]) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == want
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_one_of_repeated_rows_stays(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id bigint, text string")
    assert sorted(r["text"] or "" for r in exact_dedup.without_exact_copies(twice).collect()) == ["", "a b", "c"]


def _fingerprint(text: str | None) -> int:
    found = re.findall(r"[^ \t-\r]+", _lower(text))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components(docs, rows, empty):
    prints = np.array([_fingerprint(t) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = np.arange(len(rows))
    for _ in rows:
        label = np.where(near, label, len(rows)).min(1)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_components(docs).collect()}
    assert got == {i: (int(prints[i].astype(np.int64)), int(label[i])) for i, _ in rows}
    assert simhash.without_near_duplicates(docs).count() == len(set(label.tolist()))
    assert simhash.near_duplicate_components(empty).count() == 0


def test_anchors_miss_no_link():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 400).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, 4, replace=False)) for _ in base], np.uint64)
    keys, prints = simhash.anchors(np.concatenate([base, base ^ flips]).view(np.int64))
    order = np.argsort(keys, kind="stable")
    assert len(simhash.linked(keys[order], prints[order], 4)[0]) == len(base)


def test_contamination(spark, docs, rows, empty):
    items = [(1, rows[4][1]), (2, "tree"), (3, rows[9][1]), (3, rows[9][1]), (4, None), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        found = cut.findall(_lower(text))
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[i : i + size])].add(str(item))
    for block_bytes in (10**6, 150):  # in one block, and in several
        found = decontaminate.with_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        for row in found:
            text, hit, seen = cut.findall(_lower(row["text"])), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(text) - size + 1):
                    if own := windows.get(tuple(text[i : i + size])):
                        hit |= set(range(i, i + size))
                        seen |= own
            got = row["contamination"]
            assert {i for s in got["spans"] for i in range(s["start"], s["end"])} == hit
            assert (got["n_words"], sorted(got["items"])) == (len(text), sorted(seen))
    assert decontaminate.with_contamination(empty, benchmark).count() == 0
    assert decontaminate.with_contamination(docs, benchmark.limit(0)).where("size(contamination.items) > 0").count() == 0


def test_packed_pieces_are_a_round_trip(docs, rows, empty, scratch):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path)
    pieces.write.parquet(f"{scratch}/pieces")
    got = packing.packed(docs.sparkSession.read.parquet(f"{scratch}/pieces")).toPandas()
    for i, text in rows:
        own = got[got.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= packing.SEQUENCE
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packing.packed(packing.token_pieces(empty, path)).count() == 0


def test_patterns_reach_the_bound():
    sizes, demand = np.array([30, 40, 60, 100]), np.array([600, 300, 200, 50])
    used = packing.cutting_patterns(sizes, demand, 100)
    assert (sum(p * n for p, n in used) >= demand).all() and all(p @ sizes <= 100 for p, _ in used)
    assert sum(n for _, n in used) <= math.ceil(sizes @ demand / 100) * 1.06


def test_scores_of_words(docs, rows, empty):
    model, rest = class_model.train(docs)
    counts = Counter()
    for _, text in rows:
        counts.update([*re.findall(r"[^ \t-\r]+", _lower(text)), None])
    each = math.log10(counts.total() + len(counts) + 1)
    got = {r["doc_id"]: r for r in class_model.with_scores(docs, model, rest).collect()}
    for i, text in rows:
        found = [*re.findall(r"[^ \t-\r]+", _lower(text)), None]
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(found), len(found))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 1) - each for w in found))
        assert got[i]["score"] <= 0
    unseen = class_model.with_scores(docs, *class_model.train(empty)).collect()
    assert all(r["n_known"] == 0 and r["score"] < 0 for r in unseen)


def test_exchange_finds_words_that_follow_each_other():
    # Words 0-4 are only followed by 5-9 and the other way round; unit 10 is a class of its own.
    pairs = np.zeros((11, 11))
    pairs[:5, 5:10] = pairs[5:10, :5] = 10
    own = class_model.exchange(pairs, 10, classes=2)
    assert len(set(own[:5])) == len(set(own[5:10])) == 1 and own[0] != own[5]


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    # Made-up words: "a" words stand before "b" words only. All but the first few are rare, with endings dealt at random.
    monkeypatch.setattr(class_model, "SEEDS", 20)
    draw = random.Random(3)
    names = {kind: [f"{kind}{i}{draw.choice('xyz')}" for i in range(200)] for kind in "ab"}
    weights = [50] * 10 + [1] * 190
    lines = [" ".join(draw.choices(names[kind], weights)[0] for _ in range(20) for kind in "ab") for _ in range(200)]
    texts = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    _, classes = class_model.train(texts)
    found = {r["word"]: (r["class"], r["count"]) for r in classes.collect()}
    assert {w: n for w, (_, n) in found.items()} == Counter(" ".join(lines).split())
    kinds = [{c for w, (c, _) in found.items() if w[0] == kind} for kind in "ab"]
    assert not kinds[0] & kinds[1] and max(map(max, kinds)) < class_model.CLASSES


def test_chunks_send_blocks_of_words(spark):
    # Made-up words, many more than there may be rows.
    texts = [" ".join(f"w{n}" for n in range(i, i + 500)) for i in range(0, 2000, 250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    chunks = class_model.chunks(docs).withColumn("learnt", F.lit(True)).localCheckpoint()
    sent = class_model.contexts(chunks, pa.array(["w0"]), np.array([0]), 5).collect()
    assert len(sent) <= 5 * chunks.count()
    parts = {}
    for row in sent:
        for word in class_model._opened(pa.scalar(bytes(row["words"]))).column("word").to_pylist():
            parts.setdefault(word, set()).add(row["part"])
    assert len(parts) == len(set(" ".join(texts).split())) and all(len(p) == 1 for p in parts.values())


def test_shards_are_even_and_gapless(docs, rows, empty):
    got = sharding.with_shard(docs, 4).withColumn("size", sharding.text_bytes()).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.with_shard(empty, 4).count() == 0


def test_digest_is_that_of_the_bare_text(spark):
    row = spark.createDataFrame([("a  b\n",)], "text string").select(*exact_dedup.text_identity()).first()
    assert bytes(row["digest"]).hex() == hashlib.sha256("a b".encode()).hexdigest()


def test_words_cut_in_parts_are_those_of_the_whole(monkeypatch):
    texts = pa.record_batch({"text": pa.array(["a b  a", "", None, "c a B", "  ", "d b", "e"])})
    whole = words(texts.column("text"))
    sizes = []
    monkeypatch.setattr(class_model, "CHUNK_BYTES", 16)
    monkeypatch.setattr(class_model, "words", lambda part: sizes.append(len(part)) or words(part))
    found = class_model._words_in_parts(texts)
    assert len(sizes) > 1 and sum(sizes) == texts.num_rows
    assert found.vocabulary.to_pylist() == whole.vocabulary.to_pylist()
    assert (found.codes == whole.codes).all() and (found.starts == whole.starts).all()


def test_each_word_is_classified_once():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokenizer, seen = packing.WordTokenizer(file.read()), []
    is_latin = tokenizer.is_latin
    tokenizer.is_latin = lambda word: seen.append(word) or is_latin(word)
    tokenizer.ids(["Tree.", "stone,", "река", "42"])
    assert seen == ["Tree.", "stone,", "река", "42"]


def test_words_met_before_are_not_tokenised_again(monkeypatch):
    monkeypatch.setattr(packing, "SPELLINGS", 1)
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, whole, asked = packing.WordTokenizer(definition, 5), Tokenizer.from_str(definition), []
    ids_of = tokenizer.ids
    tokenizer.ids = lambda some: asked.append(some) or ids_of(some)
    slices = [["Tree.", "stone,", "река"], ["река", "42", "Tree.", "x-1", "été"], ["été", "42", "x-1"], []]
    for some in slices:
        ids, first, size = tokenizer.looked_up(pa.array(some, pa.large_string()))
        got = [ids[a : a + n].tolist() for a, n in zip(first, size, strict=True)]
        assert got == [whole.encode(w, add_special_tokens=False).ids for w in some]
    # Five words are remembered, so the last of the second slice comes up again.
    assert asked == [slices[0], ["42", "x-1", "été"], ["été"], []]


def test_documents_keep_no_tables_of_the_fit(spark, docs, rows, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    folder = Path(output_path(spark, "llm").removeprefix("file:"))
    before = set(folder.glob("*"))
    found = {r["doc_id"]: r for r in class_model.document_log_probabilities(spark, scratch).collect()}
    assert [p.name.split("-")[0] for p in set(folder.glob("*")) - before] == ["classed"]
    learnt = docs.where("crc32(cast(doc_id as string)) % 7 != 2")
    want = class_model.with_scores(docs, *class_model.train(learnt)).collect()
    assert len(found) == len(want) == len(rows)
    for r in want:
        assert found[r["doc_id"]]["score"] == pytest.approx(r["score"]) and found[r["doc_id"]]["n_known"] == r["n_known"]
