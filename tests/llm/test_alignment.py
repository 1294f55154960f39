"""Token alignment against a walk over both token lists, one boundary at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinemetric.llm import alignment

WORDS = ["tree", "Über", "rivers", "  ", "\n", "日本語", "🙂", "<|endoftext|>", "<s>", "x-1", "don't", "　", "\x00", "5000"]
RANK_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _texts() -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = [" ".join(draw.choices(WORDS, k=draw.randint(1, 40))) for _ in range(50)]
    # The mark of the sentence-piece tokenizer for spaces does not survive it.
    return [*texts, None, "", " ", "a▁b", "a" * 30_000, " ".join(draw.choices(WORDS, k=20_000)), *texts[:5]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def files():
    return alignment.TokenizerFiles.read()


def _walk(text: str, a, b) -> tuple[list, list] | None:
    """(groups, links) of one text, or None if a tokenizer changes it."""
    encoded, second = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    first = encoded.ids
    whole = (" " + text).encode()
    # Offsets of byte-level tokens are in characters, so lengths come from the vocabulary's letters, one a byte.
    a_ends = np.cumsum([len(t) for t in encoded.tokens]).tolist()
    pieces = [b.id_to_piece(i) for i in second]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for p, i in zip(pieces, second)]
    if b"".join(b_bytes) != whole or a_ends[-1] != len(whole):
        return None
    b_ends = np.cumsum([len(p) for p in b_bytes]).tolist()
    groups, links, i, j = [([], [])], [], 0, 0
    while i < len(a_ends) and j < len(b_ends):
        for ids, own in ((first[i], groups[-1][0]), (second[j], groups[-1][1])):
            own.append(ids)
        links.append((first[i], second[j]))
        step_a, step_b = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
        if step_a and step_b:
            groups.append(([], []))
        elif step_a:
            groups[-1][1].pop()
        else:
            groups[-1][0].pop()
        i, j = i + step_a, j + step_b
    return groups[:-1], links


def test_alignment_matches_a_walk(spark, rows, files):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    walks = {i: _walk(t, a, b) if t else None for i, t in rows}
    assert walks[53] is None and sum(w is None for w in walks.values()) == 3
    count = Counter(link for w in walks.values() if w for link in w[1])
    best: Counter = Counter()
    for (_, other), n in count.items():
        best[other] = max(best[other], n)
    want = {}
    for i, walk in walks.items():
        groups, links = walk or ([], [])
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        sizes = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links))
        ranks = (sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
        want[i] = (*sizes, *ranks, hashlib.sha256(text.encode()).hexdigest() if text else "")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for pairs_a_pass in (alignment.PAIRS_A_PASS, -(-len(count) // 3)):
        found = alignment.alignment_summary(docs, files, pairs_a_pass).collect()
        assert {r["doc_id"]: tuple(r[c] for c in RANK_COLUMNS) for r in found} == want


def test_groups_of_overlapping_tokens():
    """Tokens of 2, 3 and 1 bytes against tokens of 1, 1, 1, 2 and 1."""
    a, b = np.array([2, 3, 1]), np.array([1, 1, 1, 2, 1])
    assert [x.tolist() for x in alignment.group_sizes(a, b)] == [[1, 1, 1], [2, 2, 1]]
    assert [x.tolist() for x in alignment.overlaps(a, b)] == [[0, 0, 1, 1, 2], [0, 1, 2, 3, 4]]
    none = np.zeros(0, np.int64)
    assert [x.tolist() for x in (*alignment.group_sizes(none, none), *alignment.overlaps(none, none))] == [[]] * 4


def test_other_columns_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "a tree", "x", 5)], "doc_id bigint, text string, alignment string, a int")
    found = alignment.token_groups(docs, files)
    assert found.columns == ["doc_id", "a", "alignment"]
    assert sum(found.first()["alignment"]["a_sizes"]) == len(found.first()["alignment"]["a"])
    clashing = docs.withColumn("row", F.lit("x")).withColumn("links", F.lit("x"))
    twice = alignment.alignment_summary(clashing.unionByName(clashing), files).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0]["n_a"] == 2
    assert alignment.alignment_summary(docs.limit(0), files).count() == 0
