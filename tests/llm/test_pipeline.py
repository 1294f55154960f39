"""The corpus pipeline on a small sample: every stage keeps what the next one needs."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cinemetric.llm.packing import END, default_tokenizer


def test_packing_keeps_every_token_once(spark, small_dir):
    """Repeated ids, null and empty texts, and one text of several sequences."""
    texts = ["a small tree", None, "", "river " * 5_000, "a small tree"]
    docs = spark.createDataFrame([(min(i, 3), t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, piece string")
    rows = corpus_pipeline.pack_sequences(spark, docs, small_dir).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    ends = [r for r in rows if r["start"] + r["length"] == r["doc_tokens"]]
    assert sorted(r["doc_tokens"] for r in ends) == want
    assert all(np.frombuffer(r["ids"], "<u4")[-1] == END for r in ends)
    assert sum(r["length"] for r in rows) == sum(want) and all(len(r["ids"]) == 4 * r["length"] for r in rows)


def test_stages_run_in_order_on_a_sample(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, small_dir), name)
        if name == "packing":
            assert out.select("doc_id").distinct().count() == kept
            break
        assert out.columns == docs.columns
        assert out.join(docs, "doc_id", "left_anti").count() == 0
        assert 0 < out.count() <= kept
        docs, kept = out, out.count()
