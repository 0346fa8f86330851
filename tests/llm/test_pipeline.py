"""The corpus pipeline on a small invented corpus, whole and stage by stage."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made up for the test: clean documents, near copies of one, and documents with "blarg", which plays the insult."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(4, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(60)]
    texts += [texts[0].replace(texts[0].split()[60], f"other{k}") for k in range(3)]
    texts += [" ".join([*rng.choice(words, 50), "you blarg", *rng.choice(words, 50)]) for _ in range(30)]
    texts += [None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("blarg" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_do_their_work(spark, corpus):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line dedup", "near-duplicate join", "source mix", "packing"]
    docs = corpus_pipeline.documents(spark, corpus)
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), "test")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not any("blarg" in (t or "") for t in kept["toxicity"].values())
    assert kept["toxicity"].keys() >= {*range(63), 93, 94}
    # One of the four near copies keeps its only line.
    assert sum(bool(kept["line dedup"][i]) for i in (0, 60, 61, 62)) == 1
    assert kept["near-duplicate join"].keys() >= set(range(1, 60))

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus).collect()
    assert {p.doc_id for p in pieces} == set(kept["source mix"])
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length


def test_run_returns_the_last_stage(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] and packed.count() > 0
