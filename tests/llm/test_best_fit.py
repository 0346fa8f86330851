"""Best-fit packing against texts encoded whole and against the least number of sequences."""

from __future__ import annotations

import collections
import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm import best_fit

SCHEMA = "doc_id long, text string, piece int, length long, task string"


def sequences_of(plan, counts):
    """The lengths in each sequence in order of offset, with every offset checked."""
    found = collections.defaultdict(list)
    rows = sorted(plan)
    for row, after in itertools.zip_longest(rows, rows[1:]):
        end = after.rank if after and after.length == row.length else counts[row.length]
        for k in range(end - row.rank):
            found[row.sequence + k // row.each].append((row.offset + k % row.each * row.length, row.length))
    for pieces in found.values():
        pieces.sort()
        assert [o for o, _ in pieces] == list(itertools.accumulate([n for _, n in pieces][:-1], initial=0))
    return {s: [n for _, n in pieces] for s, pieces in found.items()}


def plain_packing(lengths, capacity):
    """The same rules piece by piece: pairs of large pieces, then best fit, longest first."""
    large = sorted((n for n in lengths if n > capacity // 3), reverse=True)
    bins = []
    while large:
        first = large.pop(0)
        other = next((n for n in large if n <= capacity - first), 0)
        if other:
            large.remove(other)
        bins.append(first + other)
    for n in sorted((n for n in lengths if n <= capacity // 3), reverse=True):
        fits = [i for i, full in enumerate(bins) if full + n <= capacity]
        if fits:
            bins[max(fits, key=bins.__getitem__)] += n
        else:
            bins.append(n)
    return sorted(bins)


@pytest.mark.parametrize("seed", range(12))
def test_plan_follows_the_rules_piece_by_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    lengths = np.minimum(capacity, 1 + rng.exponential(rng.uniform(1, capacity), rng.integers(0, 400)).astype(int))
    counts = np.bincount(lengths, minlength=capacity + 1)
    found = sequences_of(best_fit.plan_sequences(counts, capacity), counts)
    assert collections.Counter(n for s in found.values() for n in s) == collections.Counter(lengths.tolist())
    assert sorted(map(sum, found.values())) == plain_packing(lengths.tolist(), capacity)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_every_token_has_one_place(spark):
    # Made up for the test: odd texts, a marker, long and repeated documents, and rows without an id.
    texts = [None, "", " \n\n  two  spaces\n", "<|endoftext|> in a text", "Привет, 你好 　 ok", "it's 12 o'clock" * 900,
             "word " * 3000, "a", "a", "ünïcode çafé\t\ttabs " * 70]
    rows = [(i if i != 7 else None, t, 1, 2, "x") for i, t in enumerate(texts)] + [(5, texts[5], 1, 2, "x")]
    pieces = best_fit.fill_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3), os.environ["TOKENIZER_DIR"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, best_fit.END_ID] for d, t, *_ in rows}
    copies = collections.Counter(d for d, *_ in rows)
    seen = collections.Counter()
    for p in pieces:
        ids = whole[p.doc_id][p.start:p.start + p.length]
        assert np.frombuffer(p.ids, "<u4").tolist() == ids and len(ids) == p.length
        assert p.length == best_fit.CAPACITY or p.piece == 0
        seen[p.doc_id] += p.length
    assert seen == {d: copies[d] * len(ids) for d, ids in whole.items()}
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for p in group:
            assert p.offset == end
            end += p.length
        assert end <= best_fit.CAPACITY
    assert best_fit.fill_sequences(spark.createDataFrame([], SCHEMA), os.environ["TOKENIZER_DIR"]).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_corpus_needs_hardly_more_than_the_least_number(spark, sf0001):
    got = best_fit.best_fit_sequences(spark, sf0001).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in spark.read.parquet(f"{sf0001}/documents.parquet").limit(20).collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, best_fit.END_ID], "<u4")
        for p in (p for p in got if p.doc_id == doc.doc_id):
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    least = -(-sum(p.length for p in got) // best_fit.CAPACITY)
    assert len({p.sequence_id for p in got}) <= 1.02 * least + 1
