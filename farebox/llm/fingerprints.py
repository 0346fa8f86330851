"""Fingerprints whose agreement estimates how alike two texts are.

The terms of a text are its pairs of successive words, weighted by how often they
occur. For each of ``SAMPLES`` samples every term draws two gamma numbers and a
uniform one from its hash; they set how the weight is rounded and at which value
the term competes, and the lowest value wins. This is consistent weighted sampling:
two texts pick the same term at the same rounded weight with a probability equal to
their generalised Jaccard similarity, the sum of lesser weights over that of greater.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import documents, in_id_ranges
from farebox.llm.tokens import small_slices
from farebox.llm.words import HASHED_BYTES, STEP, mixed, word_hashes

SAMPLES = 64
DRAWS = 1 << 18          # a term's hash picks one of so many joint draws

_rng = np.random.default_rng(7)
ROUND = _rng.gamma(2.0, 1.0, DRAWS)
SHIFT = _rng.random(DRAWS)
VALUE = np.log(_rng.gamma(2.0, 1.0, DRAWS))
SAMPLE_KEYS = _rng.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def _competing(log_value: np.ndarray) -> np.ndarray:
    """Values as integers in the same order, in the upper half of 64 bits."""
    return np.exp(log_value).astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


ONCE = _competing(VALUE - ROUND * (1 - SHIFT))  # of a term with weight 1


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit numbers for each text. Null and empty texts are alike."""
    words, upto = word_hashes(texts)
    rows = np.repeat(np.arange(len(texts)), np.maximum(1, np.diff(upto)))
    terms = np.full(len(rows), STEP)
    filled = np.flatnonzero(np.isin(rows, np.flatnonzero(np.diff(upto))))
    before = np.append(np.uint64(0), words[:-1]) if len(words) else words
    before[upto[:-1][np.diff(upto) > 0]] = 0
    terms[filled] = mixed(words + before * STEP)
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(terms, prepend=~terms[:1]) != 0))
    weights, rows, terms = np.diff(first, append=len(rows)), rows[first], terms[first]
    starts = np.searchsorted(rows, np.arange(len(texts)))
    names = terms & np.uint64(0xFFFFFFFF)
    repeated = np.flatnonzero(weights > 1)
    log_weights, repeated_terms = np.log(weights[repeated]), terms[repeated]
    found = np.empty((len(texts), SAMPLES), np.uint64)
    for k, key in enumerate(SAMPLE_KEYS):
        entries = ONCE[(terms * key) >> np.uint64(46)] | names
        draw = (repeated_terms * key) >> np.uint64(46)
        level = np.floor(log_weights / ROUND[draw] + SHIFT[draw])
        entries[repeated] = _competing(VALUE[draw] - ROUND[draw] * (level - SHIFT[draw] + 1)) | (
            (names[repeated] + level.astype(np.uint64) * STEP) & np.uint64(0xFFFFFFFF))
        found[:, k] = np.minimum.reduceat(entries, starts)
    return (mixed(found & np.uint64(0xFFFFFFFF)) >> np.uint64(48)).astype(np.uint16)


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ids, where each range ends with the first document of the next.

    Sorted by ``range`` and ``place``, the document after each one is its next by id, and the
    first one follows the last. ``extra`` marks the added rows. Needs no global order in one task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranged = in_id_ranges(docs)
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    w = Window.orderBy("range")
    firsts = firsts.select("first", F.coalesce(F.lag("range").over(w), F.max("range").over(Window.partitionBy())).alias("before"))
    # One row for each range, whose number is bounded.
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("extra")), F.struct(F.col("before").alias("range"), F.lit(True).alias("extra")))
    return (ranged.join(F.broadcast(firsts), F.col("doc_id") == F.col("first"), "left")
            .select("doc_id", "text", F.explode(places).alias("at")).where("at.range IS NOT NULL")
            .select("doc_id", "text", "at.range", "at.extra")
            .repartition("range").sortWithinPartitions("range", "extra", "doc_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edited text has its last quarter replaced by the beginning of the next document.
    ``near_edited`` and ``near_next`` compare the fingerprint with those of the edited text and of
    the next document. A null text counts as empty; a row without an id has no place in the order
    and is left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, waiting for its next document
        for batch in small_slices(batches, "text", HASHED_BYTES):
            ids, ranges, extra = (batch.column(c).to_pylist() for c in ("doc_id", "range", "extra"))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            codes = list(fingerprints(pa.array(texts, pa.string())))
            if held:
                ids, texts, codes, ranges, extra = ([x, *xs] for x, xs in zip(held, (ids, texts, codes, ranges, extra), strict=True))
            held = ids[-1], texts[-1], codes[-1], ranges[-1], extra[-1]
            rows = [i for i in range(len(ids) - 1) if not extra[i]]
            if not rows:
                continue
            cut = [len(texts[i]) // 4 for i in rows]
            edited = [texts[i][:len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(rows, cut, strict=True)]
            own, other = np.array([codes[i] for i in rows]), np.array([codes[i + 1] for i in rows])
            changed = fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in rows], pa.int64()), pa.array([len(texts[i]) for i in rows], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in changed]),
                pa.array((own == changed).mean(1)), pa.array((own == other).mean(1)),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(documents(spark, base))
