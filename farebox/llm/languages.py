"""Language of documents, with spans for mixed-language text.

Every word gets a score for each language from the byte trigrams it is made of.
The scripts of its letters narrow the candidates: a language that is hardly ever
written in a word's script is ruled out. The best sequence of labels is then found
by Viterbi, where each switch of language costs a penalty, so single odd words
do not split a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, unit_random
from farebox.llm.tokens import small_slices
from farebox.llm.toxicity import fold
from farebox.llm.words import HASHED_BYTES

LABELLED_ROWS = 20_000     # labelled documents that the model is learned from
BUCKETS = 1 << 16          # trigrams are hashed to so many counters
SWITCH = 15.0              # penalty of a change of language, in nats
RULED_OUT = 50.0           # penalty of a script that a language hardly uses
LEAST_SCRIPT_SHARE = 1e-3  # share of a language's words from which it uses a script
UNKNOWN = "und"

# First UTF-8 bytes of the letters of each script: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic and South-East
# Asian, Chinese and Japanese, Korean. Other bytes belong to no script.
SCRIPTS = [(0x61, 0x7A), (0xC3, 0xCA), (0xCD, 0xCF), (0xD0, 0xD4), (0xD6, 0xD7), (0xD8, 0xDB), (0xE0, 0xE1), (0xE3, 0xE9),
           (0xEA, 0xED)]
SCRIPT_OF = np.zeros(256, np.int64)
for number, (first, last) in enumerate(SCRIPTS):
    SCRIPT_OF[first:last + 1] = max(1, number)
N_SCRIPTS = len(SCRIPTS)
# ASCII letters in lower case; every other ASCII character separates words.
FOLDED = np.array([b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256)],
                  np.uint8)


@dataclass(frozen=True)
class Model:
    """Log probabilities by trigram bucket and language, and the scripts each language rules out."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@dataclass
class Words:
    """The words of some texts: where they begin in the bytes, their lengths and scripts."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray
    upto: np.ndarray  # words before each text, and in all


def find_words(texts: pa.Array) -> Words:
    """Splits texts into words and hashes each byte with its neighbours."""
    joined = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), " ", "").cast(pa.string())
    joined = pa.concat_arrays([joined])
    ends = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
    data = FOLDED[np.frombuffer(joined.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    letter = data != 32
    edges = np.diff(letter.view(np.int8), prepend=0)
    starts = np.flatnonzero(edges == 1)
    sizes = np.flatnonzero(edges == -1) - starts
    wide = data.astype(np.uint32)
    codes = wide * 2654435761
    codes[1:] += wide[:-1] * 40503 * 65599
    codes[:-1] += wide[1:] * 2246822519
    scripts = np.maximum.reduceat(SCRIPT_OF[data], starts) if len(starts) else starts
    return Words(codes >> 16, starts, sizes, scripts, np.searchsorted(starts, ends - ends[0]))


def learn_languages(labelled: DataFrame) -> Model:
    """Learns from ``text`` and ``lang``; counts are summed by Spark and bounded by languages times buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", HASHED_BYTES):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                words = find_words(batch.column("text").filter(pa.array(langs == lang)))
                inside = np.repeat(words.starts - np.cumsum(words.sizes) + words.sizes, words.sizes) + np.arange(words.sizes.sum())
                n = np.append(np.bincount(words.codes[inside], minlength=BUCKETS),
                              np.bincount(words.scripts, minlength=N_SCRIPTS))
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found), pa.array(n[found])], ["lang", "code", "n"])

    counts = labelled.select("text", "lang").mapInArrow(count, "lang string, code long, n long")
    counts = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + N_SCRIPTS, max(1, len(languages))))
    table[counts["code"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    trigrams, scripts = np.log(table[:BUCKETS] + 0.5), table[BUCKETS:]
    trigrams -= np.log(table[:BUCKETS].sum(0) + 0.5 * BUCKETS)
    share = scripts / np.maximum(1, scripts.sum(0))
    ruled_out = np.where((share < LEAST_SCRIPT_SHARE) & (share.max(1, keepdims=True) >= LEAST_SCRIPT_SHARE), RULED_OUT, 0.0)
    return Model(languages, (trigrams - trigrams.mean(1, keepdims=True)).astype(np.float32), ruled_out.astype(np.float32))


def label_words(words: Words, model: Model) -> np.ndarray:
    """The best language of every word. All texts move on together, one word at a time."""
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64)
    bounds = np.stack([words.starts, words.starts + words.sizes], 1).ravel()
    scores = np.stack([np.add.reduceat(np.append(model.trigrams[words.codes, k], np.float32(0)), bounds)[::2]
                       for k in range(len(model.languages))], 1) - model.scripts[words.scripts]
    counts = np.diff(words.upto)
    order = np.argsort(-counts, kind="stable")
    first, counts = words.upto[:-1][order], counts[order]
    running = np.searchsorted(-counts, -np.arange(counts[0]), side="left")  # texts with more than t words
    best, stay = np.zeros(n, np.int32), np.zeros(scores.shape, bool)
    total = scores[first[:running[0]]]
    last = np.zeros(len(first), np.int64)
    for t, m in enumerate(running):
        here = first[:m] + t
        if t:
            last[m:len(total)] = total[m:].argmax(1)
            total = total[:m]
            top = total.argmax(1)
            switched = total[np.arange(m), top] - SWITCH
            best[here] = top
            stay[here] = total >= switched[:, None]
            total = np.maximum(total, switched[:, None]) + scores[here]
    last[:len(total)] = total.argmax(1)
    labels = np.zeros(n, np.int64)
    for t in range(len(running) - 1, -1, -1):
        here = first[:running[t]] + t
        now = last[:running[t]]
        labels[here] = now
        if t:
            last[:running[t]] = np.where(stay[here, now], now, best[here])
    return labels


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The main language of each row of ``docs`` and its spans.

    Columns: ``doc_id``, ``lang_pred`` (the language of most letters; ``und``
    for a text that is null or has no letter), ``score`` (its share of the
    letters) and ``spans`` (language and number of words, in order).
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in small_slices(batches, "text", HASHED_BYTES):
            texts = batch.column("text")
            words = find_words(texts)
            labels = label_words(words, model)
            row = np.repeat(np.arange(len(texts)), np.diff(words.upto))
            share = np.bincount(row * len(names) + labels, words.sizes, len(texts) * len(names)).reshape(len(texts), -1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = lettered & (share.sum(1) > 0) & bool(model.languages)
            main = np.where(known, share.argmax(1), len(names) - 1)
            score = np.where(known, share.max(1) / np.maximum(1, share.sum(1)), 0.0)
            change = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[change]], pa.string()), pa.array(np.diff(change, append=len(labels)))], ["lang", "n_words"])
            offsets = np.searchsorted(row[change], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[main], pa.string()), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), spans)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, n_words: long>>")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, with a flag on those whose labels were not learned from."""
    docs = documents(spark, base)
    labelled = docs.where((fold(3) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, LABELLED_ROWS / max(1, labelled.select("doc_id").count()))
    model = learn_languages(labelled.where(unit_random("doc_id") <= share))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
