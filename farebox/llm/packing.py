"""Packing documents into training sequences with their lexical neighbours.

Documents are first put in an order in which those that share rare words lie together,
wherever they were in the table. They are then indexed in shards: an inverted index from token ids to the
documents that hold them, scored by BM25. Each sequence starts with one
document and is filled with the best-scoring documents that are still unused.
The one that overflows is cut, and its rest starts the next sequence. So all
sequences are full but for the last of a task, which is cut at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, stored
from farebox.llm.ngram_join import COUNTERS_BITS, common_shingles
from farebox.llm.tokens import encoder, small_slices, vocabulary_path
from farebox.llm.words import HASHED_BYTES, word_hashes

WINDOW = 4096
END_ID = 2
SHARD_TOKENS = 2_000_000
KEPT = 0.8         # of the indexed documents; with fewer unused ones the index drops the rest
K1, B = 1.2, 0.75  # the usual constants of BM25

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass
class Rest:
    """The part of a document that is not packed yet."""

    doc_id: int | None
    ids: np.ndarray
    start: int = 0

    def __len__(self) -> int:
        return len(self.ids) - self.start


class Neighbours:
    """BM25 over the documents of one shard."""

    def __init__(self, docs: list[Rest]):
        sizes = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), sizes)
        keys, counts = np.unique(np.concatenate([d.ids[d.start:] for d in docs]).astype(np.int64) * len(docs) + owner,
                                 return_counts=True)
        self.docs = keys % len(docs)
        terms = keys // len(docs)
        first = np.flatnonzero(np.diff(terms, prepend=-1))
        self.ends = np.append(first, len(keys))
        df = np.diff(self.ends)
        idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5))
        term_no = np.repeat(np.arange(len(first)), df)
        self.scores = idf[term_no] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[self.docs] / sizes.mean()))
        # Terms of each document; a term that no other document has finds nothing.
        useful = np.flatnonzero(df[term_no] > 1)
        order = useful[np.argsort(self.docs[useful], kind="stable")]
        self.terms, self.of = term_no[order], np.searchsorted(self.docs[order], np.arange(len(docs) + 1))
        self.n = len(docs)

    def ranked(self, doc: int) -> np.ndarray:
        """All documents of the shard, best neighbours of ``doc`` first."""
        terms = self.terms[self.of[doc]:self.of[doc + 1]]
        if not len(terms):
            return np.arange(self.n)
        postings = [slice(a, b) for a, b in zip(self.ends[terms].tolist(), self.ends[terms + 1].tolist(), strict=True)]
        # Joined as bytes, which takes half the time for hundreds of short stretches.
        docs, scores = (b"".join([whole[s] for s in postings]) for whole in map(memoryview, (self.docs, self.scores)))
        total = np.bincount(np.frombuffer(docs, np.int64), np.frombuffer(scores), self.n)
        return np.argsort(-total, kind="stable")

    def keep(self, unused: np.ndarray) -> None:
        """Forgets the postings of used documents. The scores of the others stay the same."""
        kept = unused[self.docs]
        self.ends = np.append(0, np.cumsum(kept))[self.ends]
        self.docs, self.scores = self.docs[kept], self.scores[kept]


def fill_sequences(docs: list[Rest]) -> Iterator[list[tuple[Rest, int, int]]]:
    """Full sequences as lists of (document, start, length); ``docs`` is left with what fills none."""
    unused, index = np.ones(len(docs), bool), Neighbours(docs)
    left = sum(map(len, docs))
    seed, place, indexed = 0, 0, len(docs)
    while left >= WINDOW:
        if not unused[seed]:
            place += int(np.argmax(unused[place:]))
            seed = place
        room, pieces, queue = WINDOW, [], iter([seed])
        if len(docs[seed]) < WINDOW:
            if (n_unused := np.count_nonzero(unused)) < KEPT * indexed:
                index.keep(unused)
                indexed = n_unused
            ranked = index.ranked(seed)
            queue = chain([seed], ranked[unused[ranked] & (ranked != seed)])
        while room:
            seed = next(queue)
            doc = docs[seed]
            n = min(room, len(doc))
            pieces.append((doc, doc.start, n))
            doc.start += n
            room -= n
            unused[seed] = len(doc) > 0
        left -= WINDOW
        yield pieces
    docs[:] = [d for d in docs if len(d)]


def last_sequences(docs: list[Rest]) -> Iterator[list[tuple[Rest, int, int]]]:
    """What is left, in sequences whose lengths are powers of two, longest first."""
    left = sum(map(len, docs))
    rest = iter(docs)
    doc = next(rest, None)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        pieces = []
        while room:
            while not len(doc):
                doc = next(rest)
            n = min(room, len(doc))
            pieces.append((doc, doc.start, n))
            doc.start += n
            room -= n
        yield pieces


def related_together(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, dealt and sorted so that documents with common rare words are neighbours.

    Every word that several documents have gets a random number, the lower the rarer it is. Documents are
    sorted by the two lowest numbers of their words: a weighted MinHash, equal the more often the more
    they share. Ranges of that order are the partitions, so a very common key is split.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = common_shingles(docs, 1)
    level = np.full(1 << COUNTERS_BITS, -1, np.int8)
    level[list(common)] = list(common.values())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.random.default_rng(1).exponential(size=len(level)) / (level.max() + 1.0 - level) ** 2
        numbers[level < 0] = np.inf
        for batch in small_slices(batches, "text", HASHED_BYTES):
            hashes, upto = word_hashes(batch.column("text"))
            found = numbers[(hashes >> np.uint64(64 - COUNTERS_BITS)).astype(np.int64)]
            lowest = np.full((2, len(batch)), np.inf)
            filled = np.flatnonzero(np.diff(upto))
            for row in lowest if len(filled) else ():
                row[filled] = np.minimum.reduceat(found, upto[filled])
                found[found == np.repeat(row, np.diff(upto))] = np.inf
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *map(pa.array, lowest)],
                                             ["doc_id", "text", "first", "second"])

    keyed = stored(docs.mapInArrow(describe, "doc_id long, text string, first double, second double"), "packing")
    order = ["first", "second", F.xxhash64("doc_id")]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of all sequences; every token of ``docs`` lies in exactly one.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each document ends with
    ``END_ID``, so one with an empty or null text has one token.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        pool: list[Rest] = []

        def rows(sequences):
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, n in pieces:
                    out.append((doc.doc_id, start, n, doc.ids[start:start + n].tobytes(), len(doc.ids), sequence, offset))
                    offset += n
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), PIECES, strict=True)], schema=PIECES) if out else None

        waiting = 0
        for batch in small_slices(batches, "text"):
            coded = encoder(vocabulary).encode(batch.column("text"))
            pool += [Rest(d, np.append(ids, np.uint32(END_ID)))
                     for d, ids in zip(batch.column("doc_id").to_pylist(), coded, strict=True)]
            waiting += sum(map(len, coded))
            if waiting >= SHARD_TOKENS:
                yield rows(fill_sequences(pool))
                waiting = 0
        if pool:
            for end in (rows(fill_sequences(pool)), rows(last_sequences(pool))):
                if end is not None:
                    yield end

    return related_together(docs).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return with_checksums(pack_documents(documents(spark, base), vocabulary_path()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the unsigned CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
