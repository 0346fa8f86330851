"""Packing documents into as few training sequences as possible, cutting only those longer than a sequence.

Pieces of equal length are interchangeable, so the packing is decided on their
counts alone: one number for each length up to the capacity, however large the corpus.
Pieces above a third of the capacity go first. At most two of them fit one
sequence, so each is matched, longest first, with the longest other that fits.
Shorter pieces then go, longest first, where the least room is left. The plan
says which ranks of which length go where, and each piece looks up its rank.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.byte_tokens import byte_encoder
from farebox.llm.common import documents, stored
from farebox.llm.tokens import small_slices

CAPACITY = 1024
END_ID = 2
RANKS = 1 << 50  # more pieces of one length than any corpus has


class Places(NamedTuple):
    """Where pieces of one length go, from rank ``rank`` on: ``each`` of them a sequence, from ``offset`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: Sequence[int], capacity: int = CAPACITY) -> list[Places]:
    """A place for every piece, given how many there are of each length from 0 to ``capacity``.

    Sequences filled alike are handled together, so the work depends on ``capacity`` and not on the counts.
    """
    left, given, plan = [int(c) for c in counts], [0] * (capacity + 1), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of (first sequence, sequences)
    opened = 0

    def put(length: int, sequence: int, number: int, each: int, offset: int) -> None:
        plan.append(Places(length, given[length], sequence, each, offset))
        given[length] += number * each
        left[length] -= number * each

    longest_small = capacity // 3
    for length in range(capacity, longest_small, -1):
        while left[length]:
            fits = range(min(length, capacity - length), longest_small, -1)
            other = next((n for n in fits if left[n] > (n == length)), 0)
            number = min(left[length], left[other]) if other else left[length]
            if other == length:
                number = left[length] // 2
            put(length, opened, number, 1, 0)
            if other:
                put(other, opened, number, 1, length)
            gaps[capacity - length - other].append((opened, number))
            opened += number

    for length in range(longest_small, 0, -1):
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                gap, number = capacity, -(-left[length] // (capacity // length))
                gaps[gap].append((opened, number))
                opened += number
            first, size = gaps[gap].pop()
            # One sequence takes as many as fit before another comes to have the least room.
            each = min(gap // length, left[length])
            number = min(size, left[length] // each)
            put(length, first, number, each, capacity - gap)
            gaps[gap - each * length].append((first, number))
            if number < size:
                gaps[gap].append((first + number, size - number))
    return plan


def cut_documents(docs: DataFrame, vocabularies: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents as token ids, those longer than ``capacity`` cut into full pieces after a shorter first one.

    ``place`` counts the pieces of equal ``length`` that the same ``task`` made before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in small_slices(batches, "text"):
            coded = [np.append(ids, np.uint32(END_ID)) for ids in byte_encoder(vocabularies).encode(batch.column("text"))]
            sizes = np.array([len(ids) for ids in coded])
            pieces = -(-sizes // capacity)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = np.repeat(sizes - (pieces - 1) * capacity, pieces) + piece * capacity
            start = np.maximum(end - capacity, 0) * (piece > 0)
            length = end - start
            order = np.argsort(length, kind="stable")
            place = np.empty_like(length)
            place[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            place += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            owner = np.repeat(np.arange(len(coded)), pieces)
            ids = [coded[o][s:e].tobytes() for o, s, e in zip(owner, start, end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), task, np.int32)), pa.array(place)],
                ["doc_id", "piece", "start", "length", "ids", "task", "place"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, task int, place long")


def fill_sequences(docs: DataFrame, vocabularies: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in the sequences.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``,
    ``ids`` (little-endian 32-bit ids), ``sequence_id`` and ``offset`` in the sequence. Each document ends with ``END_ID``,
    so one with an empty or null text has one token. Rows are packed one by one: repeated rows and rows
    without a ``doc_id`` too. ``vocabularies`` is the folder of the vocabulary files, which every executor needs.
    """
    pieces = stored(cut_documents(docs, vocabularies, capacity), "pieces")
    counts = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = sorted(plan_sequences([totals.get(n, 0) for n in range(capacity + 1)], capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("first") + F.col("place")).alias("rank"))
    columns = np.array(plan, np.int64).reshape(-1, len(Places._fields)).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = columns
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(lengths * RANKS + ranks, length * RANKS + rank, "right") - 1
            further, within = np.divmod(rank - ranks[row], each[row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[row] + further), pa.array(offsets[row] + within * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def best_fit_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the fewest sequences, with a checksum of its ids."""
    return fill_sequences(documents(spark, base), os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
