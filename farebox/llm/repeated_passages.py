"""Removing passages that occur more than once, by a suffix array over what may repeat.

A byte goes when some string of ``LENGTH`` bytes covers it that also starts anywhere else in
the corpus. Every such string holds an anchor: the stretch of half its length whose hash
is lowest. Equal strings have equal anchors at the same place, so only anchors that occur
twice matter, with the bytes around them that any string through the anchor can reach.

Where all those bytes are equal too, everything there repeats. The others, the edges of
repeated passages, are sorted in suffix arrays, and neighbours there with a common prefix
of ``LENGTH`` bytes repeat. The arrays are built in two stages: suffixes smaller than their
successor are sorted directly, the rest are induced by scanning the buckets of first bytes.
An anchor with very many different surroundings would not fit one array; there the
strings themselves are counted by hash, over as many tasks as it takes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, stored
from farebox.llm.tokens import small_slices
from farebox.llm.words import STEP, mixed, text_bytes

LENGTH = 400
ANCHOR = LENGTH // 2
SLICE = 2_000_000   # bytes hashed at once
SORTED = 400_000    # bytes from which a suffix array takes no further group of contexts
CROWD = 500         # contexts of one anchor from which their strings are counted instead


def stretch_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on, from hashes of half as many."""
    found, width = mixed(data.astype(np.uint64) + STEP), 1
    while width < size:
        step = min(width, size - width)
        found = mixed(found[:-step] * STEP + found[step:])
        width += step
    return found


def anchor_positions(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the lowest hash lies in each window of ``LENGTH`` bytes inside one text, leftmost first."""
    windows = LENGTH - ANCHOR + 1
    lowest, width = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < windows:
        step = min(width, windows - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    sizes = np.diff(ends) - 1 - LENGTH + 1  # a space follows each text
    inside = np.zeros(len(lowest) + 1, np.int32)
    long = sizes > 0
    np.add.at(inside, ends[:-1][long], 1)
    np.add.at(inside, ends[:-1][long] + sizes[long], -1)
    return np.unique(lowest[np.cumsum(inside[:-1]) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def find_anchors(docs: DataFrame) -> DataFrame:
    """Anchors of all texts: hash, hash of the bytes around, ``doc_id`` and where those bytes begin and end."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", SLICE):
            data, ends = text_bytes(batch.column("text"))
            if len(data) < LENGTH:
                continue
            hashes = stretch_hashes(data, ANCHOR)
            at = anchor_positions(hashes, ends)
            row = np.searchsorted(ends, at, side="right") - 1
            start, end = np.maximum(ends[row], at - ANCHOR), np.minimum(ends[row + 1] - 1, at + 2 * ANCHOR)
            whole = (start == at - ANCHOR) & (end == at + 2 * ANCHOR)
            around = np.zeros(len(at), np.uint64)
            around[whole] = mixed(hashes[at[whole] - ANCHOR] * STEP + hashes[at[whole] + ANCHOR])
            for i in np.flatnonzero(~whole):  # at the ends of a text
                digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8, key=str(at[i] - start[i]).encode())
                around[i] = int.from_bytes(digest.digest(), "little")
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                 pa.array(start - ends[row]), pa.array(end - ends[row])], ["anchor", "around", "doc_id", "start", "end"])

    return docs.mapInArrow(find, "anchor long, around long, doc_id long, start long, end long")


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffixes of ``data`` in order of their first ``LENGTH`` bytes at least."""
    n, text = len(data), data.tobytes()
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)  # last place of each run of equal bytes
    after = np.append(data[1:], np.uint8(0))[change]
    rises = np.repeat(after > data[change], np.diff(change, prepend=-1))
    rises[change[-2] + 1 if len(change) > 1 else 0:] = False  # the end is smaller than any suffix
    small = np.flatnonzero(rises)
    # Sorted by eight bytes first, as whole strings that are nearly in order need far fewer comparisons.
    eight = np.ndarray(n, ">u8", text + bytes(7), strides=(1,))[small].astype(np.uint64)
    small = sorted(small[np.argsort(eight, kind="stable")].tolist(), key=lambda i: text[i:i + LENGTH])
    small = np.array(small, np.int64)
    bounds = np.searchsorted(data[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else small[:0]
        bucket = []
        while len(wave):  # suffixes that begin with the same byte twice follow from this bucket itself
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[(data[wave] == byte) & ~rises[wave]]
        bucket.append(small[bounds[byte]:bounds[byte + 1]])
        here = np.concatenate(bucket)
        order.append(here)
        before = here[here > 0] - 1
        before = before[(data[before] > byte) & ~rises[before]]
        before = before[np.argsort(data[before], kind="stable")]
        first = np.flatnonzero(np.diff(data[before].astype(np.int16), prepend=-1))
        for part in np.split(before, first[1:]) if len(before) else []:
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def repeated_starts(data: np.ndarray, valid: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Positions whose ``LENGTH`` bytes also start at another ``place``; only ``valid`` ones have so many."""
    order = suffix_order(data)
    order = order[valid[order]]
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    same = np.arange(len(order) - 1)
    for offset in range(0, LENGTH, 8):
        same = same[eight[order[same] + offset] == eight[order[same + 1] + offset]]
    alike = np.zeros(len(order), bool)
    alike[same + 1] = True
    runs = np.flatnonzero(~alike)
    if not len(runs):
        return order
    low, high = (f.reduceat(place[order], runs) for f in (np.minimum, np.maximum))
    return np.sort(order[np.repeat(low != high, np.diff(runs, append=len(order)))])


def repeats_at_edges(contexts: DataFrame) -> DataFrame:
    """Ranges of repeated strings within ``contexts`` that have an anchor in common."""

    def search(group: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(c[3] for c in group) + bytes(8), np.uint8)
        sizes = np.array([len(c[3]) for c in group])
        first = np.cumsum(sizes) - sizes
        inner = np.arange(sizes.sum()) - np.repeat(first, sizes)
        numbers = {d: k for k, d in enumerate({c[1] for c in group})}
        base = np.array([(numbers[c[1]] << 40) + c[2] for c in group])
        valid = np.append(inner + LENGTH <= np.repeat(sizes, sizes), np.zeros(8, bool))
        found = repeated_starts(data, valid, np.append(np.repeat(base, sizes) + inner, np.zeros(8, np.int64)))
        row = np.searchsorted(first, found, side="right") - 1
        breaks = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        last = np.append(breaks[1:], len(found)) - 1
        start = np.array([c[2] for c in group])[row[breaks]] if len(found) else breaks
        return pa.RecordBatch.from_arrays(
            [pa.array([group[r][1] for r in row[breaks]], pa.int64()), pa.array(start + found[breaks] - first[row[breaks]]),
             pa.array(start + found[last[:len(breaks)]] - first[row[breaks]] + LENGTH)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "bytes")), strict=True):
                if size > SORTED and row[0] != group[-1][0]:
                    yield search(group)
                    group, size = [], 0
                group.append(row)
                size += len(row[3])
        if group:
            yield search(group)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start long, end long")


def repeats_in_crowds(contexts: DataFrame) -> DataFrame:
    """The same as ``repeats_at_edges`` for anchors with any number of contexts."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                data = [c.as_py() for c in part.column("bytes")]
                ends = np.cumsum([len(d) for d in data])
                found = stretch_hashes(np.frombuffer(b"".join(data), np.uint8), LENGTH) if ends[-1] >= LENGTH else np.zeros(0, np.uint64)
                at = np.arange(len(found))
                row = np.searchsorted(ends, at, side="right")
                first = np.append(0, ends[:-1])[row]
                inside = at + LENGTH <= ends[row]
                row, at, first = row[inside], at[inside], first[inside]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[inside].view(np.int64)), part.column("doc_id").take(pa.array(row)),
                     pa.array(part.column("start").to_numpy()[row] + at - first)], ["string", "doc_id", "start"])

    rows = stored(contexts.mapInArrow(strings, "string long, doc_id long, start long"), "passages")
    place = F.struct("doc_id", "start")
    twice = stored(rows.groupBy("string").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                   .where("low <> high").select("string"), "passages")
    return rows.join(twice, "string").select("doc_id", "start", (F.col("start") + LENGTH).alias("end")).distinct()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the byte ranges of its text that repeat, for documents that have any."""
    anchors = stored(find_anchors(docs), "passages")
    groups = stored(anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ")).where("n > 1"), "passages")
    copies = stored(anchors.join(groups, "anchor").groupBy("anchor", "around", "differ").agg(
        F.count("*").alias("n_same"), F.min(F.struct("doc_id", "start", "end")).alias("one")), "passages")
    equal = copies.where("n_same > 1").select("anchor", "around")
    whole = anchors.join(equal, ["anchor", "around"]).where(F.col("end") - F.col("start") >= LENGTH).select("doc_id", "start", "end")
    crowds = stored(copies.where("differ").groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded")), "passages")
    edges = stored(copies.where("differ").join(crowds, "anchor").select("one.*", "anchor", "crowded").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "crowded", "start", "end")).alias("edges")), "passages")
    contexts = stored(
        docs.join(edges, "doc_id").select("doc_id", F.col("text").cast("binary").alias("data"), F.explode("edges").alias("e")).select(
            "e.anchor", "e.crowded", "doc_id", "e.start",
            F.expr("substring(data, cast(e.start + 1 as int), cast(e.end - e.start as int))").alias("bytes")), "passages")
    found = (whole.unionByName(repeats_at_edges(contexts.where("NOT crowded")))
             .unionByName(repeats_in_crowds(contexts.where("crowded"))))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges"))


def remove_passages(docs: DataFrame) -> DataFrame:
    """What stays of every row of ``docs`` when repeated passages go.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes) and ``kept``
    (the other bytes). A null text counts as empty. Repeated ids count as different places with equal ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            rows = []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                text, kept, upto, spans = text or b"", [], 0, 0
                for r in ranges or []:
                    if r["start"] > upto or not spans:
                        kept.append(text[upto:r["start"]])
                        spans += 1
                    upto = max(upto, r["end"])
                kept = b"".join([*kept, text[upto:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()),
                                                                         strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranges = stored(repeated_ranges(docs), "passages")
    return docs.join(ranges, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return remove_passages(documents(spark, base)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
