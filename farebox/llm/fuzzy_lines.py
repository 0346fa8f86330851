"""Removing repeated lines, also slightly edited ones.

A line becomes the set of its character shingles: the ``SHINGLE`` characters from every
position on, so scripts without spaces count like others. The hash range has ``PARTS`` parts, and the
lowest hashes of ``BAND`` successive parts make a band, in which lines meet. Two lines at the least
similarity share no band in fewer than 1 of 100 cases, more similar ones far more rarely.

Links are sought in three passes. The first compares each line only with the hub of its
bands, which joins most copies. The second finds all lines of a band that are still in
different components and may be similar; crowded bands are dealt into blocks, and two blocks
meet at a time. Of these pairs it verifies the closest one of each line. The third verifies
those whose lines are in different components even then. Verifying means the exact Jaccard similarity. A distributed
union-find joins the links, and one line of each component stays: the first by document
id and position.

A line's sketch has a bit for each part of the hash range, set where the part holds an odd number
of shingles. Each shingle that only one of two lines has changes one bit, so the sketches of
similar lines differ in few bits, and other pairs are left out without their texts.

Shingles are hashed with numpy, many lines at a time; everything else is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import components, documents, marked, stored
from farebox.llm.tokens import small_slices
from farebox.llm.words import STEP, mixed
from farebox.session import keeps_result_only

SHINGLE = 8
BAND = 3           # lowest hashes that lines of one band share
PARTS = 8 * BAND   # of the hash range, each with a lowest hash
SKETCH_BITS = 512
SIMILARITY = 0.8
BLOCK = 1_000      # lines of one band in a block, on average
SLICE_BYTES = 500_000  # of lines at once, since hashing takes some forty times the memory
HASH_BITS = 52
MOST_LINES = 1 << (64 - HASH_BITS)
LETTER = r"\p{L}"   # lines without one, such as blank ones and rules, always stay


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut to what ``line_shingles`` takes at once."""
    for batch in small_slices(batches, column, SLICE_BYTES):
        for start in range(0, batch.num_rows, MOST_LINES):
            yield batch.slice(start, MOST_LINES)


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of the character shingles of up to ``MOST_LINES`` lines, and the number of the line of each.

    Sorted by line and hash. A line shorter than a shingle is one shingle.
    """
    gap = "\0" * (SHINGLE - 1)
    lower = pc.utf8_lower(lines)
    total = np.frombuffer((gap.join(lower.to_pylist()) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    step, width = np.array([STEP]), 1
    while width < SHINGLE:  # two neighbours make one of twice the width
        total = total[:-width] * step + total[width:]
        step, width = step * step, 2 * width
    lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.maximum(1, lengths - len(gap))
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    hashes = total[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
    keys = np.sort(_keyed(mixed(hashes) >> np.uint64(64 - HASH_BITS), np.repeat(np.arange(len(lines)), sizes)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys & np.uint64((1 << HASH_BITS) - 1), (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def _keyed(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Each hash with a number in the bits above it, so that one sort orders many sets."""
    return hashes | numbers.astype(np.uint64) << np.uint64(HASH_BITS)


def _bands(hashes: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """The keys of the bands of each of ``n`` lines."""
    part = of * PARTS + (hashes * np.uint64(PARTS) >> np.uint64(HASH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    lowest, source = np.zeros(n * PARTS, np.uint64), np.full(n * PARTS, 2 * PARTS)
    lowest[part[first]], source[part[first]] = hashes[first], part[first] % PARTS
    # An empty part takes the hash of the next one that has any; after the last comes the first.
    source = source.reshape(n, PARTS)
    following = np.minimum.accumulate(np.hstack([source, source + PARTS])[:, ::-1], axis=1)[:, :PARTS - 1:-1]
    lowest = np.take_along_axis(lowest.reshape(n, PARTS), following % PARTS, axis=1).reshape(n, -1, BAND)
    keys = np.zeros(lowest.shape[:2], np.uint64)
    for k in range(BAND):
        keys = mixed(keys + lowest[:, :, k] + STEP)
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of shingles, the bands and the sketch of each line."""
    for batch in _slices(batches, "line"):
        n = batch.num_rows
        hashes, of = line_shingles(batch.column("line"))
        bit = of * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = (np.bincount(bit, minlength=n * SKETCH_BITS) % 2).astype(np.uint8)
        columns = [pa.array(list(rows)) for rows in (_bands(hashes, of, n), np.packbits(odd).view(np.int64).reshape(n, -1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_key"), pa.array(np.bincount(of, minlength=n), pa.int32()), *columns],
            ["line_key", "n_shingles", "bands", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose lines ``x`` and ``y`` have similar enough sets of shingles."""
    for batch in _slices(batches, "x"):
        n, sides = batch.num_rows, []
        for column in ("x", "y"):
            lines = batch.column(column).dictionary_encode()  # a line that stands in many pairs is hashed once
            hashes, of = line_shingles(lines.dictionary)
            ends = np.searchsorted(of, np.arange(len(lines.dictionary) + 1))
            line = lines.indices.to_numpy()
            sizes = np.diff(ends)[line]
            places = np.arange(sizes.sum()) + np.repeat(ends[line] - np.cumsum(sizes) + sizes, sizes)
            sides.append((_keyed(hashes[places], np.repeat(np.arange(n), sizes)), sizes))
        (x, n_x), (y, n_y) = sides
        both = np.sort(np.concatenate([x, y]))
        shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(HASH_BITS)).astype(np.int64), minlength=n)
        yield batch.select(["a", "b"]).filter(pa.array(shared >= SIMILARITY * (n_x + n_y - shared)))


def _differing() -> Column:
    """In how many bits the sketches of lines ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i))))
                for i in range(SKETCH_BITS // 64)), F.lit(0))


def _alike() -> Column:
    """Whether lines ``a`` and ``b`` may be similar enough by their set sizes and sketches."""
    fits = F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    return fits & (_differing() * (1 + SIMILARITY) <= (F.col("n_a") + F.col("n_b")) * (1 - SIMILARITY) + 1e-6)  # for rounding


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumnsRenamed({"line_key": name, "n_shingles": f"n_{name}"} | {c: f"{c}_{name}" for c in ("sketch", "of", "block")})


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with a letter, with its document, position and hash."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(LETTER)).withColumn("line_key", F.xxhash64("line")))


@keeps_result_only("lines")
def similar_lines(docs: DataFrame) -> DataFrame:
    """Links between different lines: their hashes ``a`` and ``b``."""
    hashes = _lines(docs).select("line_key", "line").mapInArrow(
        _signed, "line_key long, n_shingles int, bands array<long>, sketch array<long>")
    signed = stored(hashes.dropDuplicates(["line_key"]), "lines")
    banded = signed.select("line_key", F.explode(F.array_distinct("bands")).alias("band"))
    signed = signed.drop("bands")
    # Counted and joined back, so that a band of very many lines is folded before the shuffle.
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("n_lines")).where("n_lines > 1"), "lines")
    met = stored(banded.join(shared, "band"), "lines")
    hubs = _with_hubs(met, signed)
    links = _verified(hubs, _texts(hubs, docs))
    apart = _apart(met, signed, components(links))
    texts = _texts(apart, docs)
    links = links.unionAll(_verified(_closest(apart), texts))
    return links.unionAll(_verified(_still_apart(apart, components(links)), texts))


@keeps_result_only("lines")
def _with_hubs(met: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs of each line with the hub of each of its bands, the line there that meets most others.

    Among edited copies of one text that is mostly the text itself, which is closer to every copy than they are to each other.
    """
    weights = stored(met.groupBy("line_key").agg(F.sum("n_lines").alias("n_met")), "lines")
    hubs = stored(met.join(weights, "line_key").groupBy("band").agg(
        F.max_by("line_key", F.struct("n_met", "line_key")).alias("hub")), "lines")
    pairs = met.join(hubs, "band").where("line_key <> hub").select(
        F.least("line_key", "hub").alias("a"), F.greatest("line_key", "hub").alias("b")).distinct()
    return pairs.join(_side(signed, "a"), "a").join(_side(signed, "b"), "b").where(_alike()).select("a", "b")


@keeps_result_only("lines")
def _apart(met: DataFrame, signed: DataFrame, joined: DataFrame) -> DataFrame:
    """All pairs of lines that meet in a band, are in different components and may be similar, and how far they differ."""
    placed = stored(met.join(joined, F.col("line_key") == F.col("node"), "left").select(
        "band", "line_key", F.coalesce("component", "line_key").alias("of")), "lines")
    mixed = stored(placed.groupBy("band").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
                   .where("low < high").drop("low", "high"), "lines")
    rows = stored(placed.join(mixed, "band").join(signed, "line_key"), "lines")

    def pairs(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
        return first.join(second, keys).where((F.col("of_a") < F.col("of_b")) & _alike()).select("a", "b", _differing().alias("differing"))

    # Both sides of a band in one block are the same rows, which are shuffled once.
    small = rows.where("n_blocks = 1").drop("n_blocks")
    crowded = rows.where("n_blocks > 1").withColumn("block", F.pmod("line_key", "n_blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    first, second = _side(crowded, "a").withColumn("block_b", every), _side(crowded, "b").withColumn("block_a", every)
    return pairs(_side(small, "a"), _side(small, "b"), ["band"]).unionAll(
        pairs(first, second, ["band", "block_a", "block_b"])).distinct()


def _closest(pairs: DataFrame) -> DataFrame:
    """The pair of each line with the line that differs least from it."""
    near = [pairs.groupBy(F.col(line).alias("line")).agg(F.min(F.struct("differing", F.col(other).alias("other"))).alias("best"))
            for line, other in (("a", "b"), ("b", "a"))]
    best = near[0].unionAll(near[1]).groupBy("line").agg(F.min("best").alias("best"))
    return best.select(F.least("line", "best.other").alias("a"), F.greatest("line", "best.other").alias("b")).distinct()


def _still_apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose lines are in different components."""
    for line in ("a", "b"):
        named = joined.select(F.col("node").alias(line), F.col("component").alias(f"of_{line}"))
        pairs = pairs.join(named, line, "left").withColumn(f"of_{line}", F.coalesce(f"of_{line}", line))
    return pairs.where("of_a <> of_b").select("a", "b")


@keeps_result_only("lines")
def _texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The text ``line`` of every line in ``pairs``. Only these lines are shuffled, not whole documents."""
    wanted = stored(pairs.select("a").distinct().unionAll(pairs.select("b").distinct()).distinct().toDF("line_key"), "lines")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).withColumn("line_key", F.xxhash64("line"))
    found = marked(lines, wanted, ["line_key"]).where("is_marked").groupBy("line_key").agg(F.first("line").alias("line"))
    return found.join(wanted, "line_key", "left_semi")


@keeps_result_only("lines")
def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    # Texts are joined, not sets, which take many times the room.
    both = (pairs.join(texts.withColumnsRenamed({"line_key": "a", "line": "x"}), "a")
            .join(texts.withColumnsRenamed({"line_key": "b", "line": "y"}), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long")


@keeps_result_only("lines")
def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: ``doc_id`` and the positions ``line_nos``, for documents that have any.

    Null and empty texts have no lines to remove. Rows repeated under one id count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    lines = stored(_lines(docs).select("doc_id", "line_no", "line_key").distinct(), "lines")
    joined = components(similar_lines(docs))
    named = stored(lines.join(joined, F.col("line_key") == F.col("node"), "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_key").alias("of")), "lines")
    groups = stored(named.groupBy("of").agg(F.min(F.struct("doc_id", "line_no")).alias("stays"), F.count("*").alias("n"))
                    .where("n > 1"), "lines")
    extra = named.join(groups, "of").where(F.struct("doc_id", "line_no") != F.col("stays"))
    return extra.groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("line_nos"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; all other columns stay, and so does every document."""
    extra = repeated_lines(docs)
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(extra, "doc_id", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, place: ~F.array_contains("line_nos", place))
    text = F.when(F.col("line_nos").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines every document has, and which of them repeat a line that stays elsewhere."""
    docs = documents(spark, base)
    counts = docs.select("doc_id", F.when(F.length("text") > 0, F.size(F.split("text", "\n"))).otherwise(0).alias("n_lines"))
    extra = repeated_lines(docs)
    removed = F.coalesce("line_nos", F.array().cast("array<int>"))
    return counts.join(extra, "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))
