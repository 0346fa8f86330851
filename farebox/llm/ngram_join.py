"""Groups of documents that share most of their word n-grams, by a grouped prefix join.

Each text becomes the set of its distinct shingles, put in one order that all documents
share, rare ones first. Two sets that are alike enough must have a shingle in common
among the first few of each, the prefix. So only prefixes are joined:

* equal sets count once, and sets with the same prefix and size form one group;
* groups meet where their prefixes share a shingle and their sizes allow a link;
* the members of groups that met are compared by their profiles, and then by their whole sets.

A profile counts a set's shingles in each part of the hash range. Two profiles differ by no more than
the sets do, so a pair whose profiles differ too much is left out before any text is moved.

Links are sought in two passes. The first compares each set only with the leader of its
group and the hubs of its shingles, which joins most copies. The second compares just those
members of groups that met that are still in different components. No link between components is
missed, and copies never meet in all pairs. Where very many sets share a shingle, they are
dealt into blocks, and each task compares the profiles of two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import components, documents, marked, stored
from farebox.llm.tokens import small_slices
from farebox.llm.words import HASHED_BYTES, mixed, shingles, word_hashes
from farebox.session import keeps_result_only

COUNTERS_BITS = 20  # shingles are counted in so many bits' worth of shared counters
PARTS = 64          # a set's profile counts its shingles in so many parts of the hash range
CROWD = 60          # sets that share a shingle from which they are compared in blocks
BLOCK = 200_000     # shingles of all sets in one block, on average


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    hashes, upto = word_hashes(texts)
    for start, end in zip(upto[:-1], upto[1:], strict=True):
        yield shingles(hashes[start:end], words)


def common_shingles(docs: DataFrame, words: int) -> dict[int, int]:
    """Counters with far more shingles than chance gives them, and how far they stand out (powers of two).

    A fixed number of counters covers all documents. They only decide the order of
    shingles: what they miss costs time, never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS_BITS, np.int64)
        for batch in small_slices(batches, "text", HASHED_BYTES):
            for found in _sets(batch.column("text"), words):
                np.add.at(total, (found >> np.uint64(64 - COUNTERS_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")), "ngrams")
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / (1 << COUNTERS_BITS)
    least = mean + 6 * math.sqrt(mean) + 6
    return {r["counter"]: int(math.log2(r["n"] - mean)) for r in counts.where(F.col("n") > least).collect()}


def shingle_sets(docs: DataFrame, words: int, percent: int, common: dict[int, int]) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key``, ``prefix`` and ``profile`` of every row."""
    level = np.zeros(1 << COUNTERS_BITS, np.uint8)
    level[list(common)] = list(common.values())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", HASHED_BYTES):
            sizes, keys, prefixes, profiles = [], [], [], []
            for found in _sets(batch.column("text"), words):
                n = len(found)
                rank = level[(found >> np.uint64(64 - COUNTERS_BITS)).astype(np.int64)]
                ordered = found[np.argsort(rank, kind="stable")]
                sizes.append(n)
                keys.append(np.array([found.sum(), np.bitwise_xor.reduce(mixed(found))], np.uint64).tobytes() if n else None)
                prefixes.append(ordered[:n - -(-n * percent // 100) + 1].view(np.int64))
                profiles.append(np.bincount((found % np.uint64(PARTS)).astype(np.int64), minlength=PARTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(profiles, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set_key", "prefix", "profile"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, prefix array<long>, profile array<int>")


@keeps_result_only("ngrams")
def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose whole sets are alike enough.

    Texts are brought together, not sets, which take about twice the room.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "x", HASHED_BYTES):
            sides = []
            for column in ("x", "y"):  # a text that stands in many pairs is hashed once
                texts = batch.column(column).dictionary_encode()
                sets = list(_sets(texts.dictionary, words))
                sides.append([sets[i] for i in texts.indices.to_pylist()])
            keep = []
            for x, y in zip(*sides, strict=True):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ngrams")
    texts = marked(docs, wanted, ["doc_id"]).where("is_marked")
    first, second = (texts.select(F.col("doc_id").alias(name), F.col("text").alias(text)) for name, text in (("a", "x"), ("b", "y")))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


@keeps_result_only("similar-documents")
def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with its set size and the component of documents it is linked to.

    Two documents link when the Jaccard similarity of their shingle sets is at least ``percent``.
    Columns: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    A text of fewer than ``words`` words is one shingle. A null or empty text has
    none and links to nothing. Rows repeated under one id share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(shingle_sets(docs, words, percent, common_shingles(docs, words)), "ngrams")
    key = ["set_key", "n_shingles"]
    distinct = found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(
        F.min("doc_id").alias("set_id"), F.first("prefix").alias("prefix"), F.first("profile").alias("profile"))
    # One row for each group of sets with equal prefix and size; its smallest set leads it.
    group = Window.partitionBy("group_key", "n_shingles").orderBy("set_id")
    members = distinct.withColumn("group_key", F.xxhash64("prefix"))
    members = stored(members.withColumns({"group_id": F.first("set_id").over(group), "before": F.lag("set_id").over(group)}), "ngrams")
    prefixes = members.where("before IS NULL").select("group_id", "n_shingles", F.explode("prefix").alias("shingle"))
    # Counted and joined back, so that a shingle of very many groups is folded before the shuffle.
    repeated = stored(prefixes.groupBy("shingle").agg(F.count("*").alias("n_groups")).where("n_groups > 1"), "ngrams")
    shared = stored(prefixes.join(repeated, "shingle"), "ngrams")
    nearby = stored(_near(_nearby(members, shared, percent), members, percent), "ngrams")

    links = _verified(nearby, docs, words, percent)
    joined = components(links)

    rows = stored(_apart(members, shared, joined), "ngrams")
    pairs = _pairs(rows.where(F.col("n_sets") < CROWD), percent).unionAll(
        _pairs_in_blocks(rows.where(F.col("n_sets") >= CROWD), percent))
    links = links.unionAll(_verified(stored(pairs.distinct(), "ngrams"), docs, words, percent))
    joined = components(links)
    named = members.join(joined, F.col("set_id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "set_id").alias("component_id"))
    return found.select("doc_id", *key).join(stored(named, "ngrams"), key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _nearby(members: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """A few pairs for each set that likely link: its group's leader, and where its prefix meets others, the hub.

    The hub of a shingle is the group there whose prefix has most shingles in common with others. Among edited
    copies of one text that is the text itself, which is closer to every copy than they are to each other.
    """
    met = stored(shared.groupBy("group_id").agg(F.count("*").alias("n_met")), "ngrams")
    hub = F.struct("n_met", -F.col("group_id"))
    best = stored(shared.join(met, "group_id").groupBy("shingle").agg(
        F.max_by(F.struct("group_id", "n_shingles"), hub).alias("hub")), "ngrams")
    hubs = shared.join(best, "shingle")
    fits = F.least("n_shingles", "hub.n_shingles") * 100 >= F.greatest("n_shingles", "hub.n_shingles") * percent
    with_hub = hubs.where(fits & (F.col("group_id") != F.col("hub.group_id"))).select(
        F.least("group_id", "hub.group_id").alias("a"), F.greatest("group_id", "hub.group_id").alias("b")).distinct()
    return members.where("before IS NOT NULL").select(F.col("group_id").alias("a"), F.col("set_id").alias("b")).unionAll(with_hub)


def _apart(members: DataFrame, shared: DataFrame, joined: DataFrame) -> DataFrame:
    """The sets at each place, a shared shingle or an equal prefix, where sets of different components meet."""
    placed = stored(members.join(joined, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "group_id", "n_shingles", F.coalesce("component", "set_id").alias("component")), "ngrams")
    at_shingle = shared.select("group_id", F.col("shingle").alias("place")).join(placed, "group_id")
    in_group = placed.select("group_id", F.col("group_id").alias("place"), "set_id", "n_shingles", "component")
    rows = stored(at_shingle.unionByName(in_group).drop("group_id"), "ngrams")
    places = rows.groupBy("place").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_sets"),
        F.ceil(F.sum("n_shingles") / BLOCK).alias("n_blocks")).where("low < high")
    return rows.join(stored(places.drop("low", "high"), "ngrams"), "place").join(members.select("set_id", "profile"), "set_id")


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` may be alike enough by their sizes and profiles."""
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    apart = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    return fits & (apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))


def _near(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose profiles allow a link."""
    for name in ("a", "b"):
        pairs = pairs.join(members.select(
            F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("profile").alias(f"profile_{name}")), name)
    return pairs.where(_may_link(percent)).select("a", "b")


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that meet at a place and may link."""

    def side(name: str) -> DataFrame:
        return rows.select("place", F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                           F.col("component").alias(f"of_{name}"), F.col("profile").alias(f"profile_{name}"))

    return side("a").join(side("b"), "place").where((F.col("of_a") < F.col("of_b")) & _may_link(percent)).select("a", "b")


def _pairs_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """The same at crowded places, where two blocks of sets meet at a time."""

    def compare(table: pa.Table) -> pa.Table:
        ids, component, sizes = (table.column(c).to_numpy() for c in ("set_id", "component", "n_shingles"))
        profiles = table.column("profile").combine_chunks().flatten().to_numpy().reshape(-1, PARTS)
        found, counts = np.unique(component, return_counts=True)
        firsts, seconds = [ids[:0]], [ids[:0]]
        # Every pair of components has a set outside the largest.
        for i in np.flatnonzero(component != found[np.argmax(counts)]):
            fits = np.flatnonzero((100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])) & (component != component[i]))
            apart = np.abs(profiles[fits] - profiles[i]).sum(axis=1)
            near = ids[fits[apart * (100 + percent) <= (sizes[fits] + sizes[i]) * (100 - percent)]]
            firsts.append(np.minimum(near, ids[i]))
            seconds.append(np.maximum(near, ids[i]))
        return pa.table({"a": np.concatenate(firsts), "b": np.concatenate(seconds)})

    block = F.pmod(F.xxhash64("set_id"), "n_blocks")
    met = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "place", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "set_id", "component", "n_shingles", "profile")
    return met.groupBy("place", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return similar_documents(documents(spark, base), words=3, percent=90)
