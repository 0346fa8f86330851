"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import keeps_result_only, stored

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 2_000    # documents in one range of ids, on average
MOST_RANGES = 100_000
MARKS = 1 << 25


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The corpus table in folder ``base``."""
    return spark.read.parquet(f"{base}/documents.parquet")


def unit_random(*cols: Column | str) -> Column:
    """A number in [0, 1) that depends on the given columns only, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def in_id_ranges(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have a ``doc_id``, with the number of the ``range`` of ids they lie in.

    Ranges are numbered in order of id, so whatever needs that order can work on one range at a time.
    """
    docs = docs.where("doc_id IS NOT NULL").withColumn("id_key", F.col("doc_id").cast("double"))
    keys = docs.select("id_key")
    n = min(MOST_RANGES, keys.count() // RANGE_ROWS + 2)
    bounds = keys.agg(F.percentile_approx("id_key", [k / n for k in range(1, n)], 100 * n)).first()[0]
    splits = [-float("inf"), *sorted(set(bounds or [0.0])), float("inf")]
    return Bucketizer(splits=splits, inputCol="id_key", outputCol="range").transform(docs).drop("id_key")


def marked(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``is_marked``: false only for rows whose ``keys`` no row of ``wanted`` has.

    A map with a bit for the hash of each wanted key goes to all tasks, 4 MB in all however many keys there are.
    It tells most rows that need no join before anything of them is shuffled. Full maps mark more rows than need be.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(MARKS)) + 1
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    placed = rows.withColumns({"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)}).join(
        F.broadcast(bits), "bucket", "left")
    byte = F.conv(F.hex(F.expr("substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    is_set = F.expr("CAST(shiftleft(1, CAST(bit % 8 AS INT)) AS INT)").bitwiseAND(byte) > 0
    return placed.withColumn("is_marked", F.coalesce(is_set, F.lit(False))).drop("bucket", "bit", "bits")


@keeps_result_only("components")
def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (longs ``a`` and ``b``): ``node`` and ``component``, its smallest node.

    A distributed union-find. In each round every root joins the neighbour that
    comes first in a fixed random order, and links between joined roots are
    contracted, which leaves a fraction of the roots. All steps are partial
    aggregates and joins on stored tables, so a node with very many links is no bottleneck.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).unionAll(links.select("b")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    while not links.isEmpty():
        both = links.unionAll(links.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("to"))
                       .where(F.xxhash64("to") < F.xxhash64("a")).select(F.col("a").alias("from"), "to"), "links")

        def moved(df: DataFrame, name: str, moves: DataFrame = moves) -> DataFrame:
            joined = df.join(moves, F.col(name) == F.col("from"), "left")
            return joined.withColumn(name, F.coalesce("to", name)).drop("from", "to")

        roots = stored(moved(roots, "root"), "links")
        links = moved(moved(links, "a"), "b").where("a <> b")
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    names = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "links")
    return roots.join(names, "root").select("node", "component")
