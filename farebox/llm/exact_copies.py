"""Exact copies by radix partitioning on the bytes of the texts.

Documents are split into groups by successive stretches of their bytes, most
significant first. A group stops splitting when it holds one document or when
its texts have ended; documents that end together in one group are equal byte
for byte, so no digest decides equality. Stretches widen from step to step,
which bounds the number of steps by the logarithm of the longest text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, marked, stored
from farebox.session import keeps_result_only

FIRST_WIDTH = 64
WIDENING = 64
KEY = ["group_id", "n_left", "stretch"]


@keeps_result_only("copies")
def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts it belongs to.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. A row without an
    id counts in its group but never stays, unless no row there has an id; then
    ``keep_id`` is null. Rows repeated under one id are all reported alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.lit(0).cast("long").alias("group_id"), text.cast("binary").alias("rest"))
    width, finished = FIRST_WIDTH, []
    while True:
        rows = _split(rows, width)
        finished.append(rows.where("rest IS NULL"))
        rows = rows.where("rest IS NOT NULL")
        if rows.isEmpty():
            break
        width *= WIDENING
    found = reduce(DataFrame.unionAll, finished)
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Splits every group by its next ``width`` bytes; finished rows lose ``rest``.

    The groups are counted first, with partial counts before the shuffle, and
    stored. The join of rows to counts can then split a group that holds a
    large share of all rows. Rows that are alone in their group are told apart first, so their texts are never shuffled.
    """
    rows = rows.select(
        "doc_id", "text_sha256", "group_id", F.octet_length("rest").alias("n_left"),
        F.substring("rest", 1, width).alias("stretch"),
        F.expr(f"substring(rest, {width + 1})").alias("tail"))
    groups = stored(rows.groupBy(*KEY).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").withColumn("next_id", F.monotonically_increasing_id()), "copies")
    placed = marked(rows, groups, KEY)
    alone = placed.where("NOT is_marked").select(
        "doc_id", "text_sha256", F.lit(None).cast("long").alias("group_id"), F.lit(None).cast("binary").alias("rest"),
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    unfinished = F.col("group_size").isNotNull() & (F.col("n_left") > width)
    joined = placed.where("is_marked").join(groups, KEY, "left").select(
        "doc_id", "text_sha256", F.col("next_id").alias("group_id"),
        F.when(unfinished, F.col("tail")).alias("rest"),
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
    return stored(joined.unionAll(alone), "copies")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts of every document; the largest id of a group stays."""
    return find_copies(documents(spark, base))
