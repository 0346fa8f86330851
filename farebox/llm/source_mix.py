"""Mixing sources to target weights by pivotal rounding.

Every document of a source is due the same number of copies, usually a
fraction. Pivotal rounding makes the fractions whole: two documents meet, and
a random share of words moves from one to the other until one of them is taken
whole or not at all; the other goes on to its next meeting. The words taken in
total never change, and each document keeps its due number on average.

The meetings form a tree. Documents are dealt into small groups that work
independently; each leaves one fractional document, and those form the groups
of the next level. No step sees a whole source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import WORD, documents, stored, unit_random

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5        # words taken in all, as a share of all words
MOST_COPIES = 2.0  # no document is taken more often
FAN_IN = 100       # documents that meet in one group, on average
UNIT = 1000        # parts of a word, so that moved shares add up exactly


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn. A source
    whose part would exceed ``most`` times its size stops there, and the others
    share the excess by weight. With sources ordered by how soon they fill up,
    the common part per weight is the largest that any prefix of full sources leaves.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("room", most * F.col("source_size"))
        .withColumn("part", (share * F.sum("source_size").over(everything) - before) / open_weight)
        .withColumn("target", F.least("room", F.col("weight") * F.max("part").over(everything)))
        .select("source", "source_size", "n_docs", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: ``doc_id``, ``source``, ``size`` (words; null text has none),
    ``source_size``, ``target`` and ``taken``. ``taken`` is a multiple of
    ``size``, but for at most one document of each source that fills up the
    rest of the target with its first words. Empty documents take nothing.
    Reruns agree, since chance comes from a hash of the ids.
    """
    sizes = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix")
    targets = stored(source_targets(sizes, weights, share, most), "mix")
    most_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    due = F.col("target") / F.col("source_size")
    docs_due = sizes.alias("s").join(
        targets.select(F.col("source").alias("of"), "source_size", "target"),
        F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({
            "whole": F.when(F.col("source_size") > 0, F.floor(due)).otherwise(0),
            "parts": F.when(F.col("source_size") > 0, F.round((due - F.floor(due)) * F.col("size") * UNIT))
            .otherwise(0).cast("long")})
    fixed = ["doc_id", "source", "size", "source_size", "target", "whole"]
    rounded = _round_by_meetings(docs_due.select(*fixed, "parts"), most_docs)
    return rounded.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.round(F.col("parts") / UNIT)).cast("long").alias("taken"))


def _round_by_meetings(rows: DataFrame, most_docs: int) -> DataFrame:
    """``rows`` with ``parts`` made 0 or all of the document, but for one row of each source at most."""
    names, finished = rows.columns, []
    fractional = (F.col("parts") > 0) & (F.col("parts") < F.col("size") * UNIT)
    finished.append(rows.where(~fractional))
    rows, groups, level = rows.where(fractional), most_docs, 0
    while groups > 1 or not level:
        groups, level = -(-groups // FAN_IN), level + 1
        group = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(max(groups, 1)))
        met = stored(
            rows.groupBy("source", group.alias("meeting"))
            .agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("doc_id").alias("place"), *names))).alias("members"))
            .select(_meet_in_turn(F.col("members")).alias("met")), "mix")
        finished.append(met.select(F.inline("met.done")).select(*names))
        rows = met.select("met.carried.*").select(*names)
    return reduce(DataFrame.unionAll, [*finished, rows])


def _meet_in_turn(members: Column) -> Column:
    """Folds the members of one group; ``carried`` is the one that may stay fractional."""

    def with_parts(member: Column, parts: Column) -> Column:
        return member.withField("parts", parts)

    def meet(state: Column, other: Column) -> Column:
        held = state["carried"]
        up = F.least(held["size"] * UNIT - held["parts"], other["parts"])
        down = F.least(held["parts"], other["size"] * UNIT - other["parts"])
        chance = unit_random(held["doc_id"], other["doc_id"], held["place"])
        moved = F.when(chance * (up + down) < down, up).otherwise(-down)
        held, other = with_parts(held, held["parts"] + moved), with_parts(other, other["parts"] - moved)
        settled = (held["parts"] == 0) | (held["parts"] == held["size"] * UNIT)
        return F.struct(F.when(settled, other).otherwise(held).alias("carried"),
                        F.array_append(state["done"], F.when(settled, held).otherwise(other)).alias("done"))

    start = F.struct(members[0].alias("carried"), F.slice(members, 1, 0).alias("done"))
    return F.aggregate(F.slice(members, 2, F.greatest(F.size(members) - 1, F.lit(0))), start, meet)


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as often as ``mix`` takes them; a part of a document is its first words."""
    taken = mix.select("doc_id", "size", "taken").where("taken > 0")
    copies = F.expr("sequence(1L, cast(ceil(taken / size) as long))")
    words, text = F.col("taken") - (F.col("copy") - 1) * F.col("size"), F.col("row.text")
    starts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    first_words = F.array_join(F.slice(starts, F.lit(1), (words + lead).cast("int")), "")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(taken, "doc_id").withColumn("copy", F.explode(copies))
    cut = F.when(words < F.col("size"), first_words).otherwise(text)
    return rows.select(F.col("row").withField("text", cut).alias("row")).select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words taken of every document in a mix of all sources."""
    return mix_sources(documents(spark, base))
