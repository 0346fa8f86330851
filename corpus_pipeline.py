"""From raw documents to packed training sequences.

Run with ``run(spark, folder)``, where the folder holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, stored
from farebox.llm.fuzzy_lines import remove_repeated_lines
from farebox.llm.ngram_join import similar_documents
from farebox.llm.packing import pack_documents, with_checksums
from farebox.llm.source_mix import mix_sources, repeat_documents
from farebox.llm.tokens import vocabulary_path
from farebox.llm.toxicity import THRESHOLD, learned_lexicon, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    scores = stored(score_toxicity(docs, learned_lexicon(spark, docs, sf_dir)).where(F.col("score") >= THRESHOLD), "toxic")
    return docs.join(scores.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with one copy of each repeated or slightly edited line."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near-duplicates, the one with the smallest id."""
    others = stored(similar_documents(docs).where("doc_id <> component_id"), "duplicates")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_documents(docs, stored(mix_sources(docs), "mix")).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return with_checksums(pack_documents(docs, vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each to the stored result of the one before."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
