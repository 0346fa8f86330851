"""Embeddings as vectors of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 256


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The table of embeddings in folder ``base``."""
    return spark.read.parquet(f"{base}/embeddings.parquet")


def whole_numbers(embedding: Column) -> Column:
    """Each component times ``SCALE``, rounded down; null if the vector or a component is null, or one is not finite."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE)))


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of ``x``, the longer of equally frequent ones; 0 without vectors."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors of a list column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
