"""Token files: the ids of a corpus in order of document, range-coded.

A token file is a Parquet dataset with one row for each segment of successive documents:
where it stands in the order, its document ids and their token counts, and the coded
ids. Spark writes and commits it, so it can lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import documents, in_id_ranges
from farebox.llm.range_coder import decode, encode
from farebox.llm.tokens import encoder, small_slices, vocabulary_path
from farebox.session import fresh_dir

END_ID = 1
SEGMENT = 4_000_000  # ids after which a segment ends; it always ends with its range of documents


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Writes the ids of every text of ``docs``, each followed by ``END_ID``.

    A null text counts as empty. Rows without an id have no place in the order and are left out.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, docs, at, size = [], [], None, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([at]), pa.array([docs], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([encode(np.concatenate(ids))], pa.binary())], ["range", "doc_ids", "counts", "coded"])

        for batch in small_slices(batches, "text"):
            rows = zip(batch.column("range").to_pylist(), batch.column("doc_id").to_pylist(),
                       encoder(vocabulary).encode(batch.column("text")), strict=True)
            for place, doc_id, found in rows:
                if docs and (place != at or size >= SEGMENT):
                    yield segment()
                    ids, docs = [], []
                if not docs:
                    at, size = place, 0
                ids.append(np.append(found, np.uint32(END_ID)))
                docs.append(doc_id)
                size += len(ids[-1])
        if docs:
            yield segment()

    ordered = in_id_ranges(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    ordered.repartition("range").sortWithinPartitions("range", "doc_id").mapInArrow(
        code, "range double, doc_ids array<long>, counts array<long>, coded binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit), ``n_tokens`` and ``start`` of every document.

    ``start`` counts the ids of all documents before it. The ids before each segment are known from the
    sizes that the files list, so segments are decoded once and in any order.
    """
    files = spark.read.parquet(path).withColumn("first_id", F.col("doc_ids")[0])
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("range", "first_id").rowsBetween(Window.unboundedPreceding, -1)
    segments = files.select("range", "first_id", total.alias("n")).select(
        "range", "first_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, counts = (batch.column(c)[row].values for c in ("doc_ids", "counts"))
                data, ends = decode(batch.column("coded")[row].as_buffer().to_pybytes()).tobytes(), np.cumsum(counts)
                for k in range(0, len(docs), 500):
                    part = range(k, min(k + 500, len(docs)))
                    n = counts.to_numpy()[k:k + 500]
                    starts = ends[k:k + 500] - n
                    yield pa.RecordBatch.from_arrays(
                        [docs.slice(k, len(part)), pa.array([data[4 * s:4 * e] for s, e in zip(starts, starts + n, strict=True)], pa.binary()),
                         pa.array(n), pa.array(starts + batch.column("before")[row].as_py())], ["doc_id", "ids", "n_tokens", "start"])

    placed = files.join(segments, ["range", "first_id"]).select("doc_ids", "counts", "coded", "before")
    return placed.mapInArrow(read, "doc_id long, ids binary, n_tokens long, start long")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every document of a token file starts among all ids, how many it has, and their CRC-32."""
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies."""
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, base), vocabulary_path(), path)
    return token_index(spark, path)
