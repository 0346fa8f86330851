"""The store of load-model results: one table for each kind of result, holding all runs side by side.

Saving only ever adds files. Each save of a run has a label of its own, and readers take the last
complete one, so saving a run again replaces that run and no other. The table ``info`` is written
last: a save that broke off before it doesn't count, and the run's results before it stay in force.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.sources.schemas import RESULTS

LABELS = ("run", "saved")


def save_runs(tables: dict[str, DataFrame], store: str, fmt: str = "parquet") -> None:
    """Adds one or several runs to the store, named in the column ``run`` of each of the four tables.

    Columns that a kind of run doesn't have are null.
    """
    now = dt.datetime.now(dt.timezone.utc)
    label = f"{now:%Y-%m-%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    for name in sorted(RESULTS, key="info".__eq__):
        frame = tables[name]
        columns = [F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in RESULTS[name]]
        (frame.select("run", F.lit(label).alias("saved"), *columns)
         .write.mode("append").format(fmt).option("header", True).partitionBy(*LABELS).save(f"{store.rstrip('/')}/{name}"))


def read_runs(spark: SparkSession, store: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Result table ``name`` of every run in the store, each as it was saved last."""

    def saved(table: str) -> DataFrame:
        schema = StructType([*RESULTS[table].fields, *(StructField(c, StringType()) for c in LABELS)])
        return spark.read.format(fmt).option("header", True).schema(schema).load(f"{store.rstrip('/')}/{table}")

    last = saved("info").groupBy("run").agg(F.max("saved").alias("saved"))
    return saved(name).join(last, list(LABELS), "left_semi").select("run", *RESULTS[name].names)
