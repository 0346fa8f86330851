"""Incremental loading of boarding deliveries and running hourly totals.

Deliveries land as Parquet files in a landing folder, one or more files per
delivery, in arrival order. Two Structured Streaming jobs consume them:

* :func:`ingest_onoff` merges each micro-batch into a table partitioned by
  ``service_date``. The merge drops rows already in the table (rows are grouped
  by every column together with the held rows of the batch's service dates and
  load times, and only groups without a held row are new), so a replayed batch or a
  repeated delivery adds nothing: the table is the distinct union of all
  deliveries whatever their order, and a restart from the checkpoint neither
  loses nor doubles rows. Late rows land in their own service date.
* :func:`hourly_boardings` merges each micro-batch the same way, then counts
  every service date of the batch anew and overwrites its totals. A row counts
  however late it comes, no streaming state grows, and a batch that stopped
  half way is made good when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.ridership import passengers
from farebox.sources.schemas import ARRIVALS, ONOFF

ONOFF_COLUMNS = [f.name for f in ONOFF.fields]
HOURLY_TOTALS = "service_date date, hour int, route_id long, passengers double, moves long"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system the session writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def on_days(df: DataFrame, days: list) -> DataFrame:
    """The rows of the given service dates, where None stands for rows without one."""
    day = F.col("service_date")
    named = day.isin([d for d in days if d is not None])
    return df.where(named | day.isNull() if None in days else named)


def loaded_between(df: DataFrame, times: list) -> DataFrame:
    """The rows loaded from the first to the last of the given times, and those without a load time."""
    loaded = F.col("loaded_at")
    if not times:
        return df.where(loaded.isNull())
    first, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (min(times), max(times)))
    return df.where(loaded.isNull() | loaded.between(first, last))


def new_rows(delivery: DataFrame, held: DataFrame | None) -> DataFrame:
    """The distinct rows of ``delivery`` that ``held`` lacks, where nulls are equal.

    One grouping of both finds repeated and held rows alike, so each row is shuffled once.
    """
    rows = delivery.select(*ONOFF_COLUMNS, F.lit(False).alias("held"))
    if held is not None:
        rows = rows.unionByName(held.select(*ONOFF_COLUMNS, F.lit(True).alias("held")))
    return rows.groupBy(*ONOFF_COLUMNS).agg(F.max("held").alias("held")).where(~F.col("held")).drop("held")


def merge_delivery(spark: SparkSession, delivery: DataFrame, table: str) -> list:
    """Appends the rows of ``delivery`` that ``table`` does not hold yet; returns its service dates.

    Rows equal in every column are one row. Rerunning the same delivery, or
    one that overlaps earlier ones, adds nothing.
    """
    # A delivery touches a handful of service dates (its own day and the days its
    # late rows belong to); naming them prunes the scan of the held table to those partitions.
    # Equal rows were loaded at the same time, so among the held rows only those with load times of the delivery matter.
    touched = delivery.groupBy("service_date").agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).collect()
    days = [r["service_date"] for r in touched]
    held = None
    if path_exists(spark, table):
        held = loaded_between(on_days(spark.read.schema(ONOFF).parquet(table), days),
                              [t for r in touched for t in (r["first"], r["last"]) if t is not None])
    new_rows(delivery, held).write.mode("append").partitionBy("service_date").parquet(table)
    return days


def ingest_onoff(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 files_per_batch: int = 1, wait: bool = True) -> StreamingQuery:
    """Merges every delivery in ``landing`` into ``table``, oldest file first.

    Runs with an available-now trigger: it processes what has landed and
    stops; run it again to pick up later deliveries from the checkpoint.
    """
    stream = (spark.readStream.schema(ONOFF)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _batch_id: merge_delivery(spark, batch, table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


def read_onoff_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested boarding table with the input column order."""
    return spark.read.schema(ONOFF).parquet(table).select(*ONOFF_COLUMNS)


def hourly_totals(moves: DataFrame) -> DataFrame:
    """Passengers and rows per service date, hour and route."""
    return (moves.groupBy("service_date", F.hour("timestamp_on").alias("hour"), "route_id")
            .agg(F.sum(passengers()).alias("passengers"), F.count(F.lit(1)).alias("moves")))


def update_hourly_totals(spark: SparkSession, delivery: DataFrame, table: str, out: str) -> None:
    """Merges ``delivery`` into ``table`` and overwrites the totals of its service dates in ``out``.

    The dates are counted even if no row was new, so a run that stopped between
    the two steps is repaired when the delivery comes again.
    """
    days = merge_delivery(spark, delivery, table)
    if days:
        (hourly_totals(on_days(spark.read.schema(ONOFF).parquet(table), days))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("service_date").parquet(out))


def hourly_boardings(spark: SparkSession, landing: str, table: str, out: str, checkpoint: str,
                     files_per_batch: int = 1, wait: bool = True) -> StreamingQuery:
    """Keeps hourly totals in ``out`` up to date with the deliveries in ``landing``.

    ``table`` holds the distinct rows delivered so far and belongs to this stream.
    """
    stream = (spark.readStream.schema(ONOFF)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _batch_id: update_hourly_totals(spark, batch, table, out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


def read_hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per service date, hour and route."""
    return spark.read.schema(HOURLY_TOTALS).parquet(out)


def ingest_arrivals(spark: SparkSession, arrivals: DataFrame, table: str,
                    quarantine: str) -> DataFrame:
    """Writes distinct arrivals partitioned by service date; rows without a time go to quarantine.

    Each call overwrites the service dates it holds, so rerunning it on the
    same input leaves the same table. Returns the table as written.
    """
    rows = arrivals.select(*[f.name for f in ARRIVALS.fields])
    (rows.where(F.col("arrival_time").isNull())
     .withColumn("reason", F.lit("missing arrival_time"))
     .write.mode("overwrite").parquet(quarantine))
    (rows.where(F.col("arrival_time").isNotNull()).dropDuplicates()
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("service_date").parquet(table))
    return spark.read.schema(ARRIVALS).parquet(table).select(*[f.name for f in ARRIVALS.fields])
