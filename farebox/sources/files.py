"""Readers for exported files and external tables: CSV extracts, forecast matrix
files, daily observation datasets and JDBC sources.

Every reader takes an explicit schema or produces a fixed one, so types never
depend on inference over a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.calendar import DateLike, to_date
from farebox.operators.ridership import missing_days, require_complete_days

# Java charset names. Latin-1 is ISO-8859-1. Forecast files are written in windows-1251, which Spark
# reads only with spark.sql.legacy.javaCharsets=true (set by farebox.session.build_session).
LATIN1 = "ISO-8859-1"
CYRILLIC = "windows-1251"
MALFORMED = "malformed_line"


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             sep: str = ",") -> DataFrame:
    """A headered CSV extract with a declared schema.

    A line with values that don't fit the schema, or with too few or many, stands whole in ``malformed_line``,
    which is null for all others; what could be read of it is in its columns.
    """
    with_malformed = StructType([*schema.fields, StructField(MALFORMED, StringType())])
    return (spark.read.schema(with_malformed).option("header", True).option("encoding", encoding)
            .option("sep", sep).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED).csv(path))


def read_forecast_lines(spark: SparkSession, path: str, encoding: str = CYRILLIC) -> DataFrame:
    """Raw lines of forecast matrix files as ``file_name, line_no, line``, numbered from 1 in each file.

    Large files are read in blocks by several tasks. The lines of each block are counted first,
    which gives the number that its first line has in the file.
    Parse the result with :func:`farebox.operators.demand.parse_forecast_lines`.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    blocks = rows.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(starts, ["file_name", "block"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_daily(spark: SparkSession, path: str, schema: StructType, dates: Sequence[DateLike],
               require_all: bool = True, name: str = "dataset") -> DataFrame:
    """Rows of a dataset partitioned by ``service_date`` for the requested days.

    The date filter prunes partitions at the scan. With ``require_all`` a
    requested day without rows stops the run before any work is done.
    """
    days = sorted({to_date(d) for d in dates})
    rows = spark.read.schema(schema).parquet(path).where(F.col("service_date").isin(days))
    if require_all:
        require_complete_days(missing_days(spark, {name: rows}, days))
    return rows


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table or ``(query) alias`` as a frame.

    With a numeric ``partition_column`` and its bounds, ``num_partitions``
    tasks each read one stride of the key range in parallel; filters and
    projections on the frame are pushed into each task's query.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        raise ValueError("a partitioned read needs lower_bound and upper_bound")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)
