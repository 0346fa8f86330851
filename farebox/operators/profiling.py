"""Table profiling: null counts per column, summary statistics, value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, stored type, null and non-null counts.

    All counts come from one aggregate over the table, then the single row is
    unpivoted, so the table is read once whatever its width.
    """
    fields = df.schema.fields
    counts = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *counts)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"c{i}").alias("non_null_count")) for i, f in enumerate(fields)]
    return (row.select("n", F.inline(F.array(*entries)))
            .select("column_name", "position", "data_type",
                    (F.col("n") - F.col("non_null_count")).alias("null_count"), "non_null_count"))


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of one column, as rows.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 4 give
    1.75, 2.5, 3.25). Spark's exact ``percentile`` keeps one counter per
    distinct value, so memory follows the number of distinct values.
    """
    x = F.col(column).cast("double")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    row = df.agg(F.count(x).cast("double").alias("count"), F.avg(x).alias("mean"),
                 F.stddev_samp(x).alias("std"), F.min(x).alias("min"), q.alias("q"),
                 F.max(x).alias("max"))
    values = [F.col("count"), F.col("mean"), F.col("std"), F.col("min"),
              F.col("q")[0], F.col("q")[1], F.col("q")[2], F.col("max")]
    entries = [F.struct(F.lit(name).alias("statistic"), v.alias("value"))
               for name, v in zip(STATISTICS, values)]
    return row.select(F.inline(F.array(*entries)))


def value_histogram(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per distinct value, each value its own bin whose upper edge is the next value.

    The ordered window runs over the distinct values only, whose number the
    value domain bounds, not the row count.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    nxt = F.lead(column).over(Window.orderBy(column))
    return counts.select(column, nxt.alias("upper_edge"), count_name)


def top_n(df: DataFrame, order: Sequence[F.Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``; a top-k, not a full sort."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *columns)
