"""Retail customer activity by month: periods, retention and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# InvoiceDate is M/D/YYYY H:MM; only month and year are needed.
INVOICE_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})"


def period_id(text: Column) -> Column:
    """``100 * year + month`` of an ``M/D/YYYY H:MM`` text date."""
    month = F.regexp_extract(text, INVOICE_DATE_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(text, INVOICE_DATE_PATTERN, 3).try_cast("int")
    return year * 100 + month


def month_index(period: Column) -> Column:
    """Months since year 0 of a ``YYYYMM`` period, so differences count months."""
    return (period / 100).cast("int") * 12 + period % 100 - 1


def with_periods(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("period_id", period_id(F.col("InvoiceDate")))


def invoice_periods(lines: DataFrame) -> DataFrame:
    """Per period: lines and distinct invoices, all lines included."""
    return (lines.groupBy("period_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("InvoiceNo").alias("invoices")))


def active_customers(lines: DataFrame) -> DataFrame:
    """Distinct (period, customer) pairs; lines without a customer are left out."""
    return (lines.where(F.col("CustomerID").isNotNull())
            .select("period_id", F.col("CustomerID").alias("customer")).distinct())


def monthly_retention(lines: DataFrame) -> DataFrame:
    """Percent of the previous observed month's customers who buy again, to one decimal.

    Months are the periods with any line, sorted; the previous one is the
    previous present period across gaps. The first period has no row; the
    result is null when the previous period has no known customer.
    """
    periods = lines.select("period_id").distinct()
    prev = periods.select("period_id", F.lag("period_id").over(Window.orderBy("period_id"))
                          .alias("prev_period")).where(F.col("prev_period").isNotNull())
    active = active_customers(lines)
    base = active.groupBy(F.col("period_id").alias("prev_period")).agg(
        F.count(F.lit(1)).alias("prev_customers"))
    kept = (active.join(prev, "period_id")
            .join(active.select(F.col("period_id").alias("prev_period"), "customer"),
                  ["prev_period", "customer"])
            .groupBy("period_id").agg(F.count(F.lit(1)).alias("retained")))
    # In decimals, since a binary quotient can fall just short of a tie.
    retained = (F.coalesce("retained", F.lit(0)) * 100).cast("decimal(18,0)")
    pct = F.round(retained / F.col("prev_customers").cast("decimal(18,0)"), 1).cast("double")
    return (prev.join(base, "prev_period", "left").join(kept, "period_id", "left")
            .select("period_id", F.when(F.col("prev_customers") > 0, pct).alias("retention_pct")))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """For customers grouped by first month, the percent active in each later month with lines.

    Cohort-by-period pairs are generated from each cohort's month index up to
    the last month, then kept where that month has lines: equi-joins on a
    month dimension, no range join.
    """
    periods = lines.select("period_id").distinct().withColumn("m", month_index(F.col("period_id")))
    last = periods.select(F.max("m").over(Window.partitionBy()).alias("last_m"), "period_id")
    active = active_customers(lines)
    first = active.groupBy("customer").agg(F.min("period_id").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    grid = (sizes.join(last.withColumnRenamed("period_id", "cohort"), "cohort")
            .select("cohort", "size", F.explode(F.sequence(month_index(F.col("cohort")),
                                                           F.col("last_m"))).alias("m"))
            .join(periods, "m"))
    members = (active.join(first, "customer")
               .groupBy("cohort", "period_id").agg(F.count(F.lit(1)).alias("customers")))
    months = month_index(F.col("period_id")) - month_index(F.col("cohort"))
    return (grid.join(members, ["cohort", "period_id"], "left")
            .select(F.col("cohort").cast("int").alias("cohort"),
                    F.col("period_id").cast("int").alias("period_id"),
                    months.cast("int").alias("months_since"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    (F.coalesce("customers", F.lit(0)) / F.col("size") * 100.0)
                    .alias("retention_pct")))


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Per period and country: distinct customers, invoices, cancellations, net quantity."""
    cancel = F.when(F.col("InvoiceNo").startswith("C"), F.col("InvoiceNo"))
    return (lines.groupBy("period_id", F.col("Country").alias("country"))
            .agg(F.count_distinct("CustomerID").alias("customers"),
                 F.count_distinct("InvoiceNo").alias("invoices"),
                 F.count_distinct(cancel).alias("cancellations"),
                 F.sum("Quantity").cast("bigint").alias("net_quantity")))


def monthly_active_customers_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per period with a HyperLogLog++ sketch of error ``rsd``."""
    return (lines.groupBy("period_id")
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("customers_est")))
