"""Ridership reports and delivery checks over boarding-alighting rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import DateLike, state_date_col, to_date


def passengers() -> Column:
    """Passengers of a row; a null count is 0."""
    return F.coalesce(F.col("cnt"), F.lit(0.0))


def late_delivery_report(onoff: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per service date: rows, rows loaded on or after ``service_date + late_after_days``
    at midnight, and the last load time."""
    cutoff = F.date_add("service_date", late_after_days).cast("timestamp_ntz")
    return (onoff.groupBy("service_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("loaded_at") >= cutoff).alias("late_rows"),
                 F.max("loaded_at").alias("last_loaded_at")))


def route_daily_ridership(onoff: DataFrame) -> DataFrame:
    """Passengers and rows per route and date, with the route's share of the day."""
    daily = (onoff.groupBy("route_id", "service_date")
             .agg(F.sum(passengers()).alias("passengers"), F.count(F.lit(1)).alias("moves")))
    day_total = F.sum("passengers").over(Window.partitionBy("service_date"))
    return daily.withColumn("share", F.try_divide(
        F.col("passengers"), F.when(day_total != 0, day_total)))


def top_routes_by_passengers(onoff: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with most passengers, ties to the smaller route id, ranked from 1."""
    totals = onoff.groupBy("route_id").agg(F.sum(passengers()).alias("passengers"))
    top = totals.orderBy(F.desc("passengers"), F.asc("route_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("passengers"), F.asc("route_id")))
    return top.select(rank.cast("int").alias("rank"), "route_id", "passengers")


def stop_boardings_by_hour(onoff: DataFrame) -> DataFrame:
    """Passengers boarding per service date, recorded stop and clock hour."""
    return (onoff.groupBy("service_date", "stop_id_on", F.hour("timestamp_on").alias("hour"))
            .agg(F.sum(passengers()).alias("boardings")))


def hourly_route_totals(onoff: DataFrame) -> DataFrame:
    """Passengers and rows per service date, clock hour of boarding and route."""
    return (onoff.groupBy("service_date", F.hour("timestamp_on").alias("hour"), "route_id")
            .agg(F.sum(passengers()).alias("passengers"), F.count(F.lit(1)).alias("moves")))


def through_move_share(onoff: DataFrame) -> DataFrame:
    """Per route: passengers with both trips known, and those changing to another trip."""
    known = onoff.where(F.col("trip_id_on").isNotNull() & F.col("trip_id_off").isNotNull())
    through = F.when(F.col("trip_id_on") != F.col("trip_id_off"), passengers()).otherwise(0.0)
    per_route = known.groupBy("route_id").agg(F.sum(passengers()).alias("passengers"),
                                              F.sum(through).alias("through_passengers"))
    share = F.try_divide(F.col("through_passengers"),
                         F.when(F.col("passengers") != 0, F.col("passengers")))
    return per_route.withColumn("through_share", share)


def wrong_platform_boardings(onoff: DataFrame, expected_stops: DataFrame,
                             stop_sites: DataFrame) -> DataFrame:
    """Boardings at a sibling stop of the trip's own stop at that sequence.

    ``expected_stops`` is (``state_date``, ``trip_id``, ``stop_sequence``,
    ``stop_id``) and ``stop_sites`` (``state_date``, ``stop_id``,
    ``raw_site_id``), both per state date. Rows are folded per boarding key
    before the joins, so the network lookups see aggregated demand.
    """
    rows = (onoff.where(F.col("trip_id_on").isNotNull() & F.col("stop_sequence_on").isNotNull())
            .withColumn("state_date", state_date_col(F.col("service_date")))
            .groupBy("state_date", "route_id", "trip_id_on", "stop_sequence_on", "stop_id_on")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(passengers()).alias("passengers")))
    expected = expected_stops.select(
        "state_date", F.col("trip_id").alias("trip_id_on"),
        F.col("stop_sequence").alias("stop_sequence_on"),
        F.col("stop_id").alias("expected_stop_id"))
    site_on = stop_sites.select("state_date", F.col("stop_id").alias("stop_id_on"),
                                F.col("raw_site_id").alias("site_on"))
    site_exp = stop_sites.select("state_date", F.col("stop_id").alias("expected_stop_id"),
                                 F.col("raw_site_id").alias("site_expected"))
    matched = (rows.join(expected, ["state_date", "trip_id_on", "stop_sequence_on"])
               .where(F.col("stop_id_on") != F.col("expected_stop_id"))
               .join(site_on, ["state_date", "stop_id_on"])
               .join(site_exp, ["state_date", "expected_stop_id"])
               .where(F.col("site_on") == F.col("site_expected")))
    return (matched.groupBy("route_id", "trip_id_on", "stop_sequence_on", "stop_id_on",
                            "expected_stop_id")
            .agg(F.sum("rows").alias("rows"), F.sum("passengers").alias("passengers")))


def bunching_extra_wait(arrivals: DataFrame) -> DataFrame:
    """Waits at the first stop by trip and hour: as they are, and as they would be with even gaps.

    Passengers who come at a steady rate meet long gaps more often than short ones, so uneven gaps make them
    wait longer on average. A gap counts for the hour of the departure that ends it. A repeated row is one
    departure. Gaps are sought within a trip's day, which holds few runs.
    """
    run = ["service_date", "route_id", "trip_id"]
    left = (arrivals.where((F.col("stop_sequence") == 1) & F.col("arrival_time").isNotNull())
            .select(*run, "grafic", "trip_num", "arrival_time").distinct())
    previous = F.lag("arrival_time").over(Window.partitionBy(*run).orderBy("arrival_time"))
    minutes = F.timestamp_diff("MICROSECOND", previous, F.col("arrival_time")) / F.lit(60_000_000.0)
    gaps = left.withColumn("gap", minutes).where(F.col("gap").isNotNull())
    total, squares = F.sum("gap"), F.sum(F.col("gap") * F.col("gap"))
    even = total / F.count("gap") / 2
    mean = F.coalesce(F.try_divide(squares, 2 * total), F.lit(0.0))
    return (gaps.groupBy("route_id", "trip_id", F.hour("arrival_time").alias("hour"))
            .agg(F.count("gap").alias("gaps"), even.alias("even_wait"), mean.alias("mean_wait"))
            .withColumn("extra_wait", F.greatest(F.col("mean_wait") - F.col("even_wait"), F.lit(0.0))))


def missing_days(spark: SparkSession, datasets: dict[str, DataFrame],
                 dates: Sequence[DateLike]) -> DataFrame:
    """Requested service dates with no row in each named dataset."""
    days = sorted({to_date(x) for x in dates})
    wanted = spark.createDataFrame([(d,) for d in days], "service_date date")
    out = None
    for name, df in datasets.items():
        present = df.where(F.col("service_date").isin(days)).select("service_date").distinct()
        gap = wanted.join(present, "service_date", "left_anti").select(
            F.lit(name).alias("dataset"), "service_date")
        out = gap if out is None else out.unionByName(gap)
    return out


class MissingServiceDays(RuntimeError):
    """Raised when requested service days have no data and a run must not start."""


def require_complete_days(missing: DataFrame, limit: int = 20) -> None:
    """Stops a run when any requested day is missing; the message lists a few of them."""
    sample = [f"{r['dataset']} {r['service_date']}" for r in missing.limit(limit).collect()]
    if sample:
        raise MissingServiceDays("missing service days: " + ", ".join(sample))
