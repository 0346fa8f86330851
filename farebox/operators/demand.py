"""Passenger demand: recorded boarding-alighting moves and forecast site matrices."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import DateLike, service_window

# The seven columns that identify a recorded move. Older data has null trip
# ids and sequences; nulls group together, so those rows key on route and stops.
MOVE_KEY = ["route_id", "trip_id_on", "stop_sequence_on", "stop_id_on",
            "trip_id_off", "stop_sequence_off", "stop_id_off"]

# A forecast data line: site, separator, site, the same separator, passengers.
FORECAST_LINE_PATTERN = r"^(-?[0-9]+)([;,\t ])(-?[0-9]+)\2([0-9]+(\.[0-9]+)?)$"
TRAILING_BLANKS = r"[ \t\r]+$"


def od_matrix(onoff: DataFrame, dates: Sequence[DateLike], hours: tuple[int, int],
              agg: str = "mean") -> DataFrame:
    """Passengers per recorded move in the hour window over the chosen service days.

    ``agg='sum'`` totals every row; ``agg='mean'`` averages the day totals
    over the days on which the move occurs. A null ``cnt`` counts 0.
    """
    if agg not in ("mean", "sum"):
        raise ValueError(f"unknown aggregate {agg!r}")
    rows = service_window(onoff, "timestamp_on", dates, hours)
    cnt = F.coalesce(F.col("cnt"), F.lit(0.0))
    if agg == "sum":
        return rows.groupBy(*MOVE_KEY).agg(F.sum(cnt).alias("cnt"))
    daily = rows.groupBy(*MOVE_KEY, "service_date").agg(F.sum(cnt).alias("day_cnt"))
    return daily.groupBy(*MOVE_KEY).agg(F.avg("day_cnt").alias("cnt"))


def attach_sites(moves: DataFrame, stops: DataFrame) -> DataFrame:
    """Adds the site of each end of a move; a stop missing from ``stops`` gives null.

    ``stops`` has one row per stop (``stop_id``, ``site_id``), for example the
    output of ``normalize_stops`` on one state date.
    """
    sites = stops.select("stop_id", "site_id")
    on = sites.select(F.col("stop_id").alias("stop_id_on"), F.col("site_id").alias("site_id_on"))
    off = sites.select(F.col("stop_id").alias("stop_id_off"),
                       F.col("site_id").alias("site_id_off"))
    return moves.join(on, "stop_id_on", "left").join(off, "stop_id_off", "left")


class ParsedLines(NamedTuple):
    data: DataFrame
    quarantine: DataFrame


def parse_forecast_lines(lines: DataFrame) -> ParsedLines:
    """Split raw forecast lines into parsed site pairs and quarantined non-data lines.

    Trailing spaces, tabs and carriage returns are removed first. Blank lines
    are dropped silently; other lines that are not data go to quarantine with
    their file name, line number and a reason.
    """
    text = F.regexp_replace("line", TRAILING_BLANKS, "")
    parsed = lines.select("file_name", "line_no", "line", text.alias("text"))
    is_data = F.col("text").rlike(FORECAST_LINE_PATTERN)
    fields = parsed.select(
        "file_name", "line_no", "line", "text", is_data.alias("is_data"),
        F.regexp_extract("text", FORECAST_LINE_PATTERN, 1).try_cast("bigint").alias("site_id_on"),
        F.regexp_extract("text", FORECAST_LINE_PATTERN, 3).try_cast("bigint").alias("site_id_off"),
        F.regexp_extract("text", FORECAST_LINE_PATTERN, 4).try_cast("double").alias("cnt"))
    complete = (F.col("is_data") & F.col("site_id_on").isNotNull()
                & F.col("site_id_off").isNotNull() & F.col("cnt").isNotNull())
    data = fields.where(complete).select("file_name", "line_no", "site_id_on", "site_id_off", "cnt")
    reason = F.when(F.col("is_data"), F.lit("value out of range")).otherwise(F.lit("not a data line"))
    quarantine = (fields.where(~complete & (F.length("text") > 0))
                  .select("file_name", "line_no", "line", reason.alias("reason")))
    return ParsedLines(data, quarantine)


def forecast_matrix(data: DataFrame) -> DataFrame:
    """Passengers per file and site pair; a pair written twice counts twice."""
    return (data.groupBy("file_name", "site_id_on", "site_id_off")
            .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("lines")))
