"""Who gets on when vehicles are full: each trip followed from stop to stop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEGLIGIBLE = 1e-6  # passengers
RIDERS = "array<struct<stop_sequence_off: int, passengers: double>>"
STOPS = "array<struct<stop_sequence: int, waiting: double, boarded: double, on_board: double>>"


def _total(riders: Column) -> Column:
    return F.aggregate(riders, F.lit(0.0), lambda total, r: total + r["passengers"])


def _known(amount: Column) -> Column:
    return F.when(amount >= NEGLIGIBLE, amount).otherwise(0.0)


def left_behind(legs: DataFrame, places: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Passengers waiting, boarding and left behind at each stop of a trip where any wait.

    ``legs`` are rides on a trip (``trip_id``, ``stop_sequence_on``, ``stop_sequence_off``, ``corr_cnt``), ``places`` its
    ``trip_capacity``; ``by`` names columns of both whose values are kept apart. At each stop riders who have
    arrived get off first. If the free places are too few for those who wait, the same share of every ride boards,
    and the rest neither ride nor get off later. A trip without places leaves everyone behind.

    One row of a trip holds its rides added up by pair of stops, which the length of its path bounds.
    """
    trip = [*by, "trip_id"]
    rider = F.struct(F.col("stop_sequence_off"), F.col("passengers"))
    waiting = (legs.groupBy(*trip, "stop_sequence_on", "stop_sequence_off").agg(F.sum("corr_cnt").alias("passengers"))
               .groupBy(*trip, "stop_sequence_on").agg(F.collect_list(rider).alias("riders")))
    trips = (waiting.groupBy(*trip).agg(F.array_sort(F.collect_list(F.struct("stop_sequence_on", "riders"))).alias("stops"))
             .join(places.select(*trip, "trip_capacity"), trip, "left"))

    def serve(state: Column, stop: Column) -> Column:
        staying = F.filter(state["riders"], lambda r: r["stop_sequence_off"] > stop["stop_sequence_on"])
        on_board, wait = _total(staying), _total(stop["riders"])
        free = F.greatest(F.coalesce("trip_capacity", F.lit(0.0)) - on_board, F.lit(0.0))
        share = F.when(wait > free, free / wait).otherwise(1.0)
        boarding = F.transform(stop["riders"], lambda r: F.struct(r["stop_sequence_off"], r["passengers"] * share))
        served = F.struct(stop["stop_sequence_on"], wait, wait * share, on_board + wait * share)
        return F.struct(F.concat(staying, boarding.cast(RIDERS)).alias("riders"),
                        F.concat(state["stops"], F.array(served).cast(STOPS)).alias("stops"))

    start = F.struct(F.array().cast(RIDERS).alias("riders"), F.array().cast(STOPS).alias("stops"))
    followed = trips.select(*trip, F.inline(F.aggregate("stops", start, serve, lambda state: state["stops"])))
    return followed.where(F.col("waiting") >= NEGLIGIBLE).select(
        *trip, "stop_sequence", "waiting", _known(F.col("boarded")).alias("boarded"),
        _known(F.col("waiting") - F.col("boarded")).alias("left_behind"), _known(F.col("on_board")).alias("on_board"))
