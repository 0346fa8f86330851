"""What the city would lose with each of its routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import assignment as asg
from farebox.operators import network
from farebox.plans import run, transit
from farebox.plans.params import DEFAULT_RUN, RunConfig
from farebox.session import materialize
from farebox.sources.tables import Tables

CASE = ["file_name", "closed_route"]


def may_overfill(changes: DataFrame, carried: DataFrame, net: run.Network) -> DataFrame:
    """The trips with ``changes`` in each case whose boardings, added up over all stops, exceed their places.

    No other trip can have an overfull segment, since nobody is on board without having boarded.
    """
    usual = carried.groupBy("file_name", "trip_id").agg(F.sum("corr_cnt").alias("usual"))
    boarded = changes.groupBy(*CASE, "trip_id").agg(F.sum("corr_cnt").alias("more")).join(usual, ["file_name", "trip_id"], "left")
    places = net.frequency.join(net.capacity, "trip_id").select(
        "trip_id", (F.col("capacity").cast("double") * F.col("num_of_trips").cast("double")).alias("places"))
    too_many = F.coalesce("usual", F.lit(0.0)) + F.col("more") > F.col("places")
    return boarded.join(places, (boarded["trip_id"] == places["trip_id"]) & too_many, "left_semi").select(*CASE, "trip_id")


def route_withdrawal_impact(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """For each forecast and route: its passengers, those without any ride if it is withdrawn, and other segments that overfill.

    Withdrawing a route changes nothing for moves that don't use it. So instead of a run for each route, only
    the moves on a route are assigned anew, once for each route they use and with that route closed.
    The load of a trip is then worked out again where such moves left it or came to it,
    unless the trip has places for everyone who boards it anywhere.
    """
    t = Tables(spark, base)
    net = run.build_network(t, cfg)
    moves = materialize(transit.forecast_moves(t, cfg.forecast_path))
    legs = materialize(asg.assign_forecast(moves, net.paths, net.frequency).legs)
    carried = legs.where("corr_cnt > 0")
    users = materialize(carried.select(*asg.FORECAST_MOVE_KEY, F.col("route_id").alias("closed_route")).distinct()
                        .join(moves.select(*asg.FORECAST_MOVE_KEY, "cnt"), asg.FORECAST_MOVE_KEY))

    key = [*asg.FORECAST_MOVE_KEY, "closed_route"]
    again = materialize(asg.assign_forecast(users, net.paths, net.frequency, key, closed="closed_route").legs)
    served = again.where("corr_cnt > 0").select(*key).distinct().withColumn("served", F.lit(True))
    passengers = users.join(served, key, "left").groupBy(*CASE).agg(
        F.sum("cnt").alias("passengers"), F.sum(F.when(F.col("served").isNull(), F.col("cnt")).otherwise(0.0)).alias("stranded"))

    ride = ["trip_id", "stop_sequence_on", "stop_sequence_off"]
    before = users.select(*key).join(carried, asg.FORECAST_MOVE_KEY).where("route_id <> closed_route")
    changes = again.select(*CASE, *ride, "corr_cnt").unionByName(
        before.select(*CASE, *ride, (-F.col("corr_cnt")).alias("corr_cnt")))
    changes = materialize(changes.join(may_overfill(changes, carried, net), [*CASE, "trip_id"], "left_semi"))
    touched = changes.select(*CASE, "trip_id").distinct()
    trips = changes.select("file_name", "trip_id").distinct()
    usual = materialize(carried.select("file_name", *ride, "corr_cnt").join(trips, ["file_name", "trip_id"], "left_semi"))
    segments = network.trip_segments(net.paths)
    after = asg.segment_occupancy(segments.join(touched, "trip_id"),
                                  changes.unionByName(usual.join(touched, ["file_name", "trip_id"])),
                                  net.frequency, net.capacity, CASE)
    files = moves.select("file_name").distinct()
    now = asg.segment_occupancy(segments.join(trips, "trip_id"), usual, net.frequency, net.capacity, ["file_name"])
    full = now.where("trip_voc > 1").select("file_name", "trip_id", "stop_sequence_on")
    overfull = (after.where("trip_voc > 1").join(full, ["file_name", "trip_id", "stop_sequence_on"], "left_anti")
                .groupBy(*CASE).agg(F.count(F.lit(1)).alias("newly_overfull")))

    names = [F.lit(r["file_name"]) for r in files.collect()]
    every = net.trips.select(F.col("route_id").alias("closed_route")).distinct().withColumn(
        "file_name", F.explode(F.array(*names).cast("array<string>")))
    return (every.join(passengers, CASE, "left").join(overfull, CASE, "left")
            .fillna(0.0, ["passengers", "stranded"]).fillna(0, ["newly_overfull"])
            .select("file_name", F.col("closed_route").alias("route_id"), "passengers", "stranded", "newly_overfull"))
