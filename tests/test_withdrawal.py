"""Withdrawn routes against whole runs without them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.plans import run, transit
from farebox.plans.params import RunConfig
from farebox.plans.withdrawal import may_overfill, route_withdrawal_impact
from farebox.sources.tables import Tables


@pytest.fixture(scope="module")
def small_vehicles(spark, sf0001, tmp_path_factory):
    """The tables with a twentieth of the places in each vehicle, so that segments overfill."""
    folder = tmp_path_factory.mktemp("small")
    for table in os.listdir(sf0001):
        if table != "vehicle_capacities.parquet":
            (folder / table).symlink_to(os.path.join(sf0001, table))
    places = Tables(spark, sf0001).vehicle_capacities
    classes = {c: F.col(c) / 20 for c in places.columns if c not in ("agency_id", "transport_type")}
    places.withColumns(classes).write.parquet(str(folder / "vehicle_capacities.parquet"))
    return str(folder)


def state(spark, base, cfg):
    """Passengers of each carried move by route, and the overfull segments, by file."""
    result = run.run_load_model(spark, base, cfg)
    carried, full = defaultdict(set), defaultdict(set)
    for r in result.legs.where("corr_cnt > 0").collect():
        carried[r.file_name, r.route_id].add((r.site_id_on, r.site_id_off))
    for r in result.trips_occupancy.where("trip_voc > 1").collect():
        full[r.file_name].add((r.trip_id, r.stop_sequence_on))
    return carried, full


def test_against_runs_without_the_route(spark, small_vehicles):
    rows = {(r.file_name, r.route_id): r for r in route_withdrawal_impact(spark, small_vehicles).collect()}
    moves = {(r.file_name, r.site_id_on, r.site_id_off): r.cnt for r in transit.forecast_matrix(spark, small_vehicles).collect()}
    trips = defaultdict(list)
    for r in transit.network_union_over_dates(spark, small_vehicles).collect():
        trips[r.route_id].append(r.trip_id)
    files = {f for f, _, _ in moves}
    assert rows.keys() == {(f, r) for f in files for r in trips}
    before, full = state(spark, small_vehicles, RunConfig())
    # The routes where most happens.
    for route in sorted(trips, key=lambda r: -sum(rows[f, r].newly_overfull + rows[f, r].stranded for f in files))[:3]:
        after, now_full = state(spark, small_vehicles, RunConfig(exclude_trips=tuple(trips[route])))
        for f in files:
            users = before[f, route]
            still = set().union(*(pairs for (g, _), pairs in after.items() if g == f))
            got = rows[f, route]
            assert got.passengers == pytest.approx(sum(moves[f, *pair] for pair in users))
            assert got.stranded == pytest.approx(sum(moves[f, *pair] for pair in users - still))
            assert got.newly_overfull == len(now_full[f] - full[f])
    assert any(r.newly_overfull for r in rows.values()) and any(r.stranded for r in rows.values())


def test_only_trips_with_more_boardings_than_places_may_overfill(spark):
    # Trips 1 to 6 have 20 places but for trip 4, whose capacity is unknown, and trip 5, which doesn't run.
    frequency = spark.createDataFrame([(t, 0.0 if t == 5 else 2.0) for t in range(1, 7)], "trip_id long, num_of_trips double")
    capacity = spark.createDataFrame([(t, None if t == 4 else 10.0) for t in range(1, 7)], "trip_id long, capacity double")
    net = run.Network(None, None, frequency, capacity, None)
    carried = spark.createDataFrame([("f", 1, 9.0), ("f", 1, 6.0), ("f", 2, 15.0), ("g", 3, 50.0), ("f", 4, 90.0)],
                                    "file_name string, trip_id long, corr_cnt double")
    changes = spark.createDataFrame(
        [("f", 7, 1, 6.0), ("f", 8, 1, 5.0), ("f", 7, 2, 8.0), ("f", 7, 2, -4.0), ("f", 7, 3, 20.0), ("f", 7, 4, 9.0),
         ("f", 7, 5, 0.0), ("f", 7, 6, 20.5), (None, 7, 6, 21.0)],
        "file_name string, closed_route long, trip_id long, corr_cnt double")
    got = {tuple(r) for r in may_overfill(changes, carried, net).collect()}
    assert got == {("f", 7, 1), ("f", 7, 6), (None, 7, 6)}
