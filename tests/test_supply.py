"""Supply rules on examples worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators import supply
from farebox.sources.schemas import FLEET, TIMETABLE, VEHICLE_CAPACITIES

DAY, SUNDAY, START = dt.date(2024, 3, 4), dt.date(2024, 3, 10), dt.date(2024, 1, 1)


def frame(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame([(SUNDAY, 10, 1, 3, "А")],
                                 "state_date date, trip_id long, route_id long, agency_id long, transport_type string")


@pytest.fixture(scope="module")
def active(spark):
    return spark.createDataFrame([(DAY, 5, 1)], "service_date date, service_id long, route_id long")


@pytest.mark.parametrize(("rule", "runs"), [("largest", 6), ("total", 14)])
def test_planned_departures_of_rows_4_4_and_6(spark, routes, active, rule, runs):
    row = {"trip_id": 10, "service_id": 5, "time": "08:00:00", "log_id": 1, "scenario_id": 1, "valid_from": START}
    timetable = frame(spark, TIMETABLE, *[row | {"num_of_trips": n} for n in (4, 4, 6)])
    got = supply.planned_departures(routes, timetable, active, [DAY], (8, 9), rule=rule)
    assert [r.departures for r in got.collect()] == [runs]


def test_fleet_capacity_of_two_small_vehicles_and_a_large_one(spark, routes, active):
    fleet = frame(spark, FLEET, {"route_id": 1, "service_id": 5, "lc": 2, "hc": 1, "scenario_id": 1, "valid_from": START})
    places = frame(spark, VEHICLE_CAPACITIES, {"agency_id": 3, "transport_type": "А", "lc": 40.0, "hc": 100.0})
    got = supply.fleet_capacity(routes, fleet, active, places, [DAY])
    assert [r.capacity for r in got.collect()] == [60.0]


def test_trips_without_runs_are_named_by_trip_or_by_route(spark):
    frequency = spark.createDataFrame([(1, 10, 0.0), (1, 11, 0.0), (2, 20, 0.0), (2, 21, 3.0), (3, 30, 0.0)],
                                      "route_id long, trip_id long, num_of_trips double")
    moves = spark.createDataFrame([(1, 11, 11), (2, None, None), (None, 99, None)],
                                  "route_id long, trip_id_on long, trip_id_off long")
    got = supply.unscheduled_demand_trips(frequency, moves)
    assert sorted((r.route_id, r.trip_id) for r in got.collect()) == [(1, 11), (2, 20)]
