"""The forecast load model on a four-route network small enough to work by hand.

Sites are numbered A=1 ... F=6; stops are 500 m apart; every route has one variant.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import assignment as asg
from farebox.operators import network

A, B, C, D, E, SITE_F = 1, 2, 3, 4, 5, 6
DAY = dt.date(2024, 3, 17)
# (route, trip, [(stop, site), ...], frequency, capacity)
NETWORK = [
    (1, 10, [(1, A), (2, B), (3, C)], 6.0, 50.0),
    (1, 11, [(4, C), (5, D), (6, A)], 4.0, 50.0),
    (2, 20, [(7, A), (8, B)], 2.0, 100.0),
    (3, 30, [(9, E), (10, SITE_F)], 0.0, 50.0),
]
MOVES = [(A, B, 80.0), (A, C, 30.0), (B, D, 20.0), (E, SITE_F, 5.0), (A, SITE_F, 7.0)]


def paths_frame(spark, network_rows):
    rows = []
    for route, trip, stops, _, _ in network_rows:
        for seq, (stop, site) in enumerate(stops, start=1):
            rows.append((DAY, route, "main", trip, seq, stop, site, (seq - 1) * 500.0,
                         len(stops), (len(stops) - 1) * 500.0))
    return spark.createDataFrame(rows, "state_date date, route_id long, variant_name string, "
                                       "trip_id long, stop_sequence int, stop_id long, site_id long, "
                                       "stop_length_graph double, last_sequence int, max_length double")


@pytest.fixture(scope="module")
def model(spark):
    paths = paths_frame(spark, NETWORK)
    freq = spark.createDataFrame([(r, t, f) for r, t, _, f, _ in NETWORK],
                                 "route_id long, trip_id long, num_of_trips double")
    cap = spark.createDataFrame([(r, t, c) for r, t, _, _, c in NETWORK],
                                "route_id long, trip_id long, capacity double")
    moves = spark.createDataFrame([("f", *m) for m in MOVES],
                                  "file_name string, site_id_on long, site_id_off long, cnt double")
    result = asg.assign_forecast(moves, paths, freq)
    occ = asg.segment_occupancy(network.trip_segments(paths), result.legs, freq, cap)
    return result, occ


def test_legs_follow_frequency_and_through_rule(model):
    result, _ = model
    got = sorted((r.site_id_on, r.site_id_off, r.trip_id, r.stop_sequence_on, r.stop_sequence_off,
                  r.corr_cnt, r["pass"]) for r in result.legs.collect())
    assert got == [
        (A, B, 10, 1, 2, 60.0, 1), (A, B, 20, 1, 2, 20.0, 1), (A, C, 10, 1, 3, 30.0, 1),
        (B, D, 10, 2, 3, 20.0, 2), (B, D, 11, 1, 2, 20.0, 2),
    ]


def test_unassigned_reasons(model):
    result, _ = model
    got = sorted((r.site_id_on, r.site_id_off, r.cnt, r.reason) for r in result.unassigned.collect())
    assert got == [(A, SITE_F, 7.0, "no_routes"), (E, SITE_F, 5.0, "no_schedules")]


def test_occupancy_table(model):
    _, occ = model
    cols = ["trip_in", "trip_out", "trip_volume", "trip_capacity", "trip_voc",
            "stage_volume", "stage_capacity", "stage_voc"]
    got = {(r.trip_id, r.site_id_on, r.site_id_off): tuple(r[c] for c in cols)
           for r in occ.collect()}
    assert got == {
        (10, A, B): (90.0, 60.0, 90.0, 300.0, 0.30, 110.0, 500.0, 0.22),
        (10, B, C): (20.0, 50.0, 50.0, 300.0, 0.17, 50.0, 300.0, 0.17),
        (11, C, D): (20.0, 20.0, 20.0, 200.0, 0.10, 20.0, 200.0, 0.10),
        (11, D, A): (0.0, 0.0, 0.0, 200.0, 0.0, 0.0, 200.0, 0.0),
        (20, A, B): (20.0, 20.0, 20.0, 200.0, 0.10, 110.0, 500.0, 0.22),
        (30, E, SITE_F): (0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, None),
    }


def test_summary_balances(model):
    result, occ = model
    s = asg.assignment_summary(result, occ).first().asDict()
    assert s == {"demand": 142.0, "pass1": 110.0, "pass2": 20.0, "unassigned": 12.0,
                 "boardings": 150.0, "alightings": 150.0}
    assert s["demand"] == s["pass1"] + s["pass2"] + s["unassigned"]


def test_boardings_equal_alightings_per_trip(model):
    _, occ = model
    per_trip = occ.groupBy("trip_id").agg(F.sum("trip_in").alias("i"), F.sum("trip_out").alias("o"))
    assert all(r.i == r.o for r in per_trip.collect())
    assert occ.where(F.col("trip_volume") < 0).count() == 0


def test_looping_trip_keeps_the_shortest_link(spark):
    loop = [(1, 10, [(1, A), (2, B), (3, C), (4, A), (5, B)], 1.0, 50.0)]
    moves = spark.createDataFrame([("f", A, B, 1.0)],
                                  "file_name string, site_id_on long, site_id_off long, cnt double")
    cands = asg.direct_candidates(moves, paths_frame(spark, loop))
    assert [(r.stop_sequence_on, r.stop_sequence_off) for r in cands.collect()] == [(1, 2)]


def test_moves_are_shared_between_trips_with_one_shuffle(spark):
    trips = [(10, t, [(1, A), (2, B), (3, C)], 1.0, 50.0) for t in (1, 2)]
    moves = spark.createDataFrame([("f", A, B, 4.0), ("f", A, None, 3.0), (None, A, C, 2.0), ("f", B, C, None)],
                                  "file_name string, site_id_on long, site_id_off long, cnt double")
    freq = spark.createDataFrame([(1, 3.0), (2, 1.0)], "trip_id long, num_of_trips double")
    shares = asg.allocate_by_frequency(asg.direct_candidates(moves, paths_frame(spark, trips)), F.broadcast(freq))
    got = {(r.file_name, r.site_id_on, r.site_id_off, r.trip_id): r.corr_cnt for r in shares.collect()}
    assert got == {("f", A, B, 1): 3.0, ("f", A, B, 2): 1.0, (None, A, C, 1): 1.5, (None, A, C, 2): 0.5,
                   ("f", B, C, 1): None, ("f", B, C, 2): None}
    final = shares._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning(file_name") == 1


def test_variant_split_uses_largest_leg_frequency(spark):
    legs = spark.createDataFrame(
        [("f", A, D, 40.0, 1, "main", 1, 11), ("f", A, D, 40.0, 1, "main", 2, 12),
         ("f", A, D, 40.0, 1, "short", 1, 13), ("f", A, D, 40.0, 1, "short", 2, 14)],
        "file_name string, site_id_on long, site_id_off long, cnt double, route_id long, "
        "variant_name string, leg int, trip_id long")
    freq = spark.createDataFrame([(11, 6.0), (12, 4.0), (13, 2.0), (14, 1.0)],
                                 "trip_id long, num_of_trips double")
    got = {r.trip_id: r.corr_cnt for r in asg.allocate_by_variant(legs, freq).collect()}
    assert got == {11: 30.0, 12: 30.0, 13: 10.0, 14: 10.0}


def test_repartitioning_changes_nothing(spark, model):
    result, occ = model
    again = occ.repartition(7, "site_id_on")
    assert sorted(map(tuple, occ.collect())) == sorted(map(tuple, again.collect()))


# Recorded moves on route 1: (trip_on, seq_on, stop_on, trip_off, seq_off, stop_off, cnt).
RECORDED = [(10, 1, 1, 10, 3, 3, 10.0), (None, None, 1, None, None, 2, 4.0),
            (None, None, 6, None, None, 2, 3.0), (10, 2, 2, 11, 2, 5, 5.0),
            (None, None, 2, None, None, 5, 2.0)]
SITE_OF = {stop: site for _, _, stops, _, _ in NETWORK for stop, site in stops}


@pytest.fixture(scope="module")
def actual(spark):
    from farebox.operators import demand
    paths = paths_frame(spark, NETWORK)
    freq = spark.createDataFrame([(r, t, f) for r, t, _, f, _ in NETWORK],
                                 "route_id long, trip_id long, num_of_trips double")
    cap = spark.createDataFrame([(r, t, c) for r, t, _, _, c in NETWORK],
                                "route_id long, trip_id long, capacity double")
    rows = [(1, a, b, c, d, e, f, n, SITE_OF[c], SITE_OF[f]) for a, b, c, d, e, f, n in RECORDED]
    moves = spark.createDataFrame(rows, "route_id long, trip_id_on long, stop_sequence_on int, "
                                        "stop_id_on long, trip_id_off long, stop_sequence_off int, "
                                        "stop_id_off long, cnt double, site_id_on long, "
                                        "site_id_off long")
    result = asg.assign_actual(moves, paths, freq, demand.MOVE_KEY)
    occ = asg.segment_occupancy(network.trip_segments(paths), result.legs, freq, cap)
    return result, occ


def test_actual_loads(actual):
    _, occ = actual
    got = {(r.trip_id, r.stop_sequence_on): r.trip_volume for r in occ.collect()}
    assert got == {(10, 1): 17.0, (10, 2): 17.0, (11, 1): 7.0, (11, 2): 0.0, (20, 1): 0.0,
                   (30, 1): 0.0}


def test_actual_passes(actual):
    result, occ = actual
    s = asg.assignment_summary(result, occ).first()
    assert (s.demand, s.pass1, s.pass2, s.unassigned) == (24.0, 17.0, 7.0, 0.0)
    assert result.unassigned.count() == 0


def test_actual_recorded_through_with_idle_trip_is_only_reported(spark):
    from farebox.operators import demand
    idle = [(1, 10, NETWORK[0][2], 6.0, 50.0), (1, 11, NETWORK[1][2], 0.0, 50.0)]
    paths = paths_frame(spark, idle)
    freq = spark.createDataFrame([(1, 10, 0.0), (1, 11, 0.0)],
                                 "route_id long, trip_id long, num_of_trips double")
    moves = spark.createDataFrame([(1, 10, 2, 2, 11, 2, 5, 5.0, B, D)],
                                  "route_id long, trip_id_on long, stop_sequence_on int, "
                                  "stop_id_on long, trip_id_off long, stop_sequence_off int, "
                                  "stop_id_off long, cnt double, site_id_on long, site_id_off long")
    result = asg.assign_actual(moves, paths, freq, demand.MOVE_KEY)
    assert result.legs.count() == 0
    assert [r.reason for r in result.unassigned.collect()] == ["no_schedules"]
