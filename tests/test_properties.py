"""Laws of the forecast assignment on random small networks, and agreement with
the plain-Python recomputation of its rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators import assignment as asg
from farebox.operators import network
import test_load_model_brute_force as brute
from test_forecast_model import paths_frame

SITES = st.integers(min_value=1, max_value=6)


@st.composite
def networks(draw):
    routes = []
    trip_id = 10
    for route in range(1, draw(st.integers(1, 3)) + 1):
        for _ in range(draw(st.integers(1, 2))):
            sites = draw(st.lists(SITES, min_size=2, max_size=5))
            stops = [(trip_id * 10 + i, s) for i, s in enumerate(sites)]
            freq = float(draw(st.integers(0, 3)))
            routes.append((route, trip_id, stops, freq, 50.0))
            trip_id += 1
    moves = draw(st.lists(st.tuples(SITES, SITES, st.integers(1, 20)), min_size=1, max_size=6,
                          unique_by=lambda m: (m[0], m[1])))
    return routes, [(a, b, float(c)) for a, b, c in moves if a != b] or [(1, 2, 1.0)]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(networks())
def test_assignment_conserves_demand(spark, case):
    routes, moves = case
    paths = paths_frame(spark, routes)
    freq = spark.createDataFrame([(r, t, f) for r, t, _, f, _ in routes],
                                 "route_id long, trip_id long, num_of_trips double")
    cap = spark.createDataFrame([(r, t, c) for r, t, _, _, c in routes],
                                "route_id long, trip_id long, capacity double")
    mv = spark.createDataFrame([("f", *m) for m in moves],
                               "file_name string, site_id_on long, site_id_off long, cnt double")
    result = asg.assign_forecast(mv, paths, freq)
    occ = asg.segment_occupancy(network.trip_segments(paths), result.legs, freq, cap)
    s = asg.assignment_summary(result, occ).first()
    assert abs(s.demand - s.pass1 - s.pass2 - s.unassigned) < 1e-6
    assert abs(s.boardings - s.alightings) < 1e-6
    # Pass-1 shares of a move sum to its count; each through leg carries its variant's share.
    shares = defaultdict(float)
    for leg in result.legs.where(F.col("pass") == 1).collect():
        shares[(leg.site_id_on, leg.site_id_off)] += leg.corr_cnt
    demand = {(a, b): c for a, b, c in moves}
    assert all(abs(v - demand[k]) < 1e-6 for k, v in shares.items())
    assert occ.where(F.col("trip_volume") < -1e-9).count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(networks())
def test_assignment_matches_brute_force(spark, case):
    routes, moves = case
    paths = paths_frame(spark, routes)
    freq = {t: f for _, t, _, f, _ in routes}
    cap = {t: c for _, t, _, _, c in routes}
    freq_df = spark.createDataFrame([(r, t, f) for r, t, _, f, _ in routes],
                                    "route_id long, trip_id long, num_of_trips double")
    cap_df = spark.createDataFrame([(r, t, c) for r, t, _, _, c in routes],
                                   "route_id long, trip_id long, capacity double")
    mv = spark.createDataFrame([("f", *m) for m in moves],
                               "file_name string, site_id_on long, site_id_off long, cnt double")
    result = asg.assign_forecast(mv, paths, freq_df)
    occ = asg.segment_occupancy(network.trip_segments(paths), result.legs, freq_df, cap_df)

    rows = [r.asDict() for r in paths.collect()]
    net = brute.Network(rows, {r["trip_id"]: r["variant_name"] for r in rows}, freq)
    legs, unassigned, *_ = brute.assign_forecast(net, {("f", a, b): c for a, b, c in moves})
    assert brute.same_segments(occ, brute.occupancy(net, cap, legs)) == []
    got = {(r.file_name, r.site_id_on, r.site_id_off): r.reason
           for r in result.unassigned.collect()}
    assert got == unassigned


@st.composite
def recorded_cases(draw):
    """A network whose trips share a per-route stop pool, and recorded moves on it.

    Moves are exact rides, rides across two trips, rows of the older shape
    without trip ids, and rows naming sequences the trip does not have; an
    end's site is sometimes missing.
    """
    routes, pools, trip_id = [], {}, 10
    for route in range(1, draw(st.integers(1, 2)) + 1):
        pools[route] = {route * 100 + k: draw(SITES) for k in range(4)}
        for _ in range(draw(st.integers(1, 3))):
            stops = draw(st.lists(st.sampled_from(sorted(pools[route])), min_size=2, max_size=5))
            routes.append((route, trip_id, [(s, pools[route][s]) for s in stops],
                           float(draw(st.integers(0, 3))), 50.0))
            trip_id += 1
    moves = {}
    for _ in range(draw(st.integers(1, 8))):
        route, trip, stops, _, _ = draw(st.sampled_from(routes))
        _, other, other_stops, _, _ = draw(st.sampled_from([r for r in routes if r[0] == route]))
        i = draw(st.integers(0, len(stops) - 1))
        j = draw(st.integers(0, len(other_stops) - 1))
        kind = draw(st.sampled_from(["ride", "old", "unknown sequence"]))
        if kind == "ride":
            key = (route, trip, i + 1, stops[i][0], other, j + 1, other_stops[j][0])
        elif kind == "old":
            key = (route, None, None, stops[i][0], None, None, other_stops[j][0])
        else:
            key = (route, trip, i + 7, stops[i][0], other, j + 1, other_stops[j][0])
        sites = [pools[route][key[3]], pools[route][key[6]]]
        sites = [None if draw(st.booleans()) and draw(st.booleans()) else s for s in sites]
        moves[key] = (float(draw(st.integers(1, 20))), *sites)
    return routes, [(*k, *v) for k, v in moves.items()]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(recorded_cases())
def test_recorded_assignment_matches_brute_force(spark, case):
    from farebox.operators import demand
    routes, moves = case
    paths = paths_frame(spark, routes)
    freq = {t: f for _, t, _, f, _ in routes}
    cap = {t: c for _, t, _, _, c in routes}
    freq_df = spark.createDataFrame([(r, t, f) for r, t, _, f, _ in routes],
                                    "route_id long, trip_id long, num_of_trips double")
    cap_df = spark.createDataFrame([(r, t, c) for r, t, _, _, c in routes],
                                   "route_id long, trip_id long, capacity double")
    mv = spark.createDataFrame(moves, "route_id long, trip_id_on long, stop_sequence_on int, "
                                      "stop_id_on long, trip_id_off long, stop_sequence_off int, "
                                      "stop_id_off long, cnt double, site_id_on long, "
                                      "site_id_off long")
    result = asg.assign_actual(mv, paths, freq_df, demand.MOVE_KEY)
    occ = asg.segment_occupancy(network.trip_segments(paths), result.legs, freq_df, cap_df)

    rows = [r.asDict() for r in paths.collect()]
    net = brute.Network(rows, {r["trip_id"]: r["variant_name"] for r in rows}, freq)
    legs, unassigned, *_ = brute.assign_actual(net, [r.asDict() for r in mv.collect()])
    assert brute.same_segments(occ, brute.occupancy(net, cap, legs)) == []
    got = {tuple(r[c] for c in demand.MOVE_KEY): r.reason for r in result.unassigned.collect()}
    assert got == unassigned


def _window_offset(hour: int, is_end: bool) -> int:
    """Hours after the service date's midnight: 0-3 are next day, and so is an end of 4."""
    return hour + 24 if hour < 4 or (is_end and hour == 4) else hour


@st.composite
def window_cases(draw):
    start = draw(st.integers(0, 23))
    end = draw(st.integers(0, 24).filter(
        lambda e: _window_offset(start, False) < _window_offset(e, True)))
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=d) for d in range(6)]
    rows = draw(st.lists(st.tuples(st.sampled_from(days), st.integers(-24 * 60, 72 * 60)),
                         min_size=1, max_size=40))
    wanted = draw(st.lists(st.sampled_from(days), min_size=1, max_size=4, unique=True))
    return (start, end), rows, wanted


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(window_cases())
def test_service_window_keeps_exactly_the_rows_of_the_rule(spark, case):
    from farebox.functions import calendar as cal
    hours, rows, wanted = case
    data = [(d, dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=m)) for d, m in rows]
    df = spark.createDataFrame(data, "service_date date, ts timestamp_ntz")
    got = sorted(tuple(r) for r in cal.service_window(df, "ts", wanted, hours).collect())
    lo, hi = (_window_offset(hours[0], False), _window_offset(hours[1], True))
    want = sorted((d, t) for d, t in data if d in wanted and
                  dt.datetime.combine(d, dt.time()) + dt.timedelta(hours=lo) <= t
                  < dt.datetime.combine(d, dt.time()) + dt.timedelta(hours=hi))
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 23), st.integers(1, 24),
       st.lists(st.tuples(st.integers(0, 23), st.integers(0, 59)), min_size=1, max_size=40))
def test_clock_window_keeps_the_times_of_its_hours(spark, start, end, clock):
    from farebox.functions import calendar as cal
    times = [f"{h:02d}:{m:02d}:00" for h, m in clock]
    df = spark.createDataFrame([(t,) for t in times], "time string")
    got = sorted(r.time for r in df.where(cal.clock_window("time", (start, end))).collect())
    # The window is [start, end) on the clock, running past midnight when start >= end.
    hours_in = ({h for h in range(start, end)} if start < end
                else {h for h in range(24) if h >= start or h < end % 24})
    assert got == sorted(t for t, (h, _) in zip(times, clock) if h in hours_in)
