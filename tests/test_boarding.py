"""Boarding full vehicles: a worked example, and the whole forecast run followed stop by stop."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.operators.boarding import left_behind
from farebox.plans import run


def test_worked_example(spark):
    # 100 places; 80 wait at the first stop for the third and 40 for the second. Trip 2 has no places.
    legs = [(1, 1, 3, 50.0), (1, 1, 3, 30.0), (1, 1, 2, 40.0), (1, 2, 3, 50.0), (2, 1, 2, 7.0), (3, 1, 2, 1e-9)]
    places = [(1, 100.0), (2, 0.0), (3, 5.0)]
    got = {(r.trip_id, r.stop_sequence): tuple(r[2:]) for r in left_behind(
        spark.createDataFrame(legs, "trip_id long, stop_sequence_on int, stop_sequence_off int, corr_cnt double"),
        spark.createDataFrame(places, "trip_id long, trip_capacity double")).collect()}
    assert got == {(1, 1): pytest.approx((120, 100, 20, 100)), (2, 1): (7, 0, 7, 0),
                   (1, 2): pytest.approx((50, 100 / 3, 50 / 3, 100))}


def follow(legs, places):
    """The same for each trip in turn: (waiting, boarded, left behind, on board) at every stop where any wait."""
    rides, out = defaultdict(list), {}
    for r in legs:
        rides[r.file_name, r.trip_id].append((r.stop_sequence_on, r.stop_sequence_off, r.corr_cnt))
    for trip, own in rides.items():
        riding = []
        for stop in sorted({on for on, _, _ in own}):
            riding = [(off, n) for off, n in riding if off > stop]
            here = [(off, n) for on, off, n in own if on == stop]
            waiting, free = sum(n for _, n in here), places[trip] - sum(n for _, n in riding)
            share = min(1.0, max(free, 0) / waiting) if waiting else 1.0
            riding += [(off, n * share) for off, n in here]
            if waiting >= 1e-6:
                out[*trip, stop] = (waiting, waiting * share, waiting * (1 - share), sum(n for _, n in riding))
    return out


def rows_of(frame):
    return {(r.file_name, r.trip_id, r.stop_sequence): (r.waiting, r.boarded, r.left_behind, r.on_board) for r in frame.collect()}


def test_forecast_run(spark, sf0001):
    result = run.run_load_model(spark, sf0001)
    places = result.trips_occupancy.groupBy("file_name", "trip_id").agg(F.max("trip_capacity").alias("trip_capacity"))
    legs = result.legs.collect()
    for size in (1, 50):  # with vehicles as they are, and with so much smaller ones that many stay behind
        smaller = places.withColumn("trip_capacity", F.col("trip_capacity") / size)
        want = follow(legs, {(r.file_name, r.trip_id): r.trip_capacity for r in smaller.collect()})
        got = rows_of(left_behind(result.legs, smaller, ["file_name"]))
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=2e-6) for k in want)
        if size == 1:
            again = rows_of(run.forecast_left_behind(spark, sf0001))
            assert got.keys() == again.keys() and all(again[k] == pytest.approx(got[k]) for k in got)
    assert any(0 < boarded < waiting for waiting, boarded, *_ in want.values())
