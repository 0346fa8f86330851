"""The fewest rides between sites against a plain breadth-first search."""

from __future__ import annotations

import collections
import pathlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from farebox.plans import run, transit
from farebox.sources.tables import Tables
from frames import data_dir

PATHS = "trip_id long, stop_sequence int, site_id long"


def search(paths, origin):
    """Rides to every site that the trips lead to from ``origin``."""
    trips = collections.defaultdict(list)
    for trip, sequence, site in paths:
        trips[trip].append((sequence, site))
    rides, frontier = {origin: 0}, {origin}
    while frontier:
        found = set()
        for stops in trips.values():
            boards = [sequence for sequence, site in stops if site in frontier]
            found |= {site for sequence, site in stops if boards and sequence > min(boards)}
        level = max(rides.values()) + 1
        frontier = found - rides.keys()
        rides.update(dict.fromkeys(frontier, level))
    return rides


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_moves(spark, scale):
    base = data_dir(scale)
    net = run.build_network(Tables(spark, base), run.DEFAULT_RUN)
    running = {r.trip_id for r in net.frequency.where("num_of_trips > 0").collect()}
    paths = [(r.trip_id, r.stop_sequence, r.site_id) for r in net.paths.collect() if r.trip_id in running]
    rows = run.forecast_rides(spark, base).collect()
    from_site = {site: search(paths, site) for site in {r.site_id_on for r in rows}}
    assert all(r.rides == from_site[r.site_id_on].get(r.site_id_off) for r in rows)
    moves = {(r.file_name, r.site_id_on, r.site_id_off): r.cnt for r in transit.forecast_matrix(spark, base).collect()}
    assert moves == {(r.file_name, r.site_id_on, r.site_id_off): r.cnt for r in rows} and len(rows) == len(moves)
    direct = transit.forecast_direct_candidates(spark, base).where(F.col("trip_id").isin(list(running)))
    served = {(r.file_name, r.site_id_on, r.site_id_off) for r in direct.collect() if r.site_id_on != r.site_id_off}
    assert served <= {(r.file_name, r.site_id_on, r.site_id_off) for r in rows if r.rides == 1}
