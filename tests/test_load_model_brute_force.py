"""Both load models against a plain-Python computation of the same rules.

The inputs are the network, frequency, capacity and demand queries (each
checked against SQL elsewhere), collected to Python. The assignment and the
occupancy table are then recomputed by nested loops over those rows and
compared with the Spark results on the sf0.01 tables and on the odd-row
tables (nulls, repeated rows and keys), for the forecast matrix and for
recorded demand.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from farebox.plans import run, transit
from farebox.plans.params import DEFAULT_RUN, RunConfig
from farebox.sources.tables import Tables
from frames import data_dir


def round_half_away(x: float | None, digits: int = 2) -> float | None:
    if x is None:
        return None
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(round(x, 8))).quantize(q, rounding=ROUND_HALF_UP))


def ratio(num: float, den: float) -> float | None:
    return round_half_away(num / den) if den else None


class Network:
    """Path rows per trip in stop order, with each trip's route, variant and ends."""

    def __init__(self, paths, variants, freq):
        self.rows = defaultdict(list)
        for p in paths:
            self.rows[p["trip_id"]].append(p)
        for rows in self.rows.values():
            rows.sort(key=lambda r: r["stop_sequence"])
        self.route = {t: rows[0]["route_id"] for t, rows in self.rows.items()}
        self.variant = {t: variants[t] for t in self.rows}
        self.first = {t: rows[0]["stop_sequence"] for t, rows in self.rows.items()}
        self.last = {t: rows[-1]["stop_sequence"] for t, rows in self.rows.items()}
        self.max_length = {t: max(r["stop_length_graph"] for r in rows)
                           for t, rows in self.rows.items()}
        self.freq = freq

    def f(self, trip):
        return self.freq.get(trip, 0.0)

    def through_pairs(self, route=None):
        """(group, trip A, trip B) for different trips of one route and variant."""
        for a_trip in self.rows:
            for b_trip in self.rows:
                if a_trip == b_trip or self.route[a_trip] != self.route[b_trip]:
                    continue
                if self.variant[a_trip] != self.variant[b_trip]:
                    continue
                if route is not None and self.route[a_trip] != route:
                    continue
                yield (self.route[a_trip], self.variant[a_trip]), a_trip, b_trip

    def split(self, chosen):
        """The two legs of each chosen through link, dropping empty ones."""
        out = {}
        for group, (_, a_trip, a_seq, b_trip, b_seq) in chosen.items():
            pieces = [(a_trip, a_seq, self.last[a_trip]), (b_trip, self.first[b_trip], b_seq)]
            pieces = [p for p in pieces if p[2] > p[1]]
            if pieces:
                out[group] = pieces
        return out

    def by_variant(self, variant_legs, cnt):
        """Legs carrying each variant's share, split by largest leg frequency; [] if none runs."""
        weights = {g: max(self.f(t) for t, _, _ in pieces) for g, pieces in variant_legs.items()}
        total = sum(weights.values())
        if total <= 0:
            return []
        return [(t, on, off, cnt * weights[g] / total)
                for g, pieces in variant_legs.items() for t, on, off in pieces]


def eq(a, b) -> bool:
    """Equality where a null never matches."""
    return a is not None and b is not None and a == b


def ends_match(row, move, side, fields) -> bool:
    """Whether a path row equals the move's ``side`` end in every listed field."""
    return all(eq(row[f], move[f"{f}_{side}"]) for f in fields)


def best_direct(net, trips, on_ok, off_ok):
    """Per trip, the link with fewest hops (then earliest boarding) whose ends pass the tests."""
    direct = {}
    for trip in trips:
        rows = net.rows[trip]
        best = None
        for a in rows:
            if not on_ok(trip, a):
                continue
            for b in rows:
                if b["stop_sequence"] > a["stop_sequence"] and off_ok(b):
                    cand = (b["stop_sequence"] - a["stop_sequence"], a["stop_sequence"],
                            b["stop_sequence"])
                    best = cand if best is None or cand < best else best
        if best:
            direct[trip] = best
    return direct


def allocate(net, direct, cnt):
    total = sum(net.f(t) for t in direct)
    if total <= 0:
        return []
    return [(t, on, off, cnt * net.f(t) / total) for t, (_, on, off) in direct.items()]


def assign_forecast(net, moves):
    """Legs, unassigned reasons, demand placed per pass, and (pass, legs) per move for a site-level matrix."""
    legs, unassigned, placed, carried = [], {}, defaultdict(float), {}
    for (file_name, son, soff), cnt in moves.items():
        direct = best_direct(net, net.rows, lambda _t, a: eq(a["site_id"], son),
                             lambda b: eq(b["site_id"], soff))
        got = allocate(net, direct, cnt)
        if got:
            legs += got
            placed[1] += cnt
            carried[(file_name, son, soff)] = 1, got
            continue
        chosen = {}
        for group, a_trip, b_trip in net.through_pairs():
            for a in net.rows[a_trip]:
                if not eq(a["site_id"], son):
                    continue
                for b in net.rows[b_trip]:
                    if b["stop_sequence"] > 1 and eq(b["site_id"], soff):
                        hops = net.last[a_trip] - a["stop_sequence"] + b["stop_sequence"]
                        cand = (hops, a_trip, a["stop_sequence"], b_trip, b["stop_sequence"])
                        if group not in chosen or cand < chosen[group]:
                            chosen[group] = cand
        got = net.by_variant(net.split(chosen), cnt)
        if got:
            legs += got
            placed[2] += cnt
            carried[(file_name, son, soff)] = 2, got
            continue
        unassigned[(file_name, son, soff)] = (
            "no_routes" if not direct and not chosen else "no_schedules")
    return legs, unassigned, placed, carried


def assign_actual(net, moves):
    """The same for recorded moves, each kept to its own route, with (rule, legs) per move."""
    legs, unassigned, placed, carried = [], {}, defaultdict(float), {}
    for m in moves:
        key = tuple(m[c] for c in MOVE_COLUMNS)
        route = m["route_id"]
        trips = [t for t in net.rows if net.route[t] == route]
        # Exact on the boarding trip, or by stops without trip ids; else retry by sites.
        fields = ("stop_sequence", "stop_id", "site_id") if m["trip_id_on"] is not None else (
            "stop_id", "site_id")
        candidates = [t for t in trips if m["trip_id_on"] in (None, t)]
        direct = best_direct(net, candidates, lambda _t, a: ends_match(a, m, "on", fields),
                             lambda b: ends_match(b, m, "off", fields))
        rule = "exact" if m["trip_id_on"] is not None else "stop"
        if not direct:
            rule = "site"
            direct = best_direct(net, trips, lambda _t, a: ends_match(a, m, "on", ("site_id",)),
                                 lambda b: ends_match(b, m, "off", ("site_id",)))
        cnt = m["cnt"]
        got = allocate(net, direct, cnt)
        if got:
            legs += got
            placed[1] += cnt
            carried[key] = rule, got
            continue
        # Recorded through: boarding trip to its end, alighting trip from its start.
        recorded = []
        t_on, t_off = m["trip_id_on"], m["trip_id_off"]
        if t_on is not None and t_off is not None and t_on != t_off:
            recorded_end = ("stop_sequence", "stop_id")
            # A stop without a site is missing from the stops table and matches nothing.
            for a in net.rows.get(t_on, []) if m["site_id_on"] is not None else []:
                if net.route[t_on] == route and ends_match(a, m, "on", recorded_end):
                    recorded.append((t_on, a["stop_sequence"], net.last[t_on]))
            for b in net.rows.get(t_off, []) if m["site_id_off"] is not None else []:
                if net.route[t_off] == route and ends_match(b, m, "off", recorded_end):
                    recorded.append((t_off, net.first[t_off], b["stop_sequence"]))
            recorded = [leg for leg in recorded if leg[2] > leg[1]]
        chosen = {}
        if recorded:
            got = net.by_variant({(route, "recorded"): recorded}, cnt)
        else:
            # Inferred through: a through link of the route with the move's stops and sites.
            stop_and_site = ("stop_id", "site_id")
            for group, a_trip, b_trip in net.through_pairs(route):
                for a in net.rows[a_trip]:
                    if not ends_match(a, m, "on", stop_and_site):
                        continue
                    for b in net.rows[b_trip]:
                        if b["stop_sequence"] > 1 and ends_match(b, m, "off", stop_and_site):
                            length = abs(net.max_length[a_trip] - a["stop_length_graph"]
                                         + b["stop_length_graph"])
                            cand = (length, a_trip, a["stop_sequence"], b_trip, b["stop_sequence"])
                            if group not in chosen or cand < chosen[group]:
                                chosen[group] = cand
            got = net.by_variant(net.split(chosen), cnt)
        if got:
            legs += got
            placed[2] += cnt
            carried[key] = "recorded" if recorded else "inferred", got
            continue
        matched = direct or recorded or chosen
        unassigned[key] = "no_schedules" if matched else "no_routes"
    return legs, unassigned, placed, carried


def occupancy(net, cap, legs):
    """The segment rows: boardings, alightings, running load, capacity and stage totals."""
    boarded, alighted = defaultdict(float), defaultdict(float)
    for trip, on, off, share in legs:
        boarded[(trip, on)] += share
        alighted[(trip, off)] += share
    segments = []
    for trip, rows in net.rows.items():
        load = 0.0
        for a, b in zip(rows, rows[1:]):
            t_in = boarded[(trip, a["stop_sequence"])]
            t_out = alighted[(trip, b["stop_sequence"])]
            load += t_in
            volume = round_half_away(load)
            load -= t_out
            trip_cap = round_half_away(cap.get(trip, 0.0) * net.f(trip))
            segments.append({
                "route_id": a["route_id"], "trip_id": trip,
                "stop_sequence_on": a["stop_sequence"], "stop_id_on": a["stop_id"],
                "site_id_on": a["site_id"], "stop_sequence_off": b["stop_sequence"],
                "stop_id_off": b["stop_id"], "site_id_off": b["site_id"],
                "num_of_trips": net.f(trip), "trip_capacity": trip_cap, "trip_in": t_in,
                "trip_out": t_out, "trip_volume": volume, "trip_voc": ratio(volume, trip_cap)})
    stage_cap, stage_vol = defaultdict(float), defaultdict(float)
    for s in segments:
        stage = (s["site_id_on"], s["site_id_off"])
        stage_cap[stage] += s["trip_capacity"]
        stage_vol[stage] += s["trip_volume"]
    for s in segments:
        stage = (s["site_id_on"], s["site_id_off"])
        s["stage_capacity"] = stage_cap[stage]
        s["stage_volume"] = round_half_away(stage_vol[stage])
        s["stage_voc"] = ratio(s["stage_volume"], s["stage_capacity"])
    return segments


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


MOVE_COLUMNS = ["route_id", "trip_id_on", "stop_sequence_on", "stop_id_on", "trip_id_off",
                "stop_sequence_off", "stop_id_off"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


FILE = "forecast_2030_am.csv"
ONE_FILE = RunConfig(forecast_file=FILE)


def run_network(spark, base, mode):
    paths = [r.asDict() for r in transit.trip_stop_paths(spark, base).collect()]
    variants = {r.trip_id: r.variant_name for r in transit.select_routes(spark, base).collect()}
    freq = {r.trip_id: r.num_of_trips
            for r in run.build_network(Tables(spark, base), DEFAULT_RUN, mode).frequency.collect()}
    cap = {r.trip_id: r.capacity for r in transit.trip_capacity(spark, base).collect()}
    return Network(paths, variants, freq), cap


@pytest.fixture(scope="module")
def forecast(spark, base):
    net, cap = run_network(spark, base, "forecast")
    moves = {(r.file_name, r.site_id_on, r.site_id_off): r.cnt
             for r in transit.forecast_matrix(spark, base).where(F.col("file_name") == FILE).collect()}
    legs, *rest = assign_forecast(net, moves)
    return occupancy(net, cap, legs), *rest


@pytest.fixture(scope="module")
def actual(spark, base):
    net, cap = run_network(spark, base, "actual")
    moves = [r.asDict() for r in transit.od_matrix_sites(spark, base).collect()]
    legs, *rest = assign_actual(net, moves)
    return occupancy(net, cap, legs), *rest


def observed_run(spark, base):
    """The recorded-demand run over the observed days with observed departures as frequency."""
    cfg = RunConfig(schedule="observed", span_start=DEFAULT_RUN.observed_start,
                    span_end=DEFAULT_RUN.observed_end, network_date=DEFAULT_RUN.observed_end)
    paths = [r.asDict() for r in transit.trip_stop_paths(spark, base, cfg).collect()]
    variants = {r.trip_id: r.variant_name
                for r in transit.select_routes(spark, base, cfg).collect()}
    freq = {r.trip_id: r.num_of_trips
            for r in transit.mean_observed_frequency(spark, base, cfg).collect()}
    cap = {r.trip_id: r.capacity for r in transit.trip_capacity(spark, base, cfg).collect()}
    net = Network(paths, variants, freq)
    moves = [r.asDict() for r in transit.od_matrix_sites(spark, base, cfg).collect()]
    legs, *_ = assign_actual(net, moves)
    return occupancy(net, cap, legs)


def same_segments(got_df, want_rows) -> list:
    want = {(s["trip_id"], s["stop_sequence_on"]): s for s in want_rows}
    got = {(r.trip_id, r.stop_sequence_on): r.asDict() for r in got_df.collect()}
    if got.keys() != want.keys():
        return [("keys", sorted(got.keys() ^ want.keys())[:5])]
    return [(k, c, got[k][c], want[k][c]) for k in want for c in want[k]
            if not close(got[k][c], want[k][c])]


def test_tables_exercise_both_passes(base, forecast, actual):
    if not base.endswith("sf0.01"):
        pytest.skip("the odd-row tables need not exercise every branch")
    for _, unassigned, placed, _ in (forecast, actual):
        assert placed[1] > 0 and placed[2] > 0 and unassigned
    assert {rule for rule, _ in actual[3].values()} >= {"exact", "stop", "site", "recorded"}


def test_forecast_occupancy_matches_brute_force(spark, base, forecast):
    assert same_segments(run.forecast_trips_occupancy(spark, base).where(F.col("file_name") == FILE), forecast[0]) == []


def test_forecast_unassigned_moves_match_brute_force(spark, base, forecast):
    got = {(r.file_name, r.site_id_on, r.site_id_off): r.reason
           for r in run.forecast_unassigned_moves(spark, base, ONE_FILE).collect()}
    assert got == forecast[1]


def same_legs(rows, move_columns, tag, on, off, carried) -> bool:
    """Whether each move has the expected legs, and each leg its pass or rule."""
    got = {(tuple(r[c] for c in move_columns), r[tag], r.trip_id, r[on], r[off]): r.corr_cnt for r in rows}
    want = {(move, why, *leg[:3]): leg[3] for move, (why, legs) in carried.items() for leg in legs}
    return len(got) == len(rows) and got == pytest.approx(want)


def test_forecast_legs_match_brute_force(spark, base, forecast):
    rows = run.forecast_legs(spark, base).where(F.col("file_name") == FILE).collect()
    assert same_legs(rows, ["file_name", "site_id_on", "site_id_off"], "pass", "stop_sequence_on", "stop_sequence_off", forecast[3])


def test_actual_legs_match_brute_force(spark, base, actual):
    assert same_legs(run.actual_legs(spark, base).collect(), MOVE_COLUMNS, "rule", "leg_on", "leg_off", actual[3])


def test_actual_occupancy_matches_brute_force(spark, base, actual):
    assert same_segments(run.actual_trips_occupancy(spark, base), actual[0]) == []


def test_actual_unassigned_moves_match_brute_force(spark, base, actual):
    got = {tuple(r[c] for c in MOVE_COLUMNS): r.reason
           for r in run.actual_unassigned_moves(spark, base).collect()}
    assert got == actual[1]


def test_forecast_summary_matches_brute_force(spark, base, forecast):
    segments, unassigned, placed, _ = forecast
    moves = {(r.file_name, r.site_id_on, r.site_id_off): r.cnt
             for r in transit.forecast_matrix(spark, base).where(F.col("file_name") == FILE).collect()}
    want = {"demand": sum(moves.values()), "pass1": placed[1], "pass2": placed[2],
            "unassigned": sum(moves[k] for k in unassigned),
            "boardings": sum(s["trip_in"] for s in segments),
            "alightings": sum(s["trip_out"] for s in segments)}
    got = run.forecast_assignment_summary(spark, base, ONE_FILE).first().asDict()
    assert {k: v for k, v in want.items() if not close(got[k], v)} == {}


def test_observed_schedule_occupancy_matches_brute_force(spark, base):
    got = run.observed_actual_trips_occupancy(spark, base)
    assert same_segments(got, observed_run(spark, base)) == []


def test_crowded_segments_are_the_top_of_the_recomputed_table(spark, base, forecast):
    rated = [s for s in forecast[0] if s["trip_voc"] is not None]
    rated.sort(key=lambda s: (-s["trip_voc"], -s["trip_volume"], s["trip_id"],
                              s["stop_sequence_on"]))
    want = [(s["trip_id"], s["stop_sequence_on"]) for s in rated[:20]]
    got = [(r.trip_id, r.stop_sequence_on) for r in run.crowded_segments(spark, base, ONE_FILE).collect()]
    assert got == want


def test_timetable_change_matches_brute_force(spark, base):
    weeks = {"before": ("2024-03-04", "2024-03-10"), "after": ("2024-03-11", "2024-03-17")}
    t = Tables(spark, base)
    sites = {r.stop_id: r.site_id for r in transit.run_stops(t, DEFAULT_RUN).collect()}
    moves = defaultdict(float)
    week = RunConfig(span_end=weeks["before"][1])
    for r in transit.od_matrix_mean(spark, base, week).collect():
        if r.stop_id_on in sites and r.stop_id_off in sites:
            moves["", sites[r.stop_id_on], sites[r.stop_id_off]] += r.cnt
    want = defaultdict(dict)
    for name, (first, last) in weeks.items():
        cfg = RunConfig(span_end=weeks["before"][1], network_ranges=((first, last, "all"),), network_date=last)
        paths = [{**r.asDict(), "site_id": sites.get(r.stop_id, -r.stop_id)} for r in transit.trip_stop_paths(spark, base, cfg).collect()]
        variants = {r.trip_id: r.variant_name for r in transit.select_routes(spark, base, cfg).collect()}
        freq = {r.trip_id: r.num_of_trips for r in run.build_network(t, cfg, "actual").frequency.collect()}
        cap = {r.trip_id: r.capacity for r in transit.trip_capacity(spark, base, cfg).collect()}
        net = Network(paths, variants, freq)
        for s in occupancy(net, cap, assign_forecast(net, moves)[0]):
            want[s["site_id_on"], s["site_id_off"]][name] = [s[f"stage_{c}"] for c in ("volume", "capacity", "voc")]
    got = {(r.site_id_on, r.site_id_off): list(r[2:]) for r in run.timetable_change_impact(spark, base).collect()}
    assert got.keys() == want.keys()
    for pair, sides in want.items():
        expected = [*sides.get("before", [None] * 3), *sides.get("after", [None] * 3)]
        assert all(map(close, got[pair], expected)), (pair, got[pair], expected)
