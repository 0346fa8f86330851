"""Jobs whose result no single SQL states: checked against brute force, exact answers
within their error bound, and the balance laws of the load model."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.plans import behaviour, behaviour_sql, run, transit
from frames import data_dir, duck


def test_pass1_allocation_matches_brute_force(spark, sf001):
    cands = transit.forecast_direct_candidates(spark, sf001).collect()
    freq = {r.trip_id: r.num_of_trips
            for r in transit.mean_planned_frequency(spark, sf001).collect()}
    per_move = defaultdict(list)
    for c in cands:
        per_move[(c.file_name, c.site_id_on, c.site_id_off)].append(c)
    want = {}
    for move, rows in per_move.items():
        total = sum(freq.get(r.trip_id, 0.0) for r in rows)
        if total > 0:
            for r in rows:
                want[(*move, r.trip_id)] = r.cnt * freq.get(r.trip_id, 0.0) / total
    got = {(r.file_name, r.site_id_on, r.site_id_off, r.trip_id): r.corr_cnt
           for r in transit.forecast_pass1_allocation(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_approximate_distinct_customers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(f"""
        SELECT period_id, count(DISTINCT CustomerID) FROM ({behaviour_sql.LINES}) GROUP BY 1
    """).fetchall())
    est = {r.period_id: r.customers_est
           for r in behaviour.monthly_active_customers_approx(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for period, n in exact.items():
        assert abs(est[period] - n) <= 0.05 * n, period


def test_approximate_wait_quantiles_within_rank_bound(spark, sf001):
    waits = sorted(w for (w,) in duck(sf001).execute(
        f"SELECT wait_days FROM ({behaviour_sql.WAITS}) WHERE wait_days >= 0").fetchall())
    n = len(waits)
    for r in behaviour.wait_days_quantiles_approx(spark, sf001).collect():
        lo = bisect.bisect_left(waits, r.wait_days_est)
        hi = bisect.bisect_right(waits, r.wait_days_est)
        assert hi > lo, "estimate is not a value of the data"
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, r.p


@pytest.mark.parametrize("mode", ["forecast", "actual"])
def test_load_model_laws_on_the_tables(spark, sf0001, mode):
    result = run.run_load_model(spark, sf0001, mode=mode)
    occ = result.trips_occupancy
    by = ["file_name"] if mode == "forecast" else []
    infos = defaultdict(dict)
    for r in result.info.where(F.col("key").isin("demand", "pass1", "pass2", "unassigned")).collect():
        infos[tuple(r[c] for c in by)][r.key] = float(r.value.replace(",", ""))
    assert len(infos) == (3 if by else 1)
    for info in infos.values():
        assert abs(info["demand"] - info["pass1"] - info["pass2"] - info["unassigned"]) < 0.03
    per_trip = occ.groupBy(*by, "trip_id").agg(F.sum("trip_in").alias("i"), F.sum("trip_out").alias("o"))
    assert per_trip.where(F.abs(F.col("i") - F.col("o")) > 1e-6).count() == 0
    assert occ.where(F.col("trip_volume") < 0).count() == 0
    last = (occ.groupBy(*by, "trip_id").agg(F.max_by(F.struct("trip_volume", "trip_out"),
                                                 "stop_sequence_on").alias("l"))
            .where(F.abs(F.col("l.trip_volume") - F.col("l.trip_out")) > 0.011))
    assert last.count() == 0
    keys = [*by, "trip_id", "stop_sequence_on"]
    assert occ.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_lines_are_each_data_blank_or_quarantined(spark, scale):
    base = data_dir(scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    data_line = re.compile(r"(-?[0-9]+)([;,\t ])(-?[0-9]+)\2([0-9]+(\.[0-9]+)?)")
    want_data, want_quarantine = {}, set()
    for file_name, line_no, line in duck(base).execute(
            "SELECT file_name, line_no, line FROM forecast_lines").fetchall():
        text = re.sub(r"[ \t\r]+$", "", line or "")
        if not text:
            continue
        m = data_line.fullmatch(text)
        if m and all(-2**63 <= int(m.group(i)) < 2**63 for i in (1, 3)):
            want_data[(file_name, line_no)] = (int(m.group(1)), int(m.group(3)),
                                               float(m.group(4)))
        else:
            want_quarantine.add((file_name, line_no))
    got_data = {(r.file_name, r.line_no): (r.site_id_on, r.site_id_off, r.cnt)
                for r in transit.parse_forecast_lines(spark, base).collect()}
    got_quarantine = [(r.file_name, r.line_no)
                      for r in transit.forecast_line_quarantine(spark, base).collect()]
    assert got_data == want_data
    assert sorted(got_quarantine) == sorted(want_quarantine)


def test_frequency_recovery_matches_brute_force(spark):
    # The larger tables are the ones with trips that demand names but no calendar serves.
    base = data_dir("sf0.1")
    if not os.path.isdir(base):
        pytest.skip("no sf0.1 tables")
    idle = {(r.route_id, r.trip_id)
            for r in transit.unscheduled_demand_trips(spark, base).collect()}
    idle_trips = {t for _, t in idle}
    rows = duck(base).execute("""
        SELECT trip_id, num_of_trips, log_id, valid_from, valid_to FROM timetable
        WHERE scenario_id = 1 AND num_of_trips > 0 AND time >= '08:00:00' AND time < '09:00:00'
    """).fetchall()
    rows = [r for r in rows if r[0] in idle_trips]
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=i) for i in range(14)]
    per_day = defaultdict(list)
    for day in days:
        state = day + dt.timedelta(days=6 - day.weekday())
        groups = defaultdict(float)
        for trip, value, log_id, start, end in rows:
            if start <= state and (end is None or state < end):
                groups[(trip, log_id, value)] += value
        best = {}
        for (trip, log_id, value), total in groups.items():
            if trip not in best or (log_id, value) > best[trip][0]:
                best[trip] = ((log_id, value), total)
        for trip, (_, total) in best.items():
            per_day[trip].append(total)
    recovered = {t for t, v in per_day.items() if sum(v) / len(v) > 0}
    want = {(r, t) for r, t in idle if t not in recovered}
    got = {(r.route_id, r.trip_id) for r in run.routes_no_schedule(spark, base).collect()}
    assert idle and got == want
