"""The whole load-model run: frequency recovery, the report, and writing the results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox import cli
from farebox.operators import network, supply
from farebox.operators.network import UnusableScenario
from farebox.operators.ridership import MissingServiceDays
from farebox.plans import run, transit
from farebox.plans.params import RunConfig
from farebox.sources import results
from farebox.sources.tables import Tables


def test_recovery_uses_the_latest_revision_without_calendar(spark):
    freq = spark.createDataFrame([(1, 10, 0.0), (1, 11, 0.0), (1, 12, 3.0)],
                                 "route_id long, trip_id long, num_of_trips double")
    idle = spark.createDataFrame([(1, 10), (1, 11)], "route_id long, trip_id long")
    start = dt.date(2024, 1, 1)
    timetable = spark.createDataFrame(
        [(10, 5, "08:00:00", 4, 1, start, None, 1), (10, 5, "08:00:00", 2, 2, start, None, 1),
         (10, 5, "09:00:00", 7, 2, start, None, 1), (11, 5, "08:00:00", 0, 1, start, None, 1)],
        "trip_id long, service_id long, time string, num_of_trips int, log_id long, "
        "valid_from date, valid_to date, scenario_id int")
    updated, still_idle = supply.recover_frequency(freq, idle, timetable,
                                                   ["2024-03-04", "2024-03-05"], (8, 9))
    assert {r.trip_id: r.num_of_trips for r in updated.collect()} == {10: 2.0, 11: 0.0, 12: 3.0}
    assert [(r.route_id, r.trip_id) for r in still_idle.collect()] == [(1, 11)]


def stored_rows(spark, store):
    """All stored rows of each result table, by run."""
    out = defaultdict(Counter)
    for table in results.RESULTS:
        for row in results.read_runs(spark, store, table).collect():
            out[row.run, table][tuple(row)] += 1
    return out


def test_runs_are_stored_side_by_side(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    sizes = {(r.run, r.table_name): (r.rows, r.passengers) for r in run.store_all_runs(spark, sf0001, store).collect()}
    files = {r.file_name for r in transit.forecast_matrix(spark, sf0001).collect()}
    assert sizes.keys() == {(r, t) for r in files | {"actual"} for t in run.PASSENGERS}
    before = stored_rows(spark, store)
    result = run.run_load_model(spark, sf0001, mode="actual")
    for table in results.RESULTS:
        frame = getattr(result, table)
        kept = results.read_runs(spark, store, table).where("run = 'actual'").select(*frame.columns)
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, frame.collect())), table
    assert sizes["actual", "trips_occupancy"] == (result.trips_occupancy.count(), pytest.approx(
        result.trips_occupancy.agg(F.sum("trip_in")).first()[0]))
    assert sizes["actual", "routes_no_schedule"][1] is None

    # The same run again, with one hour changed, replaces its own results and no others.
    run.save_results(run.run_load_model(spark, sf0001, RunConfig(hours=(17, 18)), "actual"), store)
    after = stored_rows(spark, store)
    changed = {key for key in before.keys() | after.keys() if before[key] != after[key]}
    assert changed and {name for name, _ in changed} == {"actual"}
    assert any(row[3] == "17-18" for row in after["actual", "info"])


def test_broken_off_save_leaves_the_run_before(spark, tmp_path):
    def tables(n, name="r"):
        # Made up for the test: one row in each table.
        row = spark.createDataFrame([(name, n, n, str(n))], "run string, route_id long, trip_id long, key string")
        return {table: row for table in results.RESULTS}

    results.save_runs(tables(1), str(tmp_path))
    results.save_runs(tables(5, "other"), str(tmp_path))
    with pytest.raises(KeyError):
        results.save_runs({t: f for t, f in tables(2).items() if t != "info"}, str(tmp_path))
    kept = {(r.run, r.trip_id) for r in results.read_runs(spark, str(tmp_path), "trips_occupancy").collect()}
    assert kept == {("r", 1), ("other", 5)}
    results.save_runs({t: f if t == "info" else f.limit(0) for t, f in tables(3).items()}, str(tmp_path))
    assert [r.run for r in results.read_runs(spark, str(tmp_path), "trips_occupancy").collect()] == ["other"]
    sizes = {(r.run, r.table_name): (r.rows, r.passengers) for r in run.run_sizes(spark, str(tmp_path)).collect()}
    assert sizes["r", "trips_occupancy"] == (0, 0.0) and sizes["r", "routes_no_schedule"] == (0, None)


def test_report_totals_balance(spark, sf0001):
    info = {r.key: r.value for r in run.run_load_model(spark, sf0001, RunConfig(forecast_file="forecast_2030_pm.csv")).info.collect()}
    total = sum(float(info[k].replace(",", "")) for k in ("pass1", "pass2", "unassigned"))
    assert abs(total - float(info["demand"].replace(",", ""))) < 0.02
    assert info["forecast_file"] == "forecast_2030_pm.csv"
    assert info["mode"] == "forecast" and info["hours"] == "08-09"


def test_recorded_run_refuses_missing_days(spark, sf0001):
    with pytest.raises(MissingServiceDays):
        run.run_load_model(spark, sf0001, RunConfig(span_end="2024-03-20"), "actual")


def test_command_line_arguments_describe_the_run():
    args = cli.parser().parse_args(["--tables", "t", "--out", "o", "--hours", "23-2",
                                    "--start", "2024-03-08", "--end", "2024-03-09",
                                    "--exclude-trips", "5,7", "--include-rail"])
    cfg = cli.config(args)
    assert cfg.hours == (23, 2) and cfg.exclude_trips == (5, 7) and cfg.include_rail
    assert cfg.observed_start == "2024-03-08" and cfg.network_dates == cfg.dates


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_command_line_run_joins_the_store(spark, sf0001, tmp_path, fmt):
    for name in ("monday", "tuesday"):
        day = {"monday": "2024-03-04", "tuesday": "2024-03-05"}[name]
        cli.main(["--tables", sf0001, "--out", str(tmp_path), "--mode", "actual", "--name", name,
                  "--start", day, "--end", day, "--format", fmt])
    dates = {r.run: r.value for r in results.read_runs(spark, str(tmp_path), "info", fmt).where("key = 'od_dates'").collect()}
    assert dates == {"monday": "2024-03-04", "tuesday": "2024-03-05"}
    rows = results.read_runs(spark, str(tmp_path), "trips_occupancy", fmt).groupBy("run").count().collect()
    assert {r.run for r in rows} == set(dates) and all(r["count"] > 0 for r in rows)


def test_trips_that_ended_during_the_run_keep_their_passengers(spark, sf0001, tmp_path):
    occupancy = run.run_load_model(spark, sf0001, mode="actual").trips_occupancy
    busiest = occupancy.groupBy("trip_id").agg(F.sum("trip_in").alias("n")).orderBy(F.desc("n")).first()
    for table in os.listdir(sf0001):
        if table != "trips.parquet":
            (tmp_path / table).symlink_to(os.path.join(sf0001, table))
    # The trip is made to end after the first week.
    ended = F.when(F.col("trip_id") == busiest.trip_id, F.lit(dt.date(2024, 3, 12))).otherwise(F.col("valid_to"))
    (Tables(spark, sf0001).trips.withColumn("valid_to", ended).where("valid_to IS NULL OR valid_from < valid_to")
     .write.parquet(str(tmp_path / "trips.parquet")))
    after = run.run_load_model(spark, str(tmp_path), mode="actual").trips_occupancy
    assert after.where(F.col("trip_id") == busiest.trip_id).agg(F.sum("trip_in")).first()[0] > 0


def test_weekday_runs_average_over_weekdays_only(spark, sf0001):
    cfg = RunConfig(demand_ranges=(("2024-03-04", "2024-03-17", "weekdays"),))
    assert len(cfg.dates) == 10 and cfg.network_dates == cfg.dates
    every_day = transit.planned_departures(spark, sf0001).collect()
    runs = defaultdict(list)
    for r in every_day:
        if r.service_date.weekday() < 5:
            runs[r.trip_id].append(r.departures)
    got = {r.trip_id: r.num_of_trips for r in transit.mean_planned_frequency(spark, sf0001, cfg).collect() if r.num_of_trips}
    assert got == pytest.approx({trip: sum(n) / len(n) for trip, n in runs.items()})
    assert any(r.service_date.weekday() >= 5 for r in every_day)


def test_command_line_date_lists():
    base = ["--tables", "t", "--out", "o"]
    args = cli.parser().parse_args([*base, "--demand-dates", "2024-03-04:2024-03-10:weekends,2024-03-12",
                                    "--network-dates", "2024-03-11:2024-03-12"])
    cfg = cli.config(args)
    assert [d.day for d in cfg.dates] == [9, 10, 12] and [d.day for d in cfg.network_dates] == [11, 12]
    with pytest.raises(SystemExit):
        cli.parser().parse_args([*base, "--demand-dates", "2024-03-04:2024-03-10:mondays"])


def test_runs_refuse_unusable_scenarios(spark, sf0001):
    with pytest.raises(UnusableScenario, match="not registered"):
        run.run_load_model(spark, sf0001, RunConfig(scenario_id=77))
    with pytest.raises(UnusableScenario, match="no trips on 2024-03-10"):
        run.run_load_model(spark, sf0001, RunConfig(scenario_id=3))


def test_scenario_inventory_lists_unregistered_ones(spark):
    day = dt.date(2024, 3, 1)
    rows = "scenario_id int, valid_from date, valid_to date"
    trips = spark.createDataFrame([(1, day, None), (1, day, dt.date(2024, 3, 17)), (4, day, dt.date(2024, 3, 2))], rows)
    scenarios = spark.createDataFrame([(1, "base"), (3, None)], "scenario_id long, description string")
    got = network.scenario_inventory(scenarios, {"trips": trips, "stops": trips.limit(0)}, "2024-03-17").collect()
    assert {tuple(r) for r in got} == {(1, "base", True, 1, 0), (3, None, True, 0, 0), (4, None, False, 0, 0)}


def test_weekend_rows_leave_the_weekday_columns(spark, sf0001, tmp_path):
    for table in os.listdir(sf0001):
        if table != "onoff.parquet":
            (tmp_path / table).symlink_to(os.path.join(sf0001, table))
    weekend = F.weekday("service_date") >= 5
    onoff = Tables(spark, sf0001).onoff
    onoff.withColumn("cnt", F.when(weekend, 50.0).otherwise(F.col("cnt"))).write.parquet(str(tmp_path / "onoff.parquet"))
    key = ["trip_id", "stop_sequence_on"]
    before, after = ({tuple(r[c] for c in key): r for r in run.weekday_weekend_occupancy(spark, base).collect()}
                     for base in (sf0001, str(tmp_path)))
    own = RunConfig(demand_ranges=(("2024-03-04", "2024-03-17", "weekdays"),))
    alone = {tuple(r[c] for c in key): r for r in run.actual_trips_occupancy(spark, sf0001, own).collect()}
    assert before.keys() == after.keys() == alone.keys()
    for k, r in before.items():
        for c in ("num_of_trips", "trip_volume", "trip_voc"):
            assert r[f"weekday_{c}"] == after[k][f"weekday_{c}"] == alone[k][c]
    assert any(r.weekend_trip_volume != after[k].weekend_trip_volume for k, r in before.items())


def test_places_left_follow_from_load_and_levels(spark, sf0001):
    levels = {r.transport_type: r for r in Tables(spark, sf0001).transport_capacities.where("capacity_class = 'БВ'").collect()}
    types = {r.trip_id: r.transport_type for r in transit.network_union_over_dates(spark, sf0001).collect()}
    segments = {(r.file_name, r.trip_id, r.stop_sequence_on): r for r in run.forecast_trips_occupancy(spark, sf0001).collect()
                if r.num_of_trips > 0}
    rows = run.forecast_places_left(spark, sf0001).collect()
    assert len(rows) == len(segments)
    for r in rows:
        s, level = segments[r.file_name, r.trip_id, r.stop_sequence_on], levels[types[r.trip_id]]
        load = s.trip_volume / s.num_of_trips
        assert (r.vehicle_load, r.comfortable_left, r.border_left) == pytest.approx(
            (load, level.comfortable_level - load, level.border_level - load))


def test_runs_of_both_modes_share_their_lines(spark, sf0001, tmp_path, monkeypatch):
    built = []
    build = run.build_lines
    monkeypatch.setattr(run, "build_lines", lambda *args: built.append(args) or build(*args))
    run.store_all_runs(spark, sf0001, str(tmp_path / "store"))
    assert len(built) == 1
