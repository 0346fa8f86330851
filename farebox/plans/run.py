"""One whole load-model run: demand, supply, both passes, occupancy and the run report.

``run_load_model`` returns the result tables as lazy frames; ``save_results`` adds them
to a store that keeps many runs side by side.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import date_range, service_window
from farebox.operators import assignment as asg
from farebox.operators import demand, network, supply
from farebox.operators.boarding import left_behind
from farebox.operators.reach import fewest_rides
from farebox.operators.ridership import missing_days, require_complete_days
from farebox.plans import transit
from farebox.plans.params import DEFAULT_RUN, RunConfig
from farebox.session import fresh_dir, materialize
from farebox.sources import results
from farebox.sources.tables import Tables

MODES = ("forecast", "actual")
SCHEDULES = ("planned", "observed")
RECORDED_RUN = "actual"
# What adds up to the passengers of a result table.
PASSENGERS = {"trips_occupancy": "trip_in", "onoff_no_trips": "cnt", "routes_no_schedule": None}


class LoadModelResult(NamedTuple):
    """The results of one run. With a forecast, each frame has a row set for every ``file_name``."""

    trips_occupancy: DataFrame
    onoff_no_trips: DataFrame
    routes_no_schedule: DataFrame
    info: DataFrame
    summary: DataFrame
    legs: DataFrame


def run_frequency(t: Tables, cfg: RunConfig, moves: DataFrame, mode: str):
    """Trip frequency of the run and the trips left without any schedule.

    With the planned schedule, trips that demand names but no active calendar
    serves get their timetable rows back without the calendar (a forecast
    matrix names no trips, so every idle trip is considered). The observed
    schedule has no such step.
    """
    if cfg.schedule == "observed":
        freq = transit.observed_frequency(t, cfg)
        return freq, freq.limit(0).select("route_id", "trip_id")
    freq = materialize(transit.planned_frequency(t, cfg))
    if mode == "forecast":
        idle = freq.where(F.col("num_of_trips") == 0).select("route_id", "trip_id")
    else:
        idle = materialize(supply.unscheduled_demand_trips(freq, moves))
    return supply.recover_frequency(freq, idle, t.timetable, cfg.network_dates, cfg.hours,
                                    cfg.scenario_id, cfg.today)


def run_info(cfg: RunConfig, mode: str, summary: DataFrame) -> DataFrame:
    """Key/value report of each run in ``summary``: parameters, dates, hour window and rounded totals."""
    params = [
        ("mode", mode), ("schedule", cfg.schedule), ("scenario_id", str(cfg.scenario_id)),
        ("include_rail", str(cfg.include_rail).lower()),
        ("exclude_trips", ",".join(str(x) for x in cfg.exclude_trips)),
        ("od_dates", ",".join(d.isoformat() for d in cfg.dates)),
        ("network_state_dates", ",".join(d.isoformat() for d in cfg.state_dates)),
        ("hours", f"{cfg.hours[0]:02d}-{cfg.hours[1]:02d}"),
        ("od_aggregate", cfg.od_agg),
    ]
    totals = ["demand", "pass1", "pass2", "unassigned"]
    named = ([F.struct(F.lit("forecast_file").alias("key"), F.col("file_name").alias("value"))]
             if mode == "forecast" else [])
    entries = [F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in params] + named + [
        F.struct(F.lit(k).alias("key"), F.format_number(F.col(k), 2).alias("value"))
        for k in totals]
    by = ["file_name"] if mode == "forecast" else []
    return (summary.select(*by, F.posexplode(F.array(*entries)).alias("position", "entry"))
            .select(*by, F.col("entry.key").alias("key"), (F.col("position") + 1).alias("position"),
                    F.col("entry.value").alias("value")))


class Network(NamedTuple):
    """Supply side of a run: selected trips, their paths, frequency and capacity."""
    trips: DataFrame
    paths: DataFrame
    frequency: DataFrame
    capacity: DataFrame
    unscheduled: DataFrame


class Lines(NamedTuple):
    """What a network offers on the run's dates, whoever rides it."""
    trips: DataFrame
    paths: DataFrame
    capacity: DataFrame


def build_lines(t: Tables, cfg: RunConfig, stops: DataFrame | None = None) -> Lines:
    """Trips, paths and capacity for the run's dates, each materialized once, since several joins use it."""
    trips = materialize(transit.network_union(t, cfg))
    paths = materialize(transit.run_paths(t, cfg, stops))
    cap = materialize(supply.trip_capacity(trips, transit.fleet_per_day(t, cfg),
                                           supply.default_capacities(t.vehicle_capacities)))
    return Lines(trips, paths, cap)


def build_network(t: Tables, cfg: RunConfig, mode: str = "forecast", stops: DataFrame | None = None,
                  lines: Lines | None = None) -> Network:
    """Trips, paths, frequency (with recovery) and capacity for the run's dates.

    Each part feeds several joins of the assignment, so each is materialized
    once in the shared work folder. ``stops`` gives the sites of the paths where they
    aren't to follow the run's own dates. ``lines`` are those of a run on the same dates, if there are any yet.
    """
    window_moves = None
    if mode == "actual":
        window_moves = service_window(t.onoff, "timestamp_on", cfg.dates, cfg.hours)
    trips, paths, cap = lines or build_lines(t, cfg, stops)
    freq, idle = run_frequency(t, cfg, window_moves, mode)
    return Network(trips, paths, materialize(freq), cap, idle)


def run_load_model(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN,
                   mode: str = "forecast", lines: Lines | None = None) -> LoadModelResult:
    """The whole run for either mode and either schedule, on the tables under ``base``.

    Runs of both modes on the same dates can share their ``lines``.
    """
    return run_on_tables(Tables(spark, base), cfg, mode, lines)


def run_on_tables(t: Tables, cfg: RunConfig = DEFAULT_RUN, mode: str = "forecast",
                  lines: Lines | None = None) -> LoadModelResult:
    """The same on given tables."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if cfg.schedule not in SCHEDULES:
        raise ValueError(f"unknown schedule {cfg.schedule!r}")
    network.require_scenario(t.scenarios, t.trips, cfg.scenario_id, cfg.state_dates)
    if mode == "actual":
        require_complete_days(missing_days(t.spark, {"onoff": t.onoff}, cfg.dates))
    if cfg.schedule == "observed":
        require_complete_days(missing_days(t.spark, {"arrivals": t.arrivals}, cfg.observed_dates))
    net = build_network(t, cfg, mode, lines=lines)
    paths, freq, idle = net.paths, net.frequency, net.unscheduled
    segments, by = network.trip_segments(paths), []
    if mode == "forecast":
        moves = transit.forecast_moves(t, cfg.forecast_path)
        if cfg.forecast_file:
            moves = moves.where(F.col("file_name") == cfg.forecast_file)
        moves = materialize(moves)
        # Matrices are alternatives: every file loads the whole network by itself.
        names = [F.lit(r["file_name"]) for r in moves.select("file_name").distinct().collect()]
        files = F.explode(F.array(*names).cast("array<string>"))
        if cfg.forecast_file and not names:
            raise ValueError(f"no forecast file {cfg.forecast_file!r}")
        segments, idle, by = segments.withColumn("file_name", files), idle.withColumn("file_name", files), ["file_name"]
        result = asg.assign_forecast(moves, paths, freq)
        unassigned = result.unassigned.select("file_name", "site_id_on", "site_id_off", "cnt",
                                              "reason")
    else:
        moves = materialize(transit.recorded_moves(t, cfg))
        result = asg.assign_actual(moves, paths, freq, demand.MOVE_KEY)
        unassigned = result.unassigned.select(*transit.OD_COLUMNS, "site_id_on", "site_id_off",
                                              "reason")
    occupancy = materialize(
        asg.segment_occupancy(segments, result.legs, freq, net.capacity, by))
    summary = asg.assignment_summary(result, occupancy, by)
    return LoadModelResult(occupancy, unassigned, idle, run_info(cfg, mode, summary), summary, result.legs)


def save_results(result: LoadModelResult, store: str, name: str | None = None, fmt: str = "parquet") -> None:
    """Adds a run to the store under ``name``, where it replaces an earlier run of that name.

    Every forecast matrix is a run of its own, named after its file, with ``name`` before it if given.
    """
    tables = {}
    for table in results.RESULTS:
        frame = getattr(result, table)
        own = [F.col("file_name")] if "file_name" in frame.columns else [] if name else [F.lit(RECORDED_RUN)]
        tables[table] = frame.withColumn("run", F.concat_ws(" ", *([F.lit(name)] if name else []), *own))
    results.save_runs(tables, store, fmt)


def run_sizes(spark: SparkSession, store: str) -> DataFrame:
    """Rows and passengers of every result table of every run in the store, also of empty tables."""
    sizes = None
    for table, passengers in PASSENGERS.items():
        total = F.coalesce(F.sum(passengers), F.lit(0.0)) if passengers else F.lit(None).cast("double")
        size = (results.read_runs(spark, store, table).groupBy("run")
                .agg(F.count(F.lit(1)).alias("rows"), total.alias("passengers"))
                .withColumn("table_name", F.lit(table)))
        sizes = size if sizes is None else sizes.unionByName(size)
    runs = results.read_runs(spark, store, "info").select("run").distinct()
    tables = F.explode(F.array(*map(F.lit, PASSENGERS)))
    counted = F.col("table_name").isin([t for t, p in PASSENGERS.items() if p])
    return (runs.withColumn("table_name", tables).join(sizes, ["run", "table_name"], "left")
            .select("run", "table_name", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.when(counted, F.coalesce("passengers", F.lit(0.0))).alias("passengers")))


def store_all_runs(spark: SparkSession, base: str, store: str | None = None, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Runs the load model on recorded demand and on every forecast matrix, and stores the results.

    ``store`` is the folder of the store, by default a new one under the session's shared work
    folder. Returns the sizes of all result tables in it.
    """
    store = store or fresh_dir(spark, "load-model")
    lines = build_lines(Tables(spark, base), cfg)
    for mode in ("actual", "forecast"):
        save_results(run_load_model(spark, base, cfg, mode, lines), store)
    return run_sizes(spark, store)


def forecast_legs(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Which trips carry each forecast move, between which stops and with how many passengers."""
    return run_load_model(spark, base, cfg, "forecast").legs.select(
        *asg.FORECAST_MOVE_KEY, "pass", "route_id", "trip_id", "stop_sequence_on", "stop_sequence_off", "corr_cnt")


def actual_legs(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Which trips of its own route carry each recorded move, and by which rule they were matched."""
    return run_load_model(spark, base, cfg, "actual").legs.select(
        f"{asg.MOVE_ID}.*", "rule", "trip_id", F.col("stop_sequence_on").alias("leg_on"),
        F.col("stop_sequence_off").alias("leg_off"), "corr_cnt")


def forecast_trips_occupancy(spark: SparkSession, base: str,
                             cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Boardings, load and volume over capacity per segment, for each forecast matrix."""
    return run_load_model(spark, base, cfg, "forecast").trips_occupancy


def forecast_unassigned_moves(spark: SparkSession, base: str,
                              cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Forecast moves no trip could carry: ``no_routes`` or ``no_schedules``."""
    return run_load_model(spark, base, cfg, "forecast").onoff_no_trips


def forecast_assignment_summary(spark: SparkSession, base: str,
                                cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Demand, placed by each pass, unassigned, boardings and alightings of each forecast matrix."""
    return run_load_model(spark, base, cfg, "forecast").summary


def crowded_segments(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN,
                     n: int = 20) -> DataFrame:
    """The most crowded segments of the forecast runs by volume over capacity."""
    occ = forecast_trips_occupancy(spark, base, cfg).where(F.col("trip_voc").isNotNull())
    return occ.orderBy(F.desc("trip_voc"), F.desc("trip_volume"), "trip_id",
                       "stop_sequence_on", "file_name").limit(n)


def morning_crowding(spark: SparkSession, base: str) -> DataFrame:
    """The most crowded segments under the morning matrix."""
    return crowded_segments(spark, base, RunConfig(forecast_file="forecast_2030_am.csv"))


def actual_trips_occupancy(spark: SparkSession, base: str,
                           cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Boardings, load and volume over capacity per segment for recorded demand."""
    return run_load_model(spark, base, cfg, "actual").trips_occupancy


def actual_unassigned_moves(spark: SparkSession, base: str,
                            cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Recorded moves no trip of their route could carry, with the reason."""
    return run_load_model(spark, base, cfg, "actual").onoff_no_trips


def actual_assignment_summary(spark: SparkSession, base: str,
                              cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Demand, placed by each pass, unassigned, boardings and alightings of the recorded run."""
    return run_load_model(spark, base, cfg, "actual").summary


def forecast_run_info(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The report of a forecast run with the planned schedule."""
    return run_load_model(spark, base, cfg, "forecast").info.select("key", "position", "value")


def actual_run_info(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The report of a recorded-demand run with the planned schedule."""
    return run_load_model(spark, base, cfg, "actual").info


def routes_no_schedule(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Trips recorded demand names that neither calendar nor timetable recovery can schedule."""
    t = Tables(spark, base)
    window_moves = service_window(t.onoff, "timestamp_on", cfg.dates, cfg.hours)
    return run_frequency(t, cfg, window_moves, "actual")[1]


def observed_actual_trips_occupancy(spark: SparkSession, base: str,
                                    cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Segment occupancy of recorded demand using observed departures as frequency."""
    observed = RunConfig(**{**cfg.__dict__, "schedule": "observed",
                            "span_start": cfg.observed_start, "span_end": cfg.observed_end})
    return run_load_model(spark, base, observed, "actual").trips_occupancy


def forecast_rides(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """How many vehicles a passenger of each forecast move must board, changing wherever trips share a site.

    Shows which of the demand that no trip or route carries could be served by changing. Null where
    running trips don't lead from one site to the other at all.
    """
    t = Tables(spark, base)
    net = build_network(t, cfg)
    running = net.paths.join(net.frequency.where("num_of_trips > 0"), "trip_id", "left_semi")
    moves = materialize(transit.forecast_moves(t))
    rides = fewest_rides(moves, running)
    return moves.join(rides, ["site_id_on", "site_id_off"]).select(
        "file_name", "site_id_on", "site_id_off", "cnt", "rides")


def forecast_places_left(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Places left in each vehicle on every forecast segment, up to the comfortable and the most crowded level.

    The levels are those of a large vehicle of the trip's transport type; null where none is given.
    """
    t = Tables(spark, base)
    levels = supply.class_capacities(t.transport_capacities)
    trips = transit.network_union(t, cfg).select("trip_id", "transport_type").join(levels, "transport_type", "left")
    load = F.col("trip_volume") / F.col("num_of_trips")
    return (forecast_trips_occupancy(spark, base, cfg).where("num_of_trips > 0").join(trips, "trip_id", "left")
            .select("file_name", "route_id", "trip_id", "stop_sequence_on", "site_id_on", "site_id_off",
                    load.alias("vehicle_load"), (F.col("capacity_left") - load).alias("comfortable_left"),
                    (F.col("capacity") - load).alias("border_left")))


def weekday_weekend_occupancy(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Load and crowding of every segment on working days beside those at weekends, from recorded demand."""
    segment = ["route_id", "trip_id", "stop_sequence_on", "site_id_on", "site_id_off"]
    sides = []
    for kind in ("weekday", "weekend"):
        own = replace(cfg, demand_ranges=((cfg.span_start, cfg.span_end, f"{kind}s"),))
        sides.append(actual_trips_occupancy(spark, base, own).select(
            *segment, *[F.col(c).alias(f"{kind}_{c}") for c in ("num_of_trips", "trip_volume", "trip_voc")]))
    return sides[0].join(sides[1], segment, "full")


def timetable_change_impact(spark: SparkSession, base: str, before: tuple[str, str] = ("2024-03-04", "2024-03-10"),
                            after: tuple[str, str] = ("2024-03-11", "2024-03-17"), cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Crowding between each two neighbouring sites before and after a change of network and timetable.

    Demand is that of the days ``before``, as site pairs that any route may serve. It is assigned once to the
    network of those days and once to that of the days ``after``, so nothing but the supply differs.
    A site pair without a segment in one of the networks has nulls there.
    """
    t = Tables(spark, base)
    stops = materialize(transit.run_stops(t, replace(cfg, demand_ranges=((*before, "all"), (*after, "all")))))
    recorded = demand.od_matrix(t.onoff, date_range(*before), cfg.hours, "mean")
    pair = ["site_id_on", "site_id_off"]
    moves = materialize(demand.attach_sites(recorded, stops).dropna(subset=pair).groupBy(*pair).agg(F.sum("cnt").alias("cnt")))
    sides = []
    for name, days in (("before", before), ("after", after)):
        own = replace(cfg, demand_ranges=((*before, "all"),), network_ranges=((*days, "all"),))
        net = build_network(t, own, "actual", stops)
        legs = asg.assign_forecast(moves, net.paths, net.frequency, pair).legs
        segments = asg.segment_occupancy(network.trip_segments(net.paths), legs, net.frequency, net.capacity)
        sides.append(segments.groupBy(*pair).agg(
            *[F.first(f"stage_{c}").alias(f"{c}_{name}") for c in ("volume", "capacity", "voc")]))
    return sides[0].join(sides[1], pair, "full")


def forecast_left_behind(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Forecast passengers who can't board because the vehicles are full, at each stop where any wait."""
    result = run_load_model(spark, base, cfg, "forecast")
    stops = result.trips_occupancy.select("file_name", "route_id", "trip_id", "trip_capacity",
                                          F.col("stop_sequence_on").alias("stop_sequence"), F.col("site_id_on").alias("site_id"))
    places = stops.groupBy("file_name", "trip_id").agg(F.max("trip_capacity").alias("trip_capacity"))
    key = ["file_name", "trip_id", "stop_sequence"]
    return left_behind(result.legs, places, ["file_name"]).join(stops.drop("trip_capacity"), key).select(
        "file_name", "route_id", "trip_id", "stop_sequence", "site_id", "waiting", "boarded", "left_behind", "on_board")
