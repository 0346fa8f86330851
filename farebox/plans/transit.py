"""Transit jobs: each reads the tables under ``base`` and returns one result DataFrame.

The jobs compose the operators in ``farebox.operators`` for one run
configuration (:class:`~farebox.plans.params.RunConfig`). Most are lazy plans;
the wrong-platform report first collects its few state dates, and the arrivals
ingest writes its table before it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import date_range, service_window, state_date_col
from farebox.operators import assignment as asg
from farebox.operators import demand, links, network, ridership, supply
from farebox.operators.versioning import snapshot
from farebox.plans.params import DEFAULT_RUN, RunConfig
from farebox.session import fresh_dir
from farebox.sources.files import read_forecast_lines
from farebox.sources.tables import Tables
from farebox.streaming.ingest import ingest_arrivals

SELECTED_TRIP_COLUMNS = ["route_id", "trip_id", "mvn", "variant_name", "transport_type", "agency_id"]
PATH_COLUMNS = ["route_id", "trip_id", "stop_sequence", "stop_id", "site_id", "stop_length_graph",
                "last_sequence"]
SEGMENT_COLUMNS = ["route_id", "trip_id", "stop_sequence_on", "stop_id_on", "site_id_on",
                   "stop_sequence_off", "stop_id_off", "site_id_off"]
OD_COLUMNS = [*demand.MOVE_KEY, "cnt"]


# --- network -------------------------------------------------------------------------------

def routes_on(t: Tables, cfg: RunConfig, dates=None) -> DataFrame:
    return network.select_routes(t.trips, dates or [cfg.network_day], cfg.scenario_id,
                                 cfg.include_rail, list(cfg.exclude_trips))


def paths_on(t: Tables, cfg: RunConfig) -> DataFrame:
    day = [cfg.network_day]
    stops = network.normalize_stops(t.stops, day, cfg.scenario_id)
    return network.trip_stop_paths(routes_on(t, cfg), t.trip_stops, stops, day, cfg.scenario_id)


def run_stops(t: Tables, cfg: RunConfig) -> DataFrame:
    return network.latest_stops(network.normalize_stops(t.stops, cfg.state_dates, cfg.scenario_id))


def run_paths(t: Tables, cfg: RunConfig, stops: DataFrame | None = None) -> DataFrame:
    """The whole path of every trip of the run, as on the last state date that selects the trip.

    Sites come from ``stops``, by default those of the run's own dates.
    """
    routes = network.last_selected(routes_on(t, cfg, cfg.state_dates))
    sites = run_stops(t, cfg) if stops is None else stops
    return network.trip_stop_paths(routes, t.trip_stops, sites, cfg.state_dates, cfg.scenario_id)


def network_paths_over_dates(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stops of every trip of the run, so that trips that ended during it keep the path they had."""
    return run_paths(Tables(spark, base), cfg).select(
        "route_id", "trip_id", "stop_sequence", "stop_id", "site_id", "stop_length_graph",
        F.col("state_date").alias("last_state_date"))


def select_routes(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Trips a run may use on the network date."""
    return routes_on(Tables(spark, base), cfg).select(*SELECTED_TRIP_COLUMNS)


def select_routes_with_rail(spark: SparkSession, base: str, exclude_trips=(),
                            cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Trips a run may use when rail is included, minus the listed trips.

    ``exclude_trips`` is a list of ids or a DataFrame with a ``trip_id``
    column (anti-joined, so the list may be any size).
    """
    t = Tables(spark, base)
    chosen = network.select_routes(t.trips, [cfg.network_day], cfg.scenario_id, True,
                                   exclude_trips)
    return chosen.select(*SELECTED_TRIP_COLUMNS)


def agency_route_list(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Route labels run by the configured agency groups on the network date."""
    t = Tables(spark, base)
    return network.select_agency_routes(t.trips, cfg.network_day, list(cfg.agency_groups),
                                        cfg.scenario_id, list(cfg.exclude_trips))


def normalize_stops(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stops on the network date with their site, a missing site becoming ``-stop_id``."""
    t = Tables(spark, base)
    return (network.normalize_stops(t.stops, [cfg.network_day], cfg.scenario_id)
            .select("stop_id", "site_id", "stop_lat", "stop_lon", "log_id"))


def trip_stop_paths(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Ordered stops with cumulative distance of each selected trip on the network date."""
    return paths_on(Tables(spark, base), cfg).select(*PATH_COLUMNS)


def trip_segments(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Adjacent stop pairs of each selected trip, the skeleton of the occupancy table."""
    return network.trip_segments(paths_on(Tables(spark, base), cfg)).select(*SEGMENT_COLUMNS)


def direct_links(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Forward stop pairs on one trip with hops and travelled length."""
    return links.direct_links(paths_on(Tables(spark, base), cfg)).drop("state_date")


def through_links(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Stop pairs reached by riding a trip to its end, then another trip of the same variant."""
    out = links.through_links(paths_on(Tables(spark, base), cfg))
    return out.drop("state_date", "stop_id_on", "stop_id_off")


def network_snapshot_trips(spark: SparkSession, base: str,
                           cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The trips table as valid on each state date of the run."""
    snap = snapshot(Tables(spark, base).trips, cfg.state_dates, cfg.scenario_id)
    return snap.select("state_date", "route_id", "trip_id", "mvn", "variant_name",
                       "transport_type", "registry_type", "agency_id", "agency_group", "valid_from")


def network_union(t: Tables, cfg: RunConfig) -> DataFrame:
    return network.union_over_dates(routes_on(t, cfg, cfg.state_dates))


def network_union_over_dates(spark: SparkSession, base: str,
                             cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One trip list over the run's state dates, the latest selected state winning."""
    return network_union(Tables(spark, base), cfg)


def state_dates(spark: SparkSession, base: str, today: str | None = "2024-03-14") -> DataFrame:
    """Network state date of each service date present in the boarding data."""
    days = Tables(spark, base).onoff.select("service_date").distinct()
    return days.select("service_date", state_date_col(F.col("service_date"), today).alias("state_date"))


def active_services(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Operating calendars running on each service date of the span."""
    return supply.active_services(Tables(spark, base).services, cfg.network_dates)


def network_change_log(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Trips, stops and path rows whose state changes from one span day to the next."""
    t = Tables(spark, base)
    return network.change_log(t.trips, t.stops, t.trip_stops,
                              date_range(cfg.span_start, cfg.span_end), cfg.scenario_id)


def scenario_inventory(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Registered and used network scenarios with the rows each has on the network date."""
    t = Tables(spark, base)
    tables = {name: getattr(t, name) for name in ("trips", "stops", "trip_stops", "timetable", "fleet")}
    return network.scenario_inventory(t.scenarios, tables, cfg.network_day)


# --- supply --------------------------------------------------------------------------------

def _planned(t: Tables, cfg: RunConfig, rule: str) -> DataFrame:
    active = supply.active_services(t.services, cfg.network_dates)
    return supply.planned_departures(routes_on(t, cfg, cfg.state_dates), t.timetable, active,
                                     cfg.network_dates, cfg.hours, cfg.scenario_id, rule, cfg.today)


def planned_departures(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Planned runs per date and trip by the largest-row-value rule."""
    return _planned(Tables(spark, base), cfg, "largest")


def planned_departures_total(spark: SparkSession, base: str,
                             cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Planned runs per date and trip summing the latest revision's rows."""
    return _planned(Tables(spark, base), cfg, "total")


def planned_frequency(t: Tables, cfg: RunConfig, rule: str = "largest") -> DataFrame:
    return supply.mean_planned_frequency(network_union(t, cfg), _planned(t, cfg, rule))


def mean_planned_frequency(spark: SparkSession, base: str,
                           cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Mean planned runs per trip over the days it has a plan; 0 for trips without."""
    return planned_frequency(Tables(spark, base), cfg)


def observed_departures(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Distinct observed runs leaving the first stop in the window, per date and trip."""
    return supply.observed_departures(Tables(spark, base).arrivals, None, cfg.hours)


def observed_frequency(t: Tables, cfg: RunConfig) -> DataFrame:
    daily = supply.observed_departures(t.arrivals, cfg.observed_dates, cfg.hours)
    return supply.mean_observed_frequency(daily, cfg.observed_dates)


def timetable_adherence(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Planned beside observed departures per day, hour and trip, to find runs that were lost or added."""
    t, days = Tables(spark, base), cfg.observed_dates
    trips = routes_on(t, cfg, [days[-1]])
    return supply.departures_by_hour(trips, t.timetable, supply.active_services(t.services, days), t.arrivals,
                                     days, cfg.scenario_id, cfg.today)


def mean_observed_frequency(spark: SparkSession, base: str,
                            cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Mean observed runs per trip over the observed dates, absent days as zero."""
    return observed_frequency(Tables(spark, base), cfg)


def fleet_per_day(t: Tables, cfg: RunConfig) -> DataFrame:
    """Mean places per vehicle per trip and service date (all columns)."""
    return _fleet(t, cfg)


def _fleet(t: Tables, cfg: RunConfig) -> DataFrame:
    active = supply.active_services(t.services, cfg.network_dates)
    return supply.fleet_capacity(routes_on(t, cfg, cfg.state_dates), t.fleet, active,
                                 t.vehicle_capacities, cfg.network_dates, cfg.scenario_id, cfg.today)


def fleet_capacity(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Mean places per vehicle per trip and date from the assigned fleet."""
    return _fleet(Tables(spark, base), cfg).select("service_date", "route_id", "trip_id",
                                                   "transport_type", "capacity")


def default_capacities(spark: SparkSession, base: str) -> DataFrame:
    """Fallback places per vehicle for each transport type."""
    return supply.default_capacities(Tables(spark, base).vehicle_capacities)


def capacity_per_trip(t: Tables, cfg: RunConfig) -> DataFrame:
    return supply.trip_capacity(network_union(t, cfg), _fleet(t, cfg),
                                supply.default_capacities(t.vehicle_capacities))


def trip_capacity(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Mean vehicle capacity per trip with fallbacks for missing or zero values."""
    return capacity_per_trip(Tables(spark, base), cfg)


def frequency_for(t: Tables, cfg: RunConfig) -> DataFrame:
    """The run's trip frequency: planned, or observed when the schedule is observed."""
    if cfg.schedule == "observed":
        return observed_frequency(t, cfg)
    return planned_frequency(t, cfg)


def segment_capacity(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Places offered per segment in the window and pooled per directed site pair."""
    t = Tables(spark, base)
    seg = network.trip_segments(paths_on(t, cfg))
    freq = planned_frequency(t, cfg).select("trip_id", "num_of_trips")
    cap = capacity_per_trip(t, cfg).select("trip_id", "capacity")
    out = (seg.join(freq, "trip_id", "left").join(cap, "trip_id", "left")
           .withColumn("num_of_trips", F.coalesce("num_of_trips", F.lit(0.0)))
           .withColumn("trip_capacity", asg.round_half_away(
               F.coalesce("capacity", F.lit(0.0)) * F.col("num_of_trips"), 2)))
    stage = Window.partitionBy("site_id_on", "site_id_off")
    return out.select("route_id", "trip_id", "stop_sequence_on", "site_id_on", "site_id_off",
                      "num_of_trips", "trip_capacity",
                      F.sum("trip_capacity").over(stage).alias("stage_capacity"))


def unscheduled_demand_trips(spark: SparkSession, base: str,
                             cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Trips without planned runs in the window that passengers were recorded on."""
    t = Tables(spark, base)
    moves = service_window(t.onoff, "timestamp_on", cfg.dates, cfg.hours)
    return supply.unscheduled_demand_trips(planned_frequency(t, cfg), moves)


# --- demand --------------------------------------------------------------------------------

def od_service_window(spark: SparkSession, base: str, dates=("2024-03-08", "2024-03-09"),
                      hours: tuple[int, int] = (23, 2)) -> DataFrame:
    """Boarding rows of an hour window on the given service days (may wrap past midnight)."""
    return service_window(Tables(spark, base).onoff, "timestamp_on", list(dates), hours)


def od_matrix_mean(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Mean daily passengers per recorded move in the window over the run's days."""
    return demand.od_matrix(Tables(spark, base).onoff, cfg.dates, cfg.hours, "mean")


def od_matrix_sum(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Total passengers per recorded move in the window over the run's days."""
    return demand.od_matrix(Tables(spark, base).onoff, cfg.dates, cfg.hours, "sum")


def od_matrix_sites(spark: SparkSession, base: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Recorded moves of the window with the site of each end on the network date."""
    t = Tables(spark, base)
    stops = network.normalize_stops(t.stops, [cfg.network_day], cfg.scenario_id)
    moves = demand.od_matrix(t.onoff, cfg.dates, cfg.hours, cfg.od_agg)
    return demand.attach_sites(moves, stops).select(*OD_COLUMNS, "site_id_on", "site_id_off")


def parsed_forecast(t: Tables) -> demand.ParsedLines:
    return demand.parse_forecast_lines(t.forecast_lines)


def parse_forecast_lines(spark: SparkSession, base: str) -> DataFrame:
    """Site pairs with passengers parsed from raw forecast lines."""
    return parsed_forecast(Tables(spark, base)).data


def forecast_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank forecast lines that are not data, with file, line number and reason."""
    return parsed_forecast(Tables(spark, base)).quarantine


def forecast_moves(t: Tables, path: str | None = None) -> DataFrame:
    """Forecast passengers per file and site pair, from the table or from matrix files at ``path``."""
    if path is None:
        return demand.forecast_matrix(parsed_forecast(t).data)
    lines = read_forecast_lines(t.spark, path)
    own_name = F.element_at(F.split("file_name", "/"), -1)
    return demand.forecast_matrix(demand.parse_forecast_lines(lines.withColumn("file_name", own_name)).data)


def forecast_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Forecast passengers and line count per file and site pair."""
    return forecast_moves(Tables(spark, base))


FORECAST_CANDIDATE_COLUMNS = ["file_name", "site_id_on", "site_id_off", "cnt", "route_id",
                              "trip_id", "stop_sequence_on", "stop_sequence_off"]


def forecast_direct_candidates(spark: SparkSession, base: str,
                               cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per forecast move, each trip serving it directly with its shortest link."""
    t = Tables(spark, base)
    return asg.direct_candidates(forecast_moves(t), paths_on(t, cfg)).select(
        *FORECAST_CANDIDATE_COLUMNS)


def _forecast_pass1(t: Tables, cfg: RunConfig) -> DataFrame:
    cands = asg.direct_candidates(forecast_moves(t), paths_on(t, cfg))
    return asg.allocate_by_frequency(cands, planned_frequency(t, cfg))


def forecast_pass1_allocation(spark: SparkSession, base: str,
                              cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Share of each forecast move given to each direct trip by planned frequency."""
    alloc = _forecast_pass1(Tables(spark, base), cfg)
    return alloc.where(F.col("total_frequency") > 0).select(
        *FORECAST_CANDIDATE_COLUMNS, "num_of_trips", "corr_cnt")


def forecast_residual_moves(spark: SparkSession, base: str,
                            cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Forecast moves left for pass 2: no direct link, or only zero-frequency trips."""
    t = Tables(spark, base)
    out = asg.residual_moves(forecast_moves(t), _forecast_pass1(t, cfg))
    return out.select("file_name", "site_id_on", "site_id_off", "cnt", "reason")


def recorded_moves(t: Tables, cfg: RunConfig) -> DataFrame:
    """The run's OD matrix from recorded boardings, with the site of each end."""
    moves = demand.od_matrix(t.onoff, cfg.dates, cfg.hours, cfg.od_agg)
    return demand.attach_sites(moves, run_stops(t, cfg)).select(*OD_COLUMNS, "site_id_on", "site_id_off")


# --- ridership and delivery ----------------------------------------------------------------

def distinct_onoff(t: Tables) -> DataFrame:
    return t.onoff.dropDuplicates()


def late_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per service date: rows, late rows and the last load time."""
    return ridership.late_delivery_report(Tables(spark, base).onoff)


def route_daily_ridership(spark: SparkSession, base: str) -> DataFrame:
    """Passengers per route and date with the route's share of the day."""
    return ridership.route_daily_ridership(distinct_onoff(Tables(spark, base)))


def top_routes_by_passengers(spark: SparkSession, base: str) -> DataFrame:
    """The ten routes with most passengers over the whole span."""
    return ridership.top_routes_by_passengers(distinct_onoff(Tables(spark, base)), 10)


def stop_boardings_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Boardings per stop and hour of each service date."""
    return ridership.stop_boardings_by_hour(distinct_onoff(Tables(spark, base)))


def bunching_extra_wait(spark: SparkSession, base: str) -> DataFrame:
    """How much longer passengers wait because vehicles leave in bunches, by trip and hour."""
    return ridership.bunching_extra_wait(Tables(spark, base).arrivals)


def through_move_share(spark: SparkSession, base: str) -> DataFrame:
    """Per route, passengers recorded continuing onto another trip of the route."""
    return ridership.through_move_share(distinct_onoff(Tables(spark, base)))


def wrong_platform_boardings(spark: SparkSession, base: str,
                             cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Boardings at a sibling stop of the trip's own stop, per trip position and stop.

    Each row is checked against the network of its own state date. The
    distinct state dates (one per week of data) are gathered first; they
    are few by construction.
    """
    t = Tables(spark, base)
    onoff = t.onoff
    weeks = onoff.select(state_date_col(F.col("service_date")).alias("d")).distinct()
    # Without boarding rows any network date gives the same empty result.
    states = sorted(r["d"] for r in weeks.collect()) or [cfg.network_day]
    expected = network.latest_trip_stops(t.trip_stops, states, cfg.scenario_id)
    sites = network.normalize_stops(t.stops, states, cfg.scenario_id)
    return ridership.wrong_platform_boardings(onoff, expected, sites)


def arrivals_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Loads distinct timed arrivals into a service-date table; untimed rows go to quarantine.

    ``out`` is the folder that receives ``table`` and ``quarantine``; by
    default a new folder under the session's shared work root.
    """
    root = out or fresh_dir(spark, "arrivals_ingest")
    return ingest_arrivals(spark, Tables(spark, base).arrivals, f"{root}/table",
                           f"{root}/quarantine")


def daily_dataset_coverage(spark: SparkSession, base: str,
                           cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Requested days missing from the boarding or arrival data."""
    t = Tables(spark, base)
    return ridership.missing_days(spark, {"onoff": t.onoff, "arrivals": t.arrivals}, cfg.dates)
