"""Service supply: calendars, planned and observed departures, vehicle capacity.

Frequencies and capacities are computed per service date and then averaged.
Observed frequency counts a requested day without departures as zero;
planned frequency and capacity average over the days that have a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import (SERVICE_DAY_START_HOUR, DateLike, clock_window, explode_service_dates,
                                        explode_valid_dates, service_window, to_date,
                                        weekday_flag)
from farebox.operators.network import BASE_SCENARIO, RAIL_TYPES

VEHICLE_CLASSES = ("lc", "mc", "hc", "ehc", "single", "double")
TRAIN_CLASS = "train"
# Capacity class whose per-type levels serve as defaults in a transport-capacity table.
DEFAULT_CAPACITY_CLASS = "БВ"


def active_services(services: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """Calendars running on each date: valid that day, weekday flag set, inside their date range.

    A null start or end of the range is open.
    """
    rows = explode_valid_dates(services, dates, name="service_date")
    d = F.col("service_date")
    runs = (weekday_flag(d)
            & (F.col("service_date_start").isNull() | (F.col("service_date_start") <= d))
            & (F.col("service_date_end").isNull() | (d <= F.col("service_date_end"))))
    return rows.where(runs).select("service_date", "service_id", "route_id")


def planned_departures(routes: DataFrame, timetable: DataFrame, active: DataFrame,
                       dates: Sequence[DateLike], hours: tuple[int, int],
                       scenario_id: int = BASE_SCENARIO, rule: str = "largest",
                       today: DateLike | None = None) -> DataFrame:
    """Planned runs per service date and trip in a time-of-day window.

    ``routes`` comes from ``select_routes`` on the state dates of ``dates``,
    ``active`` from :func:`active_services`. Timetable rows are used for a date
    when valid on its state date, non-zero, in the window and on an active
    calendar. ``rule='largest'`` groups rows by (value, ``log_id``), sums each
    group and keeps the group with the largest value, ties to the larger
    ``log_id``. ``rule='total'`` sums every row of the trip's latest
    ``log_id`` instead.
    """
    if rule not in ("largest", "total"):
        raise ValueError(f"unknown rule {rule!r}")
    rows = (timetable.where((F.col("scenario_id") == scenario_id) & (F.col("num_of_trips") > 0)
                            & clock_window("time", hours))
            .select("trip_id", "service_id", "num_of_trips", "log_id", "valid_from", "valid_to"))
    rows = explode_service_dates(rows, dates, today)
    trips = routes.select("state_date", "trip_id", "route_id")
    cal = active.select("service_date", "service_id")
    used = rows.join(trips, ["state_date", "trip_id"]).join(cal, ["service_date", "service_id"])
    keys = ["service_date", "trip_id", "route_id"]
    if rule == "largest":
        groups = (used.groupBy(*keys, "num_of_trips", "log_id")
                  .agg(F.sum("num_of_trips").alias("total")))
        best = F.max_by("total", F.struct("num_of_trips", "log_id"))
    else:
        groups = used.groupBy(*keys, "log_id").agg(F.sum("num_of_trips").alias("total"))
        best = F.max_by("total", F.col("log_id"))
    return (groups.groupBy(*keys).agg(best.cast("bigint").alias("departures"))
            .select("service_date", "route_id", "trip_id", "departures"))


def mean_planned_frequency(trips: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean planned departures per trip over the days it has a plan; 0.0 for none.

    ``trips`` is the run's trip list (one row per trip); ``daily`` the output
    of :func:`planned_departures`.
    """
    means = daily.groupBy("trip_id").agg(F.avg("departures").alias("num_of_trips"))
    return (trips.select("route_id", "trip_id").join(means, "trip_id", "left")
            .select("route_id", "trip_id",
                    F.coalesce("num_of_trips", F.lit(0.0)).alias("num_of_trips")))


def observed_departures(arrivals: DataFrame, dates: Sequence[DateLike],
                        hours: tuple[int, int]) -> DataFrame:
    """Distinct vehicle runs leaving the first stop in the hour window, per date and trip."""
    first = arrivals.where((F.col("stop_sequence") == 1) & F.col("arrival_time").isNotNull())
    runs = service_window(first, "arrival_time", dates, hours)
    return (runs.groupBy("service_date", "route_id", "trip_id")
            .agg(F.count_distinct("grafic", "trip_num", "arrival_time").alias("departures")))


def mean_observed_frequency(daily: DataFrame, dates: Sequence[DateLike]) -> DataFrame:
    """Departures summed over the requested dates and divided by their number."""
    days = sorted({to_date(d) for d in dates})
    return (daily.where(F.col("service_date").isin(days))
            .groupBy("route_id", "trip_id")
            .agg((F.sum("departures") / F.lit(float(len(days)))).alias("num_of_trips")))


def fleet_capacity(routes: DataFrame, fleet: DataFrame, active: DataFrame,
                   vehicle_capacities: DataFrame, dates: Sequence[DateLike],
                   scenario_id: int = BASE_SCENARIO, today: DateLike | None = None) -> DataFrame:
    """Mean places per vehicle for each trip and service date from the assigned fleet.

    A trip's fleets are the fleet rows of its route on calendars active that
    day. Null counts are 0 and all-zero fleets are skipped. Places come from
    the capacity table for the trip's agency and transport type (missing is
    0). The largest fleet value per trip and day wins.
    """
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in VEHICLE_CLASSES}
    rows = (fleet.where(F.col("scenario_id") == scenario_id)
            .select("route_id", "service_id", *[v.alias(f"n_{c}") for c, v in counts.items()],
                    "valid_from", "valid_to"))
    total = sum((F.col(f"n_{c}") for c in VEHICLE_CLASSES), F.lit(0))
    rows = explode_service_dates(rows.where(total > 0), dates, today)
    rows = rows.join(active.select("service_date", "service_id"), ["service_date", "service_id"],
                     "left_semi")
    trips = routes.select("state_date", "route_id", "trip_id", "agency_id", "transport_type")
    places = vehicle_capacities.select(
        "agency_id", "transport_type", *[F.col(c).alias(f"p_{c}") for c in VEHICLE_CLASSES])
    per_fleet = rows.join(trips, ["state_date", "route_id"]).join(
        places, ["agency_id", "transport_type"], "left")
    seats = sum((F.col(f"n_{c}").cast("double") * F.coalesce(F.col(f"p_{c}"), F.lit(0.0))
                 for c in VEHICLE_CLASSES), F.lit(0.0))
    n = sum((F.col(f"n_{c}") for c in VEHICLE_CLASSES), F.lit(0)).cast("double")
    # One selected version per trip and state date, so route and type are
    # functions of (service_date, trip_id) and can ride along as group keys.
    return (per_fleet.withColumn("capacity", seats / n)
            .groupBy("service_date", "route_id", "trip_id", "transport_type")
            .agg(F.max("capacity").alias("capacity")))


def default_capacities(vehicle_capacities: DataFrame,
                       rail_types: Sequence[str] = RAIL_TYPES) -> DataFrame:
    """Fallback places per vehicle per transport type: largest positive class value.

    Rail types use the train column; other types the six vehicle classes.
    Zeros and nulls are ignored; types without a positive value are absent.
    """
    positive = [F.when(F.col(c) > 0, F.col(c)) for c in VEHICLE_CLASSES]
    value = F.when(F.col("transport_type").isin(list(rail_types)),
                   F.when(F.col(TRAIN_CLASS) > 0, F.col(TRAIN_CLASS))).otherwise(F.greatest(*positive))
    return (vehicle_capacities.groupBy("transport_type")
            .agg(F.max(value).alias("default_capacity"))
            .where(F.col("default_capacity").isNotNull()))


def class_capacities(transport_capacities: DataFrame,
                     capacity_class: str = DEFAULT_CAPACITY_CLASS) -> DataFrame:
    """Places per vehicle by transport type for one capacity class.

    ``transport_capacities`` has ``transport_type``, ``capacity_class``,
    ``comfortable_level`` and ``border_level``. The comfortable level is
    returned as ``capacity_left`` and the border level as ``capacity``.
    """
    return (transport_capacities.where(F.col("capacity_class") == capacity_class)
            .select("transport_type", F.col("comfortable_level").alias("capacity_left"),
                    F.col("border_level").alias("capacity")))


def default_capacities_by_class(transport_capacities: DataFrame, vehicle_capacities: DataFrame,
                                capacity_class: str = DEFAULT_CAPACITY_CLASS,
                                rail_types: Sequence[str] = RAIL_TYPES) -> DataFrame:
    """Fallback places per transport type where a transport-capacity table exists.

    The border level of ``capacity_class`` for every type it lists, united
    with the ``train`` column of the vehicle table for rail types; the
    largest positive value per type wins. Same shape as
    :func:`default_capacities`, so either feeds :func:`trip_capacity`.
    """
    by_class = class_capacities(transport_capacities, capacity_class).select(
        "transport_type", F.col("capacity").cast("double").alias("value"))
    rail = (vehicle_capacities.where(F.col("transport_type").isin(list(rail_types)))
            .select("transport_type", F.col(TRAIN_CLASS).cast("double").alias("value")))
    return (by_class.unionByName(rail).where(F.col("value") > 0)
            .groupBy("transport_type").agg(F.max("value").alias("default_capacity")))


def trip_capacity(trips: DataFrame, daily: DataFrame, defaults: DataFrame) -> DataFrame:
    """Mean capacity per trip over the days with a value, else the type default, else 0.0."""
    means = daily.groupBy("trip_id").agg(F.avg("capacity").alias("mean_capacity"))
    cap = F.coalesce(F.when(F.col("mean_capacity") != 0, F.col("mean_capacity")),
                     F.col("default_capacity"), F.lit(0.0))
    return (trips.select("route_id", "trip_id", "transport_type")
            .join(means, "trip_id", "left")
            .join(defaults, "transport_type", "left")
            .select("route_id", "trip_id", "transport_type", cap.alias("capacity")))


def unscheduled_demand_trips(frequency: DataFrame, moves: DataFrame) -> DataFrame:
    """Trips with zero frequency that recorded moves name at either end.

    A move without trip ids names every trip of its route. The moves are read
    once and folded to the distinct trips and routes they name.
    """
    def named(kind: str, number: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"))

    whole_route = F.when(F.col("trip_id_on").isNull(), F.col("route_id"))
    seen = (moves.select("route_id", "trip_id_on", "trip_id_off").distinct()
            .select(F.inline(F.array(named("trip", F.col("trip_id_on")), named("trip", F.col("trip_id_off")),
                                     named("route", whole_route))))
            .where(F.col("number").isNotNull()).distinct())
    idle = (frequency.where(F.col("num_of_trips") == 0)
            .select("route_id", "trip_id", F.inline(F.array(named("trip", F.col("trip_id")),
                                                            named("route", F.col("route_id"))))))
    return idle.join(seen, ["kind", "number"], "left_semi").select("route_id", "trip_id").distinct()


def recover_frequency(frequency: DataFrame, unscheduled: DataFrame, timetable: DataFrame,
                      dates: Sequence[DateLike], hours: tuple[int, int],
                      scenario_id: int = BASE_SCENARIO,
                      today: DateLike | None = None) -> tuple[DataFrame, DataFrame]:
    """Planned frequency for trips that carry demand but have no active calendar.

    For the ``unscheduled`` trips, timetable rows valid on each date's state
    date, non-zero and in the window are used without the service calendar.
    Per date and trip the group with the highest ``log_id`` wins, then the
    largest row value; its sum is that day's departures, averaged over the
    days present. Positive results replace the zero in ``frequency``; the
    remaining trips are returned as the second frame (``route_id, trip_id``).
    """
    rows = (timetable.where((F.col("scenario_id") == scenario_id) & (F.col("num_of_trips") > 0)
                            & clock_window("time", hours))
            .join(unscheduled.select("trip_id").distinct(), "trip_id", "left_semi")
            .select("trip_id", "num_of_trips", "log_id", "valid_from", "valid_to"))
    rows = explode_service_dates(rows, dates, today)
    groups = (rows.groupBy("service_date", "trip_id", "num_of_trips", "log_id")
              .agg(F.sum("num_of_trips").alias("total")))
    daily = (groups.groupBy("service_date", "trip_id")
             .agg(F.max_by("total", F.struct("log_id", "num_of_trips")).alias("departures")))
    recovered = (daily.groupBy("trip_id").agg(F.avg("departures").alias("recovered"))
                 .where(F.col("recovered") > 0))
    updated = (frequency.join(recovered, "trip_id", "left")
               .withColumn("num_of_trips",
                           F.when((F.col("num_of_trips") == 0) & F.col("recovered").isNotNull(),
                                  F.col("recovered")).otherwise(F.col("num_of_trips")))
               .select("route_id", "trip_id", "num_of_trips"))
    still_idle = (unscheduled.select("route_id", "trip_id").distinct()
                  .join(recovered, "trip_id", "left_anti"))
    return updated, still_idle


def departures_by_hour(trips: DataFrame, timetable: DataFrame, active: DataFrame, arrivals: DataFrame,
                       dates: Sequence[DateLike], scenario_id: int = BASE_SCENARIO,
                       today: DateLike | None = None) -> DataFrame:
    """Planned and observed departures of each trip in every clock hour of the service days.

    ``trips`` has ``trip_id`` and ``route_id``. Planned are the runs of the latest revision for the hour on calendars
    that run that day; observed are distinct vehicle runs that left the first stop. Hours 0 to 3 belong to the
    service day that began before midnight. Hours with neither are left out.
    """
    key = ["service_date", "hour", "trip_id"]
    rows = (timetable.where(F.col("scenario_id") == scenario_id)
            .select("trip_id", "service_id", "num_of_trips", "log_id", "valid_from", "valid_to",
                    F.substring("time", 1, 2).cast("int").alias("hour")))
    planned = (explode_service_dates(rows, dates, today).join(active, ["service_date", "service_id"], "left_semi")
               .groupBy(*key, "log_id").agg(F.sum("num_of_trips").alias("runs"))
               .groupBy(*key).agg(F.max_by("runs", "log_id").alias("planned")))
    first = arrivals.where((F.col("stop_sequence") == 1) & F.col("arrival_time").isNotNull())
    observed = (service_window(first, "arrival_time", dates, (SERVICE_DAY_START_HOUR, SERVICE_DAY_START_HOUR))
                .groupBy("service_date", F.hour("arrival_time").alias("hour"), "trip_id")
                .agg(F.count_distinct("grafic", "trip_num", "arrival_time").alias("observed")))
    both = planned.join(observed, key, "full").fillna(0, ["planned", "observed"])
    return (both.where("planned > 0 OR observed > 0").join(trips.select("trip_id", "route_id"), "trip_id")
            .select("service_date", "hour", "route_id", "trip_id", "planned", "observed",
                    (F.col("observed") - F.col("planned")).alias("difference")))
