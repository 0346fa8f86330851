"""The route network on state dates: trips a run may use, stops with sites, paths.

Every frame here carries ``state_date``, so one plan serves any number of
network dates: dates are rows, never loop iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import DateLike, to_date, valid_on
from farebox.operators.versioning import latest_per_key, snapshot

# Transport type codes (Cyrillic): bus, trolleybus, tram are surface modes;
# metro, monorail, Moscow central diameters, central circle and suburban
# electric trains are rail.
SURFACE_TYPES = ("А", "Тб", "Тм")
RAIL_TYPES = ("М", "ММ", "МД", "МЦ", "Эл")
# Registry types a base-scenario run may use: municipal, and inter-regional
# when the route belongs to agency 0.
MUNICIPAL = "муниципальный"
INTER_REGIONAL = "межсубъектный"
BASE_SCENARIO = 1

TRIP_COLUMNS = ["route_id", "trip_id", "mvn", "variant_name", "transport_type", "agency_id"]


def _excluded(df: DataFrame, exclude_trips: Sequence[int] | DataFrame | None) -> DataFrame:
    if exclude_trips is None:
        return df
    if isinstance(exclude_trips, DataFrame):
        return df.join(exclude_trips.select("trip_id").distinct(), "trip_id", "left_anti")
    ids = [int(t) for t in exclude_trips]
    return df.where(~F.col("trip_id").isin(ids)) if ids else df


def select_routes(trips: DataFrame, state_dates: Sequence[DateLike], scenario_id: int = BASE_SCENARIO,
                  include_rail: bool = False,
                  exclude_trips: Sequence[int] | DataFrame | None = None,
                  surface_types: Sequence[str] = SURFACE_TYPES,
                  rail_types: Sequence[str] = RAIL_TYPES) -> DataFrame:
    """Trips a load-model run may use on each state date.

    Per trip and date the version with the latest ``valid_from`` wins. Surface
    trips must be municipal, or inter-regional with agency 0, in the base
    scenario; rail trips pass whatever their registry when rail is included.
    Listed trips are removed last. Codes compare exactly.
    """
    snap = snapshot(trips, state_dates, scenario_id)
    latest = latest_per_key(snap, ["state_date", "trip_id"], ["valid_from"])
    surface = F.col("transport_type").isin(list(surface_types))
    if scenario_id == BASE_SCENARIO:
        registry = ((F.col("registry_type") == MUNICIPAL)
                    | ((F.col("registry_type") == INTER_REGIONAL) & (F.col("agency_id") == 0)))
        surface = surface & registry
    keep = surface | F.col("transport_type").isin(list(rail_types)) if include_rail else surface
    chosen = latest.where(keep)
    return _excluded(chosen, exclude_trips).select(
        "state_date", *TRIP_COLUMNS, "registry_type", "agency_group", "valid_from")


def select_agency_routes(trips: DataFrame, state_date: DateLike, groups: Sequence[str],
                         scenario_id: int = BASE_SCENARIO,
                         exclude_trips: Sequence[int] | None = None) -> DataFrame:
    """Route labels of the named agency groups on a date, one row per trip version (a multiset)."""
    snap = snapshot(trips, [state_date], scenario_id)
    rows = _excluded(snap.where(F.col("agency_group").isin(list(groups))), exclude_trips)
    return rows.select("mvn", "route_id")


def normalize_stops(stops: DataFrame, state_dates: Sequence[DateLike],
                    scenario_id: int = BASE_SCENARIO) -> DataFrame:
    """Stops on each state date with their site; a stop without a site is its own site ``-stop_id``.

    Per stop the highest ``log_id`` wins, then the latest ``valid_from``.
    """
    snap = snapshot(stops, state_dates, scenario_id)
    latest = latest_per_key(snap, ["state_date", "stop_id"], ["log_id", "valid_from"])
    return latest.select("state_date", "stop_id",
                         F.coalesce("site_id", -F.col("stop_id")).alias("site_id"),
                         F.col("site_id").alias("raw_site_id"),
                         "stop_lat", "stop_lon", "log_id")


def latest_trip_stops(trip_stops: DataFrame, state_dates: Sequence[DateLike],
                      scenario_id: int = BASE_SCENARIO) -> DataFrame:
    """Path rows on each state date: per (trip, sequence) the highest ``log_id`` wins."""
    snap = snapshot(trip_stops, state_dates, scenario_id)
    return latest_per_key(snap, ["state_date", "trip_id", "stop_sequence"], ["log_id", "valid_from"])


def trip_stop_paths(routes: DataFrame, trip_stops: DataFrame, stops: DataFrame,
                    state_dates: Sequence[DateLike], scenario_id: int = BASE_SCENARIO) -> DataFrame:
    """Ordered stop list of each selected trip with cumulative distance and its site.

    ``routes`` is the output of :func:`select_routes` for the same dates and
    ``stops`` that of :func:`normalize_stops`, or of :func:`latest_stops` to use
    one site per stop on every date. A stop missing there is its own site
    ``-stop_id``. ``last_sequence`` is the trip's largest sequence.
    """
    rows = latest_trip_stops(trip_stops, state_dates, scenario_id)
    trips = routes.select("state_date", "trip_id", "route_id", "variant_name")
    site_key = [c for c in ("state_date", "stop_id") if c in stops.columns]
    sites = stops.select(*site_key, "site_id")
    path = (rows.join(trips, ["state_date", "trip_id"])
            .join(sites, site_key, "left")
            .withColumn("site_id", F.coalesce("site_id", -F.col("stop_id"))))
    per_trip = Window.partitionBy("state_date", "trip_id")
    return path.select("state_date", "route_id", "variant_name", "trip_id", "stop_sequence",
                       "stop_id", "site_id", "stop_length_graph",
                       F.max("stop_sequence").over(per_trip).alias("last_sequence"),
                       F.max("stop_length_graph").over(per_trip).alias("max_length"))


def trip_segments(paths: DataFrame) -> DataFrame:
    """Every adjacent stop pair of each trip, including segments nobody rides."""
    order = Window.partitionBy("state_date", "trip_id").orderBy("stop_sequence")
    nxt = {c: F.lead(c).over(order) for c in ("stop_sequence", "stop_id", "site_id")}
    return (paths.select("state_date", "route_id", "trip_id",
                         F.col("stop_sequence").alias("stop_sequence_on"),
                         F.col("stop_id").alias("stop_id_on"), F.col("site_id").alias("site_id_on"),
                         nxt["stop_sequence"].alias("stop_sequence_off"),
                         nxt["stop_id"].alias("stop_id_off"), nxt["site_id"].alias("site_id_off"))
            .where(F.col("stop_sequence_off").isNotNull()))


def last_selected(routes: DataFrame) -> DataFrame:
    """Each trip once, as it was on the last state date on which it was selected."""
    return latest_per_key(routes, ["trip_id"], ["state_date"])


def latest_stops(stops: DataFrame) -> DataFrame:
    """Each stop once, as it was on the last state date that has it."""
    return latest_per_key(stops, ["stop_id"], ["state_date"]).drop("state_date")


def union_over_dates(routes: DataFrame) -> DataFrame:
    """One trip list over several state dates; each trip's latest selected state wins."""
    attrs = ["route_id", "mvn", "variant_name", "transport_type", "agency_id"]
    best = F.max_by(F.struct(*attrs), F.col("state_date")).alias("_best")
    return (routes.groupBy("trip_id")
            .agg(best, F.max("state_date").alias("last_state_date"))
            .select("trip_id", *[F.col(f"_best.{c}").alias(c) for c in attrs], "last_state_date"))


def change_log(trips: DataFrame, stops: DataFrame, trip_stops: DataFrame,
               span: Sequence[DateLike], scenario_id: int = BASE_SCENARIO) -> DataFrame:
    """Entities whose valid rows differ from the day before, over consecutive span dates.

    An entity is a trip, a stop or a path row (trip, sequence). Its state on
    a date is the set of its valid rows, limited to the highest ``log_id``
    where the table has one, compared on every column but the version bounds
    and ``log_id``. Each state is folded into one sorted array per entity and
    date, kept as canonical JSON text so all three entity kinds share one
    column, then compared with the previous date by an equi-join on the key.
    """
    days = sorted({to_date(d) for d in span})

    def states(df: DataFrame, kind: str, key: list[str], has_log: bool) -> DataFrame:
        snap = snapshot(df, days, scenario_id, name="change_date")
        if has_log:
            top = Window.partitionBy("change_date", *key)
            snap = (snap.withColumn("_top", F.max("log_id").over(top))
                    .where(F.col("log_id") == F.col("_top")).drop("_top"))
        attrs = [c for c in df.columns
                 if c not in ("valid_from", "valid_to", "log_id", "scenario_id", *key)]
        state = (snap.groupBy("change_date", *key)
                 .agg(F.to_json(F.sort_array(F.collect_set(F.struct(*attrs)))).alias("rows")))
        entity_id = key[0]
        seq = F.col(key[1]).cast("int") if len(key) > 1 else F.lit(None).cast("int")
        return state.select(F.lit(kind).alias("entity"), F.col(entity_id).alias("entity_id"),
                            seq.alias("stop_sequence"), "change_date", "rows")

    all_states = (states(trips, "trip", ["trip_id"], False)
                  .unionByName(states(stops, "stop", ["stop_id"], True))
                  .unionByName(states(trip_stops, "path", ["trip_id", "stop_sequence"], True)))
    keys = ["entity", "entity_id", "stop_sequence", "change_date"]
    cur = all_states.alias("cur")
    prev = all_states.select("entity", "entity_id", "stop_sequence",
                             F.date_add("change_date", 1).alias("change_date"),
                             F.col("rows").alias("prev_rows")).alias("prev")
    # stop_sequence is null for trips and stops, so the join keys compare null-safely.
    cond = [F.col(f"cur.{k}").eqNullSafe(F.col(f"prev.{k}")) for k in keys]
    joined = cur.join(prev, cond, "full_outer").select(
        *[F.coalesce(F.col(f"cur.{k}"), F.col(f"prev.{k}")).alias(k) for k in keys],
        F.col("cur.rows").alias("rows"), F.col("prev.prev_rows").alias("prev_rows"))
    change = (F.when(F.col("prev_rows").isNull(), "added")
              .when(F.col("rows").isNull(), "removed")
              .when(F.col("rows") != F.col("prev_rows"), "changed"))
    first, last = days[0], days[-1]
    return (joined.where((F.col("change_date") > F.lit(first)) & (F.col("change_date") <= F.lit(last)))
            .select(*keys, change.alias("change"))
            .where(F.col("change").isNotNull()))


class UnusableScenario(RuntimeError):
    """Raised when a run asks for a network scenario that is not registered or has no trips."""


def scenario_inventory(scenarios: DataFrame, tables: dict[str, DataFrame], day: DateLike) -> DataFrame:
    """Rows of each versioned table that are valid on ``day``, for every scenario.

    A scenario appears if it is registered or if any table has a row of it, of whatever date, so one that the
    network uses and nobody registered shows up too.
    """
    valid = valid_on(F.lit(to_date(day)))
    used = None
    for name, table in tables.items():
        rows = table.groupBy("scenario_id").agg(F.count_if(valid).alias("n")).withColumn("table", F.lit(name))
        used = rows if used is None else used.unionByName(rows)
    counts = used.groupBy("scenario_id").agg(
        *[F.sum(F.when(F.col("table") == name, F.col("n"))).alias(name) for name in tables])
    known = scenarios.select("scenario_id", "description", F.lit(True).alias("registered"))
    return (known.join(counts, "scenario_id", "full")
            .fillna(False, ["registered"]).fillna(0, list(tables))
            .select(F.col("scenario_id").cast("bigint").alias("scenario_id"), "description", "registered", *tables))


def require_scenario(scenarios: DataFrame, trips: DataFrame, scenario_id: int, days: Sequence[DateLike]) -> None:
    """Stops a run whose scenario is not registered or has no trips on some state date of the run."""
    if scenarios.where(F.col("scenario_id") == scenario_id).isEmpty():
        raise UnusableScenario(f"scenario {scenario_id} is not registered")
    found = {r["state_date"] for r in snapshot(trips, days, scenario_id).select("state_date").distinct().collect()}
    empty = [str(to_date(d)) for d in days if to_date(d) not in found]
    if empty:
        raise UnusableScenario(f"scenario {scenario_id} has no trips on {', '.join(empty)}")
