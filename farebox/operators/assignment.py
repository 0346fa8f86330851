"""Assigning demand to trips in two passes.

Pass 1 gives each move to the trips that serve its two sites directly, in
proportion to trip frequency. Moves with no direct trip, or only trips that
do not run, go to pass 2, which rides one trip of a route to its end and
continues on another trip of the same variant. Shares of a move are split
across route variants by the variant's largest leg frequency.

Demand is joined to path rows at its boarding site and then at its
alighting site on the same trip, so the plan never materializes all stop
pairs of the network; only pairs that some move asks for are built.
Moves are identified by their key columns (``move_key``), never by a
generated id, so a recomputed partition yields the same identity.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators import links
from farebox.session import materialize

FORECAST_MOVE_KEY = ["file_name", "site_id_on", "site_id_off"]


def _freq(frequency: DataFrame) -> DataFrame:
    return frequency.select("trip_id", F.col("num_of_trips").cast("double").alias("num_of_trips"))


def direct_candidates(moves: DataFrame, paths: DataFrame,
                      move_key: Sequence[str] = FORECAST_MOVE_KEY) -> DataFrame:
    """For each move and trip serving both its sites in order, the shortest such link.

    Shortest is fewest hops, ties to the earlier boarding. A null site never
    matches. ``moves`` has ``move_key``, ``site_id_on``, ``site_id_off`` and
    ``cnt``; ``paths`` is one state date of ``trip_stop_paths``.
    """
    key = list(move_key)
    extra = [c for c in ("site_id_on", "site_id_off") if c not in key]
    m = moves.select(*key, *extra, "cnt")
    on = paths.select("route_id", "trip_id", F.col("site_id").alias("site_id_on"),
                      F.col("stop_sequence").alias("stop_sequence_on"))
    off = paths.select("trip_id", F.col("site_id").alias("site_id_off"),
                       F.col("stop_sequence").alias("stop_sequence_off"))
    pairs = (m.join(on, "site_id_on").join(off, ["trip_id", "site_id_off"])
             .where(F.col("stop_sequence_off") > F.col("stop_sequence_on")))
    hops = F.col("stop_sequence_off") - F.col("stop_sequence_on")
    best = F.min_by(F.struct("stop_sequence_on", "stop_sequence_off"),
                    F.struct(hops, F.col("stop_sequence_on"))).alias("_best")
    # Dealt by move, so that sharing a move between its trips needs no further shuffle.
    return (pairs.repartition(*key).groupBy(*key, *extra, "cnt", "route_id", "trip_id").agg(best)
            .select(*key, *extra, "cnt", "route_id", "trip_id",
                    F.col("_best.stop_sequence_on").alias("stop_sequence_on"),
                    F.col("_best.stop_sequence_off").alias("stop_sequence_off")))


def allocate_by_frequency(candidates: DataFrame, frequency: DataFrame,
                          move_key: Sequence[str] = FORECAST_MOVE_KEY) -> DataFrame:
    """Every candidate with its trip frequency ``num_of_trips`` (0 when absent),
    the move total ``total_frequency`` and ``corr_cnt = cnt * f / total`` (null when
    the total is 0)."""
    per_move = Window.partitionBy(*move_key)
    with_f = (candidates.join(_freq(frequency), "trip_id", "left")
              .withColumn("num_of_trips", F.coalesce("num_of_trips", F.lit(0.0))))
    total = F.sum("num_of_trips").over(per_move)
    return (with_f.withColumn("total_frequency", total)
            .withColumn("corr_cnt", F.when(F.col("total_frequency") > 0,
                                           F.col("cnt") * F.col("num_of_trips")
                                           / F.col("total_frequency"))))


def residual_moves(moves: DataFrame, allocated: DataFrame,
                   move_key: Sequence[str] = FORECAST_MOVE_KEY) -> DataFrame:
    """Moves left for pass 2 with the reason: no direct link, or zero frequency."""
    per_move = (allocated.groupBy(*move_key)
                .agg(F.max("total_frequency").alias("total_frequency")))
    reason = F.when(F.col("total_frequency").isNull(), F.lit("no_direct_link")).otherwise(
        F.lit("zero_frequency"))
    return (moves.join(per_move, list(move_key), "left")
            .where(F.col("total_frequency").isNull() | (F.col("total_frequency") <= 0))
            .withColumn("reason", reason).drop("total_frequency"))


def through_candidates(residual: DataFrame, paths: DataFrame,
                       move_key: Sequence[str] = FORECAST_MOVE_KEY,
                       match_on: Sequence[str] = ("site_id_on", "site_id_off")) -> DataFrame:
    """Through links whose ends match a residual move, built outward from the moves.

    ``match_on`` lists the move columns both ends must equal (sites, or route,
    stops and sites); a null never matches. Each move first joins the
    boarding ends at its own boarding columns, then the alighting ends of the
    other trips of that route variant at its alighting columns. Only pairs
    some move asks for are built, never all pairs of a variant.
    """
    on, off = links.through_ends(paths)
    link_cols = set(on.columns) | set(off.columns) | set(links.THROUGH_COLUMNS)
    own = [c for c in residual.columns if c not in link_cols or c in match_on]
    on_match = [c for c in match_on if not c.endswith("_off")]
    off_match = [c for c in match_on if c.endswith("_off")]
    pairs = (residual.select(*own).join(on, on_match)
             .join(off, [*links.THROUGH_KEY, *off_match])
             .where(F.col("trip_id_on") != F.col("trip_id_off")))
    keep = [c for c in own if c not in links.THROUGH_COLUMNS and c not in links.THROUGH_KEY]
    return pairs.select(*keep, *links.THROUGH_KEY, *links.THROUGH_COLUMNS[:-2],
                        *links.through_cost())


def shortest_through_link(candidates: DataFrame, move_key: Sequence[str] = FORECAST_MOVE_KEY,
                          cost: str = "hops") -> DataFrame:
    """One through link per move, route and variant: least ``cost``, then the
    smaller trips and sequences."""
    order = F.struct(F.col(cost), "trip_id_on", "stop_sequence_on", "trip_id_off",
                     "stop_sequence_off")
    keys = [*move_key, "route_id", "variant_name"]
    rest = [c for c in candidates.columns if c not in keys]
    best = F.min_by(F.struct(*rest), order).alias("_best")
    return candidates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}") for c in rest])


def split_through_legs(chosen: DataFrame, paths: DataFrame) -> DataFrame:
    """Turns each chosen through link into its two legs.

    Leg 1 rides the boarding trip to its last stop, leg 2 the other trip from
    its first stop. A leg 1 that would board at the last stop is dropped.
    """
    last = paths.select(F.col("trip_id").alias("trip_id_on"),
                        F.col("last_sequence").alias("last_on")).distinct()
    first = paths.groupBy(F.col("trip_id").alias("trip_id_off")).agg(
        F.min("stop_sequence").alias("first_off"))
    legs = F.array(
        F.struct(F.lit(1).alias("leg"), F.col("trip_id_on").alias("trip_id"),
                 F.col("stop_sequence_on").alias("leg_sequence_on"),
                 F.col("last_on").alias("leg_sequence_off")),
        F.struct(F.lit(2).alias("leg"), F.col("trip_id_off").alias("trip_id"),
                 F.col("first_off").alias("leg_sequence_on"),
                 F.col("stop_sequence_off").alias("leg_sequence_off")))
    keep = [c for c in chosen.columns]
    return (chosen.join(last, "trip_id_on").join(first, "trip_id_off")
            .select(*keep, F.inline(legs))
            .where(F.col("leg_sequence_off") > F.col("leg_sequence_on")))


def allocate_by_variant(legs: DataFrame, frequency: DataFrame,
                        move_key: Sequence[str] = FORECAST_MOVE_KEY) -> DataFrame:
    """Splits each move across its variants by the variant's largest leg frequency.

    Each leg carries its variant's whole share; ``corr_cnt`` is null when no
    variant of the move runs.
    """
    variant = Window.partitionBy(*move_key, "route_id", "variant_name")
    per_move = Window.partitionBy(*move_key)
    with_f = (legs.join(_freq(frequency), "trip_id", "left")
              .withColumn("num_of_trips", F.coalesce("num_of_trips", F.lit(0.0)))
              .withColumn("variant_weight", F.max("num_of_trips").over(variant)))
    # Sum each variant's weight once: the first leg of the variant carries it.
    first_leg = F.row_number().over(variant.orderBy("leg", "trip_id")) == 1
    weight_once = F.when(first_leg, F.col("variant_weight")).otherwise(F.lit(0.0))
    return (with_f.withColumn("_w", weight_once)
            .withColumn("total_weight", F.sum("_w").over(per_move)).drop("_w")
            .withColumn("corr_cnt", F.when(F.col("total_weight") > 0,
                                           F.col("cnt") * F.col("variant_weight")
                                           / F.col("total_weight"))))


class Assignment(NamedTuple):
    legs: DataFrame
    unassigned: DataFrame
    moves: DataFrame


def _combine(moves: DataFrame, key: list[str], pass1: DataFrame, pass2: DataFrame,
             residual: DataFrame, matched2: DataFrame, about: Sequence[str] = ()) -> Assignment:
    """Stacks the legs of both passes and classifies the moves neither placed.

    ``about`` names further columns of both passes that their legs keep.
    """
    legs1 = pass1.where(F.col("corr_cnt").isNotNull()).select(
        *key, *about, "route_id", "trip_id", "stop_sequence_on", "stop_sequence_off", "corr_cnt",
        F.lit(1).alias("pass"))
    legs2 = pass2.where(F.col("corr_cnt").isNotNull()).select(
        *key, *about, "route_id", "trip_id", F.col("leg_sequence_on").alias("stop_sequence_on"),
        F.col("leg_sequence_off").alias("stop_sequence_off"), "corr_cnt", F.lit(2).alias("pass"))
    legs = legs1.unionByName(legs2)
    placed = legs.groupBy(*key).agg(F.min("pass").alias("pass"))
    through = matched2.select(*key).distinct().withColumn("_through", F.lit(True))
    # Pass 1 placed none of the residual moves, so only legs of pass 2 can rule them out.
    tagged = residual.join(through, key, "left").join(legs2.select(*key).distinct(), key, "left_anti")
    reason = F.when((F.col("reason") == "no_direct_link") & F.col("_through").isNull(),
                    F.lit("no_routes")).otherwise(F.lit("no_schedules"))
    unassigned = tagged.withColumn("reason", reason).drop("_through")
    return Assignment(legs, unassigned, moves.join(placed, key, "left"))


def assign_forecast(moves: DataFrame, paths: DataFrame, frequency: DataFrame,
                    move_key: Sequence[str] = FORECAST_MOVE_KEY,
                    through_cost: str = "hops", closed: str | None = None) -> Assignment:
    """Both passes for a site-level matrix; any route may serve a move.

    ``closed`` names a column of ``move_key`` with a route that may not serve the move.

    Returns the assigned legs (one row per move and trip leg, with the pass
    that placed it), the unassigned moves with their reason, and the moves
    tagged with the pass that placed them (null when unassigned).
    """
    key = list(move_key)
    allowed = F.col("route_id") != F.col(closed) if closed else F.lit(True)
    pass1 = materialize(allocate_by_frequency(
        direct_candidates(moves, paths, key).where(allowed), frequency, key))
    residual = materialize(residual_moves(moves, pass1, key))
    chosen = materialize(shortest_through_link(
        through_candidates(residual.drop("reason"), paths, key).where(allowed), key, through_cost))
    pass2 = allocate_by_variant(split_through_legs(chosen, paths), frequency, key)
    return _combine(moves, key, pass1, pass2, residual, chosen)


# --- recorded demand --------------------------------------------------------------------------

# A recorded move is identified by its seven key columns folded into one
# struct. Struct equality treats null fields as equal, so moves of the older
# shape (null trip ids and sequences) keep one identity through every join.
MOVE_ID = "move_id"
ACTUAL_THROUGH_MATCH = ("route_id", "stop_id_on", "stop_id_off", "site_id_on", "site_id_off")


def with_move_id(moves: DataFrame, move_columns: Sequence[str]) -> DataFrame:
    """Adds ``move_id``, the struct of the move's key columns."""
    return moves.withColumn(MOVE_ID, F.struct(*move_columns))


def _path_end(paths: DataFrame, side: str) -> DataFrame:
    cols = {"route_id": "route", "trip_id": "trip", "stop_sequence": "seq", "stop_id": "stop",
            "site_id": "site"}
    return paths.select(*[F.col(c).alias(f"_{side}_{n}") for c, n in cols.items()])


def _recorded_pairs(moves: DataFrame, paths: DataFrame, on_match: dict[str, str],
                    off_match: dict[str, str]) -> DataFrame:
    """Moves joined to a boarding path row, then a later alighting row of the same trip.

    ``on_match`` and ``off_match`` map move columns to path columns (``route``,
    ``trip``, ``seq``, ``stop``, ``site``) that must be equal; nulls never match.
    """
    on, off = _path_end(paths, "on"), _path_end(paths, "off")
    cond_on = [F.col(m) == F.col(f"_on_{p}") for m, p in on_match.items()]
    cond_off = [F.col("_off_trip") == F.col("_on_trip")] + [
        F.col(m) == F.col(f"_off_{p}") for m, p in off_match.items()]
    return (moves.join(on, cond_on).join(off, cond_off)
            .where(F.col("_off_seq") > F.col("_on_seq"))
            .select(MOVE_ID, "route_id", "site_id_on", "site_id_off", "cnt",
                    F.col("_on_trip").alias("trip_id"),
                    F.col("_on_seq").alias("stop_sequence_on"),
                    F.col("_off_seq").alias("stop_sequence_off")))


def actual_direct_candidates(moves: DataFrame, paths: DataFrame) -> DataFrame:
    """Pass-1 candidates of recorded moves, on the move's own route only.

    A move with trip ids matches the link of its boarding trip between its
    recorded sequences, stops and sites (the alighting trip id is not
    compared). A move without trip ids matches any trip of its route between
    its two stops. A move neither rule matches is retried on its route by
    site pair. Per move and trip the link with fewest hops wins, ties to the
    earlier boarding. ``rule`` says what matched: ``exact``, ``stop`` or ``site``.
    """
    on_route = {"route_id": "route", "site_id_on": "site"}
    exact = _recorded_pairs(
        moves.where(F.col("trip_id_on").isNotNull()), paths,
        {**on_route, "trip_id_on": "trip", "stop_sequence_on": "seq", "stop_id_on": "stop"},
        {"stop_sequence_off": "seq", "stop_id_off": "stop", "site_id_off": "site"})
    by_stop = _recorded_pairs(
        moves.where(F.col("trip_id_on").isNull()), paths,
        {**on_route, "stop_id_on": "stop"}, {"stop_id_off": "stop", "site_id_off": "site"})
    first = (exact.withColumn("rule", F.lit("exact"))
             .unionByName(by_stop.withColumn("rule", F.lit("stop"))))
    retry = moves.join(first.select(MOVE_ID).distinct(), MOVE_ID, "left_anti")
    by_site = _recorded_pairs(retry, paths, on_route, {"site_id_off": "site"})
    pairs = first.unionByName(by_site.withColumn("rule", F.lit("site")))
    hops = F.col("stop_sequence_off") - F.col("stop_sequence_on")
    best = F.min_by(F.struct("stop_sequence_on", "stop_sequence_off"),
                    F.struct(hops, F.col("stop_sequence_on"))).alias("_best")
    return (pairs.repartition(MOVE_ID)
            .groupBy(MOVE_ID, "route_id", "site_id_on", "site_id_off", "cnt", "trip_id", "rule")
            .agg(best)
            .select(MOVE_ID, "route_id", "site_id_on", "site_id_off", "cnt", "trip_id", "rule",
                    F.col("_best.stop_sequence_on").alias("stop_sequence_on"),
                    F.col("_best.stop_sequence_off").alias("stop_sequence_off")))


def recorded_through_legs(residual: DataFrame, paths: DataFrame) -> DataFrame:
    """Legs of residual moves recorded on two different trips of their route.

    Leg 1 rides the boarding trip from the recorded boarding to its last
    stop, leg 2 the alighting trip from its first stop to the recorded
    alighting. Each leg carries the whole move; either alone is a match. Both
    legs share one allocation group, so frequency only decides whether the
    move is loaded at all. An end at a stop without a site, which no stop table
    knows, matches nothing.
    """
    ends = paths.groupBy("trip_id").agg(F.min("stop_sequence").alias("first_sequence"),
                                        F.max("stop_sequence").alias("last_sequence"))
    stops = paths.select("route_id", "trip_id", "stop_sequence", "stop_id").join(ends, "trip_id")
    moves = residual.where(F.col("trip_id_on").isNotNull() & F.col("trip_id_off").isNotNull()
                           & (F.col("trip_id_on") != F.col("trip_id_off")))
    base = moves.select(MOVE_ID, "route_id", "cnt", "trip_id_on", "stop_sequence_on",
                        "stop_id_on", "trip_id_off", "stop_sequence_off", "stop_id_off",
                        "site_id_on", "site_id_off")
    leg1 = (base.where(F.col("site_id_on").isNotNull()).join(stops.withColumnsRenamed({"trip_id": "trip_id_on",
                                                "stop_sequence": "stop_sequence_on",
                                                "stop_id": "stop_id_on"}),
                      ["route_id", "trip_id_on", "stop_sequence_on", "stop_id_on"])
            .select(MOVE_ID, "route_id", "cnt", F.lit(1).alias("leg"),
                    F.col("trip_id_on").alias("trip_id"),
                    F.col("stop_sequence_on").alias("leg_sequence_on"),
                    F.col("last_sequence").alias("leg_sequence_off")))
    leg2 = (base.where(F.col("site_id_off").isNotNull()).join(stops.withColumnsRenamed({"trip_id": "trip_id_off",
                                                "stop_sequence": "stop_sequence_off",
                                                "stop_id": "stop_id_off"}),
                      ["route_id", "trip_id_off", "stop_sequence_off", "stop_id_off"])
            .select(MOVE_ID, "route_id", "cnt", F.lit(2).alias("leg"),
                    F.col("trip_id_off").alias("trip_id"),
                    F.col("first_sequence").alias("leg_sequence_on"),
                    F.col("stop_sequence_off").alias("leg_sequence_off")))
    return (leg1.unionByName(leg2)
            .where(F.col("leg_sequence_off") > F.col("leg_sequence_on"))
            .withColumn("variant_name", F.lit("recorded")))


def assign_actual(moves: DataFrame, paths: DataFrame, frequency: DataFrame,
                  move_columns: Sequence[str]) -> Assignment:
    """Both passes for recorded moves, each restricted to its own route.

    ``moves`` has the ``move_columns`` key, ``site_id_on``, ``site_id_off``
    and ``cnt``. Pass 2 first rides recorded through moves on their two
    trips; what remains is matched to through links of the route by stops
    and sites (no site-only retry), the shortest travelled length winning.
    Each leg keeps the ``rule`` that placed it: ``exact``, ``stop``, ``site``,
    ``recorded`` or ``inferred``.
    """
    key = [MOVE_ID]
    m = with_move_id(moves, move_columns)
    pass1 = materialize(allocate_by_frequency(actual_direct_candidates(m, paths), frequency, key))
    residual = materialize(residual_moves(m, pass1, key))
    recorded = materialize(recorded_through_legs(residual, paths))
    rest = residual.join(recorded.select(*key).distinct(), key, "left_anti")
    inferred = materialize(shortest_through_link(
        through_candidates(rest.drop("reason"), paths, key, ACTUAL_THROUGH_MATCH),
        key, "link_length"))
    legs = (split_through_legs(inferred, paths).withColumn("rule", F.lit("inferred"))
            .unionByName(recorded.withColumn("rule", F.lit("recorded")), allowMissingColumns=True))
    pass2 = allocate_by_variant(legs, frequency, key)
    matched2 = recorded.select(*key).unionByName(inferred.select(*key))
    return _combine(m, key, pass1, pass2, residual, matched2, ["rule"])


def assignment_summary(assignment: Assignment, occupancy: DataFrame,
                       by: Sequence[str] = ()) -> DataFrame:
    """Demand totals in one row: all demand, placed by pass 1 and pass 2,
    unassigned, and the boardings and alightings of the occupancy table.

    A through rider boards twice, so boardings can exceed placed demand. Both
    inputs are stacked and folded by a single aggregate. ``by`` names columns
    of both that give each of their values a row of its own.
    """
    none = F.lit(None).cast("double")
    stacked = (assignment.moves.select(*by, F.col("cnt").cast("double").alias("cnt"), "pass",
                                       none.alias("trip_in"), none.alias("trip_out"))
               .unionByName(occupancy.select(*by, none.alias("cnt"), F.lit(None).cast("int").alias("pass"),
                                             "trip_in", "trip_out")))
    zero = F.lit(0.0)
    return stacked.groupBy(*by).agg(
        F.coalesce(F.sum("cnt"), zero).alias("demand"),
        F.coalesce(F.sum(F.when(F.col("pass") == 1, F.col("cnt"))), zero).alias("pass1"),
        F.coalesce(F.sum(F.when(F.col("pass") == 2, F.col("cnt"))), zero).alias("pass2"),
        F.coalesce(F.sum(F.when(F.col("pass").isNull() & F.col("cnt").isNotNull(), F.col("cnt"))),
                   zero).alias("unassigned"),
        F.coalesce(F.sum("trip_in"), zero).alias("boardings"),
        F.coalesce(F.sum("trip_out"), zero).alias("alightings"))


def round_half_away(col: F.Column | str, digits: int) -> F.Column:
    """Rounding half away from zero after an 8-place pre-round that absorbs float noise."""
    return F.round(F.round(F.col(col) if isinstance(col, str) else col, 8), digits)


def segment_occupancy(segments: DataFrame, legs: DataFrame, frequency: DataFrame,
                      capacity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Boardings, alightings, on-board load and volume over capacity per segment.

    ``trip_in`` is boarded at the segment's start, ``trip_out`` alighted at
    its end; the load is the running balance. Capacity is places per vehicle
    times frequency; ratios over zero capacity are null. Stage totals pool
    every trip with the same directed site pair, repeated on each row. ``by``
    names columns of both segments and legs whose values are kept apart.
    """
    ins = (legs.groupBy(*by, "trip_id", "stop_sequence_on")
           .agg(F.sum("corr_cnt").alias("trip_in")))
    outs = (legs.groupBy(*by, "trip_id", "stop_sequence_off")
            .agg(F.sum("corr_cnt").alias("trip_out")))
    seg = (segments.join(ins, [*by, "trip_id", "stop_sequence_on"], "left")
           .join(outs, [*by, "trip_id", "stop_sequence_off"], "left")
           .fillna(0.0, ["trip_in", "trip_out"]))
    run = (Window.partitionBy(*by, "trip_id").orderBy("stop_sequence_on")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    volume = F.sum("trip_in").over(run) - F.sum("trip_out").over(run) + F.col("trip_out")
    f = _freq(frequency)
    cap = capacity.select("trip_id", F.col("capacity").cast("double").alias("capacity"))
    seg = (seg.withColumn("trip_volume", round_half_away(volume, 2))
           .join(f, "trip_id", "left").join(cap, "trip_id", "left")
           .withColumn("num_of_trips", F.coalesce("num_of_trips", F.lit(0.0)))
           .withColumn("trip_capacity", round_half_away(
               F.coalesce("capacity", F.lit(0.0)) * F.col("num_of_trips"), 2))
           .withColumn("trip_voc", round_half_away(
               F.try_divide("trip_volume", F.when(F.col("trip_capacity") != 0,
                                                  F.col("trip_capacity"))), 2)))
    stage = Window.partitionBy(*by, "site_id_on", "site_id_off")
    seg = (seg.withColumn("stage_capacity", F.sum("trip_capacity").over(stage))
           .withColumn("stage_volume", round_half_away(F.sum("trip_volume").over(stage), 2))
           .withColumn("stage_voc", round_half_away(
               F.try_divide("stage_volume", F.when(F.col("stage_capacity") != 0,
                                                   F.col("stage_capacity"))), 2)))
    return seg.select(*by, "route_id", "trip_id", "stop_sequence_on", "stop_id_on", "site_id_on",
                      "stop_sequence_off", "stop_id_off", "site_id_off", "num_of_trips",
                      "trip_capacity", "trip_in", "trip_out", "trip_volume", "trip_voc",
                      "stage_capacity", "stage_volume", "stage_voc")
