"""Reachable stop pairs: direct links on one trip and through links across two trips.

Both are equi-joins on the trip or on the route variant with an inequality
filter; neither is a cross join. Their size grows with the square of the
stops per trip, which the physical network bounds (tens of stops per trip),
not with the demand data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _end(paths: DataFrame, side: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = {"stop_sequence": f"stop_sequence_{side}", "stop_id": f"stop_id_{side}",
            "site_id": f"site_id_{side}", "stop_length_graph": f"length_{side}"}
    return paths.select(*extra, *[F.col(k).alias(v) for k, v in cols.items()])


def direct_links(paths: DataFrame) -> DataFrame:
    """Every forward stop pair of a trip with its hop count and travelled length.

    A looping trip gives several links between the same two sites.
    """
    key = ("state_date", "route_id", "trip_id")
    on = _end(paths, "on", key)
    off = _end(paths, "off", key)
    return (on.join(off, list(key))
            .where(F.col("stop_sequence_off") > F.col("stop_sequence_on"))
            .select(*key, "stop_sequence_on", "stop_id_on", "site_id_on",
                    "stop_sequence_off", "stop_id_off", "site_id_off",
                    (F.col("stop_sequence_off") - F.col("stop_sequence_on")).alias("hops"),
                    F.abs(F.col("length_off") - F.col("length_on")).alias("link_length")))


THROUGH_KEY = ("route_id", "variant_name")
THROUGH_COLUMNS = ["trip_id_on", "stop_sequence_on", "stop_id_on", "site_id_on",
                   "trip_id_off", "stop_sequence_off", "stop_id_off", "site_id_off",
                   "hops", "link_length"]


def through_ends(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Boarding and alighting ends of through links, keyed by route variant.

    Every path row can be a boarding end; it carries its trip's last
    sequence and largest length. Every row after a trip's first stop can be
    an alighting end.
    """
    on = paths.select(*THROUGH_KEY, F.col("trip_id").alias("trip_id_on"),
                      F.col("stop_sequence").alias("stop_sequence_on"),
                      F.col("stop_id").alias("stop_id_on"), F.col("site_id").alias("site_id_on"),
                      F.col("stop_length_graph").alias("length_on"),
                      F.col("last_sequence").alias("last_sequence_on"),
                      F.col("max_length").alias("max_length_on"))
    off = paths.where(F.col("stop_sequence") > 1).select(
        *THROUGH_KEY, F.col("trip_id").alias("trip_id_off"),
        F.col("stop_sequence").alias("stop_sequence_off"),
        F.col("stop_id").alias("stop_id_off"), F.col("site_id").alias("site_id_off"),
        F.col("stop_length_graph").alias("length_off"))
    return on, off


def through_cost() -> list[Column]:
    """Hops and travelled length of a joined pair of through ends."""
    hops = F.col("last_sequence_on") - F.col("stop_sequence_on") + F.col("stop_sequence_off")
    length = F.abs(F.col("max_length_on") - F.col("length_on") + F.col("length_off"))
    return [hops.cast("int").alias("hops"), length.alias("link_length")]


def through_links(paths: DataFrame) -> DataFrame:
    """Pairs reachable by riding trip A to its end and continuing on trip B.

    A and B are different trips of the same route and variant; every row of
    A can be the boarding end and every row of B after its first stop the
    alighting end. The trips need not share a stop. Hops and length count
    the rest of A plus the start of B. ``paths`` holds each trip once, so trips
    last valid on different dates still pair. This is the full report of all pairs;
    assignment builds only the pairs its moves ask for
    (:func:`farebox.operators.assignment.through_candidates`).
    """
    on, off = through_ends(paths)
    return (on.join(off, list(THROUGH_KEY))
            .where(F.col("trip_id_on") != F.col("trip_id_off"))
            .select(*THROUGH_KEY, *THROUGH_COLUMNS[:-2], *through_cost()))
