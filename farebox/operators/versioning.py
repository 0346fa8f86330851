"""Versioned-table helpers: snapshots on dates and the latest revision per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import DateLike, explode_valid_dates


def snapshot(df: DataFrame, state_dates: Sequence[DateLike], scenario_id: int | None = None,
             name: str = "state_date") -> DataFrame:
    """Rows valid on each state date, tagged with that date; optionally one scenario."""
    if scenario_id is not None:
        df = df.where(F.col("scenario_id") == F.lit(scenario_id))
    return explode_valid_dates(df, state_dates, name=name)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple for each key.

    Written as ``max_by`` in a grouped aggregate, so Spark combines partial
    results before the shuffle instead of sorting whole groups.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
