"""Service days, state dates, hour windows and version validity as Column expressions.

A service day runs from 04:00 to 04:00 the next calendar day, so hours 0-3 of
a window belong to the following calendar date. The network is versioned:
a row is valid on date d when ``valid_from <= d`` and ``valid_to`` is null or
later than d (``valid_to`` is exclusive).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.schemas import WEEKDAYS

DateLike = dt.date | str

SERVICE_DAY_START_HOUR = 4


def to_date(value: DateLike) -> dt.date:
    """Parse ``YYYY-MM-DD`` or ``YYYYMMDD`` text, or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def date_range(start: DateLike, end: DateLike, days: str = "all") -> list[dt.date]:
    """Every date of the inclusive range; ``days`` is ``all``, ``weekdays`` or ``weekends``.

    A reversed range is an error rather than an empty or endless list.
    """
    first, last = to_date(start), to_date(end)
    if first > last:
        raise ValueError(f"date range {first}..{last} is reversed")
    if days not in ("all", "weekdays", "weekends"):
        raise ValueError(f"unknown day filter {days!r}")
    out = []
    day = first
    while day <= last:
        weekend = day.weekday() >= 5
        if days == "all" or (days == "weekends") == weekend:
            out.append(day)
        day += dt.timedelta(days=1)
    return out


def expand_calendar(ranges: Iterable[tuple[DateLike, DateLike, str]]) -> list[dt.date]:
    """Dates of several ranges, each filtered by its own day kind, sorted and distinct."""
    dates: set[dt.date] = set()
    for start, end, days in ranges:
        dates.update(date_range(start, end, days))
    return sorted(dates)


def calendar_frame(spark: SparkSession, ranges: Iterable[tuple[DateLike, DateLike, str]],
                   name: str = "service_date") -> DataFrame:
    """The dates of ``expand_calendar`` as rows, built by Spark from range bounds."""
    frames = []
    for start, end, days in ranges:
        first, last = to_date(start), to_date(end)
        if first > last:
            raise ValueError(f"date range {first}..{last} is reversed")
        seq = F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)
        frame = spark.range(1).select(seq)
        dow = F.weekday(F.col(name))
        if days == "weekdays":
            frame = frame.where(dow < 5)
        elif days == "weekends":
            frame = frame.where(dow >= 5)
        frames.append(frame)
    if not frames:
        raise ValueError("no date ranges given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct()


def sunday_ending_week(day: dt.date) -> dt.date:
    """The Sunday on or after ``day`` (weeks run Monday to Sunday)."""
    return day + dt.timedelta(days=6 - day.weekday())


def state_date_of(day: DateLike, today: DateLike | None = None) -> dt.date:
    """Network state date of a service date: the Sunday ending its week, capped at today."""
    state = sunday_ending_week(to_date(day))
    if today is not None:
        state = min(state, to_date(today))
    return state


def state_date_col(day: Column, today: DateLike | None = None) -> Column:
    """Column form of :func:`state_date_of`."""
    sunday = F.date_add(day, F.lit(6) - F.weekday(day))
    if today is None:
        return sunday
    return F.least(sunday, F.lit(to_date(today)))


def valid_on(as_of: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Predicate: the versioned row is valid on ``as_of``."""
    return (F.col(valid_from) <= as_of) & (F.col(valid_to).isNull() | (as_of < F.col(valid_to)))


def explode_valid_dates(df: DataFrame, dates: Sequence[DateLike], name: str = "state_date",
                        valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One row per input row and requested date on which it is valid.

    The requested dates are a literal array, so this is a per-row generator
    with no join: each version row yields only the dates it covers.
    """
    values = sorted({to_date(d) for d in dates})
    if not values:
        raise ValueError("no dates requested")
    arr = F.array(*[F.lit(d) for d in values])
    covered = F.filter(arr, lambda d: (F.col(valid_from) <= d)
                       & (F.col(valid_to).isNull() | (d < F.col(valid_to))))
    return df.withColumn(name, F.explode(covered))


def explode_service_dates(df: DataFrame, dates: Sequence[DateLike], today: DateLike | None = None,
                          valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One row per input row and service date whose state date the row is valid on.

    Adds ``service_date`` and ``state_date``; a row serves every requested
    date of the weeks it is valid in.
    """
    pairs = sorted({(to_date(d), state_date_of(d, today)) for d in dates})
    if not pairs:
        raise ValueError("no dates requested")
    arr = F.array(*[F.struct(F.lit(d).alias("service_date"), F.lit(s).alias("state_date"))
                    for d, s in pairs])
    covered = F.filter(arr, lambda p: (F.col(valid_from) <= p["state_date"])
                       & (F.col(valid_to).isNull() | (p["state_date"] < F.col(valid_to))))
    return (df.withColumn("_sd", F.explode(covered))
            .withColumn("service_date", F.col("_sd.service_date"))
            .withColumn("state_date", F.col("_sd.state_date"))
            .drop("_sd"))


def weekday_flag(day: Column) -> Column:
    """The calendar flag (``monday`` ... ``sunday``) of ``day``'s weekday."""
    return F.element_at(F.array(*[F.col(d) for d in WEEKDAYS]), F.weekday(day) + 1)


def _hour_offset(hour: int, is_end: bool) -> int:
    if not 0 <= hour <= 24:
        raise ValueError(f"hour {hour} out of range")
    if hour < SERVICE_DAY_START_HOUR or (is_end and hour == SERVICE_DAY_START_HOUR):
        return hour + 24
    return hour


def window_bounds(service_date: Column, hours: tuple[int, int]) -> tuple[Column, Column]:
    """Start and end timestamps of an hour window on a service day.

    Hours 0-3 fall on the next calendar date; an end hour of 0 is midnight and
    an end hour of 4 is 04:00, both on the next date.
    """
    start, end = hours
    lo = F.timestamp_add("HOUR", F.lit(_hour_offset(start, False)),
                         service_date.cast("timestamp_ntz"))
    hi = F.timestamp_add("HOUR", F.lit(_hour_offset(end, True)),
                         service_date.cast("timestamp_ntz"))
    return lo, hi


def service_window(df: DataFrame, ts: str, dates: Sequence[DateLike] | None,
                   hours: tuple[int, int], date_col: str = "service_date") -> DataFrame:
    """Rows of the requested service dates (all when ``None``) whose ``ts`` lies in the window.

    Besides the per-row bound, the filter carries constant bounds on the date
    and the timestamp so the Parquet scan can skip files and row groups.
    """
    start, end = hours
    if _hour_offset(start, False) >= _hour_offset(end, True):
        raise ValueError(f"empty hour window {start}-{end}")
    lo, hi = window_bounds(F.col(date_col), hours)
    in_window = (F.col(ts) >= lo) & (F.col(ts) < hi)
    if dates is None:
        return df.where(in_window)
    values = sorted({to_date(d) for d in dates})
    if not values:
        raise ValueError("no dates requested")
    first = dt.datetime.combine(values[0], dt.time()) + dt.timedelta(hours=_hour_offset(start, False))
    last = dt.datetime.combine(values[-1], dt.time()) + dt.timedelta(hours=_hour_offset(end, True))
    first_ts = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    last_ts = F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.where(F.col(date_col).isin(values)
                    & (F.col(ts) >= first_ts) & (F.col(ts) < last_ts) & in_window)


def clock_window(time_col: str, hours: tuple[int, int]) -> Column:
    """Time-of-day text (``HH:MM:SS``) inside ``[start, end)``, wrapping midnight."""
    start, end = hours
    lo, hi = f"{start:02d}:00:00", f"{end % 24:02d}:00:00"
    t = F.col(time_col)
    if start < end and end < 24:
        return (t >= lo) & (t < hi)
    return (t >= lo) | (t < hi)
