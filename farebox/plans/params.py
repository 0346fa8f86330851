"""Run parameters of the load model and its reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from farebox.functions.calendar import date_range, expand_calendar, state_date_of, to_date

DateRange = tuple[str, str, str]  # first date, last date, and "all", "weekdays" or "weekends"


@dataclass(frozen=True)
class RunConfig:
    """One load-model run: service days, hour window, network scenario and options.

    Passengers are counted on ``demand_ranges`` and the network, its frequency
    and its capacity taken on ``network_ranges``. Without the first, every day of
    the span counts; without the second, the network follows the demand days.
    Each service day uses the network of its state date (the Sunday ending its
    week, capped at ``today`` when given). ``network_date`` is the one date of the
    network reports, which show a single snapshot. ``forecast_file`` names the one
    forecast matrix to assign; without it every file is assigned, each on its own.
    ``forecast_path`` names matrix files to read in place of the ``forecast_lines`` table.
    """

    span_start: str = "2024-03-04"
    span_end: str = "2024-03-17"
    network_date: str = "2024-03-17"
    hours: tuple[int, int] = (8, 9)
    scenario_id: int = 1
    include_rail: bool = False
    exclude_trips: tuple[int, ...] = ()
    observed_start: str = "2024-03-04"
    observed_end: str = "2024-03-10"
    today: str | None = None
    od_agg: str = "mean"
    schedule: str = "planned"
    forecast_file: str | None = None
    forecast_path: str | None = None
    demand_ranges: tuple[DateRange, ...] = ()
    network_ranges: tuple[DateRange, ...] = ()
    agency_groups: tuple[str, ...] = field(default=("partner_north", "partner_south"))

    @property
    def dates(self) -> list[dt.date]:
        """Service days whose passengers the run counts."""
        return expand_calendar(self.demand_ranges or [(self.span_start, self.span_end, "all")])

    @property
    def network_dates(self) -> list[dt.date]:
        """Service days whose timetable, fleet and network the run uses."""
        return expand_calendar(self.network_ranges) if self.network_ranges else self.dates

    @property
    def observed_dates(self) -> list[dt.date]:
        return date_range(self.observed_start, self.observed_end)

    @property
    def state_dates(self) -> list[dt.date]:
        return sorted({state_date_of(d, self.today) for d in self.network_dates})

    @property
    def network_day(self) -> dt.date:
        return to_date(self.network_date)


DEFAULT_RUN = RunConfig()
