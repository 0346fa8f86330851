"""Command line for one load-model run.

    spark-submit --py-files farebox.zip farebox/cli.py \
        --tables /data/tables --out /data/results --mode actual \
        --start 2024-03-04 --end 2024-03-17 --hours 8-9

The session comes from ``spark-submit`` (or a local one when run with
``python -m farebox.cli``); ``spark.checkpoint.dir`` must name shared storage
on a cluster. The results join those of other runs in the store ``--out``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from farebox.functions.calendar import expand_calendar
from farebox.plans import run
from farebox.plans.params import DEFAULT_RUN, DateRange, RunConfig
from farebox.session import build_session


def _hours(text: str) -> tuple[int, int]:
    start, sep, end = text.partition("-")
    if not sep:
        raise argparse.ArgumentTypeError("hours look like 8-9 or 23-2")
    return int(start), int(end)


def _ranges(text: str) -> tuple[DateRange, ...]:
    ranges = []
    for part in text.split(","):
        first, _, rest = part.strip().partition(":")
        last, _, days = rest.partition(":")
        ranges.append((first, last or first, days or "all"))
    try:
        expand_calendar(ranges)
    except ValueError as wrong:
        raise argparse.ArgumentTypeError(f"dates look like 2024-03-04:2024-03-15:weekdays ({wrong})") from wrong
    return tuple(ranges)


def _trips(text: str) -> tuple[int, ...]:
    return tuple(int(t) for t in text.split(",") if t.strip())


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="farebox", description="Run the passenger load model.")
    p.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    p.add_argument("--out", required=True, help="folder of the store that receives the run's result tables")
    p.add_argument("--name", default=None,
                   help="names the run in the store, where it replaces an earlier run of that name "
                        "(default: actual, or the forecast file)")
    p.add_argument("--mode", choices=run.MODES, default="forecast")
    p.add_argument("--forecast-file", default=None, help="forecast matrix to assign (default: each file)")
    p.add_argument("--forecast-path", default=None, help="matrix files to read instead of the table forecast_lines")
    p.add_argument("--schedule", choices=run.SCHEDULES, default=DEFAULT_RUN.schedule)
    p.add_argument("--start", default=DEFAULT_RUN.span_start, help="first service date")
    p.add_argument("--end", default=DEFAULT_RUN.span_end, help="last service date")
    p.add_argument("--demand-dates", type=_ranges, default=(), metavar="FIRST:LAST[:DAYS],...",
                   help="days whose passengers count, instead of --start and --end; DAYS is all, weekdays or weekends")
    p.add_argument("--network-dates", type=_ranges, default=(), metavar="FIRST:LAST[:DAYS],...",
                   help="days whose network and timetable are used (default: the demand days)")
    p.add_argument("--observed-start", default=None, help="first day of observed departures")
    p.add_argument("--observed-end", default=None, help="last day of observed departures")
    p.add_argument("--hours", type=_hours, default=DEFAULT_RUN.hours,
                   help="service-day hour window, start-end")
    p.add_argument("--scenario", type=int, default=DEFAULT_RUN.scenario_id)
    p.add_argument("--include-rail", action="store_true")
    p.add_argument("--exclude-trips", type=_trips, default=(), help="comma-separated trip ids")
    p.add_argument("--today", default=None, help="caps state dates at this day")
    p.add_argument("--od-agg", choices=("mean", "sum"), default=DEFAULT_RUN.od_agg)
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return p


def config(args: argparse.Namespace) -> RunConfig:
    """The run parameters the arguments describe."""
    return RunConfig(span_start=args.start, span_end=args.end,
                     demand_ranges=args.demand_dates, network_ranges=args.network_dates,
                     hours=tuple(args.hours),
                     scenario_id=args.scenario, include_rail=args.include_rail,
                     exclude_trips=tuple(args.exclude_trips),
                     observed_start=args.observed_start or args.start,
                     observed_end=args.observed_end or args.end, today=args.today,
                     od_agg=args.od_agg, schedule=args.schedule, forecast_file=args.forecast_file,
                     forecast_path=args.forecast_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Runs the load model the arguments describe and stores its results."""
    args = parser().parse_args(argv)
    spark = build_session("farebox-load-model")
    result = run.run_load_model(spark, args.tables, config(args), args.mode)
    run.save_results(result, args.out, args.name, args.format)


if __name__ == "__main__":
    main(sys.argv[1:])
