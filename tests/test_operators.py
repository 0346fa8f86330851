"""Small hand-built inputs for the calendar, demand, attendance, profiling and retention operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import calendar as cal
from farebox.operators import attendance as att
from farebox.operators import demand, profiling, retention, supply
from farebox.plans import transit

D = dt.date


def test_state_date_is_sunday_capped_at_today():
    days = [D(2024, 1, 5), D(2024, 1, 7), D(2024, 1, 8)]
    assert [cal.state_date_of(d, D(2024, 1, 10)) for d in days] == [
        D(2024, 1, 7), D(2024, 1, 7), D(2024, 1, 10)]


def test_state_date_column_matches_python(spark):
    days = [D(2024, 3, 3) + dt.timedelta(days=i) for i in range(15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.s for r in df.select(cal.state_date_col(F.col("d"), "2024-03-14").alias("s")).collect()]
    assert got == [cal.state_date_of(d, "2024-03-14") for d in days]


def test_calendar_filters_each_range_and_rejects_reversed():
    got = cal.expand_calendar([("2024-03-04", "2024-03-10", "weekends"),
                               ("20240311", "20240312", "all"), ("2024-03-09", "2024-03-09", "all")])
    assert got == [D(2024, 3, 9), D(2024, 3, 10), D(2024, 3, 11), D(2024, 3, 12)]
    with pytest.raises(ValueError):
        cal.date_range("2024-03-05", "2024-03-04")


def test_calendar_frame_matches_python_expansion(spark):
    ranges = [("2024-03-04", "2024-03-17", "weekdays"), ("2024-03-16", "2024-03-18", "all")]
    got = sorted(r.service_date for r in cal.calendar_frame(spark, ranges).collect())
    assert got == cal.expand_calendar(ranges)


def test_service_window_wraps_past_midnight(spark):
    rows = [(D(2024, 1, 5), dt.datetime(2024, 1, 5, 22, 59)),
            (D(2024, 1, 5), dt.datetime(2024, 1, 5, 23, 0)),
            (D(2024, 1, 5), dt.datetime(2024, 1, 6, 1, 59)),
            (D(2024, 1, 5), dt.datetime(2024, 1, 6, 2, 0)),
            (D(2024, 1, 6), dt.datetime(2024, 1, 6, 1, 0))]
    df = spark.createDataFrame(rows, "service_date date, ts timestamp_ntz")
    got = sorted(r.ts for r in cal.service_window(df, "ts", ["2024-01-05"], (23, 2)).collect())
    assert got == [dt.datetime(2024, 1, 5, 23, 0), dt.datetime(2024, 1, 6, 1, 59)]
    with pytest.raises(ValueError):
        cal.service_window(df, "ts", ["2024-01-05"], (9, 8))


def test_service_window_end_hour_four_is_next_morning(spark):
    df = spark.createDataFrame([(D(2024, 1, 5), dt.datetime(2024, 1, 6, 3, 59)),
                                (D(2024, 1, 5), dt.datetime(2024, 1, 6, 4, 0))],
                               "service_date date, ts timestamp_ntz")
    assert cal.service_window(df, "ts", ["2024-01-05"], (20, 4)).count() == 1


def test_clock_window_wraps(spark):
    df = spark.createDataFrame([(f"{h:02d}:00:00",) for h in range(24)], "time string")
    inside = sorted(r.time for r in df.where(cal.clock_window("time", (23, 2))).collect())
    assert inside == ["00:00:00", "01:00:00", "23:00:00"]


def test_od_matrix_mean_and_sum(spark):
    # Made-up boarding rows: one move on two days (3 and 5 passengers), one with a null count.
    base = (101, 1, 1, 11, 1, 3, 13)
    rows = [(D(2024, 3, 4), dt.datetime(2024, 3, 4, 8, 10), *base, 1.0),
            (D(2024, 3, 4), dt.datetime(2024, 3, 4, 8, 20), *base, 2.0),
            (D(2024, 3, 5), dt.datetime(2024, 3, 5, 8, 30), *base, 5.0),
            (D(2024, 3, 5), dt.datetime(2024, 3, 5, 8, 30), 101, None, None, 11, None, None, 13, None)]
    df = spark.createDataFrame(rows, "service_date date, timestamp_on timestamp_ntz, route_id long, "
                                     "trip_id_on long, stop_sequence_on int, stop_id_on long, "
                                     "trip_id_off long, stop_sequence_off int, stop_id_off long, cnt double")
    days = ["2024-03-04", "2024-03-05"]
    mean = {r.trip_id_on: r.cnt for r in demand.od_matrix(df, days, (8, 9), "mean").collect()}
    total = {r.trip_id_on: r.cnt for r in demand.od_matrix(df, days, (8, 9), "sum").collect()}
    assert mean == {1: 4.0, None: 0.0}
    assert total == {1: 8.0, None: 0.0}


def test_forecast_parser_keeps_data_and_quarantines_the_rest(spark):
    lines = ["site_id_on;site_id_off;cnt", "1;2;3", "4,5,6.5", "7\t8\t9\r", "10 11 12  ", "",
             "# comment", "n/a", "total;;", "1;2,3", "-5;6;1", "1;2;3"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines, 1)],
                               "file_name string, line_no long, line string")
    parsed = demand.parse_forecast_lines(df)
    data = sorted((r.line_no, r.site_id_on, r.site_id_off, r.cnt) for r in parsed.data.collect())
    assert data == [(2, 1, 2, 3.0), (3, 4, 5, 6.5), (4, 7, 8, 9.0), (5, 10, 11, 12.0),
                    (11, -5, 6, 1.0), (12, 1, 2, 3.0)]
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [1, 7, 8, 9, 10]
    matrix = {(r.site_id_on, r.site_id_off): (r.cnt, r.lines)
              for r in demand.forecast_matrix(parsed.data).collect()}
    assert matrix[(1, 2)] == (6.0, 2)


def test_mean_frequencies_treat_absent_days_differently(spark):
    daily = spark.createDataFrame([(D(2024, 3, 4), 1, 10, 6), (D(2024, 3, 6), 1, 10, 3)],
                                  "service_date date, route_id long, trip_id long, departures long")
    days = ["2024-03-04", "2024-03-05", "2024-03-06"]
    observed = supply.mean_observed_frequency(daily, days).first().num_of_trips
    trips = spark.createDataFrame([(1, 10), (1, 11)], "route_id long, trip_id long")
    planned = {r.trip_id: r.num_of_trips for r in supply.mean_planned_frequency(trips, daily).collect()}
    assert observed == 3.0
    assert planned == {10: 4.5, 11: 0.0}


def test_trip_capacity_falls_back_to_type_default(spark):
    trips = spark.createDataFrame([(1, 10, "А"), (1, 11, "А"), (2, 20, "Тб")],
                                  "route_id long, trip_id long, transport_type string")
    daily = spark.createDataFrame([(10, 0.0), (11, 60.0)], "trip_id long, capacity double")
    defaults = spark.createDataFrame([("А", 1000.0)], "transport_type string, default_capacity double")
    got = {r.trip_id: r.capacity for r in supply.trip_capacity(trips, daily, defaults).collect()}
    assert got == {10: 1000.0, 11: 60.0, 20: 0.0}


def test_waiting_days_floor_plus_one(spark):
    appt = dt.datetime(2024, 4, 29)
    df = spark.createDataFrame([(dt.datetime(2024, 4, 29, 18), appt), (appt, appt),
                                (dt.datetime(2024, 4, 30, 9), appt)],
                               "s timestamp_ntz, a timestamp_ntz")
    got = [r.w for r in df.select(att.waiting_days(F.col("s"), F.col("a")).alias("w")).collect()]
    assert got == [0, 1, -1]
    buckets = spark.createDataFrame([(0,), (1,), (7,), (8,)], "d long")
    assert [r.b for r in buckets.select(att.waiting_bucket(F.col("d")).alias("b")).collect()] == [
        "0 days", "1-7 days", "1-7 days", "more than 7 days"]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    got = {r.statistic: r.value for r in profiling.describe(df, "x").collect()}
    assert (got["count"], got["mean"], got["min"], got["max"]) == (4.0, 2.5, 1.0, 4.0)
    assert (got["25%"], got["50%"], got["75%"]) == (1.75, 2.5, 3.25)
    assert abs(got["std"] - 1.2909944487) < 1e-9


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (None, "b"), (3, "c")], "a int, b string")
    got = [tuple(r) for r in profiling.null_profile(df).collect()]
    assert got == [("a", 1, "int", 1, 2), ("b", 2, "string", 1, 2)]


def test_histogram_gives_each_value_its_own_bin(spark):
    df = spark.createDataFrame([(5,), (1,), (1,), (9,)], "v int")
    got = sorted(tuple(r) for r in profiling.value_histogram(df, "v").collect())
    assert got == [(1, 5, 2), (5, 9, 1), (9, None, 1)]


def test_monthly_retention_sorts_months_and_drops_null_customers(spark):
    rows = [(202401, c) for c in (1.0, 2.0, 3.0, None)] + [(202402, c) for c in (2.0, 3.0, 4.0, None)] + [
        (202404, 4.0)]
    df = spark.createDataFrame(rows[::-1], "period_id int, CustomerID double")
    got = sorted(tuple(r) for r in retention.monthly_retention(df).collect())
    assert got == [(202402, 66.7), (202404, 33.3)]


def test_ever_absent_cohort_and_visit_counts(spark):
    rows = [(1, "Yes"), (1, "No"), (2, "No"), (2, "No"), (3, "Yes")]
    df = spark.createDataFrame(rows, "patient_id long, is_absence string")
    cohort = sorted((r.patient_id, r.app_count, r.missed)
                    for r in att.ever_absent_cohort(df, 2).collect())
    assert cohort == [(1, 2, 1)]
    rate = {r.app_count: r.missed_pct
            for r in att.absence_rate(att.with_visit_counts(df), ["app_count"]).collect()}
    assert rate == {2: 25.0, 1: 100.0}


def test_class_capacities_and_defaults_by_class(spark):
    # Made-up capacity levels for the test, not real fleet figures.
    transport = spark.createDataFrame(
        [("А", "БВ", 60, 90), ("А", "ВВ", 70, 110), ("Тб", "БВ", 50, 0), ("Тм", "БВ", 80, None)],
        "transport_type string, capacity_class string, comfortable_level int, border_level int")
    vehicles = spark.createDataFrame(
        [(1, "М", 0, 1200), (2, "М", 0, 1500), (3, "Эл", 0, None), (4, "А", 0, 999)],
        "agency_id long, transport_type string, lc int, train int")
    got = {r.transport_type: (r.capacity_left, r.capacity)
           for r in supply.class_capacities(transport).collect()}
    assert got == {"А": (60, 90), "Тб": (50, 0), "Тм": (80, None)}
    defaults = {r.transport_type: r.default_capacity
                for r in supply.default_capacities_by_class(transport, vehicles).collect()}
    # Zero and null levels give no default; only rail types read the train column.
    assert defaults == {"А": 90.0, "М": 1500.0}


def test_wrong_platform_boardings_without_boardings_is_empty(spark, sf0001, tmp_path):
    for name in ("trip_stops", "stops"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    (spark.read.parquet(f"{sf0001}/onoff.parquet").limit(0)
     .write.parquet(str(tmp_path / "onoff.parquet")))
    out = transit.wrong_platform_boardings(spark, str(tmp_path))
    assert out.count() == 0
    assert "expected_stop_id" in out.columns


def test_bookings_of_one_busy_patient_are_split_across_tasks(spark):
    bookings = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") + 2).alias("patient_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"), F.lit("No").alias("is_absence"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        joined = att.with_visit_counts(bookings.repartition(16))
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
