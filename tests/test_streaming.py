"""Streams over small made-up deliveries."""

from __future__ import annotations

import datetime as dt

from farebox.sources.schemas import ONOFF
from farebox.streaming import ingest


def delivery(spark, landing, *moves):
    """Lands made-up boardings, each a service date and a number of passengers."""
    rows = [{"service_date": day, "timestamp_on": dt.datetime(2024, 3, 20, 8, 30), "route_id": 1, "cnt": cnt,
             "stop_id_on": 5, "stop_id_off": 6} for day, cnt in moves]
    tuples = [tuple(r.get(f.name) for f in ONOFF.fields) for r in rows]
    spark.createDataFrame(tuples, ONOFF).coalesce(1).write.mode("append").parquet(landing)


def test_hourly_totals_count_very_late_rows_once(spark, tmp_path):
    landing, table, out, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "out", "checkpoint"))
    old, new = dt.date(2024, 3, 10), dt.date(2024, 3, 20)

    def totals():
        ingest.hourly_boardings(spark, landing, table, out, checkpoint)
        return {r.service_date: (r.passengers, r.moves) for r in ingest.read_hourly_totals(spark, out).collect()}

    delivery(spark, landing, (old, 1.0), (new, 2.0), (None, 7.0))
    assert totals() == {old: (1.0, 1), new: (2.0, 1), None: (7.0, 1)}
    delivery(spark, landing, (old, 3.0), (old, 1.0), (None, 7.0))  # ten days late, with two repeated rows
    assert totals() == {old: (4.0, 2), new: (2.0, 1), None: (7.0, 1)}


def test_totals_are_repaired_after_a_stop_between_merge_and_count(spark, tmp_path):
    landing, table, out, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "out", "checkpoint"))
    day = dt.date(2024, 3, 10)
    delivery(spark, landing, (day, 1.0), (day, 2.0))
    ingest.merge_delivery(spark, spark.read.schema(ONOFF).parquet(landing), table)
    ingest.hourly_boardings(spark, landing, table, out, checkpoint)
    assert [(r.passengers, r.moves) for r in ingest.read_hourly_totals(spark, out).collect()] == [(3.0, 2)]


def loaded_rows(*moves):
    """Made-up boardings of one day, each a route, a number of passengers and a load time."""
    rows = [{"service_date": dt.date(2024, 3, 20), "route_id": route, "cnt": cnt, "loaded_at": at} for route, cnt, at in moves]
    return [tuple(r.get(f.name) for f in ONOFF.fields) for r in rows]


def test_rows_are_merged_once_whatever_their_load_times(spark, tmp_path):
    table = str(tmp_path / "table")
    early, late = dt.datetime(2024, 3, 20, 5), dt.datetime(2024, 3, 21, 5, 0, 0, 1)
    held = loaded_rows((1, 1.0, early), (1, None, None), (None, 2.0, late))
    more = loaded_rows((1, 1.0, late), (2, None, None))
    for rows in (held, more + held[1:] + held[2:], held[:1] + held[:1], held[1:2], more):
        ingest.merge_delivery(spark, spark.createDataFrame(rows, ONOFF), table)
    got = [tuple(r) for r in ingest.read_onoff_table(spark, table).collect()]
    assert sorted(got, key=str) == sorted(held + more, key=str)


def test_new_rows_are_found_with_one_shuffle(spark):
    rows = loaded_rows((1, 1.0, None), (1, 1.0, None), (None, None, None), (2, 5.0, None))
    new = ingest.new_rows(spark.createDataFrame(rows, ONOFF), spark.createDataFrame(rows[2:3], ONOFF))
    assert sorted(map(tuple, new.collect()), key=str) == sorted([rows[0], rows[3]], key=str)
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    executed = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert executed.count("Exchange hashpartitioning") == 1
