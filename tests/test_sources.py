"""Readers: exact round trips through CSV and forecast files, and daily dataset coverage."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators import demand
from farebox.operators.ridership import MissingServiceDays
from farebox.sources import files
from farebox.sources.schemas import APPOINTMENTS, ARRIVALS, TRANSPORT_CAPACITIES
from farebox.sources.tables import read_table


def test_csv_round_trip_in_latin1(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "appointments")
    out = str(tmp_path / "appointments_csv")
    rows.write.option("header", True).option("encoding", files.LATIN1).csv(out)
    back = files.read_csv(spark, out, APPOINTMENTS, encoding=files.LATIN1)
    assert Counter(map(tuple, back.drop(files.MALFORMED).collect())) == Counter(map(tuple, rows.collect()))
    assert back.cache().where(F.col(files.MALFORMED).isNotNull()).count() == 0


def test_malformed_csv_lines_are_kept(spark, tmp_path):
    # Made up for the test: a word where a number belongs, and a line with too many values.
    (tmp_path / "a.csv").write_text("transport_type,capacity_class,comfortable_level,border_level\nA,X,1.5,2\nB,X,many,2\nC,X,1,2,3\n")
    rows = {r.transport_type: r for r in files.read_csv(spark, str(tmp_path / "a.csv"), TRANSPORT_CAPACITIES).collect()}
    assert rows["A"][2:] == (1.5, 2.0, None)
    assert rows["B"][2:] == (None, 2.0, "B,X,many,2") and rows["C"][files.MALFORMED] == "C,X,1,2,3"


def test_forecast_file_lines_parse_like_the_table(spark, tmp_path):
    # Made-up forecast file with the usual faults: header, blanks, junk, mixed separators.
    lines = ["site_id_on;site_id_off;cnt", "1;2;3", "", "4,5,6.5", "7\t8\t9\r", "n/a",
             "-3 4 1 ", "# note é", "1;2;3"]
    path = tmp_path / "forecast_a.csv"
    path.write_bytes("\n".join(lines).encode(files.LATIN1))
    read = files.read_forecast_lines(spark, str(path), files.LATIN1)
    parsed = demand.parse_forecast_lines(read)
    got = Counter((r.site_id_on, r.site_id_off, r.cnt) for r in parsed.data.collect())
    assert got == Counter([(1, 2, 3.0), (4, 5, 6.5), (7, 8, 9.0), (-3, 4, 1.0), (1, 2, 3.0)])
    junk = sorted(r.line for r in parsed.quarantine.collect())
    assert junk == ["# note é", "n/a", "site_id_on;site_id_off;cnt"]
    # The line reader treats a carriage return before the newline as part of the line break.
    assert {r.line_no: r.line for r in read.collect()} == {n: x.rstrip("\r") for n, x in enumerate(lines, 1)}


def test_lines_of_large_files_are_numbered_across_blocks(spark, tmp_path):
    texts = {name: [f"{i};{i % 7};1" * (i % 4) for i in range(n)] for name, n in (("a.csv", 3000), ("b.csv", 1111), ("c.csv", 1))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = files.read_forecast_lines(spark, str(tmp_path))
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, n): line for name, lines in texts.items() for n, line in enumerate(lines, 1)}


def test_forecast_file_in_windows_1251_keeps_its_header_text(spark, tmp_path):
    # Made-up forecast file with a Cyrillic header, as such files are written.
    path = tmp_path / "forecast_b.csv"
    path.write_bytes("откуда;куда;пассажиры\r\n10;20;4.5\r\n".encode("cp1251"))
    parsed = demand.parse_forecast_lines(files.read_forecast_lines(spark, str(path)))
    assert [(r.site_id_on, r.site_id_off, r.cnt) for r in parsed.data.collect()] == [(10, 20, 4.5)]
    assert [r.line for r in parsed.quarantine.collect()] == ["откуда;куда;пассажиры"]


def test_daily_reader_stops_on_a_missing_day(spark, sf0001, tmp_path):
    arrivals = read_table(spark, sf0001, "arrivals")
    out = str(tmp_path / "arrivals_daily")
    arrivals.write.partitionBy("service_date").parquet(out)
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]
    got = files.read_daily(spark, out, ARRIVALS, days, name="arrivals")
    assert got.count() == arrivals.where(arrivals.service_date.isin(days)).count()
    with pytest.raises(MissingServiceDays):
        files.read_daily(spark, out, ARRIVALS, [dt.date(2024, 3, 4), dt.date(2030, 1, 1)])
