"""Helpers to compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import defaultdict

import duckdb

TABLES = ("trips", "stops", "trip_stops", "services", "timetable", "fleet", "vehicle_capacities",
          "onoff", "arrivals", "forecast_lines", "appointments", "invoices", "scenarios", "transport_capacities")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every input table as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_result(df) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a (small, test-sized) Spark result."""
    return list(df.columns), [tuple(r) for r in df.collect()]


def duck_result(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[str]:
    """Differences between the two results as text; empty when they agree as multisets.

    Non-float cells must be equal. Float cells must agree within ``10**-digits``
    (or one part in 10**9), so two sums that differ only in addition order
    match even when they straddle a rounding boundary.
    """
    got_cols, got = spark_result(spark_df)
    want_cols, want = duck_result(con, sql)
    if sorted(got_cols) != sorted(want_cols):
        return [f"columns differ: {got_cols} vs {want_cols}"]
    order = [want_cols.index(c) for c in got_cols]
    a = [tuple(_cell(v) for v in row) for row in got]
    b = [tuple(_cell(row[i]) for i in order) for row in want]
    a, b = _floats_by_column(a, b)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    missing, extra = _tolerant_diff(b, a, 10.0 ** -digits)
    if missing:
        problems.append(f"{len(missing)} expected rows missing, e.g. {sorted(missing, key=_key)[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected rows, e.g. {sorted(extra, key=_key)[:3]}")
    return problems


def _floats_by_column(a: list[tuple], b: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Integers become floats in every column where either side holds a float."""
    width = len(a[0]) if a else len(b[0]) if b else 0
    floaty = {i for i in range(width) for row in (*a, *b)
              if isinstance(row[i], float)}

    def fix(row):
        return tuple(float(v) if i in floaty and isinstance(v, int) and not isinstance(v, bool)
                     else v for i, v in enumerate(row))
    return [fix(r) for r in a], [fix(r) for r in b]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """The exact part of a row (floats masked) and its floats."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    return exact, tuple(v for v in row if isinstance(v, float))


def _tolerant_diff(want: list[tuple], got: list[tuple], tol: float) -> tuple[list, list]:
    """Rows of ``want`` without a partner in ``got`` and the reverse.

    Rows pair up when their exact parts are equal and, after sorting the rows
    of each exact part by their floats, each float is within ``tol``.
    """
    groups_w, groups_g = defaultdict(list), defaultdict(list)
    for row in want:
        groups_w[_split(row)[0]].append(row)
    for row in got:
        groups_g[_split(row)[0]].append(row)
    missing, extra = [], []
    for key in groups_w.keys() | groups_g.keys():
        w = sorted(groups_w.get(key, []), key=lambda r: _split(r)[1])
        g = sorted(groups_g.get(key, []), key=lambda r: _split(r)[1])
        for rw, rg in zip(w, g):
            fw, fg = _split(rw)[1], _split(rg)[1]
            if not all(math.isclose(x, y, rel_tol=1e-9, abs_tol=tol) for x, y in zip(fw, fg)):
                missing.append(rw)
                extra.append(rg)
        missing += w[len(g):]
        extra += g[len(w):]
    return missing, extra
