"""Returned pieces against following every single piece."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from farebox.operators.returns import returns_by_purchase
from farebox.sources.tables import read_table
from frames import data_dir

LINES = "CustomerID double, StockCode string, InvoiceDate string, Quantity int"


def piece_by_piece(lines):
    items, found, bought = defaultdict(list), Counter(), Counter()
    for customer, code, date, quantity in lines:
        when = dt.datetime.strptime(date, "%m/%d/%Y %H:%M")
        if customer is not None:
            items[customer, code].append((when, quantity < 0, quantity))
    for events in items.values():
        kept = []
        for when, _, quantity in sorted(events):
            month = when.year * 100 + when.month
            bought[month] += max(quantity, 0)
            kept += [month] * quantity
            for _ in range(-quantity):
                found[kept.pop() if kept else None, month] += 1
    return {key: (n, n / bought[key[0]] * 100 if key[0] else None) for key, n in found.items()}


def result(frame):
    return {(r.purchase_period, r.return_period): (r.pieces, r.returned_pct) for r in returns_by_purchase(frame).collect()}


def test_worked_example(spark):
    # Made up for the test: 6 of 8 pieces come back, one return comes before any purchase, one has no customer.
    lines = [(1.0, "a", "3/5/2025 9:00", -6), (1.0, "a", "1/5/2025 9:00", 5), (1.0, "a", "2/5/2025 9:00", 3),
             (2.0, "a", "1/1/2025 8:00", -2), (2.0, "a", "1/2/2025 8:00", 4), (None, "a", "3/5/2025 9:00", -1),
             (3.0, "b", "3/5/2025 9:00", -1), (3.0, "b", "3/5/2025 9:00", 1), (3.0, "A", "3/5/2025 9:00", 0)]
    got = result(spark.createDataFrame(lines, LINES).repartition(4))
    assert got == {(202502, 202503): (3, 100.0), (202501, 202503): (3, pytest.approx(300 / 9)), (None, 202501): (2, None),
                   (202503, 202503): (1, 100.0)}
    assert result(spark.createDataFrame([], LINES)) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, scale):
    invoices = read_table(spark, data_dir(scale), "invoices")
    want = piece_by_piece(map(tuple, invoices.select("CustomerID", "StockCode", "InvoiceDate", "Quantity").collect()))
    got = result(invoices)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
