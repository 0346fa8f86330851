"""Which purchases later came back."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.retention import with_periods
from farebox.session import stored

ITEM = ["CustomerID", "StockCode"]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces by month of purchase and return, from the minutes of each item in order.

    The pieces a customer still has are kept as one number for each month, the latest last, so nothing
    grows with the length of a history.
    """
    found: Counter = Counter()
    item, kept = None, []
    for batch in batches:
        for *new, period, bought, returned in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if new != item:
                item, kept = new, []
            if bought:
                if kept and kept[-1][0] == period:
                    kept[-1][1] += bought
                else:
                    kept.append([period, bought])
            while returned:
                if not kept:
                    found[None, period] += returned
                    break
                pieces = min(returned, kept[-1][1])
                found[kept[-1][0], period] += pieces
                returned -= pieces
                kept[-1][1] -= pieces
                if not kept[-1][1]:
                    kept.pop()
    rows = [(*periods, pieces) for periods, pieces in found.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64()))],
        ["purchase_period", "return_period", "pieces"])


def returns_by_purchase(invoices: DataFrame) -> DataFrame:
    """Returned pieces by month of purchase and of return, and their percent of all pieces bought in that month.

    A returned piece reverses the customer's latest purchased piece of the same ``StockCode`` that is not returned
    yet. Without one it is unmatched and its ``purchase_period`` null. Lines without a customer are left out.

    Lines are added up by minute first, purchases before returns, so an item's history is bounded by the
    calendar however many lines it has. Only items with returns are followed.
    """
    minute = F.try_to_timestamp("InvoiceDate", F.lit("M/d/yyyy H:mm"))
    quantity = F.col("Quantity").cast("long")
    minutes = stored(with_periods(invoices).where("CustomerID IS NOT NULL").groupBy(*ITEM, minute.alias("minute"), "period_id").agg(
        F.sum(F.greatest(quantity, F.lit(0))).alias("bought"), F.sum(F.greatest(-quantity, F.lit(0))).alias("returned")), "returns")
    followed = minutes.join(minutes.where("returned > 0").select(*ITEM).distinct(), ITEM, "left_semi")
    matched = (followed.repartition(*ITEM).sortWithinPartitions(*ITEM, "minute")
               .select(*ITEM, "period_id", "bought", "returned")
               .mapInArrow(_matched, "purchase_period int, return_period int, pieces long")
               .groupBy("purchase_period", "return_period").agg(F.sum("pieces").alias("pieces")))
    bought = minutes.groupBy(F.col("period_id").alias("purchase_period")).agg(F.sum("bought").alias("bought"))
    return matched.join(bought, "purchase_period", "left").select(
        "purchase_period", "return_period", "pieces", (F.col("pieces") / F.col("bought") * 100.0).alias("returned_pct"))
