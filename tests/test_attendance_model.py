"""Risk of missed bookings: calibrated, better than chance, and blind to the outcomes it predicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators import attendance as att
from farebox.operators.attendance_model import missed_probability, with_record
from farebox.sources.tables import Tables
from frames import data_dir

FIRST_DAY = "2025-05-26"


@pytest.fixture(scope="module")
def bookings(spark):
    return att.single_bookings(att.clean_appointments(Tables(spark, data_dir("sf0.1")).appointments)).cache()


@pytest.fixture(scope="module")
def risks(bookings):
    return {r.appointment_id: r.missed_probability for r in missed_probability(bookings, FIRST_DAY).collect()}


def test_calibrated_and_better_than_chance(bookings, risks):
    missed = {r.appointment_id: r.is_absence == "Yes" for r in bookings.where(F.col("appointment_day") >= FIRST_DAY).collect()}
    assert missed.keys() == risks.keys() and len(missed) >= 10_000
    assert all(0 <= p <= 1 for p in risks.values())
    assert abs(sum(risks.values()) - sum(missed.values())) / len(missed) <= 0.03
    # The share of pairs of a missed and a kept booking in which the missed one has the higher risk.
    kept_below = ties = higher = 0
    ranked = sorted((p, missed[a]) for a, p in risks.items())
    for i, (p, was_missed) in enumerate(ranked):
        if i and p != ranked[i - 1][0]:
            kept_below, ties = kept_below + ties, 0
        ties += not was_missed
        higher += kept_below * was_missed
    assert higher / (sum(missed.values()) * (len(missed) - sum(missed.values()))) >= 0.55


def test_outcomes_of_scored_bookings_change_no_score(bookings, risks):
    turned = F.when(F.col("is_absence") == "Yes", "No").otherwise("Yes")
    other = bookings.withColumn("is_absence", F.when(F.col("appointment_day") >= FIRST_DAY, turned).otherwise(F.col("is_absence")))
    again = {r.appointment_id: r.missed_probability for r in missed_probability(other, FIRST_DAY).collect()}
    assert again == pytest.approx(risks, abs=1e-9)


# Made up for the test: bookings of two patients.
COLUMNS = ("patient_id long, appointment_id long, gender string, scheduled_day string, appointment_day string, "
           "age int, scholarship int, sms_received int, is_absence string")


def invented(spark, rows):
    frame = spark.createDataFrame([(p, i, "F", f"{day}T08:00:00", f"{day}T00:00:00", 30, 0, 0, out)
                                   for i, (p, day, out) in enumerate(rows)], COLUMNS)
    return frame.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("scheduled_day", "appointment_day")})


def test_record_holds_earlier_days_only(spark):
    rows = [(1, "2025-05-01", "Yes"), (1, "2025-05-01", "Yes"), (1, "2025-05-02", "No"), (1, "2025-05-27", "Yes"),
            (1, "2025-05-28", "Yes"), (2, "2025-05-02", "No"), (2, "2025-05-03", "No")]
    got = {r.appointment_id: r.record for r in with_record(invented(spark, rows), FIRST_DAY).collect()}
    # 0 without earlier bookings, 1 if none was missed, 4 for half of them and more; 2 of 3 were missed before the first day.
    assert got == {0: 0, 1: 0, 2: 4, 3: 4, 4: 4, 5: 0, 6: 1}


def test_without_history_or_bookings(spark):
    upcoming = invented(spark, [(1, "2025-05-27", "Yes"), (2, "2025-05-28", "No")])
    assert [r.missed_probability for r in missed_probability(upcoming, FIRST_DAY).collect()] == pytest.approx([0.5, 0.5])
    assert missed_probability(upcoming.limit(0), FIRST_DAY).count() == 0
