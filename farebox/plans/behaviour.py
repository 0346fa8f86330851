"""Customer-behaviour jobs over clinic appointments and retail invoice lines.

Each job reads the tables under ``base`` and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import attendance as att
from farebox.operators import profiling, retention
from farebox.operators.attendance_model import missed_probability
from farebox.operators.returns import returns_by_purchase
from farebox.sources.tables import Tables

OVER_10 = 10


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return att.clean_appointments(Tables(spark, base).appointments)


# --- appointments ----------------------------------------------------------------------------

def clean_appointments(spark: SparkSession, base: str) -> DataFrame:
    """Typed bookings with the absence flag renamed but not inverted."""
    return _clean(spark, base)


def appointments_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Stored type, null and non-null counts per column of the bookings table."""
    return profiling.null_profile(Tables(spark, base).appointments)


def invoices_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Stored type, null and non-null counts per column of the invoice lines."""
    return profiling.null_profile(Tables(spark, base).invoices)


def visit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bookings per patient."""
    return att.visit_counts(_clean(spark, base))


def appointments_with_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each booking with its patient's total bookings."""
    return att.with_visit_counts(_clean(spark, base)).select(
        "appointment_id", "patient_id", "age", "gender", "sms_received", "is_absence", "app_count")


def absence_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Bookings by age and attendance."""
    return att.count_by(_clean(spark, base), ["age", "is_absence"])


def gender_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Bookings by age and gender."""
    return att.count_by(_clean(spark, base), ["age", "gender"])


def absence_by_visit_count(spark: SparkSession, base: str) -> DataFrame:
    """Bookings by the patient's total bookings and attendance, for all and for over ten."""
    cells = att.absence_by_visits(_clean(spark, base))
    subsets = F.filter(F.array(F.lit("all"), F.when(F.col("app_count") > OVER_10, F.lit("over_10"))),
                       lambda s: s.isNotNull())
    return cells.select(F.explode(subsets).alias("subset"), "app_count", "is_absence", "rows")


def absence_rate_by_visit_count(spark: SparkSession, base: str) -> DataFrame:
    """Percent of bookings missed by the patient's total bookings."""
    return att.absence_rate_by_visits(_clean(spark, base))


def absence_rate_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Percent of bookings missed by age."""
    return att.absence_rate(_clean(spark, base), ["age"])


def absence_rate_by_age_gender(spark: SparkSession, base: str) -> DataFrame:
    """Percent of bookings missed by age and gender."""
    return att.absence_rate(_clean(spark, base), ["age", "gender"])


def absence_rate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the per-age missed percentage."""
    return profiling.describe(absence_rate_by_age(spark, base), "missed_pct")


def age_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of age over all bookings."""
    return profiling.describe(_clean(spark, base), "age")


def visit_count_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of bookings per patient."""
    return profiling.describe(visit_counts(spark, base), "app_count")


def age_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Bookings per distinct age; each value its own bin."""
    return profiling.value_histogram(_clean(spark, base), "age", "rows")


def visit_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Patients per distinct number of bookings; each value its own bin."""
    return profiling.value_histogram(visit_counts(spark, base), "app_count", "patients")


def top_patients_by_visits(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The patients with most bookings, ties to the smaller patient id."""
    return profiling.top_n(visit_counts(spark, base),
                           [F.desc("app_count"), F.asc("patient_id")], n, ["patient_id", "app_count"])


def invalid_waits(spark: SparkSession, base: str) -> DataFrame:
    """Bookings made after their appointment day, set aside from wait analysis."""
    _, bad = att.split_invalid_waits(_clean(spark, base))
    return bad.select("appointment_id", "patient_id", "scheduled_day", "appointment_day",
                      "wait_days")


def waiting_time_effect(spark: SparkSession, base: str) -> DataFrame:
    """Attendance by days waited and by wait bucket; negative waits excluded."""
    valid, _ = att.split_invalid_waits(_clean(spark, base))
    return att.waiting_time_effect(valid)


def wait_days_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and upper percentiles of the wait; negative waits excluded."""
    valid, _ = att.split_invalid_waits(_clean(spark, base))
    return att.wait_quantiles(valid)


def reminder_effect(spark: SparkSession, base: str) -> DataFrame:
    """Attendance by text reminder for everyone and for ever-absent cohorts."""
    return att.reminder_effect(_clean(spark, base))


def reminder_effect_at_equal_wait(spark: SparkSession, base: str) -> DataFrame:
    """Whether text reminders lower missed bookings once bookings with equal waits are compared."""
    return att.reminder_effect_at_equal_wait(_clean(spark, base))


def ever_absent_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Patients with two or more bookings who missed at least one."""
    return att.ever_absent_cohort(_clean(spark, base), 2)


def absence_rate_by_visit_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Percent missed of all patients' first, second, third and later bookings."""
    return att.absence_by_visit_number(_clean(spark, base))


def no_show_risk(spark: SparkSession, base: str, first_day: str = "2025-05-26") -> DataFrame:
    """Chance that each booking from ``first_day`` on is missed, learned from the bookings before."""
    return missed_probability(_clean(spark, base), first_day)


# --- invoices --------------------------------------------------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return retention.with_periods(Tables(spark, base).invoices)


def invoice_periods(spark: SparkSession, base: str) -> DataFrame:
    """Distinct year-month periods with line and invoice counts."""
    return retention.invoice_periods(_lines(spark, base))


def monthly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Percent of the previous observed month's customers buying again."""
    return retention.monthly_retention(_lines(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Percent of each first-purchase cohort active in each later month."""
    return retention.cohort_retention(_lines(spark, base))


def monthly_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers, invoices, cancellations and net quantity per month and country."""
    return retention.monthly_active_customers(_lines(spark, base))


def monthly_active_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per month from a sketch."""
    return retention.monthly_active_customers_approx(_lines(spark, base))


def returns_by_purchase_month(spark: SparkSession, base: str) -> DataFrame:
    """Which month's sales later came back, matching each returned piece to the latest purchase it can reverse."""
    return returns_by_purchase(Tables(spark, base).invoices)
