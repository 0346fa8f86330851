"""Clinic appointment attendance: who misses bookings, and what goes with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import stored

MISSED = "Yes"
COHORT_MIN_VISITS = (("ever_absent", 1), ("ever_absent_2", 2), ("ever_absent_5", 5))


def parse_iso_naive(col: str) -> Column:
    """ISO text such as ``2025-05-05T13:23:35Z`` as a naive timestamp; the zone mark is dropped."""
    return F.regexp_replace(F.col(col), "Z$", "").try_cast("timestamp_ntz")


def clean_appointments(raw: DataFrame) -> DataFrame:
    """Typed bookings: integer patient (truncated), parsed times, ``no_show`` renamed ``is_absence``.

    The flag keeps its text, so ``Yes`` still means the booking was missed.
    """
    return raw.select(
        F.col("patient_id").cast("bigint").alias("patient_id"), "appointment_id", "gender",
        parse_iso_naive("scheduled_day").alias("scheduled_day"),
        parse_iso_naive("appointment_day").alias("appointment_day"),
        "age", "neighbourhood", "scholarship", "hipertension", "diabetes", "alcoholism",
        "handcap", "sms_received", F.col("no_show").alias("is_absence"))


def waiting_days(scheduled: Column, appointment: Column) -> Column:
    """Whole days from booking to appointment, floored, plus one.

    A booking at 18:00 for midnight that day gives 0, one at midnight gives 1.
    """
    micros = F.timestamp_diff("MICROSECOND", scheduled, appointment)
    return (F.floor(micros / F.lit(86_400_000_000.0)) + 1).cast("bigint")


def waiting_bucket(days: Column) -> Column:
    """``0 days``, ``1-7 days`` or ``more than 7 days``."""
    return (F.when(days == 0, F.lit("0 days"))
            .when((days >= 1) & (days <= 7), F.lit("1-7 days"))
            .otherwise(F.lit("more than 7 days")))


def with_waits(clean: DataFrame) -> DataFrame:
    return clean.withColumn("wait_days", waiting_days(F.col("scheduled_day"),
                                                      F.col("appointment_day")))


def split_invalid_waits(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): bookings made after their appointment day are set aside."""
    waits = with_waits(clean)
    return waits.where(F.col("wait_days") >= 0), waits.where(F.col("wait_days") < 0)


def visit_counts(clean: DataFrame) -> DataFrame:
    """Bookings per patient, repeated rows counting."""
    return clean.groupBy("patient_id").agg(F.count(F.lit(1)).alias("app_count"))


def with_visit_counts(clean: DataFrame) -> DataFrame:
    """Each booking with its patient's total bookings.

    The counts are written first and joined back. Read from storage they carry no
    partitioning, so adaptive execution can split a patient who has a large share
    of all rows across tasks.
    """
    return clean.join(stored(visit_counts(clean), "visit_counts"), "patient_id")


def absence_by_visits(clean: DataFrame) -> DataFrame:
    """Bookings by the patient's total bookings and attendance; bookings without a patient are left out.

    Bookings are folded per patient first, so a patient adds one row per
    attendance value to the second step however many bookings they have.
    """
    cells = (clean.where(F.col("patient_id").isNotNull()).groupBy("patient_id", "is_absence")
             .agg(F.count(F.lit(1)).alias("rows")))
    patients = cells.groupBy("patient_id").agg(
        F.sum("rows").alias("app_count"), F.collect_list(F.struct("is_absence", "rows")).alias("cells"))
    return (patients.select("app_count", F.inline("cells"))
            .groupBy("app_count", "is_absence").agg(F.sum("rows").alias("rows")))


def absence_rate_by_visits(clean: DataFrame) -> DataFrame:
    """Percent of bookings missed by the patient's total bookings; counts without a miss are left out."""
    patients = patient_misses(clean.where(F.col("patient_id").isNotNull()))
    return (patients.groupBy("app_count")
            .agg((F.sum("missed") / F.sum("app_count") * 100.0).alias("missed_pct"))
            .where(F.col("missed_pct") > 0))


def count_by(df: DataFrame, dims: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per combination of ``dims`` present in the data."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def absence_rate(df: DataFrame, dims: Sequence[str], flag: str = "is_absence",
                 include_zero: bool = False) -> DataFrame:
    """Percent of bookings missed per group; groups without a miss are left out by default."""
    rate = (df.groupBy(*dims)
            .agg(F.count_if(F.col(flag) == MISSED).alias("missed"), F.count(F.lit(1)).alias("total"))
            .withColumn("missed_pct", F.col("missed") / F.col("total") * 100.0))
    if not include_zero:
        rate = rate.where(F.col("missed") > 0)
    return rate.select(*dims, "missed_pct")


def patient_misses(clean: DataFrame) -> DataFrame:
    """Per patient: bookings and missed bookings."""
    return clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("app_count"),
        F.count_if(F.col("is_absence") == MISSED).alias("missed"))


def ever_absent_cohort(clean: DataFrame, min_visits: int = 2) -> DataFrame:
    """Patients with at least ``min_visits`` bookings and at least one miss."""
    return patient_misses(clean).where((F.col("missed") >= 1) & (F.col("app_count") >= min_visits))


def reminder_effect(clean: DataFrame) -> DataFrame:
    """Bookings by text reminder and attendance, for everyone and for ever-absent cohorts.

    Rows are folded per patient and cell first, so each patient adds at most
    a handful of rows to the cohort step however many bookings they have.
    """
    cells = (clean.groupBy("patient_id", "sms_received", "is_absence")
             .agg(F.count(F.lit(1)).alias("rows")))
    stats = patient_misses(clean)
    tagged = cells.join(stats, "patient_id")
    labels = [F.lit("all")] + [F.when((F.col("missed") >= 1) & (F.col("app_count") >= n), F.lit(name))
                               for name, n in COHORT_MIN_VISITS]
    return (tagged.select(F.explode(F.filter(F.array(*labels), lambda c: c.isNotNull())).alias("cohort"),
                          "sms_received", "is_absence", "rows")
            .groupBy("cohort", "sms_received", "is_absence").agg(F.sum("rows").alias("rows")))


def reminder_effect_at_equal_wait(clean: DataFrame) -> DataFrame:
    """Missed bookings with and without a text reminder, compared only between bookings that waited equally long.

    Reminders mostly go to long waits, which are missed more often anyway. So each wait's unreminded
    bookings weigh as much as its reminded ones. Waits that have only one kind are left out, and so are
    bookings made after their day. Cohorts are those of :func:`reminder_effect`, judged over all bookings.
    """
    bookings = single_bookings(clean)
    cells = with_waits(bookings).where("wait_days >= 0 AND sms_received IN (0, 1)").groupBy(
        "patient_id", "wait_days", "sms_received").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_absence") == MISSED).alias("missed_rows"))
    labels = F.array(F.lit("all"), *[F.when((F.col("missed") >= 1) & (F.col("app_count") >= n), F.lit(name))
                                     for name, n in COHORT_MIN_VISITS])
    sides = [F.sum(F.when(F.col("sms_received") == sms, F.col(c))).alias(f"{name}_{c}")
             for sms, name in ((1, "with"), (0, "without")) for c in ("rows", "missed_rows")]
    waits = (cells.join(patient_misses(bookings), "patient_id")
             .select(F.explode(F.array_compact(labels)).alias("cohort"), "wait_days", "sms_received", "rows", "missed_rows")
             .groupBy("cohort", "wait_days").agg(*sides).where("with_rows > 0 AND without_rows > 0"))
    expected = F.sum(F.col("with_rows") * F.col("without_missed_rows") / F.col("without_rows"))
    return (waits.groupBy("cohort").agg(
        F.sum("with_rows").alias("reminded"),
        (F.sum("with_missed_rows") / F.sum("with_rows") * 100.0).alias("reminded_missed_pct"),
        (expected / F.sum("with_rows") * 100.0).alias("unreminded_missed_pct"))
        .withColumn("effect", F.col("reminded_missed_pct") - F.col("unreminded_missed_pct")))


def waiting_time_effect(valid: DataFrame) -> DataFrame:
    """Bookings by days waited and by wait bucket, with attendance."""
    rows = valid.select(F.col("wait_days").cast("string").alias("wait"),
                        waiting_bucket(F.col("wait_days")).alias("bucket"), "is_absence")
    groupings = F.array(F.struct(F.lit("wait").alias("grouping"), F.col("wait").alias("value")),
                        F.struct(F.lit("bucket").alias("grouping"), F.col("bucket").alias("value")))
    cells = rows.groupBy("wait", "bucket", "is_absence").agg(F.count(F.lit(1)).alias("rows"))
    return (cells.select(F.inline(groupings), "is_absence", "rows")
            .groupBy("grouping", "value", "is_absence").agg(F.sum("rows").alias("rows")))


def wait_quantiles(valid: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate wait percentiles; rank error at most about 1/``accuracy`` of the rows."""
    probs = [float(p) for p in probabilities]
    est = F.percentile_approx("wait_days", probs, accuracy)
    row = valid.agg(est.alias("est"))
    entries = [F.struct(F.lit(p).alias("p"), F.col("est")[i].cast("bigint").alias("wait_days_est"))
               for i, p in enumerate(probs)]
    return row.select(F.inline(F.array(*entries)))


VISIT_ORDER = ["appointment_day", "scheduled_day", "appointment_id"]


def single_bookings(clean: DataFrame) -> DataFrame:
    """Each booking once; rows with the same ``appointment_id`` are copies."""
    return clean.dropDuplicates(["appointment_id"])


def with_visit_numbers(bookings: DataFrame) -> DataFrame:
    """Bookings with ``visit_number``, counted from 1 for each patient in order of appointment.

    Bookings are sorted across tasks by patient and time, numbered within each task, and raised by what
    the patient has in the tasks before. So even a patient with a large share of all rows is split.
    """
    dealt = stored(bookings.repartitionByRange("patient_id", *VISIT_ORDER).withColumn("part", F.spark_partition_id()), "visits")
    part = ["patient_id", "part"]
    before = Window.partitionBy("patient_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy(*part).count().select(*part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy(*part).orderBy(*VISIT_ORDER)) + F.col("earlier")
    return dealt.join(earlier, part).withColumn("visit_number", number.cast("int")).drop("part", "earlier")


def absence_by_visit_number(clean: DataFrame) -> DataFrame:
    """Bookings and missed bookings by whether they are the patient's first, second, third or a later one."""
    return (with_visit_numbers(single_bookings(clean).select("patient_id", *VISIT_ORDER, "is_absence"))
            .groupBy("visit_number")
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("is_absence") == MISSED).alias("missed"))
            .withColumn("missed_pct", F.col("missed") / F.col("bookings") * 100.0))
