"""How likely an upcoming booking is missed, learned from earlier bookings.

Bookings are described by a few properties with few values each. All bookings
alike in them form a cell, and a logistic regression is fitted to the missed and
kept bookings of each cell. So its training data depends on the number of cells and
not on that of bookings, and the probabilities of each cell are computed once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import DateLike, to_date
from farebox.operators.attendance import MISSED, single_bookings, waiting_days
from farebox.session import materialize, stored

WAIT_STEPS = (1, 3, 7, 14, 21, 28, 42)  # days from booking to appointment
AGE_STEPS = (10, 20, 30, 40, 50, 60, 70, 80)
RATE_STEPS = (0.001, 0.2, 0.5)          # share of the patient's earlier bookings that was missed
PROPERTIES = ["wait", "age", "reminded", "record", "scholarship", "gender"]
LEAST_WEIGHT = 0.001                    # keeps the fit defined where nothing or everything was missed


def step(value: Column, steps: tuple[float, ...]) -> Column:
    """The number of steps that ``value`` reaches."""
    return sum(((value >= s).cast("int") for s in steps), F.lit(0))


def with_record(bookings: DataFrame, first_day: DateLike) -> DataFrame:
    """Adds ``record``: how often the patient missed bookings before this one's day and before ``first_day``.

    Bookings are counted per patient and day before they are added up, so the length of
    a patient's history is bounded by the calendar.
    """
    known = F.col("appointment_day") < F.lit(to_date(first_day))
    days = bookings.groupBy("patient_id", "appointment_day").agg(
        F.count_if(known).alias("visits"), F.count_if(known & (F.col("is_absence") == MISSED)).alias("misses"))
    before = Window.partitionBy("patient_id").orderBy("appointment_day").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.try_divide(F.sum("misses").over(before), F.sum("visits").over(before))
    record = days.select("patient_id", "appointment_day", F.coalesce(step(rate, RATE_STEPS) + 1, F.lit(0)).alias("record"))
    return bookings.join(stored(record, "records"), ["patient_id", "appointment_day"])


def missed_probability(clean: DataFrame, first_day: DateLike) -> DataFrame:
    """``missed_probability`` of every booking from ``first_day`` on, learned from those before.

    Takes the bookings of :func:`farebox.operators.attendance.clean_appointments`. The outcome of a scored booking is
    never read. Without earlier bookings every chance is a half.
    """
    bookings = with_record(single_bookings(clean), first_day).select(
        "appointment_id", (F.col("appointment_day") < F.lit(to_date(first_day))).alias("past"),
        (F.col("is_absence") == MISSED).alias("missed"), "record",
        step(waiting_days(F.col("scheduled_day"), F.col("appointment_day")), WAIT_STEPS).alias("wait"),
        step(F.col("age"), AGE_STEPS).alias("age"),
        *[(F.col(c) == value).cast("int").alias(name) for c, value, name in
          (("sms_received", 1, "reminded"), ("scholarship", 1, "scholarship"), ("gender", "F", "gender"))])
    bookings = stored(bookings.fillna(0, PROPERTIES), "bookings")
    cells = materialize(bookings.groupBy(*PROPERTIES).agg(
        F.count_if(F.col("past") & F.col("missed")).alias("missed"), F.count_if(F.col("past") & ~F.col("missed")).alias("kept")))
    if cells.isEmpty():
        return bookings.select("appointment_id", F.lit(0.0).alias("missed_probability"))
    outcomes = F.inline(F.array(*[F.struct(F.lit(label).alias("label"), (F.col(n) + LEAST_WEIGHT).alias("weight"))
                                  for label, n in ((1.0, "missed"), (0.0, "kept"))]))
    columns = [f"{p}_is" for p in PROPERTIES]
    describe = Pipeline(stages=[OneHotEncoder(inputCols=PROPERTIES, outputCols=columns),
                                VectorAssembler(inputCols=columns, outputCol="features")]).fit(cells).transform(cells)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(describe.select("features", outcomes))
    chance = vector_to_array("probability")[1].alias("missed_probability")
    scored = materialize(model.transform(describe).select(*PROPERTIES, chance))
    return bookings.where("NOT past").join(scored, PROPERTIES).select("appointment_id", "missed_probability")
