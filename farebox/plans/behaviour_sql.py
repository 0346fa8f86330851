"""Reference SQL (DuckDB dialect) stating what the behaviour jobs return.

Each ``*_SQL`` constant runs over the input tables registered as views under
their own names; the tests compare it with the job of the same name.
"""

from __future__ import annotations

CLEAN = """
SELECT CAST(trunc(patient_id) AS BIGINT) AS patient_id, appointment_id, gender,
       CAST(regexp_replace(scheduled_day, 'Z$', '') AS TIMESTAMP) AS scheduled_day,
       CAST(regexp_replace(appointment_day, 'Z$', '') AS TIMESTAMP) AS appointment_day,
       age, neighbourhood, scholarship, hipertension, diabetes, alcoholism, handcap,
       sms_received, no_show AS is_absence
FROM appointments
"""

WAITS = f"""
SELECT *, CAST(floor(date_diff('microsecond', scheduled_day, appointment_day) / 86400000000.0) + 1
               AS BIGINT) AS wait_days
FROM ({CLEAN})
"""

VISITS = f"SELECT patient_id, count(*) AS app_count FROM ({CLEAN}) GROUP BY patient_id"

WITH_VISITS = f"SELECT c.*, v.app_count FROM ({CLEAN}) c JOIN ({VISITS}) v USING (patient_id)"


def _describe(source: str, column: str) -> str:
    return f"""
WITH s AS (
    SELECT count({column})::DOUBLE AS n, avg({column}) AS mean, stddev_samp({column}) AS sd,
           min({column})::DOUBLE AS lo, quantile_cont({column}, 0.25) AS q1,
           quantile_cont({column}, 0.5) AS q2, quantile_cont({column}, 0.75) AS q3,
           max({column})::DOUBLE AS hi
    FROM ({source})
)
SELECT 'count' AS statistic, n AS value FROM s UNION ALL SELECT 'mean', mean FROM s
UNION ALL SELECT 'std', sd FROM s UNION ALL SELECT 'min', lo FROM s
UNION ALL SELECT '25%', q1 FROM s UNION ALL SELECT '50%', q2 FROM s
UNION ALL SELECT '75%', q3 FROM s UNION ALL SELECT 'max', hi FROM s
"""


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{name}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
             f"count(*) - count(\"{name}\") AS null_count, count(\"{name}\") AS non_null_count "
             f"FROM {table}" for i, (name, dtype) in enumerate(columns)]
    return "\nUNION ALL\n".join(parts)


CLEAN_APPOINTMENTS_SQL = CLEAN

APPOINTMENTS_NULL_PROFILE_SQL = _profile("appointments", [
    ("patient_id", "double"), ("appointment_id", "bigint"), ("gender", "string"),
    ("scheduled_day", "string"), ("appointment_day", "string"), ("age", "int"),
    ("neighbourhood", "string"), ("scholarship", "int"), ("hipertension", "int"),
    ("diabetes", "int"), ("alcoholism", "int"), ("handcap", "int"), ("sms_received", "int"),
    ("no_show", "string")])

INVOICES_NULL_PROFILE_SQL = _profile("invoices", [
    ("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"),
    ("Quantity", "int"), ("InvoiceDate", "string"), ("UnitPrice", "double"),
    ("CustomerID", "double"), ("Country", "string")])

VISIT_COUNTS_SQL = VISITS

APPOINTMENTS_WITH_VISIT_COUNTS_SQL = f"""
SELECT appointment_id, patient_id, age, gender, sms_received, is_absence, app_count
FROM ({WITH_VISITS})
"""

ABSENCE_BY_AGE_SQL = f"SELECT age, is_absence, count(*) AS rows FROM ({CLEAN}) GROUP BY ALL"

GENDER_BY_AGE_SQL = f"SELECT age, gender, count(*) AS rows FROM ({CLEAN}) GROUP BY ALL"

ABSENCE_BY_VISIT_COUNT_SQL = f"""
SELECT 'all' AS subset, app_count, is_absence, count(*) AS rows FROM ({WITH_VISITS}) GROUP BY ALL
UNION ALL
SELECT 'over_10', app_count, is_absence, count(*) FROM ({WITH_VISITS})
WHERE app_count > 10 GROUP BY ALL
"""


def _rate(source: str, dims: str) -> str:
    return f"""
SELECT {dims}, 100.0 * count(*) FILTER (WHERE is_absence = 'Yes') / count(*) AS missed_pct
FROM ({source}) GROUP BY {dims}
HAVING count(*) FILTER (WHERE is_absence = 'Yes') > 0
"""


ABSENCE_RATE_BY_VISIT_COUNT_SQL = _rate(WITH_VISITS, "app_count")
ABSENCE_RATE_BY_AGE_SQL = _rate(CLEAN, "age")
ABSENCE_RATE_BY_AGE_GENDER_SQL = _rate(CLEAN, "age, gender")

ABSENCE_RATE_SUMMARY_SQL = _describe(ABSENCE_RATE_BY_AGE_SQL, "missed_pct")
AGE_SUMMARY_SQL = _describe(CLEAN, "age")
VISIT_COUNT_SUMMARY_SQL = _describe(VISITS, "app_count")

AGE_HISTOGRAM_SQL = f"""
SELECT age, lead(age) OVER (ORDER BY age) AS upper_edge, rows
FROM (SELECT age, count(*) AS rows FROM ({CLEAN}) GROUP BY age)
"""

VISIT_COUNT_HISTOGRAM_SQL = f"""
SELECT app_count, lead(app_count) OVER (ORDER BY app_count) AS upper_edge, patients
FROM (SELECT app_count, count(*) AS patients FROM ({VISITS}) GROUP BY app_count)
"""

TOP_PATIENTS_BY_VISITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY app_count DESC, patient_id) AS INTEGER) AS rank,
       patient_id, app_count
FROM ({VISITS}) ORDER BY app_count DESC, patient_id LIMIT 10
"""

INVALID_WAITS_SQL = f"""
SELECT appointment_id, patient_id, scheduled_day, appointment_day, wait_days
FROM ({WAITS}) WHERE wait_days < 0
"""

WAITING_TIME_EFFECT_SQL = f"""
SELECT 'wait' AS grouping, CAST(wait_days AS VARCHAR) AS value, is_absence, count(*) AS rows
FROM ({WAITS}) WHERE wait_days >= 0 GROUP BY ALL
UNION ALL
SELECT 'bucket', CASE WHEN wait_days = 0 THEN '0 days' WHEN wait_days <= 7 THEN '1-7 days'
                      ELSE 'more than 7 days' END, is_absence, count(*)
FROM ({WAITS}) WHERE wait_days >= 0 GROUP BY ALL
"""

REMINDER_EFFECT_SQL = f"""
WITH c AS ({CLEAN}),
p AS (SELECT patient_id, count(*) AS visits, count(*) FILTER (WHERE is_absence = 'Yes') AS missed
      FROM c GROUP BY patient_id),
r AS (SELECT c.*, p.visits, p.missed FROM c JOIN p USING (patient_id))
SELECT 'all' AS cohort, sms_received, is_absence, count(*) AS rows FROM r GROUP BY ALL
UNION ALL SELECT 'ever_absent', sms_received, is_absence, count(*) FROM r
WHERE missed >= 1 GROUP BY ALL
UNION ALL SELECT 'ever_absent_2', sms_received, is_absence, count(*) FROM r
WHERE missed >= 1 AND visits >= 2 GROUP BY ALL
UNION ALL SELECT 'ever_absent_5', sms_received, is_absence, count(*) FROM r
WHERE missed >= 1 AND visits >= 5 GROUP BY ALL
"""

EVER_ABSENT_COHORT_SQL = f"""
SELECT patient_id, count(*) AS app_count, count(*) FILTER (WHERE is_absence = 'Yes') AS missed
FROM ({CLEAN}) GROUP BY patient_id
HAVING count(*) FILTER (WHERE is_absence = 'Yes') >= 1 AND count(*) >= 2
"""

LINES = r"""
SELECT *, CAST(regexp_extract(InvoiceDate, '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER) * 100
          + CAST(regexp_extract(InvoiceDate, '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INTEGER)
          AS period_id
FROM invoices
"""

INVOICE_PERIODS_SQL = f"""
SELECT period_id, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM ({LINES}) GROUP BY period_id
"""

ACTIVE = f"SELECT DISTINCT period_id, CustomerID FROM ({LINES}) WHERE CustomerID IS NOT NULL"

MONTHLY_RETENTION_SQL = f"""
WITH periods AS (SELECT DISTINCT period_id FROM ({LINES})),
ordered AS (SELECT period_id, lag(period_id) OVER (ORDER BY period_id) AS prev FROM periods),
a AS ({ACTIVE}),
sizes AS (SELECT period_id, count(*) AS n FROM a GROUP BY period_id),
kept AS (
    SELECT o.period_id, count(*) AS k
    FROM ordered o JOIN a cur ON cur.period_id = o.period_id
    JOIN a prv ON prv.period_id = o.prev AND prv.CustomerID = cur.CustomerID
    GROUP BY o.period_id
)
SELECT o.period_id,
       CASE WHEN s.n > 0 THEN round(CAST(100.0 * coalesce(k.k, 0) / s.n AS DECIMAL(38, 10)), 1)::DOUBLE
       END AS retention_pct
FROM ordered o LEFT JOIN sizes s ON s.period_id = o.prev LEFT JOIN kept k ON k.period_id = o.period_id
WHERE o.prev IS NOT NULL
"""

COHORT_RETENTION_SQL = f"""
WITH periods AS (SELECT DISTINCT period_id FROM ({LINES})),
a AS ({ACTIVE}),
first AS (SELECT CustomerID, min(period_id) AS cohort FROM a GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS size FROM first GROUP BY cohort),
members AS (
    SELECT f.cohort, a.period_id, count(*) AS customers
    FROM a JOIN first f USING (CustomerID) GROUP BY ALL
)
SELECT CAST(s.cohort AS INTEGER) AS cohort, CAST(p.period_id AS INTEGER) AS period_id,
       CAST((p.period_id // 100) * 12 + p.period_id % 100 - ((s.cohort // 100) * 12 + s.cohort % 100)
            AS INTEGER) AS months_since,
       CAST(coalesce(m.customers, 0) AS BIGINT) AS customers,
       100.0 * coalesce(m.customers, 0) / s.size AS retention_pct
FROM sizes s JOIN periods p ON p.period_id >= s.cohort
LEFT JOIN members m ON m.cohort = s.cohort AND m.period_id = p.period_id
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT period_id, Country AS country, count(DISTINCT CustomerID) AS customers,
       count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS cancellations,
       CAST(sum(Quantity) AS BIGINT) AS net_quantity
FROM ({LINES}) GROUP BY ALL
"""

ABSENCE_RATE_BY_VISIT_ORDINAL_SQL = f"""
WITH bookings AS (SELECT * FROM ({CLEAN}) QUALIFY row_number() OVER (PARTITION BY appointment_id) = 1),
numbered AS (
    SELECT is_absence, CAST(row_number() OVER (
        PARTITION BY patient_id ORDER BY appointment_day, scheduled_day, appointment_id) AS INTEGER) AS visit_number
    FROM bookings
)
SELECT visit_number, count(*) AS bookings, count(*) FILTER (is_absence = 'Yes') AS missed,
       missed / bookings * 100 AS missed_pct
FROM numbered GROUP BY visit_number
"""

REMINDER_EFFECT_AT_EQUAL_WAIT_SQL = f"""
WITH bookings AS (SELECT * FROM ({WAITS}) QUALIFY row_number() OVER (PARTITION BY appointment_id) = 1),
judged AS (
    SELECT *, count(*) OVER p AS n, count(*) FILTER (is_absence = 'Yes') OVER p AS m
    FROM bookings WINDOW p AS (PARTITION BY patient_id)
),
members AS (
    SELECT 'all' AS cohort, * FROM judged UNION ALL SELECT 'ever_absent', * FROM judged WHERE m > 0
    UNION ALL SELECT 'ever_absent_2', * FROM judged WHERE m > 0 AND n >= 2
    UNION ALL SELECT 'ever_absent_5', * FROM judged WHERE m > 0 AND n >= 5
),
waits AS (
    SELECT cohort, wait_days, count(*) FILTER (sms_received = 1) AS r, count(*) FILTER (sms_received = 0) AS u,
           count(*) FILTER (sms_received = 1 AND is_absence = 'Yes') AS rm,
           count(*) FILTER (sms_received = 0 AND is_absence = 'Yes') AS um
    FROM members WHERE wait_days >= 0 GROUP BY ALL HAVING r > 0 AND u > 0
)
SELECT cohort, CAST(sum(r) AS BIGINT) AS reminded, sum(rm) / sum(r) * 100 AS reminded_missed_pct,
       sum(r * um / u) / sum(r) * 100 AS unreminded_missed_pct, reminded_missed_pct - unreminded_missed_pct AS effect
FROM waits GROUP BY cohort
"""


def all_sql() -> dict[str, str]:
    """Every reference query of this module, keyed by job name."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and isinstance(value, str)}
