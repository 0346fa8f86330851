"""Reference SQL (DuckDB dialect) stating what the transit jobs return.

Each ``*_SQL`` constant runs over the input tables registered as views under
their own names and computes, by a plainer route, what the job of the same
name computes with the default run (span 2024-03-04 to 2024-03-17, window
08:00-09:00, network date 2024-03-17, scenario 1). The tests compare the two.
"""

from __future__ import annotations

SPAN = ("SELECT CAST(range AS DATE) AS service_date "
        "FROM range(DATE '2024-03-04', DATE '2024-03-18', INTERVAL 1 DAY)")

STATE_OF = "CAST({d} + CAST(7 - isodow({d}) AS INTEGER) AS DATE)"


def _valid(alias: str, day: str) -> str:
    return (f"{alias}.valid_from <= {day} AND ({alias}.valid_to IS NULL OR {day} < {alias}.valid_to)")


# Trips selected on each date of a ``state_days(state_date)`` relation.
SELECTED_CTE = f"""
latest_trips AS (
    SELECT s.state_date, t.*
    FROM trips t JOIN state_days s ON {_valid('t', 's.state_date')}
    WHERE t.scenario_id = 1
    QUALIFY row_number() OVER (PARTITION BY s.state_date, t.trip_id ORDER BY t.valid_from DESC) = 1
),
selected AS (
    SELECT * FROM latest_trips
    WHERE transport_type IN ('А', 'Тб', 'Тм')
      AND (registry_type = 'муниципальный' OR (registry_type = 'межсубъектный' AND agency_id = 0))
)"""

NETWORK_DAY_CTE = "state_days AS (SELECT DATE '2024-03-17' AS state_date)"
RUN_DAYS_CTE = f"""
span AS ({SPAN}),
days AS (SELECT service_date, {STATE_OF.format(d='service_date')} AS state_date FROM span),
state_days AS (SELECT DISTINCT state_date FROM days)"""

PATHS_CTE = f"""
{NETWORK_DAY_CTE},
{SELECTED_CTE},
norm_stops AS (
    SELECT st.stop_id, coalesce(st.site_id, -st.stop_id) AS site_id, st.site_id AS raw_site_id,
           st.stop_lat, st.stop_lon, st.log_id
    FROM stops st
    WHERE st.scenario_id = 1 AND {_valid('st', "DATE '2024-03-17'")}
    QUALIFY row_number() OVER (PARTITION BY st.stop_id ORDER BY st.log_id DESC, st.valid_from DESC) = 1
),
path_rows AS (
    SELECT ts.* FROM trip_stops ts
    WHERE ts.scenario_id = 1 AND {_valid('ts', "DATE '2024-03-17'")}
    QUALIFY row_number() OVER (PARTITION BY ts.trip_id, ts.stop_sequence
                               ORDER BY ts.log_id DESC, ts.valid_from DESC) = 1
),
paths AS (
    SELECT sl.route_id, sl.variant_name, p.trip_id, p.stop_sequence, p.stop_id,
           coalesce(ns.site_id, -p.stop_id) AS site_id, p.stop_length_graph,
           max(p.stop_sequence) OVER (PARTITION BY p.trip_id) AS last_sequence,
           max(p.stop_length_graph) OVER (PARTITION BY p.trip_id) AS max_length
    FROM path_rows p JOIN selected sl ON sl.trip_id = p.trip_id
    LEFT JOIN norm_stops ns ON ns.stop_id = p.stop_id
)"""

SELECT_ROUTES_SQL = f"""
WITH {NETWORK_DAY_CTE}, {SELECTED_CTE}
SELECT route_id, trip_id, mvn, variant_name, transport_type, agency_id FROM selected
"""

SELECT_ROUTES_WITH_RAIL_SQL = f"""
WITH {NETWORK_DAY_CTE}, {SELECTED_CTE},
kept AS (
    SELECT * FROM latest_trips
    WHERE transport_type IN ('М', 'ММ', 'МД', 'МЦ', 'Эл')
       OR (transport_type IN ('А', 'Тб', 'Тм')
           AND (registry_type = 'муниципальный'
                OR (registry_type = 'межсубъектный' AND agency_id = 0)))
),
excluded AS (
    SELECT trip_id FROM kept WHERE transport_type IN ('М', 'ММ', 'МД', 'МЦ', 'Эл')
    ORDER BY trip_id LIMIT 2
)
SELECT route_id, trip_id, mvn, variant_name, transport_type, agency_id FROM kept
WHERE trip_id NOT IN (SELECT trip_id FROM excluded)
"""

AGENCY_ROUTE_LIST_SQL = f"""
SELECT mvn, route_id FROM trips t
WHERE t.scenario_id = 1 AND {_valid('t', "DATE '2024-03-17'")}
  AND agency_group IN ('partner_north', 'partner_south')
"""

NORMALIZE_STOPS_SQL = f"""
WITH {PATHS_CTE}
SELECT stop_id, site_id, stop_lat, stop_lon, log_id FROM norm_stops
"""

TRIP_STOP_PATHS_SQL = f"""
WITH {PATHS_CTE}
SELECT route_id, trip_id, stop_sequence, stop_id, site_id, stop_length_graph, last_sequence
FROM paths
"""

TRIP_SEGMENTS_SQL = f"""
WITH {PATHS_CTE},
nexts AS (
    SELECT route_id, trip_id, stop_sequence AS stop_sequence_on, stop_id AS stop_id_on,
           site_id AS site_id_on,
           lead(stop_sequence) OVER w AS stop_sequence_off, lead(stop_id) OVER w AS stop_id_off,
           lead(site_id) OVER w AS site_id_off
    FROM paths WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT * FROM nexts WHERE stop_sequence_off IS NOT NULL
"""

DIRECT_LINKS_SQL = f"""
WITH {PATHS_CTE}
SELECT a.route_id, a.trip_id, a.stop_sequence AS stop_sequence_on, a.stop_id AS stop_id_on,
       a.site_id AS site_id_on, b.stop_sequence AS stop_sequence_off, b.stop_id AS stop_id_off,
       b.site_id AS site_id_off, b.stop_sequence - a.stop_sequence AS hops,
       abs(b.stop_length_graph - a.stop_length_graph) AS link_length
FROM paths a JOIN paths b ON a.trip_id = b.trip_id AND b.stop_sequence > a.stop_sequence
"""

THROUGH_LINKS_SQL = f"""
WITH {PATHS_CTE}
SELECT a.route_id, a.variant_name, a.trip_id AS trip_id_on, a.stop_sequence AS stop_sequence_on,
       a.site_id AS site_id_on, b.trip_id AS trip_id_off, b.stop_sequence AS stop_sequence_off,
       b.site_id AS site_id_off,
       CAST(a.last_sequence - a.stop_sequence + b.stop_sequence AS INTEGER) AS hops,
       abs(a.max_length - a.stop_length_graph + b.stop_length_graph) AS link_length
FROM paths a JOIN paths b
  ON a.route_id = b.route_id AND a.variant_name = b.variant_name AND a.trip_id <> b.trip_id
WHERE b.stop_sequence > 1
"""

NETWORK_SNAPSHOT_TRIPS_SQL = f"""
WITH state_days AS (SELECT * FROM (VALUES (DATE '2024-03-10'), (DATE '2024-03-17')) v(state_date))
SELECT s.state_date, t.route_id, t.trip_id, t.mvn, t.variant_name, t.transport_type,
       t.registry_type, t.agency_id, t.agency_group, t.valid_from
FROM trips t JOIN state_days s ON {_valid('t', 's.state_date')}
WHERE t.scenario_id = 1
"""

UNION_CTE = f"""
union_trips AS (
    SELECT trip_id, route_id, mvn, variant_name, transport_type, agency_id,
           state_date AS last_state_date
    FROM selected
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY state_date DESC) = 1
)"""

NETWORK_UNION_OVER_DATES_SQL = f"""
WITH {RUN_DAYS_CTE}, {SELECTED_CTE}, {UNION_CTE}
SELECT * FROM union_trips
"""

STATE_DATES_SQL = f"""
SELECT service_date, least({STATE_OF.format(d='service_date')}, DATE '2024-03-14') AS state_date
FROM (SELECT DISTINCT service_date FROM onoff)
"""

ACTIVE_CTE = f"""
active AS (
    SELECT d.service_date, s.service_id, s.route_id
    FROM services s JOIN span d ON {_valid('s', 'd.service_date')}
    WHERE (CASE isodow(d.service_date) WHEN 1 THEN s.monday WHEN 2 THEN s.tuesday
               WHEN 3 THEN s.wednesday WHEN 4 THEN s.thursday WHEN 5 THEN s.friday
               WHEN 6 THEN s.saturday ELSE s.sunday END)
      AND (s.service_date_start IS NULL OR s.service_date_start <= d.service_date)
      AND (s.service_date_end IS NULL OR d.service_date <= s.service_date_end)
)"""

ACTIVE_SERVICES_SQL = f"""
WITH span AS ({SPAN}), {ACTIVE_CTE}
SELECT service_date, service_id, route_id FROM active
"""

PLANNED_ROWS_CTE = f"""
planned_rows AS (
    SELECT d.service_date, tt.trip_id, sl.route_id, tt.num_of_trips, tt.log_id
    FROM timetable tt
    JOIN days d ON {_valid('tt', 'd.state_date')}
    JOIN selected sl ON sl.state_date = d.state_date AND sl.trip_id = tt.trip_id
    JOIN active a ON a.service_date = d.service_date AND a.service_id = tt.service_id
    WHERE tt.scenario_id = 1 AND tt.num_of_trips > 0
      AND tt.time >= '08:00:00' AND tt.time < '09:00:00'
),
planned AS (
    SELECT service_date, route_id, trip_id, CAST(total AS BIGINT) AS departures
    FROM (SELECT service_date, trip_id, route_id, num_of_trips, log_id,
                 sum(num_of_trips) AS total
          FROM planned_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY service_date, trip_id
                               ORDER BY num_of_trips DESC, log_id DESC) = 1
)"""

PLANNED_DEPARTURES_SQL = f"""
WITH {RUN_DAYS_CTE}, {SELECTED_CTE}, {ACTIVE_CTE}, {PLANNED_ROWS_CTE}
SELECT * FROM planned
"""

PLANNED_DEPARTURES_TOTAL_SQL = f"""
WITH {RUN_DAYS_CTE}, {SELECTED_CTE}, {ACTIVE_CTE}, {PLANNED_ROWS_CTE},
top_log AS (
    SELECT service_date, trip_id, max(log_id) AS log_id FROM planned_rows GROUP BY ALL
)
SELECT r.service_date, r.route_id, r.trip_id, CAST(sum(r.num_of_trips) AS BIGINT) AS departures
FROM planned_rows r JOIN top_log l USING (service_date, trip_id, log_id)
GROUP BY ALL
"""

FREQUENCY_CTE = f"""
{RUN_DAYS_CTE}, {SELECTED_CTE}, {ACTIVE_CTE}, {PLANNED_ROWS_CTE}, {UNION_CTE},
frequency AS (
    SELECT u.route_id, u.trip_id, coalesce(m.f, 0.0) AS num_of_trips
    FROM union_trips u
    LEFT JOIN (SELECT trip_id, avg(departures) AS f FROM planned GROUP BY trip_id) m USING (trip_id)
)"""

MEAN_PLANNED_FREQUENCY_SQL = f"""
WITH {FREQUENCY_CTE}
SELECT * FROM frequency
"""

OBSERVED_DEPARTURES_SQL = """
SELECT service_date, route_id, trip_id,
       count(DISTINCT (grafic, trip_num, arrival_time)) AS departures
FROM arrivals
WHERE stop_sequence = 1 AND arrival_time IS NOT NULL
  AND arrival_time >= service_date + INTERVAL 8 HOUR
  AND arrival_time < service_date + INTERVAL 9 HOUR
GROUP BY ALL
"""

MEAN_OBSERVED_FREQUENCY_SQL = f"""
SELECT route_id, trip_id, sum(departures) / 7.0 AS num_of_trips
FROM ({OBSERVED_DEPARTURES_SQL})
WHERE service_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
GROUP BY ALL
"""

FLEET_CTE = f"""
fleets AS (
    SELECT d.service_date, d.state_date, f.route_id,
           coalesce(f.lc, 0) AS n_lc, coalesce(f.mc, 0) AS n_mc, coalesce(f.hc, 0) AS n_hc,
           coalesce(f.ehc, 0) AS n_ehc, coalesce(f.single, 0) AS n_single,
           coalesce(f.double, 0) AS n_double
    FROM fleet f
    JOIN days d ON {_valid('f', 'd.state_date')}
    WHERE f.scenario_id = 1
      AND EXISTS (SELECT 1 FROM active a
                  WHERE a.service_date = d.service_date AND a.service_id = f.service_id)
),
fleet_cap AS (
    SELECT fl.service_date, sl.route_id, sl.trip_id, sl.transport_type,
           max((n_lc * coalesce(vc.lc, 0) + n_mc * coalesce(vc.mc, 0) + n_hc * coalesce(vc.hc, 0)
                + n_ehc * coalesce(vc.ehc, 0) + n_single * coalesce(vc.single, 0)
                + n_double * coalesce(vc.double, 0))
               / CAST(n_lc + n_mc + n_hc + n_ehc + n_single + n_double AS DOUBLE)) AS capacity
    FROM fleets fl
    JOIN selected sl ON sl.state_date = fl.state_date AND sl.route_id = fl.route_id
    LEFT JOIN vehicle_capacities vc
      ON vc.agency_id = sl.agency_id AND vc.transport_type = sl.transport_type
    WHERE n_lc + n_mc + n_hc + n_ehc + n_single + n_double > 0
    GROUP BY ALL
)"""

FLEET_CAPACITY_SQL = f"""
WITH {RUN_DAYS_CTE}, {SELECTED_CTE}, {ACTIVE_CTE}, {FLEET_CTE}
SELECT service_date, route_id, trip_id, transport_type, capacity FROM fleet_cap
"""

DEFAULTS_CTE = """
defaults AS (
    SELECT transport_type, max(v) AS default_capacity
    FROM (SELECT transport_type,
                 CASE WHEN transport_type IN ('М', 'ММ', 'МД', 'МЦ', 'Эл')
                      THEN CASE WHEN train > 0 THEN train END
                      ELSE greatest(CASE WHEN lc > 0 THEN lc END, CASE WHEN mc > 0 THEN mc END,
                                    CASE WHEN hc > 0 THEN hc END, CASE WHEN ehc > 0 THEN ehc END,
                                    CASE WHEN single > 0 THEN single END,
                                    CASE WHEN double > 0 THEN double END) END AS v
          FROM vehicle_capacities)
    WHERE v IS NOT NULL
    GROUP BY transport_type
)"""

DEFAULT_CAPACITIES_SQL = f"""
WITH {DEFAULTS_CTE}
SELECT * FROM defaults
"""

CAPACITY_CTE = f"""
{FREQUENCY_CTE}, {FLEET_CTE}, {DEFAULTS_CTE},
capacity AS (
    SELECT u.route_id, u.trip_id, u.transport_type,
           coalesce(CASE WHEN m.c <> 0 THEN m.c END, d.default_capacity, 0.0) AS capacity
    FROM union_trips u
    LEFT JOIN (SELECT trip_id, avg(capacity) AS c FROM fleet_cap GROUP BY trip_id) m USING (trip_id)
    LEFT JOIN defaults d ON d.transport_type = u.transport_type
)"""

TRIP_CAPACITY_SQL = f"""
WITH {CAPACITY_CTE}
SELECT * FROM capacity
"""

# The segment skeleton on the network date, under names that do not clash
# with the run-day relations.
SEGMENTS_CTE = f"""
net_days AS (SELECT DATE '2024-03-17' AS state_date),
net_latest AS (
    SELECT t.* FROM trips t
    WHERE t.scenario_id = 1 AND {_valid('t', "DATE '2024-03-17'")}
    QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY t.valid_from DESC) = 1
),
net_selected AS (
    SELECT * FROM net_latest
    WHERE transport_type IN ('А', 'Тб', 'Тм')
      AND (registry_type = 'муниципальный' OR (registry_type = 'межсубъектный' AND agency_id = 0))
),
net_stops AS (
    SELECT st.stop_id, coalesce(st.site_id, -st.stop_id) AS site_id
    FROM stops st
    WHERE st.scenario_id = 1 AND {_valid('st', "DATE '2024-03-17'")}
    QUALIFY row_number() OVER (PARTITION BY st.stop_id ORDER BY st.log_id DESC, st.valid_from DESC) = 1
),
net_rows AS (
    SELECT ts.* FROM trip_stops ts
    WHERE ts.scenario_id = 1 AND {_valid('ts', "DATE '2024-03-17'")}
    QUALIFY row_number() OVER (PARTITION BY ts.trip_id, ts.stop_sequence
                               ORDER BY ts.log_id DESC, ts.valid_from DESC) = 1
),
net_paths AS (
    SELECT sl.route_id, p.trip_id, p.stop_sequence, p.stop_id,
           coalesce(ns.site_id, -p.stop_id) AS site_id
    FROM net_rows p JOIN net_selected sl ON sl.trip_id = p.trip_id
    LEFT JOIN net_stops ns ON ns.stop_id = p.stop_id
),
segments AS (
    SELECT * FROM (
        SELECT route_id, trip_id, stop_sequence AS stop_sequence_on, site_id AS site_id_on,
               lead(stop_sequence) OVER w AS stop_sequence_off, lead(site_id) OVER w AS site_id_off
        FROM net_paths WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence))
    WHERE stop_sequence_off IS NOT NULL
)"""

ROUND2 = "round(CAST(round({x}, 8) AS DECIMAL(38, 8)), 2)::DOUBLE"

SEGMENT_CAPACITY_SQL = f"""
WITH {CAPACITY_CTE}, {SEGMENTS_CTE},
seg AS (
    SELECT s.route_id, s.trip_id, s.stop_sequence_on, s.site_id_on, s.site_id_off,
           coalesce(f.num_of_trips, 0.0) AS num_of_trips,
           {ROUND2.format(x='coalesce(c.capacity, 0.0) * coalesce(f.num_of_trips, 0.0)')}
               AS trip_capacity
    FROM segments s
    LEFT JOIN frequency f ON f.trip_id = s.trip_id
    LEFT JOIN capacity c ON c.trip_id = s.trip_id
)
SELECT *, sum(trip_capacity) OVER (PARTITION BY site_id_on, site_id_off) AS stage_capacity FROM seg
"""

WINDOW_ROWS = """
SELECT * FROM onoff
WHERE service_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-17'
  AND timestamp_on >= service_date + INTERVAL 8 HOUR
  AND timestamp_on < service_date + INTERVAL 9 HOUR
"""

UNSCHEDULED_DEMAND_TRIPS_SQL = f"""
WITH {FREQUENCY_CTE},
moves AS ({WINDOW_ROWS}),
idle AS (SELECT route_id, trip_id FROM frequency WHERE num_of_trips = 0)
SELECT route_id, trip_id FROM idle i
WHERE EXISTS (SELECT 1 FROM moves m WHERE m.trip_id_on = i.trip_id OR m.trip_id_off = i.trip_id)
   OR EXISTS (SELECT 1 FROM moves m WHERE m.trip_id_on IS NULL AND m.route_id = i.route_id)
"""

OD_SERVICE_WINDOW_SQL = """
SELECT * FROM onoff
WHERE service_date IN (DATE '2024-03-08', DATE '2024-03-09')
  AND timestamp_on >= service_date + INTERVAL 23 HOUR
  AND timestamp_on < service_date + INTERVAL 26 HOUR
"""

MOVE_COLUMNS = ("route_id, trip_id_on, stop_sequence_on, stop_id_on, trip_id_off, "
                "stop_sequence_off, stop_id_off")

OD_MATRIX_SUM_SQL = f"""
SELECT {MOVE_COLUMNS}, sum(coalesce(cnt, 0.0)) AS cnt
FROM ({WINDOW_ROWS}) GROUP BY ALL
"""

OD_MATRIX_MEAN_SQL = f"""
SELECT {MOVE_COLUMNS}, avg(day_cnt) AS cnt
FROM (SELECT {MOVE_COLUMNS}, service_date, sum(coalesce(cnt, 0.0)) AS day_cnt
      FROM ({WINDOW_ROWS}) GROUP BY ALL)
GROUP BY ALL
"""

OD_MATRIX_SITES_SQL = f"""
WITH {PATHS_CTE}, od AS ({OD_MATRIX_MEAN_SQL})
SELECT od.*, a.site_id AS site_id_on, b.site_id AS site_id_off
FROM od LEFT JOIN norm_stops a ON a.stop_id = od.stop_id_on
        LEFT JOIN norm_stops b ON b.stop_id = od.stop_id_off
"""

FORECAST_DATA_CTE = r"""
forecast_text AS (
    SELECT file_name, line_no, regexp_replace(line, '[ \t\r]+$', '') AS text FROM forecast_lines
),
forecast_parts AS (
    SELECT file_name, line_no,
           regexp_extract(text, '^(-?[0-9]+)(;(-?[0-9]+);|,(-?[0-9]+),|\t(-?[0-9]+)\t| (-?[0-9]+) )([0-9]+(\.[0-9]+)?)$',
                          ['son', 'sep', 'a', 'b', 'c', 'd', 'cnt']) AS m
    FROM forecast_text
),
forecast_data AS (
    SELECT file_name, line_no, CAST(m.son AS BIGINT) AS site_id_on,
           CAST(coalesce(nullif(m.a, ''), nullif(m.b, ''), nullif(m.c, ''), nullif(m.d, ''))
                AS BIGINT) AS site_id_off,
           CAST(m.cnt AS DOUBLE) AS cnt
    FROM forecast_parts WHERE m.son <> ''
),
forecast_moves AS (
    SELECT file_name, site_id_on, site_id_off, sum(cnt) AS cnt, count(*) AS lines
    FROM forecast_data GROUP BY ALL
)"""

PARSE_FORECAST_LINES_SQL = f"""
WITH {FORECAST_DATA_CTE}
SELECT * FROM forecast_data
"""

FORECAST_MATRIX_SQL = f"""
WITH {FORECAST_DATA_CTE}
SELECT * FROM forecast_moves
"""

CANDIDATES_CTE = f"""
candidates AS (
    SELECT m.file_name, m.site_id_on, m.site_id_off, m.cnt, a.route_id, a.trip_id,
           a.stop_sequence AS stop_sequence_on, b.stop_sequence AS stop_sequence_off
    FROM forecast_moves m
    JOIN paths a ON a.site_id = m.site_id_on
    JOIN paths b ON b.trip_id = a.trip_id AND b.site_id = m.site_id_off
                AND b.stop_sequence > a.stop_sequence
    QUALIFY row_number() OVER (PARTITION BY m.file_name, m.site_id_on, m.site_id_off, a.trip_id
                               ORDER BY b.stop_sequence - a.stop_sequence, a.stop_sequence) = 1
)"""

FORECAST_DIRECT_CANDIDATES_SQL = f"""
WITH {FORECAST_DATA_CTE}, {PATHS_CTE}, {CANDIDATES_CTE}
SELECT * FROM candidates
"""

# The frequency relations under the run-day names, next to the network-day paths.
_RUN_FREQUENCY_CTE = f"""
span AS ({SPAN}),
days AS (SELECT service_date, {STATE_OF.format(d='service_date')} AS state_date FROM span),
run_state_days AS (SELECT DISTINCT state_date FROM days),
run_latest AS (
    SELECT s.state_date, t.* FROM trips t JOIN run_state_days s ON {_valid('t', 's.state_date')}
    WHERE t.scenario_id = 1
    QUALIFY row_number() OVER (PARTITION BY s.state_date, t.trip_id ORDER BY t.valid_from DESC) = 1
),
run_selected AS (
    SELECT * FROM run_latest
    WHERE transport_type IN ('А', 'Тб', 'Тм')
      AND (registry_type = 'муниципальный' OR (registry_type = 'межсубъектный' AND agency_id = 0))
),
{ACTIVE_CTE.strip()},
run_rows AS (
    SELECT d.service_date, tt.trip_id, sl.route_id, tt.num_of_trips, tt.log_id
    FROM timetable tt
    JOIN days d ON {_valid('tt', 'd.state_date')}
    JOIN run_selected sl ON sl.state_date = d.state_date AND sl.trip_id = tt.trip_id
    JOIN active a ON a.service_date = d.service_date AND a.service_id = tt.service_id
    WHERE tt.scenario_id = 1 AND tt.num_of_trips > 0
      AND tt.time >= '08:00:00' AND tt.time < '09:00:00'
),
run_planned AS (
    SELECT service_date, trip_id, total AS departures
    FROM (SELECT service_date, trip_id, num_of_trips, log_id, sum(num_of_trips) AS total
          FROM run_rows GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY service_date, trip_id
                               ORDER BY num_of_trips DESC, log_id DESC) = 1
),
run_union AS (
    SELECT trip_id FROM run_selected GROUP BY trip_id
),
frequency AS (
    SELECT u.trip_id, coalesce(m.f, 0.0) AS num_of_trips
    FROM run_union u
    LEFT JOIN (SELECT trip_id, avg(departures) AS f FROM run_planned GROUP BY trip_id) m USING (trip_id)
)"""

ALLOCATION_CTE = f"""
{FORECAST_DATA_CTE}, {PATHS_CTE}, {CANDIDATES_CTE}, {_RUN_FREQUENCY_CTE},
weighted AS (
    SELECT c.*, coalesce(f.num_of_trips, 0.0) AS num_of_trips,
           sum(coalesce(f.num_of_trips, 0.0)) OVER (PARTITION BY c.file_name, c.site_id_on,
                                                                 c.site_id_off) AS total_f
    FROM candidates c LEFT JOIN frequency f ON f.trip_id = c.trip_id
)"""

FORECAST_PASS1_ALLOCATION_SQL = f"""
WITH {ALLOCATION_CTE}
SELECT file_name, site_id_on, site_id_off, cnt, route_id, trip_id, stop_sequence_on,
       stop_sequence_off, num_of_trips, cnt * num_of_trips / total_f AS corr_cnt
FROM weighted WHERE total_f > 0
"""

FORECAST_RESIDUAL_MOVES_SQL = f"""
WITH {ALLOCATION_CTE}
SELECT m.file_name, m.site_id_on, m.site_id_off, m.cnt,
       CASE WHEN NOT EXISTS (SELECT 1 FROM candidates c
                             WHERE c.file_name = m.file_name AND c.site_id_on = m.site_id_on
                               AND c.site_id_off = m.site_id_off)
            THEN 'no_direct_link' ELSE 'zero_frequency' END AS reason
FROM forecast_moves m
WHERE NOT EXISTS (SELECT 1 FROM weighted w
                  WHERE w.file_name = m.file_name AND w.site_id_on = m.site_id_on
                    AND w.site_id_off = m.site_id_off AND w.total_f > 0)
"""

DISTINCT_ONOFF = "(SELECT DISTINCT * FROM onoff)"

LATE_DELIVERY_REPORT_SQL = """
SELECT service_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(service_date + INTERVAL 2 DAY AS TIMESTAMP))
           AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM onoff GROUP BY service_date
"""

ROUTE_DAILY_RIDERSHIP_SQL = f"""
SELECT route_id, service_date, passengers, moves,
       CASE WHEN day_total <> 0 THEN passengers / day_total END AS share
FROM (SELECT route_id, service_date, sum(coalesce(cnt, 0.0)) AS passengers, count(*) AS moves,
             sum(sum(coalesce(cnt, 0.0))) OVER (PARTITION BY service_date) AS day_total
      FROM {DISTINCT_ONOFF} GROUP BY route_id, service_date)
"""

TOP_ROUTES_BY_PASSENGERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY passengers DESC, route_id) AS INTEGER) AS rank,
       route_id, passengers
FROM (SELECT route_id, sum(coalesce(cnt, 0.0)) AS passengers FROM {DISTINCT_ONOFF}
      GROUP BY route_id)
ORDER BY passengers DESC, route_id LIMIT 10
"""

STOP_BOARDINGS_BY_HOUR_SQL = f"""
SELECT service_date, stop_id_on, CAST(hour(timestamp_on) AS INTEGER) AS hour,
       sum(coalesce(cnt, 0.0)) AS boardings
FROM {DISTINCT_ONOFF} GROUP BY ALL
"""

HOURLY_BOARDINGS_STREAM_SQL = f"""
SELECT service_date, CAST(hour(timestamp_on) AS INTEGER) AS hour, route_id,
       sum(coalesce(cnt, 0.0)) AS passengers, count(*) AS moves
FROM {DISTINCT_ONOFF} GROUP BY ALL
"""

THROUGH_MOVE_SHARE_SQL = f"""
SELECT route_id, passengers, through_passengers,
       CASE WHEN passengers <> 0 THEN through_passengers / passengers END AS through_share
FROM (SELECT route_id, sum(coalesce(cnt, 0.0)) AS passengers,
             sum(CASE WHEN trip_id_on <> trip_id_off THEN coalesce(cnt, 0.0) ELSE 0.0 END)
                 AS through_passengers
      FROM {DISTINCT_ONOFF}
      WHERE trip_id_on IS NOT NULL AND trip_id_off IS NOT NULL GROUP BY route_id)
"""

WRONG_PLATFORM_BOARDINGS_SQL = f"""
WITH rows AS (
    SELECT *, {STATE_OF.format(d='service_date')} AS state_date FROM onoff
    WHERE trip_id_on IS NOT NULL AND stop_sequence_on IS NOT NULL
),
weeks AS (SELECT DISTINCT state_date FROM rows),
expected AS (
    SELECT w.state_date, ts.trip_id, ts.stop_sequence, ts.stop_id
    FROM trip_stops ts JOIN weeks w ON {_valid('ts', 'w.state_date')}
    WHERE ts.scenario_id = 1
    QUALIFY row_number() OVER (PARTITION BY w.state_date, ts.trip_id, ts.stop_sequence
                               ORDER BY ts.log_id DESC, ts.valid_from DESC) = 1
),
sites AS (
    SELECT w.state_date, st.stop_id, st.site_id
    FROM stops st JOIN weeks w ON {_valid('st', 'w.state_date')}
    WHERE st.scenario_id = 1
    QUALIFY row_number() OVER (PARTITION BY w.state_date, st.stop_id
                               ORDER BY st.log_id DESC, st.valid_from DESC) = 1
)
SELECT r.route_id, r.trip_id_on, r.stop_sequence_on, r.stop_id_on, e.stop_id AS expected_stop_id,
       count(*) AS rows, sum(coalesce(r.cnt, 0.0)) AS passengers
FROM rows r
JOIN expected e ON e.state_date = r.state_date AND e.trip_id = r.trip_id_on
               AND e.stop_sequence = r.stop_sequence_on
JOIN sites a ON a.state_date = r.state_date AND a.stop_id = r.stop_id_on
JOIN sites b ON b.state_date = r.state_date AND b.stop_id = e.stop_id
WHERE r.stop_id_on <> e.stop_id AND a.site_id = b.site_id
GROUP BY ALL
"""

DAILY_DATASET_COVERAGE_SQL = f"""
WITH span AS ({SPAN})
SELECT 'onoff' AS dataset, service_date FROM span
WHERE service_date NOT IN (SELECT service_date FROM onoff)
UNION ALL
SELECT 'arrivals' AS dataset, service_date FROM span
WHERE service_date NOT IN (SELECT service_date FROM arrivals)
"""

ONOFF_INGEST_SQL = "SELECT DISTINCT * FROM onoff"

ARRIVALS_INGEST_SQL = "SELECT DISTINCT * FROM arrivals WHERE arrival_time IS NOT NULL"

NETWORK_CHANGE_LOG_SQL = f"""
WITH span AS ({SPAN}),
trip_states AS (
    SELECT 'trip' AS entity, t.trip_id AS entity_id, CAST(NULL AS INTEGER) AS stop_sequence,
           d.service_date AS change_date,
           list_sort(list(DISTINCT to_json(struct_pack(route_id := t.route_id, mvn := t.mvn,
                variant_name := t.variant_name, transport_type := t.transport_type,
                registry_type := t.registry_type, agency_id := t.agency_id,
                agency_group := t.agency_group))::VARCHAR)) AS rows
    FROM trips t JOIN span d ON {_valid('t', 'd.service_date')}
    WHERE t.scenario_id = 1 GROUP BY ALL
),
stop_top AS (
    SELECT st.*, d.service_date FROM stops st JOIN span d ON {_valid('st', 'd.service_date')}
    WHERE st.scenario_id = 1
    QUALIFY st.log_id = max(st.log_id) OVER (PARTITION BY d.service_date, st.stop_id)
),
stop_states AS (
    SELECT 'stop', stop_id, CAST(NULL AS INTEGER), service_date,
           list_sort(list(DISTINCT to_json(struct_pack(site_id := site_id, stop_lat := stop_lat,
                stop_lon := stop_lon))::VARCHAR))
    FROM stop_top GROUP BY ALL
),
path_top AS (
    SELECT ts.*, d.service_date FROM trip_stops ts JOIN span d ON {_valid('ts', 'd.service_date')}
    WHERE ts.scenario_id = 1
    QUALIFY ts.log_id = max(ts.log_id) OVER (PARTITION BY d.service_date, ts.trip_id,
                                                         ts.stop_sequence)
),
path_states AS (
    SELECT 'path', trip_id, stop_sequence, service_date,
           list_sort(list(DISTINCT to_json(struct_pack(stop_id := stop_id,
                stop_length_graph := stop_length_graph))::VARCHAR))
    FROM path_top GROUP BY ALL
),
states AS (SELECT * FROM trip_states UNION ALL SELECT * FROM stop_states
           UNION ALL SELECT * FROM path_states),
pairs AS (
    SELECT coalesce(c.entity, p.entity) AS entity, coalesce(c.entity_id, p.entity_id) AS entity_id,
           coalesce(c.stop_sequence, p.stop_sequence) AS stop_sequence,
           coalesce(c.change_date, CAST(p.change_date + 1 AS DATE)) AS change_date,
           c.rows AS cur_rows, p.rows AS prev_rows
    FROM states c FULL OUTER JOIN states p
      ON c.entity = p.entity AND c.entity_id = p.entity_id
     AND c.stop_sequence IS NOT DISTINCT FROM p.stop_sequence
     AND c.change_date = CAST(p.change_date + 1 AS DATE)
)
SELECT entity, entity_id, stop_sequence, change_date,
       CASE WHEN prev_rows IS NULL THEN 'added' WHEN cur_rows IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM pairs
WHERE change_date > DATE '2024-03-04' AND change_date <= DATE '2024-03-17'
  AND (prev_rows IS NULL OR cur_rows IS NULL OR cur_rows <> prev_rows)
"""

NETWORK_PATHS_OVER_DATES_SQL = f"""
WITH {RUN_DAYS_CTE}, {SELECTED_CTE},
last AS (SELECT * FROM selected QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY state_date DESC) = 1),
sites AS (
    SELECT st.stop_id, coalesce(st.site_id, -st.stop_id) AS site_id
    FROM stops st JOIN state_days s ON {_valid('st', 's.state_date')} WHERE st.scenario_id = 1
    QUALIFY row_number() OVER (PARTITION BY st.stop_id
                               ORDER BY s.state_date DESC, st.log_id DESC, st.valid_from DESC) = 1
),
path AS (
    SELECT l.route_id, l.state_date, p.* FROM trip_stops p JOIN last l ON l.trip_id = p.trip_id AND {_valid('p', 'l.state_date')}
    WHERE p.scenario_id = 1
    QUALIFY row_number() OVER (PARTITION BY p.trip_id, p.stop_sequence ORDER BY p.log_id DESC, p.valid_from DESC) = 1
)
SELECT path.route_id, path.trip_id, stop_sequence, path.stop_id, coalesce(sites.site_id, -path.stop_id) AS site_id,
       stop_length_graph, state_date AS last_state_date
FROM path LEFT JOIN sites ON sites.stop_id = path.stop_id
"""

TIMETABLE_ADHERENCE_SQL = f"""
WITH state_days AS (SELECT DATE '2024-03-10' AS state_date), {SELECTED_CTE},
days AS (SELECT CAST(range AS DATE) AS service_date FROM range(DATE '2024-03-04', DATE '2024-03-11', INTERVAL 1 DAY)),
running AS (
    SELECT service_date, service_id FROM services s JOIN days d ON {_valid('s', 'd.service_date')}
     AND coalesce(service_date_start, d.service_date) <= d.service_date AND d.service_date <= coalesce(service_date_end, d.service_date)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
),
rows AS (
    SELECT service_date, trip_id, CAST(t.time[1:2] AS INTEGER) AS hour, log_id, num_of_trips
    FROM timetable t JOIN running USING (service_id)
    WHERE scenario_id = 1 AND {_valid('t', "DATE '2024-03-10'")}
    QUALIFY rank() OVER (PARTITION BY service_date, trip_id, hour ORDER BY log_id DESC) = 1
),
planned AS (SELECT service_date, trip_id, hour, sum(num_of_trips) AS n FROM rows GROUP BY ALL),
left_first_stop AS (
    SELECT DISTINCT service_date, trip_id, grafic, trip_num, arrival_time FROM arrivals
    WHERE stop_sequence = 1 AND service_date IN (SELECT service_date FROM days)
      AND arrival_time >= service_date + INTERVAL 4 HOUR AND arrival_time < service_date + INTERVAL 28 HOUR
),
observed AS (SELECT service_date, trip_id, hour(arrival_time) AS hour, count(*) AS n FROM left_first_stop GROUP BY ALL)
SELECT service_date, CAST(hour AS INTEGER) AS hour, route_id, trip_id, CAST(coalesce(p.n, 0) AS BIGINT) AS planned,
       coalesce(o.n, 0) AS observed, CAST(coalesce(o.n, 0) - coalesce(p.n, 0) AS BIGINT) AS difference
FROM planned p FULL JOIN observed o USING (service_date, hour, trip_id) JOIN selected USING (trip_id)
WHERE coalesce(p.n, 0) > 0 OR coalesce(o.n, 0) > 0
"""

SCENARIO_INVENTORY_SQL = f"""
WITH ids AS (
    SELECT scenario_id FROM scenarios UNION SELECT scenario_id FROM trips UNION SELECT scenario_id FROM stops
    UNION SELECT scenario_id FROM trip_stops UNION SELECT scenario_id FROM timetable UNION SELECT scenario_id FROM fleet
)
SELECT CAST(scenario_id AS BIGINT) AS scenario_id, s.description, s.scenario_id IS NOT NULL AS registered,
       {", ".join(f"(SELECT count(*) FROM {t} x WHERE x.scenario_id = ids.scenario_id AND {_valid('x', "DATE '2024-03-17'")}) AS {t}"
                  for t in ("trips", "stops", "trip_stops", "timetable", "fleet"))}
FROM ids LEFT JOIN scenarios s USING (scenario_id)
"""

BUNCHING_EXTRA_WAIT_SQL = """
WITH departures AS (
    SELECT DISTINCT service_date, route_id, trip_id, grafic, trip_num, arrival_time FROM arrivals
    WHERE stop_sequence = 1 AND arrival_time IS NOT NULL
),
gaps AS (
    SELECT *, date_diff('microsecond', lag(arrival_time) OVER (
        PARTITION BY service_date, route_id, trip_id ORDER BY arrival_time), arrival_time) / 6e7 AS gap
    FROM departures
)
SELECT route_id, trip_id, CAST(hour(arrival_time) AS INTEGER) AS hour, count(gap) AS gaps, avg(gap) / 2 AS even_wait,
       CASE WHEN sum(gap) > 0 THEN sum(gap * gap) / (2 * sum(gap)) ELSE 0 END AS mean_wait, mean_wait - even_wait AS extra_wait
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""


def all_sql() -> dict[str, str]:
    """Every reference query of this module, keyed by job name."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and isinstance(value, str)}
