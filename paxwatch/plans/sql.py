"""DuckDB reference queries that compute the expected output of the batch jobs from the input tables."""

from paxwatch.functions.sql import ROUTE, count_if_sql
from paxwatch.operators.sql import (
    CALENDAR_MONITOR,
    DESTINATION_MONITOR,
    EXPORT_ORDER,
    MONTHLY_INDICATORS,
    ROUTE_SERIES,
    TRAFFIC_MASTER,
    LATEST_WATCH_ROWS,
    alert_changes_sql,
    latest_period_sql,
    master_sql,
)
from paxwatch.sources.sql import ACCEPTED_DELIVERIES, DELIVERED_RECORDS

_WATCH_ROW_COUNT = count_if_sql("alert_level = 'watch'")

EXPORT_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
        sum(passengers) AS passengers, sum(direct_flights) AS direct_flights, {watch_rows} AS watch_rows
        FROM ({table})"""
    for name, table, watch_rows in [
        ("traffic_master", TRAFFIC_MASTER, "NULL::BIGINT"),
        ("monthly_indicators", MONTHLY_INDICATORS, "NULL"),
        ("destination_monitor", DESTINATION_MONITOR, _WATCH_ROW_COUNT),
        ("latest_alerts", LATEST_WATCH_ROWS, _WATCH_ROW_COUNT),
        ("executive_summary", latest_period_sql(f"({MONTHLY_INDICATORS})"), "NULL"),
    ]
)

NUMBERED_MONITOR_EXPORT = f"""
SELECT *, row_number() OVER (ORDER BY {EXPORT_ORDER}) AS line_no FROM ({DESTINATION_MONITOR})"""

APPENDED_MONITOR = f"""
WITH monitor AS ({DESTINATION_MONITOR}), new_months AS (SELECT DISTINCT date FROM monitor ORDER BY date DESC LIMIT 3)
SELECT *, (SELECT count(*) FROM new_months WHERE new_months.date <= monitor.date)::INT AS load_no FROM monitor"""

CURRENT_DELIVERY_TOTALS = f"""
WITH newest AS (
    SELECT file_id FROM ({ACCEPTED_DELIVERIES})
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1)
SELECT source_file AS file_path, date, file_id, count(*) AS records,
       sum(passengers) AS passengers, sum(direct_flights) AS direct_flights
FROM ({master_sql(f"({DELIVERED_RECORDS})")}) JOIN newest USING (file_id) GROUP BY ALL"""

VALID_CORRECTIONS = master_sql(
    "(SELECT DISTINCT * FROM traffic_corrections WHERE change_kind IN ('SET', 'DELETE'))"
)

LATEST_CORRECTIONS = f"""
SELECT date, {ROUTE}, correction_id, issued_at, change_kind = 'DELETE' AS is_deleted,
       CASE WHEN change_kind = 'SET' THEN passengers END AS passengers,
       CASE WHEN change_kind = 'SET' THEN commercial_units END AS commercial_units,
       CASE WHEN change_kind = 'SET' THEN direct_flights END AS direct_flights,
       count(*) OVER (PARTITION BY date, {ROUTE}) AS corrections
FROM ({VALID_CORRECTIONS})
QUALIFY row_number() OVER (PARTITION BY date, {ROUTE} ORDER BY issued_at DESC, correction_id DESC) = 1"""

CORRECTED_ROUTES = f"""
SELECT date, {ROUTE}, coalesce(stated.passengers, routes.passengers) AS passengers,
       coalesce(stated.commercial_units, routes.commercial_units) AS commercial_units,
       coalesce(stated.direct_flights, routes.direct_flights) AS direct_flights, correction_id
FROM ({ROUTE_SERIES}) routes FULL JOIN ({LATEST_CORRECTIONS}) stated USING (date, {ROUTE})
WHERE is_deleted IS NOT TRUE"""

CORRECTION_HISTORY = f"""
SELECT correction_id, date, {ROUTE}, change_kind, row_number() OVER versions AS version, issued_at AS valid_from,
       lead(issued_at) OVER versions AS valid_to, lead(correction_id) OVER versions IS NULL AS is_current,
       CASE WHEN change_kind = 'SET' THEN passengers END AS passengers,
       CASE WHEN change_kind = 'SET' THEN direct_flights END AS direct_flights
FROM ({VALID_CORRECTIONS}) WINDOW versions AS (PARTITION BY date, {ROUTE} ORDER BY issued_at, correction_id)"""

CORRECTION_ALERT_IMPACT = alert_changes_sql(CALENDAR_MONITOR, f"({CORRECTED_ROUTES})")

PUBLISHED_ROUTES = f"""
SELECT {ROUTE}, row_number() OVER (ORDER BY first_load, {ROUTE}) AS route_id, * EXCLUDE ({ROUTE})
FROM (SELECT {ROUTE}, CASE WHEN min(date) < DATE '2024-01-01' THEN 1 ELSE 2 END AS first_load, count(*) AS months,
             min(date) AS first_date, max(date) AS last_date, sum(passengers) AS passengers
      FROM ({ROUTE_SERIES}) GROUP BY {ROUTE})"""
