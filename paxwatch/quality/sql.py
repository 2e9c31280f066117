"""DuckDB SQL implementations of the data quality checks on the input tables."""

from paxwatch.functions.sql import (
    PERIOD_START,
    RAW_CELLS,
    ROUTE,
    VALID_PERIOD,
    parse_number_sql,
    count_if_sql,
)
from paxwatch.operators.sql import (
    CALENDAR_MONITOR,
    DESTINATION_MONITOR,
    MONITOR_SERIES,
    ROUTE_SERIES,
    TRAFFIC_MASTER,
    alert_changes_sql,
    master_sql,
    route_series_sql,
)
from paxwatch.sources.sql import ACCEPTED_DELIVERIES, DELIVERED_RECORDS

_DISTINCT_MASTER = master_sql(f"(SELECT DISTINCT {RAW_CELLS} FROM traffic_raw)")

DROPPED_RECORDS = f"""
SELECT *, CASE WHEN NOT {VALID_PERIOD} THEN 'bad_period'
               WHEN lsn_seg IS NULL OR lsn_seg = 'NON_RENSEIGNE' THEN 'no_segment'
               WHEN starts_with(lsn_1, '_') THEN 'origin_total'
               WHEN starts_with(lsn_2, '_') THEN 'destination_total' END AS reason
FROM traffic_raw WHERE reason IS NOT NULL"""

MEASURE_QUALITY = f"""
SELECT source_file, measure, count(*) AS records, {count_if_sql("cell IS NULL")} AS missing,
       count(cell) - count(value) AS unreadable, {count_if_sql("value < 0")} AS negative,
       min(value) AS least_value, max(value) AS greatest_value, min(cell) FILTER (WHERE value IS NULL) AS example
FROM (SELECT *, {parse_number_sql("cell")} AS value
      FROM traffic_raw UNPIVOT INCLUDE NULLS (cell FOR measure IN (lsn_pax, lsn_peq, lsn_drt, lsn_frp)))
GROUP BY ALL"""

DUPLICATE_RECORDS = f"""
SELECT date, {ROUTE}, records, passengers, distinct_records, distinct_passengers
FROM ({ROUTE_SERIES})
JOIN (SELECT date, {ROUTE}, count(*) AS distinct_records, sum(passengers) AS distinct_passengers
      FROM ({_DISTINCT_MASTER}) GROUP BY ALL) USING (date, {ROUTE})
WHERE distinct_records < records"""

ROLLUP_RECONCILIATION = f"""
WITH totals AS (
    SELECT split_part(source_file, '/', 1) AS office, {PERIOD_START} AS date, sum({parse_number_sql("lsn_pax")}) AS published
    FROM traffic_raw
    WHERE {VALID_PERIOD} AND lsn_seg IS NULL AND starts_with(lsn_1, '_') AND starts_with(lsn_2, '_') GROUP BY ALL),
details AS (
    SELECT split_part(source_file, '/', 1) AS office, date, sum(passengers) AS detail
    FROM ({TRAFFIC_MASTER}) GROUP BY ALL)
SELECT office, date, published, detail, published - detail AS difference,
       CASE WHEN published IS NULL THEN 'no_total' WHEN detail IS NULL THEN 'no_detail'
            WHEN 20 * abs(published - detail) <= abs(published) THEN 'ok' ELSE 'mismatch' END AS status
FROM totals FULL JOIN details USING (office, date)"""

CONTINENT_CONFLICTS = f"""
SELECT *, row_number() OVER (PARTITION BY destination ORDER BY records DESC, destination_continent) = 1 AS is_main
FROM (SELECT destination, destination_continent, count(*) AS records, sum(passengers) AS passengers,
             min(date) AS first_date, max(date) AS last_date
      FROM ({TRAFFIC_MASTER}) WHERE 'Non_Renseigne' NOT IN (destination, destination_continent) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY destination) > 1"""

SPELLING_VARIANTS = rf"""
SELECT *, first_value(destination) OVER (PARTITION BY folded ORDER BY records DESC, destination) AS main_spelling
FROM (SELECT destination, lower(regexp_replace(strip_accents(destination), '[^\p{{L}}\p{{Nd}}]', '', 'g')) AS folded,
             count(*) AS records, sum(passengers) AS passengers
      FROM ({TRAFFIC_MASTER}) GROUP BY destination)
WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1"""

SERIES_GAPS = f"""
SELECT {ROUTE}, (date + INTERVAL 1 MONTH)::DATE AS gap_start, (next_date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', date, next_date) - 1)::INT AS missing_months,
       passengers AS passengers_before, passengers_after
FROM (SELECT *, lead(date) OVER route AS next_date, lead(passengers) OVER route AS passengers_after
      FROM ({ROUTE_SERIES}) WINDOW route AS (PARTITION BY {ROUTE} ORDER BY date))
WHERE missing_months > 0"""

LAG_ALIGNMENT_AUDIT = f"""
SELECT year, segment_label, count(*) AS monitor_rows, count(shifted) AS compared_rows,
       {count_if_sql("shifted")} AS shifted_rows, {count_if_sql("alert_level = 'watch'")} AS watch_rows,
       {count_if_sql("shifted AND alert_level = 'watch'")} AS shifted_watch_rows
FROM (SELECT *, lag(date, 12) OVER ({MONITOR_SERIES}) + INTERVAL 12 MONTH <> date AS shifted
      FROM ({DESTINATION_MONITOR}))
GROUP BY ALL"""

REDELIVERY_DIFF = f"""
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_path ORDER BY delivered_at, file_id) AS previous_file_id
    FROM ({ACCEPTED_DELIVERIES}) QUALIFY previous_file_id IS NOT NULL),
totals AS (
    SELECT file_id AS issue, date, {ROUTE}, sum(passengers) AS passengers, sum(direct_flights) AS flights
    FROM ({master_sql(f"({DELIVERED_RECORDS})")}) GROUP BY ALL)
SELECT file_id, previous_file_id, date, {ROUTE},
       CASE WHEN a.issue IS NULL THEN 'added' WHEN b.issue IS NULL THEN 'removed'
            WHEN abs(a.passengers - b.passengers) > 1e-6 OR abs(a.flights - b.flights) > 1e-6 THEN 'changed'
       END AS difference,
       a.passengers AS old_passengers, b.passengers AS new_passengers,
       a.flights AS old_direct_flights, b.flights AS new_direct_flights
FROM (SELECT * FROM pairs JOIN totals ON issue = previous_file_id) a
FULL JOIN (SELECT * FROM pairs JOIN totals ON issue = file_id) b USING (file_id, previous_file_id, date, {ROUTE})
WHERE difference IS NOT NULL"""

REPAIRED_ROUTE_SERIES = route_series_sql(
    f"""(
SELECT * REPLACE (coalesce(main_spelling, destination) AS destination)
FROM ({_DISTINCT_MASTER})
LEFT JOIN (SELECT destination, main_spelling FROM ({SPELLING_VARIANTS})) USING (destination))"""
)

_SPELLING_CORRECTED_MONITOR = f"""
SELECT date, {ROUTE}, sum(passengers) OVER (PARTITION BY date, {ROUTE}) AS passengers, alert_level, alert_reason
FROM (SELECT * REPLACE (coalesce(main_spelling, destination) AS destination), passengers AS own_passengers
      FROM ({CALENDAR_MONITOR})
      LEFT JOIN (SELECT destination, main_spelling FROM ({SPELLING_VARIANTS})) USING (destination))
QUALIFY row_number() OVER (
    PARTITION BY date, {ROUTE} ORDER BY alert_level DESC, own_passengers DESC, alert_reason DESC) = 1"""

REPAIR_ALERT_IMPACT = alert_changes_sql(
    _SPELLING_CORRECTED_MONITOR, f"({REPAIRED_ROUTE_SERIES})"
)
