"""DuckDB SQL that builds the monitoring tables and their intermediate steps from the input tables."""

from paxwatch.functions.sql import (
    PERIOD_START,
    ROUTE,
    VALID_PERIOD,
    pct_change_sql,
    growth_pct_sql,
    parse_number_sql,
    format_thousands_sql,
    title,
)

TIEBREAK_ORDER = "destination, segment_label, origin_zone, destination_continent"
SEVERITY_ORDER = (
    f"abs(coalesce(passengers_yoy_pct, 0)) DESC, passengers DESC, {TIEBREAK_ORDER}"
)
ALERT_TABLE_ORDER = (
    f"passengers DESC, passengers_yoy_pct DESC NULLS LAST, {TIEBREAK_ORDER}"
)
EXPORT_ORDER = "destination, date, segment_label, origin_zone, destination_continent"
MONITOR_SERIES = f"PARTITION BY {ROUTE} ORDER BY date, destination_continent"
MEASURE_SUMS = "sum(passengers) AS passengers, sum(commercial_units) AS commercial_units, sum(direct_flights) AS direct_flights"

_FILLED_DIMENSIONS = ", ".join(
    f"coalesce({name}, 'NON_RENSEIGNE') AS {name}"
    for name in ("lsn_seg", "lsn_1", "lsn_2", "lsn_2_cont")
)
_NUMBERS = ", ".join(
    f"{parse_number_sql(name)} AS {name}"
    for name in ("lsn_pax", "lsn_peq", "lsn_drt", "lsn_frp")
)
_IS_DETAIL = "lsn_seg <> 'NON_RENSEIGNE' AND NOT starts_with(lsn_1, '_') AND NOT starts_with(lsn_2, '_')"
_DATE_PARTS = "year(date)::INT AS year, month(date)::INT AS month"
_ROUTE_LABEL = "lsn_1 || ' -> ' || lsn_2 AS route_label"
_SEGMENT = "CASE lsn_seg WHEN 'INTL' THEN 'International' WHEN 'NAT' THEN 'National' ELSE lsn_seg END AS segment_label"
_ORIGIN = "CASE lsn_1 WHEN 'MÉTROPOLE' THEN 'Metropole' WHEN 'OUTRE-MER' THEN 'Outre-mer' ELSE lsn_1 END AS origin_zone"
_PLACES = (
    f"{title('lsn_2')} AS destination, {title('lsn_2_cont')} AS destination_continent"
)
_MEASURES = """coalesce(lsn_pax, 0) AS passengers, coalesce(lsn_peq, 0) AS commercial_units,
    coalesce(lsn_drt, 0) AS direct_flights"""

_SEGMENT_GROWTH = f"""{growth_pct_sql("passengers", "passengers_base")} AS passengers_yoy_pct,
    {growth_pct_sql("direct_flights", "flights_base")} AS direct_flights_yoy_pct"""
_LAST_YEAR = f"""lag(passengers, 12) OVER ({MONITOR_SERIES}) AS passengers_last_year,
    lag(direct_flights, 12) OVER ({MONITOR_SERIES}) AS direct_flights_last_year"""
_ROUTE_CHANGE = f"""{pct_change_sql("passengers", "passengers_last_year")} AS passengers_yoy_pct,
    {pct_change_sql("direct_flights", "direct_flights_last_year")} AS direct_flights_yoy_pct"""
_ROLLING_MEAN = f"""(lag(passengers, 2) OVER ({MONITOR_SERIES}) + lag(passengers) OVER ({MONITOR_SERIES})
    + passengers) / 3 AS rolling_3m_passengers"""
_ROLLING_GAP = (
    f"{pct_change_sql('passengers', 'rolling_3m_passengers')} AS rolling_gap_pct"
)
_LEVEL = """CASE WHEN passengers >= 20000 AND (abs(passengers_yoy_pct) >= 25 OR abs(rolling_gap_pct) >= 20)
    THEN 'watch' ELSE 'normal' END AS alert_level"""
_REASON = """CASE WHEN passengers_yoy_pct <= -25 THEN 'Baisse marquee vs N-1'
    WHEN passengers_yoy_pct >= 25 THEN 'Hausse marquee vs N-1'
    WHEN rolling_gap_pct <= -20 THEN 'Sous le rythme recent'
    WHEN rolling_gap_pct >= 20 THEN 'Au-dessus du rythme recent' ELSE 'RAS' END AS alert_reason"""

_PROVENANCE = """'Trafic mensuel par liaison' AS source_label, '2025-12-09' AS source_updated_at,
    'https://donnees.example/trafic.zip' AS source_url"""
_ANNOTATION = """CASE WHEN passengers_yoy_pct < 0 THEN 'down' ELSE 'up' END AS direction,
    coalesce(printf('%+.1f', passengers_yoy_pct), '+nan') || '% | ' || alert_reason AS label"""
_KPI_AGGREGATES = f"""strftime(max(date), '%Y-%m') AS latest_month,
    trunc(sum(passengers))::BIGINT AS passengers, trunc(sum(direct_flights))::BIGINT AS direct_flights,
    {format_thousands_sql("sum(passengers)")} AS passengers_text, {format_thousands_sql("sum(direct_flights)")} AS direct_flights_text"""


def master_sql(records: str) -> str:
    """Return SQL that builds the master table from a table or subquery of raw records."""
    return f"""
SELECT *, {_DATE_PARTS}, {_ROUTE_LABEL}, {_SEGMENT}, {_ORIGIN}, {_PLACES}, {_MEASURES}
FROM (SELECT * REPLACE ({_FILLED_DIMENSIONS}, {_NUMBERS}), {PERIOD_START} AS date FROM {records} WHERE {VALID_PERIOD})
WHERE {_IS_DETAIL}"""


def _segment_totals_sql(master: str) -> str:
    return f"""
SELECT date, year, month, segment_label, {MEASURE_SUMS}, count(DISTINCT destination) AS destinations
FROM {master} GROUP BY ALL"""


def monthly_indicators_sql(master: str) -> str:
    """Return SQL that builds the monthly indicators from a master table."""
    return f"""
SELECT * EXCLUDE (passengers_base, flights_base), {_SEGMENT_GROWTH}
FROM (SELECT *, lag(passengers, 12) OVER s AS passengers_base, lag(direct_flights, 12) OVER s AS flights_base
      FROM ({_segment_totals_sql(master)}) WINDOW s AS (PARTITION BY segment_label ORDER BY date))"""


def _route_totals_sql(master: str) -> str:
    return f"""
SELECT date, year, month, {ROUTE}, destination_continent,
       sum(passengers) AS passengers, sum(direct_flights) AS direct_flights
FROM {master} WHERE year >= 2019 GROUP BY ALL"""


def monitor_sql(master: str) -> str:
    """Return SQL that builds the route monitor from a master table."""
    return f"""
SELECT *, {_LEVEL}, {_REASON}
FROM (SELECT *, {_ROLLING_GAP}
      FROM (SELECT *, {_ROUTE_CHANGE}, {_ROLLING_MEAN}
            FROM (SELECT *, {_LAST_YEAR} FROM ({_route_totals_sql(master)}))))"""


def calendar_monitor_sql(routes: str) -> str:
    """Return SQL that builds the calendar monitor from a route series."""
    return f"""
WITH kept AS (SELECT date, {ROUTE}, passengers, direct_flights FROM {routes} WHERE date >= DATE '2019-01-01'),
compared AS (
    SELECT kept.*, y.passengers AS passengers_last_year, y.direct_flights AS direct_flights_last_year,
           (b.passengers + a.passengers + kept.passengers) / 3 AS rolling_3m_passengers
    FROM kept
    LEFT JOIN (SELECT * REPLACE ((date + INTERVAL 12 MONTH)::DATE AS date) FROM kept) y USING (date, {ROUTE})
    LEFT JOIN (SELECT * REPLACE ((date + INTERVAL 1 MONTH)::DATE AS date) FROM kept) a USING (date, {ROUTE})
    LEFT JOIN (SELECT * REPLACE ((date + INTERVAL 2 MONTH)::DATE AS date) FROM kept) b USING (date, {ROUTE}))
SELECT *, {_LEVEL}, {_REASON}
FROM (SELECT * EXCLUDE (rolling_3m_passengers), {_ROUTE_CHANGE}, rolling_3m_passengers, {_ROLLING_GAP}
      FROM compared)"""


def route_series_sql(master: str) -> str:
    """Return SQL that aggregates a master table by month and route."""
    return f"SELECT date, {ROUTE}, count(*) AS records, {MEASURE_SUMS} FROM {master} GROUP BY ALL"


def alert_changes_sql(previous_monitor: str, routes: str) -> str:
    """Return SQL that diffs a route series' calendar alerts against a previous monitor."""
    return f"""
SELECT date, {ROUTE},
       CASE WHEN b.alert_level = 'watch' AND a.alert_level IS DISTINCT FROM 'watch' THEN 'raised'
            WHEN a.alert_level = 'watch' AND b.alert_level IS DISTINCT FROM 'watch' THEN 'withdrawn'
            WHEN a.alert_level = 'watch' AND a.alert_reason <> b.alert_reason THEN 'reworded' END AS impact,
       a.passengers AS old_passengers, b.passengers AS new_passengers,
       a.alert_reason AS old_reason, b.alert_reason AS new_reason
FROM ({previous_monitor}) a FULL JOIN ({calendar_monitor_sql(routes)}) b USING (date, {ROUTE})
WHERE impact IS NOT NULL"""


def latest_period_sql(table: str) -> str:
    """Return SQL that filters a table to its latest date."""
    return f"SELECT * FROM {table} QUALIFY date = max(date) OVER ()"


TRAFFIC_MASTER = master_sql("traffic_raw")
MONTHLY_INDICATORS = monthly_indicators_sql(f"({TRAFFIC_MASTER})")
DESTINATION_MONITOR = monitor_sql(f"({TRAFFIC_MASTER})")
ROUTE_SERIES = route_series_sql(f"({TRAFFIC_MASTER})")
CALENDAR_MONITOR = calendar_monitor_sql(f"({ROUTE_SERIES})")
LATEST_WATCH_ROWS = f"SELECT * FROM ({latest_period_sql(f'({DESTINATION_MONITOR})')}) WHERE alert_level = 'watch'"
LATEST_ALERTS = f"SELECT *, row_number() OVER (ORDER BY {SEVERITY_ORDER}) AS severity_rank FROM ({LATEST_WATCH_ROWS})"
YEAR_COVERAGE = (
    f"SELECT min(year) AS first_year, max(year) AS last_year FROM ({TRAFFIC_MASTER})"
)

_COVERED_YEARS = (
    f"(SELECT first_year || '-' || last_year FROM ({YEAR_COVERAGE})) AS covered_years"
)

CALENDAR_INDICATORS = f"""
WITH totals AS ({_segment_totals_sql(f"({TRAFFIC_MASTER})")}),
bases AS (SELECT (date + INTERVAL 12 MONTH)::DATE AS date, segment_label, passengers AS passengers_base,
                 direct_flights AS flights_base FROM totals)
SELECT totals.*, {_SEGMENT_GROWTH} FROM totals LEFT JOIN bases USING (date, segment_label)"""

EXECUTIVE_SUMMARY = f"""
SELECT *, {_PROVENANCE}, strftime(date, '%Y-%m') AS latest_data_month, {_COVERED_YEARS}
FROM ({latest_period_sql(f"({MONTHLY_INDICATORS})")})"""

RUN_REPORT = f"""
SELECT count(*) AS master_records, min(year) AS first_year, max(year) AS last_year,
       (SELECT count(*) FROM ({LATEST_WATCH_ROWS})) AS latest_alerts
FROM ({TRAFFIC_MASTER})"""

TREND_SERIES = f"""
SELECT segment_label, date, passengers, (row_number() OVER (PARTITION BY segment_label ORDER BY date))::INT AS point_no
FROM ({MONTHLY_INDICATORS}) WHERE segment_label IN ('International', 'National')"""

TOP_ALERTS = f"""
SELECT (row_number() OVER (ORDER BY passengers, {TIEBREAK_ORDER}))::INT AS bar_no,
       origin_zone || ' -> ' || destination AS route, segment_label, destination_continent, passengers,
       passengers_yoy_pct, {_ANNOTATION}
FROM (SELECT * FROM ({LATEST_WATCH_ROWS}) ORDER BY {ALERT_TABLE_ORDER} LIMIT 10)"""

_SELECTION_CTES = f"""
WITH monthly AS ({MONTHLY_INDICATORS}), monitor AS ({DESTINATION_MONITOR}),
alerts AS (SELECT * FROM ({latest_period_sql("monitor")}) WHERE alert_level = 'watch'),
selections AS (
    SELECT 0 AS option_no, 'Tous' AS selection, max(date) AS latest FROM monthly
    UNION ALL
    SELECT (row_number() OVER (ORDER BY segment_label))::INT, segment_label, max(date)
    FROM monthly GROUP BY segment_label)"""
_SELECTION_FILTER = "(option_no = 0 OR segment_label = selection)"

SELECTION_KPIS = f"""{_SELECTION_CTES}
SELECT option_no, selection, {_KPI_AGGREGATES}, destination_count AS destinations, watched_routes
FROM (SELECT *, (SELECT count(DISTINCT destination) FROM monitor WHERE {_SELECTION_FILTER} AND date = latest)
                AS destination_count,
             (SELECT count(*) FROM alerts WHERE {_SELECTION_FILTER}) AS watched_routes
      FROM selections)
JOIN monthly ON {_SELECTION_FILTER} AND date = latest
GROUP BY option_no, selection, destination_count, watched_routes"""

TOP_DESTINATIONS = f"""{_SELECTION_CTES}
SELECT option_no, selection,
       (row_number() OVER (PARTITION BY option_no ORDER BY passengers DESC, {TIEBREAK_ORDER}))::INT AS place,
       date, {ROUTE}, destination_continent, passengers, passengers_yoy_pct
FROM selections JOIN monitor ON {_SELECTION_FILTER} AND date = latest QUALIFY place <= 15"""

ALERT_TABLE = f"""{_SELECTION_CTES}
SELECT option_no, selection, row_number() OVER (PARTITION BY option_no ORDER BY {ALERT_TABLE_ORDER}) AS place,
       date, origin_zone, destination, destination_continent, segment_label, passengers, direct_flights,
       passengers_yoy_pct, rolling_gap_pct, alert_reason
FROM selections JOIN alerts ON {_SELECTION_FILTER}"""

DASHBOARD_KPIS = f"SELECT * EXCLUDE (option_no, selection) FROM ({SELECTION_KPIS}) WHERE option_no = 0"

OVERVIEW_KPIS = f"""
SELECT {_KPI_AGGREGATES}, sum(destinations)::BIGINT AS destinations, (SELECT count(*) FROM ({LATEST_WATCH_ROWS})) AS watched_routes
FROM ({latest_period_sql(f"({MONTHLY_INDICATORS})")}) HAVING count(*) > 0"""

FILLED_RECORDS = f"SELECT * REPLACE ({_FILLED_DIMENSIONS}) FROM traffic_raw"
DETAIL_RECORDS = f"SELECT * FROM ({FILLED_RECORDS}) WHERE {_IS_DETAIL}"
NUMERIC_RECORDS = f"SELECT * REPLACE ({_NUMBERS}) FROM traffic_raw"
RECORD_MEASURES = f"SELECT *, {_MEASURES} FROM ({NUMERIC_RECORDS})"
RECORD_DATES = f"SELECT *, {PERIOD_START} AS date FROM traffic_raw"
RECORD_DATE_PARTS = f"SELECT *, {_DATE_PARTS} FROM ({RECORD_DATES})"
RECORD_ROUTE_LABELS = f"SELECT *, {_ROUTE_LABEL} FROM ({FILLED_RECORDS})"
RECORD_SEGMENTS = f"SELECT *, {_SEGMENT} FROM ({FILLED_RECORDS})"
RECORD_ORIGINS = f"SELECT *, {_ORIGIN} FROM ({FILLED_RECORDS})"
RECORD_PLACES = f"SELECT *, {_PLACES} FROM ({FILLED_RECORDS})"
RECENT_MASTER = f"SELECT * FROM ({TRAFFIC_MASTER}) WHERE year >= 2019"

SEGMENT_MONTH_TOTALS = f"SELECT date, year, month, segment_label, {MEASURE_SUMS} FROM ({TRAFFIC_MASTER}) GROUP BY ALL"
DISTINCT_DESTINATIONS = (
    f"SELECT date, year, month, segment_label, destinations FROM ({MONTHLY_INDICATORS})"
)
SEGMENT_GROWTH = f"SELECT * EXCLUDE (destinations) FROM ({MONTHLY_INDICATORS})"
SEGMENT_OPTIONS = (
    f"SELECT DISTINCT segment_label FROM ({TRAFFIC_MASTER}) ORDER BY segment_label"
)
LATEST_TOTALS = latest_period_sql(f"({SEGMENT_MONTH_TOTALS})")
LATEST_TOTALS_WITH_MONTH = (
    f"SELECT *, strftime(date, '%Y-%m') AS latest_data_month FROM ({LATEST_TOTALS})"
)
TOTALS_WITH_PROVENANCE = f"SELECT *, {_PROVENANCE} FROM ({SEGMENT_MONTH_TOTALS})"
TOTALS_WITH_COVERAGE = f"SELECT *, {_COVERED_YEARS} FROM ({SEGMENT_MONTH_TOTALS})"
TOTALS_WITH_TEXT = f"""
SELECT *, {format_thousands_sql("passengers")} AS passengers_text, {format_thousands_sql("direct_flights")} AS direct_flights_text
FROM ({SEGMENT_MONTH_TOTALS})"""

ROUTE_MONTH_TOTALS = _route_totals_sql(f"({TRAFFIC_MASTER})")
ROUTE_LAST_YEAR = f"SELECT *, {_LAST_YEAR} FROM ({ROUTE_MONTH_TOTALS})"
ROUTE_CHANGES = f"SELECT *, {_ROUTE_CHANGE} FROM ({ROUTE_LAST_YEAR})"
ROLLING_MEANS = f"SELECT *, {_ROLLING_MEAN} FROM ({ROUTE_MONTH_TOTALS})"
ROLLING_GAPS = f"SELECT *, {_ROLLING_GAP} FROM ({ROLLING_MEANS})"
ALERT_LEVELS = f"SELECT * EXCLUDE (alert_reason) FROM ({DESTINATION_MONITOR})"
ALERT_REASONS = f"SELECT * EXCLUDE (alert_level) FROM ({DESTINATION_MONITOR})"
ALERTS_BY_SEVERITY = f"SELECT * FROM ({DESTINATION_MONITOR}) WHERE alert_level = 'watch' ORDER BY {SEVERITY_ORDER}"
ANNOTATED_MONITOR = f"SELECT *, {_ANNOTATION} FROM ({DESTINATION_MONITOR})"
ORDERED_MONITOR = f"SELECT * FROM ({DESTINATION_MONITOR}) ORDER BY {EXPORT_ORDER}"
INTERNATIONAL_MONITOR = (
    f"SELECT * FROM ({DESTINATION_MONITOR}) WHERE segment_label = 'International'"
)
LATEST_MONITOR = f"SELECT * FROM ({DESTINATION_MONITOR}) WHERE date = (SELECT max(date) FROM ({TRAFFIC_MASTER}))"
