"""DuckDB SQL equivalents of the exact analytics queries, run against the input tables."""

from paxwatch.functions.sql import ROUTE, count_if_sql
from paxwatch.operators.sql import (
    CALENDAR_MONITOR,
    DESTINATION_MONITOR,
    MEASURE_SUMS,
    ROUTE_SERIES,
    TRAFFIC_MASTER,
    latest_period_sql,
    master_sql,
)
from paxwatch.plans.sql import VALID_CORRECTIONS

_IS_WATCH_ALERT = "alert_level = 'watch'"
_FLAGGED = """((min_volume IS NULL OR isnan(min_volume) OR passengers >= min_volume)
    AND (abs(coalesce(passengers_yoy_pct, 0)) >= yoy_limit OR abs(coalesce(rolling_gap_pct, 0)) >= gap_limit))"""
_REVIEWS_AS_RECORDS = """(
    SELECT *, '' AS lsn_2_cont, '' AS lsn_pax, '' AS lsn_peq, '' AS lsn_drt, '' AS lsn_frp
    FROM alert_reviews WHERE incident IS NOT NULL)"""

VERDICTS = f"""
SELECT date, {ROUTE}, incident AS verdict FROM ({master_sql(_REVIEWS_AS_RECORDS)})
QUALIFY row_number() OVER (PARTITION BY date, {ROUTE} ORDER BY reviewed_at DESC, review_id DESC) = 1"""

ALERT_RULE_BACKTEST = f"""
WITH monitor AS (SELECT *, date = max(date) OVER () AS is_latest FROM ({DESTINATION_MONITOR}))
SELECT rule_id, count(date) AS watch_rows, count(DISTINCT ({ROUTE})) FILTER (WHERE date IS NOT NULL) AS watched_routes,
       {count_if_sql("is_latest")} AS latest_watch_rows, {count_if_sql("alert_level = 'normal'")} AS added_rows,
       (SELECT count(*) FROM monitor WHERE {_IS_WATCH_ALERT}) - {count_if_sql(_IS_WATCH_ALERT)} AS dropped_rows
FROM alert_rules LEFT JOIN monitor ON {_FLAGGED} GROUP BY rule_id"""

ALERT_RULE_ACCURACY = f"""
WITH judged AS (SELECT * FROM ({CALENDAR_MONITOR}) JOIN ({VERDICTS}) USING (date, {ROUTE}))
SELECT *, true_alerts / nullif(true_alerts + false_alerts, 0) AS precision_rate,
       true_alerts / nullif(true_alerts + missed, 0) AS recall_rate
FROM (SELECT rule_id, {count_if_sql("verdict")} AS true_alerts, {count_if_sql("NOT verdict")} AS false_alerts,
             (SELECT count(*) FROM judged WHERE verdict) - {count_if_sql("verdict")} AS missed,
             (SELECT count(*) FROM judged WHERE NOT verdict) - {count_if_sql("NOT verdict")} AS true_quiet
      FROM alert_rules LEFT JOIN judged ON {_FLAGGED} GROUP BY rule_id)"""

ALERT_BUDGET_THRESHOLDS = f"""
WITH busy AS (SELECT * FROM ({DESTINATION_MONITOR}) WHERE passengers >= 20000),
sizes AS (SELECT segment_label, 'yoy' AS metric, 25 AS limit_now, abs(passengers_yoy_pct) AS size FROM busy
          UNION ALL SELECT segment_label, 'gap', 20, abs(rolling_gap_pct) FROM busy),
limits AS (SELECT segment_label, metric, list(size ORDER BY size)[(19 * count(*) + 19) // 20] AS proposed_limit
           FROM sizes WHERE isfinite(size) GROUP BY ALL)
SELECT segment_label, metric, count(*) AS value_count, proposed_limit,
       {count_if_sql("size >= limit_now")} AS hits_now, {count_if_sql("size >= proposed_limit")} AS hits_proposed
FROM sizes JOIN limits USING (segment_label, metric) WHERE isfinite(size) GROUP BY ALL"""

ALERT_HISTORY = f"""
SELECT date, segment_label, count(*) AS monitor_rows, {count_if_sql(_IS_WATCH_ALERT)} AS watch_rows,
       {count_if_sql(f"{_IS_WATCH_ALERT} AND alert_reason = 'Baisse marquee vs N-1'")} AS yoy_falls,
       {count_if_sql(f"{_IS_WATCH_ALERT} AND alert_reason = 'Hausse marquee vs N-1'")} AS yoy_rises,
       {count_if_sql(f"{_IS_WATCH_ALERT} AND alert_reason = 'Sous le rythme recent'")} AS below_pace,
       {count_if_sql(f"{_IS_WATCH_ALERT} AND alert_reason = 'Au-dessus du rythme recent'")} AS above_pace,
       sum(CASE WHEN {_IS_WATCH_ALERT} THEN passengers ELSE 0 END) / nullif(sum(passengers), 0) AS watched_share
FROM ({DESTINATION_MONITOR}) GROUP BY ALL"""

ALERT_EPISODES = f"""
WITH monitor AS ({CALENDAR_MONITOR}),
starts AS (SELECT *, lag(date) OVER (PARTITION BY {ROUTE} ORDER BY date) + INTERVAL 1 MONTH IS DISTINCT FROM date
                     AS is_start FROM monitor WHERE {_IS_WATCH_ALERT}),
runs AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY {ROUTE} ORDER BY date) AS run FROM starts)
SELECT {ROUTE}, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS months, sum(passengers) AS passengers,
       first(alert_reason ORDER BY date) AS first_reason,
       first(date ORDER BY abs(coalesce(passengers_yoy_pct, 0)) DESC, date) AS peak_date,
       max(date) = (SELECT max(date) FROM monitor) AS is_open
FROM runs GROUP BY {ROUTE}, run"""

ALERT_TRANSITIONS = f"""
WITH monitor AS ({CALENDAR_MONITOR})
SELECT date, {ROUTE},
       CASE WHEN b.alert_level = 'watch' AND a.alert_level = 'watch' THEN 'continuing'
            WHEN b.alert_level = 'watch' THEN 'new' WHEN b.alert_level = 'normal' THEN 'cleared'
            ELSE 'unreported' END AS transition,
       b.passengers, b.alert_reason, a.passengers AS previous_passengers, a.alert_reason AS previous_reason
FROM monitor b FULL JOIN (SELECT * REPLACE ((date + INTERVAL 1 MONTH)::DATE AS date) FROM monitor) a
     USING (date, {ROUTE})
WHERE 'watch' IN (a.alert_level, b.alert_level) AND date <= (SELECT max(date) FROM monitor)"""

SILENT_ROUTES = f"""
SELECT {ROUTE}, max(passengers) FILTER (WHERE date + INTERVAL 12 MONTH = latest) AS passengers_last_year,
       max(date) AS last_date, last(passengers ORDER BY date) AS last_passengers,
       date_diff('month', max(date), latest)::INT AS silent_months
FROM (SELECT *, max(date) OVER () AS latest FROM ({ROUTE_SERIES}))
GROUP BY {ROUTE}, latest HAVING last_date < latest AND passengers_last_year >= 20000"""

RECURRING_SEASONAL_ALERTS = f"""
WITH monitor AS (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM ({CALENDAR_MONITOR}))
SELECT *
FROM (SELECT {ROUTE}, month, alert_reason, count(DISTINCT year)::INT AS alert_years,
             min(year) AS first_year, max(year) AS last_year
      FROM monitor WHERE {_IS_WATCH_ALERT} AND alert_reason IN ('Sous le rythme recent', 'Au-dessus du rythme recent')
      GROUP BY ALL HAVING alert_years >= 3)
JOIN (SELECT {ROUTE}, month, count(DISTINCT year)::INT AS reported_years FROM monitor GROUP BY ALL)
     USING ({ROUTE}, month)"""

MARKET_ADJUSTED_ALERTS = f"""
SELECT date, {ROUTE}, passengers, passengers_yoy_pct, market_yoy_pct,
       passengers_yoy_pct - market_yoy_pct AS excess_points, alert_level
FROM (SELECT *, (sum(passengers) OVER market - sum(passengers_last_year) OVER market)
                / sum(passengers_last_year) OVER market * 100 AS market_yoy_pct
      FROM ({CALENDAR_MONITOR}) WHERE passengers_last_year > 0 WINDOW market AS (PARTITION BY date, segment_label))
WHERE passengers >= 20000 AND abs(excess_points) >= 25"""

ALERT_CARRIER_BREAKDOWN = f"""
WITH records AS (
    SELECT alerts.date, {ROUTE}, alert_reason, lsn_cie, master.passengers,
           date_diff('month', master.date, alerts.date) AS age,
           CASE WHEN alert_reason LIKE '%rythme%' THEN 'rolling_mean' ELSE 'last_year' END AS base,
           alerts.passengers - if(base = 'last_year', passengers_last_year, rolling_3m_passengers) AS route_change
    FROM ({latest_period_sql(f"({CALENDAR_MONITOR})")}) alerts JOIN ({TRAFFIC_MASTER}) master USING ({ROUTE})
    WHERE {_IS_WATCH_ALERT}),
carriers AS (
    SELECT date, {ROUTE}, alert_reason, base, route_change, lsn_cie, max(age) AS oldest,
           sum(passengers) FILTER (WHERE age = 0) AS total,
           sum(passengers) FILTER (WHERE age = 12) AS last_year, sum(passengers) / 3 AS mean
    FROM records WHERE if(base = 'last_year', age IN (0, 12), age IN (0, 1, 2)) GROUP BY ALL)
SELECT date, {ROUTE}, alert_reason, base, lsn_cie,
       CASE WHEN oldest = 0 THEN 'entered' WHEN total IS NULL THEN 'left' ELSE 'stayed' END AS presence,
       total AS passengers, if(base = 'last_year', last_year, mean) AS base_passengers,
       coalesce(total, 0) - coalesce(base_passengers, 0) AS passenger_change,
       passenger_change / route_change AS share_of_change
FROM carriers"""

REVISION_VINTAGES = f"""
WITH messages AS (SELECT *, date_trunc('month', received_at)::DATE AS received FROM ({VALID_CORRECTIONS})),
vintages AS (SELECT date, segment_label, received AS vintage, count(*) AS corrections FROM messages GROUP BY ALL),
standing AS (
    SELECT * FROM vintages JOIN (SELECT * FROM messages UNION ALL BY NAME {ROUTE_SERIES}) USING (date, segment_label)
    WHERE received IS NULL OR received <= vintage
    QUALIFY row_number() OVER (
        PARTITION BY vintage, date, {ROUTE} ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1),
totals AS (
    SELECT date, segment_label, vintage, count(*) AS n, sum(passengers) AS total, sum(direct_flights) AS flights
    FROM standing WHERE change_kind IS DISTINCT FROM 'DELETE' GROUP BY ALL),
originals AS (SELECT date, segment_label, sum(passengers) AS original FROM ({ROUTE_SERIES}) GROUP BY ALL)
SELECT date, segment_label, vintage, corrections, coalesce(n, 0) AS routes, coalesce(total, 0) AS passengers,
       coalesce(flights, 0) AS direct_flights, coalesce(original, 0) AS original_passengers,
       coalesce(lag(coalesce(total, 0)) OVER (PARTITION BY date, segment_label ORDER BY vintage), original, 0)
       AS previous_passengers
FROM vintages LEFT JOIN totals USING (date, segment_label, vintage) LEFT JOIN originals USING (date, segment_label)"""

TOP_MOVERS = f"""
WITH totals AS (SELECT date, destination, sum(passengers) AS total FROM ({TRAFFIC_MASTER}) GROUP BY ALL),
bases AS (SELECT (date + INTERVAL 12 MONTH)::DATE AS date, destination, total AS base FROM totals),
moves AS (SELECT date, destination, coalesce(total, 0) AS passengers, coalesce(base, 0) AS passengers_last_year,
                 passengers - passengers_last_year AS passenger_change,
                 CASE WHEN passenger_change > 0 THEN 'up' ELSE 'down' END AS direction
          FROM totals FULL JOIN bases USING (date, destination))
SELECT date, direction,
       (row_number() OVER (PARTITION BY date, direction ORDER BY abs(passenger_change) DESC, destination))::INT
       AS place, destination, passengers, passengers_last_year, passenger_change
FROM moves WHERE passenger_change <> 0 AND date IN (SELECT date FROM totals INTERSECT SELECT date FROM bases)
QUALIFY place <= 10"""

GROWTH_BRIDGE = f"""
WITH routes AS (SELECT date, {ROUTE}, passengers AS total FROM ({ROUTE_SERIES})),
bases AS (SELECT (date + INTERVAL 12 MONTH)::DATE AS date, {ROUTE}, total AS base FROM routes)
SELECT date, segment_label, sum(total) AS passengers, sum(base) AS passengers_last_year,
       sum(CASE WHEN base IS NULL THEN total ELSE 0 END) AS opened,
       sum(CASE WHEN total IS NULL THEN -base ELSE 0 END) AS closed,
       sum(greatest(total - base, 0)) AS grown, sum(least(total - base, 0)) AS shrunk
FROM routes FULL JOIN bases USING (date, {ROUTE})
GROUP BY date, segment_label HAVING count(total) > 0 AND count(base) > 0"""

TRAFFIC_SUBTOTALS = f"""
SELECT year, segment_label, destination_continent, count(*) AS records, {MEASURE_SUMS},
       sum(coalesce(lsn_frp, 0)) AS freight, count(DISTINCT destination) AS destinations
FROM ({TRAFFIC_MASTER}) GROUP BY CUBE (year, segment_label, destination_continent) HAVING count(*) > 0"""

ANNUAL_DESTINATION_RANKING = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY passengers DESC) AS traffic_rank,
           passengers / nullif(sum(passengers) OVER (PARTITION BY year), 0) AS share
    FROM (SELECT year, destination, sum(passengers) AS passengers FROM ({TRAFFIC_MASTER}) GROUP BY ALL))
SELECT * FROM ranked
LEFT JOIN (SELECT year + 1 AS year, destination, traffic_rank AS previous_rank FROM ranked) USING (year, destination)"""

ACTIVE_DESTINATIONS = f"""
WITH master AS ({TRAFFIC_MASTER}),
active AS (SELECT segment_label, destination, date AS seen,
                  min(date) OVER (PARTITION BY segment_label, destination) AS first_seen
           FROM master GROUP BY segment_label, destination, date HAVING sum(passengers) > 0)
SELECT date, months.segment_label, {count_if_sql("seen = date")} AS active_now, count(DISTINCT destination) AS active_12m,
       {count_if_sql("first_seen = date")} AS first_time
FROM (SELECT DISTINCT date, segment_label FROM master) months
LEFT JOIN active ON active.segment_label = months.segment_label AND seen BETWEEN date - INTERVAL 11 MONTH AND date
GROUP BY ALL"""

DESTINATION_CONCENTRATION = f"""
SELECT year, origin_zone, count(*) AS destinations, whole AS passengers, max(total / whole) AS top_share,
       sum(pow(total / whole, 2)) AS concentration,
       min(place) FILTER (WHERE 5 * so_far >= 4 * whole) AS destinations_for_80pct
FROM (SELECT *, sum(total) OVER (PARTITION BY year, origin_zone) AS whole,
             sum(total) OVER largest AS so_far, row_number() OVER largest AS place
      FROM (SELECT year, origin_zone, destination, sum(passengers) AS total FROM ({TRAFFIC_MASTER})
            GROUP BY ALL HAVING total > 0)
      WINDOW largest AS (PARTITION BY year, origin_zone ORDER BY total DESC, destination))
GROUP BY year, origin_zone, whole"""

ROUTE_TROUGH_RECOVERY = f"""
WITH routes AS (SELECT *, month(date) AS month FROM ({ROUTE_SERIES})),
ratios AS (SELECT {ROUTE}, later.date, later.passengers / base.passengers AS ratio
           FROM routes later JOIN routes base USING ({ROUTE}, month)
           WHERE year(later.date) >= 2020 AND year(base.date) = 2019 AND base.passengers > 0),
troughs AS (SELECT {ROUTE}, first(date ORDER BY ratio, date) AS trough_date, min(ratio) AS trough_ratio
            FROM ratios GROUP BY ALL)
SELECT {ROUTE}, trough_date, trough_ratio,
       min(date) FILTER (WHERE date > trough_date AND ratio >= 1 AND trough_ratio < 1) AS recovery_date,
       date_diff('month', trough_date, recovery_date)::INT AS months_to_recover, last(ratio ORDER BY date) AS last_ratio
FROM troughs JOIN ratios USING ({ROUTE}) GROUP BY {ROUTE}, trough_date, trough_ratio"""

SEASONAL_PROFILE = f"""
WITH routes AS (SELECT *, year(date) AS year FROM ({ROUTE_SERIES})),
years AS (SELECT {ROUTE}, year, sum(passengers) AS total FROM routes GROUP BY ALL HAVING count(*) = 12 AND total > 0)
SELECT {ROUTE}, month(date)::INT AS month, count(*)::INT AS full_years,
       12 * sum(passengers) / sum(total) AS seasonal_index
FROM routes JOIN years USING ({ROUTE}, year) GROUP BY ALL"""

ROUTE_RUNNING_TOTALS = f"""
WITH routes AS ({ROUTE_SERIES})
SELECT now.date, {ROUTE}, now.passengers,
       sum(past.passengers) FILTER (WHERE year(past.date) = year(now.date)) AS ytd_passengers,
       sum(past.passengers) FILTER (WHERE year(past.date) = year(now.date) - 1 AND month(past.date) <= month(now.date))
           AS ytd_last_year,
       CASE WHEN ytd_last_year > 0 THEN (ytd_passengers - ytd_last_year) / ytd_last_year * 100 END AS ytd_growth_pct,
       sum(past.passengers) FILTER (WHERE date_diff('month', past.date, now.date) < 12) AS trailing_passengers,
       ({count_if_sql("date_diff('month', past.date, now.date) < 12")})::INT AS trailing_months
FROM routes now JOIN routes past USING ({ROUTE})
WHERE date_diff('month', past.date, now.date) BETWEEN 0 AND 23 GROUP BY now.date, {ROUTE}, now.passengers"""

FLIGHT_LOAD_SPLIT = f"""
SELECT date, {ROUTE}, alert_level, passengers / direct_flights AS per_flight,
       passengers_last_year / direct_flights_last_year AS per_flight_last_year,
       (direct_flights - direct_flights_last_year) * per_flight_last_year AS flights_effect,
       (per_flight - per_flight_last_year) * direct_flights AS load_effect
FROM ({CALENDAR_MONITOR}) WHERE direct_flights > 0 AND direct_flights_last_year > 0"""
