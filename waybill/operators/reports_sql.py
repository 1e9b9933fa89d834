"""Independent SQL (DuckDB dialect) for the reports, used by the tests as independent oracles.

Each constant states what one report returns over the raw tables, registered
as views under their table names. Rounded ratios are computed with integer
arithmetic, half away from zero, because DuckDB divides decimals in doubles.
"""

from __future__ import annotations


def rr(a: str, b: str, places: int, factor: int = 1, precision: int = 20) -> str:
    """SQL for round(factor * a / b, places), half away from zero, on whole numbers."""
    scale = factor * 10**places
    ai, bi = f"CAST(({a}) AS HUGEINT)", f"CAST(({b}) AS HUGEINT)"
    q = f"((2 * abs({ai}) * {scale} + abs({bi})) // (2 * abs({bi})))"
    signed = f"(CASE WHEN (({ai}) < 0) <> (({bi}) < 0) THEN -{q} ELSE {q} END)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {bi} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(18,0)) "
            f"* CAST({unit} AS DECIMAL(18,{places})) AS DECIMAL({precision},{places})) END)")


PARCELS = "parcels AS (SELECT DISTINCT * FROM fact_shipment)"
SCANS = "scans AS (SELECT DISTINCT * FROM fact_scan_event)"
TRANSIT_US = "(epoch_us(p.delivered_at) - epoch_us(p.shipped_at))"

ROLLUP_CTE = f"""rollup AS (
  SELECT d.full_date, d.year, d.month, d.is_peak_season, f.facility_key, f.facility_code,
         f.facility_name, f.region, f.capacity_per_day,
         count(*) AS shipments_out,
         count(*) FILTER (WHERE p.status = 'delivered') AS delivered,
         count(*) FILTER (WHERE p.status = 'delayed') AS delayed,
         count(*) FILTER (WHERE p.status IN ('lost', 'returned')) AS failed,
         CAST(sum(p.shipping_cost) AS DECIMAL(20,2)) AS revenue,
         CAST(CAST(sum(p.weight_grams) AS DECIMAL(20,0)) / 1000 AS DECIMAL(20,3)) AS total_weight_kg,
         {rr('count(*)', 'f.capacity_per_day', 4, precision=14)} AS capacity_utilisation
  FROM parcels p JOIN dim_date d ON p.date_key = d.date_key
  JOIN dim_facility f ON p.origin_facility_key = f.facility_key
  GROUP BY d.full_date, d.year, d.month, d.is_peak_season, f.facility_key, f.facility_code,
           f.facility_name, f.region, f.capacity_per_day)"""

DAILY_FACILITY_THROUGHPUT_SQL = f"WITH {PARCELS}, {ROLLUP_CTE} SELECT * FROM rollup"

CARRIER_SLA_BY_QUARTER_SQL = f"""
WITH {PARCELS}
SELECT d.year, d.quarter, c.carrier_code, count(*) AS shipments,
       count(*) FILTER (WHERE {TRANSIT_US} > s.sla_hours * 3600000000::BIGINT) AS sla_breaches,
       {rr("count(*) FILTER (WHERE " + TRANSIT_US + " > s.sla_hours * 3600000000::BIGINT)",
           "count(*)", 2, 100, 10)} AS breach_pct,
       {rr(f"sum({TRANSIT_US})", f"count({TRANSIT_US}) * 3600000000::BIGINT", 1,
           precision=12)} AS avg_transit_hours
FROM parcels p JOIN dim_date d ON p.date_key = d.date_key
JOIN dim_carrier c ON p.carrier_key = c.carrier_key
JOIN dim_service_level s ON p.service_key = s.service_key
WHERE p.status = 'delivered' AND p.shipped_at >= TIMESTAMP '2025-01-01'
  AND p.shipped_at < TIMESTAMP '2026-01-01'
GROUP BY d.year, d.quarter, c.carrier_code
HAVING count(*) > 1000
"""

CARRIER_MONTHLY_TREND_SQL = f"""
WITH {PARCELS},
m AS (SELECT c.carrier_code, CAST(date_trunc('month', p.shipped_at) AS DATE) AS month,
             count(*) AS shipments
      FROM parcels p JOIN dim_carrier c ON p.carrier_key = c.carrier_key
      WHERE p.shipped_at >= TIMESTAMP '2024-01-01' AND p.shipped_at < TIMESTAMP '2026-01-01'
      GROUP BY ALL),
w AS (SELECT *, lag(shipments) OVER (PARTITION BY carrier_code ORDER BY month) AS prev_month,
             sum(shipments) OVER (PARTITION BY carrier_code ORDER BY month
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ts,
             count(*) OVER (PARTITION BY carrier_code ORDER BY month
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tn
      FROM m)
SELECT carrier_code, month, shipments, prev_month, shipments - prev_month AS change,
       {rr('shipments - prev_month', 'prev_month', 1, 100, 12)} AS pct_change,
       {rr('ts', 'tn', 0)} AS rolling_3mo_avg
FROM w
"""

TOP_CUSTOMERS_BY_REGION_SQL = f"""
WITH {PARCELS},
per AS (SELECT f.region, cu.customer_key, cu.customer_name, cu.segment, count(*) AS shipments,
               sum(p.shipping_cost) AS total_spend
        FROM parcels p JOIN dim_customer cu ON p.customer_key = cu.customer_key
        JOIN dim_facility f ON p.origin_facility_key = f.facility_key
        WHERE p.shipped_at >= TIMESTAMP '2025-01-01' AND p.shipped_at < TIMESTAMP '2026-01-01'
        GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY total_spend DESC) AS spend_rank,
             sum(total_spend) OVER (PARTITION BY region) AS region_spend FROM per)
SELECT region, CAST(spend_rank AS BIGINT) AS spend_rank, customer_key, customer_name, segment,
       shipments, CAST(total_spend AS DECIMAL(20,2)) AS total_spend,
       {rr('total_spend * 100', 'region_spend * 100', 2, 100, 7)} AS pct_of_region
FROM r WHERE spend_rank <= 5
"""

SCAN_DWELL_TIMES_SQL = f"""
WITH {SCANS},
s AS (SELECT s.*, f.facility_name FROM scans s JOIN dim_facility f
        ON s.facility_key = f.facility_key
      WHERE s.scanned_at >= TIMESTAMP '2025-06-01' AND s.scanned_at < TIMESTAMP '2025-07-01'
        AND s.shipment_id % 100000 = 0),
n AS (SELECT *, lead(scanned_at) OVER w AS next_scan_at, lead(scan_type) OVER w AS next_scan_type
      FROM s WINDOW w AS (PARTITION BY shipment_id ORDER BY scan_sequence, scanned_at, scan_id))
SELECT shipment_id, scan_sequence, scan_type, facility_name, scanned_at, next_scan_at,
       next_scan_at - scanned_at AS dwell_time, next_scan_type
FROM n
"""

FACILITY_UTILISATION_SQL = f"""
WITH {PARCELS}, {ROLLUP_CTE},
g AS (SELECT region, facility_name, count(*) AS days_observed,
             sum(capacity_utilisation) AS us,
             quantile_cont(CAST(capacity_utilisation AS DOUBLE), 0.5) AS med,
             quantile_cont(CAST(capacity_utilisation AS DOUBLE), 0.95) AS p95,
             sum(shipments_out) AS total_shipments, sum(failed) AS failed
      FROM rollup WHERE year = 2025 GROUP BY ALL)
SELECT region, facility_name, days_observed,
       {rr('us * 10000', 'days_observed * 10000', 1, 100, 12)} AS avg_utilisation_pct,
       CAST(round(CAST(med AS DECIMAL(18,10)) * 100, 1) AS DECIMAL(12,1)) AS median_utilisation_pct,
       CAST(round(CAST(p95 AS DECIMAL(18,10)) * 100, 1) AS DECIMAL(12,1)) AS p95_utilisation_pct,
       CAST(total_shipments AS BIGINT) AS total_shipments,
       {rr('failed', 'total_shipments', 3, 100, 12)} AS failure_rate_pct
FROM g ORDER BY avg_utilisation_pct DESC, region, facility_name LIMIT 20
"""

PEAK_SEASON_EFFECT_SQL = f"""
WITH {PARCELS}, {ROLLUP_CTE},
g AS (SELECT region,
             count(*) FILTER (WHERE is_peak_season) AS np,
             count(*) FILTER (WHERE NOT is_peak_season) AS nn,
             sum(shipments_out) FILTER (WHERE is_peak_season) AS op,
             sum(shipments_out) FILTER (WHERE NOT is_peak_season) AS onr,
             sum(delayed) FILTER (WHERE is_peak_season) AS dp,
             sum(delayed) FILTER (WHERE NOT is_peak_season) AS dn
      FROM rollup GROUP BY region)
SELECT region, {rr('op', 'np', 0)} AS avg_daily_peak, {rr('onr', 'nn', 0)} AS avg_daily_normal,
       {rr('op * nn', 'np * onr', 2, 1, 12)} AS peak_multiplier,
       {rr('dp', 'op', 2, 100, 12)} AS peak_delay_pct,
       {rr('dn', 'onr', 2, 100, 12)} AS normal_delay_pct
FROM g
"""

SLA_BREACH_COUNTS_SQL = f"""
WITH {PARCELS}
SELECT c.carrier_code, count(*) AS sla_breaches
FROM parcels p JOIN dim_carrier c ON p.carrier_key = c.carrier_key
JOIN dim_service_level s ON p.service_key = s.service_key
WHERE p.delivered_at IS NOT NULL AND p.shipped_at >= TIMESTAMP '2025-07-01'
  AND p.shipped_at < TIMESTAMP '2025-10-01'
  AND {TRANSIT_US} > s.sla_hours * 3600000000::BIGINT
GROUP BY c.carrier_code
"""

CUSTOMER_TOTALS_SQL = f"""
WITH {PARCELS}
SELECT count(*) AS shipments, CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS revenue
FROM parcels WHERE customer_key = 17
"""

PARCEL_HISTORY_SQL = f"""
WITH {SCANS}
SELECT scan_sequence, scan_type, scanned_at FROM scans WHERE shipment_id = 101
"""

REGIONAL_REVENUE_ROLLUP_SQL = f"""
WITH {PARCELS}, {ROLLUP_CTE}
SELECT region, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM rollup WHERE year = 2025
GROUP BY region
"""

REGIONAL_REVENUE_DIRECT_SQL = f"""
WITH {PARCELS}
SELECT f.region, CAST(sum(p.shipping_cost) AS DECIMAL(20,2)) AS revenue
FROM parcels p JOIN dim_date d ON p.date_key = d.date_key
JOIN dim_facility f ON p.origin_facility_key = f.facility_key
WHERE d.year = 2025 GROUP BY f.region
"""

CUSTOMER_RECENT_SHIPMENTS_SQL = f"""
WITH {PARCELS} SELECT * FROM parcels WHERE customer_key = 17
"""

CARRIER_EXCEPTIONS_SQL = f"""
WITH {PARCELS}
SELECT * FROM parcels WHERE carrier_key = 1 AND shipped_at >= TIMESTAMP '2025-07-01'
  AND shipped_at < TIMESTAMP '2025-10-01' AND status <> 'delivered'
"""

FIND_BY_TRACKING_SQL = f"""
WITH {PARCELS} SELECT * FROM parcels WHERE tracking_number = 'TRK000000000101'
"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""
WITH {PARCELS}
SELECT p.customer_key, CAST(date_trunc('month', p.shipped_at) AS DATE) AS month, cu.customer_code,
       count(*) AS parcels, CAST(sum(p.shipping_cost) AS DECIMAL(20,2)) AS spend,
       CAST(sum(p.declared_value) AS DECIMAL(22,2)) AS declared_value,
       {rr('sum(p.shipping_cost) * 100', 'count(*) * 100', 2, 1, 12)} AS avg_cost
FROM parcels p JOIN dim_customer cu ON p.customer_key = cu.customer_key
GROUP BY ALL
"""

CARRIER_SCORECARD_SQL = f"""
WITH {PARCELS},
j AS (SELECT c.carrier_code, CAST(date_trunc('month', p.shipped_at) AS DATE) AS month,
             p.status, p.shipping_cost,
             (p.status = 'delivered' AND p.delivered_at IS NOT NULL) AS dlv,
             {TRANSIT_US} <= s.sla_hours * 3600000000::BIGINT AS in_sla
      FROM parcels p JOIN dim_carrier c ON p.carrier_key = c.carrier_key
      JOIN dim_service_level s ON p.service_key = s.service_key)
SELECT carrier_code, month, count(*) AS parcels, count(*) FILTER (WHERE dlv) AS delivered,
       {rr('count(*) FILTER (WHERE dlv AND in_sla)', 'count(*) FILTER (WHERE dlv)', 2, 100, 7)}
         AS on_time_pct,
       {rr("count(*) FILTER (WHERE status IN ('lost', 'returned'))", 'count(*)', 2, 100, 7)}
         AS failed_pct,
       CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS revenue
FROM j GROUP BY ALL
"""

SERVICE_TRANSIT_PERCENTILES_SQL = f"""
WITH {PARCELS},
j AS (SELECT s.service_code, s.sla_hours, {TRANSIT_US} AS us,
             CAST({TRANSIT_US} AS DOUBLE) / 3600000000.0 AS h
      FROM parcels p JOIN dim_service_level s ON p.service_key = s.service_key
      WHERE p.status = 'delivered' AND p.delivered_at IS NOT NULL)
SELECT service_code, sla_hours, count(*) AS parcels, quantile_cont(h, 0.5) AS p50_hours,
       quantile_cont(h, 0.9) AS p90_hours, quantile_cont(h, 0.99) AS p99_hours,
       {rr('count(*) FILTER (WHERE us > sla_hours * 3600000000::BIGINT)', 'count(*)', 2, 100, 7)}
         AS breach_pct
FROM j GROUP BY ALL
"""

HUB_HOURLY_LOAD_SQL = f"""
WITH {SCANS},
c AS (SELECT facility_key, CAST(hour(scanned_at) AS INTEGER) AS hour, count(*) AS scans,
             count(DISTINCT shipment_id) AS parcels
      FROM scans WHERE facility_key IS NOT NULL GROUP BY ALL),
t AS (SELECT sum(scans) AS total FROM c)
SELECT c.facility_key, c.hour, f.facility_code, c.scans, c.parcels,
       {rr('c.scans', 't.total', 3, 100, 8)} AS share_pct
FROM c CROSS JOIN t LEFT JOIN dim_facility f ON c.facility_key = f.facility_key
"""

LANE_VOLUME_MONTHLY_SQL = f"""
WITH {PARCELS}
SELECT origin_facility_key, dest_facility_key, CAST(date_trunc('month', shipped_at) AS DATE) AS month,
       count(*) AS parcels,
       CAST(CAST(sum(weight_grams) AS DECIMAL(20,0)) / 1000 AS DECIMAL(20,3)) AS weight_kg,
       CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS revenue
FROM parcels GROUP BY ALL
"""

LANE_ON_TIME_RATE_SQL = f"""
WITH {PARCELS}
SELECT o.region AS origin_region, d.region AS dest_region, c.carrier_code,
       count(*) AS delivered,
       count(*) FILTER (WHERE {TRANSIT_US} <= s.sla_hours * 3600000000::BIGINT) AS on_time,
       {rr(f"count(*) FILTER (WHERE {TRANSIT_US} <= s.sla_hours * 3600000000::BIGINT)",
           'count(*)', 2, 100, 7)} AS on_time_pct
FROM parcels p JOIN dim_facility o ON p.origin_facility_key = o.facility_key
JOIN dim_facility d ON p.dest_facility_key = d.facility_key
JOIN dim_carrier c ON p.carrier_key = c.carrier_key
JOIN dim_service_level s ON p.service_key = s.service_key
WHERE p.status = 'delivered' AND p.delivered_at IS NOT NULL
  AND p.shipped_at >= TIMESTAMP '2025-01-01' AND p.shipped_at < TIMESTAMP '2026-01-01'
GROUP BY ALL
"""

PARCEL_JOURNEY_SUMMARY_SQL = f"""
WITH {SCANS}
SELECT shipment_id, count(*) AS scan_count, min(scanned_at) AS first_scanned_at,
       max(scanned_at) AS last_scanned_at, count(DISTINCT facility_key) AS facilities_visited,
       arg_max(scan_type, (scan_sequence, scanned_at, scan_id)) AS last_scan_type,
       min(scan_sequence) AS min_sequence, max(scan_sequence) AS max_sequence,
       (min(scan_sequence) = 1 AND max(scan_sequence) = count(*)
        AND count(DISTINCT scan_sequence) = count(*)) AS sequence_ok
FROM scans GROUP BY shipment_id
"""

FACILITY_DWELL_STATS_SQL = f"""
WITH {SCANS},
g AS (SELECT facility_key,
             (epoch_us(lead(scanned_at) OVER (PARTITION BY shipment_id
                ORDER BY scan_sequence, scanned_at, scan_id)) - epoch_us(scanned_at))
             / 3600000000.0 AS h
      FROM scans)
SELECT g.facility_key, f.facility_code, count(*) AS gaps, avg(h) AS mean_hours,
       quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.95) AS p95_hours
FROM g LEFT JOIN dim_facility f ON g.facility_key = f.facility_key
WHERE h IS NOT NULL AND g.facility_key IS NOT NULL
GROUP BY ALL
"""

EXCEPTION_BACKLOG_SQL = f"""
WITH {PARCELS}, {SCANS},
sm AS (SELECT shipment_id, count(*) AS n,
              arg_max(scan_type, (scan_sequence, scanned_at, scan_id)) AS t,
              arg_max(scanned_at, (scan_sequence, scanned_at, scan_id)) AS at,
              arg_max_null(facility_key, (scan_sequence, scanned_at, scan_id)) AS fk
       FROM scans GROUP BY shipment_id)
SELECT p.shipment_id, p.shipped_at, p.tracking_number, p.status, c.carrier_code,
       coalesce(sm.n, 0) AS scan_count, sm.t AS last_scan_type, sm.at AS last_scanned_at,
       f.facility_code AS last_facility_code
FROM parcels p LEFT JOIN sm ON p.shipment_id = sm.shipment_id
LEFT JOIN dim_carrier c ON p.carrier_key = c.carrier_key
LEFT JOIN dim_facility f ON sm.fk = f.facility_key
WHERE p.status IN ('in_transit', 'delayed', 'lost', 'returned')
"""

STALLED_PARCELS_SQL = f"""
WITH {PARCELS}, {SCANS},
sm AS (SELECT shipment_id, max(scanned_at) AS last_at, count(*) AS n FROM scans
       WHERE scanned_at < TIMESTAMP '2026-01-01' GROUP BY shipment_id),
j AS (SELECT p.shipment_id, p.shipped_at, p.tracking_number,
             coalesce(sm.last_at, p.shipped_at) AS last_event_at, coalesce(sm.n, 0) AS scans
      FROM parcels p LEFT JOIN sm ON p.shipment_id = sm.shipment_id
      WHERE p.status = 'in_transit' AND p.shipped_at < TIMESTAMP '2026-01-01')
SELECT shipment_id, shipped_at, tracking_number, last_event_at,
       (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_event_at)) // 3600000000 AS quiet_hours,
       scans
FROM j WHERE epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_event_at) > 72 * 3600000000::BIGINT
"""

FACILITY_BACKLOG_BY_DAY_SQL = f"""
WITH {PARCELS}, {SCANS},
o AS (SELECT s.shipment_id, s.scanned_at, s.scan_sequence, s.scan_id, s.facility_key,
             p.status, p.delivered_at,
             lag(s.facility_key) OVER w AS prev_fk, row_number() OVER w AS rn,
             max(s.scanned_at) OVER (PARTITION BY s.shipment_id) AS last_at,
             CASE WHEN lead(s.scanned_at) OVER w IS NOT NULL
                  THEN least(lead(s.scanned_at) OVER w, p.delivered_at)
                  WHEN p.delivered_at IS NOT NULL THEN p.delivered_at
                  WHEN p.status = 'delivered' THEN s.scanned_at END AS end_at
      FROM scans s JOIN parcels p ON s.shipment_id = p.shipment_id
      WHERE s.scanned_at < TIMESTAMP '2026-04-01'
      WINDOW w AS (PARTITION BY s.shipment_id
                   ORDER BY s.scanned_at, s.scan_sequence, s.scan_id)),
cover AS (SELECT shipment_id, facility_key, CAST(scanned_at AS DATE) AS a,
                 CAST(end_at AS DATE) AS b
          FROM o WHERE facility_key IS NOT NULL AND (end_at IS NULL OR end_at >= scanned_at)),
ch AS (SELECT *, lead(scanned_at) OVER (PARTITION BY shipment_id
                 ORDER BY scanned_at, scan_sequence, scan_id) AS next_change
       FROM o WHERE rn = 1 OR facility_key IS DISTINCT FROM prev_fk),
st AS (SELECT facility_key, scanned_at,
              CASE WHEN next_change IS NOT NULL THEN least(next_change, delivered_at)
                   WHEN delivered_at IS NOT NULL THEN delivered_at
                   WHEN status = 'delivered' THEN last_at END AS stay_end
       FROM ch WHERE facility_key IS NOT NULL),
stays AS (SELECT facility_key, CAST(scanned_at AS DATE) AS a, CAST(stay_end AS DATE) AS b
          FROM st WHERE stay_end IS NULL OR stay_end >= scanned_at),
lastd AS (SELECT max(d) AS last_day FROM (
            SELECT CAST(scanned_at AS DATE) AS d FROM fact_scan_event
            UNION ALL SELECT CAST(delivered_at AS DATE) FROM fact_shipment)
          WHERE d < DATE '2026-04-01'),
fd AS (SELECT facility_key, min(a) AS first_day FROM stays GROUP BY facility_key),
grid AS (SELECT facility_key,
                CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP),
                     CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
         FROM fd, lastd),
bl AS (SELECT g.facility_key, g.d, count(DISTINCT c.shipment_id) AS backlog
       FROM grid g LEFT JOIN cover c ON c.facility_key = g.facility_key AND c.a <= g.d
                                     AND (c.b IS NULL OR g.d < c.b)
       GROUP BY g.facility_key, g.d),
arr AS (SELECT facility_key, a AS d, count(*) AS n FROM stays GROUP BY ALL),
dep AS (SELECT facility_key, b AS d, count(*) AS n FROM stays WHERE b IS NOT NULL GROUP BY ALL)
SELECT bl.facility_key, f.facility_code, bl.d AS backlog_date,
       coalesce(arr.n, 0) AS arrivals, coalesce(dep.n, 0) AS departures, bl.backlog
FROM bl LEFT JOIN arr ON bl.facility_key = arr.facility_key AND bl.d = arr.d
LEFT JOIN dep ON bl.facility_key = dep.facility_key AND bl.d = dep.d
LEFT JOIN dim_facility f ON bl.facility_key = f.facility_key
"""

VOLUME_BY_WEEKDAY_SQL = f"""
WITH {PARCELS},
dd AS (SELECT day_of_week, is_peak_season, count(*) AS days, min(day_name) AS day_name
       FROM dim_date GROUP BY ALL),
pp AS (SELECT d.day_of_week, d.is_peak_season, count(*) AS parcels
       FROM parcels p JOIN dim_date d ON p.date_key = d.date_key GROUP BY ALL)
SELECT dd.day_of_week, dd.is_peak_season, dd.day_name, dd.days,
       coalesce(pp.parcels, 0) AS parcels,
       {rr('coalesce(pp.parcels, 0)', 'dd.days', 1, 1, 14)} AS avg_per_day
FROM dd LEFT JOIN pp USING (day_of_week, is_peak_season)
"""

STREAM_FACILITY_DAILY_SCANS_SQL = f"""
WITH {SCANS}
SELECT s.facility_key, CAST(s.scanned_at AS DATE) AS scan_date, s.scan_type, f.facility_code,
       count(*) AS scans, count(DISTINCT s.shipment_id) AS parcels
FROM scans s LEFT JOIN dim_facility f ON s.facility_key = f.facility_key
WHERE s.facility_key IS NOT NULL GROUP BY ALL
"""

STREAM_PARCEL_LATEST_STATUS_SQL = f"""
WITH {SCANS}
SELECT shipment_id, arg_max(scan_type, (scan_sequence, scanned_at, scan_id)) AS last_scan_type,
       arg_max(scanned_at, (scan_sequence, scanned_at, scan_id)) AS last_scanned_at,
       arg_max_null(facility_key, (scan_sequence, scanned_at, scan_id)) AS last_facility_key,
       count(*) AS scan_count
FROM scans GROUP BY shipment_id
"""

CUSTOMER_SLA_BREACHES_SQL = f"""
WITH {PARCELS},
j AS (SELECT p.customer_key, CAST(date_trunc('month', p.shipped_at) AS DATE) AS month,
             {TRANSIT_US} > s.sla_hours * 3600000000::BIGINT AS late
      FROM parcels p JOIN dim_service_level s ON p.service_key = s.service_key
      WHERE p.status = 'delivered' AND p.delivered_at IS NOT NULL AND p.customer_key IS NOT NULL)
SELECT j.customer_key, j.month, c.customer_code, count(*) AS delivered,
       count(*) FILTER (WHERE late) AS sla_breaches,
       {rr('count(*) FILTER (WHERE late)', 'count(*)', 2, 100, 7)} AS breach_pct
FROM j JOIN dim_customer c ON j.customer_key = c.customer_key
GROUP BY j.customer_key, j.month, c.customer_code
"""

DWELL_BY_HOUR_OF_DAY_SQL = f"""
WITH {SCANS},
g AS (SELECT facility_key, CAST(hour(scanned_at) AS INTEGER) AS hour,
             (epoch_us(lead(scanned_at) OVER (PARTITION BY shipment_id
                ORDER BY scan_sequence, scanned_at, scan_id)) - epoch_us(scanned_at))
             / 3600000000.0 AS h
      FROM scans)
SELECT facility_key, hour, count(*) AS gaps, quantile_cont(h, 0.5) AS median_hours,
       quantile_cont(h, 0.95) AS p95_hours
FROM g WHERE h IS NOT NULL AND facility_key IS NOT NULL GROUP BY facility_key, hour
"""

LATE_PARCEL_BOTTLENECKS_SQL = f"""
WITH {PARCELS}, {SCANS},
late AS (SELECT p.* FROM parcels p JOIN dim_service_level l USING (service_key)
         WHERE epoch_us(delivered_at) - epoch_us(shipped_at) > l.sla_hours * 3600000000),
ordered AS (SELECT l.shipped_at, s.*, row_number() OVER w AS place,
                   epoch_us(lead(s.scanned_at) OVER w) - epoch_us(s.scanned_at) AS wait
            FROM scans s JOIN late l ON l.shipment_id = s.shipment_id
              AND s.scanned_at BETWEEN l.shipped_at AND l.delivered_at
            WINDOW w AS (PARTITION BY s.shipment_id, l.shipped_at
                         ORDER BY s.scan_sequence, s.scanned_at, s.scan_id)),
longest AS (SELECT * FROM ordered WHERE wait IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY shipment_id, shipped_at ORDER BY wait DESC, place) = 1)
SELECT facility_key, facility_code, count(*) AS late_parcels, avg(wait) / 3600000000.0 AS mean_wait_hours
FROM longest LEFT JOIN dim_facility USING (facility_key) GROUP BY ALL
"""

CARRIER_ALLOCATION_SQL = f"""
WITH {PARCELS},
p AS (SELECT o.region AS origin_region, d.region AS dest_region, l.service_code, c.carrier_code, c.is_active,
             CAST(x.shipping_cost * 100 AS HUGEINT) AS cents,
             coalesce(x.status = 'delivered' AND epoch_us(delivered_at) - epoch_us(shipped_at) <= l.sla_hours * 3600000000, false) AS ok
      FROM parcels x JOIN dim_facility o ON o.facility_key = x.origin_facility_key
      JOIN dim_facility d ON d.facility_key = x.dest_facility_key
      JOIN dim_carrier c USING (carrier_key) JOIN dim_service_level l USING (service_key)
      WHERE shipped_at >= TIMESTAMP '2025-01-01' AND shipped_at < TIMESTAMP '2026-01-01'),
lanes AS (SELECT origin_region, dest_region, service_code, count(*) AS parcels, sum(cents) AS cents,
                 count(*) FILTER (ok) / count(*) AS share FROM p GROUP BY ALL),
carriers AS (SELECT origin_region, dest_region, service_code, carrier_code, is_active, count(*) AS n, sum(cents) AS c,
                    count(*) FILTER (ok) / count(*) AS s FROM p GROUP BY ALL),
best AS (SELECT k.* FROM carriers k JOIN lanes USING (origin_region, dest_region, service_code)
         WHERE is_active AND n >= 10 AND s >= share
         QUALIFY row_number() OVER (PARTITION BY origin_region, dest_region, service_code
                                    ORDER BY c / n, s DESC, carrier_code) = 1)
SELECT origin_region, dest_region, service_code, parcels, CAST(cents / 100 AS DECIMAL(20,2)) AS cost,
       carrier_code AS best_carrier,
       CAST(sign(cents * n - parcels * c) * ((2 * abs(cents * n - parcels * c) + n) // (2 * n)) / 100 AS DECIMAL(20,2)) AS saving
FROM lanes LEFT JOIN best USING (origin_region, dest_region, service_code)
"""

PARCEL_MART_SQL = f"""
WITH {PARCELS}, {SCANS},
journeys AS (SELECT shipment_id, count(*) AS n, count(DISTINCT facility_key) AS sites,
                    arg_max(scan_type, (scan_sequence, scanned_at, scan_id)) AS last_type,
                    arg_max(scanned_at, (scan_sequence, scanned_at, scan_id)) AS last_at
             FROM scans GROUP BY shipment_id)
SELECT p.shipment_id, shipped_at, CAST(date_trunc('month', shipped_at) AS DATE) AS ship_month, tracking_number, status,
       delivered_at, carrier_code, transport_mode, service_code, sla_hours, customer_code, segment,
       o.facility_code AS origin_facility_code, o.region AS origin_region, d.facility_code AS dest_facility_code,
       d.region AS dest_region, weight_grams, declared_value, shipping_cost,
       (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0 AS transit_hours,
       epoch_us(delivered_at) - epoch_us(shipped_at) > sla_hours * 3600000000 AS is_late,
       coalesce(n, 0) AS scan_count, coalesce(sites, 0) AS facilities_visited, last_type AS last_scan_type,
       last_at AS last_scanned_at
FROM parcels p LEFT JOIN journeys j ON j.shipment_id = p.shipment_id
LEFT JOIN dim_facility o ON o.facility_key = p.origin_facility_key
LEFT JOIN dim_facility d ON d.facility_key = p.dest_facility_key
LEFT JOIN dim_carrier USING (carrier_key) LEFT JOIN dim_service_level USING (service_key)
LEFT JOIN dim_customer USING (customer_key)
"""

STREAM_OVERDUE_PARCELS_SQL = f"""
WITH {PARCELS}, {SCANS},
due AS (SELECT shipment_id, shipped_at, tracking_number, delivered_at, shipped_at + to_hours(sla_hours) AS due_at
        FROM parcels JOIN dim_service_level USING (service_key)),
times AS (SELECT shipment_id, shipped_at, delivered_at AS t FROM due
          UNION ALL SELECT d.shipment_id, d.shipped_at, s.scanned_at FROM due d JOIN scans s USING (shipment_id)
          WHERE scan_type = 'delivered'),
arrived AS (SELECT shipment_id, shipped_at, min(t) AS arrived_at FROM times
            WHERE t >= shipped_at AND t < TIMESTAMP '2026-01-01' GROUP BY ALL)
SELECT shipment_id, shipped_at, tracking_number, due_at, arrived_at,
       (epoch_us(coalesce(arrived_at, TIMESTAMP '2026-01-01')) - epoch_us(due_at)) // 3600000000 AS hours_overdue
FROM due LEFT JOIN arrived USING (shipment_id, shipped_at)
WHERE due_at < TIMESTAMP '2026-01-01' AND (arrived_at IS NULL OR arrived_at > due_at)
"""
