"""Independent SQL (DuckDB dialect) for the dimension histories and as-of reports."""

from __future__ import annotations

from waybill.operators.reports_sql import PARCELS, ROLLUP_CTE, TRANSIT_US, rr


def _history(dim: str, changes: str, key: str, code: str, attrs: list[str],
             extra_filter: str = "TRUE") -> str:
    cols = ", ".join(attrs)
    fills = ", ".join(f"last_value({a} IGNORE NULLS) OVER w AS {a}" for a in attrs)
    same = " AND ".join(f"lag({a}) OVER t IS NOT DISTINCT FROM {a}" for a in attrs)
    return f"""
ch AS (SELECT DISTINCT * FROM {changes}),
m AS (SELECT d.{key}, {", ".join("c." + a for a in attrs)}, c.valid_from, c.recorded_at, c.change_id
      FROM ch c JOIN {dim} d ON upper(trim(c.{code})) = upper(trim(d.{code}))
      WHERE {extra_filter}),
e AS (SELECT {key}, {cols}, TIMESTAMP '2023-01-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS recorded_at,
             CAST(NULL AS INTEGER) AS change_id FROM {dim}
      UNION ALL SELECT * FROM m),
f AS (SELECT {key}, valid_from, {fills},
             row_number() OVER (PARTITION BY {key}, valid_from
                                ORDER BY recorded_at DESC NULLS LAST, change_id DESC NULLS LAST) AS rn
      FROM e WINDOW w AS (PARTITION BY {key} ORDER BY valid_from, recorded_at NULLS FIRST,
                          change_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT {key}, valid_from, {cols} FROM f WHERE rn = 1),
k AS (SELECT *, coalesce({same}, FALSE) AS same FROM v WINDOW t AS (PARTITION BY {key} ORDER BY valid_from)),
h AS (SELECT {key}, valid_from, {cols},
             lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to
      FROM k WHERE NOT same)"""


FACILITY_HISTORY_CTE = _history(
    "dim_facility", "facility_changes", "facility_key", "facility_code",
    ["facility_name", "facility_type", "city", "region", "capacity_per_day"],
    "c.capacity_per_day IS NULL OR c.capacity_per_day > 0")

SERVICE_HISTORY_CTE = _history(
    "dim_service_level", "service_level_changes", "service_key", "service_code",
    ["service_name", "sla_hours", "is_express"])

FACILITY_HISTORY_SQL = f"""
WITH {FACILITY_HISTORY_CTE}
SELECT h.facility_key, d.facility_code, h.facility_name, h.facility_type, h.city, h.region,
       d.country_code, h.capacity_per_day, h.valid_from, h.valid_to
FROM h JOIN dim_facility d USING (facility_key)
"""

SERVICE_LEVEL_HISTORY_SQL = f"""
WITH {SERVICE_HISTORY_CTE}
SELECT h.service_key, d.service_code, h.service_name, h.sla_hours, h.is_express, h.valid_from,
       h.valid_to
FROM h JOIN dim_service_level d USING (service_key)
"""

APPLY_FACILITY_CHANGES_SQL = f"""
WITH {FACILITY_HISTORY_CTE},
cur AS (SELECT * FROM h WHERE valid_from < TIMESTAMP '2026-01-01'
        QUALIFY row_number() OVER (PARTITION BY facility_key ORDER BY valid_from DESC) = 1)
SELECT c.facility_key, d.facility_code, c.facility_name, c.facility_type, c.city, c.region,
       d.country_code, c.capacity_per_day
FROM cur c JOIN dim_facility d USING (facility_key)
"""

UTILISATION_AT_CAPACITY_IN_FORCE_SQL = f"""
WITH {PARCELS}, {ROLLUP_CTE}, {FACILITY_HISTORY_CTE}
SELECT r.facility_key, r.full_date, r.shipments_out, r.capacity_per_day AS capacity_today,
       h.capacity_per_day AS capacity_in_force,
       {rr('r.shipments_out', 'r.capacity_per_day', 4, 1, 14)} AS utilisation_today,
       {rr('r.shipments_out', 'h.capacity_per_day', 4, 1, 14)} AS utilisation_in_force,
       r.capacity_per_day IS DISTINCT FROM h.capacity_per_day AS changed
FROM rollup r LEFT JOIN h ON r.facility_key = h.facility_key
  AND h.valid_from <= CAST(r.full_date AS TIMESTAMP)
  AND (h.valid_to IS NULL OR CAST(r.full_date AS TIMESTAMP) < h.valid_to)
"""

SLA_BREACHES_AS_OF_SHIP_TIME_SQL = f"""
WITH {PARCELS}, {SERVICE_HISTORY_CTE},
j AS (SELECT c.carrier_code, {TRANSIT_US} AS us, s.sla_hours AS now_h,
             coalesce(h.sla_hours, s.sla_hours) AS then_h
      FROM parcels p JOIN dim_carrier c ON p.carrier_key = c.carrier_key
      JOIN dim_service_level s ON p.service_key = s.service_key
      LEFT JOIN h ON h.service_key = p.service_key AND h.valid_from <= p.shipped_at
        AND (h.valid_to IS NULL OR p.shipped_at < h.valid_to)
      WHERE p.delivered_at IS NOT NULL AND p.shipped_at >= TIMESTAMP '2025-07-01'
        AND p.shipped_at < TIMESTAMP '2025-10-01')
SELECT carrier_code,
       count(*) FILTER (WHERE us > now_h * 3600000000::BIGINT) AS breaches_current_sla,
       count(*) FILTER (WHERE us > then_h * 3600000000::BIGINT) AS breaches_sla_at_ship
FROM j GROUP BY carrier_code
HAVING count(*) FILTER (WHERE us > now_h * 3600000000::BIGINT) > 0
    OR count(*) FILTER (WHERE us > then_h * 3600000000::BIGINT) > 0
"""
