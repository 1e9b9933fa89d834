"""Independent SQL (DuckDB dialect) for the loads, table maintenance and builders."""

from __future__ import annotations

_SHIP_REQUIRED = ["shipment_id", "tracking_number", "shipped_at", "date_key", "carrier_key",
                  "origin_facility_key", "dest_facility_key", "service_key", "customer_key",
                  "weight_grams", "declared_value", "shipping_cost", "zone_count", "status"]
_SCAN_REQUIRED = ["scan_id", "shipment_id", "scanned_at", "facility_key", "scan_type",
                  "scan_sequence"]
_SHIP_RULES = {
    "weight_positive": "weight_grams > 0",
    "declared_value_nonnegative": "declared_value >= 0",
    "cost_nonnegative": "shipping_cost >= 0",
    "zone_positive": "zone_count > 0",
    "status_allowed": "status IN ('delivered', 'in_transit', 'delayed', 'lost', 'returned')",
    "delivery_not_before_ship": "delivered_at IS NULL OR delivered_at >= shipped_at",
}
_SCAN_RULES = {
    "sequence_positive": "scan_sequence > 0",
    "scan_type_allowed": "scan_type IN ('accepted', 'departed', 'arrived', 'out_for_delivery', "
                         "'delivered', 'exception')",
}
_SHIP_REFS = {
    "date_key": ("dim_date", "date_key"), "carrier_key": ("dim_carrier", "carrier_key"),
    "origin_facility_key": ("dim_facility", "facility_key"),
    "dest_facility_key": ("dim_facility", "facility_key"),
    "service_key": ("dim_service_level", "service_key"),
    "customer_key": ("dim_customer", "customer_key"),
}
_SCAN_REFS = {"facility_key": ("dim_facility", "facility_key")}


def _reasons(required, rules, refs, key, time_col, hi) -> list[tuple[str, str]]:
    out = [(f"null:{c}", f"{c} IS NULL") for c in required]
    out += [(f"rule:{n}", f"NOT ({p})") for n, p in rules.items()]
    out += [(f"reference:{c}", f"{c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {d})")
            for c, (d, k) in refs.items()]
    out.append(("unroutable", f"{time_col} IS NOT NULL AND ({time_col} < TIMESTAMP '2023-01-01' "
                              f"OR {time_col} >= TIMESTAMP '{hi}')"))
    out.append(("conflicting_key", f"({', '.join(key)}) IN (SELECT ({', '.join(key)}) FROM r "
                                   f"GROUP BY {', '.join(key)} HAVING count(*) > 1)"))
    return out


_SHIP_REASONS = _reasons(_SHIP_REQUIRED, _SHIP_RULES, _SHIP_REFS, ["shipment_id", "shipped_at"],
                         "shipped_at", "2026-01-01")
_SCAN_REASONS = _reasons(_SCAN_REQUIRED, _SCAN_RULES, _SCAN_REFS, ["scan_id", "scanned_at"],
                         "scanned_at", "2026-04-01")


def _accepted(table: str, reasons, month_col: str, time_col: str) -> str:
    bad = " OR ".join(f"coalesce({cond}, FALSE)" for _, cond in reasons)
    return (f"WITH r AS (SELECT DISTINCT * FROM {table}) "
            f"SELECT *, CAST(date_trunc('month', {time_col}) AS DATE) AS {month_col} "
            f"FROM r WHERE NOT ({bad})")


LOAD_SHIPMENTS_SQL = _accepted("fact_shipment", _SHIP_REASONS, "ship_month", "shipped_at")
LOAD_SCANS_SQL = _accepted("fact_scan_event", _SCAN_REASONS, "scan_month", "scanned_at")


def _rejections(table: str, reasons) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS reason, count(*) AS rejected_rows "
        f"FROM r_{table} WHERE coalesce({cond}, FALSE)".replace(" FROM r ", f" FROM r_{table} ")
        for name, cond in reasons)


LOAD_REJECTIONS_SQL = (
    "WITH r_fact_shipment AS (SELECT DISTINCT * FROM fact_shipment), "
    "r_fact_scan_event AS (SELECT DISTINCT * FROM fact_scan_event), "
    "x AS (" + _rejections("fact_shipment", _SHIP_REASONS) + " UNION ALL "
    + _rejections("fact_scan_event", _SCAN_REASONS) + ") "
    "SELECT table_name, reason, rejected_rows FROM x WHERE rejected_rows > 0")

MONTHLY_PARTITIONS_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month_start FROM
           generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)),
c AS (SELECT CAST(date_trunc('month', shipped_at) AS DATE) AS month_start, count(*) AS n
      FROM fact_shipment GROUP BY 1)
SELECT 'fact_shipment_' || strftime(m.month_start, '%Y_%m') AS partition_name, m.month_start,
       CAST(m.month_start + INTERVAL 1 MONTH AS DATE) AS month_end, coalesce(c.n, 0) AS row_count
FROM m LEFT JOIN c USING (month_start)
"""

UNROUTABLE_ROWS_SQL = """
SELECT DISTINCT 'fact_shipment' AS table_name, shipment_id AS row_id, shipped_at AS row_time
FROM fact_shipment WHERE shipped_at < TIMESTAMP '2023-01-01' OR shipped_at >= TIMESTAMP '2026-01-01'
UNION ALL
SELECT DISTINCT 'fact_scan_event', scan_id, scanned_at FROM fact_scan_event
WHERE scanned_at < TIMESTAMP '2023-01-01' OR scanned_at >= TIMESTAMP '2026-04-01'
"""

READ_TIME_RANGE_SQL = """
SELECT * FROM fact_scan_event
WHERE scanned_at >= TIMESTAMP '2025-06-01' AND scanned_at < TIMESTAMP '2025-07-01'
"""

CONFORM_TABLE_SQL = "SELECT * FROM fact_shipment"

ASSIGN_SURROGATE_KEYS_SQL = """
WITH n AS (SELECT tracking_number, min(shipped_at) AS first_at FROM shipment_landing
           WHERE tracking_number NOT IN (SELECT tracking_number FROM fact_shipment)
           GROUP BY tracking_number)
SELECT tracking_number,
       CAST((SELECT max(shipment_id) FROM fact_shipment)
            + row_number() OVER (ORDER BY first_at, tracking_number) AS BIGINT) AS shipment_id
FROM n
"""

BUILD_CALENDAR_SQL = "SELECT * FROM dim_date"

EXPAND_BY_WEIGHT_SQL = """
WITH d AS (SELECT date_key, full_date,
                  (CASE WHEN is_weekend THEN 35 ELSE 100 END)
                  * (CASE WHEN is_peak_season THEN 2 ELSE 1 END) AS w FROM dim_date),
o AS (SELECT *, coalesce(sum(w) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING), 0) AS off FROM d),
s AS (SELECT off, date_key, unnest(range(1, w + 1)) AS i FROM o)
SELECT CAST(off + i AS BIGINT) AS slot, date_key FROM s
"""


def _over_loaded(sql: str) -> str:
    """Run a query written against the raw facts over the rows the loads would store."""
    body = sql.replace("fact_shipment", "loaded_shipment").replace("fact_scan_event",
                                                                     "loaded_scan")
    return (f"WITH loaded_shipment AS (SELECT * EXCLUDE (ship_month) FROM ({LOAD_SHIPMENTS_SQL})), "
            f"loaded_scan AS (SELECT * EXCLUDE (scan_month) FROM ({LOAD_SCANS_SQL})) "
            f"SELECT * FROM ({body})")


def _nightly_gate() -> str:
    from waybill.operators.quality_sql import QUALITY_GATE_SQL
    return _over_loaded(QUALITY_GATE_SQL)


NIGHTLY_LOAD_SQL = _nightly_gate()

DROP_MONTHS_SQL = f"""
SELECT 'fact_shipment' AS table_name, ship_month AS month, count(*) AS rows_removed
FROM ({LOAD_SHIPMENTS_SQL}) WHERE ship_month < DATE '2023-07-01' GROUP BY ALL
UNION ALL
SELECT 'fact_scan_event', scan_month, count(*) FROM ({LOAD_SCANS_SQL})
WHERE scan_month < DATE '2023-07-01' GROUP BY ALL
"""

_CODE = "upper(trim({}))"

UPSERT_CTES = f"""
l AS (SELECT DISTINCT * FROM shipment_landing),
r AS (SELECT l.*, c.carrier_key, s.service_key, o.facility_key AS origin_facility_key,
             d.facility_key AS dest_facility_key, cu.customer_key
      FROM l
      LEFT JOIN dim_carrier c ON upper(trim(l.carrier_code)) = upper(trim(c.carrier_code))
      LEFT JOIN dim_service_level s ON upper(trim(l.service_code)) = upper(trim(s.service_code))
      LEFT JOIN dim_facility o ON upper(trim(l.origin_facility_code)) = upper(trim(o.facility_code))
      LEFT JOIN dim_facility d ON upper(trim(l.dest_facility_code)) = upper(trim(d.facility_code))
      LEFT JOIN dim_customer cu ON upper(trim(l.customer_code)) = upper(trim(cu.customer_code))),
v AS (SELECT * FROM r WHERE carrier_key IS NOT NULL AND service_key IS NOT NULL
        AND origin_facility_key IS NOT NULL AND dest_facility_key IS NOT NULL
        AND customer_key IS NOT NULL
        AND coalesce(status IN ('delivered', 'in_transit', 'delayed', 'lost', 'returned'), FALSE)),
top AS (SELECT * FROM v QUALIFY rank() OVER (PARTITION BY tracking_number
                                             ORDER BY landed_at DESC, batch_id DESC) = 1),
single AS (SELECT * FROM top WHERE tracking_number IN
           (SELECT tracking_number FROM top GROUP BY tracking_number HAVING count(*) = 1)),
stored AS (SELECT DISTINCT * FROM fact_shipment),
matches AS (SELECT tracking_number, count(*) AS n FROM stored GROUP BY tracking_number),
newkeys AS (SELECT tracking_number,
                   (SELECT max(shipment_id) FROM fact_shipment)
                   + row_number() OVER (ORDER BY first_at, tracking_number) AS shipment_id
            FROM (SELECT tracking_number, min(shipped_at) AS first_at FROM shipment_landing
                  WHERE tracking_number NOT IN (SELECT tracking_number FROM fact_shipment)
                  GROUP BY tracking_number)),
upd AS (SELECT w.tracking_number, 'update' AS action, s.shipment_id,
               coalesce(w.shipped_at, s.shipped_at) AS shipped_at,
               coalesce(w.delivered_at, s.delivered_at) AS delivered_at,
               coalesce(w.carrier_key, s.carrier_key) AS carrier_key,
               coalesce(w.origin_facility_key, s.origin_facility_key) AS origin_facility_key,
               coalesce(w.dest_facility_key, s.dest_facility_key) AS dest_facility_key,
               coalesce(w.service_key, s.service_key) AS service_key,
               coalesce(w.customer_key, s.customer_key) AS customer_key,
               coalesce(w.weight_grams, s.weight_grams) AS weight_grams,
               coalesce(w.declared_value, s.declared_value) AS declared_value,
               coalesce(w.shipping_cost, s.shipping_cost) AS shipping_cost,
               coalesce(w.zone_count, s.zone_count) AS zone_count,
               coalesce(w.status, s.status) AS status,
               s.shipped_at AS old_shipped_at
        FROM single w JOIN stored s ON s.tracking_number = w.tracking_number
        WHERE w.tracking_number IN (SELECT tracking_number FROM matches WHERE n = 1)),
ins AS (SELECT w.tracking_number, 'insert' AS action, k.shipment_id, w.shipped_at,
               w.delivered_at, w.carrier_key, w.origin_facility_key, w.dest_facility_key,
               w.service_key, w.customer_key, w.weight_grams, w.declared_value,
               w.shipping_cost, w.zone_count, w.status,
               CAST(NULL AS TIMESTAMP) AS old_shipped_at
        FROM single w JOIN newkeys k USING (tracking_number)
        WHERE w.tracking_number NOT IN (SELECT tracking_number FROM matches)
          AND w.status IS NOT NULL AND w.weight_grams IS NOT NULL
          AND w.declared_value IS NOT NULL AND w.zone_count IS NOT NULL),
applied AS (SELECT tracking_number, action, CAST(shipment_id AS BIGINT) AS shipment_id,
                   shipped_at, delivered_at,
                   CAST(strftime(shipped_at, '%Y%m%d') AS INTEGER) AS date_key, carrier_key,
                   origin_facility_key, dest_facility_key, service_key, customer_key,
                   weight_grams, declared_value, shipping_cost, zone_count, status,
                   old_shipped_at
            FROM (SELECT * FROM upd UNION ALL SELECT * FROM ins))"""

UPSERT_SHIPMENT_LANDING_SQL = f"""
WITH {UPSERT_CTES}
SELECT * EXCLUDE (old_shipped_at) FROM applied
"""

BILLING_ADJUSTMENTS_SQL = f"""
WITH {UPSERT_CTES},
charges AS (SELECT customer_key, date_trunc('month', shipped_at) AS ship_month, tracking_number,
                   shipping_cost AS new, NULL AS old FROM applied
            UNION ALL
            SELECT f.customer_key, date_trunc('month', f.shipped_at), f.tracking_number, NULL, f.shipping_cost
            FROM (SELECT DISTINCT * FROM fact_shipment) f JOIN applied a
              ON a.tracking_number = f.tracking_number AND a.action = 'update'),
parcels AS (SELECT customer_key, ship_month, tracking_number, max(new) AS new, max(old) AS old
            FROM charges GROUP BY ALL)
SELECT customer_key, CAST(ship_month AS DATE) AS ship_month, count(*) FILTER (WHERE old IS NULL) AS parcels_added,
       count(*) FILTER (WHERE new IS NULL) AS parcels_removed,
       count(*) FILTER (WHERE new <> old) AS parcels_repriced,
       CAST(sum(coalesce(new, 0) - coalesce(old, 0)) AS DECIMAL(20, 2)) AS adjustment
FROM parcels GROUP BY ALL
HAVING parcels_added + parcels_removed + parcels_repriced > 0
"""

_MERGED = f"""
{UPSERT_CTES},
merged AS (
  SELECT * FROM fact_shipment f WHERE NOT EXISTS (
    SELECT 1 FROM applied a WHERE a.action = 'update' AND a.shipment_id = f.shipment_id
      AND a.old_shipped_at = f.shipped_at)
  UNION ALL
  SELECT shipment_id, tracking_number, shipped_at, delivered_at, date_key, carrier_key,
         origin_facility_key, dest_facility_key, service_key, customer_key, weight_grams,
         declared_value, shipping_cost, zone_count, status FROM applied)"""


def _incremental() -> str:
    from waybill.operators.reports_sql import ROLLUP_CTE
    return (f"WITH {_MERGED}, parcels AS (SELECT DISTINCT * FROM merged), {ROLLUP_CTE} "
            "SELECT * FROM rollup")


INCREMENTAL_THROUGHPUT_REFRESH_SQL = _incremental()

_DIM_CHECKS = {
    "dim_date": ("date_key", "full_date",
                 "quarter BETWEEN 1 AND 4 AND month BETWEEN 1 AND 12 "
                 "AND day_of_month BETWEEN 1 AND 31 AND day_of_week BETWEEN 0 AND 6"),
    "dim_carrier": ("carrier_key", "carrier_code",
                    "transport_mode IN ('road', 'air', 'rail', 'sea')"),
    "dim_facility": ("facility_key", "facility_code",
                     "facility_type IN ('sort_center', 'delivery_station', 'hub', 'depot') "
                     "AND capacity_per_day > 0 AND length(country_code) = 2"),
    "dim_service_level": ("service_key", "service_code", "sla_hours > 0"),
    "dim_customer": ("customer_key", "customer_code",
                     "segment IN ('enterprise', 'mid_market', 'sme', 'marketplace') "
                     "AND length(country_code) = 2"),
}


def _dimension_load(table: str, key: str, code: str, rules: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d
        WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM {table}) x
                          WHERE x IS DISTINCT FROM d AND (x.{key} = d.{key} OR x.{code} = d.{code}))
          AND COLUMNS(*) IS NOT NULL AND coalesce({rules}, TRUE)) AS rows_written,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows"""


LOAD_DIMENSIONS_SQL = (
    "SELECT table_name, rows_read, rows_written, distinct_rows - rows_written AS rows_rejected "
    "FROM (" + " UNION ALL ".join(_dimension_load(t, *v) for t, v in _DIM_CHECKS.items()) + ")")


def _wrong(status: str, at: str) -> str:
    return (f"({status} IS NULL OR {status} NOT IN ('delivered', 'in_transit', 'delayed', 'lost', 'returned') "
            f"OR coalesce({at} < shipped_at, FALSE) OR ({status} = 'delivered' AND {at} IS NULL) "
            f"OR ({status} = 'in_transit' AND {at} IS NOT NULL))")


REPAIR_PARCELS_SQL = f"""
WITH p AS (SELECT DISTINCT shipment_id, shipped_at, status, delivered_at, lower(trim(status)) AS tidy FROM fact_shipment),
arrivals AS (SELECT p.shipment_id, p.shipped_at, min(s.scanned_at) AS arrived_at
             FROM p JOIN ({LOAD_SCANS_SQL}) s ON s.shipment_id = p.shipment_id AND s.scanned_at >= p.shipped_at
             WHERE s.scan_type = 'delivered' GROUP BY ALL),
steps AS (SELECT p.*, CASE WHEN NOT {_wrong('tidy', 'delivered_at')} THEN 1 WHEN arrived_at IS NOT NULL THEN 2
                           WHEN tidy = 'in_transit' THEN 3 ELSE 4 END AS step, arrived_at
          FROM p LEFT JOIN arrivals USING (shipment_id, shipped_at) WHERE {_wrong('status', 'delivered_at')}),
fixed AS (SELECT shipment_id, shipped_at, status AS old_status, CASE step WHEN 2 THEN 'delivered' ELSE tidy END AS new_status,
                 delivered_at AS old_delivered_at,
                 CASE step WHEN 2 THEN arrived_at WHEN 3 THEN NULL ELSE delivered_at END AS new_delivered_at FROM steps)
SELECT *, NOT {_wrong('new_status', 'new_delivered_at')} AS repaired FROM fixed
"""
