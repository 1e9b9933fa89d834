"""Independent SQL (DuckDB dialect) for the data-quality checks, used by the tests as oracles."""

from __future__ import annotations

from waybill.operators.reports_sql import PARCELS, ROLLUP_CTE, SCANS

ORPHAN_CARRIERS_SQL = f"""
WITH {PARCELS}
SELECT p.shipment_id, p.shipped_at, p.carrier_key FROM parcels p
WHERE NOT EXISTS (SELECT 1 FROM dim_carrier c WHERE c.carrier_key = p.carrier_key)
"""

ORPHAN_SCANS_SQL = f"""
WITH {SCANS}
SELECT s.scan_id, s.scanned_at, s.shipment_id FROM scans s
WHERE NOT EXISTS (SELECT 1 FROM fact_shipment p WHERE p.shipment_id = s.shipment_id)
"""

NEGATIVE_TRANSIT_SQL = f"""
WITH {PARCELS}
SELECT shipment_id, shipped_at, delivered_at,
       -((epoch_us(shipped_at) - epoch_us(delivered_at)) // 1000000) AS transit_seconds
FROM parcels WHERE delivered_at < shipped_at
"""

STATUS_MISMATCH_SQL = f"""
WITH {PARCELS}
SELECT shipment_id, shipped_at, status, delivered_at,
       CASE WHEN status = 'delivered' THEN 'delivered_without_time'
            ELSE 'in_transit_with_time' END AS problem
FROM parcels
WHERE (status = 'delivered' AND delivered_at IS NULL)
   OR (status = 'in_transit' AND delivered_at IS NOT NULL)
"""

DUPLICATE_TRACKING_SQL = f"""
WITH {PARCELS}
SELECT tracking_number, count(*) AS parcels FROM parcels GROUP BY tracking_number
HAVING count(*) > 1
"""

SEQUENCE_GAPS_SQL = f"""
WITH {SCANS}
SELECT shipment_id, count(*) AS scans, min(scan_sequence) AS min_sequence,
       max(scan_sequence) AS max_sequence, count(DISTINCT scan_sequence) AS distinct_sequences
FROM scans WHERE shipment_id % 997 = 0 GROUP BY shipment_id
HAVING min(scan_sequence) <> 1 OR max(scan_sequence) <> count(*)
"""

DATE_KEY_MISMATCH_SQL = f"""
WITH {PARCELS}
SELECT shipment_id, shipped_at, date_key,
       CAST(strftime(shipped_at, '%Y%m%d') AS INTEGER) AS expected_date_key
FROM parcels WHERE date_key <> CAST(strftime(shipped_at, '%Y%m%d') AS INTEGER)
"""

# A freshly computed rollup is never stale, so the check returns no row.
ROLLUP_STALENESS_SQL = f"""
WITH {PARCELS}, {ROLLUP_CTE},
a AS (SELECT count(*) AS rollup_rows FROM rollup),
b AS (SELECT count(*) AS source_pairs FROM (SELECT DISTINCT p.origin_facility_key, d.full_date
      FROM parcels p JOIN dim_date d ON p.date_key = d.date_key))
SELECT rollup_rows, source_pairs, abs(rollup_rows - source_pairs) AS gap FROM a, b
WHERE rollup_rows <> source_pairs
"""

_SHIP_REF = "'fact_shipment' AS table_name, shipment_id AS row_id, shipped_at AS row_time"
_SCAN_REF = "'fact_scan_event' AS table_name, scan_id AS row_id, scanned_at AS row_time"

NULL_VIOLATIONS_SQL = f"""
WITH {PARCELS}, {SCANS},
ship AS (UNPIVOT (SELECT {_SHIP_REF},
           shipment_id IS NULL AS shipment_id, tracking_number IS NULL AS tracking_number,
           shipped_at IS NULL AS shipped_at, date_key IS NULL AS date_key,
           carrier_key IS NULL AS carrier_key, origin_facility_key IS NULL AS origin_facility_key,
           dest_facility_key IS NULL AS dest_facility_key, service_key IS NULL AS service_key,
           customer_key IS NULL AS customer_key, weight_grams IS NULL AS weight_grams,
           declared_value IS NULL AS declared_value, shipping_cost IS NULL AS shipping_cost,
           zone_count IS NULL AS zone_count, status IS NULL AS status FROM parcels)
         ON COLUMNS(* EXCLUDE (table_name, row_id, row_time)) INTO NAME column_name VALUE is_null),
scan AS (UNPIVOT (SELECT {_SCAN_REF},
           scan_id IS NULL AS scan_id, shipment_id IS NULL AS shipment_id,
           scanned_at IS NULL AS scanned_at, facility_key IS NULL AS facility_key,
           scan_type IS NULL AS scan_type, scan_sequence IS NULL AS scan_sequence FROM scans)
         ON COLUMNS(* EXCLUDE (table_name, row_id, row_time)) INTO NAME column_name VALUE is_null)
SELECT table_name, row_id, row_time, column_name FROM ship WHERE is_null
UNION ALL
SELECT table_name, row_id, row_time, column_name FROM scan WHERE is_null
"""

RULE_VIOLATIONS_SQL = f"""
WITH {PARCELS}, {SCANS}
SELECT {_SHIP_REF}, 'weight_positive' AS rule FROM parcels WHERE NOT (weight_grams > 0)
UNION ALL SELECT {_SHIP_REF}, 'declared_value_nonnegative' FROM parcels WHERE NOT (declared_value >= 0)
UNION ALL SELECT {_SHIP_REF}, 'cost_nonnegative' FROM parcels WHERE NOT (shipping_cost >= 0)
UNION ALL SELECT {_SHIP_REF}, 'zone_positive' FROM parcels WHERE NOT (zone_count > 0)
UNION ALL SELECT {_SHIP_REF}, 'status_allowed' FROM parcels
  WHERE NOT (status IN ('delivered', 'in_transit', 'delayed', 'lost', 'returned'))
UNION ALL SELECT {_SHIP_REF}, 'delivery_not_before_ship' FROM parcels
  WHERE NOT (delivered_at IS NULL OR delivered_at >= shipped_at)
UNION ALL SELECT {_SCAN_REF}, 'sequence_positive' FROM scans WHERE NOT (scan_sequence > 0)
UNION ALL SELECT {_SCAN_REF}, 'scan_type_allowed' FROM scans
  WHERE NOT (scan_type IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered',
                           'exception'))
"""

KEY_VIOLATIONS_SQL = """
WITH s AS (SELECT shipment_id, shipped_at, count(*) AS copies FROM fact_shipment GROUP BY ALL),
sd AS (SELECT shipment_id, shipped_at, count(*) AS versions
       FROM (SELECT DISTINCT * FROM fact_shipment) GROUP BY ALL),
c AS (SELECT scan_id, scanned_at, count(*) AS copies FROM fact_scan_event GROUP BY ALL),
cd AS (SELECT scan_id, scanned_at, count(*) AS versions
       FROM (SELECT DISTINCT * FROM fact_scan_event) GROUP BY ALL)
SELECT 'fact_shipment' AS table_name, s.shipment_id AS row_id, s.shipped_at AS row_time,
       s.copies, sd.versions = 1 AS identical
FROM s JOIN sd ON s.shipment_id IS NOT DISTINCT FROM sd.shipment_id
  AND s.shipped_at IS NOT DISTINCT FROM sd.shipped_at WHERE s.copies > 1
UNION ALL
SELECT 'fact_scan_event', c.scan_id, c.scanned_at, c.copies, cd.versions = 1
FROM c JOIN cd ON c.scan_id IS NOT DISTINCT FROM cd.scan_id
  AND c.scanned_at IS NOT DISTINCT FROM cd.scanned_at WHERE c.copies > 1
"""


def _fk(ref: str, col: str, dim: str, key: str, src: str) -> str:
    return (f"SELECT {ref}, '{col}' AS column_name, CAST({col} AS INTEGER) AS unresolved_key "
            f"FROM {src} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {dim})")


FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH {PARCELS}, {SCANS}
{_fk(_SHIP_REF, 'date_key', 'dim_date', 'date_key', 'parcels')}
UNION ALL {_fk(_SHIP_REF, 'carrier_key', 'dim_carrier', 'carrier_key', 'parcels')}
UNION ALL {_fk(_SHIP_REF, 'origin_facility_key', 'dim_facility', 'facility_key', 'parcels')}
UNION ALL {_fk(_SHIP_REF, 'dest_facility_key', 'dim_facility', 'facility_key', 'parcels')}
UNION ALL {_fk(_SHIP_REF, 'service_key', 'dim_service_level', 'service_key', 'parcels')}
UNION ALL {_fk(_SHIP_REF, 'customer_key', 'dim_customer', 'customer_key', 'parcels')}
UNION ALL {_fk(_SCAN_REF, 'facility_key', 'dim_facility', 'facility_key', 'scans')}
"""

# The gate over the raw tables with a freshly published rollup (staleness 0).
QUALITY_GATE_SQL = f"""
WITH c AS (
  SELECT 'orphan_carriers' AS check_name, (SELECT count(*) FROM ({ORPHAN_CARRIERS_SQL})) AS v
  UNION ALL SELECT 'orphan_scans', (SELECT count(*) FROM ({ORPHAN_SCANS_SQL}))
  UNION ALL SELECT 'negative_transit', (SELECT count(*) FROM ({NEGATIVE_TRANSIT_SQL}))
  UNION ALL SELECT 'status_mismatch', (SELECT count(*) FROM ({STATUS_MISMATCH_SQL}))
  UNION ALL SELECT 'duplicate_tracking', (SELECT count(*) FROM ({DUPLICATE_TRACKING_SQL}))
  UNION ALL SELECT 'sequence_gaps', (SELECT count(*) FROM ({SEQUENCE_GAPS_SQL}))
  UNION ALL SELECT 'date_key_mismatch', (SELECT count(*) FROM ({DATE_KEY_MISMATCH_SQL}))
  UNION ALL SELECT 'rollup_staleness', 0)
SELECT check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM c
"""
