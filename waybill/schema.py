"""Declared schemas of the parcel star, with keys, rules and references kept as data.

Every load, check and conforming step reads these declarations instead of
repeating column lists, so a schema change is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
SHORT = T.ShortType()
LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DIM_DATE = _struct(
    ("date_key", INT), ("full_date", DATE), ("year", SHORT), ("quarter", SHORT),
    ("month", SHORT), ("month_name", STR), ("day_of_month", SHORT), ("day_of_week", SHORT),
    ("day_name", STR), ("week_of_year", SHORT), ("is_weekend", BOOL), ("is_peak_season", BOOL),
)
DIM_CARRIER = _struct(
    ("carrier_key", INT), ("carrier_code", STR), ("carrier_name", STR),
    ("transport_mode", STR), ("is_active", BOOL),
)
DIM_FACILITY = _struct(
    ("facility_key", INT), ("facility_code", STR), ("facility_name", STR), ("facility_type", STR),
    ("city", STR), ("region", STR), ("country_code", STR), ("capacity_per_day", INT),
)
DIM_SERVICE_LEVEL = _struct(
    ("service_key", INT), ("service_code", STR), ("service_name", STR),
    ("sla_hours", INT), ("is_express", BOOL),
)
DIM_CUSTOMER = _struct(
    ("customer_key", INT), ("customer_code", STR), ("customer_name", STR),
    ("segment", STR), ("country_code", STR), ("onboarded_date", DATE),
)
FACT_SHIPMENT = _struct(
    ("shipment_id", LONG), ("tracking_number", STR), ("shipped_at", TS), ("delivered_at", TS),
    ("date_key", INT), ("carrier_key", INT), ("origin_facility_key", INT),
    ("dest_facility_key", INT), ("service_key", INT), ("customer_key", INT),
    ("weight_grams", INT), ("declared_value", T.DecimalType(12, 2)),
    ("shipping_cost", T.DecimalType(10, 2)), ("zone_count", SHORT), ("status", STR),
)
FACT_SCAN_EVENT = _struct(
    ("scan_id", LONG), ("shipment_id", LONG), ("scanned_at", TS), ("facility_key", INT),
    ("scan_type", STR), ("scan_sequence", SHORT),
)
SHIPMENT_LANDING = _struct(
    ("batch_id", LONG), ("landed_at", TS), ("tracking_number", STR), ("shipped_at", TS),
    ("delivered_at", TS), ("status", STR), ("carrier_code", STR), ("service_code", STR),
    ("origin_facility_code", STR), ("dest_facility_code", STR), ("customer_code", STR),
    ("weight_grams", INT), ("declared_value", T.DecimalType(12, 2)),
    ("shipping_cost", T.DecimalType(10, 2)), ("zone_count", SHORT),
)
SERVICE_LEVEL_CHANGES = _struct(
    ("change_id", INT), ("service_code", STR), ("service_name", STR), ("sla_hours", INT),
    ("is_express", BOOL), ("valid_from", TS), ("recorded_at", TS),
)
FACILITY_CHANGES = _struct(
    ("change_id", INT), ("facility_code", STR), ("facility_name", STR), ("facility_type", STR),
    ("city", STR), ("region", STR), ("capacity_per_day", INT), ("valid_from", TS),
    ("recorded_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_carrier": DIM_CARRIER,
    "dim_facility": DIM_FACILITY,
    "dim_service_level": DIM_SERVICE_LEVEL,
    "dim_customer": DIM_CUSTOMER,
    "fact_shipment": FACT_SHIPMENT,
    "fact_scan_event": FACT_SCAN_EVENT,
    "shipment_landing": SHIPMENT_LANDING,
    "service_level_changes": SERVICE_LEVEL_CHANGES,
    "facility_changes": FACILITY_CHANGES,
}

DIMENSIONS = ("dim_date", "dim_carrier", "dim_facility", "dim_service_level", "dim_customer")

# Declared defaults for columns an incoming file may omit.
DEFAULTS: dict[str, dict[str, object]] = {"dim_carrier": {"is_active": True}}

# Primary key of each table; the facts key on (id, time) because they are month-partitioned.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key",),
    "dim_carrier": ("carrier_key",),
    "dim_facility": ("facility_key",),
    "dim_service_level": ("service_key",),
    "dim_customer": ("customer_key",),
    "fact_shipment": ("shipment_id", "shipped_at"),
    "fact_scan_event": ("scan_id", "scanned_at"),
}

# Other columns that must be unique within a dimension.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("full_date",),
    "dim_carrier": ("carrier_code",),
    "dim_facility": ("facility_code",),
    "dim_service_level": ("service_code",),
    "dim_customer": ("customer_code",),
}

# Columns that may hold NULL; every other declared column is required.
NULLABLE: dict[str, tuple[str, ...]] = {"fact_shipment": ("delivered_at",)}

# Time column and id column that identify a fact row in reports.
FACT_ID_TIME: dict[str, tuple[str, str]] = {
    "fact_shipment": ("shipment_id", "shipped_at"),
    "fact_scan_event": ("scan_id", "scanned_at"),
}

# Allowed values of the enumerated text columns.
SHIPMENT_STATUSES = ("delivered", "in_transit", "delayed", "lost", "returned")
SCAN_TYPES = ("accepted", "departed", "arrived", "out_for_delivery", "delivered", "exception")
TRANSPORT_MODES = ("road", "air", "rail", "sea")
FACILITY_TYPES = ("sort_center", "delivery_station", "hub", "depot")
SEGMENTS = ("enterprise", "mid_market", "sme", "marketplace")

# Row rules as (name, SQL predicate). A rule fails only when it evaluates to false.
RULES: dict[str, tuple[tuple[str, str], ...]] = {
    "dim_date": (
        ("quarter_range", "quarter BETWEEN 1 AND 4"),
        ("month_range", "month BETWEEN 1 AND 12"),
        ("day_of_month_range", "day_of_month BETWEEN 1 AND 31"),
        ("day_of_week_range", "day_of_week BETWEEN 0 AND 6"),
    ),
    "dim_carrier": (
        ("transport_mode_allowed", "transport_mode IN ('road', 'air', 'rail', 'sea')"),
    ),
    "dim_facility": (
        ("facility_type_allowed",
         "facility_type IN ('sort_center', 'delivery_station', 'hub', 'depot')"),
        ("capacity_positive", "capacity_per_day > 0"),
        ("country_code_length", "char_length(country_code) = 2"),
    ),
    "dim_service_level": (("sla_hours_positive", "sla_hours > 0"),),
    "dim_customer": (
        ("segment_allowed", "segment IN ('enterprise', 'mid_market', 'sme', 'marketplace')"),
        ("country_code_length", "char_length(country_code) = 2"),
    ),
    "fact_shipment": (
        ("weight_positive", "weight_grams > 0"),
        ("declared_value_nonnegative", "declared_value >= 0"),
        ("cost_nonnegative", "shipping_cost >= 0"),
        ("zone_positive", "zone_count > 0"),
        ("status_allowed",
         "status IN ('delivered', 'in_transit', 'delayed', 'lost', 'returned')"),
        ("delivery_not_before_ship", "delivered_at IS NULL OR delivered_at >= shipped_at"),
    ),
    "fact_scan_event": (
        ("sequence_positive", "scan_sequence > 0"),
        ("scan_type_allowed",
         "scan_type IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered', "
         "'exception')"),
    ),
}

# Foreign keys as (column, dimension, dimension key).
REFERENCES: dict[str, tuple[tuple[str, str, str], ...]] = {
    "fact_shipment": (
        ("date_key", "dim_date", "date_key"),
        ("carrier_key", "dim_carrier", "carrier_key"),
        ("origin_facility_key", "dim_facility", "facility_key"),
        ("dest_facility_key", "dim_facility", "facility_key"),
        ("service_key", "dim_service_level", "service_key"),
        ("customer_key", "dim_customer", "customer_key"),
    ),
    "fact_scan_event": (("facility_key", "dim_facility", "facility_key"),),
}

# Month-partitioned facts: time column, partition column, and the declared month range.
# Scans get three more months than parcels because they trail them.
MONTHLY: dict[str, tuple[str, str]] = {
    "fact_shipment": ("shipped_at", "ship_month"),
    "fact_scan_event": ("scanned_at", "scan_month"),
}
DECLARED_MONTHS: dict[str, tuple[str, int]] = {
    "fact_shipment": ("2023-01-01", 36),
    "fact_scan_event": ("2023-01-01", 39),
}


def required_columns(table: str) -> list[str]:
    """Declared columns of a table that may not hold NULL."""
    nullable = set(NULLABLE.get(table, ()))
    return [f.name for f in SCHEMAS[table].fields if f.name not in nullable]


def column_names(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
