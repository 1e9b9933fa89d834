"""Applying landed parcel files to the parcel table as an idempotent upsert on tracking number.

Landing rows carry natural codes; they are resolved against the dimensions after
trimming and upper-casing. For each tracking number the valid version with the
latest (landed_at, batch_id) wins. A winner that matches exactly one stored
parcel updates it in place (its shipment_id is kept and NULL landing fields keep
the stored values); a winner that matches none is inserted with a new key above
the current maximum. Ambiguous winners and invalid rows are quarantined with a
reason, and nothing changes for them. Re-applying the same files yields the same
table, because every update is a pure function of the winning version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import day_key, month_start
from waybill.functions.numbering import consecutive_ids
from waybill.sources.star import Star, reliable_checkpoint

PARCEL_COLUMNS = S.column_names("fact_shipment")
ATTRIBUTES = ["shipped_at", "delivered_at", "carrier_key", "origin_facility_key",
              "dest_facility_key", "service_key", "customer_key", "weight_grams",
              "declared_value", "shipping_cost", "zone_count", "status"]
APPLIED_COLUMNS = ["tracking_number", "action", "shipment_id", "shipped_at", "delivered_at",
                   "date_key", "carrier_key", "origin_facility_key", "dest_facility_key",
                   "service_key", "customer_key", "weight_grams", "declared_value",
                   "shipping_cost", "zone_count", "status"]

# (landing code column, dimension, dimension code column, dimension key, resolved key column)
CODE_REFERENCES = (
    ("carrier_code", "dim_carrier", "carrier_code", "carrier_key", "carrier_key"),
    ("service_code", "dim_service_level", "service_code", "service_key", "service_key"),
    ("origin_facility_code", "dim_facility", "facility_code", "facility_key",
     "origin_facility_key"),
    ("dest_facility_code", "dim_facility", "facility_code", "facility_key", "dest_facility_key"),
    ("customer_code", "dim_customer", "customer_code", "customer_key", "customer_key"),
)


def normalise_code(c) -> F.Column:
    return F.upper(F.trim(c))


def normalised_codes(landing: DataFrame) -> DataFrame:
    """Landing rows with plain codes, so that versions that differ only in their case or blanks are equal."""
    return landing.withColumns({code: normalise_code(F.col(code)) for code, *_ in CODE_REFERENCES})


def resolve_landing(star: Star, landing: DataFrame) -> DataFrame:
    """Distinct landing rows with resolved keys and a list of validity problems."""
    rows = landing.distinct()
    problems = []
    for code, dim, dim_code, dim_key, key in CODE_REFERENCES:
        lookup = star.dim(dim).select(normalise_code(F.col(dim_code)).alias(f"_c_{key}"),
                                      F.col(dim_key).alias(key))
        rows = rows.withColumn(f"_n_{key}", normalise_code(F.col(code)))
        rows = rows.join(lookup, F.col(f"_n_{key}") == F.col(f"_c_{key}"), "left")
        problems.append(F.when(F.col(key).isNull(), F.lit(f"unknown_code:{code}")))
    problems.append(F.when(~F.coalesce(F.col("status").isin(*S.SHIPMENT_STATUSES), F.lit(False)),
                           F.lit("invalid_status")))
    keep = [c for c in S.column_names("shipment_landing")] + [r[4] for r in CODE_REFERENCES]
    return rows.select(*keep, F.filter(F.array(*problems), lambda x: x.isNotNull())
                       .alias("problems"))


def assign_surrogate_keys(landing: DataFrame, parcels: DataFrame) -> DataFrame:
    """New tracking numbers (on no stored parcel) with consecutive keys above the maximum.

    Ordered by each number's earliest landed ship time, then the number, so the
    keys do not depend on partitioning. Numbering is done range by range (see
    `consecutive_ids`), and the current maximum is a one-row aggregate.
    """
    new = (landing.groupBy("tracking_number").agg(F.min("shipped_at").alias("_first"))
           .join(parcels.select("tracking_number"), "tracking_number", "left_anti"))
    top = parcels.agg(F.coalesce(F.max("shipment_id"), F.lit(0)).alias("_k"))
    numbered = consecutive_ids(new.crossJoin(F.broadcast(top)), ["_first", "tracking_number"],
                               "shipment_id", start=F.col("_k") + 1)
    return numbered.select("tracking_number", "shipment_id")


def plan_upsert(star: Star, landing: DataFrame | None = None,
                keys: DataFrame | None = None) -> dict[str, DataFrame]:
    """The upsert as DataFrames: `applied` rows, the `merged` parcel table, `quarantine`,
    and `changes` (old and new facility-day of every applied parcel).

    `keys` (tracking_number, shipment_id) supplies the keys of new parcels; by
    default they are assigned with `assign_surrogate_keys`.
    """
    landing = landing if landing is not None else star.table("shipment_landing")
    parcels = star.table("fact_shipment")
    resolved = resolve_landing(star, landing)
    invalid = (resolved.where(F.size("problems") > 0)
               .select(*S.column_names("shipment_landing"),
                       F.array_join("problems", ",").alias("reason")))
    valid = resolved.where(F.size("problems") == 0).drop("problems")

    # Latest version per tracking number; several differing rows at that point are ambiguous.
    latest = valid.groupBy("tracking_number").agg(
        F.max(F.struct("landed_at", "batch_id")).alias("_latest"))
    at_latest = (valid.join(latest, "tracking_number")
                 .where(F.struct("landed_at", "batch_id") == F.col("_latest")).drop("_latest"))
    versions = at_latest.groupBy("tracking_number").agg(F.count(F.lit(1)).alias("_versions"))
    winners = at_latest.join(versions, "tracking_number")

    # Landed files name a small part of all parcels, and only these are compared with them. They are
    # kept, so that the results below don't search the whole parcel table once more each.
    landed = landing.select("tracking_number").distinct()
    stored = reliable_checkpoint(parcels.select(*PARCEL_COLUMNS).join(landed, "tracking_number", "left_semi")
                                 .dropDuplicates(["shipment_id", "shipped_at"]))
    matches = (stored.groupBy("tracking_number")
               .agg(F.count(F.lit(1)).alias("_matches")))
    winners = winners.join(matches, "tracking_number", "left").withColumn(
        "_matches", F.coalesce("_matches", F.lit(0)))

    ambiguous = winners.where((F.col("_versions") > 1) | (F.col("_matches") > 1))
    required_missing = F.filter(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c))
        for c in ("status", "weight_grams", "declared_value", "zone_count")]),
        lambda x: x.isNotNull())
    clear = winners.where((F.col("_versions") == 1) & (F.col("_matches") <= 1))
    inserts_missing = clear.where((F.col("_matches") == 0) & (F.size(required_missing) > 0))

    quarantine = invalid.unionByName(
        ambiguous.select(*S.column_names("shipment_landing"),
                         F.when(F.col("_versions") > 1, F.lit("conflicting_versions"))
                         .otherwise(F.lit("several_stored_parcels")).alias("reason"))
    ).unionByName(
        inserts_missing.select(*S.column_names("shipment_landing"),
                               F.concat(F.lit("missing:"), F.array_join(required_missing, ","))
                               .alias("reason")))

    # Updates: the one stored parcel with this tracking number, attributes overwritten.
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in PARCEL_COLUMNS])
    upd = (clear.where(F.col("_matches") == 1)
           .join(old, F.col("tracking_number") == F.col("_old_tracking_number")))
    updated = upd.select(
        "tracking_number", F.lit("update").alias("action"),
        F.col("_old_shipment_id").alias("shipment_id"),
        *[F.coalesce(F.col(c), F.col(f"_old_{c}")).alias(c) for c in ATTRIBUTES],
        F.col("_old_origin_facility_key").alias("_prev_origin"),
        F.col("_old_date_key").alias("_prev_date_key"),
        F.col("_old_shipped_at").alias("_prev_shipped_at"),
        "landed_at")

    # Inserts: new tracking numbers with every required field present.
    keys = keys if keys is not None else assign_surrogate_keys(landing, parcels)
    ins = (clear.where((F.col("_matches") == 0) & (F.size(required_missing) == 0))
           .join(keys, "tracking_number"))
    inserted = ins.select(
        "tracking_number", F.lit("insert").alias("action"), "shipment_id",
        *[F.col(c) for c in ATTRIBUTES],
        F.lit(None).cast("int").alias("_prev_origin"),
        F.lit(None).cast("int").alias("_prev_date_key"),
        F.lit(None).cast("timestamp_ntz").alias("_prev_shipped_at"),
        "landed_at")

    changed = updated.unionByName(inserted).withColumn("date_key", day_key("shipped_at"))
    applied = changed.select(*APPLIED_COLUMNS)

    replaced = changed.where(F.col("action") == "update").select(
        "shipment_id", F.col("_prev_shipped_at").alias("shipped_at"))
    untouched = parcels.select(*PARCEL_COLUMNS).join(replaced, ["shipment_id", "shipped_at"],
                                                     "left_anti")
    merged = untouched.unionByName(applied.select(*PARCEL_COLUMNS))
    changes = changed.select(
        "tracking_number", "action", "landed_at",
        F.col("_prev_origin").alias("old_origin_facility_key"),
        F.col("_prev_date_key").alias("old_date_key"),
        F.col("origin_facility_key").alias("new_origin_facility_key"),
        F.col("date_key").alias("new_date_key"))
    return {"applied": applied, "merged": merged, "quarantine": quarantine, "changes": changes,
            "landing": landing}


def billing_adjustments(star: Star) -> DataFrame:
    """What landed files change in merchants' invoices, by merchant and ship month.

    Every applied parcel has a new charge and, if it was stored before, an old one. A parcel whose
    merchant and month stay the same is repriced if its cost differs; otherwise it is removed
    where it was and added where it is. The adjustments sum to the change in total cost.
    """
    applied = plan_upsert(star, normalised_codes(star.table("shipment_landing")))["applied"]
    charge = [month_start("shipped_at").alias("ship_month"), "customer_key", "tracking_number"]
    new = applied.select(*charge, F.col("shipping_cost").alias("new"), F.lit(None).cast("decimal(10,2)").alias("old"))
    # An update has exactly one stored parcel of its tracking number.
    before = (star.parcels_once(star.table("fact_shipment").select("shipment_id", "shipped_at", "customer_key", "tracking_number", "shipping_cost"))
              .join(applied.where("action = 'update'").select("tracking_number"), "tracking_number", "left_semi")
              .select(*charge, F.lit(None).cast("decimal(10,2)").alias("new"), F.col("shipping_cost").alias("old")))
    parcels = (new.unionByName(before).groupBy("customer_key", "ship_month", "tracking_number")
               .agg(F.max("new").alias("new"), F.max("old").alias("old")))
    change = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    return (parcels.groupBy("customer_key", "ship_month")
            .agg(F.count_if(added).alias("parcels_added"), F.count_if(removed).alias("parcels_removed"),
                 F.count_if(F.col("new") != F.col("old")).alias("parcels_repriced"), F.sum(change).cast("decimal(20,2)").alias("adjustment"))
            .where("parcels_added + parcels_removed + parcels_repriced > 0"))


def with_ship_month(parcels: DataFrame) -> DataFrame:
    return parcels.withColumn("ship_month", month_start("shipped_at"))
