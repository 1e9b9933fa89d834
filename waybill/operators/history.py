"""Dimension change feeds: Type 2 histories, Type 1 updates, and facts judged as of a time.

A history is built from the current dimension row (the first version, from the
start of the calendar) followed by its changes in (valid_from, recorded_at,
change_id) order. Each attribute's value in a version is its last non-NULL value
up to that point, a running fill over a window per dimension key; changes that
share a valid_from collapse into one version, and a version equal to the one
before it is dropped. The windows hold one dimension key's changes each, so
they are as small as the change feed.

Facts meet a history with an equi-join on the dimension key plus a range
condition on the version's validity, so the history is the broadcast side and
its size is checked first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.exprs import exceeds_hours, rounded_ratio, ts
from waybill.operators.reports import daily_facility_throughput
from waybill.sources.star import Star

HISTORY_START = "2023-01-01 00:00:00"

FACILITY_ATTRS = ["facility_name", "facility_type", "city", "region", "capacity_per_day"]
SERVICE_ATTRS = ["service_name", "sla_hours", "is_express"]


def _code(c) -> F.Column:
    return F.upper(F.trim(c))


def _matched_changes(dim: DataFrame, changes: DataFrame, key: str, code: str,
                     attrs: list[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct changes split into those applying to a known dimension row and the rest."""
    codes = dim.select(key, _code(F.col(code)).alias("_code"))
    ch = changes.distinct().withColumn("_code", _code(F.col(code)))
    matched = ch.join(codes, "_code", "left")
    reason = F.when(F.col(key).isNull(), F.lit("unknown_code"))
    if "capacity_per_day" in attrs:
        reason = reason.when(F.col("capacity_per_day") <= 0, F.lit("capacity_not_positive"))
    tagged = matched.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).select(
        key, *attrs, "valid_from", "recorded_at", "change_id")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        *changes.columns, F.col("_reason").alias("reason"))
    return good, bad


def type2_history(dim: DataFrame, changes: DataFrame, key: str, code: str, attrs: list[str],
                  start: str = HISTORY_START) -> DataFrame:
    """One row per version of each dimension row with `valid_from` and `valid_to`."""
    good, _ = _matched_changes(dim, changes, key, code, attrs)
    first = dim.select(key, *attrs, ts(start).alias("valid_from"),
                       F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
                       F.lit(None).cast("int").alias("change_id"))
    events = first.unionByName(good)
    order = [F.col("valid_from"), F.col("recorded_at").asc_nulls_first(),
             F.col("change_id").asc_nulls_first()]
    upto = (Window.partitionBy(key).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    group = Window.partitionBy(key, "valid_from")
    filled = events.select(key, "valid_from",
                           *[F.last(a, ignorenulls=True).over(upto).alias(a) for a in attrs],
                           F.row_number().over(group.orderBy(*order)).alias("_pos"),
                           F.count(F.lit(1)).over(group).alias("_in_group"))
    # The last change of each valid_from carries the cumulative state of that version.
    versions = filled.where(F.col("_pos") == F.col("_in_group")).select(key, "valid_from", *attrs)
    by_time = Window.partitionBy(key).orderBy("valid_from")
    same = reduce(lambda a, b: a & b,
                  [F.lag(F.col(a)).over(by_time).eqNullSafe(F.col(a)) for a in attrs])
    kept = versions.withColumn("_same", F.coalesce(same, F.lit(False))).where(~F.col("_same"))
    return kept.select(key, "valid_from", *attrs,
                       F.lead("valid_from").over(by_time).alias("valid_to"))


def facility_history(star: Star) -> DataFrame:
    """Type 2 history of facilities, one row per version with its validity range."""
    dim = star.dim("dim_facility")
    h = type2_history(dim, star.table("facility_changes"), "facility_key", "facility_code",
                      FACILITY_ATTRS)
    fixed = dim.select("facility_key", "facility_code", "country_code")
    return (h.join(fixed, "facility_key")
            .select("facility_key", "facility_code", "facility_name", "facility_type", "city",
                    "region", "country_code", "capacity_per_day", "valid_from", "valid_to"))


def service_level_history(star: Star) -> DataFrame:
    """Type 2 history of service levels, one row per version with its validity range."""
    dim = star.dim("dim_service_level")
    h = type2_history(dim, star.table("service_level_changes"), "service_key", "service_code",
                      SERVICE_ATTRS)
    codes = dim.select("service_key", "service_code")
    return (h.join(codes, "service_key")
            .select("service_key", "service_code", "service_name", "sla_hours", "is_express",
                    "valid_from", "valid_to"))


def apply_facility_changes(star: Star, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Type 1 update: each facility with the changes in force before `as_of` applied,
    keys and codes unchanged and no history kept."""
    h = facility_history(star).where(F.col("valid_from") < ts(as_of))
    latest = h.groupBy("facility_key").agg(F.max("valid_from").alias("valid_from"))
    current = h.join(latest, ["facility_key", "valid_from"])
    return current.select("facility_key", "facility_code", "facility_name", "facility_type",
                          "city", "region", "country_code", "capacity_per_day")


def rejected_facility_changes(star: Star) -> DataFrame:
    """Changes that apply nothing, with the reason (unknown code or capacity not positive)."""
    _, bad = _matched_changes(star.dim("dim_facility"), star.table("facility_changes"),
                              "facility_key", "facility_code", FACILITY_ATTRS)
    return bad


def utilisation_at_capacity_in_force(star: Star) -> DataFrame:
    """Daily facility utilisation against the capacity in force that day and today's."""
    r = daily_facility_throughput(star)
    h = (facility_history(star).select("facility_key", "valid_from", "valid_to",
                                      F.col("capacity_per_day").alias("capacity_in_force")))
    day = F.col("full_date").cast("timestamp_ntz")
    j = r.join(h, (r["facility_key"] == h["facility_key"]) & (h["valid_from"] <= day)
               & (h["valid_to"].isNull() | (day < h["valid_to"])), "left").drop(h["facility_key"])
    return j.select(
        "facility_key", "full_date", "shipments_out",
        F.col("capacity_per_day").alias("capacity_today"), "capacity_in_force",
        rounded_ratio("shipments_out", "capacity_per_day", 4, precision=14)
        .alias("utilisation_today"),
        rounded_ratio("shipments_out", "capacity_in_force", 4, precision=14)
        .alias("utilisation_in_force"),
        (~F.col("capacity_per_day").eqNullSafe(F.col("capacity_in_force"))).alias("changed"),
    )


def sla_breaches_as_of_ship_time(star: Star, start="2025-07-01",
                                 end="2025-10-01") -> DataFrame:
    """Late parcels per carrier, judged against today's SLA and the SLA in force at
    ship time."""
    p = star.parcels_once(star.between("fact_shipment", start, end)
                         .where(F.col("delivered_at").isNotNull())
                         .select("shipment_id", "shipped_at", "delivered_at", "carrier_key",
                                 "service_key"))
    c = star.dim("dim_carrier").select("carrier_key", "carrier_code")
    s = star.dim("dim_service_level").select("service_key", "sla_hours")
    h = (service_level_history(star).select(
            F.col("service_key").alias("_hk"), "valid_from", "valid_to",
            F.col("sla_hours").alias("sla_at_ship")))
    j = p.join(c, "carrier_key").join(s, "service_key")
    j = j.join(h, (F.col("service_key") == F.col("_hk"))
               & (F.col("valid_from") <= F.col("shipped_at"))
               & (F.col("valid_to").isNull() | (F.col("shipped_at") < F.col("valid_to"))),
               "left")
    sla_then = F.coalesce(F.col("sla_at_ship"), F.col("sla_hours"))
    g = j.groupBy("carrier_code").agg(
        F.count_if(exceeds_hours("shipped_at", "delivered_at", "sla_hours"))
        .alias("breaches_current_sla"),
        F.count_if(exceeds_hours("shipped_at", "delivered_at", sla_then))
        .alias("breaches_sla_at_ship"))
    return (g.where((F.col("breaches_current_sla") > 0) | (F.col("breaches_sla_at_ship") > 0))
            .orderBy("carrier_code"))
