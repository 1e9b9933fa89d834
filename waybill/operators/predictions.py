"""What to expect: facility volumes in the coming quarter, late parcels, and delivery times.

All learn from counts that Spark gathers in one pass over the parcels known at the cutoff, so
what leaves the fact table has a row for each facility, kind of day or kind of parcel, and never
one for each parcel. Nothing shipped on or after the cutoff has a part in what is learned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.exprs import MICROS_PER_HOUR, exceeds_hours, micros_between, ts
from waybill.sources.star import Star

# Whole weeks, and two peak seasons: what the shape of a week and a year is learned from.
SEASON_DAYS = 728
# The last days tell how far the present level is from that.
LEVEL_DAYS = 182


def facility_volume_forecast(star: Star, cutoff: str = "2025-10-01", days: int = 92) -> DataFrame:
    """Expected outgoing parcels of every facility on each of the `days` from the cutoff on.

    A day's volume over all facilities depends on its weekday and on whether it is in the peak
    season; a facility has a steady share of it, and the network grows or shrinks as a whole.
    Single facilities have few parcels a day, so these pooled counts err less than a facility's
    own count of a year ago. A facility without parcels is expected to have none.
    """
    first = dt.date.fromisoformat(cutoff)
    start = first - dt.timedelta(days=SEASON_DAYS)
    parcels = star.parcels_once(star.between("fact_shipment", start, first).select("shipment_id", "shipped_at", "origin_facility_key"))
    # At most SEASON_DAYS rows for each facility.
    sent = parcels.groupBy(F.to_date("shipped_at").alias("full_date"), "origin_facility_key").agg(F.count("*").alias("n"))
    facilities = star.dim("dim_facility").select("facility_key")
    known = sent.join(facilities, sent["origin_facility_key"] == F.col("facility_key")).drop("origin_facility_key")

    calendar = star.dim("dim_date").select("full_date", "day_of_week", "is_peak_season")
    past = calendar.where((F.col("full_date") >= F.lit(start)) & (F.col("full_date") < F.lit(first)))
    daily = past.join(known.groupBy("full_date").agg(F.sum("n").alias("n")), "full_date", "left").fillna(0, ["n"])
    kinds = daily.groupBy("day_of_week", "is_peak_season").agg(F.avg("n").alias("usual"))
    recent = daily.where(F.col("full_date") >= F.lit(first - dt.timedelta(days=LEVEL_DAYS)))
    level = (recent.join(kinds, ["day_of_week", "is_peak_season"])
             .agg(F.coalesce(F.sum("n") / F.nullif(F.sum("usual"), F.lit(0.0)), F.lit(1.0)).alias("level")))
    total = known.agg(F.sum("n").alias("total"))
    shares = (known.groupBy("facility_key").agg(F.sum("n").alias("n")).crossJoin(total)
              .select("facility_key", (F.col("n") / F.col("total")).alias("share")))

    coming = calendar.where((F.col("full_date") >= F.lit(first)) & (F.col("full_date") < F.lit(first + dt.timedelta(days=days))))
    expected = coming.join(kinds, ["day_of_week", "is_peak_season"], "left").crossJoin(level)
    # The result itself has a row for each facility and day.
    return (facilities.join(shares, "facility_key", "left").crossJoin(F.broadcast(expected))
            .select("facility_key", F.col("full_date").alias("forecast_date"),
                    F.coalesce(F.col("share") * F.col("usual") * F.col("level"), F.lit(0.0)).alias("expected_parcels")))


# From coarse to fine: what a parcel's risk depends on, as known when it ships.
RISK_LEVELS = ("service_key", "carrier_key", "zone_count")
# A group's own rate counts as much as the coarser group's when it has this many parcels.
RISK_WEIGHT = 200.0


def late_delivery_risk(star: Star, cutoff: str = "2025-10-01") -> DataFrame:
    """The probability that each parcel shipped since the cutoff misses its promised time.

    Learned from parcels both shipped and delivered before the cutoff: the share of late ones of
    the same service, refined by carrier and then by zones. Each rate is drawn towards that of the
    coarser group, so that small groups don't stand out by chance, and a parcel with a missing or
    unknown key gets the rate of the last group that is known.
    """
    services = star.dim("dim_service_level").select("service_key", "sla_hours")
    columns = ["shipment_id", "shipped_at", *RISK_LEVELS]
    past = star.parcels_once(star.between("fact_shipment", "1900-01-01", cutoff).where(F.col("delivered_at") < ts(cutoff))
                             .select(*columns, "delivered_at"))
    outcomes = past.join(services, "service_key").withColumn("late", exceeds_hours("shipped_at", "delivered_at", "sla_hours").cast("long"))
    # One row for each combination of keys.
    counts = outcomes.groupBy(*RISK_LEVELS).agg(F.count("*").alias("n"), F.sum("late").alias("late"))

    sums = [F.sum("n").alias("n"), F.sum("late").alias("late")]
    rates = counts.agg(*sums).select(F.coalesce(F.col("late") / F.nullif("n", F.lit(0)), F.lit(0.5)).alias("rate_0"))
    scored = star.parcels_once(star.between("fact_shipment", cutoff, "9999-12-31").select(*columns)).crossJoin(F.broadcast(rates))
    rate = F.col("rate_0")
    for i in range(1, len(RISK_LEVELS) + 1):
        keys = list(RISK_LEVELS[:i])
        scored = scored.join(counts.groupBy(*keys).agg(F.sum("n").alias(f"n_{i}"), F.sum("late").alias(f"late_{i}")), keys, "left")
        n, late = F.coalesce(f"n_{i}", F.lit(0)), F.coalesce(f"late_{i}", F.lit(0))
        rate = (late + RISK_WEIGHT * rate) / (n + RISK_WEIGHT)
    promised = F.timestamp_add("MICROSECOND", F.col("sla_hours").cast("long") * MICROS_PER_HOUR, F.col("shipped_at"))
    return (scored.join(services, "service_key", "left")
            .select("shipment_id", "shipped_at", promised.cast("timestamp_ntz").alias("promised_by"), rate.alias("late_probability")))


# From coarse to fine: what the time left depends on, as known when a parcel is scanned.
PROGRESS_LEVELS = ("scan_type", "scan_sequence", "pace", "service_key")
# Bands of the time since shipping, each this many times as long as the one before it.
PACE_STEP = 1.65
# A group's own mean counts as much as the coarser group's when it has this many scans.
PROGRESS_WEIGHT = 20.0


def delivery_eta(star: Star, cutoff: str = "2025-10-01") -> DataFrame:
    """When each parcel shipped since the cutoff will arrive, estimated anew at each of its scans.

    The estimate is the mean time from such a scan to delivery, over parcels both shipped and
    delivered before the cutoff. Scans are alike in their type, then in their place in the journey,
    then in the time since shipping, then in the service; each mean is drawn towards that of the
    coarser group. A scan unlike any known one gets the mean of the last group that is known, and
    its own time if nothing can be learned. Only the scan itself and what was known when the parcel
    was shipped have a part in its estimate.
    """
    scans = (star.table("fact_scan_event").where("scan_type <> 'delivered'")
             .select("scan_id", "scanned_at", "shipment_id", "scan_type", "scan_sequence"))
    since = F.greatest(micros_between("shipped_at", "scanned_at") / MICROS_PER_HOUR, F.lit(0.0))
    pace = F.floor(F.log1p(since) / F.log(F.lit(PACE_STEP))).alias("pace")
    keys = ["scan_id", "scanned_at", "shipment_id", "shipped_at"]
    parcel = ["shipment_id", "shipped_at", "service_key"]

    past = star.between("fact_shipment", "1900-01-01", cutoff).where(F.col("delivered_at") < ts(cutoff))
    seen = (star.scans_once(scans.where(F.col("scanned_at") < ts(cutoff)))
            .join(star.parcels_once(past.select(*parcel, "delivered_at")), "shipment_id").where("scanned_at between shipped_at and delivered_at"))
    # One row for each combination of the levels.
    counts = (seen.select("scan_type", "scan_sequence", pace, "service_key", micros_between("scanned_at", "delivered_at").alias("left"))
              .groupBy(*PROGRESS_LEVELS).agg(F.count("*").alias("n"), F.sum("left").alias("left")))

    new = star.parcels_once(star.between("fact_shipment", cutoff, "9999-12-31").select(*parcel))
    scored = star.scans_once(scans).join(new, "shipment_id").select(*keys, "scan_type", "scan_sequence", pace, "service_key")
    overall = counts.agg(F.coalesce(F.sum("left") / F.sum("n"), F.lit(0.0)).alias("left_0"))
    scored, left = scored.crossJoin(F.broadcast(overall)), F.col("left_0")
    for i in range(1, len(PROGRESS_LEVELS) + 1):
        level = list(PROGRESS_LEVELS[:i])
        scored = scored.join(counts.groupBy(*level).agg(F.sum("n").alias(f"n_{i}"), F.sum("left").alias(f"left_{i}")), level, "left")
        left = (F.coalesce(f"left_{i}", F.lit(0)) + PROGRESS_WEIGHT * left) / (F.coalesce(f"n_{i}", F.lit(0)) + PROGRESS_WEIGHT)
    expected = F.timestamp_add("MICROSECOND", left.cast("long"), F.col("scanned_at"))
    return scored.select("scan_id", "scanned_at", "shipment_id", "shipped_at", expected.cast("timestamp_ntz").alias("expected_at"))
