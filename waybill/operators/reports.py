"""Analytical reports and lookups over the parcel fact and the daily facility rollup.

Each report is a lazy DataFrame. The common shape is: filter and prune the
fact at the Parquet scan, drop repeated rows, join the small dimensions by
broadcast, aggregate (partial aggregation runs before the shuffle), then do
any window or ranking work on the already aggregated rows.

De-duplication shuffles on the near-unique parcel key rather than on the report's
grouping keys, so a carrier or facility that holds most of the parcels never
lands in a single task; the second shuffle then carries only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.exprs import (
    MICROS_PER_HOUR,
    exceeds_hours,
    micros_between,
    month_start,
    rounded_ratio,
    unscaled,
)
from waybill.sources.star import Star

FAILED_STATUSES = ("lost", "returned")


def _parcels(star: Star, *cols: str, where=None, between=None) -> DataFrame:
    """De-duplicated parcels restricted by `where` and ship time, carrying only `cols` plus the key."""
    df = star.between("fact_shipment", *between) if between else star.table("fact_shipment")
    if where is not None:
        df = df.where(where)
    keep = list(dict.fromkeys(["shipment_id", "shipped_at", *cols]))
    return star.parcels_once(df.select(*keep))


# --------------------------------------------------------------------------- rollup

ROLLUP_COLUMNS = [
    "full_date", "year", "month", "is_peak_season", "facility_key", "facility_code",
    "facility_name", "region", "capacity_per_day", "shipments_out", "delivered", "delayed",
    "failed", "revenue", "total_weight_kg", "capacity_utilisation",
]


def daily_facility_throughput(star: Star) -> DataFrame:
    """The daily rollup: per origin facility and ship day, counts by outcome, revenue,
    weight and capacity utilisation.

    Aggregation runs on the fact's keys first; the day and facility attributes are
    joined onto the aggregated rows, which are far fewer than the parcels.
    """
    p = _parcels(star, "date_key", "origin_facility_key", "status", "shipping_cost",
                 "weight_grams")
    status = F.col("status")
    daily = p.groupBy("date_key", "origin_facility_key").agg(
        F.count(F.lit(1)).alias("shipments_out"),
        F.count_if(status == "delivered").alias("delivered"),
        F.count_if(status == "delayed").alias("delayed"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("failed"),
        F.sum("shipping_cost").alias("revenue"),
        F.sum(F.col("weight_grams").cast("long")).alias("weight_grams"),
    )
    d = star.dim("dim_date").select("date_key", "full_date", "year", "month", "is_peak_season")
    f = star.dim("dim_facility").select(
        F.col("facility_key").alias("origin_facility_key"), "facility_key", "facility_code",
        "facility_name", "region", "capacity_per_day")
    out = daily.join(d, "date_key").join(f, "origin_facility_key")
    return out.select(
        "full_date", "year", "month", "is_peak_season", "facility_key", "facility_code",
        "facility_name", "region", "capacity_per_day", "shipments_out", "delivered", "delayed",
        "failed",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        (F.col("weight_grams").cast("decimal(20,0)") / F.lit(1000))
        .cast("decimal(20,3)").alias("total_weight_kg"),
        rounded_ratio("shipments_out", "capacity_per_day", 4, precision=14)
        .alias("capacity_utilisation"),
    )


def facility_utilisation(rollup: DataFrame, year: int = 2025, limit: int = 20) -> DataFrame:
    """Mean, median and 95th percentile daily utilisation and failure rate of the busiest
    facility names in a year, from the daily rollup.

    Groups are (region, facility_name) over one year of rollup rows, so each
    group holds at most one row per day per facility of that name; Spark's
    exact `percentile` aggregate is bounded here. Its double result is cast to
    decimal(18,10) before rounding, which removes binary error from the
    interpolation of four-place inputs.
    """
    r = rollup.where(F.col("year") == year)
    util = F.col("capacity_utilisation")
    g = r.groupBy("region", "facility_name").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.sum(util).alias("util_sum"),
        F.percentile(util.cast("double"), F.array(F.lit(0.5), F.lit(0.95))).alias("pcts"),
        F.sum("shipments_out").alias("total_shipments"),
        F.sum("failed").alias("failed"),
    )

    def pct(c):
        return F.round(c.cast("decimal(18,10)") * F.lit(100), 1).cast("decimal(12,1)")

    out = g.select(
        "region", "facility_name", "days_observed",
        rounded_ratio(unscaled("util_sum", 4), F.col("days_observed") * 10000, 1,
                      factor=100, precision=12).alias("avg_utilisation_pct"),
        pct(F.col("pcts")[0]).alias("median_utilisation_pct"),
        pct(F.col("pcts")[1]).alias("p95_utilisation_pct"),
        F.col("total_shipments").cast("long").alias("total_shipments"),
        rounded_ratio("failed", "total_shipments", 3, factor=100, precision=12)
        .alias("failure_rate_pct"),
    )
    return out.orderBy(F.col("avg_utilisation_pct").desc_nulls_last(), "region",
                       "facility_name").limit(limit)


def peak_season_effect(rollup: DataFrame) -> DataFrame:
    """Peak-season against normal daily volume and delay rate per region, over all years.

    One pass over the rollup with conditional sums; means are per facility-day
    row and the multiplier divides the unrounded means.
    """
    peak = F.col("is_peak_season")
    normal = ~F.col("is_peak_season")
    g = rollup.groupBy("region").agg(
        F.count_if(peak).alias("n_peak"),
        F.count_if(normal).alias("n_normal"),
        F.sum(F.when(peak, F.col("shipments_out"))).alias("out_peak"),
        F.sum(F.when(normal, F.col("shipments_out"))).alias("out_normal"),
        F.sum(F.when(peak, F.col("delayed"))).alias("delayed_peak"),
        F.sum(F.when(normal, F.col("delayed"))).alias("delayed_normal"),
    )
    out = g.select(
        "region",
        rounded_ratio("out_peak", "n_peak", 0).alias("avg_daily_peak"),
        rounded_ratio("out_normal", "n_normal", 0).alias("avg_daily_normal"),
        rounded_ratio(F.col("out_peak").cast("decimal(38,0)") * F.col("n_normal"),
                      F.col("n_peak").cast("decimal(38,0)") * F.col("out_normal"), 2,
                      precision=12).alias("peak_multiplier"),
        rounded_ratio("delayed_peak", "out_peak", 2, factor=100, precision=12)
        .alias("peak_delay_pct"),
        rounded_ratio("delayed_normal", "out_normal", 2, factor=100, precision=12)
        .alias("normal_delay_pct"),
    )
    return out.orderBy(F.col("peak_multiplier").desc_nulls_first(), "region")


def regional_revenue_rollup(rollup: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue per origin region for one year, read from the daily rollup."""
    return (rollup.where(F.col("year") == year).groupBy("region")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


# --------------------------------------------------------------------------- carriers

def carrier_sla_by_quarter(star: Star, start="2025-01-01", end="2026-01-01",
                           min_shipments: int = 1000) -> DataFrame:
    """Delivered volume, SLA breaches, breach rate and mean transit per carrier and
    quarter, for groups with more than `min_shipments` parcels."""
    p = _parcels(star, "delivered_at", "date_key", "carrier_key", "service_key",
                 where=F.col("status") == "delivered", between=(start, end))
    d = star.dim("dim_date").select("date_key", "year", "quarter")
    c = star.dim("dim_carrier").select("carrier_key", "carrier_code")
    s = star.dim("dim_service_level").select("service_key", "sla_hours")
    j = p.join(d, "date_key").join(c, "carrier_key").join(s, "service_key")
    transit = micros_between("shipped_at", "delivered_at")
    g = j.groupBy("year", "quarter", "carrier_code").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(exceeds_hours("shipped_at", "delivered_at", "sla_hours")).alias("sla_breaches"),
        F.sum(transit.cast("decimal(20,0)")).alias("transit_us"),
        F.count(transit).alias("transits"),
    ).where(F.col("shipments") > min_shipments)
    out = g.select(
        "year", "quarter", "carrier_code", "shipments", "sla_breaches",
        rounded_ratio("sla_breaches", "shipments", 2, factor=100, precision=10)
        .alias("breach_pct"),
        rounded_ratio("transit_us", F.col("transits") * F.lit(MICROS_PER_HOUR), 1,
                      precision=12).alias("avg_transit_hours"),
    )
    return out.orderBy("year", "quarter", F.col("breach_pct").desc_nulls_first(),
                       "carrier_code")


def carrier_monthly_trend(star: Star, start="2024-01-01", end="2026-01-01",
                          trailing: int = 3) -> DataFrame:
    """Monthly parcel volume per carrier with change against the carrier's previous
    month present, percent change and a trailing mean over `trailing` rows.

    The window runs over per-carrier monthly counts, which are few and bounded by
    the calendar, not over parcels.
    """
    p = _parcels(star, "carrier_key", between=(start, end))
    c = star.dim("dim_carrier").select("carrier_key", "carrier_code")
    monthly = (p.join(c, "carrier_key").groupBy("carrier_code", month_start("shipped_at")
                                                 .alias("month"))
               .agg(F.count(F.lit(1)).alias("shipments")))
    w = Window.partitionBy("carrier_code").orderBy("month")
    trail = w.rowsBetween(-(trailing - 1), Window.currentRow)
    out = (monthly
           .withColumn("prev_month", F.lag("shipments").over(w))
           .withColumn("change", F.col("shipments") - F.col("prev_month"))
           .withColumn("trail_sum", F.sum("shipments").over(trail))
           .withColumn("trail_n", F.count(F.lit(1)).over(trail)))
    return out.select(
        "carrier_code", "month", "shipments", "prev_month", "change",
        rounded_ratio("change", "prev_month", 1, factor=100, precision=12).alias("pct_change"),
        rounded_ratio("trail_sum", "trail_n", 0).alias("rolling_3mo_avg"),
    ).orderBy("carrier_code", "month")


def sla_breach_counts(star: Star, start="2025-07-01", end="2025-10-01") -> DataFrame:
    """Late parcels per carrier in a period: any parcel with a delivery time whose
    transit exceeds its service level's promise, delayed parcels included."""
    p = _parcels(star, "delivered_at", "carrier_key", "service_key",
                 where=F.col("delivered_at").isNotNull(), between=(start, end))
    c = star.dim("dim_carrier").select("carrier_key", "carrier_code")
    s = star.dim("dim_service_level").select("service_key", "sla_hours")
    late = (p.join(c, "carrier_key").join(s, "service_key")
            .where(exceeds_hours("shipped_at", "delivered_at", "sla_hours")))
    return (late.groupBy("carrier_code").agg(F.count(F.lit(1)).alias("sla_breaches"))
            .orderBy(F.col("sla_breaches").desc(), "carrier_code"))


def carrier_scorecard(star: Star) -> DataFrame:
    """Monthly carrier scorecard: volume, on-time rate of delivered parcels, failure
    rate and revenue."""
    p = _parcels(star, "delivered_at", "carrier_key", "service_key", "status",
                 "shipping_cost")
    c = star.dim("dim_carrier").select("carrier_key", "carrier_code")
    s = star.dim("dim_service_level").select("service_key", "sla_hours")
    j = p.join(c, "carrier_key").join(s, "service_key")
    delivered = (F.col("status") == "delivered") & F.col("delivered_at").isNotNull()
    on_time = delivered & ~exceeds_hours("shipped_at", "delivered_at", "sla_hours")
    g = j.groupBy("carrier_code", month_start("shipped_at").alias("month")).agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed"),
        F.sum("shipping_cost").alias("revenue"),
    )
    return g.select(
        "carrier_code", "month", "parcels", "delivered",
        rounded_ratio("on_time", "delivered", 2, factor=100, precision=7).alias("on_time_pct"),
        rounded_ratio("failed", "parcels", 2, factor=100, precision=7).alias("failed_pct"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def lane_on_time_rate(star: Star, start="2025-01-01", end="2026-01-01") -> DataFrame:
    """On-time delivery rate per origin region, destination region and carrier."""
    p = _parcels(star, "delivered_at", "carrier_key", "service_key", "origin_facility_key",
                 "dest_facility_key",
                 where=(F.col("status") == "delivered") & F.col("delivered_at").isNotNull(),
                 between=(start, end))
    fac = star.dim("dim_facility")
    o = fac.select(F.col("facility_key").alias("origin_facility_key"),
                   F.col("region").alias("origin_region"))
    d = fac.select(F.col("facility_key").alias("dest_facility_key"),
                   F.col("region").alias("dest_region"))
    c = star.dim("dim_carrier").select("carrier_key", "carrier_code")
    s = star.dim("dim_service_level").select("service_key", "sla_hours")
    j = (p.join(o, "origin_facility_key").join(d, "dest_facility_key")
         .join(c, "carrier_key").join(s, "service_key"))
    g = j.groupBy("origin_region", "dest_region", "carrier_code").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(~exceeds_hours("shipped_at", "delivered_at", "sla_hours")).alias("on_time"),
    )
    return g.select("origin_region", "dest_region", "carrier_code", "delivered", "on_time",
                    rounded_ratio("on_time", "delivered", 2, factor=100, precision=7)
                    .alias("on_time_pct"))


def carrier_exceptions(star: Star, carrier_key: int = 1, start="2025-07-01",
                       end="2025-10-01") -> DataFrame:
    """A carrier's parcels in a time range whose status is anything but 'delivered'."""
    p = star.parcels_once(star.between("fact_shipment", start, end).where(
        (F.col("carrier_key") == carrier_key) & (F.col("status") != "delivered")))
    return p.orderBy("shipped_at", "shipment_id")


# --------------------------------------------------------------------------- customers

def top_customers_by_region(star: Star, start="2025-01-01", end="2026-01-01",
                            k: int = 5) -> DataFrame:
    """The `k` biggest-spending merchants per origin region, ties kept, with each one's
    share of the region's spend.

    The region totals come from a separate aggregate rather than a window beside
    the rank, so the rank filter alone sits on the window and Spark can apply its
    per-group limit before the shuffle.
    """
    p = _parcels(star, "customer_key", "origin_facility_key", "shipping_cost",
                 where=F.col("customer_key").isNotNull(), between=(start, end))
    cust = star.dim("dim_customer").select("customer_key", "customer_name", "segment")
    fac = star.dim("dim_facility").select(F.col("facility_key").alias("origin_facility_key"),
                                          "region")
    per = (p.join(fac, "origin_facility_key").join(cust.select("customer_key"), "customer_key")
           .groupBy("region", "customer_key")
           .agg(F.count(F.lit(1)).alias("shipments"),
                F.sum("shipping_cost").alias("total_spend")))
    totals = per.groupBy("region").agg(F.sum("total_spend").alias("region_spend"))
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("total_spend").desc()))
    top = per.withColumn("spend_rank", rank).where(F.col("spend_rank") <= k)
    out = top.join(totals, "region").join(cust, "customer_key")
    return out.select(
        "region", F.col("spend_rank").cast("long").alias("spend_rank"), "customer_key",
        "customer_name", "segment", "shipments",
        F.col("total_spend").cast("decimal(20,2)").alias("total_spend"),
        rounded_ratio(unscaled("total_spend", 2), unscaled("region_spend", 2), 2, factor=100,
                      precision=7).alias("pct_of_region"),
    ).orderBy("region", "spend_rank", "customer_key")


def customer_totals(star: Star, customer_key: int = 17) -> DataFrame:
    """One merchant's lifetime parcel count and total shipping spend; always one row."""
    p = _parcels(star, "shipping_cost", where=F.col("customer_key") == customer_key)
    return p.agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum("shipping_cost").cast("decimal(20,2)").alias("revenue"))


def customer_recent_shipments(star: Star, customer_key: int = 17,
                              limit: int | None = None) -> DataFrame:
    """One merchant's parcels, newest first, as whole parcel rows."""
    p = star.parcels_once(star.table("fact_shipment")
                         .where(F.col("customer_key") == customer_key))
    out = p.orderBy(F.col("shipped_at").desc(), "shipment_id")
    return out.limit(limit) if limit is not None else out


def customer_monthly_spend(star: Star) -> DataFrame:
    """Billing view: parcels and shipping spend per merchant and calendar month."""
    p = _parcels(star, "customer_key", "shipping_cost", "declared_value",
                 where=F.col("customer_key").isNotNull())
    cust = star.dim("dim_customer").select("customer_key", "customer_code")
    g = (p.groupBy("customer_key", month_start("shipped_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("parcels"),
              F.sum("shipping_cost").alias("spend"),
              F.sum("declared_value").alias("declared_value")))
    return g.join(cust, "customer_key").select(
        "customer_key", "month", "customer_code", "parcels",
        F.col("spend").cast("decimal(20,2)").alias("spend"),
        F.col("declared_value").cast("decimal(22,2)").alias("declared_value"),
        rounded_ratio(unscaled("spend", 2), F.col("parcels") * 100, 2, precision=12)
        .alias("avg_cost"),
    )


def customer_sla_breaches(star: Star) -> DataFrame:
    """Per merchant and ship month: delivered parcels, those late against their service
    level, and the breach rate, for account reviews.

    Delivered means status 'delivered' with a delivery time; a breach is transit
    strictly above the service level's hours.
    """
    p = _parcels(star, "delivered_at", "customer_key", "service_key",
                 where=(F.col("status") == "delivered") & F.col("delivered_at").isNotNull()
                 & F.col("customer_key").isNotNull())
    cust = star.dim("dim_customer").select("customer_key", "customer_code")
    s = star.dim("dim_service_level").select("service_key", "sla_hours")
    g = (p.join(s, "service_key").groupBy("customer_key", month_start("shipped_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("delivered"),
              F.count_if(exceeds_hours("shipped_at", "delivered_at", "sla_hours"))
              .alias("sla_breaches")))
    return g.join(cust, "customer_key").select(
        "customer_key", "month", "customer_code", "delivered", "sla_breaches",
        rounded_ratio("sla_breaches", "delivered", 2, factor=100, precision=7)
        .alias("breach_pct"))


# --------------------------------------------------------------------------- regions, lanes

def regional_revenue_direct(star: Star, year: int = 2025) -> DataFrame:
    """Revenue per origin region for one year, aggregated straight from the parcel fact.

    The year is applied through the day dimension; the equivalent key range on
    `date_key` is added as well so the Parquet scan can skip row groups.
    """
    lo, hi = year * 10000 + 101, year * 10000 + 1231
    p = _parcels(star, "date_key", "origin_facility_key", "shipping_cost",
                 where=F.col("date_key").between(lo, hi))
    d = star.dim("dim_date").where(F.col("year") == year).select("date_key")
    fac = star.dim("dim_facility").select(F.col("facility_key").alias("origin_facility_key"),
                                          "region")
    return (p.join(d, "date_key").join(fac, "origin_facility_key").groupBy("region")
            .agg(F.sum("shipping_cost").cast("decimal(20,2)").alias("revenue")))


def lane_volume_monthly(star: Star) -> DataFrame:
    """Parcels, weight and revenue per origin-destination facility pair and month."""
    p = _parcels(star, "origin_facility_key", "dest_facility_key", "weight_grams",
                 "shipping_cost")
    g = (p.groupBy("origin_facility_key", "dest_facility_key",
                   month_start("shipped_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("parcels"),
              F.sum(F.col("weight_grams").cast("long")).alias("grams"),
              F.sum("shipping_cost").alias("revenue")))
    return g.select(
        "origin_facility_key", "dest_facility_key", "month", "parcels",
        (F.col("grams").cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)")
        .alias("weight_kg"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def volume_by_weekday(star: Star) -> DataFrame:
    """Average daily parcel volume per weekday, separately for peak and normal season."""
    dates = star.dim("dim_date")
    days = dates.groupBy("day_of_week", "is_peak_season").agg(
        F.count(F.lit(1)).alias("days"), F.min("day_name").alias("day_name"))
    p = _parcels(star, "date_key")
    per = (p.join(dates.select("date_key", "day_of_week", "is_peak_season"), "date_key")
           .groupBy("day_of_week", "is_peak_season").agg(F.count(F.lit(1)).alias("parcels")))
    out = days.join(per, ["day_of_week", "is_peak_season"], "left")
    parcels = F.coalesce(F.col("parcels"), F.lit(0)).cast("long")
    return out.select(
        "day_of_week", "is_peak_season", "day_name", "days", parcels.alias("parcels"),
        rounded_ratio(parcels, "days", 1, precision=14).alias("avg_per_day"),
    )


def carrier_allocation(star: Star, start="2025-01-01", end="2026-01-01", min_parcels: int = 10) -> DataFrame:
    """For each lane and service, the cheapest carrier that is as punctual as today's mix.

    A lane runs between two regions. A carrier is considered if it is active, carries at least
    `min_parcels` of the lane's parcels and delivers no smaller share of them on time than all
    carriers together. `saving` is what giving it the whole lane at its mean cost would save, and
    is negative if today's mix is cheaper. Without such a carrier both columns are NULL.
    """
    p = _parcels(star, "status", "delivered_at", "shipping_cost", "carrier_key", "service_key", "origin_facility_key",
                 "dest_facility_key", between=(start, end))
    facilities, lane = star.dim("dim_facility"), ["origin_region", "dest_region", "service_code"]
    on_time = (F.col("status") == "delivered") & ~exceeds_hours("shipped_at", "delivered_at", "sla_hours")
    # A few carriers for each lane are left after this; all else works on these rows.
    cells = (p.join(facilities.select(F.col("facility_key").alias("origin_facility_key"), F.col("region").alias("origin_region")),
                    "origin_facility_key")
             .join(facilities.select(F.col("facility_key").alias("dest_facility_key"), F.col("region").alias("dest_region")),
                   "dest_facility_key")
             .join(star.dim("dim_carrier").select("carrier_key", "carrier_code", "is_active"), "carrier_key")
             .join(star.dim("dim_service_level").select("service_key", "service_code", "sla_hours"), "service_key")
             .groupBy(*lane, "carrier_code", "is_active")
             .agg(F.count("*").alias("n"), F.count_if(on_time).alias("punctual"), F.sum(unscaled("shipping_cost", 2)).alias("cents")))
    whole = Window.partitionBy(*lane)
    cells = cells.withColumns({"parcels": F.sum("n").over(whole), "all_punctual": F.sum("punctual").over(whole),
                               "all_cents": F.sum("cents").over(whole)})

    def exact(c: str) -> F.Column:
        return F.col(c).cast("decimal(18,0)")

    # Quotients with 19 places differ whenever the fractions do, up to billions of parcels.
    mean, share = F.col("cents").cast("decimal(17,0)") / exact("n"), F.col("punctual").cast("decimal(17,0)") / exact("n")
    qualifies = (F.col("is_active") & (F.col("n") >= min_parcels)
                 & (exact("punctual") * exact("parcels") >= exact("all_punctual") * exact("n")))
    best = cells.groupBy(*lane).agg(
        F.first("parcels").alias("parcels"), F.first("all_cents").alias("all_cents"),
        F.min(F.when(qualifies, F.struct(mean.alias("mean"), (-share).alias("late"), "carrier_code", "n", "cents"))).alias("best"))
    saved = exact("all_cents") * exact("best.n") - exact("parcels") * exact("best.cents")
    return best.select(*lane, "parcels", (F.col("all_cents") / 100).cast("decimal(20,2)").alias("cost"),
                       F.col("best.carrier_code").alias("best_carrier"),
                       rounded_ratio(saved, F.col("best.n") * 100, 2).alias("saving"))


# --------------------------------------------------------------------------- lookups

def find_by_tracking(star: Star, tracking_number: str = "TRK000000000101") -> DataFrame:
    """Parcels whose tracking number equals the given text exactly."""
    p = star.parcels_once(star.table("fact_shipment")
                         .where(F.col("tracking_number") == tracking_number))
    return p


def parcel_history(star: Star, shipment_id: int = 101) -> DataFrame:
    """One parcel's tracking scans in sequence order."""
    s = star.scans_once(star.table("fact_scan_event")
                       .where(F.col("shipment_id") == shipment_id))
    return (s.orderBy("scan_sequence", "scanned_at", "scan_id")
            .select("scan_sequence", "scan_type", "scanned_at"))
