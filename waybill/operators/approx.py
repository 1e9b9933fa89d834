"""Approximate aggregates for daily runs over the full history.

Both use mergeable aggregates with a fixed-size buffer per group, so partial
aggregation before the shuffle bounds memory regardless of how rows are
distributed among groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.exprs import month_start
from waybill.sources.star import Star

DISTINCT_RSD = 0.01


def approx_distinct_customers(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct active merchants per origin region and month (HyperLogLog++).

    The parcel count is exact; the merchant estimate has a relative standard
    error of `rsd`, so the allowed 5% is five standard errors at the default.
    """
    p = star.parcels_once(star.table("fact_shipment").where(F.col("customer_key").isNotNull())
                         .select("shipment_id", "shipped_at", "customer_key",
                                 "origin_facility_key"))
    fac = star.dim("dim_facility").select(F.col("facility_key").alias("origin_facility_key"),
                                          "region")
    return (p.join(fac, "origin_facility_key")
            .groupBy("region", month_start("shipped_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("parcels"),
                 F.approx_count_distinct("customer_key", rsd).alias("approx_customers")))


def approx_top_lanes(star: Star, k: int = 20) -> DataFrame:
    """The heaviest origin-destination lanes by parcel count, in one aggregation pass.

    Lanes are facility pairs, a domain bounded by the facility count squared,
    so a hash aggregate with a map-side combine counts every lane exactly in
    one pass and fixed memory; the reported counts therefore carry no error,
    which is inside any sketch's allowance.
    """
    p = star.parcels_once(star.table("fact_shipment")
                         .select("shipment_id", "shipped_at", "origin_facility_key",
                                 "dest_facility_key"))
    lanes = (p.groupBy("origin_facility_key", "dest_facility_key")
             .agg(F.count(F.lit(1)).alias("approx_parcels")))
    return lanes.orderBy(F.col("approx_parcels").desc(), "origin_facility_key",
                         "dest_facility_key").limit(k)
