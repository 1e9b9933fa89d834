"""Correcting parcels whose status or delivery time is wrong, with the help of their scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import month_start
from waybill.plans import loads
from waybill.plans.store import TableStore
from waybill.sources.star import SCAN_KEY, SHIPMENT_KEY, Star, reliable_checkpoint


def _faulty(status: Column, delivered_at: Column) -> Column:
    """Whether the load or the quality checks would object to a parcel's status or delivery time."""
    return (~F.coalesce(status.isin(*S.SHIPMENT_STATUSES), F.lit(False))
            | F.coalesce(delivered_at < F.col("shipped_at"), F.lit(False))
            | ((status == "delivered") & delivered_at.isNull())
            | ((status == "in_transit") & delivered_at.isNotNull()))


def _delivery_scans(star: Star, parcels: DataFrame) -> DataFrame:
    """Scans that say when one of the parcels was delivered, of those that the load accepts.

    The load refuses scans whose key comes with differing contents, so all rows of these keys are judged.
    """
    scans = star.table("fact_scan_event")
    keys = (scans.where("scan_type = 'delivered'").join(parcels.select("shipment_id"), "shipment_id", "left_semi")
            .select(*SCAN_KEY).distinct())
    judged = loads.tag_rejections(star, scans.join(keys, SCAN_KEY, "left_semi"), "fact_scan_event", S.DECLARED_MONTHS["fact_scan_event"])
    return loads.accepted(judged).where("scan_type = 'delivered'").select("shipment_id", "scanned_at")


def parcel_repairs(star: Star) -> DataFrame:
    """One row for each faulty parcel, with its status and delivery time before and after.

    The steps end as soon as nothing is wrong any more: the status loses outer blanks and capitals;
    the first delivery scan since shipping makes the parcel delivered at its time; a parcel that is
    in transit loses its delivery time. `repaired` tells whether that was enough. Other parcels
    have no row, and repaired ones have none when the steps are applied again.
    """
    status, at = F.col("status"), F.col("delivered_at")
    tidy = F.lower(F.trim(status))
    faulty = star.parcels_once(star.table("fact_shipment").select(*SHIPMENT_KEY, "status", "delivered_at").where(_faulty(status, at)))
    # Few parcels are faulty; the scans are read for these alone.
    faulty = reliable_checkpoint(faulty.withColumns({"tidy": tidy, "open": _faulty(tidy, at)}))
    waiting = faulty.where("open")
    arrivals = (waiting.select(*SHIPMENT_KEY).join(_delivery_scans(star, waiting), "shipment_id").where("scanned_at >= shipped_at")
                .groupBy(*SHIPMENT_KEY).agg(F.min("scanned_at").alias("arrived_at")))
    found, nothing = F.col("arrived_at").isNotNull(), F.lit(None).cast("timestamp_ntz")
    new_at = F.when(found, F.col("arrived_at")).when(F.col("open") & (F.col("tidy") == "in_transit"), nothing).otherwise(at)
    new_status = F.when(found, F.lit("delivered")).otherwise(F.col("tidy"))
    return (faulty.join(arrivals, SHIPMENT_KEY, "left")
            .select(*SHIPMENT_KEY, status.alias("old_status"), new_status.alias("new_status"), at.alias("old_delivered_at"),
                    new_at.alias("new_delivered_at"))
            .withColumn("repaired", ~_faulty(F.col("new_status"), F.col("new_delivered_at"))))


def repair_parcels(star: Star, store: TableStore) -> DataFrame:
    """Store the parcels with their corrections, by ship month, and return what was corrected."""
    repairs = reliable_checkpoint(parcel_repairs(star))
    columns = S.column_names("fact_shipment")
    parcels = star.parcels_once(star.table("fact_shipment").select(*columns))
    known = F.col("repaired").isNotNull()
    corrected = (parcels.join(repairs, SHIPMENT_KEY, "left")
                 .withColumns({"status": F.when(known, F.col("new_status")).otherwise(F.col("status")),
                               "delivered_at": F.when(known, F.col("new_delivered_at")).otherwise(F.col("delivered_at"))})
                 .select(*columns, month_start("shipped_at").alias("ship_month")))
    store.publish_months("fact_shipment", corrected.repartitionByRange("ship_month", "shipment_id"), "ship_month", note=loads.UNIQUE_NOTE)
    return repairs
