"""Publishing the daily facility rollup: full refreshes and watermark-driven incremental ones."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.operators.reports import daily_facility_throughput
from waybill.plans.store import TableStore
from waybill.plans.upsert import plan_upsert, with_ship_month
from waybill.sources.star import Star, reliable_checkpoint

ROLLUP = "daily_facility_throughput"
ROLLUP_KEY = ["facility_key", "full_date"]


def refresh_throughput(star: Star, store: TableStore, note: str | None = None) -> DataFrame:
    """Recompute the rollup in full and publish it as a new version.

    Readers that opened the previous version keep it; readers opening now see
    only the new rows. Returns the published rows.
    """
    store.publish(ROLLUP, daily_facility_throughput(star), note=note)
    return store.read(ROLLUP)


ROLLUP_SOURCES = ("fact_shipment", "dim_date", "dim_facility")


def source_fingerprint(star: Star, tables=ROLLUP_SOURCES) -> str:
    """A digest of the files behind the rollup's inputs: paths, sizes and modification times.

    Listing file metadata reads no data, so checking it is cheap however large
    the tables are.
    """
    digest = hashlib.sha1()
    for table in tables:
        for entry in sorted(_list_files(star.spark, star.paths[table])):
            digest.update(repr(entry).encode())
    return "sources:" + digest.hexdigest()


def _list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        f = it.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return out


def published_rollup(star: Star, store: TableStore) -> DataFrame:
    """The rollup as last published for these inputs, refreshed first if they changed.

    Like a materialised view: readers share one stored rollup instead of
    recomputing it, and a change to any input file triggers a full refresh.
    """
    mark = source_fingerprint(star)
    if store.has(ROLLUP) and store.note(ROLLUP) == mark:
        return store.read(ROLLUP)
    return refresh_throughput(star, store, note=mark)


def apply_landing(star: Star, store: TableStore) -> dict[str, DataFrame]:
    """Run the landing upsert and publish the merged parcel table, the applied rows,
    the quarantine and the change list. The newest landed_at applied is logged as
    the load watermark on the change list."""
    plan = plan_upsert(star)
    changes = reliable_checkpoint(plan["changes"])
    mark = changes.agg(F.max("landed_at")).first()[0]
    note = mark.isoformat(sep=" ") if mark is not None else store.note("shipment_changes")
    merged = with_ship_month(plan["merged"]).repartitionByRange("ship_month", "shipment_id")
    store.publish("fact_shipment", merged, partition_by=["ship_month"], note=note)
    store.publish("shipment_applied", plan["applied"], note=note)
    store.publish("shipment_landing_rejected", plan["quarantine"], note=note)
    store.publish("shipment_changes", changes, note=note)
    return {"applied": store.read("shipment_applied"),
            "parcels": store.read("fact_shipment").select(*S.column_names("fact_shipment")),
            "changes": store.read("shipment_changes"), "watermark": note}


def incremental_refresh(star_after: Star, store: TableStore, changes: DataFrame,
                        watermark: str | None) -> DataFrame:
    """Rewrite only the facility-days touched by parcel changes newer than the rollup's
    watermark, and publish the result as a new rollup version.

    A change touches the facility-day it left and the one it arrived at.
    Untouched rows are carried over as stored; touched days are recomputed from
    the parcel table after the change, so a day left without parcels disappears.
    """
    old = store.read(ROLLUP)
    since = store.note(ROLLUP)
    fresh = changes if since is None else changes.where(
        F.col("landed_at") > F.lit(since).cast("timestamp_ntz"))
    touched = (fresh.select(F.col("old_origin_facility_key").alias("origin_facility_key"),
                            F.col("old_date_key").alias("date_key"))
               .unionByName(fresh.select(F.col("new_origin_facility_key")
                                         .alias("origin_facility_key"),
                                         F.col("new_date_key").alias("date_key")))
               .where(F.col("origin_facility_key").isNotNull() & F.col("date_key").isNotNull())
               .distinct())
    if touched.isEmpty():
        return old
    parcels = star_after.table("fact_shipment").join(
        touched, ["origin_facility_key", "date_key"], "left_semi")
    recomputed = daily_facility_throughput(star_after.with_tables(fact_shipment=parcels))
    days = (touched.join(star_after.dim("dim_date").select("date_key", "full_date"), "date_key")
            .select(F.col("origin_facility_key").alias("facility_key"), "full_date"))
    kept = old.join(days, ROLLUP_KEY, "left_anti").select(*old.columns)
    store.publish(ROLLUP, kept.unionByName(recomputed.select(*old.columns)),
                  note=watermark or since)
    return store.read(ROLLUP)
