"""Streaming jobs over parcel feeds: a continuously maintained rollup and the landing upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.numbering import consecutive_ids
from waybill.operators.reports import ROLLUP_COLUMNS, daily_facility_throughput
from waybill.plans.store import TableStore
from waybill.plans.upsert import APPLIED_COLUMNS, plan_upsert, with_ship_month
from waybill.plans.warehouse import replace_parcels
from waybill.sources.star import SHIPMENT_KEY, Star, reliable_checkpoint
from waybill.streaming.feeds import (
    EPOCH,
    append_epoch,
    batch_rows,
    exists,
    history_upto,
    run_available,
    table_stream,
    values_filter,
)

PARCEL_COLUMNS = S.column_names("fact_shipment")


def _month_key(date_key: F.Column) -> F.Column:
    """yyyymm of a yyyymmdd day key; the rollup is stored in these month partitions."""
    return F.floor(date_key / 100).cast("int")


def stream_throughput_rollup(star: Star, feed_folder: str, out: str) -> DataFrame:
    """The daily facility rollup maintained from the parcel table read as a stream.

    Each batch recomputes only the (origin facility, ship day) rows its parcels
    fall in, from every distinct parcel seen for them, and appends those rows
    to a log; the rollup is the newest row per facility and day. Repeated rows
    count once across batches, parcels for old days update those days, and
    utilisation is recomputed from the final count.
    """
    spark = star.spark
    raw, log = f"{out}/raw", f"{out}/daily_facility_throughput_log"

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.distinct().withColumn("month_key", _month_key(F.col("date_key")))
        append_epoch(rows, raw, epoch, ["month_key"])
        rows = batch_rows(spark, raw, epoch)
        touched = [r[0] for r in rows.select("month_key").distinct().collect()]
        days = rows.select("origin_facility_key", "date_key").distinct()
        seen = (history_upto(spark, raw, epoch).where(values_filter("month_key", touched))
                .join(days, ["origin_facility_key", "date_key"], "left_semi")
                .select(*PARCEL_COLUMNS).dropDuplicates(SHIPMENT_KEY))
        rows_now = daily_facility_throughput(star.with_tables(fact_shipment=seen))
        append_epoch(rows_now.withColumn("month_key", _month_key(
            F.year("full_date") * 10000 + F.month("full_date") * 100)), log, epoch, ["month_key"])

    run_available(table_stream(spark, feed_folder, "fact_shipment", S.FACT_SHIPMENT),
                  handle, f"{out}/_checkpoint")
    if not exists(spark, log):
        return daily_facility_throughput(star).limit(0)
    entries = spark.read.parquet(log)
    newest = entries.groupBy("facility_key", "full_date").agg(F.max(EPOCH).alias(EPOCH))
    return entries.join(newest, ["facility_key", "full_date", EPOCH]).select(*ROLLUP_COLUMNS)


def stream_shipment_upsert(star: Star, feed_folder: str, out: str) -> DataFrame:
    """Apply landed parcel files as they arrive, as an upsert on tracking number.

    Each batch re-decides only the tracking numbers it carries, from every
    landing row seen for them, against the parcel table as it stood before any
    landing, so an older file arriving late never overwrites a newer version
    and a re-landed file changes nothing. New parcels get keys in order of
    first arrival, recorded once per tracking number. Each batch appends its
    decisions to a change log (a number that is no longer applicable gets an
    entry without action); the applied rows are the newest entry per number.

    Each batch also merges what it changed into the stored parcel table, of which
    it writes only the months concerned, and logs the rows that it can't apply
    with their reasons (`merged_parcels` and `quarantined_rows` read the two).
    """
    spark = star.spark
    history, keys_path, log = f"{out}/landing", f"{out}/keys", f"{out}/applied_log"
    base = star.table("fact_shipment")
    store = TableStore(spark, f"{out}/tables")
    if not store.has("fact_shipment"):
        store.publish_months("fact_shipment", with_ship_month(base.select(*PARCEL_COLUMNS)).repartitionByRange("ship_month", "shipment_id"),
                             "ship_month")

    def handle(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch.distinct(), history, epoch, [])
        numbers = batch_rows(spark, history, epoch).select("tracking_number").distinct()
        landing = (history_upto(spark, history, epoch).drop(EPOCH)
                   .join(numbers, "tracking_number", "left_semi"))
        known = (history_upto(spark, keys_path, epoch - 1,
                              f"tracking_number string, shipment_id bigint, {EPOCH} bigint").drop(EPOCH)
                 if exists(spark, keys_path) else
                 spark.createDataFrame([], "tracking_number string, shipment_id bigint"))
        fresh = (landing.groupBy("tracking_number").agg(F.min("shipped_at").alias("_first"))
                 .join(base.select("tracking_number"), "tracking_number", "left_anti")
                 .join(known.select("tracking_number"), "tracking_number", "left_anti"))
        top = base.select("shipment_id").unionByName(known.select("shipment_id")) \
            .agg(F.coalesce(F.max("shipment_id"), F.lit(0)).alias("_k"))
        new_keys = consecutive_ids(fresh.crossJoin(F.broadcast(top)), ["_first", "tracking_number"],
                                   "shipment_id", start=F.col("_k") + 1) \
            .select("tracking_number", "shipment_id")
        append_epoch(new_keys, keys_path, epoch, [])
        all_keys = known.unionByName(new_keys)
        plan = plan_upsert(star, landing, keys=all_keys)
        applied = reliable_checkpoint(plan["applied"])
        append_epoch(plan["quarantine"], f"{out}/quarantine_log", epoch, [])
        dropped = (numbers.join(applied.select("tracking_number"), "tracking_number", "left_anti")
                   .select("tracking_number"))
        entries = applied.unionByName(dropped, allowMissingColumns=True)
        before = _newest(history_upto(spark, log, epoch - 1)) if exists(spark, log) else applied.limit(0)
        append_epoch(entries, log, epoch, [])
        # A parcel applied earlier that no longer is returns to what it was before any landing.
        undone = reliable_checkpoint(dropped.join(before.where("action is not null").select("tracking_number"), "tracking_number", "left_semi"))
        restored = base.join(undone, "tracking_number", "left_semi").select(*PARCEL_COLUMNS)
        replace_parcels(store, applied.select(*PARCEL_COLUMNS).unionByName(restored), note=None,
                        numbers=applied.select("tracking_number").unionByName(undone))

    run_available(table_stream(spark, feed_folder, "shipment_landing", S.SHIPMENT_LANDING),
                  handle, f"{out}/_checkpoint")
    if not exists(spark, log):
        return plan_upsert(star)["applied"].limit(0)
    return _newest(spark.read.parquet(log)).where(F.col("action").isNotNull()).select(*APPLIED_COLUMNS)


def _newest(entries: DataFrame) -> DataFrame:
    """The last decision on each tracking number."""
    last = entries.groupBy("tracking_number").agg(F.max(EPOCH).alias(EPOCH))
    return entries.join(last, ["tracking_number", EPOCH])


def merged_parcels(spark: SparkSession, out: str) -> DataFrame:
    """The parcel table as the upsert stream under `out` has left it."""
    return TableStore(spark, f"{out}/tables").read("fact_shipment").select(*PARCEL_COLUMNS)


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """Landed rows that the upsert stream under `out` can't apply, with the reason.

    A batch judges all rows of its tracking numbers again, so the last batch of each number counts.
    """
    last = spark.read.parquet(f"{out}/applied_log").groupBy("tracking_number").agg(F.max(EPOCH).alias(EPOCH))
    return spark.read.parquet(f"{out}/quarantine_log").join(last, ["tracking_number", EPOCH]).drop(EPOCH)
