"""Streaming jobs over the scan feed: validated ingest, daily counts, latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill import schema as S
from waybill.functions.exprs import month_start
from waybill.plans.loads import accepted, rejected, tag_rejections
from waybill.plans.store import TableStore
from waybill.sources.star import Star
from waybill.streaming.feeds import (
    EPOCH,
    append_epoch,
    batch_rows,
    earlier_rows,
    exists,
    run_available,
    table_stream,
)

SCAN_COLUMNS = S.column_names("fact_scan_event")
SCAN_KEY = ["scan_id", "scanned_at"]


def stream_scan_ingest(star: Star, feed_folder: str, out: str) -> DataFrame:
    """Ingest the scan feed into the month-partitioned scan table, validating each scan.

    A scan's outcome can only change when another version of its key arrives,
    so each batch decides just the keys it carries: it gathers every version of
    those keys seen so far (from the history of their months), validates them
    exactly as the batch load does, and appends the decisions, partitioned by
    month, to the scan table's log. A resend in a later file decides the same
    again; a conflicting version arriving later turns both versions into
    rejections. Late scans are accepted however late they arrive. The stored
    scans are the newest accepted decision per key. Writes per batch are the
    size of the batch, never a rewrite of whole months; when the feed is
    drained, the decisions are compacted into a published month-partitioned
    version of the table.
    """
    spark = star.spark
    raw, log = f"{out}/raw", f"{out}/fact_scan_event_log"
    months_declared = S.DECLARED_MONTHS["fact_scan_event"]

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.distinct().withColumn("scan_month", month_start("scanned_at"))
        append_epoch(rows, raw, epoch, ["scan_month"])
        rows = batch_rows(spark, raw, epoch)
        touched = [r[0] for r in rows.select("scan_month").distinct().collect()]
        earlier = earlier_rows(spark, raw, epoch, "scan_month", touched)
        seen = rows.select(*SCAN_COLUMNS)
        if earlier is not None:
            versions = earlier.join(rows.select(*SCAN_KEY).distinct(), SCAN_KEY, "left_semi")
            seen = seen.unionByName(versions.select(*SCAN_COLUMNS))
        seen = seen.repartition(*SCAN_KEY)  # repeats and versions of a key are then found without a further shuffle
        tagged = tag_rejections(star, seen, "fact_scan_event", months_declared)
        append_epoch(tagged.withColumn("scan_month", month_start("scanned_at")), log, epoch,
                     ["scan_month"])

    run_available(table_stream(spark, feed_folder, "fact_scan_event", S.FACT_SCAN_EVENT),
                  handle, f"{out}/_checkpoint", None)
    if not exists(spark, log):
        return spark.createDataFrame([], STORED_SCANS)
    return compact_scan_table(spark, log, TableStore(spark, f"{out}/store"))


STORED_SCANS = T.StructType(S.FACT_SCAN_EVENT.fields
                            + [T.StructField("scan_month", T.DateType())])


def compact_scan_table(spark: SparkSession, log_path: str, store: TableStore,
                       name: str = "fact_scan_event") -> DataFrame:
    """Fold the decisions logged since the last compaction into a published version of the
    month-partitioned scan table, and return that version.

    The previous version keeps every key no newer batch decided; keys decided
    since are replaced by their newest decision (accepted rows only). The epoch
    compacted up to is logged with the version, so a later compaction reads
    only newer log entries. Readers of the compacted table need no per-key
    aggregation over the log.
    """
    log = spark.read.parquet(log_path)
    done = store.note(name)
    newer = log.where(F.col(EPOCH) > (int(done) if done is not None else -1))
    top = newer.agg(F.max(EPOCH)).first()[0]
    if top is None:
        return store.read(name, schema=STORED_SCANS)
    fresh = accepted(newest_decisions(newer)).select(*STORED_SCANS.fieldNames())
    if store.has(name):
        decided = newer.select(*SCAN_KEY).distinct()
        table = (store.read(name, schema=STORED_SCANS).join(decided, SCAN_KEY, "left_anti")
                 .unionByName(fresh))
    else:
        table = fresh
    store.publish(name, table.repartitionByRange("scan_month", "scan_id"),
                  partition_by=["scan_month"], note=str(top))
    return store.read(name, schema=STORED_SCANS)


def newest_decisions(log: DataFrame) -> DataFrame:
    """The decisions of the newest epoch that decided each key (accepted or rejected)."""
    newest = F.max(EPOCH).over(Window.partitionBy(*SCAN_KEY))
    return log.withColumn("_newest", newest).where(F.col(EPOCH) == F.col("_newest")).drop(EPOCH, "_newest")


def scan_quarantine(log: DataFrame) -> DataFrame:
    """Scans currently rejected by the stream, with every reason."""
    return rejected(newest_decisions(log))


def stream_facility_daily_scans(star: Star, feed_folder: str, out: str) -> DataFrame:
    """Running scan and parcel counts per facility, day and scan type from the scan feed.

    Each batch recounts only the (facility, day, type) cells its scans fall in,
    from the distinct scans seen so far for those days, and appends the new
    counts to a log; the table is the newest count per cell. A late scan
    updates its own day's cell, and a scan sent twice, in any two batches,
    counts once.
    """
    spark = star.spark
    raw, log = f"{out}/raw", f"{out}/facility_daily_scans_log"
    codes = star.dim("dim_facility").select("facility_key", "facility_code")
    cell = ["facility_key", "scan_date", "scan_type"]

    def handle(batch: DataFrame, epoch: int) -> None:
        sited = batch.where(F.col("facility_key").isNotNull())
        if sited.isEmpty():
            return
        rows = sited.distinct().withColumn("scan_month", month_start("scanned_at"))
        append_epoch(rows, raw, epoch, ["scan_month"])
        rows = batch_rows(spark, raw, epoch)
        touched = [r[0] for r in rows.select("scan_month").distinct().collect()]
        dated = [*SCAN_COLUMNS, F.to_date("scanned_at").alias("scan_date")]
        seen = rows.select(*dated)
        earlier = earlier_rows(spark, raw, epoch, "scan_month", touched)
        if earlier is not None:
            # A batch holds no row twice, so only rows sent again in another one are repeats.
            known = earlier.select(*dated).join(seen.select(*cell).distinct(), cell, "left_semi")
            seen = seen.unionByName(known).distinct()
        counts = seen.groupBy(*cell).agg(
            F.count(F.lit(1)).alias("scans"), F.count_distinct("shipment_id").alias("parcels"))
        append_epoch(counts.join(codes, "facility_key", "left")
                     .withColumn("scan_month", F.trunc("scan_date", "month")), log, epoch,
                     ["scan_month"])

    run_available(table_stream(spark, feed_folder, "fact_scan_event", S.FACT_SCAN_EVENT),
                  handle, f"{out}/_checkpoint")
    schema = "facility_key int, scan_date date, scan_type string, facility_code string, " \
             "scans bigint, parcels bigint"
    if not exists(spark, log):
        return spark.createDataFrame([], schema)
    entries = spark.read.parquet(log)
    newest = entries.groupBy(*cell).agg(F.max(EPOCH).alias(EPOCH))
    return entries.join(newest, [*cell, EPOCH]).select(
        "facility_key", "scan_date", "scan_type", "facility_code", "scans", "parcels")


LATEST_OUTPUT = T.StructType([
    T.StructField("shipment_id", T.LongType()),
    T.StructField("last_scan_type", T.StringType()),
    T.StructField("last_scanned_at", T.TimestampNTZType()),
    T.StructField("last_facility_key", T.IntegerType()),
    T.StructField("scan_count", T.LongType()),
])

def stream_parcel_latest_status(star: Star, feed_folder: str, out: str) -> DataFrame:
    """Each parcel's latest tracking scan kept current as scans stream in.

    A stateful aggregate keyed by shipment_id keeps the best scan, by sequence, time
    and number, and the keys of the parcel's distinct scans, a handful; a late scan
    with a lower sequence never replaces a higher one. Each batch's updated
    parcels are appended to an epoch-partitioned change log; the current table
    is the newest entry per parcel.
    """
    spark = star.spark
    log = f"{out}/status_log"
    latest = F.max(F.struct("scan_sequence", "scanned_at", "scan_id", "scan_type", "facility_key"))
    stream = (table_stream(spark, feed_folder, "fact_scan_event", S.FACT_SCAN_EVENT).groupBy("shipment_id")
              .agg(latest.alias("last"), F.collect_set(F.struct(*SCAN_KEY)).alias("seen")))

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("shipment_id", F.col("last.scan_type").alias("last_scan_type"), F.col("last.scanned_at").alias("last_scanned_at"),
                            F.col("last.facility_key").alias("last_facility_key"), F.size("seen").cast("long").alias("scan_count"))
        append_epoch(rows, log, epoch, [])

    run_available(stream, handle, f"{out}/_status_checkpoint", output_mode="update")
    if not exists(spark, log):
        return spark.createDataFrame([], LATEST_OUTPUT)
    entries = spark.read.parquet(log)
    newest = entries.groupBy("shipment_id").agg(F.max(EPOCH).alias(EPOCH))
    return entries.join(newest, ["shipment_id", EPOCH]).select(*LATEST_OUTPUT.fieldNames())
