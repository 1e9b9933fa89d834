"""Alerts for parcels that have not arrived when their promised time passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import MICROS_PER_HOUR, micros_between, ts
from waybill.sources.star import SHIPMENT_KEY, Star
from waybill.streaming.feeds import EPOCH, append_epoch, exists, run_available, table_stream

ALERT_COLUMNS = [*SHIPMENT_KEY, "tracking_number", "due_at", "arrived_at", "hours_overdue"]


def stream_overdue_parcels(star: Star, feed_folder: str, out: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Parcels overdue at `as_of`, kept current while parcels and scans stream in, in any order.

    Both feeds become one stream of events, which Spark's state store gathers by parcel number: the
    parcels themselves and the times at which they were scanned as delivered. Both are sets, so rows
    sent twice count once. A batch reads no earlier rows; it judges the parcels whose state it
    changed and appends the verdicts to a log, where the newest one counts. An arrival that is
    reported late so corrects or withdraws its alert. State is kept for good, since arrivals may be
    reported at any time later. Parcels of unknown services have no promised time and no alert.
    """
    spark = star.spark
    log = f"{out}/alerts_log"
    services = star.dim("dim_service_level").select("service_key", "sla_hours")
    due_at = F.timestamp_add("HOUR", F.col("sla_hours"), F.col("shipped_at")).cast("timestamp_ntz").alias("due_at")
    parcels = (table_stream(spark, feed_folder, "fact_shipment", S.FACT_SHIPMENT).join(services, "service_key")
               .select("shipment_id", F.struct("shipped_at", "tracking_number", "delivered_at", due_at).alias("parcel"))
               .where(F.col("parcel.due_at") < ts(as_of)))
    deliveries = (table_stream(spark, feed_folder, "fact_scan_event", S.FACT_SCAN_EVENT)
                  .where((F.col("scan_type") == "delivered") & (F.col("scanned_at") < ts(as_of)))
                  .select("shipment_id", F.col("scanned_at").alias("delivery")))
    events = parcels.unionByName(deliveries, allowMissingColumns=True)
    known = events.groupBy("shipment_id").agg(F.collect_set("parcel").alias("parcels"), F.collect_set("delivery").alias("deliveries"))

    def handle(changed: DataFrame, epoch: int) -> None:
        times = F.filter(F.array_append("deliveries", F.col("delivered_at")), lambda t: (t >= F.col("shipped_at")) & (t < ts(as_of)))
        judged = (changed.select("shipment_id", "deliveries", F.explode("parcels").alias("parcel")).select("shipment_id", "deliveries", "parcel.*")
                  .withColumn("arrived_at", F.array_min(times))
                  .withColumn("hours_overdue", F.call_function("div", micros_between("due_at", F.coalesce("arrived_at", ts(as_of))),
                                                               F.lit(MICROS_PER_HOUR))))
        overdue = F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))
        append_epoch(judged.select(*ALERT_COLUMNS, overdue.alias("overdue")), log, epoch, [])

    run_available(known, handle, f"{out}/_checkpoint", output_mode="update")
    if not exists(spark, log):
        return spark.createDataFrame([], "shipment_id bigint, shipped_at timestamp_ntz, tracking_number string, due_at timestamp_ntz, "
                                         "arrived_at timestamp_ntz, hours_overdue bigint")
    verdicts = spark.read.parquet(log)
    newest = verdicts.groupBy(*SHIPMENT_KEY).agg(F.max(EPOCH).alias(EPOCH))
    return verdicts.join(newest, [*SHIPMENT_KEY, EPOCH]).where("overdue").select(*ALERT_COLUMNS)
