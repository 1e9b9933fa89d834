"""Runnable jobs: each takes a SparkSession and the folder holding the star's Parquet
tables (`<folder>/<table>.parquet`) and returns the job's result as a DataFrame.

Jobs that write tables put them under the session's checkpoint folder
(`spark.checkpoint.dir`), which on a cluster is shared storage; each run takes a
fresh sub-folder so runs never overwrite each other.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from waybill import schema as S
from waybill.operators import approx, builders, history, journeys, predictions, quality, reports
from waybill.plans import loads, maintenance, repair, reporting, rollup, upsert, warehouse
from waybill.plans.store import TableStore, run_folder, shared_folder
from waybill.sources import conform
from waybill.sources.star import Star


def _star(spark: SparkSession, folder: str) -> Star:
    return Star(spark, folder)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_folder(spark, job), new=True)


def _published(spark: SparkSession, folder: str) -> TableStore:
    """The long-lived store of rollups published for one input folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, os.path.join(shared_folder(spark), "waybill", "published", tag))


def _rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.published_rollup(_star(spark, folder), _published(spark, folder))


def _warehouse(spark: SparkSession, folder: str) -> TableStore:
    """The standing warehouse of one input folder, built again only if its files have changed."""
    star = _star(spark, folder)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    store = TableStore(spark, os.path.join(shared_folder(spark), "waybill", "warehouse", tag))
    mark = rollup.source_fingerprint(star, (*S.DIMENSIONS, *S.MONTHLY))
    if store.note("built_from") != mark:
        warehouse.build_warehouse(star, store)
        store.publish("built_from", spark.range(1), note=mark)
    return store


def _loaded(spark: SparkSession, folder: str, job: str) -> tuple[Star, TableStore]:
    """A branch of the standing warehouse for one run, so that the run's changes stay its own."""
    store = _warehouse(spark, folder).branch(run_folder(spark, job))
    return loads.loaded_star(_star(spark, folder), store), store


# --------------------------------------------------------------------------- reports

def daily_facility_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_facility_throughput(_star(spark, folder))


def carrier_sla_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_sla_by_quarter(_star(spark, folder))


def carrier_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_monthly_trend(_star(spark, folder))


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_region(_star(spark, folder))


def facility_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """From the published rollup (refreshed first if its input files changed)."""
    return reports.facility_utilisation(_rollup(spark, folder))


def peak_season_effect(spark: SparkSession, folder: str) -> DataFrame:
    """From the published rollup (refreshed first if its input files changed)."""
    return reports.peak_season_effect(_rollup(spark, folder))


def regional_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """From the published rollup (refreshed first if its input files changed)."""
    return reports.regional_revenue_rollup(_rollup(spark, folder))


def regional_revenue_direct(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_revenue_direct(_star(spark, folder))


def sla_breach_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_breach_counts(_star(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_totals(_star(spark, folder))


def customer_recent_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_recent_shipments(_star(spark, folder))


def carrier_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_exceptions(_star(spark, folder))


def find_by_tracking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.find_by_tracking(_star(spark, folder))


def parcel_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parcel_history(_star(spark, folder))


def customer_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_monthly_spend(_star(spark, folder))


def customer_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_sla_breaches(_star(spark, folder))


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_scorecard(_star(spark, folder))


def lane_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lane_on_time_rate(_star(spark, folder))


def lane_volume_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lane_volume_monthly(_star(spark, folder))


def volume_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_by_weekday(_star(spark, folder))


# --------------------------------------------------------------------------- journeys

def scan_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.scan_dwell_times(_star(spark, folder))


def parcel_journey_summary(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.parcel_journey_summary(_star(spark, folder))


def facility_dwell_stats(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.facility_dwell_stats(_star(spark, folder))


def dwell_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.dwell_by_hour_of_day(_star(spark, folder))


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.approx_dwell_quantiles(_star(spark, folder))


def exception_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.exception_backlog(_star(spark, folder))


def stalled_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.stalled_parcels(_star(spark, folder))


def hub_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.hub_hourly_load(_star(spark, folder))


def service_transit_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.service_transit_percentiles(_star(spark, folder))


# --------------------------------------------------------------------------- quality checks

def orphan_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_carriers(_star(spark, folder))


def orphan_scans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_scans(_star(spark, folder))


def negative_transit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_transit(_star(spark, folder))


def status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_mismatch(_star(spark, folder))


def duplicate_tracking(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_tracking(_star(spark, folder))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sequence_gaps(_star(spark, folder))


def date_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_key_mismatch(_star(spark, folder))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_violations(_star(spark, folder))


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violations(_star(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_violations(_star(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(_star(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rollup, then report the eight checks; failures are logged, not raised,
    so the report can be returned (`quality.enforce_gate` raises)."""
    star, store = _star(spark, folder), _store(spark, "quality_gate")
    published = rollup.refresh_throughput(star, store)
    report = quality.quality_report(star, published)
    rows = quality.enforce_gate(report, raise_on_failure=False)
    return spark.createDataFrame(rows, report.schema)


def rollup_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """The last published rollup against the parcels as they are now; published first if never."""
    star, store = _star(spark, folder), _published(spark, folder)
    last = store.read(rollup.ROLLUP) if store.has(rollup.ROLLUP) else _rollup(spark, folder)
    return quality.rollup_staleness(star, last)


# --------------------------------------------------------------------------- loads and tables

def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_dimensions(_star(spark, folder), _store(spark, "load_dimensions"))


def load_shipments(spark: SparkSession, folder: str) -> DataFrame:
    star, store = _star(spark, folder), _store(spark, "load_shipments")
    out = loads.load_shipments(star, store)
    rollup.refresh_throughput(loads.loaded_star(star, store), store)
    return out


def load_scans(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_scans(_star(spark, folder), _store(spark, "load_scans"))


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return loads.rejection_summary(_star(spark, folder))


def refresh_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and publish a new rollup version for this folder; readers move to it."""
    star = _star(spark, folder)
    return rollup.refresh_throughput(star, _published(spark, folder),
                                     note=rollup.source_fingerprint(star))


def nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load dimensions and facts, refresh the rollup, gate on the loaded tables.

    Failed checks are logged and returned; `quality.enforce_gate` raises for them.
    """
    store = _store(spark, "nightly_load")
    star = warehouse.build_warehouse(_star(spark, folder), store)
    report = quality.quality_report(star, store.read(rollup.ROLLUP))
    rows = quality.enforce_gate(report, raise_on_failure=False)
    return spark.createDataFrame(rows, report.schema)


def open_new_months(spark: SparkSession, folder: str) -> DataFrame:
    """Three further months for each fact, and the calendar up to the end of March 2026."""
    _, store = _loaded(spark, folder, "open_new_months")
    months = {table: count + 3 for table, (_, count) in S.DECLARED_MONTHS.items()}
    return warehouse.open_new_months(_star(spark, folder), store, months, "2026-03-31")


def daily_landing_run(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    _, store = _loaded(spark, folder, "daily_landing_run")
    return warehouse.land_parcels(star, store, star.table("shipment_landing"))


def billing_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return upsert.billing_adjustments(_star(spark, folder))


def upsert_shipment_landing(spark: SparkSession, folder: str) -> DataFrame:
    out = rollup.apply_landing(_star(spark, folder), _store(spark, "upsert_shipment_landing"))
    return out["applied"]


def incremental_throughput_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rollup, apply the landing files, then refresh only touched facility-days."""
    star, store = _star(spark, folder), _store(spark, "incremental_throughput_refresh")
    rollup.refresh_throughput(star, store)
    applied = rollup.apply_landing(star, store)
    after = star.with_tables(fact_shipment=applied["parcels"])
    return rollup.incremental_refresh(after, store, applied["changes"], applied["watermark"])


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return upsert.assign_surrogate_keys(star.table("shipment_landing"),
                                        star.table("fact_shipment"))


def monthly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.monthly_partitions(_star(spark, folder), "fact_shipment", "2023-01", 36)


def unroutable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.unroutable_rows(_star(spark, folder))


def read_time_range(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return conform.read_time_range(spark, star.paths["fact_scan_event"], "fact_scan_event",
                                   "2025-06-01 00:00:00", "2025-07-01 00:00:00")


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    conformed, rejected = conform.conform_table(spark.read.parquet(star.paths["fact_shipment"]),
                                                "fact_shipment")
    _store(spark, "conform_table").publish("fact_shipment_rejected", rejected)
    return conformed


def drop_months(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _loaded(spark, folder, "drop_months")
    return maintenance.drop_months(store, "2023-07-01")


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    _, store = _loaded(spark, folder, "table_sizes")
    return maintenance.table_sizes(store)


def cluster_for_lookup(spark: SparkSession, folder: str) -> DataFrame:
    star, store = _star(spark, folder), _store(spark, "cluster_for_lookup")
    return maintenance.cluster_for_lookup(store, star.table("fact_shipment"))


# --------------------------------------------------------------------------- dimension history

def facility_history(spark: SparkSession, folder: str) -> DataFrame:
    star, store = _star(spark, folder), _store(spark, "facility_history")
    store.publish("facility_history", history.facility_history(star))
    return store.read("facility_history")


def service_level_history(spark: SparkSession, folder: str) -> DataFrame:
    star, store = _star(spark, folder), _store(spark, "service_level_history")
    store.publish("service_level_history", history.service_level_history(star))
    return store.read("service_level_history")


def apply_facility_changes(spark: SparkSession, folder: str) -> DataFrame:
    star, store = _star(spark, folder), _store(spark, "apply_facility_changes")
    store.publish("dim_facility", history.apply_facility_changes(star))
    store.publish("facility_changes_rejected", history.rejected_facility_changes(star))
    return store.read("dim_facility")


def utilisation_at_capacity_in_force(spark: SparkSession, folder: str) -> DataFrame:
    return history.utilisation_at_capacity_in_force(_star(spark, folder))


def sla_breaches_as_of_ship_time(spark: SparkSession, folder: str) -> DataFrame:
    return history.sla_breaches_as_of_ship_time(_star(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(_star(spark, folder))


def approx_top_lanes(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_lanes(_star(spark, folder))


# --------------------------------------------------------------------------- builders

def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return builders.calendar_like(_star(spark, folder))


def build_facilities(spark: SparkSession, folder: str) -> DataFrame:
    facilities = _star(spark, folder).table("dim_facility")
    return builders.build_facilities(spark, facilities.count(), *builders.places(facilities))


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    n = _star(spark, folder).table("dim_customer").count()
    return builders.build_customers(spark, n)


def expand_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    return builders.expand_by_weight(_star(spark, folder).table("dim_date"))


def weighted_pick(spark: SparkSession, folder: str) -> DataFrame:
    """One pool day for each id from 1 to 2,000,000."""
    pool = builders.expand_by_weight(_star(spark, folder).table("dim_date"))
    return builders.weighted_pick(spark.range(1, 2_000_001), pool)


def assign_weighted_category(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return builders.assign_weighted_category(builders.parcel_ids(star), builders.STATUS_SHARES)


def assign_skewed_key(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    n = star.table("dim_customer").count()
    return builders.assign_skewed_key(builders.parcel_ids(star), n)


def build_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated parcels as the stored fact has, over its calendar and dimensions."""
    star = _star(spark, folder)
    n = star.table("fact_shipment").count()
    return builders.build_shipments(spark, n, *(star.table(f"dim_{t}") for t in
                                                ("date", "carrier", "facility", "service_level", "customer")))


def expand_scans(spark: SparkSession, folder: str) -> DataFrame:
    return builders.expand_scans(_star(spark, folder).table("fact_shipment"))


def generate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a warehouse the size of the given one, then load, refresh and gate it."""
    from waybill.plans import generate
    star = _star(spark, folder)
    n = star.table("fact_shipment").count()
    return generate.generate_warehouse(star, _store(spark, "generate_warehouse"), n)


# --------------------------------------------------------------------------- streaming

def _progress(spark: SparkSession, folder: str, job: str) -> str:
    """Where a stream over one input folder keeps its tables and progress, so that it resumes."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "waybill", "streams", tag, job)


def stream_scan_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from waybill.streaming import scans
    return scans.stream_scan_ingest(_star(spark, folder), folder,
                                    _progress(spark, folder, "stream_scan_ingest"))


def stream_facility_daily_scans(spark: SparkSession, folder: str) -> DataFrame:
    from waybill.streaming import scans
    return scans.stream_facility_daily_scans(_star(spark, folder), folder,
                                             _progress(spark, folder, "stream_facility_daily_scans"))


def stream_parcel_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    from waybill.streaming import scans
    return scans.stream_parcel_latest_status(_star(spark, folder), folder,
                                             _progress(spark, folder, "stream_parcel_latest_status"))


def stream_throughput_rollup(spark: SparkSession, folder: str) -> DataFrame:
    from waybill.streaming import parcels
    return parcels.stream_throughput_rollup(_star(spark, folder), folder,
                                            _progress(spark, folder, "stream_throughput_rollup"))


def stream_shipment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from waybill.streaming import parcels
    return parcels.stream_shipment_upsert(_star(spark, folder), folder,
                                          _progress(spark, folder, "stream_shipment_upsert"))


# --------------------------------------------------------------------------- predictions and stored reports

def facility_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The last quarter of 2025, from what was known before it."""
    return predictions.facility_volume_forecast(_star(spark, folder), "2025-10-01", 92)


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.late_delivery_risk(_star(spark, folder), "2025-10-01")


def late_parcel_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.late_parcel_bottlenecks(_star(spark, folder))


def facility_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.facility_backlog_by_day(_star(spark, folder))


def carrier_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_allocation(_star(spark, folder))


def delivery_eta(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.delivery_eta(_star(spark, folder), "2025-10-01")


def parcel_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Stored by ship month; the next run replaces the table."""
    store = _published(spark, folder)
    mart = journeys.parcel_mart(_star(spark, folder))
    columns = mart.columns
    store.publish_months("parcel_mart", mart.repartitionByRange("ship_month", "shipment_id"), "ship_month")
    return store.read("parcel_mart").select(*columns)


def repair_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_parcels(_star(spark, folder), _store(spark, "repair_parcels"))


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Over the standing warehouse and its rollup; the next run replaces the six tables."""
    star, store = _loaded(spark, folder, "report_pack")
    return reporting.publish_reports(star, store.read(rollup.ROLLUP), _published(spark, folder))


def stream_overdue_parcels(spark: SparkSession, folder: str) -> DataFrame:
    from waybill.streaming import alerts
    return alerts.stream_overdue_parcels(_star(spark, folder), folder, _progress(spark, folder, "stream_overdue_parcels"))
