"""Loads, maintenance and builders: oracles where the result is fixed, laws where it is not."""

from __future__ import annotations

import os
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from waybill import jobs
from waybill.operators import reports
from waybill.plans import loads, maintenance, repair, rollup
from waybill.plans import plans_sql as Q
from waybill.plans.store import TableStore
from waybill.sources.star import Star

CASES = [
    ("load_shipments", Q.LOAD_SHIPMENTS_SQL),
    ("load_scans", Q.LOAD_SCANS_SQL),
    ("repair_parcels", Q.REPAIR_PARCELS_SQL),
    ("load_rejections", Q.LOAD_REJECTIONS_SQL),
    ("monthly_partitions", Q.MONTHLY_PARTITIONS_SQL),
    ("unroutable_rows", Q.UNROUTABLE_ROWS_SQL),
    ("read_time_range", Q.READ_TIME_RANGE_SQL),
    ("conform_table", Q.CONFORM_TABLE_SQL),
    ("assign_surrogate_keys", Q.ASSIGN_SURROGATE_KEYS_SQL),
    ("build_calendar", Q.BUILD_CALENDAR_SQL),
    ("expand_by_weight", Q.EXPAND_BY_WEIGHT_SQL),
    ("nightly_load", Q.NIGHTLY_LOAD_SQL),
    ("drop_months", Q.DROP_MONTHS_SQL),
    ("billing_adjustments", Q.BILLING_ADJUSTMENTS_SQL),
    ("upsert_shipment_landing", Q.UPSERT_SHIPMENT_LANDING_SQL),
    ("incremental_throughput_refresh", Q.INCREMENTAL_THROUGHPUT_REFRESH_SQL),
    ("stream_shipment_upsert", Q.UPSERT_SHIPMENT_LANDING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_oracle(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, data_dir(folder), sql)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="waybill-store-"))


def test_refresh_keeps_open_readers_on_their_snapshot(spark):
    star = Star(spark, data_dir("sf0.001"))
    store = _store(spark)
    first = rollup.refresh_throughput(star, store)
    before = first.count()
    fewer = star.with_tables(fact_shipment=star.table("fact_shipment")
                             .where(F.col("origin_facility_key") != 1))
    rollup.refresh_throughput(fewer, store)
    assert first.count() == before
    assert store.read(rollup.ROLLUP).count() < before
    assert len(store.versions(rollup.ROLLUP)) == 2


def test_incremental_refresh_equals_full_refresh_and_is_idempotent(spark):
    star = Star(spark, data_dir("sf0.01"))
    store = _store(spark)
    rollup.refresh_throughput(star, store)
    applied = rollup.apply_landing(star, store)
    after = star.with_tables(fact_shipment=applied["parcels"])
    inc = rollup.incremental_refresh(after, store, applied["changes"], applied["watermark"])
    full = reports.daily_facility_throughput(after)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    versions = len(store.versions(rollup.ROLLUP))
    again = rollup.incremental_refresh(after, store, applied["changes"], applied["watermark"])
    assert len(store.versions(rollup.ROLLUP)) == versions
    assert again.exceptAll(inc).count() == 0


def test_upsert_applied_twice_changes_nothing(spark):
    star = Star(spark, data_dir("sf0.01"))
    store = _store(spark)
    once = rollup.apply_landing(star, store)["parcels"]
    twice = rollup.apply_landing(star.with_tables(fact_shipment=once), store)["parcels"]
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    applied = store.read("shipment_applied")
    assert applied.groupBy("tracking_number").count().where("count > 1").count() == 0
    assert set(r.action for r in applied.select("action").distinct().collect()) == {"update"}


def test_drop_months_removes_only_old_months(spark):
    star = Star(spark, data_dir("sf0.01"))
    store = _store(spark)
    loads.load_fact(star, store, "fact_shipment")
    before = store.read("fact_shipment")
    kept_months = {m: d for m, d in store.months("fact_shipment").items() if m >= "2023-07-01"}
    files = set(_files(store.path("fact_shipment")))
    total = before.count()
    old = before.where(F.col("ship_month") < F.lit("2023-07-01").cast("date")).count()
    removed = maintenance.drop_months(store, "2023-07-01", tables=("fact_shipment",)).collect()
    assert sum(r.rows_removed for r in removed) == old > 0
    after = store.read("fact_shipment")
    assert after.count() == total - old
    assert before.count() == total  # a reader of the earlier version is undisturbed
    assert after.where(F.col("ship_month") < F.lit("2023-07-01").cast("date")).count() == 0
    assert store.months("fact_shipment") == kept_months
    assert set(_files(store.path("fact_shipment"))) == files


def _files(path):
    out = []
    for root, _, names in os.walk(path.replace("file:", "")):
        out += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return out


def test_table_sizes_count_stored_rows(spark):
    star = Star(spark, data_dir("sf0.001"))
    store = _store(spark)
    loads.load_fact(star, store, "fact_shipment")
    loads.load_fact(star, store, "fact_scan_event")
    rows = {r.table_name: r for r in maintenance.table_sizes(store).collect()}
    assert rows["fact_shipment"].row_count == store.read("fact_shipment").count()
    assert rows["fact_scan_event"].row_count == store.read("fact_scan_event").count()
    assert rows["fact_shipment"].size_bytes > 0
    assert rows["fact_shipment"].size_pretty.endswith(("bytes", "kB", "MB"))


def test_cluster_for_lookup_keeps_the_multiset(spark):
    star = Star(spark, data_dir("odd"))
    store = _store(spark)
    src = star.table("fact_shipment")
    out = maintenance.cluster_for_lookup(store, src)
    assert out.count() == src.count()
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_load_writes_accepted_rows_once(spark):
    store = _store(spark)
    loads.load_fact(Star(spark, data_dir("odd")), store, "fact_shipment")
    loaded, rejected = store.read("fact_shipment"), store.read("fact_shipment_rejected")
    assert "reasons" in rejected.columns and "reasons" not in loaded.columns
    files = spark.read.schema("shipment_id long").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    folders = [str(p) for p in pathlib.Path(store.root).iterdir() if p.name != "_versions"]
    # Rejected rows lie in the load's own folder and in their table.
    assert rejected.count() > 0 and files.parquet(*folders).count() == loaded.count() + 2 * rejected.count()


def test_load_rerun_replaces_rather_than_appends(spark):
    star = Star(spark, data_dir("sf0.001"))
    store = _store(spark)
    a = loads.load_fact(star, store, "fact_scan_event").count()
    b = loads.load_fact(star, store, "fact_scan_event").count()
    assert a == b


def test_load_dimensions_rejects_planted_defects(spark):
    # Made-up defective dimension rows, added to real rows for this test.
    from pyspark.sql import functions as F

    from waybill import schema as S
    from waybill.plans import plans_sql

    src = Star(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="waybill-dims-")
    carriers = src.table("dim_carrier")
    extra = spark.createDataFrame(
        [(11, "ZZ1", "Zed", "teleport", True),             # transport mode not allowed
         (12, "ZZ2", None, "road", True),                  # NULL name
         (13, "ZZ3", "Dup code A", "air", True),
         (14, "ZZ3", "Dup code B", "air", True)],          # code shared by two rows
        S.DIM_CARRIER)
    (carriers.unionByName(carriers.limit(2)).unionByName(extra).drop("is_active")
     .write.parquet(f"{folder}/dim_carrier.parquet"))
    for t in ("dim_date", "dim_facility", "dim_service_level", "dim_customer"):
        src.table(t).write.parquet(f"{folder}/{t}.parquet")
    star = Star(spark, folder)
    store = _store(spark)
    got = loads.load_dimensions(star, store)
    assert_same_rows(got, folder, plans_sql.LOAD_DIMENSIONS_SQL)
    stored = store.read("dim_carrier")
    assert stored.where(F.col("is_active").isNull() | ~F.col("is_active")).count() == 0
    rejected = {r.carrier_code for r in store.read("dim_carrier_rejected").collect()}
    assert {"ZZ1", "ZZ2", "ZZ3"} <= rejected


def test_generated_warehouse_passes_the_gate_with_a_peak_near_double(spark):
    from waybill.plans import generate

    store = _store(spark)
    report = generate.generate_warehouse(Star(spark, data_dir("sf0.001")), store, n_parcels=60000)
    rows = {r.check_name: r for r in report.collect()}
    assert all(r.passed for r in rows.values()), rows
    daily = (store.read("daily_facility_throughput").groupBy("full_date", "is_peak_season")
             .agg(F.sum("shipments_out").alias("n")).groupBy("is_peak_season")
             .agg(F.avg("n").alias("mean")).collect())
    means = {r.is_peak_season: r["mean"] for r in daily}
    assert 1.8 <= means[True] / means[False] <= 2.2, means


def test_published_rollup_refreshes_when_an_input_file_changes(spark):
    import shutil

    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="waybill-inputs-")
    for t in ("fact_shipment", "dim_date", "dim_facility"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    store = _store(spark)
    first = rollup.published_rollup(Star(spark, folder), store).count()
    rollup.published_rollup(Star(spark, folder), store).count()
    assert len(store.versions(rollup.ROLLUP)) == 1
    path = os.path.join(folder, "fact_shipment.parquet")
    table = pq.read_table(path)
    pq.write_table(table.slice(0, table.num_rows // 2), path)
    second = rollup.published_rollup(Star(spark, folder), store)
    assert len(store.versions(rollup.ROLLUP)) == 2
    fresh = reports.daily_facility_throughput(Star(spark, folder))
    assert second.count() < first
    assert second.exceptAll(fresh).count() == 0 and fresh.exceptAll(second).count() == 0


def test_repaired_parcels_need_no_repair(spark):
    star, store = Star(spark, data_dir("odd")), _store(spark)
    repairs = repair.repair_parcels(star, store)
    assert {r["repaired"] for r in repairs.collect()} == {True, False}
    stored = store.read("fact_shipment").select(*star.table("fact_shipment").columns)
    again = repair.parcel_repairs(star.with_tables(fact_shipment=stored))
    # Those left are the ones that can't be repaired, and nothing changes for them.
    assert again.where("repaired or not (old_status <=> new_status and old_delivered_at <=> new_delivered_at)").isEmpty()
    assert again.count() == repairs.where("not repaired").count()
    key = ["shipment_id", "shipped_at"]
    untouched = star.table("fact_shipment").distinct().join(repairs, key, "left_anti")
    left = stored.join(repairs, key, "left_anti")
    assert untouched.exceptAll(left).isEmpty() and left.exceptAll(untouched).isEmpty()
