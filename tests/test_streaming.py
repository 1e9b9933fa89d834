"""Streaming jobs end where the batch jobs end, also when stopped and restarted midway.

The feeds are real rows of the test tables split into several files, with one
file landed twice, so the streams see many batches, resends and late rows.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from waybill.operators import reports_sql as R
from waybill.plans import plans_sql as P
from waybill.plans import rollup
from waybill.plans.store import TableStore
from waybill.sources.star import Star
from waybill.streaming import alerts, feeds, parcels, scans


@pytest.fixture(autouse=True)
def _a_batch_for_each_file(monkeypatch):
    monkeypatch.setattr(feeds, "FILES_A_BATCH", 1)


def _feed(folder: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into `parts` files named <table>-NN.parquet in a fresh folder."""
    src = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    feed = tempfile.mkdtemp(prefix="waybill-feed-")
    step = -(-src.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = src.slice(i * step, step)
        path = os.path.join(feed, f"{table}-{i:02d}.parquet")
        files.append(path)
        pq.write_table(chunk, path)
    return feed, files


def _stage(feed_all: list[str], staged: str, upto: int, table: str):
    """Move the first `upto` files (plus a resend of file 0) into the watched folder."""
    for i, path in enumerate(feed_all[:upto]):
        target = os.path.join(staged, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
    resend = os.path.join(staged, f"{table}-resend.parquet")
    if upto > 1 and not os.path.exists(resend):
        os.link(feed_all[0], resend)


@pytest.fixture()
def scan_feed():
    folder = data_dir("odd")
    _, files = _feed(folder, "fact_scan_event", 4)
    staged = tempfile.mkdtemp(prefix="waybill-stage-")
    return folder, files, staged


def _restarted(run, folder, files, staged, table):
    out = tempfile.mkdtemp(prefix="waybill-stream-")
    _stage(files, staged, 2, table)
    run(out)
    _stage(files, staged, len(files), table)
    return run(out)


def test_scan_ingest_equals_batch_load_after_restart(spark, scan_feed):
    folder, files, staged = scan_feed
    star = Star(spark, folder)
    result = _restarted(lambda out: scans.stream_scan_ingest(star, staged, out),
                        folder, files, staged, "fact_scan_event")
    assert_same_rows(result, folder, P.LOAD_SCANS_SQL)


def test_facility_daily_scans_after_restart(spark, scan_feed):
    folder, files, staged = scan_feed
    star = Star(spark, folder)
    result = _restarted(lambda out: scans.stream_facility_daily_scans(star, staged, out),
                        folder, files, staged, "fact_scan_event")
    assert_same_rows(result, folder, R.STREAM_FACILITY_DAILY_SCANS_SQL)


def test_latest_status_after_restart(spark, scan_feed):
    folder, files, staged = scan_feed
    star = Star(spark, folder)
    result = _restarted(lambda out: scans.stream_parcel_latest_status(star, staged, out),
                        folder, files, staged, "fact_scan_event")
    assert_same_rows(result, folder, R.STREAM_PARCEL_LATEST_STATUS_SQL)


def test_throughput_rollup_after_restart(spark):
    folder = data_dir("odd")
    _, files = _feed(folder, "fact_shipment", 3)
    staged = tempfile.mkdtemp(prefix="waybill-stage-")
    star = Star(spark, folder)
    result = _restarted(lambda out: parcels.stream_throughput_rollup(star, staged, out),
                        folder, files, staged, "fact_shipment")
    assert_same_rows(result, folder, R.DAILY_FACILITY_THROUGHPUT_SQL)


def test_shipment_upsert_stream_equals_batch_upsert(spark):
    folder = data_dir("sf0.01")
    _, files = _feed(folder, "shipment_landing", 3)
    staged = tempfile.mkdtemp(prefix="waybill-stage-")
    star = Star(spark, folder)
    outs = []
    result = _restarted(lambda out: outs.append(out) or parcels.stream_shipment_upsert(star, staged, out),
                        folder, files, staged, "shipment_landing")
    store = TableStore(spark, tempfile.mkdtemp())
    batch = rollup.apply_landing(star, store)["applied"]
    key_free = [c for c in batch.columns if c != "shipment_id"]
    got, want = result.select(*key_free), batch.select(*key_free)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    updates = result.where("action = 'update'")
    assert updates.exceptAll(batch.where("action = 'update'")).count() == 0
    assert result.select("shipment_id").distinct().count() == result.count()
    # The stored parcels and the quarantine are those of the batch too, but for new parcels' numbers.
    columns = [c for c in parcels.PARCEL_COLUMNS if c != "shipment_id"]
    for got, want in ((parcels.merged_parcels(spark, outs[0]).select(*columns), store.read("fact_shipment").select(*columns)),
                      (parcels.quarantined_rows(spark, outs[0]), store.read("shipment_landing_rejected"))):
        want = want.select(*got.columns)
        assert not want.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_late_conflicting_version_rejects_an_accepted_scan(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from waybill import schema as S

    # Made-up scans: key (1, t) arrives clean, then in a conflicting version, then resent.
    t = dt.datetime(2025, 3, 1, 10, 0)
    first = [(1, 10, t, 1, "accepted", 1), (2, 10, t, 1, "departed", 2)]
    conflict = [(1, 10, t, 2, "accepted", 1)]
    staged = tempfile.mkdtemp(prefix="waybill-stage-")
    star = Star(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="waybill-stream-")
    for i, rows in enumerate([first, conflict, first]):
        (spark.createDataFrame(rows, S.FACT_SCAN_EVENT).coalesce(1).write
         .parquet(os.path.join(staged, f"part{i}")))
        for name in os.listdir(os.path.join(staged, f"part{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged, f"part{i}", name),
                        os.path.join(staged, f"fact_scan_event-{i}.parquet"))
        got = scans.stream_scan_ingest(star, staged, out)
        ids = sorted(r.scan_id for r in got.collect())
        assert ids == ([1, 2] if i == 0 else [2]), (i, ids)
    log = spark.read.parquet(os.path.join(out, "fact_scan_event_log"))
    rejected = scans.scan_quarantine(log).where(F.col("scan_id") == 1)
    assert rejected.count() == 2
    assert all("conflicting_key" in r.reasons for r in rejected.collect())


def test_overdue_alerts_after_restart(spark, scan_feed):
    folder, files, staged = scan_feed
    _, sent = _feed(folder, "fact_shipment", 3)
    star, out = Star(spark, folder), tempfile.mkdtemp(prefix="waybill-stream-")
    # Scans of parcels that are not known yet, then the rest in another order; the alerts of the first run change.
    _stage(files, staged, 2, "fact_scan_event")
    _stage(sent, staged, 1, "fact_shipment")
    first = alerts.stream_overdue_parcels(star, staged, out).collect()
    _stage(sent, staged, 3, "fact_shipment")
    alerts.stream_overdue_parcels(star, staged, out)
    _stage(files, staged, 4, "fact_scan_event")
    result = alerts.stream_overdue_parcels(star, staged, out)
    assert_same_rows(result, folder, R.STREAM_OVERDUE_PARCELS_SQL)
    assert set(first) - set(result.collect())
    assert alerts.stream_overdue_parcels(star, staged, out).count() == result.count()


def test_a_backlog_of_many_files_is_one_batch(spark, scan_feed, monkeypatch):
    monkeypatch.setattr(feeds, "FILES_A_BATCH", None)
    folder, files, staged = scan_feed
    _stage(files, staged, len(files), "fact_scan_event")
    out = tempfile.mkdtemp(prefix="waybill-stream-")
    result = scans.stream_facility_daily_scans(Star(spark, folder), staged, out)
    assert_same_rows(result, folder, R.STREAM_FACILITY_DAILY_SCANS_SQL)
    assert spark.read.parquet(os.path.join(out, "raw")).select("epoch").distinct().count() == 1


def test_a_scan_without_number_stays_in_quarantine(spark):
    # Made-up scans, one of them without its number.
    log = spark.sql("""select * from values (null, timestamp_ntz'2025-03-01 10:00:00', array('null:scan_id'), 0L),
                       (1L, timestamp_ntz'2025-03-01 10:00:00', array('reference:facility_key'), 0L),
                       (1L, timestamp_ntz'2025-03-01 10:00:00', cast(array() as array<string>), 1L)""").toDF("scan_id", "scanned_at", "reasons", "epoch")
    assert [r["scan_id"] for r in scans.scan_quarantine(log).collect()] == [None]


def test_a_first_batch_searches_no_earlier_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="waybill-stream-"), "raw")
    for epoch in (0, 1):
        feeds.append_epoch(spark.range(epoch, epoch + 2).selectExpr("id", "'a' as part"), path, epoch, ["part"])
    assert feeds.earlier_rows(spark, path, 0, "part", ["a"]) is None
    assert sorted(r["id"] for r in feeds.earlier_rows(spark, path, 1, "part", ["a"]).collect()) == [0, 1]
    assert feeds.earlier_rows(spark, path, 1, "part", ["b"]) is None
