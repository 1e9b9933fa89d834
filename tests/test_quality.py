"""Data-quality checks against DuckDB oracles, and planted defects each check must find."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from waybill import jobs
from waybill import schema as S
from waybill.operators import quality
from waybill.operators import quality_sql as Q
from waybill.sources.star import Star

CASES = [
    ("orphan_carriers", Q.ORPHAN_CARRIERS_SQL),
    ("orphan_scans", Q.ORPHAN_SCANS_SQL),
    ("negative_transit", Q.NEGATIVE_TRANSIT_SQL),
    ("status_mismatch", Q.STATUS_MISMATCH_SQL),
    ("duplicate_tracking", Q.DUPLICATE_TRACKING_SQL),
    ("sequence_gaps", Q.SEQUENCE_GAPS_SQL),
    ("date_key_mismatch", Q.DATE_KEY_MISMATCH_SQL),
    ("null_violations", Q.NULL_VIOLATIONS_SQL),
    ("rule_violations", Q.RULE_VIOLATIONS_SQL),
    ("key_violations", Q.KEY_VIOLATIONS_SQL),
    ("foreign_key_violations", Q.FOREIGN_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_oracle(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, data_dir(folder), sql)


def _t(s):
    return dt.datetime.fromisoformat(s)


def _star_with(spark, ships, scans):
    base = Star(spark, data_dir("sf0.001"))
    return base.with_tables(
        fact_shipment=spark.createDataFrame(ships, S.FACT_SHIPMENT),
        fact_scan_event=spark.createDataFrame(scans, S.FACT_SCAN_EVENT))


def _ship(i, shipped, delivered, status="delivered", carrier=1, date_key=None, tracking=None):
    shipped = _t(shipped)
    return (i, tracking or f"TRK{i:012d}", shipped, _t(delivered) if delivered else None,
            date_key or int(shipped.strftime("%Y%m%d")), carrier, 1, 2, 1, 1, 500,
            Decimal("10.00"), Decimal("5.00"), 1, status)


def test_planted_defects_are_found(spark):
    ships = [
        _ship(1, "2024-03-01 10:00:00", "2024-03-02 10:00:00"),
        _ship(1, "2024-03-01 10:00:00", "2024-03-02 10:00:00"),       # a plain resend
        _ship(2, "2024-03-01 10:00:00", "2024-03-01 09:00:00"),       # delivered before shipped
        _ship(3, "2024-03-01 10:00:00", None, status="delivered"),    # delivered, no time
        _ship(4, "2024-03-01 10:00:00", "2024-03-03 10:00:00", status="in_transit"),
        _ship(5, "2024-03-01 23:59:59", None, status="in_transit", date_key=20240302),
        _ship(6, "2024-03-01 10:00:00", None, status="lost", carrier=99),
        _ship(7, "2024-03-01 10:00:00", None, status="lost", tracking="TRK000000000001"),
    ]
    scans = [
        (997 * 32 + 1, 997, _t("2024-03-01 11:00:00"), 1, "accepted", 1),
        (997 * 32 + 3, 997, _t("2024-03-02 11:00:00"), 1, "arrived", 3),
        (1 * 32 + 1, 1, _t("2024-03-01 11:00:00"), 1, "accepted", 1),
    ]
    star = _star_with(spark, ships, scans)
    assert [r.carrier_key for r in quality.orphan_carriers(star).collect()] == [99]
    assert {r.shipment_id for r in quality.orphan_scans(star).collect()} == {997}
    neg = quality.negative_transit(star).collect()
    assert [(r.shipment_id, r.transit_seconds) for r in neg] == [(2, -3600)]
    assert {(r.shipment_id, r.problem) for r in quality.status_mismatch(star).collect()} == {
        (3, "delivered_without_time"), (4, "in_transit_with_time")}
    assert [(r.tracking_number, r.parcels) for r in quality.duplicate_tracking(star).collect()] \
        == [("TRK000000000001", 2)]
    assert [r.shipment_id for r in quality.sequence_gaps(star).collect()] == [997]
    assert [(r.shipment_id, r.expected_date_key)
            for r in quality.date_key_mismatch(star).collect()] == [(5, 20240301)]
    keys = quality.key_violations(star).collect()
    assert [(r.row_id, r.copies, r.identical) for r in keys] == [(1, 2, True)]


def test_strict_sequence_check_catches_repeats(spark):
    scans = [(997 * 32 + s, 997, _t(f"2024-03-0{s} 11:00:00"), 1, "arrived", q)
             for s, q in ((1, 1), (2, 1), (3, 3))]
    star = _star_with(spark, [_ship(997, "2024-03-01 10:00:00", None, "in_transit")], scans)
    assert quality.sequence_gaps(star).count() == 0
    assert quality.sequence_gaps(star, strict=True).count() == 1


def test_gate_raises_once_naming_every_failed_check(spark):
    star = Star(spark, data_dir("sf0.001"))
    from waybill.operators.reports import daily_facility_throughput
    report = quality.quality_report(star, daily_facility_throughput(star))
    rows = {r.check_name: r for r in report.collect()}
    assert list(rows) == list(quality.GATE_CHECKS)
    assert rows["rollup_staleness"].passed
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(report)
    for name, r in rows.items():
        assert (name in str(err.value)) == (not r.passed)
