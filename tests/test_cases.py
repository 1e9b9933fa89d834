"""Hand-sized cases for boundaries, ties, NULLs, rounding and row order.

All rows here are made up for the tests: a tiny star with one carrier, one
service level and a few facilities, days and merchants.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.conftest import data_dir
from waybill import schema as S
from waybill.operators import  reports
from waybill.plans import loads
from waybill.sources.star import Star


def t(s):
    return dt.datetime.fromisoformat(s)


def _ship(i, shipped, delivered=None, status="delivered", service=1, customer=1, origin=1,
          cost="10.00", carrier=1):
    shipped = t(shipped)
    return (i, f"TRK{i:012d}", shipped, t(delivered) if delivered else None,
            int(shipped.strftime("%Y%m%d")), carrier, origin, 2, service, customer, 500,
            D("10.00"), D(cost), 1, status)


@pytest.fixture(scope="module")
def tiny(spark):
    base = Star(spark, data_dir("sf0.001"))
    carriers = spark.createDataFrame([(1, "CAR", "Carrier", "road", True)], S.DIM_CARRIER)
    services = spark.createDataFrame([(1, "DAY", "Day", 24, True)], S.DIM_SERVICE_LEVEL)
    facilities = spark.createDataFrame(
        [(1, "FAC0001", "Alpha hub", "hub", "Alpha", "North", "QZ", 20000),
         (2, "FAC0002", "Beta depot", "depot", "Beta", "North", "QZ", 100),
         (3, "FAC0003", "Gamma depot", "depot", "Gamma", "South", "QZ", 100)], S.DIM_FACILITY)
    customers = spark.createDataFrame(
        [(k, f"C{k}", f"Merchant {k}", "sme", "QZ", dt.date(2022, 1, 1)) for k in range(1, 9)],
        S.DIM_CUSTOMER)

    def make(ships, scans=()):
        return base.with_tables(
            dim_carrier=carriers, dim_service_level=services, dim_facility=facilities,
            dim_customer=customers,
            fact_shipment=spark.createDataFrame(list(ships), S.FACT_SHIPMENT),
            fact_scan_event=spark.createDataFrame(list(scans), S.FACT_SCAN_EVENT))
    return make


def test_sla_boundary_and_threshold(tiny):
    star = tiny([
        _ship(1, "2025-02-01 00:00:00", "2025-02-02 00:00:00"),            # exactly 24 h
        _ship(2, "2025-02-01 00:00:00", "2025-02-02 00:00:01"),            # 24 h 1 s
        _ship(3, "2025-02-01 00:00:00", "2025-02-03 12:00:00", "delayed"),  # 60 h
        _ship(4, "2025-02-01 00:00:00", None, "in_transit"),
    ])
    r1 = reports.carrier_sla_by_quarter(star, min_shipments=0).collect()
    assert [(r.shipments, r.sla_breaches, r.breach_pct, r.avg_transit_hours) for r in r1] == [
        (2, 1, D("50.00"), D("24.0"))]
    assert reports.carrier_sla_by_quarter(star, min_shipments=2).count() == 0
    r8 = reports.sla_breach_counts(star, "2025-01-01", "2026-01-01").collect()
    assert [(r.carrier_code, r.sla_breaches) for r in r8] == [("CAR", 2)]


def test_missing_month_is_not_filled(tiny):
    ships = ([_ship(i, "2025-01-10 10:00:00") for i in range(1, 11)]
             + [_ship(100 + i, "2025-02-10 10:00:00") for i in range(20)]
             + [_ship(200 + i, "2025-04-10 10:00:00") for i in range(15)])
    rows = reports.carrier_monthly_trend(tiny(ships)).collect()
    assert [r.prev_month for r in rows] == [None, 10, 20]
    assert [r.pct_change for r in rows] == [None, D("100.0"), D("-25.0")]
    assert [r.rolling_3mo_avg for r in rows] == [D("10"), D("15"), D("15")]
    assert [r.month for r in rows] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1),
                                       dt.date(2025, 4, 1)]


def test_tie_at_the_cut_keeps_both(tiny):
    spends = [60, 50, 40, 30, 20, 20, 10]
    ships = [_ship(i + 1, "2025-03-01 10:00:00", customer=i + 1, cost=f"{s}.00")
             for i, s in enumerate(spends)]
    rows = reports.top_customers_by_region(tiny(ships)).collect()
    assert [r.spend_rank for r in rows] == [1, 2, 3, 4, 5, 5]
    assert rows[0].pct_of_region == D("26.09")


def test_utilisation_percentiles_without_binary_error(spark):
    rollup = spark.createDataFrame(
        [(2025, "North", "Alpha hub", D(u), 1, 0) for u in ("0.1000", "0.2000", "0.3000",
                                                            "0.4000")],
        "year smallint, region string, facility_name string, "
        "capacity_utilisation decimal(14,4), shipments_out bigint, failed bigint")
    r = reports.facility_utilisation(rollup).collect()[0]
    assert (r.avg_utilisation_pct, r.median_utilisation_pct, r.p95_utilisation_pct) == (
        D("25.0"), D("25.0"), D("38.5"))


def test_region_without_peak_sorts_first(spark):
    rollup = spark.createDataFrame(
        [("North", True, 10, 1), ("North", False, 5, 0), ("South", False, 4, 1)],
        "region string, is_peak_season boolean, shipments_out bigint, delayed bigint")
    rows = reports.peak_season_effect(rollup).collect()
    assert [r.region for r in rows] == ["South", "North"]
    assert rows[0].avg_daily_peak is None and rows[0].peak_multiplier is None
    assert rows[1].peak_multiplier == D("2.00")


def test_rounding_halves_and_unknown_customer(tiny):
    ships = [_ship(i, "2025-05-01 10:00:00", "2025-05-01 12:00:00") for i in range(1, 801)]
    ships[0] = _ship(1, "2025-05-01 10:00:00", "2025-05-03 12:00:00")
    star = tiny(ships)
    r = reports.carrier_sla_by_quarter(star, min_shipments=0).collect()[0]
    assert r.breach_pct == D("0.13")
    one = tiny([_ship(1, "2025-05-01 10:00:00", origin=1)])
    util = reports.daily_facility_throughput(one).collect()[0]
    assert util.capacity_utilisation == D("0.0001")
    totals = reports.customer_totals(star, customer_key=7).collect()
    assert [(x.shipments, x.revenue) for x in totals] == [(0, None)]


def test_last_month_routing(tiny, spark):
    ships = [_ship(1, "2025-12-31 10:00:00"), _ship(2, "2026-01-01 00:00:00")]
    scans = [(33, 1, t("2026-01-02 10:00:00"), 1, "accepted", 1)]
    star = tiny(ships, scans)
    ok_ships = loads.accepted(loads.tag_rejections(star, star.table("fact_shipment"),
                                                   "fact_shipment",
                                                   S.DECLARED_MONTHS["fact_shipment"]))
    assert [r.shipment_id for r in ok_ships.collect()] == [1]
    ok_scans = loads.accepted(loads.tag_rejections(star, star.table("fact_scan_event"),
                                                   "fact_scan_event",
                                                   S.DECLARED_MONTHS["fact_scan_event"]))
    assert ok_scans.count() == 1
