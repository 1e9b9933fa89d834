"""Physical plans: filters reach the scan, dimensions broadcast, months prune, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from tests.conftest import data_dir
from waybill import jobs
from waybill.plans import loads, upsert
from waybill.plans.store import TableStore
from waybill.sources.star import Star


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_filters_and_pruned_columns_reach_the_scan(spark):
    plan = _plan(jobs.carrier_sla_by_quarter(spark, data_dir("sf0.001")))
    scan = plan.split("fact_shipment.parquet]")[1].split("\n\n")[0]
    assert "EqualTo(status,delivered)" in scan
    assert "GreaterThanOrEqual(shipped_at" in scan and "LessThan(shipped_at" in scan
    read = scan.split("ReadSchema: ")[1].split("\n")[0]
    assert "shipped_at" in read and "customer_key" not in read and "tracking_number" not in read


def test_dimensions_are_broadcast(spark):
    plan = _plan(jobs.lane_on_time_rate(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["daily_facility_throughput", "carrier_monthly_trend",
                                  "top_customers_by_region", "facility_dwell_stats",
                                  "quality_gate", "sla_breaches_as_of_ship_time"])
def test_reports_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reports_over_loaded_facts_skip_deduplication(spark):
    from waybill.operators import reports
    from waybill.plans import loads as L

    star = Star(spark, data_dir("sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="waybill-store-"))
    L.load_fact(star, store, "fact_shipment")
    loaded = L.loaded_star(star, store)
    fast = reports.daily_facility_throughput(loaded)
    forced = reports.daily_facility_throughput(
        star.with_tables(fact_shipment=loaded.table("fact_shipment")))
    assert fast.exceptAll(forced).count() == 0 and forced.exceptAll(fast).count() == 0
    assert _plan(fast).count("Exchange") < _plan(forced).count("Exchange")


@pytest.mark.parametrize("name", ["null_violations", "rule_violations", "foreign_key_violations"])
def test_only_violations_are_shuffled(spark, name):
    """Whole fact rows never move: what is shuffled is a key and its problems."""
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    shuffled = [part.split("Input [")[1].split("]")[0] for part in plan.split("\n\n")
                if part.lstrip().startswith("(") and ") Exchange" in part.split("\n")[0]]
    assert shuffled
    assert not any("tracking_number" in columns or "scan_sequence" in columns for columns in shuffled)


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(" Exchange " in line for line in plan.split("\n"))


def test_rows_laid_out_by_month_and_id_are_judged_where_they_lie(spark):
    star = Star(spark, data_dir("sf0.001"))
    laid = loads._with_month(star.table("fact_scan_event"), "fact_scan_event").repartitionByRange("scan_month", "scan_id")
    assert _shuffles(loads.tag_rejections(star, laid, "fact_scan_event", ("2023-01-01", 39))) == 1


def test_an_upsert_searches_the_parcels_once(spark):
    plan = upsert.plan_upsert(Star(spark, data_dir("sf0.001")))
    assert "fact_shipment.parquet" not in _plan(plan["quarantine"])
