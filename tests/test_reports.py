"""Reports against independent DuckDB queries, on the generated tables and the odd copy."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from waybill import jobs
from waybill.operators import reports_sql as Q

CASES = [
    ("daily_facility_throughput", Q.DAILY_FACILITY_THROUGHPUT_SQL),
    ("carrier_sla_by_quarter", Q.CARRIER_SLA_BY_QUARTER_SQL),
    ("carrier_monthly_trend", Q.CARRIER_MONTHLY_TREND_SQL),
    ("top_customers_by_region", Q.TOP_CUSTOMERS_BY_REGION_SQL),
    ("scan_dwell_times", Q.SCAN_DWELL_TIMES_SQL),
    ("late_parcel_bottlenecks", Q.LATE_PARCEL_BOTTLENECKS_SQL),
    ("carrier_allocation", Q.CARRIER_ALLOCATION_SQL),
    ("parcel_mart", Q.PARCEL_MART_SQL),
    ("facility_utilisation", Q.FACILITY_UTILISATION_SQL),
    ("peak_season_effect", Q.PEAK_SEASON_EFFECT_SQL),
    ("sla_breach_counts", Q.SLA_BREACH_COUNTS_SQL),
    ("customer_totals", Q.CUSTOMER_TOTALS_SQL),
    ("parcel_history", Q.PARCEL_HISTORY_SQL),
    ("regional_revenue_rollup", Q.REGIONAL_REVENUE_ROLLUP_SQL),
    ("regional_revenue_direct", Q.REGIONAL_REVENUE_DIRECT_SQL),
    ("customer_recent_shipments", Q.CUSTOMER_RECENT_SHIPMENTS_SQL),
    ("carrier_exceptions", Q.CARRIER_EXCEPTIONS_SQL),
    ("find_by_tracking", Q.FIND_BY_TRACKING_SQL),
    ("customer_monthly_spend", Q.CUSTOMER_MONTHLY_SPEND_SQL),
    ("carrier_scorecard", Q.CARRIER_SCORECARD_SQL),
    ("customer_sla_breaches", Q.CUSTOMER_SLA_BREACHES_SQL),
    ("service_transit_percentiles", Q.SERVICE_TRANSIT_PERCENTILES_SQL),
    ("hub_hourly_load", Q.HUB_HOURLY_LOAD_SQL),
    ("lane_volume_monthly", Q.LANE_VOLUME_MONTHLY_SQL),
    ("lane_on_time_rate", Q.LANE_ON_TIME_RATE_SQL),
    ("parcel_journey_summary", Q.PARCEL_JOURNEY_SUMMARY_SQL),
    ("facility_dwell_stats", Q.FACILITY_DWELL_STATS_SQL),
    ("dwell_by_hour_of_day", Q.DWELL_BY_HOUR_OF_DAY_SQL),
    ("exception_backlog", Q.EXCEPTION_BACKLOG_SQL),
    ("stalled_parcels", Q.STALLED_PARCELS_SQL),
    ("facility_backlog_by_day", Q.FACILITY_BACKLOG_BY_DAY_SQL),
    ("volume_by_weekday", Q.VOLUME_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_oracle(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, data_dir(folder), sql)


def test_rollup_and_direct_revenue_agree(spark):
    folder = data_dir("sf0.01")
    a = sorted(jobs.regional_revenue_rollup(spark, folder).collect())
    b = sorted(jobs.regional_revenue_direct(spark, folder).collect())
    assert a == b and a
