"""Dimension histories and as-of reports against DuckDB oracles."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from waybill import jobs
from waybill.operators import history_sql as Q

CASES = [
    ("facility_history", Q.FACILITY_HISTORY_SQL),
    ("service_level_history", Q.SERVICE_LEVEL_HISTORY_SQL),
    ("apply_facility_changes", Q.APPLY_FACILITY_CHANGES_SQL),
    ("utilisation_at_capacity_in_force", Q.UTILISATION_AT_CAPACITY_IN_FORCE_SQL),
    ("sla_breaches_as_of_ship_time", Q.SLA_BREACHES_AS_OF_SHIP_TIME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_oracle(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, data_dir(folder), sql)
