"""The standing warehouse: months that share files, new months, and landed parcels."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from waybill.plans import loads, maintenance
from waybill.plans.store import TableStore
from waybill.sources.star import Star

MORE_MONTHS = {"fact_shipment": 39, "fact_scan_event": 42}


def _branch(store):
    return store.branch(tempfile.mkdtemp(prefix="waybill-branch-"))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_declared_months_are_added_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="waybill-store-"))
    assert maintenance.declare_months(store, "fact_shipment", "2023-01-01", 3).count() == 3
    assert maintenance.declare_months(store, "fact_shipment", "2023-01-01", 3).count() == 3
    assert maintenance.declare_months(store, "fact_shipment", "2023-03-01", 3).count() == 5


def test_dimension_rows_that_do_not_convert_are_stored(spark):
    folder = tempfile.mkdtemp(prefix="waybill-odd-")
    star = Star(spark, data_dir("sf0.001"))
    # A made-up carrier with a key that is no number.
    bad = star.table("dim_carrier").limit(1).withColumn("carrier_key", F.lit("seven"))
    star.table("dim_carrier").withColumn("carrier_key", F.col("carrier_key").cast("string")).unionByName(bad).write.parquet(f"{folder}/dim_carrier.parquet")
    star.paths["dim_carrier"] = f"{folder}/dim_carrier.parquet"
    store = TableStore(spark, folder)
    counts = {r["table_name"]: r for r in loads.load_dimensions(star, store).collect()}
    assert counts["dim_carrier"]["rows_rejected"] == 1
    stored = store.read("dim_carrier_rejected").collect()
    assert [(r["carrier_key"], r["reasons"]) for r in stored] == [("seven", ["unconvertible:carrier_key"])]
