"""Forecasts and risk scores: held-out error, and no knowledge of what comes after the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from waybill.functions.exprs import exceeds_hours
from waybill.operators.predictions import delivery_eta, facility_volume_forecast, late_delivery_risk
from waybill.sources.star import Star

CUTOFF = "2025-10-01"


def _before(star):
    return star.with_tables(fact_shipment=star.table("fact_shipment").where(F.col("shipped_at") < F.lit(CUTOFF).cast("timestamp_ntz")))


def test_forecast_beats_the_volume_of_a_year_ago(spark):
    star = Star(spark, data_dir("sf0.1"))
    found = facility_volume_forecast(star, CUTOFF).toPandas()
    assert len(found) == 60 * 92 and (found["expected_parcels"] >= 0).all()
    days = (star.table("fact_shipment").dropDuplicates(["shipment_id", "shipped_at"])
            .groupBy("origin_facility_key", F.to_date("shipped_at").alias("day")).count().toPandas())
    volume = {(f, d): n for f, d, n in days.itertuples(index=False)}
    error = naive = 0
    for f, day, expected in found.itertuples(index=False):
        true = volume.get((f, day), 0)
        error += (expected - true) ** 2
        naive += (volume.get((f, day - dt.timedelta(days=364)), 0) - true) ** 2
    assert error <= 0.75 * naive
    known = facility_volume_forecast(_before(star), CUTOFF).toPandas()
    merged = found.merge(known, on=["facility_key", "forecast_date"])
    assert (abs(merged["expected_parcels_x"] - merged["expected_parcels_y"]) < 1e-9).all()


def test_forecast_without_parcels(spark):
    star = Star(spark, data_dir("sf0.001"))
    empty = star.with_tables(fact_shipment=star.table("fact_shipment").where("false"))
    assert {r["expected_parcels"] for r in facility_volume_forecast(empty, CUTOFF).collect()} == {0.0}


def test_late_risk_beats_the_base_rate(spark):
    for name in ("sf0.01", "sf0.1"):
        star = Star(spark, data_dir(name))
        scored = late_delivery_risk(star, CUTOFF)
        parcels = star.table("fact_shipment").dropDuplicates(["shipment_id", "shipped_at"]).join(star.dim("dim_service_level"), "service_key")
        late = exceeds_hours("shipped_at", "delivered_at", "sla_hours").cast("double")
        cutoff = F.lit(CUTOFF).cast("timestamp_ntz")
        base = parcels.where((F.col("shipped_at") < cutoff) & (F.col("delivered_at") < cutoff)).agg(F.avg(late)).first()[0]
        held = scored.join(parcels.where("delivered_at is not null").select("shipment_id", "shipped_at", late.alias("late")), ["shipment_id", "shipped_at"])
        error, plain = held.agg(F.avg((F.col("late_probability") - F.col("late")) ** 2), F.avg((F.col("late") - base) ** 2)).first()
        assert error <= 0.85 * plain


def test_every_new_parcel_has_a_risk(spark):
    star = Star(spark, data_dir("odd"))
    parcels = star.table("fact_shipment").withColumn("service_key", F.when(F.col("shipment_id") % 3 == 0, 999).when(F.col("shipment_id") % 3 == 1, F.col("service_key")))
    odd = star.with_tables(fact_shipment=parcels)
    scored = late_delivery_risk(odd, CUTOFF)
    expected = parcels.where(F.col("shipped_at") >= F.lit(CUTOFF).cast("timestamp_ntz")).select("shipment_id", "shipped_at").distinct()
    assert scored.count() == expected.count() > 0
    assert scored.where("late_probability is null or late_probability not between 0 and 1").isEmpty()
    assert scored.where("promised_by is null").count() > 0


def test_delivery_time_beats_the_mean_transit(spark):
    for name in ("sf0.01", "sf0.1"):
        star = Star(spark, data_dir(name))
        parcels = star.table("fact_shipment").select("shipment_id", "shipped_at", "delivered_at").distinct()
        seconds = lambda a, b: F.timestamp_diff("SECOND", F.col(a), F.col(b))
        past = parcels.where(F.greatest("shipped_at", "delivered_at") < F.lit(CUTOFF).cast("timestamp_ntz"))
        usual = past.where("delivered_at is not null").agg(F.avg(seconds("shipped_at", "delivered_at"))).first()[0]
        rows = delivery_eta(star, CUTOFF).join(parcels, ["shipment_id", "shipped_at"]).where("scanned_at between shipped_at and delivered_at")
        plain = F.greatest(F.lit(usual), seconds("shipped_at", "scanned_at")) - seconds("shipped_at", "delivered_at")
        error, base = rows.agg(F.avg(F.abs(seconds("expected_at", "delivered_at"))), F.avg(F.abs(plain))).first()
        assert error <= 0.7 * base


def test_delivery_time_for_every_scan_from_what_is_known_then(spark):
    star = Star(spark, data_dir("odd"))
    cutoff = F.lit(CUTOFF).cast("timestamp_ntz")
    found = delivery_eta(star, CUTOFF)
    new = star.table("fact_shipment").where(F.col("shipped_at") >= cutoff).select("shipment_id", "shipped_at").distinct()
    scans = star.table("fact_scan_event").where("scan_type <> 'delivered'").select("scan_id", "scanned_at", "shipment_id").distinct()
    assert found.count() == scans.join(new, "shipment_id").count() > 0
    assert found.where("expected_at is null or expected_at < scanned_at").isEmpty()
    # Without the outcomes of new parcels and their later scans: the same estimates.
    later = F.col("shipped_at") >= cutoff
    blind = star.table("fact_shipment").withColumns({"delivered_at": F.when(~later, F.col("delivered_at")), "status": F.when(~later, F.col("status"))})
    early = star.table("fact_scan_event").where("scan_sequence <= 2")
    ids = new.select("shipment_id")
    known = early.join(ids, "shipment_id", "left_semi").unionByName(star.table("fact_scan_event").join(ids, "shipment_id", "left_anti"))
    again = delivery_eta(star.with_tables(fact_shipment=blind, fact_scan_event=known), CUTOFF)
    assert again.exceptAll(found).isEmpty() and not again.isEmpty()
    # Nothing to learn from, and unknown services.
    none = blind.where(later).withColumn("service_key", F.lit(999))
    assert delivery_eta(star.with_tables(fact_shipment=none), CUTOFF).where("expected_at is null or expected_at <> scanned_at").isEmpty()
