"""Generating a whole synthetic warehouse and running it through the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import builders, quality
from waybill.plans import loads, rollup
from waybill.plans.store import TableStore
from waybill.sources.star import Star


def write_generated(source: Star, folder: str, n_parcels: int, n_facilities: int = 60,
                    n_customers: int = 5000, seed: int = 42, start: str = "2023-01-01",
                    end: str = "2025-12-31") -> Star:
    """Build calendar, dimensions, parcels and scans and write them as `<folder>/<table>.parquet`
    landing files; returns the star over them. Carriers, service levels and place names are
    those of `source`."""
    spark = source.spark
    carriers, service_levels = source.table("dim_carrier"), source.table("dim_service_level")
    calendar = builders.build_calendar(spark, start, end)
    facilities = builders.build_facilities(spark, n_facilities, *builders.places(source.table("dim_facility")),
                                           seed=seed)
    tables = {
        "dim_date": calendar,
        "dim_carrier": carriers,
        "dim_service_level": service_levels,
        "dim_facility": facilities,
        "dim_customer": (customers := builders.build_customers(spark, n_customers, seed)),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    parcels = builders.build_shipments(spark, n_parcels, calendar, carriers, facilities, service_levels,
                                       customers, seed)
    parcels.write.mode("errorifexists").parquet(f"{folder}/fact_shipment.parquet")
    written = spark.read.parquet(f"{folder}/fact_shipment.parquet")
    builders.expand_scans(written, n_facilities, seed).write.mode("errorifexists") \
        .parquet(f"{folder}/fact_scan_event.parquet")
    return Star(spark, folder)


def load_and_gate(given: Star, store: TableStore, fail_on_gate: bool = False) -> DataFrame:
    """Load dimensions and facts, publish the rollup and return the gate's report."""
    loads.load_dimensions(given, store).collect()
    with_dims = loads.loaded_star(given, store)
    loads.load_fact(with_dims, store, "fact_shipment")
    loads.load_fact(with_dims, store, "fact_scan_event")
    loaded = loads.loaded_star(given, store)
    published = rollup.refresh_throughput(loaded, store)
    report = quality.quality_report(loaded, published)
    rows = quality.enforce_gate(report, raise_on_failure=fail_on_gate)
    return given.spark.createDataFrame(rows, report.schema)


def generate_warehouse(source: Star, store: TableStore, n_parcels: int,
                       n_facilities: int = 60, n_customers: int = 5000, seed: int = 42,
                       start: str = "2023-01-01", end: str = "2025-12-31",
                       fail_on_gate: bool = False) -> DataFrame:
    """Generate a warehouse of `n_parcels` parcels, then load, refresh and gate it exactly as
    real data. Returns the gate's report."""
    given = write_generated(source, f"{store.root}/landing", n_parcels, n_facilities,
                            n_customers, seed, start, end)
    return load_and_gate(given, store, fail_on_gate)
