"""waybill: Spark jobs for a parcel-logistics star schema.

Builds and loads month-partitioned parcel and scan facts with their dimensions,
maintains a daily facility rollup, answers carrier, customer, facility and
network reports, and gates each load on data-quality checks, all as DataFrame
plans over Parquet.
"""
