"""Month-partitioned fact maintenance: declared months, routing, retention, sizes, layout."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import month_start, pretty_size
from waybill.plans.store import TableStore
from waybill.sources.star import Star


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def declared_range(start_month: str, month_count: int) -> tuple[str, str]:
    """The half-open time range `[first month, first month + count)` as ISO dates."""
    first = dt.date.fromisoformat(str(start_month)[:10]).replace(day=1)
    return first.isoformat(), _add_months(first, month_count).isoformat()


def declared_months(spark: SparkSession, table: str, start_month: str,
                    month_count: int) -> DataFrame:
    """Consecutive half-open months named `<table>_yyyy_MM`, one row per month."""
    first = dt.date.fromisoformat(str(start_month)[:10]).replace(day=1)
    start = F.lit(first)
    months = spark.range(month_count).select(
        F.add_months(start, F.col("id").cast("int")).alias("month_start"),
        F.add_months(start, (F.col("id") + 1).cast("int")).alias("month_end"))
    return months.select(
        F.concat(F.lit(table + "_"), F.date_format("month_start", "yyyy_MM"))
        .alias("partition_name"), "month_start", "month_end")


def monthly_partitions(star: Star, table: str = "fact_shipment", start_month: str = "2023-01",
                       month_count: int | None = None) -> DataFrame:
    """Declared months of a fact with the rows each would hold (repeats counted).

    The fact is aggregated to one count per month before meeting the month list,
    which is a broadcast of `month_count` rows.
    """
    if month_count is None:
        month_count = S.DECLARED_MONTHS[table][1]
    start_month = f"{start_month}-01" if len(str(start_month)) == 7 else start_month
    months = declared_months(star.spark, table, start_month, month_count)
    time_col = S.MONTHLY[table][0]
    counts = (star.table(table).select(month_start(time_col).alias("month_start"))
              .groupBy("month_start").agg(F.count(F.lit(1)).alias("row_count")))
    return (F.broadcast(months).join(counts, "month_start", "left")
            .select("partition_name", "month_start", "month_end",
                    F.coalesce("row_count", F.lit(0)).alias("row_count"))
            .orderBy("month_start"))


def declare_months(store: TableStore, table: str, start_month: str,
                   month_count: int) -> DataFrame:
    """Record declared months; repeating a call changes nothing, an overlap adds new months."""
    name = f"{table}_months"
    new = declared_months(store.spark, table, start_month, month_count)
    if store.has(name):
        old = store.read(name)
        added = new.join(old.select("partition_name"), "partition_name", "left_anti")
        if added.isEmpty():
            return old
        new = old.unionByName(added)
    store.publish(name, new.coalesce(1))
    return store.read(name)


def unroutable_rows(star: Star) -> DataFrame:
    """Fact rows whose time lies outside every declared month of their table."""
    parts = []
    for table, (ident, time_col) in S.FACT_ID_TIME.items():
        lo, hi = declared_range(*S.DECLARED_MONTHS[table])
        t = F.col(time_col)
        df = star.table(table).where((t < F.lit(lo).cast("timestamp_ntz"))
                                     | (t >= F.lit(hi).cast("timestamp_ntz")))
        df = star.parcels_once(df) if table == "fact_shipment" else star.scans_once(df)
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(ident).alias("row_id"),
                               t.alias("row_time")))
    return reduce(DataFrame.unionByName, parts)


def table_sizes(store: TableStore, tables=("fact_shipment", "fact_scan_event")) -> DataFrame:
    """Stored rows and data-file bytes of each table, counting each file once.

    Reads only Parquet metadata: rows are counted per file from the hidden
    `_metadata` column, then files are summed.
    """
    parts = []
    for table in tables:
        files = (store.read(table)
                 .select(F.col("_metadata.file_path").alias("f"),
                         F.col("_metadata.file_size").alias("size"))
                 .groupBy("f", "size").agg(F.count(F.lit(1)).alias("rows")))
        parts.append(files.agg(F.sum("rows").alias("row_count"),
                               F.sum("size").alias("size_bytes"))
                     .select(F.lit(table).alias("table_name"),
                             F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                             F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("size_pretty", pretty_size("size_bytes"))


def drop_months(store: TableStore, before: str = "2023-07-01",
                tables=("fact_shipment", "fact_scan_event")) -> DataFrame:
    """Retention: publish the stored facts without the months that start before `before`.

    No file is written, moved or deleted: the new version lists the remaining months' files, so
    readers of earlier versions finish undisturbed. Files that no version in use lists are the
    storage operator's to delete. Returns the months removed with their row counts.
    """
    spark = store.spark
    cut = dt.date.fromisoformat(str(before)[:10])
    removed = []
    for table in tables:
        month_col = S.MONTHLY[table][1]
        counts = (store.read(table).where(F.col(month_col) < F.lit(cut))
                  .groupBy(month_col).agg(F.count(F.lit(1)).alias("rows_removed")).collect())
        gone = [m for m in store.months(table) if m < cut.isoformat()]
        if gone:
            store.without_months(table, gone)
        removed += [(table, r[month_col], r["rows_removed"]) for r in counts]
    schema = "table_name string, month date, rows_removed bigint"
    return spark.createDataFrame(removed, schema).orderBy("table_name", "month")


def cluster_for_lookup(store: TableStore, parcels: DataFrame, name: str = "fact_shipment",
                       bloom_columns=("tracking_number",)) -> DataFrame:
    """Rewrite the parcel table so lookups skip most files, without changing its rows.

    Rows are range-partitioned on (month, customer) and sorted within tasks by
    (month, customer, ship time), then written by month with a Bloom filter on
    the tracking number. Parquet min/max statistics then skip row groups for a
    customer or time range, and the Bloom filter skips them for a tracking
    number, which has no order to exploit.
    """
    month_col = S.MONTHLY["fact_shipment"][1]
    df = parcels if month_col in parcels.columns else parcels.withColumn(
        month_col, month_start("shipped_at"))
    laid = (df.repartitionByRange(month_col, "customer_key")
            .sortWithinPartitions(month_col, "customer_key", "shipped_at"))
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_columns}
    store.publish(name, laid, partition_by=[month_col], note="clustered", options=options)
    return store.read(name).select(*S.column_names("fact_shipment"))
