"""Validated loads of the dimensions and the two facts into a versioned store.

Every incoming row is tagged with all of its rejection reasons in one pass:
`null:<column>`, `rule:<rule>`, `reference:<column>`, `unroutable` (time outside
the declared months) and `conflicting_key` (rows sharing a primary key but
differing). Identical repeated rows count once. Rows with no reason are
written, month-partitioned for the facts; the others go to a quarantine table
with their reasons. A re-run publishes a complete new version, so it replaces
rather than appends, and an interrupted run leaves no visible partial table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import month_start
from waybill.plans.maintenance import declared_range
from waybill.plans.store import REASONS, TableStore
from waybill.sources.conform import conform_table
from waybill.sources.star import Star


def tag_rejections(star: Star, df: DataFrame, table: str,
                   months: tuple[str, int] | None = None) -> DataFrame:
    """Distinct rows of `table` with an array of rejection reasons (empty when accepted).

    Rows that come with their month column may be partitioned by it and a part of the key: repeats
    and conflicting rows are then found where they lie, without a further shuffle.
    """
    rows = df.distinct()
    month = [S.MONTHLY[table][1]] if table in S.MONTHLY and S.MONTHLY[table][1] in df.columns else []
    for key in _unique_keys(table):
        rows = rows.withColumn("_rows_" + "_".join(key), F.count(F.lit(1)).over(Window.partitionBy(*month, *key)))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in S.required_columns(table)]
    reasons += [F.when(F.expr(f"NOT ({pred})"), F.lit(f"rule:{name}"))
                for name, pred in S.RULES.get(table, ())]
    for i, (column, dim, key) in enumerate(S.REFERENCES.get(table, ())):
        keys = star.dim(dim).select(F.col(key).alias(f"_rk{i}"), F.lit(True).alias(f"_rok{i}"))
        rows = rows.join(keys, rows[column] == F.col(f"_rk{i}"), "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_rok{i}").isNull(),
                              F.lit(f"reference:{column}")))
    if months is not None and table in S.MONTHLY:
        time_col = S.MONTHLY[table][0]
        lo, hi = declared_range(*months)
        t = F.col(time_col)
        reasons.append(F.when(t.isNotNull() & ((t < F.lit(lo).cast("timestamp_ntz"))
                                               | (t >= F.lit(hi).cast("timestamp_ntz"))),
                              F.lit("unroutable")))
    for key in _unique_keys(table):
        known = reduce(and_, [F.col(c).isNotNull() for c in key])
        reasons.append(F.when(known & (F.col("_rows_" + "_".join(key)) > 1), F.lit("conflicting_key")))
    cols = S.column_names(table)
    tagged = rows.select(*cols, F.array_distinct(
        F.filter(F.array(*reasons), lambda x: x.isNotNull())).alias(REASONS))
    return tagged


def _unique_keys(table: str) -> list[tuple[str, ...]]:
    keys = [S.PRIMARY_KEYS[table]]
    if table in S.NATURAL_KEYS:
        keys.append(S.NATURAL_KEYS[table])
    return keys


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size(REASONS) == 0).drop(REASONS)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size(REASONS) > 0)


def _with_month(df: DataFrame, table: str) -> DataFrame:
    time_col, month_col = S.MONTHLY[table]
    return df.withColumn(month_col, month_start(time_col))


# --------------------------------------------------------------------------- dimensions

def load_dimensions(star: Star, store: TableStore) -> DataFrame:
    """Validate the five dimension files and publish each dimension and its quarantine.

    Files are read with their own columns and conformed to the declaration, so
    an absent `is_active` becomes true. Returns one row per dimension with rows
    read, written and rejected.
    """
    summaries = []
    for table in S.DIMENSIONS:
        raw = star.spark.read.parquet(star.paths[table])
        conformed, unconvertible = conform_table(raw, table)
        tagged = tag_rejections(star, conformed, table).cache()
        store.publish(table, accepted(tagged).coalesce(1))
        # Rows with a value that doesn't convert are kept as text, with the columns at fault.
        text = [F.col(c).cast("string").alias(c) for c in S.column_names(table)]
        store.publish(f"{table}_rejected", rejected(tagged).select(*text, REASONS)
                      .unionByName(unconvertible_rows(unconvertible, table)).coalesce(1))
        stored = store.read(table, schema=S.SCHEMAS[table])
        read_n = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written_n = stored.agg(F.count(F.lit(1)).alias("rows_written"))
        rejected_n = rejected(tagged).agg(F.count(F.lit(1)).alias("rows_rejected"))
        bad_n = unconvertible.agg(F.count(F.lit(1)).alias("_bad"))
        summaries.append(
            read_n.crossJoin(written_n).crossJoin(rejected_n).crossJoin(bad_n).select(
                F.lit(table).alias("table_name"), "rows_read", "rows_written",
                (F.col("rows_rejected") + F.col("_bad")).alias("rows_rejected")))
        tagged.unpersist()
    return reduce(DataFrame.unionByName, summaries)


def unconvertible_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows set aside by `conform_table` as text, with a reason for each column at fault."""
    text = [(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c) for c in S.column_names(table)]
    return rows.select(*text, F.transform("failed_columns", lambda c: F.concat(F.lit("unconvertible:"), c)).alias(REASONS))


UNIQUE_NOTE = "unique"


def loaded_star(star: Star, store: TableStore) -> Star:
    """The star with every table the store holds swapped in for the given files.

    Facts published by the loads are unique on their primary key, so reports
    over this star skip the de-duplication shuffle for them.
    """
    frames, unique = {}, []
    for table in S.SCHEMAS:
        if store.has(table):
            schema = S.SCHEMAS[table]
            df = store.read(table)
            months = [S.MONTHLY[table][1]] if table in S.MONTHLY and S.MONTHLY[table][1] in df.columns else []
            frames[table] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *months)
            if table in S.MONTHLY and store.note(table) == UNIQUE_NOTE:
                unique.append(table)
    return star.with_tables(unique=unique, **frames)


# --------------------------------------------------------------------------- facts

def load_fact(star: Star, store: TableStore, table: str) -> DataFrame:
    """Validate a fact file, publish accepted rows partitioned by month and the quarantine.

    Returns the stored rows, read back from the published version.
    """
    month_col = S.MONTHLY[table][1]
    # Range partitions on (month, id) hold all rows of a key, so this is the load's only shuffle. They are
    # balanced, and each holds one or two months, so a month is stored in few files.
    laid = _with_month(star.table(table), table).repartitionByRange(month_col, S.FACT_ID_TIME[table][0])
    tagged = tag_rejections(star, laid, table, S.DECLARED_MONTHS[table])
    store.publish_judged(table, _with_month(tagged, table), month_col, note=UNIQUE_NOTE)
    return store.read(table)


def load_shipments(star: Star, store: TableStore) -> DataFrame:
    """Validate and store parcels: 36 declared months from 2023-01, by ship month."""
    return _ordered(load_fact(star, store, "fact_shipment"), "fact_shipment")


def load_scans(star: Star, store: TableStore) -> DataFrame:
    """Validate and store scans: 39 declared months from 2023-01, by scan month."""
    return _ordered(load_fact(star, store, "fact_scan_event"), "fact_scan_event")


def _ordered(df: DataFrame, table: str) -> DataFrame:
    month_col = S.MONTHLY[table][1]
    return df.select(*S.column_names(table), month_col)


def rejection_summary(star: Star) -> DataFrame:
    """Rows the parcel and scan loads would quarantine, per table and reason."""
    parts = []
    for table in ("fact_shipment", "fact_scan_event"):
        tagged = tag_rejections(star, star.table(table), table, S.DECLARED_MONTHS[table])
        parts.append(rejected(tagged).select(F.lit(table).alias("table_name"),
                                             F.explode(REASONS).alias("reason")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows")).orderBy("table_name", "reason"))
