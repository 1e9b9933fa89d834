"""Data-quality checks on the parcel and scan facts, and the gate that runs them.

Each check returns the offending rows as a lazy DataFrame; its violation count is
that DataFrame's row count. The gate builds one DataFrame of eight counts as a
union of one-row aggregates, so a single action evaluates every check, and only
the eight result rows reach the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import MICROS_PER_SECOND, day_key, micros_between
from waybill.sources.star import Star

log = logging.getLogger(__name__)

ROW_REF = ("table_name", "row_id", "row_time")


def _row_ref(table: str) -> list:
    ident, time = S.FACT_ID_TIME[table]
    return [F.lit(table).alias("table_name"), F.col(ident).alias("row_id"),
            F.col(time).alias("row_time")]


# --------------------------------------------------------------------------- the eight checks

def orphan_carriers(star: Star) -> DataFrame:
    """Parcels whose carrier key has no carrier dimension row (inactive carriers are fine)."""
    p = star.parcels_once(star.table("fact_shipment")
                         .select("shipment_id", "shipped_at", "carrier_key"))
    return p.join(star.dim("dim_carrier").select("carrier_key"), "carrier_key", "left_anti") \
        .select("shipment_id", "shipped_at", "carrier_key")


def orphan_scans(star: Star) -> DataFrame:
    """Scans whose parcel does not exist in the parcel fact, at any time.

    A fact-to-fact anti-join: both sides shuffle on shipment_id; adaptive
    execution splits a skewed shipment_id on the scan side.
    """
    s = star.scans_once(star.table("fact_scan_event")
                       .select("scan_id", "scanned_at", "shipment_id"))
    ids = star.table("fact_shipment").select("shipment_id")
    return s.join(ids, "shipment_id", "left_anti").select("scan_id", "scanned_at", "shipment_id")


def negative_transit(star: Star) -> DataFrame:
    """Parcels delivered strictly before they were shipped."""
    p = star.parcels_once(star.table("fact_shipment")
                         .where(F.col("delivered_at") < F.col("shipped_at"))
                         .select("shipment_id", "shipped_at", "delivered_at"))
    secs = F.call_function("div", micros_between("shipped_at", "delivered_at"),
                           F.lit(MICROS_PER_SECOND))
    return p.select("shipment_id", "shipped_at", "delivered_at", secs.alias("transit_seconds"))


def status_mismatch(star: Star) -> DataFrame:
    """'delivered' without a delivery time, or 'in_transit' with one."""
    status, at = F.col("status"), F.col("delivered_at")
    problem = (F.when((status == "delivered") & at.isNull(), F.lit("delivered_without_time"))
               .when((status == "in_transit") & at.isNotNull(), F.lit("in_transit_with_time")))
    p = star.parcels_once(star.table("fact_shipment")
                         .select("shipment_id", "shipped_at", "status", "delivered_at")
                         .where(problem.isNotNull()))
    return p.select("shipment_id", "shipped_at", "status", "delivered_at", problem.alias("problem"))


def duplicate_tracking(star: Star) -> DataFrame:
    """Tracking numbers carried by two or more distinct parcels, across all months."""
    p = star.parcels_once(star.table("fact_shipment")
                         .select("shipment_id", "shipped_at", "tracking_number"))
    return (p.groupBy("tracking_number").agg(F.count(F.lit(1)).alias("parcels"))
            .where(F.col("parcels") > 1))


def sequence_gaps(star: Star, sample_mod: int = 997, strict: bool = False) -> DataFrame:
    """Sampled parcels whose scan sequence does not run from one to its scan count.

    Whole parcels are sampled by `shipment_id % sample_mod == 0`. With `strict`,
    repeated sequence numbers (1, 1, 3) are violations too.
    """
    s = star.scans_once(star.table("fact_scan_event")
                       .where(F.col("shipment_id") % sample_mod == 0)
                       .select("scan_id", "scanned_at", "shipment_id", "scan_sequence"))
    g = s.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.min("scan_sequence").alias("min_sequence"),
        F.max("scan_sequence").alias("max_sequence"),
        F.count_distinct("scan_sequence").alias("distinct_sequences"))
    bad = (F.col("min_sequence") != 1) | (F.col("max_sequence") != F.col("scans"))
    if strict:
        bad = bad | (F.col("distinct_sequences") != F.col("scans"))
    return g.where(bad)


def date_key_mismatch(star: Star) -> DataFrame:
    """Parcels whose stored day key differs from the UTC day of their ship time."""
    expected = day_key("shipped_at")
    p = star.parcels_once(star.table("fact_shipment")
                         .select("shipment_id", "shipped_at", "date_key")
                         .where(~F.col("date_key").eqNullSafe(expected)))
    return p.select("shipment_id", "shipped_at", "date_key", expected.alias("expected_date_key"))


def rollup_staleness(star: Star, rollup: DataFrame, strict: bool = False,
                     fresh: DataFrame | None = None) -> DataFrame:
    """Published rollup rows against distinct (origin facility, day) pairs in the fact.

    One row with both counts and their gap when they differ, else no row. With
    `strict`, the row is also returned when the published rows and a fresh
    rollup (`fresh`) differ as multisets.
    """
    p = star.parcels_once(star.table("fact_shipment")
                         .select("shipment_id", "shipped_at", "origin_facility_key",
                                 "date_key"))
    pairs = (p.join(star.dim("dim_date").select("date_key", "full_date"), "date_key")
             .select("origin_facility_key", "full_date").distinct()
             .agg(F.count(F.lit(1)).alias("source_pairs")))
    rows = rollup.agg(F.count(F.lit(1)).alias("rollup_rows"))
    out = rows.crossJoin(pairs).withColumn(
        "gap", F.abs(F.col("rollup_rows") - F.col("source_pairs")))
    stale = F.col("gap") != 0
    if strict:
        if fresh is None:
            raise ValueError("strict staleness needs the fresh rollup")
        differs = (rollup.exceptAll(fresh).unionByName(fresh.exceptAll(rollup))
                   .limit(1).agg(F.count(F.lit(1)).alias("_d")))
        out = out.crossJoin(differs)
        stale = stale | (F.col("_d") > 0)
    return out.where(stale).select("rollup_rows", "source_pairs", "gap")


# --------------------------------------------------------------------------- constraint checks

def _violations(star: Star, table: str, df: DataFrame, problems: list, name: str) -> DataFrame:
    """One row per fact row and problem that isn't NULL.

    Only rows with a problem are shuffled to drop repeats.
    """
    bad = (df.select(*S.PRIMARY_KEYS[table], F.filter(F.array(*problems), lambda x: x.isNotNull()).alias("problems"))
           .where(F.size("problems") > 0))
    once = star.parcels_once(bad) if table == "fact_shipment" else star.scans_once(bad)
    return once.select(*_row_ref(table), F.explode("problems").alias(name))


def null_violations(star: Star) -> DataFrame:
    """One row per (fact row, required column) that is NULL."""
    return reduce(DataFrame.unionByName, [
        _violations(star, t, star.table(t), [F.when(F.col(c).isNull(), F.lit(c)) for c in S.required_columns(t)], "column_name")
        for t in S.FACT_ID_TIME])


def rule_violations(star: Star) -> DataFrame:
    """One row per (fact row, failed rule); a rule fails only when it is false."""
    return reduce(DataFrame.unionByName, [
        _violations(star, t, star.table(t), [F.when(F.expr(f"NOT ({rule})"), F.lit(name)) for name, rule in S.RULES[t]], "rule")
        for t in S.FACT_ID_TIME])


def key_violations(star: Star, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Primary keys held by two or more rows, telling plain resends from conflicts.

    `identical` compares the smallest and largest whole row of the key; they are
    equal exactly when every copy is equal, which needs no per-key set. With
    `stored`, rows already stored under the same key count as copies too.
    """
    parts = []
    for table in S.FACT_ID_TIME:
        df = star.table(table)
        if stored and table in stored:
            df = df.unionByName(stored[table])
        key = list(S.PRIMARY_KEYS[table])
        row = F.struct(*[F.col(c) for c in S.column_names(table)])
        g = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"),
                                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        parts.append(g.where(F.col("copies") > 1).select(
            *_row_ref(table), "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(star: Star) -> DataFrame:
    """One row per (fact row, dimension reference) that does not resolve; NULLs are skipped.

    All references of a table are checked in one pass with broadcast left joins
    that add a found flag per reference.
    """
    return reduce(DataFrame.unionByName,
                  [_unresolved(star, t) for t in S.REFERENCES])


def _unresolved(star: Star, table: str) -> DataFrame:
    df, flags = star.table(table), []
    for i, (column, dim, key) in enumerate(S.REFERENCES[table]):
        keys = star.dim(dim).select(F.col(key).alias(f"_k{i}"), F.lit(True).alias(f"_ok{i}"))
        df = df.join(keys, df[column] == F.col(f"_k{i}"), "left")
        flags.append(F.when(F.col(column).isNotNull() & F.col(f"_ok{i}").isNull(),
                            F.struct(F.lit(column).alias("column_name"),
                                     F.col(column).cast("int").alias("unresolved_key"))))
    return (_violations(star, table, df, flags, "_bad")
            .select(*ROW_REF, "_bad.column_name", "_bad.unresolved_key"))


# --------------------------------------------------------------------------- the gate

GATE_CHECKS = ("orphan_carriers", "orphan_scans", "negative_transit", "status_mismatch",
               "duplicate_tracking", "sequence_gaps", "date_key_mismatch", "rollup_staleness")


class QualityGateError(RuntimeError):
    """Raised once, after every check has run, when any check found violations."""


def _row_checks(star: Star) -> DataFrame:
    """The violations of the checks that judge one parcel at a time, counted in one scan."""
    status, at = F.col("status"), F.col("delivered_at")
    known = star.dim("dim_carrier").select("carrier_key", F.lit(True).alias("known"))
    failures = {
        "orphan_carriers": F.col("known").isNull(),
        "negative_transit": at < F.col("shipped_at"),
        "status_mismatch": ((status == "delivered") & at.isNull()) | ((status == "in_transit") & at.isNotNull()),
        "date_key_mismatch": ~F.col("date_key").eqNullSafe(day_key("shipped_at")),
    }
    failed = F.array(*[F.when(f, F.lit(name)) for name, f in failures.items()])
    # Only offending rows are shuffled to drop repeats.
    bad = (star.table("fact_shipment").select("shipment_id", "shipped_at", "delivered_at", "status", "carrier_key", "date_key")
           .join(known, "carrier_key", "left")
           .select("shipment_id", "shipped_at", F.filter(failed, lambda x: x.isNotNull()).alias("failed")).where(F.size("failed") > 0))
    counts = star.parcels_once(bad).agg(*[F.count_if(F.array_contains("failed", name)).alias(name) for name in failures])
    return counts.select(F.explode(F.create_map(*[x for name in failures for x in (F.lit(name), F.col(name))])).alias("check_name", "violations"))


def quality_report(star: Star, rollup: DataFrame) -> DataFrame:
    """The eight warehouse checks as (check_name, violations, passed), one lazy plan.

    rollup_staleness counts its gap (0 when it returns no row); every other
    check counts its rows.
    """
    checks = {
        "orphan_scans": orphan_scans(star),
        "duplicate_tracking": duplicate_tracking(star),
        "sequence_gaps": sequence_gaps(star),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("violations"))
              .select(F.lit(name).alias("check_name"), "violations")
              for name, df in checks.items()]
    stale = (rollup_staleness(star, rollup)
             .agg(F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("violations"))
             .select(F.lit("rollup_staleness").alias("check_name"), "violations"))
    out = reduce(DataFrame.unionByName, [_row_checks(star), *counts, stale])
    place = F.array_position(F.array(*map(F.lit, GATE_CHECKS)), F.col("check_name"))
    return out.orderBy(place).withColumn("passed", F.col("violations") == 0)


def enforce_gate(report: DataFrame, raise_on_failure: bool = True) -> list:
    """Collect the gate's eight rows, log a warning per failed check and a notice per
    passed one, then raise one error naming every failed check."""
    rows = report.collect()
    failed = []
    for r in rows:
        if r["passed"]:
            log.info("quality check %s passed", r["check_name"])
        else:
            log.warning("quality check %s failed with %d violations", r["check_name"],
                        r["violations"])
            failed.append(r["check_name"])
    if failed and raise_on_failure:
        raise QualityGateError("quality checks failed: " + ", ".join(failed))
    return rows
