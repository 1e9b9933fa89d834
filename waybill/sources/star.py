"""The parcel star as DataFrames: reading tables, de-duplicating facts, joining dimensions.

Tables are Parquet, one path per table. Facts are read lazily with their declared
schema, so no schema-inference job runs and Catalyst can push filters and
column pruning into the scan. Spark picks each join by the sizes of its sides.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schema as S
from waybill.functions.exprs import in_months, in_range

SHIPMENT_KEY = ["shipment_id", "shipped_at"]
SCAN_KEY = ["scan_id", "scanned_at"]


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC wall-clock time and adaptive execution.

    Timestamps are UTC wall-clock values, so the session zone must be UTC for
    calendar functions to agree with the stored keys.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


class Star:
    """Paths and DataFrames of one copy of the parcel star.

    `paths` maps table names to Parquet paths; by default each table is
    `<folder>/<table>.parquet`. Tables written by the load jobs can be swapped in
    with `with_tables`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 paths: Mapping[str, str] | None = None):
        self.spark = prepare_session(spark)
        self.folder = folder
        self.paths: dict[str, str] = {}
        if folder is not None:
            self.paths.update({t: os.path.join(folder, f"{t}.parquet") for t in S.SCHEMAS})
        if paths:
            self.paths.update(paths)
        self._frames: dict[str, DataFrame] = {}
        # Facts stored by month, with their month column.
        self._monthly: dict[str, DataFrame] = {}
        self._unique: set[str] = set()

    def with_tables(self, unique=(), **frames: DataFrame) -> "Star":
        """A copy of this star in which some tables are replaced by given DataFrames.

        `unique` names replaced facts already unique on their primary key (as the
        loads store them), so reports over them skip the de-duplication shuffle.
        """
        other = Star(self.spark, paths=self.paths)
        other.folder = self.folder
        other._frames, other._monthly = {**self._frames, **frames}, {t: d for t, d in self._monthly.items() if t not in frames}
        for name, df in frames.items():
            if name in S.MONTHLY and S.MONTHLY[name][1] in df.columns:
                other._monthly[name] = df
                other._frames[name] = df.drop(S.MONTHLY[name][1])
        other._unique = (self._unique - set(frames)) | set(unique)
        return other

    def table(self, name: str) -> DataFrame:
        """A table as stored, read with its declared schema when it has one."""
        if name not in self._frames:
            reader = self.spark.read
            if name in S.SCHEMAS:
                reader = reader.schema(S.SCHEMAS[name])
            self._frames[name] = reader.parquet(self.paths[name])
        return self._frames[name]

    def between(self, name: str, start, end) -> DataFrame:
        """A fact's rows in the half-open time range; of one stored by month, only the months it needs."""
        time_col, month_col = S.MONTHLY[name]
        if name not in self._monthly:
            return self.table(name).where(in_range(time_col, start, end))
        return in_months(self._monthly[name], month_col, start, end).where(in_range(time_col, start, end)).drop(month_col)

    def dim(self, name: str) -> DataFrame:
        """A dimension; Spark broadcasts it or not by its size in bytes."""
        return self.table(name)

    def parcels_once(self, df: DataFrame) -> DataFrame:
        """Parcels with repeated keys kept once; free when the stored fact is already unique."""
        return df if "fact_shipment" in self._unique else distinct_parcels(df)

    def scans_once(self, df: DataFrame) -> DataFrame:
        """Scans with repeated keys kept once; free when the stored fact is already unique."""
        return df if "fact_scan_event" in self._unique else distinct_scans(df)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the session's checkpoint folder and cut its lineage.

    The folder is the one the cluster names in `spark.checkpoint.dir`; a lost
    executor then costs a re-read of the checkpoint, not a recomputation of the
    shuffles that built it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def distinct_parcels(df: DataFrame) -> DataFrame:
    """Parcels with rows repeated in (shipment_id, shipped_at) kept once.

    Repeated keys are whole-row copies, so filters and projections may run before
    this step, and a plain distinct over a projection that keeps the key drops
    exactly the repeats. Unlike a de-duplication on the key alone, whose first()
    buffers for string columns force a sort-based aggregate, it stays a hash
    aggregate with a map-side combine, which also folds a hot group of copies
    down to one row per task before the shuffle.
    """
    _require_key(df, SHIPMENT_KEY)
    return df.distinct()


def distinct_scans(df: DataFrame) -> DataFrame:
    """Scans with rows repeated in (scan_id, scanned_at) kept once."""
    _require_key(df, SCAN_KEY)
    return df.distinct()


def _require_key(df: DataFrame, key) -> None:
    missing = [c for c in key if c not in df.columns]
    if missing:
        raise ValueError(f"de-duplication needs the key columns {missing} in the projection")
