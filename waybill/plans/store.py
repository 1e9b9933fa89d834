"""Versioned Parquet tables under one shared folder.

Plain Parquet has no transactions, so a table is published in two steps:

1. the new version is written to its own directory, never over an old one;
2. one row naming that directory is appended to the folder's version log.

Readers look up the newest logged version when they open a table. A version
whose write was interrupted is never logged and so never read; a reader that
opened an older version keeps reading its files, because published directories
are never rewritten. A table stored by month logs which directories hold each
month, so a new version can rewrite, extend or drop some months and share the
files of all others. Old versions are kept; retiring them is left to the
operator of the storage, since removing files other jobs may still read is not
something a publishing job can decide.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The column of judged rows that says why they are rejected. Readers of a table stored by month don't see it.
REASONS = "reasons"

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
    # Of a table stored by month: the directories of each month (yyyy-mm-dd).
    T.StructField("months", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir` (or, failing that, the
    checkpoint directory set on the SparkContext)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_folder(spark), "waybill", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


class TableStore:
    """Versioned tables and their version log under `root`."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False, monthly: str | None = None):
        """`new` marks a root this process has just chosen, so its log starts empty.

        `monthly` is where the files of tables stored by month go, by default `root`.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.monthly = (monthly or root).rstrip("/")
        self._entries: list | None = [] if new else None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def versions(self, name: str) -> list:
        """Logged versions of a table, oldest first.

        The log is read once per store object and then kept up to date by
        `publish`; a store assumes it is the only writer under its root.
        """
        return sorted((e for e in self._loaded() if e["table_name"] == name),
                      key=lambda e: e["version"])

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                note: str | None = None, options: dict[str, str] | None = None) -> str:
        """Write `df` as the next version of `name`, then log it; returns its path."""
        existing = self.versions(name)
        version = (existing[-1]["version"] if existing else 0) + 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.parquet(path)
        self._log(name, version, path, note)
        return path

    def _log(self, name: str, version: int, path: str, note: str | None,
             months: dict[str, list[str]] | None = None) -> None:
        entry = (name, version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note,
                 months)
        (self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))
        self._entries.append(dict(zip(LOG_SCHEMA.fieldNames(), entry)))

    def months(self, name: str) -> dict[str, list[str]]:
        """The directories of each month of a table's newest version."""
        rows = self.versions(name)
        return dict(rows[-1]["months"] or {}) if rows else {}

    def publish_judged(self, name: str, judged: DataFrame, month_col: str, note: str | None = None) -> None:
        """Publish `judged` rows by month, and those with reasons against them as `<name>_rejected`.

        All rows are written in one pass. Rejected ones go to a folder without a month, which no
        month of the table lists.
        """
        placed = judged.withColumn(month_col, F.when(F.size(REASONS) == 0, F.col(month_col)))
        self.publish_months(name, placed, month_col, note=note)
        written = self.spark.read.schema(placed.schema).parquet(self.path(name))
        self.publish(f"{name}_rejected", written.where(F.col(month_col).isNull()).drop(month_col))

    def publish_months(self, name: str, df: DataFrame, month_col: str, replaced=None,
                       note: str | None = None) -> list[str]:
        """Write `df` by month and log a version that shares all other months' files.

        `replaced` are the months (yyyy-mm-dd) whose earlier rows give way, all of them by
        default; other months keep theirs, beside any rows that `df` adds. Returns the months
        that `df` has rows in.
        """
        existing = self.versions(name)
        version = (existing[-1]["version"] if existing else 0) + 1
        path = f"{self.monthly}/{name}/written={version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(month_col).parquet(path)
        # As many values as there are months.
        try:
            written = sorted(str(r[0]) for r in self.spark.read.parquet(path).select(month_col).distinct().collect()
                             if r[0] is not None)
        except AnalysisException:  # no rows, so no files
            written = []
        months = {} if replaced is None else {m: d for m, d in self.months(name).items() if m not in set(replaced)}
        for m in written:
            months[m] = [*months.get(m, []), f"{path}/{month_col}={m}"]
        self._log(name, version, path, note, months)
        return written

    def without_months(self, name: str, dropped) -> None:
        """Log a version without some months. Their files stay for readers of older versions."""
        last = self.versions(name)[-1]
        self._log(name, last["version"] + 1, last["path"], last["note"],
                  {m: d for m, d in self.months(name).items() if m not in set(dropped)})

    def branch(self, root: str) -> "TableStore":
        """A store of its own that starts from this one's newest versions without copying files.

        Months that it writes lie beside this store's, under names of their own, as Spark reads the
        months of a table from one folder.
        """
        other = TableStore(self.spark, root, new=True, monthly=self.monthly)
        newest = {e["table_name"]: e for e in sorted(self._loaded(), key=lambda e: e["version"])}
        other._entries = list(newest.values())
        if newest:
            rows = [tuple(e[f] for f in LOG_SCHEMA.fieldNames()) for e in newest.values()]
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(other.log_path)
        return other

    def _loaded(self) -> list:
        if self._entries is None:
            self._entries = [r.asDict() for r in self.log().collect()]
        return self._entries

    def path(self, name: str, version: int | None = None) -> str:
        rows = self.versions(name)
        if not rows:
            raise KeyError(f"table {name} has no published version under {self.root}")
        if version is None:
            return rows[-1]["path"]
        for r in rows:
            if r["version"] == version:
                return r["path"]
        raise KeyError(f"table {name} has no version {version}")

    def read(self, name: str, version: int | None = None,
             schema: T.StructType | None = None) -> DataFrame:
        """Open the newest (or a given) version; the DataFrame keeps that snapshot."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        path = self.path(name, version)
        entry = next(e for e in reversed(self.versions(name)) if version in (None, e["version"]))
        if entry["months"] is None:
            return reader.parquet(path)
        folders = [d for m in sorted(entry["months"]) for d in entry["months"][m]]
        if not folders:  # every month was dropped; the last files written still tell the columns
            return reader.parquet(path).where("false").drop(REASONS)
        # The version directory is a partition level of its own, so months written by several
        # versions are one table.
        base = folders[0].rsplit("/written=", 1)[0]
        return reader.option("basePath", base).parquet(*folders).drop("written", REASONS)

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def note(self, name: str) -> str | None:
        """The note logged with the newest version (used for load watermarks)."""
        rows = self.versions(name)
        return rows[-1]["note"] if rows else None
