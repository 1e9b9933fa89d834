"""Helpers the corpus operators share: reading documents, words, substring hashes, storage."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.plans.store import shared_folder

BROADCAST_ROWS = 4_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns most operators need; a null text counts as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _write(df: DataFrame, path: str) -> None:
    """Write `df` once; what it shuffled leaves the disks with the write, not when the driver collects garbage."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in the cluster's shared folder and read it back.

    This cuts lineage: an executor lost later costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = os.path.join(shared_folder(spark), "waybill", "corpus", f"{name}-{uuid.uuid4().hex}")
    _write(df, path)
    return spark.read.schema(df.schema).parquet(path)


def sized(keys: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, marked for a broadcast if it has few enough rows.

    Beyond that bound, about 100 MB in memory, Spark joins it by a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


class Scratch:
    """Tables that an operator stores for its own later steps, removed together when these are done."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = os.path.join(shared_folder(spark), "waybill", "corpus", f"scratch-{uuid.uuid4().hex}")
        self._made = 0

    def stored(self, df: DataFrame) -> DataFrame:
        """As the function of this name; what the operator returns must not read this table."""
        self._made += 1
        path = os.path.join(self._folder, str(self._made))
        _write(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        if self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def words(text: str) -> list[bytes]:
    """The runs of characters between ASCII white space (blank, and 0x09 to 0x0D)."""
    return text.encode("utf-8", "surrogatepass").split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SubstringHash:
    """64-bit hashes of any substrings of one byte string, a few array operations for all of them.

    With a random value v(b) for each byte and an odd base B, the running sums of
    v(b_i) * B^i modulo 2^64 give every substring's hash as a difference of two sums,
    brought to a common position by the inverse power of B.
    """

    _base, _inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    _values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if n >= len(self._up):
            cls = type(self)
            size = max(n + 1, 1 << 16)
            for name, step in (("_up", self._base), ("_down", self._inverse)):
                powers = np.full(size, step, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._values[np.frombuffer(data, np.uint8)] * self._up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end] for arrays of starts and ends."""
        return mixed((self.sums[end] - self.sums[start]) * self._down[start])

    def of_length(self, k: int) -> np.ndarray:
        """Hashes of all substrings of length k, by start."""
        n = len(self.sums) - k
        return mixed((self.sums[k:] - self.sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)
