"""Running a file feed as a Structured Streaming query with restart-safe batch writes.

Each micro-batch is handled in `foreachBatch`. Its rows are first appended to
an epoch-partitioned history (`epoch` = the batch id) with dynamic partition
overwrite, so a batch replayed after a failure rewrites exactly its own
partitions and never doubles a row. The batch then re-decides only what it
can change (its keys, its cells, its facility-days) from the history of
epochs up to its own, and appends those decisions to an epoch-partitioned
log the same way; a table is the newest decision per key. Writes per batch
stay the size of the batch. A batch takes every file that has arrived, since
each batch reads history again and a backlog cut into many would be read as
many times. Together with the query's checkpoint, a stop and
restart at any point ends in the same tables as one uninterrupted run.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"
# The most files in a batch; None for all that have arrived.
FILES_A_BATCH: int | None = None
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """The files of `table` as a stream in arrival order.

    A table stored as a directory of files is streamed as that directory; a
    table kept as `<folder>/<table>*.parquet` files is streamed from the folder
    with a file-name filter.
    """
    path = os.path.join(folder, f"{table}.parquet")
    reader = spark.readStream.schema(schema)
    if FILES_A_BATCH is not None:
        reader = reader.option("maxFilesPerTrigger", FILES_A_BATCH)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None, output_mode: str = "append") -> None:
    """Process everything the feed holds now, in micro-batches, then stop.

    Progress is recorded under `checkpoint`; running again resumes after the
    last committed batch. State per key is kept in RocksDB, on the executors'
    disks, so it may outgrow their memory.
    """
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE, None)
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).outputMode(output_mode)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    try:
        query = writer.start()
    finally:  # the query has a copy of the session's settings
        if before is None:
            conf.unset(_STATE_STORE)
        else:
            conf.set(_STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in `df`; others are left as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_epoch(df: DataFrame, path: str, epoch: int, partition_by: list[str]) -> None:
    """Add a batch's rows to an epoch-partitioned history; a replay rewrites the same epoch."""
    write_partitions(df.withColumn(EPOCH, F.lit(epoch).cast("long")), path,
                     [*partition_by, EPOCH])


def history_upto(spark: SparkSession, path: str, epoch: int, schema: T.StructType | str | None = None
                 ) -> DataFrame:
    """History rows of every epoch up to and including `epoch`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).where(F.col(EPOCH) <= epoch)


def batch_rows(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """A batch's rows as its history stored them, which spares their steps a second run."""
    return spark.read.parquet(path).where(F.col(EPOCH) == epoch)


def earlier_rows(spark: SparkSession, path: str, epoch: int, c: str, values: list) -> DataFrame | None:
    """History rows of earlier epochs with `c` one of `values`; None if there are none."""
    rows = history_upto(spark, path, epoch - 1).where(values_filter(c, values))
    return None if rows.isEmpty() else rows


def values_filter(c: str, values: list) -> F.Column:
    """`c` is one of `values`, NULL included when listed."""
    known = [v for v in values if v is not None]
    cond = F.col(c).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(c).isNull()
    return cond
