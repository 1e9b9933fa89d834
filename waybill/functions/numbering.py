"""Consecutive row numbers over a global order, without one task holding every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.sources.star import reliable_checkpoint


def consecutive_ids(df: DataFrame, order_cols: Sequence[str], name: str = "seq",
                    start: F.Column | int = 1) -> DataFrame:
    """Add `name` numbering rows `start, start + 1, ...` in `order_cols` order.

    Rows are range-partitioned on the order (Spark samples the boundaries, so
    hot ranges are split across tasks), each range's row count is taken, and a
    running sum of those few counts gives every range its offset. Rows are then
    numbered inside their own range only. `order_cols` should identify rows
    uniquely for the numbering to be repeatable. The ranged rows are
    checkpointed so the partition each row belongs to stays fixed if a task is
    retried.
    """
    order = list(order_cols)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    base = start if isinstance(start, F.Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (base + F.col("_offset") + F.row_number().over(within) - 1)
                        .cast("long"))
            .drop("_part", "_offset"))
