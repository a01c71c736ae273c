"""Gap-free global positions without funnelling rows through one task.

``Window.orderBy`` without a partition moves every row into a single task.
Instead the rows are range-partitioned on the ordering, sorted within each
partition and frozen by writing them once (range bounds come from a
sample, so they must not be recomputed between jobs). Each row's local index
comes from ``monotonically_increasing_id`` and the per-partition row counts,
one small row per partition, give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import default_partitions, materialize

_PID, _MID = "_pos_pid", "_pos_mid"


def with_positions(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based, gap-free ``name`` column following ``order``.

    Rows equal in every ordering column take consecutive positions in an
    unspecified order among themselves.
    """
    n = partitions or default_partitions(df.sparkSession)
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    staged = materialize(staged, "ranked")
    # one row per non-empty partition: a proven small table
    offsets = (
        staged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            _PID,
            (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        )
        .fillna(0, subset=["_offset"])
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop(_PID, _MID, "_offset")
    )
