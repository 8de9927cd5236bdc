"""Global orderings without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one
task.  ``global_running_sum`` instead sorts with range partitioning,
pins each row's partition number with a reliable checkpoint, sums each
partition, turns the (few) partition totals into offsets, and adds each
row's running sum within its partition to its partition's offset.  The
result is exact and every step is distributed.

Looking back along one long series works alike: rows are looked up within their
range, and each range is handed the last value of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.session import checkpoint_dir


RANGE = "__part"


def in_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted over all tasks, with each row's range number (``RANGE``) pinned."""
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order_by).withColumn(RANGE, F.spark_partition_id()).checkpoint(eager=True)


def hand_over(ranged: DataFrame, by: Sequence[str], value: str, order: Column, out: str) -> DataFrame:
    """Add ``out``: the last ``value`` that isn't NULL in the series' earlier ranges.

    ``order`` sorts the rows of a range.  Only one row for each range and
    series is looked at together.
    """
    keys = [F.col(b).alias(f"__{i}") for i, b in enumerate(by)]
    last = ranged.groupBy(*keys, F.col(RANGE).alias("__range")).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), order)).alias("__last"))
    names = [f"__{i}" for i in range(len(by))]
    before = Window.partitionBy(*names).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select(*names, "__range", F.last("__last", ignorenulls=True).over(before).alias(out))
    same = F.col(RANGE) == F.col("__range")
    for name, b in zip(names, by):
        same &= F.col(b).eqNullSafe(F.col(name))
    return ranged.join(handed, same, "left").drop("__range", *names)


def global_running_sum(df: DataFrame, order_by: Sequence[Column], value: str,
                       out: str = "running", position: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to this one in ``order_by``.

    ``order_by`` must be a total order (break ties explicitly).  With
    ``position`` set, also adds the 1-based position of each row.
    """
    order_by = list(order_by)
    pinned = in_ranges(df, order_by)
    totals = pinned.groupBy("__part").agg(F.sum(value).alias("__psum"),
                                          F.count(F.lit(1)).alias("__pcount"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part",
        F.coalesce(F.sum("__psum").over(before), F.lit(0).cast(totals.schema["__psum"].dataType))
        .alias("__off"),
        F.coalesce(F.sum("__pcount").over(before), F.lit(0)).alias("__coff"))
    local = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = pinned.join(F.broadcast(offsets), "__part")
    result = joined.withColumn(out, F.col("__off") + F.sum(value).over(local))
    if position:
        result = result.withColumn(
            position, (F.col("__coff") + F.row_number().over(
                Window.partitionBy("__part").orderBy(*order_by))).cast("int"))
    return result.drop("__part", "__off", "__coff")
