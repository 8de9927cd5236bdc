"""Operators over ordered series: direction of change, runs and gaps.

All of them are window functions partitioned by the series keys, so each
series is one sort within one task and many series run in parallel.
They are meant for per-day series (rates, daily totals), whose size is
bounded by the calendar rather than by the data volume.  The direction of
change also works on long series, cut into ranges that run in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.operators.ordered import RANGE, hand_over, in_ranges

INCREASE, DECREASE, STABLE, UNKNOWN = "INCREASE", "DECREASE", "STABLE", "UNKNOWN"


def change_direction(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
                     out: str = "direction", long_series: bool | None = None) -> DataFrame:
    """Compare each value with the previous row's value in ``order``.

    INCREASE, DECREASE or STABLE; UNKNOWN for the first row of a series or
    when either value is NULL.  The previous value is computed once.  With
    ``long_series`` (by default, where there are no ``by`` keys) every series
    is spread over many tasks.
    """
    columns = df.columns
    # A struct tells a NULL value from a missing row.
    df, keys, earlier = df.withColumn("__value", F.struct(F.col(value).alias("v"))), list(by), F.lit(None)
    if not by if long_series is None else long_series:
        df = hand_over(in_ranges(df, [*by, order]), by, "__value", F.col(order), "__handed")
        keys, earlier = [*by, RANGE], F.col("__handed")
    before = F.lag("__value").over(Window.partitionBy(*keys).orderBy(order))
    df = df.withColumn("__prev", F.coalesce(before, earlier)["v"])
    cur, p = F.col(value), F.col("__prev")
    direction = (F.when(cur.isNull() | p.isNull(), F.lit(UNKNOWN))
                 .when(cur > p, F.lit(INCREASE))
                 .when(cur < p, F.lit(DECREASE))
                 .otherwise(F.lit(STABLE)))
    return df.withColumn(out, direction).select(*dict.fromkeys([*columns, out]))


def runs(df: DataFrame, order: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive rows (in ``order``) sharing ``label``.

    Uses the difference of two row numbers (the gaps-and-islands method):
    rows of one run share ``row_number over series - row_number over
    (series, label)``.  Returns by, label, run_start, run_end and length.
    """
    by = list(by)
    w_all = Window.partitionBy(*by).orderBy(order)
    w_lab = Window.partitionBy(*by, label).orderBy(order)
    islands = df.withColumn("__island", F.row_number().over(w_all) - F.row_number().over(w_lab))
    return (islands.groupBy(*by, label, "__island")
            .agg(F.min(order).alias("run_start"), F.max(order).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("length"))
            .drop("__island"))


def date_gaps(df: DataFrame, day: str, by: Sequence[str] = ()) -> DataFrame:
    """Runs of calendar days missing between consecutive present days.

    For each series, every pair of consecutive present days more than one
    day apart gives a gap from the day after the first to the day before
    the second.  Days before the first or after the last are not gaps.
    """
    days = df.select(*by, F.col(day).alias("__d")).distinct()
    w = Window.partitionBy(*by).orderBy("__d")
    nxt = days.withColumn("__next", F.lead("__d").over(w))
    gaps = nxt.where(F.datediff("__next", "__d") > 1)
    return gaps.select(
        *by,
        F.date_add("__d", 1).alias("gap_start"),
        F.date_sub("__next", 1).alias("gap_end"),
        (F.datediff("__next", "__d") - 1).cast("int").alias("days"),
    )


def running_sum(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
                out: str = "running") -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` within each series."""
    w = (Window.partitionBy(*by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))
