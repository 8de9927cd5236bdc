"""As-of lookups: the last observation on or before a point in time.

Spark has no as-of join, so it is composed from a union and a window: the
observations and the lookup points of one series are sorted together by
time (observations first on ties), and each lookup point takes the last
observation seen so far.  The window is partitioned by the series keys,
so separate series run in parallel.  A long series is cut into ranges of time
that run in parallel too: each range is handed the last observation of the
ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.operators.ordered import RANGE, hand_over, in_ranges


def asof_join(left: DataFrame, right: DataFrame, on: str, by: Sequence[str] = (),
              right_on: str | None = None, values: Sequence[str] = (),
              source_col: str | None = None, long_series: bool | None = None) -> DataFrame:
    """Backward, inclusive as-of join without tolerance.

    Each row of ``left`` gets ``values`` of the ``right`` row with the
    greatest ``right_on`` (default ``on``) not after its ``on`` within the
    same ``by`` keys; NULLs when none exists.  A right row whose values
    are NULL is still an observation, so its NULLs are carried forward.
    ``source_col`` names an optional output column holding the matched
    right time.  Right rows should be unique per (by, time).  With
    ``long_series`` (by default, where there are no ``by`` keys) every
    series is spread over many tasks.
    """
    right_on = right_on or on
    by = list(by)
    values = list(values) or [c for c in right.columns if c not in set(by) | {right_on}]
    payload_fields = [F.col(v).alias(v) for v in values] + [F.col(right_on).alias("__obs_time")]
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    obs = right.select(
        *[F.col(b) for b in by],
        F.col(right_on).alias("__t"),
        F.lit(0).alias("__side"),
        F.struct(*payload_fields).alias("__obs"),
    )
    obs = obs.withColumn("__left", F.lit(None).cast(left.select(left_struct.alias("x")).schema["x"].dataType))
    points = left.select(
        *[F.col(b) for b in by],
        F.col(on).alias("__t"),
        F.lit(1).alias("__side"),
        F.lit(None).cast(obs.schema["__obs"].dataType).alias("__obs"),
        left_struct.alias("__left"),
    )
    rows, keys, earlier = obs.unionByName(points), by, F.lit(None)
    if not by if long_series is None else long_series:
        rows = hand_over(in_ranges(rows, [*by, "__t", "__side"]), by, "__obs", F.col("__t"), "__handed")
        keys, earlier = [*by, RANGE], F.col("__handed")
    w = (Window.partitionBy(*keys).orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (rows.withColumn("__hit", F.coalesce(F.last("__obs", ignorenulls=True).over(w), earlier))
              .where(F.col("__side") == 1))
    cols = [F.col("__left." + c).alias(c) for c in left.columns]
    cols += [F.col("__hit." + v).alias(v) for v in values]
    if source_col:
        cols.append(F.col("__hit.__obs_time").alias(source_col))
    return filled.select(*cols)


def latest_on_or_before(df: DataFrame, value_cols: Sequence[str], order: str,
                        by: Sequence[str], cutoff) -> DataFrame:
    """Per ``by`` group, the row with the greatest ``order`` not after ``cutoff``.

    Uses a grouped ``max_by`` so that only one row per group leaves each
    partition (partial aggregation), whatever the group size.
    """
    picked = (df.where(F.col(order) <= F.lit(cutoff))
              .groupBy(*by)
              .agg(F.max_by(F.struct(F.col(order).alias(order),
                                     *[F.col(v) for v in value_cols]), F.col(order)).alias("__m")))
    return picked.select(*by, F.col("__m." + order).alias(order),
                         *[F.col("__m." + v).alias(v) for v in value_cols])
