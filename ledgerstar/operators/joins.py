"""Join helpers that broadcast only sides with a proven size bound."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calendar of one row per day for a century is under 40,000 rows.
CALENDAR_ROW_LIMIT = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = CALENDAR_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked first (an action on a small, usually
    already-written table); beyond the limit the plain DataFrame is
    returned and Spark picks a shuffle join, with adaptive execution
    still free to broadcast at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join the fact to each (dimension, fact key, dimension key) without adding columns.

    Orphan keys pass through.  Duplicate dimension keys would multiply
    fact rows, so keys are made distinct first (Catalyst then removes a
    join whose right side adds nothing, when it can prove uniqueness).
    """
    out = fact
    for i, (dim, fk, pk) in enumerate(dims):
        keys = dim.select(F.col(pk).alias(f"__k{i}")).distinct()
        out = out.join(keys, out[fk] == keys[f"__k{i}"], "left").drop(f"__k{i}")
    return out


def conform_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to fixed types (decimals round half-up; overflow fails)."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])
