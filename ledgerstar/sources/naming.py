"""snake_case names for landed tables and columns.

Rule: spaces and hyphens become underscores; an underscore goes before
each capital that follows a lower-case letter or digit, and before the
last capital of a run of capitals that is followed by a lower-case
letter; then everything is lower-cased.  ``ProductSubcategoryID`` gives
``product_subcategory_id``, an all-lower-case name stays whole
(``productid``), and applying the rule twice changes nothing.

The same rule exists as a Python function (to rename DataFrames) and as
a Spark expression (to report many names at once); both use the same
regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[ \-]"
LOWER_THEN_UPPER = r"(?<=[a-z0-9])(?=[A-Z])"
UPPER_RUN_END = r"(?<=[A-Z])(?=[A-Z][a-z])"


class NameCollisionError(ValueError):
    """Two names of one table map to the same snake_case name."""


def snake_case(name: str) -> str:
    s = re.sub(SEPARATORS, "_", name)
    s = re.sub(LOWER_THEN_UPPER, "_", s)
    s = re.sub(UPPER_RUN_END, "_", s)
    return s.lower()


def snake_case_col(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, SEPARATORS, "_")
    s = F.regexp_replace(s, LOWER_THEN_UPPER, "_")
    s = F.regexp_replace(s, UPPER_RUN_END, "_")
    return F.lower(s)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; fail when two names collide."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise NameCollisionError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def name_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, source_name and snake_name.

    The table and column names come from the tables' schemas; the rule is
    applied as a Spark expression.  A collision inside one table fails.
    """
    pairs = [(t, c) for t, df in tables.items() for c in df.columns]
    names = spark.createDataFrame(pairs, "table_name string, source_name string")
    out = names.select(snake_case_col("table_name").alias("table_name"), "source_name",
                       snake_case_col("source_name").alias("snake_name"))
    clash = (out.groupBy("table_name", "snake_name").count()
             .where(F.col("count") > 1).limit(1).collect())
    if clash:
        raise NameCollisionError(
            f"table {clash[0]['table_name']!r} has several columns named {clash[0]['snake_name']!r}")
    return out
