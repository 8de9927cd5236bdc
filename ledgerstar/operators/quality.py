"""Declarative data checks: unique, not_null, accepted_values, relationships.

Each check returns its violations as a DataFrame, and ``evaluate`` runs a
whole suite, fusing the checks of one table into two scans: the
not_null, accepted_values and relationships checks share one aggregation
(parent keys are left-joined first), and all unique checks share one
grouped count.  Only the failure counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = ("model string, column_name string, check string, "
                 "failures bigint, status string")


@dataclass(frozen=True)
class Check:
    """One declared check of a column of a table."""

    model: str
    column: str
    kind: str  # unique, not_null, accepted_values or relationships
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1).withColumnRenamed("count", "n"))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison), with counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).count().withColumnRenamed("count", "n"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame,
                        parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias("__pk")).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__pk"), "left_anti"))


def _table_counts(df: DataFrame, checks: Sequence[Check],
                  parents: Mapping[Check, DataFrame] | None = None) -> dict[Check, int]:
    """Failure counts of the not_null, accepted_values and relationships checks of one table.

    All of them come from one aggregation over the table: each parent's
    distinct keys are left-joined first (row count unchanged), so an
    orphan is a non-NULL key whose joined parent key is NULL.
    """
    aggs, order = [], []
    joined = df
    for i, c in enumerate(checks):
        col = F.col(c.column)
        if c.kind == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"c{i}"))
        elif c.kind == "accepted_values":
            bad = F.when(col.isNotNull() & ~col.isin(list(c.values)), col)
            aggs.append(F.count_distinct(bad).alias(f"c{i}"))
        elif c.kind == "relationships" and parents is not None:
            keys = parents[c].select(F.col(c.parent_column).alias(f"__p{i}")).distinct()
            joined = joined.join(keys, col == F.col(f"__p{i}"), "left")
            aggs.append(F.count_if(col.isNotNull() & F.col(f"__p{i}").isNull()).alias(f"c{i}"))
        else:
            continue
        order.append((i, c))
    if not aggs:
        return {}
    row = joined.agg(*aggs).collect()[0]
    return {c: int(row[f"c{i}"]) for i, c in order}


def _unique_counts(df: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """Failure counts of all unique checks of one table from one grouped count."""
    uniq = [c for c in checks if c.kind == "unique"]
    if not uniq:
        return {}
    if len(uniq) == 1:
        c = uniq[0]
        return {c: check_unique(df, c.column).count()}
    pairs = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c.column).cast("string").alias("v"))
                      for i, c in enumerate(uniq)])
    dup = (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
           .groupBy("k", "v").count().where(F.col("count") > 1)
           .groupBy("k").count().collect())
    found = {int(r["k"]): int(r["count"]) for r in dup}
    return {c: found.get(i, 0) for i, c in enumerate(uniq)}


def evaluate(spark: SparkSession, tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
             checks: Sequence[Check], parallelism: int = 4) -> DataFrame:
    """Run a suite of checks and report one row per check with its status."""
    results: dict[Check, int] = {}
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)

    def table(name: str) -> DataFrame:
        t = tables[name]
        return t() if callable(t) else t

    def run_model(model: str, model_checks: list[Check]) -> dict[Check, int]:
        df = table(model)
        parents = {c: table(c.parent) for c in model_checks if c.kind == "relationships"}
        found = _table_counts(df, model_checks, parents)
        found.update(_unique_counts(df, model_checks))
        return found

    # The tables are independent, so their checks run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(by_model)))) as pool:
        for found in pool.map(lambda item: run_model(*item), by_model.items()):
            results.update(found)
    rows = [(c.model, c.column, c.kind, int(results[c]),
             "pass" if results[c] == 0 else "fail") for c in checks]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


VIOLATION_SCHEMA = "model string, column_name string, check string, value string, rows bigint"


def violations(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check],
               keys: Mapping[str, str], report: DataFrame | None = None) -> DataFrame:
    """The offending values behind every failing check, with their row counts.

    not_null: the grain key of each row with a NULL (``keys`` names each
    table's key column); unique: each repeated value; accepted_values:
    each value outside the list; relationships: each orphan key.  Only
    checks that fail in ``report`` (computed when not given) are expanded,
    so a clean run costs one fused check pass.
    """
    report = report if report is not None else evaluate(spark, tables, checks)
    failing = {(r["model"], r["column_name"], r["check"])
               for r in report.where(F.col("status") == "fail").collect()}
    parts = []
    for c in checks:
        if (c.model, c.column, c.kind) not in failing:
            continue
        df, col = tables[c.model], F.col(c.column)
        if c.kind == "not_null":
            found = df.where(col.isNull()).groupBy(F.col(keys[c.model]).cast("string").alias("value"))
        elif c.kind == "unique":
            found = df.where(col.isNotNull()).groupBy(col.cast("string").alias("value"))
        elif c.kind == "accepted_values":
            found = df.where(col.isNotNull() & ~col.isin(list(c.values))).groupBy(
                col.cast("string").alias("value"))
        else:
            found = check_relationships(df, c.column, tables[c.parent], c.parent_column).groupBy(
                col.cast("string").alias("value"))
        found = found.agg(F.count(F.lit(1)).alias("rows"))
        if c.kind == "unique":
            found = found.where(F.col("rows") > 1)
        parts.append(found.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                                  F.lit(c.kind).alias("check"), "value", "rows"))
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
