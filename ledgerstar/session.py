"""Spark session settings and the shared folders the library writes to.

The library never picks a machine-local folder on its own: checkpoints and
published tables go under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is unset (a laptop or a
test) does the library fall back to a folder under the session's warehouse
directory, and it records that choice in the session so every later step
agrees on it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_CONF = "spark.ledgerstar.lake"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerstar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the models rely on.

    ANSI mode makes bad casts and decimal overflow fail instead of turning
    into NULLs, the UTC time zone keeps date parts stable across machines,
    and adaptive execution lets Spark re-plan joins and coalesce shuffle
    partitions from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set under the warehouse only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    target = configured or f"{_warehouse(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Root of the raw, staging and main layers built from ``source_dir``.

    Each source snapshot gets its own sub-folder so that builds from two
    different sources never overwrite each other's tables.
    """
    base = spark.conf.get(LAKE_CONF, None)
    if not base:
        base = spark.conf.get(CHECKPOINT_CONF, None) or f"{_warehouse(spark)}"
        base = base.rstrip("/") + "/ledgerstar-lake"
    norm = source_dir.rstrip("/")
    tag = os.path.basename(norm) or "source"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tag}-{digest}"
