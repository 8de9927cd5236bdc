"""Streaming rate responses into the published rate table.

Responses arrive as files in any order, re-fetched windows included.
Each micro-batch is applied once: its responses join the response state
(keyed by request id), and every currency it touches has its published
rates recomputed from all of that currency's responses (highest rate per
day, direction against the previous published day), replacing the old
rows of that currency.  Per-currency series are bounded by the calendar,
so recomputing a touched currency stays cheap however many responses
accumulate, and a revised window also corrects the directions of the
days that follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.cleaning import norm_code
from ledgerstar.plans.staging import published_rates
from ledgerstar.plans.star import StarBuild
from ledgerstar.sources import rates as R
from ledgerstar.sources.tables import RATES_TABLE, stream_source
from ledgerstar.streaming.orders import STREAM
from ledgerstar.streaming.state import KeyedTable, run_available_now

RATES_GLOB = f"{RATES_TABLE}.parquet"
PUBLISHED_SCHEMA = "currency string, rate_date date, rate decimal(10,4), direction string"


def run_rate_stream(spark: SparkSession, source_dir: str, stream_dir: str | None = None,
                    glob: str = RATES_GLOB, max_files: int | None = None,
                    job: str = "published_rates") -> DataFrame:
    """Process every rate response file that has arrived; return the published rates."""
    star = StarBuild(spark, source_dir)
    folder = stream_dir or source_dir
    stream = stream_source(spark, folder, glob, max_files)
    schema = stream.schema
    responses = KeyedTable(star.lake, STREAM, f"{job}_responses", ["request_id"], schema)
    published = KeyedTable(star.lake, STREAM, job, ["currency"],
                           spark.createDataFrame([], PUBLISHED_SCHEMA).schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        R.check_statuses(batch)
        responses.upsert(batch.select(*schema.fieldNames()), batch_id)
        if batch_id <= published.applied_batch():
            return
        touched = batch.select(norm_code("currency").alias("__c")).distinct()
        landed = R.flatten_rates(responses.read().join(
            touched, norm_code("currency") == F.col("__c"), "left_semi"))
        fresh = published_rates(landed)
        published.upsert(fresh, batch_id, remove=touched.select(F.col("__c").alias("currency")))

    run_available_now(stream, f"{star.lake.root}/_streams/{job}", apply)
    return published.read()


def streaming_rate_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published rate table maintained from streamed rate responses."""
    return run_rate_stream(spark, source_dir)
