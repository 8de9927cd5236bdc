"""Streaming order headers and lines into the fact and into daily revenue.

Headers and lines arrive as file streams in any order and batching; a
line may come long before or after its header, and revised rows carry a
later ``modified_date``.  Both streams are unioned into one tagged stream
and each micro-batch is applied once (``foreachBatch`` with a checkpoint
in the shared lake folder):

1. The batch's headers and lines are merged into keyed state tables,
   keeping the latest version of every key.
2. The orders the batch touches are recomputed from the state, exactly
   as the batch job computes them, and replace their previous rows in
   the output table.

State and fact are kept in blocks of consecutive order ids, and a batch
reads and writes only the blocks of the orders it touches.

No watermark drops late rows: state is kept in tables rather than in
streaming state stores, so a row late by any amount still updates its
order.  After all rows have arrived the output equals the batch job over
the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.dates import date_key
from ledgerstar.plans import marts, staging
from ledgerstar.plans.star import LANDED_RATES, RAW, StarBuild
from ledgerstar.sources.tables import stream_source
from ledgerstar.streaming.state import KeyedTable, run_available_now

STREAM = "stream"
HEADER, DETAIL = "sales_order_header", "sales_order_detail"
HEADER_GLOB, DETAIL_GLOB = f"{HEADER}.parquet", f"{DETAIL}.parquet"


# Only the columns the order lines are built from are kept in the stream and its state.
HEADER_STATE = staging.ORDER_HEADER_COLUMNS + ["modified_date"]
DETAIL_STATE = staging.ORDER_LINE_COLUMNS + ["modified_date"]


def order_stream(spark: SparkSession, folder: str, header_glob: str = HEADER_GLOB,
                 detail_glob: str = DETAIL_GLOB, max_files: int | None = None) -> DataFrame:
    """Headers and lines as one stream, tagged by ``__kind`` ('h' or 'd')."""
    h = stream_source(spark, folder, header_glob, max_files).select(*HEADER_STATE)
    d = stream_source(spark, folder, detail_glob, max_files).select(*DETAIL_STATE)
    return (h.withColumn("__kind", F.lit("h"))
            .unionByName(d.withColumn("__kind", F.lit("d")), allowMissingColumns=True))


class OrderState:
    """Header and line state tables of one streaming job."""

    def __init__(self, star: StarBuild, job: str, header_schema, detail_schema):
        # Only the job itself reads its state, so replaced blocks needn't stay.
        self.headers = KeyedTable(star.lake, STREAM, f"{job}_headers", ["sales_order_id"], header_schema,
                                  block_by="sales_order_id", keep_for=0)
        self.details = KeyedTable(star.lake, STREAM, f"{job}_lines", ["sales_order_detail_id"], detail_schema,
                                  block_by="sales_order_id", keep_for=0)

    def apply(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Merge a batch into the state; return (affected order ids, batch line ids).

        Affected are the orders in the batch and those that its lines belong
        to by now: a late old version of a line may name another order.
        """
        heads = batch.where(F.col("__kind") == "h").select(*self.headers.schema.fieldNames())
        lines = batch.where(F.col("__kind") == "d").select(*self.details.schema.fieldNames())
        self.headers.upsert_latest(heads, batch_id, "modified_date")
        self.details.upsert_latest(lines, batch_id, "modified_date")
        line_ids = lines.select("sales_order_detail_id").distinct()
        affected = (heads.select("sales_order_id").unionByName(lines.select("sales_order_id"))
                    .unionByName(self.details.rows_of(line_ids).select("sales_order_id")))
        return affected.distinct().checkpoint(), line_ids

    def staged_lines(self, affected: DataFrame) -> DataFrame:
        """Staging order lines of the affected orders, from the current state."""
        heads = self.headers.read(near=affected).join(affected, "sales_order_id", "left_semi")
        lines = self.details.read(near=affected).join(affected, "sales_order_id", "left_semi")
        return staging.stg_sales_order(heads, lines)


def rows_to_replace(table: KeyedTable, affected: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Keys of the rows of affected orders, and of lines wherever they were before."""
    key = table.keys[0]
    return (table.read(near=affected).join(affected, "sales_order_id", "left_semi").select(key)
            .unionByName(line_ids.select(F.col("sales_order_detail_id").alias(key))).distinct())


def day_table(star: StarBuild, lines: DataFrame, currency: str = "USD") -> DataFrame:
    """Date key, rate and direction of every day from the first to the last order date of ``lines``."""
    row = lines.agg(F.min("order_date").alias("s"), F.max("order_date").alias("e")).collect()[0]
    rates = staging.stg_exchange_rate(star.table(RAW, LANDED_RATES), row["s"], row["e"], currency)
    return rates.select(F.col("date_day").alias("full_date"), date_key("date_day").alias("date_key"),
                        "usd_pln_rate", "rate_change_direction")


def fact_for_orders(star: StarBuild, lines: DataFrame) -> DataFrame:
    """Fact rows of staging lines, with rates as of each order date."""
    return marts.fact_rows(lines, day_table(star, lines))


FACT_SCHEMA = ("sales_fact_key bigint, order_date_key int, product_key bigint, "
               "salesperson_key bigint, territory_key int, sales_order_id bigint, "
               "sales_order_number string, online_order_flag boolean, order_qty int, "
               "unit_price decimal(10,2), unit_price_discount decimal(5,4), "
               "line_total decimal(18,4), line_total_pln decimal(18,4), "
               "usd_pln_rate decimal(10,4), rate_change_direction string, "
               "order_sub_total decimal(18,4), order_tax_amt decimal(18,4), "
               "order_freight decimal(18,4), order_total_due decimal(18,4)")


def empty_fact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)


def merge_into_fact(star: StarBuild, state: OrderState, fact: KeyedTable, batch: DataFrame,
                    batch_id: int) -> None:
    """Apply one batch of header and line rows to the state and the fact, once.

    Fact rows of every order the batch touches are deleted and rebuilt
    from the state (an order that is no longer shipped simply gets no new
    rows); rows of lines that moved to another order are deleted by key.
    """
    affected, line_ids = state.apply(batch, batch_id)
    if batch_id <= fact.applied_batch():
        return
    rows = fact_for_orders(star, state.staged_lines(affected))
    fact.upsert(rows, batch_id, remove=rows_to_replace(fact, affected, line_ids))


def _schemas(spark: SparkSession, folder: str, header_glob: str, detail_glob: str):
    h = stream_source(spark, folder, header_glob).select(*HEADER_STATE)
    d = stream_source(spark, folder, detail_glob).select(*DETAIL_STATE)
    return h.schema, d.schema


def run_fact_stream(spark: SparkSession, source_dir: str, stream_dir: str | None = None,
                    header_glob: str = HEADER_GLOB, detail_glob: str = DETAIL_GLOB,
                    max_files: int | None = None, job: str = "fact_sales") -> DataFrame:
    """Process every order file that has arrived and return the maintained fact.

    ``stream_dir`` is the folder the order files arrive in (default: the
    source folder); rates are read whole from the landed rate table of
    ``source_dir``.  When those change, all files are processed anew, as
    every line may be worth something else.
    """
    star = StarBuild(spark, source_dir)
    job = f"{job}_{star.expected_build(RAW, LANDED_RATES)[:12]}"
    folder = stream_dir or source_dir
    h_schema, d_schema = _schemas(spark, folder, header_glob, detail_glob)
    state = OrderState(star, job, h_schema, d_schema)
    fact = KeyedTable(star.lake, STREAM, job, ["sales_fact_key"], empty_fact(spark).schema,
                      block_by="sales_order_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_fact(star, state, fact, batch, batch_id)

    run_available_now(order_stream(spark, folder, header_glob, detail_glob, max_files),
         f"{star.lake.root}/_streams/{job}", apply)
    return fact.read()


def run_revenue_stream(spark: SparkSession, source_dir: str, stream_dir: str | None = None,
                       header_glob: str = HEADER_GLOB, detail_glob: str = DETAIL_GLOB,
                       max_files: int | None = None, job: str = "daily_territory_revenue"
                       ) -> DataFrame:
    """Maintain revenue per territory and order day; late rows update their day.

    The revenue of a day changes by the difference between the new lines of
    the orders in a batch and the lines they replace.
    """
    star = StarBuild(spark, source_dir)
    folder = stream_dir or source_dir
    h_schema, d_schema = _schemas(spark, folder, header_glob, detail_glob)
    state = OrderState(star, job, h_schema, d_schema)
    line_schema = ("sales_order_detail_id bigint, sales_order_id bigint, territory_id int, "
                   "order_day date, line_total decimal(38,4)")
    counted = KeyedTable(star.lake, STREAM, f"{job}_counted", ["sales_order_detail_id"],
                         spark.createDataFrame([], line_schema).schema, block_by="sales_order_id", keep_for=0)
    out_schema = "territory_id int, order_day date, lines bigint, revenue_usd decimal(38,4)"
    revenue = KeyedTable(star.lake, STREAM, job, ["territory_id", "order_day"],
                         spark.createDataFrame([], out_schema).schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        affected, line_ids = state.apply(batch, batch_id)
        if batch_id <= counted.applied_batch():
            return
        staged = state.staged_lines(affected).select(
            "sales_order_detail_id", "sales_order_id", "territory_id",
            F.col("order_date").alias("order_day"), F.col("line_total").cast("decimal(38,4)").alias("line_total"))
        gone = rows_to_replace(counted, affected, line_ids)

        def change(lines: DataFrame, sign: int) -> DataFrame:
            return lines.select("territory_id", "order_day", F.lit(sign).cast("bigint").alias("lines"),
                                (F.col("line_total") * sign).cast("decimal(38,4)").alias("revenue_usd"))

        # One row per territory and day, so rewriting all of them costs little.  The lines are replaced
        # last: a batch that runs again after a stop between the two leaves the revenue as it is.
        totals = (revenue.read().unionByName(change(staged, 1)).unionByName(change(counted.rows_of(gone), -1))
                  .groupBy("territory_id", "order_day")
                  .agg(F.sum("lines").alias("lines"), F.sum("revenue_usd").cast("decimal(38,4)").alias("revenue_usd"))
                  .where("lines > 0"))
        revenue.replace(totals, batch_id)
        counted.upsert(staged, batch_id, remove=gone)

    run_available_now(order_stream(spark, folder, header_glob, detail_glob, max_files),
         f"{star.lake.root}/_streams/{job}", apply)
    return revenue.read()


def streaming_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the order-line fact current from streamed order headers and lines."""
    return run_fact_stream(spark, source_dir)


def streaming_daily_territory_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously updated revenue per territory and order day."""
    return run_revenue_stream(spark, source_dir)
