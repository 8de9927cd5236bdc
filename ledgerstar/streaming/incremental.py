"""Keeping the order-line fact up to date without building it anew.

The fact remembers how far the orders and rates it holds were loaded.  A later
snapshot then brings two kinds of changes:

- Orders whose header or lines were modified since: their lines are built again
  from the snapshot and take the place of their old rows.
- Days whose exchange rate was revised: only the values of their lines change.

Both rewrite the order months they touch and leave the others as they are.  A
small table beside the fact says in which months the rows of each block of order
and line ids lie, so that finding the old rows reads those months only.  Merging
the same changes twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions import measures as M
from ledgerstar.operators.joins import broadcast_if_bounded
from ledgerstar.operators.series import UNKNOWN
from ledgerstar.plans import marts, staging
from ledgerstar.plans.marts import ORDER_MONTH
from ledgerstar.plans.profiling import reconcile_fact
from ledgerstar.plans.star import LANDED_RATES, MAIN, RAW, StarBuild
from ledgerstar.session import checkpoint_dir
from ledgerstar.streaming.orders import DETAIL, HEADER, day_table, fact_for_orders

DEFAULT_WATERMARK = "2014-07-01 00:00:00"
DEFAULT_RATES_UNTIL = "2014-07-03 00:00:00"
FACT, MERGED_FACT = "fact_sales", "fact_sales_merged"
# Consecutive ids that share an entry of the places table.
BLOCK_SIZE_CONF = "spark.ledgerstar.placeBlockSize"
DEFAULT_BLOCK_SIZE = "100000"
# With more changed blocks of orders, or more ranges of them, the landed orders are read whole.
MOST_BLOCKS, MOST_RANGES = 10_000, 200
# Up to so many changed orders or lines are sent to every task (some 100 MB), so that the fact's rows stay where they are.
MOST_SENT = 4_000_000


def _until(df: DataFrame, watermark: str) -> DataFrame:
    return df.where(F.col("modified_date") <= F.lit(watermark).cast("timestamp_ntz"))


def _since(df: DataFrame, watermark: str) -> DataFrame:
    return df.where(F.col("modified_date") > F.lit(watermark).cast("timestamp_ntz"))


def fact_as_of(star: StarBuild, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """The fact as it was when only rows modified up to ``watermark`` had been loaded."""
    lines = staging.stg_sales_order(_until(star.table(RAW, HEADER), watermark),
                                    _until(star.table(RAW, DETAIL), watermark))
    return fact_for_orders(star, lines)


def _in_ranges(column: str, blocks: Sequence[int], size: int) -> Column:
    """Whether an id lies in one of ``blocks``, as few ranges that a scan can use."""
    ranges: list[list[int]] = []
    for block in sorted(blocks):
        if ranges and ranges[-1][1] == block:
            ranges[-1][1] = block + 1
        else:
            ranges.append([block, block + 1])
    if len(ranges) > MOST_RANGES or len(blocks) > MOST_BLOCKS:
        return F.lit(True)
    inside = F.lit(False)
    for first, end in ranges:
        inside |= (F.col(column) >= first * size) & (F.col(column) < end * size)
    return inside


def _months(months: Iterable[int]) -> str:
    return f"{ORDER_MONTH} in ({', '.join(map(str, sorted(months))) or 'NULL'})"


class LastingFact:
    """The fact table ``name`` and the table of places beside it."""

    def __init__(self, star: StarBuild, name: str = FACT):
        self.star, self.lake, self.name = star, star.lake, name
        self.places = f"{name}_places"
        self.size = int(star.spark.conf.get(BLOCK_SIZE_CONF, DEFAULT_BLOCK_SIZE))
        checkpoint_dir(star.spark)

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        return self.lake.read(MAIN, self.name, only=None if months is None else _months(months))

    def _block(self, column: str) -> Column:
        return F.floor(F.col(column) / self.size)

    def _places_of(self, fact: DataFrame) -> DataFrame:
        """(kind, block, month) for the ids of ``fact``: a few rows for each block."""
        ids = F.array(*[F.struct(F.lit(kind).alias("kind"), self._block(column).alias("block"))
                        for kind, column in (("order", "sales_order_id"), ("line", "sales_fact_key"))])
        return (marts.with_month(fact).select(ORDER_MONTH, F.explode(ids).alias("id"))
                .select("id.kind", "id.block", ORDER_MONTH).distinct())

    def start(self, fact: DataFrame, loaded_to: str) -> None:
        """Publish ``fact``, which holds changes up to ``loaded_to``, as the first state."""
        self._write(fact, None, loaded_to=loaded_to, loaded_rates=self.star.expected_build(RAW, LANDED_RATES))

    def _write(self, fact: DataFrame, months: Iterable[int] | None, places: DataFrame | None = None,
               **facts: str) -> None:
        """Publish ``fact`` as the rows of ``months`` (all, if None), with the places that hold from then on."""
        state = uuid.uuid4().hex
        if places is not None:
            self.lake.publish(places, MAIN, self.places, size=self.size, state=state)
        about = self.lake.about(MAIN, self.name)
        kept = {name: about[name] for name in ("as_of", "loaded_to", "loaded_rates") if name in about}
        build = self.star.expected_build(MAIN, FACT) if self.name == FACT else ""
        self.lake.publish(marts.with_month(fact.select(*marts.FACT_COLUMNS)), MAIN, self.name, build=build, split=ORDER_MONTH,
                          only_parts=months, **{**kept, **facts, "state": state})

    def _known_places(self) -> DataFrame:
        """The places table; built from the fact if that was published without it."""
        places, fact = self.lake.about(MAIN, self.places), self.lake.about(MAIN, self.name)
        if places and (places["size"], places["state"]) == (self.size, fact.get("state")):
            return self.lake.read(MAIN, self.places)
        return self._places_of(self.read()).checkpoint()

    def _without(self, months: Iterable[int], orders: DataFrame, lines: DataFrame) -> DataFrame:
        """The rows of ``months`` but those of ``orders`` and ``lines``."""
        return (self.read(months).join(broadcast_if_bounded(orders, MOST_SENT), "sales_order_id", "left_anti")
                .join(broadcast_if_bounded(lines, MOST_SENT), "sales_fact_key", "left_anti"))

    def merge_orders(self) -> list[int]:
        """Bring in all orders modified since the last load; returns the months rewritten."""
        loaded_to = self.lake.about(MAIN, self.name)["loaded_to"]
        header, detail = self.star.table(RAW, HEADER), self.star.table(RAW, DETAIL)
        heads, lines = (_since(df, loaded_to) for df in (header, detail))
        newest = heads.select("modified_date").unionByName(lines.select("modified_date")).agg(F.max("modified_date"))
        if (newest := newest.first()[0]) is None:
            return []
        orders = heads.select("sales_order_id").unionByName(lines.select("sales_order_id")).distinct().checkpoint()
        changed = lines.select(F.col("sales_order_detail_id").alias("sales_fact_key")).checkpoint()

        blocks = orders.select(self._block("sales_order_id").alias("block")).distinct()
        touched = blocks.withColumn("kind", F.lit("order")).unionByName(
            changed.select(self._block("sales_fact_key").alias("block")).distinct().withColumn("kind", F.lit("line")))
        places = self._known_places()
        near = places.join(touched, ["kind", "block"]).select(ORDER_MONTH).distinct().collect()
        old = self.read(month for (month,) in near)
        replaced = old.join(orders, "sales_order_id", "left_semi").select("order_date_key").unionByName(
            old.join(changed, "sales_fact_key", "left_semi").select("order_date_key"))

        few = blocks.limit(MOST_BLOCKS + 1).collect()
        inside = _in_ranges("sales_order_id", [block for (block,) in few], self.size)
        rows = fact_for_orders(self.star, staging.stg_sales_order(
            header.where(inside).join(orders, "sales_order_id", "left_semi"),
            detail.where(inside).join(orders, "sales_order_id", "left_semi"))).checkpoint()
        dates = replaced.unionByName(rows.select("order_date_key"))
        months = sorted(month for (month,) in marts.with_month(dates).select(ORDER_MONTH).distinct().collect())
        self._write(self._without(months, orders, changed).unionByName(rows), months, places.unionByName(self._places_of(rows)).distinct(),
                    loaded_to=str(newest))
        return months

    def restate_rates(self) -> DataFrame:
        """Value the lines of days whose rate or direction was revised anew.

        Returns those lines with their values before and after.
        """
        loaded_rates = self.star.expected_build(RAW, LANDED_RATES)
        day = F.col("order_date_key").alias("day")
        held = self.read().select(day, "usd_pln_rate", "rate_change_direction").distinct().checkpoint()
        dates = held.select(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("order_date"))
        new = day_table(self.star, dates).select(
            F.col("date_key").alias("day"), F.col("usd_pln_rate").cast("decimal(10,4)").alias("new_usd_pln_rate"),
            F.coalesce("rate_change_direction", F.lit(UNKNOWN)).alias("new_rate_change_direction"))
        differs = (~F.col("usd_pln_rate").eqNullSafe(F.col("new_usd_pln_rate"))
                   | ~F.col("rate_change_direction").eqNullSafe(F.col("new_rate_change_direction")))
        revised = held.join(new, "day").where(differs).select(*new.columns).distinct().checkpoint()
        months = {key // 100 for (key,) in revised.select("day").collect()}
        lines = (self.read(months).join(broadcast_if_bounded(revised), F.col("order_date_key") == F.col("day"), "left")
                 .withColumn("new_line_total_pln", M.convert("line_total", "new_usd_pln_rate")))
        values = ("usd_pln_rate", "rate_change_direction", "line_total_pln")
        restated = lines.withColumns({name: F.when(F.col("day").isNull(), F.col(name)).otherwise(F.col(f"new_{name}"))
                                      for name in values}).select(*marts.FACT_COLUMNS)
        # The old version stays readable, and so do these lines.
        changes = lines.where(F.col("day").isNotNull() & differs).select(
            "sales_fact_key", "order_date_key",
            *[column for name in values for column in (F.col(name).alias(f"old_{name}"), F.col(f"new_{name}"))],
            (F.col("new_line_total_pln") - F.col("line_total_pln")).cast("decimal(19,4)").alias("change_pln"))
        self._write(restated, months, self._known_places(), loaded_rates=loaded_rates)
        return changes

    def refresh(self) -> DataFrame:
        """Bring in revised rates, then modified orders; returns the fact."""
        if self.lake.about(MAIN, self.name)["loaded_rates"] != self.star.expected_build(RAW, LANDED_RATES):
            self.restate_rates()
        self.merge_orders()
        return self.read()


def refresh_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the published fact up to date with the source folder, at the cost of what changed there."""
    star = StarBuild(spark, source_dir)
    if not star.lake.about(MAIN, FACT).get("loaded_to"):
        return star.model(FACT)
    return LastingFact(star).refresh()


def merge_changes(spark: SparkSession, source_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """A fact that is first built as of ``watermark`` and merges what was modified since, on every run."""
    star = StarBuild(spark, source_dir)
    fact = LastingFact(star, MERGED_FACT)
    if not star.lake.has(MAIN, MERGED_FACT):
        fact.start(fact_as_of(star, watermark), watermark)
    return fact.refresh()


def incremental_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current by merging rows changed after the default watermark."""
    return merge_changes(spark, source_dir)


def reconcile_fact_sales(spark: SparkSession, source_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """What the fact as of ``watermark`` lacks of the orders as they are now, per order month."""
    star = StarBuild(spark, source_dir)
    fact = fact_as_of(star, watermark)
    return reconcile_fact(fact, star.table(RAW, HEADER), star.table(RAW, DETAIL))


def restate_fact_for_revised_rates(spark: SparkSession, source_dir: str,
                                   rates_until: str = DEFAULT_RATES_UNTIL) -> DataFrame:
    """Publish the fact with the rates known at ``rates_until``, bring it up to date and list what changed."""
    StarBuild(spark, source_dir, rates_until=rates_until).ensure(MAIN, FACT, force=True)
    return LastingFact(StarBuild(spark, source_dir)).restate_rates()
