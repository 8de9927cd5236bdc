"""Mart models: the product, salesperson, territory and date dimensions and
the order-line fact.

Dimensions reuse the natural ids as keys.  The fact keeps the order
lines in place and joins them once to a per-day table (calendar key and
exchange rate together), which holds one row per calendar day and is
broadcast after its size is checked; dimension keys are copied without
joins, so orphan keys pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import cleaning as C
from ledgerstar.functions import dates as D
from ledgerstar.functions import measures as M
from ledgerstar.operators.joins import broadcast_if_bounded, star_join
from ledgerstar.operators.series import UNKNOWN
from ledgerstar.plans.staging import shipped_headers


def dim_product(stg_product: DataFrame) -> DataFrame:
    """Product dimension: keyed and typed; flags and discontinued date dropped."""
    return stg_product.select(
        F.col("product_id").alias("product_key"), "product_id", "product_number", "product_name",
        "category_name", "subcategory_name", "product_line", "class", "style", "color", "size",
        "size_unit",
        F.col("weight_kg").cast("decimal(10,4)").alias("weight_kg"),
        "weight_unit",
        F.col("list_price").cast("decimal(10,2)").alias("list_price"),
        F.col("standard_cost").cast("decimal(10,2)").alias("standard_cost"),
        F.col("profit").cast("decimal(10,2)").alias("profit"),
        F.col("margin").cast("decimal(7,2)").alias("margin_pct"),
        "discrete_price", "active", "sell_start_date", "sell_end_date",
        F.col("sold_for").cast("int").alias("sold_for_months"),
        F.col("avg_rating_product").cast("decimal(5,2)").alias("avg_rating_product"),
        F.col("avg_rating_overall").cast("decimal(5,2)").alias("avg_rating_overall"),
        F.col("review_count").cast("int").alias("review_count"),
    )


def dim_territory(stg_territory: DataFrame) -> DataFrame:
    """Territory dimension, keyed and typed."""
    return stg_territory.select(
        F.col("territory_id").alias("territory_key"), "territory_id", "territory_name",
        "country_region_code", "country_name", "territory_group",
        F.col("sales_ytd").cast("decimal(18,2)").alias("sales_ytd"),
        F.col("sales_last_year").cast("decimal(18,2)").alias("sales_last_year"),
    )


def dim_salesperson(stg_salesperson: DataFrame, stg_territory: DataFrame,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Salesperson dimension with territory name, country and group copied on.

    Columns named in ``keep`` are carried along.
    """
    terr = stg_territory.select(F.col("territory_id").alias("__tid"), "territory_name",
                                "country_name", "territory_group")
    joined = stg_salesperson.join(terr, F.col("territory_id") == F.col("__tid"), "left")
    na = F.lit(C.NA)
    return joined.select(
        F.col("salesperson_id").alias("salesperson_key"), "salesperson_id", "full_name",
        "first_name", "middle_name", "last_name", "territory_id",
        F.coalesce("territory_name", na).alias("territory_name"),
        F.coalesce("country_name", na).alias("country_name"),
        F.coalesce("territory_group", na).alias("territory_group"),
        F.col("sales_quota").cast("decimal(18,2)").alias("sales_quota"),
        F.col("bonus").cast("decimal(10,2)").alias("bonus"),
        F.col("commission_pct").cast("decimal(5,4)").alias("commission_pct"),
        F.col("sales_ytd").cast("decimal(18,2)").alias("sales_ytd"),
        F.col("sales_last_year").cast("decimal(18,2)").alias("sales_last_year"), *keep,
    )


def dim_date(stg_date: DataFrame) -> DataFrame:
    """Calendar dimension: one row per spine day."""
    return stg_date.select(*D.calendar_columns("date_day"))


def day_table(dim_date_df: DataFrame, daily_rate: DataFrame) -> DataFrame:
    """Per calendar day: date key, rate in force and direction (one row per day)."""
    rates = daily_rate.select(F.col("date_day").alias("__rd"), "usd_pln_rate",
                              "rate_change_direction")
    return (dim_date_df.select("full_date", "date_key")
            .join(rates, F.col("full_date") == F.col("__rd"), "left").drop("__rd"))


FACT_COLUMNS = [
    "sales_fact_key", "order_date_key", "product_key", "salesperson_key", "territory_key",
    "sales_order_id", "sales_order_number", "online_order_flag", "order_qty", "unit_price",
    "unit_price_discount", "line_total", "line_total_pln", "usd_pln_rate",
    "rate_change_direction", "order_sub_total", "order_tax_amt", "order_freight",
    "order_total_due",
]


# The fact is split by the month of the order date, as 201203.
ORDER_MONTH = "order_month"


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(ORDER_MONTH, F.floor(F.col("order_date_key") / 100).cast("int"))


def fact_rows(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Fact rows of order lines given the per-day table (broadcast when bounded).

    Lines whose order date has no calendar day are dropped (the spine
    covers every shipped line, so none are in practice).
    """
    day = broadcast_if_bounded(days)
    joined = lines.join(day, F.col("order_date") == F.col("full_date"), "inner")
    line_total = F.col("line_total").cast("decimal(18,4)")
    return joined.select(
        F.col("sales_order_detail_id").alias("sales_fact_key"),
        F.col("date_key").alias("order_date_key"),
        F.col("product_id").alias("product_key"),
        C.unknown_member("sales_person_id").alias("salesperson_key"),
        F.col("territory_id").alias("territory_key"),
        "sales_order_id", "sales_order_number", "online_order_flag",
        F.col("order_qty").cast("int").alias("order_qty"),
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("unit_price_discount").cast("decimal(5,4)").alias("unit_price_discount"),
        line_total.alias("line_total"),
        M.convert(line_total, "usd_pln_rate").alias("line_total_pln"),
        F.col("usd_pln_rate").cast("decimal(10,4)").alias("usd_pln_rate"),
        F.coalesce("rate_change_direction", F.lit(UNKNOWN)).alias("rate_change_direction"),
        F.col("sub_total").cast("decimal(18,4)").alias("order_sub_total"),
        F.col("tax_amt").cast("decimal(18,4)").alias("order_tax_amt"),
        F.col("freight").cast("decimal(18,4)").alias("order_freight"),
        F.col("total_due").cast("decimal(18,4)").alias("order_total_due"),
    )


def fact_sales(stg_sales_order: DataFrame, dim_date_df: DataFrame,
               stg_exchange_rate: DataFrame, dims: Sequence[tuple[DataFrame, str, str]] = ()
               ) -> DataFrame:
    """Order-line fact with keys, USD measures, PLN value and header totals.

    Header totals repeat on every line of an order, so summing them over
    lines overcounts; sum them per order instead.  ``dims`` optionally
    lists (dimension, fact key, dimension key) to join the fact to; with
    unique dimension keys the result is the same rows.
    """
    fact = fact_rows(stg_sales_order, day_table(dim_date_df, stg_exchange_rate))
    return star_join(fact, dims).select(*FACT_COLUMNS) if dims else fact


# What the flat table shows of each dimension: fact key, dimension key, {column: name}.
FLAT_ATTRIBUTES = {
    "dim_date": ("order_date_key", "date_key", {
        "full_date": "order_date", "year": "year", "quarter_label": "quarter_label", "month": "month",
        "month_name": "month_name"}),
    "dim_product": ("product_key", "product_key", {
        "product_number": "product_number", "product_name": "product_name",
        "category_name": "category_name", "subcategory_name": "subcategory_name",
        "discrete_price": "discrete_price"}),
    "dim_salesperson": ("salesperson_key", "salesperson_key", {"full_name": "salesperson_name"}),
    "dim_territory": ("territory_key", "territory_key", {
        "territory_name": "territory_name", "country_name": "country_name",
        "territory_group": "territory_group"}),
}


def flat_sales(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Every fact line with the readable attributes of its dimensions, for BI tools.

    Keys without a dimension row leave the attributes NULL.  Should a
    dimension hold a key twice, one of its rows is used, so no line repeats.
    """
    flat = fact
    for name, (fact_key, dim_key, columns) in FLAT_ATTRIBUTES.items():
        shown = F.struct(*[F.col(column).alias(alias) for column, alias in columns.items()])
        rows = dims[name].groupBy(F.col(dim_key).alias(f"{name}_key")).agg(F.min(shown).alias(name))
        flat = flat.join(rows, F.col(fact_key) == F.col(f"{name}_key"), "left")
    attributes = [F.col(f"{name}.{alias}") for name, (_, _, columns) in FLAT_ATTRIBUTES.items()
                  for alias in columns.values()]
    return flat.select("sales_fact_key", "sales_order_id", "sales_order_number", "online_order_flag", *attributes,
                       "order_qty", "unit_price", "unit_price_discount", "line_total", "line_total_pln")


def fact_orders(header: DataFrame, lines: DataFrame, daily_rate: DataFrame) -> DataFrame:
    """One row per shipped order with its header totals, which add up over orders.

    ``lines`` are the staging order lines; where they lie in the same buckets as
    the headers, no rows are moved.  Orders without lines have zeros.
    """
    sums = lines.groupBy("sales_order_id").agg(
        F.count("*").alias("lines"), F.sum("order_qty").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(38,4)").alias("line_total"))
    orders = shipped_headers(header).withColumns({
        "order_day": D.to_day("order_date"),
        **{name: M.zero_if_null(name).cast("decimal(18,4)") for name in ("sub_total", "tax_amt", "freight", "total_due")}})
    days = broadcast_if_bounded(daily_rate)
    return (orders.join(sums, "sales_order_id", "left")
            .join(days, F.col("order_day") == F.col("date_day"), "left")
            .select("sales_order_id", "sales_order_number", D.date_key("order_day").alias("order_date_key"),
                    D.date_key(D.to_day("due_date")).alias("due_date_key"),
                    D.date_key(D.to_day("ship_date")).alias("ship_date_key"), "customer_id",
                    C.unknown_member("sales_person_id").alias("salesperson_key"),
                    F.col("territory_id").alias("territory_key"),
                    C.as_flag("online_order_flag").alias("online_order_flag"),
                    *[F.coalesce(name, F.lit(0).cast(kind)).alias(name) for name, kind in
                      (("lines", "bigint"), ("units", "bigint"), ("line_total", "decimal(38,4)"))],
                    "sub_total", "tax_amt", "freight", "total_due",
                    F.col("usd_pln_rate").cast("decimal(10,4)").alias("usd_pln_rate"),
                    M.convert("total_due", "usd_pln_rate").alias("total_due_pln")))


ALL = "ALL"


def sales_cube(flat: DataFrame) -> DataFrame:
    """Sales totals at every combination of time, product and territory level.

    An order has one date and one territory but lines in several categories.  So
    orders are counted once for each product level, where every order and
    product group is one row; those counts then add up over time and territories.
    """
    named = flat.select("sales_order_id", "order_date", *[
        F.coalesce(name, F.lit(C.NA)).alias(name)
        for name in ("category_name", "subcategory_name", "territory_group", "territory_name")],
        F.col("order_qty").alias("units"), F.col("line_total").alias("revenue_usd"),
        F.col("line_total_pln").alias("revenue_pln"), F.lit(1).cast("bigint").alias("lines"))
    measures = ("lines", "units", "revenue_usd", "revenue_pln")
    place = [F.trunc("order_date", "month").alias("month"), "territory_group", "territory_name"]
    # The three levels below group what lies together already.
    by_order = named.repartition("sales_order_id")

    def at_product_level(level: str, *names: str) -> DataFrame:
        group = [F.col(name) if name in names else F.lit(ALL).alias(name)
                 for name in ("category_name", "subcategory_name")]
        orders = by_order.groupBy("sales_order_id", *place, *group).agg(*[F.sum(m).alias(m) for m in measures])
        return (orders.groupBy("month", "territory_group", "territory_name", "category_name", "subcategory_name")
                .agg(F.count("*").alias("orders"), *[F.sum(m).alias(m) for m in measures])
                .withColumn("product_level", F.lit(level)))

    base = (at_product_level("all").unionByName(at_product_level("category", "category_name"))
            .unionByName(at_product_level("subcategory", "category_name", "subcategory_name")))
    periods = F.array(F.lit(ALL), F.year("month").cast("string"), D.quarter_label("month"),
                      F.date_format("month", "yyyy-MM"))
    territory, group, everywhere = F.col("territory_name"), F.col("territory_group"), F.lit(ALL)
    areas = F.array(*[F.struct(F.lit(level).alias("territory_level"), g.alias("territory_group"),
                               t.alias("territory_name")) for level, g, t in (
        ("all", everywhere, everywhere), ("group", group, everywhere), ("territory", group, territory))])
    levels = (base.withColumn("period", F.explode(periods)).withColumn("area", F.explode(areas))
              .select("period", "product_level", "category_name", "subcategory_name", "area.*", "orders", *measures))
    keys = levels.columns[:7]
    sums = [F.sum(m).cast("decimal(38,4)" if m.startswith("revenue") else "bigint").alias(m) for m in ("orders", *measures)]
    return levels.groupBy(*keys).agg(*sums)
