"""Staging models: cleaned products, salespeople, territories, order lines,
the date spine and the daily exchange rate.

Every model is a pure function from DataFrames to a DataFrame; callers
decide where inputs come from and where results are written.  Small
lookup tables (categories, territories, countries) are left to Spark's
size-based join choice, which broadcasts them; the one large join (order
lines to order headers) is a shuffle join on the order id.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions import cleaning as C
from ledgerstar.functions import dates as D
from ledgerstar.functions import measures as M
from ledgerstar.operators.series import change_direction

SHIPPED = 5
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


# --- products -------------------------------------------------------------

def _attribute_columns() -> list[Column]:
    return [
        F.col("product_id"),
        F.col("name").alias("product_name"),
        F.col("product_number"),
        C.as_flag("make_flag").alias("make_flag"),
        C.as_flag("finished_goods_flag").alias("finished_goods_flag"),
        C.blank_to_default("color").alias("color"),
        C.size_in_cm("size", "size_unit_measure_code").alias("size"),
        C.size_unit("size_unit_measure_code").alias("size_unit"),
        C.weight_in_kg("weight", "weight_unit_measure_code").alias("weight_kg"),
        C.weight_unit("weight_unit_measure_code").alias("weight_unit"),
        C.decode("product_line", C.PRODUCT_LINE_LABELS).alias("product_line"),
        C.decode("class", C.PRODUCT_CLASS_LABELS).alias("class"),
        C.decode("style", C.PRODUCT_STYLE_LABELS).alias("style"),
        D.to_day("sell_start_date").alias("sell_start_date"),
        D.to_day("sell_end_date").alias("sell_end_date"),
        D.to_day("discontinued_date").alias("discontinued_date"),
    ]


def _pricing_columns(as_of: _dt.date | str | None) -> list[Column]:
    cost = M.zero_if_null("standard_cost").cast("decimal(19,4)")
    price = M.zero_if_null("list_price").cast("decimal(19,4)")
    start, end = D.to_day("sell_start_date"), D.to_day("sell_end_date")
    return [
        cost.alias("standard_cost"),
        price.alias("list_price"),
        M.profit(price, cost).alias("profit"),
        M.margin_pct(price, cost).alias("margin"),
        M.lifecycle_status(end, D.to_day("discontinued_date")).alias("active"),
        M.months_on_sale(price, start, end, D.today(as_of)).alias("sold_for"),
        M.price_band(price).alias("discrete_price"),
    ]


def _with_levels(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    sub = subcategory.select(F.col("product_subcategory_id").alias("__sid"),
                             F.col("product_category_id").alias("__cid"),
                             F.col("name").alias("__sub_name"))
    cat = category.select(F.col("product_category_id").alias("__cid2"),
                          F.col("name").alias("__cat_name"))
    return (product.join(sub, F.col("product_subcategory_id") == F.col("__sid"), "left")
            .join(cat, F.col("__cid") == F.col("__cid2"), "left"))


def _hierarchy_columns() -> list[Column]:
    return [
        F.when(F.col("__sid").isNull(), F.lit(C.NA)).otherwise(
            F.coalesce(F.col("__sub_name"), F.lit(C.NA))).alias("subcategory_name"),
        F.when(F.col("__cid2").isNull(), F.lit(C.NA)).otherwise(
            F.coalesce(F.col("__cat_name"), F.lit(C.NA))).alias("category_name"),
    ]


def product_attributes(product: DataFrame) -> DataFrame:
    """Descriptive attributes with defaults, metric units and code labels."""
    return product.select(*_attribute_columns())


def product_pricing(product: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Profit, margin, lifecycle status, months on sale and price band."""
    return product.select(F.col("product_id"), *_pricing_columns(as_of))


def product_hierarchy(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Subcategory and category names per product; 'N/A' for a missing level.

    Names are taken as stored; keys match exactly and NULL never matches.
    """
    return _with_levels(product.select("product_id", "product_subcategory_id"),
                        subcategory, category).select("product_id", *_hierarchy_columns())


def parsed_ratings(ratings: DataFrame) -> DataFrame:
    """Raw rating rows with parsed id and ratings and validity flags."""
    pid = F.trim(F.col("productid"))
    rp, ro = C.blank_to_null("rating_product"), C.blank_to_null("rating_overall")

    def unreadable(rating: Column) -> Column:
        return rating.isNotNull() & (~rating.rlike(DECIMAL_TEXT) | rating.try_cast("decimal(30,10)").isNull())

    return ratings.select(
        "*",
        (pid.isNull() | (pid == "")).alias("__blank_id"),
        (pid.isNotNull() & (pid != "")
         & (~pid.rlike(INTEGER_TEXT) | pid.try_cast("bigint").isNull())).alias("__bad_id"),
        (unreadable(rp) | unreadable(ro)).alias("__bad_rating"),
        pid.try_cast("bigint").alias("__pid"),
        rp.try_cast("decimal(30,10)").alias("__rp"),
        ro.try_cast("decimal(30,10)").alias("__ro"),
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Per product id: mean product and overall ratings (2 places) and review count.

    Rows with a blank id, an id that is not integer text, or a rating
    that is not a number are left out.  Ids are cast before grouping, so
    '01012' and ' 1012' are one product.  Grouping is a partial and final
    hash aggregate, so a heavily rated product costs one row per task.
    """
    p = parsed_ratings(ratings)
    good = p.where(~F.col("__blank_id") & ~F.col("__bad_id") & ~F.col("__bad_rating")
                   & F.col("__pid").isNotNull())
    agg = good.groupBy(F.col("__pid").alias("product_id")).agg(
        F.sum("__rp").alias("__sp"), F.count("__rp").alias("__np"),
        F.sum("__ro").alias("__so"), F.count("__ro").alias("__no"),
        F.count(F.lit(1)).alias("review_count"))
    return agg.select(
        "product_id",
        M.div_round("__sp", "__np", 2).cast("decimal(5,2)").alias("avg_rating_product"),
        M.div_round("__so", "__no", 2).cast("decimal(5,2)").alias("avg_rating_overall"),
        F.col("review_count").cast("bigint"),
    )


def bad_ratings(ratings: DataFrame) -> DataFrame:
    """Raw rating rows whose id or ratings cannot be read as numbers, with the reason."""
    p = parsed_ratings(ratings)
    raw = ["productid", "rating_product", "rating_overall", "rating_date", "source_file"]
    reasons = F.filter(F.array(
        F.when(F.col("__bad_id"), F.lit("bad_product_id")),
        F.when(F.col("__bad_rating"), F.lit("bad_rating"))), lambda r: r.isNotNull())
    return (p.where(F.col("__bad_id") | F.col("__bad_rating"))
            .select(*raw, F.explode(reasons).alias("reason")))


def stg_product(product: DataFrame, subcategory: DataFrame, category: DataFrame,
                ratings: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Cleaned products with hierarchy, pricing, lifecycle and rating columns."""
    cleaned = _with_levels(product, subcategory, category).select(
        *_attribute_columns(), *_pricing_columns(as_of), *_hierarchy_columns())
    base = cleaned.join(rating_summary(ratings), "product_id", "left")
    zero2 = F.lit(0).cast("decimal(5,2)")
    return base.select(
        "product_id", "product_name", "product_number", "make_flag", "finished_goods_flag",
        "color", "standard_cost", "list_price", "size", "size_unit", "weight_kg",
        "weight_unit", "product_line", "class", "style", "subcategory_name", "category_name",
        "sell_start_date", "sell_end_date", "discontinued_date", "profit", "margin", "active",
        "sold_for", "discrete_price",
        F.coalesce("avg_rating_product", zero2).alias("avg_rating_product"),
        F.coalesce("avg_rating_overall", zero2).alias("avg_rating_overall"),
        F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
    )


# --- salespeople and territories -------------------------------------------

def stg_salesperson(sales_person: DataFrame, person: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Salespeople with names from their SP person row and zero-filled metrics.

    Columns named in ``keep`` are carried along.
    """
    sp_person = person.where(C.loose_key("person_type") == "SP").select(
        F.col("business_entity_id").alias("__pid"), "title", "first_name",
        "middle_name", "last_name", "suffix")
    joined = sales_person.join(sp_person, F.col("business_entity_id") == F.col("__pid"), "left")
    matched = F.col("__pid").isNotNull()

    def money(c: str, t: str = "decimal(19,4)") -> Column:
        return M.zero_if_null(c, t).cast(t).alias(c)

    return joined.select(
        F.col("business_entity_id").alias("salesperson_id"),
        F.col("territory_id"),
        F.when(matched, C.full_name("title", "first_name", "middle_name", "last_name", "suffix")
               ).alias("full_name"),
        F.when(matched, F.trim("first_name")).alias("first_name"),
        F.when(matched, F.coalesce(F.trim("middle_name"), F.lit(""))).alias("middle_name"),
        F.when(matched, F.trim("last_name")).alias("last_name"),
        money("sales_quota"), money("bonus"), money("commission_pct", "decimal(10,4)"),
        money("sales_ytd"), money("sales_last_year"), *keep,
    )


def stg_territory(territory: DataFrame, country: DataFrame) -> DataFrame:
    """Territories with the country name looked up by code (the code when unknown)."""
    names = (country.groupBy(C.loose_key("country_region_code").alias("__code"))
             .agg(F.min(F.trim("name")).alias("__country")))
    joined = territory.join(names, C.loose_key("country_region_code") == F.col("__code"), "left")
    return joined.select(
        F.col("territory_id"),
        F.trim("name").alias("territory_name"),
        F.col("country_region_code"),
        F.coalesce(F.col("__country"), F.col("country_region_code")).alias("country_name"),
        F.col("group").alias("territory_group"),
        M.zero_if_null("sales_ytd").cast("decimal(19,4)").alias("sales_ytd"),
        M.zero_if_null("sales_last_year").cast("decimal(19,4)").alias("sales_last_year"),
    )


# --- orders, calendar and rates ---------------------------------------------

# Source columns the staging order lines read (besides their change times).
ORDER_HEADER_COLUMNS = ["sales_order_id", "status", "sales_order_number", "order_date", "due_date",
                        "ship_date", "online_order_flag", "customer_id", "sales_person_id",
                        "territory_id", "sub_total", "tax_amt", "freight", "total_due"]
ORDER_LINE_COLUMNS = ["sales_order_detail_id", "sales_order_id", "product_id", "order_qty",
                      "unit_price", "unit_price_discount"]


def shipped_headers(header: DataFrame) -> DataFrame:
    """Order headers with the shipped status."""
    return header.where(F.col("status") == SHIPPED)


def stg_sales_order(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Lines of shipped orders with header attributes and a recomputed line total.

    The status filter reaches the header scan; the join shuffles both
    sides on the order id (AQE may broadcast a small header side).
    """
    h = shipped_headers(header).select(
        F.col("sales_order_id").alias("__oid"), "sales_order_number",
        D.to_day("order_date").alias("order_date"), D.to_day("due_date").alias("due_date"),
        D.to_day("ship_date").alias("ship_date"),
        C.as_flag("online_order_flag").alias("online_order_flag"),
        "customer_id", "sales_person_id", "territory_id",
        *[M.zero_if_null(c).cast("decimal(19,4)").alias(c)
          for c in ("sub_total", "tax_amt", "freight", "total_due")])
    d = detail.select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty",
                      "unit_price", "unit_price_discount")
    lines = d.join(h, F.col("sales_order_id") == F.col("__oid"), "inner")
    return lines.select(
        "sales_order_detail_id", "sales_order_id", "sales_order_number", "order_date",
        "due_date", "ship_date", "online_order_flag", "customer_id", "sales_person_id",
        "territory_id", "product_id",
        F.coalesce("order_qty", F.lit(0)).cast("int").alias("order_qty"),
        M.zero_if_null("unit_price").cast("decimal(19,4)").alias("unit_price"),
        M.zero_if_null("unit_price_discount").cast("decimal(19,4)").alias("unit_price_discount"),
        M.line_total("order_qty", "unit_price", "unit_price_discount").alias("line_total"),
        "sub_total", "tax_amt", "freight", "total_due",
    )


def order_date_bounds(lines: DataFrame, col: str = "order_date") -> DataFrame:
    """One row: the earliest and latest date (both NULL when there are no rows)."""
    return lines.agg(F.min(col).alias("start_date"), F.max(col).alias("end_date"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every calendar day from start_date to end_date, both included."""
    return (bounds.where(F.col("start_date").isNotNull())
            .select(F.explode(F.sequence("start_date", "end_date")).alias("date_day")))


def stg_date(lines: DataFrame) -> DataFrame:
    """The date spine over the order dates of shipped order lines."""
    return date_spine(order_date_bounds(lines))


def published_rates(landed: DataFrame) -> DataFrame:
    """One rate per currency and date (the highest non-NULL) with its direction."""
    per_day = landed.groupBy("currency", F.col("date").alias("rate_date")).agg(
        F.max("rate").alias("rate"))
    dirs = change_direction(per_day, "rate", "rate_date", by=["currency"])
    return dirs.select("currency", "rate_date", F.col("rate").cast("decimal(10,4)"), "direction")


def fill_daily(published: DataFrame, start, end, by: tuple[str, ...] = ("currency",)) -> DataFrame:
    """Carry each series' last published value forward over every day from start to end.

    Each published date covers the days up to the day before the next
    published date of its series (or ``end``); days before a series'
    first date get NULLs.  This expands ranges instead of sorting days, so
    series fill in parallel and no calendar-by-series cross product is
    built.  Output: by, date_day, rate, direction, source_date.
    """
    s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    w = Window.partitionBy(*by).orderBy("rate_date")
    nxt = published.withColumn("__next", F.lead("rate_date").over(w))
    frm = F.greatest(F.col("rate_date"), s)
    to = F.least(F.coalesce(F.date_sub("__next", 1), e), e)
    covered = (nxt.where(frm <= to)
               .select(*by, F.explode(F.sequence(frm, to)).alias("date_day"),
                       "rate", "direction", F.col("rate_date").alias("source_date")))
    firsts = published.groupBy(*by).agg(F.min("rate_date").alias("__first"))
    lead_to = F.least(F.date_sub("__first", 1), e)
    before = (firsts.where(s <= lead_to)
              .select(*by, F.explode(F.sequence(s, lead_to)).alias("date_day"),
                      F.lit(None).cast("decimal(10,4)").alias("rate"),
                      F.lit(None).cast("string").alias("direction"),
                      F.lit(None).cast("date").alias("source_date")))
    return covered.unionByName(before)


def stg_exchange_rate(landed: DataFrame, start, end, currency: str = "USD") -> DataFrame:
    """Rate in force and direction of its last published change for every spine day.

    ``start`` and ``end`` are the spine's first and last day (None when
    the spine is empty).  Currency codes compare ignoring case and
    trailing spaces.
    """
    wanted = landed.where(C.loose_key("currency") == currency.rstrip().upper())
    pub = published_rates(wanted.withColumn("currency", F.lit(currency.rstrip().upper())))
    if start is None:
        return pub.where(F.lit(False)).select(F.col("rate_date").alias("date_day"),
                                   F.col("rate").alias("usd_pln_rate"),
                                   F.col("direction").alias("rate_change_direction"))
    # A currency without any published rate still has a row for every day.
    day = F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    spine = landed.sparkSession.range(1).select(day.alias("date_day"))
    daily = spine.join(fill_daily(pub, start, end), "date_day", "left")
    return daily.select("date_day", F.col("rate").cast("decimal(10,4)").alias("usd_pln_rate"),
                        F.col("direction").alias("rate_change_direction"))
