"""Sales reports over the published star and the staging order lines.

Reports aggregate the large tables first (Spark's partial aggregation
collapses rows inside each task before any shuffle) and only then join
the small results to dimensions, so no report joins the whole fact to a
dimension unless it needs per-line attributes.  Windows are partitioned
by the report's groups (territory, year, customer ranges), never global
over the fact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions import measures as M
from ledgerstar.functions.cleaning import NA
from ledgerstar.operators.joins import broadcast_if_bounded
from ledgerstar.operators.ordered import global_running_sum
from ledgerstar.operators.series import running_sum
from ledgerstar.session import checkpoint_dir

MONEY = "decimal(38,4)"


def key_to_date(c: Column | str) -> Column:
    """Calendar date of a yyyyMMdd integer key."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col.cast("string"), "yyyyMMdd")


def key_year(c: str = "order_date_key") -> Column:
    """Calendar year of a yyyyMMdd date key."""
    return (F.col(c) / 10000).cast("int")


def key_month(c: str = "order_date_key") -> Column:
    """Month (1-12) of a yyyyMMdd date key."""
    return (F.pmod((F.col(c) / 100).cast("int"), F.lit(100))).cast("int")


def money_sum(c: str) -> Column:
    """Exact sum of a money column as decimal(38,4)."""
    return F.sum(c).cast(MONEY)


def zero_money() -> Column:
    """Zero as decimal(38,4)."""
    return F.lit(0).cast(MONEY)


# --- time series of revenue --------------------------------------------------

def running_total_by_territory(fact: DataFrame) -> DataFrame:
    """Daily revenue per territory and its running total since the first sale."""
    daily = fact.groupBy("territory_key", "order_date_key").agg(
        money_sum("line_total").alias("day_revenue"))
    running = running_sum(daily, "day_revenue", "order_date_key", by=["territory_key"],
                          out="running_revenue")
    return running.select(
        "territory_key", key_to_date("order_date_key").alias("order_day"), "day_revenue",
        F.col("running_revenue").cast(MONEY).alias("running_revenue"))


def moving_average_daily_sales(fact: DataFrame, spine: DataFrame) -> DataFrame:
    """Revenue of every spine day and its trailing seven-day mean.

    The window runs over one row per calendar day, so its single sorted
    partition is bounded by the calendar, not by the number of sales.
    """
    daily = fact.groupBy("order_date_key").agg(money_sum("line_total").alias("__rev"))
    days = spine.select("date_day", (F.year("date_day") * 10000 + F.month("date_day") * 100
                                     + F.dayofmonth("date_day")).cast("int").alias("__k"))
    joined = days.join(daily, F.col("__k") == F.col("order_date_key"), "left")
    w = Window.orderBy("date_day").rowsBetween(-6, Window.currentRow)
    rev = F.coalesce("__rev", zero_money())
    return joined.select("date_day", rev.alias("revenue")).select(
        "date_day", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("avg_7d"))


def sales_by_iso_week(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue per calendar year and ISO week, with the first and last sale day."""
    daily = fact.groupBy("order_date_key").agg(F.count(F.lit(1)).alias("__lines"),
                                               F.sum("line_total").alias("__rev"))
    joined = daily.join(dim_date.select("date_key", "full_date", "year", "week_of_year"),
                        F.col("order_date_key") == F.col("date_key"))
    return joined.groupBy("year", "week_of_year").agg(
        F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"),
        F.sum("__lines").cast("bigint").alias("lines"), money_sum("__rev").alias("revenue_usd"))


def weekend_weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekend against weekday revenue per year; orders are counted per day
    (all lines of an order share its order date, so daily distinct counts add up)."""
    daily = fact.groupBy("order_date_key").agg(
        F.count_distinct("sales_order_id").alias("__orders"), F.sum("line_total").alias("__rev"))
    joined = dim_date.select("date_key", "year", "is_weekend").join(
        daily, F.col("date_key") == F.col("order_date_key"), "left")
    out = joined.groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("__orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(money_sum("__rev"), zero_money()).alias("revenue_usd"))
    return out.withColumn("revenue_per_day",
                          (F.col("revenue_usd").cast("double") / F.col("days").cast("double")))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Orders, lines, units and USD and PLN revenue per month (orders counted once)."""
    per_order = fact.groupBy("sales_order_id", "order_date_key").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("order_qty").alias("__units"),
        F.sum("line_total").alias("__usd"), F.sum("line_total_pln").alias("__pln"))
    return per_order.groupBy(key_year().alias("year"), key_month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("__lines").cast("bigint").alias("lines"),
        F.sum("__units").cast("bigint").alias("units"), money_sum("__usd").alias("revenue_usd"),
        money_sum("__pln").alias("revenue_pln"))


def sales_by_territory_year(fact: DataFrame, dim_territory: DataFrame) -> DataFrame:
    """Orders and revenue per territory and year, with the territory's name and group."""
    per_order = fact.groupBy("territory_key", "sales_order_id", key_year().alias("year")).agg(
        F.sum("line_total").alias("__usd"), F.sum("line_total_pln").alias("__pln"))
    yearly = per_order.groupBy("territory_key", "year").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("__usd").alias("revenue_usd"),
        money_sum("__pln").alias("revenue_pln"))
    terr = dim_territory.select(F.col("territory_key").alias("__tk"), "territory_name",
                                "territory_group")
    joined = yearly.join(terr, F.col("territory_key") == F.col("__tk"), "left")
    return joined.select("territory_key", "year",
                         F.coalesce("territory_name", F.lit(NA)).alias("territory_name"),
                         F.coalesce("territory_group", F.lit(NA)).alias("territory_group"),
                         "orders", "revenue_usd", "revenue_pln")


def sales_by_category_year(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, lines and revenue per category, subcategory and year."""
    per_product = fact.groupBy("product_key", key_year().alias("year")).agg(
        F.sum("order_qty").alias("__units"), F.count(F.lit(1)).alias("__lines"),
        F.sum("line_total").alias("__rev"))
    prod = dim_product.select(F.col("product_key").alias("__pk"), "category_name",
                              "subcategory_name")
    joined = per_product.join(prod, F.col("product_key") == F.col("__pk"), "left")
    return joined.groupBy(F.coalesce("category_name", F.lit(NA)).alias("category_name"),
                          F.coalesce("subcategory_name", F.lit(NA)).alias("subcategory_name"),
                          "year").agg(
        F.sum("__units").cast("bigint").alias("units"),
        F.sum("__lines").cast("bigint").alias("lines"), money_sum("__rev").alias("revenue_usd"))


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue in each year, ties by product key."""
    per_product = fact.groupBy(key_year().alias("year"), "product_key").agg(
        money_sum("line_total").alias("revenue_usd"),
        F.sum("order_qty").cast("bigint").alias("units"))
    w = Window.partitionBy("year").orderBy(F.desc("revenue_usd"), F.asc("product_key"))
    top = per_product.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k)
    names = dim_product.select(F.col("product_key").alias("__pk"), "product_name")
    return top.join(names, F.col("product_key") == F.col("__pk"), "left").select(
        "year", "rank", "product_key", "product_name", "revenue_usd", "units")


def top_salespeople_by_territory(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k salespeople with the most revenue in each territory, ties by key."""
    per_order = (fact.where(F.col("salesperson_key") != -1)
                 .groupBy("territory_key", "salesperson_key", "sales_order_id")
                 .agg(F.sum("line_total").alias("__rev")))
    per_person = per_order.groupBy("territory_key", "salesperson_key").agg(
        money_sum("__rev").alias("revenue_usd"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("territory_key").orderBy(F.desc("revenue_usd"),
                                                    F.asc("salesperson_key"))
    return (per_person.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("territory_key", "rank", "salesperson_key", "revenue_usd", "orders"))


def _salesperson_years(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("salesperson_key") != -1)
            .groupBy("salesperson_key", key_year().alias("year"))
            .agg(money_sum("line_total").alias("revenue_usd")))


def salesperson_quota_attainment(fact: DataFrame, dim_salesperson: DataFrame) -> DataFrame:
    """Yearly revenue of each salesperson against the quota, as a percentage."""
    dim = dim_salesperson.select(F.col("salesperson_key").alias("__sk"), "full_name",
                                 "sales_quota")
    joined = _salesperson_years(fact).join(dim, F.col("salesperson_key") == F.col("__sk"), "left")
    quota = F.col("sales_quota")
    pct = F.when(quota.isNull() | (quota == 0), F.lit(None)).otherwise(
        M.div_round("revenue_usd", quota, 2, scale_by=100))
    return joined.select("salesperson_key", "year", "full_name", "sales_quota", "revenue_usd",
                         pct.cast("decimal(20,2)").alias("attainment_pct"))


def salesperson_commission(fact: DataFrame, dim_salesperson: DataFrame) -> DataFrame:
    """Yearly revenue of each salesperson times the commission rate."""
    dim = dim_salesperson.select(F.col("salesperson_key").alias("__sk"), "commission_pct")
    joined = _salesperson_years(fact).join(dim, F.col("salesperson_key") == F.col("__sk"), "left")
    pct = F.coalesce("commission_pct", F.lit(0).cast("decimal(5,4)")).cast("decimal(5,4)")
    commission = F.round(F.col("revenue_usd").cast("decimal(28,4)") * pct, 2)
    return joined.select("salesperson_key", "year", "revenue_usd", pct.alias("commission_pct"),
                         commission.cast("decimal(38,2)").alias("commission"))


def online_reseller_share_by_month(fact: DataFrame) -> DataFrame:
    """Web against reseller revenue per month, with the web share."""
    online = F.col("online_order_flag")
    out = fact.groupBy(key_year().alias("year"), key_month().alias("month")).agg(
        F.coalesce(F.sum(F.when(online, F.col("line_total"))).cast(MONEY), zero_money())
        .alias("online_revenue"),
        F.coalesce(F.sum(F.when(~online, F.col("line_total"))).cast(MONEY), zero_money())
        .alias("reseller_revenue"))
    total = F.col("online_revenue") + F.col("reseller_revenue")
    return out.withColumn("online_share", F.when(total == 0, F.lit(None)).otherwise(
        F.col("online_revenue").cast("double") / total.cast("double")))


def year_over_year_territory_growth(fact: DataFrame) -> DataFrame:
    """Each territory's revenue against the previous calendar year."""
    yearly = fact.groupBy("territory_key", key_year().alias("year")).agg(
        money_sum("line_total").alias("revenue_usd"))
    w = Window.partitionBy("territory_key").orderBy("year")
    prev_year, prev_rev = F.lag("year").over(w), F.lag("revenue_usd").over(w)
    with_prev = yearly.select("territory_key", "year", "revenue_usd",
                              F.when(prev_year == F.col("year") - 1, prev_rev).cast(MONEY)
                              .alias("prior_revenue_usd"))
    prior = F.col("prior_revenue_usd")
    growth = F.when(prior.isNull() | (prior == 0), F.lit(None)).otherwise(
        M.div_round(F.col("revenue_usd") - prior, prior, 2, scale_by=100))
    return with_prev.withColumn("growth_pct", growth.cast("decimal(38,2)"))


def discount_impact_by_category(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Gross, net and discounted revenue per category and year."""
    per_product = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum((F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price")).cast(
            "decimal(28,4)")).alias("__gross"),
        F.sum("line_total").alias("__net"),
        F.count_if(F.col("unit_price_discount") > 0).alias("__disc"))
    cats = hierarchy.select(F.col("product_id").alias("__pid"), "category_name")
    joined = per_product.join(cats, F.col("product_id") == F.col("__pid"), "left")
    out = joined.groupBy(F.coalesce("category_name", F.lit(NA)).alias("category_name"),
                         "year").agg(
        money_sum("__gross").alias("gross_revenue"), money_sum("__net").alias("net_revenue"),
        F.sum("__disc").cast("bigint").alias("discounted_lines"))
    return out.select("category_name", "year", "gross_revenue", "net_revenue",
                      (F.col("gross_revenue") - F.col("net_revenue")).cast(MONEY)
                      .alias("discount_amount"), "discounted_lines")


# --- products ------------------------------------------------------------------

def abc_product_classes(fact: DataFrame) -> DataFrame:
    """A, B or C by the share of revenue of all better-ranked products.

    Ranks and cumulative sums come from a distributed prefix sum, and the
    class thresholds are compared exactly in decimals.
    """
    checkpoint_dir(fact.sparkSession)
    per_product = (fact.groupBy("product_key").agg(money_sum("line_total").alias("revenue_usd"))
                   .checkpoint(eager=True))
    total = per_product.agg(F.sum("revenue_usd").alias("t")).collect()[0]["t"]
    ranked = global_running_sum(per_product, [F.desc("revenue_usd"), F.asc("product_key")],
                                "revenue_usd", out="__cum", position="rank")
    t = F.lit(total if total is not None else 0).cast(MONEY)
    before = F.col("__cum") - F.col("revenue_usd")
    share = F.when(t == 0, F.lit(None)).otherwise(F.col("__cum").cast("double") / t.cast("double"))
    cls = (F.when(before * 10 < t * 8, F.lit("A"))
           .when(before * 100 < t * 95, F.lit("B")).otherwise(F.lit("C")))
    return ranked.select("product_key", "revenue_usd", "rank",
                         share.alias("cumulative_share"), cls.alias("abc_class"))


def sales_outside_sell_period(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact lines dated before the product's sell start or after its sell end."""
    prod = dim_product.select(F.col("product_key").alias("__pk"), "sell_start_date",
                              "sell_end_date")
    joined = fact.select("sales_fact_key", "product_key", "order_date_key").join(
        prod, F.col("product_key") == F.col("__pk"), "inner")
    day = key_to_date("order_date_key")
    reason = (F.when(day < F.col("sell_start_date"), F.lit("before_start"))
              .when(F.col("sell_end_date").isNotNull() & (day > F.col("sell_end_date")),
                    F.lit("after_end")))
    return (joined.select("sales_fact_key", "product_key", day.alias("order_date"),
                          "sell_start_date", "sell_end_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def rating_vs_sales_by_category(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Product counts, ratings, reviews and revenue per category."""
    per_product = fact.groupBy("product_key").agg(F.sum("line_total").alias("__rev"))
    prod = dim_product.select(F.col("product_key").alias("__pk"), "category_name",
                              "review_count", "avg_rating_product")
    cat_rev = (per_product.join(prod.select("__pk", F.col("category_name").alias("__cat")),
                                F.col("product_key") == F.col("__pk"))
               .groupBy("__cat").agg(money_sum("__rev").alias("__rev")))
    rated = F.col("review_count") > 0
    stats = prod.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(rated).alias("rated_products"),
        F.avg(F.when(rated, F.col("avg_rating_product").cast("double"))).alias(
            "avg_product_rating"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("reviews"))
    joined = stats.join(cat_rev, stats["category_name"].eqNullSafe(cat_rev["__cat"]), "left")
    return joined.select("category_name", "products", "rated_products", "avg_product_rating",
                         "reviews", F.coalesce("__rev", zero_money()).alias("revenue_usd"))


def product_margin_distribution(dim_product: DataFrame) -> DataFrame:
    """Product counts and margins per category and price band."""
    out = dim_product.groupBy("category_name", "discrete_price").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("active") == "ACTIVE").alias("active_products"),
        F.sum("margin_pct").alias("__sum"), F.count("margin_pct").alias("__n"),
        F.min("margin_pct").alias("min_margin_pct"), F.max("margin_pct").alias("max_margin_pct"))
    return out.select("category_name", "discrete_price", "products", "active_products",
                      M.div_round("__sum", "__n", 2).cast("decimal(10,2)").alias("avg_margin_pct"),
                      "min_margin_pct", "max_margin_pct")


def approx_line_total_quantiles(fact: DataFrame, dim_product: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line totals per category.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so
    a category holding most lines costs one summary per task; with
    ``accuracy`` 10,000 the rank error is at most 0.0001 x n.
    """
    prod = dim_product.select(F.col("product_key").alias("__pk"), "category_name")
    joined = fact.select("product_key", "line_total").join(
        prod, F.col("product_key") == F.col("__pk"), "left")
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy(F.coalesce("category_name", F.lit(NA)).alias("category_name")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("category_name", "n",
                      *[F.col("__q")[i].cast("decimal(18,4)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


# --- customers and orders ---------------------------------------------------------

def _orders_of(lines: DataFrame) -> DataFrame:
    """One row per shipped order: customer, date, web flag, lines and revenue."""
    return lines.groupBy("customer_id", "sales_order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max(F.col("online_order_flag").cast("int")).alias("__online"),
        F.count(F.lit(1)).alias("__lines"), F.sum("line_total").alias("__rev"))


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Orders, web orders, lines, revenue and first and last order per customer."""
    return _orders_of(lines).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("__online") == 1).alias("online_orders"),
        F.sum("__lines").cast("bigint").alias("lines"), money_sum("__rev").alias("revenue_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-order month still ordering in each later month."""
    month_no = F.year("order_date") * 12 + F.month("order_date")
    active = lines.select("customer_id", month_no.alias("__m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("__m").alias("__c"))
    sizes = cohorts.groupBy("__c").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "customer_id")
    counts = joined.groupBy("__c", (F.col("__m") - F.col("__c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(sizes, "__c")
    return out.select(
        ((F.col("__c") - 1) / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("__c") - 1, F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"), "cohort_size", "active_customers")


def _strictly_worse_counts(df: DataFrame, value: str, worse_is_larger: bool) -> DataFrame:
    """Per distinct value: how many rows have a strictly worse value."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.desc(value)] if worse_is_larger else [F.asc(value)]
    cum = global_running_sum(hist, order, "__n", out="__cum")
    return cum.select(value, (F.col("__cum") - F.col("__n")).alias(f"__worse_{value}"))


def rfm_customer_scores(lines: DataFrame, as_of: _dt.date | str = "2014-07-01") -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 (ties share a score).

    Each score is 1 + floor(5 c / n) with c the customers strictly worse;
    c comes from a distributed prefix sum over the histogram of values.
    """
    orders = _orders_of(lines)
    checkpoint_dir(lines.sparkSession)
    # Read four times below (count and three histograms): materialise it once.
    per_customer = orders.groupBy("customer_id").agg(
        F.datediff(F.lit(str(as_of)).cast("date"), F.max("order_date")).cast("int")
        .alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), money_sum("__rev").alias("monetary")
    ).checkpoint(eager=True)
    n = per_customer.count()
    out = per_customer
    for value, larger in (("recency_days", True), ("frequency", False), ("monetary", False)):
        # Many customers share a value: joined by shuffle, they would meet in one task.
        out = out.join(broadcast_if_bounded(_strictly_worse_counts(per_customer, value, larger)), value)

    def score(col: str) -> Column:
        return (F.lit(1) + F.floor(F.col(col) * 5 / F.lit(max(n, 1)))).cast("int")

    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      score("__worse_recency_days").alias("r_score"),
                      score("__worse_frequency").alias("f_score"),
                      score("__worse_monetary").alias("m_score"))


def order_total_reconciliation(lines: DataFrame) -> DataFrame:
    """Shipped orders whose stored subtotal differs from their lines by over 0.01."""
    per_order = lines.groupBy("sales_order_id").agg(
        F.max("sub_total").alias("sub_total"), money_sum("line_total").alias("lines_total"))
    diff = (F.col("sub_total") - F.col("lines_total")).cast(MONEY)
    return (per_order.select("sales_order_id", F.col("sub_total").cast("decimal(19,4)"),
                             "lines_total", diff.alias("difference"))
            .where(F.abs("difference") > F.lit("0.01").cast("decimal(3,2)")))


def below_cost_lines(lines: DataFrame, pricing: DataFrame) -> DataFrame:
    """Shipped lines whose net unit price is below the product's standard cost."""
    cost = pricing.select(F.col("product_id").alias("__pid"), "standard_cost")
    joined = lines.join(cost, F.col("product_id") == F.col("__pid"))
    net = M.net_unit_price("unit_price", "unit_price_discount")
    with_net = joined.select("sales_order_detail_id", "product_id", net.alias("net_unit_price"),
                             F.col("standard_cost").cast("decimal(19,4)"), "order_qty")
    loss = ((F.col("standard_cost") - F.col("net_unit_price")).cast("decimal(27,8)")
            * F.col("order_qty").cast("decimal(10,0)")).cast("decimal(38,8)")
    return (with_net.where(F.col("net_unit_price") < F.col("standard_cost"))
            .select("sales_order_detail_id", "product_id", "net_unit_price", "standard_cost",
                    loss.alias("loss")))


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (mergeable per task)."""
    return lines.groupBy(F.year("order_date").cast("int").alias("year"),
                         F.month("order_date").cast("int").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))


# --- shipping ------------------------------------------------------------------------

def _shipped_days(header: DataFrame) -> DataFrame:
    return header.where(F.col("status") == 5).select(
        "sales_order_id", "territory_id", F.col("order_date").cast("date").alias("order_date"),
        F.col("due_date").cast("date").alias("due_date"),
        F.col("ship_date").cast("date").alias("ship_date"))


def shipping_lead_times(header: DataFrame) -> DataFrame:
    """Shipped orders, undated shipments, lead days and late orders per territory and year."""
    h = _shipped_days(header)
    days = F.datediff("ship_date", "order_date")
    return h.groupBy("territory_id", F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.count_if(F.col("ship_date").isNull()).alias("missing_ship_date"),
        F.avg(days.cast("double")).alias("avg_days"), F.max(days).cast("int").alias("max_days"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("late_orders"))


def late_shipments(header: DataFrame) -> DataFrame:
    """Shipped orders that left after their due date, with the days late."""
    h = _shipped_days(header).where(F.col("ship_date").isNotNull()
                                    & (F.col("ship_date") > F.col("due_date")))
    return h.select("sales_order_id", "order_date", "due_date", "ship_date",
                    F.datediff("ship_date", "due_date").cast("int").alias("days_late"))


def late_arriving_changes(header: DataFrame, detail: DataFrame,
                          watermark: str = "2014-07-01 00:00:00") -> DataFrame:
    """Header and line rows changed after the watermark."""
    wm = F.lit(watermark).cast("timestamp_ntz")
    h = header.where(F.col("modified_date") > wm).select(
        F.lit("sales_order_header").alias("table_name"), F.col("sales_order_id").alias("row_key"),
        "sales_order_id", F.col("modified_date").cast("timestamp_ntz"))
    d = detail.where(F.col("modified_date") > wm).select(
        F.lit("sales_order_detail").alias("table_name"),
        F.col("sales_order_detail_id").alias("row_key"), "sales_order_id",
        F.col("modified_date").cast("timestamp_ntz"))
    return h.unionByName(d)


def order_date_bounds(lines: DataFrame) -> DataFrame:
    """The first and last order date of the given order lines."""
    return lines.agg(F.min("order_date").alias("start_date"), F.max("order_date").alias("end_date"))
