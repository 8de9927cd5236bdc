"""What products cost and where salespeople worked over time.

Price and cost rows overlap, leave gaps and come twice.  They are first
reduced to the days on which a value begins to hold, one row per change, so
that later steps never look at single days.  Every window runs within one
product or one salesperson.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions import dates as D
from ledgerstar.functions import measures as M
from ledgerstar.functions.cleaning import NA
from ledgerstar.operators.joins import broadcast_if_bounded
from ledgerstar.plans.marts import dim_salesperson
from ledgerstar.plans.staging import stg_salesperson


# --- salespeople ---------------------------------------------------------------

def one_row_per_load(loads: DataFrame, *ties: str) -> DataFrame:
    """Each load's salespeople once: the latest modified row, then the highest ``ties``."""
    order = ["modified_date", *ties]
    rest = [c for c in loads.columns if c not in ("business_entity_id", "loaded_at", *order)]
    best = loads.groupBy("business_entity_id", "loaded_at").agg(
        F.max(F.struct(*order, *rest)).alias("row"))
    return best.select("business_entity_id", "loaded_at", "row.*")


def _changed(values: Column, window) -> Column:
    """Whether ``values`` (a struct) differ from those of the row before; true for the first."""
    return ~F.lag(values).over(window).eqNullSafe(values)


def territory_moves(loads: DataFrame) -> DataFrame:
    """A row per load that finds a salesperson in another territory than the load before did.

    Loads without the salesperson are passed over, and having no territory
    counts as being somewhere.
    """
    found = one_row_per_load(
        loads.select("business_entity_id", "loaded_at", "modified_date", "territory_id"), "territory_id")
    by_load = Window.partitionBy("business_entity_id").orderBy("loaded_at")
    before = F.lag(F.struct("territory_id")).over(by_load)
    return (found.withColumn("before", before)
            .where(F.col("before").isNotNull() & ~F.col("before.territory_id").eqNullSafe(F.col("territory_id")))
            .select(F.col("business_entity_id").alias("salesperson_id"), F.col("loaded_at").alias("moved_at"),
                    F.col("before.territory_id").alias("old_territory_id"),
                    F.col("territory_id").alias("new_territory_id")))


LOADED_COLUMNS = ["territory_id", "sales_quota", "bonus", "commission_pct", "sales_ytd", "sales_last_year",
                  "modified_date"]


def salesperson_changes(loads: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that turn each load of the salesperson table into the next one.

    ``changed_columns`` names what an update changed; a delete has no values.
    """
    found = one_row_per_load(loads, "territory_id", "sales_quota", "commission_pct", "bonus", "sales_ytd",
                             "sales_last_year")
    # One row for each load there ever was.
    by_time = Window.orderBy("loaded_at")
    times = loads.select("loaded_at").distinct().select(
        "loaded_at", F.lag("loaded_at").over(by_time).alias("load_before"),
        F.lead("loaded_at").over(by_time).alias("load_after"))
    values, person = F.struct(*LOADED_COLUMNS), Window.partitionBy("business_entity_id").orderBy("loaded_at")
    rows = (found.join(broadcast_if_bounded(times), "loaded_at")
            .withColumn("old", F.when(F.lag("loaded_at").over(person) == F.col("load_before"), F.lag(values).over(person)))
            .withColumn("left", F.col("load_after").isNotNull()
                        & ~F.lead("loaded_at").over(person).eqNullSafe(F.col("load_after"))))
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in LOADED_COLUMNS])
    new = F.col("old").isNull()
    present = rows.where(new | (changed != "")).select(
        "loaded_at", "business_entity_id", F.when(new, "insert").otherwise("update").alias("change"),
        F.when(~new, changed).alias("changed_columns"), *LOADED_COLUMNS)
    gone = rows.where("left").select(
        F.col("load_after").alias("loaded_at"), "business_entity_id", F.lit("delete").alias("change"),
        F.lit(None).cast("string").alias("changed_columns"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in LOADED_COLUMNS])
    return present.unionByName(gone)


def salesperson_versions(loads: DataFrame) -> DataFrame:
    """``loads`` reduced to the first row of each version, with valid_from and valid_to.

    A version lasts while territory, quota and commission rate stay the same.
    Missing quotas and rates count as zero, as in the salesperson dimension.
    """
    found = one_row_per_load(loads, "territory_id", "sales_quota", "commission_pct")
    by_load = Window.partitionBy("business_entity_id").orderBy("loaded_at")
    terms = F.struct("territory_id", M.zero_if_null("sales_quota").cast("decimal(18,2)").alias("quota"),
                     M.zero_if_null("commission_pct").cast("decimal(5,4)").alias("rate"))
    return (found.withColumn("starts", _changed(terms, by_load)).where("starts").drop("starts")
            .withColumnRenamed("loaded_at", "valid_from")
            .withColumn("valid_to", F.lead("valid_from").over(
                Window.partitionBy("business_entity_id").orderBy("valid_from"))))


def dim_salesperson_history(loads: DataFrame, person: DataFrame, stg_territory: DataFrame) -> DataFrame:
    """A row per salesperson and version, described as in the salesperson dimension."""
    valid = ("valid_from", "valid_to")
    people = stg_salesperson(salesperson_versions(loads), person, keep=valid)
    return dim_salesperson(people, stg_territory, keep=valid).select(
        "salesperson_id", "valid_from", "valid_to", "full_name", "territory_id", "territory_name",
        "country_name", "territory_group", "sales_quota", "commission_pct")


# --- products ------------------------------------------------------------------

def value_changes(history: DataFrame, value: str) -> DataFrame:
    """(product_id, day, value): from ``day`` on a product has this value, NULL for none.

    On any day the row with the latest start counts, and only up to its own
    last day; an earlier row that is still open doesn't come back.  Of rows
    with the same start the latest modified one counts, then the highest
    value, then the latest end.
    """
    end = D.to_day("end_date")
    starts = (history.where("start_date IS NOT NULL")
              .groupBy("product_id", D.to_day("start_date").alias("day"))
              .agg(F.max(F.struct("modified_date", F.col(value).alias("value"), end.isNull().alias("open"),
                                  end.alias("end"))).alias("row")))
    following = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    closed = F.date_add("row.end", 1)
    held = F.col("row.open") | (F.col("row.end") >= F.col("day"))
    begins = F.struct("day", F.when(held, F.col("row.value")).alias("value"))
    ends = F.struct(closed.alias("day"), F.lit(None).cast(history.schema[value].dataType).alias("value"))
    stops = ~F.col("row.open") & held & (F.col("next").isNull() | (closed < F.col("next")))
    return (starts.withColumn("next", following)
            .select("product_id", F.inline(F.when(stops, F.array(begins, ends)).otherwise(F.array(begins)))))


def _periods(changes: DataFrame, *values: str) -> DataFrame:
    """Longest runs of days with the same ``values``: valid_from and valid_to added, day dropped.

    Runs in which all values are missing are left out.
    """
    by_day = Window.partitionBy("product_id").orderBy("day")
    runs = (changes.withColumn("starts", _changed(F.struct(*values), by_day)).where("starts")
            .withColumn("valid_to", F.date_sub(F.lead("day").over(by_day), 1)))
    return (runs.where(F.coalesce(*[F.col(v) for v in values]).isNotNull())
            .select("product_id", F.col("day").alias("valid_from"), "valid_to", *values))


def list_price_periods(list_prices: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, list_price): how long each list price held."""
    changes = value_changes(list_prices, "list_price").withColumnRenamed("value", "list_price")
    return _periods(changes, "list_price")


def product_price_history(costs: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Periods of constant standard cost and list price per product, with the margin."""
    def changed(side: str, df: DataFrame, value: str) -> DataFrame:
        return value_changes(df, value).select("product_id", "day", F.lit(side).alias("side"),
                                               F.struct("value").alias("value"))

    money = "struct<value:decimal(19,4)>"
    both = (changed("cost", costs, "standard_cost").withColumn("value", F.col("value").cast(money))
            .unionByName(changed("price", list_prices, "list_price")
                         .withColumn("value", F.col("value").cast(money))))
    days = both.groupBy("product_id", "day").agg(
        *[F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in ("cost", "price")])
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    in_force = days.select("product_id", "day", *[
        F.last(side, ignorenulls=True).over(so_far)["value"].alias(name)
        for side, name in (("cost", "standard_cost"), ("price", "list_price"))])
    price, cost = F.col("list_price"), F.col("standard_cost")
    margin = (F.when(price.isNull() | cost.isNull(), None).when(price <= 0, F.lit(0))
              .otherwise(M.div_round(price - cost, price, 2, scale_by=100)))
    return (_periods(in_force, "standard_cost", "list_price")
            .withColumn("margin_pct", margin.cast("decimal(20,2)")))


def sales_by_price_period(list_prices: DataFrame, lines: DataFrame, first_day: date | None,
                          last_day: date | None) -> DataFrame:
    """Sales of every product in each period of constant list price.

    Lines are added up per product and day before they meet the periods, so a
    best seller brings no more rows than the calendar has days.  ``days``
    counts the period's days from ``first_day`` to ``last_day`` of the calendar.
    """
    daily = lines.groupBy(F.col("product_id").alias("sold"), "order_date").agg(
        F.count("*").alias("n"), F.sum("order_qty").alias("qty"), F.sum("line_total").alias("usd"))
    within = ((F.col("product_id") == F.col("sold")) & (F.col("order_date") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to"))))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    days = F.datediff(F.least("valid_to", last), F.greatest("valid_from", first)) + 1
    days = F.lit(0) if first_day is None else F.greatest(days, F.lit(0))
    keys = ["product_id", "valid_from", "valid_to", "list_price", "days"]
    sums = (list_price_periods(list_prices).withColumn("days", days.cast("bigint"))
            .join(daily, within, "left").groupBy(*keys)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
                 F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(38,4)").alias("revenue_usd")))
    rate = M.div_round(F.col("units").cast("decimal(19,0)"), F.col("days").cast("decimal(10,0)"), 4)
    return sums.withColumn("list_price", F.col("list_price").cast("decimal(19,4)")).withColumn(
        "units_per_day", rate.cast("decimal(38,4)"))


def gross_profit_by_category_month(lines: DataFrame, costs: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Monthly gross profit of each product category, at the standard cost in force on the order dates.

    Lines are added up per product and day before they meet the costs.  Lines of
    products without a cost on that day are counted apart.
    """
    daily = lines.groupBy("product_id", "order_date").agg(
        F.count("*").alias("n"), F.sum("order_qty").alias("qty"), F.sum("line_total").alias("usd"))
    periods = value_changes(costs, "standard_cost").select(
        F.col("product_id").alias("costed"), "day", F.col("value").alias("cost"),
        F.lead("day").over(Window.partitionBy("product_id").orderBy("day")).alias("next"))
    within = ((F.col("product_id") == F.col("costed")) & (F.col("order_date") >= F.col("day"))
              & (F.col("next").isNull() | (F.col("order_date") < F.col("next"))))
    has_cost, money = F.col("cost").isNotNull(), "decimal(38,4)"

    def total(value: Column, where: Column, kind: str = money) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast(kind)

    sums = (daily.join(periods, within, "left").join(hierarchy.select("product_id", "category_name"), "product_id", "left")
            .groupBy(F.coalesce("category_name", F.lit(NA)).alias("category_name"),
                     F.trunc("order_date", "month").alias("month"))
            .agg(total(F.col("usd"), has_cost).alias("revenue_usd"),
                 total(F.col("qty").cast("decimal(19,0)") * F.col("cost"), has_cost).alias("cost_usd"),
                 total(F.col("n"), ~has_cost, "bigint").alias("uncosted_lines"),
                 total(F.col("usd"), ~has_cost).alias("uncosted_revenue_usd")))
    profit = (F.col("revenue_usd") - F.col("cost_usd")).cast(money)
    margin = M.div_round(profit, F.col("revenue_usd"), 2, scale_by=100)
    return sums.select("category_name", "month", "revenue_usd", "cost_usd", profit.alias("gross_profit_usd"),
                       margin.cast("decimal(38,2)").alias("margin_pct"), "uncosted_lines", "uncosted_revenue_usd")
