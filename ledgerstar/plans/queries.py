"""Jobs over a source folder: each takes (spark, source_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Landing and
build jobs publish their tables into the lake for ``source_dir`` and
return what they published; report jobs read the published star (built
first when missing or stale) and return the report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans import baskets, forecast, history, rate_reports, reports, staging
from ledgerstar.plans.checks import check_violations, run_checks
from ledgerstar.plans.marts import ORDER_MONTH
from ledgerstar.plans.star import (LANDED_RATES, MAIN, MODELS, QUARANTINE, RAW, STAGING, StarBuild,
                                   layer_of, published_star)
from ledgerstar.sources import rates as R
from ledgerstar.sources.lake import build_id
from ledgerstar.sources.naming import name_report
from ledgerstar.sources.ratings import DEFAULT_PATTERN, RATING_COLUMNS
from ledgerstar.sources.tables import (ALL_INPUTS, RATES_TABLE, RATINGS_TABLE, SOURCE_TABLES,
                                       TABLE_KEYS, read_source)

AsOf = _dt.date | str | None


def _build_one(spark: SparkSession, source_dir: str, model: str, as_of: AsOf = None) -> DataFrame:
    star = StarBuild(spark, source_dir, as_of=as_of)
    star.ensure(layer_of(model), model, force=True)
    return star.lake.read(layer_of(model), model)


def build_stg_product(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Publish and return the cleaned product table."""
    return _build_one(spark, source_dir, "stg_product", as_of)


def build_stg_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the staging salesperson table."""
    return _build_one(spark, source_dir, "stg_salesperson")


def build_stg_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the staging territory table."""
    return _build_one(spark, source_dir, "stg_territory")


def build_stg_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the shipped order lines."""
    return _build_one(spark, source_dir, "stg_sales_order")


def build_stg_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the date spine."""
    return _build_one(spark, source_dir, "stg_date")


def build_stg_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the daily USD/PLN rate of every spine day."""
    return _build_one(spark, source_dir, "stg_exchange_rate")


def build_dim_product(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Publish and return the product dimension."""
    return _build_one(spark, source_dir, "dim_product", as_of)


def build_dim_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the salesperson dimension."""
    return _build_one(spark, source_dir, "dim_salesperson")


def build_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the territory dimension."""
    return _build_one(spark, source_dir, "dim_territory")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the calendar dimension."""
    return _build_one(spark, source_dir, "dim_date")


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the order-line fact."""
    return _build_one(spark, source_dir, "fact_sales")


def build_flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the wide sales table: fact lines with readable attributes."""
    return _build_one(spark, source_dir, "flat_sales")


def build_dim_salesperson_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the salesperson dimension with a row per version."""
    return _build_one(spark, source_dir, "dim_salesperson_history")


def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the order-level fact, whose header totals can be summed."""
    return _build_one(spark, source_dir, "fact_orders")


def build_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return sales totals at all levels of time, product and territory."""
    return _build_one(spark, source_dir, "sales_cube")


def build_star_schema(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rebuild all eleven models in dependency order; one row per model with its rows."""
    star = StarBuild(spark, source_dir, as_of=as_of)
    rows = star.build_models(force=True)
    return spark.createDataFrame(rows, "model string, layer string, row_count bigint")


def run_data_tests(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Evaluate the declared checks on the built models (building stale ones first)."""
    return run_checks(spark, _star(spark, source_dir, as_of).models())


def data_check_violations(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """For each failing data check, the offending values or row keys and their counts."""
    return check_violations(spark, _star(spark, source_dir, as_of).models())


def full_refresh(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Land sources, ratings and rates, rebuild every model, then run the checks.

    The landings run one after the other, so a failed one leaves the later tables untouched.
    """
    star = StarBuild(spark, source_dir, as_of=as_of)
    star.land_sources(force=True)
    star.land_ratings(force=True)
    star.land_rates(force=True)
    star.build_models(force=True)
    return run_checks(spark, {m: star.lake.read(layer_of(m), m) for m in MODELS})


def rebuild_after_stop(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Finish an interrupted refresh: rebuild only missing or stale tables, then check.

    A table's new version counts only once it is complete, so a stopped run leaves
    each table either at its previous version or complete; build ids tell
    which tables the current inputs still call for.
    """
    star = StarBuild(spark, source_dir, as_of=as_of)
    star.land_sources(force=False)
    star.land_ratings(force=False)
    star.land_rates(force=False)
    star.build_models(force=False)
    return run_checks(spark, {m: star.lake.read(layer_of(m), m) for m in MODELS})



# --- landing ------------------------------------------------------------------

def land_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine order-database tables whole; one row per table with its row count."""
    rows = StarBuild(spark, source_dir).land_sources(force=True)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def land_product_ratings(spark: SparkSession, source_dir: str,
                         pattern: str = DEFAULT_PATTERN, rating_root: str | None = None) -> DataFrame:
    """Land the rating rows of files matching ``pattern``; returns the landed rows.

    The files are the CSV files under ``rating_root``, or else those whose rows the source folder has.
    """
    star = StarBuild(spark, source_dir, rating_pattern=pattern, rating_root=rating_root)
    star.land_ratings(force=True)
    return star.lake.read(RAW, RATINGS_TABLE).select(*RATING_COLUMNS, "source_file")


def land_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the raw rate responses, then land one row per published mid rate."""
    star = StarBuild(spark, source_dir)
    star.land_rates(force=True)
    return star.lake.read(RAW, LANDED_RATES)


def request_windows(spark: SparkSession, source_dir: str, start: str = R.DEFAULT_START,
                    end: str = R.DEFAULT_END, days: int = R.WINDOW_DAYS) -> DataFrame:
    """Request windows for every currency requested in the rate responses."""
    responses = read_source(spark, source_dir, RATES_TABLE)
    return R.request_windows(R.currencies_of(responses), start, end, days)


def snake_case_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """snake_case name of every column of the eleven input tables."""
    tables = {t: read_source(spark, source_dir, t) for t in ALL_INPUTS}
    return name_report(spark, tables)


# --- reports on the star ---------------------------------------------------------

def _star(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> StarBuild:
    return StarBuild(spark, source_dir, as_of=as_of) if as_of else published_star(spark, source_dir)


def _fact(star: StarBuild, year: int | None = None) -> DataFrame:
    """The order-line fact; of one ``year``, only its months are read."""
    whole = star.model("fact_sales")
    if year is None:
        return whole
    return star.lake.read(MAIN, "fact_sales", only=f"{ORDER_MONTH} between {year * 100 + 1} and {year * 100 + 12}")


def running_total_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per territory with its running total."""
    return reports.running_total_by_territory(_fact(_star(spark, source_dir)))


def moving_average_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of every calendar day with a trailing seven-day mean."""
    star = _star(spark, source_dir)
    return reports.moving_average_daily_sales(_fact(star), star.model("stg_date"))


def sales_by_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue by calendar year and ISO week."""
    star = _star(spark, source_dir)
    return reports.sales_by_iso_week(_fact(star), star.model("dim_date"))


def weekend_weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend and weekday revenue per year, also per calendar day."""
    star = _star(spark, source_dir)
    return reports.weekend_weekday_sales(_fact(star), star.model("dim_date"))


def sales_by_month(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Monthly orders, lines, units and revenue in USD and PLN, of all years or one."""
    return reports.sales_by_month(_fact(_star(spark, source_dir), year))


def sales_by_territory_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per territory with its name and group."""
    star = _star(spark, source_dir)
    return reports.sales_by_territory_year(_fact(star), star.model("dim_territory"))


def sales_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly units and revenue per product category and subcategory."""
    star = _star(spark, source_dir)
    return reports.sales_by_category_year(_fact(star), star.model("dim_product"))


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10, year: int | None = None) -> DataFrame:
    """The k best-selling products of each year, or of one."""
    star = _star(spark, source_dir)
    return reports.top_products_by_revenue(_fact(star, year), star.model("dim_product"), k)


def top_salespeople_by_territory(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k salespeople with the most revenue in each territory."""
    return reports.top_salespeople_by_territory(_fact(_star(spark, source_dir)), k)


def salesperson_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each salesperson's yearly revenue against the quota."""
    star = _star(spark, source_dir)
    return reports.salesperson_quota_attainment(_fact(star), star.model("dim_salesperson"))


def salesperson_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission earned per salesperson and year."""
    star = _star(spark, source_dir)
    return reports.salesperson_commission(_fact(star), star.model("dim_salesperson"))


def online_reseller_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly split of revenue between web and reseller orders."""
    return reports.online_reseller_share_by_month(_fact(_star(spark, source_dir)))


def year_over_year_territory_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year revenue change per territory."""
    return reports.year_over_year_territory_growth(_fact(_star(spark, source_dir)))


def abc_product_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A, B and C product classes by cumulative revenue share."""
    return reports.abc_product_classes(_fact(_star(spark, source_dir)))


def sales_outside_sell_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines sold before the product's sell start or after its sell end."""
    star = _star(spark, source_dir)
    return reports.sales_outside_sell_period(_fact(star), star.model("dim_product"))


def rating_vs_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings against revenue per product category."""
    star = _star(spark, source_dir)
    return reports.rating_vs_sales_by_category(star.model("dim_product"), _fact(star))


def product_margin_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product counts and margins per category and price band."""
    return reports.product_margin_distribution(_star(spark, source_dir).model("dim_product"))


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per category."""
    star = _star(spark, source_dir)
    return reports.approx_line_total_quantiles(_fact(star), star.model("dim_product"))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend forecast of the next three months' revenue per territory."""
    return forecast.monthly_sales_forecast(_fact(_star(spark, source_dir)))


# --- reports on staging order lines ------------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).model("stg_sales_order")


def order_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date of shipped order lines."""
    return reports.order_date_bounds(_lines(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue, web orders and first and last dates per customer."""
    return reports.customer_order_summary(_lines(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of customers and how many stay active."""
    return reports.customer_cohort_retention(_lines(spark, source_dir))


def rfm_customer_scores(spark: SparkSession, source_dir: str,
                        as_of: str = "2014-07-01") -> DataFrame:
    """Recency, frequency and monetary scores of customers."""
    return reports.rfm_customer_scores(_lines(spark, source_dir), as_of)


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped orders whose stored subtotal disagrees with their lines."""
    return reports.order_total_reconciliation(_lines(spark, source_dir))


def below_cost_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped lines sold below the product's standard cost."""
    star = _star(spark, source_dir)
    pricing = staging.product_pricing(star.table(RAW, "product"))
    return reports.below_cost_lines(star.model("stg_sales_order"), pricing)


def discount_impact_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue given away as discounts per category and year."""
    star = _star(spark, source_dir)
    hierarchy = staging.product_hierarchy(star.table(RAW, "product"),
                                          star.table(RAW, "product_subcategory"),
                                          star.table(RAW, "product_category"))
    return reports.discount_impact_by_category(star.model("stg_sales_order"), hierarchy)


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products often bought together, with support and confidence."""
    return baskets.basket_product_pairs(_lines(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per month."""
    return reports.approx_distinct_customers_by_month(_lines(spark, source_dir))


# --- raw-table reports -----------------------------------------------------------------

def _raw(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    star = _star(spark, source_dir)
    return {n: star.table(RAW, n) for n in names}


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per territory and year."""
    return reports.shipping_lead_times(_raw(spark, source_dir, ["sales_order_header"])[
        "sales_order_header"])


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped orders that left after their due date."""
    return reports.late_shipments(_raw(spark, source_dir, ["sales_order_header"])[
        "sales_order_header"])


def late_arriving_changes(spark: SparkSession, source_dir: str,
                          watermark: str = "2014-07-01 00:00:00") -> DataFrame:
    """Order headers and lines changed after a load watermark."""
    t = _raw(spark, source_dir, ["sales_order_header", "sales_order_detail"])
    return reports.late_arriving_changes(t["sales_order_header"], t["sales_order_detail"],
                                         watermark)


def quarantine_bad_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside rating rows whose id or ratings are not numbers."""
    star = _star(spark, source_dir)
    bad = staging.bad_ratings(star.table(RAW, RATINGS_TABLE))
    build = build_id("quarantine_bad_ratings", star.expected_build(RAW, RATINGS_TABLE))
    star.lake.publish(bad, QUARANTINE, "ratings", build=build)
    return star.lake.read(QUARANTINE, "ratings")


def rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ratings and review count per product id."""
    return staging.rating_summary(_raw(spark, source_dir, [RATINGS_TABLE])[RATINGS_TABLE])


def standardize_product_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned descriptive attributes of each product."""
    return staging.product_attributes(_raw(spark, source_dir, ["product"])["product"])


def product_pricing(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Profit, margin, lifecycle, months on sale and price band per product."""
    return staging.product_pricing(_raw(spark, source_dir, ["product"])["product"], as_of)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcategory and category names per product."""
    t = _raw(spark, source_dir, ["product", "product_subcategory", "product_category"])
    return staging.product_hierarchy(t["product"], t["product_subcategory"],
                                     t["product_category"])


def salesperson_territory_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salespeople whose territory changed between two loads."""
    return history.territory_moves(_raw(spark, source_dir, ["sales_person_load"])["sales_person_load"])


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of constant cost and list price per product, with the margin."""
    t = _raw(spark, source_dir, ["product_cost_history", "product_list_price_history"])
    return history.product_price_history(t["product_cost_history"], t["product_list_price_history"])


def salesperson_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserts, updates and deletes between successive loads of the salesperson table."""
    return history.salesperson_changes(_raw(spark, source_dir, ["sales_person_load"])["sales_person_load"])


def gross_profit_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross profit and margin per category at the costs of the order dates."""
    return history.gross_profit_by_category_month(
        _lines(spark, source_dir), _raw(spark, source_dir, ["product_cost_history"])["product_cost_history"],
        product_hierarchy(spark, source_dir))


def sales_by_price_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each product sold at every list price it has had."""
    star = _star(spark, source_dir)
    star.ensure(STAGING, "stg_date")
    return history.sales_by_price_period(star.table(RAW, "product_list_price_history"),
                                         star.model("stg_sales_order"), *star.spine_bounds())


# --- exchange rates ---------------------------------------------------------------------

def _landed_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).table(RAW, LANDED_RATES)


def published_rates_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """One rate per currency and trading day with its direction of change."""
    return staging.published_rates(_landed_rates(spark, source_dir))


def daily_rates_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spine day with each currency's last published rate."""
    star = _star(spark, source_dir)
    published = staging.published_rates(star.table(RAW, LANDED_RATES))
    star.ensure(STAGING, "stg_date")
    start, end = star.spine_bounds()
    return rate_reports.daily_rates_by_currency(published, start, end)


def latest_rate_at_cutoff(spark: SparkSession, source_dir: str,
                          cutoff: str = "2014-06-30") -> DataFrame:
    """Each currency's latest published rate on or before the cutoff."""
    return rate_reports.latest_rate_at_cutoff(
        staging.published_rates(_landed_rates(spark, source_dir)), cutoff)


def monthly_rate_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count, min, max, mean, first and last rate per currency."""
    return rate_reports.monthly_rate_stats(
        staging.published_rates(_landed_rates(spark, source_dir)))


def rate_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days without a published rate, per currency."""
    return rate_reports.rate_gap_report(staging.published_rates(_landed_rates(spark, source_dir)))


def rate_direction_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of published days with the same direction of change."""
    return rate_reports.rate_direction_streaks(
        staging.published_rates(_landed_rates(spark, source_dir)))


def rate_revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency days whose landed rates disagree."""
    return rate_reports.rate_revision_report(_landed_rates(spark, source_dir))


def line_totals_in_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact line valued in PLN, EUR, GBP and CHF."""
    star = _star(spark, source_dir)
    fact = _fact(star)
    published = staging.published_rates(star.table(RAW, LANDED_RATES))
    start, end = star.spine_bounds()
    daily = rate_reports.daily_rates_by_currency(published, start, end)
    return rate_reports.line_totals_in_currencies(fact, daily)
