"""Revenue forecast per territory from the whole monthly sales history.

A least-squares line is fitted to each territory's monthly revenue since its
first sale, with Spark's ``regr_slope`` and ``regr_intercept``.  What a calendar
month usually adds to the line or takes from it, once seen in two years, is
added to the forecast.  All territories are forecast for the same months: those
after the last month whose sales are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.plans.reports import key_month, key_year


def last_complete_month(fact: DataFrame) -> int | None:
    """The number (year x 12 + month - 1) of the last month that is over; None without sales."""
    day = F.to_date(F.max("order_date_key").cast("string"), "yyyyMMdd")
    month = F.year(day) * 12 + F.month(day) - 1
    return fact.agg(F.when(day == F.last_day(day), month).otherwise(month - 1)).first()[0]


def monthly_sales_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Each territory's expected revenue in the ``horizon`` months to come, never below zero.

    Months without sales count as zero.  A territory with a single month is
    expected to repeat it.
    """
    last = F.lit(last_complete_month(fact)).cast("int")
    month = (key_year() * 12 + key_month() - 1).cast("int")
    monthly = (fact.groupBy("territory_key", (month - last).alias("x"))
               .agg(F.sum("line_total").alias("revenue")).where("x <= 0"))
    # A territory's months fit in one row: twelve for each year of business.
    sold = monthly.groupBy("territory_key").agg(
        F.min("x").alias("first"), F.map_from_entries(F.collect_list(F.struct("x", "revenue"))).alias("sold"))
    months = sold.select("territory_key", "sold", F.explode(F.sequence("first", F.lit(0))).alias("x")).select(
        "territory_key", "x", F.coalesce(F.try_element_at("sold", F.col("x")), F.lit(0)).cast("double").alias("y"))
    fit = months.groupBy("territory_key").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean"), F.count("*").cast("int").alias("history_months"),
        F.array_sort(F.collect_list(F.struct("x", "y"))).alias("months"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    same = F.filter("months", lambda m: F.pmod(F.col("horizon") - m["x"], F.lit(12)) == 0)
    beyond = F.aggregate(same, F.lit(0.0), lambda total, m: total + m["y"] - F.col("intercept")
                         - F.col("slope") * m["x"])
    season = F.when(F.size(same) >= 2, beyond / F.size(same)).otherwise(0.0)
    value = F.coalesce(F.col("intercept") + F.col("slope") * F.col("horizon") + season, F.col("mean"))
    target = last + F.col("horizon")
    return ahead.select(
        "territory_key", F.floor(target / 12).cast("int").alias("year"),
        (F.pmod(target, F.lit(12)) + 1).cast("int").alias("month"), "horizon",
        F.greatest(value, F.lit(0.0)).alias("forecast_revenue_usd"),
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_month"), "history_months")
