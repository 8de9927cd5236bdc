"""Exchange-rate series reports over the landed rates.

Rate series have one row per currency and trading day, so every window
here is partitioned by currency and bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions import measures as M
from ledgerstar.operators.asof import latest_on_or_before
from ledgerstar.operators.joins import broadcast_if_bounded
from ledgerstar.operators.series import date_gaps, runs
from ledgerstar.plans.staging import fill_daily

__all__ = ["daily_rates_by_currency", "latest_rate_at_cutoff",
           "monthly_rate_stats", "rate_gap_report", "rate_direction_streaks",
           "rate_revision_report", "line_totals_in_currencies"]

TARGET_CURRENCIES = ("PLN", "EUR", "GBP", "CHF")


def daily_rates_by_currency(published: DataFrame, start, end) -> DataFrame:
    """Every currency's last published rate carried over each day from start to end."""
    if start is None:
        return published.where(F.lit(False)).select(
            "currency", F.col("rate_date").alias("date_day"), "rate", "direction",
            F.col("rate_date").alias("source_date"))
    return fill_daily(published, start, end).select("currency", "date_day", "rate",
                                                    "direction", "source_date")


def latest_rate_at_cutoff(published: DataFrame, cutoff: str = "2014-06-30") -> DataFrame:
    """Each currency's latest published rate on or before the cutoff."""
    picked = latest_on_or_before(published, ["rate"], "rate_date", ["currency"],
                                 F.lit(cutoff).cast("date"))
    return picked.select("currency", "rate_date", "rate")


def monthly_rate_stats(published: DataFrame) -> DataFrame:
    """Count, min, max, exact mean, first, last and change of rates per month."""
    rated = published.where(F.col("rate").isNotNull())
    out = rated.groupBy("currency", F.year("rate_date").cast("int").alias("year"),
                        F.month("rate_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("published_days"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
        F.sum("rate").alias("__sum"),
        F.min_by("rate", "rate_date").alias("first_rate"),
        F.max_by("rate", "rate_date").alias("last_rate"))
    return out.select(
        "currency", "year", "month", "published_days",
        F.col("min_rate").cast("decimal(10,4)"), F.col("max_rate").cast("decimal(10,4)"),
        M.div_round("__sum", "published_days", 6).cast("decimal(12,6)").alias("mean_rate"),
        F.col("first_rate").cast("decimal(10,4)"), F.col("last_rate").cast("decimal(10,4)"),
        (F.col("last_rate") - F.col("first_rate")).cast("decimal(11,4)").alias("change"))


def rate_gap_report(published: DataFrame) -> DataFrame:
    """Runs of days without a publication between a currency's first and last one."""
    return date_gaps(published, "rate_date", by=["currency"]).select(
        "currency", "gap_start", "gap_end", "days")


def rate_direction_streaks(published: DataFrame) -> DataFrame:
    """Runs of consecutive published days sharing a direction of change."""
    out = runs(published, "rate_date", "direction", by=["currency"])
    return out.select("currency", "direction", F.col("run_start").alias("streak_start"),
                      F.col("run_end").alias("streak_end"), "length")


def rate_revision_report(landed: DataFrame) -> DataFrame:
    """Currency days landed more than once with differing rates."""
    per_day = landed.groupBy("currency", F.col("date").alias("rate_date")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"), F.count("rate").alias("__rated"),
        F.count_distinct("rate").alias("__distinct"))
    has_null = F.col("__rated") < F.col("copies")
    differing = (F.col("__distinct") > 1) | (has_null & (F.col("__rated") > 0))
    return per_day.where(differing).select(
        "currency", "rate_date", "copies", F.col("min_rate").cast("decimal(10,4)"),
        F.col("max_rate").cast("decimal(10,4)"), has_null.alias("has_null"))


def line_totals_in_currencies(fact: DataFrame, daily: DataFrame,
                              targets: tuple[str, ...] = TARGET_CURRENCIES) -> DataFrame:
    """Every fact line valued in each target currency at its order date's rates.

    amount = line_total x USD rate / target rate (PLN rate 1), exact and
    rounded half-up to four places; NULL when a needed rate is NULL or 0.
    The per-day rate table (one row per day) is pivoted and broadcast, so
    the fact is scanned once and never shuffled.
    """
    needed = sorted({"USD", *[t for t in targets if t != "PLN"]})
    wide = (daily.where(F.col("currency").isin(needed))
            .groupBy(F.col("date_day"))
            .pivot("currency", needed).agg(F.first("rate")))
    day_key = (F.year("date_day") * 10000 + F.month("date_day") * 100
               + F.dayofmonth("date_day")).cast("int")
    wide = wide.select(day_key.alias("__k"), *[F.col(c).alias(f"__r_{c}") for c in needed])
    joined = fact.select("sales_fact_key", "order_date_key", "line_total").join(
        broadcast_if_bounded(wide), F.col("order_date_key") == F.col("__k"), "left")
    usd = F.col("__r_USD")
    pln = (F.col("line_total").cast("decimal(18,4)") * usd.cast("decimal(10,4)"))
    amounts = []
    for t in targets:
        if t == "PLN":
            value = F.when(usd.isNull() | (usd == 0), F.lit(None)).otherwise(F.round(pln, 4))
        else:
            r = F.col(f"__r_{t}")
            value = F.when(usd.isNull() | (usd == 0) | r.isNull() | (r == 0), F.lit(None)
                           ).otherwise(M.div_round(pln, r, 4))
        amounts.append(F.struct(F.lit(t).alias("currency"),
                                value.cast("decimal(18,4)").alias("amount")))
    return joined.select("sales_fact_key", F.inline(F.array(*amounts)))
