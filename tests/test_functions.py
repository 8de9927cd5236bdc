"""Edge cases of the scalar expressions and small models, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerstar.functions import cleaning as C
from ledgerstar.functions import dates as D
from ledgerstar.functions import measures as M
from ledgerstar.plans import marts, staging


def test_months_crossed(spark):
    rows = spark.createDataFrame(
        [(dt.date(2013, 1, 31), dt.date(2013, 2, 1)), (dt.date(2013, 1, 1), dt.date(2013, 1, 31)),
         (dt.date(2013, 3, 1), dt.date(2012, 12, 31))], "s date, e date")
    got = [r[0] for r in rows.select(D.months_crossed("s", "e")).collect()]
    assert got == [1, 0, -3]


def test_calendar_edge_days(spark):
    days = spark.createDataFrame([(dt.date(2012, 1, 1),), (dt.date(2012, 12, 31),)], "date_day date")
    rows = {r["full_date"]: r for r in marts.dim_date(days).collect()}
    a = rows[dt.date(2012, 1, 1)]
    assert (a.date_key, a.day_name, a.day_of_week, a.week_of_year, a.half_year, a.quarter_label,
            a.is_weekend, a.month_name, a.month_short) == (
        20120101, "Sunday", 7, 52, 1, "Q1 2012", True, "January", "Jan")
    b = rows[dt.date(2012, 12, 31)]
    assert (b.day_name, b.day_of_week, b.day_of_year, b.week_of_year, b.half_year,
            b.quarter_label, b.is_weekend) == ("Monday", 1, 366, 1, 2, "Q4 2012", False)


def test_size_and_units(spark):
    df = spark.createDataFrame([("40", "in "), ("50", "IN"), (None, "IN"), ("XL", None),
                                (" 12 ", "cm "), ("", "")], "size string, unit string")
    got = [(r[0], r[1]) for r in df.select(C.size_in_cm("size", "unit"), C.size_unit("unit")).collect()]
    assert got == [("101.6", "CM"), ("127", "CM"), ("N/A", "CM"), ("XL", "N/A"), ("12", "CM"),
                   ("N/A", "N/A")]


def test_non_numeric_inch_size_fails(spark):
    df = spark.createDataFrame([("XL", "IN")], "size string, unit string")
    with pytest.raises(Exception):
        df.select(C.size_in_cm("size", "unit")).collect()


def test_weights(spark):
    df = spark.createDataFrame([(Decimal("10"), "LB"), (Decimal("435"), "G"), (None, None),
                                (Decimal("2.5"), "lb ")], "w decimal(8,2), u string")
    got = [(r[0], r[1]) for r in df.select(C.weight_in_kg("w", "u"), C.weight_unit("u")).collect()]
    assert got == [(Decimal("4.5359"), "KG"), (Decimal("435.0000"), "KG"), (Decimal("0.0000"), "N/A"),
                   (Decimal("1.1340"), "KG")]


def test_code_labels(spark):
    df = spark.createDataFrame([("r ",), ("X",), (None,), ("m",)], "c string")
    got = [r[0] for r in df.select(C.decode("c", C.PRODUCT_LINE_LABELS)).collect()]
    assert got == ["Road", "N/A", "N/A", "Mountain"]


def test_profit_and_margin(spark):
    df = spark.createDataFrame([("300", "200"), ("0", "5"), ("8", "7.9996"), ("3", "2")],
                               "p string, c string").select(
        F.col("p").cast("decimal(19,4)").alias("p"), F.col("c").cast("decimal(19,4)").alias("c"))
    got = [(r[0], r[1]) for r in df.select(M.profit("p", "c"), M.margin_pct("p", "c")).collect()]
    assert got == [(Decimal("100.00"), Decimal("33.33")), (Decimal("-5.00"), Decimal("0.00")),
                   (Decimal("0.00"), Decimal("0.01")), (Decimal("1.00"), Decimal("33.33"))]


def test_exact_half_up_division(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (2, 3)], "a int, b int").select(
        F.col("a").cast("decimal(19,4)").alias("a"), F.col("b").cast("decimal(19,4)").alias("b"))
    got = [r[0] for r in df.select(M.div_round("a", "b", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("0.67")]


def test_lifecycle_and_months_on_sale(spark):
    df = spark.createDataFrame(
        [(Decimal(10), dt.date(2013, 1, 15), None, dt.date(2013, 3, 1)),
         (Decimal(0), dt.date(2013, 1, 15), None, None),
         (Decimal(10), dt.date(2013, 1, 15), dt.date(2012, 11, 1), None)],
        "price decimal(19,4), s date, e date, d date")
    got = [(r[0], r[1]) for r in df.select(
        M.lifecycle_status("e", "d"),
        M.months_on_sale("price", "s", "e", D.today("2014-01-01"))).collect()]
    assert got == [("INACTIVE", 12), ("ACTIVE", 0), ("INACTIVE", -2)]


def test_price_bands(spark):
    df = spark.createDataFrame([(v,) for v in ["-1", "0", "99.99", "100", "300", "500"]], "p string")
    got = [r[0] for r in df.select(M.price_band(F.col("p").cast("decimal(19,4)"))).collect()]
    assert got == ["LOW", "N/A", "LOW", "MEDIUM", "HIGH", "VERY HIGH"]


def test_line_total(spark):
    df = spark.createDataFrame([(3, "2.4994", "0.15"), (None, "5", "0"), (2, "5", None)],
                               "q int, p string, d string").select(
        "q", F.col("p").cast("decimal(19,4)").alias("p"), F.col("d").cast("decimal(19,4)").alias("d"))
    got = [r[0] for r in df.select(M.line_total("q", "p", "d")).collect()]
    assert got == [Decimal("6.3735"), Decimal("0.0000"), Decimal("10.0000")]


def test_full_names(spark):
    sp = spark.createDataFrame([(1, 3), (2, 3), (3, None)], "business_entity_id bigint, territory_id int")
    sp = sp.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("sales_quota", "decimal(19,4)"), ("bonus", "decimal(19,4)"),
        ("commission_pct", "decimal(10,4)"), ("sales_ytd", "decimal(19,4)"),
        ("sales_last_year", "decimal(19,4)")]])
    # Made-up people for the test.
    person = spark.createDataFrame(
        [(1, "sp ", "Dr.", " Ada", "Q ", "Lane", "PhD"), (2, "SP", None, "Ada", " ", "Lane", None),
         (3, "EM", None, "Bo", None, "Ray", None)],
        "business_entity_id bigint, person_type string, title string, first_name string, "
        "middle_name string, last_name string, suffix string")
    rows = {r.salesperson_id: r for r in staging.stg_salesperson(sp, person).collect()}
    assert rows[1].full_name == "Dr. Ada Q Lane PhD"
    assert rows[2].full_name == "Ada Lane" and rows[2].middle_name == ""
    assert rows[3].full_name is None and rows[3].middle_name is None
    assert rows[3].sales_quota == Decimal("0.0000")


def test_country_fallback(spark):
    terr = spark.createDataFrame([(1, "North ", "pl ", "Europe"), (2, "South", "ZZ", "Other")],
                                 "territory_id int, name string, country_region_code string, `group` string")
    terr = terr.withColumn("sales_ytd", F.lit(None).cast("decimal(19,4)")).withColumn(
        "sales_last_year", F.lit(None).cast("decimal(19,4)"))
    country = spark.createDataFrame([("PL", " Poland")], "country_region_code string, name string")
    rows = {r.territory_id: r for r in staging.stg_territory(terr, country).collect()}
    assert rows[1].country_name == "Poland" and rows[1].territory_name == "North"
    assert rows[2].country_name == "ZZ"


def test_rating_summary_counts_nulls_and_repeats(spark):
    ratings = spark.createDataFrame(
        [("7", "4", "5", None, "f"), ("07", "5", None, None, "f"), (" 7", None, " 4", None, "f"),
         ("8", "n/a", "3", None, "f"), ("9.0", "3", "3", None, "f"), ("", "3", "3", None, "f")],
        "productid string, rating_product string, rating_overall string, rating_date string, "
        "source_file string")
    rows = {r.product_id: r for r in staging.rating_summary(ratings).collect()}
    assert set(rows) == {7}
    assert rows[7].avg_rating_product == Decimal("4.50")
    assert rows[7].avg_rating_overall == Decimal("4.50")
    assert rows[7].review_count == 3
    bad = sorted((r.productid, r.reason) for r in staging.bad_ratings(ratings).collect())
    assert bad == [("8", "bad_rating"), ("9.0", "bad_product_id")]


def test_spine_covers_whole_range(spark):
    lines = spark.createDataFrame([(dt.date(2012, 2, 27),), (dt.date(2012, 3, 1),)], "order_date date")
    assert staging.stg_date(lines).count() == 4
    assert staging.stg_date(lines.where("false")).count() == 0


def test_rate_fill_and_conversion(spark):
    landed = spark.createDataFrame(
        [(dt.date(2012, 1, 5), "USD", Decimal("3.5")), (dt.date(2012, 1, 6), "USD", Decimal("3.52")),
         (dt.date(2012, 1, 9), "USD", Decimal("3.52")), (dt.date(2012, 1, 10), "USD", Decimal("3.49"))],
        "date date, currency string, rate decimal(10,4)")
    daily = staging.stg_exchange_rate(landed, dt.date(2012, 1, 4), dt.date(2012, 1, 10))
    got = {r.date_day.day: (r.usd_pln_rate, r.rate_change_direction) for r in daily.collect()}
    assert got[4] == (None, None)
    assert got[5] == (Decimal("3.5000"), "UNKNOWN")
    assert got[6] == got[7] == got[8] == (Decimal("3.5200"), "INCREASE")
    assert got[9] == (Decimal("3.5200"), "STABLE")
    assert got[10] == (Decimal("3.4900"), "DECREASE")
    days = daily.select(F.col("date_day").alias("full_date"), D.date_key("date_day").alias("date_key"),
                        "usd_pln_rate", "rate_change_direction")
    lines = spark.createDataFrame([(i, dt.date(2012, 1, i)) for i in (4, 5, 7)],
                                  "sales_order_detail_id bigint, order_date date")
    lines = lines.select("*", *[F.lit(v).cast(t).alias(c) for c, v, t in [
        ("product_id", 1, "bigint"), ("sales_person_id", None, "bigint"), ("territory_id", 1, "int"),
        ("sales_order_id", 1, "bigint"), ("sales_order_number", "SO1", "string"),
        ("online_order_flag", True, "boolean"), ("order_qty", 1, "int"),
        ("unit_price", 10, "decimal(19,4)"), ("unit_price_discount", 0, "decimal(19,4)"),
        ("line_total", 10, "decimal(38,4)"), ("sub_total", 10, "decimal(19,4)"),
        ("tax_amt", 0, "decimal(19,4)"), ("freight", 0, "decimal(19,4)"),
        ("total_due", 10, "decimal(19,4)")]])
    fact = {r.sales_fact_key: r for r in marts.fact_rows(lines, days).collect()}
    assert (fact[4].line_total_pln, fact[4].rate_change_direction, fact[4].salesperson_key) == (
        Decimal("0.0000"), "UNKNOWN", -1)
    assert fact[5].line_total_pln == Decimal("35.0000")
    assert fact[7].line_total_pln == Decimal("35.2000")


def test_weight_factor_map_converts_grams(spark):
    df = spark.createDataFrame([(Decimal("435"), "g"), (Decimal("10"), "LB")], "w decimal(8,2), u string")
    factors = {"LB": C.POUND_IN_KG, "G": "0.001"}
    got = [r[0] for r in df.select(C.weight_in_kg("w", "u", factors)).collect()]
    assert got == [Decimal("0.4350"), Decimal("4.5359")]


def test_star_join_keeps_rows_and_orphans(spark):
    from ledgerstar.operators.joins import conform_types, star_join

    fact = spark.createDataFrame([(1, 10), (2, 99)], "k int, fk int")
    dim = spark.createDataFrame([(10, "a"), (10, "a")], "pk int, name string")
    out = star_join(fact, [(dim, "fk", "pk")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10), (2, 99)]
    typed = conform_types(spark.createDataFrame([("1.005",)], "v string"), {"v": "decimal(10,2)"})
    assert typed.collect()[0][0] == Decimal("1.01")


def test_add_days_and_defaults(spark):
    df = spark.createDataFrame([(dt.date(2012, 2, 27), 3, None)], "d date, n int, v decimal(19,4)")
    row = df.select(D.add_days("d", "n").alias("a"), D.add_days("d", 1).alias("b"),
                    C.fill_default("v", 0, "decimal(19,4)").alias("v")).collect()[0]
    assert (row.a, row.b, row.v) == (dt.date(2012, 3, 1), dt.date(2012, 2, 28), Decimal("0.0000"))
