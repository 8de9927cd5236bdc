"""Inputs that are missing or damaged never make rows vanish silently."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerstar.plans import queries as Q
from ledgerstar.plans.staging import bad_ratings, rating_summary, stg_exchange_rate
from ledgerstar.plans.star import StarBuild
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.rates import RateFetchError, check_bodies
from ledgerstar.streaming.state import KeyedTable
from tests.conftest import data_dir

RATING_SCHEMA = ("productid string, rating_product string, rating_overall string, rating_date string, "
                 "source_file string")


def test_currency_without_rates_keeps_every_day(spark):
    landed = spark.createDataFrame([], "date date, currency string, rate decimal(10,4)")
    rows = stg_exchange_rate(landed, date(2014, 1, 1), date(2014, 1, 3)).orderBy("date_day").collect()
    assert [(r.date_day.day, r.usd_pln_rate) for r in rows] == [(1, None), (2, None), (3, None)]


def test_unreadable_rate_body_fails(spark):
    # A response body cut short, made up for the test.
    responses = spark.createDataFrame(
        [("USD", date(2014, 1, 1), date(2014, 2, 1), 200, '{"rates": [{"no"')],
        "currency string, window_start date, window_end date, status int, body string")
    with pytest.raises(RateFetchError, match="USD from 2014-01-01"):
        check_bodies(responses)


def test_oversized_and_broken_product_ids_are_set_aside(spark):
    ids = ["1012", "1012\n5", "99999999999999999999999"]
    ratings = spark.createDataFrame([(i, "4", "5", "2014-01-01", "a.csv") for i in ids], RATING_SCHEMA)
    assert [r.product_id for r in rating_summary(ratings).collect()] == [1012]
    assert {r.productid for r in bad_ratings(ratings).collect()} == set(ids[1:])


def test_reports_leave_published_tables_alone(spark):
    source = data_dir("sf0.001")
    dated = Q.build_dim_product(spark, source, as_of="2014-07-01")
    months = dated.agg({"sold_for_months": "sum"}).first()[0]
    Q.sales_by_category_year(spark, source).collect()
    star = StarBuild(spark, source)
    assert star.lake.read("main", "dim_product").agg({"sold_for_months": "sum"}).first()[0] == months


def test_opened_table_can_be_read_after_the_next_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.publish(spark.range(3), "main", "t")
    opened = lake.read("main", "t")
    lake.publish(spark.range(5), "main", "t")
    assert (opened.count(), lake.read("main", "t").count()) == (3, 5)


def test_block_size_is_kept_with_the_table(spark, tmp_path):
    table = KeyedTable(Lake(spark, str(tmp_path)), "stream", "t", ["id"], spark.range(1).schema, block_by="id")
    table.upsert(spark.range(30), 0)
    spark.conf.set("spark.ledgerstar.stateBlockSize", "10")
    try:
        table.upsert(spark.range(20, 40), 1)
    finally:
        spark.conf.unset("spark.ledgerstar.stateBlockSize")
    assert sorted(r.id for r in table.read().collect()) == list(range(40))
