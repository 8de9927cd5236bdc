"""Streams over tables that are folders of part files."""

from __future__ import annotations

import json

import pytest

from ledgerstar.streaming import orders, rates

DAY = "timestamp_ntz'2014-05-01 00:00:00'"


@pytest.fixture
def source(spark, tmp_path):
    """Two shipped orders of three lines each and a rate, all made up for the test."""
    body = json.dumps({"code": "USD", "rates": [{"no": "1", "effectiveDate": "2014-05-01", "mid": 3.0}]})
    money = "cast(10 as decimal(19,4))"
    tables = {
        "sales_order_header": spark.range(1, 3).selectExpr(
            "id as sales_order_id", "5 as status", "concat('SO', id) as sales_order_number",
            *[f"{DAY} as {name}" for name in ("order_date", "due_date", "ship_date", "modified_date")],
            "1 as online_order_flag", "id as customer_id", "id as sales_person_id", "7 as territory_id",
            *[f"{money} as {name}" for name in ("sub_total", "tax_amt", "freight", "total_due")]),
        "sales_order_detail": spark.range(6).selectExpr(
            "id as sales_order_detail_id", "1 + id % 2 as sales_order_id", "id as product_id", "2 as order_qty",
            f"{money} as unit_price", "cast(0 as decimal(19,4)) as unit_price_discount", f"{DAY} as modified_date"),
        "rate_response": spark.createDataFrame([(1, "USD", 200, body)], "request_id long, currency string, status int, body string")
        .selectExpr("*", "date'2014-05-01' as window_start", "date'2014-05-01' as window_end", f"{DAY} as fetched_at"),
    }
    for name, rows in tables.items():
        rows.repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_revenue_stream_reads_part_files(spark, source):
    revenue = orders.streaming_daily_territory_revenue(spark, source).collect()
    assert [(r.territory_id, str(r.order_day), r.lines, int(r.revenue_usd)) for r in revenue] == [(7, "2014-05-01", 6, 120)]


def test_fact_stream_reads_part_files(spark, source):
    fact = orders.streaming_fact_sales(spark, source).collect()
    assert sorted((r.sales_fact_key, r.sales_order_id, int(r.line_total_pln)) for r in fact) == [
        (line, 1 + line % 2, 60) for line in range(6)]


def test_rate_stream_reads_part_files(spark, source):
    published = rates.streaming_rate_updates(spark, source).collect()
    assert [(r.currency, str(r.rate_date), float(r.rate)) for r in published] == [("USD", "2014-05-01", 3.0)]
