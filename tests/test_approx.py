"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstar.plans import queries as Q
from ledgerstar.plans import reports
from tests.conftest import data_dir


def test_distinct_customers_within_five_percent(spark):
    source = data_dir("sf0.001")
    approx = {(r.year, r.month): r.approx_customers
              for r in Q.approx_distinct_customers_by_month(spark, source).collect()}
    lines = Q.build_stg_sales_order(spark, source)
    exact = {(r.y, r.m): r.n for r in lines.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_distinct_estimate_on_many_values(spark):
    # Made-up lines: many customers in one month, so the estimate is exercised.
    rows = [(i % 20000, "2013-05-0%d" % (1 + i % 9)) for i in range(60000)]
    lines = spark.createDataFrame(rows, "customer_id bigint, d string").select(
        "customer_id", F.col("d").cast("date").alias("order_date"))
    got = reports.approx_distinct_customers_by_month(lines).collect()[0].approx_customers
    assert abs(got - 20000) <= 0.05 * 20000


def test_quantiles_rank_error(spark):
    rnd = random.Random(7)
    values = [Decimal(rnd.randint(0, 10 ** 6)) / 100 for _ in range(20000)] + [Decimal("5")] * 3000
    fact = spark.createDataFrame([(i % 50, v) for i, v in enumerate(values)],
                                 "product_key bigint, line_total decimal(18,4)")
    dim = spark.createDataFrame([(k, "A" if k < 25 else "B") for k in range(50)],
                                "product_key bigint, category_name string")
    out = {r.category_name: r for r in reports.approx_line_total_quantiles(fact, dim).collect()}
    for cat, keys in (("A", range(25)), ("B", range(25, 50))):
        vals = sorted(v for i, v in enumerate(values) if i % 50 in keys)
        n = len(vals)
        assert out[cat].n == n
        for q, got in ((0.5, out[cat].p50), (0.9, out[cat].p90), (0.99, out[cat].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (cat, q, got)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n
