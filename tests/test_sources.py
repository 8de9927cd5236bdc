"""Sources: rating CSV files, request windows, API fetches and name rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from ledgerstar.sources import rates as R
from ledgerstar.sources.naming import (NameCollisionError, name_report, snake_case,
                                       snake_case_columns)
from ledgerstar.sources.ratings import glob_to_regex, read_rating_csvs
from ledgerstar.sources.tables import SOURCE_TABLES, extract_tables


def test_snake_case_rules():
    assert snake_case("ProductSubcategoryID") == "product_subcategory_id"
    assert snake_case("productid") == "productid"
    assert snake_case("Sales Order-Header") == "sales_order_header"
    assert snake_case("HTTPServer2Go") == "http_server2_go"
    for name in ["ProductSubcategoryID", "already_snake", "ABCdEf", "x1Y2Z"]:
        assert snake_case(snake_case(name)) == snake_case(name)


def test_snake_case_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "ProductID int, product_id int")
    with pytest.raises(NameCollisionError):
        snake_case_columns(df)
    with pytest.raises(NameCollisionError):
        name_report(spark, {"t": df})


def test_name_report_matches_python_rule(spark):
    df = spark.createDataFrame([(1, 2, 3)], "ProductSubcategoryID int, `Sales Order-Id` int, ABCdEf int")
    rows = {r.source_name: r.snake_name for r in name_report(spark, {"SalesOrder": df}).collect()}
    assert rows == {c: snake_case(c) for c in df.columns}


def test_glob_patterns():
    import re

    rx = re.compile(glob_to_regex("ratings/**/*.csv"))
    assert rx.match("ratings/a.csv") and rx.match("ratings/2014/b.csv")
    assert not rx.match("ratings/a.txt") and not rx.match("other/a.csv")
    assert re.match(glob_to_regex("ratings/*_{2013,2014}.csv"), "ratings/x_2013.csv")


def test_read_rating_csvs(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(root, "ratings", "2014"), exist_ok=True)
    header = "productid,rating_product,rating_overall,rating_date\n"
    with open(os.path.join(root, "ratings", "a.csv"), "w") as f:
        f.write(header + '1000, 4,5,2014-01-02\n01012,"",4.5,2014/01/03\n1000, 4,5,2014-01-02\n')
    with open(os.path.join(root, "ratings", "2014", "b.csv"), "w") as f:
        f.write(header + "n/a,5.0,10,2014-02-01\n")
    with open(os.path.join(root, "ratings", "empty.csv"), "w") as f:
        f.write(header)
    with open(os.path.join(root, "ratings", "notes.txt"), "w") as f:
        f.write(header + "1,1,1,1\n")
    rows = sorted(tuple(r) for r in read_rating_csvs(spark, root).collect())
    assert rows == sorted([
        ("1000", " 4", "5", "2014-01-02", "ratings/a.csv"),
        ("01012", "", "4.5", "2014/01/03", "ratings/a.csv"),
        ("1000", " 4", "5", "2014-01-02", "ratings/a.csv"),
        ("n/a", "5.0", "10", "2014-02-01", "ratings/2014/b.csv"),
    ])
    only_top = read_rating_csvs(spark, root, "ratings/*.csv").count()
    assert only_top == 3


def test_request_windows(spark):
    codes = spark.createDataFrame([("usd ",), ("USD",), ("chf",)], "currency string")
    rows = sorted((r.currency, r.window_start, r.window_end) for r in R.request_windows(codes).collect())
    usd = [r for r in rows if r[0] == "USD"]
    assert [r[1] for r in usd] == [dt.date(2011, 1, 1), dt.date(2012, 1, 1), dt.date(2012, 12, 31),
                                   dt.date(2013, 12, 31)]
    assert usd[-1][2] == dt.date(2014, 7, 1)
    short = R.request_windows(codes, "2011-01-01", "2012-01-01").where("currency = 'USD'").collect()
    assert len(short) == 2 and short[-1].window_start == short[-1].window_end
    assert R.request_windows(codes, "2012-01-02", "2012-01-01").count() == 0


def _fake_api(url: str, timeout: float):
    # Made-up responses for the test: one currency with data, one without, one failing.
    if "/usd/" in url:
        body = {"table": "A", "currency": "dollar", "code": "USD",
                "rates": [{"no": "1", "effectiveDate": "2012-01-05", "mid": 3.5},
                          {"no": "2", "effectiveDate": "2012-01-06", "mid": None}]}
        return 200, json.dumps(body)
    if "/chf/" in url:
        return 404, "404 NotFound - Not Found - no data"
    return 500, "server error"


def test_fetch_flatten_and_statuses(spark):
    windows = R.windows_for(spark, ["usd", "chf"], start="2012-01-01", end="2012-01-31")
    responses = R.fetch_payloads(windows, transport=_fake_api, parallelism=2).collect()
    assert sorted((r.currency, r.status) for r in responses) == [("CHF", 404), ("USD", 200)]
    resp_df = spark.createDataFrame(responses)
    R.check_statuses(resp_df)
    rates = sorted(tuple(r) for r in R.flatten_rates(resp_df).collect())
    assert rates == [(dt.date(2012, 1, 5), "USD", Decimal("3.5000")), (dt.date(2012, 1, 6), "USD", None)]
    failing = R.fetch_payloads(R.windows_for(spark, ["gbp"], start="2012-01-01", end="2012-01-02"),
                               transport=_fake_api)
    with pytest.raises(R.RateFetchError):
        R.check_statuses(failing)


def test_flatten_keeps_columns_on_empty_input(spark):
    empty = spark.createDataFrame([], "currency string, status int, body string")
    out = R.flatten_rates(empty)
    assert out.columns == ["date", "currency", "rate"] and out.count() == 0


def test_snake_case_is_idempotent_and_matches_spark(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from ledgerstar.sources.naming import snake_case_col

    names = st.text(alphabet="abcXYZ019 -_", min_size=1, max_size=12)
    seen = []

    @settings(max_examples=200, deadline=None)
    @given(names)
    def check(name):
        once = snake_case(name)
        assert snake_case(once) == once
        assert once == once.lower()
        seen.append(name)

    check()
    rows = spark.createDataFrame([(n,) for n in seen], "n string").select(
        "n", snake_case_col("n").alias("s")).collect()
    assert all(r.s == snake_case(r.n) for r in rows)


def test_rating_files_are_found_under_any_root(spark, tmp_path):
    root = tmp_path / "in +x" / "ratings" / "ratings"
    (root / "ratings").mkdir(parents=True)
    (root / "ratings" / "a.csv").write_text("productid,rating_product,rating_overall,rating_date\n1000,4,5,2014-01-02\n")
    assert [r.source_file for r in read_rating_csvs(spark, str(root)).collect()] == ["ratings/a.csv"]
    assert [r.source_file for r in read_rating_csvs(spark, f"file://{root}/").collect()] == ["ratings/a.csv"]


class Database:
    """Stands in for a session and its reader: a made-up database with ``rows`` rows in every table."""

    read = property(lambda self: self)

    def __init__(self, spark, rows: int):
        self.spark, self.rows, self.asked = spark, rows, {}

    def jdbc(self, url, table, **options):
        if table.startswith("("):
            low, high = (5, 4 + self.rows) if self.rows else (None, None)
            return self.spark.createDataFrame([(low, high, self.rows)], "low long, high long, n long")
        self.asked[table] = options
        return self.spark.createDataFrame([(1,)], "BusinessEntityID int")


def test_database_tables_are_asked_for_by_their_own_names(spark):
    database = Database(spark, 10)
    tables = extract_tables(database, "jdbc:none")
    assert "Sales.SalesOrderHeader" in database.asked and "Production.ProductSubcategory" in database.asked
    assert set(tables) == set(SOURCE_TABLES)
    assert tables["person"].columns == ["business_entity_id"]


def test_large_database_tables_are_read_by_several_tasks(spark):
    database = Database(spark, 2_500_000)
    extract_tables(database, "jdbc:none")
    assert database.asked["Sales.SalesOrderDetail"] == {
        "column": "SalesOrderDetailID", "lowerBound": 5, "upperBound": 2_500_005, "numPartitions": 3, "properties": {}}
    assert database.asked["Sales.SalesTerritory"] == {"properties": {}}
    for rows in (0, 1000):
        extract_tables(small := Database(spark, rows), "jdbc:none")
        assert all("numPartitions" not in options for options in small.asked.values())
    extract_tables(huge := Database(spark, 10**10), "jdbc:none", max_connections=7)
    assert huge.asked["Person.Person"]["numPartitions"] == 7
