"""The lasting fact: later snapshots and revised rates against a fact built anew."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerstar.plans import duckdb_sql as S
from ledgerstar.plans.star import StarBuild
from ledgerstar.sources.lake import Lake
from ledgerstar.streaming import incremental
from ledgerstar.streaming.incremental import FACT, LastingFact
from tests.conftest import data_dir
from tests.sql_compare import TABLES, assert_same_rows

ORDERS = ("sales_order_header", "sales_order_detail")


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "source"
    folder.mkdir()
    for name in TABLES:
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def few_ids(spark):
    spark.conf.set(incremental.BLOCK_SIZE_CONF, "50")
    yield
    spark.conf.unset(incremental.BLOCK_SIZE_CONF)


def versions(lake: Lake) -> dict[str, int]:
    return lake.about("main", FACT)["parts"]


def rewrite(source: str, name: str, change) -> None:
    path = os.path.join(source, f"{name}.parquet")
    rows = pq.read_table(path).to_pylist()
    pq.write_table(pq.read_table(path).from_pylist(change(rows), schema=pq.read_schema(path)), path)


def test_snapshots_rewrite_only_the_months_they_touch(spark, source, tmp_path, few_ids):
    lake = Lake(spark, str(tmp_path / "lake"))
    whole = {name: pq.read_table(os.path.join(source, f"{name}.parquet")) for name in ORDERS}
    day = pc.strptime("2014-05-20", "%Y-%m-%d", "us")
    for name in ORDERS:
        early = whole[name].filter(pc.less_equal(whole[name]["modified_date"], day))
        pq.write_table(early, os.path.join(source, f"{name}.parquet"))
    StarBuild(spark, source, lake=lake).ensure("main", FACT)
    # A full snapshot, with late and revised orders of many months.
    for name in ORDERS:
        pq.write_table(whole[name], os.path.join(source, f"{name}.parquet"))
    before = versions(lake)
    LastingFact(StarBuild(spark, source, lake=lake)).refresh()
    assert_same_rows(lake.read("main", FACT), source, S.BUILD_FACT_SALES_SQL)
    assert any(versions(lake)[month] == before[month] for month in before)

    # One order is cancelled, a line moves to another order and one changes its quantity.
    shipped = [row for row in whole[ORDERS[0]].to_pylist() if row["status"] == 5]
    cancelled, other = shipped[10]["sales_order_id"], shipped[400]["sales_order_id"]
    later = max(row["modified_date"] for name in ORDERS for row in whole[name].to_pylist()).replace(year=2030)

    def cancel(rows):
        return [row | {"status": 6, "modified_date": later} if row["sales_order_id"] == cancelled else row
                for row in rows]

    def move(rows):
        place = next(i for i, row in enumerate(rows) if row["sales_order_id"] == shipped[800]["sales_order_id"])
        rows[place] |= {"sales_order_id": other, "modified_date": later, "order_qty": 77}
        return rows

    rewrite(source, ORDERS[0], cancel)
    rewrite(source, ORDERS[1], move)
    before = versions(lake)
    months = LastingFact(StarBuild(spark, source, lake=lake)).merge_orders()
    assert 1 <= len(months) <= 3
    assert {month for month in before if versions(lake).get(month) != before[month]} == set(map(str, months))
    assert_same_rows(lake.read("main", FACT), source, S.BUILD_FACT_SALES_SQL)
    # Nothing is left to merge, and reports take the fact as it is.
    assert LastingFact(StarBuild(spark, source, lake=lake)).merge_orders() == []
    assert StarBuild(spark, source, lake=lake).is_current("main", FACT)


def test_reads_stay_within_touched_ranges(spark, source, tmp_path, few_ids):
    inside = incremental._in_ranges("sales_order_id", [3, 4, 9], 50)
    plan = StarBuild(spark, source, lake=Lake(spark, str(tmp_path / "lake"))).table("raw", ORDERS[0]).where(inside)
    assert "GreaterThanOrEqual(sales_order_id,150),LessThan(sales_order_id,250)" in \
        plan._jdf.queryExecution().executedPlan().toString()
    assert incremental._in_ranges("id", range(0, 2000, 2), 50)._jc.toString() == "true"


def test_revised_rates_reach_only_their_days(spark, source, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    StarBuild(spark, source, lake=lake, rates_until="2014-07-03 00:00:00").ensure("main", FACT)
    before = versions(lake)
    changed = LastingFact(StarBuild(spark, source, lake=lake)).restate_rates()
    assert_same_rows(changed, source, S.RESTATE_FACT_FOR_REVISED_RATES_SQL)
    assert_same_rows(lake.read("main", FACT), source, S.BUILD_FACT_SALES_SQL)
    months = {str(row.order_date_key // 100) for row in changed.collect()}
    assert {month for month in before if versions(lake)[month] != before[month]} == months < set(before)


def test_a_watermark_starts_the_merged_fact(spark, source):
    merged = incremental.merge_changes(spark, source, "2013-06-30 00:00:00")
    assert_same_rows(merged, source, S.BUILD_FACT_SALES_SQL)
    assert_same_rows(incremental.merge_changes(spark, source), source, S.BUILD_FACT_SALES_SQL)


def test_rows_that_a_merge_keeps_are_not_moved_to_find_them(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.publish(spark.range(100).selectExpr("id as sales_fact_key", "id % 20 as sales_order_id", "201401 as order_month"),
                 "main", FACT, split="order_month")
    orders, lines = (spark.range(3).toDF(name).checkpoint() for name in ("sales_order_id", "sales_fact_key"))
    kept = LastingFact(StarBuild(spark, str(tmp_path), lake=lake))._without([201401], orders, lines)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.sales_fact_key for r in kept.collect()) == [line for line in range(100) if line % 20 > 2]
