"""Published tables: parts, buckets and the reuse of old versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerstar.plans import star as star_plan
from ledgerstar.plans.star import StarBuild
from ledgerstar.sources.lake import Lake


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def versions(lake: Lake, name: str) -> int:
    return len([f for f in os.listdir(lake.path("main", name)) if f.startswith("table_version")])


def test_many_refreshes_leave_few_versions(spark, lake):
    for i in range(10):
        # A new object knows nothing of earlier runs, like a new process.
        Lake(spark, lake.root).publish(spark.range(i), "main", "t", keep_for=0)
    assert versions(lake, "t") == 2 and lake.read("main", "t").count() == 9


def test_a_replaced_version_stays_while_it_may_be_read(spark, lake):
    lake.publish(spark.range(3), "main", "t")
    opened = lake.read("main", "t")
    for i in range(4):
        lake.publish(spark.range(10 + i), "main", "t", keep_for=3600)
    assert opened.count() == 3 and versions(lake, "t") == 5


def test_parts_are_replaced_alone_and_read_alone(spark, lake):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "month int, v string")

    assert lake.publish(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")), "main", "t", split="month") == 4
    opened = lake.read("main", "t")
    files = set(opened.inputFiles())
    # Part 2 gets other rows, part 3 none, part 4 is new.
    assert lake.publish(rows((2, "x"), (4, "y")), "main", "t", split="month", only_parts=[2, 3, 4]) == 4
    now = lake.read("main", "t")
    assert now.columns == ["v"] and sorted(r.v for r in now.collect()) == ["a", "b", "x", "y"]
    assert lake.parts("main", "t") == [1, 2, 4]
    assert {f for f in now.inputFiles() if "month=1" in f} == {f for f in files if "month=1" in f}
    assert sorted(r.v for r in opened.collect()) == ["a", "b", "c", "d"]
    some = lake.read("main", "t", only="month between 2 and 4")
    assert sorted(r.v for r in some.collect()) == ["x", "y"]
    assert "PartitionFilters: [isnotnull(month" in some._jdf.queryExecution().toString()
    # Publishing the whole table drops the parts that it no longer has.
    lake.publish(rows((7, "z")), "main", "t", split="month")
    assert [r.v for r in lake.read("main", "t").collect()] == ["z"]
    lake.publish(rows((7, "z")).limit(0), "main", "t", split="month")
    assert lake.read("main", "t").count() == 0


def test_tables_in_equal_buckets_are_joined_in_place(spark, lake):
    left = spark.range(1000).select((F.col("id") % 97).alias("k"), "id")
    lake.publish(left, "main", "a", buckets=("k", 5))
    lake.publish(spark.range(97).withColumnRenamed("id", "k"), "main", "b", buckets=("k", 5))
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")  # as in a new process
    joined = lake.read("main", "a").join(lake.read("main", "b").hint("merge"), "k")
    assert joined.count() == 1000
    assert "Exchange" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange hash" not in joined._jdf.queryExecution().executedPlan().toString()


def test_orders_read_in_many_tasks_are_dealt_into_buckets_without_moving_rows(spark, lake, tmp_path):
    star = StarBuild(spark, str(tmp_path), lake=lake)
    changed = "timestamp_ntz'2014-05-01 00:00:00' as modified_date"
    star.land_tables({
        "sales_order_header": spark.range(0, 600, numPartitions=12).selectExpr("id as sales_order_id", changed),
        "sales_order_detail": spark.range(0, 900, numPartitions=10).selectExpr("id % 700 as sales_order_id", "id as line", changed)})
    heads, lines = (lake.read("raw", name) for name in ("sales_order_header", "sales_order_detail"))
    number = lake.about("raw", "sales_order_header")["buckets"]["number"]
    # Each task has written files of its own.
    assert len(heads.inputFiles()) > number and len(lines.inputFiles()) > number
    both = lines.hint("merge").join(heads, "sales_order_id")
    assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line for r in both.collect()) == [line for line in range(900) if line % 700 < 600]


def test_orders_are_not_moved_when_the_tasks_that_read_them_keep_all_cores_busy(spark, lake, tmp_path):
    star = StarBuild(spark, str(tmp_path), lake=lake)
    cores = spark.sparkContext.defaultParallelism

    def files_and_buckets(tasks: int) -> tuple[int, int]:
        orders = spark.range(0, 600, numPartitions=tasks).selectExpr(
            "id as sales_order_id", "timestamp_ntz'2014-05-01 00:00:00' as modified_date")
        star.land_tables({"sales_order_header": orders})
        landed = lake.read("raw", "sales_order_header")
        assert landed.count() == 600
        return len(landed.inputFiles()), lake.about("raw", "sales_order_header")["buckets"]["number"]

    files, buckets = files_and_buckets(cores)
    assert files == cores * buckets
    # One task is too few: its rows are spread first, so that all cores write.
    files, buckets = files_and_buckets(1)
    assert files == buckets


def orders_in(spark, tasks: int):
    return spark.range(0, 600, numPartitions=tasks).selectExpr(
        "id as sales_order_id", "timestamp_ntz'2014-05-01 00:00:00' as modified_date")


def test_orders_read_in_very_many_tasks_are_not_moved_either(spark, lake, tmp_path, monkeypatch):
    most = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(star_plan, "MOST_BUCKET_FILES", most)
    StarBuild(spark, str(tmp_path), lake=lake).land_tables({"sales_order_header": orders_in(spark, 3 * most)})
    landed = lake.read("raw", "sales_order_header")
    assert landed.count() == 600
    # Fewer tasks read more each, so that a bucket doesn't get a file for every piece of the input.
    assert len(landed.inputFiles()) == most * lake.about("raw", "sales_order_header")["buckets"]["number"]


def test_larger_orders_get_more_buckets(spark, lake, tmp_path, monkeypatch):
    for name in ("sales_order_header", "sales_order_detail"):
        orders_in(spark, 1).write.parquet(str(tmp_path / f"{name}.parquet"))

    def buckets() -> set[int]:
        star = StarBuild(spark, str(tmp_path), lake=lake)
        for name in ("sales_order_header", "sales_order_detail"):
            assert star.ensure("raw", name, force=True) == 600
        return {lake.about("raw", name)["buckets"]["number"] for name in ("sales_order_header", "sales_order_detail")}

    few, = buckets()
    size = sum(lake.fs.size(str(tmp_path / f"{name}.parquet")) for name in ("sales_order_header", "sales_order_detail"))
    monkeypatch.setattr(star_plan, "BUCKET_BYTES", size // (3 * few))
    assert buckets() == {4 * few}
