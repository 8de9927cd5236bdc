"""Physical plans of the core models: pushed filters, pruned columns, no slow paths."""

from __future__ import annotations

import contextlib
import io
import tempfile

from ledgerstar.plans import queries as Q
from ledgerstar.plans import staging
from ledgerstar.plans.star import MAIN, STAGING, StarBuild
from ledgerstar.sources.lake import Lake
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
NESTED_LOOP_NODES = ("NestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_core_models_plan_well(spark):
    star = StarBuild(spark, data_dir("sf0.001"), lake=Lake(spark, tempfile.mkdtemp(prefix="plans-")),
                     as_of="2014-07-01")
    star.build_models(models=["stg_sales_order", "stg_date", "dim_date"])
    lines = plan_text(star.compute(STAGING, "stg_sales_order"))
    assert "EqualTo(status,5)" in lines
    assert "comment" not in lines and "credit_card_approval_code" not in lines
    for name, layer in (("stg_exchange_rate", STAGING), ("fact_sales", MAIN)):
        star.ensure(STAGING, "stg_exchange_rate")
        text = plan_text(star.compute(layer, name))
        assert not any(node in text for node in PYTHON_NODES), name
        assert not any(node in text for node in NESTED_LOOP_NODES), name
    fact = plan_text(star.compute(MAIN, "fact_sales"))
    assert "BroadcastHashJoin" in fact


def test_a_report_on_one_year_reads_only_its_months(spark):
    source = data_dir("sf0.001")
    report = Q.sales_by_month(spark, source, year=2013)
    filters = report._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("]")[0]
    assert ">= 201301" in filters and "<= 201312" in filters
    every = Q.sales_by_month(spark, source)
    year = [c for c in every.columns if "year" in c][0]
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, every.where(f"{year} = 2013").collect()))


def test_order_lines_meet_their_headers_where_they_lie(spark):
    star = StarBuild(spark, data_dir("sf0.001"))
    tables = [star.table("raw", name) for name in ("sales_order_header", "sales_order_detail")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = staging.stg_sales_order(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
