"""The pipeline end to end: build ids, restarts, streams and DuckDB SQL comparisons."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerstar.plans import duckdb_sql as S
from ledgerstar.plans import queries as Q
from ledgerstar.plans.star import MAIN, MODELS, RAW, STAGING, StarBuild, layer_of
from ledgerstar.sources.lake import Lake
from ledgerstar.streaming import incremental, orders, rates
from tests.conftest import data_dir
from tests.sql_compare import assert_same_rows

AS_OF = "2014-07-01"
WITH_AS_OF = {"build_stg_product", "build_dim_product", "product_pricing"}


def _jobs():
    names = sorted(n[:-4].lower() for n in dir(S) if n.endswith("_SQL"))
    extra = {"streaming_rate_updates": rates.streaming_rate_updates,
             "streaming_fact_sales": orders.streaming_fact_sales,
             "streaming_daily_territory_revenue": orders.streaming_daily_territory_revenue,
             "reconcile_fact_sales": incremental.reconcile_fact_sales,
             "restate_fact_for_revised_rates": incremental.restate_fact_for_revised_rates,
             "incremental_fact_merge": incremental.incremental_fact_merge}
    return [(n, extra.get(n) or getattr(Q, n)) for n in names]


def test_full_refresh_then_restart_is_stable(spark):
    source = data_dir("sf0.001")
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-restart-"))
    star = StarBuild(spark, source, lake=lake, as_of=AS_OF)
    star.land_sources()
    star.land_ratings()
    star.land_rates()
    star.build_models()
    before = {m: sorted(map(tuple, lake.read(layer_of(m), m).collect())) for m in MODELS}
    builds = {m: lake.current_build(layer_of(m), m) for m in MODELS}
    # Simulate a stop: one table missing, one from another run, one half-written elsewhere.
    lake.fs.delete(lake.path(MAIN, "fact_sales"))
    lake.publish(lake.read(STAGING, "stg_date").limit(3), STAGING, "stg_date", build="stale")
    lake.fs.mkdirs(f"{lake.root}/_incoming/main.dim_date.crashed")
    restarted = StarBuild(spark, source, lake=lake, as_of=AS_OF)
    restarted.land_sources(force=False)
    restarted.build_models(force=False)
    after = {m: sorted(map(tuple, lake.read(layer_of(m), m).collect())) for m in MODELS}
    assert after == before
    assert {m: lake.current_build(layer_of(m), m) for m in MODELS} == builds
    # A current table is not rewritten by a restart.
    assert restarted.is_current(RAW, "product")


def _split(src: str, dst: str, name: str, parts: int, reverse: bool = False) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    order = range(parts)[::-1] if reverse else range(parts)
    for k, i in enumerate(order):
        path = os.path.join(dst, f"{name}_{k:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        files.append(path)
    return files


@pytest.fixture
def small_blocks(spark):
    # Small key blocks, so that batches rewrite some blocks and leave others alone.
    spark.conf.set("spark.ledgerstar.stateBlockSize", "2000")
    yield
    spark.conf.unset("spark.ledgerstar.stateBlockSize")


def test_streams_handle_late_rows_and_restarts(spark, small_blocks):
    source = data_dir("sf0.001")
    incoming = tempfile.mkdtemp(prefix="orders-stream-")
    # Lines arrive first and in reverse order; headers follow in two steps.
    _split(os.path.join(source, "sales_order_detail.parquet"), incoming, "lines", 4, reverse=True)
    _split(os.path.join(source, "sales_order_header.parquet"), incoming, "heads_a", 1)
    first = orders.run_fact_stream(spark, source, incoming, "heads_*.parquet", "lines_*.parquet",
                                   max_files=1, job="t_fact").count()
    assert first > 0
    # Restarting with nothing new changes nothing.
    again = orders.run_fact_stream(spark, source, incoming, "heads_*.parquet", "lines_*.parquet",
                                   max_files=1, job="t_fact")
    assert again.count() == first
    assert_same_rows(again, source, S.BUILD_FACT_SALES_SQL)
    revenue = orders.run_revenue_stream(spark, source, incoming, "heads_*.parquet",
                                        "lines_*.parquet", max_files=2, job="t_rev")
    assert_same_rows(revenue, source, S.STREAMING_DAILY_TERRITORY_REVENUE_SQL)


def test_late_old_version_of_a_moved_line_changes_nothing(spark, small_blocks):
    source = data_dir("sf0.001")
    incoming = tempfile.mkdtemp(prefix="moved-line-")
    _split(os.path.join(source, "sales_order_header.parquet"), incoming, "heads", 1)
    details = pq.read_table(os.path.join(source, "sales_order_detail.parquet"))
    fact = Q.build_fact_sales(spark, source)
    first, last = (fact.orderBy(order).first() for order in ("sales_order_id", fact["sales_order_id"].desc()))
    rows = [r for r in details.to_pylist() if r["sales_order_detail_id"] == first["sales_fact_key"]]
    moved = [{**r, "sales_order_id": last["sales_order_id"], "modified_date": r["modified_date"].replace(year=2030)}
             for r in rows]
    # The line is moved to another order; its first version arrives afterwards.
    for number, batch in enumerate((moved, rows)):
        pq.write_table(pa.Table.from_pylist(batch, details.schema), os.path.join(incoming, f"lines_{number}.parquet"))
        out = orders.run_fact_stream(spark, source, incoming, "heads_*.parquet", "lines_*.parquet", job="t_moved")
        revenue = orders.run_revenue_stream(spark, source, incoming, "heads_*.parquet", "lines_*.parquet",
                                            job="t_moved_revenue")
        assert [(r.sales_fact_key, r.sales_order_id) for r in out.collect()] == [
            (first["sales_fact_key"], last["sales_order_id"])]
        assert [(r.territory_id, r.lines) for r in revenue.collect()] == [(last["territory_key"], 1)]


def test_rate_stream_with_refetched_window(spark):
    source = data_dir("sf0.001")
    incoming = tempfile.mkdtemp(prefix="rates-stream-")
    _split(os.path.join(source, "rate_response.parquet"), incoming, "resp", 5, reverse=True)
    out = rates.run_rate_stream(spark, source, incoming, "resp_*.parquet", max_files=1, job="t_rates")
    assert_same_rows(out, source, S.PUBLISHED_RATES_BY_CURRENCY_SQL)
    again = rates.run_rate_stream(spark, source, incoming, "resp_*.parquet", max_files=1, job="t_rates")
    assert_same_rows(again, source, S.PUBLISHED_RATES_BY_CURRENCY_SQL)


def test_bad_rate_status_lands_nothing(spark, scratch_dir):
    import shutil

    from ledgerstar.sources.rates import RateFetchError

    source = os.path.join(scratch_dir, "bad-rates-source")
    os.mkdir(source)
    for name in os.listdir(data_dir("sf0.001")):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), name), os.path.join(source, name))
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-bad-"))
    star = StarBuild(spark, source, lake=lake)
    star.land_rates()
    before = lake.read(RAW, "exchange_rate").count()
    table = pq.read_table(os.path.join(source, "rate_response.parquet"))
    statuses = table.column("status").to_pylist()
    statuses[0] = 500  # made-up server error for the test
    table = table.set_column(table.schema.get_field_index("status"), "status",
                             pa.array(statuses, pa.int32()))
    os.remove(os.path.join(source, "rate_response.parquet"))
    pq.write_table(table, os.path.join(source, "rate_response.parquet"))
    with pytest.raises(RateFetchError):
        StarBuild(spark, source, lake=lake).land_rates()
    # The raw responses were kept; the landed rates are still the earlier ones.
    assert lake.read(RAW, "rate_response").where("status = 500").count() == 1
    assert lake.read(RAW, "exchange_rate").count() == before
    assert not StarBuild(spark, source, lake=lake).is_current(RAW, "exchange_rate")
