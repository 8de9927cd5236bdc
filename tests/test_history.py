"""Histories of prices, costs and salespeople against plain day-by-day and load-by-load versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import duckdb
import pytest

from ledgerstar.plans import queries as Q
from tests.conftest import data_dir

DAY = timedelta(days=1)
# Later than every end date in the tables; what still holds then never ends.
HORIZON = date(2030, 1, 1)


def rows_of(folder: str, table: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir(folder)}/{table}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def daily_values(folder: str, table: str, value: str, last: date) -> dict[int, dict[date, Decimal]]:
    """Each product's value on every day up to ``last``, found by looking at all its rows."""
    products = defaultdict(list)
    for row in rows_of(folder, table):
        end = row["end_date"].date() if row["end_date"] else None
        products[row["product_id"]].append(
            (row["start_date"].date(), row["modified_date"], row[value], end or date.max))
    result = {}
    for product, rows in products.items():
        days, day = {}, min(rows)[0]
        while day <= last:
            _, _, amount, end = max(r for r in rows if r[0] <= day)
            if end >= day:
                days[day] = amount
            day += DAY
        result[product] = days
    return result


def runs(days: dict[date, object], last: date) -> list[tuple]:
    """(first day, last day or None, value) of each longest run of days with one value."""
    found = []
    for day in sorted(days):
        if found and found[-1][2] == days[day] and found[-1][1] == day - DAY:
            found[-1][1] = day
        else:
            found.append([day, day, days[day]])
    return [(first, None if end == last else end, value) for first, end, value in found]


def margin(cost: Decimal | None, price: Decimal | None) -> Decimal | None:
    if cost is None or price is None:
        return None
    if price <= 0:
        return Decimal(0)
    return ((price - cost) * 100 / price).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_history_equals_looking_at_every_day(spark, folder):
    costs = daily_values(folder, "product_cost_history", "standard_cost", HORIZON)
    prices = daily_values(folder, "product_list_price_history", "list_price", HORIZON)
    expected = set()
    for product in costs.keys() | prices.keys():
        cost, price = costs.get(product, {}), prices.get(product, {})
        both = {day: (cost.get(day), price.get(day)) for day in cost.keys() | price.keys()}
        expected |= {(product, first, end, *v, margin(*v)) for first, end, v in runs(both, HORIZON)}
    got = [tuple(r) for r in Q.product_price_history(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_by_price_period_equal_counting_lines(spark, folder):
    prices = daily_values(folder, "product_list_price_history", "list_price", HORIZON)
    lines = Q.build_stg_sales_order(spark, data_dir(folder)).select(
        "product_id", "order_date", "order_qty", "line_total").collect()
    sold = defaultdict(list)
    for line in lines:
        sold[line.product_id].append(line)
    first_day, last_day = min(r.order_date for r in lines), max(r.order_date for r in lines)
    expected = set()
    for product, days in prices.items():
        for first, end, price in runs(days, HORIZON):
            inside = [r for r in sold[product] if first <= r.order_date <= (end or date.max)]
            count = max((min(end or last_day, last_day) - max(first, first_day)).days + 1, 0)
            units = sum(r.order_qty for r in inside)
            rate = (Decimal(units) / count).quantize(Decimal("0.0001"), ROUND_HALF_UP) if count else None
            expected.add((product, first, end, price, count, len(inside), units,
                          sum((r.line_total for r in inside), Decimal(0)), rate))
    got = [tuple(r) for r in Q.sales_by_price_period(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def loads_by_person(folder: str, *ties: str) -> dict[int, list[dict]]:
    """Each salesperson's rows in order of load, one per load."""
    def rank(row: dict) -> tuple:
        return (row["modified_date"], *[(row[t] is not None, row[t] or 0) for t in ties])

    rows = sorted(rows_of(folder, "sales_person_load"),
                  key=lambda r: (r["business_entity_id"], r["loaded_at"], rank(r)))
    last = {(r["business_entity_id"], r["loaded_at"]): r for r in rows}
    return {person: [row for _, row in group] for person, group in groupby(last.items(), lambda i: i[0][0])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_territory_moves_equal_walking_the_loads(spark, folder):
    expected = {(person, now["loaded_at"], before["territory_id"], now["territory_id"])
                for person, rows in loads_by_person(folder, "territory_id").items()
                for before, now in zip(rows, rows[1:]) if before["territory_id"] != now["territory_id"]}
    got = [tuple(r) for r in Q.salesperson_territory_moves(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_salesperson_versions_equal_walking_the_loads(spark, folder):
    terms = ("territory_id", "sales_quota", "commission_pct")
    expected = set()
    for person, rows in loads_by_person(folder, *terms).items():
        starts: list[tuple[datetime, tuple]] = []
        for row in rows:
            now = (row["territory_id"], row["sales_quota"] or 0, row["commission_pct"] or 0)
            if not starts or starts[-1][1] != now:
                starts.append((row["loaded_at"], now))
        ends = [start for start, _ in starts[1:]] + [None]
        expected |= {(person, start, end, *now) for (start, now), end in zip(starts, ends)}
    published = Q.build_dim_salesperson_history(spark, data_dir(folder))
    got = {tuple(r) for r in published.select("salesperson_id", "valid_from", "valid_to", *terms).collect()}
    assert got == expected


def test_flat_sales_carry_every_line_with_its_attributes(spark):
    source = data_dir("sf0.001")
    fact, flat = Q.build_fact_sales(spark, source).toPandas(), Q.build_flat_sales(spark, source).toPandas()
    products = Q.build_dim_product(spark, source).toPandas().set_index("product_key")["product_name"]
    people = Q.build_dim_salesperson(spark, source).toPandas().set_index("salesperson_key")["full_name"]
    fact, flat = (df.set_index("sales_fact_key").sort_index() for df in (fact, flat))
    assert flat.index.equals(fact.index) and flat.index.is_unique
    assert flat["line_total_pln"].equals(fact["line_total_pln"])
    for column, key, names in (("product_name", "product_key", products),
                               ("salesperson_name", "salesperson_key", people)):
        wanted = fact[key].map(names)
        assert (flat[column].fillna("") == wanted.fillna("")).all()
    dates = flat["order_date"].map(lambda d: int(d.strftime("%Y%m%d")))
    assert (dates == fact["order_date_key"]).all()
