"""Operators checked against brute-force Python on random small inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstar.operators.asof import asof_join, latest_on_or_before
from ledgerstar.operators.ordered import global_running_sum
from ledgerstar.operators.quality import Check, evaluate
from ledgerstar.operators.series import change_direction, date_gaps, runs
from ledgerstar.plans.baskets import basket_product_pairs
from ledgerstar.plans.staging import fill_daily


def _series(seed: int):
    rnd = random.Random(seed)
    obs = []
    for cur in ("A", "B"):
        day = dt.date(2020, 1, 1)
        for _ in range(30):
            day += dt.timedelta(days=rnd.choice([1, 1, 2, 3, 5]))
            value = None if rnd.random() < 0.1 else Decimal(rnd.randint(1, 5))
            obs.append((cur, day, value))
    return obs


def test_asof_join_matches_brute_force(spark):
    obs = _series(1)
    points = [(c, dt.date(2019, 12, 25) + dt.timedelta(days=i)) for c in ("A", "B", "C") for i in range(120)]
    right = spark.createDataFrame(obs, "cur string, t date, v decimal(10,4)")
    left = spark.createDataFrame(points, "cur string, t date")
    got = {(r.cur, r.t): (r.v, r.src) for r in
           asof_join(left, right, "t", by=["cur"], values=["v"], source_col="src").collect()}
    for c, t in points:
        before = [o for o in obs if o[0] == c and o[1] <= t]
        want = (before[-1][2], before[-1][1]) if before else (None, None)
        assert got[(c, t)] == want


def test_fill_daily_equals_asof(spark):
    obs = _series(2)
    pub = spark.createDataFrame([(c, t, v, "X") for c, t, v in obs],
                                "currency string, rate_date date, rate decimal(10,4), direction string")
    start, end = dt.date(2019, 12, 28), dt.date(2020, 3, 1)
    got = {(r.currency, r.date_day): (r.rate, r.source_date) for r in fill_daily(pub, start, end).collect()}
    day = start
    while day <= end:
        for c in ("A", "B"):
            before = [o for o in obs if o[0] == c and o[1] <= day]
            want = (before[-1][2], before[-1][1]) if before else (None, None)
            assert got[(c, day)] == want
        day += dt.timedelta(days=1)
    assert len(got) == 2 * ((end - start).days + 1)


def test_latest_on_or_before(spark):
    obs = _series(3)
    df = spark.createDataFrame(obs, "cur string, t date, v decimal(10,4)")
    cutoff = dt.date(2020, 2, 1)
    got = {r.cur: (r.t, r.v) for r in latest_on_or_before(df, ["v"], "t", ["cur"], F.lit(cutoff)).collect()}
    for c in ("A", "B"):
        before = [o for o in obs if o[0] == c and o[1] <= cutoff]
        assert got[c] == (before[-1][1], before[-1][2])


def test_global_running_sum(spark):
    rnd = random.Random(4)
    rows = [(i, Decimal(rnd.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v decimal(10,0)").repartition(7)
    out = global_running_sum(df, [F.desc("v"), F.asc("k")], "v", out="cum", position="pos")
    got = {r.k: (r.cum, r.pos) for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = Decimal(0)
    for pos, (k, v) in enumerate(ordered, start=1):
        total += v
        assert got[k] == (total, pos)


def test_direction_runs_and_gaps(spark):
    obs = [o for o in _series(5) if o[0] == "A"]
    df = spark.createDataFrame(obs, "cur string, t date, v decimal(10,4)")
    dirs = change_direction(df, "v", "t", by=["cur"]).orderBy("t").collect()
    prev = None
    expected = []
    for _, _, v in obs:
        if v is None or prev is None:
            expected.append("UNKNOWN")
        else:
            expected.append("INCREASE" if v > prev else "DECREASE" if v < prev else "STABLE")
        prev = v
    assert [r.direction for r in dirs] == expected
    streaks = runs(change_direction(df, "v", "t", by=["cur"]), "t", "direction", by=["cur"]).collect()
    assert sum(r.length for r in streaks) == len(obs)
    count = 1
    for a, b in zip(expected, expected[1:]):
        count += a != b
    assert len(streaks) == count
    gaps = {(r.gap_start, r.gap_end) for r in date_gaps(df, "t", by=["cur"]).collect()}
    want = {(a[1] + dt.timedelta(days=1), b[1] - dt.timedelta(days=1))
            for a, b in zip(obs, obs[1:]) if (b[1] - a[1]).days > 1}
    assert gaps == want


def test_basket_pairs_match_brute_force(spark):
    rnd = random.Random(6)
    lines = []
    for order in range(300):
        size = 60 if order == 7 else rnd.randint(1, 6)
        for _ in range(size):
            lines.append((order, rnd.randint(1, 25)))
    df = spark.createDataFrame(lines, "sales_order_id bigint, product_id bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.product_a, r.product_b): r.together
               for r in basket_product_pairs(df, min_support=0.02).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    baskets = {}
    for o, p in lines:
        baskets.setdefault(o, set()).add(p)
    counts = {}
    for items in baskets.values():
        s = sorted(items)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                counts[(s[i], s[j])] = counts.get((s[i], s[j]), 0) + 1
    n = len(baskets)
    want = {k: v for k, v in counts.items() if v / n >= 0.02}
    assert got == want


def test_quality_checks_find_each_kind(spark):
    child = spark.createDataFrame([(1, "a", 10), (1, "b", None), (2, "z", 11), (None, "a", 99)],
                                  "k int, c string, fk int")
    parent = spark.createDataFrame([(10,), (11,)], "pk int")
    checks = [Check("child", "k", "unique"), Check("child", "k", "not_null"),
              Check("child", "c", "accepted_values", ("a", "b")),
              Check("child", "fk", "relationships", parent="parent", parent_column="pk"),
              Check("child", "c", "not_null")]
    rows = {(r.column_name, r.check): (r.failures, r.status)
            for r in evaluate(spark, {"child": child, "parent": parent}, checks).collect()}
    assert rows[("k", "unique")] == (1, "fail")
    assert rows[("k", "not_null")] == (1, "fail")
    assert rows[("c", "accepted_values")] == (1, "fail")
    assert rows[("fk", "relationships")] == (1, "fail")
    assert rows[("c", "not_null")] == (0, "pass")


def test_single_check_operators(spark):
    from ledgerstar.operators.quality import check_accepted_values, check_not_null

    df = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "c string")
    assert check_not_null(df, "c").count() == 1
    assert [(r.c, r.n) for r in check_accepted_values(df, "c", ["a"]).collect()] == [("x", 2)]
