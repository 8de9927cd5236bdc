"""As-of joins and directions of one long series, spread over many tasks, against plain loops."""

from __future__ import annotations

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerstar.operators.asof import asof_join
from ledgerstar.operators.series import change_direction

TASKS = 12


@pytest.fixture
def many_tasks(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(TASKS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("series", [[None], ["a", None, "b"]])
def test_asof_join_over_ranges(spark, many_tasks, series):
    rng = random.Random(3)
    # Long stretches without observations leave whole ranges without one; some values are NULL.
    times = sorted(rng.sample(range(1000, 1200), 40) + rng.sample(range(4000, 4100), 20))
    seen = {(s, t): rng.choice([None, t * 10]) for s in series for t in times if rng.random() < 0.9}
    points = [(s, rng.choice([rng.randrange(900, 5000), rng.choice(times)]), i) for i in range(3000)
              for s in [rng.choice(series)]]
    by = [] if series == [None] else ["s"]
    left = spark.createDataFrame(points, "s string, t int, i int")
    right = spark.createDataFrame([(s, t, v) for (s, t), v in seen.items()], "s string, t int, v int")
    joined = asof_join(left, right if by else right.drop("s"), "t", by, values=["v"], source_col="at", long_series=True)
    known = {s: sorted(t for name, t in seen if name == s) for s in series}
    for row in joined.collect():
        place = bisect_right(known[row.s], row.t)
        at = known[row.s][place - 1] if place else None
        assert (row["at"], row.v) == (at, seen[row.s, at] if place else None)
    assert joined.count() == len(points)
    # The ranges are dealt out by hash, so some tasks get several and some none.
    used = joined.select(F.spark_partition_id().alias("task")).distinct().count()
    assert used >= TASKS // 3


def test_direction_over_ranges(spark, many_tasks):
    rng = random.Random(4)
    values = [rng.choice([None, 1, 2, 3]) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "t int, v int").repartition(3)
    directions = change_direction(df, "v", "t")
    assert directions.columns == ["t", "v", "direction"]
    for row in directions.collect():
        before = values[row.t - 1] if row.t else None
        expected = ("UNKNOWN" if before is None or row.v is None else "INCREASE" if row.v > before
                    else "DECREASE" if row.v < before else "STABLE")
        assert row.direction == expected
    assert directions.select(F.spark_partition_id().alias("task")).distinct().count() >= TASKS // 3
    assert change_direction(df.limit(0), "v", "t").count() == 0
