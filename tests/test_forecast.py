"""Forecast against a numpy least-squares fit."""

from __future__ import annotations

from decimal import Decimal

import numpy as np

from ledgerstar.plans.forecast import monthly_sales_forecast


def test_forecast_matches_least_squares_with_seasons(spark):
    rng = np.random.default_rng(3)
    rows, series = [], {}
    last = 2013 * 12 + 3
    for territory, first in ((1, 2011 * 12), (2, 2012 * 12 + 6)):
        for i, month in enumerate(range(first, last + 2)):
            if territory == 2 and i == 4:
                continue  # a month without sales counts as zero revenue
            revenue = Decimal(int(1000 + 50 * i * territory + 300 * (month % 12 == 5) + rng.integers(0, 100)))
            series.setdefault(territory, {})[month] = revenue
            # The month after the last complete one has begun, but isn't over.
            rows.append((territory, month // 12 * 10000 + (month % 12 + 1) * 100 + 15, revenue))
    fact = spark.createDataFrame(rows, "territory_key int, order_date_key int, line_total decimal(18,4)")
    out = {(r.territory_key, r.horizon): r for r in monthly_sales_forecast(fact, horizon=3).collect()}
    assert len(out) == 6
    for territory, values in series.items():
        xs = np.arange(min(values), last + 1)
        ys = np.array([float(values.get(x, 0)) for x in xs])
        slope, intercept = np.polyfit((xs - last).astype(float), ys, 1)
        beyond = ys - intercept - slope * (xs - last)
        for h in (1, 2, 3):
            r, same = out[(territory, h)], beyond[(xs - last - h) % 12 == 0]
            expected = intercept + slope * h + (same.mean() if len(same) > 1 else 0)
            assert (r.year, r.month) == ((last + h) // 12, (last + h) % 12 + 1)
            assert abs(r.forecast_revenue_usd - expected) < 1e-6 * ys.max()
            assert r.history_months == len(xs)
