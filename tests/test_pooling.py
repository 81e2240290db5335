"""Demand curves that learn from other SKUs (all rows made up)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.operators import facts, pooling
from pricewise.plans import reports
from pricewise.sources.readers import load_inputs
from tests.builders import AS_OF, cost, day, frames, order


def curves(spark, orders, costs=()):
    lines, _, costs = frames(spark, orders, [], list(costs))
    reactions = pooling.sku_reactions(pooling.daily_prices(facts.day_price_base(lines, costs)), AS_OF)
    common = pooling.common_reaction(reactions)
    return common, {r.sku: r for r in pooling.pooled_demand_curves(reactions, common).collect()}


def test_one_price_takes_the_reaction_of_the_others(spark):
    # Each percent of price costs two percent of units, at two very different levels of both.
    orders = [order(sku, day(d), price * (1 + step / 10), round(units * (1 - step / 5)))
              for sku, price, units in (("A", 10, 50), ("B", 200, 500)) for d, step in enumerate((-1, 0, 1, 1, 0, -1), 10)]
    orders += [order("ONE", day(d), "40.00", 8) for d in range(1, 11)] + [order("ONE", day(60), "40.00", -1), order("OLD", day(-5), "9.00", 3)]
    common, found = curves(spark, orders)
    assert common.mean == pytest.approx(-2) and set(found) == {"A", "B", "ONE"}
    one = found["ONE"]
    assert (one.sku_days, one.mean_units, one.mean_price) == (10, 8.0, 40.0)
    assert (one.demand_slope, one.demand_intercept) == (pytest.approx(-0.4), pytest.approx(24))
    assert found["A"].demand_slope == pytest.approx(-10) and found["B"].demand_slope == pytest.approx(-5)


def test_own_days_count_by_what_they_tell(spark):
    r = np.random.default_rng(4)
    orders = []
    for k in range(12):
        reaction = -3.0 if k % 2 else -1.0
        for d in range(1, 61 if k < 10 else 5):
            step = r.choice([-0.2, 0.0, 0.2])
            orders.append(order(f"S{k}", day(d), round(20 * (1 + step), 2), max(1, int(r.poisson(40 * (1 + reaction * step))))))
    common, found = curves(spark, orders)
    relative = {k: found[f"S{k}"].demand_slope * found[f"S{k}"].mean_price / found[f"S{k}"].mean_units for k in range(12)}
    assert common.mean == pytest.approx(-2, abs=0.4) and common.variance > 0.3
    assert all(relative[k] == pytest.approx(-3.0 if k % 2 else -1.0, abs=0.5) for k in range(10))


def test_without_price_changes_or_sales(spark):
    common, found = curves(spark, [order("A", day(d), "10.00", 4) for d in range(1, 5)], [cost("A"), cost("A")])
    assert common.mean == 0 and (found["A"].mean_units, found["A"].demand_slope, found["A"].demand_intercept) == (8.0, 0.0, 8.0)
    assert curves(spark, [order("A", day(1), "0.00", 4)])[1] == {}


def test_predicts_later_days_better_than_the_mean(spark, sf001):
    cutoff = dt.date(2025, 11, 30)
    t = load_inputs(spark, sf001)
    later = pooling.daily_prices(facts.day_price_base(
        t.orders.filter(F.col("order_date").between(cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=30))), t.costs))
    j = reports.pooled_demand_curves(spark, sf001, cutoff).join(later, ["user_id", "marketplace", "sku"]).toPandas()
    predicted = np.maximum(j.demand_intercept + j.demand_slope * j.price, 0)
    assert len(j) > 1000 and abs(predicted - j.units).sum() < 0.95 * abs(j.mean_units - j.units).sum()
