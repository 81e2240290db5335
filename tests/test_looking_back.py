"""Price episodes, demand shifts, outcomes of advice and tests, ad budgets and SKU
spellings, on small tables with hand-worked answers (all rows made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from pricewise.operators import advertising, episodes, facts, quality
from tests.builders import MKT, ad, cost, day, frames, order


def test_price_episodes_cover_the_time_on_sale(spark):
    orders = [order("A", day(1), "10.00", 2), order("A", day(1), "8.00", 1), order("A", day(3), "10.00", 4),
              order("A", day(6), "12.00", 3), order("A", day(8), "10.00", 1), order("A", day(9), "0.00", 9)]
    lines, _, costs = frames(spark, orders, [], [cost("A")])
    found = episodes.price_episodes(facts.day_price_base(lines, costs)).orderBy("start_date").collect()
    assert [(r.start_date, r.end_date, float(r.price), r.days, r.units, float(r.revenue)) for r in found] == [
        (day(1), day(5), 10.0, 5, 7, 68.0), (day(6), day(7), 12.0, 2, 3, 36.0), (day(8), day(8), 10.0, 1, 1, 10.0)]
    assert found[0].profit == pytest.approx(68 * 0.85 - 35) and found[0].previous_price is None
    assert (float(found[1].previous_price), found[1].previous_units_per_day) == (10.0, 1.4)


def brute_levels(units):
    n, best = len(units), None
    noise = np.mean(np.diff(units) ** 2) / 2
    for k in range(n // 7):
        for cuts in combinations(range(7, n - 6), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= 7:
                fit = sum(((units[a:b] - units[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 3 * np.log(n) * noise * (k + 1)
                if best is None or fit < best[0] - 1e-9:
                    best = fit, edges[:-1]
    return best[1]


def test_levels_of_demand_fit_best():
    r = np.random.default_rng(2)
    for _ in range(40):
        n = int(r.integers(14, 32))
        units = r.poisson(np.where(np.arange(n) < r.integers(5, n), 3, r.integers(0, 12))).astype(float)
        assert episodes.level_starts(units) == brute_levels(units) == episodes.level_starts(2 * units)
    assert episodes.level_starts(np.full(60, 4.0)) == [0] == episodes.level_starts(np.arange(13.0))


def test_demand_shift_shows_both_levels(spark):
    orders = ([order("A", day(d), "10.00", 9 + d % 2) for d in range(1, 21)] + [order("A", day(d), "20.00", 2) for d in range(21, 41, 2)]
              + [order("B", day(d), "5.00", 3) for d in range(1, 41)])
    lines, ads, costs = frames(spark, orders, [ad("A", day(d), spend=3.0) for d in range(1, 11)], [cost("A")])
    row, = episodes.demand_shifts(facts.day_price_base(lines, costs), facts.daily_ads(ads)).collect()
    assert (row.sku, row.shift_date, row.price_before, row.price_after, row.ads_spend_before, row.ads_spend_after) == (
        "A", day(21), 10.0, 20.0, 1.5, 0.0)
    assert (row.units_before, row.units_after) == (9.5, pytest.approx(20 / 19))


def test_ad_budget_earns_the_most(spark):
    r = random.Random(6)
    skus = [(f"u-{i % 3}", MKT, f"S{i}", D(r.randint(0, 9000)), D(r.randint(0, 300)), D(r.choice([0, r.randint(1, 2000)]))) for i in range(15)]
    names = ["user_id", "marketplace", "sku", "revenue", "ads_spend", "ads_sales_revenue"]
    table = spark.createDataFrame(skus, ", ".join(f"{n} {'string' if i < 3 else 'decimal(38,2)'}" for i, n in enumerate(names)))
    rows = advertising.ad_budget_plan(table).collect()
    assert len(rows) == sum(s[4] > 0 for s in skus)
    for user in {x.user_id for x in rows}:
        own = [x for x in rows if x.user_id == user]
        budget, limits = float(sum(x.ads_spend for x in own)), [max(float(x.ads_spend), 0.08 * float(x.revenue)) for x in own]
        low, high = 0.0, 1e9  # bisection on the common rate
        for _ in range(200):
            rate = (low + high) / 2
            spent = [min(m, rate * x.roas ** 2 * float(x.ads_spend)) for m, x in zip(limits, own)]
            low, high = (rate, high) if sum(spent) <= budget else (low, rate)
        assert [x.planned_ads_spend for x in own] == pytest.approx(spent, rel=1e-6, abs=1e-6)
        assert sum(x.planned_ads_sales for x in own) >= sum(x.current_ads_sales for x in own) - 1e-6


def test_one_spelling_for_each_sku(spark):
    orders = ([order("Mug", day(1), "1.00", 1)] * 2 + [order("mug ", day(1), "1.00", 1), order("cup", day(1), "1.00", 1), order("CUP", day(2), "1.00", 1),
              order("Pot", day(1), "1.00", 1), order("pot", day(1), "1.00", 1), order("alone", day(1), "1.00", 1), order(None, day(1), "1.00", 1)])
    lines, ads, costs = frames(spark, orders, [ad("cup", day(1))], [cost("MUG"), cost("pot"), cost("Pot")])
    unified = quality.unified_skus(lines, ads, costs)
    assert {r.sku: r.unified_sku for r in unified.collect()} == {
        "Mug": "MUG", "mug ": "MUG", "MUG": "MUG", "cup": "cup", "CUP": "cup", "Pot": "Pot", "pot": "pot"}
    after = quality.with_unified_skus(lines, unified)
    assert after.columns == lines.columns and after.count() == len(orders)
    assert {r.sku for r in after.collect()} == {"MUG", "cup", "Pot", "pot", "alone", None}
    again = quality.unified_skus(after, quality.with_unified_skus(ads, unified), costs)
    assert again.filter("sku != unified_sku").count() == 0
