"""The traps of the report definitions, each as a small change to the
worked example (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewise.operators import facts, history
from pricewise.plans.run import PricingRun
from tests.builders import AS_OF, ad, cost, day, frames, golden, golden_ads, golden_orders, order


def test_only_cleaning_drops_cancelled_lines(spark):
    extra = [order("GOLD", day(5), "10.00", 1, status=s, oid=f"x{i}")
             for i, s in enumerate(["CANCELLED", "PendingCancel", None])]
    orders, ads, costs = golden(spark, extra_orders=extra)
    eco = facts.order_economics(orders, costs).filter(F.col("order_date") == day(5))
    assert eco.count() == 2  # the regular line and the NULL-status one
    fact = facts.daily_sku_fact(orders, ads).filter(F.col("report_date") == day(5)).first()
    assert fact.units_sold == 13
    enriched = history.orders_enriched(orders, ads, costs).filter(F.col("order_date") == day(5))
    assert enriched.count() == 4


def test_missing_fee_makes_profit_unknown_only_where_costs_count(spark):
    orders, ads, costs = golden(spark, costs=[cost("GOLD", fba=None)])
    eco = facts.order_economics(orders, costs).first()
    assert eco.profit_before_ads is None and eco.amazon_fee is not None
    assert history.orders_enriched(orders, ads, costs).first().row_profit is not None
    run = PricingRun(orders, ads, costs, AS_OF)
    p = run.profit_wide.first()
    assert p.profit_opportunity_60d is None
    assert (p.best_profit_candidate_type, float(p.best_profit_price)) == ("modeled", 9.13)
    w = run.ws_summary.first()
    assert w.profit_opportunity == 0.0
    modeled = [float(r.candidate_price) for r in run.ws_candidates.collect()
               if r.candidate_type == "modeled"]
    assert modeled and min(modeled) > 12.0


def test_window_keeps_day_59_back_and_drops_day_60_back(spark):
    extra = [order("GOLD", AS_OF - dt.timedelta(days=59), "10.00", 1, oid="in"),
             order("GOLD", AS_OF - dt.timedelta(days=60), "10.00", 1, oid="out")]
    orders, ads, costs = golden(spark, extra_orders=extra)
    win = facts.window_order_lines(orders, costs, AS_OF)
    dates = {r.order_date for r in win.select("order_date").distinct().collect()}
    assert AS_OF - dt.timedelta(days=59) in dates
    assert AS_OF - dt.timedelta(days=60) not in dates


def test_window_end_is_capped_by_reporting_date(spark):
    late = [order("GOLD", AS_OF + dt.timedelta(days=3), "10.00", 1, oid="late")]
    orders, ads, costs = golden(spark, extra_orders=late,
                                extra_ads=[ad("GOLD", AS_OF + dt.timedelta(days=5))])
    win = facts.window_order_lines(orders, costs, AS_OF)
    assert {r.window_end for r in win.select("window_end").distinct().collect()} == {AS_OF}
    contrib = facts.sku_contribution(facts.daily_sku_fact(orders, ads)).first()
    # The contribution window ends at the latest ad day, five days later, so
    # it loses days 1-5 of the example and gains the late ad day.
    assert contrib.ads_spend == 56


def test_confidence_exactly_one_half_counts(spark):
    rows = [order("HALF", day(d), "20.00", q) for d, q in ((1, 7), (2, 14), (3, 21))]
    orders, ads, costs = frames(spark, rows, [], [cost("HALF")])
    run = PricingRun(orders, ads, costs, AS_OF)
    p = run.points.first()
    assert p.confidence_per_price == pytest.approx(0.5)
    assert p.is_effective_price_point


def test_null_connection_matches_empty_string_in_fact(spark):
    orders, ads, costs = frames(spark, [order("S", day(1), "5.00", 1, conn=None)],
                                [ad("S", day(1), conn="")], [cost("S")])
    fact = facts.daily_sku_fact(orders, ads).collect()
    assert len(fact) == 1 and fact[0].units_sold == 1 and fact[0].ads_spend == 1


def test_ads_go_once_to_the_null_priced_line(spark):
    lines = [order("T", day(1), None, 1, oid="a"), order("T", day(1), "9.00", 2, oid="b"),
             order("T", day(1), "9.00", 2, oid="c")]
    orders, ads, costs = frames(spark, lines, [ad("T", day(1), spend=5)], [cost("T")])
    e = history.orders_enriched(orders, ads, costs).collect()
    charged = [r for r in e if r.ads_spend is not None]
    assert len(charged) == 1 and charged[0].price is None


def test_identical_first_lines_are_charged_once(spark):
    same = order("T", day(1), "9.00", 2, oid="dup")
    orders, ads, costs = frames(spark, [same, same], [ad("T", day(1), spend=5)], [cost("T")])
    e = history.orders_enriched(orders, ads, costs).collect()
    assert sorted(r.ads_spend is None for r in e) == [False, True]


def test_ads_on_days_without_sales(spark):
    orders = [o for o in golden_orders() if o[7] != day(10)]
    o, a, c = frames(spark, orders, golden_ads(), [cost("GOLD")])
    fact_spend = facts.daily_sku_fact(o, a).filter(F.col("report_date") == day(10)).first().ads_spend
    assert fact_spend == 1
    run = PricingRun(o, a, c, AS_OF)
    assert run.allocated.filter(F.col("order_date") == day(10)).count() == 0
    assert history.orders_enriched(o, a, c).filter(F.col("order_date") == day(10)).count() == 0


def test_close_prices_collapse_on_the_minimum_step(spark):
    rows = ([order("C", day(d), "1.00", 10) for d in range(1, 31)] +
            [order("C", day(d), "1.02", 9) for d in range(31, 61)])
    orders, ads, costs = frames(spark, rows, [], [cost("C", cogs=0.1, fba=0.1)])
    run = PricingRun(orders, ads, costs, AS_OF)
    c = run.curves.first()
    assert c.price_step == pytest.approx(0.10)
    prices = [float(r.candidate_price) for r in run.grid.collect()]
    assert len(prices) == len(set(prices)) < 5


def test_five_stable_prices_are_very_high_and_not_counted(spark):
    rows = [order("V", day(d), f"{10 + (d - 1) // 12}.00", 10) for d in range(1, 61)]
    orders, ads, costs = frames(spark, rows, [], [cost("V")])
    run = PricingRun(orders, ads, costs, AS_OF)
    assert run.skus.first().pricing_activity_label == "Very High"
    d = run.dashboard.first()
    counted = (d.very_low_activity_skus + d.low_activity_skus + d.medium_activity_skus
               + d.high_activity_skus)
    assert d.qualified_skus == 1 and counted == 0


def test_degenerate_inputs_do_not_fail(spark):
    rows = [order("Z", day(1), "0.00", 3), order("Z", day(2), "4.00", 0)]
    orders, ads, costs = frames(spark, rows, [ad("Z", day(1), spend=0, impressions=0, clicks=0,
                                                 units=0, sales=0)], [cost("Z")])
    run = PricingRun(orders, ads, costs, AS_OF)
    for df in (run.markets, run.points, run.skus, run.best_wide, run.profit_wide, run.dashboard,
               run.allocated, run.insights, run.ws_summary, run.dynamics, run.signals()):
        df.collect()
    empty = frames(spark, [], [], [])
    e = PricingRun(*empty, AS_OF)
    assert e.dashboard.count() == 0 and e.ws_summary.count() == 0
