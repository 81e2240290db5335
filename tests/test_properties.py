"""Laws every run must keep, checked on the sample tables, and the shape of
the physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pricewise.config import DEFAULT_AS_OF
from pricewise.operators import facts
from pricewise.plans.run import PricingRun
from pricewise.sources.readers import load_inputs
from tests.builders import AS_OF, cost, frames, golden, order, day


@pytest.fixture(scope="module")
def run(spark, sf001):
    return PricingRun.from_inputs(load_inputs(spark, sf001), DEFAULT_AS_OF)


def test_allocated_ads_add_up_on_days_with_revenue(run):
    # Only SKU-days matched by a single ad row (several ad connections
    # multiply the rows, by definition).
    days = (run.allocated.filter(F.col("day_revenue") > 0)
            .groupBy("user_id", "marketplace", "sku", "order_date")
            .agg(F.sum("ads_spend_allocated").alias("alloc"),
                 F.max(F.col("daily_ads_spend").cast("double")).alias("daily"),
                 F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("seller_connection_id", "marketplace_id", "price").alias("sales")))
    single = days.filter(F.col("rows") == F.col("sales"))
    assert single.count() > 0
    assert single.filter(F.abs(F.col("alloc") - F.col("daily")) > 1e-6).count() == 0


def test_shares_sum_to_one_and_confidence_is_a_fraction(run):
    sums = run.points.groupBy("user_id", "marketplace", "sku").agg(F.sum("units_share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).filter(F.col("s").isNotNull()).count() == 0
    assert run.points.filter((F.col("confidence_per_price") < 0) |
                             (F.col("confidence_per_price") > 1)).count() == 0
    assert run.insights.filter((F.col("confidence_per_price") < 0) |
                               (F.col("confidence_per_price") > 1)).count() == 0


def test_opportunities_are_never_negative(run):
    assert run.best_wide.filter(F.col("revenue_opportunity_60d") < 0).count() == 0
    assert run.profit_wide.filter(F.col("profit_opportunity_60d") < 0).count() == 0
    assert run.ws_summary.filter((F.col("revenue_opportunity") < 0) |
                                 (F.col("profit_opportunity") < 0)).count() == 0
    assert run.ad_opportunities().filter(F.col("ads_revenue_opportunity_60d") < 0).count() == 0


def test_result_ignores_partitioning(spark, sf001):
    t = load_inputs(spark, sf001)
    a = PricingRun(t.orders, t.ads, t.costs, DEFAULT_AS_OF).dashboard
    b = PricingRun(t.orders.repartition(7), t.ads.repartition(3), t.costs.repartition(2),
                   DEFAULT_AS_OF).dashboard
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_tenant_never_changes_another(spark):
    orders, ads, costs = golden(spark)
    alone = PricingRun(orders, ads, costs, AS_OF).ws_summary.collect()
    other = [order("OTHER", day(d), "7.00", 3, user="u-2") for d in range(1, 61)]
    o2, a2, c2 = frames(spark, [], [], [cost("OTHER", user="u-2")])
    both = PricingRun(orders.unionByName(o2.sparkSession.createDataFrame(other, o2.schema)),
                      ads, costs.unionByName(c2), AS_OF).ws_summary
    assert both.filter(F.col("user_id") == "u-1").collect() == alone


def test_plans_avoid_python_and_cartesian_products(run):
    for df in (run.dashboard, run.ws_summary, run.ad_opportunities()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert banned not in plan, banned


def test_filters_reach_the_scan(spark, sf001):
    t = load_inputs(spark, sf001)
    plan = facts.windowed_day_price(t.orders, t.costs, DEFAULT_AS_OF)._jdf.queryExecution() \
        .executedPlan().toString()
    # Both ends of the windows and the cleaning rule run inside the scan stage, before any shuffle.
    assert re.search(r"Filter .*order_date#\d+ >= 2025-\d\d-\d\d.*order_date#\d+ <= 2025-12-31", plan)
    assert "DataFilters: [isnotnull(" in plan and "FileScan parquet" in plan
