"""Totals over a window are combined in fixed-size buffers: few shuffles, and no rows repeated for distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricewise.config import DEFAULT_THRESHOLDS
from pricewise.functions.expressions import day_bits, days_of
from pricewise.operators import facts, pricing
from pricewise.plans.run import PricingRun
from tests.builders import ad, cost, frames, order

DAYS = [dt.date(2025, 10, d) for d in range(1, 11)]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sales(spark):
    orders = [order("A", d, p, 1, conn=None) for d in DAYS for p in (5, 6)] + [order("A", DAYS[0], 0, 1, conn=None), order("B", DAYS[0], 0, 1)]
    return frames(spark, orders, [ad("A", DAYS[0])], [cost("A")])


def test_sku_totals_repeat_no_rows_to_count_days_and_prices(spark):
    orders, _, costs = sales(spark)
    base = facts.day_price_base(orders, costs)
    skus = pricing.sku_metrics(base, pricing.sku_price_points(base))
    assert "Expand" not in plan(skus)
    found = {r.sku: (r.days_with_data, r.raw_unique_prices, r.min_price, r.order_lines) for r in skus.collect()}
    assert found == {"A": (10, 2, 5, 21), "B": (1, 0, None, 1)}


def test_totals_without_texts_shuffle_sales_once(spark):
    orders, ads, costs = sales(spark)
    base = facts.day_price_base(orders, costs, texts=False)
    assert "SortAggregate" not in plan(base) + plan(facts.daily_sku_fact(orders, ads, texts=False))
    whole = facts.day_price_base(orders, costs)
    assert sorted(whole.drop(*facts.TEXTS).collect(), key=str) == sorted(base.collect(), key=str)


def test_days_are_counted_in_windows_of_any_length(spark):
    start = F.lit(dt.date(2025, 3, 7))
    for length in (1, 60, DEFAULT_THRESHOLDS.window_days, 64, 65, 200):
        bits = day_bits("day", length)
        days = spark.range(2 * length).select(F.date_add(start, (F.col("id") % length).cast("int")).alias("day"))
        assert days.agg(*[F.bit_or(b).alias(n) for n, b in bits.items()]).select(days_of(bits)).first()[0] == length


def test_price_insights_count_days_along_with_their_totals(spark):
    run = PricingRun(*sales(spark), DAYS[-1])
    fields = "spark.sql.debug.maxToStringFields"
    known = spark.conf.get(fields)
    spark.conf.set(fields, "200")
    try:
        assert "count(distinct" not in plan(run.insights)
    finally:
        spark.conf.set(fields, known)
    assert sorted((r.sku, r.price, r.days_seen) for r in run.insights.collect()) == [("A", 5, 10), ("A", 6, 10)]


def test_last_sales_tell_kept_lines_from_cancelled_ones(spark):
    orders, _, _ = frames(spark, [order("A", DAYS[0], 5, 1), order("A", DAYS[1], 5, 1, status="Cancelled"),
                                  order(None, DAYS[2], 5, 1)], [], [cost("A")])
    assert [(r.last_kept, r.last_sale) for r in facts.last_sales(orders).collect()] == [(DAYS[0], DAYS[1])]
